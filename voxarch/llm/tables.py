"""Readers for corpus tables stored at ``{data_dir}/{name}.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from voxarch.sources import filesystem
from voxarch.sources.tables import table_path

# Tables below this size per core have too few row groups to use all cores.
REPARTITION_BYTES_PER_CORE = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet without transforming it."""
    return spark.read.parquet(filesystem.escape_glob(table_path(data_dir, name)))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning across all cores if the scan would leave most of them idle."""
    docs = read_corpus_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    if (
        filesystem.get_total_bytes(spark, table_path(data_dir, "documents"))
        < REPARTITION_BYTES_PER_CORE * n_cores
    ):
        return docs.repartition(n_cores, "doc_id")
    return docs
