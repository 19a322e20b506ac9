"""Store intermediate results in a shared scratch directory so that they survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from voxarch.sources import filesystem


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a temporary folder that goes when it ends.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="voxarch-")
        filesystem.delete_on_exit(spark, root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(
    spark: SparkSession, data_dir: str, output_dir: str | None, prefix: str
) -> str:
    """Return ``output_dir`` after validating it against ``data_dir``, or a new scratch path if it is None."""
    if output_dir is None:
        return new_scratch_path(spark, prefix)
    filesystem.validate_output_dir(spark, output_dir, data_dir)
    return str(output_dir)


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize the DataFrame and truncate its lineage."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize like :func:`checkpoint`, but as Parquet, for column pruning and accurate size statistics.

    The data is written to a new scratch path that is deleted when the application exits.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    filesystem.delete_on_exit(spark, path)
    return spark.read.schema(df.schema).parquet(filesystem.escape_glob(path))
