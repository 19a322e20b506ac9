"""Read and write archive tables, each a Parquet file or directory at ``{data_dir}/{name}.parquet``.

Schemas are declared explicitly so that reads do not trigger a schema inference job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxarch.operators.joins import broadcast_or_salted_join, fits_broadcast
from voxarch.sources import filesystem
from voxarch.sources.scratch import checkpoint

_FILE_SCHEMA = (
    "path string, modification_time timestamp_ntz, length bigint, content binary"
)
_SLAB_SCHEMA = "patient_id string, k_start int, shape array<int>, affine array<double>, voxels array<double>"

SCHEMAS = {
    "raw_images": _FILE_SCHEMA,
    "study_files": _FILE_SCHEMA,
    "series_files": _FILE_SCHEMA,
    "stage_lines": "line_id bigint, source_file string, raw_line string",
    "run_log": (
        "run_id bigint, stage string, file_path string, status string, error_message string,"
        " logged_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "volume_slabs": _SLAB_SCHEMA,
    "tooth_slabs": _SLAB_SCHEMA,
    "jaw_meshes": (
        "patient_id string, jaw string, points array<struct<x: double, y: double, z: double>>,"
        " faces array<array<int>>"
    ),
    "pose_edits": (
        "edit_id bigint, patient_id string, jaw string, param string, new_value double,"
        " ts timestamp_ntz, received_at timestamp_ntz"
    ),
    "patients": "patient_id string, site string, bucket_name string, base_dir string, finding boolean",
    "voxel_labels": "label_id bigint, patient_id string, i int, j int, k int, tissue string",
    "object_listing": "bucket_name string, object_key string, size_bytes bigint, modified_at timestamp_ntz",
    "path_manifest": "check_id bigint, check_group string, uri string, is_file boolean",
    "model_weights": "model_id bigint, input_kind string, bias double, weights array<double>, cutoff double",
}

# Below this many bytes per core, a scan leaves cores idle and a shuffle improves parallelism.
WIDE_SCAN_BYTES_PER_CORE = 8 << 20

ROW_GROUP_BYTES = 16 << 20

# A decoded slab is 4 MiB regardless of how well it compresses, so this caps a row group at 32 MiB.
ROW_GROUP_SLABS = 8

# Approximate micro-batch size when a stream processes a backlog. Each batch contains at least one file.
TRIGGER_BYTES = 1 << 30


def table_path(data_dir: str, name: str) -> str:
    """Return the storage path of a table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without deduplicating it."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        filesystem.escape_glob(table_path(data_dir, name))
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, trigger_bytes: int = TRIGGER_BYTES
) -> DataFrame:
    """Read a table as a file stream, with about ``trigger_bytes`` per micro-batch."""
    # The file source only accepts a single file through a glob pattern, so wrap the name in braces.
    pattern = table_path(filesystem.escape_glob(data_dir), f"{{{name}}}")
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", trigger_bytes)
        .parquet(pattern)
    )


def write_table(rows: DataFrame, output_dir: str, *partition_by: str) -> DataFrame:
    """Overwrite a Parquet directory with ``rows``, and return a DataFrame that reads them back.

    A row may hold megabytes of voxels or points, and readers decode a whole row group at once. Row groups
    are therefore kept small, and their size is checked after every row instead of every 100. That check
    counts encoded bytes, which greatly understate a uniform volume, so voxel tables also get a row count limit.
    """
    options = {
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.page.size.row.check.min": 1,
    }
    if "voxels" in rows.columns:
        options["parquet.block.row.count.limit"] = ROW_GROUP_SLABS
    rows.write.mode("overwrite").options(**options).partitionBy(*partition_by).parquet(
        str(output_dir)
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(
        filesystem.escape_glob(output_dir)
    )


def read_slabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``volume_slabs``, deduplicated to one row per slab as the volume operators expect."""
    return _read_deduplicated(
        spark, data_dir, "volume_slabs", ["patient_id", "k_start"]
    )


def read_finest_slabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each patient's volume from the optional ``tooth_slabs`` table, falling back to ``volume_slabs``."""
    slabs = read_slabs(spark, data_dir)
    if not filesystem.exists(spark, table_path(data_dir, "tooth_slabs")):
        return slabs
    tooth_slabs = _read_deduplicated(
        spark, data_dir, "tooth_slabs", ["patient_id", "k_start"]
    )
    patient_ids = tooth_slabs.select("patient_id").distinct()
    return tooth_slabs.union(
        broadcast_or_salted_join(
            slabs, patient_ids, ["patient_id"], spread_by=["k_start"], how="left_anti"
        )
    )


def read_meshes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``jaw_meshes``, deduplicated to one row per jaw as the mesh operators expect."""
    return _read_deduplicated(spark, data_dir, "jaw_meshes", ["patient_id", "jaw"])


def _read_deduplicated(
    spark: SparkSession, data_dir: str, name: str, keys: list[str]
) -> DataFrame:
    """Read a table deduplicated by ``keys``, avoiding a shuffle of the payload columns where possible.

    A scan of only the key columns finds the row indices of the duplicates in each file. At eight bytes
    each, many millions of indices fit in a broadcast, so duplicates can be filtered out during the scan.
    """
    df = read_table(spark, data_dir, name)
    table_bytes = filesystem.get_total_bytes(spark, table_path(data_dir, name))
    if table_bytes < WIDE_SCAN_BYTES_PER_CORE * spark.sparkContext.defaultParallelism:
        return df.dropDuplicates(keys)

    # Bucket row indices into ranges of 1,024 so that each row only searches a short array.
    row_id_cols = {
        "file": F.col("_metadata.file_path"),
        "row": F.col("_metadata.row_index"),
    }
    indexed = df.withColumns(row_id_cols)
    bucket = F.shiftright("row", 10).alias("run")
    first_rows = (
        indexed.groupBy(*keys)
        .agg(F.min(F.struct(*row_id_cols)).alias("first"))
        .select("first.*")
    )
    duplicates = (
        indexed.select(*row_id_cols)
        .exceptAll(first_rows)
        .groupBy("file", bucket)
        .agg(F.collect_list("row").alias("surplus"))
    )
    duplicates = checkpoint(duplicates)
    if not fits_broadcast(duplicates):
        return df.dropDuplicates(keys)
    joined = indexed.select("*", bucket).join(
        F.broadcast(duplicates), ["file", "run"], "left"
    )
    return joined.filter(
        F.col("surplus").isNull() | ~F.array_contains("surplus", F.col("row"))
    ).select(*df.columns)
