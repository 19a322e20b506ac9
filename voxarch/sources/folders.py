"""Scan directories of image files on any file system that Spark supports."""

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxarch.functions.paths import file_name, uri_key
from voxarch.sources import filesystem
from voxarch.sources.inventory import list_files, walk_files

# Up to this many files are passed by path to Spark's native reader, which avoids sending their bytes through Python.
FEW_FILES = 256

# Target bytes per task. Each file counts as its size plus an open cost, which caps a task at 8,192 tiny files.
TASK_BYTES = 128 << 20
_OPEN_COST_BYTES = 16 << 10

_READ_BATCH_BYTES = 2 << 20

# Hadoop's default local file system looks for a checksum file next to each file and fails on names with a colon.
_RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Disable glob expansion and partition discovery, so a subdirectory like ``week=12`` is not read as a partition.
_LITERAL_PATH_OPTIONS = {"__globPaths__": "false", "recursiveFileLookup": "true"}


def scan_binary_files(
    spark: SparkSession, folder: str, *, glob: str = "*", recursive: bool = False
) -> DataFrame:
    """Return one ``(path, modificationTime, length, content)`` row per non-empty file whose name matches ``glob``.

    Files and subdirectories whose names start with ``_`` or ``.`` are skipped. Filters apply to the
    listing, so excluded files are never opened, and no file is opened unless ``content`` is used.

    Listing and reading are distributed across executors, so the driver collects at most :data:`FEW_FILES` paths.
    File systems that Arrow cannot access fall back to Spark's native listing, which is held on the driver.
    """
    root = filesystem.qualify_path(spark, folder)
    if _is_arrow_folder(root):
        return _scan_on_executors(spark, root, glob, recursive)
    return _scan_through_hadoop(spark, root, [root], glob, recursive)


def _is_arrow_folder(root: str) -> bool:
    try:
        fs, path = filesystem.connect(filesystem.split_uri(root))
        return fs.get_file_info(path).type == FileType.Directory
    except (pa.ArrowException, OSError):
        # Fall back to Spark, which may be able to access the path and otherwise raises its own error.
        return False


def _is_hidden(name: str) -> bool:
    """Return whether a name is hidden. As in Spark's native scans, this includes in-progress Hadoop copies."""
    return name.startswith(("_", ".")) or name.endswith("._COPYING_")


def _scan_on_executors(
    spark: SparkSession, root: str, glob: str, recursive: bool
) -> DataFrame:
    path, length = F.col("path"), F.col("length")
    files = walk_files(spark, root, recursive=recursive, skip=_is_hidden)
    files = files.filter(
        (length > 0) & file_name(path).rlike(filesystem.glob_to_regex(spark, glob))
    )
    n_files, cost_bytes = files.agg(
        F.count("*"), F.sum(length + _OPEN_COST_BYTES)
    ).first()
    uri = F.concat(F.lit(root.rstrip("/") + "/"), path).alias("path")
    if n_files <= FEW_FILES:
        return _scan_through_hadoop(
            spark,
            root,
            [row.path for row in files.select(uri).collect()],
            glob,
            recursive,
        )
    n_partitions = min(
        n_files,
        max(ceil(cost_bytes / TASK_BYTES), spark.sparkContext.defaultParallelism),
    )
    return files.repartition(n_partitions).select(
        uri,
        F.timestamp_millis("modified_ms").alias("modificationTime"),
        length,
        _file_content_column(filesystem.split_uri(root), path).alias("content"),
    )


def _file_content_column(root_uri: filesystem.Uri, path: Column) -> Column:
    """Return a column that reads the file at each relative path. It is evaluated only if the query plan uses it."""

    @F.arrow_udf("binary")
    def read_file(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs, root = filesystem.connect(root_uri)
        for relative_paths in batches:
            contents, batch_bytes = [], 0
            for n_read, relative_path in enumerate(relative_paths.to_pylist(), 1):
                with fs.open_input_file(f"{root}/{relative_path}") as file:
                    contents.append(file.read())
                batch_bytes += len(contents[-1])
                if batch_bytes >= _READ_BATCH_BYTES or n_read == len(relative_paths):
                    yield pa.array(contents, pa.binary())
                    contents, batch_bytes = [], 0

    return read_file(path)


def _scan_through_hadoop(
    spark: SparkSession, root: str, paths: list[str], glob: str, recursive: bool
) -> DataFrame:
    with _limit_listing_parallelism(spark):
        files = spark.read.options(
            **_RAW_LOCAL_FS_OPTIONS, **_LITERAL_PATH_OPTIONS
        ).load(paths, "binaryFile", pathGlobFilter=glob)
    root_depth = len(
        [name for name in filesystem.split_uri(root).path.split("/") if name]
    )
    visible_name_regex = "[^_./][^/]*"
    subdirs_regex = f"(?:{visible_name_regex}/)*" if recursive else ""
    path_regex = f"^(?:[^/]+/){{{root_depth}}}{subdirs_regex}{visible_name_regex}$"
    return files.filter(uri_key(F.col("_metadata.file_path")).rlike(path_regex))


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Cap listing parallelism unless already configured. By default Spark starts one task per path, up to 10,000."""
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    was_unset = spark.conf.get(conf_key, None) is None
    if was_unset:
        spark.conf.set(conf_key, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(conf_key)


def relative_to(spark: SparkSession, folder: str, path: Column) -> Column:
    """Make a path returned by :func:`scan_binary_files` relative to the scanned directory."""
    root = filesystem.qualify_path(spark, folder).rstrip("/") + "/"
    return F.substr(path, F.lit(len(root) + 1))


def scan_file_table(spark: SparkSession, folder: str, *, glob: str = "*") -> DataFrame:
    """Scan a directory tree into the ``raw_images`` and ``study_files`` schema, with relative paths and UTC times."""
    local_time = F.col("modificationTime").cast("timestamp_ntz")
    return scan_binary_files(spark, folder, glob=glob, recursive=True).select(
        relative_to(spark, folder, F.col("path")).alias("path"),
        F.convert_timezone(None, F.lit("UTC"), local_time).alias("modification_time"),
        "length",
        "content",
    )


def scan_with_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Union :func:`scan_file_table` with the empty files Spark skips, for jobs that must account for every file."""
    empty_files = (
        list_files(spark, folder)
        .filter(F.col("length") == 0)
        .withColumn("content", F.lit(b""))
    )
    return scan_file_table(spark, folder).union(empty_files)
