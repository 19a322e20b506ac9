"""Distributed file listing on the executors. Unlike Spark's native scans, it includes empty and hidden files."""

import os
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxarch.sources.filesystem import connect, qualify_path, split_uri
from voxarch.sources.scratch import materialize_to_parquet

_LISTING_SCHEMA = "path string, modified_ms bigint, length bigint"
_BATCH_ROWS = 10_000


def _list_entries(
    fs: FileSystem, directory: str
) -> Iterator[tuple[str, int, int | None]]:
    """Yield ``(name, mtime_ns, size)`` for each direct child of a directory. Size is ``None`` for subdirectories."""
    if not isinstance(fs, LocalFileSystem):
        for entry in fs.get_file_info(FileSelector(directory)):
            if entry.type in (FileType.File, FileType.Directory):
                yield entry.base_name, entry.mtime_ns or 0, (
                    entry.size if entry.is_file else None
                )
        return
    # Arrow loads all directory entries at once, so stream locally mounted directories with os.scandir instead.
    try:
        entries = os.scandir(directory.encode())
    except OSError as error:
        raise OSError(
            error.errno, f"Cannot list directory {directory!r}: {error.strerror}"
        ) from error
    with entries:
        for entry in entries:
            with suppress(FileNotFoundError):
                if entry.is_dir():
                    yield entry.name.decode(), 0, None
                elif entry.is_file():
                    yield entry.name.decode(), entry.stat().st_mtime_ns, entry.stat().st_size


def walk_files(
    spark: SparkSession,
    directory: str,
    *,
    recursive: bool = True,
    skip: Callable[[str], bool] = lambda name: False,
) -> DataFrame:
    """List files as ``(path, modified_ms, length)`` with relative paths, materialized in the shared scratch directory.

    The tree is traversed breadth-first, with each level's directories distributed across the cluster. A directory
    that cannot be listed fails the job, because treating it as empty would make all its files appear missing. Files
    and subdirectories whose names match the ``skip`` predicate are excluded, and those subdirectories are not traversed.
    """
    root_uri = split_uri(qualify_path(spark, directory))

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = connect(root_uri)
        for prefix in (
            prefix for batch in batches for prefix in batch["prefix"].to_pylist()
        ):
            included_entries = (
                entry
                for entry in _list_entries(fs, f"{root}/{prefix}")
                if not skip(entry[0])
            )
            for entries in batched(included_entries, _BATCH_ROWS):
                names, mtimes_ns, sizes = zip(*entries)
                yield pa.record_batch(
                    {
                        "path": [prefix + name for name in names],
                        "modified_ms": [mtime_ns // 10**6 for mtime_ns in mtimes_ns],
                        "length": pa.array(sizes, pa.int64()),
                    }
                )

    def materialize_listing(directories: DataFrame) -> DataFrame:
        return materialize_to_parquet(
            directories.mapInArrow(list_partition, _LISTING_SCHEMA), "listing"
        )

    levels = [
        materialize_listing(
            spark.range(1, numPartitions=1).select(F.lit("").alias("prefix"))
        )
    ]
    while recursive:
        subdirs = (
            levels[-1]
            .filter(F.col("length").isNull())
            .select(F.concat("path", F.lit("/")).alias("prefix"))
        )
        if not (n_subdirs := subdirs.count()):
            break
        levels.append(
            materialize_listing(
                subdirs.repartition(
                    min(n_subdirs, spark.sparkContext.defaultParallelism)
                )
            )
        )
    return reduce(DataFrame.union, levels).filter(F.col("length").isNotNull())


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """List files recursively as ``(path, modification_time, length)``, with relative paths and whole-second UTC times."""
    mtime = F.timestamp_add(
        "SECOND",
        F.floor(F.col("modified_ms") / 1000),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )
    return walk_files(spark, directory).select(
        "path", mtime.alias("modification_time"), "length"
    )


def list_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """List an object store in the ``object_listing`` schema.

    Each top-level subdirectory is a bucket. Files outside any bucket are excluded.
    """
    path = F.col("path")
    return (
        list_files(spark, store_dir)
        .filter(path.contains("/"))
        .select(
            F.substring_index(path, "/", 1).alias("bucket_name"),
            F.substr(path, F.instr(path, "/") + 1).alias("object_key"),
            F.col("length").alias("size_bytes"),
            F.col("modification_time").alias("modified_at"),
        )
    )
