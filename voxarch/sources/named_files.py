"""Read and write one file per row, named by its ``file_name`` column, which Spark's built-in writers cannot do."""

import os
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager, suppress

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxarch.functions.paths import file_name
from voxarch.sources.filesystem import connect, qualify_path, split_uri
from voxarch.sources.folders import scan_binary_files
from voxarch.sources.scratch import checkpoint

_READ_BATCH_BYTES = 8 << 20


def _validate_file_name(name: str | None, subfolders: bool) -> None:
    parts = (name or "").split("/")
    if any(part in ("", ".", "..") for part in parts) or (
        len(parts) > 1 and not subfolders
    ):
        raise ValueError(f"{name!r} does not name a file in the output folder")


def _create_task_staging_dir(store: FileSystem, staging_dir: str) -> str:
    """Create a per-task staging directory.

    Creating a file locks its directory, so a shared one would serialize writes across tasks.
    """
    task_dir = f"{staging_dir}/{uuid.uuid4().hex}"
    # A task that outlives a failed job must not recreate the staging directory.
    store.create_dir(task_dir, recursive=False)
    return task_dir


def _commit_staged_file(store: FileSystem, staged_path: str, path: str) -> None:
    """Atomically move a staged file to ``path``.

    Mounted file systems serialize cross-directory renames, whereas a hard link locks only the destination
    directory. Falls back to a rename if the destination exists or the file system does not support links.
    """
    if isinstance(store, LocalFileSystem):
        try:
            os.link(staged_path, path)
        except OSError:
            store.move(staged_path, path)
        else:
            os.unlink(staged_path)
    else:
        store.move(staged_path, path)


@contextmanager
def _open_atomic_writer(
    store: FileSystem, drafts: str, root: str, name: str
) -> Iterator[pa.NativeFile]:
    """Open a stream to a new staged file in ``drafts``, and commit it only if the block exits without an error."""
    staged_path = f"{drafts}/{uuid.uuid4().hex}"
    with store.open_output_stream(staged_path, compression=None) as stream:
        yield stream
    if "/" in name:
        store.create_dir(f"{root}/{posixpath.dirname(name)}")
    _commit_staged_file(store, staged_path, f"{root}/{name}")


def write_named_files(
    files: DataFrame, folder: str, *, subfolders: bool = False, in_parts: bool = False
) -> DataFrame:
    """Write each row's ``content`` to ``{folder}/{file_name}``, and return the rows without that column.

    Executors write to a unique name in a hidden staging directory and then link or rename, so each write
    is atomic across task and job retries. Other files in the directory are left untouched, and rows with
    null content write nothing. The job fails if a name is duplicated or would escape the directory.
    With ``in_parts``, consecutive rows in a partition that share a name are concatenated into one file,
    and only the first is returned.
    """
    target = split_uri(qualify_path(files.sparkSession, folder))
    store, root = connect(target)
    staging_dir = f"{root}/_staging-{uuid.uuid4().hex}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_store, _ = connect(target)
        task_dir, current_name = None, None
        with ExitStack() as stack:
            for batch in batches:
                is_first_part = []
                for name, content in zip(
                    batch["file_name"].to_pylist(), batch["content"]
                ):
                    is_first_part.append(
                        not (in_parts and current_name and name == current_name)
                    )
                    if content.is_valid:
                        if is_first_part[-1]:
                            _validate_file_name(name, subfolders)
                            stack.close()
                            task_dir, current_name = (
                                task_dir
                                or _create_task_staging_dir(task_store, staging_dir),
                                name,
                            )
                            stream = stack.enter_context(
                                _open_atomic_writer(task_store, task_dir, root, name)
                            )
                        stream.write(content.as_buffer())
                yield batch.drop_columns(["content"]).filter(is_first_part)

    store.create_dir(staging_dir)
    try:
        written = checkpoint(
            files.mapInArrow(write_partition, files.drop("content").schema)
        )
    finally:
        with suppress(OSError):
            store.delete_dir(staging_dir)
    duplicate_name = (
        written.groupBy("file_name")
        .count()
        .filter(F.col("count") > 1)
        .agg(F.min("file_name"))
        .first()[0]
    )
    if duplicate_name is not None:
        raise ValueError(f"several rows are named {duplicate_name!r}")
    return written


def sink_named_files(files: DataFrame, folder: str, *, subfolders: bool = False) -> int:
    """Write files with :func:`write_named_files` and return the file count."""
    return write_named_files(
        files.select("file_name", "content"), folder, subfolders=subfolders
    ).count()


def read_named_files(names: DataFrame, folder: str) -> DataFrame:
    """Add a ``content`` column read from ``{folder}/{file_name}``.

    Files are opened by path without a directory listing, so hidden files are not skipped.
    """
    location = split_uri(qualify_path(names.sparkSession, folder))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = connect(location)
        for batch in batches:
            contents, n_bytes = [], 0
            for end, name in enumerate(batch["file_name"].to_pylist(), 1):
                with store.open_input_file(f"{root}/{name}") as file:
                    contents.append(file.read())
                n_bytes += len(contents[-1])
                if n_bytes >= _READ_BATCH_BYTES or end == len(batch):
                    yield batch[end - len(contents) : end].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, n_bytes = [], 0

    return names.mapInArrow(
        read_partition, names.withColumn("content", F.lit(None).cast("binary")).schema
    )


def scan_text_artifacts(spark: SparkSession, folder: str, glob: str = "*") -> DataFrame:
    """Read each valid UTF-8 file as a ``(file_name, body)`` row, stripping at most one trailing newline."""
    text = F.col("text")
    return (
        scan_binary_files(spark, folder, glob=glob)
        # The explode blocks predicate pushdown, which would otherwise read every file twice.
        .select(
            "path", F.explode(F.array(F.col("content").cast("string"))).alias("text")
        )
        .filter(F.is_valid_utf8(text))
        .select(
            file_name(F.col("path")).alias("file_name"),
            F.regexp_replace(text, r"\n\z", "").alias("body"),
        )
    )


def sink_text_artifacts(artifacts: DataFrame, folder: str) -> int:
    """Write each ``body`` to ``{folder}/{file_name}`` as UTF-8 with a trailing newline."""
    content = F.concat("body", F.lit("\n")).cast("binary")
    return sink_named_files(
        artifacts.select("file_name", content.alias("content")), folder
    )
