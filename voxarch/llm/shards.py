"""Binary shard files written by parallel tasks, with a manifest to tolerate executor loss.

Each task attempt streams to uniquely named files and reports them as rows. Spark commits only one
attempt's rows to the folder's ``_manifest`` table, and readers open only the files listed there. A
file is renamed to its final name once it is complete.
"""

import itertools
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from voxarch.sources import filesystem

SHARD_BYTES = 256 << 20


def prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the output folder's qualified path. Raise if it is not empty, so nothing is overwritten."""
    if filesystem.expand_glob(spark, f"{filesystem.escape_glob(folder)}/*"):
        raise FileExistsError(f"the output folder {folder} is not empty")
    return filesystem.qualify_path(spark, folder)


def generate_shard_names(suffix: str) -> Iterator[str]:
    """Generate file names for the current task attempt. Names sort by partition, then by write order."""
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:12]
    return (
        f"shard-{partition_id:08d}-{shard_index:05d}-{attempt_id}{suffix}"
        for shard_index in itertools.count()
    )


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a hidden temporary file in a qualified folder, renaming it on success."""
    fs, root = filesystem.connect(filesystem.split_uri(folder))
    fs.create_dir(root)
    temp_path = posixpath.join(root, f".{name}.draft")
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    fs.move(temp_path, posixpath.join(root, name))


def open_file(path: str) -> pa.NativeFile:
    """Open the file at a qualified path for random-access reads."""
    fs, fs_path = filesystem.connect(filesystem.split_uri(path))
    return fs.open_input_file(fs_path)


def manifest_path(folder: str) -> str:
    """Return the path of a folder's manifest."""
    return f"{str(folder).rstrip('/')}/_manifest"


def read_manifest(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the manifest, which has one row per committed file."""
    return spark.read.schema(schema).parquet(
        filesystem.escape_glob(manifest_path(folder))
    )


def repartition_by_file(files: DataFrame) -> DataFrame:
    """Repartition a DataFrame with one row per file so that each task gets about one file."""
    return files.repartition(max(files.count(), 1))
