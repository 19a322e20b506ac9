"""Path utilities backed by the same Hadoop file systems that Spark uses for reads and writes."""

import re
from typing import NamedTuple
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Uri(NamedTuple):
    scheme: str
    authority: str
    path: str


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute, unescaped URI of a path, in the format Spark uses to report paths."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def split_uri(qualified_path: str) -> Uri:
    """Split a qualified path into scheme, authority and path, treating ``?``, ``#`` and ``%`` as literals."""
    return Uri(
        *re.fullmatch(r"([^:]+):(?://([^/]*))?(.*)", qualified_path, re.DOTALL).groups(
            ""
        )
    )


def connect(uri: Uri) -> tuple[FileSystem, str]:
    """Return the Arrow file system for a URI and the path within it. Also works on executors."""
    scheme = _ARROW_SCHEMES.get(uri.scheme, uri.scheme)
    return FileSystem.from_uri(f"{scheme}://{uri.authority}{quote(uri.path)}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the pattern matches only this path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def glob_to_regex(spark: SparkSession, pattern: str) -> str:
    """Convert a glob pattern to a regular expression anchored to the full name."""
    return rf"(?s)\A(?:{spark._jvm.org.apache.hadoop.fs.GlobPattern.compile(pattern).pattern()})\z"


def expand_glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def delete_on_exit(spark: SparkSession, path: str) -> None:
    """Delete a directory when the application exits. Use only for directories created by this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file or directory tree."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def validate_output_dir(
    spark: SparkSession, output_dir: str, *input_paths: str
) -> None:
    """Raise ``ValueError`` if overwriting the output directory would delete an input."""
    output_prefix = qualify_path(spark, output_dir).rstrip("/") + "/"
    for path in input_paths:
        if (qualify_path(spark, path) + "/").startswith(output_prefix):
            raise ValueError(
                f"the output folder {output_dir} is, or contains, the input {path}"
            )
