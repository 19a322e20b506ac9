"""Catalog the image files in a directory recursively, including the subdirectories that preprocessing skips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxarch.functions.paths import file_name
from voxarch.jobs.command import parse_arguments, command_session
from voxarch.sources.filesystem import validate_output_dir
from voxarch.sources.folders import scan_file_table
from voxarch.sources.tables import write_table


def image_folder_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the relative path, size and SHA-256 of each non-hidden, non-empty ``.dcm`` file (case-insensitive)."""
    path = F.col("path")
    return scan_file_table(spark, folder, glob="*.[dD][cC][mM]").select(
        path.alias("file_path"),
        F.regexp_extract(path, "(?s)^(.*)/", 1).alias("folder"),
        file_name(path).alias("file_name"),
        F.col("length").alias("n_bytes"),
        F.sha2("content", 256).alias("sha256"),
    )


def main(argv: Sequence[str] | None = None) -> None:
    input_dir, output_dir = parse_arguments("catalog", argv, "input_dir", "output_dir")
    with command_session("catalog") as spark:
        validate_output_dir(spark, output_dir, input_dir)
        write_table(image_folder_catalog(spark, input_dir), output_dir)


if __name__ == "__main__":
    main()
