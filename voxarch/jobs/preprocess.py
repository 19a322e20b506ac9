"""Preprocessing job (stage one): write one JSON status record per image file in a directory."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from voxarch.jobs.command import parse_arguments, command_session, publish_records
from voxarch.operators.stages import preprocess_files
from voxarch.sources.filesystem import validate_output_dir
from voxarch.sources.folders import scan_binary_files


def preprocess_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    process: Callable[[bytes], str] | None = None,
    *,
    trust_listing: bool = False,
) -> DataFrame:
    """Overwrite ``output_dir`` with one record per file in ``input_dir`` (non-recursive).

    ``process`` maps a file's bytes to its ``processed_info``. If it raises, the error is logged and the file
    is marked as failed. The default reads each file and reports its size. With ``trust_listing`` it uses
    the size from the listing without opening any files, so unreadable files are not detected.
    """
    validate_output_dir(spark, output_dir, input_dir)
    return preprocess_listed_files(
        scan_binary_files(spark, input_dir), output_dir, process, trust_listing
    )


def preprocess_listed_files(
    files: DataFrame,
    output_dir: str,
    process: Callable[[bytes], str] | None,
    trust_listing: bool = False,
) -> DataFrame:
    """Run the preprocessing job on an existing file listing.

    Records are much smaller than their source files, so they are rebalanced before the write to avoid
    producing one small file per scan task.
    """
    records = preprocess_files(
        files, process, size_col="length" if trust_listing else None
    )
    return publish_records(records.hint("rebalance"), output_dir)


def main(argv: Sequence[str] | None = None) -> None:
    dirs = parse_arguments("preprocess", argv, "input_dir", "output_dir")
    with command_session("preprocess") as spark:
        preprocess_job(spark, *dirs)


if __name__ == "__main__":
    main()
