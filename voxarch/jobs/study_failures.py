"""Report the failure reason for each missing or unreadable asset in a directory of studies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from voxarch.jobs.command import parse_arguments, command_session
from voxarch.operators.studies import study_failures
from voxarch.sources.filesystem import validate_output_dir
from voxarch.sources.folders import scan_with_empty_files
from voxarch.sources.tables import write_table


def print_failures(failures: DataFrame) -> None:
    """Print one line per stored failure, fetching one partition at a time to the driver."""
    for failure in failures.orderBy("file_path").toLocalIterator():
        print(f"{failure.file_path}: {failure.reason}: {failure.error_message}")


def main(argv: Sequence[str] | None = None) -> None:
    studies_dir, report_dir = parse_arguments(
        "study_failures", argv, "studies_dir", "report_dir"
    )
    with command_session("study_failures") as spark:
        validate_output_dir(spark, report_dir, studies_dir)
        print_failures(
            write_table(
                study_failures(scan_with_empty_files(spark, studies_dir)), report_dir
            )
        )


if __name__ == "__main__":
    main()
