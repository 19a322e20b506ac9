"""Before a run, check every expected file and prefix against the storage inventory."""

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame

from voxarch.jobs.command import parse_arguments, command_session
from voxarch.operators.storage import audit_paths
from voxarch.sources.filesystem import validate_output_dir
from voxarch.sources.inventory import list_store
from voxarch.sources.tables import read_table, write_table


def run_preflight(
    manifest: DataFrame, listing: DataFrame, report_dir: str
) -> tuple[DataFrame, bool]:
    """Run all checks and write each with its bucket, key and level. Returns the report and whether all passed."""
    report = write_table(audit_paths(manifest, listing), report_dir)
    return report, report.filter(~report["passed"]).isEmpty()


def main(argv: Sequence[str] | None = None) -> None:
    """Run the preflight checks and exit with status 2 if any fail, so a scheduler can block the run.

    An optional third argument specifies a store to list directly instead of using the archive's ``object_listing``.
    """
    argv = sys.argv[1:] if argv is None else argv
    optional_names = ["store_dir"] if len(argv) > 2 else []
    data_dir, report_dir, *store_args = parse_arguments(
        "preflight", argv, "data_dir", "report_dir", *optional_names
    )
    with command_session("preflight") as spark:
        validate_output_dir(spark, report_dir, data_dir, *store_args)
        listing = (
            list_store(spark, *store_args)
            if store_args
            else read_table(spark, data_dir, "object_listing")
        )
        report, passed = run_preflight(
            read_table(spark, data_dir, "path_manifest"), listing, report_dir
        )
        for level, count in report.groupBy("level").count().orderBy("level").collect():
            print(f"{level}: {count} checks")
    print("preflight passed" if passed else f"preflight failed, see {report_dir}")
    if not passed:
        raise SystemExit(2)


if __name__ == "__main__":
    main()
