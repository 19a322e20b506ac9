"""Run any report by name: ``python -m voxarch <report> <data_dir> <output_dir>``.

The report is written to ``{output_dir}/result`` as Parquet. Additional outputs, such as a table, a model or
exported files, are written to ``{output_dir}/stored``. ``python -m voxarch list`` lists the available reports.
"""

from collections.abc import Sequence

from voxarch.jobs.reporting import Report, find_reports, run_report
from voxarch.plans import (
    alignment,
    images,
    jaws,
    models,
    runs,
    sites,
    storage,
    streams,
    studies,
    volumes,
)


def discover_reports() -> dict[str, Report]:
    """Return the reports in :mod:`voxarch.plans`, keyed by name."""
    return find_reports(
        images, runs, storage, studies, volumes, sites, jaws, alignment, streams, models
    )


def main(argv: Sequence[str] | None = None) -> None:
    run_report("voxarch", discover_reports(), argv)


if __name__ == "__main__":
    main()
