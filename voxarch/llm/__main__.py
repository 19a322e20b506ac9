"""Run a corpus report by name: ``python -m voxarch.llm <report> <data_dir> <output_dir>``, or ``list``."""

from collections.abc import Sequence

from voxarch.jobs.reporting import find_reports, run_report
from voxarch.llm import queries


def main(argv: Sequence[str] | None = None) -> None:
    run_report("voxarch.llm", find_reports(queries), argv)


if __name__ == "__main__":
    main()
