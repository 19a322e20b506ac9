"""Run a report by name from the command line."""

import inspect
import sys
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from voxarch.jobs.command import parse_arguments, command_session
from voxarch.sources.filesystem import validate_output_dir
from voxarch.sources.tables import write_table

Report = Callable[..., DataFrame]


def find_reports(*modules: ModuleType) -> dict[str, Report]:
    """Return the public ``(spark, data_dir, ...) -> DataFrame`` functions defined in ``modules``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if list(function.__annotations__)[:2] == ["spark", "data_dir"]
        if function.__annotations__.get("return") is DataFrame
    }


def run_report(
    command: str, reports: Mapping[str, Report], argv: Sequence[str] | None
) -> None:
    """List the available reports (``list``) or run one (``<report> <data_dir> <output_dir>``)."""
    argv = sys.argv[1:] if argv is None else argv
    if list(argv) == ["list"]:
        print(
            "\n".join(
                f"{name:26}{inspect.getdoc(report).splitlines()[0]}"
                for name, report in reports.items()
            )
        )
        return

    name, data_dir, output_dir = parse_arguments(
        command, argv, "report", "data_dir", "output_dir"
    )
    report = reports.get(name)
    if report is None:
        raise SystemExit(
            f"there is no report {name!r}; '{command} list' names them all"
        )
    accepts_output_dir = "output_dir" in inspect.signature(report).parameters
    with command_session(name) as spark:
        validate_output_dir(spark, output_dir, data_dir)
        result = (
            report(spark, data_dir, output_dir=f"{output_dir}/stored")
            if accepts_output_dir
            else report(spark, data_dir)
        )
        write_table(result, f"{output_dir}/result")
