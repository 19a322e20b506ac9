"""Shared CLI helpers for parsing arguments, managing the Spark session and publishing stage records."""

import logging
import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from voxarch.records import FAILED
from voxarch.session import build_session
from voxarch.sources.json_lines import scan_stage_json, sink_json_overwrite

logger = logging.getLogger(__name__)


def parse_arguments(
    command: str, argv: Sequence[str] | None, *arg_names: str
) -> Sequence[str]:
    """Return the positional arguments. If the count is wrong, print the usage and exit with status 1."""
    args = sys.argv[1:] if argv is None else argv
    if len(args) != len(arg_names):
        print(
            f"usage: {command}", *(f"<{name}>" for name in arg_names), file=sys.stderr
        )
        raise SystemExit(1)
    return args


@contextmanager
def command_session(command: str) -> Iterator[SparkSession]:
    """Yield the active Spark session if there is one, or a new session that is stopped on exit."""
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        yield active_session
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("voxarch").setLevel(logging.INFO)
    with build_session(f"voxarch {command}") as spark:
        yield spark


def publish_records(records: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``output_dir`` with a stage's records and read them back.

    Record and failure counts are observed during the write and logged. Individual failures are in the executor logs.
    """
    observation = Observation()
    n_failed = F.count_if(F.col("status") == FAILED).alias("n_failed")
    sink_json_overwrite(
        records.observe(observation, F.count("*").alias("n_records"), n_failed),
        output_dir,
    )
    logger.info(
        "wrote %(n_records)d records, %(n_failed)d of them failures", observation.get
    )
    return scan_stage_json(records.sparkSession, output_dir, records.schema)
