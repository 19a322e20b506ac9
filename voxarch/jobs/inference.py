"""Inference job (stage two): write a JSON inference record for each successfully preprocessed record."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from voxarch.jobs.command import parse_arguments, command_session, publish_records
from voxarch.operators.stages import filter_successful, infer_records
from voxarch.records import PREPROCESS_SCHEMA
from voxarch.sources.filesystem import validate_output_dir
from voxarch.sources.json_lines import scan_stage_json


def inference_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    model: Callable[[str | None], str] | None = None,
) -> DataFrame:
    """Overwrite ``output_dir`` with an inference result for each ``SUCCESS`` record in ``input_dir``.

    ``model`` maps a record's ``processed_info`` to its result. If it raises, the error is logged and
    the record is marked as failed. Input with no usable records produces an empty output.
    """
    validate_output_dir(spark, output_dir, input_dir)
    records = filter_successful(scan_stage_json(spark, input_dir, PREPROCESS_SCHEMA))
    return publish_records(infer_records(records, model), output_dir)


def main(argv: Sequence[str] | None = None) -> None:
    dirs = parse_arguments("inference", argv, "input_dir", "output_dir")
    with command_session("inference") as spark:
        inference_job(spark, *dirs)


if __name__ == "__main__":
    main()
