"""Streaming preprocessing and inference for incoming image files."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from voxarch.operators.stages import (
    filter_failed,
    filter_successful,
    infer_records,
    preprocess_files,
)
from voxarch.sources.json_lines import sink_json_overwrite
from voxarch.streaming.publishing import build_checkpointed_writer


def start_image_inference(
    files: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
    *,
    process: Callable[[bytes], str] | None = None,
    model: Callable[[str | None], str] | None = None,
) -> StreamingQuery:
    """Append results to ``{output_dir}/results`` and preprocessing failures to ``{output_dir}/failures``.

    Each file is read once for both outputs. Each micro-batch writes its own partition in each output and
    overwrites it if replayed after a restart, so every file is recorded exactly once.
    """

    def write_batch(records: DataFrame, batch_id: int) -> None:
        records.persist()
        try:
            results = infer_records(filter_successful(records), model)
            sink_json_overwrite(results, f"{output_dir}/results/batch={batch_id}")
            sink_json_overwrite(
                filter_failed(records), f"{output_dir}/failures/batch={batch_id}"
            )
        finally:
            records.unpersist()

    writer = build_checkpointed_writer(
        preprocess_files(files, process), f"{output_dir}/checkpoint", trigger_interval
    )
    return writer.foreachBatch(write_batch).start()
