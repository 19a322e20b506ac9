"""Live tables built from the streams of slider edits, run log records and uploads.

Each uses the same operator as its batch counterpart. Rows can arrive days late and must all be included,
so there are no watermarks. Poses and arrivals keep one state row per jaw or object. Monitors that
compute counts must also keep every record's key in state to avoid double-counting duplicates.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from voxarch.operators.assets import asset_arrivals, patient_asset_paths
from voxarch.operators.poses import JAW_KEY, edit_spans, latest_pose
from voxarch.operators.run_log import hourly_failures, match_stage_records
from voxarch.streaming.publishing import LiveTable, publish_changes


def track_poses(
    edits: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> LiveTable:
    """Track the current pose of each jaw."""
    return publish_changes(latest_pose(edits), JAW_KEY, output_dir, trigger_interval)


def track_edit_spans(
    edits: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> LiveTable:
    """Track edit activity per patient and 30-minute window. Apply ``edit_sessions`` to sessionize the table.

    Storing spans means that a late edit that merges two sessions updates one row with no retractions,
    and that a very active patient is spread across many state keys.
    """
    return publish_changes(
        edit_spans(_deduplicate_within_batches(edits)),
        ["patient_id", "period"],
        output_dir,
        trigger_interval,
    )


def track_failure_rates(
    log: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> LiveTable:
    """Track the hourly failure rate of each stage."""
    return publish_changes(
        hourly_failures(_deduplicate_within_batches(log)),
        ["stage", "window_start"],
        output_dir,
        trigger_interval,
    )


def track_handoffs(
    log: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> LiveTable:
    """Track each preprocessed file and its latency from preprocessing to inference."""
    return publish_changes(
        match_stage_records(log), ["run_id", "file_path"], output_dir, trigger_interval
    )


def track_arrivals(
    listing: DataFrame,
    patients: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Track when each patient's assets were uploaded. Apply ``study_readiness`` to get the status of each study."""
    arrivals = asset_arrivals(patient_asset_paths(patients), listing)
    return publish_changes(
        arrivals, ["patient_id", "asset"], output_dir, trigger_interval
    )


def _deduplicate_within_batches(stream: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Streaming ``dropDuplicates`` has no map-side step, so every copy of a heavily duplicated row would go to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate, stream.schema)
