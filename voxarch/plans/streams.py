"""Streaming jobs that process all available data in an archive's tables and then stop.

When rerun with the same ``output_dir``, each job resumes from its checkpoint and reads only new files. A backlog
is processed in micro-batches of about ``trigger_bytes``.
"""

from pyspark.sql import DataFrame, SparkSession

from voxarch.operators.assets import study_readiness
from voxarch.operators.poses import edit_sessions
from voxarch.plans.jaws import POSES_CTE
from voxarch.plans.runs import RECORDS_CTE
from voxarch.plans.storage import ASSETS_CTE
from voxarch.records import INFERENCE_SCHEMA
from voxarch.sources.json_lines import scan_stage_json
from voxarch.sources.scratch import resolve_output_dir
from voxarch.sources.tables import TRIGGER_BYTES, read_table, stream_table
from voxarch.streaming import monitors
from voxarch.streaming.images import start_image_inference


def stream_image_inference(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_bytes: int = TRIGGER_BYTES,
) -> DataFrame:
    """Run preprocessing and inference on image files as they arrive, processing each file exactly once."""
    output_path = resolve_output_dir(spark, data_dir, output_dir, "image-stream")
    start_image_inference(
        stream_table(spark, data_dir, "raw_images", trigger_bytes), output_path
    ).awaitTermination()
    return scan_stage_json(spark, f"{output_path}/results", INFERENCE_SCHEMA)


def stream_latest_pose(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_bytes: int = TRIGGER_BYTES,
) -> DataFrame:
    """Maintain each jaw's current pose from the stream of pose edits."""
    edits = stream_table(spark, data_dir, "pose_edits", trigger_bytes)
    output_path = resolve_output_dir(spark, data_dir, output_dir, "live-poses")
    return monitors.track_poses(edits, output_path).final()


STREAM_LATEST_POSE_SQL = f"WITH {POSES_CTE} SELECT * FROM poses"


def stream_edit_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_bytes: int = TRIGGER_BYTES,
) -> DataFrame:
    """Group each patient's pose edits into sessions to measure manual alignment effort."""
    edits = stream_table(spark, data_dir, "pose_edits", trigger_bytes)
    output_path = resolve_output_dir(spark, data_dir, output_dir, "edit-spans")
    return edit_sessions(monitors.track_edit_spans(edits, output_path).final())


STREAM_EDIT_SESSIONS_SQL = f"""
WITH {POSES_CTE},
paused AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY patient_id ORDER BY ts) + INTERVAL 30 MINUTE AS fresh FROM edits
), sittings AS (
    SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY patient_id ORDER BY ts) AS sitting FROM paused
)
SELECT patient_id, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (jaw = 'lower') AS n_lower, count(*) FILTER (jaw = 'upper') AS n_upper
FROM sittings GROUP BY patient_id, sitting
"""


def stream_failure_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_bytes: int = TRIGGER_BYTES,
) -> DataFrame:
    """Compute each stage's hourly failure rate from the stream of run records."""
    run_records = stream_table(spark, data_dir, "run_log", trigger_bytes)
    output_path = resolve_output_dir(spark, data_dir, output_dir, "failure-rates")
    return monitors.track_failure_rates(run_records, output_path).final()


STREAM_FAILURE_WINDOWS_SQL = f"""
WITH {RECORDS_CTE}
SELECT stage, date_trunc('hour', logged_at) AS window_start, count(*) AS n_records,
       count(*) FILTER (status = 'FAILED') AS n_failed,
       count(*) FILTER (coalesce(status, '') NOT IN ('SUCCESS', 'FAILED')) AS n_odd,
       n_failed / n_records AS failure_rate
FROM records GROUP BY stage, window_start
"""


def stream_stage_handoff(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_bytes: int = TRIGGER_BYTES,
) -> DataFrame:
    """Return each preprocessed file with its inference record and wait time, or nulls if it has no result yet."""
    run_records = stream_table(spark, data_dir, "run_log", trigger_bytes)
    output_path = resolve_output_dir(spark, data_dir, output_dir, "handoffs")
    return monitors.track_handoffs(run_records, output_path).final()


STREAM_STAGE_HANDOFF_SQL = f"""
WITH {RECORDS_CTE}
SELECT p.run_id, p.file_path, p.logged_at AS preprocessed_at, i.logged_at AS inferred_at,
       i.status AS inference_status, date_diff('microsecond', p.logged_at, i.logged_at) / 1e6 AS wait_seconds
FROM records p
LEFT JOIN records i ON i.run_id = p.run_id AND i.file_path = p.file_path AND i.stage = 'inference'
WHERE p.stage = 'preprocess' AND p.status = 'SUCCESS'
"""


def stream_study_readiness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger_bytes: int = TRIGGER_BYTES,
) -> DataFrame:
    """Track the stream of uploads and report when all three of each patient's files became available."""
    listing = stream_table(spark, data_dir, "object_listing", trigger_bytes)
    patients = read_table(spark, data_dir, "patients")
    output_path = resolve_output_dir(spark, data_dir, output_dir, "readiness")
    return study_readiness(
        monitors.track_arrivals(listing, patients, output_path).final()
    )


STREAM_STUDY_READINESS_SQL = f"""
WITH {ASSETS_CTE},
arrivals AS (
    SELECT patient_id, asset, min(modified_at) AS arrived
    FROM assets JOIN object_listing USING (bucket_name, object_key) GROUP BY ALL
)
SELECT patient_id, count(*)::INT AS n_assets, min(arrived) AS first_at,
       if(n_assets = 3, max(arrived), NULL) AS ready_at
FROM arrivals GROUP BY patient_id
"""
