"""Reports and status tables built from the run log."""

from pyspark.sql import DataFrame, SparkSession

from voxarch.jobs import merges
from voxarch.operators import run_log
from voxarch.plans.images import PREPROCESS_RECORDS_SQL
from voxarch.sources.scratch import resolve_output_dir
from voxarch.sources.tables import read_table

RECORDS_CTE = "records AS (SELECT DISTINCT * FROM run_log)"


def failure_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failures from both stages, with the time each file next succeeded in the same stage."""
    return run_log.failure_log(read_table(spark, data_dir, "run_log"))


FAILURE_LOG_SQL = f"""
WITH {RECORDS_CTE}
SELECT run_id, stage, file_path, error_message, logged_at,
       (SELECT min(s.logged_at) FROM records s
        WHERE s.status = 'SUCCESS' AND s.stage = f.stage AND s.file_path = f.file_path
          AND s.logged_at > f.logged_at) AS resolved_at
FROM records f WHERE status = 'FAILED'
"""


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's record counts between stages, including dropped and unexpected files."""
    return run_log.run_reconciliation(read_table(spark, data_dir, "run_log"))


RUN_RECONCILIATION_SQL = f"""
WITH {RECORDS_CTE},
marked AS (
    SELECT *, coalesce(stage = 'preprocess' AND status = 'SUCCESS', false) AS handed,
           bool_or(handed) OVER file AS was_handed, bool_or(stage = 'inference') OVER file AS was_inferred
    FROM records WINDOW file AS (PARTITION BY run_id, file_path)
)
SELECT run_id,
       count(*) FILTER (stage = 'preprocess') AS n_preprocess,
       count(*) FILTER (stage = 'preprocess' AND status = 'FAILED') AS n_preprocess_failed,
       count(*) FILTER (stage = 'inference') AS n_inference,
       count(*) FILTER (stage = 'inference' AND status = 'FAILED') AS n_inference_failed,
       count(*) FILTER (handed AND NOT was_inferred) AS n_dropped,
       count(*) FILTER (stage = 'inference' AND NOT was_handed) AS n_unexpected,
       min(logged_at) AS first_at, max(logged_at) AS last_at, n_dropped + n_unexpected = 0 AS balanced
FROM marked GROUP BY run_id
"""


def failure_cause_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each stage's failure causes by frequency, grouping messages that differ only in numbers."""
    return run_log.failure_cause_ranking(read_table(spark, data_dir, "run_log"))


FAILURE_CAUSE_RANKING_SQL = f"""
WITH {RECORDS_CTE}
SELECT stage, regexp_replace(split_part(coalesce(error_message, ''), chr(10), 1), '[0-9]+', '#', 'g') AS cause,
       count(*) AS n_failures, count(DISTINCT file_path) AS n_files, count(DISTINCT run_id) AS n_runs,
       max(logged_at) AS last_at, (rank() OVER (PARTITION BY stage ORDER BY count(*) DESC))::INT AS cause_rank
FROM records WHERE status = 'FAILED' GROUP BY stage, cause
"""


def distinct_files_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records and estimate distinct files per stage over the trailing 30 days, to measure reprocessing."""
    return run_log.distinct_files_estimate(read_table(spark, data_dir, "run_log"))


def file_status_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Upsert run records into the status table in arrival order, and return each file's current status per stage."""
    run_records = read_table(spark, data_dir, "run_log")
    output_path = resolve_output_dir(spark, data_dir, output_dir, "file-status")
    return merges.merge_in_arrival_order(
        run_records, merges.merge_file_status, output_path, n_batches
    )


FILE_STATUS_SQL = f"""
WITH {RECORDS_CTE}
SELECT file_path, stage, run_id, status, error_message, logged_at,
       count(*) OVER file AS n_attempts, count(*) FILTER (status = 'FAILED') OVER file AS n_failed
FROM records WINDOW file AS (PARTITION BY file_path, stage)
QUALIFY row_number() OVER (PARTITION BY file_path, stage ORDER BY logged_at DESC, run_id DESC) = 1
"""


def incremental_preprocess(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Preprocess only files that are new, changed or failed their last attempt, and upsert into a status table."""
    files = read_table(spark, data_dir, "raw_images")
    run_records = read_table(spark, data_dir, "run_log")
    output_path = resolve_output_dir(spark, data_dir, output_dir, "preprocess-status")
    return merges.preprocess_pending(files, run_records, output_path)


INCREMENTAL_PREPROCESS_SQL = f"""
SELECT fresh.file_path,
       CASE WHEN previous.logged_at IS NULL THEN 'NEW'
            WHEN modification_time > previous.logged_at THEN 'CHANGED'
            WHEN previous.status IS DISTINCT FROM 'SUCCESS' THEN 'RETRY' END AS reason,
       processed_info, fresh.status, fresh.error_message
FROM raw_images
JOIN ({PREPROCESS_RECORDS_SQL}) fresh ON fresh.file_path = path
LEFT JOIN ({FILE_STATUS_SQL}) previous ON previous.file_path = path AND stage = 'preprocess'
WHERE reason IS NOT NULL
"""
