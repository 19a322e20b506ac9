"""Queries over the run log, which has one record per run, stage and file.

Redelivered records are counted only once. The log may be heavily skewed towards one run or file.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxarch.functions.timestamps import truncate_to_hour, period_index, seconds_between
from voxarch.operators.joins import broadcast_or_salted_join
from voxarch.operators.ranking import rank_descending
from voxarch.operators.stages import filter_failed, filter_successful
from voxarch.records import FAILED, INFERENCE_STAGE, PREPROCESS_STAGE, SUCCESS

RECORD_KEY = ["run_id", "stage", "file_path"]
FILE_KEY = ["file_path", "stage"]

# 2^14 registers give a standard error of 0.8%, and small counts are nearly exact.
SKETCH_BITS = 14


def failure_log(log: DataFrame, period_seconds: int = 60) -> DataFrame:
    """Return every failure with ``resolved_at``, the time of the next success for the same file and stage.

    Each file's history is partitioned by time period, so even a file that fails constantly is never sorted
    in a single task. One-row period summaries provide the earliest success across all later periods.
    """
    failures = filter_failed(log).select(*RECORD_KEY, "error_message", "logged_at")
    successes = filter_successful(log).select(
        *FILE_KEY, "logged_at", F.col("logged_at").alias("success_at")
    )
    failed_files = failures.select(*FILE_KEY).distinct()
    successes = broadcast_or_salted_join(
        successes, failed_files, FILE_KEY, spread_by=["logged_at"], how="left_semi"
    )
    timeline = failures.unionByName(successes, allowMissingColumns=True)
    timeline = timeline.withColumn(
        "period", period_index(F.col("logged_at"), period_seconds)
    )

    later_periods = (
        Window.partitionBy(*FILE_KEY)
        .orderBy(F.desc("period"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    periods = timeline.groupBy(*FILE_KEY, "period").agg(
        F.min("success_at").alias("first_success")
    )
    periods = periods.select(
        *FILE_KEY,
        "period",
        F.min("first_success").over(later_periods).alias("later_success"),
    )

    # Failures sort first on timestamp ties, so a failure's frame includes only strictly later successes.
    later_in_period = (
        Window.partitionBy(*FILE_KEY, "period")
        .orderBy(F.desc("logged_at"), F.asc_nulls_first("success_at"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.distinct()
        .join(periods, [*FILE_KEY, "period"])
        .withColumn(
            "resolved_at",
            F.coalesce(F.min("success_at").over(later_in_period), "later_success"),
        )
        .filter(F.col("success_at").isNull())
        .select(*failures.columns, "resolved_at")
    )


def run_reconciliation(log: DataFrame) -> DataFrame:
    """Count each run's files per stage, and those dropped or unexpectedly added between stages."""
    is_preprocess = F.col("stage") == PREPROCESS_STAGE
    is_inference = F.col("stage") == INFERENCE_STAGE
    succeeded = F.col("status").eqNullSafe(SUCCESS)
    failed = F.col("status").eqNullSafe(FAILED)
    files = log.groupBy("run_id", "file_path").agg(
        F.bool_or(is_preprocess).alias("preprocess"),
        F.bool_or(is_preprocess & failed).alias("preprocess_failed"),
        F.bool_or(is_inference).alias("inference"),
        F.bool_or(is_inference & failed).alias("inference_failed"),
        F.bool_or(is_preprocess & succeeded).alias("handed_over"),
        F.min("logged_at").alias("first_at"),
        F.max("logged_at").alias("last_at"),
    )
    flags = ("preprocess", "preprocess_failed", "inference", "inference_failed")
    runs = files.groupBy("run_id").agg(
        *[F.count_if(flag).alias(f"n_{flag}") for flag in flags],
        F.count_if(F.col("handed_over") & ~F.col("inference")).alias("n_dropped"),
        F.count_if(F.col("inference") & ~F.col("handed_over")).alias("n_unexpected"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )
    return runs.withColumn(
        "balanced", (F.col("n_dropped") == 0) & (F.col("n_unexpected") == 0)
    )


def failure_cause_ranking(log: DataFrame) -> DataFrame:
    """Rank each stage's failure causes by frequency. A cause is an error's first line with numbers masked."""
    first_line = F.substring_index(F.coalesce("error_message", F.lit("")), "\n", 1)
    cause = F.regexp_replace(first_line, "[0-9]+", "#").alias("cause")
    failures = filter_failed(log).select(*RECORD_KEY, "logged_at", cause).distinct()
    causes = failures.groupBy("stage", "cause").agg(
        F.count("*").alias("n_failures"),
        F.count_distinct("file_path").alias("n_files"),
        F.count_distinct("run_id").alias("n_runs"),
        F.max("logged_at").alias("last_at"),
    )
    return rank_descending(causes, "stage", "n_failures", "cause_rank")


def distinct_files_estimate(log: DataFrame, days: int = 30) -> DataFrame:
    """Count records and estimate distinct files over the trailing ``days``, per stage and active day.

    One HyperLogLog sketch is built per day. Only the sketches are replicated across the rolling windows.
    """
    records = log.select(
        *RECORD_KEY, F.col("logged_at").cast("date").alias("day")
    ).distinct()
    daily = records.groupBy("stage", "day").agg(
        F.count("*").alias("n_records"),
        # Hash the path first, because the sketch ignores empty strings.
        F.hll_sketch_agg(F.xxhash64("file_path"), SKETCH_BITS).alias("files"),
    )
    return (
        daily.withColumn(
            "log_date", F.explode(F.sequence("day", F.date_add("day", days - 1)))
        )
        .groupBy("stage", "log_date")
        .agg(
            F.sum("n_records").alias("n_records"),
            F.hll_sketch_estimate(F.hll_union_agg("files")).alias("n_files"),
            F.max("day").alias("last_active"),
        )
        .filter(F.col("last_active") == F.col("log_date"))
        .drop("last_active")
    )


def current_status(log: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Return the latest record with attempt and failure counts, per file, stage and any ``extra_group_cols``."""
    key = [*FILE_KEY, *extra_group_cols]
    fields = ["logged_at", "run_id", "status", "error_message"]
    return (
        log.select(*key, *fields)
        .distinct()
        .groupBy(*key)
        .agg(
            F.max(F.struct(*fields)).alias("last"),
            F.count("*").alias("n_attempts"),
            F.count_if(F.col("status") == FAILED).alias("n_failed"),
        )
        .select(
            *key,
            "last.run_id",
            "last.status",
            "last.error_message",
            "last.logged_at",
            "n_attempts",
            "n_failed",
        )
    )


def pending_files(files: DataFrame, latest_records: DataFrame) -> DataFrame:
    """Return the files that need preprocessing, as ``(file_path, reason, logged_at)``.

    The reason is ``NEW``, ``CHANGED`` or ``RETRY``. ``logged_at`` is the high-water mark for the file's
    next record: the later of its last log time and its modification time.
    """
    reason = (
        F.when(F.col("logged_at").isNull(), "NEW")
        .when(F.col("modification_time") > F.col("logged_at"), "CHANGED")
        .when(~F.col("status").eqNullSafe(SUCCESS), "RETRY")
    )
    return (
        files.select(F.col("path").alias("file_path"), "modification_time")
        .join(latest_records, "file_path", "left")
        .select(
            "file_path",
            reason.alias("reason"),
            F.greatest("logged_at", "modification_time").alias("logged_at"),
        )
        .filter(F.col("reason").isNotNull())
    )


def hourly_failures(log: DataFrame) -> DataFrame:
    """Count records, failures and unrecognised statuses per stage and clock hour. Supports streaming."""
    status = F.col("status")
    return (
        log.dropDuplicates(RECORD_KEY)
        .groupBy("stage", truncate_to_hour(F.col("logged_at")).alias("window_start"))
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(status == FAILED).alias("n_failed"),
            F.count_if(status.isNull() | ~status.isin(SUCCESS, FAILED)).alias("n_odd"),
        )
        .withColumn("failure_rate", F.col("n_failed") / F.col("n_records"))
    )


def match_stage_records(log: DataFrame) -> DataFrame:
    """Match each preprocessed file to its inference record from the same run, if any. Supports streaming.

    Uses an aggregation so a stream can emit an unmatched file immediately and update the row whenever
    its inference record arrives. A stream-stream outer join would require a watermark and time bound.
    """
    is_preprocessed = (F.col("stage") == PREPROCESS_STAGE) & (
        F.col("status") == SUCCESS
    )
    is_inference = F.col("stage") == INFERENCE_STAGE
    wait_seconds = seconds_between(F.col("preprocessed_at"), F.col("inferred_at"))
    return (
        log.filter(is_preprocessed | is_inference)
        .groupBy("run_id", "file_path")
        .agg(
            F.max(F.when(is_preprocessed, F.col("logged_at"))).alias("preprocessed_at"),
            F.max(F.when(is_inference, F.col("logged_at"))).alias("inferred_at"),
            F.max(F.when(is_inference, F.col("status"))).alias("inference_status"),
        )
        .filter(F.col("preprocessed_at").isNotNull())
        .withColumn("wait_seconds", wait_seconds.cast("double"))
    )
