"""Incremental batch merges into persisted tables.

Every merge is idempotent and order-independent, so recovering from an interruption only requires rerunning
the unfinished batch.
"""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampNTZType

from voxarch.functions.timestamps import from_epoch, period_index
from voxarch.operators.joins import broadcast_or_salted_join, fits_broadcast
from voxarch.operators.poses import SETTING_KEY, latest_settings, split_edits
from voxarch.operators.run_log import FILE_KEY, current_status, pending_files
from voxarch.operators.stages import preprocess_files
from voxarch.records import PREPROCESS_STAGE, PREPROCESS_SCHEMA
from voxarch.sources import filesystem
from voxarch.sources.keyed_table import KeyedTable
from voxarch.sources.scratch import checkpoint

MergeFunction = Callable[[DataFrame, str], DataFrame]

# The run record history is partitioned by week of arrival.
HISTORY_PERIOD_SECONDS = 7 * 24 * 3600

_PROGRESS_SCHEMA = StructType().add("file", "string").add("merged_before", "long")
_PREPROCESS_STATUS_SCHEMA = StructType(
    [*PREPROCESS_SCHEMA, StructField("logged_at", TimestampNTZType())]
)


def merge_in_arrival_order(
    df: DataFrame, merge_fn: MergeFunction, folder: str, n_batches: int
) -> DataFrame:
    """Apply ``merge_fn`` to roughly equal-sized batches in ``received_at`` order and return the result.

    After each batch, ``{folder}/progress`` stores an exclusive high-water mark in epoch seconds for each input file.
    Later calls, after an interruption or with more files, process only the remaining rows. A new or rewritten file
    is merged in full, however early its rows arrived. ``df`` must come directly from a file scan.
    """
    spark = df.sparkSession
    received_at = F.col("received_at")
    progress = KeyedTable(spark, f"{folder}/progress", _PROGRESS_SCHEMA, ["file"])
    modified_at = F.unix_micros("_metadata.file_modification_time")
    pending = df.withColumn(
        "file",
        F.concat_ws(" ", "_metadata.file_path", "_metadata.file_size", modified_at),
    )
    epoch_second = period_index(received_at, 1)
    if progress.exists():
        pending = broadcast_or_salted_join(
            pending, progress.read(), ["file"], spread_by=["received_at"], how="left"
        )
        pending = pending.filter(
            F.col("merged_before").isNull() | (epoch_second >= F.col("merged_before"))
        )

    quantiles = [n / n_batches for n in range(1, n_batches + 1)]
    # One rollup computes each file's arrival time range and, in the grand total row, the batch boundaries.
    arrival_stats = checkpoint(
        pending.withColumn("second", epoch_second)
        .rollup("file")
        .agg(
            F.min(received_at).alias("earliest"),
            F.max(received_at).alias("latest"),
            F.min("second").alias("first"),
            F.percentile_approx("second", quantiles, 100).alias("lasts"),
        )
    )
    is_total = F.col("file").isNull()
    total_row = arrival_stats.filter(is_total).select("first", "lasts").first()
    if total_row is None or total_row.first is None:
        return merge_fn(df.limit(0), folder)
    min_second, upper_bounds = total_row
    for start, end in pairwise(
        [min_second - 1, *sorted({bound + 1 for bound in upper_bounds})]
    ):
        since, until = from_epoch(start), from_epoch(end)
        merged = merge_fn(
            pending.filter((received_at >= since) & (received_at < until)).select(
                *df.columns
            ),
            folder,
        )
        batch_files = arrival_stats.filter(
            ~is_total & (F.col("latest") >= since) & (F.col("earliest") < until)
        )
        progress.upsert(
            batch_files.select("file", F.lit(end).cast("long").alias("merged_before"))
        )
    return merged


def merge_file_status(records: DataFrame, folder: str) -> DataFrame:
    """Merge run records into ``{folder}/status``, which holds one row per file and stage, and return its rows.

    A record may be redelivered in any later batch, so attempt counts cannot simply be summed. Duplicates share the
    original's ``received_at``, so records are stored in ``{folder}/history`` partitioned by week of arrival, and each
    status row keeps per-week counts. A batch reads and re-aggregates only the affected weeks.
    """
    spark = records.sparkSession
    history_dir = f"{folder}/history"
    incoming = records.withColumn(
        "week", period_index(F.col("received_at"), HISTORY_PERIOD_SECONDS)
    )
    affected_weeks = [row.week for row in incoming.select("week").distinct().collect()]

    def read_history() -> DataFrame:
        history = spark.read.schema(incoming.schema).parquet(
            filesystem.escape_glob(history_dir)
        )
        return history.filter(F.col("week").isin(affected_weeks))

    new_records = incoming.distinct()
    if filesystem.exists(spark, history_dir):
        new_records = new_records.join(
            read_history(), ["run_id", *FILE_KEY], "left_anti"
        )
    new_records.hint("rebalance", "week").write.mode("append").partitionBy(
        "week"
    ).parquet(history_dir)

    keys = checkpoint(records.select(*FILE_KEY).distinct())
    can_broadcast = fits_broadcast(keys)
    affected_records = broadcast_or_salted_join(
        read_history(),
        keys,
        FILE_KEY,
        spread_by=["run_id"],
        how="left_semi",
        fits=can_broadcast,
    )
    weekly_status = current_status(affected_records, "week")
    table = KeyedTable(
        spark,
        f"{folder}/status",
        _aggregate_weekly_status(weekly_status).schema,
        FILE_KEY,
    )
    existing = (
        table.lookup(keys, can_broadcast)
        .drop("n_attempts", "n_failed")
        .select("*", F.inline("weeks"))
        .drop("weeks")
    )
    table.upsert(_aggregate_weekly_status(weekly_status.unionByName(existing)))
    return table.read().drop("weeks")


def _aggregate_weekly_status(df: DataFrame) -> DataFrame:
    """Aggregate weekly rows into status rows. Weekly counts never decrease, so the maximum is the latest value."""
    count_cols = ["n_attempts", "n_failed"]
    latest = F.struct("logged_at", "run_id", "status", "error_message")
    per_week = df.groupBy(*FILE_KEY, "week").agg(
        F.max(latest).alias("last"), *[F.max(c).alias(c) for c in count_cols]
    )
    per_file = per_week.groupBy(*FILE_KEY).agg(
        F.max("last").alias("last"),
        *[F.sum(c).alias(c) for c in count_cols],
        F.collect_list(F.struct("week", *count_cols)).alias("weeks"),
    )
    latest_cols = ["last.run_id", "last.status", "last.error_message", "last.logged_at"]
    return per_file.select(*FILE_KEY, *latest_cols, *count_cols, "weeks")


def merge_pose_edits(edits: DataFrame, folder: str) -> DataFrame:
    """Upsert slider edits into ``{folder}/settings`` and write invalid edits to ``{folder}/quarantine``."""
    spark = edits.sparkSession
    updates, rejected = split_edits(edits)
    KeyedTable(spark, f"{folder}/quarantine", rejected.schema, ["edit_id"]).upsert(
        rejected
    )

    table = KeyedTable(spark, f"{folder}/settings", updates.schema, SETTING_KEY)
    if table.exists():
        keys = updates.select(*SETTING_KEY)
        updates = latest_settings(
            updates.unionByName(table.lookup(keys, fits_broadcast(keys)))
        )
    table.upsert(updates)
    return table.read()


def preprocess_pending(
    files: DataFrame,
    run_log: DataFrame,
    status_dir: str,
    process: Callable[[bytes], str] | None = None,
) -> DataFrame:
    """Preprocess new, changed and failed files, upsert their records and return them with the reason each was pending.

    The first call initializes the table in ``status_dir`` from each file's latest record in the run log.
    """
    table = preprocess_status_table(files.sparkSession, status_dir)
    if not table.exists():
        latest_records = current_status(
            run_log.filter(F.col("stage") == PREPROCESS_STAGE)
        )
        table.upsert(
            latest_records.withColumn("processed_info", F.lit(None).cast("string"))
        )

    pending = checkpoint(pending_files(files, table.read()))
    # Compute sizes before the join so the placeholder processor, which needs only sizes, never shuffles file contents.
    sized_files = files.withColumn("n_bytes", F.octet_length("content"))
    files_to_process = broadcast_or_salted_join(
        sized_files, pending.select(F.col("file_path").alias("path")), ["path"]
    )
    records = checkpoint(
        preprocess_files(files_to_process, process, size_col="n_bytes").join(
            pending, "file_path"
        )
    )
    table.upsert(records)
    return records.select(
        "file_path", "reason", "processed_info", "status", "error_message"
    )


def preprocess_status_table(spark: SparkSession, status_dir: str) -> KeyedTable:
    """Return the status table maintained by :func:`preprocess_pending`."""
    return KeyedTable(spark, status_dir, _PREPROCESS_STATUS_SCHEMA, ["file_path"])
