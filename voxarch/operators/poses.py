"""Derive jaw poses from slider edits. Each edit sets one parameter to an absolute value (last write wins).

Edits are ordered by ``(ts, edit_id)``, never by arrival time. The data may be heavily skewed towards one jaw.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxarch.functions.numeric import all_of, is_finite
from voxarch.functions.rigid import POSE_PARAMS
from voxarch.functions.timestamps import period_index, seconds_between
from voxarch.sources.scratch import checkpoint

JAWS = ("lower", "upper")
JAW_KEY = ["patient_id", "jaw"]
SETTING_KEY = [*JAW_KEY, "param"]

SESSION_GAP_SECONDS = 30 * 60


def _validation_rules() -> dict[str, Column]:
    """Return the conditions a valid edit must satisfy, keyed by rejection reason."""
    return {
        "NO_PATIENT": F.col("patient_id").isNotNull(),
        "UNKNOWN_JAW": F.col("jaw").isin(*JAWS),
        "UNKNOWN_PARAM": F.col("param").isin(*POSE_PARAMS),
        "VALUE_NOT_FINITE": is_finite(F.col("new_value")),
    }


def filter_valid_edits(edits: DataFrame) -> DataFrame:
    """Return the edits that pass every validation rule. Slider ranges are not enforced."""
    return edits.filter(all_of(_validation_rules().values()))


def filter_rejected_edits(edits: DataFrame) -> DataFrame:
    """Return the invalid edits, with the first failed rule as ``reason``."""
    reason = F.coalesce(
        *[
            F.when(~rule.eqNullSafe(True), name)
            for name, rule in _validation_rules().items()
        ]
    )
    return edits.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def _last_edit(param: str | None = None) -> Column:
    """Build an aggregate for a group's latest edit, optionally for one parameter. Unaffected by duplicates."""
    edit = F.struct("ts", "edit_id", "new_value")
    return F.max(edit if param is None else F.when(F.col("param") == param, edit))


def latest_settings(edits: DataFrame) -> DataFrame:
    """Return the latest valid edit per slider, as ``(patient_id, jaw, param, new_value, ts, edit_id)``."""
    latest = (
        filter_valid_edits(edits).groupBy(*SETTING_KEY).agg(_last_edit().alias("last"))
    )
    return latest.select(*SETTING_KEY, "last.new_value", "last.ts", "last.edit_id")


def split_edits(edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return :func:`latest_settings` and the deduplicated result of :func:`filter_rejected_edits`.

    Both come from one checkpointed aggregation, so downstream actions do not rescan the edits.
    """
    is_valid = all_of(_validation_rules().values()).eqNullSafe(True)
    # Group each invalid edit only with its exact duplicates, so it neither overrides nor is overridden.
    invalid_edit = F.when(~is_valid, F.struct(*edits.columns)).alias("unusable")
    groups = checkpoint(
        edits.groupBy(*SETTING_KEY, invalid_edit).agg(_last_edit().alias("last"))
    )
    rejected = filter_rejected_edits(
        groups.filter(F.col("unusable").isNotNull()).select("unusable.*")
    )
    return (
        filter_valid_edits(
            groups.select(*SETTING_KEY, "last.new_value", "last.ts", "last.edit_id")
        ),
        rejected,
    )


def latest_pose(edits: DataFrame) -> DataFrame:
    """Return each edited jaw's six pose parameters (0 if never set) and ``updated_at``. Supports streaming."""
    values = [
        F.coalesce(_last_edit(param)["new_value"], F.lit(0.0)).alias(param)
        for param in POSE_PARAMS
    ]
    return (
        filter_valid_edits(edits)
        .groupBy(*JAW_KEY)
        .agg(*values, F.max("ts").alias("updated_at"))
    )


def pose_history(edits: DataFrame, n_ranges: int | None = None) -> DataFrame:
    """Return the jaw's full pose after every edit, valid from that edit until the next (SCD Type 2).

    Edits are range-partitioned into roughly equal parts, so even a burst with a single timestamp is spread
    across tasks. A jaw's edits within one partition form a *period*, and periods are replayed in parallel.
    A one-row summary per period provides the starting pose for later periods and the final ``valid_to`` for
    the previous one. ``n_ranges`` does not affect the result, and is chosen by Spark by default.
    """
    period_key = [*JAW_KEY, "period"]
    sort_cols = [*JAW_KEY, "ts", "edit_id"]
    edits = filter_valid_edits(edits).select(*sort_cols, "param", "new_value")
    partitioned = (
        edits.repartitionByRange(n_ranges, *sort_cols)
        if n_ranges
        else edits.repartitionByRange(*sort_cols)
    )
    # Range boundaries are sampled, so checkpoint to give both sides of the join the same periods.
    edits = checkpoint(
        partitioned.distinct().withColumn("period", F.spark_partition_id())
    )

    periods = edits.groupBy(*period_key).agg(
        F.min("ts").alias("first_ts"),
        *[_last_edit(param)["new_value"].alias(param) for param in POSE_PARAMS],
    )
    jaw_window = Window.partitionBy(*JAW_KEY).orderBy("period")
    preceding_window = jaw_window.rowsBetween(Window.unboundedPreceding, -1)
    boundaries = periods.select(
        *period_key,
        F.lead("first_ts").over(jaw_window).alias("next_ts"),
        *[
            F.last(param, ignorenulls=True)
            .over(preceding_window)
            .alias(f"start_{param}")
            for param in POSE_PARAMS
        ],
    )

    period_window = Window.partitionBy(*period_key).orderBy("ts", "edit_id")
    running_window = period_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def forward_fill(param: str) -> Column:
        last_value = F.last(
            F.when(F.col("param") == param, F.col("new_value")), ignorenulls=True
        ).over(running_window)
        return F.coalesce(last_value, f"start_{param}", F.lit(0.0)).alias(param)

    return edits.join(boundaries, period_key).select(
        "edit_id",
        *JAW_KEY,
        F.col("ts").alias("valid_from"),
        F.coalesce(F.lead("ts").over(period_window), "next_ts").alias("valid_to"),
        *map(forward_fill, POSE_PARAMS),
    )


def edit_spans(edits: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Aggregate each patient's edits into tumbling windows of ``gap_seconds``. Supports streaming.

    Edits in one window always share a session, so :func:`edit_sessions` needs only these aggregates.
    """
    return (
        filter_valid_edits(edits)
        .dropDuplicates(["edit_id"])
        .groupBy("patient_id", period_index(F.col("ts"), gap_seconds).alias("period"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            *[F.count_if(F.col("jaw") == jaw).alias(f"n_{jaw}") for jaw in JAWS],
        )
    )


def edit_sessions(
    spans: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Sessionize the output of :func:`edit_spans`. Inactivity longer than ``gap_seconds`` starts a new session."""
    patient_window = Window.partitionBy("patient_id").orderBy("period")
    idle_seconds = seconds_between(
        F.lag("last_ts").over(patient_window), F.col("first_ts")
    )
    return (
        spans.withColumn("after_pause", idle_seconds > gap_seconds)
        .withColumn("session", F.count_if("after_pause").over(patient_window))
        .groupBy("patient_id", "session")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            *[F.sum(f"n_{jaw}").alias(f"n_{jaw}") for jaw in JAWS],
        )
        .drop("session")
    )
