"""Ranking within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxarch.operators.joins import broadcast_or_salted_join, salted_join
from voxarch.sources.scratch import checkpoint


def with_sum_above_score(
    df: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    amount: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the sum of ``amount`` over the group's higher-scoring rows. Scores must be distinct.

    To avoid sorting a whole group, scores are bucketed into logarithmic bands about 0.1% wide. Each band is sorted
    by exact score, and only the band totals are accumulated across the group. Null keys form a regular group.
    """
    band = F.floor(F.signum(score_col) * F.log1p(F.abs(score_col)) * 1000)
    banded = checkpoint(
        df.withColumn("_band", F.struct(*group_cols, band.alias("number")))
    )
    group_window = Window.partitionBy(
        *[f"_band.{column}" for column in group_cols]
    ).orderBy(F.desc("_band.number"))
    totals = banded.groupBy("_band").agg(F.sum(amount).alias("total"))
    totals = totals.select(
        "_band", (F.sum("total").over(group_window) - F.col("total")).alias(output_col)
    )
    sum_in_band = (
        F.sum(amount).over(Window.partitionBy("_band").orderBy(F.desc(score_col)))
        - amount
    )
    return (
        broadcast_or_salted_join(banded, totals, ["_band"])
        .withColumn(output_col, F.col(output_col) + sum_in_band)
        .drop("_band")
    )


def rank_descending(
    df: DataFrame, group_col: str, score_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``: one plus the count of the group's higher-scoring rows. Ties are aggregated, not sorted."""
    score_counts = with_sum_above_score(
        df.groupBy(group_col, score_col).count(),
        [group_col],
        score_col,
        F.col("count"),
        output_col,
    )
    join_key = F.struct(group_col, score_col).alias("_level")
    ranks = score_counts.select(
        join_key, (F.col(output_col) + 1).cast("int").alias(output_col)
    )
    return salted_join(df.select("*", join_key), ranks, ["_level"], df.columns).drop(
        "_level"
    )
