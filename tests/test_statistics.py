"""Tests that compare approximate sketches and iterative algorithms with exact reference calculations."""

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import read_rows, make_slab_rows, write_archive
from tests.compare import assert_rows_equal, run_sql
from voxarch.operators import poses, run_log
from voxarch.operators import sites as site_operators
from voxarch.operators.joins import salted_join
from voxarch.operators.ranking import rank_descending
from voxarch.operators.sites import site_intensity_quantiles
from voxarch.plans import jaws, runs, sites
from voxarch.sources.scratch import checkpoint
from voxarch.sources.tables import read_table


def expected_levels(data_dir: str) -> list[tuple]:
    rows = []
    for site, values in brute_force.load_site_values(data_dir).items():
        centroids = [-1000, 0, 800, 1600]
        for _ in range(10):
            labels = np.abs(values[:, None] - centroids).argmin(axis=1)
            centroids = [
                values[labels == n].mean() if n in labels else previous
                for n, previous in enumerate(centroids)
            ]
        rows += [
            (site, n, centroid, (labels == n).sum())
            for n, centroid in enumerate(centroids)
        ]
    return rows


def test_tissue_levels_match_k_means_on_all_voxels(spark, archive):
    assert_rows_equal(
        sites.site_tissue_levels(spark, archive), expected_levels(archive)
    )


def test_tissue_levels_assign_ties_to_lower_level_with_broadcasts_disabled(
    spark, tmp_path, no_broadcasts
):
    data_dir = write_archive(
        tmp_path,
        volume_slabs=make_slab_rows("p", np.array([[[-500.0, 1200.0]]])),
        patients=[],
    )
    expected = [
        (None, 0, -500, 1),
        (None, 1, 0, 0),
        (None, 2, 1200, 1),
        (None, 3, 1600, 0),
    ]
    assert_rows_equal(sites.site_tissue_levels(spark, data_dir), expected)


def test_tissue_levels_are_exact_for_continuous_values_without_per_voxel_rows(
    spark, tmp_path, monkeypatch
):
    rng, checkpoints = np.random.default_rng(0), []
    volume = rng.choice([-1000, 40, 800, 1650], (50, 50, 80)) + rng.normal(
        0, 200, (50, 50, 80)
    )
    data_dir = write_archive(
        tmp_path, volume_slabs=make_slab_rows("p", volume), patients=[]
    )
    monkeypatch.setattr(
        site_operators,
        "checkpoint",
        lambda df: checkpoints.append(checkpoint(df)) or checkpoints[-1],
    )
    assert_rows_equal(
        sites.site_tissue_levels(spark, data_dir), expected_levels(data_dir)
    )
    assert (
        max(df.count() for df in checkpoints if "total" in df.columns)
        < volume.size / 20
    )


def test_ranks_use_exact_scores_within_and_across_buckets(spark):
    ranks = {1e300: 1, 2.0000002: 2, 2.0000001: 4, 2.0: 5, 0.0: 6, -3.0: 7}
    rows = [(None, score) for score in [*ranks, 2.0000002]] + [("other", 2.0)]
    ranked_df = rank_descending(
        spark.createDataFrame(rows, "site string, score double"),
        "site",
        "score",
        "place",
    )
    assert_rows_equal(
        ranked_df, [(site, score, 1 if site else ranks[score]) for site, score in rows]
    )


def test_quantiles_are_voxel_values_within_rank_error_bound(spark, archive):
    values = brute_force.load_site_values(archive)
    rows = sites.site_intensity_quantiles(spark, archive).collect()
    assert len(rows) == 7 * len(values)
    assert {row[:2] for row in rows} == {
        (site, pct) for site in values for pct in (1, 5, 25, 50, 75, 95, 99)
    }
    for site, pct, n_voxels, intensity in rows:
        assert n_voxels == len(values[site]) and intensity in values[site]
        assert (values[site] < intensity).mean() <= pct / 100 + 0.001
        assert (values[site] <= intensity).mean() >= pct / 100 - 0.001


def test_quantiles_are_accurate_at_high_cardinality_across_partitions(
    spark, empty_archive
):
    slabs_df = spark.range(40, numPartitions=20).selectExpr(
        "'p' AS patient_id",
        "int(id) AS k_start",
        "array(250, 200, 40) AS shape",
        "cast(sequence(id * 50000, id * 50000 + 49999) AS array<double>) AS voxels",
    )
    rows = site_intensity_quantiles(
        slabs_df, read_table(spark, empty_archive, "patients")
    ).collect()
    assert [row.n_voxels for row in rows] == [2_000_000] * 7
    assert [row.intensity for row in rows] == pytest.approx(
        [20_000 * row.pct for row in rows], abs=2000
    )


def test_histogram_bins_handle_negative_and_extreme_values(spark, tmp_path):
    volume = np.array([[[-64.5, -0.0, 63.9, 1e300]]])
    data_dir = write_archive(
        tmp_path, volume_slabs=make_slab_rows("p", volume), patients=[]
    )
    expected = [
        (None, -128, 1, 1, 0.25),
        (None, 0, 2, 1, 0.5),
        (None, 1e300, 1, 1, 0.25),
    ]
    assert_rows_equal(sites.site_intensity_histogram(spark, data_dir), expected)


def test_distinct_files_estimate_uses_trailing_30_day_window(spark, archive):
    log_rows = read_rows(archive, "run_log")
    records = {
        (row["stage"], row["logged_at"].date(), row["file_path"], row["run_id"])
        for row in log_rows
    }
    rows = runs.distinct_files_estimate(spark, archive).collect()
    assert sorted(row[:2] for row in rows) == sorted({record[:2] for record in records})
    for row in rows:
        start_date = row.log_date - timedelta(days=29)
        paths = [
            path
            for stage, day, path, _ in records
            if stage == row.stage and start_date <= day <= row.log_date
        ]
        assert row.n_records == len(paths)
        assert row.n_files == pytest.approx(len(set(paths)), rel=0.05, abs=2)


def test_distinct_files_estimate_is_accurate_at_high_cardinality(spark):
    log_df = spark.range(600_000).selectExpr(
        "id AS run_id",
        "'inference' AS stage",
        "string(id % 400000) AS file_path",
        "TIMESTAMP_NTZ '2025-03-01' + make_dt_interval(int(id div 200000)) AS logged_at",
    )
    estimates = [
        row.n_files
        for row in run_log.distinct_files_estimate(log_df).orderBy("log_date").collect()
    ]
    assert estimates == pytest.approx([200_000, 400_000, 400_000], rel=0.03)


def test_salted_join_distributes_skewed_key_and_preserves_rows(
    spark, no_broadcasts, set_conf
):
    skewed_df = spark.range(600_000).select(
        "id", F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id")).alias("key")
    )
    lookup_df = spark.range(0, 300_000).select(
        F.col("id").alias("key"), (F.col("id") + 1).alias("fact")
    )
    joined_df = salted_join(skewed_df, lookup_df, ["key"], ["id"], "left")
    is_mismatch = ~F.col("fact").eqNullSafe(
        F.when(F.col("key") < 300_000, F.col("key") + 1)
    )
    stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("n"), F.count_if(is_mismatch).alias("wrong")
    )
    # AQE would coalesce partitions this small, hiding how salting distributed the rows.
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    partition_stats = stats_df.collect()
    assert sum(row.n for row in partition_stats) == 600_000 and not any(
        row.wrong for row in partition_stats
    )
    assert max(row.n for row in partition_stats) < 150_000


def test_pose_history_splits_edits_with_same_timestamp_across_partitions(
    spark, tmp_path, monkeypatch
):
    timestamp, checkpoints = datetime(2025, 3, 1), []
    params = ["rz", *np.random.default_rng(0).choice(["tx", "ty", "rx"], 599).tolist()]
    edits = [
        (n, "p", "lower", param, n + 1.0, timestamp, timestamp)
        for n, param in enumerate(params)
    ]
    data_dir = write_archive(tmp_path, pose_edits=edits + edits[::7])
    monkeypatch.setattr(
        poses,
        "checkpoint",
        lambda df: checkpoints.append(checkpoint(df)) or checkpoints[-1],
    )
    history_df = poses.pose_history(
        read_table(spark, data_dir, "pose_edits"), n_ranges=6
    )
    assert_rows_equal(history_df, run_sql(jaws.POSE_HISTORY_SQL, data_dir))
    assert (
        max(
            n_edits for _, n_edits in checkpoints[0].groupBy("period").count().collect()
        )
        < 200
    )
