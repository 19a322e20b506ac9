"""Tests for the ML models: held-out accuracy, patient-level label leakage and model persistence."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import make_mesh_row, read_rows, make_slab_rows, write_archive
from tests.compare import assert_rows_equal
from voxarch.learning.classifier import Classifier
from voxarch.learning.findings import score_findings
from voxarch.learning.jaw_sides import extract_shape_features
from voxarch.learning.tissues import segment_volumes
from voxarch.plans import models
from voxarch.sources.tables import read_meshes, read_slabs


def compute_roc_auc(scores) -> float:
    positive_scores, negative_scores = (
        np.array([row.probability for row in scores if row.finding is label])
        for label in (True, False)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_cross_fit_prevents_patient_label_leakage(spark):
    classifier = Classifier("label", (False, True), ("x",), regularization=0.01)
    df = spark.range(200).selectExpr(
        "string(id % 20) AS patient_id", "sin(id) AS x", "x + cos(7 * id) > 0 AS label"
    )
    is_target_patient = F.col("patient_id") == "3"
    flipped_df = df.withColumn("label", F.col("label") != is_target_patient)

    def fit_predict(train_df):
        return df.select(
            "patient_id",
            "x",
            classifier.probability(classifier.cross_fit(train_df), True).alias("p"),
        )

    baseline_scores_df = fit_predict(df)
    flipped_scores_df = fit_predict(flipped_df)
    assert_rows_equal(
        flipped_scores_df.filter(is_target_patient),
        baseline_scores_df.filter(is_target_patient),
    )
    with pytest.raises(AssertionError):
        assert_rows_equal(flipped_scores_df, baseline_scores_df, tolerance=1e-3)


def test_finding_classifier_meets_auc_threshold_held_out_and_with_saved_model(
    spark, sample_archive, tmp_path
):
    held_out_df = models.finding_classifier(
        spark, sample_archive, str(tmp_path / "model")
    )
    assert compute_roc_auc(held_out_df.collect()) >= 0.85
    rescored_df = score_findings(
        read_slabs(spark, sample_archive), str(tmp_path / "model")
    )
    assert (
        compute_roc_auc(
            rescored_df.join(
                held_out_df.select("patient_id", "finding"), "patient_id"
            ).collect()
        )
        >= 0.85
    )


def test_finding_classifier_scores_all_volumes_with_finite_voxels_given_few_labels(
    spark, awkward_archive
):
    rows = models.finding_classifier(spark, awkward_archive).collect()
    expected_ids = [
        patient_id
        for patient_id, volume in brute_force.load_volumes(awkward_archive).items()
        if volume.finite().size
    ]
    assert sorted(row.patient_id for row in rows) == sorted(expected_ids)
    assert all(
        0 <= row.probability <= 1 and row.predicted == (row.probability >= 0.5)
        for row in rows
    )


def test_tissue_classifier_returns_prediction_and_latest_label_for_all_finite_voxels(
    spark, archive
):
    tissues = ("air", "soft", "bone", "tooth")
    labels = sorted(read_rows(archive, "voxel_labels"), key=lambda row: row["label_id"])
    latest_labels = {
        (r["patient_id"], r["i"], r["j"], r["k"]): r["tissue"]
        for r in labels
        if r["tissue"] in tissues
    }
    voxels = [
        (patient_id, *index)
        for patient_id, volume in brute_force.load_volumes(archive).items()
        for index in np.argwhere(np.isfinite(volume.values)).tolist()
    ]
    result_df = models.voxel_tissue_classifier(spark, archive).withColumn(
        "predicted", F.col("predicted").isin(*tissues)
    )
    assert_rows_equal(
        result_df, [(*voxel, latest_labels.get(voxel), True) for voxel in voxels]
    )


def test_tissue_classifier_meets_accuracy_threshold_held_out_and_with_saved_model(
    spark, sample_archive, tmp_path
):
    held_out_df = models.voxel_tissue_classifier(
        spark, sample_archive, str(tmp_path / "model")
    )
    accuracy = F.avg((F.col("marked") == F.col("predicted")).cast("double"))
    assert held_out_df.agg(accuracy).first()[0] >= 0.93
    segmented_df = segment_volumes(
        read_slabs(spark, sample_archive), str(tmp_path / "model")
    )
    assert (
        segmented_df.join(held_out_df.drop("predicted"), ["patient_id", *"ijk"])
        .agg(accuracy)
        .first()[0]
        >= 0.93
    )


def test_jaw_side_classifier_meets_accuracy_threshold_on_held_out_patients(
    spark, sample_archive
):
    rows = models.jaw_side_classifier(spark, sample_archive).collect()
    assert np.mean([row.suspect for row in rows]) <= 0.1
    assert all(
        row.suspect == ((row.upper_probability >= 0.5) != (row.jaw == "upper"))
        for row in rows
    )


def test_jaw_side_classifier_scores_all_meshes_with_at_least_three_points(
    spark, awkward_archive
):
    rows = models.jaw_side_classifier(spark, awkward_archive).collect()
    meshes = brute_force.load_meshes(awkward_archive)
    assert sorted(row[:2] for row in rows) == sorted(
        jaw_key for jaw_key, (points, _) in meshes.items() if len(points) >= 3
    )
    assert all(0 <= row.upper_probability <= 1 for row in rows)


def test_shape_features_are_invariant_to_rigid_transforms(spark, tmp_path):
    rng = np.random.default_rng(0)
    points = rng.normal(0, [20, 12, 3], (50, 3))
    faces = rng.integers(0, 50, (60, 3))
    transformed_points = brute_force.apply_pose(
        points, {"tx": 40, "rx": 70, "ry": 200, "rz": 15}
    )
    rows = [
        make_mesh_row("p", "lower", points, faces),
        make_mesh_row("p", "upper", transformed_points, faces),
    ]
    first, second = extract_shape_features(
        read_meshes(spark, write_archive(tmp_path, jaw_meshes=rows))
    ).collect()
    np.testing.assert_allclose(first[2:], second[2:])


def test_anomaly_scores_use_per_site_baseline(spark, tmp_path):
    rng = np.random.default_rng(0)

    def make_head_volume(soft_level: float, noise: float = 20) -> np.ndarray:
        return np.repeat([-1000, soft_level, soft_level, 1200], 2)[
            :, None, None
        ] + rng.normal(0, noise, (8, 8, 8))

    volumes = {
        f"{site} {n}": make_head_volume(level)
        for site, level in (("north", 0), ("south", 200))
        for n in range(20)
    }
    volumes |= {
        "north drifted": make_head_volume(200),
        "south noisy": make_head_volume(200, noise=90),
        "south torn": make_head_volume(200),
    }
    slab_rows = [
        row for name, volume in volumes.items() for row in make_slab_rows(name, volume)
    ][:-1]
    patient_rows = [(name, name.split()[0], "b", "", None) for name in volumes]
    scores_df = models.volume_anomaly_scores(
        spark, write_archive(tmp_path, volume_slabs=slab_rows, patients=patient_rows)
    )
    assert scores_df.count() == len(volumes)
    assert_rows_equal(
        scores_df.filter("unusual").select("patient_id", "top_trait", "site_rank"),
        [
            ("north drifted", "soft_level", 1),
            ("south torn", "lost_share", 1),
            ("south noisy", "soft_noise", 2),
        ],
    )


def test_all_volumes_have_finite_anomaly_scores(spark, awkward_archive):
    rows = models.volume_anomaly_scores(spark, awkward_archive).collect()
    assert sorted(row.patient_id for row in rows) == sorted(
        brute_force.load_volumes(awkward_archive)
    )
    assert np.isfinite([row.anomaly_score for row in rows]).all()
