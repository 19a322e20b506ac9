"""Check reports against hand-computed results on a tiny archive to catch bugs shared by a report and its SQL."""

import math

import numpy as np
import pytest

from tests.builders import affine, at, make_mesh_row, make_slab_rows, write_archive
from tests.compare import assert_rows_equal
from voxarch.plans import alignment, jaws, models, runs, storage, volumes

NAN = math.nan


@pytest.fixture(scope="module")
def tiny_archive(tmp_path_factory) -> str:
    """Patient ``p`` has a column of four voxels, 0, 100, NaN and 80, at x = 10, y = 20 and z = 30, 28, 26, 24."""
    log_records = [
        (1, "preprocess", "a", "FAILED", "timeout after 30 s\nretrying", 0),
        (1, "preprocess", "a", "FAILED", "timeout after 30 s\nretrying", 0),
        (1, "preprocess", "b", "FAILED", "timeout after 5 s", 1),
        (1, "inference", "b", "SUCCESS", None, 2),
        (2, "preprocess", "a", "SUCCESS", None, 200),
        (2, "preprocess", "b", "FAILED", None, 201),
        (3, "preprocess", "a", "SUCCESS", None, 300),
        (3, "inference", "a", "failed", None, 301),
    ]
    objects = [
        ("p/p_cbct/p_cbct.nii.gz", 9, 1),
        ("p/p_cbct/p_cbct.nii.gz", 5, 2),
        ("old/p_cbct.nii.gz", None, 3),
        ("old/P_lowerjawscan.STL", 2, 4),
        ("x.stl", 1, 0),
    ]
    edits = [
        (9, "tz", 1.0, 0),
        (2, "tx", 10.0, 90),
        (3, "tz", -2.0, 90),
        (4, "tz", NAN, 95),
    ]
    points = [(0, 20, 30), (0, 20, 26), (0, 23, 30), (10, 20, 24)]
    return write_archive(
        tmp_path_factory.mktemp("tiny"),
        run_log=[(*record[:-1], at(record[-1]), at(999)) for record in log_records],
        path_manifest=[
            (n, "g", uri, True)
            for n, uri in enumerate(["s3://a_b//k/x?v=1", "file:/a/b/", None])
        ],
        object_listing=[("b", key, size, at(minute)) for key, size, minute in objects],
        patients=[("p", "north", "b", "", None)],
        pose_edits=[
            (n, "p", "lower", param, value, at(minute), at(999))
            for n, param, value, minute in edits
        ],
        jaw_meshes=[make_mesh_row("p", "lower", points, [(0, 1, 2)])],
        volume_slabs=make_slab_rows(
            "p",
            np.array([[[0, 100, NAN, 80]]]),
            affine(np.diag([1, 3, -2]), (10, 20, 30)),
        ),
    )


def make_voxel_column(*rows: tuple) -> list[tuple]:
    return [("p", 0, 0, k, *row) for k, row in enumerate(rows)]


EXPECTED = {
    runs.failure_log: [
        (1, "preprocess", "a", "timeout after 30 s\nretrying", at(0), at(200)),
        (1, "preprocess", "b", "timeout after 5 s", at(1), None),
        (2, "preprocess", "b", None, at(201), None),
    ],
    runs.run_reconciliation: [
        (1, 2, 2, 1, 0, 0, 1, at(0), at(2), False),
        (2, 2, 1, 0, 0, 1, 0, at(200), at(201), False),
        (3, 1, 0, 1, 0, 0, 0, at(300), at(301), True),
    ],
    runs.failure_cause_ranking: [
        ("preprocess", "timeout after # s", 2, 2, 1, at(1), 1),
        ("preprocess", "", 1, 1, 1, at(201), 2),
    ],
    storage.split_object_uri: [
        (0, "s3://a_b//k/x?v=1", "a_b", "k/x"),
        (1, "file:/a/b/", "", "a/b/"),
        (2, None, None, None),
    ],
    storage.folder_usage: [
        ("b", "", 4, 8, at(4)),
        ("b", "p/", 1, 5, at(2)),
        ("b", "p/p_cbct/", 1, 5, at(2)),
        ("b", "old/", 2, 2, at(4)),
    ],
    storage.stray_study_objects: [
        ("b", "old/p_cbct.nii.gz", "p", "cbct", False),
        ("b", "old/P_lowerjawscan.STL", "p", "lower", True),
        ("b", "x.stl", None, None, False),
    ],
    jaws.pose_history: [
        (9, "p", "lower", at(0), at(90), 0, 0, 1, 0, 0, 0),
        (2, "p", "lower", at(90), at(90), 10, 0, 1, 0, 0, 0),
        (3, "p", "lower", at(90), None, 10, 0, -2, 0, 0, 0),
    ],
    jaws.mesh_point_normals: [
        *[("p", "lower", n, 1, 0, 0) for n in range(3)],
        ("p", "lower", 3, None, None, None),
    ],
    volumes.voxel_to_world: make_voxel_column(
        (10, 20, 30, 0), (10, 20, 28, 100), (10, 20, 26, NAN), (10, 20, 24, 80)
    ),
    volumes.volume_to_grid: make_voxel_column(
        (0, 10, 20, 30, 0),
        (1, 10, 20, 32, 100),
        (2, 10, 20, 34, NAN),
        (3, 10, 20, 36, 80),
    ),
    volumes.voxel_opacity: make_voxel_column(
        (0, 0.0000453979), (100, 0.9999546021), (NAN, None), (80, 0.9975273768)
    ),
    volumes.volume_denoise: make_voxel_column((2, 50), (2, 50), (2, 90), (1, 80)),
    volumes.hard_tissue_summary: [("p", 50, 2, 12, 90, 10, 20, 26)],
    alignment.jaw_alignment_score: [("p", "lower", 4, 1, 2, 0.5)],
}


@pytest.mark.parametrize("report", EXPECTED)
def test_report_matches_hand_computed_rows(spark, tiny_archive, report):
    assert_rows_equal(report(spark, tiny_archive), EXPECTED[report])


def test_model_auc_counts_ties_as_half(spark, tmp_path):
    """The logit is the dense voxel fraction minus 0.5, so three positive-negative pairs rank correctly and one ties."""
    cases = {
        "a": (4, True),
        "b": (2, True),
        "c": (2, False),
        "d": (1, False),
        "e": (0, None),
    }
    slabs = [
        row
        for patient_id, (n_dense, _) in cases.items()
        for row in make_slab_rows(
            patient_id, 3000.0 * (np.arange(4) < n_dense)[None, None]
        )
    ]
    data_dir = write_archive(
        tmp_path,
        volume_slabs=slabs,
        patients=[
            (patient_id, None, "b", "", finding)
            for patient_id, (_, finding) in cases.items()
        ],
        model_weights=[(7, "voxels", -0.5, [0.0] * 15 + [1.0], 0.5)],
    )
    assert_rows_equal(
        models.model_site_evaluation(spark, data_dir), [(7, None, 2, 1, 0, 1, 3.5 / 4)]
    )
