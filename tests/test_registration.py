"""Tests that single-task and distributed registration both converge to a local optimum."""

import numpy as np
import pytest

from tests import brute_force
from tests.awkward import OBLIQUE_AFFINE
from tests.builders import (
    make_pose_edit_rows,
    make_mesh_row,
    make_slab_rows,
    write_archive,
)
from voxarch.operators.nearest import PointIndex, LocalPointIndex
from voxarch.operators.registration import jaw_auto_registration
from voxarch.plans import alignment, jaws
from voxarch.sources.tables import read_meshes, read_slabs


def compute_rmse(points: np.ndarray, matched: np.ndarray) -> float:
    return np.sqrt(((points - matched) ** 2).sum(axis=1).mean())


def nearest(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return targets[np.linalg.norm(points[:, None] - targets, axis=2).argmin(axis=1)]


def compute_optimal_rigid_rmse(points: np.ndarray, matched: np.ndarray) -> float:
    a = points - points.mean(axis=0)
    b = matched - matched.mean(axis=0)
    max_trace = np.linalg.svd(a.T @ b, compute_uv=False) @ [
        1,
        1,
        np.sign(np.linalg.det(a.T @ b)),
    ]
    return np.sqrt(max((a**2).sum() + (b**2).sum() - 2 * max_trace, 0) / len(a))


def assert_local_optima(fits: list, data_dir: str) -> None:
    meshes = brute_force.load_meshes(data_dir)
    poses = brute_force.load_poses(data_dir)
    targets = {
        patient_id: v.world(np.argwhere(v.hard()))
        for patient_id, v in brute_force.load_volumes(data_dir).items()
    }
    assert sorted(fit[:2] for fit in fits) == sorted(
        jaw_key for jaw_key in meshes if len(targets.get(jaw_key[0], []))
    )
    for fit in fits:
        points = meshes[fit[:2]][0]
        tissue_points = targets[fit.patient_id]
        before = brute_force.apply_pose(points, poses[fit[:2]])
        after = brute_force.apply_pose(points, fit.asDict())
        assert fit.rms_before == pytest.approx(
            compute_rmse(before, nearest(before, tissue_points)), abs=1e-8
        )
        assert fit.rms_after == pytest.approx(
            compute_rmse(after, nearest(after, tissue_points)), abs=1e-8
        )
        assert fit.rms_after <= fit.rms_before
        assert (
            compute_optimal_rigid_rmse(after, nearest(after, tissue_points))
            >= 0.99 * fit.rms_after - 1e-6
        )


def test_every_jaw_with_targets_converges_to_local_optimum(spark, archive):
    assert_local_optima(
        alignment.jaw_auto_registration(spark, archive).collect(), archive
    )


@pytest.fixture
def nudged_jaws(tmp_path) -> str:
    """Write an archive of jaw meshes sampled from hard-tissue voxels (the first exactly), with small pose offsets."""
    rng = np.random.default_rng(0)
    volume = brute_force.Volume(
        (rng.random((8, 9, 10)) > 0.8).astype(float), OBLIQUE_AFFINE
    )
    tissue_points = volume.world(np.argwhere(volume.hard()))
    return write_archive(
        tmp_path,
        volume_slabs=make_slab_rows("p", *volume) + make_slab_rows("q", *volume),
        jaw_meshes=[
            make_mesh_row("p", "lower", tissue_points[::2]),
            make_mesh_row(
                "p",
                "upper",
                tissue_points[::3] + rng.normal(0, 0.3, tissue_points[::3].shape),
            ),
            make_mesh_row("q", "lower", tissue_points[:4]),
        ],
        pose_edits=make_pose_edit_rows(
            {("p", "lower"): {"tx": 1.2, "rz": 2}, ("p", "upper"): {"ty": -1, "rx": 3}}
        ),
    )


def register(spark, data_dir: str, **limits: int) -> list:
    inputs = (
        read_meshes(spark, data_dir),
        jaws.latest_pose(spark, data_dir),
        read_slabs(spark, data_dir),
    )
    return sorted(jaw_auto_registration(*inputs, **limits).collect())


def test_distributed_registration_of_large_jaws_matches_single_task(spark, nudged_jaws):
    distributed_fits = register(
        spark, nudged_jaws, task_pairs=1000, block_points=16, tile_voxels=200
    )
    assert_local_optima(distributed_fits, nudged_jaws)
    np.testing.assert_allclose(distributed_fits[0][3:], 0, atol=1e-6)
    single_task_fits = register(spark, nudged_jaws)
    np.testing.assert_allclose(
        [fit[2:] for fit in distributed_fits],
        [fit[2:] for fit in single_task_fits],
        atol=1e-6,
    )


def test_registration_of_misaligned_jaws_on_noise_is_independent_of_task_limits(
    spark, tmp_path
):
    """Noise has many local optima, so dropping any point or voxel would lead to a different one."""
    rng = np.random.default_rng(1)
    data_dir = write_archive(
        tmp_path,
        volume_slabs=[
            row
            for name in "pq"
            for row in make_slab_rows(name, rng.random((8, 9, 10)) ** 9, OBLIQUE_AFFINE)
        ],
        jaw_meshes=[
            make_mesh_row(name, "lower", rng.normal(0, 9, (size, 3)))
            for name, size in (("p", 150), ("q", 12))
        ],
        pose_edits=make_pose_edit_rows({("p", "lower"): {"tx": 4, "rz": 25}}),
    )
    distributed_fits = register(spark, data_dir, task_targets=8, block_points=16)
    assert_local_optima(distributed_fits, data_dir)
    np.testing.assert_allclose(
        [fit[2:] for fit in distributed_fits],
        [fit[2:] for fit in register(spark, data_dir)],
        atol=1e-6,
    )


def test_large_jaw_indexes_only_targets_of_same_patient(spark, tmp_path, monkeypatch):
    volume = brute_force.Volume(
        (np.random.default_rng(0).random((6, 6, 6)) > 0.5).astype(float), OBLIQUE_AFFINE
    )
    tissue_points = volume.world(np.argwhere(volume.hard()))
    data_dir = write_archive(
        tmp_path,
        volume_slabs=make_slab_rows("large", *volume)
        + make_slab_rows("small", *volume),
        jaw_meshes=[
            make_mesh_row("large", "lower", tissue_points),
            make_mesh_row("small", "lower", tissue_points[:4]),
        ],
        pose_edits=make_pose_edit_rows({}),
    )
    indexed_blocks, build_index = [], PointIndex.over
    monkeypatch.setattr(
        PointIndex,
        "over",
        lambda df: indexed_blocks.extend(df.collect()) or build_index(df),
    )
    assert_local_optima(register(spark, data_dir, task_pairs=1000), data_dir)
    assert {block.patient_id for block in indexed_blocks} == {"large"}


def test_local_nearest_neighbor_search_is_exact_across_blocks_and_breaks_ties_by_lowest_row():
    rng = np.random.default_rng(2)
    targets = rng.permutation(np.argwhere(rng.random((24, 24, 24)) > 0.5)).astype(float)
    points = np.vstack(
        [rng.integers(-4, 52, (500, 3)) / 2, rng.normal(12, 200, (200, 3))]
    )
    np.testing.assert_array_equal(
        targets[LocalPointIndex(targets).nearest_rows(points)], nearest(points, targets)
    )
