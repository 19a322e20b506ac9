"""Rigid registration of jaw scans to hard tissue using iterative closest point (ICP; Besl and McKay, 1992).

Each iteration matches every point to the nearest hard voxel and applies the optimal rigid transform for those
matches, until the improvement falls below the convergence threshold.

Neither points nor hard voxels are subsampled. Small jaws are fitted within a single task, and larger ones use
distributed nearest-neighbour searches. Both paths take the same steps and converge to the same pose.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxarch import arrays
from voxarch.functions.affine import apply_affine, alias_vector
from voxarch.functions.rigid import AXES, identity_affine, pose_parameters
from voxarch.operators.joins import broadcast_or_salted_join, fits_broadcast
from voxarch.operators.meshes import coordinates, with_pose
from voxarch.operators.nearest import (
    BLOCK_POINTS,
    BLOCK_SCHEMA,
    PointIndex,
    LocalPointIndex,
    mesh_blocks,
    persist_blocks,
    tile_blocks,
)
from voxarch.operators.poses import JAW_KEY
from voxarch.operators.tiles import TILE_VOXELS, Columns, Tile, map_tiles
from voxarch.operators.volumes import with_finite_range
from voxarch.session import small_batches
from voxarch.sources.scratch import checkpoint, materialize_to_parquet

# A fit has converged when the best step would reduce its error by less than the relative plus absolute tolerance.
MIN_RELATIVE_IMPROVEMENT = 0.005
MIN_IMPROVEMENT_MM = 5e-7

# Limits on targets and point-target pairs for a single-task fit. The spatial index prunes most of the pairs.
MAX_TARGETS_PER_TASK = 1 << 18
MAX_PAIRS_PER_TASK = 1 << 30

_HARD_VOXELS_SCHEMA = "patient_id string, k_start int, shape array<int>, affine array<double>, ids array<bigint>"
_FIT_SCHEMA = "patient_id string, jaw string, rms_before double, pose array<double>, rms_after double"


def jaw_auto_registration(
    meshes: DataFrame,
    poses: DataFrame,
    slabs: DataFrame,
    *,
    task_targets: int = MAX_TARGETS_PER_TASK,
    task_pairs: int = MAX_PAIRS_PER_TASK,
    block_points: int = BLOCK_POINTS,
    tile_voxels: int = TILE_VOXELS,
) -> DataFrame:
    """Return each jaw's refined pose and its RMS distance to hard tissue before and after registration.

    Patients without hard voxels produce no rows.
    """
    slabs_with_range = with_finite_range(slabs)
    with small_batches(slabs.sparkSession):
        hard_voxels = materialize_to_parquet(
            _hard_voxel_ids(slabs_with_range), "hard-voxels"
        )
        counts = hard_voxels.groupBy("patient_id").agg(
            F.sum("n_ids").alias("n_targets")
        )
        jaws = broadcast_or_salted_join(
            with_pose(meshes.filter(F.size("points") > 0), poses),
            counts,
            ["patient_id"],
        )
        is_small = (F.col("n_targets") <= task_targets) & (
            F.size("points") * F.col("n_targets") <= task_pairs
        )
        initial_poses = checkpoint(
            jaws.select(*JAW_KEY, "pose", is_small.alias("small"))
        )
        fits = [
            checkpoint(
                _fit_locally(
                    jaws.filter(is_small),
                    _filter_slabs_for_jaws(initial_poses.filter("small"), hard_voxels),
                )
            )
        ]

        large_jaws = initial_poses.filter(~F.col("small"))
        if not large_jaws.isEmpty():
            unposed = jaws.filter(~is_small).withColumn("pose", identity_affine())
            scans = materialize_to_parquet(
                mesh_blocks(unposed, block_points).hint("rebalance"), "points"
            )
            # The index is re-read on every iteration, so restrict it to patients with large jaws.
            build_blocks = partial(_hard_voxel_blocks, block_points=block_points)
            targets = persist_blocks(
                map_tiles(
                    _filter_slabs_for_jaws(large_jaws, slabs_with_range),
                    build_blocks,
                    BLOCK_SCHEMA,
                    tile_voxels=tile_voxels,
                )
            )
            fits += _fit_distributed(large_jaws, scans, PointIndex.over(targets))
    fitted = reduce(
        DataFrame.union,
        (fit.select(*JAW_KEY, "rms_before", "pose", "rms_after") for fit in fits),
    )
    return fitted.select(
        *JAW_KEY, "rms_before", *pose_parameters(F.col("pose")), "rms_after"
    )


def _filter_slabs_for_jaws(jaws: DataFrame, slabs: DataFrame) -> DataFrame:
    return broadcast_or_salted_join(
        slabs,
        jaws.select("patient_id").distinct(),
        ["patient_id"],
        spread_by=["k_start"],
    )


def _hard_voxel_ids(slabs: DataFrame) -> DataFrame:
    """Extract each slab's hard voxel ``ids`` without a shuffle, as flat indices ``(i * ny + j) * nz + k``."""

    def extract_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = []
            for slab, voxels in zip(
                batch.select(["k_start", "shape", "threshold"]).to_pylist(),
                batch["voxels"],
            ):
                (nx, ny, nz), values = slab["shape"], voxels.values.to_numpy()
                line, i = np.divmod(
                    np.flatnonzero(np.isfinite(values) & (values > slab["threshold"])),
                    nx,
                )
                ids.append((i * ny + line % ny) * nz + line // ny + slab["k_start"])
            counts = np.array([len(slab_ids) for slab_ids in ids])
            rows = batch.select(metadata_cols).append_column(
                "ids", arrays.to_list_array(np.concatenate(ids), counts)
            )
            yield rows.filter(counts > 0)

    metadata_cols = ["patient_id", "k_start", "shape", "affine"]
    valid_slabs = (
        slabs.select(*metadata_cols, "threshold", "voxels")
        .dropna()
        .filter(F.size("voxels") > 0)
    )
    return valid_slabs.mapInArrow(extract_ids, _HARD_VOXELS_SCHEMA).withColumn(
        "n_ids", F.size("ids")
    )


def _hard_voxel_blocks(tile: Tile, block_points: int) -> Iterator[Columns]:
    index = np.argwhere(tile.hard())
    return tile_blocks(
        tile,
        arrays.transform(tile.affine, index + tile.start),
        tile.flat_index(index),
        block_points,
    )


def _estimate_next_pose(
    pose: np.ndarray, rms: float, moments: Iterable[np.ndarray]
) -> np.ndarray | None:
    """Return the pose that best fits the current matches (Kabsch, 1976), or None if the fit has converged."""
    point_mean, target_mean, covariance = moments
    # Regularize to pick the smallest rotation when it is underdetermined, e.g. when all points match one voxel.
    u, _, vt = np.linalg.svd(
        covariance + 1e-7 * (1 + np.abs(covariance).max()) * np.eye(3)
    )
    rotation = (vt.T * [1, 1, np.sign(np.linalg.det(u @ vt))]) @ u.T
    mse_reduction = np.sum((target_mean - point_mean) ** 2) + 2 * np.trace(
        (rotation - np.eye(3)) @ covariance
    )
    if (
        rms - np.sqrt(max(rms**2 - mse_reduction, 0))
        <= MIN_RELATIVE_IMPROVEMENT * rms + MIN_IMPROVEMENT_MM
    ):
        return None
    next_pose = rotation @ pose
    next_pose[:, 3] += target_mean - rotation @ point_mean
    return next_pose


def _fit_locally(jaws: DataFrame, hard_voxels: DataFrame) -> DataFrame:
    """Fit each jaw in one task, with all of its patient's hard voxels in one row. The caller enforces size limits."""

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits = []
            for (
                patient_id,
                jaw,
                points,
                initial_pose,
                shape,
                affine,
                ids,
            ) in arrays.iter_rows([batch]):
                index = np.transpose(
                    np.unravel_index(np.sort(ids.values.to_numpy()), shape.as_py())
                )
                targets = arrays.transform(arrays.to_matrix(affine), index)
                poses, errors = zip(
                    *_iterate_icp(
                        arrays.to_xyz(points.values),
                        arrays.to_matrix(initial_pose),
                        targets,
                    )
                )
                result = {
                    "rms_before": errors[0],
                    "pose": poses[-1].ravel(),
                    "rms_after": errors[-1],
                }
                fits.append(
                    {"patient_id": patient_id.as_py(), "jaw": jaw.as_py(), **result}
                )
            yield pa.RecordBatch.from_pylist(fits)

    # Fitting is compute-heavy relative to its input size, so AQE must not coalesce these partitions.
    n_partitions = int(jaws.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    jaws, hard_voxels = (
        df.repartition(n_partitions, "patient_id") for df in (jaws, hard_voxels)
    )
    header_aggs = [F.first(name).alias(name) for name in ("shape", "affine")]
    volumes = hard_voxels.groupBy("patient_id").agg(
        *header_aggs, F.flatten(F.collect_list("ids")).alias("ids")
    )
    joined = jaws.select(*JAW_KEY, "points", "pose").join(
        volumes.hint("merge"), "patient_id"
    )
    return joined.mapInArrow(fit_batches, _FIT_SCHEMA)


def _iterate_icp(
    points: np.ndarray, pose: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[np.ndarray, float]]:
    """Yield ``(pose, rms)`` pairs with strictly decreasing error, starting with the initial pose."""
    index, last_rms = LocalPointIndex(targets), np.inf
    while pose is not None:
        posed = arrays.transform(pose, points)
        matched = targets[index.nearest_rows(posed)]
        rms = np.sqrt(np.sum((posed - matched) ** 2) / len(posed))
        if rms >= last_rms:
            return
        yield pose, rms
        means = posed.mean(axis=0), matched.mean(axis=0)
        covariance = (posed - means[0]).T @ (matched - means[1]) / len(posed)
        pose = _estimate_next_pose(pose, rms, (*means, covariance))
        last_rms = rms


def _fit_distributed(
    initial_poses: DataFrame, scans: DataFrame, targets: PointIndex
) -> Iterator[DataFrame]:
    """Yield the jaws that converge in each iteration. Each iteration runs one search over unconverged jaws only.

    State is materialized between iterations as one row per jaw: its best pose and the ``trial`` to evaluate next.
    """
    null_rms = F.lit(None).cast("double")
    active_jaws = initial_poses.withColumns(
        {"rms_before": null_rms, "rms_after": null_rms, "trial": F.col("pose")}
    )
    can_broadcast = False

    def apply_trial_pose(point: Column) -> Column:
        transformed = apply_affine(F.col("trial"), coordinates(point))
        return F.struct(
            point["point_id"].alias("point_id"), *alias_vector(transformed, *AXES)
        )

    posed_points = F.transform("points", apply_trial_pose)
    moments = [
        F.sqrt(F.avg(F.col("distance") ** 2)).alias("rms"),
        F.array(*[F.avg(axis) for axis in AXES]).alias("point_mean"),
        F.array(*[F.avg(f"target_{axis}") for axis in AXES]).alias("target_mean"),
        F.array(
            *[F.array(*[F.covar_pop(p, f"target_{q}") for q in AXES]) for p in AXES]
        ).alias("covariance"),
    ]
    while not active_jaws.isEmpty():
        trials = active_jaws.select(*JAW_KEY, "trial")
        can_broadcast = can_broadcast or fits_broadcast(trials)
        posed_scans = broadcast_or_salted_join(
            scans, trials, JAW_KEY, spread_by=["block"], fits=can_broadcast
        ).withColumn("points", posed_points)
        match_stats = (
            targets.only(active_jaws.select("patient_id"), can_broadcast)
            .nearest(posed_scans)
            .groupBy(*JAW_KEY)
            .agg(*moments)
        )
        state = materialize_to_parquet(
            active_jaws.join(match_stats, JAW_KEY).mapInArrow(
                _update_jaw_states, f"{_FIT_SCHEMA}, trial array<double>"
            ),
            "fits",
        )
        yield state.filter(F.col("trial").isNull())
        active_jaws = state.filter(F.col("trial").isNotNull())


def _update_jaw_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    state_cols = [*JAW_KEY, "rms_before", "pose", "rms_after", "trial"]
    for batch in batches:
        jaws = [jaw | _evaluate_trial_pose(jaw) for jaw in batch.to_pylist()]
        yield pa.RecordBatch.from_pylist(
            jaws, pa.schema((name, batch[name].type) for name in state_cols)
        )


def _evaluate_trial_pose(jaw: dict) -> dict:
    """Accept or reject a jaw's trial pose based on its RMS error, and return the state updates."""
    is_first_iteration = jaw["rms_before"] is None
    rms = jaw["rms"]
    if not is_first_iteration and rms >= jaw["rms_after"]:
        return {"trial": None}
    moments = (
        np.array(jaw[name]) for name in ("point_mean", "target_mean", "covariance")
    )
    next_pose = _estimate_next_pose(np.reshape(jaw["trial"], (3, 4)), rms, moments)
    accepted = {
        "rms_before": rms if is_first_iteration else jaw["rms_before"],
        "pose": jaw["trial"],
        "rms_after": rms,
    }
    return accepted | {"trial": None if next_pose is None else next_pose.ravel()}
