"""Exact nearest-neighbour search per patient, with no limit on distance or point count.

Points are grouped into spatially compact *blocks*. Target blocks with nearby ids are close in space, so
ranges of ids form a bounding volume hierarchy. Each query block traverses the hierarchy with joins,
pruning boxes that cannot contain a nearest neighbour, and is compared only with the remaining blocks.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxarch import arrays
from voxarch.functions.affine import norm
from voxarch.functions.numeric import int_div
from voxarch.functions.rigid import AXES
from voxarch.operators.meshes import POINT_KEY, bounding_box, box_corners, coordinates
from voxarch.operators.poses import JAW_KEY
from voxarch.operators.tiles import Columns, Tile
from voxarch.sources.scratch import materialize_to_parquet

BLOCK_POINTS = 512
BLOCK_SCHEMA = "block bigint, points array<struct<point_id: bigint, x: double, y: double, z: double>>"

# Children per tree node, and also the maximum number of target blocks a search holds in memory.
FANOUT = 64

# Targets within this tolerance of the minimum distance are tied. Ties are broken by lowest id.
TIE_MM = 1e-9

# Batch sizes for query points and targets in a local search.
_STEP_POINTS, _STEP_TARGETS = 512, 1024

_PRUNING_MARGIN_MM = 1e-6
_QUERY_BLOCK_KEY = [*JAW_KEY, "query_block"]
_MATCH_SCHEMA = (
    "patient_id string, jaw string, point_id bigint, x double, y double, z double,"
    " target_id bigint, target_x double, target_y double, target_z double, distance double"
)


def _partition_point_indices(xyz: np.ndarray, block_points: int) -> list[np.ndarray]:
    def split_at_median(indices: np.ndarray) -> list[np.ndarray]:
        points = xyz[indices]
        if len(indices) <= block_points:
            return [
                np.roll(
                    indices, -np.abs(points - points.mean(axis=0)).sum(axis=1).argmin()
                )
            ]
        mid = len(indices) // 2
        indices = indices[
            np.argpartition(points[:, np.ptp(points, axis=0).argmax()], mid)
        ]
        return split_at_median(indices[:mid]) + split_at_median(indices[mid:])

    return split_at_median(np.arange(len(xyz)))


def split_into_blocks(
    xyz: np.ndarray, ids: np.ndarray, block_points: int = BLOCK_POINTS
) -> pa.ListArray:
    """Recursively bisect points along their widest axis into blocks of at most ``block_points``.

    Each block starts with its most central point.
    """
    blocks = _partition_point_indices(xyz, block_points)
    order = np.concatenate(blocks)
    return arrays.to_list_array(
        arrays.from_xyz(xyz[order], point_id=ids[order]),
        [len(indices) for indices in blocks],
    )


def tile_blocks(
    tile: Tile, xyz: np.ndarray, ids: np.ndarray, block_points: int
) -> Iterator[Columns]:
    """Split a tile's points (at most three per voxel) into blocks, with ids from the tile's reserved range."""
    if len(xyz):
        blocks = split_into_blocks(xyz, ids, block_points)
        # Median splits leave every block at least half full.
        max_blocks_per_tile = 2 * ceil(3 * tile.capacity / block_points)
        yield {
            "block": tile.number * max_blocks_per_tile + np.arange(len(blocks)),
            "points": blocks,
        }


def mesh_blocks(
    meshes: DataFrame,
    block_points: int = BLOCK_POINTS,
    merge_equal: Column | bool = False,
) -> DataFrame:
    """Transform each mesh's points by its ``pose`` and split them into blocks.

    Where ``merge_equal`` is true, identical points are deduplicated, keeping the first occurrence. This
    is sufficient for meshes used as search targets.
    """

    def split_meshes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for patient_id, jaw, points, pose, deduplicate in arrays.iter_rows(batches):
            xyz = arrays.to_xyz(points.values)
            ids = (
                arrays.factorize_points(xyz)[1]
                if deduplicate.as_py()
                else np.arange(len(xyz))
            )
            blocks = split_into_blocks(
                arrays.transform(arrays.to_matrix(pose), xyz[ids]), ids, block_points
            )
            keys = {
                "patient_id": pa.repeat(patient_id, len(blocks)),
                "jaw": pa.repeat(jaw, len(blocks)),
            }
            yield pa.record_batch(
                {**keys, "block": np.arange(len(blocks)), "points": blocks}
            )

    input_df = meshes.filter(F.size("points") > 0).select(
        *JAW_KEY, "points", "pose", F.lit(merge_equal).alias("merge")
    )
    return input_df.mapInArrow(
        split_meshes, f"patient_id string, jaw string, {BLOCK_SCHEMA}"
    )


def persist_blocks(blocks: DataFrame) -> DataFrame:
    """Write blocks to shared storage with size and bounding box columns that can be read without the points."""
    summary = {
        **bounding_box(),
        "witness": F.col("points")[0],
        "n_points": F.size("points"),
    }
    return materialize_to_parquet(blocks.withColumns(summary), "points")


@dataclass(frozen=True)
class PointIndex:
    """A bounding volume hierarchy over each patient's target points."""

    blocks: DataFrame
    levels: tuple[DataFrame, ...]
    """Bounding boxes per tree level, leaves first. ``child`` is the box's id and ``node`` is its parent's."""

    @classmethod
    def over(cls, persisted_blocks: DataFrame, fanout: int = FANOUT) -> "PointIndex":
        """Index the output of :func:`persist_blocks`. Upper levels are materialized once for reuse across searches."""
        parent = int_div(F.col("child"), fanout).alias("node")
        boxes = persisted_blocks.select(
            "patient_id", F.col("block").alias("child"), *bounding_box(), "witness"
        )
        max_block_id = boxes.agg(F.max("child")).first()[0] or 0
        levels = [boxes.select("*", parent)]
        while fanout ** len(levels) <= max_block_id:
            boxes = (
                levels[-1]
                .groupBy("patient_id", F.col("node").alias("child"))
                .agg(
                    *[F.min(f"min_{axis}").alias(f"min_{axis}") for axis in AXES],
                    *[F.max(f"max_{axis}").alias(f"max_{axis}") for axis in AXES],
                    F.min("witness").alias("witness"),
                )
            )
            levels.append(materialize_to_parquet(boxes.select("*", parent), "boxes"))
        return cls(persisted_blocks, tuple(levels))

    def only(self, patients: DataFrame, can_broadcast: bool) -> "PointIndex":
        """Filter the index to ``patients`` with a broadcast semi join, so other patients' targets are not shuffled.

        Returns the index unchanged if ``can_broadcast`` is false.
        """
        if not can_broadcast:
            return self
        patient_ids = F.broadcast(patients)
        blocks, *levels = (
            df.join(patient_ids, "patient_id", "left_semi")
            for df in (self.blocks, *self.levels)
        )
        return PointIndex(blocks, tuple(levels))

    def nearest(self, queries: DataFrame) -> DataFrame:
        """Find the nearest target for each point in the blocks ``(patient_id, jaw, block, points)``.

        Returns one row per point, adding ``target_id``, ``target_x|y|z`` and ``distance``. Patients
        without targets produce no rows. Each query block's candidate blocks are streamed nearest first.
        """
        queries = queries.select(
            *JAW_KEY, F.col("block").alias("query_block"), "points"
        )
        targets = self.blocks.select(
            "patient_id", F.col("block").alias("node"), "points"
        )
        candidates = self._candidates(queries).join(
            targets.hint("merge"), ["patient_id", "node"]
        )
        return (
            queries.withColumn("gap", F.lit(-1.0))
            .union(candidates.select(*queries.columns, "gap"))
            .repartition(*_QUERY_BLOCK_KEY)
            .sortWithinPartitions(*_QUERY_BLOCK_KEY, "gap")
            .drop("gap")
            .mapInArrow(_search_nearest, _MATCH_SCHEMA)
        )

    def _candidates(self, queries: DataFrame) -> DataFrame:
        """Pair each query block with every target block (``node``) that may contain one of its nearest neighbours.

        A box's ``witness`` is an actual target point, so its distance to the farthest corner of the query box
        is an upper bound on each query point's nearest-neighbour distance. Boxes whose lower bound (``gap``)
        exceeds the smallest upper bound (``reach``) are pruned.
        """
        query_box = bounding_box("query_")
        (low, high), (node_low, node_high) = box_corners("query_"), box_corners()
        lower_bound = norm(
            [
                F.greatest(a - d, c - b, F.lit(0.0))
                for a, b, c, d in zip(low, high, node_low, node_high)
            ]
        )
        upper_bound = norm(
            [
                F.greatest(w - a, b - w)
                for a, b, w in zip(low, high, coordinates(F.col("witness")))
            ]
        )

        pairs = (
            queries.withColumns(query_box)
            .drop("points")
            .withColumn("node", F.lit(0).cast("long"))
        )
        for boxes in reversed(self.levels):
            pairs = (
                pairs.join(boxes, ["patient_id", "node"])
                .withColumns(
                    {
                        "gap": lower_bound,
                        "reach": F.min(upper_bound).over(
                            Window.partitionBy(*_QUERY_BLOCK_KEY)
                        ),
                    }
                )
                .filter(F.col("gap") <= F.col("reach") + _PRUNING_MARGIN_MM)
                .select(
                    *_QUERY_BLOCK_KEY, *query_box, "gap", F.col("child").alias("node")
                )
            )
        return pairs


def _search_nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find each query point's nearest target. Each key's rows must be a query block followed by its target blocks."""
    output_cols = [
        *POINT_KEY,
        *AXES,
        "target_id",
        *(f"target_{axis}" for axis in AXES),
        "distance",
    ]
    for (patient_id, jaw, _), rows in groupby(
        arrays.iter_rows(batches), key=lambda row: row[:-1]
    ):
        blocks = (row[-1].values for row in rows)
        queries = next(blocks)
        min_dist, ties = np.full(len(queries), np.inf), []
        for block_batch in batched(blocks, FANOUT):
            matches = pa.concat_tables(
                [
                    *ties,
                    *_find_candidates(arrays.to_xyz(queries), block_batch, min_dist),
                ]
            )
            ties = [
                matches.filter(
                    matches["distance"].to_numpy()
                    <= min_dist[matches["row"].to_numpy()] + TIE_MM
                )
            ]
        if ties:
            row, targets = ties[0]["row"].to_numpy(), ties[0]["target"].combine_chunks()
            id_order = np.argsort(targets.field("point_id").to_numpy())
            nearest_targets = targets.take(
                id_order[np.unique(row[id_order], return_index=True)[1]]
            )
            keys = [pa.repeat(patient_id, len(queries)), pa.repeat(jaw, len(queries))]
            yield pa.record_batch(
                [*keys, *queries.flatten(), *nearest_targets.flatten(), min_dist],
                names=output_cols,
            )


def _find_candidates(
    points: np.ndarray, blocks: Sequence[pa.StructArray], min_dist: np.ndarray
) -> Iterator[pa.Table]:
    """Yield nearest-neighbour candidates, updating each point's running minimum ``min_dist`` in place.

    Each point searches the block with the nearest bounding box first, then only blocks that could
    match or improve on its minimum distance.
    """
    targets = [arrays.to_xyz(block) for block in blocks]
    box_dists = np.array(
        [
            np.linalg.norm(points - points.clip(t.min(axis=0), t.max(axis=0)), axis=1)
            for t in targets
        ]
    )
    is_nearest_box = box_dists.argmin(axis=0) == np.arange(len(box_dists))[:, None]
    for pass_mask in (is_nearest_box, ~is_nearest_box):
        for block, xyz, box_dist, search_mask in zip(
            blocks, targets, box_dists, pass_mask
        ):
            indices = np.flatnonzero(
                search_mask & (box_dist <= min_dist + _PRUNING_MARGIN_MM)
            )
            if len(indices):
                point_idx, target_idx = _TargetBlock(xyz).shortlist(points[indices])
                distance = np.linalg.norm(
                    points[indices[point_idx]] - xyz[target_idx], axis=1
                )
                np.minimum.at(min_dist, indices[point_idx], distance)
                yield pa.table(
                    {
                        "row": indices[point_idx],
                        "target": block.take(target_idx),
                        "distance": distance,
                    }
                )


class LocalPointIndex:
    """An in-memory index for a single task. Targets are split into blocks once and reused across searches."""

    def __init__(self, targets: np.ndarray) -> None:
        self._targets = targets
        self._members = _partition_point_indices(targets, _STEP_TARGETS)
        blocks = [targets[indices] for indices in self._members]
        self._blocks = [_TargetBlock(xyz) for xyz in blocks]
        self._low, self._high = (
            np.array([fn(xyz, axis=0) for xyz in blocks]).T for fn in (np.min, np.max)
        )

    def nearest_rows(self, points: np.ndarray) -> np.ndarray:
        """Return the row index of each point's nearest target. Ties are broken by lowest index."""
        starts = range(0, len(points), _STEP_POINTS)
        return np.concatenate(
            [
                self._nearest_rows(points[start : start + _STEP_POINTS])
                for start in starts
            ]
        )

    def _nearest_rows(self, points: np.ndarray) -> np.ndarray:
        min_dist = np.full(len(points), np.inf)
        nearest_idx = np.full(len(points), len(self._targets))
        candidates = []
        for block_idx, indices in self._visits(points, min_dist):
            point_idx, member_idx = self._blocks[block_idx].shortlist(points[indices])
            point_idx = indices[point_idx]
            target_idx = self._members[block_idx][member_idx]
            distance = np.linalg.norm(
                points[point_idx] - self._targets[target_idx], axis=1
            )
            np.minimum.at(min_dist, point_idx, distance)
            candidates.append((point_idx, target_idx, distance))
        for point_idx, target_idx, distance in candidates:
            is_tied = distance <= min_dist[point_idx] + TIE_MM
            np.minimum.at(nearest_idx, point_idx[is_tied], target_idx[is_tied])
        return nearest_idx

    def _visits(
        self, points: np.ndarray, min_dist: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(block index, point indices)`` to search: nearest boxes first, then others within ``min_dist``."""
        if len(self._blocks) == 1:
            yield 0, np.arange(len(points))
            return
        axis_bounds = zip(points.T, self._low[:, :, None], self._high[:, :, None])
        box_dists = np.sqrt(
            sum(
                (coords - coords.clip(low, high)) ** 2
                for coords, low, high in axis_bounds
            )
        )
        is_nearest_box = box_dists.argmin(axis=0) == np.arange(len(box_dists))[:, None]
        for pass_mask in (is_nearest_box, ~is_nearest_box):
            search_mask = pass_mask & (box_dists <= min_dist + _PRUNING_MARGIN_MM)
            for block_idx in np.flatnonzero(search_mask.any(axis=1)):
                yield block_idx, np.flatnonzero(search_mask[block_idx])


class _TargetBlock:
    """Precomputed target terms for fast, approximate distance ranking by matrix multiplication."""

    def __init__(self, xyz: np.ndarray) -> None:
        self._origin, centred = xyz[0], xyz - xyz[0]
        squared_norms = (centred**2).sum(axis=1)
        # |p - t|^2 = |p|^2 + (|t|^2 - 2 dot(p, t)), and only the term in parentheses affects the ranking.
        self._terms = np.vstack([-2 * centred.T, squared_norms])
        self._radius = np.sqrt(squared_norms.max())

    def shortlist(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``(point indices, target indices)`` for each point's nearest targets, including near ties."""
        centred = np.ones((len(points), 4))
        centred[:, :3] = points - self._origin
        scores = centred @ self._terms
        extent = np.linalg.norm(centred[:, :3], axis=1) + self._radius
        tolerance = extent * (_PRUNING_MARGIN_MM + 1e-14 * extent)
        return np.divmod(
            np.flatnonzero(scores <= (scores.min(axis=1) + tolerance)[:, None]),
            scores.shape[1],
        )
