"""Distances between posed jaw scans, and from each scan to the hard tissue surface in its volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxarch.operators.meshes import with_pose
from voxarch.operators.nearest import (
    BLOCK_POINTS,
    BLOCK_SCHEMA,
    FANOUT,
    PointIndex,
    mesh_blocks,
    persist_blocks,
    tile_blocks,
)
from voxarch.operators.poses import JAW_KEY
from voxarch.operators.surface import surface_points
from voxarch.operators.tiles import TILE_VOXELS, map_tiles
from voxarch.operators.volumes import with_finite_range


def jaw_clearance(
    meshes: DataFrame,
    poses: DataFrame,
    block_points: int = BLOCK_POINTS,
    fanout: int = FANOUT,
) -> DataFrame:
    """Return the nearest upper jaw point and its distance for each lower jaw point, after applying poses."""
    is_upper = F.col("jaw") == "upper"
    blocks = persist_blocks(
        mesh_blocks(with_pose(meshes, poses), block_points, merge_equal=is_upper)
    )
    matches = PointIndex.over(blocks.filter(is_upper), fanout).nearest(
        blocks.filter(F.col("jaw") == "lower")
    )
    return matches.select(
        "patient_id",
        "point_id",
        F.col("target_id").alias("upper_point_id"),
        F.col("distance").alias("clearance"),
    )


def jaw_surface_deviation(
    meshes: DataFrame,
    poses: DataFrame,
    slabs: DataFrame,
    tolerance: float,
    tile_voxels: int = TILE_VOXELS,
) -> DataFrame:
    """Summarize the distances from each posed jaw's points to their nearest hard tissue surface points.

    ``share_close`` is the fraction of points within ``tolerance`` millimetres. Unlike counting points on hard
    tissue, this also detects a scan that penetrates the bone. Volumes without a surface produce no rows.
    """
    surface_blocks = map_tiles(
        with_finite_range(slabs),
        lambda tile: tile_blocks(tile, *surface_points(tile), BLOCK_POINTS),
        BLOCK_SCHEMA,
        halo=1,
        tile_voxels=tile_voxels,
    )
    scan_blocks = persist_blocks(mesh_blocks(with_pose(meshes, poses)))
    distance = F.col("distance")
    return (
        PointIndex.over(persist_blocks(surface_blocks))
        .nearest(scan_blocks)
        .groupBy(*JAW_KEY)
        .agg(
            F.count("*").alias("n_points"),
            F.avg(distance).alias("mean_distance"),
            F.sqrt(F.avg(distance**2)).alias("rms_distance"),
            F.max(distance).alias("max_distance"),
            F.avg((distance <= tolerance).cast("double")).alias("share_close"),
        )
    )
