"""Render 2D previews of volumes by casting rays along the +k axis."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxarch.operators.tiles import TILE_VOXELS, Columns, Tile, map_tiles
from voxarch.operators.volumes import OPACITY_GAIN, with_finite_range

RAY_KEY = ["patient_id", "i", "j"]


def volume_preview_render(
    slabs: DataFrame, tile_voxels: int = TILE_VOXELS
) -> DataFrame:
    """Return the maximum value, its first k index and the composited brightness of each ray with a finite voxel.

    Alpha compositing is associative, so each tile reduces its ray segment to an emission and a
    transmittance, and only these segments are sorted and combined.
    """
    schema = (
        "i int, j int, max_value double, max_k int, emitted double, log_passed double"
    )
    segments = map_tiles(
        with_finite_range(slabs), _cast_rays, schema, tile_voxels=tile_voxels
    )
    preceding_window = (
        Window.partitionBy(*RAY_KEY)
        .orderBy("max_k")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    transmittance = F.exp(
        F.coalesce(F.sum("log_passed").over(preceding_window), F.lit(0.0))
    )
    return (
        segments.withColumn("seen", F.col("emitted") * transmittance)
        .groupBy(*RAY_KEY)
        .agg(
            F.max("max_value").alias("max_value"),
            F.min_by("max_k", F.struct(-F.col("max_value"), "max_k")).alias("max_k"),
            F.least(F.sum("seen"), F.lit(1.0)).alias("brightness"),
        )
    )


def _cast_rays(tile: Tile) -> Iterator[Columns]:
    i, j = np.nonzero(~np.isnan(tile.values).all(axis=2))
    if not len(i):
        return
    rays = tile.values[i, j]
    finite_mask = ~np.isnan(rays)
    vmin = tile.facts["lowest"]
    vmax = tile.facts["highest"]
    normalized = np.where(
        finite_mask, (rays - vmin) / (vmax - vmin) if vmax > vmin else 0.5, 0
    )
    opacity = finite_mask / (1 + np.exp(OPACITY_GAIN * (0.5 - normalized)))
    log_transparency = np.log1p(-opacity)
    log_transmittance = np.cumsum(log_transparency, axis=1)
    yield {
        "i": i,
        "j": j + tile.start[1],
        "max_value": np.nanmax(rays, axis=1),
        "max_k": np.nanargmax(rays, axis=1) + tile.start[2],
        "emitted": (
            normalized * opacity * np.exp(log_transmittance - log_transparency)
        ).sum(axis=1),
        "log_passed": log_transmittance[:, -1],
    }
