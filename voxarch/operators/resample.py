"""Trilinear resampling of volumes with any spacing or orientation onto a common grid in patient space."""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxarch import arrays
from voxarch.functions.affine import is_invertible
from voxarch.operators.tiles import TILE_VOXELS, Columns, Tile, map_tiles

# A fractional index within this tolerance of an integer is snapped to that integer.
SNAP_TOLERANCE = 1e-9

_POINTS_PER_STEP = 1 << 18
_SEARCH_MARGIN = 1e-6


def volume_resample(
    slabs: DataFrame, step: float, tile_voxels: int = TILE_VOXELS
) -> DataFrame:
    """Interpolate the ``intensity`` at every grid position ``step * (gx, gy, gz)`` inside a volume.

    It is null if any contributing voxel is missing or non-finite. Volumes with a singular affine produce no rows.
    """
    if step <= 0:
        raise ValueError("step must be positive")
    return map_tiles(
        slabs.filter(is_invertible(F.col("affine"))),
        partial(_resample, step=step),
        "gx int, gy int, gz int, intensity double",
        halo=1,
        include_lost=True,
        tile_voxels=tile_voxels,
    )


def _resample(tile: Tile, step: float) -> Iterator[Columns]:
    """Resample one tile. Each grid point is assigned to the tile containing the floor of its voxel index."""
    inverse = np.linalg.inv(tile.affine[:, :3])
    grid_to_index = np.column_stack(
        [inverse * step, -(inverse * tile.affine[:, 3]).sum(axis=1)]
    )
    for grid in _grid_points_near(tile, grid_to_index, step):
        # Avoid a matrix product: neighbouring tiles must compute bit-identical indices for the same point.
        index = (
            sum(np.outer(grid[axis], grid_to_index[:, axis]) for axis in range(3))
            + grid_to_index[:, 3]
        )
        index = np.where(
            np.abs(index - np.rint(index)) <= SNAP_TOLERANCE, np.rint(index), index
        )
        in_tile = (
            (index >= tile.start)
            & (index < tile.start + tile.size)
            & (index <= tile.shape - 1)
        ).all(axis=1)
        values = _interpolate(tile.values[1:, 1:, 1:], index[in_tile] - tile.start)
        gx, gy, gz = (axis[in_tile] for axis in grid)
        yield {
            "gx": gx,
            "gy": gy,
            "gz": gz,
            "intensity": pa.array(values, mask=np.isnan(values)),
        }


def _grid_points_near(
    tile: Tile, grid_to_index: np.ndarray, step: float
) -> Iterator[list[np.ndarray]]:
    """Yield batches of grid points that cover the tile.

    Each grid line along x is clipped to the tile, since an oblique tile fills little of its bounding box.
    """
    low = tile.start - _SEARCH_MARGIN
    high = tile.start + tile.size + _SEARCH_MARGIN
    corners = (
        arrays.transform(
            tile.affine, np.array(list(itertools.product(*zip(low, high))))
        )
        / step
    )
    grid_min = np.ceil(corners.min(axis=0)).astype(int)
    grid_max = np.floor(corners.max(axis=0)).astype(int)
    gy, gz = np.mgrid[
        grid_min[1] : grid_max[1] + 1, grid_min[2] : grid_max[2] + 1
    ].reshape(2, -1)

    gx_min = np.full(len(gy), float(grid_min[0]))
    gx_max = np.full(len(gy), float(grid_max[0]))
    for (coef_x, coef_y, coef_z, offset), start, end in zip(grid_to_index, low, high):
        if coef_x != 0:
            bounds = (
                np.array([[start], [end]]) - (coef_y * gy + coef_z * gz + offset)
            ) / coef_x
            gx_min = np.maximum(gx_min, np.ceil(bounds.min(axis=0)))
            gx_max = np.minimum(gx_max, np.floor(bounds.max(axis=0)))

    line_starts = np.append(0, np.cumsum(np.maximum(gx_max - gx_min + 1, 0))).astype(
        int
    )
    for batch_start in range(0, line_starts[-1], _POINTS_PER_STEP):
        point = np.arange(
            batch_start, min(batch_start + _POINTS_PER_STEP, line_starts[-1])
        )
        line = np.searchsorted(line_starts, point, side="right") - 1
        yield [gx_min[line].astype(int) + point - line_starts[line], gy[line], gz[line]]


def _interpolate(values: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Interpolate trilinearly. Floor equals ceiling at an integer index, so zero-weight voxels are never read."""
    i, j, k = np.stack([np.floor(index.T), np.ceil(index.T)], axis=1).astype(int)
    samples = values[i[:, None, None], j[None, :, None], k[None, None, :]]
    for fraction in (index - np.floor(index)).T:
        samples = samples[0] + fraction * (samples[1] - samples[0])
    return samples
