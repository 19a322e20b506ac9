"""Speckle noise removal with a 3x3x3 median filter."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from voxarch.operators.tiles import TILE_VOXELS, Columns, Tile, map_tiles

# Slices filtered per batch. Their sliding windows take 27 times as much memory as the slices themselves.
_SLICES_PER_STEP = 8


def volume_denoise(slabs: DataFrame, tile_voxels: int = TILE_VOXELS) -> DataFrame:
    """Return the median of the ``n_used`` finite values in each stored voxel's window, or null if there are none."""
    schema = "i int, j int, k int, n_used int, intensity double"
    return map_tiles(
        slabs, _median_filter_tile, schema, halo=1, tile_voxels=tile_voxels
    )


def _median_filter_tile(tile: Tile) -> Iterator[Columns]:
    windows = sliding_window_view(tile.values.T, (3, 3, 3))
    stored_slices = np.flatnonzero(tile.stored)
    for batch_start in range(0, len(stored_slices), _SLICES_PER_STEP):
        slices = stored_slices[batch_start : batch_start + _SLICES_PER_STEP]
        # NaN sorts last, so each row starts with its finite values in order.
        sorted_values = np.sort(windows[slices].reshape(-1, 27))
        n_used = 27 - np.isnan(sorted_values).sum(axis=1)
        rows = np.arange(len(sorted_values))
        median = (
            sorted_values[rows, (n_used - 1) // 2] / 2
            + sorted_values[rows, n_used // 2] / 2
        )
        k, j, i = np.unravel_index(rows, (len(slices), tile.size[1], tile.size[0]))
        yield {
            "i": i,
            "j": j + tile.start[1],
            "k": slices[k] + tile.start[2],
            "n_used": n_used,
            "intensity": pa.array(median, mask=n_used == 0),
        }
