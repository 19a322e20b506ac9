"""Heatmaps that localize findings by averaging a model's scores for overlapping tiles into per-voxel scores."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxarch import arrays
from voxarch.functions.numeric import int_div
from voxarch.operators.boxes import explode_boxes
from voxarch.operators.scoring import BIN_WIDTH, FIRST_BIN_START, N_BINS, LinearModel
from voxarch.operators.tiles import TILE_VOXELS, Columns, Tile, map_tiles
from voxarch.operators.volumes import INDEX, VOXEL_KEY

# Maps an array of shape ``(n, size, size, size)``, indexed ``[tile, i, j, k]``, to ``n`` scores. Out-of-bounds,
# missing and non-finite voxels are NaN. Every tile has at least one non-NaN voxel.
TileModel = Callable[[np.ndarray], np.ndarray]

# Blocks are larger than usual, because each is shuffled with a halo that is nearly one tile wide.
BLOCK_VOXELS = 4 * TILE_VOXELS


def histogram_model(model: LinearModel) -> TileModel:
    """Wrap a released voxel model so that it scores each tile's intensity histogram."""

    def score_tiles(tiles: np.ndarray) -> np.ndarray:
        values = tiles.reshape(len(tiles), -1)
        is_finite = ~np.isnan(values)
        bins = np.where(
            is_finite,
            np.clip((values - FIRST_BIN_START) / BIN_WIDTH, 0, N_BINS - 1),
            N_BINS,
        ).astype(np.uint8)
        mean_weight = np.append(model.weights, 0)[bins].sum(axis=1) / is_finite.sum(
            axis=1
        )
        return 1 / (1 + np.exp(-model.bias - mean_weight))

    return score_tiles


def score_maps(
    slabs: DataFrame,
    model: TileModel,
    size: int,
    stride: int,
    block_voxels: int = BLOCK_VOXELS,
) -> DataFrame:
    """Compute each volume's heatmap in the :mod:`~voxarch.operators.boxes` format.

    A voxel's score is the mean score of the tiles that cover it, or NaN if the voxel is not finite.
    A tile starts at every index that is a multiple of ``stride``.
    """
    if not 1 <= stride <= size:
        raise ValueError("the stride must be between 1 and the tile size")
    blend_scores = partial(_blend_tile_scores, model=model, size=size, stride=stride)
    schema = "shape array<int>, affine array<double>, corner array<int>, size array<int>, voxels array<double>"
    return map_tiles(
        slabs, blend_scores, schema, halo=size - 1, tile_voxels=block_voxels
    )


def _blend_tile_scores(
    block: Tile, model: TileModel, size: int, stride: int
) -> Iterator[Columns]:
    offsets, axis_weights = [], []
    for start, extent in zip(block.start, block.size):
        tile_starts = np.arange(
            -(-max(start - size + 1, 0) // stride) * stride, start + extent, stride
        )
        index_in_tile = np.arange(start, start + extent) - tile_starts[:, None]
        in_tile = (index_in_tile >= 0) & (index_in_tile < size)
        offsets.append(tile_starts - start + size - 1)
        axis_weights.append(in_tile / in_tile.sum(axis=0))

    windows = sliding_window_view(block.values, (size,) * 3)
    scores = np.zeros([len(tile_starts) for tile_starts in offsets])
    for layer, k in enumerate(offsets[2]):
        tiles = windows[offsets[0][:, None], offsets[1], k]
        has_data = ~np.isnan(tiles).all(axis=(2, 3, 4))
        if has_data.any():
            scores[has_data, layer] = model(tiles[has_data])
    # The mean over a voxel's tiles is separable, so compute it one axis at a time.
    for weights in axis_weights:
        scores = np.tensordot(scores, weights, axes=(0, 0))
    scores[np.isnan(block.shifted(block.values, 0))] = np.nan

    chunk_depth = max(1, TILE_VOXELS // (block.size[0] * block.size[1]))
    for k in range(0, block.size[2], chunk_depth):
        chunk = scores[:, :, k : k + chunk_depth]
        box = {
            "corner": [block.start + (0, 0, k)],
            "size": [chunk.shape],
            "voxels": arrays.to_list_array(chunk.ravel("F")),
        }
        yield {"shape": [block.shape], "affine": [block.facts["affine"]], **box}


def voxel_scores(
    heatmaps: DataFrame, size: int, stride: int, threshold: float
) -> DataFrame:
    """Return one row per scored voxel, with its tile count and whether its score is at least ``threshold``."""

    def count_axis_tiles(index: Column) -> Column:
        return (
            int_div(index, stride)
            - int_div(F.greatest(index - size + 1, F.lit(0)) + stride - 1, stride)
            + 1
        )

    score, (n_i, n_j, n_k) = F.col("intensity"), (
        count_axis_tiles(F.col(name)) for name in INDEX
    )
    n_tiles = (n_i * n_j * n_k).cast("int").alias("n_tiles")
    scored_voxels = explode_boxes(heatmaps).filter(~F.isnan(score))
    return scored_voxels.select(
        *VOXEL_KEY,
        n_tiles,
        score.alias("score"),
        (score >= threshold).alias("detected")
    )
