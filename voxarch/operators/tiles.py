"""Neighbourhood operations on volumes of any size, processed in tiles of bounded size.

Slabs are split into strips and shuffled by tile. A tile spans the full i axis and a square in j and k,
so each strip is a contiguous range of its slab. Voxels are shuffled once, as arrays, along with a thin
halo. Self-joining voxel rows with their neighbours would shuffle each voxel up to 27 times.
"""

from collections.abc import Callable, Iterable, Iterator
from math import ceil
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voxarch import arrays
from voxarch.operators.volumes import dimensions, explode_slices, volume_headers

# 4 MiB of doubles: 512 × 32 × 32 voxels of a 512³ volume.
TILE_VOXELS = 1 << 19

Columns = dict[str, np.ndarray | pa.Array | list]


class Tile(NamedTuple):
    """A rectangular block of a volume. Arrays are indexed ``[i, j, k]``."""

    shape: np.ndarray
    """Shape of the full volume."""
    affine: np.ndarray
    """The volume's 3×4 voxel-to-world matrix."""
    facts: dict[str, Any]
    """Metadata from the remaining slab columns, which must be constant within a volume."""
    number: int
    """Tile index within the volume. Tiles with nearby indices are spatially close."""
    capacity: int
    """Maximum number of voxels per tile for this volume."""
    start: np.ndarray
    """Index of the tile's first interior (non-halo) voxel."""
    size: np.ndarray
    """Shape of the tile, excluding the halo."""
    values: np.ndarray
    """Interior and halo voxels. NaN where out of bounds, missing or non-finite."""
    stored: np.ndarray
    """Mask over interior slices, false where a slice is missing."""

    @property
    def threshold(self) -> float:
        """The hard-tissue intensity threshold. Requires slabs from ``with_finite_range``."""
        return np.inf if self.facts["threshold"] is None else self.facts["threshold"]

    def hard(self) -> np.ndarray:
        """Return the hard-tissue mask of ``values``."""
        return self.values > self.threshold

    def shifted(self, array: np.ndarray, offset: np.ndarray) -> np.ndarray:
        """Return the element at ``offset`` from each interior voxel in an array shaped like ``values``."""
        window_start = (array.shape - self.size) // 2 + offset
        return array[tuple(map(slice, window_start, window_start + self.size))]

    def flat_index(self, local_index: np.ndarray) -> np.ndarray:
        """Convert indices relative to ``start`` into the volume's flat index, ``(i × ny + j) × nz + k``."""
        return (local_index + self.start) @ np.array(
            [self.shape[1] * self.shape[2], self.shape[2], 1]
        )


def map_tiles(
    slabs: DataFrame,
    kernel: Callable[[Tile], Iterable[Columns]],
    schema: str,
    *,
    halo: int = 0,
    include_lost: bool = False,
    tile_voxels: int = TILE_VOXELS,
) -> DataFrame:
    """Apply ``kernel`` to each tile and add ``patient_id``. The kernel must yield columns matching ``schema``.

    Tiles with no stored voxels are skipped unless ``include_lost`` is set.
    """
    output_schema = StructType.fromDDL(f"patient_id string, {schema}")
    arrow_schema = to_arrow_schema(output_schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strips = pa.Table.from_batches(batches)
        for columns in kernel(_assemble_tile(strips, halo)):
            patient_ids = pa.repeat(
                strips["patient_id"][0], len(next(iter(columns.values())))
            )
            yield pa.record_batch({"patient_id": patient_ids, **columns}).cast(
                arrow_schema
            )

    strips = _split_into_strips(slabs, halo, tile_voxels)
    if include_lost:
        strips = strips.unionByName(
            _enumerate_tiles(slabs, tile_voxels), allowMissingColumns=True
        )
    return strips.groupBy("patient_id", "tile_j", "tile_k").applyInArrow(
        apply_kernel, output_schema
    )


def _tile_edge_length(tile_voxels: int) -> Column:
    """Return the tile extent along j and k."""
    return F.greatest(F.sqrt(tile_voxels / dimensions()[0]).cast("int"), F.lit(1))


def _tile_starts(first: Column, last: Column) -> Column:
    """Explode into the start index of each tile that overlaps the range ``first .. last`` along an axis."""
    edge_length = F.col("edge")
    return F.explode(F.sequence(first - first % edge_length, last, edge_length))


def _split_into_strips(slabs: DataFrame, halo: int, tile_voxels: int) -> DataFrame:
    nx, ny, nz = dimensions()
    k = F.col("k_start")
    start_j = F.greatest(F.col("tile_j") - halo, F.lit(0))
    end_j = F.least(F.col("tile_j") + F.col("edge") + halo, ny)
    return (
        explode_slices(slabs)
        .withColumn("edge", _tile_edge_length(tile_voxels))
        .withColumn(
            "tile_k",
            _tile_starts(F.greatest(k - halo, F.lit(0)), F.least(k + halo, nz - 1)),
        )
        .withColumn("tile_j", _tile_starts(F.lit(0), ny - 1))
        .withColumn(
            "voxels", F.slice("voxels", start_j * nx + 1, (end_j - start_j) * nx)
        )
    )


def _enumerate_tiles(slabs: DataFrame, tile_voxels: int) -> DataFrame:
    _, ny, nz = dimensions()
    return (
        volume_headers(slabs)
        .withColumn("edge", _tile_edge_length(tile_voxels))
        .withColumn("tile_k", _tile_starts(F.lit(0), nz - 1))
        .withColumn("tile_j", _tile_starts(F.lit(0), ny - 1))
    )


def _assemble_tile(strips: pa.Table, halo: int) -> Tile:
    metadata = strips.drop_columns(["voxels"]).slice(0, 1).to_pylist()[0]
    shape = np.array(metadata["shape"])
    edge_length = metadata["edge"]
    start = np.array([0, metadata["tile_j"], metadata["tile_k"]])
    size = np.minimum(shape - start, [shape[0], edge_length, edge_length])

    values = np.full(size + 2 * halo, np.nan, order="F")
    stored = np.zeros(size[2] + 2 * halo, bool)
    start_j = max(halo - start[1], 0)
    for k, strip in zip(strips["k_start"].to_pylist(), strips["voxels"]):
        if strip.is_valid:
            lines = strip.values.to_numpy().reshape(-1, shape[0])
            values[
                halo : halo + shape[0],
                start_j : start_j + len(lines),
                k - start[2] + halo,
            ] = lines.T
            stored[k - start[2] + halo] = True
    values[np.isinf(values)] = np.nan

    return Tile(
        shape=shape,
        affine=arrays.to_matrix(strips["affine"][0]),
        facts=metadata,
        number=int(
            start[2] // edge_length * ceil(shape[1] / edge_length)
            + start[1] // edge_length
        ),
        capacity=int(shape[0]) * edge_length**2,
        start=start,
        size=size,
        values=values,
        stored=stored[halo : halo + size[2]],
    )
