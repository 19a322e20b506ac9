"""Reorient volumes with flipped or permuted axes to the canonical orientation: i along +x, j along +y, k along +z.

Each index axis is mapped to its dominant world axis. A volume whose axes do not map to three
distinct world axes is left unchanged. Voxels are only reindexed, never interpolated.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxarch import arrays
from voxarch.functions import affine as A
from voxarch.functions.numeric import sum_columns
from voxarch.operators.boxes import explode_boxes
from voxarch.operators.volumes import INDEX, dimensions, slice_count


def with_orientation(slabs: DataFrame) -> DataFrame:
    """Add ``mapped`` and, for each new axis, its ``source`` axis, ``flipped`` and ``new_shape``."""
    affine, targets, mapped, source = A.vector("affine", "targets", "mapped", "source")

    def find_dominant_axis(direction: A.Vector) -> Column:
        """Return an index axis's dominant world axis, or -1 for a zero vector. Ties prefer x, then y."""
        x, y, z = map(F.abs, direction)
        return (
            F.when(z > F.greatest(x, y), 2).when(y > x, 1).when(x > 0, 0).otherwise(-1)
        )

    sources = [
        F.when(mapped, F.array_position(targets, w) - 1).otherwise(w).cast("int")
        for w in range(3)
    ]
    return (
        slabs.withColumn(
            "targets", F.array(*map(find_dominant_axis, zip(*A.linear_rows(affine))))
        )
        .withColumn("mapped", F.sort_array(targets) == F.lit([0, 1, 2]))
        .withColumn("source", F.array(*sources))
        .withColumn(
            "flipped",
            F.array(*[mapped & (affine[4 * w + source[w]] < 0) for w in range(3)]),
        )
        .withColumn(
            "new_shape", F.array(*[F.col("shape")[source[w]] for w in range(3)])
        )
        .drop("targets")
    )


def reoriented_boxes(slabs: DataFrame) -> DataFrame:
    """Reorient each slab independently, updating the shape and affine to preserve every voxel's world position.

    A reoriented slab may no longer contain full slices, so the rows are :mod:`~voxarch.operators.boxes`. No shuffle
    is needed, and a missing slab produces no box. Use ``boxes_to_slabs`` to convert the result back to slabs.
    """

    @F.arrow_udf("array<double>")
    def reorient_voxels(
        voxels: pa.Array, sizes: pa.Array, sources: pa.Array, flips: pa.Array
    ) -> pa.Array:
        reoriented = []
        for slab, size, source, flipped in zip(
            voxels, sizes.to_pylist(), sources.to_pylist(), flips.to_pylist()
        ):
            block = slab.values.to_numpy().reshape(size, order="F").transpose(source)
            reoriented.append(np.flip(block, np.flatnonzero(flipped)).ravel(order="F"))
        return arrays.to_list_array(
            np.concatenate(reoriented), list(map(len, reoriented))
        )

    source, flipped, new_shape = A.vector("source", "flipped", "new_shape")
    old_size = F.array(*dimensions()[:2], slice_count())
    size = [old_size[source[w]] for w in range(3)]
    offset = [F.when(source[w] == 2, F.col("k_start")).otherwise(0) for w in range(3)]
    corner = [
        F.when(flipped[w], new_shape[w] - offset[w] - size[w]).otherwise(offset[w])
        for w in range(3)
    ]
    return with_orientation(slabs.filter(F.size("voxels") > 0)).select(
        "patient_id",
        new_shape.alias("shape"),
        _reoriented_affine().alias("affine"),
        F.array(*corner).alias("corner"),
        F.array(*size).alias("size"),
        reorient_voxels("voxels", old_size, source, flipped).alias("voxels"),
        "mapped",
        "source",
        "flipped",
    )


def voxel_index_mapping(boxes: DataFrame) -> DataFrame:
    """Return every voxel of :func:`reoriented_boxes` with its original and reoriented index."""
    new_index = A.vector(*INDEX)
    source = F.col("source")
    flipped = F.col("flipped")
    unflipped = [
        F.when(flipped[w], size - 1 - new_index[w]).otherwise(new_index[w])
        for w, size in enumerate(dimensions())
    ]
    old_index = [
        F.coalesce(*[F.when(source[w] == axis, unflipped[w]) for w in range(3)])
        for axis in range(3)
    ]
    index_cols = [
        *A.alias_vector(old_index, *INDEX),
        *A.alias_vector(new_index, "new_i", "new_j", "new_k"),
    ]
    return explode_boxes(boxes).select("patient_id", *index_cols, "intensity", "mapped")


def _reoriented_affine() -> Column:
    affine, source, flipped = A.vector("affine", "source", "flipped")
    entries = []
    for row, origin in enumerate(A.origin(affine)):
        steps = [affine[4 * row + source[w]] for w in range(3)]
        flip_offsets = [
            F.when(flipped[w], steps[w] * (F.col("new_shape")[w] - 1)).otherwise(0)
            for w in range(3)
        ]
        entries += [
            F.when(flipped[w], 0 - steps[w]).otherwise(steps[w]) for w in range(3)
        ]
        entries.append(origin + sum_columns(flip_offsets))
    return F.concat(F.array(*entries), F.slice(affine, 13, 4))
