"""Volumes stored as boxes: ``(patient_id, shape, affine, corner, size, voxels)``, with i varying fastest.

Unlike a slab, a box need not span whole slices. It can be written from the task that computed it, without a
shuffle, and missing regions of a volume need no fill value.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxarch import arrays
from voxarch.functions.numeric import int_div
from voxarch.operators.tiles import TILE_VOXELS
from voxarch.operators.volumes import INDEX, dimensions, explode_voxels


def explode_boxes(boxes: DataFrame) -> DataFrame:
    """Return one row per voxel with the box's columns, global indices ``i``, ``j`` and ``k``, and ``intensity``."""
    local_volumes = boxes.withColumns(
        {"whole_shape": F.col("shape"), "shape": F.col("size"), "k_start": F.lit(0)}
    )
    global_indices = {
        name: F.col(name) + F.col("corner")[axis] for axis, name in enumerate(INDEX)
    }
    return explode_voxels(local_volumes).withColumns(
        {**global_indices, "shape": F.col("whole_shape")}
    )


def boxes_to_slabs(boxes: DataFrame, slab_voxels: int = TILE_VOXELS) -> DataFrame:
    """Assemble boxes into slabs for the volume operators. Slices with any missing voxel are dropped."""
    nx, ny, _ = dimensions()
    depth = F.greatest(int_div(F.lit(slab_voxels), nx * ny), F.lit(1)).cast("int")
    corner = F.col("corner")
    size = F.col("size")
    k_start = F.col("k_start")
    part_start = F.greatest(corner[2], k_start)
    part_end = F.least(corner[2] + size[2], k_start + depth)
    slice_voxels = size[0] * size[1]
    slab_starts = F.sequence(
        corner[2] - corner[2] % depth, corner[2] + size[2] - 1, depth
    )
    parts = boxes.withColumn("k_start", F.explode(slab_starts)).select(
        "patient_id",
        "k_start",
        "shape",
        "affine",
        F.slice(
            "voxels",
            (part_start - corner[2]) * slice_voxels + 1,
            (part_end - part_start) * slice_voxels,
        ).alias("voxels"),
        F.array(corner[0], corner[1], part_start - k_start).alias("corner"),
        F.array(size[0], size[1], part_end - part_start).alias("size"),
    )
    return parts.groupBy("patient_id", "k_start").applyInArrow(
        _assemble_slabs, parts.drop("corner", "size").schema
    )


def _assemble_slabs(parts: pa.Table) -> pa.Table:
    corners, sizes = (np.array(parts[name].to_pylist()) for name in ("corner", "size"))
    nx, ny, _ = parts["shape"][0].as_py()
    slab = np.empty((nx, ny, (corners + sizes)[:, 2].max()), order="F")
    voxel_counts = np.zeros(slab.shape[2], np.int64)
    for corner, size, voxels in zip(corners, sizes, parts["voxels"]):
        slab[tuple(map(slice, corner, corner + size))] = (
            voxels.values.to_numpy().reshape(size, order="F")
        )
        voxel_counts[corner[2] : corner[2] + size[2]] += size[0] * size[1]
    is_complete = voxel_counts == nx * ny
    starts, ends = (
        np.flatnonzero(np.diff(is_complete, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    headers = parts.select(["patient_id", "shape", "affine"]).take(
        np.zeros(len(starts), int)
    )
    headers = headers.add_column(
        1, "k_start", pa.array(parts["k_start"][0].as_py() + starts, pa.int32())
    )
    return headers.append_column(
        "voxels",
        arrays.to_list_array(
            slab[:, :, is_complete].ravel(order="F"), (ends - starts) * nx * ny
        ),
    )
