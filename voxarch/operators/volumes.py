"""Geometry, voxel transforms and per-volume statistics for CT volumes.

A volume is stored as slabs ``(patient_id, k_start, shape, affine, voxels)``. A slab holds complete slices
starting at ``k_start``, with i varying fastest, and must not be duplicated. Slabs may be missing: either
absent or with null voxels. Voxels are exploded into rows only within a task and aggregated before any shuffle.
"""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voxarch.functions import affine as A
from voxarch.functions.numeric import (
    finite_max,
    finite_min,
    int_div,
    is_finite,
    sigmoid,
)
from voxarch.operators.joins import broadcast_or_salted_join, fits_broadcast
from voxarch.sources.scratch import checkpoint

INDEX = ("i", "j", "k")
VOXEL_KEY = ["patient_id", *INDEX]
STRIP_KEY = ["patient_id", "k", "j_start"]

# Lines per strip: 64 KiB for a volume that is 512 voxels wide.
STRIP_LINES = 16

# Steepness of the opacity sigmoid, which equals 0.5 at the midpoint of a volume's intensity range.
OPACITY_GAIN = 20


def dimensions() -> A.Vector:
    """Return the ``(nx, ny, nz)`` of a row's volume."""
    return [F.col("shape")[axis] for axis in range(3)]


def slice_count() -> Column:
    """Return the number of slices in a row's slab."""
    nx, ny, _ = dimensions()
    return int_div(F.size("voxels"), nx * ny).cast("int")


def is_blank() -> Column:
    """Return whether a row's voxels are all finite and equal."""
    max_value = F.array_max("voxels")
    return is_finite(max_value) & (max_value == F.array_min("voxels"))


def volume_headers(slabs: DataFrame) -> DataFrame:
    """Return one ``(patient_id, shape, affine)`` row per volume without reading voxels. Tolerates duplicate slabs."""
    return slabs.select("patient_id", "shape", "affine").dropDuplicates(["patient_id"])


def explode_slices(slabs: DataFrame) -> DataFrame:
    """Split slabs into single-slice slabs."""
    nx, ny, _ = dimensions()
    slice_offset = F.col("step")
    return (
        slabs.filter(F.size("voxels") > 0)
        .withColumn("step", F.explode(F.sequence(F.lit(0), slice_count() - 1)))
        .withColumns(
            {
                "k_start": F.col("k_start") + slice_offset,
                "voxels": F.slice("voxels", slice_offset * nx * ny + 1, nx * ny),
            }
        )
        .drop("step")
    )


def explode_strips(slabs: DataFrame) -> DataFrame:
    """Split slabs into strips of up to :data:`STRIP_LINES` lines of slice ``k``, starting at line ``j_start``."""
    nx, ny, _ = dimensions()
    return (
        explode_slices(slabs)
        .withColumnRenamed("k_start", "k")
        .withColumn(
            "j_start", F.explode(F.sequence(F.lit(0), ny - 1, F.lit(STRIP_LINES)))
        )
        .withColumn(
            "voxels", F.slice("voxels", F.col("j_start") * nx + 1, STRIP_LINES * nx)
        )
    )


def strip_start(j: Column) -> Column:
    """Return the ``j_start`` of the strip containing line ``j``."""
    return j - j % STRIP_LINES


def explode_strip_voxels(strips: DataFrame) -> DataFrame:
    """Explode strips into one row per voxel, adding its ``offset`` in the strip, ``i``, ``j`` and ``intensity``."""
    # Whole-stage codegen buffers all rows produced from one input row, which is hundreds of megabytes
    # for a slab. The lambda forces a codegen boundary here, so voxels are exploded one strip at a time.
    strips = strips.withColumn(
        "voxels", F.explode(F.transform(F.array("voxels"), lambda strip: strip))
    )
    nx, offset = dimensions()[0], F.col("offset")
    voxels = strips.select("*", F.posexplode("voxels").alias("offset", "intensity"))
    return voxels.withColumns(
        {"i": offset % nx, "j": F.col("j_start") + int_div(offset, nx).cast("int")}
    )


def explode_voxels(slabs: DataFrame) -> DataFrame:
    """Explode slabs into one row per voxel, with the volume's columns, ``i``, ``j``, ``k`` and ``intensity``."""
    return explode_strip_voxels(explode_strips(slabs))


def finite_ranges(slabs: DataFrame) -> DataFrame:
    """Return each volume's ``lowest`` and ``highest`` finite values and their midpoint, the hard-tissue ``threshold``."""
    min_value = F.min(finite_min(F.col("voxels")))
    max_value = F.max(finite_max(F.col("voxels")))
    return slabs.groupBy("patient_id").agg(
        min_value.alias("lowest"),
        max_value.alias("highest"),
        ((min_value + max_value) / 2).alias("threshold"),
    )


def with_finite_range(slabs: DataFrame) -> DataFrame:
    """Add the volume's :func:`finite_ranges` columns to each slab."""
    return broadcast_or_salted_join(
        slabs, finite_ranges(slabs), ["patient_id"], spread_by=["k_start"]
    )


def is_hard() -> Column:
    """Return whether a row's ``intensity`` is finite and above the hard-tissue ``threshold``."""
    return is_finite(F.col("intensity")) & (F.col("intensity") > F.col("threshold"))


def volume_intensity_range(slabs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return each volume's voxel count, min, max and ``passthrough_cols``. Any NaN makes both min and max NaN.

    Slabs are summarised map-side and then deduplicated, so duplicate slabs do not affect the result.
    """
    slab_stats = slabs.select(
        "patient_id",
        *passthrough_cols,
        "k_start",
        F.array_size("voxels").alias("size"),
        F.array_min("voxels").alias("low"),
        F.array_max("voxels").alias("high"),
    )
    max_value = F.max("high")
    return (
        slab_stats.distinct()
        .groupBy("patient_id", *passthrough_cols)
        .agg(
            F.coalesce(F.sum("size"), F.lit(0)).alias("n_voxels"),
            F.when(F.isnan(max_value), max_value)
            .otherwise(F.min("low"))
            .alias("min_value"),
            max_value.alias("max_value"),
        )
    )


def grid_geometry() -> list[Column]:
    """Return the dimensions, spacing and origin of the regular grid a viewer uses to display a row's volume."""
    affine = F.col("affine")
    return [
        *A.alias_vector(dimensions(), "nx", "ny", "nz"),
        *A.alias_vector(A.spacing(affine), "sx", "sy", "sz"),
        *A.alias_vector(A.origin(affine), "ox", "oy", "oz"),
    ]


def volume_geometry(slabs: DataFrame) -> DataFrame:
    """Return each volume's regular grid and ``axis_aligned``, which is true if the grid matches voxel world positions."""
    axis_aligned = A.is_axis_aligned(F.col("affine")).alias("axis_aligned")
    return volume_headers(slabs).select("patient_id", *grid_geometry(), axis_aligned)


def volume_world_bounds(slabs: DataFrame) -> DataFrame:
    """Return each volume's world bounding box, voxel volume and maximum voxel displacement on its regular grid."""
    affine = F.col("affine")
    min_index = [F.lit(0)] * 3
    max_index = [size - 1 for size in dimensions()]
    world_min, world_max = A.transform_bounds(affine, min_index, max_index)
    # Displacement is a convex function of the index, so its maximum is at a corner.
    corners = F.array(
        *[F.array(*corner) for corner in itertools.product(*zip(min_index, max_index))]
    )

    def compute_displacement(corner: Column) -> Column:
        index = [corner[axis] for axis in range(3)]
        return A.norm(
            A.subtract(A.apply_affine(affine, index), A.grid_position(affine, index))
        )

    return volume_headers(slabs).select(
        "patient_id",
        *A.alias_vector(world_min, "min_x", "min_y", "min_z"),
        *A.alias_vector(world_max, "max_x", "max_y", "max_z"),
        F.abs(A.determinant(affine)).alias("voxel_mm3"),
        F.array_max(F.transform(corners, compute_displacement)).alias("max_shift"),
    )


def voxel_to_world(slabs: DataFrame) -> DataFrame:
    """Return each voxel with its world coordinates ``(wx, wy, wz)`` in patient space."""
    world_position = A.apply_affine(F.col("affine"), A.vector(*INDEX))
    return explode_voxels(slabs).select(
        *VOXEL_KEY, *A.alias_vector(world_position, "wx", "wy", "wz"), "intensity"
    )


def volume_to_grid(slabs: DataFrame) -> DataFrame:
    """Return each voxel with its regular grid position and a ``flat_index`` in which k varies fastest."""
    _, ny, nz = dimensions()
    i, j, k = index = A.vector(*INDEX)
    flat_index = ((i.cast("long") * ny + j) * nz + k).alias("flat_index")
    position = A.alias_vector(A.grid_position(F.col("affine"), index), "x", "y", "z")
    return explode_voxels(slabs).select(*VOXEL_KEY, flat_index, *position, "intensity")


def voxel_opacity(slabs: DataFrame) -> DataFrame:
    """Compute each voxel's opacity as a sigmoid over its volume's finite range. Null for non-finite voxels."""
    value, min_value, max_value = A.vector("intensity", "lowest", "highest")
    normalised = F.coalesce(
        F.try_divide(value - min_value, max_value - min_value), F.lit(0.5)
    )
    opacity = F.when(is_finite(value), sigmoid(OPACITY_GAIN * (normalised - 0.5)))
    return explode_voxels(with_finite_range(slabs)).select(
        *VOXEL_KEY, value, opacity.alias("opacity")
    )


def volume_quality_report(slabs: DataFrame) -> DataFrame:
    """Count missing slices, blank slices and non-finite voxels per volume, with the mean and stddev of finite voxels."""
    voxels = (
        explode_slices(slabs)
        .withColumn("blank", is_blank())
        .select("patient_id", "blank", F.posexplode("voxels").alias("offset", "value"))
    )
    value = F.col("value")
    is_slice_start = F.col("offset") == 0
    finite_value = F.when(is_finite(value), value)
    stats = voxels.groupBy("patient_id").agg(
        F.count_if(is_slice_start).alias("n_slices"),
        F.count_if(is_slice_start & F.col("blank")).alias("n_blank_slices"),
        F.count(finite_value).alias("n_finite"),
        F.count_if(~is_finite(value)).alias("n_nonfinite"),
        F.avg(finite_value).alias("mean_value"),
        F.stddev_pop(finite_value).alias("std_value"),
    )
    n_missing = dimensions()[2] - F.col("n_slices")
    return (
        volume_headers(slabs)
        .join(stats, "patient_id", "left")
        .fillna(0, ["n_slices", "n_blank_slices", "n_finite", "n_nonfinite"])
        .select("patient_id", n_missing.alias("n_lost_slices"), *stats.columns[2:])
        .withColumn(
            "passed", F.greatest("n_lost_slices", "n_blank_slices", "n_nonfinite") == 0
        )
    )


def slice_checksums(slabs: DataFrame) -> DataFrame:
    """Compute ``n_finite``, ``value_sum``, ``i_moment`` and ``j_moment`` over the finite voxels of each slice ``k``.

    The moments detect voxels stored in the wrong order, which the sum alone cannot.
    """
    checksum_schema = StructType.fromDDL(
        "n_finite bigint, value_sum double, i_moment double, j_moment double"
    )

    def compute_checksums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stacks = _stacked_slices(batch["voxels"], batch["_width"])
            checksum_cols = [
                np.concatenate(parts) for parts in zip(*map(_stack_checksums, stacks))
            ]
            passthrough = batch.drop_columns(["voxels", "_width"])
            yield pa.record_batch(
                passthrough.columns + checksum_cols,
                names=passthrough.schema.names + checksum_schema.names,
            )

    # Avoid a scalar UDF: Spark would inline the slicing into the call and buffer a copy of the whole slab per slice.
    slices = explode_slices(slabs).withColumnRenamed("k_start", "k")
    output_schema = StructType([*slices.drop("voxels").schema, *checksum_schema])
    return slices.withColumn("_width", dimensions()[0]).mapInArrow(
        compute_checksums, output_schema
    )


def _stacked_slices(slices: pa.ListArray, widths: pa.Array) -> Iterator[np.ndarray]:
    """Yield each run of slices with the same width and size as one array view, indexed ``[slice, j, i]``."""
    layouts = zip(widths.to_numpy(), slices.value_lengths().to_numpy())
    start = 0
    for (nx, _), run in itertools.groupby(layouts):
        n_slices = len(list(run))
        yield slices.slice(start, n_slices).flatten().to_numpy().reshape(
            n_slices, -1, nx
        )
        start += n_slices


def _stack_checksums(values: np.ndarray) -> list[np.ndarray]:
    """Return the count, sum, i moment and j moment of the finite voxels in each slice of a stack."""
    finite_mask = np.isfinite(values)
    sums_by_i = values.sum(axis=1, where=finite_mask)
    sums_by_j = values.sum(axis=2, where=finite_mask)
    moments = [
        np.vecdot(sums, np.arange(sums.shape[1])) for sums in (sums_by_i, sums_by_j)
    ]
    return [finite_mask.sum(axis=(1, 2)), sums_by_i.sum(axis=1), *moments]


def hard_tissue_summary(slabs: DataFrame) -> DataFrame:
    """Return the size, mean intensity and patient-space centroid of each volume's hard tissue."""
    ranges = checkpoint(finite_ranges(slabs))
    stats = (
        explode_voxels(
            broadcast_or_salted_join(
                slabs,
                ranges,
                ["patient_id"],
                spread_by=["k_start"],
                fits=fits_broadcast(ranges),
            )
        )
        .filter(is_hard())
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("n_hard"),
            *[F.avg(name).alias(name) for name in ("intensity", *INDEX)],
        )
    )
    volumes = (
        volume_headers(slabs)
        .join(ranges, "patient_id")
        .join(stats, "patient_id", "left")
    )
    affine = F.col("affine")
    return volumes.fillna(0, ["n_hard"]).select(
        "patient_id",
        "threshold",
        "n_hard",
        (F.col("n_hard") * F.abs(A.determinant(affine))).alias("hard_mm3"),
        F.col("intensity").alias("mean_value"),
        *A.alias_vector(A.apply_affine(affine, A.vector(*INDEX)), "cx", "cy", "cz"),
    )
