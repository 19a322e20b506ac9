"""Overlay jaw scans on the same patient's CT volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxarch.functions import affine as A
from voxarch.functions.numeric import all_of
from voxarch.functions.rigid import AXES, identity_affine
from voxarch.operators.joins import broadcast_or_salted_join
from voxarch.operators.meshes import (
    POINT_KEY,
    apply_jaw_poses,
    bounding_box,
    box_corners,
    bounding_box_aggs,
    mesh_points,
    with_pose,
)
from voxarch.operators.poses import JAW_KEY
from voxarch.operators.volumes import (
    INDEX,
    STRIP_KEY,
    STRIP_LINES,
    dimensions,
    explode_strips,
    is_hard,
    strip_start,
    explode_strip_voxels,
    volume_headers,
    with_finite_range,
)

# Prevents floating-point error from pushing positions exactly on a boundary to either side of it.
BORDER_TOLERANCE = 1e-9


def with_voxel_frame(meshes: DataFrame, headers: DataFrame) -> DataFrame:
    """Add the volume's ``shape`` and ``to_index``, an affine that applies ``pose`` and then maps to voxel indices.

    Meshes are dropped if their patient has no volume with an invertible affine.
    """
    affine = F.col("affine")
    frames = headers.filter(A.is_invertible(affine)).select(
        "patient_id", "shape", A.invert(affine).alias("inverse")
    )
    joined = broadcast_or_salted_join(meshes, frames, ["patient_id"])
    return joined.withColumn(
        "to_index", A.compose(F.col("inverse"), F.col("pose"))
    ).drop("inverse")


def mesh_intensity_probe(
    meshes: DataFrame, poses: DataFrame, slabs: DataFrame
) -> DataFrame:
    """Sample the nearest voxel for each posed point, for patients whose volume has an invertible affine.

    The index and intensity are null outside the volume. The intensity is also null if the slab is missing.
    """
    return _sample_nearest_voxels(
        with_pose(meshes, poses), volume_headers(slabs), slabs
    ).select(*POINT_KEY, *INDEX, "intensity")


def jaw_alignment_score(
    meshes: DataFrame, poses: DataFrame, slabs: DataFrame
) -> DataFrame:
    """Count each jaw's points on hard tissue before and after applying its pose.

    ``score`` is the fraction of posed points that lie on hard tissue.
    """
    variants = with_pose(meshes, poses).withColumn(
        "posed", F.explode(F.lit([False, True]))
    )
    variants = variants.withColumn(
        "pose", F.when(F.col("posed"), F.col("pose")).otherwise(identity_affine())
    )
    return (
        _sample_nearest_voxels(
            variants, volume_headers(slabs), with_finite_range(slabs), "posed"
        )
        .groupBy(*JAW_KEY)
        .agg(
            F.count_if("posed").alias("n_points"),
            F.count_if(is_hard() & ~F.col("posed")).alias("hits_before"),
            F.count_if(is_hard() & F.col("posed")).alias("hits_after"),
        )
        .withColumn("score", F.col("hits_after") / F.col("n_points"))
    )


def _sample_nearest_voxels(
    meshes: DataFrame, headers: DataFrame, slabs: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return each mesh point with the index and ``intensity`` of its nearest voxel. Requires a ``pose`` column.

    Points are joined to their strip and index into its array, so voxels are never exploded. Only strips that
    overlap a scan's bounding box are shuffled. Poses, frames and bounding boxes are each computed once.
    """
    meshes = with_voxel_frame(meshes, headers)
    to_index = F.col("to_index")

    nearest_idx = [
        F.floor(n + (0.5 + BORDER_TOLERANCE))
        for n in A.apply_affine(to_index, A.vector(*AXES))
    ]
    in_bounds = all_of(
        n.between(0, size - 1) for n, size in zip(A.vector(*INDEX), dimensions())
    )
    points = (
        mesh_points(meshes, *extra_cols, "to_index", "shape")
        .withColumns(dict(zip(INDEX, nearest_idx)))
        .select(
            *POINT_KEY,
            *extra_cols,
            *[F.when(in_bounds, F.col(n)).cast("int").alias(n) for n in INDEX]
        )
        .withColumn("j_start", strip_start(F.col("j")))
    )

    low, high = A.transform_bounds(to_index, *box_corners())
    index_bounds = (
        meshes.withColumns(bounding_box())
        .groupBy("patient_id")
        .agg(
            F.array(*map(F.min, low)).alias("first"),
            F.array(*map(F.max, high)).alias("last"),
        )
    )
    j_start, min_idx, max_idx = A.vector("j_start", "first", "last")
    strips = explode_strips(
        broadcast_or_salted_join(
            slabs, index_bounds, ["patient_id"], spread_by=["k_start"]
        )
    ).filter(
        j_start.between(min_idx[1] - STRIP_LINES, max_idx[1] + 1)
        & F.col("k").between(min_idx[2] - 1, max_idx[2] + 1)
    )
    offset = (F.col("j") - j_start) * dimensions()[0] + F.col("i")
    # Salt out-of-bounds points with negative slice indices, or they would all share one join key per patient.
    joined = points.withColumn(
        "k", F.coalesce("k", (-1 - F.col("point_id")).cast("int"))
    )
    joined = joined.join(strips.hint("merge"), STRIP_KEY, "left")
    return joined.withColumns(
        {"k": F.when(F.col("k") >= 0, F.col("k")), "intensity": F.get("voxels", offset)}
    )


def voxels_in_boxes(slabs: DataFrame, boxes: DataFrame, margin: float) -> DataFrame:
    """Join each box to the same patient's voxels whose position ``(x, y, z)`` is in the box padded by ``margin``.

    Strips that do not overlap the padded box are pruned before their voxels are exploded.
    """
    affine, j_start, k = A.vector("affine", "j_start", "k")
    (low, high), padding = box_corners(), margin + BORDER_TOLERANCE
    strip_low, strip_high = A.transform_bounds(
        affine,
        [F.lit(0), j_start, k],
        [dimensions()[0] - 1, j_start + STRIP_LINES - 1, k],
    )
    strips = explode_strips(
        broadcast_or_salted_join(slabs, boxes, ["patient_id"], spread_by=["k_start"])
    )
    strips = strips.filter(
        F.greatest(*A.subtract(strip_low, high), *A.subtract(low, strip_high))
        <= padding
    )

    voxels = explode_strip_voxels(strips).withColumns(
        dict(zip(AXES, A.apply_affine(affine, A.vector(*INDEX))))
    )
    in_bounds = [
        F.abs(F.col(axis) - (a + b) / 2) <= (b - a) / 2 + padding
        for axis, a, b in zip(AXES, low, high)
    ]
    return voxels.filter(all_of(in_bounds))


def jaw_region_crop(
    meshes: DataFrame, poses: DataFrame, slabs: DataFrame, margin: float
) -> DataFrame:
    """Return the voxels within ``margin`` millimetres of each posed jaw's bounding box along the world axes."""
    boxes = apply_jaw_poses(meshes, poses).groupBy(*JAW_KEY).agg(*bounding_box_aggs())
    return voxels_in_boxes(slabs, boxes, margin).select(*JAW_KEY, *INDEX, "intensity")
