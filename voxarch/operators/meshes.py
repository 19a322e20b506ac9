"""Transforms, measurements and quality checks for jaw scan meshes.

A mesh is one row ``(patient_id, jaw, points, faces)``, and ``(patient_id, jaw)`` must be unique. A point's
id is its index in ``points``. Exploded points have the schema ``(patient_id, jaw, point_id, x, y, z)``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxarch.functions.affine import (
    Vector,
    apply_affine,
    cross,
    alias_vector,
    norm,
    subtract,
    vector,
)
from voxarch.functions.numeric import all_of, int_div
from voxarch.functions.rigid import AXES, identity_affine, pose_affine, rotate
from voxarch.operators.joins import broadcast_or_salted_join
from voxarch.operators.poses import JAW_KEY

POINT_KEY = [*JAW_KEY, "point_id"]
FACE_VECTOR = ("vx", "vy", "vz")

# A point's normal is undefined if the sum of its face normals is shorter than this.
MIN_NORMAL_LENGTH = 1e-9


def coordinates(point: Column) -> Vector:
    """Return the coordinate fields of a point struct."""
    return [point[axis] for axis in AXES]


def bounding_box(prefix: str = "") -> dict[str, Column]:
    """Return the bounding box columns ``min_x`` to ``max_z`` for a row's ``points``."""
    bound_fns = {"min": F.array_min, "max": F.array_max}
    return {
        f"{prefix}{bound}_{axis}": fn(f"points.{axis}")
        for bound, fn in bound_fns.items()
        for axis in AXES
    }


def bounding_box_aggs() -> list[Column]:
    """Return the aggregate expressions ``min_x`` to ``max_z`` for exploded points."""
    bound_fns = {"min": F.min, "max": F.max}
    return [
        fn(axis).alias(f"{bound}_{axis}")
        for bound, fn in bound_fns.items()
        for axis in AXES
    ]


def box_corners(prefix: str = "") -> tuple[Vector, Vector]:
    """Return the minimum and maximum corners of a row's bounding box."""
    return tuple(
        [F.col(f"{prefix}{bound}_{axis}") for axis in AXES] for bound in ("min", "max")
    )


def mesh_points(meshes: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode meshes into one row per point, passing through ``extra_cols``."""
    points = meshes.select(
        *JAW_KEY, *extra_cols, F.posexplode("points").alias("point_id", "point")
    )
    return points.select(
        *JAW_KEY, F.col("point_id").cast("long"), "point.*", *extra_cols
    )


def mesh_triangles(
    meshes: DataFrame, *extra_cols: str, null_unless: Column | None = None
) -> DataFrame:
    """Explode meshes into one row per triangle, with its ``face``, normal ``(vx, vy, vz)`` and ``extra_cols``.

    The normal's length is twice the triangle's area. ``null_unless`` is an optional predicate on ``face``. If set,
    triangles that fail it become null and a mesh without triangles yields one null triangle, so no mesh is dropped.
    """
    a, b, c = (
        coordinates(F.col("points")[F.col("face")[corner]]) for corner in range(3)
    )
    normal = alias_vector(cross(subtract(b, a), subtract(c, a)), *FACE_VECTOR)
    if null_unless is None:
        triangles = meshes.withColumn("face", F.explode("faces"))
    else:
        triangles = meshes.withColumn("face", F.explode_outer("faces"))
        triangles = triangles.withColumn("face", F.when(null_unless, F.col("face")))
    return triangles.select(*JAW_KEY, "face", *normal, *extra_cols)


def mesh_head(meshes: DataFrame, n: int = 3) -> DataFrame:
    """Return the first ``n`` points of each mesh, without its faces."""
    return meshes.select(*JAW_KEY, F.slice("points", 1, n).alias("points"))


def translate_points(
    points: DataFrame, tx: float | Column, ty: float | Column, tz: float | Column
) -> DataFrame:
    """Add an offset to every point."""
    return points.withColumns(
        {axis: F.col(axis) + offset for axis, offset in zip(AXES, (tx, ty, tz))}
    )


def rotate_points(
    points: DataFrame, axis: str, degrees: float | Column, where: Column | None = None
) -> DataFrame:
    """Rotate points about a world axis. If ``where`` is given, only matching points are rotated."""
    point = vector(*AXES)
    rotated = rotate(point, axis, F.lit(degrees))
    if where is not None:
        rotated = [
            F.when(where, new).otherwise(old) for new, old in zip(rotated, point)
        ]
    return points.withColumns(dict(zip(AXES, rotated)))


def with_pose(meshes: DataFrame, poses: DataFrame) -> DataFrame:
    """Add each jaw's ``pose`` as an affine transform, defaulting to the identity."""
    affine = pose_affine(vector("tx", "ty", "tz"), vector("rx", "ry", "rz"))
    joined = broadcast_or_salted_join(
        meshes, poses.select(*JAW_KEY, affine.alias("pose")), JAW_KEY, how="left"
    )
    return joined.withColumn("pose", F.coalesce("pose", identity_affine()))


def apply_jaw_poses(meshes: DataFrame, poses: DataFrame) -> DataFrame:
    """Transform each jaw's points by its pose. Poses are joined before exploding to avoid shuffling point rows."""
    points = mesh_points(with_pose(meshes, poses), "pose")
    return points.select(
        *POINT_KEY, *alias_vector(apply_affine(F.col("pose"), vector(*AXES)), *AXES)
    )


def mesh_quality_report(meshes: DataFrame) -> DataFrame:
    """Compute the size, surface area and defect counts of each mesh with non-null ``points``.

    Triangles with a repeated point id are counted as degenerate and excluded from the area and edge
    counts. An edge is open (boundary) if it belongs to one triangle, and overshared (non-manifold) if it
    belongs to three or more. If ``patient_id`` or ``jaw`` is null, all of the mesh's triangles count as degenerate.

    Each mesh is read once and aggregated map-side, so only one summary row per mesh is shuffled.
    """
    has_key = all_of(F.col(name).isNotNull() for name in JAW_KEY)
    # Compute all counts in one projection, since each projection with a lambda holds its own copy of the mesh.
    meshes_with_counts = meshes.filter(F.col("points").isNotNull()).select(
        *JAW_KEY,
        F.size("points").cast("long").alias("n_points"),
        F.size(_faces_or_empty()).cast("long").alias("n_faces"),
        F.size(F.array_distinct(F.flatten(_faces_or_empty()))).alias("n_used"),
        F.when(has_key, _compute_once(_sorted_edges(), _count_edges)).alias("edges"),
        "faces",
        "points",
    )
    count_cols = ["n_points", "n_faces", "n_used"]
    return (
        mesh_triangles(
            meshes_with_counts,
            *count_cols,
            "edges",
            null_unless=has_key & _is_non_degenerate(F.col("face")),
        )
        .groupBy(*JAW_KEY)
        .agg(
            F.sum(norm(vector(*FACE_VECTOR)) / 2).alias("area"),
            *[F.first(name).alias(name) for name in count_cols],
            *[
                F.first(f"edges.{name}").alias(name)
                for name in ("n_sound", "n_open_edges", "n_overshared_edges")
            ],
        )
        .fillna(0)
        .select(
            *JAW_KEY,
            "n_points",
            "n_faces",
            (F.col("n_points") - F.col("n_used")).alias("n_unused_points"),
            (F.col("n_faces") - F.col("n_sound")).alias("n_degenerate"),
            "area",
            "n_open_edges",
            "n_overshared_edges",
        )
    )


def mesh_point_normals(meshes: DataFrame) -> DataFrame:
    """Compute each point's unit normal from the area-weighted mean of its face normals, or null if undefined.

    Face normals are summed map-side, so only one row per point is shuffled.
    """
    meshes = meshes.filter(F.size("points") > 0)
    normal_sums = (
        mesh_triangles(meshes)
        .withColumn("point_id", F.explode("face"))
        .groupBy(*POINT_KEY)
        .agg(*[F.sum(component).alias(component) for component in FACE_VECTOR])
    )
    length = norm(vector(*FACE_VECTOR))
    unit_normal = [
        F.when(length >= MIN_NORMAL_LENGTH, component / length)
        for component in vector(*FACE_VECTOR)
    ]
    normals = normal_sums.select(
        *POINT_KEY, *alias_vector(unit_normal, "normal_x", "normal_y", "normal_z")
    )

    unused_ids = F.array_except(
        F.sequence(F.lit(0), F.size("points") - 1), F.flatten(_faces_or_empty())
    )
    unused_points = meshes.select(*JAW_KEY, F.explode(unused_ids).alias("point_id"))
    return normals.unionByName(unused_points, allowMissingColumns=True).withColumn(
        "point_id", F.col("point_id").cast("long")
    )


def _faces_or_empty() -> Column:
    return F.coalesce("faces", F.array().cast("array<array<int>>"))


def _face_edges(face: Column) -> list[tuple[Column, Column]]:
    return [(face[0], face[1]), (face[1], face[2]), (face[2], face[0])]


def _is_non_degenerate(face: Column) -> Column:
    return all_of(p != q for p, q in _face_edges(face))


def _compute_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return ``fn(value)``, evaluating ``value`` only once even if ``fn`` references it repeatedly."""
    return F.transform(F.array(value), fn)[0]


def _sorted_edges() -> Column:
    """Return the undirected edges of a row's non-degenerate triangles, encoded as integers and sorted."""

    def encode_edges(edge_idx: int) -> Column:
        def encode_edge(face: Column) -> Column:
            p, q = _face_edges(face)[edge_idx]
            return F.least(p, q) * (1 << 32) + F.greatest(p, q)

        return F.transform(F.filter("faces", _is_non_degenerate), encode_edge)

    return F.sort_array(F.concat(*map(encode_edges, range(3))))


def _count_edges(edges: Column) -> Column:
    """Count non-degenerate triangles, open edges and overshared edges from :func:`_sorted_edges`.

    The array is sorted, so an edge's run length is the number of triangles that share it.
    """

    def occurs_at(edge: Column, index: Column) -> Column:
        return edge.eqNullSafe(F.get(edges, index))

    open_edges = F.filter(
        edges, lambda edge, i: ~occurs_at(edge, i - 1) & ~occurs_at(edge, i + 1)
    )
    overshared_edges = F.filter(
        edges, lambda edge, i: occurs_at(edge, i + 2) & ~occurs_at(edge, i - 1)
    )
    return F.struct(
        int_div(F.size(edges), 3).alias("n_sound"),
        F.size(open_edges).cast("long").alias("n_open_edges"),
        F.size(overshared_edges).cast("long").alias("n_overshared_edges"),
    )
