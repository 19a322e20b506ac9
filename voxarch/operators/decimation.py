"""Mesh decimation for jaw scan previews, using vertex clustering (Rossignac and Borrel, 1993)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxarch.functions.affine import Vector, alias_vector, vector
from voxarch.functions.rigid import AXES
from voxarch.operators.meshes import coordinates, mesh_points
from voxarch.operators.poses import JAW_KEY

_CORNERS = ("a", "b", "c")


def decimate_meshes(meshes: DataFrame, cell_mm: float) -> DataFrame:
    """Merge the points in each grid cell into their centroid and return the remaining triangles.

    A triangle is kept if its vertices lie in three different cells. Triangles spanning the same cells are
    deduplicated to the one with the lowest ``face_id``. Each retains its ``face_id`` and winding order, with
    vertex coordinates in columns ``ax`` to ``cz``.
    """

    def to_grid_cell(point: Vector) -> Column:
        return F.struct(
            *alias_vector(
                [F.floor(coordinate / cell_mm) for coordinate in point], *AXES
            )
        )

    meshes = meshes.filter(F.size("points") > 0)
    centroids = (
        mesh_points(meshes)
        .groupBy(*JAW_KEY, to_grid_cell(vector(*AXES)))
        .agg(*map(F.avg, AXES))
    )
    a, b, c = vector(*_CORNERS)
    triangles = (
        meshes.select("*", F.posexplode("faces").alias("face_id", "face"))
        .withColumns(
            {
                name: to_grid_cell(coordinates(F.col("points")[F.col("face")[n]]))
                for n, name in enumerate(_CORNERS)
            }
        )
        .filter((a != b) & (b != c) & (c != a))
        .groupBy(*JAW_KEY, F.sort_array(F.array(a, b, c)))
        .agg(
            F.min(
                F.struct(F.col("face_id").cast("long").alias("face_id"), a, b, c)
            ).alias("first")
        )
        .select(*JAW_KEY, "first.*")
    )
    for corner in _CORNERS:
        corner_positions = centroids.toDF(
            *JAW_KEY, corner, *[corner + axis for axis in AXES]
        )
        triangles = triangles.join(
            corner_positions.hint("shuffle_hash"), [*JAW_KEY, corner]
        ).drop(corner)
    return triangles
