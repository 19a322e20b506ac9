"""Contours of posed jaw scans on each CT slice, the standard way to check alignment visually."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxarch.functions.affine import apply_affine, alias_vector
from voxarch.operators.meshes import coordinates, with_pose
from voxarch.operators.overlay import with_voxel_frame
from voxarch.operators.poses import JAW_KEY
from voxarch.operators.volumes import dimensions, volume_headers


def jaw_slice_contours(
    meshes: DataFrame, poses: DataFrame, slabs: DataFrame
) -> DataFrame:
    """Return one segment, in fractional voxel indices, per intersection of a triangle with a slice ``k``.

    A vertex exactly on a slice is treated as below it, which avoids gaps and duplicate segments. Each segment
    starts on the edge between the triangle's lowest and highest vertices. No voxel data is read.
    """
    posed_meshes = with_voxel_frame(
        with_pose(meshes.filter(F.size("points") > 0), poses), volume_headers(slabs)
    )
    indices = [
        apply_affine(F.col("to_index"), coordinates(F.col("points")[F.col("face")[n]]))
        for n in range(3)
    ]
    sorted_vertices = F.sort_array(
        F.array(
            *[F.struct(*alias_vector([k, i, j], "k", "i", "j")) for i, j, k in indices]
        )
    )
    low, middle, high = (F.col("corners")[n] for n in range(3))
    first_slice = F.greatest(F.ceil(low["k"]), F.lit(0))
    last_slice = F.least(F.ceil(high["k"]), dimensions()[2]) - 1

    def intersect_edge(start: Column, end: Column) -> list[Column]:
        fraction = (F.col("k") - start["k"]) / (end["k"] - start["k"])
        return [start[axis] + fraction * (end[axis] - start[axis]) for axis in "ij"]

    opposite_vertex = F.when(middle["k"] > F.col("k"), low).otherwise(high)
    return (
        posed_meshes.select("*", F.posexplode("faces").alias("face_id", "face"))
        .withColumn("corners", sorted_vertices)
        .withColumn(
            "k",
            F.explode(
                F.when(first_slice <= last_slice, F.sequence(first_slice, last_slice))
            ),
        )
        .select(
            *JAW_KEY,
            F.col("k").cast("int"),
            F.col("face_id").cast("long"),
            *alias_vector(intersect_edge(low, high), "start_i", "start_j"),
            *alias_vector(intersect_edge(middle, opposite_vertex), "end_i", "end_j"),
        )
    )
