"""Extract the hard-tissue isosurface as a triangle mesh using marching cubes (Lorensen and Cline, 1987).

A surface point lies between a voxel and its next neighbour along an axis, and its id is
``3 * flat_index + axis``. Ids are therefore consistent across tiles without any coordination.
"""

import itertools
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxarch import arrays
from voxarch.operators.tiles import TILE_VOXELS, Columns, Tile, map_tiles
from voxarch.operators.volumes import with_finite_range

_PATCH_SCHEMA = (
    "points array<struct<point_id: bigint, x: double, y: double, z: double>>,"
    " faces array<array<bigint>>, area double"
)

# Bit a of a corner index is its offset along axis a. An edge id is 3 × its lower corner + its axis.
_CORNERS = np.array([[corner >> axis & 1 for axis in range(3)] for corner in range(8)])
_AXIS_OFFSETS = np.eye(3, dtype=int)


def surface_patches(slabs: DataFrame, tile_voxels: int = TILE_VOXELS) -> DataFrame:
    """Return one ``(patient_id, points, faces, area)`` row per tile that intersects the surface.

    Each point belongs to exactly one patch, and faces may reference points in other patches of the volume.
    Faces wind counter-clockwise as seen from outside the hard tissue.
    """
    return map_tiles(
        with_finite_range(slabs),
        _build_patch,
        _PATCH_SCHEMA,
        halo=1,
        tile_voxels=tile_voxels,
    )


def surface_summary(patches: DataFrame) -> DataFrame:
    """Return the point count, point centroid, triangle count and area of each volume's surface."""
    point_stats = (
        patches.select("patient_id", F.inline("points"))
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("n_points"),
            *[F.avg(axis).alias(f"c{axis}") for axis in "xyz"],
        )
    )
    face_stats = patches.groupBy("patient_id").agg(
        F.sum(F.size("faces")).alias("n_faces"), F.sum("area").alias("area")
    )
    return point_stats.join(face_stats, "patient_id")


def surface_points(tile: Tile) -> tuple[np.ndarray, np.ndarray]:
    """Return world positions and ids of surface points on edges starting at the tile's interior voxels. Requires a halo."""
    finite_mask = ~np.isnan(tile.values)
    hard_mask = tile.hard()
    interior_finite = tile.shifted(finite_mask, _CORNERS[0])
    interior_hard = tile.shifted(hard_mask, _CORNERS[0])
    crossing_masks = [
        interior_finite
        & tile.shifted(finite_mask, offset)
        & (interior_hard != tile.shifted(hard_mask, offset))
        for offset in _AXIS_OFFSETS
    ]
    axis, *index = np.nonzero(crossing_masks)
    return _interpolate_edge_crossings(tile, np.column_stack(index), axis)


def _interpolate_edge_crossings(
    tile: Tile, index: np.ndarray, axis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the world position and id of the threshold crossing between each voxel and the next along ``axis``."""
    values = tile.values[1:, 1:, 1:]
    start_values = values[tuple(index.T)]
    end_values = values[tuple((index + _AXIS_OFFSETS[axis]).T)]
    fraction = (tile.threshold - start_values) / (end_values - start_values)
    position = arrays.transform(
        tile.affine, tile.start + index + fraction[:, None] * _AXIS_OFFSETS[axis]
    )
    return position, 3 * tile.flat_index(index) + axis


def _triangulate_tile(tile: Tile) -> tuple[np.ndarray, np.ndarray]:
    """Return triangle vertex positions and point ids for the cubes starting at the tile's interior voxels."""
    finite_mask = ~np.isnan(tile.values)
    hard_mask = tile.hard().astype(np.uint8)
    all_corners_finite = np.all(
        [tile.shifted(finite_mask, offset) for offset in _CORNERS], axis=0
    )
    cases = sum(
        tile.shifted(hard_mask, offset) << corner
        for corner, offset in enumerate(_CORNERS)
    )
    active_cubes = np.argwhere(all_corners_finite & (cases > 0) & (cases < 255))
    triangle_edges = _TRIANGLE_TABLE[cases[tuple(active_cubes.T)]]
    cube_index, triangle_index = np.nonzero(triangle_edges[:, :, 0] >= 0)
    flip_winding = np.linalg.det(tile.affine[:, :3]) < 0
    corner, axis = np.divmod(
        triangle_edges[
            cube_index, triangle_index, :: -1 if flip_winding else 1
        ].ravel(),
        3,
    )
    positions, point_ids = _interpolate_edge_crossings(
        tile, np.repeat(active_cubes[cube_index], 3, axis=0) + _CORNERS[corner], axis
    )
    return positions.reshape(-1, 3, 3), point_ids.reshape(-1, 3)


def _build_patch(tile: Tile) -> Iterator[Columns]:
    (xyz, point_ids), (vertices, faces) = surface_points(tile), _triangulate_tile(tile)
    if len(xyz) or len(faces):
        a, b, c = vertices.swapaxes(0, 1)
        yield {
            "points": arrays.to_list_array(arrays.from_xyz(xyz, point_id=point_ids)),
            "faces": arrays.to_list_array(arrays.from_triangles(faces)),
            "area": [np.linalg.norm(np.cross(b - a, c - a), axis=1).sum() / 2],
        }


def _cube_faces() -> list[list[tuple[int, int]]]:
    """Return each cube face as four ``(corner, edge to the next corner)`` pairs, counter-clockwise from outside."""
    faces = []
    for axis, offset in itertools.product(range(3), (0, 1)):
        u, v = 1 << (axis + 1) % 3, 1 << (axis + 2) % 3
        corners = [
            offset << axis | corner
            for corner in ((0, u, u | v, v) if offset else (0, v, u | v, u))
        ]
        faces.append(
            [
                (p, 3 * min(p, q) + (p ^ q).bit_length() - 1)
                for p, q in zip(corners, corners[1:] + corners[:1])
            ]
        )
    return faces


def _trace_edge_loops(
    case: int, faces: list[list[tuple[int, int]]]
) -> Iterator[list[int]]:
    """Yield the closed edge loops that enclose a cube's hard-tissue corners.

    On each face, one segment separates each run of hard-tissue corners from the rest. Segments depend only
    on that face, so adjacent cubes produce the same ones on their shared face and the mesh has no cracks.
    """
    successors = {}
    for face in faces:
        is_hard = [case >> corner & 1 for corner, _ in face]
        crossings = [
            (edge, is_hard[n])
            for n, (_, edge) in enumerate(face)
            if is_hard[n] != is_hard[(n + 1) % 4]
        ]
        for (edge, exits_tissue), (next_edge, _) in zip(
            crossings, crossings[1:] + crossings[:1]
        ):
            if not exits_tissue:
                successors[edge] = next_edge
    while successors:
        loop = [min(successors)]
        while (edge := successors.pop(loop[-1])) != loop[0]:
            loop.append(edge)
        yield loop


def _build_triangle_table() -> np.ndarray:
    """Build the marching cubes lookup table: up to five triangles of edge ids per case, padded with -1."""
    faces = _cube_faces()
    same_face_pairs = {
        pair
        for face in faces
        for pair in itertools.permutations([edge for _, edge in face], 2)
    }
    table = np.full((256, 5, 3), -1, np.int8)
    for case in range(1, 255):
        triangles = []
        for loop in _trace_edge_loops(case, faces):
            # Fan-triangulate from a vertex whose diagonals avoid the cube faces, where they could overlap a neighbour's.
            rotations = (loop[n:] + loop[:n] for n in range(len(loop)))
            apex, *fan_vertices = min(
                rotations,
                key=lambda rotation: sum(
                    (rotation[0], edge) in same_face_pairs for edge in rotation[2:-1]
                ),
            )
            triangles += [(apex, *pair) for pair in itertools.pairwise(fan_vertices)]
        table[case, : len(triangles)] = triangles
    return table


_TRIANGLE_TABLE = _build_triangle_table()
