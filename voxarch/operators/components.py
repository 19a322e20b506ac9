"""Connected components of hard tissue and jaw meshes.

Both are computed in two stages. Each bounded block of a volume or mesh is labelled in its own task, producing
a few *local components*. Spark then merges local components that share a block boundary (``seam``) node.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxarch import arrays
from voxarch.operators.graph import connected_components, label_nodes
from voxarch.operators.joins import broadcast_or_salted_join
from voxarch.operators.poses import JAW_KEY
from voxarch.operators.tiles import TILE_VOXELS, Columns, Tile, map_tiles
from voxarch.operators.volumes import INDEX, with_finite_range
from voxarch.sources.scratch import checkpoint

BLOCK_POINTS = 1 << 17


def hard_tissue_components(
    slabs: DataFrame, tile_voxels: int = TILE_VOXELS
) -> DataFrame:
    """Return the voxel count and index bounding box of each 6-connected component of hard tissue.

    A component's id is the lowest ``(i * ny + j) * nz + k`` among its voxels.
    """
    bounds_schema = ", ".join(
        f"{bound}_{axis} int" for bound in ("min", "max") for axis in INDEX
    )
    schema = f"node bigint, seam array<bigint>, n_voxels bigint, {bounds_schema}"
    local_components = map_tiles(
        with_finite_range(slabs), _label_tile, schema, halo=1, tile_voxels=tile_voxels
    )
    return (
        _merge_local_components(local_components, ["patient_id"])
        .groupBy("patient_id", "component_id")
        .agg(
            F.sum("n_voxels").alias("n_voxels"),
            *[F.min(f"min_{axis}").alias(f"min_{axis}") for axis in INDEX],
            *[F.max(f"max_{axis}").alias(f"max_{axis}") for axis in INDEX],
        )
    )


def mesh_components(meshes: DataFrame, block_points: int = BLOCK_POINTS) -> DataFrame:
    """Return the point and face counts of each connected mesh component, identified by its lowest point id.

    ``is_main`` flags the component with the most points in each mesh. The others are scanning artifacts.
    """
    # Add a single-vertex sentinel face at the start of each block so blocks without triangles are still processed.
    n_points = F.col("n_points")
    sentinels = F.transform(
        F.sequence(F.lit(0), n_points - 1, F.lit(block_points)),
        lambda start: F.array(start),
    )
    faces = F.coalesce(F.concat("faces", sentinels), sentinels)
    vertices = [
        F.coalesce(F.get("face", n), F.col("face")[0]).alias(name)
        for n, name in enumerate("abc")
    ]
    block_starts = F.array_distinct(
        F.array(*[F.col(name) - F.col(name) % block_points for name in "abc"])
    )
    local_components = (
        meshes.select(*JAW_KEY, F.size("points").alias("n_points"), "faces")
        .filter(n_points > 0)
        .select(*JAW_KEY, n_points, F.explode(faces).alias("face"))
        .select(
            *JAW_KEY, "n_points", (F.size("face") == 3).alias("is_triangle"), *vertices
        )
        .withColumn("first_point", F.explode(block_starts))
        .groupBy(*JAW_KEY, "n_points", "first_point")
        .applyInArrow(
            lambda key, faces: _label_block(key, faces, block_points),
            "patient_id string, jaw string, node bigint, seam array<bigint>, n_points bigint, n_faces bigint",
        )
    )
    components = (
        _merge_local_components(local_components, JAW_KEY)
        .groupBy(*JAW_KEY, "component_id")
        .agg(F.sum("n_points").alias("n_points"), F.sum("n_faces").alias("n_faces"))
    )
    main_id = F.min_by(
        "component_id", F.struct(-F.col("n_points"), "component_id")
    ).alias("main_id")
    with_main_id = broadcast_or_salted_join(
        components,
        components.groupBy(*JAW_KEY).agg(main_id),
        JAW_KEY,
        spread_by=["component_id"],
    )
    return with_main_id.select(
        *components.columns,
        (F.col("component_id") == F.col("main_id")).alias("is_main"),
    )


def _merge_local_components(
    local_components: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a global ``component_id`` to local components.

    Each local component is identified by its lowest ``node`` and lists its boundary nodes in ``seam``.
    """
    local_components = checkpoint(local_components)
    boundary_nodes = local_components.select(
        *keys, "node", F.explode("seam").alias("shared")
    )
    if boundary_nodes.isEmpty():
        return local_components.withColumn("component_id", F.col("node"))
    edges = boundary_nodes.select(
        *keys,
        "node",
        F.min("node").over(Window.partitionBy(*keys, "shared")).alias("other"),
    )
    merged = local_components.join(
        connected_components(edges, keys), [*keys, "node"], "left"
    )
    return merged.withColumn("component_id", F.coalesce("root", "node"))


def _group_by_component(
    values: np.ndarray, labels: np.ndarray, n_components: int
) -> pa.ListArray:
    return arrays.to_list_array(
        values[np.argsort(labels)], np.bincount(labels, minlength=n_components)
    )


def _label_tile(tile: Tile) -> Iterator[Columns]:
    """Label connected components in a tile, including a one-voxel halo from the next tiles along j and k."""
    hard_mask = tile.hard()[1:, 1:, 1:]
    indices = np.argwhere(hard_mask)
    node_ids = np.cumsum(hard_mask).reshape(hard_mask.shape) - 1
    edges = []
    for axis in range(3):
        axis_mask = hard_mask.swapaxes(0, axis)
        axis_node_ids = node_ids.swapaxes(0, axis)
        is_connected = axis_mask[:-1] & axis_mask[1:]
        edges.append(
            [axis_node_ids[:-1][is_connected], axis_node_ids[1:][is_connected]]
        )
    roots, labels = np.unique(
        label_nodes(len(indices), *np.hstack(edges)), return_inverse=True
    )

    in_tile = (indices < tile.size).all(axis=1)
    on_boundary = ~in_tile | ((indices == 0) & (tile.start > 0)).any(axis=1)
    columns = {
        "node": tile.flat_index(indices[roots]),
        "seam": _group_by_component(
            tile.flat_index(indices[on_boundary]), labels[on_boundary], len(roots)
        ),
        "n_voxels": np.bincount(labels[in_tile], minlength=len(roots)),
    }
    for bound, reducer in (("min", np.minimum), ("max", np.maximum)):
        for name, values in zip(INDEX, (indices + tile.start).T):
            columns[f"{bound}_{name}"] = values[roots]
            reducer.at(columns[f"{bound}_{name}"], labels, values)
    yield columns


def _label_block(
    key: tuple[pa.Scalar, ...], faces: pa.Table, block_points: int
) -> pa.Table:
    """Label connected components in a range of point ids, given every face that references one of them."""
    patient_id, jaw, n_points, first_point = key
    point_ids = np.arange(
        first_point.as_py(), min(first_point.as_py() + block_points, n_points.as_py())
    )
    vertices = np.column_stack([faces[name].to_numpy() for name in "abc"])
    in_block = (vertices >= point_ids[0]) & (vertices <= point_ids[-1])
    nodes = np.union1d(point_ids, vertices[~in_block])
    local_faces = np.searchsorted(nodes, vertices)
    node_roots = label_nodes(
        len(nodes), local_faces[:, :2].ravel(), local_faces[:, 1:].ravel()
    )
    roots, labels = np.unique(node_roots, return_inverse=True)

    boundary_indices = np.unique(local_faces[~in_block.all(axis=1)])
    is_owned_triangle = in_block[:, 0] & faces["is_triangle"].to_numpy()
    count_by_component = partial(np.bincount, minlength=len(roots))
    return pa.table(
        {
            "patient_id": pa.repeat(patient_id, len(roots)),
            "jaw": pa.repeat(jaw, len(roots)),
            "node": nodes[roots],
            "seam": _group_by_component(
                nodes[boundary_indices], labels[boundary_indices], len(roots)
            ),
            "n_points": count_by_component(labels[np.searchsorted(nodes, point_ids)]),
            "n_faces": count_by_component(labels[local_faces[is_owned_triangle, 0]]),
        }
    )
