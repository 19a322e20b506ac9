"""Local and distributed connected components. Each component is identified by its minimum node id."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxarch.operators.joins import salted_join
from voxarch.sources.scratch import materialize_to_parquet

MAX_EDGES_PER_TASK = 1 << 20


def label_nodes(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the component label of each node ``0 .. n_nodes - 1``, given the edges ``(src[n], dst[n])``."""
    labels = np.arange(n_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, roots := labels[labels]):
            labels = roots
        unmerged = labels[src] != labels[dst]
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
    return labels


def connected_components(
    df: DataFrame, keys: Sequence[str], max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Find the connected components of the edge list ``(*keys, node, other)``.

    Returns ``(*keys, node, root)`` for every node except the roots, which are each component's minimum node.
    Each ``keys`` group is a separate graph. Graphs with at most ``max_task_edges`` edges are labelled in a
    single task, and larger ones with distributed joins.
    """
    node, other = F.col("node"), F.col("other")
    edges = df.select(
        *keys,
        F.greatest(node, other).alias("node"),
        F.least(node, other).alias("other"),
    )
    edges = materialize_to_parquet(edges.filter(node != other).distinct(), "links")
    size_flags = edges.groupBy(*keys).agg(
        (F.count("*") <= max_task_edges).alias("small")
    )
    if size_flags.filter(~F.col("small")).isEmpty():
        return _label_components_locally(edges, keys)
    flagged_edges = materialize_to_parquet(
        salted_join(edges, size_flags, keys, ["node", "other"]), "links"
    )
    small_edges, large_edges = (
        flagged_edges.filter(F.col("small") == flag).drop("small")
        for flag in (True, False)
    )
    return _label_components_locally(small_edges, keys).unionByName(
        contract_to_stars(large_edges, keys)
    )


def _label_components_locally(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    def label_graph(graph: pa.Table) -> pa.Table:
        nodes, endpoints = np.unique(
            [graph["node"].to_numpy(), graph["other"].to_numpy()], return_inverse=True
        )
        roots = nodes[label_nodes(len(nodes), *endpoints.reshape(2, -1))]
        key_columns = {key: pa.repeat(graph[key][0], len(nodes)) for key in keys}
        return pa.table({**key_columns, "node": nodes, "root": roots}).filter(
            nodes != roots
        )

    return edges.groupBy(*keys).applyInArrow(
        label_graph, edges.withColumnRenamed("other", "root").schema
    )


def contract_to_stars(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Alternate the large-star and small-star steps of Kiveris et al. (2014) until the graph is a star forest.

    ``edges`` must be deduplicated and materialized, with ``node > other`` in every row. The number of
    iterations is logarithmic in the path length, and no task has to hold a whole component in memory.
    """
    node, other = F.col("node"), F.col("other")
    while not _is_star_forest(edges, keys):
        large_star = _with_min_neighbour(_symmetrize_edges(edges, keys), keys).filter(
            other > node
        )
        large_star = large_star.select(
            *keys, other.alias("node"), F.col("lowest").alias("other")
        ).distinct()
        small_star = _with_min_neighbour(
            materialize_to_parquet(large_star, "links"), keys
        )
        small_star = small_star.select(
            *keys,
            F.explode(F.array(node, other)).alias("node"),
            F.col("lowest").alias("other"),
        )
        edges = materialize_to_parquet(
            small_star.filter(node != other).distinct(), "links"
        )
    return edges.withColumnRenamed("other", "root")


def _symmetrize_edges(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    return edges.union(edges.select(*keys, "other", "node"))


def _with_min_neighbour(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    min_neighbours = edges.groupBy(*keys, "node").agg(
        F.least(F.min("other"), F.col("node")).alias("lowest")
    )
    return salted_join(edges, min_neighbours, [*keys, "node"], ["other"])


def _is_star_forest(edges: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether every node that has a smaller neighbour has degree one."""
    node_stats = (
        _symmetrize_edges(edges, keys)
        .groupBy(*keys, "node")
        .agg(F.min("other").alias("lowest"), F.count("*").alias("n"))
    )
    return node_stats.filter(
        (F.col("lowest") < F.col("node")) & (F.col("n") > 1)
    ).isEmpty()
