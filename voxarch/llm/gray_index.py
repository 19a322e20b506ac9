"""Hierarchical Hamming index over fingerprints in Gray code order (based on Tang et al., EDBT 2015).

Adjacent fingerprints in Gray order share most of their bits. Each node covers a contiguous range and
stores its common bits as a *mask* and a *pattern*. A child's common bits are a superset of its parent's,
so the distance between two nodes never decreases with depth, and node pairs that exceed the maximum
distance are pruned along with their subtrees. Node pairs whose members are already in the same connected
component are also pruned, which avoids an all-pairs comparison in dense clusters.

This module runs within a single task on one or two pages of sorted fingerprints.
:mod:`voxarch.llm.simhash` builds the pages and applies the same distance check to them in Spark.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from voxarch.operators.graph import label_nodes

FANOUT = 4

# Node pairs are expanded depth-first in batches of this size to bound task memory.
FRONTIER_PAIRS = 1 << 11


class Level(NamedTuple):
    """The nodes at one level of the index. The children of node ``n`` start at ``n * FANOUT``."""

    mask: np.ndarray
    pattern: np.ndarray


def build_index(fingerprints: np.ndarray, height: int) -> list[Level]:
    """Build the index levels bottom-up, with the fingerprints as leaves."""
    and_bits = or_bits = fingerprints
    levels = []
    for _ in range(height + 1):
        levels.append(Level(~(and_bits ^ or_bits), and_bits))
        offsets = np.arange(0, len(and_bits), FANOUT)
        and_bits = np.bitwise_and.reduceat(and_bits, offsets)
        or_bits = np.bitwise_or.reduceat(or_bits, offsets)
    return levels


def near_pairs(
    left: np.ndarray,
    right: np.ndarray | None,
    max_distance: int,
    lead_mask: int,
    worth_opening: Callable[[int, np.ndarray, np.ndarray], np.ndarray] | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of pairs within Hamming distance ``max_distance`` that agree on all ``lead_mask`` bits.

    If ``right`` is None, ``left`` is self-joined and each unordered pair is yielded once, including self-pairs.
    ``worth_opening`` optionally prunes further: given a level and node indices, it returns a mask of the
    node pairs to expand.
    """
    is_self_join = right is None
    height = 1
    while FANOUT**height < (len(left) if is_self_join else max(len(left), len(right))):
        height += 1
    left_index = build_index(left, height)
    right_index = left_index if is_self_join else build_index(right, height)
    left_offsets, right_offsets = np.divmod(np.arange(FANOUT * FANOUT), FANOUT)

    stack = [(height, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, a, b = stack.pop()
        if level == 0:
            yield a, b
            continue
        if worth_opening:
            should_expand = worth_opening(level, a, b)
            a, b = a[should_expand], b[should_expand]
        left_nodes = left_index[level - 1]
        right_nodes = right_index[level - 1]
        a, b = (a[:, None] * FANOUT + left_offsets).ravel(), (
            b[:, None] * FANOUT + right_offsets
        ).ravel()
        is_valid = (a <= b if is_self_join else a < len(left_nodes.mask)) & (
            b < len(right_nodes.mask)
        )
        a, b = a[is_valid], b[is_valid]
        diff_bits = (
            (left_nodes.pattern[a] ^ right_nodes.pattern[b])
            & left_nodes.mask[a]
            & right_nodes.mask[b]
        )
        is_near = (np.bitwise_count(diff_bits) <= max_distance) & (
            diff_bits & np.uint64(lead_mask) == 0
        )
        a, b = a[is_near], b[is_near]
        # Stride each batch across the whole frontier so that distant members are connected early.
        n_batches = -(-len(a) // FRONTIER_PAIRS)
        stack += [
            (level - 1, a[i::n_batches], b[i::n_batches]) for i in range(n_batches)
        ]


def _common_groups(groups: np.ndarray) -> list[np.ndarray]:
    """Return, for each level up to the root, the group shared by each node's members, or -1 if they differ."""
    levels = [groups]
    while len(levels[-1]) > 1:
        offsets = np.arange(0, len(levels[-1]), FANOUT)
        min_group = np.minimum.reduceat(levels[-1], offsets)
        max_group = np.maximum.reduceat(levels[-1], offsets)
        levels.append(np.where(min_group == max_group, min_group, -1))
    return levels


def find_component_ids(
    ids: np.ndarray,
    left: np.ndarray,
    right: np.ndarray | None,
    max_distance: int,
    lead_mask: int,
) -> np.ndarray:
    """Return the lowest id in each fingerprint's connected component, using :func:`near_pairs` as edges.

    ``ids`` holds the ids for ``left`` followed by those for ``right``. Fingerprints that share an id start
    in the same component.
    """
    unique_ids, groups = np.unique(ids, return_inverse=True)
    group_cache = []

    def not_yet_connected(level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        if not group_cache:
            group_cache.extend(
                map(
                    _common_groups,
                    [groups] if right is None else np.split(groups, [len(left)]),
                )
            )
        left_groups, right_groups = (
            side[min(level, len(side) - 1)]
            for side in (group_cache[0], group_cache[-1])
        )
        return (left_groups[a] < 0) | (left_groups[a] != right_groups[b])

    for a, b in near_pairs(left, right, max_distance, lead_mask, not_yet_connected):
        a, b = groups[a], groups[b if right is None else b + len(left)]
        if (needs_merge := a != b).any():
            groups = label_nodes(len(unique_ids), a[needs_merge], b[needs_merge])[
                groups
            ]
            group_cache.clear()
    return unique_ids[groups]
