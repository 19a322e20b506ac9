"""Batched threshold retrieval from an inverted index using block-max WAND (Ding and Suel, 2011).

Posting lists are split into blocks at the same entry ids, and each block stores its maximum impact.
A query skips any block where the sum of its terms' maxima is below the threshold. In the remaining
blocks it runs WAND: cursors are sorted by entry, the *pivot* is the first entry at which their cumulative
maxima reach the threshold, and earlier cursors advance to it. Only pivots are scored. Each step is
vectorized across all queries with NumPy.
"""

from typing import NamedTuple

import numpy as np

from voxarch.llm import ragged

BLOCK_ENTRIES = 4

# Tolerance for upper-bound comparisons, so that floating-point rounding never prunes a matching entry.
_SCORE_TOLERANCE = 1e-6
_STEP_CELLS = 1 << 17


class Hits(NamedTuple):
    query: np.ndarray
    entry: np.ndarray
    score: np.ndarray


class BlockMaxIndex:
    """Inverted index of ``(term, entry, impact)`` postings, with zero-based term and entry ids."""

    def __init__(
        self, terms: np.ndarray, entries: np.ndarray, impacts: np.ndarray
    ) -> None:
        self.n_blocks = int(entries.max(initial=0)) // BLOCK_ENTRIES + 1
        keys = terms.astype(np.int64) * (self.n_blocks * BLOCK_ENTRIES) + entries
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.impacts = impacts[order]

        self.block_offsets = ragged.run_offsets(self.keys // BLOCK_ENTRIES)
        self.block_keys = self.keys[self.block_offsets[:-1]] // BLOCK_ENTRIES
        self.block_max = np.maximum.reduceat(self.impacts, self.block_offsets[:-1])
        block_term, self.block = np.divmod(self.block_keys, self.n_blocks)
        blocks_per_term = np.bincount(block_term)
        self.term_offsets = ragged.sizes_to_offsets(blocks_per_term)

        # Terms that occur in many blocks also store their maxima as dense rows, so a matrix product can sum them.
        is_dense_term = blocks_per_term * 16 > self.n_blocks
        self.dense_row = np.where(is_dense_term, np.cumsum(is_dense_term) - 1, -1)
        self.dense_max = np.zeros((is_dense_term.sum(), self.n_blocks))
        is_dense_block = is_dense_term[block_term]
        self.dense_max[
            self.dense_row[block_term[is_dense_block]], self.block[is_dense_block]
        ] = self.block_max[is_dense_block]

    def search(self, terms: np.ndarray, offsets: np.ndarray, threshold: float) -> Hits:
        """Return every (query, entry) pair whose matching terms have a total impact of at least ``threshold``.

        Query ``n`` consists of the distinct terms ``terms[offsets[n]:offsets[n + 1]]``.
        """
        sizes = np.diff(offsets)
        hits = [Hits(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for query_slice in ragged.batch_slices(
            sizes + sum(self.dense_max.shape), 8 * _STEP_CELLS
        ):
            upper_bounds = self._block_bounds(
                terms[offsets[query_slice.start] : offsets[query_slice.stop]],
                sizes[query_slice],
            )
            query, block = np.nonzero(upper_bounds >= threshold - _SCORE_TOLERANCE)
            query += query_slice.start
            for lane_slice in ragged.batch_slices(sizes[query], _STEP_CELLS):
                n_terms = sizes[query[lane_slice]]
                lane = ragged.parent_indices(n_terms)
                term = terms[ragged.concat_ranges(offsets[query[lane_slice]], n_terms)]
                for hit_lanes, positions, scores in self._wand(
                    lane, term * self.n_blocks + block[lane_slice][lane], threshold
                ):
                    hits.append(
                        Hits(
                            query[lane_slice][hit_lanes],
                            block[lane_slice][hit_lanes] * BLOCK_ENTRIES + positions,
                            scores,
                        )
                    )
        return Hits(*map(np.concatenate, zip(*hits)))

    def _block_bounds(self, terms: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return an ``(n_queries, n_blocks)`` matrix of upper bounds on the score of any entry in a block."""
        query = ragged.parent_indices(sizes)
        row = self.dense_row[terms]
        is_dense_term = row >= 0
        query_term_matrix = np.zeros((len(sizes), len(self.dense_max)))
        query_term_matrix[query[is_dense_term], row[is_dense_term]] = 1
        dense_bounds = query_term_matrix @ self.dense_max

        starts = self.term_offsets[terms[~is_dense_term]]
        n_blocks = self.term_offsets[terms[~is_dense_term] + 1] - starts
        block_indices = ragged.concat_ranges(starts, n_blocks)
        flat_indices = (
            np.repeat(query[~is_dense_term] * self.n_blocks, n_blocks)
            + self.block[block_indices]
        )
        return dense_bounds + np.bincount(
            flat_indices, self.block_max[block_indices], dense_bounds.size
        ).reshape(dense_bounds.shape)

    def _wand(
        self, lane: np.ndarray, block_keys: np.ndarray, threshold: float
    ) -> list[Hits]:
        """Run WAND for each *lane*, a (query, block) pair. Hits hold the lane and the position within its block."""
        block_indices = np.searchsorted(self.block_keys, block_keys).clip(
            max=len(self.block_keys) - 1
        )
        exists = self.block_keys[block_indices] == block_keys
        lane = lane[exists]
        block_indices = block_indices[exists]
        cursor = self.block_offsets[block_indices]
        hits = []
        while len(cursor):
            order = np.argsort(
                lane * BLOCK_ENTRIES + self.keys[cursor] % BLOCK_ENTRIES, kind="stable"
            )
            block_indices = block_indices[order]
            cursor = cursor[order]
            position = self.keys[cursor] % BLOCK_ENTRIES
            upper_bound = self.block_max[block_indices]
            offsets = ragged.run_offsets(lane)
            starts, sizes = offsets[:-1], np.diff(offsets)

            cumulative_bound = np.cumsum(upper_bound)
            cumulative_bound -= np.repeat(
                cumulative_bound[starts] - upper_bound[starts], sizes
            )
            pivot = np.minimum.reduceat(
                np.where(
                    cumulative_bound >= threshold - _SCORE_TOLERANCE,
                    position,
                    BLOCK_ENTRIES,
                ),
                starts,
            )
            at_pivot = position[starts] == pivot
            scores = ragged.segment_sums(
                self.impacts[cursor] * (position == np.repeat(pivot, sizes)), offsets
            )
            is_hit = at_pivot & (scores >= threshold)
            hits.append(Hits(lane[starts[is_hit]], pivot[is_hit], scores[is_hit]))

            target = np.repeat(pivot + at_pivot, sizes)
            should_advance = (position < target) & (target < BLOCK_ENTRIES)
            cursor[should_advance] = np.searchsorted(
                self.keys,
                self.keys[cursor[should_advance]] + (target - position)[should_advance],
            )
            is_active = (target < BLOCK_ENTRIES) & (
                cursor < self.block_offsets[block_indices + 1]
            )
            lane = lane[is_active]
            block_indices = block_indices[is_active]
            cursor = cursor[is_active]
        return hits
