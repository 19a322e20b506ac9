"""Approximate nearest neighbours by cosine, from a forest of hash prefixes (Bawa et al., 2005).

Each tree gives a vector a long string of random-hyperplane bits, and is just the sorted array of these
strings. A query descends to its longest matching prefix in any tree. All trees then ascend together, one
bit at a time, until they hold enough candidates, which are scored exactly. Prefix lengths thus adapt to
how dense the data is around each query. How many candidates are enough is measured against brute force.

Vectors are dealt by id into shards of bounded size, each with its own forest, so no cluster of copies
can overload a task. The queries are stored in the shared folder and stream past each forest in blocks.
Shards are searched in growing waves, and return only what beats a query's best of the earlier waves.
Neither queries nor results are thus shuffled once for every shard.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxarch.functions.numeric import is_finite
from voxarch.llm import ragged
from voxarch.llm.shards import open_file
from voxarch.sources.scratch import materialize_to_parquet

N_TREES = 128
SIGNATURE_BITS = 48

# A shard has about this many rows, or fewer if they would exceed so many numbers.
SHARD_ROWS = 1 << 15
SHARD_COMPONENTS = 1 << 23

# Each wave multiplies the shards searched so far by this, and returns about as many rows for each neighbour wanted.
WAVE_GROWTH = 16

# The recall aimed at on the measured queries, which leaves the others a wide margin above 0.9.
TARGET_RECALL = 0.96
CALIBRATION_QUERIES = 200

_BATCH_ROWS = 512
_MATCHES_SCHEMA = "query_id long, vec_id long, score double, candidates long"


class Calibration(NamedTuple):
    """The fewest ``candidates`` for each query and shard that reach the target, and the ``recall`` measured."""

    candidates: int
    recall: float


class Forest:
    """All trees in one sorted array: a string's tree is in the bits above it."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.planes = np.random.default_rng(0).standard_normal(
            (vectors.shape[1], N_TREES * SIGNATURE_BITS), np.float32
        )
        steps = range(0, len(vectors), _BATCH_ROWS)
        strings = np.hstack(
            [
                self.hash_strings(vectors[start : start + _BATCH_ROWS]).T
                for start in steps
            ]
        )
        order = np.argsort(strings, axis=1).astype(np.int32)
        self.strings = np.take_along_axis(strings, order, axis=1).ravel()
        self.rows = order.ravel()

    def hash_strings(self, vectors: np.ndarray) -> np.ndarray:
        """``vectors × trees``."""
        sides = np.packbits(vectors.astype(np.float32) @ self.planes > 0, axis=1)
        packed = np.zeros((len(vectors), N_TREES, 8), np.uint8)
        packed[:, :, : SIGNATURE_BITS // 8] = sides.reshape(
            len(vectors), N_TREES, SIGNATURE_BITS // 8
        )
        return packed.view("<i8")[:, :, 0] | np.arange(N_TREES) << SIGNATURE_BITS

    def matches(
        self, strings: np.ndarray, depths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each query and tree, the start and size of the run that shares the query's first ``depth`` bits."""
        free = (1 << (SIGNATURE_BITS - depths)) - 1
        starts = np.searchsorted(self.strings, strings.T & ~free)
        return (
            starts.T,
            (np.searchsorted(self.strings, strings.T | free, "right") - starts).T,
        )

    def descend(self, strings: np.ndarray) -> np.ndarray:
        """Each query's longest matching prefix, which it has with a neighbour of its place in some tree."""
        places = np.searchsorted(self.strings, strings.T).T
        return np.maximum(
            *(
                _longest_common_prefix(
                    strings, self.strings.take(places - n, mode="clip")
                )
                for n in (0, 1)
            )
        )

    def candidates(self, strings: np.ndarray, wanted: int) -> Iterator[np.ndarray]:
        """Each query's distinct rows, at the greatest depth at which the trees together hold ``wanted`` matches."""
        depths = self.descend(strings)
        rising = np.arange(len(strings))
        starts, sizes = np.empty((2, *strings.shape), np.int64)
        while len(rising):
            starts[rising], sizes[rising] = self.matches(
                strings[rising], depths[rising]
            )
            rising = rising[(sizes[rising].sum(axis=1) < wanted) & (depths[rising] > 0)]
            depths[rising] -= 1
        return (
            np.flatnonzero(np.bincount(self.rows[ragged.concat_ranges(*runs)]))
            for runs in zip(starts, sizes)
        )

    def needed(self, query: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        """For each neighbour, the least ``wanted`` at which the query's ascent reaches it."""
        strings = self.hash_strings(np.vstack([query, neighbours]))
        depths = _longest_common_prefix(strings[:1], strings[1:])
        deeper = self.matches(strings[:1], np.minimum(depths + 1, SIGNATURE_BITS))[
            1
        ].sum(axis=1)
        return np.where(depths < SIGNATURE_BITS, deeper, 0) + 1


def _longest_common_prefix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The most leading bits that two vectors' strings share in any tree."""
    return np.maximum(
        SIGNATURE_BITS - np.frexp((a ^ b).min(axis=1))[1].astype(np.int64), 0
    )


class _Vectors(NamedTuple):
    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def usable(cls, rows: pa.Table) -> "_Vectors":
        if not len(rows):
            return cls(np.empty(0, np.int64), np.empty((0, 0)), np.empty(0))
        values = (
            rows["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        )
        values = values.astype(np.float64).reshape(len(rows), -1)
        largest = np.abs(values).max(axis=1)
        kept = np.isfinite(largest) & (largest > 0)
        # Scaling by a power of two changes no cosine, and keeps squares from overflowing or vanishing.
        values = np.ldexp(values[kept], -np.frexp(largest[kept])[1][:, None])
        return cls(
            rows["vec_id"].to_numpy()[kept],
            values,
            np.sqrt(np.einsum("ij,ij->i", values, values)),
        )

    def best(
        self, rows: np.ndarray, queries: "_Vectors", n: int, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` of the rows nearest to query ``n``, leaving out its own, and their cosines."""
        rows = rows[self.ids[rows] != queries.ids[n]]
        scores = np.einsum("ij,j->i", self.values[rows], queries.values[n]) / (
            self.norms[rows] * queries.norms[n]
        )
        if len(rows) > k:
            close = scores >= np.partition(scores, -k)[-k]
            rows, scores = rows[close], scores[close]
        order = np.lexsort((self.ids[rows], -scores))[:k]
        return rows[order], scores[order]


# For each query of a block: rows of the shard, their scores, and the candidates spent on each.
_SearchFunction = Callable[
    [Forest, _Vectors, _Vectors], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]
]


def _assign_shards(vectors: DataFrame, shard_rows: int) -> tuple[DataFrame, int]:
    """The vectors with their ``length`` and ``shard``, and the number of shards."""
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.array_size("embedding").alias("length"),
    )
    rows = rows.filter(F.col("vec_id").isNotNull() & (F.col("length") > 0))
    n_rows, n_components = rows.agg(
        F.count("*"), F.coalesce(F.sum("length"), F.lit(0))
    ).first()
    at_least = min(vectors.sparkSession.sparkContext.defaultParallelism, WAVE_GROWTH)
    n_shards = max(
        math.ceil(n_rows / shard_rows),
        math.ceil(n_components / SHARD_COMPONENTS),
        at_least,
    )
    return (
        rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), n_shards).cast("int")),
        n_shards,
    )


def _prepare_queries(queries: DataFrame) -> DataFrame:
    """One vector for each id, of those that have a direction."""
    usable = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda component: component != 0
    )
    rows = queries.select(F.col("vec_id").cast("long"), "embedding").filter(
        F.col("vec_id").isNotNull() & usable
    )
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _iter_query_batches(files: list[str], length: int) -> Iterator[pa.Table]:
    """The stored queries of one length, a few hundred at a time."""
    for path in files:
        with open_file(path) as file:
            for block in pq.ParquetFile(file, buffer_size=1 << 20).iter_batches(
                _BATCH_ROWS, use_threads=False
            ):
                if len(
                    block := block.filter(
                        block["embedding"].value_lengths().to_numpy() == length
                    )
                ):
                    yield pa.table(block)


def _search_wave(
    shards: DataFrame, wave: range, stored_queries: DataFrame, search: _SearchFunction
) -> DataFrame:
    """What the wave's shards find for each query that ranks before its ``floor`` and ``floor_id``.

    A wave with fewer shards than there are cores gives each shard to several tasks, which share out the queries.
    """
    files = sorted(map(unquote, stored_queries.inputFiles()))
    n_parts = max(
        min(
            len(files), shards.sparkSession.sparkContext.defaultParallelism // len(wave)
        ),
        1,
    )

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = pa.Table.from_batches(batches)
        shard = _deduplicate_by_id(_Vectors.usable(given))
        if not len(shard.ids):
            return
        forest = Forest(shard.values)
        for asked in _iter_query_batches(
            files[given["part"][0].as_py() :: n_parts], shard.values.shape[1]
        ):
            block = _Vectors.usable(asked)
            answers = list(search(forest, shard, block))
            query = ragged.parent_indices([len(rows) for rows, _, _ in answers])
            rows, scores, spent = map(np.concatenate, zip(*answers))
            ids, floor, floor_id = shard.ids[rows], *(
                asked[name].to_numpy()[query] for name in ("floor", "floor_id")
            )
            found = pa.record_batch(
                {
                    "query_id": block.ids[query],
                    "vec_id": ids,
                    "score": scores,
                    "candidates": spent,
                }
            )
            yield found.filter(
                (scores > floor) | ((scores == floor) & (ids < floor_id))
            )

    own = shards.filter(F.col("shard").between(wave[0], wave[-1]))
    parts = own.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1))))
    return parts.groupBy("shard", "part", "length").applyInArrow(visit, _MATCHES_SCHEMA)


def _search_shards(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int,
    search: _SearchFunction,
) -> DataFrame:
    """Run ``search`` on every shard with every query, and rank the ``k`` best. The waves change no result."""
    shards, n_shards = _assign_shards(vectors, shard_rows)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )

    def ranked(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", rank).filter(F.col("rank") <= k)

    no_floor = {"floor": -math.inf, "floor_id": 0}
    asked = materialize_to_parquet(
        _prepare_queries(queries).withColumns(
            {name: F.lit(v) for name, v in no_floor.items()}
        ),
        "queries",
    )
    wave = range(min(WAVE_GROWTH, n_shards))
    best = ranked(_search_wave(shards, wave, asked, search))
    while wave := range(wave.stop, min(wave.stop * WAVE_GROWTH, n_shards)):
        best = materialize_to_parquet(best, "neighbours")
        floors = (
            best.filter(F.col("rank") == k)
            .select("query_id", "score", "vec_id")
            .toDF("vec_id", *no_floor)
        )
        floored = materialize_to_parquet(
            asked.drop(*no_floor).join(floors, "vec_id", "left").fillna(no_floor),
            "queries",
        )
        best = ranked(
            best.drop("rank").union(_search_wave(shards, wave, floored, search))
        )
    return best


def _deduplicate_by_id(vectors: _Vectors) -> _Vectors:
    """Of vectors that share an id, the one with the lowest components."""
    if len(np.unique(vectors.ids)) == len(vectors.ids):
        return vectors
    order = np.lexsort((*vectors.values.T[::-1], vectors.ids))
    return _Vectors(
        *(
            field[order[ragged.run_offsets(vectors.ids[order])[:-1]]]
            for field in vectors
        )
    )


def calibrate(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    target_recall: float = TARGET_RECALL,
    max_queries: int = CALIBRATION_QUERIES,
    shard_rows: int = SHARD_ROWS,
) -> Calibration:
    """Find the true neighbours of at most ``max_queries`` queries by brute force, and what it takes to reach them."""

    def search(forest: Forest, shard: _Vectors, block: _Vectors) -> Iterator[tuple]:
        for n, query in enumerate(block.values):
            rows, scores = shard.best(np.arange(len(shard.ids)), block, n, k)
            yield rows, scores, forest.needed(query, shard.values[rows])

    measured = (
        queries.select("vec_id", "embedding")
        .orderBy(F.xxhash64("vec_id", "embedding"))
        .limit(max_queries)
    )
    truth = _search_shards(vectors, measured, k, shard_rows, search)
    needed = np.sort(truth.select("candidates").toArrow()["candidates"].to_numpy())
    # A row matches once in each tree at most, so this many matches hold k rows besides the query's own.
    candidates = (k + 1) * N_TREES
    if not len(needed):
        return Calibration(candidates, 1.0)
    candidates = max(
        candidates, int(needed[math.ceil(target_recall * len(needed)) - 1])
    )
    return Calibration(candidates, float((needed <= candidates).mean()))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    candidates: int | None = None,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's ``k`` nearest found, ties going to the lower ``vec_id``.

    Both tables have ``vec_id`` and ``embedding``. ``score`` is the exact cosine in double precision. A query
    never finds its own id, and gets all other vectors if there are at most ``k``. Vectors that are null,
    empty or zero, hold a null or non-finite component or lack an id take no part. Only vectors of equal
    length are compared, a repeated id counts once, and an empty table gives no rows. ``candidates``
    defaults to what :func:`calibrate` measures.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    wanted = (
        candidates or calibrate(vectors, queries, k, shard_rows=shard_rows).candidates
    )
    wanted = max(wanted, (k + 1) * N_TREES)

    def search(forest: Forest, shard: _Vectors, block: _Vectors) -> Iterator[tuple]:
        for n, reached in enumerate(
            forest.candidates(forest.hash_strings(block.values), wanted)
        ):
            rows, scores = shard.best(reached, block, n, k)
            yield rows, scores, np.full(len(rows), wanted)

    return _search_shards(vectors, queries, k, shard_rows, search).select(
        "query_id", "rank", "vec_id", "score"
    )
