"""Test the LSH forest's candidates, recall and exact scores against brute-force search."""

import math

import numpy as np
import pytest

from tests.llm.corpora import make_df, read_column
from voxarch.llm import prefix_forest, queries
from voxarch.llm.prefix_forest import (
    SIGNATURE_BITS,
    Forest,
    calibrate,
    nearest_neighbours,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def recall(
    rows, vectors: dict[int, list[float]], query_ids: list[int], k: int = 5
) -> float:
    """Return recall@k against exact cosine search, and validate every score and rank."""
    ids = np.array(list(vectors))
    embeddings = np.array(list(vectors.values()))
    embeddings /= np.linalg.norm(embeddings, axis=1, keepdims=True)
    n_found = 0
    for query_id in query_ids:
        similarities = dict(
            zip(ids.tolist(), (embeddings * embeddings[ids == query_id]).sum(axis=1))
        )
        neighbours = sorted(row for row in rows if row.query_id == query_id)
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert [row.score for row in neighbours] == pytest.approx(
            [similarities[row.vec_id] for row in neighbours], abs=1e-12
        )
        expected_ids = sorted(
            similarities.keys() - {query_id},
            key=lambda vec_id: (-similarities[vec_id], vec_id),
        )[:k]
        n_found += len({row.vec_id for row in neighbours} & set(expected_ids))
    return n_found / (k * len(query_ids))


def test_candidates_use_longest_prefix_with_enough_matches_across_trees():
    vectors = np.random.default_rng(0).normal(size=(2000, 24))
    forest, query = Forest(vectors[1:]), vectors[0]
    signatures = forest.hash_strings(vectors)
    prefix_lengths = SIGNATURE_BITS - np.frexp(signatures[1:] ^ signatures[0])[1]
    assert forest.descend(signatures[:1]) == prefix_lengths.max()
    for n_candidates in (1, 300, 10**9):
        depth = max(
            (
                d
                for d in range(SIGNATURE_BITS + 1)
                if (prefix_lengths >= d).sum() >= n_candidates
            ),
            default=0,
        )
        (candidates,) = forest.candidates(signatures[:1], n_candidates)
        assert (
            candidates.tolist()
            == np.flatnonzero(prefix_lengths.max(axis=1) >= depth).tolist()
        )
        assert (
            candidates.tolist()
            == np.flatnonzero(
                forest.needed(query, vectors[1:]) <= n_candidates
            ).tolist()
        )


def test_recall_generalizes_beyond_calibration_queries(spark):
    vectors = dict(enumerate(np.random.default_rng(0).normal(size=(6000, 48)).tolist()))
    vectors_df = make_df(spark, VECTORS_SCHEMA, list(vectors.items()))
    queries_df = vectors_df.filter("vec_id % 25 = 0")
    calibration = calibrate(vectors_df, queries_df, 5, max_queries=80)
    assert calibration.recall >= 0.96
    neighbours = nearest_neighbours(
        vectors_df, queries_df, 5, calibration.candidates
    ).collect()
    assert recall(neighbours, vectors, list(range(0, 6000, 25))) >= 0.9


def test_report_meets_recall_target(spark, sample_archive):
    vectors = read_column(sample_archive, "embeddings", "vec_id", "embedding")
    rows = queries.similar_embeddings(spark, sample_archive).collect()
    assert (
        recall(rows, vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0]) >= 0.9
    )


def test_later_waves_prune_rows_without_changing_results(spark, monkeypatch, set_conf):
    # Disable partition coalescing to get multiple query files, which small waves can split across tasks.
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    vectors_df = make_df(
        spark,
        VECTORS_SCHEMA,
        list(enumerate(np.random.default_rng(0).normal(size=(1600, 16)).tolist())),
    )
    queries_df = vectors_df.filter("vec_id % 16 = 0")
    original_search = prefix_forest._search_wave
    wave_results = []
    monkeypatch.setattr(
        prefix_forest,
        "_search_wave",
        lambda *args: wave_results.append(original_search(*args)) or wave_results[-1],
    )
    single_wave_rows = sorted(
        nearest_neighbours(
            vectors_df, queries_df, 3, candidates=1, shard_rows=100
        ).collect()
    )
    monkeypatch.setattr(prefix_forest, "WAVE_GROWTH", 4)
    assert (
        sorted(
            nearest_neighbours(
                vectors_df, queries_df, 3, candidates=1, shard_rows=100
            ).collect()
        )
        == single_wave_rows
    )
    single_wave_ratio, first_wave_ratio, second_wave_ratio = (
        wave_df.count() / len(single_wave_rows) for wave_df in wave_results
    )
    assert (single_wave_ratio, first_wave_ratio) == (16, 4) and second_wave_ratio < 4


@pytest.mark.parametrize("shard_rows", [25, 2])
def test_ties_are_broken_by_lowest_id_across_shards_and_waves(spark, shard_rows):
    vectors_df = make_df(
        spark, VECTORS_SCHEMA, [(vec_id, [0.1, 0.7, -0.3]) for vec_id in range(60)]
    )
    neighbours = nearest_neighbours(
        vectors_df, vectors_df, 2, candidates=1, shard_rows=shard_rows
    ).collect()
    expected = [
        (query_id, rank, vec_id)
        for query_id in range(60)
        for rank, vec_id in enumerate(sorted({0, 1, 2} - {query_id})[:2], 1)
    ]
    assert sorted(row[:3] for row in neighbours) == expected


def test_query_with_fewer_than_k_neighbours_keeps_all_later_wave_results(spark):
    vectors_df = make_df(
        spark,
        VECTORS_SCHEMA,
        [(n, [math.cos(n / 20), math.sin(n / 20)]) for n in range(40)],
    )
    neighbours = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0"), 50, candidates=1, shard_rows=1
    ).collect()
    assert sorted(row[:3] for row in neighbours) == [(0, n, n) for n in range(1, 40)]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    valid_vector_rows = [
        (0, [1.0, 0.0]),
        (1, [3e200, 4e200]),
        (1, [3e200, 4e200]),
        (2, [-1e-200, 0.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = make_df(
        spark, VECTORS_SCHEMA, [*valid_vector_rows, *enumerate(invalid_vectors, 3)]
    )
    neighbours = sorted(
        nearest_neighbours(vectors_df, vectors_df.filter("vec_id <> 1"), 5).collect()
    )
    assert [row[:3] for row in neighbours] == [
        (0, 1, 1),
        (0, 2, 2),
        (2, 1, 1),
        (2, 2, 0),
    ]
    assert [row.score for row in neighbours] == pytest.approx([0.6, -1, -0.6, -1])


def test_empty_input_returns_no_neighbours(spark):
    vectors_df = make_df(spark, VECTORS_SCHEMA, [])
    assert nearest_neighbours(vectors_df, vectors_df, 5).collect() == []
