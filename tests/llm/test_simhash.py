"""Test that SimHash groups match an all-pairs comparison regardless of how the index is partitioned."""

import re

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    generate_text,
    read_column,
)
from voxarch.llm import gray_index, queries, simhash


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 4])
        for i in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def brute_force_components(fingerprints_by_id: dict[int, int]) -> dict[int, int]:
    labels = np.array(list(fingerprints_by_id))
    fingerprints = np.array(list(fingerprints_by_id.values()), np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4
    while not np.array_equal(
        labels, min_labels := np.where(adjacency, labels, labels.max()).min(axis=1)
    ):
        labels = min_labels
    return dict(zip(fingerprints_by_id, labels.tolist()))


def make_clustered_fingerprints(seed: int) -> np.ndarray:
    """Generate random fingerprints, a dense cluster, and a chain with consecutive Hamming distances of 4 or 5."""
    rng = np.random.default_rng(seed)

    def make_random_mask(n_bits: int) -> int:
        return sum(1 << int(bit) for bit in rng.choice(64, n_bits, replace=False))

    random_fingerprints = rng.integers(0, 1 << 64, 200, np.uint64).tolist()
    cluster = [
        random_fingerprints[0] ^ make_random_mask(rng.integers(7)) for _ in range(400)
    ]
    chain = np.bitwise_xor.accumulate(
        np.array([make_random_mask(4 + (n % 8 == 7)) for n in range(40)], np.uint64)
    ).tolist()
    return rng.permutation(
        np.array([*random_fingerprints, *cluster, *chain, 0, (1 << 64) - 1], np.uint64)
    )


@pytest.mark.parametrize("lead_mask", [0, 0xFFF << 52])
def test_near_pairs_match_brute_force(monkeypatch, lead_mask):
    monkeypatch.setattr(gray_index, "FRONTIER_PAIRS", 64)
    fingerprints = np.unique(make_clustered_fingerprints(0))
    for left, right in (
        (fingerprints, None),
        (fingerprints[::2], fingerprints[1::7]),
        (fingerprints[:1], fingerprints),
    ):
        differing_bits = left[:, None] ^ (left if right is None else right)
        is_near = (np.bitwise_count(differing_bits) <= 4) & (
            differing_bits & np.uint64(lead_mask) == 0
        )
        actual = sorted(
            [a, b]
            for pairs in gray_index.near_pairs(left, right, 4, lead_mask)
            for a, b in zip(*pairs)
        )
        assert (
            actual
            == np.argwhere(np.triu(is_near) if right is None else is_near).tolist()
        )


def test_dense_cluster_is_connected_without_enumerating_all_pairs(monkeypatch):
    fingerprints = np.arange(1 << 12, dtype=np.uint64)
    original_near_pairs = gray_index.near_pairs
    visited_pairs = []
    n_near_pairs = sum(len(a) for a, _ in original_near_pairs(fingerprints, None, 4, 0))
    monkeypatch.setattr(
        gray_index,
        "near_pairs",
        lambda *args: (
            visited_pairs.append(pairs) or pairs for pairs in original_near_pairs(*args)
        ),
    )
    assert not gray_index.find_component_ids(
        np.arange(len(fingerprints)), fingerprints, None, 4, 0
    ).any()
    assert sum(len(a) for a, _ in visited_pairs) < n_near_pairs / 10


def test_internal_nodes_store_common_bits_of_children():
    root = gray_index.build_index(np.array([0b1100, 0b1101, 0b1111], np.uint64), 1)[1]
    assert (root.mask[0] & 0b1111, root.pattern[0]) == (0b1100, 0b1100)


@pytest.mark.parametrize(("page_size", "n_prints"), [(16, None), (2, 150)])
def test_groups_match_brute_force_with_small_page_sizes(spark, page_size, n_prints):
    fingerprints = make_clustered_fingerprints(1)[:n_prints]
    fingerprints_df = make_df(
        spark,
        "doc_id long, fingerprint long",
        list(enumerate(fingerprints.view(np.int64).tolist())),
    )
    groups = simhash.group_fingerprints(
        fingerprints_df.select("doc_id", "fingerprint"), page_size=page_size
    ).collect()
    assert {row.doc_id: row.component_id for row in groups} == brute_force_components(
        dict(enumerate(fingerprints.tolist()))
    )


@pytest.mark.parametrize(
    ("n_fingerprints", "n_orders"), [(10**6, 5), (10**9, 15), (10**11, 35)]
)
def test_some_permutation_preserves_prefix_after_any_four_bit_flips(
    n_fingerprints, n_orders
):
    block_orders, prefix_length = simhash._plan_bit_permutations(
        n_fingerprints, 4, simhash.PAGE_SIZE
    )
    permutations = [
        [bit for block in blocks for bit in block] for blocks in block_orders
    ]
    assert len(block_orders) == n_orders and all(
        sorted(bits) == list(range(64)) for bits in permutations
    )
    for flipped_bits in np.random.default_rng(0).integers(0, 64, (500, 4)).tolist():
        assert any(
            set(flipped_bits).isdisjoint(bits[:prefix_length]) for bits in permutations
        )


def test_report_matches_brute_force(spark, sample_archive):
    texts = read_column(sample_archive, "documents", "doc_id", "text")
    fingerprints_by_id = {
        doc_id: plain_fingerprint(text) for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, f"{fingerprints_by_id[doc_id]:016x}", component_id)
        for doc_id, component_id in brute_force_components(fingerprints_by_id).items()
    ]
    assert sorted(
        map(tuple, queries.near_duplicates(spark, sample_archive).collect())
    ) == sorted(expected)


def test_groups_edge_case_texts_and_duplicate_rows(spark):
    fingerprints_by_id = dict(enumerate(map(plain_fingerprint, EDGE_CASE_TEXTS)))
    rows = sorted(
        simhash.near_duplicate_groups(
            make_documents_df(spark, EDGE_CASE_TEXTS, repeat=3)
        ).collect()
    )
    assert [row.doc_id for row in rows] == sorted([*fingerprints_by_id, 3])
    assert {
        row.doc_id: row.fingerprint % (1 << 64) for row in rows
    } == fingerprints_by_id
    assert [row.component_id for row in rows[:5]] == [0, 0, 0, 3, 3]


def test_deduplication_keeps_one_document_per_group_and_preserves_columns(spark):
    text = generate_text(1, 3000)
    docs = make_documents_df(
        spark,
        [
            generate_text(2, 50),
            text,
            text.replace(" ", "\n").replace("b", "B"),
            f"{text} more",
        ],
        repeat=1,
    )
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(deduplicated.collect()) == sorted(
        docs.distinct().filter("doc_id < 2").collect()
    )


def test_deduplication_shuffles_only_duplicate_rows(spark, monkeypatch):
    docs = make_documents_df(
        spark, [generate_text(n, 50) for n in range(5)], repeat=2
    ).select("text", "doc_id")
    original_drop_duplicates = type(docs).dropDuplicates
    shuffled_dfs = []
    monkeypatch.setattr(
        type(docs),
        "dropDuplicates",
        lambda df, keys: shuffled_dfs.append(df) or original_drop_duplicates(df, keys),
    )
    assert sorted(simhash.drop_near_duplicates(docs).collect()) == sorted(
        set(docs.collect())
    )
    assert [row.doc_id for df in shuffled_dfs for row in df.collect()] == [2, 2]


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(make_documents_df(spark, [])).collect() == []
