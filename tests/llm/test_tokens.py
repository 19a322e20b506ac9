"""Test that token counts and stored IDs match the reference tokenizer regardless of lookup table and cache state."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.compare import get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_column,
)
from voxarch.llm import pretokens, queries, token_store
from voxarch.llm.pretokens import CachedEncoder, resolve_tokenizer_path
from voxarch.llm.token_counts import LengthTable, count_tokens
from voxarch.llm.token_store import read_token_store, write_token_store

# Synthetic fragments chosen to expose incorrect pretoken boundaries.
FRAGMENTS = [
    *"  \n\t\r'aZ19.<|>-é  \u0085̸́\x1cΣ漢²",
    "'s",
    "'ll",
    "<|endoftext|>",
    "word",
    "\n\n",
]


def encode_with_reference_tokenizer(tokenizer_name: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@pytest.fixture(
    scope="module", params=[queries.COUNT_TOKENIZER, queries.STORE_TOKENIZER]
)
def encoder(request) -> CachedEncoder:
    return CachedEncoder(Path(resolve_tokenizer_path(request.param)).read_text(), list)


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=25).map(
            "".join
        ),
        max_size=8,
    )
)
def test_pretoken_encoding_matches_full_text_encoding(encoder, texts):
    segments, offsets = encoder.split(pa.array(["left out", *texts], pa.string())[1:])
    ids = encoder.look_up(segments.to_pylist())
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        assert (
            sum(ids[start:stop], [])
            == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_splits_plain_text_into_pretokens(encoder):
    segments, _ = encoder.split(pa.array(["It's 42 élan, so."]))
    assert segments.to_pylist() == ["It", "'s", " 42", " élan", ",", " so", "."]


def test_unsupported_tokenizer_config_leaves_texts_unsplit():
    spec = json.loads(Path(resolve_tokenizer_path(queries.COUNT_TOKENIZER)).read_text())
    spec["pre_tokenizer"]["add_prefix_space"] = True
    assert pretokens.PretokenSplitter(spec).split(pa.array(["a b", "", "c."]))[
        0
    ].to_pylist() == ["a b", "c."]


def test_encoding_matches_reference_tokenizer_across_code_points(encoder):
    for char in map(chr, range(0x600)):
        for word in (char, f" {char}{char}", f"Ab{char}"):
            assert encoder.encode(word) == encoder.tokenizer.encode(word).ids


def test_worker_cache_size_is_bounded(monkeypatch):
    encoder = CachedEncoder(
        Path(resolve_tokenizer_path(queries.STORE_TOKENIZER)).read_text(), list
    )
    monkeypatch.setattr(pretokens, "CACHE_ENTRIES", 50)
    for seed in range(4):
        words = generate_text(seed, 200).split()
        assert encoder.look_up(words) == [
            encoder.tokenizer.encode(word).ids for word in words
        ]
    assert max(len(encoder.newer), len(encoder.older)) <= 50


def test_broadcast_table_contains_only_most_frequent_pretokens():
    encoder = CachedEncoder(
        Path(resolve_tokenizer_path(queries.COUNT_TOKENIZER)).read_text(), len
    )
    frequent = [
        *(f" {n}" for n in range(500)),
        " abcdefg",
        " abcdefgh",
        " abcdefghijklmn",
    ]
    absent = [
        " twice",
        " once",
        " abcdefghijklmno",
        " abcdefg\0",
        " abcdefghijklmx",
        "never",
    ]
    sample = pa.array(
        ["".join(frequent) * 3, " twice twice once", " abcdefghijklmno" * 9]
    )
    table = LengthTable.of_frequent(sample, encoder, len(frequent))
    assert table.get(pa.array(frequent + absent)).tolist() == encoder.look_up(
        frequent
    ) + [-1] * len(absent)


@pytest.mark.parametrize("table_entries", [0, 1000])
def test_counts_tokens_in_edge_case_texts_without_shuffle(spark, table_entries):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 500)]
    docs = make_documents_df(spark, texts, repeat=4)
    counts = count_tokens(
        docs,
        resolve_tokenizer_path(queries.COUNT_TOKENIZER),
        table_entries=table_entries,
    )
    lengths = map(len, encode_with_reference_tokenizer(queries.COUNT_TOKENIZER, texts))
    expected = [
        (doc_id, len((text or "").encode()), length)
        for doc_id, (text, length) in enumerate(zip(texts, lengths))
    ]
    assert sorted(counts.collect()) == sorted([*expected, expected[4]])
    assert "Exchange" not in get_physical_plan(counts)


def test_token_count_report_matches_reference_tokenizer(spark, sample_archive):
    texts = read_column(sample_archive, "documents", "doc_id", "text")
    lengths = dict(
        zip(
            texts,
            map(
                len,
                encode_with_reference_tokenizer(
                    queries.COUNT_TOKENIZER, texts.values()
                ),
            ),
        )
    )
    expected = [
        (doc_id, len(text.encode()), lengths[doc_id], lengths[doc_id] > 1024)
        for doc_id, text in texts.items()
    ]
    assert sorted(queries.token_counts(spark, sample_archive).collect()) == sorted(
        expected
    )


def unpack_token_ids(rows) -> list[tuple[int, list[int]]]:
    rows, expected_start = sorted(rows, key=lambda row: row.start), 0
    for row in rows:
        assert (row.start, 4 * row.n_tokens) == (expected_start, len(row.ids))
        expected_start += row.n_tokens
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


@pytest.mark.parametrize("end_id", [1, 100_000], ids=["two bytes", "four bytes"])
def test_token_store_round_trips_edge_case_texts(spark, tmp_path, end_id):
    docs = make_documents_df(spark, EDGE_CASE_TEXTS, repeat=4)
    tokenizer_path = resolve_tokenizer_path(queries.STORE_TOKENIZER)
    assert (
        write_token_store(
            docs, str(tmp_path), tokenizer_path, end_id, shard_bytes=100
        ).count()
        > 2
    )
    expected = [
        (doc_id, [*ids, end_id])
        for doc_id, ids in enumerate(
            encode_with_reference_tokenizer(queries.STORE_TOKENIZER, EDGE_CASE_TEXTS)
        )
    ]
    assert unpack_token_ids(read_token_store(spark, str(tmp_path)).collect()) == sorted(
        [*expected, expected[4]]
    )


def test_token_store_tolerates_task_retries_and_supports_lookup_by_id(
    spark, tmp_path, monkeypatch, set_conf
):
    def write_then_fail(*args, original_write=token_store._write_shard):
        shard_metadata = original_write(*args)
        if (
            TaskContext.get().attemptNumber() == 0
            and shard_metadata["first_doc_id"] > 100
        ):
            raise OSError("executor lost for the test")
        return shard_metadata

    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "2")
    monkeypatch.setattr(token_store, "_write_shard", write_then_fail)
    texts = [generate_text(n, 30) for n in range(400)]
    store_dir = str(tmp_path)
    tokenizer_path = resolve_tokenizer_path(queries.STORE_TOKENIZER)
    manifest = write_token_store(
        make_documents_df(spark, texts), store_dir, tokenizer_path, 1, shard_bytes=5000
    ).collect()
    assert len(list(tmp_path.glob("*.tokens"))) > len(manifest)

    rows = read_token_store(spark, store_dir).collect()
    assert unpack_token_ids(rows) == [
        (doc_id, [*ids, 1])
        for doc_id, ids in enumerate(
            encode_with_reference_tokenizer(queries.STORE_TOKENIZER, texts)
        )
    ]
    assert sum(shard.n_bytes for shard in manifest) < 2 * sum(
        row.n_tokens for row in rows
    )
    selected_rows = read_token_store(spark, store_dir, [3, 399, 1000]).collect()
    assert sorted(selected_rows) == sorted(
        row for row in rows if row.doc_id in (3, 399)
    )

    (dictionary_path,) = tmp_path.glob("dictionary-*")
    dictionary_path.write_bytes(dictionary_path.read_bytes()[:-1])
    with pytest.raises(
        PythonException, match="not the one that the shard was written with"
    ):
        read_token_store(spark, store_dir, [3]).collect()


def test_empty_input_returns_no_counts_and_empty_store(spark, tmp_path):
    assert (
        count_tokens(
            make_documents_df(spark, []),
            resolve_tokenizer_path(queries.COUNT_TOKENIZER),
        ).collect()
        == []
    )
    assert (
        queries.store_tokens(make_documents_df(spark, []), str(tmp_path)).collect()
        == []
    )
