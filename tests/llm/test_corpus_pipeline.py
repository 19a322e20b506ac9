"""End-to-end pipeline tests on a synthetic corpus with a test case for each stage."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document_rows,
    generate_text,
    table,
)
from tests.llm.test_tokens import encode_with_reference_tokenizer
from voxarch.llm import queries


def write_corpus(
    corpus_dir, docs: list[tuple], labels: list[tuple], items: list[tuple]
) -> str:
    corpus_dir.mkdir()
    pq.write_table(
        table(f"score string, {DOCUMENTS_SCHEMA}", [("clash", *row) for row in docs]),
        corpus_dir / "documents.parquet",
    )
    pq.write_table(
        table("doc_id long, quality int", labels), corpus_dir / "labels.parquet"
    )
    pq.write_table(
        table("item_id long, text string", items), corpus_dir / "benchmark.parquet"
    )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, capsys):
    benchmark_text = generate_text(999, 30)
    good_texts = [generate_text(n, 100 + n) for n in range(1, 61)]
    duplicate_id = 60
    contaminated_id = 61
    spam_ids = range(62, 92)
    texts = [
        *good_texts,
        good_texts[0].replace("b", "B", 1),
        f"{generate_text(70, 99)} {benchmark_text}",
        *("BUY NOW!!! $$$ " * n for n in spam_ids),
    ]
    rows = make_document_rows([*texts, *EDGE_CASE_TEXTS])
    labels = [(doc_id, int(doc_id not in spam_ids)) for doc_id in range(len(texts))]
    data_dir = write_corpus(
        tmp_path / "corpus", [*rows, rows[5]], labels, [(0, benchmark_text), (1, None)]
    )
    corpus_pipeline.main([data_dir, str(tmp_path / "out")])

    *stage_outputs, tokens = (
        pq.read_table(tmp_path / f"out/{name}.parquet")
        for name, _ in corpus_pipeline.STAGES
    )
    assert all(
        output.column_names == ["score", "doc_id", "text", "lang", "source", "n_chars"]
        for output in stage_outputs
    )
    accepted, deduplicated, decontaminated, mixed = (
        Counter(output["doc_id"].to_pylist()) for output in stage_outputs
    )
    assert {doc_id for doc_id in accepted if doc_id < len(texts)} == set(range(62))
    assert {doc_id for doc_id in accepted - deduplicated if doc_id < len(texts)} == {
        5,
        duplicate_id,
    } and deduplicated[5] == 1
    assert deduplicated - decontaminated == {contaminated_id: 1}
    assert mixed.keys() <= decontaminated.keys() and max(mixed.values()) == 2

    doc_ids = sorted(mixed.elements())
    token_ids = [
        np.array([*ids, 1], "<u4")
        for ids in encode_with_reference_tokenizer(
            queries.STORE_TOKENIZER, [rows[doc_id][1] for doc_id in doc_ids]
        )
    ]
    starts = np.cumsum([0, *map(len, token_ids)]).tolist()
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for doc_id, start, ids in zip(doc_ids, starts, token_ids)
    ]
    assert sorted(zip(*tokens.to_pydict().values())) == expected
    assert list((tmp_path / "out/tokens").glob("*.tokens"))
    assert f"token_id_output: {len(doc_ids)} rows" in capsys.readouterr().out


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(
            spark, write_corpus(tmp_path / "corpus", [], [], [])
        ).collect()
        == []
    )
