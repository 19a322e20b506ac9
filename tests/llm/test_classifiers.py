"""Tests for the quality and toxicity classifiers: numerical correctness, held-out accuracy and data leakage.

All toxic and low-quality examples are synthetic.
"""

import itertools
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    generate_text,
    read_column,
)
from voxarch.llm import quality, queries, toxicity
from voxarch.llm.labelled import build_training_set
from voxarch.llm.words import hash_words

LABELS_SCHEMA = "doc_id long, label int"

parametrize_classifiers = pytest.mark.parametrize(
    ("train", "score"),
    [
        (
            lambda *tables: quality.train_quality_model(*tables, ["n_chars", "lang"]),
            quality.quality_score,
        ),
        (toxicity.train_toxicity_model, toxicity.toxicity_score),
    ],
    ids=["quality", "toxicity"],
)


def test_hash_words_ignores_case_unicode_form_and_punctuation():
    words = hash_words(
        [
            "Straße, ﬁne!",
            "",
            "«STRASSE» — fine",
            "漢字x",
            "x" * 70_000 + " fine",
            "ab ba",
        ]
    )
    assert words.sizes.tolist() == [2, 0, 2, 3, 2, 2]
    assert (
        words.of(0).tolist() == words.of(2).tolist()
        and words.of(0)[1] == words.of(4)[1]
    )
    assert words.of(5)[0] != words.of(5)[1]


def test_sum_of_squares_identity_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    model = quality.QualityModel(
        0.5,
        rng.normal(size=quality.N_FEATURES),
        rng.normal(size=(4, quality.N_FEATURES)),
    )
    features = quality.featurize(
        pa.record_batch(
            {"text": [generate_text(0, 40), "", "A a!"], "metadata": [[1], [2], [3]]}
        )
    )
    for i, margin in enumerate(model.forward(features)[0]):
        feature_ids, values, _ = features.take(np.array([i]))
        pairwise_sum = sum(
            a @ b
            for a, b in itertools.combinations(
                (model.factors[:, feature_ids] * values).T, 2
            )
        )
        assert margin == pytest.approx(
            model.bias + model.weights[feature_ids] @ values + pairwise_sum
        )


def test_factorization_machine_learns_xor_interaction():
    examples = {
        "text": ["left", "left", "down", "down"],
        "metadata": [[1], [2], [1], [2]],
        "label": [1.0, 0, 0, 1],
    }
    model = quality.fit(
        pa.table({name: values * 16 for name, values in examples.items()}),
        8,
        3,
        0.1,
        0.01,
    )
    assert (
        model.forward(quality.featurize(pa.record_batch(examples)))[0] * [1, -1, -1, 1]
        > 1
    ).all()


def test_toxicity_model_learns_skip_gram_with_sparse_weights():
    def make_example(seed: int) -> str:
        words = generate_text(seed, 24).split()
        words[3], words[5 if seed % 2 else 15] = "utter", "turnip"
        return " ".join(words)

    texts = pa.array(map(make_example, range(1200)))
    labels = np.arange(1200) % 2
    model = toxicity.fit(pa.table({"text": texts[:1000], "label": labels[:1000]}))
    assert ((model.probabilities(texts[1000:]) >= 0.5) == labels[1000:]).mean() >= 0.97
    assert len(model.weights) < 0.02 * len(np.unique(toxicity.featurize(texts)[0]))


@pytest.mark.parametrize(
    ("report", "column", "cutoff", "accuracy"),
    [
        (queries.quality_scores, "quality", 0.3, 0.97),
        (queries.toxicity_scores, "toxic", 0.5, 0.9),
    ],
    ids=["quality", "toxicity"],
)
def test_meets_held_out_accuracy_without_label_leakage(
    spark, sample_archive, tmp_path, report, column, cutoff, accuracy
):
    scores = report(spark, sample_archive).toArrow()
    true_labels = read_column(sample_archive, "labels", "doc_id", column)
    rows = scores.to_pylist()
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 5 == 0) for row in rows
    )
    assert all(row["predicted"] == (row["score"] >= cutoff) for row in rows)
    held_out = {
        row["doc_id"]: row["predicted"]
        for row in rows
        if row["held_out"] and row["doc_id"] in true_labels
    }
    assert (
        np.mean(
            [true_labels[doc_id] == predicted for doc_id, predicted in held_out.items()]
        )
        >= accuracy
    )

    flipped_labels = [
        1 - label if doc_id in held_out else label
        for doc_id, label in true_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(true_labels), column: flipped_labels}),
        tmp_path / "labels.parquet",
    )
    docs = pq.read_table(f"{sample_archive}/documents.parquet").drop_columns(
        ["lang", "source"]
    )
    pq.write_table(docs[::-1], tmp_path / "documents.parquet")
    assert_rows_equal(report(spark, str(tmp_path)), scores, tolerance=1e-5)


@parametrize_classifiers
def test_scores_edge_case_texts_without_shuffle(spark, train, score):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS, repeat=4)
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [
            *((n, n % 2) for n in range(9)),
            (1, 0),
            (2, None),
            (3, 7),
            (None, 1),
            (99, 1),
        ],
    )
    scored_df = docs_df.select(
        "doc_id", score(docs_df, train(docs_df, labels_df)).alias("score")
    )
    rows = scored_df.collect()
    assert len(rows) == len(set(rows)) + 1 == len(EDGE_CASE_TEXTS) + 1
    assert all(
        0 <= row.score <= 1 for row in rows
    ) and "Exchange" not in get_physical_plan(scored_df)


@parametrize_classifiers
def test_scores_default_to_one_half_without_labels(spark, train, score):
    empty_df = make_documents_df(spark, [])
    docs_df = make_documents_df(spark, [None, "some words"])
    model = train(empty_df, make_df(spark, LABELS_SCHEMA, []))
    assert docs_df.select(score(docs_df, model)).collect() == [(0.5,), (0.5,)]
    assert empty_df.select(score(empty_df, model)).collect() == []


def test_training_set_respects_row_and_byte_limits(spark):
    docs_df = make_documents_df(spark, [f"text {n:04}" for n in range(100)])
    labels_df = make_df(spark, LABELS_SCHEMA, [(n, 1) for n in range(100)])
    row_limited_set = build_training_set(
        docs_df, labels_df, max_rows=30, max_bytes=10_000
    )
    assert len(row_limited_set) == 30
    assert (
        build_training_set(docs_df, labels_df, max_rows=30, max_bytes=125)
        == row_limited_set[:12]
    )
