"""Test how each document operator handles null IDs and all-null rows. All texts are synthetic."""

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpora import DOCUMENTS_SCHEMA, make_df, generate_text
from voxarch.llm import decontamination, mixing, queries, simhash
from voxarch.llm.pretokens import resolve_tokenizer_path
from voxarch.llm.quality import quality_score, train_quality_model
from voxarch.llm.token_counts import count_tokens
from voxarch.llm.toxicity import toxicity_score, train_toxicity_model

TEXT = generate_text(0, 40)


@pytest.fixture
def docs(spark):
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(7, TEXT, None, None, None), (None, TEXT, None, None, None), (None,) * 5],
    )


def test_null_id_rows_are_grouped_but_never_chosen_as_representative(docs):
    groups = simhash.near_duplicate_groups(docs).select("doc_id", "component_id")
    assert_rows_equal(groups, [(7, 7), (None, 7), (None, None)])
    assert [row.doc_id for row in simhash.drop_near_duplicates(docs).collect()] == [7]


def test_null_ids_do_not_affect_scores_or_token_counts(spark, docs):
    labels = make_df(spark, "doc_id long, label int", [(7, 1), (None, 0)])
    for train, score in (
        (train_quality_model, quality_score),
        (train_toxicity_model, toxicity_score),
    ):
        valid_row, null_id_row, (all_null_score,) = docs.select(
            score(docs, train(docs, labels))
        ).collect()
        assert valid_row == null_id_row and 0 <= all_null_score <= 1
    valid_row, null_id_row, all_null_score = count_tokens(
        docs, resolve_tokenizer_path(queries.COUNT_TOKENIZER)
    ).collect()
    assert valid_row[1:] == null_id_row[1:] and all_null_score == (None, 0, 0)


@pytest.mark.parametrize("broadcasts", [True, False])
def test_decontamination_matches_null_id_rows_by_text(spark, docs, request, broadcasts):
    if not broadcasts:
        request.getfixturevalue("no_broadcasts")
    items = make_df(
        spark, "item_id long, question string, answer string", [(None, TEXT, None)]
    )
    assert_rows_equal(
        decontamination.find_leaks(docs, items).select("doc_id", "item_id"),
        [(7, None), (None, None)],
    )
    report = decontamination.contamination_report(docs, items).select(
        "doc_id", "contaminated"
    )
    assert_rows_equal(report, [(7, True), (None, True), (None, False)])
    assert_rows_equal(
        decontamination.drop_contaminated(docs, items), docs.filter("text IS NULL")
    )


def test_mixing_treats_null_id_rows_as_one_document(docs):
    sizes = mixing.compute_document_sizes(docs)
    rows = mixing.mix_report(sizes, queries.plan_standard_mix(sizes)).collect()
    assert sum(row.taken for row in rows) == 120
    assert len({row.copies for row in rows if row.doc_id is None}) == 1


def test_token_store_excludes_null_id_rows(docs, tmp_path):
    assert_rows_equal(
        queries.store_tokens(docs, str(tmp_path)).select("doc_id", "start"), [(7, 0)]
    )
