"""Test that retrieval matches exhaustive scoring and only documents containing a benchmark item are flagged.

All questions and answers are synthetic.
"""

import math
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    generate_text,
    read_column,
)
from voxarch.llm import decontamination, queries, wand
from voxarch.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
    split_items,
)

ITEMS_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("threshold", [0.3, 2.0, 3.5])
def test_block_max_wand_matches_exhaustive_scoring(monkeypatch, threshold):
    monkeypatch.setattr(wand, "_STEP_CELLS", 500)
    rng = np.random.default_rng(0)
    term_probs = 0.9 / np.arange(1, 301)
    impacts = rng.random((300, 203)) * (rng.random((300, 203)) < term_probs[:, None])
    impacts[np.arange(300), rng.integers(203, size=300)] = 0.41
    query_terms = rng.random((80, 300)) < 4 * term_probs
    query_terms[[0, 40, 79]] = False

    index = wand.BlockMaxIndex(*np.nonzero(impacts), impacts[impacts > 0])
    hits = index.search(
        np.nonzero(query_terms)[1],
        np.append(0, query_terms.sum(axis=1).cumsum()),
        threshold,
    )
    scores = query_terms @ impacts
    assert (
        sorted(map(list, zip(hits.query, hits.entry)))
        == np.argwhere(scores >= threshold).tolist()
    )
    assert len(hits.score) and hits.score == pytest.approx(
        scores[hits.query, hits.entry]
    )


def test_score_is_bm25_normalized_by_item_self_score(spark):
    items = ["a b c d e f g h i j a k".split(), "a b x".split(), "a y".split()]
    term_freqs = Counter(items[0])
    idf = {
        word: math.log(4 / (0.5 + sum(word in item for item in items)))
        for word in term_freqs
    }
    weights = {
        word: idf[word] * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * 12 / (17 / 3)))
        for word, tf in term_freqs.items()
    }
    rows = [
        (item_id, " ".join(item[:-1]), item[-1]) for item_id, item in enumerate(items)
    ]
    leaks = find_leaks(
        make_documents_df(spark, [rows[0][1]]), make_df(spark, ITEMS_SCHEMA, rows)
    )
    assert_rows_equal(
        leaks, [(0, 0, 1 - weights["k"] / sum(weights.values()), 1.0, 0.0)]
    )
    assert "Exchange" not in get_physical_plan(leaks)


@pytest.fixture(scope="module")
def items() -> list[tuple]:
    rows = [
        (n, generate_text(100 + n, 30), generate_text(200 + n, 4)) for n in range(20)
    ]
    return [
        *rows,
        (20, generate_text(300, 400), generate_text(301, 90)),
        (21, "Capital of Atlantis?", None),
        (22, None, "…"),
        rows[0],
    ]


@pytest.mark.parametrize(
    "index_words",
    [decontamination.INDEX_SHARD_WORDS, 500],
    ids=["one pass", "several passes"],
)
def test_detects_leaks_at_any_offset_without_false_positives(spark, items, index_words):
    def get_item_text(item_id: int) -> str:
        return f"{items[item_id][1]} {items[item_id][2]}"

    edited_words = get_item_text(2).split()
    edited_words[15] = "changed"
    cases = [
        *(
            (
                f"{generate_text(offset, offset)} {get_item_text(0)} {generate_text(offset + 500, 40)}",
                (0, 1.0, 1.0),
            )
            for offset in range(0, 99, 7)
        ),
        (
            f"{EDGE_CASE_TEXTS[-1]} {get_item_text(1).upper().replace(' ', '!\n')}",
            (1, 1.0, 1.0),
        ),
        (" ".join(edited_words), (2, 29 / 30, 1.0)),
        (f"{items[3][1]} Nobody knows.", (3, 1.0, 0.0)),
        (f"Question: {items[4][1]} Answer: {items[4][2]}", (4, 1.0, 1.0)),
        (f"{generate_text(1, 77)} {get_item_text(20)}", (20, 1.0, 1.0)),
        ("What is the capital of Atlantis, then?", (21, 1.0, 0.0)),
        (" ".join(reversed(get_item_text(5).split())), None),
        (" ".join(get_item_text(6).split()[:8]), None),
        *((text, None) for text in EDGE_CASE_TEXTS),
    ]
    docs = make_documents_df(spark, [text for text, _ in cases])
    leaks = find_leaks(
        docs, make_df(spark, ITEMS_SCHEMA, items), index_words=index_words
    )
    assert_rows_equal(
        leaks.drop("score"),
        [(doc_id, *leak) for doc_id, (_, leak) in enumerate(cases) if leak],
    )


def test_report_and_filter_agree_on_duplicate_rows(spark, items):
    docs = make_documents_df(
        spark, [None, f"{items[8][1]} {items[7][1]}", generate_text(0, 50)], repeat=1
    )
    report = contamination_report(docs, make_df(spark, ITEMS_SCHEMA, items))
    expected = [
        (0, False, 0, None),
        (1, True, 2, 7),
        (1, True, 2, 7),
        (2, False, 0, None),
    ]
    assert_rows_equal(
        report.select("doc_id", "contaminated", "n_items", "item_id"), expected
    )
    assert_rows_equal(
        drop_contaminated(docs, make_df(spark, ITEMS_SCHEMA, items)),
        docs.filter("doc_id <> 1"),
    )


def test_split_items_uses_last_sentence_as_answer(spark):
    texts = ["One 🙂🙂. Is it 3.5? Yes, it is. ", "No second sentence.", None]
    actual = split_items(
        make_df(spark, "item_id long, text string", list(enumerate(texts)))
    )
    assert_rows_equal(
        actual,
        [(0, "One 🙂🙂. Is it 3.5?", "Yes, it is. "), (1, texts[1], ""), (2, "", "")],
    )


def test_report_matches_substring_search(spark, sample_archive):
    texts = read_column(sample_archive, "documents", "doc_id", "text")
    benchmark_texts = [
        text.casefold()
        for text in read_column(sample_archive, "benchmark", "item_id", "text").values()
    ]
    expected = {
        doc_id: sum(map(text.casefold().__contains__, benchmark_texts))
        for doc_id, text in texts.items()
    }
    rows = queries.benchmark_contamination(spark, sample_archive).collect()
    assert (
        any(expected.values()) and {row.doc_id: row.n_items for row in rows} == expected
    )


def test_empty_inputs_have_no_contamination(spark, items):
    assert (
        contamination_report(
            make_documents_df(spark, []), make_df(spark, ITEMS_SCHEMA, items)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            make_documents_df(spark, ["kept"]), make_df(spark, ITEMS_SCHEMA, [])
        ).count()
        == 1
    )
