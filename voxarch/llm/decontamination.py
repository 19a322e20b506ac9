"""Finding benchmark items in training documents: retrieve by BM25, then verify the overlap.

The items are indexed and the index is broadcast, so the corpus is read once and never shuffled. Every
passage of every document is a query. Items are indexed in *entries* of at most half a passage, and
passages overlap by half, so a copied entry always lies whole within some passage. BM25 ignores word
order, so each retrieved item is then checked for runs of words that it shares with the document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxarch.llm import ragged
from voxarch.llm.texts import split_batches, sanitize_text
from voxarch.llm.wand import BlockMaxIndex
from voxarch.llm.words import WordHashes, hash_ngrams, hash_words
from voxarch.operators.joins import broadcast_or_salted_join
from voxarch.sources.scratch import checkpoint

ENTRY_WORDS = 64
NGRAM_SIZE = 5

# Fewer words than this can match by chance. They count only if they are the whole item.
MIN_EVIDENCE_WORDS = 10

# A question or an answer is indexed apart from the other if both have this many words.
_SEPARATE_WORDS = 20

# The usual BM25 constants, for saturation and for length.
K1, B = 1.2, 0.75

# A broadcast holds about this many benchmark words, at 24 bytes each. More words take further passes.
INDEX_SHARD_WORDS = 2_000_000

_LEAKS_SCHEMA = "doc_id long, text_key long, item_id long, score double, question_overlap double, answer_overlap double"


@dataclass(frozen=True)
class Thresholds:
    """``score`` is the share of an entry's BM25 score against itself that a passage must reach to retrieve it.

    ``overlap`` is the share of the question's words, or else of question and answer together, that the
    document must hold in runs of :data:`RUN_WORDS`.
    """

    score: float = 0.45
    overlap: float = 0.5

    def __post_init__(self) -> None:
        if not (0 < self.score < 1 and 0 < self.overlap <= 1):
            raise ValueError("both thresholds are shares between 0 and 1")


def split_items(benchmark: DataFrame) -> DataFrame:
    """``(item_id, question, answer)`` from items that are one ``text``. The last sentence is the answer."""
    text = sanitize_text()
    last_sentence = r"(?<=[.?!])\s++([^.?!]++[.?!\s]*+)\z"
    question = F.regexp_replace(text, last_sentence, "")
    answer = F.regexp_extract(text, last_sentence, 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def _split_into_entries(words: np.ndarray, n_question: int) -> list[np.ndarray]:
    parts = (
        np.split(words, [n_question])
        if min(n_question, len(words) - n_question) >= _SEPARATE_WORDS
        else [words]
    )
    return [
        entry
        for part in parts
        for entry in np.array_split(part, -(-len(part) // ENTRY_WORDS))
    ]


def _hash_items(items: DataFrame) -> DataFrame:
    """``(item_id, n_question, entries)``, where the entries are the item's hashed words in order."""

    def hash_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in split_batches(batches, "question"):
            questions, answers = hash_words(rows["question"].to_pylist()), hash_words(
                rows["answer"].to_pylist()
            )
            kept = np.flatnonzero(questions.sizes + answers.sizes)
            words = (
                np.append(questions.of(n), answers.of(n)).view(np.int64) for n in kept
            )
            entries = pa.array(
                list(map(_split_into_entries, words, questions.sizes[kept])),
                pa.list_(pa.list_(pa.int64())),
            )
            yield pa.record_batch(
                {
                    "item_id": rows["item_id"].take(kept),
                    "n_question": questions.sizes[kept],
                    "entries": entries,
                }
            )

    distinct = items.select(
        F.col("item_id").cast("long"),
        sanitize_text("question"),
        sanitize_text("answer"),
    ).distinct()
    return checkpoint(
        distinct.mapInArrow(
            hash_items, "item_id long, n_question long, entries array<array<long>>"
        )
    )


def _build_index_shards(items: DataFrame, index_words: int) -> Iterator[dict]:
    """The benchmark in parts of about ``index_words``, as plain arrays. BM25's statistics cover all parts."""
    hashed = _hash_items(items)
    entries = hashed.select(F.explode("entries").alias("words"))
    n_entries, n_words = entries.agg(F.count("*"), F.sum(F.size("words"))).first()
    frequencies = (
        entries.select(F.explode(F.array_distinct("words")).alias("term"))
        .groupBy("term")
        .count()
    )
    n_parts = -(-(n_words or 0) // index_words)
    for number in range(n_parts):
        part = hashed.where(F.pmod(F.xxhash64("item_id", "entries"), n_parts) == number)
        own_terms = part.select(
            F.explode(F.flatten("entries")).alias("term")
        ).distinct()
        vocabulary = frequencies.join(own_terms, "term").toArrow().sort_by("term")
        terms, frequency = (column.to_numpy() for column in vocabulary.columns)
        item_id, n_question, nested = (
            column.combine_chunks() for column in part.toArrow().columns
        )
        sizes = nested.flatten().value_lengths().to_numpy()
        words = nested.flatten().flatten().to_numpy()

        keys, counts = ragged.value_counts(
            np.searchsorted(terms, words) * len(sizes) + ragged.parent_indices(sizes)
        )
        term, entry = np.divmod(keys, len(sizes))
        rarity = np.log(1 + (n_entries - frequency + 0.5) / (frequency + 0.5))
        weights = (
            rarity[term]
            * counts
            * (K1 + 1)
            / (counts + K1 * (1 - B + B * sizes[entry] * n_entries / n_words))
        )
        entries_per_item = nested.value_lengths().to_numpy()
        yield {
            "terms": terms.view(np.uint64),
            "postings": (
                term.astype(np.int32),
                entry.astype(np.int32),
                weights / np.bincount(entry, weights)[entry],
            ),
            "entry_item": ragged.parent_indices(entries_per_item),
            "item_ids": item_id.to_pylist(),
            "n_question": n_question.to_numpy(),
            "item_words": (
                words.view(np.uint64),
                ragged.sizes_to_offsets(sizes)[
                    ragged.sizes_to_offsets(entries_per_item)
                ],
            ),
        }


def _ngram_overlap_mask(words: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Which of the words lie in a run that the document has too. Fewer words than a run must match whole."""
    if not len(words):
        return np.zeros(0, bool)
    run = range(min(NGRAM_SIZE, len(words)))
    return (
        np.convolve(
            np.isin(hash_ngrams(words, run), hash_ngrams(document, run)),
            np.ones(len(run)),
        )
        > 0
    )


class _ShardSearcher:
    """One part of the benchmark inside a task."""

    def __init__(self, part: dict, thresholds: Thresholds) -> None:
        self.terms = pd.Index(part["terms"])
        self.index = BlockMaxIndex(*part["postings"])
        self.entry_item = part["entry_item"]
        self.item_ids = part["item_ids"]
        self.n_question = part["n_question"]
        self.items = WordHashes(*part["item_words"])
        self.thresholds = thresholds

    def retrieve(self, words: WordHashes) -> Iterator[tuple[int, int, float, int, int]]:
        """``(text, item, best score, start, stop)``, where the words ``start:stop`` hold all its passages."""
        n_passages = np.maximum(1, (words.sizes - 1) // ENTRY_WORDS)
        first_passage = ragged.sizes_to_offsets(n_passages)
        n_terms = len(self.terms)
        terms = self.terms.get_indexer(words.hashes)
        known = np.flatnonzero(terms >= 0)
        text = ragged.parent_indices(words.sizes)[known]
        half = (known - words.offsets[text]) // ENTRY_WORDS
        last = n_passages[text] - 1
        passages = first_passage[text] + np.clip([half - 1, half], 0, last)
        passage, term = np.divmod(
            ragged.value_counts((passages * n_terms + terms[known]).ravel())[0], n_terms
        )
        offsets = np.searchsorted(passage, np.arange(first_passage[-1] + 1))
        hits = self.index.search(term, offsets, self.thresholds.score)

        text = np.searchsorted(first_passage, hits.query, "right") - 1
        start = (hits.query - first_passage[text]) * ENTRY_WORDS
        found = pa.table(
            {
                "text": text,
                "item": self.entry_item[hits.entry],
                "score": hits.score,
                "start": start,
            }
        )
        extremes = [("score", "max"), ("start", "min"), ("start", "max")]
        for pair in (
            found.group_by(["text", "item"], use_threads=False)
            .aggregate(extremes)
            .to_pylist()
        ):
            yield pair["text"], pair["item"], pair["score_max"], pair[
                "start_min"
            ], pair["start_max"] + 2 * ENTRY_WORDS

    def leaks(
        self, rows: pa.RecordBatch
    ) -> Iterator[tuple[int, int, int, float, float, float]]:
        """The retrieved items whose overlap holds up, as rows of the result."""
        words = hash_words(rows["text"].to_pylist())
        for text, item, score, start, stop in self.retrieve(words):
            own, cut = self.items.of(item), [self.n_question[item]]
            nearby = words.of(text)[max(0, start - len(own)) : stop + len(own)]
            covered = _ngram_overlap_mask(own, nearby) | np.concatenate(
                [_ngram_overlap_mask(part, nearby) for part in np.split(own, cut)]
            )
            question, answer = (
                part.sum() / max(len(part), 1) for part in np.split(covered, cut)
            )
            enough = covered.sum() >= min(MIN_EVIDENCE_WORDS, len(own))
            if enough and max(question, covered.mean()) >= self.thresholds.overlap:
                yield *rows["trace"][text].as_py().values(), self.item_ids[
                    item
                ], score, question, answer


def _search_shard(texts: DataFrame, part: dict, thresholds: Thresholds) -> DataFrame:
    shared = texts.sparkSession.sparkContext.broadcast(part)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = _ShardSearcher(shared.value, thresholds)
        shares = [
            (name, pa.float64())
            for name in ("score", "question_overlap", "answer_overlap")
        ]
        row_type = pa.struct(
            [
                *((name, pa.int64()) for name in ("doc_id", "text_key", "item_id")),
                *shares,
            ]
        )
        for rows in split_batches(batches):
            yield pa.RecordBatch.from_struct_array(
                pa.array(list(searcher.leaks(rows)), row_type)
            )

    return texts.mapInArrow(search, _LEAKS_SCHEMA)


def _document_join_key(text: Column) -> Column:
    """What leads from a leak back to its row: the id, or a hash of the text if there is none.

    Structs match in a join even where a field is null.
    """
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.alias("doc_id"),
        F.when(doc_id.isNull(), F.xxhash64(text)).alias("text_key"),
    ).alias("trace")


def _find_leaks_with_join_key(
    docs: DataFrame, items: DataFrame, thresholds: Thresholds, index_words: int
) -> DataFrame:
    texts = docs.select(_document_join_key(F.col("text")), sanitize_text())
    passes = [
        _search_shard(texts, part, thresholds)
        for part in _build_index_shards(items, index_words)
    ]
    leaks = (
        reduce(DataFrame.union, passes)
        if passes
        else docs.sparkSession.createDataFrame([], _LEAKS_SCHEMA)
    )
    return leaks.withColumn("trace", F.struct("doc_id", "text_key")).drop("text_key")


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    thresholds: Thresholds = Thresholds(),
    index_words: int = INDEX_SHARD_WORDS,
) -> DataFrame:
    """``(doc_id, item_id, score, question_overlap, answer_overlap)`` for every item that a document leaks.

    ``items`` has ``item_id``, ``question`` and ``answer``. Case and punctuation are ignored. Null texts are
    empty, a document without words leaks nothing, an item without words cannot leak, and an empty question
    or answer has the overlap 0. Repeated items count once, repeated documents give repeated rows, and if
    either table is empty there are none. ``index_words`` changes no result.
    """
    return _find_leaks_with_join_key(docs, items, thresholds, index_words).drop("trace")


def contamination_report(
    docs: DataFrame, items: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """For every row of ``docs``: whether it is ``contaminated``, by how many items, and the fullest leak.

    For a clean document ``item_id`` is null, and the score and overlaps are 0. Of equally full leaks, that
    of the lowest ``item_id`` is shown. Rows that share a ``doc_id`` are one document, and a row without one
    is judged by its own text.
    """
    shares = ["score", "question_overlap", "answer_overlap"]
    fullness = F.struct(
        -F.col("question_overlap"), -F.col("answer_overlap"), "item_id", -F.col("score")
    )
    leaks = (
        _find_leaks_with_join_key(docs, items, thresholds, INDEX_SHARD_WORDS)
        .distinct()
        .groupBy("trace")
    )
    leaks = leaks.agg(
        F.count("*").alias("n_items"),
        F.min_by(F.struct("item_id", *shares), fullness).alias("leak"),
    )
    # Split this way, the scan reads a text again only where the id is missing.
    named = docs.where(F.col("doc_id").isNotNull())
    nameless = docs.where(F.col("doc_id").isNull())
    traces = named.select(_document_join_key(F.lit(""))).union(
        nameless.select(_document_join_key(F.col("text")))
    )
    return broadcast_or_salted_join(traces, leaks, ["trace"], how="left").select(
        "trace.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "leak.item_id",
        *(F.coalesce(f"leak.{name}", F.lit(0.0)).alias(name) for name in shares),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """The documents that :func:`contamination_report` calls clean, with all their columns."""
    leaking = (
        _find_leaks_with_join_key(docs, items, thresholds, INDEX_SHARD_WORDS)
        .select("trace")
        .distinct()
    )
    traced = docs.select(F.struct("*").alias("doc"), _document_join_key(F.col("text")))
    return broadcast_or_salted_join(traced, leaking, ["trace"], how="left_anti").select(
        "doc.*"
    )
