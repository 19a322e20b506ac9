"""Quality classifier: a factorization machine (Rendle, 2010) over word, structure and metadata features.

Each feature has a weight and a latent factor vector, and each feature pair contributes the dot product
of its vectors. This captures interactions, e.g. that repeated words are normal in long texts but not in
short ones. The pairwise sum equals ``(sum(v x)**2 - sum((v x)**2)) / 2``, so scoring takes linear time.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from voxarch.llm import ragged
from voxarch.llm.labelled import (
    MAX_TRAINING_BYTES,
    MAX_TRAINING_ROWS,
    sigmoid,
    build_training_set,
)
from voxarch.llm.texts import apply_text_udf, split_batches, sanitize_text
from voxarch.llm.words import (
    CharClass,
    WordHashes,
    to_code_points,
    hash_ngrams,
    hash_words,
    classify_code_points,
)

# Feature index layout: hashed words, then hashed metadata, then the bins of each statistic.
WORD_BITS = 16
METADATA_BUCKETS = 1 << 10
STATISTIC_BINS = 12
N_STATISTICS = len(CharClass) + 9
N_FEATURES = (1 << WORD_BITS) + METADATA_BUCKETS + N_STATISTICS * STATISTIC_BINS

_BATCH_ROWS = 32
_MIN_STEPS = 400


class Features(NamedTuple):
    """CSR feature matrix: row ``n`` has feature IDs ``ids[offsets[n]:offsets[n + 1]]`` and matching ``values``."""

    ids: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, rows: np.ndarray) -> "Features":
        sizes = self.offsets[rows + 1] - self.offsets[rows]
        indices = ragged.concat_ranges(self.offsets[rows], sizes)
        return Features(
            self.ids[indices], self.values[indices], ragged.sizes_to_offsets(sizes)
        )


@dataclass(frozen=True)
class QualityModel:
    """Model parameters, with ``factors`` of shape ``(rank, N_FEATURES)``. Uses 2.3 MiB at rank 8 for any corpus."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    metadata: tuple[str, ...] = ()

    def forward(self, rows: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's logit, plus the ``v x`` terms and their per-row sums needed for the gradient."""
        terms = self.factors.take(rows.ids, axis=1) * rows.values
        term_sums = ragged.segment_sums(terms, rows.offsets)
        unary_terms = (
            self.weights.take(rows.ids) * rows.values
            - np.einsum("fn,fn->n", terms, terms) / 2
        )
        return (
            self.bias
            + ragged.segment_sums(unary_terms, rows.offsets)
            + (term_sums**2).sum(axis=0) / 2,
            terms,
            term_sums,
        )


def _count_hash_buckets(
    hashes: np.ndarray, text_indices: np.ndarray, bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket hashes by their top ``bits`` and return each distinct (text index, bucket) pair with its count."""
    keys, counts = ragged.value_counts(
        text_indices << bits | (hashes >> (64 - bits)).view(np.int64)
    )
    return keys >> bits, keys & ((1 << bits) - 1), counts


def _compute_repetition_ratios(words: WordHashes) -> list[np.ndarray]:
    """Return per-text ratios of distinct words, top-word repeats, consecutive repeats and repeated trigrams."""
    n_texts = len(words.sizes)
    word_rows = ragged.parent_indices(words.sizes)
    bucket_rows, _, counts = _count_hash_buckets(words.hashes, word_rows, 40)
    max_repeats = np.zeros(n_texts, np.int64)
    np.maximum.at(max_repeats, bucket_rows, counts - 1)
    adjacent_repeat_rows = word_rows[1:][
        (words.hashes[1:] == words.hashes[:-1]) & (word_rows[1:] == word_rows[:-1])
    ]
    same_text = word_rows[2:] == word_rows[:-2]
    trigram_rows, _, trigram_counts = _count_hash_buckets(
        hash_ngrams(words.hashes, (0, 1, 2))[same_text], word_rows[2:][same_text], 40
    )
    totals = (
        np.bincount(bucket_rows, minlength=n_texts),
        max_repeats,
        np.bincount(adjacent_repeat_rows, minlength=n_texts),
        np.bincount(trigram_rows, trigram_counts - 1, n_texts),
    )
    return [total / np.maximum(words.sizes, 1) for total in totals]


def compute_structure_statistics(texts: Sequence[str], words: WordHashes) -> np.ndarray:
    """Compute ``N_STATISTICS`` values in [0, 1] per text, covering character classes, lines, length and repetition."""
    code_points, offsets = to_code_points(texts)
    char_classes = classify_code_points(code_points)
    class_counts = np.array(
        [
            np.bincount(char_classes[a : b - 1], minlength=len(CharClass))
            for a, b in zip(offsets, offsets[1:])
        ]
    )
    lines_by_text = [
        [line for line in map(str.strip, text.split("\n")) if line] for text in texts
    ]
    n_lines, n_distinct, n_punctuated = np.array(
        [
            (len(lines), len(set(lines)), sum(line[-1] in '.?"。' for line in lines))
            for lines in lines_by_text
        ]
    ).T
    line_divisor = np.maximum(n_lines, 1)
    word_divisor = np.maximum(words.sizes, 1)
    return np.column_stack(
        [
            np.sqrt(
                class_counts / np.maximum(class_counts.sum(axis=1, keepdims=True), 1)
            ),
            (n_lines - n_distinct) / line_divisor,
            n_punctuated / line_divisor,
            np.log2(1 + words.sizes / line_divisor) / 11,
            np.log2(1 + words.sizes) / 16,
            class_counts[:, : CharClass.SPACE].sum(axis=1) / word_divisor / 16,
            *_compute_repetition_ratios(words),
        ]
    ).clip(0, 1)


def featurize(rows: pa.RecordBatch) -> Features:
    """Extract sparse features from ``(text, metadata)`` rows.

    Word features are L2-normalized per text. Each statistic is linearly interpolated between its two
    adjacent bins, so the model can learn a piecewise linear response to it.
    """
    texts = rows["text"].to_pylist()
    words = hash_words(texts)
    text_indices = np.arange(len(texts))
    bucket_rows, buckets, counts = _count_hash_buckets(
        words.hashes, ragged.parent_indices(words.sizes), WORD_BITS
    )
    fields = [(bucket_rows, buckets, np.sqrt(counts / words.sizes[bucket_rows]))]

    metadata_ids = (1 << WORD_BITS) + rows[
        "metadata"
    ].flatten().to_numpy() % METADATA_BUCKETS
    fields.append(
        (
            np.repeat(text_indices, len(metadata_ids) // len(texts)),
            metadata_ids,
            np.ones(len(metadata_ids)),
        )
    )

    bin_positions = compute_structure_statistics(texts, words) * (STATISTIC_BINS - 1)
    lower_bins = np.minimum(bin_positions.astype(np.int64), STATISTIC_BINS - 2)
    bin_ids = (
        (1 << WORD_BITS)
        + METADATA_BUCKETS
        + np.arange(N_STATISTICS) * STATISTIC_BINS
        + lower_bins
    )
    for bin_offset, weights in enumerate(
        (1 - (bin_positions - lower_bins), bin_positions - lower_bins)
    ):
        fields.append(
            (
                np.repeat(text_indices, N_STATISTICS),
                (bin_ids + bin_offset).ravel(),
                weights.ravel(),
            )
        )

    row_indices, ids, values = (np.concatenate(parts) for parts in zip(*fields))
    order = np.argsort(row_indices, kind="stable")
    offsets = ragged.sizes_to_offsets(np.bincount(row_indices))
    return Features(
        ids[order].astype(np.int32), values[order].astype(np.float32), offsets
    )


def _hash_metadata(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Hash each metadata column, first bucketing numeric values by order of magnitude."""

    def bucketize(name: str) -> Column:
        if isinstance(docs.schema[name].dataType, NumericType):
            return F.signum(name) * F.rint(
                F.log2(F.abs(F.col(name).cast("double")) + 1)
            )
        return F.col(name)

    return (
        F.array(*(F.xxhash64(F.lit(name), bucketize(name)) for name in columns))
        .cast("array<long>")
        .alias("metadata")
    )


def fit(
    examples: pa.Table, rank: int, epochs: int, rate: float, penalty: float
) -> QualityModel:
    """Minimize the L2-regularized logistic loss over ``(text, metadata, label)`` rows using AdaGrad."""
    rng = np.random.default_rng(0)
    labels = examples["label"].to_numpy()
    parameters = np.zeros((1 + rank, N_FEATURES), np.float32)
    model = QualityModel(
        float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1))),
        parameters[0],
        parameters[1:],
    )
    if not len(labels):
        return model

    ids, values, offsets = zip(*map(featurize, split_batches(examples.to_batches())))
    sizes = np.concatenate([np.diff(batch_offsets) for batch_offsets in offsets])
    features = Features(
        np.concatenate(ids), np.concatenate(values), ragged.sizes_to_offsets(sizes)
    )
    seen_ids = np.flatnonzero(np.bincount(features.ids))
    parameters[1:, seen_ids] = rng.normal(0, 0.02, (rank, len(seen_ids)))
    squared_grad_sums = np.ones_like(parameters)

    n_batches = -(-len(labels) // _BATCH_ROWS)
    for _ in range(max(epochs, _MIN_STEPS // n_batches)):
        for batch_indices in np.array_split(rng.permutation(len(labels)), n_batches):
            batch = features.take(batch_indices)
            logits, terms, term_sums = model.forward(batch)
            row_indices = ragged.parent_indices(np.diff(batch.offsets))
            weight_grads = (sigmoid(logits) - labels[batch_indices])[
                row_indices
            ] * batch.values
            active_ids, inverse = np.unique(batch.ids, return_inverse=True)
            gradient = np.array(
                [
                    np.bincount(inverse, row)
                    for row in (
                        weight_grads,
                        *(weight_grads * (term_sums[:, row_indices] - terms)),
                    )
                ]
            )
            gradient += penalty * parameters[:, active_ids]
            squared_grad_sums[:, active_ids] += gradient**2
            parameters[:, active_ids] -= (
                rate * gradient / np.sqrt(squared_grad_sums[:, active_ids])
            )
    return model


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    *,
    rank: int = 8,
    epochs: int = 3,
    rate: float = 0.1,
    penalty: float = 0.01,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> QualityModel:
    """Train a model to predict ``labels`` (``doc_id``, ``label``; 1 is good) from text and ``metadata`` columns.

    Training uses at most ``max_rows`` labelled documents and ``max_bytes`` of text, sampled by
    :func:`~voxarch.llm.labelled.build_training_set`. With no labels, every score is 0.5.
    """
    examples = build_training_set(
        docs, labels, max_rows, max_bytes, [_hash_metadata(docs, metadata)]
    )
    model = fit(examples, rank, epochs, rate, penalty)
    return QualityModel(model.bias, model.weights, model.factors, tuple(metadata))


def quality_score(docs: DataFrame, model: QualityModel) -> Column:
    """Return a column with the probability that each document's full text is high quality. Requires no shuffle.

    Null text is scored as an empty string, using only its statistics and metadata. Null metadata is treated
    as a separate category. Identical rows get identical scores.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def score_batch(rows: pa.RecordBatch) -> np.ndarray:
        return sigmoid(
            QualityModel(**broadcast_model.value).forward(featurize(rows))[0]
        )

    return apply_text_udf(
        score_batch,
        "double",
        text=sanitize_text(),
        metadata=_hash_metadata(docs, model.metadata),
    )
