"""Toxicity classifier using FTRL-Proximal logistic regression (McMahan et al., 2013) over hashed n-grams.

Features indicate the presence of a unigram, a bigram, or a skip-gram with a one-word gap. Per-feature
learning rates let the model learn rare toxic terms from a few examples while frequent terms converge.
L1 regularization makes the model sparse, and only non-zero weights are stored and broadcast. Weights are
constrained to be non-negative, so benign words cannot cancel out toxic ones.
"""

from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from voxarch.llm import ragged
from voxarch.llm.labelled import (
    MAX_TRAINING_BYTES,
    MAX_TRAINING_ROWS,
    sigmoid,
    build_training_set,
)
from voxarch.llm.texts import apply_text_udf, split_batches, sanitize_text
from voxarch.llm.words import hash_ngrams, hash_words

# Maps each n-gram pattern (word offsets from its first word) to its feature value. Word pairs far outnumber
# unigrams, so they are down-weighted and need more evidence to overcome regularization.
NGRAM_WEIGHTS = {(0,): 1.0, (0, 1): 0.25, (0, 2): 0.25}

# Each n-gram pattern is hashed into its own range of feature indices.
NGRAM_HASH_BITS = 21
N_FEATURES = len(NGRAM_WEIGHTS) << NGRAM_HASH_BITS


@dataclass(frozen=True)
class TrainingConfig:
    """FTRL-Proximal hyperparameters.

    The per-feature learning rate is ``alpha / (beta + sqrt(sum(gradient**2)))``. ``l1`` and ``l2`` are the
    regularization strengths.

    Each step drops a ``dropout`` fraction of its features. Otherwise a rare toxic term that always co-occurs
    with a known one would never be learned. A feature that contributes over half of a text's weighted sum
    is never dropped, since the error would then be attributed to benign words.
    """

    epochs: int = 5
    alpha: float = 8.0
    beta: float = 0.1
    l1: float = 1.3
    l2: float = 0.001
    dropout: float = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model with non-zero ``weights`` at ascending ``coordinates``. At most 48 MiB, usually a few kilobytes."""

    bias: float
    coordinates: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        feature_mask = np.zeros(N_FEATURES, bool)
        feature_mask[self.coordinates] = True
        feature_indices, values, offsets = featurize(texts, feature_mask)
        contributions = (
            self.weights[np.searchsorted(self.coordinates, feature_indices)] * values
        )
        return sigmoid(self.bias + ragged.segment_sums(contributions, offsets))


def featurize(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct n-grams as CSR ``(indices, values, offsets)``, filtered by ``feature_mask`` if given.

    Values are scaled down by the fourth root of the text length. This dampens chance matches in long texts
    while still letting their toxic terms count.
    """
    words = hash_words(texts.to_pylist())
    word_to_text = ragged.parent_indices(words.sizes)
    keys = []
    for pattern_id, pattern in enumerate(NGRAM_WEIGHTS):
        feature_indices = (
            hash_ngrams(words.hashes, pattern) >> (64 - NGRAM_HASH_BITS)
        ).view(np.int64) + (pattern_id << NGRAM_HASH_BITS)
        in_same_text = (
            word_to_text[: len(feature_indices)] == word_to_text[pattern[-1] :]
        )
        positions = np.flatnonzero(
            in_same_text
            if feature_mask is None
            else in_same_text & feature_mask[feature_indices]
        )
        keys.append(word_to_text[positions] * N_FEATURES + feature_indices[positions])
    text_indices, feature_indices = np.divmod(
        ragged.value_counts(np.concatenate(keys))[0], N_FEATURES
    )
    values = (
        np.array([*NGRAM_WEIGHTS.values()])[feature_indices >> NGRAM_HASH_BITS]
        * ((1 + words.sizes / 64) ** -0.25)[text_indices]
    )
    return (
        feature_indices.astype(np.int32),
        values.astype(np.float32),
        np.searchsorted(text_indices, np.arange(len(texts) + 1)),
    )


def fit(
    examples: pa.Table, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Run FTRL-Proximal over ``(text, label)``, one example at a time."""
    epochs, alpha, beta, l1, l2, dropout = astuple(training)
    rng = np.random.default_rng(0)
    z, grad_sq_sums = np.zeros((2, N_FEATURES), np.float32)

    def compute_weights(feature_indices: np.ndarray) -> np.ndarray:
        return np.maximum(-z[feature_indices] - l1, 0) / (
            (beta + np.sqrt(grad_sq_sums[feature_indices])) / alpha + l2
        )

    batches = [
        (batch["label"].to_pylist(), *featurize(batch["text"]))
        for batch in split_batches(examples.to_batches())
    ]
    n_toxic = examples["label"].to_numpy().sum()
    bias = float(np.log((n_toxic + 1) / (len(examples) - n_toxic + 1)))
    bias_grad_sq_sum = 0.0
    for labels, batch_indices, batch_values, offsets in batches * epochs:
        for label, start, stop in zip(labels, offsets, offsets[1:]):
            feature_indices, values = (
                batch_indices[start:stop].astype(np.intp),
                batch_values[start:stop],
            )
            weights = compute_weights(feature_indices)
            contributions = weights * values
            values = values * (
                (rng.random(len(values)) >= dropout)
                | (contributions > contributions.sum() / 2)
            )
            error = float(sigmoid(bias + (weights * values).sum())) - label
            gradient = error * values
            old_sq_sums = grad_sq_sums[feature_indices]
            grad_sq_sums[feature_indices] = new_sq_sums = old_sq_sums + gradient**2
            z[feature_indices] += (
                gradient
                - (np.sqrt(new_sq_sums) - np.sqrt(old_sq_sums)) / alpha * weights
            )
            # The bias is not regularized, so its update reduces to a gradient step at its own learning rate.
            bias_grad_sq_sum += error**2
            bias -= alpha * error / (beta + bias_grad_sq_sum**0.5)

    nonzero_indices = np.flatnonzero(z < -l1).astype(np.int32)
    return ToxicityModel(
        bias, nonzero_indices, compute_weights(nonzero_indices) * (1 - dropout)
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    *,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> ToxicityModel:
    """Train a model to predict ``labels`` (``doc_id``, ``label``; 1 is toxic) from document text alone.

    Training uses at most ``max_rows`` labelled documents and ``max_bytes`` of text, sampled by
    :func:`~voxarch.llm.labelled.build_training_set`. If there are no labels, every score is 0.5.
    """
    return fit(build_training_set(docs, labels, max_rows, max_bytes), training)


def toxicity_score(docs: DataFrame, model: ToxicityModel) -> Column:
    """Return a column with the toxicity probability of each full text in ``docs``. No shuffle is required.

    Null or empty texts get the minimum score, determined by the bias alone. Identical texts get identical scores.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))
    return apply_text_udf(
        lambda batch: ToxicityModel(**broadcast_model.value).probabilities(
            batch["text"]
        ),
        "double",
        text=sanitize_text(),
    )
