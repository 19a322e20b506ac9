"""Build size-limited training sets of labelled texts for classifiers."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxarch.llm.texts import sanitize_text
from voxarch.sources.scratch import materialize_to_parquet

MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_BYTES = 32 << 20


def is_held_out(id_col: str = "doc_id", n_folds: int = 5) -> Column:
    """Return whether a document belongs to the held-out evaluation fold."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % n_folds == 0


def build_training_set(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    max_bytes: int,
    extra_cols: Sequence[Column] = (),
) -> pa.Table:
    """Sample ``(label, text, *extra_cols)`` for at most ``max_rows`` documents and ``max_bytes`` of untruncated text.

    ``labels`` must have ``doc_id`` and ``label`` columns. Labels other than 0 and 1 are ignored, and
    multiple labels for a document are averaged. Documents are sampled and returned in id hash order, so the
    result does not depend on input partitioning. Texts larger than a quarter of ``max_bytes`` are skipped.
    The corpus is scanned once and not shuffled.
    """
    sampling_hash = F.xxhash64(F.col("doc_id").cast("long"), F.lit("training")).alias(
        "draw"
    )
    valid_labels = labels.filter(
        F.col("label").cast("double").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    sampled_labels = valid_labels.groupBy(sampling_hash).agg(
        F.avg(F.col("label").cast("double")).alias("label")
    )
    sampled_labels = sampled_labels.orderBy("draw").limit(max_rows)

    examples = docs.select(sampling_hash, sanitize_text(), *extra_cols).join(
        F.broadcast(sampled_labels), "draw"
    )
    examples = materialize_to_parquet(
        examples.withColumn("n_bytes", F.octet_length("text") + 1), "examples"
    )
    sizes = (
        examples.groupBy("draw")
        .agg(F.max("n_bytes").alias("n_bytes"))
        .toArrow()
        .sort_by("draw")
    )
    hashes, n_bytes = (column.to_numpy() for column in sizes.columns)
    within_limit = n_bytes <= max_bytes // 4
    cutoff_hash = hashes[within_limit][
        np.cumsum(n_bytes[within_limit]) <= max_bytes
    ].max(initial=np.iinfo(np.int64).min)

    selected = examples.filter(
        (F.col("draw") <= int(cutoff_hash)) & (F.col("n_bytes") <= max_bytes // 4)
    )
    selected = selected.groupBy("draw").agg(
        F.min(F.struct(*selected.drop("draw", "n_bytes").columns)).alias("example")
    )
    return (
        selected.select("draw", "example.*")
        .toArrow()
        .sort_by("draw")
        .drop_columns("draw")
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function, clipping the margins to avoid overflow."""
    return 1 / (1 + np.exp(-np.clip(margins, -500, 500, dtype=np.float64)))
