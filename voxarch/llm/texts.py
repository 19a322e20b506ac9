"""Helpers for passing untruncated, non-null texts to tasks in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxarch.llm import ragged

# Keep batches small: intermediate NumPy arrays are roughly a dozen times the size of the input text.
SLICE_BYTES = 1 << 20

SAMPLE_TEXT_BYTES = 16 << 10


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings and malformed bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias(column)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and sanitized ``text`` to avoid name collisions with an operator's own columns."""
    return docs.select(F.col("doc_id").cast("long"), sanitize_text())


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices holding about :data:`SLICE_BYTES` of ``column``."""
    for batch in batches:
        for batch_slice in ragged.batch_slices(
            pc.binary_length(batch[column]).to_numpy() + 1, SLICE_BYTES
        ):
            yield batch[batch_slice]


def apply_text_udf(
    func: Callable[[pa.RecordBatch], np.ndarray], result_type: str, **columns: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF to size-bounded batches of ``columns``, which must include ``text``."""

    def apply_in_batches(rows: pa.Array) -> pa.Array:
        batches = split_batches([pa.RecordBatch.from_struct_array(rows)])
        return pa.array(np.concatenate([func(batch) for batch in batches]))

    return F.arrow_udf(apply_in_batches, result_type)(
        F.struct(*(column.alias(name) for name, column in columns.items()))
    )


def sample_texts(docs: DataFrame, max_docs: int) -> pa.Array:
    """Return a deterministic sample of up to ``max_docs`` texts, each at most :data:`SAMPLE_TEXT_BYTES` long.

    The sample is only used to tune a cache or compressor and never affects results.
    """
    texts = select_texts(docs)
    sample_hash = F.xxhash64("doc_id", F.lit("sample"))
    is_sampled = F.pmod(sample_hash, F.lit(max(texts.count(), 1))) < max_docs
    sample = texts.filter(is_sampled & (F.octet_length("text") <= SAMPLE_TEXT_BYTES))
    return (
        sample.orderBy(sample_hash, "text")
        .limit(max_docs)
        .toArrow()["text"]
        .combine_chunks()
    )
