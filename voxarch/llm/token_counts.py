"""Exact token counting in a single map stage with a two-tier cache.

The first tier is a compact hash table of token counts for frequent pre-tokens, broadcast to all workers.
Misses fall back to the second tier, a per-worker cache in front of the tokenizer. Pre-tokens are
never shuffled, and neither tier affects the counts.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxarch.llm import ragged
from voxarch.llm.pretokens import CachedEncoder, string_buffers, make_encoder_factory
from voxarch.llm.texts import apply_text_udf, sample_texts, select_texts
from voxarch.llm.words import mix64

SAMPLE_DOCS = 2048

# At 17 bytes per slot and a load factor of 0.5, this many entries take 4.3 MiB.
TABLE_ENTRIES = 1 << 17

_KEY_BYTES = 15


class LengthTable:
    """An open-addressing hash table mapping pre-tokens of up to 15 bytes to their token counts.

    Keys pack the pre-token's bytes and size into two 64-bit words, so hash collisions cannot cause false hits.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, lengths: np.ndarray) -> None:
        self.low = low
        self.high = high
        self.lengths = lengths

    @classmethod
    def of_frequent(
        cls, texts: pa.Array, encoder: CachedEncoder, max_entries: int
    ) -> "LengthTable":
        """Build a table of the most frequent pre-tokens that occur more than once in ``texts``."""
        pretokens, counts = encoder.split(texts)[0].value_counts().flatten()
        counts = np.where(
            np.diff(string_buffers(pretokens)[0]) <= _KEY_BYTES, counts.to_numpy(), 0
        )
        frequent = pretokens.take(
            np.argsort(-counts, kind="stable")[: min(max_entries, (counts > 1).sum())]
        )
        lengths = np.array(encoder.look_up(frequent.to_pylist()), np.uint8)

        n_slots = 1 << (2 * len(frequent) - 1).bit_length()
        table = cls(
            np.zeros(n_slots, np.uint64),
            np.zeros(n_slots, np.uint64),
            np.zeros(n_slots, np.uint8),
        )
        low, high = cls._keys(frequent)
        pending = np.arange(len(frequent))
        slots = table._home(low, high)
        while len(pending):
            to_insert = np.unique(slots, return_index=True)[1]
            to_insert = to_insert[table.high[slots[to_insert]] == 0]
            free_slots = slots[to_insert]
            key_indices = pending[to_insert]
            table.low[free_slots], table.high[free_slots], table.lengths[free_slots] = (
                low[key_indices],
                high[key_indices],
                lengths[key_indices],
            )
            pending = np.delete(pending, to_insert)
            slots = (np.delete(slots, to_insert) + 1) % n_slots
        return table

    @staticmethod
    def _keys(pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Pack keys as (bytes 0-7, bytes 8-14 plus size). Oversized pre-tokens get a size that matches no entry."""
        offsets, data = string_buffers(pretokens)
        starts = offsets[:-1]
        sizes = np.minimum(np.diff(offsets), _KEY_BYTES + 1)
        word_view = np.ndarray(
            len(data) + 9, "<u8", np.append(data, np.zeros(16, np.uint8)), strides=1
        )
        byte_masks = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
        low = word_view[starts] & byte_masks[np.minimum(sizes, 8)]
        return (
            low,
            word_view[starts + 8] & byte_masks[np.clip(sizes - 8, 0, 7)]
            | sizes.astype(np.uint64) << 56,
        )

    def _home(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return mix64(low + high).view(np.int64) & (len(self.low) - 1)

    def get(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or -1 if it is not in the table."""
        low, high = self._keys(pretokens)
        lengths = np.full(len(low), -1, np.int64)
        pending = np.arange(len(low))
        slots = self._home(low, high)
        while len(pending):
            stored_high = self.high[slots]
            is_hit = (stored_high == high[pending]) & (self.low[slots] == low[pending])
            lengths[pending[is_hit]] = self.lengths[slots[is_hit]]
            is_collision = ~is_hit & (stored_high != 0)
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) & (len(self.low) - 1)
        return lengths


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    sample_docs: int = SAMPLE_DOCS,
    table_entries: int = TABLE_ENTRIES,
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for every row, using the ``tokenizers`` file at ``tokenizer_path``.

    No special tokens are added, special-token strings in a text follow the library's behavior, and texts
    are not truncated. Null or empty texts have zero tokens, duplicate rows are preserved, and empty
    input returns no rows. The first tier holds at most ``table_entries`` pre-tokens, chosen from at most
    ``sample_docs`` texts. Both settings only affect performance.
    """
    spark = docs.sparkSession
    get_encoder = make_encoder_factory(spark, tokenizer_path, len)
    length_table = LengthTable.of_frequent(
        sample_texts(docs, sample_docs), get_encoder(), table_entries
    )
    broadcast_table = spark.sparkContext.broadcast(vars(length_table))

    def count_batch_tokens(batch: pa.RecordBatch) -> np.ndarray:
        pretokens, offsets = get_encoder().split(batch["text"])
        lengths = LengthTable(**broadcast_table.value).get(pretokens)
        miss_indices = np.flatnonzero(lengths < 0)
        misses = pretokens.take(miss_indices).dictionary_encode()
        miss_lengths = np.array(
            get_encoder().look_up(
                misses.dictionary.to_numpy(zero_copy_only=False).tolist()
            ),
            np.int64,
        )
        lengths[miss_indices] = miss_lengths[misses.indices.to_numpy()]
        return ragged.segment_sums(lengths, offsets)

    return select_texts(docs).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        apply_text_udf(count_batch_tokens, "long", text=F.col("text")).alias(
            "n_tokens"
        ),
    )
