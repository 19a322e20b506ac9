"""Near-duplicate detection with SimHash, using an exact search over a Gray-ordered hierarchical index.

Only fingerprints and ids are shuffled, and fingerprints are deduplicated before indexing. The index stores
several bit permutations, each sorted in Gray order with different bit blocks as its prefix. Two fingerprints
within the Hamming distance threshold share a prefix in at least one permutation, so each fingerprint only
needs to be compared with those that have the same prefix.
"""

import itertools
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxarch.arrays import to_list_array, iter_rows
from voxarch.llm import ragged
from voxarch.llm.gray_index import find_component_ids
from voxarch.llm.texts import apply_text_udf, select_texts
from voxarch.operators.graph import contract_to_stars
from voxarch.operators.joins import (
    broadcast_or_salted_join,
    fits_broadcast,
    salted_join,
)
from voxarch.sources.scratch import checkpoint, materialize_to_parquet

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Maximum fingerprints per page (an upper index node, stored as one row), even if more share a prefix.
PAGE_SIZE = 1 << 14

# Long texts are hashed in 64 KiB blocks, each extended to the next word boundary.
_TEXT_BLOCK_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)
_PAGE_SCHEMA = (
    "gray_order int, page_id long, open_lead long, mask long, pattern long, bits array<long>, ids array<long>,"
    " links array<struct<node: long, other: long>>"
)


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    """Yield all shingles of a text, one block at a time."""
    overlap, has_full_shingle = [], False
    for block in _TEXT_BLOCK_PATTERN.finditer(text):
        words = overlap + block[0].lower().split()
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
        overlap = words[max(len(words) - shingle_words + 1, 0) :]
        has_full_shingle |= len(words) >= shingle_words
    if overlap and not has_full_shingle:
        yield [b" ".join(overlap)]


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little"),
        "little",
        signed=True,
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``(doc_id, fingerprint)``, where a bit is set if it is set in over half of the shingle hashes.

    Texts are split on ASCII whitespace and ASCII letters are lowercased. Every sequence of ``shingle_words``
    consecutive words is a shingle, including duplicates, and is hashed with XXH64. A shorter text forms a
    single shingle. Null or blank texts have a fingerprint of zero.
    """

    def fingerprint_batch(batch: pa.RecordBatch) -> np.ndarray:
        return np.array(
            [
                _compute_fingerprint(text, shingle_words)
                for text in batch["text"].to_pylist()
            ],
            np.int64,
        )

    fingerprint = apply_text_udf(
        fingerprint_batch, "long", text=F.col("text").cast("binary")
    )
    return select_texts(docs).select("doc_id", fingerprint.alias("fingerprint"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and ``component_id`` is the
    lowest ``doc_id`` in the connected component. Null and blank texts count as duplicates of each other.
    Duplicate rows are preserved, a null ``doc_id`` never represents a group, and empty input returns no rows.
    """
    return group_fingerprints(
        materialize_to_parquet(
            compute_fingerprints(docs, shingle_words), "fingerprints"
        ),
        max_distance,
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the lowest ``doc_id`` in each near-duplicate group, with all its columns.

    Rows that share a ``doc_id`` are deduplicated, and that step shuffles only those rows. Rows with a null
    ``doc_id`` cannot represent a group and are dropped.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    fingerprints = materialize_to_parquet(
        compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    near_duplicates = group_fingerprints(fingerprints, max_distance).filter(
        F.col("doc_id") != F.col("component_id")
    )
    canonical_docs = broadcast_or_salted_join(
        docs, near_duplicates.select("doc_id"), ["doc_id"], how="left_anti"
    ).select(docs["*"])
    duplicate_ids = checkpoint(
        fingerprints.groupBy("doc_id")
        .count()
        .filter(F.col("count") > 1)
        .select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return canonical_docs
    can_broadcast = fits_broadcast(duplicate_ids)
    unique_docs, duplicate_docs = (
        broadcast_or_salted_join(
            canonical_docs, duplicate_ids, ["doc_id"], how=how, fits=can_broadcast
        )
        for how in ("left_anti", "left_semi")
    )
    return unique_docs.select(docs["*"]).unionByName(
        duplicate_docs.dropDuplicates(["doc_id"])
    )


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Add ``component_id`` to materialized ``(doc_id, fingerprint)`` rows. ``page_size`` does not affect results."""
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance must be between 0 and 31 bits")
    valid_fingerprints = fingerprints.filter(F.col("doc_id").isNotNull())
    distinct_fingerprints = materialize_to_parquet(
        valid_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
        "fingerprints",
    )
    edges = materialize_to_parquet(
        _build_similarity_edges(
            distinct_fingerprints, max_distance, page_size
        ).distinct(),
        "links",
    )
    components = distinct_fingerprints.join(
        contract_to_stars(edges, []), "node", "left"
    )
    components = components.select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    doc_components = salted_join(
        fingerprints, components, ["fingerprint"], ["doc_id"], "left"
    )
    return doc_components.select("doc_id", "fingerprint", "component_id")


def _plan_bit_permutations(
    n_fingerprints: int, max_distance: int, page_size: int
) -> tuple[list[list[range]], int]:
    """Return the bit blocks of each permutation and the prefix length, in bits, used by all of them.

    With ``max_distance + k`` blocks, near-duplicates match on at least ``k``, so each combination of ``k`` blocks
    prefixes one permutation. ``k`` is the smallest value at which fingerprints sharing a prefix usually fit in a page.
    """
    for k in itertools.count(1):
        boundaries = np.linspace(0, 64, max_distance + k + 1).astype(int).tolist()
        blocks = [range(start, stop) for start, stop in itertools.pairwise(boundaries)]
        prefix_bits = sum(sorted(map(len, blocks))[:k])
        if n_fingerprints >> prefix_bits <= page_size // 2:
            prefixes = itertools.combinations(blocks, k)
            return [
                [*prefix, *(block for block in blocks if block not in prefix)]
                for prefix in prefixes
            ], prefix_bits


def _permute_bits(fingerprint: Column, blocks: list[range]) -> Column:
    """Reorder the fingerprint's bit blocks, most significant first. Hamming distances are preserved."""
    bits, bit_offset = F.lit(0).cast("long"), 0
    for block in blocks:
        bit_offset += len(block)
        value = F.shiftrightunsigned(
            F.shiftleft(fingerprint, block.start), 64 - len(block)
        )
        bits = bits.bitwiseOR(F.shiftleft(value, 64 - bit_offset))
    return bits


def _sort_by_gray_order(
    distinct_fingerprints: DataFrame, permutations: list[list[range]]
) -> DataFrame:
    """Return ``(gray_order, bits, node)``, globally sorted. Ranks are unique, so range partitions are not skewed."""
    permuted = F.array(
        *(_permute_bits(F.col("fingerprint"), blocks) for blocks in permutations)
    )
    ranked = distinct_fingerprints.select(
        F.posexplode(permuted).alias("gray_order", "bits"), "node"
    )
    # Decode the Gray code: each rank bit is the prefix XOR of the code, starting at the most significant bit.
    ranked = ranked.withColumn("gray_rank", F.col("bits"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "gray_rank",
            F.col("gray_rank").bitwiseXOR(F.shiftrightunsigned("gray_rank", shift)),
        )
    sort_keys = ["gray_order", "gray_rank"]
    return (
        ranked.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("gray_rank")
    )


def _iter_chunks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[np.ndarray]:
    """Yield sorted rows as ``(3, n)`` arrays with ``n <= size``, each from a single permutation."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [
                buffer,
                np.array([column.to_numpy() for column in batch.columns], np.int64),
            ]
        )
        while (
            buffer.size
            and (stop := min(size, np.searchsorted(buffer[0], buffer[0, 0], "right")))
            < buffer.shape[1]
        ):
            yield buffer[:, :stop]
            buffer = buffer[:, stop:]
    if buffer.size:
        yield buffer


def _prefix_mask(prefix_bits: int) -> int:
    return (1 << 64) - (1 << (64 - prefix_bits))


def _build_pages(
    sorted_fingerprints: DataFrame, prefix_bits: int, max_distance: int, page_size: int
) -> DataFrame:
    """Split the sorted permutations into pages, each with its fingerprints and their common bit mask and pattern.

    Each page is searched as it is built: ``links`` holds the local edges and ``ids`` holds the lowest id in each
    fingerprint's local component. The first and last prefix groups of a chunk may continue in other chunks, so
    each gets its own page, with the prefix in ``open_lead``. Only those pages can have cross-page matches.
    """

    def paginate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for permutation_ids, bits, ids in _iter_chunks(batches, page_size):
            component_ids = find_component_ids(
                ids, bits.view(np.uint64), None, max_distance, _prefix_mask(prefix_bits)
            )
            has_edge = ids != component_ids
            prefixes = bits >> (64 - prefix_bits)
            edges = pa.StructArray.from_arrays(
                [ids[has_edge], component_ids[has_edge]], ["node", "other"]
            )
            offsets = np.unique(ragged.run_offsets(prefixes)[[0, 1, -2, -1]])
            starts, sizes = offsets[:-1], np.diff(offsets)
            and_bits = np.bitwise_and.reduceat(bits, starts)
            or_bits = np.bitwise_or.reduceat(bits, starts)
            yield pa.record_batch(
                {
                    "gray_order": permutation_ids[starts].astype(np.int32),
                    "page_id": bits[starts],
                    "open_lead": pa.array(
                        prefixes[starts], mask=(starts > 0) & (starts < starts[-1])
                    ),
                    "mask": ~(and_bits ^ or_bits),
                    "pattern": and_bits,
                    "bits": to_list_array(bits, sizes),
                    "ids": to_list_array(component_ids, sizes),
                    "links": to_list_array(edges, np.add.reduceat(has_edge, starts)),
                }
            )

    return materialize_to_parquet(
        sorted_fingerprints.mapInArrow(paginate, _PAGE_SCHEMA), "pages"
    )


def _find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Return the contents of same-prefix page pairs whose common bit patterns are within ``max_distance``."""
    boundary_pages = pages.filter(F.col("open_lead").isNotNull())
    other_pages = boundary_pages.withColumnsRenamed(
        {
            name: f"other_{name}"
            for name in ("page_id", "mask", "pattern", "bits", "ids")
        }
    )
    common_mask = F.col("mask").bitwiseAND(F.col("other_mask"))
    min_distance = F.bit_count(
        F.col("pattern").bitwiseXOR(F.col("other_pattern")).bitwiseAND(common_mask)
    )
    # Pairs are tiny here but expensive to search later, so their partitions must not be coalesced by size.
    n_partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        boundary_pages.drop("bits", "ids")
        .join(other_pages.drop("other_bits", "other_ids"), ["gray_order", "open_lead"])
        .filter(
            (F.col("page_id") < F.col("other_page_id")) & (min_distance <= max_distance)
        )
        .repartition(n_partitions, "gray_order", "page_id")
        .join(
            boundary_pages.select("gray_order", "page_id", "bits", "ids"),
            ["gray_order", "page_id"],
        )
        .join(
            other_pages.select(
                "gray_order", "other_page_id", "other_bits", "other_ids"
            ),
            ["gray_order", "other_page_id"],
        )
        .select("bits", "other_bits", F.concat("ids", "other_ids").alias("ids"))
    )


def _build_similarity_edges(
    distinct_fingerprints: DataFrame, max_distance: int, page_size: int
) -> DataFrame:
    """Return a sparse set of ``(node, other)`` edges, with ``node > other``, spanning each near-duplicate component."""
    permutations, prefix_bits = _plan_bit_permutations(
        distinct_fingerprints.count(), max_distance, page_size
    )

    def search_page_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            left, right, ids = (cell.values.to_numpy() for cell in row)
            page_bits = left.view(np.uint64), right.view(np.uint64)
            component_ids = find_component_ids(
                ids, *page_bits, max_distance, _prefix_mask(prefix_bits)
            )
            first_indices = np.unique(ids, return_index=True)[1]
            yield pa.record_batch({"node": ids, "other": component_ids}).take(
                first_indices[ids[first_indices] != component_ids[first_indices]]
            )

    pages = _build_pages(
        _sort_by_gray_order(distinct_fingerprints, permutations),
        prefix_bits,
        max_distance,
        page_size,
    )
    cross_page_edges = _find_candidate_page_pairs(pages, max_distance).mapInArrow(
        search_page_pairs, "node long, other long"
    )
    return pages.select(F.inline("links")).union(cross_page_edges)
