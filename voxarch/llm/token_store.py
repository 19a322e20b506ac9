"""On-disk token id storage, with each document compressed separately using a shared zstandard dictionary.

Short documents compress poorly on their own, while a multi-document block must be fully decompressed to read
one. A dictionary trained on the serialized ids provides both good compression and random access. A store
has the following layout::

    dictionary-{sha256}.zstd   the dictionary, named by its hash
    shard-*.tokens             documents in ascending doc_id order, within and across files
    _manifest/                 Parquet, one row per shard

Shards are little-endian and contain: one checksummed zstandard frame per document; an index of
``doc_id, offset, n_bytes, n_tokens``; and a footer with the dictionary's SHA-256, the number of
documents, the bytes per id and a magic string.
"""

import hashlib
import itertools
import struct
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from voxarch.llm import ragged, shards
from voxarch.llm.pretokens import CachedEncoder, string_buffers, make_encoder_factory
from voxarch.llm.texts import sample_texts, split_batches, select_texts
from voxarch.llm.totals import with_exclusive_prefix_sum
from voxarch.sources.filesystem import qualify_path
from voxarch.sources.scratch import checkpoint

SAMPLE_DOCS = 1024
DICTIONARY_BYTES = 64 << 10
COMPRESSION_LEVEL = 3

_MAGIC = b"TOKZSTD1"
_FOOTER_FORMAT = "<32sQB8s"
_INDEX_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("offset", "<i8"), ("n_bytes", "<u4"), ("n_tokens", "<u4")]
)
_SHARD_SCHEMA = "file_name string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, n_bytes long"
_MANIFEST_SCHEMA = f"{_SHARD_SCHEMA}, start long"
_READ_BATCH_TOKENS = 1 << 20


def _serialize(
    texts: pa.Array, encoder: CachedEncoder, end_token: bytes
) -> list[bytes]:
    """Serialize each text's token ids plus ``end_token``, gathering the pre-tokens' ids into one contiguous buffer."""
    pretokens, offsets = encoder.split(texts)
    dict_encoded = pretokens.dictionary_encode()
    pretoken_ids = encoder.look_up(
        dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    )
    byte_offsets, data = string_buffers(
        pa.array(pretoken_ids, pa.large_binary()).take(dict_encoded.indices)
    )
    return [
        data[start:stop].tobytes() + end_token
        for start, stop in itertools.pairwise(byte_offsets[offsets])
    ]


def _train_dictionary(samples: list[bytes], size: int) -> bytes:
    """Train a zstandard dictionary, falling back to a raw-content dictionary if there are too few samples."""
    try:
        return zstandard.train_dictionary(
            size, samples, k=256, d=6, level=COMPRESSION_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        return bytes(8) + b"".join(samples)[:size]


def _write_shard(
    stream: pa.NativeFile,
    frames: Iterable[tuple[int, bytes, int]],
    digest: bytes,
    id_bytes: int,
    shard_bytes: int,
) -> dict[str, int]:
    """Write frames until the shard is full or the input is exhausted, and return the shard's statistics."""
    entries, offset = bytearray(), 0
    for doc_id, frame, n_tokens in frames:
        entries += np.array(
            (doc_id, offset, len(frame), n_tokens), _INDEX_DTYPE
        ).tobytes()
        offset += stream.write(frame)
        if offset + len(entries) >= shard_bytes:
            break
    index = np.frombuffer(entries, _INDEX_DTYPE)
    offset += stream.write(entries) + stream.write(
        struct.pack(_FOOTER_FORMAT, digest, len(index), id_bytes, _MAGIC)
    )
    return {
        "first_doc_id": int(index["doc_id"][0]),
        "last_doc_id": int(index["doc_id"][-1]),
        "n_docs": len(index),
        "n_tokens": int(index["n_tokens"].sum()),
        "n_bytes": offset,
    }


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    *,
    sample_docs: int = SAMPLE_DOCS,
    dictionary_bytes: int = DICTIONARY_BYTES,
    shard_bytes: int = shards.SHARD_BYTES,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, write a store to a new folder and return its manifest.

    Ids use two bytes if the vocabulary fits, otherwise four. Null or empty texts are stored as just ``end_id``.
    Rows that share a ``doc_id`` are all written, ordered by text. Rows with a null ``doc_id`` have no sort key
    and are dropped. Empty input produces a store with no shards. The dictionary is trained on at most
    ``sample_docs`` texts, which only affects the size on disk.
    """
    spark = docs.sparkSession
    folder = shards.prepare_output_folder(spark, folder)
    id_format = (
        "H"
        if max(end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values())
        < 1 << 16
        else "I"
    )
    end_token = struct.pack(f"<{id_format}", end_id)
    get_encoder = make_encoder_factory(
        spark, tokenizer_path, lambda ids: struct.pack(f"<{len(ids)}{id_format}", *ids)
    )

    dictionary = _train_dictionary(
        _serialize(sample_texts(docs, sample_docs), get_encoder(), end_token),
        dictionary_bytes,
    )
    digest = hashlib.sha256(dictionary).digest()
    with shards.new_file(folder, f"dictionary-{digest.hex()}.zstd") as stream:
        stream.write(dictionary)

    def iter_frames(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, bytes, int]]:
        compression_dict = zstandard.ZstdCompressionDict(dictionary)
        compressor = zstandard.ZstdCompressor(
            COMPRESSION_LEVEL,
            compression_dict,
            write_checksum=True,
            write_dict_id=False,
        )
        for batch in split_batches(batches):
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(),
                _serialize(batch["text"], get_encoder(), end_token),
            ):
                yield doc_id, compressor.compress(ids), len(ids) // len(end_token)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = iter_frames(batches)
        for first_frame, name in zip(frames, shards.generate_shard_names(".tokens")):
            with shards.new_file(folder, name) as shard:
                shard_stats = _write_shard(
                    shard,
                    itertools.chain([first_frame], frames),
                    digest,
                    len(end_token),
                    shard_bytes,
                )
            yield pa.RecordBatch.from_pylist([{"file_name": name, **shard_stats}])

    partitioned_docs = (
        select_texts(docs)
        .filter(F.col("doc_id").isNotNull())
        .repartitionByRange("doc_id")
    )
    shard_metadata = checkpoint(
        partitioned_docs.sortWithinPartitions("doc_id", "text").mapInArrow(
            write_partition, _SHARD_SCHEMA
        )
    )
    manifest = with_exclusive_prefix_sum(
        shard_metadata, F.col("file_name"), F.col("n_tokens"), "start"
    )
    manifest.write.parquet(shards.manifest_path(folder))
    return shards.read_manifest(spark, folder, _MANIFEST_SCHEMA)


def _open_shard(
    folder: str, shard: pa.NativeFile
) -> tuple[np.ndarray, int, zstandard.ZstdDecompressor]:
    """Validate a shard's magic string and dictionary hash, and return its index, bytes per id and decompressor."""
    index_end = shard.size() - struct.calcsize(_FOOTER_FORMAT)
    digest, n_docs, id_bytes, magic = struct.unpack(
        _FOOTER_FORMAT, shard.read_at(shard.size() - index_end, index_end)
    )
    if magic != _MAGIC:
        raise ValueError("the file is not a complete token shard")
    with shards.open_file(f"{folder}/dictionary-{digest.hex()}.zstd") as stream:
        dictionary = stream.read()
    if hashlib.sha256(dictionary).digest() != digest:
        raise ValueError(
            "the dictionary is not the one that the shard was written with"
        )
    index = np.frombuffer(
        shard.read_at(
            n_docs * _INDEX_DTYPE.itemsize, index_end - n_docs * _INDEX_DTYPE.itemsize
        ),
        _INDEX_DTYPE,
    )
    return (
        index,
        id_bytes,
        zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary)),
    )


def _read_shard(
    folder: str, name: str, start: int, doc_ids: list[int] | None
) -> Iterator[pa.RecordBatch]:
    with shards.open_file(f"{folder}/{name}") as shard:
        index, id_bytes, decompressor = _open_shard(folder, shard)
        n_tokens = index["n_tokens"].astype(np.int64)
        token_offsets = start + ragged.sizes_to_offsets(n_tokens)
        if doc_ids is None:
            doc_slices = ragged.batch_slices(n_tokens, _READ_BATCH_TOKENS)
        else:
            doc_slices = (
                slice(i, i + 1)
                for i in np.flatnonzero(np.isin(index["doc_id"], doc_ids))
            )
        for doc_slice in doc_slices:
            frame_offsets = ragged.sizes_to_offsets(index["n_bytes"][doc_slice])
            frames = shard.read_at(frame_offsets[-1], index["offset"][doc_slice.start])
            decompressed = b"".join(
                decompressor.decompress(frames[a:b])
                for a, b in itertools.pairwise(frame_offsets)
            )
            ids = np.frombuffer(decompressed, f"<u{id_bytes}").astype("<u4")
            if len(ids) != n_tokens[doc_slice].sum():
                raise ValueError(f"the index of {name} does not match its frames")
            buffers = [
                None,
                pa.py_buffer(4 * ragged.sizes_to_offsets(n_tokens[doc_slice])),
                pa.py_buffer(ids),
            ]
            packed_ids = pa.Array.from_buffers(
                pa.large_binary(), len(frame_offsets) - 1, buffers
            ).cast(pa.binary())
            yield pa.record_batch(
                {
                    "doc_id": index["doc_id"][doc_slice],
                    "start": token_offsets[doc_slice],
                    "n_tokens": n_tokens[doc_slice],
                    "ids": packed_ids,
                }
            )


def read_token_store(
    spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)`` for all stored documents, or only for ``doc_ids``.

    ``start`` is the document's global token offset. ``ids`` holds little-endian unsigned 32-bit integers,
    readable with ``numpy.frombuffer(ids, "<u4")``. Passing ``doc_ids`` prunes shards by id range and reads
    only the matching frames. The read fails on a corrupt shard or a mismatched dictionary.
    """
    folder = qualify_path(spark, folder)
    manifest = shards.read_manifest(spark, folder, _MANIFEST_SCHEMA)
    if doc_ids is not None:
        doc_ids = list(doc_ids)
        requested_ids = F.lit(doc_ids).cast("array<long>")
        manifest = manifest.filter(
            F.exists(
                requested_ids,
                lambda doc_id: doc_id.between(
                    F.col("first_doc_id"), F.col("last_doc_id")
                ),
            )
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(
                    folder, shard["file_name"], shard["start"], doc_ids
                )

    files = shards.repartition_by_file(manifest.select("file_name", "start"))
    return files.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )
