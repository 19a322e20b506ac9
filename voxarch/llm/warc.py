"""Write and read WARC archives of web pages, deduplicating payloads and quarantining corrupt byte ranges."""

import hashlib
import itertools
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from voxarch.llm import shards
from voxarch.llm.texts import split_batches
from voxarch.llm.warc_format import (
    MAX_RECORD_BYTES,
    Gap,
    Record,
    encode_record,
    recover_records,
)
from voxarch.operators.joins import broadcast_or_salted_join, salted_join
from voxarch.sources import filesystem
from voxarch.sources.folders import scan_binary_files
from voxarch.sources.scratch import materialize_to_parquet

# Below this payload size, a revisit record saves no space over a full response.
MIN_REVISIT_BYTES = 100
GZIP_LEVEL = 4

# Standard WARC profile for a revisit whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"

_MANIFEST_SCHEMA = "file_name string, n_records long, n_bytes long"
_SCAN_SCHEMA = (
    "path string, offset long, length long, record_type string, record_id string, refers_to_id string,"
    " page_id long, url string, payload_bytes long, payload_digest string, payload binary, reason string"
)
_BATCH_BYTES = 8 << 20


class WarcReadResult(NamedTuple):
    """The valid ``records`` and the corrupt byte ranges between them, as ``gaps`` ``(path, offset, length, reason)``."""

    records: DataFrame
    gaps: DataFrame


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}:{digest}').urn}>"


def _encode_page(page: dict, date: str) -> bytes:
    is_revisit = page["original"] is not None
    payload = page["payload"]
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(
            page["url"] or b"about:blank", safe=string.punctuation
        ),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": (
            _record_id(page["original"], page["digest"]) if is_revisit else None
        ),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return encode_record(
        fields, _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)
    )


def _with_original_page_id(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add ``original``: for a duplicate page, the lowest ``page_id`` with the same payload, otherwise null.

    Duplicates are detected from digests alone and joined back to the payloads by page, so a payload shared
    by many pages does not cause partition skew.
    """
    eligible = pages.where(
        (F.octet_length("payload") >= min_revisit_bytes) & F.col("page_id").isNotNull()
    )
    digests = materialize_to_parquet(eligible.select("page_id", "digest"), "digests")
    duplicates = digests.groupBy("digest").agg(
        F.min("page_id").alias("original"), F.max("page_id").alias("last")
    )
    duplicates = duplicates.where(F.col("original") < F.col("last")).drop("last")
    revisits = salted_join(digests, duplicates, ["digest"], ["page_id"]).where(
        F.col("page_id") > F.col("original")
    )
    return broadcast_or_salted_join(
        pages, revisits.distinct(), ["page_id", "digest"], how="left"
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    compress: bool = True,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    shard_bytes: int = shards.SHARD_BYTES,
) -> DataFrame:
    """Write one WARC record per ``(page_id, url, html)`` row to a new folder and return the file manifest.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` is written as a response and the rest as
    revisits. Pages with a null id are always responses, and duplicate rows are not dropped. A null URL becomes
    ``about:blank``, and characters not allowed in a header are percent-encoded. Empty input produces no archives.
    """
    spark = pages.sparkSession
    folder = shards.prepare_output_folder(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _encode_page(page, date)
            for batch in split_batches(batches, "payload")
            for page in batch.to_pylist()
        )
        members = (
            (zlib.compress(record, GZIP_LEVEL, wbits=31) for record in records)
            if compress
            else records
        )
        for first_member, shard_name in zip(
            members, shards.generate_shard_names(".warc.gz" if compress else ".warc")
        ):
            n_records = n_bytes = 0
            with shards.new_file(folder, shard_name) as stream:
                for member in itertools.chain([first_member], members):
                    n_records, n_bytes = n_records + 1, n_bytes + stream.write(member)
                    if n_bytes >= shard_bytes:
                        break
            yield pa.RecordBatch.from_pylist(
                [{"file_name": shard_name, "n_records": n_records, "n_bytes": n_bytes}]
            )

    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("binary"),
        payload.alias("payload"),
    )
    annotated_pages = _with_original_page_id(
        pages.withColumn("digest", F.sha2("payload", 256)), min_revisit_bytes
    )
    annotated_pages.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
        shards.manifest_path(folder)
    )
    return shards.read_manifest(spark, folder, _MANIFEST_SCHEMA)


def _list_archive_paths(spark: SparkSession, folder: str) -> DataFrame:
    if not filesystem.exists(spark, shards.manifest_path(folder)):
        return scan_binary_files(
            spark, folder, glob="*.{warc,warc.gz}", recursive=True
        ).select("path")
    root = F.lit(f"{filesystem.qualify_path(spark, folder)}/")
    return shards.read_manifest(spark, folder, _MANIFEST_SCHEMA).select(
        F.concat(root, "file_name").alias("path")
    )


def _record_to_row(record: Record, with_payload: bool) -> dict:
    fields, payload = record.fields, record.payload
    page_id = fields.get("page-id", "")
    is_valid_id = (
        re.fullmatch(r"-?[0-9]{1,19}", page_id) and -(1 << 63) <= int(page_id) < 1 << 63
    )
    return {
        "offset": record.offset,
        "length": record.length,
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "refers_to_id": fields.get("warc-refers-to"),
        "page_id": int(page_id) if is_valid_id else None,
        "url": fields.get("warc-target-uri"),
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha256(payload).hexdigest(),
        "payload": payload if with_payload else None,
    }


def read_warc(
    spark: SparkSession,
    folder: str,
    *,
    quarantine_dir: str | None = None,
    with_payloads: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> WarcReadResult:
    """Read all valid records from a folder's archives, skipping corrupt byte ranges.

    Reads the files in the folder's manifest or, without one, all ``*.warc`` and ``*.warc.gz`` files under it.
    Each task streams one file at a time, and a single pass produces both records and gaps. Payload sizes and
    SHA-256 digests are computed from the bytes read. If ``quarantine_dir`` is set, gaps are also appended to
    the Parquet log there.
    """
    schema = to_arrow_schema(StructType.fromDDL(_SCAN_SCHEMA))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            rows, n_bytes = [], 0
            with shards.open_file(path) as file:
                for item in recover_records(file, max_record_bytes):
                    row = (
                        item._asdict()
                        if isinstance(item, Gap)
                        else _record_to_row(item, with_payloads)
                    )
                    rows.append({"path": path, **row})
                    if (
                        n_bytes := n_bytes + 1024 + row.get("payload_bytes", 0)
                    ) >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, n_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    scanned = materialize_to_parquet(
        shards.repartition_by_file(_list_archive_paths(spark, folder)).mapInArrow(
            scan_partition, _SCAN_SCHEMA
        ),
        "records",
    )
    gaps = scanned.where(F.col("reason").isNotNull()).select(
        "path", "offset", "length", "reason"
    )
    if quarantine_dir is not None:
        gaps.write.mode("append").parquet(str(quarantine_dir))
    return WarcReadResult(scanned.where(F.col("reason").isNull()).drop("reason"), gaps)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return responses and revisits with full payloads, adding a revisit's original ``page_id`` as ``refers_to``.

    Both are null for a revisit whose response is missing. Other record types are dropped. As long as the
    referenced response ids are small enough to broadcast, unreferenced payloads are not shuffled.
    """
    payload_cols = ["payload_bytes", "payload_digest", "payload"]
    responses = records.where(F.col("record_type") == "response")
    originals = responses.select("record_id", "page_id", *payload_cols).toDF(
        "refers_to_id", "refers_to", *payload_cols
    )
    revisits = records.where(F.col("record_type") == "revisit").drop(*payload_cols)
    join_key = ["refers_to_id"]
    originals = broadcast_or_salted_join(
        originals, revisits.select(*join_key).distinct(), join_key, how="left_semi"
    )
    revisits = salted_join(
        revisits,
        originals.dropDuplicates(join_key),
        join_key,
        ["path", "offset"],
        "left",
    )
    pages = responses.unionByName(revisits, allowMissingColumns=True)
    return pages.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
        "payload",
    )
