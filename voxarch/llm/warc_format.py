"""WARC record serialization (ISO 28500) and a reader that recovers from corruption.

Each gzip member must pass its CRC check. Each record must have a version line, the mandatory fields and the
trailing blank lines, and must match its declared length and block digest, if any. When validation fails, the
reader resynchronizes at the next valid gzip member or record and reports the skipped bytes as a gap, so
every byte of a file belongs to a record or a gap.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa

MAX_RECORD_BYTES = 1 << 30

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINES = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_RECORD_START_PATTERN = re.compile(
    b"|".join(map(re.escape, (_GZIP_MAGIC, *_VERSION_LINES)))
)
_BLANK_LINE = b"\r\n\r\n"
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_MAX_HEADER_BYTES = 16 << 20
_WINDOW_BYTES = 4 << 20
_STEP_BYTES = 8 << 10


class CorruptRecordError(ValueError):
    """Raised when a record or gzip member fails validation."""


class Record(NamedTuple):
    """A parsed WARC record with lowercase field names.

    ``offset`` and ``length`` give the byte range of the record, or of its gzip member, in the file.
    """

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP header removed."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


class Gap(NamedTuple):
    """A byte range with no valid record. ``reason`` is the first validation error in the range."""

    offset: int
    length: int
    reason: str


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its content length and block digest. Fields set to ``None`` are omitted."""
    digest = f"sha256:{hashlib.sha256(block).hexdigest()}"
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    header = "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [_VERSION_LINES[-1], header.encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


class _BufferedReader:
    """Random-access file reader that buffers a few megabytes at a time."""

    def __init__(self, file: pa.NativeFile) -> None:
        self.file = file
        self.size = file.size()
        self.start = 0
        self.held = b""

    def read(self, offset: int, length: int) -> bytes:
        stop = min(offset + length, self.size)
        if offset < self.start or stop > self.start + len(self.held):
            self.start = offset
            self.held = self.file.read_at(
                min(max(length, _WINDOW_BYTES), self.size - offset), offset
            )
        return self.held[offset - self.start : stop - self.start]


def _read_gzip_member(
    reader: _BufferedReader, offset: int, max_bytes: int
) -> tuple[bytes, int]:
    decompressor = zlib.decompressobj(wbits=31)
    parts = []
    size = 0
    while not decompressor.eof:
        chunk = reader.read(offset, _STEP_BYTES)
        if not chunk:
            raise CorruptRecordError("the gzip member is cut off")
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error as error:
            raise CorruptRecordError(f"bad gzip member: {error}") from None
        offset = offset + len(chunk)
        size = size + len(parts[-1])
        if size > max_bytes:
            raise CorruptRecordError(
                f"the gzip member inflates to over {max_bytes} bytes"
            )
    return b"".join(parts), offset - len(decompressor.unused_data)


def _read_header_fields(
    reader: _BufferedReader, offset: int
) -> tuple[dict[str, str], int]:
    buffer = reader.read(offset, 1024)
    if not buffer.startswith(_VERSION_LINES):
        raise CorruptRecordError("no version line")
    while (header_end := buffer.find(_BLANK_LINE)) < 0:
        if len(buffer) >= min(_MAX_HEADER_BYTES, reader.size - offset):
            raise CorruptRecordError("the header does not end")
        buffer = reader.read(offset, 4 * len(buffer))
    lines = re.sub(
        r"\r\n[ \t]+", " ", buffer[:header_end].decode(errors="replace")
    ).split("\r\n")[1:]
    fields = {}
    for name, colon, value in (line.partition(":") for line in lines):
        name = name.lower()
        # A truncated header runs into the next record's header, which shows up as duplicate fields.
        if not colon or (name in fields and name in _MANDATORY_FIELDS):
            raise CorruptRecordError("malformed header")
        fields[name] = value.strip()
    if not _MANDATORY_FIELDS <= fields.keys():
        raise CorruptRecordError("a mandatory field is missing")
    return fields, offset + header_end + len(_BLANK_LINE)


def _check_digest(declared_digest: str, block: bytes) -> None:
    algorithm, _, expected = declared_digest.lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, block).digest()
        if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise CorruptRecordError("the block does not match its digest")


def _read_record(reader: _BufferedReader, offset: int, max_bytes: int) -> Record:
    fields, block_start = _read_header_fields(reader, offset)
    if (
        not re.fullmatch(r"[0-9]{1,18}", fields["content-length"])
        or int(fields["content-length"]) > max_bytes
    ):
        raise CorruptRecordError("bad content length")
    block_end = block_start + int(fields["content-length"])
    if (
        block_end > reader.size
        or reader.read(block_end, len(_BLANK_LINE)) != _BLANK_LINE
    ):
        raise CorruptRecordError("the record does not end where its length says")
    block = reader.read(block_start, block_end - block_start)
    _check_digest(fields.get("warc-block-digest", ""), block)
    return Record(offset, block_end + len(_BLANK_LINE) - offset, fields, block)


def _find_next_record_start(reader: _BufferedReader, offset: int) -> int:
    for start in range(offset, reader.size, _STEP_BYTES):
        if match := _RECORD_START_PATTERN.search(
            reader.read(start, _STEP_BYTES + len(_VERSION_LINES[0]))
        ):
            return start + match.start()
    return reader.size


def recover_records(
    file: pa.NativeFile, max_bytes: int = MAX_RECORD_BYTES, inflate: bool = True
) -> Iterator[Record | Gap]:
    """Yield the valid records and gaps of an uncompressed or per-record gzipped archive, in file order.

    A record or gzip member larger than ``max_bytes`` is reported as a gap, so a decompression bomb cannot
    exhaust a task's memory.
    """
    reader, offset, gap = _BufferedReader(file), 0, None
    while offset < reader.size:
        try:
            if inflate and reader.read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
                decompressed, end = _read_gzip_member(reader, offset, max_bytes)
                items = recover_records(
                    pa.BufferReader(decompressed), max_bytes, inflate=False
                )
            else:
                items = [_read_record(reader, offset, max_bytes)]
                end = offset + items[0].length
        except CorruptRecordError as error:
            gap = gap or Gap(offset, 0, str(error))
            offset = _find_next_record_start(reader, offset + 1)
            continue
        if gap:
            yield gap._replace(length=offset - gap.offset)
        yield from (item._replace(offset=offset, length=end - offset) for item in items)
        offset, gap = end, None
    if gap:
        yield gap._replace(length=reader.size - gap.offset)
