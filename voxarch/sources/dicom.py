"""Read and write DICOM slice files (explicit VR little endian, defined-length elements only)."""

import math
import re
import struct
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from voxarch.operators.guarded import safe_map
from voxarch.sources.decoding import decode_files

Tag = tuple[int, int]

# Tags and constants defined by the DICOM standard.
META_LENGTH = (0x0002, 0x0000)
TRANSFER_SYNTAX = (0x0002, 0x0010)
INSTANCE_UID = (0x0008, 0x0018)
PATIENT_ID = (0x0010, 0x0020)
SERIES_UID = (0x0020, 0x000E)
INSTANCE_NUMBER = (0x0020, 0x0013)
POSITION = (0x0020, 0x0032)
ORIENTATION = (0x0020, 0x0037)
ROWS = (0x0028, 0x0010)
COLUMNS = (0x0028, 0x0011)
SPACING = (0x0028, 0x0030)
BITS_ALLOCATED = (0x0028, 0x0100)
SIGNED = (0x0028, 0x0103)
INTERCEPT = (0x0028, 0x1052)
SLOPE = (0x0028, 0x1053)
PIXELS = (0x7FE0, 0x0010)
EXPLICIT_VR_LITTLE_ENDIAN = "1.2.840.10008.1.2.1"
PREAMBLE_BYTES = 128
MARKER = b"DICM"

# Value representations (VRs) with a four-byte length field.
_LONG_LENGTH_VRS = {
    b"OB",
    b"OD",
    b"OF",
    b"OL",
    b"OV",
    b"OW",
    b"SQ",
    b"SV",
    b"UC",
    b"UN",
    b"UR",
    b"UT",
    b"UV",
}
_UNDEFINED_LENGTH = 0xFFFFFFFF

_HEADER_SCHEMA = "patient_id string, series_uid string, instance_number int, n_rows int, n_columns int"
_SLICE_SCHEMA = (
    "series_uid string, instance_uid string, patient_id string, n_rows int, n_columns int,"
    " position array<double>, orientation array<double>, spacing array<double>"
)
_DECIMAL_RE = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


class Element(NamedTuple):
    """A DICOM data element. ``form`` is its value representation (VR), such as ``b"UI"``."""

    form: bytes
    value: bytes | memoryview


def has_dicom_marker(content: Column) -> Column:
    """Check for the DICOM magic bytes, a cheap prefilter that avoids sending other files to Python workers."""
    return F.substring(content, PREAMBLE_BYTES + 1, len(MARKER)) == F.lit(MARKER)


def scan_dicom_headers(files: DataFrame) -> DataFrame:
    """Return the identifying tags (null if absent) or an error message for each ``(path, content)`` row."""
    header_field = StructField("header", StructType.fromDDL(_HEADER_SCHEMA))
    records = safe_map(
        files.withColumnRenamed("path", "file_path"),
        _read_header,
        "file_path",
        ["content"],
        header_field,
    )
    return records.select("file_path", "status", "header.*", "error_message")


def scan_slice_headers(files: DataFrame) -> DataFrame:
    """Return the identifiers and geometry of each ``(path, content)`` row, or why it is not a complete CT slice."""
    header_field = StructField("header", StructType.fromDDL(_SLICE_SCHEMA))
    files = files.withColumnRenamed("path", "file_path")
    records = safe_map(
        files,
        lambda content: _read_slice(content)[0],
        "file_path",
        ["content"],
        header_field,
    )
    return records.select("file_path", "status", "header.*", "error_message")


def scan_slice_pixels(files: DataFrame) -> DataFrame:
    """Return each slice's ``series_uid``, ``position``, rescaled ``voxels`` and status."""

    def decode(content: bytes) -> list[dict[str, Any]]:
        header, raw_pixels, slope, intercept = _read_slice(content)
        return [header | {"voxels": raw_pixels * slope + intercept}]

    return decode_files(
        files, decode, "series_uid string, position array<double>, voxels array<double>"
    )


def encode_file(elements: dict[Tag, Element]) -> bytes:
    """Encode elements as a DICOM file with a zeroed preamble, recomputing the length of group 0002."""

    def encode_element(tag: Tag, vr: bytes, value: bytes | memoryview) -> bytes:
        return (
            struct.pack(
                "<HH2s2xI" if vr in _LONG_LENGTH_VRS else "<HH2sH", *tag, vr, len(value)
            )
            + value
        )

    encoded = {
        tag: encode_element(tag, *elements[tag])
        for tag in sorted(elements.keys() - {META_LENGTH})
    }
    meta_length = struct.pack(
        "<I",
        sum(len(part) for tag, part in encoded.items() if tag[0] == META_LENGTH[0]),
    )
    return b"".join(
        [
            bytes(PREAMBLE_BYTES),
            MARKER,
            encode_element(META_LENGTH, b"UL", meta_length),
            *encoded.values(),
        ]
    )


def _read_slice(
    content: bytes | None,
) -> tuple[dict[str, Any], np.ndarray, float, float]:
    """Parse and validate a slice, returning its header, raw pixels, and rescale slope and intercept."""
    elements = parse_top_level_elements(content)
    header = {
        "series_uid": decode_text(elements.get(SERIES_UID)),
        "instance_uid": decode_text(elements.get(INSTANCE_UID)),
        "patient_id": decode_text(elements.get(PATIENT_ID)),
        "n_rows": _decode_unsigned_short(elements.get(ROWS)),
        "n_columns": _decode_unsigned_short(elements.get(COLUMNS)),
        "position": _parse_decimals(decode_text(elements.get(POSITION)), 3),
        "orientation": _parse_decimals(decode_text(elements.get(ORIENTATION)), 6),
        "spacing": _parse_decimals(decode_text(elements.get(SPACING)), 2, above=0),
    }
    slope = _parse_decimals(decode_text(elements.get(SLOPE)) or "1", 1)
    intercept = _parse_decimals(decode_text(elements.get(INTERCEPT)) or "0", 1)
    if invalid_fields := [
        name
        for name, value in {**header, "slope": slope, "intercept": intercept}.items()
        if not value
    ]:
        raise ValueError(f"missing or malformed: {', '.join(invalid_fields)}")
    if _decode_unsigned_short(elements.get(BITS_ALLOCATED)) != 16:
        raise ValueError("the pixels do not have 16 bits")
    if (
        PIXELS not in elements
        or len(elements[PIXELS].value) != 2 * header["n_rows"] * header["n_columns"]
    ):
        raise ValueError("the pixel data does not match the rows and columns")
    dtype = "<i2" if _decode_unsigned_short(elements.get(SIGNED)) == 1 else "<u2"
    return header, np.frombuffer(elements[PIXELS].value, dtype), *slope, *intercept


def _read_header(content: bytes | None) -> dict[str, Any]:
    elements = parse_top_level_elements(content)
    return {
        "patient_id": decode_text(elements.get(PATIENT_ID)),
        "series_uid": decode_text(elements.get(SERIES_UID)),
        "instance_number": _parse_int(decode_text(elements.get(INSTANCE_NUMBER))),
        "n_rows": _decode_unsigned_short(elements.get(ROWS)),
        "n_columns": _decode_unsigned_short(elements.get(COLUMNS)),
    }


def parse_top_level_elements(content: bytes | None) -> dict[Tag, Element]:
    """Parse top-level elements, with values as zero-copy views. The last element must end exactly at end of file."""
    if content is None:
        raise ValueError("the file could not be fetched")
    if not content.startswith(MARKER, PREAMBLE_BYTES):
        raise ValueError("not a DICOM file")
    view = memoryview(content)
    offset = PREAMBLE_BYTES + len(MARKER)
    elements = {}
    while offset < len(content):
        vr = content[offset + 4 : offset + 6]
        header_format = "<HH4xI" if vr in _LONG_LENGTH_VRS else "<HH2xH"
        value_start = offset + struct.calcsize(header_format)
        if value_start > len(content):
            break
        group, element_number, length = struct.unpack_from(
            header_format, content, offset
        )
        if length == _UNDEFINED_LENGTH:
            raise ValueError(
                f"element ({group:04X},{element_number:04X}) has no defined length"
            )
        offset = value_start + length
        elements.setdefault(
            (group, element_number), Element(vr, view[value_start:offset])
        )
    transfer_syntax = decode_text(elements.get(TRANSFER_SYNTAX))
    if transfer_syntax != EXPLICIT_VR_LITTLE_ENDIAN:
        raise ValueError(f"unsupported transfer syntax {transfer_syntax}")
    if offset != len(content):
        raise ValueError("the file ends within an element")
    return elements


def decode_text(element: Element | None) -> str | None:
    """Decode an element's text without trailing padding. Return ``None`` if it is missing or empty."""
    raw = bytes(element.value if element else b"").rstrip(b" \0")
    try:
        return raw.decode() or None
    except UnicodeDecodeError:
        return raw.decode("latin-1")


def _parse_int(text: str | None) -> int | None:
    match = re.fullmatch(r" *([+-]?)0*([0-9]{1,10})", text or "")
    number = int(match[1] + match[2]) if match else None
    return number if number is not None and -(2**31) <= number < 2**31 else None


def _parse_decimals(
    text: str | None, expected_count: int, above: float = -math.inf
) -> list[float] | None:
    numbers = [
        float(part) + 0.0 if _DECIMAL_RE.fullmatch(part) else math.nan
        for part in (text or "").split("\\")
    ]
    return (
        numbers
        if len(numbers) == expected_count
        and all(above < number < math.inf for number in numbers)
        else None
    )


def _decode_unsigned_short(element: Element | None) -> int | None:
    return (
        int.from_bytes(element.value[:2], "little")
        if element and len(element.value) >= 2
        else None
    )
