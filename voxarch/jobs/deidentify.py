"""De-identify DICOM slices for use outside the clinic, preserving pixels and geometry and pseudonymizing identifiers.

Only allowlisted elements are copied, so names, dates and any data in private or nested elements are
dropped without having to be listed explicitly. Text burned into the pixel data is not detected.
"""

import hmac
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from voxarch.jobs.command import parse_arguments, command_session
from voxarch.operators.guarded import safe_map
from voxarch.operators.stages import filter_failed, filter_successful
from voxarch.sources import dicom
from voxarch.sources.decoding import decode_files
from voxarch.sources.filesystem import validate_output_dir
from voxarch.sources.folders import scan_with_empty_files
from voxarch.sources.named_files import read_named_files, write_named_files
from voxarch.sources.tables import write_table

# Identifiers to pseudonymize.
IDENTIFIER_TAGS = {
    "patient_id": dicom.PATIENT_ID,
    "study_uid": (0x0020, 0x000D),
    "series_uid": dicom.SERIES_UID,
    "frame_uid": (0x0020, 0x0052),
    "instance_uid": dicom.INSTANCE_UID,
}
_MEDIA_STORAGE_INSTANCE_UID = (0x0002, 0x0003)

# Copied unchanged: the image and pixel groups; the file meta version, SOP class, transfer syntax and implementation
# class; and the character set, SOP class, modality, slice thickness, instance number, position and orientation.
_ALLOWED_GROUPS = {0x0028, 0x7FE0}
_ALLOWED_TAGS = {
    *[(0x0002, 0x0001), (0x0002, 0x0002), dicom.TRANSFER_SYNTAX, (0x0002, 0x0012)],
    *[(0x0008, 0x0005), (0x0008, 0x0016), (0x0008, 0x0060), (0x0018, 0x0050)],
    *[dicom.INSTANCE_NUMBER, dicom.POSITION, dicom.ORIENTATION],
}


def _keyed_hash(secret: bytes, namespace: str, text: str) -> bytes:
    return hmac.digest(secret, f"{namespace}:{text}".encode(), "sha256")[:16]


def _deidentify_elements(
    content: bytes | None, secret: bytes
) -> Iterator[tuple[dicom.Tag, dicom.Element]]:
    for tag, element in dicom.parse_top_level_elements(content).items():
        if element.form == b"SQ":
            continue
        if tag in IDENTIFIER_TAGS.values() or tag == _MEDIA_STORAGE_INSTANCE_UID:
            original = dicom.decode_text(element)
            # Under the root 2.25, any 128-bit number is a valid UID.
            pseudonym = (
                b"2.25.%d" % int.from_bytes(_keyed_hash(secret, "identifier", original))
                if original
                else b""
            )
            yield tag, dicom.Element(
                element.form,
                pseudonym
                + (b"\0" if element.form == b"UI" else b" ") * (len(pseudonym) % 2),
            )
        elif tag[0] in _ALLOWED_GROUPS or tag in _ALLOWED_TAGS:
            yield tag, element


def _deidentify_file(path: str, content: bytes | None, secret: bytes) -> dict:
    digest = _keyed_hash(secret, "path", path).hex()
    return {
        "file_name": f"{digest[:2]}/{digest}.dcm",
        "content": dicom.encode_file(dict(_deidentify_elements(content, secret))),
    }


def deidentify(
    files: DataFrame, copies_dir: str, links_dir: str, secret: bytes
) -> DataFrame:
    """Write a de-identified copy of each readable ``(path, content)`` row and return the source-to-copy link table.

    The link table overwrites ``links_dir`` and must not leave the clinic. Its ``status=FAILED`` partition quarantines
    unreadable files with their errors. File names and pseudonyms depend only on the original values and the secret,
    so series grouping is preserved and reruns are idempotent.
    """
    if not secret:
        raise ValueError("without a secret, anyone could work out the pseudonyms")
    validate_output_dir(files.sparkSession, links_dir, copies_dir)
    validate_output_dir(files.sparkSession, copies_dir, links_dir)
    copy_field = StructField(
        "copy", StructType.fromDDL("file_name string, content binary")
    )
    files = files.withColumnRenamed("path", "file_path")
    records = safe_map(
        files,
        partial(_deidentify_file, secret=secret),
        "file_path",
        ["file_path", "content"],
        copy_field,
    )
    links = write_named_files(
        records.select("*", "copy.*").drop("copy"), copies_dir, subfolders=True
    )
    return write_table(links, links_dir, "status")


def audit_copies(links: DataFrame, copies_dir: str) -> DataFrame:
    """Read back each file's de-identified copy and return its pseudonyms, element count and pixel checksum."""

    def extract_audit_fields(content: bytes) -> list[dict]:
        elements = dicom.parse_top_level_elements(content)
        pixels = (
            bytes(elements[dicom.PIXELS].value) if dicom.PIXELS in elements else None
        )
        pseudonyms = {
            column: dicom.decode_text(elements.get(tag))
            for column, tag in IDENTIFIER_TAGS.items()
        }
        return [
            {
                **pseudonyms,
                "n_elements": sum(group != 0x0002 for group, _ in elements),
                "pixels": pixels,
            }
        ]

    copies = read_named_files(
        filter_successful(links).select("file_path", "file_name"), copies_dir
    )
    schema = f"{', '.join(f'{column} string' for column in IDENTIFIER_TAGS)}, n_elements int, pixels binary"
    audited = decode_files(copies, extract_audit_fields, schema).withColumn(
        "pixel_sha256", F.sha2("pixels", 256)
    )
    audited = audited.select(
        "file_path", "status", *IDENTIFIER_TAGS, "n_elements", "pixel_sha256"
    )
    return audited.unionByName(
        filter_failed(links).select("file_path", "status"), allowMissingColumns=True
    )


def main(argv: Sequence[str] | None = None) -> None:
    arg_names = "series_dir", "copies_dir", "links_dir", "secret_file"
    series_dir, copies_dir, links_dir, secret_file = parse_arguments(
        "deidentify", argv, *arg_names
    )
    with command_session("deidentify") as spark:
        for output_dir in (copies_dir, links_dir):
            validate_output_dir(spark, output_dir, series_dir)
        files = scan_with_empty_files(spark, series_dir)
        links = deidentify(files, copies_dir, links_dir, Path(secret_file).read_bytes())
        links.groupBy("status").count().orderBy("status").show()


if __name__ == "__main__":
    main()
