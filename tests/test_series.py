"""Tests for DICOM series volume assembly and de-identification.

All names, identifiers and secrets in these tests are synthetic.
"""

import hashlib
import re
import struct

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    make_dicom_element,
    make_file_rows,
    write_files,
    write_archive,
)
from tests.compare import assert_rows_equal
from voxarch.jobs import assemble_series, deidentify
from voxarch.plans import studies, volumes

PIXELS = np.array([[1, 2, 3], [4, 5, -6]], "<i2")


def make_ct_slice(
    series_uid: str, instance: int, z_position: float, **overrides: bytes | None
) -> bytes:
    """Build a CT slice of two rows and three columns, with column indices along DICOM +y and row indices along -x."""
    uid = f"1.2.{instance}".encode()
    elements = {
        "stored_uid": (0x0002, 0x0003, b"UI", uid),
        "syntax": (0x0002, 0x0010, b"UI", b"1.2.840.10008.1.2.1\0"),
        "station": (0x0002, 0x0016, b"AE", b"DOE CLINIC"),
        "uid": (0x0008, 0x0018, b"UI", uid),
        "date": (0x0008, 0x0020, b"DA", b"19700101"),
        "name": (0x0010, 0x0010, b"PN", b"DOE^JO"),
        "patient": (0x0010, 0x0020, b"LO", b"DOE007"),
        "private": (0x0011, 0x1001, b"LO", b"DOE^JO"),
        "study": (0x0020, 0x000D, b"UI", b""),
        "series": (0x0020, 0x000E, b"UI", series_uid.encode()),
        "position": (0x0020, 0x0032, b"DS", f" 1e1\\20 \\{z_position}".encode()),
        "orientation": (0x0020, 0x0037, b"DS", b"0\\1\\0\\-1\\0\\0"),
        "rows": (0x0028, 0x0010, b"US", struct.pack("<H", 2)),
        "columns": (0x0028, 0x0011, b"US", struct.pack("<H", 3)),
        "spacing": (0x0028, 0x0030, b"DS", b"0.5\\0.25"),
        "bits": (0x0028, 0x0100, b"US", struct.pack("<H", 16)),
        "signed": (0x0028, 0x0103, b"US", struct.pack("<H", 1)),
        "intercept": (0x0028, 0x1052, b"DS", None),
        "slope": (0x0028, 0x1053, b"DS", None),
        "nested": (
            0x0028,
            0x3000,
            b"SQ",
            make_dicom_element(0x0010, 0x0010, b"PN", b"DOE^JO"),
        ),
        "pixels": (0x7FE0, 0x0010, b"OW", PIXELS.tobytes()),
    }
    merged = [
        (*element[:3], overrides.get(name, element[3]))
        for name, element in elements.items()
    ]
    return (
        b"DOE".ljust(128)
        + b"DICM"
        + b"".join(make_dicom_element(*elem) for elem in merged if elem[3] is not None)
    )


FILES = {
    "B": make_ct_slice(
        "good", 1, 9, slope=b"2", intercept=b"-1", orientation=b"-0\\1.0\\0\\-1\\0\\0"
    ),
    "a": make_ct_slice("good", 1, 99),
    "c": make_ct_slice("good", 2, 5),
    "d": make_ct_slice("good", 3, 7.1, signed=None),
    **{f"second {n}": make_ct_slice("second", n, n) for n in range(2)},
    **{f"gap {n}": make_ct_slice("gap", n, n) for n in (0, 1, 3)},
    **{f"flat {n}": make_ct_slice("flat", n, 0) for n in range(2)},
    **{
        f"mixed {n}": make_ct_slice("mixed", n, n, patient=b"%d " % n) for n in range(2)
    },
    "single": make_ct_slice("single", 0, 0),
    "no place": make_ct_slice("single", 1, np.nan),
    "short": make_ct_slice("single", 2, 1, pixels=bytes(10)),
    "two slopes": make_ct_slice("single", 3, 1, slope=b"1\\2"),
    "notes": b"DOE",
}


def test_assembles_consistent_series_and_reports_rejection_reasons(spark, tmp_path):
    result_df = studies.dicom_volume_assembly(
        spark, write_archive(tmp_path, series_files=make_file_rows(FILES | {"x": None}))
    )
    affine = (0, 0.5, 0, -10, -0.25, 0, 0, -20, 0, 0, 2, 5)
    slice_sums = [(9, 1, 3), (9 + 65536, 1 + 2 * 65536, 3 + 65536), (12, -4, 3)]
    expected = [
        ("good", k, "SUCCESS", "DOE007", 3, 2, 3, *sums, *affine)
        for k, sums in enumerate(slice_sums)
    ]
    reasons = {"gap": "UNEVEN", "flat": "UNEVEN", "mixed": "MIXED", "single": "SINGLE"}
    expected += [
        (series_uid, -1, reason, *[None] * 19) for series_uid, reason in reasons.items()
    ]
    assert_rows_equal(result_df.filter("series_uid <> 'second'"), expected)


def test_assembled_series_appear_as_separate_volumes_in_reports(spark, tmp_path):
    job_args = [
        write_files(tmp_path / "landing", FILES | {"empty": b""}),
        str(tmp_path / "archive"),
    ]
    assemble_series.main(job_args)
    geometry_df = volumes.volume_geometry(spark, job_args[1]).select("patient_id", "nz")
    assert_rows_equal(geometry_df, [("DOE007", 3), ("DOE007@second", 2)])
    rejected = dict(
        zip(
            *pq.read_table(tmp_path / "archive/rejected_files.parquet")
            .to_pydict()
            .values()
        )
    )
    assert rejected.keys() == {"no place", "short", "two slopes", "notes", "empty"}
    assert rejected["no place"] == "missing or malformed: position"


def test_deidentification_removes_identifiers_and_preserves_pixels_and_series(
    spark, tmp_path
):
    data_dir = write_archive(tmp_path, series_files=make_file_rows(FILES | {"x": None}))
    report_df = studies.dicom_deidentification(spark, data_dir, str(tmp_path / "out"))
    rows = {row.file_path: row for row in report_df.collect()}
    assert rows["notes"][1:] == rows["x"][1:] == ("FAILED", *[None] * 7)
    a, b, c = rows["a"], rows["B"], rows["c"]
    assert (c.study_uid, c.frame_uid, c.n_elements) == (None, None, 12)
    assert c.pixel_sha256 == hashlib.sha256(PIXELS).hexdigest()
    assert a.instance_uid == b.instance_uid != c.instance_uid
    assert a.series_uid == c.series_uid != rows["single"].series_uid
    assert re.fullmatch(r"2\.25\.[1-9]\d{20,38}", c.instance_uid)

    copies = [path.read_bytes() for path in tmp_path.glob("out/copies/*/*")]
    assert len(copies) == len(FILES) - 1
    assert not any(
        identifier in copy
        for copy in copies
        for identifier in (b"DOE", b"19700101", b"good", b"1.2.2")
    )
    assert sum(copy.count(c.instance_uid.encode()) == 2 for copy in copies) == 2
    assemble_series.main([str(tmp_path / "out/copies"), str(tmp_path / "again")])
    assert volumes.volume_geometry(spark, str(tmp_path / "again")).count() == 2


def test_deidentification_is_deterministic_and_depends_on_secret(spark, tmp_path):
    landing_dir = write_files(tmp_path / "landing", {"a": FILES["a"]})

    def run_deidentify(secret: bytes) -> dict:
        (tmp_path / "secret").write_bytes(secret)
        deidentify.main(
            [
                landing_dir,
                *(str(tmp_path / name) for name in ("copies", "links", "secret")),
            ]
        )
        return {path.name: path.read_bytes() for path in tmp_path.glob("copies/*/*")}

    assert run_deidentify(b"one") == run_deidentify(b"one")
    assert len(set(run_deidentify(b"two").values())) == 2
    with pytest.raises(ValueError, match="secret"):
        run_deidentify(b"")
