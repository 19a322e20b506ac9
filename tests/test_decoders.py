"""Tests for decoding valid and corrupt NIfTI, STL and DICOM files. All files and patient IDs are synthetic."""

import gzip
import math
import re
import struct
from collections import defaultdict
from functools import partial

import numpy as np
import pytest

from tests import brute_force
from tests.awkward import ROTATED_AFFINE
from tests.builders import (
    NIFTI_DATATYPE_CODES,
    make_ascii_stl,
    make_binary_stl,
    make_dicom,
    make_dicom_element,
    make_nifti,
    read_rows,
)
from tests.compare import assert_rows_equal
from voxarch.operators.series import dicom_series_check
from voxarch.plans import images
from voxarch.sources import nifti as nifti_source
from voxarch.sources.decoding import BATCH_BYTES
from voxarch.sources.dicom import scan_dicom_headers
from voxarch.sources.nifti import scan_nifti_headers, scan_nifti_volumes
from voxarch.sources.stl import scan_stl_meshes

VOLUME = np.arange(30.0).reshape(2, 3, 5)
TRIANGLES = [
    [(5, 0, 0), (0, 0, 0), (0, 0.1, 0)],
    [(0, 0.1, 0), (-0.0, 0, 0), (-1, -1, 1e3)],
]


def make_files_df(spark, contents: dict):
    return spark.createDataFrame(list(contents.items()), "path string, content binary")


def assert_all_fail(decoded_df, contents: dict):
    rows = decoded_df.collect()
    assert sorted((row.file_path, row.status) for row in rows) == [
        (name, "FAILED") for name in sorted(contents)
    ]
    assert all(row.error_message for row in rows)


@pytest.fixture(params=[nifti_source.HOLD_BYTES, 0], ids=["held", "inflated twice"])
def either_way_of_reading(request, monkeypatch):
    monkeypatch.setattr(nifti_source, "HOLD_BYTES", request.param)


def test_nifti_decodes_all_datatypes_and_byte_orders_into_slabs(
    spark, either_way_of_reading
):
    contents = {
        order + dtype: make_nifti(VOLUME, dtype, order=order, offset=400)
        for dtype in NIFTI_DATATYPE_CODES
        for order in "<>"
    }
    slabs_df = scan_nifti_volumes(
        make_files_df(spark, contents), slab_voxels=12
    ).withColumnRenamed("file_path", "patient_id")
    rows = slabs_df.toArrow().to_pylist()
    assert sorted(row["k_start"] for row in rows) == sorted([0, 2, 4] * len(contents))
    for volume in brute_force.assemble_volumes(rows).values():
        np.testing.assert_array_equal(volume.values, VOLUME)


def test_nifti_scaling_requires_finite_nonzero_slope(spark):
    scales = {
        "scaled": (0.5, -4),
        "zero": (0, 100),
        "nan": (math.nan, 1),
        "infinite": (math.inf, 1),
    }
    contents = {
        name: make_nifti(np.full((1, 1, 1), 6), "i2", scale=scale)
        for name, scale in scales.items()
    }
    decoded_df = scan_nifti_volumes(make_files_df(spark, contents)).selectExpr(
        "file_path", "voxels[0]"
    )
    assert_rows_equal(
        decoded_df, [("scaled", -1), ("zero", 6), ("nan", 6), ("infinite", 6)]
    )


def test_nifti_affine_precedence_is_sform_then_qform_then_pixdim(spark):
    sqrt_half = math.sqrt(0.5)
    contents = {
        "sform": make_nifti(VOLUME, sform=ROTATED_AFFINE, qform=(0, 0, 1, 9, 9, 9)),
        "qform quarter turn": make_nifti(
            VOLUME, qform=(0, 0, sqrt_half, 7, 8, 9), pixdim=(-1, 2, 3, 4)
        ),
        "qform half turn": make_nifti(
            VOLUME, qform=(sqrt_half, sqrt_half, 0, 0, 0, 0), pixdim=(0, 2, 3, 4)
        ),
        "pixdim": make_nifti(VOLUME, pixdim=(1, 2, 3, 4)),
    }
    expected = {
        "sform": ROTATED_AFFINE[:3],
        "qform quarter turn": [[0, -3, 0, 7], [2, 0, 0, 8], [0, 0, -4, 9]],
        "qform half turn": [[0, 3, 0, 0], [2, 0, 0, 0], [0, 0, -4, 0]],
        "pixdim": [[-2, 0, 0, 1], [0, 3, 0, -3], [0, 0, 4, -8]],
    }
    for row in scan_nifti_headers(make_files_df(spark, contents)).collect():
        assert row.file_path.startswith(row.affine_source)
        np.testing.assert_allclose(
            row.affine, [*np.ravel(expected[row.file_path]), 0, 0, 0, 1], atol=1e-6
        )


def test_corrupt_nifti_yields_one_failed_row_and_no_slabs(spark, either_way_of_reading):
    valid_nifti = make_nifti(VOLUME)
    contents = {
        "null": None,
        "empty": b"",
        "not gzip": gzip.decompress(valid_nifti),
        "cut off": valid_nifti[:-6],
        "wrong checksum": valid_nifti[:-8] + bytes(4) + valid_nifti[-4:],
        "short header": gzip.compress(bytes(100)),
        "last voxel missing": make_nifti(VOLUME, missing_bytes=1),
        "header size": make_nifti(VOLUME, patch={0: struct.pack("<i", 540)}),
        "magic": make_nifti(VOLUME, patch={344: b"ni1"}),
        "four dimensions": make_nifti(VOLUME, patch={40: struct.pack("<h", 4)}),
        "no extent": make_nifti(VOLUME, patch={42: struct.pack("<h", 0)}),
        "vast": make_nifti(VOLUME, patch={42: struct.pack("<3h", 3000, 3000, 30000)}),
        "rgb": make_nifti(VOLUME, patch={70: struct.pack("<h", 128)}),
        "offset": make_nifti(VOLUME, patch={108: struct.pack("<f", math.nan)}),
    }
    assert_all_fail(
        scan_nifti_volumes(make_files_df(spark, contents), slab_voxels=6), contents
    )
    assert_all_fail(scan_nifti_headers(make_files_df(spark, contents)), contents)


def test_binary_and_ascii_stl_deduplicate_vertices_in_first_seen_order(spark):
    contents = {
        "binary": make_binary_stl(TRIANGLES),
        "binary that says solid": make_binary_stl(TRIANGLES, b"solid scan\n"),
        "ascii": make_ascii_stl(TRIANGLES),
        "ascii with carriage returns": make_ascii_stl(TRIANGLES, "\r\n"),
        "ascii on one line": make_ascii_stl(TRIANGLES, " "),
    }
    rows = scan_stl_meshes(make_files_df(spark, contents)).collect()
    assert len(rows) == len(contents)
    for row in rows:
        assert row.points == [
            (5, 0, 0),
            (0, 0, 0),
            (0, float(np.float32(0.1)), 0),
            (-1, -1, 1000),
        ]
        assert row.faces == [[0, 1, 2], [2, 1, 3]]


def test_corrupt_stl_is_marked_failed(spark):
    contents = {
        "null": None,
        "empty": b"",
        "binary cut off": make_binary_stl(TRIANGLES)[:-1],
        "binary too long": make_binary_stl(TRIANGLES, b"solid") + b"\nendsolid",
        "ascii cut off": make_ascii_stl(TRIANGLES)[:-14],
        "two corners": make_ascii_stl([TRIANGLES[0][:2]]),
        "not a number": make_ascii_stl([[("x", 0, 0)] * 3]),
        "nan": make_binary_stl([[(math.nan, 0, 0)] * 3]),
        "beyond 32 bits": make_ascii_stl([[(1e39, 0, 0)] * 3]),
    }
    assert_all_fail(scan_stl_meshes(make_files_df(spark, contents)), contents)


def test_dicom_tags_are_read_from_top_level_and_trimmed(spark):
    nested = make_dicom_element(
        0x0008, 0x1120, b"SQ", make_dicom_element(0x0010, 0x0020, b"LO", b"nested")
    )
    contents = {
        "plain": make_dicom(instance=b" +012 "),
        "absent": make_dicom(None, None, None, extra=nested),
        "blank": make_dicom(b"  ", b"", b"1.5 "),
        "overflowing": make_dicom(b"caf\xe9", instance=b"2147483648"),
    }
    assert_rows_equal(
        scan_dicom_headers(make_files_df(spark, contents)),
        [
            ("plain", "SUCCESS", "007", "1.2.3", 12, 2, 3, None),
            ("absent", "SUCCESS", None, None, None, 2, 3, None),
            ("blank", "SUCCESS", None, None, None, 2, 3, None),
            ("overflowing", "SUCCESS", "café", "1.2.3", None, 2, 3, None),
        ],
    )


def test_unreadable_dicom_is_marked_failed(spark):
    contents = {
        "null": None,
        "text": b"dummy",
        "no elements": make_dicom()[:132],
        "cut in a value": make_dicom()[:-1],
        "cut in a tag": make_dicom()[:-20],
        "trailing byte": make_dicom() + b"\0",
        "implicit": make_dicom(syntax=b"1.2.840.10008.1.2\0"),
        "undefined length": make_dicom(
            extra=struct.pack("<HH2s2xI", 8, 0x1120, b"SQ", 0xFFFFFFFF)
        ),
    }
    assert_all_fail(scan_dicom_headers(make_files_df(spark, contents)), contents)


def test_series_with_gaps_duplicates_or_multiple_patients_are_inconsistent(spark):
    slices_by_series = {
        b"good": [(b"a", b"2"), (b"a", b"3")],
        b"gap": [(b"a", b"-2147483648"), (b"a", b"2147483647")],
        b"twice": [(b"a", b"1"), (b"a", b"1")],
        b"mixed": [(b"a", b"1"), (b"b", b"2")],
        b"bare": [(None, None)],
        None: [(b"a", b"1")],
    }
    contents = {
        f"{series} {n}": make_dicom(patient, series, instance)
        for series, slices in slices_by_series.items()
        for n, (patient, instance) in enumerate(slices)
    }
    assert_rows_equal(
        dicom_series_check(scan_dicom_headers(make_files_df(spark, contents))),
        [
            ("good", 2, 1, 2, 2, 3, 0, True),
            ("gap", 2, 1, 2, -(2**31), 2**31 - 1, 2**32 - 2, False),
            ("twice", 2, 1, 1, 1, 1, 0, False),
            ("mixed", 2, 2, 2, 1, 2, 0, False),
            ("bare", 1, 0, 0, None, None, 0, False),
        ],
    )


def test_archive_dicom_headers_match_raw_tag_search(spark, archive):
    """A complete slice ends with its pixel data, so a byte search can find its tags without parsing the elements."""
    n_files = defaultdict(int)
    statuses = []
    for row in read_rows(archive, "raw_images"):
        content = row["content"] or b""
        pixels = content.partition(b"\xe0\x7f\x10\x00OW\0\0")[2]
        is_valid = b"1.2.840.10008.1.2.1\0" in content and len(
            pixels
        ) == 4 + int.from_bytes(pixels[:4], "little")
        statuses.append((row["path"], "SUCCESS" if is_valid else "FAILED"))
        if is_valid and (
            series_uids := re.findall(rb"\x20\x00\x0e\x00UI[^\0]\0([0-9.]+)", content)
        ):
            n_files[series_uids[-1].decode()] += 1
    assert_rows_equal(
        images.dicom_header_extract(spark, archive).select("file_path", "status"),
        statuses,
    )
    assert_rows_equal(
        images.dicom_series_check(spark, archive).select("series_uid", "n_files"),
        list(n_files.items()),
    )


def test_decoder_batches_small_rows_within_size_limit_and_emits_large_rows_separately(
    spark, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow
    n_batches = spark.sparkContext.accumulator(0)
    n_oversized = spark.sparkContext.accumulator(0)

    def spy_map_in_arrow(df, func, schema):
        def count_batches(batches):
            for batch in func(batches):
                n_batches.add(1)
                n_oversized.add(len(batch) > 1 and batch.nbytes > BATCH_BYTES)
                yield batch

        return map_in_arrow(df, count_batches, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    volumes = {
        f"v{n}": np.full((64, 64, 64 if n == 50 else 1), float(n)) for n in range(100)
    }
    slabs_df = scan_nifti_volumes(
        make_files_df(
            spark, {name: make_nifti(volume) for name, volume in volumes.items()}
        ).coalesce(1)
    )
    expected = [(name, volume.size, volume.max()) for name, volume in volumes.items()]
    assert_rows_equal(
        slabs_df.selectExpr("file_path", "size(voxels)", "array_max(voxels)"), expected
    )
    assert 0 < n_batches.value < 10 and n_oversized.value == 0


@pytest.mark.parametrize(
    ("scan", "sound", "column", "sizes"),
    [
        (
            partial(scan_nifti_volumes, slab_voxels=12),
            make_nifti(VOLUME),
            "voxels",
            [12, 12, 6],
        ),
        (scan_stl_meshes, make_binary_stl(TRIANGLES), "faces", [2]),
        (scan_stl_meshes, make_binary_stl([]), "faces", [0]),
    ],
    ids=["volumes", "meshes", "empty meshes"],
)
def test_batched_rows_preserve_file_path_and_status(spark, scan, sound, column, sizes):
    files = [
        ("lost", None),
        ("twice", sound),
        ("junk", b"junk"),
        (None, sound),
        ("twice", sound),
        (None, b""),
    ]
    files_df = spark.createDataFrame(
        [(*file, n) for n, file in enumerate(files)],
        "path string, content binary, n int",
    )
    expected = [
        (path, n, "FAILED", None)
        for n, (path, content) in enumerate(files)
        if content != sound
    ]
    expected += [(files[n][0], n, "SUCCESS", size) for n in (1, 3, 4) for size in sizes]
    assert_rows_equal(
        scan(files_df.coalesce(1)).selectExpr(
            "file_path", "n", "status", f"array_size({column})"
        ),
        expected,
    )
    assert scan(files_df.filter("n < 0")).collect() == []
