"""File I/O tests for inventories, failure reports and exports, using real files. Corrupt contents are synthetic."""

import gzip
import os
import zlib
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from tests.awkward import OBLIQUE_AFFINE
from tests.builders import (
    make_binary_stl,
    make_file_rows,
    write_files,
    make_mesh_row,
    make_nifti,
    make_slab_rows,
    write_archive,
)
from tests.compare import assert_rows_equal, get_physical_plan
from voxarch.jobs import import_studies, preflight, preprocess, study_failures
from voxarch.jobs.inventory import storage_inventory_job
from voxarch.operators.assets import ASSET_PATHS
from voxarch.operators.volumes import slice_checksums
from voxarch.plans import jaws, studies
from voxarch.sources.nifti import PART_BATCH_BYTES
from voxarch.sources.tables import read_table

TRIANGLE = [(0, 0, 0), (1, 0, 0), (0, 2, 0)]
VOLUME = np.arange(24.0).reshape(2, 3, 4)


def make_study_files(
    patient_id: str, **overrides: bytes | None
) -> dict[str, bytes | None]:
    contents = {
        "cbct": make_nifti(VOLUME),
        "lower": make_binary_stl([TRIANGLE]),
        "upper": make_binary_stl([]),
    } | overrides
    return {
        ASSET_PATHS[asset].format(id=patient_id): content
        for asset, content in contents.items()
    }


def test_study_failure_report_assigns_first_matching_reason(spark, tmp_path):
    bad_magic = make_nifti(VOLUME, patch={344: b"ni1\0"})
    failure_cases = {
        ("1", "cbct"): (None, "NOT_FETCHED"),
        ("1", "lower"): (b"", "EMPTY"),
        ("1", "upper"): (make_binary_stl([TRIANGLE])[:-1], "INCOMPLETE"),
        ("2", "cbct"): (gzip.decompress(make_nifti(VOLUME)), "BAD_GZIP"),
        ("2", "lower"): (make_binary_stl([[(np.nan, 0, 0)] * 3]), "BAD_VERTEX"),
        ("3", "cbct"): (bad_magic[:-3], "BAD_GZIP"),
        ("4", "cbct"): (bad_magic, "BAD_HEADER"),
        ("5", "cbct"): (gzip.compress(b"short"), "BAD_HEADER"),
        ("6", "cbct"): (make_nifti(VOLUME, patch={70: b"\x80\0"}), "UNSUPPORTED"),
        ("7", "cbct"): (make_nifti(VOLUME, missing_bytes=1), "INCOMPLETE"),
    }
    paths = {
        (patient_id, asset): ASSET_PATHS[asset].format(id=patient_id)
        for patient_id in "123456789"
        for asset in ASSET_PATHS
    }
    files = {
        path: content
        for patient_id in "12345678"
        for path, content in make_study_files(patient_id).items()
    }
    files |= {paths[key]: content for key, (content, _) in failure_cases.items()}
    files |= {paths["9", "cbct"].upper(): b"", "top": b""}
    report = studies.study_failure_report(
        spark, write_archive(tmp_path, study_files=make_file_rows(files))
    )
    reasons = {key: reason for key, (_, reason) in failure_cases.items()} | {
        ("9", asset): "MISSING" for asset in ASSET_PATHS
    }
    failures_with_message = report.filter("error_message <> ''").drop("error_message")
    assert_rows_equal(
        failures_with_message,
        [(*key, paths[key], reason) for key, reason in reasons.items()],
    )


@pytest.mark.parametrize(
    ("job", "table"), [(study_failures, ""), (import_studies, "study_failures.parquet")]
)
def test_commands_print_and_write_failure_reasons(spark, tmp_path, capsys, job, table):
    job.main(
        [
            write_files(
                tmp_path / "in",
                make_study_files("1", cbct=b"junk", upper=b"") | make_study_files("2"),
            ),
            str(tmp_path / "out"),
        ]
    )
    stdout = capsys.readouterr().out
    assert "1/1_cbct/1_cbct.nii.gz: BAD_GZIP: Not a gzipped file" in stdout
    assert "1/1_ios/1_UpperJawScan.stl: EMPTY: the file is empty" in stdout
    assert sorted(pq.read_table(tmp_path / "out" / table)["reason"].to_pylist()) == [
        "BAD_GZIP",
        "EMPTY",
    ]


def test_inventory_includes_empty_and_hidden_files_and_raises_on_listing_errors(
    spark, tmp_path
):
    contents = {"b/_SUCCESS": b"", "b/.a/_b/c%20+ 病:.DCM": b"abc", "_c/x": b"x"}
    store = write_files(tmp_path / "a [store]", contents)
    (tmp_path / "a [store]/b/hollow").mkdir()
    for name in contents:
        os.utime(f"{store}/{name}", (86_400.9, 86_400.9))
    expected = [
        (*name.split("/", 1), len(content), datetime(1970, 1, 2))
        for name, content in contents.items()
    ]
    assert_rows_equal(
        storage_inventory_job(spark, store, str(tmp_path / "archive")), expected
    )

    with pytest.raises(PythonException, match="Cannot list directory"):
        storage_inventory_job(
            spark, str(tmp_path / "unmounted"), str(tmp_path / "archive")
        )
    assert_rows_equal(
        pq.read_table(tmp_path / "archive/object_listing.parquet"), expected
    )
    assert (
        storage_inventory_job(
            spark, f"{store}/b/hollow", str(tmp_path / "archive")
        ).collect()
        == []
    )


def test_preflight_can_check_storage_directly(spark, tmp_path):
    checks = [
        (1, "g", "s3://b/.empty", True),
        (2, "g", "s3://b/logs/", False),
        (3, "g", "s3://b/absent", True),
    ]
    data_dir = write_archive(tmp_path / "archive", path_manifest=checks)
    store = write_files(tmp_path / "store", {"b/.empty": b""})
    with pytest.raises(SystemExit, match="2"):
        preflight.main([data_dir, str(tmp_path / "report"), store])
    levels = pq.read_table(tmp_path / "report", columns=["check_id", "level"])
    assert_rows_equal(levels, [(1, "OK"), (2, "WARN"), (3, "ERROR")])


@pytest.mark.parametrize("trust_listing", [False, True])
def test_preprocess_reads_contents_by_default_and_skips_subdirectories(
    spark, tmp_path, monkeypatch, trust_listing
):
    monkeypatch.setattr(preprocess, "publish_records", lambda records, _: records)
    names = [f"{n} [x]:%.dcm" for n in range(40)]
    raw_dir = write_files(
        tmp_path / "raw",
        dict.fromkeys([*names, "week=1/nested.dcm", "_hidden"], b"abc"),
    )
    records = preprocess.preprocess_job(
        spark, raw_dir, str(tmp_path / "out"), trust_listing=trust_listing
    )
    assert ("content:binary" in get_physical_plan(records)) != trust_listing
    assert len(records.inputFiles()) == records.count() == len(names)


def test_preprocess_returns_no_rows_when_input_has_only_subdirectories(spark, tmp_path):
    raw_dir = write_files(tmp_path / "raw", {"nested/a.dcm": b"abc"})
    assert (
        preprocess.preprocess_job(spark, raw_dir, str(tmp_path / "out")).collect() == []
    )


def test_mesh_export_reports_exactly_the_files_written(spark, tmp_path):
    for patient_ids in (["_1", ".2", "3"], ["4"]):
        meshes = [
            make_mesh_row(patient_id, "lower", TRIANGLE, [(0, 1, 2)])
            for patient_id in patient_ids
        ]
        data_dir = write_archive(
            tmp_path / f"archive {len(patient_ids)}", jaw_meshes=meshes, pose_edits=[]
        )
        exported = jaws.posed_mesh_export(spark, data_dir, str(tmp_path / "out"))
        assert_rows_equal(
            exported,
            [
                (f"{patient_id}_lower.stl", 1, 134, 0, 0, 0, 1, 2, 0)
                for patient_id in patient_ids
            ],
        )


def test_volume_export_writes_single_gzip_member_with_exact_voxels(spark, tmp_path):
    volume = VOLUME / 7
    volume[0, 1, 2:] = np.nan, -np.inf
    rows = (
        make_slab_rows("_p", volume, OBLIQUE_AFFINE, depth=1)[::-1] * 2
        + make_slab_rows("torn", volume)[1:]
    )
    report = studies.volume_export(
        spark, write_archive(tmp_path, volume_slabs=rows), str(tmp_path / "out")
    )
    outcomes = report.select("patient_id", "status", "n_finite")
    assert_rows_equal(outcomes, [("_p", "SUCCESS", 22), ("torn", "INCOMPLETE", None)])
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["_p"]
    raw = zlib.decompress(
        (tmp_path / "out/_p/_p_cbct/_p_cbct.nii.gz").read_bytes(), wbits=31
    )
    assert (
        raw[352:] == volume.tobytes(order="F")
        and raw[280:328] == OBLIQUE_AFFINE[:3].astype("<f4").tobytes()
    )


def test_volume_export_limits_part_batch_count_and_size(spark, tmp_path, monkeypatch):
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow
    n_batches = spark.sparkContext.accumulator(0)
    n_oversized = spark.sparkContext.accumulator(0)

    def map_in_arrow_spy(df, func, schema):
        def count_batches(batches):
            for batch in func(batches):
                n_batches.add(1)
                n_oversized.add(batch.nbytes > 2 * PART_BATCH_BYTES)
                yield batch

        return map_in_arrow(
            df, count_batches if "deflated" in df.columns else func, schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_spy)
    volumes = {f"p{n}": VOLUME + n for n in range(40)} | {
        "noise": np.random.default_rng(0).normal(size=(64, 64, 32))
    }
    rows = [
        row
        for patient_id, volume in volumes.items()
        for row in make_slab_rows(patient_id, volume, depth=1)
    ]
    studies.volume_export(
        spark, write_archive(tmp_path, volume_slabs=rows), str(tmp_path / "out")
    )
    assert 0 < n_batches.value < 20 and n_oversized.value == 0
    for patient_id, volume in volumes.items():
        content = (
            tmp_path / "out" / ASSET_PATHS["cbct"].format(id=patient_id)
        ).read_bytes()
        assert gzip.decompress(content)[352:] == volume.tobytes(order="F")


@pytest.mark.parametrize("batch_rows", ["3", "10000"])
def test_slice_checksums_are_independent_of_arrow_batching(
    spark, tmp_path, set_conf, batch_rows
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    non_finite_volume = VOLUME / 7
    non_finite_volume[0, 1, 1:3], non_finite_volume[:, :, 3] = (np.nan, -np.inf), np.nan
    volumes = [
        ("twice", VOLUME),
        ("twice", VOLUME),
        (None, non_finite_volume),
        ("wide", VOLUME.reshape(3, 2, 4)),
    ]
    volumes += [("tall", VOLUME.reshape(3, 4, 2)), ("dot", np.ones((1, 1, 1)))]
    rows = [
        row
        for patient_id, volume in volumes
        for row in make_slab_rows(patient_id, volume)
    ]
    rows += [("lost", *rows[0][1:4], None), ("empty", *rows[0][1:4], [])]
    slabs = read_table(
        spark, write_archive(tmp_path, volume_slabs=rows), "volume_slabs"
    )

    expected = []
    for patient_id, volume in volumes:
        for k in range(volume.shape[2]):
            i, j = np.nonzero(np.isfinite(volume[:, :, k]))
            values = volume[i, j, k]
            expected.append(
                (patient_id, k, len(values), values.sum(), i @ values, j @ values)
            )
    assert_rows_equal(slice_checksums(slabs).drop("shape", "affine"), expected)
    assert_rows_equal(
        slice_checksums(slabs.filter("patient_id = 'lost'")).drop("shape", "affine"), []
    )
