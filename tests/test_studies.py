"""Compare the ingestion jobs with a plain Python reference that decodes whole files."""

import math
from collections import Counter

import numpy as np

from tests import brute_force
from tests.builders import write_files, read_rows
from tests.compare import assert_rows_equal
from voxarch.jobs import import_studies
from voxarch.plans import studies


def decode_archive_files(archive: str, suffix: str) -> dict:
    decode = {".nii.gz": brute_force.read_nifti, ".stl": brute_force.read_stl}[suffix]
    rows = read_rows(archive, "study_files")
    return {
        row["path"]: decode(row["content"])
        for row in rows
        if row["path"].endswith(suffix)
    }


def check_and_drop_error_messages(result):
    """Assert that a row has an error message if and only if it failed, then drop the column to ignore its wording."""
    assert result.filter(
        "(status = 'FAILED') <> (coalesce(error_message, '') <> '')"
    ).isEmpty()
    return result.drop("error_message")


def test_study_load(spark, archive):
    volumes = decode_archive_files(archive, ".nii.gz")
    scans = decode_archive_files(archive, ".stl")
    poses = brute_force.load_poses(archive)
    expected = []
    for patient_id in {
        row["path"].split("/")[0]
        for row in read_rows(archive, "study_files")
        if "/" in row["path"]
    }:
        paths = [f"{patient_id}/{patient_id}_cbct/{patient_id}_cbct.nii.gz"]
        paths += [
            f"{patient_id}/{patient_id}_ios/{patient_id}_{jaw}JawScan.stl"
            for jaw in ("Lower", "Upper")
        ]
        assets = [(volumes | scans).get(path, "absent") for path in paths]
        if "absent" in assets or None in assets:
            expected.append(
                (
                    patient_id,
                    "MISSING" if "absent" in assets else "FAILED",
                    *[None] * 17,
                )
            )
            continue
        values, matrix = assets[0][0]
        metrics = [
            *values.shape,
            *abs(np.diag(matrix)[:3]),
            *matrix[:3, 3],
            values.min(),
            values.max(),
        ]
        for jaw, vertices in zip(("lower", "upper"), assets[1:]):
            points = np.array(list(set(vertices)))
            metrics += (
                list(
                    brute_force.apply_pose(points, poses[patient_id, jaw]).mean(axis=0)
                )
                if vertices
                else [None] * 3
            )
        expected.append((patient_id, "READY", *metrics))
    assert {row[1] for row in expected} == {"READY", "FAILED", "MISSING"}
    assert_rows_equal(studies.study_load(spark, archive), expected)


def test_volume_ingest_overwrites_table_and_quarantines_unreadable_files(
    spark, archive, tmp_path
):
    expected = []
    for path, decoded in decode_archive_files(archive, ".nii.gz").items():
        if decoded is None:
            expected.append((path, -1, "FAILED", *[None] * 7))
            continue
        values = decoded[0].values
        i, j = np.indices(values.shape[:2])
        for k in range(values.shape[2]):
            finite = np.isfinite(values[:, :, k])
            zero_filled = np.where(finite, values[:, :, k], 0)
            checksums = (
                finite.sum(),
                zero_filled.sum(),
                (i * zero_filled).sum(),
                (j * zero_filled).sum(),
            )
            expected.append((path, k, "SUCCESS", *values.shape, *checksums))
    studies.volume_ingest(spark, archive, str(tmp_path))
    assert_rows_equal(
        check_and_drop_error_messages(
            studies.volume_ingest(spark, archive, str(tmp_path))
        ),
        expected,
    )
    quarantined = spark.read.parquet(str(tmp_path / "status=FAILED")).select(
        "file_path"
    )
    assert_rows_equal(quarantined, [row[:1] for row in expected if row[2] == "FAILED"])


def test_mesh_ingest(spark, archive):
    expected = []
    for path, vertices in decode_archive_files(archive, ".stl").items():
        if not vertices:
            expected.append(
                (path, -1, "FAILED" if vertices is None else "SUCCESS", *[None] * 5)
            )
        for point_id, (point, count) in enumerate(Counter(vertices).items()):
            expected.append(
                (path, point_id, "SUCCESS", *point, count, len(vertices) // 3)
            )
    assert_rows_equal(
        check_and_drop_error_messages(studies.mesh_ingest(spark, archive)), expected
    )


def test_affine_catalog(spark, archive):
    expected = []
    for path, decoded in decode_archive_files(archive, ".nii.gz").items():
        if decoded is not None:
            (values, matrix), layout = decoded
            metadata = (
                layout["big_endian"],
                layout["datatype"],
                *values.shape,
                layout["source"],
            )
            expected.append((path, *metadata, *matrix[:3].ravel()))
    assert_rows_equal(studies.nifti_affine_catalog(spark, archive), expected)


def test_volume_inference_uses_latest_voxel_model(spark, archive, tmp_path):
    voxel_models = [
        row
        for row in read_rows(archive, "model_weights")
        if row["input_kind"] == "voxels"
    ]
    model = max(voxel_models, key=lambda row: row["model_id"])
    expected = []
    for path, decoded in decode_archive_files(archive, ".nii.gz").items():
        if decoded is None or not decoded[0].finite().size:
            expected.append((path, model["model_id"], None, None, "FAILED"))
            continue
        bins = np.clip((decoded[0].finite() + 1024) // 256, 0, 15).astype(int)
        score = 1 / (
            1 + math.exp(-model["bias"] - np.take(model["weights"], bins).mean())
        )
        expected.append(
            (path, model["model_id"], score, score >= model["cutoff"], "SUCCESS")
        )
    assert_rows_equal(
        check_and_drop_error_messages(
            studies.volume_inference(spark, archive, str(tmp_path))
        ),
        expected,
    )
    assert spark.read.parquet(str(tmp_path / "features")).count() == len(expected)


def test_study_import_reports_status_for_every_asset(spark, archive):
    sizes = {
        path: volume and volume[0].values.size
        for path, volume in decode_archive_files(archive, ".nii.gz").items()
    }
    for path, vertices in decode_archive_files(archive, ".stl").items():
        sizes[path] = None if vertices is None else len(set(vertices))
    suffixes = {
        "cbct": "_cbct.nii.gz",
        "lower": "_LowerJawScan.stl",
        "upper": "_UpperJawScan.stl",
    }
    expected = [
        (path.split("/")[0], asset, "FAILED" if size is None else "SUCCESS", size)
        for path, size in sizes.items()
        for asset, suffix in suffixes.items()
        if path.endswith(suffix)
    ]
    outcomes = studies.study_import(spark, archive)
    assert_rows_equal(outcomes.drop("reason", "error_message"), expected)
    assert all(
        bool(row.reason and row.error_message) == (row.status == "FAILED")
        for row in outcomes.collect()
    )


def test_import_studies_builds_archive_from_directory(spark, awkward_archive, tmp_path):
    contents = {
        row["path"]: row["content"] or b""
        for row in read_rows(awkward_archive, "study_files")
    }
    import_studies.main([write_files(tmp_path / "studies", contents), str(tmp_path)])

    volumes = brute_force.load_volumes(str(tmp_path))
    meshes = brute_force.load_meshes(str(tmp_path))
    assert sorted(volumes) == ["oblique", "speckled", "unfetched", "void"]
    for patient_id, volume in volumes.items():
        original, _ = brute_force.read_nifti(
            contents[f"{patient_id}/{patient_id}_cbct/{patient_id}_cbct.nii.gz"]
        )
        np.testing.assert_array_equal(volume.values, original.values)
        np.testing.assert_allclose(volume.affine, original.affine)
    points, faces = meshes["oblique", "upper"]
    vertices = brute_force.read_stl(
        contents["oblique/oblique_ios/oblique_UpperJawScan.stl"]
    )
    np.testing.assert_array_equal(points[np.ravel(faces)], vertices)
