"""Test that segmentation derives tooth counts from the tissue, using phantoms not based on average crown widths."""

import tracemalloc
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.builders import (
    affine,
    make_pose_edit_rows,
    make_mesh_row,
    read_rows,
    make_slab_rows,
    write_archive,
)
from voxarch.learning import arches
from voxarch.learning.teeth import segment_teeth
from voxarch.learning.tissues import IntensityBands
from voxarch.plans import jaws, models
from voxarch.sources.tables import read_table

GRID_AFFINE = affine(np.diag([-0.5, 0.5, 2]), (32, -2, -11))
SHAPE = (129, 96, 12)
TEETH_PER_QUADRANT = {"five": 5, "seven": 7, "eight": 8}


def make_ground_truth_labels(
    teeth_per_quadrant: int, gap_mm: float = 1.4
) -> np.ndarray:
    """Build a label volume of two semi-elliptical arches, splitting each quadrant into teeth of similar length."""
    rng = np.random.default_rng(teeth_per_quadrant)
    labels = np.zeros(SHAPE, int)
    index = np.indices(SHAPE).reshape(3, -1).T
    x, y, z = brute_force.Volume(labels, GRID_AFFINE).world(index).T
    angles = np.linspace(0, np.pi / 2, 300)
    curve = np.column_stack([27 * np.sin(angles), 40 * np.cos(angles)])
    arc_lengths = np.append(0, np.linalg.norm(np.diff(curve, axis=0), axis=1).cumsum())
    distances = np.hypot(
        np.abs(x[:: SHAPE[2], None]) - curve[:, 0], y[:: SHAPE[2], None] - curve[:, 1]
    )
    arc_position = arc_lengths[distances.argmin(axis=1)].repeat(SHAPE[2])
    on_arch = (distances.min(axis=1) < 3.5).repeat(SHAPE[2])
    for quadrant, x_sign, z_sign in (
        (10, 1, 1),
        (20, -1, 1),
        (30, -1, -1),
        (40, 1, -1),
    ):
        boundaries = np.linspace(0, arc_lengths[-1], teeth_per_quadrant + 1)
        boundaries[1:-1] += rng.uniform(-0.6, 0.6, teeth_per_quadrant - 1)
        for tooth_number, (start, end) in enumerate(
            zip(boundaries, boundaries[1:]), quadrant + 1
        ):
            tooth_mask = (
                on_arch
                & (x_sign * x >= 0)
                & (z_sign * z > 2)
                & (arc_position >= start + gap_mm / 2)
                & (arc_position < end - gap_mm / 2)
            )
            labels[tuple(index[tooth_mask].T)] = tooth_number
    return labels


def make_scan_points(z_sign: int, shift: float = 0) -> list[tuple]:
    angles = np.linspace(-np.pi / 2, np.pi / 2, 200)
    return [
        (27 * np.sin(a) + shift, 40 * np.cos(a), z_sign * height)
        for a in angles
        for height in (3, 7, 11)
    ]


@pytest.fixture(scope="module")
def truths() -> dict[str, np.ndarray]:
    labels = {
        name: make_ground_truth_labels(count)
        for name, count in TEETH_PER_QUADRANT.items()
    }
    base_labels = labels["seven"]
    return labels | {
        "repaired": base_labels * (base_labels != 36),
        "one jaw": base_labels * (base_labels > 30),
        "toothless": 0 * base_labels,
    }


@pytest.fixture(scope="module")
def outcome(spark, truths, tmp_path_factory) -> tuple[dict[str, list], str]:
    """Run tooth segmentation and return the report rows by phantom and the label output directory.

    ``repaired`` has a missing tooth 36, a metal tooth 14, a high-intensity noise voxel and swapped upper and
    lower scans. One scan needs its pose applied to align with the volume, and the other has no pose edits.
    """
    volumes = {name: np.where(labels > 0, 1650.0, 0) for name, labels in truths.items()}
    volumes["band"] = np.where(make_ground_truth_labels(1, gap_mm=0) > 0, 1650.0, 0)
    volumes["repaired"][truths["repaired"] == 14] = volumes["repaired"][64, 20, 9] = (
        3000
    )
    rng = np.random.default_rng(0)
    training_volume = volumes.pop("seven")
    base_dir = tmp_path_factory.mktemp("phantoms")
    labeled_voxels = np.vstack(
        [
            rng.choice(np.argwhere(training_volume == intensity), 40)
            for intensity in (0, 1650)
        ]
    ).tolist()
    data_dir = write_archive(
        base_dir,
        volume_slabs=make_slab_rows("seven", training_volume, GRID_AFFINE)
        + make_slab_rows("five", np.zeros((2, 2, 2))),
        tooth_slabs=[
            row
            for name, values in volumes.items()
            for row in make_slab_rows(name, values, GRID_AFFINE)
        ],
        jaw_meshes=[
            make_mesh_row("repaired", "lower", make_scan_points(1, shift=-30)),
            make_mesh_row("repaired", "upper", make_scan_points(-1)),
            make_mesh_row("scan only", "upper", make_scan_points(1)),
        ],
        pose_edits=make_pose_edit_rows({("repaired", "lower"): {"tx": 30}}),
        voxel_labels=[
            (n, "seven", *voxel, "tooth" if training_volume[*voxel] else "soft")
            for n, voxel in enumerate(labeled_voxels)
        ],
    )
    rows = sorted(
        models.tooth_segmentation(spark, data_dir, str(base_dir / "out")).collect(),
        key=lambda row: row[0],
    )
    return {
        name: list(group) for name, group in groupby(rows, key=lambda row: row[0])
    }, str(base_dir / "out")


@pytest.mark.parametrize("name", [*TEETH_PER_QUADRANT, "repaired", "one jaw"])
def test_separated_teeth_are_counted_and_numbered(truths, outcome, name):
    teeth = [row for row in outcome[0][name] if row.status == "FOUND"]
    assert (
        sorted(tooth.tooth_number for tooth in teeth)
        == np.unique(truths[name])[1:].tolist()
    )
    for tooth in teeth:
        voxel_indices = np.argwhere(truths[name] == tooth.tooth_number)
        centroid = (
            brute_force.Volume(truths[name], GRID_AFFINE)
            .world(voxel_indices)
            .mean(axis=0)
        )
        assert np.linalg.norm((tooth.cx, tooth.cy, tooth.cz) - centroid) < 0.3
        assert (
            tooth.jaw == ("upper" if tooth.tooth_number < 30 else "lower")
            and not tooth.guessed_border
        )


def test_teeth_without_gaps_are_flagged_with_guessed_border(outcome):
    assert {
        row.guessed_border for row in outcome[0]["band"] if row.status == "FOUND"
    } == {True}


def test_reports_empty_jaw_reasons_and_unnumbered_voxels(outcome):
    rows = outcome[0]
    reasons = {
        name: {row.jaw: row.status for row in phantom_rows if not row.n_voxels}
        for name, phantom_rows in rows.items()
    }
    assert reasons["toothless"] == {
        "lower": "NO_TOOTH_TISSUE",
        "upper": "NO_TOOTH_TISSUE",
    }
    assert reasons["scan only"] == {"lower": "NO_VOLUME", "upper": "NO_VOLUME"}
    assert reasons["one jaw"] == {"upper": "NO_TOOTH_TISSUE"}
    assert [
        row.jaw
        for row in rows["repaired"]
        if row.status == "UNNUMBERED" and row.metal_share
    ] == ["upper"]


def test_writes_tooth_labels_for_voxels_and_scan_points(truths, outcome):
    rows, output_dir = outcome
    teeth = [row for row in rows["repaired"] if row.status == "FOUND"]
    ground_truth = truths["repaired"]
    assert [tooth.tooth_number for tooth in teeth if tooth.metal_share > 0.5] == [14]
    assert max(tooth.scan_offset for tooth in teeth) < 1.5

    voxels = pq.read_table(
        f"{output_dir}/voxel_labels", filters=[("patient_id", "=", "repaired")]
    ).to_pylist()
    assert len(voxels) == np.count_nonzero(ground_truth) + 1
    assert (
        np.mean(
            [
                ground_truth[row["i"], row["j"], row["k"]] == row["tooth_number"]
                for row in voxels
            ]
        )
        >= 0.99
    )

    lower_arch = pq.read_table(
        f"{output_dir}/point_labels", filters=[("filed_as", "=", "upper")]
    ).sort_by("point_id")
    assert [
        number
        for number, _ in groupby(lower_arch["tooth_number"].drop_null().to_pylist())
    ] == [
        *(37, 35, 34, 33, 32, 31),
        *(41, 42, 43, 44, 45, 46, 47),
    ]


def test_tooth_numbers_match_held_out_annotations(spark, sample_archive, tmp_path):
    report = models.tooth_segmentation(spark, sample_archive, str(tmp_path)).collect()
    patients = {
        row["patient_id"]
        for name in ("volume_slabs", "jaw_meshes")
        for row in read_rows(sample_archive, name)
    }
    assert Counter(
        patient for patient, _ in {row[:2] for row in report}
    ) == dict.fromkeys(patients, 2)

    annotations = pq.read_table(
        f"{sample_archive}/tooth_marks.parquet", filters=[("tooth", ">", 0)]
    )
    joined_rows = annotations.join(
        pq.read_table(tmp_path / "voxel_labels"), ["patient_id", "i", "j", "k"]
    ).to_pylist()
    assert np.mean([row["tooth"] == row["tooth_number"] for row in joined_rows]) >= 0.85


def test_segmentation_limits_batch_size_and_preserves_session_config(spark, tmp_path):
    class WatchedBands(IntensityBands):
        def holds(self, tissue: str, values: np.ndarray) -> np.ndarray:
            if values.nbytes > 4 << 20:
                raise MemoryError(f"{values.nbytes} bytes at once")
            return IntensityBands.holds(self, tissue, values)

    volume = np.zeros((128, 128, 96))
    volume[60:64, 60:64] = 1650
    tables = {
        "volume_slabs": make_slab_rows("p", volume, depth=4),
        "jaw_meshes": [],
        "pose_edits": make_pose_edit_rows({}),
    }
    data_dir = write_archive(tmp_path, **tables)
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    slabs, meshes = (
        read_table(spark, data_dir, name) for name in ("volume_slabs", "jaw_meshes")
    )
    segmentation = segment_teeth(
        slabs,
        meshes,
        jaws.latest_pose(spark, data_dir),
        WatchedBands([1200], ["air", "tooth"]),
    )
    assert segmentation.voxels.count() == np.count_nonzero(volume)
    assert spark.conf.get(conf_key, None) is None


def test_chunked_point_cloud_fit_limits_memory_and_matches_unchunked_fit(monkeypatch):
    xyz = np.random.default_rng(0).uniform(-30, 30, (60_000, 3))
    xyz[:, 2] += 3 * np.sign(xyz[:, 2]) + 0.08 * xyz[:, 0]
    weights = np.ones(len(xyz))
    tracemalloc.start()
    plane = arches.fit_bite_plane(xyz, weights, 0.5, 0)
    arch = arches.fit_arch(xyz, weights)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 64 << 20
    np.testing.assert_allclose(plane[:2], (0.08, 0), atol=0.02)

    monkeypatch.setattr(arches, "_PAIRS_PER_STEP", 1 << 30)
    np.testing.assert_allclose(
        plane, arches.fit_bite_plane(xyz, weights, 0.5, 0), atol=1e-9
    )
    np.testing.assert_allclose(arch, arches.fit_arch(xyz, weights), atol=1e-9)
