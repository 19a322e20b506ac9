"""Compare tiled neighbourhood operators with whole-volume references, using small tiles to exercise tile boundaries."""

from collections import Counter

import numpy as np
import pytest

from tests import brute_force
from tests.awkward import FLIPPED_AFFINE, OBLIQUE_AFFINE
from tests.builders import make_slab_rows, write_archive
from tests.compare import assert_rows_equal, run_sql
from voxarch.operators.boxes import boxes_to_slabs
from voxarch.operators.components import hard_tissue_components
from voxarch.operators.denoise import volume_denoise
from voxarch.operators.gaps import jaw_surface_deviation
from voxarch.operators.preview import volume_preview_render
from voxarch.operators.heatmaps import score_maps, voxel_scores
from voxarch.operators.reorient import reoriented_boxes
from voxarch.operators.resample import volume_resample
from voxarch.operators.surface import surface_patches, surface_summary
from voxarch.operators.tiles import TILE_VOXELS
from voxarch.plans import jaws, volumes
from voxarch.sources.tables import read_meshes, read_slabs


@pytest.fixture(
    params=[
        ("sample_archive", TILE_VOXELS),
        ("awkward_archive", 50),
        ("awkward_archive", 1),
    ],
    ids=str,
)
def tiling(request) -> tuple[str, int]:
    return request.getfixturevalue(request.param[0]), request.param[1]


@pytest.mark.parametrize(
    ("operator", "sql"),
    [
        (volume_denoise, volumes.VOLUME_DENOISE_SQL),
        (volume_preview_render, volumes.VOLUME_PREVIEW_RENDER_SQL),
    ],
    ids=["denoise", "preview"],
)
@pytest.mark.parametrize("tile_voxels", [1, 50])
def test_tile_size_does_not_change_the_result(
    spark, awkward_archive, operator, sql, tile_voxels
):
    assert_rows_equal(
        operator(read_slabs(spark, awkward_archive), tile_voxels),
        run_sql(sql, awkward_archive),
    )


def test_resampling(spark, tiling):
    data_dir, tile_voxels = tiling
    spacing = 1.5 if tile_voxels == 50 else 4.0
    expected = [
        (patient_id, *row)
        for patient_id, volume in brute_force.load_volumes(data_dir).items()
        if np.linalg.det(volume.affine) != 0
        for row in brute_force.resample_volume(volume, spacing)
    ]
    assert_rows_equal(
        volume_resample(read_slabs(spark, data_dir), spacing, tile_voxels), expected
    )


def expected_components(data_dir: str) -> list[tuple]:
    def get_neighbours(voxel):
        return [
            tuple(n + d * (a == axis) for a, n in enumerate(voxel))
            for axis in range(3)
            for d in (-1, 1)
        ]

    rows = []
    for patient_id, volume in brute_force.load_volumes(data_dir).items():
        for component in brute_force.find_connected_components(
            map(tuple, np.argwhere(volume.hard()).tolist()), get_neighbours
        ):
            component_id = np.ravel_multi_index(min(component), volume.values.shape)
            rows.append(
                (
                    patient_id,
                    component_id,
                    len(component),
                    *np.min(component, axis=0),
                    *np.max(component, axis=0),
                )
            )
    return rows


def test_components(spark, tiling):
    data_dir, tile_voxels = tiling
    assert_rows_equal(
        hard_tissue_components(read_slabs(spark, data_dir), tile_voxels),
        expected_components(data_dir),
    )


def test_component_spanning_many_tiles_is_merged(spark, tmp_path):
    zigzag_volume = np.zeros((1, 21, 21))
    zigzag_volume[0, ::2], zigzag_volume[0, 1::4, -1], zigzag_volume[0, 3::4, 0] = (
        1,
        1,
        1,
    )
    slabs = read_slabs(
        spark, write_archive(tmp_path, volume_slabs=make_slab_rows("p", zigzag_volume))
    )
    assert_rows_equal(
        hard_tissue_components(slabs, tile_voxels=4),
        [("p", 0, zigzag_volume.sum(), 0, 0, 0, 0, 20, 20)],
    )


def test_surface_points_are_unique_and_faces_reference_them(spark, tiling):
    data_dir, tile_voxels = tiling
    patches = surface_patches(read_slabs(spark, data_dir), tile_voxels)
    patch_rows = patches.toArrow().to_pylist()
    expected_points, expected_summaries = [], []
    for patient_id, volume in brute_force.load_volumes(data_dir).items():
        positions = brute_force.extract_surface_points(volume)
        expected_points += [
            (patient_id, point_id, *position)
            for point_id, position in positions.items()
        ]
        faces = [
            face
            for patch in patch_rows
            if patch["patient_id"] == patient_id
            for face in patch["faces"]
        ]
        a, b, c = np.reshape(
            [[positions[point_id] for point_id in face] for face in faces], (-1, 3, 3)
        ).swapaxes(0, 1)
        area = np.linalg.norm(np.cross(b - a, c - a), axis=1).sum() / 2
        if positions:
            expected_summaries.append(
                (
                    patient_id,
                    len(positions),
                    *np.mean(list(positions.values()), axis=0),
                    len(faces),
                    area,
                )
            )
    assert_rows_equal(
        patches.selectExpr("patient_id", "inline(points)"), expected_points
    )
    assert_rows_equal(surface_summary(patches), expected_summaries)


def test_jaw_surface_deviation(spark, tiling):
    data_dir, tile_voxels = tiling
    surfaces = {
        patient_id: brute_force.extract_surface_points(volume)
        for patient_id, volume in brute_force.load_volumes(data_dir).items()
    }
    poses = brute_force.load_poses(data_dir)
    expected = []
    for jaw_key, (points, _) in brute_force.load_meshes(data_dir).items():
        if surface := surfaces.get(jaw_key[0]):
            offsets = brute_force.apply_pose(points, poses[jaw_key])[
                :, None
            ] - np.array(list(surface.values()))
            distances = np.linalg.norm(offsets, axis=2).min(axis=1)
            expected.append(
                (
                    *jaw_key,
                    len(distances),
                    distances.mean(),
                    np.sqrt((distances**2).mean()),
                    distances.max(),
                    (distances <= 2).mean(),
                )
            )
    inputs = (
        read_meshes(spark, data_dir),
        jaws.latest_pose(spark, data_dir),
        read_slabs(spark, data_dir),
    )
    assert_rows_equal(
        jaw_surface_deviation(*inputs, tolerance=2.0, tile_voxels=tile_voxels), expected
    )


def extract_triangles(spark, tmp_path, volume, matrix, tile_voxels):
    slabs = read_slabs(
        spark, write_archive(tmp_path, volume_slabs=make_slab_rows("p", volume, matrix))
    )
    patches = surface_patches(slabs, tile_voxels).collect()
    positions = {
        point.point_id: point[1:] for patch in patches for point in patch.points
    }
    return [face for patch in patches for face in patch.faces], positions


def test_surface_of_random_noise_is_watertight(spark, tmp_path):
    """Random noise covers all 256 marching cubes cases, and zero padding closes the surface."""
    noise = np.pad(np.random.default_rng(0).random((16, 16, 16)), 1)
    faces, _ = extract_triangles(
        spark, tmp_path, noise, OBLIQUE_AFFINE, tile_voxels=500
    )
    edges = Counter((face[n], face[n - 1]) for face in faces for n in range(3))
    assert set(edges.values()) == {1}
    assert all((b, a) in edges for a, b in edges)


@pytest.mark.parametrize(
    "matrix",
    [OBLIQUE_AFFINE, FLIPPED_AFFINE @ np.diag([-1, 1, 1, 1])],
    ids=["right-handed", "mirrored"],
)
def test_triangles_face_outwards_and_enclose_the_tissue(spark, tmp_path, matrix):
    distance = np.linalg.norm(np.indices((21, 21, 21)) - 10, axis=0)
    faces, positions = extract_triangles(
        spark, tmp_path, np.clip(7.3 - distance, -2, 2), matrix, tile_voxels=1000
    )
    signed_volume = (
        sum(np.linalg.det([positions[point_id] for point_id in face]) for face in faces)
        / 6
    )
    assert signed_volume == pytest.approx(
        4 / 3 * np.pi * 7.3**3 * abs(np.linalg.det(matrix)), rel=0.02
    )


def test_reorientation_preserves_voxel_count_and_world_positions(spark, tiling):
    data_dir, slab_voxels = tiling
    slabs = read_slabs(spark, data_dir)
    boxes = reoriented_boxes(slabs)
    assert (
        boxes.selectExpr("sum(size(voxels))").first()
        == slabs.selectExpr("sum(array_size(voxels))").first()
    )

    original = brute_force.load_volumes(data_dir)
    reoriented = {}
    for box in boxes.collect():
        empty_volume = brute_force.Volume(
            np.ma.masked_all(box.shape), np.reshape(box.affine, (4, 4))
        )
        region = tuple(map(slice, box.corner, np.add(box.corner, box.size)))
        reoriented.setdefault(box.patient_id, empty_volume).values[region] = np.reshape(
            box.voxels, box.size, order="F"
        )
    index_mappings = (
        run_sql(volumes.VOLUME_REORIENT_SQL, data_dir).to_pandas().groupby("patient_id")
    )
    assert set(reoriented) == set(index_mappings.groups)
    for patient_id, voxels in index_mappings:
        old_indices = voxels[["i", "j", "k"]].to_numpy()
        new_indices = voxels[["new_i", "new_j", "new_k"]].to_numpy()
        np.testing.assert_array_equal(
            reoriented[patient_id].values[tuple(new_indices.T)].compressed(),
            voxels["intensity"],
        )
        np.testing.assert_allclose(
            reoriented[patient_id].world(new_indices),
            original[patient_id].world(old_indices),
            atol=1e-9,
        )

    n_slices = Counter()
    for slab in boxes_to_slabs(boxes, slab_voxels).collect():
        values = np.reshape(slab.voxels, (*slab.shape[:2], -1), order="F")
        expected = reoriented[slab.patient_id].values[
            :, :, slab.k_start : slab.k_start + values.shape[2]
        ]
        np.testing.assert_array_equal(values.ravel(), expected.compressed())
        n_slices[slab.patient_id] += values.shape[2]
    assert n_slices == Counter(
        {
            name: np.sum(~v.values.mask.any(axis=(0, 1)))
            for name, v in reoriented.items()
        }
    )


@pytest.mark.parametrize(("size", "stride"), [(5, 2), (3, 3)])
def test_custom_model_receives_complete_tiles_across_slab_and_block_boundaries(
    spark, tmp_path, size, stride
):
    volume = np.random.default_rng(0).random((6, 11, 9))
    volume[1, 2, 3], volume[:, :, 4:6] = np.inf, np.nan
    rows = [row for row in make_slab_rows("p", volume) if row[1] != 4]
    score_sums = np.zeros(volume.shape)
    n_tiles = np.zeros(volume.shape, int)
    finite = np.isfinite(volume)
    for corner in (
        np.argwhere(np.ones(volume[::stride, ::stride, ::stride].shape)) * stride
    ):
        tile = tuple(map(slice, corner, corner + size))
        score_sums[tile] += volume[tile].max(where=finite[tile], initial=0)
        n_tiles[tile] += 1

    slabs = read_slabs(spark, write_archive(tmp_path, volume_slabs=rows))
    maps = score_maps(
        slabs,
        lambda tiles: np.nanmax(tiles, axis=(1, 2, 3)),
        size,
        stride,
        block_voxels=100,
    )
    scores = zip(
        np.argwhere(finite).tolist(), n_tiles[finite], (score_sums / n_tiles)[finite]
    )
    expected = [("p", *index, n, score, score >= 0.97) for index, n, score in scores]
    assert_rows_equal(voxel_scores(maps, size, stride, 0.97), expected)
