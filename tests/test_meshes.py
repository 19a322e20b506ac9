"""Tests for rigid transforms, connected components, nearest-neighbour search and mesh export."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import (
    make_pose_edit_rows,
    make_mesh_row,
    make_slab_rows,
    write_archive,
)
from tests.compare import assert_rows_equal, run_sql
from voxarch.functions.affine import vector
from voxarch.functions.rigid import POSE_PARAMS, pose_affine, pose_parameters
from voxarch.operators.components import BLOCK_POINTS, mesh_components
from voxarch.operators.gaps import jaw_clearance
from voxarch.operators.graph import connected_components, label_nodes
from voxarch.operators.meshes import rotate_points
from voxarch.plans import alignment, jaws
from voxarch.sources import tables
from voxarch.sources.tables import read_meshes

POSES = st.tuples(*[st.floats(-100, 100)] * 3, *[st.floats(-400, 400)] * 3)


def test_pose_translates_then_rotates_in_xyz_order(spark, tmp_path):
    cases = {
        "shift first": ((1, 0, 0), {"tx": 1, "rz": 90}, (0, 2, 0)),
        "x before y": ((0, 1, 0), {"rx": 90, "ry": 90}, (1, 0, 0)),
        "all six": (
            (1, 2, 3),
            dict(zip(POSE_PARAMS, (10, 20, 30, 90, 90, 90))),
            (33, 22, -11),
        ),
        "no edits": ((1, 2, 3), {}, (1, 2, 3)),
    }
    data_dir = write_archive(
        tmp_path,
        jaw_meshes=[
            make_mesh_row(name, "lower", [point])
            for name, (point, _, _) in cases.items()
        ],
        pose_edits=make_pose_edit_rows(
            {(name, "lower"): pose for name, (_, pose, _) in cases.items()}
        ),
    )
    expected = [
        (name, "lower", 0, *posed_point) for name, (_, _, posed_point) in cases.items()
    ]
    assert_rows_equal(jaws.apply_jaw_poses(spark, data_dir), expected)


def test_rotate_points_rotates_about_z_and_rejects_invalid_axis(spark):
    points_df = spark.createDataFrame(
        [(1.0, 2.0, 3.0, 90)], "x double, y double, z double, angle int"
    )
    assert_rows_equal(rotate_points(points_df, "z", F.col("angle")), [(-2, 1, 3, 90)])
    with pytest.raises(ValueError, match="axis"):
        rotate_points(points_df, "w", 90)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(POSES, min_size=1, max_size=30))
@example([(1.0, 2.0, 3.0, 20.0, 90.0, 50.0), (1.0, 2.0, 3.0, 20.0, -90.0, 50.0)])
def test_pose_round_trips_through_affine(spark, poses):
    poses_df = spark.createDataFrame(poses, list(POSE_PARAMS))
    affines_df = poses_df.select(
        pose_affine(vector(*POSE_PARAMS[:3]), vector(*POSE_PARAMS[3:])).alias("pose")
    )
    reference_points = np.vstack([np.zeros(3), np.eye(3)])
    for pose, recovered in zip(
        poses, affines_df.select(*pose_parameters(F.col("pose"))).collect(), strict=True
    ):
        expected = brute_force.apply_pose(
            reference_points, dict(zip(POSE_PARAMS, pose))
        )
        np.testing.assert_allclose(
            brute_force.apply_pose(reference_points, recovered.asDict()),
            expected,
            atol=1e-9,
        )


def brute_force_component_ids(edges) -> dict[int, int]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    return {
        node: min(component)
        for component in brute_force.find_connected_components(
            neighbours, neighbours.get
        )
        for node in component
    }


@settings(database=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_label_nodes_matches_brute_force(edges):
    expected = brute_force_component_ids(edges)
    labels = label_nodes(30, *np.array(edges, int).reshape(-1, 2).T)
    assert labels.tolist() == [expected.get(node, node) for node in range(30)]


@pytest.mark.parametrize(
    "task_edges", [0, 200, 1000], ids=["by joins", "both ways", "in tasks"]
)
def test_connected_components_on_path_star_and_random_graphs(spark, task_edges):
    rng = np.random.default_rng(0)
    shuffled_nodes = rng.permutation(300).tolist()
    graphs = {
        "chain": list(zip(shuffled_nodes, shuffled_nodes[1:])),
        "hub": [(150, node) for node in range(300)],
        "random": rng.integers(0, 300, (160, 2)).tolist(),
    }
    edges_df = spark.createDataFrame(
        [(g, *edge) for g, edges in graphs.items() for edge in edges],
        ["g", "node", "other"],
    )
    expected = [
        (g, node, root)
        for g, edges in graphs.items()
        for node, root in brute_force_component_ids(edges).items()
        if node != root
    ]
    assert_rows_equal(connected_components(edges_df, ["g"], task_edges), expected)


@pytest.mark.parametrize(
    ("source", "block_points"),
    [("sample_archive", BLOCK_POINTS), ("awkward_archive", 4)],
)
def test_mesh_components(spark, request, source, block_points):
    data_dir = request.getfixturevalue(source)
    expected = []
    for jaw_key, (points, faces) in brute_force.load_meshes(data_dir).items():
        edges = [(n, n) for n in range(len(points))] + [
            (face[0], vertex) for face in faces for vertex in face
        ]
        roots = brute_force_component_ids(edges)
        component_ids, sizes = np.unique(list(roots.values()), return_counts=True)
        for root, size in zip(component_ids.tolist(), sizes):
            n_faces = sum(roots[face[0]] == root for face in faces)
            expected.append(
                (
                    *jaw_key,
                    root,
                    size,
                    n_faces,
                    bool(root == component_ids[sizes.argmax()]),
                )
            )
    assert_rows_equal(
        mesh_components(read_meshes(spark, data_dir), block_points), expected
    )


@pytest.mark.parametrize(("block_points", "fanout"), [(3, 4), (16, 64)])
def test_jaw_clearance_is_exact_across_blocks_with_ties_and_outliers(
    spark, tmp_path, block_points, fanout
):
    rng = np.random.default_rng(1)
    lattice = rng.integers(0, 5, (150, 3))
    data_dir = write_archive(
        tmp_path,
        jaw_meshes=[
            make_mesh_row("ties", "upper", lattice),
            make_mesh_row("ties", "lower", lattice[:60] + 0.5),
            make_mesh_row(
                "near tie",
                "upper",
                [(1 + 5e-9, 0, 0), (0, 1 + 5e-10, 0), (0, 0, 1), *lattice[:20] + 9],
            ),
            make_mesh_row("near tie", "lower", [(0, 0, 0)]),
            make_mesh_row("far", "upper", rng.normal(0, 10, (200, 3))),
            make_mesh_row(
                "far",
                "lower",
                rng.normal(0, 10, (80, 3)) * rng.choice([1, 1000], (80, 1)),
            ),
            make_mesh_row("alone", "lower", lattice),
        ],
        pose_edits=make_pose_edit_rows({("far", "upper"): {"tx": 5, "ry": 33}}),
    )
    clearance_df = jaw_clearance(
        read_meshes(spark, data_dir),
        jaws.latest_pose(spark, data_dir),
        block_points,
        fanout,
    )
    assert_rows_equal(clearance_df, run_sql(jaws.JAW_CLEARANCE_SQL, data_dir))


def test_export_writes_all_posed_triangles_in_order(spark, awkward_archive, tmp_path):
    for _ in range(2):
        jaws.posed_mesh_export(spark, awkward_archive, str(tmp_path))
    poses = brute_force.load_poses(awkward_archive)
    meshes = {
        jaw_key: mesh
        for jaw_key, mesh in brute_force.load_meshes(awkward_archive).items()
        if mesh[1]
    }
    assert {path.name for path in tmp_path.iterdir()} == {
        f"{patient_id}_{jaw}.stl" for patient_id, jaw in meshes
    }
    for (patient_id, jaw), (points, faces) in meshes.items():
        vertices = brute_force.read_stl(
            (tmp_path / f"{patient_id}_{jaw}.stl").read_bytes()
        )
        expected = brute_force.apply_pose(points, poses[patient_id, jaw])[
            np.ravel(faces)
        ]
        np.testing.assert_allclose(vertices, expected, atol=1e-5)


def test_contours_are_complete_when_slice_passes_through_vertices(spark, tmp_path):
    octahedron = [(2, 0, 2), (0, 2, 2), (-2, 0, 2), (0, -2, 2), (0, 0, 0), (0, 0, 4)]
    faces = [(n, (n + 1) % 4, apex) for n in range(4) for apex in (4, 5)]
    data_dir = write_archive(
        tmp_path,
        jaw_meshes=[make_mesh_row("p", "lower", octahedron, faces)],
        volume_slabs=make_slab_rows("p", np.zeros((1, 1, 3))),
        pose_edits=[],
    )
    perimeter = F.sum(
        F.hypot(F.col("end_i") - F.col("start_i"), F.col("end_j") - F.col("start_j"))
    )
    contours_df = (
        alignment.jaw_slice_contours(spark, data_dir)
        .groupBy("k")
        .agg(F.count("*"), perimeter)
    )
    assert_rows_equal(contours_df, [(k, 4, 4 * k * 2**0.5) for k in range(3)])


@pytest.mark.parametrize(
    "wide_scan_bytes", [0, 1 << 40], ids=["large table", "small table"]
)
def test_mesh_quality_report_handles_malformed_and_duplicate_meshes(
    spark, tmp_path, monkeypatch, wide_scan_bytes
):
    monkeypatch.setattr(tables, "WIDE_SCAN_BYTES_PER_CORE", wide_scan_bytes)
    points = [
        dict(zip("xyz", point))
        for point in [(0, 0, 0), (2, 0, 0), (0, 1, 0), (0, 0, 1), (0, -1, 0)]
    ]
    cases = {
        ("fan", "lower"): (
            points,
            [[0, 1, 2], [1, 0, 3], [4, 0, 1]],
            (5, 3, 0, 0, 3.0, 6, 1),
        ),
        ("fan", "upper"): (points, [[0, 1, 2], [1, 0, 3]], (5, 2, 1, 0, 2.0, 4, 0)),
        ("five times", "lower"): (points, [[0, 1, 2]] * 5, (5, 5, 2, 0, 5.0, 0, 3)),
        ("collapsed", "lower"): (
            points,
            [[0, 0, 1], [1, 9, 9], [0, 1, 0]],
            (5, 3, 2, 3, 0.0, 0, 0),
        ),
        ("null corner", "lower"): (
            points,
            [[0, 1, 2], [0, None, 1]],
            (5, 2, 1, 1, 1.0, 3, 0),
        ),
        ("null triangle", "lower"): (
            points,
            [None, [0, 1, 2]],
            (5, 2, 5, 1, 1.0, 3, 0),
        ),
        ("four corners", "lower"): (points, [[0, 1, 2, 3]], (5, 1, 1, 0, 1.0, 3, 0)),
        ("null point", "lower"): (
            [*points, None],
            [[0, 1, 2], [0, 1, 5]],
            (6, 2, 2, 0, 1.0, 4, 0),
        ),
        ("NaN point", "lower"): (
            [*points, dict.fromkeys("xyz", np.nan)],
            [[0, 1, 5]],
            (6, 1, 3, 0, 0.0, 3, 0),
        ),
        ("null faces", "lower"): (points, None, (5, 0, 5, 0, 0.0, 0, 0)),
        ("empty", "lower"): ([], [], (0, 0, 0, 0, 0.0, 0, 0)),
        ("null points", "lower"): (None, [[0, 1, 2]], None),
        (None, "lower"): (points, [[0, 1, 2]], (5, 1, 2, 1, 0.0, 0, 0)),
        ("no jaw", None): (points, [[0, 1, 2]], (5, 1, 2, 1, 0.0, 0, 0)),
    }
    data_dir = write_archive(
        tmp_path, jaw_meshes=[(*key, *case[:2]) for key, case in cases.items()] * 2
    )
    assert_rows_equal(
        jaws.mesh_quality_report(spark, data_dir),
        [(*key, *row) for key, (*_, row) in cases.items() if row],
    )
