"""A small archive of edge cases. All data, including the corrupt files, is synthetic."""

import itertools
import random
from math import inf, nan

import numpy as np

from tests.builders import (
    affine,
    make_ascii_stl,
    at,
    make_binary_stl,
    make_dicom,
    make_file_rows,
    make_mesh_row,
    make_nifti,
    make_slab_rows,
)

OBLIQUE_AFFINE = affine(
    [[2.9, -0.7, 0.3], [0.8, 3.1, -0.4], [-0.2, 0.5, 2.3]], (-7.3, 2.2, 0.9)
)
ROTATED_AFFINE = affine([[0, 0, -2], [3, 0, 0], [0, -4, 0]], (8, -6, 12))
FLIPPED_AFFINE = affine(np.diag([-2, 4, -2]), (4, -8, 6))
SINGULAR_AFFINE = affine(np.diag([1, 2, 0]))
SHEARED_AFFINE = affine([[3, 2.5, 0], [0, 2, 0], [0, 0, 3]])


def build_edge_case_tables() -> dict[str, list[tuple]]:
    table_builders = (
        raw_images,
        stage_lines,
        run_log,
        study_files,
        volume_slabs,
        jaw_meshes,
        pose_edits,
    )
    table_builders += (
        patients,
        voxel_labels,
        object_listing,
        path_manifest,
        model_weights,
    )
    return {builder.__name__: builder() for builder in table_builders}


def raw_images() -> list[tuple]:
    return make_file_rows(
        {
            "f0": b"plain",
            "f1": None,
            "f2": b"",
            "a+b %20.dcm": "straße 牙\r\n\n".encode(),
            "two.dcm.dcm": b"\n",
            "UPPER.DCM": b"shouting",
            "latin.dcm": b"caf\xe9",
            "_hidden.dcm": b"x",
            "week=12/deep/掃描.dcm": bytes(range(256)),
            "_staging/x.dcm": b"x",
            "s1.dcm": make_dicom(instance=b"1 "),
            "s2.dcm": make_dicom(instance=b"4 "),
            "cut.dcm": make_dicom()[:-3],
        }
    )


def stage_lines() -> list[tuple]:
    valid_line = (
        '{"file_path":"a","processed_info":"\\u7259 \\"x\\"","status":"SUCCESS"}'
    )
    lines = [
        valid_line,
        valid_line,
        f" \t{valid_line} ",
        valid_line[:-1],
        valid_line + valid_line,
        f"{valid_line},{valid_line}",
        valid_line + " junk",
        valid_line + "]",
        f"[{valid_line}]",
        valid_line.replace('"status"', "'status'"),
        '{"status":"SUCCESS"}',
        '{"status":"SUCCESS","file_path":null,"processed_info":"","_seal":"x","other":[1,{"status":"no"}]}',
        '{"worker":{"status":"SUCCESS"},"file_path":"b"}',
        '{"file_path":"b","status":"success"}',
        '{"file_path":"b","status":"FAILED","error_message":"a\\nb"}',
        "{}",
        "null",
        '"text"',
        "17",
        "",
        " \t",
    ]
    return [
        (line_id, f"records-{line_id % 2}.json", line)
        for line_id, line in enumerate(lines)
    ]


def run_log() -> list[tuple]:
    choice = random.Random(1).choice
    rows = []
    for run_id, stage, path in itertools.product(
        range(40), ("preprocess", "inference"), ("f0", "f1", "f2", "")
    ):
        status = choice(["SUCCESS", "SUCCESS", "FAILED", "FAILED", "failed", None])
        message = choice(
            [
                None,
                "",
                "timed out after 12 ms",
                "timed out after 7 ms\nat line 3",
                "code ٣\r\n",
            ]
        )
        minute = (
            choice([0, 59.99, 60, 100, 100, 125, 150, 180, 1440 * 29, 1440 * 30])
            if path != "f0"
            else run_id
        )
        rows += [
            (
                run_id,
                stage,
                path,
                status,
                message,
                at(minute),
                at(choice(range(50_000))),
            )
        ] * choice([0, 1, 1, 2])
    return rows + rows[:1] * 150


def study_files() -> list[tuple]:
    volume = np.arange(24.0).reshape(2, 3, 4) * 200 - 1100
    volume_with_nan = np.where(volume == 100, nan, volume)
    triangles = [
        [(0, 0, 0), (1, 0, 0), (0, 2, 0.5)],
        [(1, 0, 0), (-0.0, 2, 0.5), (3, 3, 3)],
    ]
    studies = {
        "oblique": (
            make_nifti(volume, "i2", order=">", sform=OBLIQUE_AFFINE),
            make_binary_stl(triangles),
            make_ascii_stl(triangles),
        ),
        "speckled": (
            make_nifti(volume_with_nan, qform=(0.1, 0.2, 0.3, 4, 5, 6)),
            make_binary_stl([]),
            make_ascii_stl(triangles, "\r\n"),
        ),
        "void": (
            make_nifti(volume * nan, pixdim=(1, 2, 3, 4)),
            make_binary_stl(triangles, b"solid"),
            make_ascii_stl([]),
        ),
        "cut": (
            make_nifti(volume)[:-5],
            make_binary_stl(triangles),
            make_binary_stl(triangles),
        ),
        "unfetched": (
            make_nifti(volume, scale=(0.5, -3)),
            None,
            make_binary_stl(triangles)[:-1],
        ),
    }
    contents = {
        "loose.nii.gz": None,
        "notes/readme.txt": b"hello",
        "part/part_ios/part_lowerjawscan.stl": b"",
    }
    for name, (cbct, lower, upper) in studies.items():
        contents[f"{name}/{name}_cbct/{name}_cbct.nii.gz"] = cbct
        contents[f"{name}/{name}_ios/{name}_LowerJawScan.stl"] = lower
        contents[f"{name}/{name}_ios/{name}_UpperJawScan.stl"] = upper
    return make_file_rows(contents)


def volume_slabs() -> list[tuple]:
    rng = np.random.default_rng(2)

    def make_random_volume(*shape: int) -> np.ndarray:
        return rng.integers(-16, 32, shape) * 64.0

    non_finite = make_random_volume(5, 7, 9)
    (
        non_finite[0, 0, 0],
        non_finite[2, 3, 1],
        non_finite[4, 6, 8],
        non_finite[:, :, 7],
    ) = (nan, inf, -inf, 40)
    first_slab, _, slab_to_nullify, *other_slabs = make_slab_rows(
        "turned", non_finite, ROTATED_AFFINE
    )
    rows = [first_slab, (*slab_to_nullify[:-1], None), *other_slabs, *[first_slab] * 12]
    rows += make_slab_rows("oblique", make_random_volume(6, 8, 7), OBLIQUE_AFFINE, 3)
    rows += make_slab_rows("flipped", make_random_volume(4, 5, 7), FLIPPED_AFFINE, 1)[
        :4
    ]
    rows += make_slab_rows("singular", make_random_volume(3, 3, 3), SINGULAR_AFFINE)
    rows += make_slab_rows("sheared", make_random_volume(4, 4, 1), SHEARED_AFFINE)
    rows += make_slab_rows(
        "constant", np.full((3, 4, 5), 1000.1), affine(np.diag([3, 3, 3]))
    )
    rows += make_slab_rows("void", np.full((2, 2, 2), nan))
    rows += make_slab_rows("dot", np.full((1, 1, 1), -0.5))
    return rows + [
        ("gone", 2, [3, 3, 4], affine(np.diag([4, 4, 4])).ravel().tolist(), None)
    ]


def jaw_meshes() -> list[tuple]:
    rng = np.random.default_rng(3)
    square = [(0, 0, 0), (2, 0, 0), (0, 2, 0), (2, 2, 0), (0, 0, 0), (1, 1, 9)]
    rows = [
        make_mesh_row(
            patient_id, jaw, rng.uniform(-4, 12, (40, 3)), rng.integers(0, 40, (18, 3))
        )
        for patient_id in ("oblique", "turned", "singular", "gone", "stranger")
        for jaw in ("lower", "upper")
    ]
    return [
        *rows,
        *rows[:1] * 8,
        make_mesh_row(
            "flipped",
            "upper",
            square,
            [(0, 1, 2), (0, 1, 2), (1, 3, 2), (3, 3, 5), (2, 3, 1)],
        ),
        make_mesh_row(
            "flipped", "lower", [(1, 1, 1), (0, 0, -1), (1, -2, 5), (900, 0, 0)]
        ),
        make_mesh_row("constant", "lower", square[:1], []),
        make_mesh_row("constant", "upper", [], []),
        make_mesh_row("void", "upper", None, [(0, 1, 2)]),
    ]


def pose_edits() -> list[tuple]:
    rng = random.Random(4)
    choice = rng.choice
    rows = []
    for edit_id in rng.sample(range(1000), 400):
        patient_id = choice(
            ["oblique", "oblique", "turned", "speckled", " turned", None]
        )
        jaw = choice(["lower", "lower", "upper", "upper", "Lower", None])
        param = choice(["tx", "ty", "tz", "rx", "ry", "rz", "TX", None])
        value = choice([rng.uniform(-3, 3)] * 8 + [nan, inf, None])
        minute = choice([0, 30, 60, 90.001, 119, 150, 179.5, 240, 3000])
        rows += [
            (
                edit_id,
                patient_id,
                jaw,
                param,
                value,
                at(minute),
                at(choice(range(9000))),
            )
        ] * choice([1, 1, 2])
    return rows + [(1000, "stranger", "upper", "ry", 450.0, at(5), at(5))] * 200


def patients() -> list[tuple]:
    return [
        ("oblique", "north", "a_b", "", True),
        ("turned", "north", "a_b", "病例 1/", False),
        ("flipped", None, "b", "studies", None),
        ("constant", "", "b", "studies", False),
        ("Dot", "south", "b", "old", None),
        ("dot", "south", "b", "studies", None),
    ]


def voxel_labels() -> list[tuple]:
    return [
        (1, "oblique", 1, 2, 3, "air"),
        (2, "oblique", 1, 2, 3, "bone"),
        (3, "oblique", 1, 2, 3, "unsure"),
        (4, "oblique", 0, 0, 3, "soft"),
        (5, "oblique", 6, 0, 3, "tooth"),
        (6, "oblique", -1, 1, 3, "tooth"),
        (7, "turned", 0, 0, 0, "tooth"),
        (8, "turned", 1, 1, 4, "tooth"),
        (9, "turned", 4, 6, 1, "tooth"),
        (10, "turned", 2, 2, 1, None),
        (11, "stranger", 0, 0, 0, "air"),
    ]


def object_listing() -> list[tuple]:
    scan_key = "oblique/oblique_ios/oblique_LowerJawScan.stl"
    return [
        ("a_b", "oblique/oblique_cbct/oblique_cbct.nii.gz", 0, at(130)),
        ("a_b", "oblique/oblique_ios/oblique_UpperJawScan.stl", None, at(9)),
        *[
            ("a_b", scan_key, size, at(minute))
            for size, minute in ((99, 1), (None, 7), (5, 7), (5, 7), (4, 7))
        ],
        ("b", scan_key, 1, at(0)),
        ("a_b", "病例 1/turned/turned_cbct/turned_cbct.nii.gz", 3, at(2)),
        ("a_b", "病例 1/turned/turned_ios/TURNED_lowerjawscan.STL", 3, at(2)),
        ("b", "dot_cbct.nii.gz", 3, at(2)),
        ("b", "nobody.stl", 3, at(2)),
        ("b", "a/bc/x", 1, at(3)),
        ("b", "marker/", 0, at(3)),
        ("b", "/rooted//x y", 2, at(4)),
    ]


def path_manifest() -> list[tuple]:
    keys = [
        "",
        "/",
        "/a",
        "/a/",
        "/a/b",
        "/a/b/",
        "///a/bc/x?v=1#f",
        "/a/bc/xy",
        "/marker/",
        "/rooted",
        "/a%2Fbc",
    ]
    uris = [f"s3://b{key}" for key in keys] + [
        "//a_b/病例 1",
        "s3://none/",
        "file:/a/b",
        "s3:///a",
        "1x://b/a",
        "",
        None,
    ]
    checks = itertools.product(uris, (True, False, None))
    return [
        (
            check_id,
            {True: "files", False: uri and uri[:4], None: None}[is_file],
            uri,
            is_file,
        )
        for check_id, (uri, is_file) in enumerate(checks)
    ]


def model_weights() -> list[tuple]:
    rng = np.random.default_rng(5)
    input_kinds = {9: "bytes", 2: "voxels", 4: "bytes", 11: "voxels", 7: "bytes"}
    return [
        (model_id, kind, -0.2, rng.normal(0, 3, 16).tolist(), 0.5)
        for model_id, kind in input_kinds.items()
    ]
