"""Brute-force reference implementations of logic that is hard to express in SQL. Volumes and meshes are held in memory."""

import gzip
import itertools
import math
import struct
import zlib
from collections import defaultdict
from typing import NamedTuple

import numpy as np

from tests.builders import NIFTI_DATATYPE_CODES, read_rows


class Volume(NamedTuple):
    values: np.ndarray
    affine: np.ndarray

    def world(self, index) -> np.ndarray:
        return np.asarray(index) @ self.affine[:3, :3].T + self.affine[:3, 3]

    def finite(self) -> np.ndarray:
        return self.values[np.isfinite(self.values)]

    def threshold(self) -> float:
        return (
            (self.finite().min() + self.finite().max()) / 2
            if self.finite().size
            else math.inf
        )

    def hard(self) -> np.ndarray:
        return np.isfinite(self.values) & (self.values > self.threshold())


def assemble_volumes(slabs: list[dict]) -> dict[str, Volume]:
    """Assemble slabs into one volume per patient, filling missing voxels with NaN."""
    volumes = {}
    for slab in slabs:
        empty_volume = Volume(
            np.full(slab["shape"], np.nan), np.reshape(slab["affine"], (4, 4))
        )
        values = volumes.setdefault(slab["patient_id"], empty_volume).values
        if slab["voxels"]:
            block = np.reshape(slab["voxels"], (*slab["shape"][:2], -1), order="F")
            values[:, :, slab["k_start"] : slab["k_start"] + block.shape[2]] = block
    return volumes


def load_volumes(data_dir: str) -> dict[str, Volume]:
    return assemble_volumes(read_rows(data_dir, "volume_slabs"))


def load_site_values(data_dir: str) -> dict[str | None, np.ndarray]:
    site_by_patient = {
        row["patient_id"]: row["site"] for row in read_rows(data_dir, "patients")
    }
    values_by_site = defaultdict(list)
    for patient_id, volume in load_volumes(data_dir).items():
        values_by_site[site_by_patient.get(patient_id)].extend(volume.finite())
    return {site: np.array(values) for site, values in values_by_site.items() if values}


def load_meshes(data_dir: str) -> dict[tuple[str, str], tuple[np.ndarray, list]]:
    return {
        (row["patient_id"], row["jaw"]): (
            np.array([list(p.values()) for p in row["points"]]),
            row["faces"] or [],
        )
        for row in read_rows(data_dir, "jaw_meshes")
        if row["points"]
    }


def load_poses(data_dir: str) -> dict[tuple[str, str], dict[str, float]]:
    poses = defaultdict(dict)
    for edit in sorted(
        read_rows(data_dir, "pose_edits"),
        key=lambda edit: (edit["ts"], edit["edit_id"]),
    ):
        if edit["new_value"] is not None and math.isfinite(edit["new_value"]):
            poses[edit["patient_id"], edit["jaw"]][edit["param"]] = edit["new_value"]
    return poses


def apply_pose(points: np.ndarray, pose: dict[str, float]) -> np.ndarray:
    transformed = points + np.array(
        [pose.get(name, 0.0) for name in ("tx", "ty", "tz")], float
    )
    for name, (u, v) in {"rx": (1, 2), "ry": (2, 0), "rz": (0, 1)}.items():
        rotated = (transformed[:, u] + 1j * transformed[:, v]) * np.exp(
            1j * math.radians(pose.get(name, 0))
        )
        transformed[:, u], transformed[:, v] = rotated.real, rotated.imag
    return transformed


def find_connected_components(nodes, get_neighbours) -> list[list]:
    unvisited, components = set(nodes), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            new_neighbours = unvisited.intersection(get_neighbours(node))
            unvisited -= new_neighbours
            component += new_neighbours
        components.append(component)
    return components


def resample_volume(volume: Volume, step: float):
    shape = np.array(volume.values.shape)
    corners = volume.world(list(itertools.product(*zip([0, 0, 0], shape - 1)))) / step
    ranges = [
        range(math.floor(low), math.ceil(high) + 1)
        for low, high in zip(corners.min(0), corners.max(0))
    ]
    grid = np.array(list(itertools.product(*ranges)))
    indices = np.linalg.solve(
        volume.affine[:3, :3], (grid * step - volume.affine[:3, 3]).T
    ).T
    indices = np.where(
        abs(indices - np.rint(indices)) <= 1e-9, np.rint(indices), indices
    )
    in_bounds = ((indices >= 0) & (indices <= shape - 1)).all(axis=1)
    for point, index in zip(grid[in_bounds].tolist(), indices[in_bounds].tolist()):
        value = 0.0
        for voxel in itertools.product(*({math.floor(n), math.ceil(n)} for n in index)):
            value += math.prod(1 - abs(a - b) for a, b in zip(index, voxel)) * float(
                volume.values[voxel]
            )
        yield *point, value if math.isfinite(value) else None


def extract_surface_points(volume: Volume) -> dict[int, np.ndarray]:
    """Return isosurface points keyed by ID: ``3 * flat_index + axis``, using the lower voxel's flat index."""
    values = volume.values
    threshold = volume.threshold()
    points = {}
    for flat_index, index in enumerate(np.ndindex(values.shape)):
        for axis in range(3):
            neighbour = tuple(n + (a == axis) for a, n in enumerate(index))
            if neighbour[axis] < values.shape[axis]:
                value = values[index]
                next_value = values[neighbour]
                if (
                    math.isfinite(value)
                    and math.isfinite(next_value)
                    and (value > threshold) != (next_value > threshold)
                ):
                    fraction = (threshold - value) / (next_value - value)
                    points[3 * flat_index + axis] = (1 - fraction) * volume.world(
                        index
                    ) + fraction * volume.world(neighbour)
    return points


def read_nifti(content: bytes | None) -> tuple[Volume, dict] | None:
    try:
        raw = gzip.decompress(content or b"")
        order = {struct.pack(f"{order}i", 348): order for order in "<>"}[raw[:4]]
        ndim, *shape = struct.unpack_from(f"{order}4h", raw, 40)
        (datatype_code,) = struct.unpack_from(f"{order}h", raw, 70)
        offset, slope, intercept = struct.unpack_from(f"{order}3f", raw, 108)
        dtype = {code: name for name, code in NIFTI_DATATYPE_CODES.items()}[
            datatype_code
        ]
        values = np.frombuffer(
            raw, order + dtype, math.prod(shape), int(offset)
        ).astype(float)
    except (OSError, EOFError, zlib.error, struct.error, KeyError, ValueError):
        return None
    if raw[344:348] != b"n+1\0" or ndim != 3 or min(shape) < 1:
        return None
    if math.isfinite(slope) and slope != 0:
        values = values * slope + intercept

    qfac, dx, dy, dz = struct.unpack_from(f"{order}4f", raw, 76)
    qform_code, sform_code, b, c, d, *affine_fields = struct.unpack_from(
        f"{order}2h18f", raw, 252
    )
    source = "sform" if sform_code > 0 else "qform" if qform_code > 0 else "pixdim"
    matrix = np.eye(4)
    if source == "sform":
        matrix[:3] = np.reshape(affine_fields[3:], (3, 4))
    elif source == "qform":
        a = math.sqrt(max(0, 1 - b * b - c * c - d * d))
        matrix[:3, :3] = [
            [a * a + b * b - c * c - d * d, 2 * (b * c - a * d), 2 * (b * d + a * c)],
            [2 * (b * c + a * d), a * a + c * c - b * b - d * d, 2 * (c * d - a * b)],
            [2 * (b * d - a * c), 2 * (c * d + a * b), a * a + d * d - b * b - c * c],
        ]
        matrix[:3, :3] *= [dx, dy, -dz if qfac < 0 else dz]
        matrix[:3, 3] = affine_fields[:3]
    else:
        matrix[:3, :3] = np.diag([-dx, dy, dz])
        matrix[:3, 3] = [
            step * (1 - size) / 2 for step, size in zip((-dx, dy, dz), shape)
        ]
    metadata = {"big_endian": order == ">", "datatype": datatype_code, "source": source}
    return Volume(values.reshape(shape, order="F"), matrix), metadata


def read_stl(content: bytes | None) -> list[tuple] | None:
    """Return the vertices of all triangles in file order, or None if the STL is invalid."""
    content = content or b""
    if (
        len(content) >= 84
        and len(content) == 84 + 50 * struct.unpack_from("<I", content, 80)[0]
    ):
        vertices = [
            record[n : n + 3]
            for record in struct.iter_unpack("<12fH", content[84:])
            for n in (3, 6, 9)
        ]
    elif content.startswith(b"solid") and content.strip().splitlines()[-1].startswith(
        b"endsolid"
    ):
        lines = [line.split() for line in content.splitlines()]
        vertices = [
            tuple(float(np.float32(n)) for n in tokens[1:])
            for tokens in lines
            if tokens[:1] == [b"vertex"]
        ]
    else:
        return None
    return vertices if np.isfinite(vertices).all() else None
