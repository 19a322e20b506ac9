"""Builders for test rows and files. The encoders follow the format specs and share no code with the decoders."""

import gzip
import struct
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
INT = pa.int32()
LONG = pa.int64()
REAL = pa.float64()
FLAG = pa.bool_()
TIME = pa.timestamp("us")
_FILE_COLUMNS = {
    "path": TEXT,
    "modification_time": TIME,
    "length": LONG,
    "content": pa.binary(),
}
TABLE_SCHEMAS = {
    "raw_images": _FILE_COLUMNS,
    "study_files": _FILE_COLUMNS,
    "series_files": _FILE_COLUMNS,
    "stage_lines": {"line_id": LONG, "source_file": TEXT, "raw_line": TEXT},
    "run_log": {
        "run_id": LONG,
        "stage": TEXT,
        "file_path": TEXT,
        "status": TEXT,
        "error_message": TEXT,
        "logged_at": TIME,
        "received_at": TIME,
    },
    "volume_slabs": {
        "patient_id": TEXT,
        "k_start": INT,
        "shape": pa.list_(INT),
        "affine": pa.list_(REAL),
        "voxels": pa.list_(REAL),
    },
    "jaw_meshes": {
        "patient_id": TEXT,
        "jaw": TEXT,
        "points": pa.list_(pa.struct({"x": REAL, "y": REAL, "z": REAL})),
        "faces": pa.list_(pa.list_(INT)),
    },
    "pose_edits": {
        "edit_id": LONG,
        "patient_id": TEXT,
        "jaw": TEXT,
        "param": TEXT,
        "new_value": REAL,
        "ts": TIME,
        "received_at": TIME,
    },
    "patients": {
        "patient_id": TEXT,
        "site": TEXT,
        "bucket_name": TEXT,
        "base_dir": TEXT,
        "finding": FLAG,
    },
    "voxel_labels": {
        "label_id": LONG,
        "patient_id": TEXT,
        "i": INT,
        "j": INT,
        "k": INT,
        "tissue": TEXT,
    },
    "object_listing": {
        "bucket_name": TEXT,
        "object_key": TEXT,
        "size_bytes": LONG,
        "modified_at": TIME,
    },
    "path_manifest": {
        "check_id": LONG,
        "check_group": TEXT,
        "uri": TEXT,
        "is_file": FLAG,
    },
    "model_weights": {
        "model_id": LONG,
        "input_kind": TEXT,
        "bias": REAL,
        "weights": pa.list_(REAL),
        "cutoff": REAL,
    },
}
TABLE_SCHEMAS["tooth_slabs"] = TABLE_SCHEMAS["volume_slabs"]


def make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    columns = TABLE_SCHEMAS[table_name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], pa.schema(columns)
    )


def write_archive(archive_dir: Path, **tables: list[tuple] | pa.Table) -> str:
    """Append one Parquet file to each named table."""
    for name, rows in tables.items():
        table_dir = archive_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
        pq.write_table(
            table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(archive_dir)


def write_files(base_dir: Path, contents: dict[str, bytes]) -> str:
    """Write the given files under ``base_dir``."""
    base_dir.mkdir(exist_ok=True)
    for name, content in contents.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(content)
    return str(base_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after 2025-03-09 00:00. DST starts in New York at 02:00 that day."""
    return datetime(2025, 3, 9) + timedelta(minutes=minutes)


def make_file_rows(contents: dict[str, bytes | None]) -> list[tuple]:
    return [
        (path, at(100), len(content or b""), content)
        for path, content in contents.items()
    ]


def affine(linear=((1, 0, 0), (0, 1, 0), (0, 0, 1)), origin=(0, 0, 0)) -> np.ndarray:
    return np.vstack([np.column_stack([linear, origin]), [0, 0, 0, 1]]).astype(float)


def make_slab_rows(
    patient_id: str,
    volume: np.ndarray,
    affine_matrix: np.ndarray | None = None,
    depth: int = 2,
) -> list[tuple]:
    """Split a volume, indexed ``[i, j, k]``, into slab rows of up to ``depth`` slices."""
    flat_affine = (
        (affine() if affine_matrix is None else affine_matrix).ravel().tolist()
    )
    return [
        (
            patient_id,
            k,
            list(volume.shape),
            flat_affine,
            volume[:, :, k : k + depth].ravel(order="F").tolist(),
        )
        for k in range(0, volume.shape[2], depth)
    ]


def make_mesh_row(patient_id: str, jaw: str, points, faces=None) -> tuple:
    point_structs = (
        None
        if points is None
        else [dict(zip("xyz", map(float, point))) for point in points]
    )
    return (
        patient_id,
        jaw,
        point_structs,
        None if faces is None else np.asarray(faces).tolist(),
    )


def make_pose_edit_rows(poses: dict[tuple[str, str], dict[str, float]]) -> list[tuple]:
    edits = [
        (*jaw_key, param, float(value))
        for jaw_key, pose in poses.items()
        for param, value in pose.items()
    ]
    return [
        (edit_id, *edit, at(edit_id), at(edit_id)) for edit_id, edit in enumerate(edits)
    ]


NIFTI_DATATYPE_CODES = {
    "u1": 2,
    "i2": 4,
    "i4": 8,
    "f4": 16,
    "f8": 64,
    "i1": 256,
    "u2": 512,
    "u4": 768,
}


def make_nifti(
    volume: np.ndarray,
    dtype: str = "f4",
    *,
    order: str = "<",
    scale=(0, 0),
    pixdim=(1, 1, 1, 1),
    qform=None,
    sform=None,
    offset: int = 352,
    patch: dict[int, bytes] | None = None,
    missing_bytes: int = 0,
) -> bytes:
    header = bytearray(offset)
    struct.pack_into(f"{order}i", header, 0, 348)
    struct.pack_into(f"{order}8h", header, 40, 3, *volume.shape, 1, 1, 1, 1)
    struct.pack_into(f"{order}h", header, 70, NIFTI_DATATYPE_CODES[dtype])
    struct.pack_into(f"{order}4f", header, 76, *pixdim)
    struct.pack_into(f"{order}3f", header, 108, offset, *scale)
    struct.pack_into(f"{order}2h", header, 252, qform is not None, sform is not None)
    if qform is not None:
        struct.pack_into(f"{order}6f", header, 256, *qform)
    if sform is not None:
        struct.pack_into(f"{order}12f", header, 280, *sform[:3].ravel())
    header[344:348] = b"n+1\0"
    for start, replacement in (patch or {}).items():
        header[start : start + len(replacement)] = replacement
    content = bytes(header) + volume.astype(order + dtype).tobytes(order="F")
    return gzip.compress(content[: len(content) - missing_bytes])


def make_binary_stl(triangles, header: bytes = b"scan") -> bytes:
    records = (
        struct.pack("<12fH", 0, 0, 0, *np.ravel(triangle), 0) for triangle in triangles
    )
    return header.ljust(80) + struct.pack("<I", len(triangles)) + b"".join(records)


def make_ascii_stl(triangles, newline: str = "\n") -> bytes:
    lines = ["solid scan"]
    for triangle in triangles:
        vertices = [f"   vertex {x} {y} {z}" for x, y, z in triangle]
        lines += [
            " facet normal 0 0 0",
            "  outer loop",
            *vertices,
            "  endloop",
            " endfacet",
        ]
    return newline.join([*lines, "endsolid scan", ""]).encode()


def make_dicom_element(group: int, element: int, vr: bytes, value: bytes) -> bytes:
    length = struct.pack("<2xI" if vr in (b"OW", b"SQ") else "<H", len(value))
    return struct.pack("<HH", group, element) + vr + length + value


def make_dicom(
    patient_id: bytes | None = b"007 ",
    series_uid: bytes | None = b"1.2.3\0",
    instance: bytes | None = b"1 ",
    *,
    syntax: bytes = b"1.2.840.10008.1.2.1\0",
    extra: bytes = b"",
) -> bytes:
    tags = [
        (0x0010, 0x0020, b"LO", patient_id),
        (0x0020, 0x000E, b"UI", series_uid),
        (0x0020, 0x0013, b"IS", instance),
        (0x0028, 0x0010, b"US", struct.pack("<H", 2)),
        (0x0028, 0x0011, b"US", struct.pack("<H", 3)),
        (0x7FE0, 0x0010, b"OW", bytes(12)),
    ]
    body = b"".join(make_dicom_element(*tag) for tag in tags if tag[3] is not None)
    return (
        bytes(128)
        + b"DICM"
        + make_dicom_element(0x0002, 0x0010, b"UI", syntax)
        + extra
        + body
    )
