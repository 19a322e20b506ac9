"""Read jaw scans from binary or ASCII STL, and write them as binary STL."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from voxarch import arrays
from voxarch.sources.decoding import DecodeError, decode_files
from voxarch.sources.named_files import write_named_files

# Binary STL layout: a free-text header, a 32-bit triangle count, then one record per triangle.
_HEADER_TEXT_BYTES = 80
_HEADER_BYTES = 84
_FACET_DTYPE = np.dtype(
    [("normal", "<3f4"), ("corners", "<(3,3)f4"), ("attributes", "<u2")]
)

_VERTEX_PATTERN = rb"vertex\s+(\S+)\s+(\S+)\s+(\S+)\s+"
_FACET_RE = re.compile(
    rb"\s*facet\s+normal(?:\s+\S+){3}\s+outer\s+loop\s+"
    + _VERTEX_PATTERN * 3
    + rb"endloop\s+endfacet"
)
_SOLID_START_RE = re.compile(
    rb"\s*solid[^\0\r\n]*?(?=[\r\n]|\sfacet\s+normal|\sendsolid)"
)
_SOLID_END_RE = re.compile(rb"\s*endsolid[^\r\n]*\s*")


def scan_stl_meshes(files: DataFrame) -> DataFrame:
    """Decode ``(path, content)`` into ``(file_path, points, faces)`` with a status.

    Vertices are deduplicated into points, which are indexed in order of first appearance.
    """
    schema = (
        "points array<struct<x: double, y: double, z: double>>, faces array<array<int>>"
    )
    return decode_files(files, _decode_stl, schema)


def sink_stl_meshes(meshes: DataFrame, output_dir: str) -> DataFrame:
    """Write each ``(file_name, points, faces, pose)`` as binary STL with ``pose`` applied, and return the names."""

    def encode_meshes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, points, faces, pose in arrays.iter_rows(batches):
            transformed_points = arrays.transform(
                arrays.to_matrix(pose), arrays.to_xyz(points.values)
            )
            content = _encode_binary_stl(
                transformed_points[arrays.to_triangles(faces.values)]
            )
            yield pa.record_batch({"file_name": [name.as_py()], "content": [content]})

    selected = meshes.select("file_name", "points", "faces", "pose")
    return write_named_files(
        selected.mapInArrow(encode_meshes, "file_name string, content binary"),
        output_dir,
    )


def _decode_stl(content: bytes) -> list[dict[str, pa.Array]]:
    # A binary header may also start with "solid", so detect the encoding from the file size.
    n_facets = int.from_bytes(content[_HEADER_TEXT_BYTES:_HEADER_BYTES], "little")
    if len(content) == _HEADER_BYTES + n_facets * _FACET_DTYPE.itemsize:
        vertices = np.frombuffer(content, _FACET_DTYPE, offset=_HEADER_BYTES)[
            "corners"
        ].reshape(-1, 3)
    else:
        with np.errstate(over="ignore"):
            vertices = (
                np.fromiter(_parse_ascii_coordinates(content), float)
                .astype(np.float32)
                .reshape(-1, 3)
            )
    if not np.isfinite(vertices).all():
        raise DecodeError("BAD_VERTEX", "a vertex is not finite")

    point_ids, first_indices = arrays.factorize_points(vertices)
    points = arrays.from_xyz(vertices[first_indices].astype(float))
    triangles = point_ids.reshape(-1, 3)
    return [
        {
            "points": arrays.to_list_array(points),
            "faces": arrays.to_list_array(arrays.from_triangles(triangles)),
        }
    ]


def _parse_ascii_coordinates(content: bytes) -> Iterator[float]:
    header_match = _SOLID_START_RE.match(content)
    if header_match is None:
        raise ValueError("neither binary STL of the declared size nor ASCII STL")
    position = header_match.end()
    while facet := _FACET_RE.match(content, position):
        yield from map(float, facet.groups())
        position = facet.end()
    if not _SOLID_END_RE.fullmatch(content, position):
        raise ValueError(f"ASCII STL is cut off or malformed at byte {position}")


def _encode_binary_stl(triangles: np.ndarray) -> bytes:
    normals = np.cross(
        triangles[:, 1] - triangles[:, 0], triangles[:, 2] - triangles[:, 0]
    )
    lengths = np.linalg.norm(normals, axis=1, keepdims=True)
    records = np.zeros(len(triangles), _FACET_DTYPE)
    records["normal"] = normals / np.where(lengths > 0, lengths, 1)
    records["corners"] = triangles
    return (
        b"jaw scan, millimetres".ljust(_HEADER_TEXT_BYTES)
        + len(records).to_bytes(4, "little")
        + records.tobytes()
    )
