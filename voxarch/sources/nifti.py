"""Read and write CT volumes, converting between gzipped single-file NIfTI-1 and slabs."""

import gzip
import io
import math
import struct
import zlib
from collections import deque
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain, groupby
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxarch import arrays
from voxarch.sources.decoding import DecodeError, decode_files
from voxarch.sources.named_files import write_named_files

# Maximum voxels per slab, unless one slice is larger: 4 MiB of doubles, or two 512x512 slices.
SLAB_VOXELS = 1 << 19

# Volumes up to this size are buffered in memory while the checksum is verified. Larger ones are decompressed twice.
HOLD_BYTES = 64 << 20

# Small file parts are grouped into batches of about this size to amortize the per-batch overhead.
PART_BATCH_BYTES = 256 << 10

HEADER_BYTES = 348

# The NIfTI-1 header fields used here, with their types and byte offsets.
_HEADER_DTYPE = np.dtype(
    {
        "sizeof_hdr": ("<i4", 0),
        "dim": ("<8i2", 40),
        "datatype": ("<i2", 70),
        "bitpix": ("<i2", 72),
        "pixdim": ("<8f4", 76),
        "vox_offset": ("<f4", 108),
        "scl_slope": ("<f4", 112),
        "scl_inter": ("<f4", 116),
        "xyzt_units": ("u1", 123),
        "qform_code": ("<i2", 252),
        "sform_code": ("<i2", 254),
        "quatern": ("<3f4", 256),
        "qoffset": ("<3f4", 268),
        "srow": ("<(3,4)f4", 280),
        "magic": ("S4", 344),
    }
)

# NIfTI-1 datatype codes for the real-valued voxel types.
_VOXEL_DTYPES = {
    2: "u1",
    4: "i2",
    8: "i4",
    16: "f4",
    64: "f8",
    256: "i1",
    512: "u2",
    768: "u4",
}
_NIFTI_UNITS_MM = 2


def scan_nifti_volumes(files: DataFrame, slab_voxels: int = SLAB_VOXELS) -> DataFrame:
    """Decode ``(path, content)`` into slabs ``(file_path, k_start, shape, affine, voxels)`` with a status."""

    def decode_slabs(content: bytes) -> Iterator[dict[str, Any]]:
        header = _read_header(content)
        nx, ny, nz = shape = header["dim"][1:4].tolist()
        slab_depth = max(1, slab_voxels // (nx * ny))
        blocks = _read_voxel_blocks(content, header, nx * ny * slab_depth)
        if nx * ny * nz * _get_voxel_dtype(header).itemsize <= HOLD_BYTES:
            blocks = list(blocks)
        else:
            _validate_voxel_data(content, header)
        affine = _get_affine(header)[1]
        return (
            {
                "k_start": n * slab_depth,
                "shape": shape,
                "affine": affine,
                "voxels": _rescale_voxels(block, header),
            }
            for n, block in enumerate(blocks)
        )

    return decode_files(
        files,
        decode_slabs,
        "k_start int, shape array<int>, affine array<double>, voxels array<double>",
    )


def scan_nifti_headers(files: DataFrame) -> DataFrame:
    """Read each file's storage layout and affine. Voxel data is checked for integrity but not decoded."""

    def decode_header(content: bytes) -> list[dict[str, Any]]:
        header = _read_header(content)
        _validate_voxel_data(content, header)
        source, affine = _get_affine(header)
        layout = {
            "big_endian": _get_byte_order(header) == ">",
            "datatype": int(header["datatype"]),
        }
        return [
            {
                **layout,
                "shape": header["dim"][1:4].tolist(),
                "affine_source": source,
                "affine": affine,
            }
        ]

    schema = "big_endian boolean, datatype int, shape array<int>, affine_source string, affine array<double>"
    return decode_files(files, decode_header, schema)


def sink_nifti_volumes(slabs: DataFrame, output_dir: str) -> DataFrame:
    """Write the slabs for each ``file_name`` as one lossless float64 file, and return the names written.

    Volumes with missing slices are skipped. Each slab is compressed map-side into a chunk that can be
    concatenated into one gzip stream. Only compressed chunks are shuffled, and no task holds a whole volume.
    """

    @F.arrow_udf("deflated binary, crc bigint")
    def compress_slabs(voxels: pa.Array) -> pa.Array:
        raw_slabs = (
            slab.values.to_numpy().astype("<f8", copy=False) for slab in voxels
        )
        return pa.array(
            [{"deflated": _deflate(raw), "crc": zlib.crc32(raw)} for raw in raw_slabs]
        )

    def build_file_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for name, rows in groupby(
            arrays.iter_rows(batches), key=lambda row: row[0].as_py()
        ):
            _, shape, affine, *_ = first_row = next(rows)
            chunks = (
                [cell.as_py() for cell in row[3:]] for row in chain([first_row], rows)
            )
            for content in _gzip_stream(
                _build_header(shape.as_py(), arrays.to_matrix(affine)), chunks
            ):
                buffer.append({"file_name": name, "content": content})
                buffered_bytes += len(content)
                if buffered_bytes >= PART_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    shape = F.col("shape").cast("array<bigint>")
    n_bytes = (8 * F.size("voxels").cast("long")).alias("n_bytes")
    chunks = (
        slabs.filter(F.size("voxels") > 0)
        .select(
            "file_name",
            "k_start",
            "shape",
            "affine",
            compress_slabs("voxels").alias("piece"),
            n_bytes,
        )
        .withColumn("total", F.sum("n_bytes").over(Window.partitionBy("file_name")))
        .filter(F.col("total") == 8 * shape[0] * shape[1] * shape[2])
        .sortWithinPartitions("file_name", "k_start")
        .select("file_name", "shape", "affine", "piece.*", "n_bytes")
    )
    parts = chunks.mapInArrow(build_file_parts, "file_name string, content binary")
    return write_named_files(parts, output_dir, subfolders=True, in_parts=True)


def _build_header(shape: list[int], affine: np.ndarray) -> bytes:
    if max(shape) >= 1 << 15:
        raise ValueError(f"NIfTI-1 cannot hold a volume of shape {shape}")
    raw = bytearray(HEADER_BYTES + 4)
    fields = {
        "sizeof_hdr": HEADER_BYTES,
        "dim": [3, *shape, 1, 1, 1, 1],
        "datatype": 64,
        "bitpix": 64,
        "pixdim": [1, *np.linalg.norm(affine[:, :3], axis=0), 1, 1, 1, 1],
        "vox_offset": len(raw),
        "xyzt_units": _NIFTI_UNITS_MM,
        "sform_code": 1,
        "srow": affine,
        "magic": b"n+1",
    }
    for name, value in fields.items():
        np.frombuffer(raw, _HEADER_DTYPE, 1)[name] = value
    return bytes(raw)


def _deflate(raw: bytes | np.ndarray) -> bytes:
    """Compress into byte-aligned, non-final DEFLATE blocks so that more blocks can be appended."""
    compressor = zlib.compressobj(1, wbits=-15)
    return compressor.compress(raw) + compressor.flush(zlib.Z_FULL_FLUSH)


def _gzip_stream(header: bytes, chunks: Iterator[list]) -> Iterator[bytes]:
    """Stream one gzip member from the header and compressed chunks, each given with its uncompressed CRC and size."""
    crc, size = zlib.crc32(header), len(header)
    yield gzip.compress(b"", mtime=0)[:10] + _deflate(header)
    for compressed, chunk_crc, n_bytes in chunks:
        # CRCs are linear, so they can be combined by extending the running CRC over zeros and XORing in the chunk's.
        zeros = bytes(n_bytes)
        crc = zlib.crc32(zeros, crc) ^ zlib.crc32(zeros) ^ chunk_crc
        size = size + n_bytes
        yield compressed
    yield zlib.compress(b"", wbits=-15) + struct.pack("<II", crc, size % (1 << 32))


@contextmanager
def _open_gzip(content: bytes) -> Iterator[gzip.GzipFile]:
    try:
        with gzip.GzipFile(fileobj=io.BytesIO(content)) as stream:
            yield stream
    except (gzip.BadGzipFile, EOFError, zlib.error) as error:
        raise DecodeError("BAD_GZIP", str(error)) from None


def _read_header(content: bytes) -> np.void:
    with _open_gzip(content) as stream:
        try:
            return _parse_header(stream.read(HEADER_BYTES))
        except ValueError:
            # Read to the end so that a corrupt gzip stream is reported as the root cause of a bad header.
            stream.seek(0, io.SEEK_END)
            raise


def _parse_header(raw: bytes) -> np.void:
    if len(raw) < HEADER_BYTES:
        raise DecodeError("BAD_HEADER", "too short for a NIfTI-1 header")
    header = np.frombuffer(raw, _HEADER_DTYPE)[0]
    if header["sizeof_hdr"] != HEADER_BYTES:
        header = np.frombuffer(raw, _HEADER_DTYPE.newbyteorder(">"))[0]
    if header["sizeof_hdr"] != HEADER_BYTES or header["magic"] != b"n+1":
        raise DecodeError("BAD_HEADER", "not a single-file NIfTI-1 volume")
    if header["dim"][0] != 3 or header["dim"][1:4].min() < 1:
        raise DecodeError(
            "UNSUPPORTED",
            f"not a three-dimensional volume: dim is {header['dim'].tolist()}",
        )
    if header["datatype"] not in _VOXEL_DTYPES:
        raise DecodeError("UNSUPPORTED", f"unsupported datatype {header['datatype']}")
    if not 0 <= header["vox_offset"] < math.inf:
        raise ValueError(f"invalid voxel offset {header['vox_offset']}")
    return header


def _get_byte_order(header: np.void) -> str:
    return header.dtype["sizeof_hdr"].str[0]


def _get_voxel_dtype(header: np.void) -> np.dtype:
    return np.dtype(_get_byte_order(header) + _VOXEL_DTYPES[header["datatype"]])


def _read_voxel_blocks(
    content: bytes, header: np.void, block_voxels: int
) -> Iterator[np.ndarray]:
    """Yield blocks of unscaled voxels. Raises on a truncated or corrupt file, possibly only after the last block."""
    dtype = _get_voxel_dtype(header)
    n_voxels = math.prod(header["dim"][1:4].tolist())
    with _open_gzip(content) as stream:
        stream.seek(int(header["vox_offset"]))
        for start in range(0, n_voxels, block_voxels):
            n_bytes = min(block_voxels, n_voxels - start) * dtype.itemsize
            raw = stream.read(n_bytes)
            if len(raw) < n_bytes:
                raise ValueError("the file ends before its last voxel")
            yield np.frombuffer(raw, dtype)
        # The checksum is only verified once the stream has been read to the end.
        stream.seek(0, io.SEEK_END)


def _validate_voxel_data(content: bytes, header: np.void) -> None:
    deque(_read_voxel_blocks(content, header, SLAB_VOXELS), maxlen=0)


def _rescale_voxels(stored: np.ndarray, header: np.void) -> np.ndarray:
    values = stored.astype(float)
    slope = float(header["scl_slope"])
    return (
        values * slope + float(header["scl_inter"])
        if math.isfinite(slope) and slope != 0
        else values
    )


def _get_affine(header: np.void) -> tuple[str, np.ndarray]:
    """Return the affine's source (sform, qform or pixdim) and its row-major 4x4 matrix."""
    qfac, *spacing = header["pixdim"][:4].astype(float)
    if header["sform_code"] > 0:
        source = "sform"
        rows = header["srow"].astype(float)
    elif header["qform_code"] > 0:
        linear = (
            _quaternion_to_rotation_matrix(header["quatern"].astype(float))
            * spacing
            * [1, 1, -1 if qfac < 0 else 1]
        )
        source = "qform"
        rows = np.column_stack([linear, header["qoffset"]])
    else:
        linear = np.diag(np.multiply(spacing, [-1, 1, 1]))
        source = "pixdim"
        rows = np.column_stack([linear, -linear @ ((header["dim"][1:4] - 1) / 2)])
    return source, np.append(rows, [0, 0, 0, 1]) + 0.0


def _quaternion_to_rotation_matrix(axis: np.ndarray) -> np.ndarray:
    """Build a rotation matrix from the vector part of a unit quaternion."""
    w_squared = 1 - axis @ axis
    if w_squared < 1e-7:
        # Per the NIfTI spec, treat this as a 180-degree rotation; the residual is float32 rounding error.
        axis, w_squared = axis / np.linalg.norm(axis), 0.0
    skew_matrix = np.cross(np.eye(3), axis)
    return (
        np.eye(3)
        + 2 * math.sqrt(w_squared) * skew_matrix
        + 2 * skew_matrix @ skew_matrix
    )
