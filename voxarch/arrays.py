"""Vectorized conversions of points and triangles between nested Arrow columns and NumPy, for use on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[pa.Scalar, ...]]:
    """Yield each row as a tuple of Arrow scalars. List values are zero-copy views."""
    for batch in batches:
        yield from zip(*batch.columns)


def to_xyz(points: pa.StructArray) -> np.ndarray:
    """Convert point structs to an ``(n, 3)`` array."""
    return np.array([points.field(axis).to_numpy() for axis in "xyz"]).T


def from_xyz(xyz: np.ndarray, **leading_fields: np.ndarray) -> pa.StructArray:
    """Convert an ``(n, 3)`` array to point structs, with any extra fields before the coordinates."""
    return pa.StructArray.from_arrays(
        [*leading_fields.values(), *xyz.T], names=[*leading_fields, "x", "y", "z"]
    )


def to_triangles(faces: pa.ListArray) -> np.ndarray:
    """Convert lists of three point ids to an ``(n, 3)`` array."""
    return faces.flatten().to_numpy().reshape(-1, 3)


def to_list_array(
    values: np.ndarray | pa.Array, sizes: np.ndarray | None = None
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given sizes, or wrap them in one list if ``sizes`` is omitted."""
    end_offsets = [len(values)] if sizes is None else np.cumsum(sizes)
    return pa.ListArray.from_arrays(np.append(0, end_offsets).astype(np.int32), values)


def from_triangles(triangles: np.ndarray) -> pa.ListArray:
    """Convert an ``(n, 3)`` array to lists of three point ids."""
    return to_list_array(triangles.ravel(), np.full(len(triangles), 3))


def to_matrix(affine: pa.ListScalar) -> np.ndarray:
    """Return the top three rows of a row-major affine as a ``(3, 4)`` matrix."""
    return affine.values.to_numpy()[:12].reshape(3, 4)


def transform(matrix: np.ndarray, xyz: np.ndarray) -> np.ndarray:
    """Apply a ``(3, 4)`` affine matrix to an ``(n, 3)`` array of points."""
    return xyz @ matrix[:, :3].T + matrix[:, 3]


def factorize_points(xyz: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Assign ids to distinct points in order of first occurrence. Return each row's id and each id's first row index."""
    # Adding zero normalizes -0.0 to 0.0, so equal points have identical bytes.
    buffer = pa.py_buffer((xyz + xyz.dtype.type(0)).tobytes())
    packed_points = pa.Array.from_buffers(
        pa.binary(3 * xyz.itemsize), len(xyz), [None, buffer]
    )
    point_ids = packed_points.dictionary_encode().indices.to_numpy()
    return point_ids, np.flatnonzero(
        np.diff(np.maximum.accumulate(point_ids), prepend=-1)
    )
