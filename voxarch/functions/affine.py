"""Affine transforms stored as row-major arrays. Only the top three rows (twelve values) are read."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from voxarch.functions.numeric import all_of, sum_columns

Vector = Sequence[Column]

# A determinant this small relative to the magnitude of its terms is treated as floating-point error.
_CANCELLATION_TOLERANCE = 1e-15


def vector(*names: str) -> Vector:
    """Build a vector from the named columns."""
    return [F.col(name) for name in names]


def alias_vector(values: Vector, *names: str) -> Vector:
    """Alias each vector component with the corresponding column name."""
    return [value.alias(name) for value, name in zip(values, names, strict=True)]


def dot(a: Vector, b: Vector) -> Column:
    """Return the dot product."""
    return sum_columns(p * q for p, q in zip(a, b, strict=True))


def cross(a: Vector, b: Vector) -> Vector:
    """Return the cross product."""
    return [
        a[1] * b[2] - a[2] * b[1],
        a[2] * b[0] - a[0] * b[2],
        a[0] * b[1] - a[1] * b[0],
    ]


def subtract(a: Vector, b: Vector) -> Vector:
    """Return the element-wise difference ``a - b``."""
    return [p - q for p, q in zip(a, b, strict=True)]


def norm(a: Vector) -> Column:
    """Return the Euclidean norm."""
    return F.sqrt(sum_columns(entry**2 for entry in a))


def linear_rows(affine: Column) -> list[Vector]:
    """Return the rows of the upper-left 3x3 block."""
    return [[affine[4 * row + column] for column in range(3)] for row in range(3)]


def origin(affine: Column) -> Vector:
    """Return the translation vector, which is the transformed position of ``(0, 0, 0)``."""
    return [affine[3], affine[7], affine[11]]


def spacing(affine: Column) -> Vector:
    """Return the absolute values of the diagonal. These equal the voxel size only if the volume is not rotated."""
    return [F.abs(affine[0]), F.abs(affine[5]), F.abs(affine[10])]


def apply_affine(affine: Column, point: Vector) -> Vector:
    """Transform a point by computing ``affine @ (point, 1)``."""
    return [
        dot(row, point) + offset
        for row, offset in zip(linear_rows(affine), origin(affine))
    ]


def compose(second: Column, first: Column) -> Column:
    """Return the affine that applies ``first`` and then ``second``."""
    columns = list(zip(*linear_rows(first)))
    rows = zip(linear_rows(second), apply_affine(second, origin(first)))
    return F.array(
        *[
            entry
            for row, offset in rows
            for entry in (*(dot(row, c) for c in columns), offset)
        ]
    )


def grid_position(affine: Column, index: Vector) -> Vector:
    """Map an index onto a regular grid with the affine's origin and spacing, ignoring flips and rotations."""
    return [
        start + n * step
        for start, n, step in zip(origin(affine), index, spacing(affine))
    ]


def is_axis_aligned(affine: Column) -> Column:
    """Check whether the 3x3 block is diagonal and positive, so that grid and world positions match."""
    rows = linear_rows(affine)
    return all_of(
        rows[r][c] > 0 if r == c else rows[r][c] == 0
        for r in range(3)
        for c in range(3)
    )


def determinant(affine: Column) -> Column:
    """Return the determinant of the 3x3 block, which is the signed volume of one voxel."""
    a, b, c = linear_rows(affine)
    return dot(a, cross(b, c))


def is_invertible(affine: Column) -> Column:
    """Check whether the determinant differs from zero by more than its floating-point error."""
    a, b, c = linear_rows(affine)
    magnitude = sum_columns(
        F.abs(a[p] * b[q] * c[r]) for p, q, r in itertools.permutations(range(3))
    )
    return F.abs(determinant(affine)) > _CANCELLATION_TOLERANCE * magnitude


def invert(affine: Column) -> Column:
    """Return the inverse transform. Its entries are null if the determinant is zero."""
    a, b, c = linear_rows(affine)
    columns = [cross(b, c), cross(c, a), cross(a, b)]
    det = dot(a, columns[0])
    rows = [[*row, -dot(row, origin(affine))] for row in zip(*columns)]
    return F.array(*[F.try_divide(entry, det) for row in rows for entry in row])


def transform_bounds(
    affine: Column, low: Vector, high: Vector
) -> tuple[Vector, Vector]:
    """Transform the box ``low .. high`` and return the min and max corners of its axis-aligned bounding box."""

    def compute_bound(bound_fn) -> Vector:
        return [
            sum_columns(
                bound_fn(weight * start, weight * end)
                for weight, start, end in zip(row, low, high)
            )
            + offset
            for row, offset in zip(linear_rows(affine), origin(affine))
        ]

    return compute_bound(F.least), compute_bound(F.greatest)
