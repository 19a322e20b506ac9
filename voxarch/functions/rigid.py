"""Rigid motions. Turns are in degrees, right-handed and about the world origin.

A pose shifts first and then turns about x, y and z: ``posed = Rz · Ry · Rx · (point + t)``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from voxarch.functions.affine import Vector, dot, linear_rows, alias_vector, origin

AXES = ("x", "y", "z")
POSE_PARAMS = ("tx", "ty", "tz", "rx", "ry", "rz")


def rotate(point: Vector, axis: str, degrees: Column) -> Vector:
    """Rotate a point about one world axis."""
    if axis not in AXES:
        raise ValueError(f"axis must be one of {AXES}, not {axis!r}")
    u = (AXES.index(axis) + 1) % 3
    v = (AXES.index(axis) + 2) % 3
    cos = F.cos(F.radians(degrees))
    sin = F.sin(F.radians(degrees))
    rotated = list(point)
    rotated[u], rotated[v] = (
        point[u] * cos - point[v] * sin,
        point[u] * sin + point[v] * cos,
    )
    return rotated


def identity_affine() -> Column:
    """Return the identity affine transform."""
    return F.lit([float(row == column) for row in range(3) for column in range(4)])


def pose_affine(translation: Vector, angles: Vector) -> Column:
    """Convert a pose to an affine, so the trigonometry is evaluated once per jaw rather than once per point."""
    cx, cy, cz = (F.cos(F.radians(angle)) for angle in angles)
    sx, sy, sz = (F.sin(F.radians(angle)) for angle in angles)
    rotation = [
        [cz * cy, cz * sy * sx - sz * cx, cz * sy * cx + sz * sx],
        [sz * cy, sz * sy * sx + cz * cx, sz * sy * cx - cz * sx],
        [-sy, cy * sx, cy * cx],
    ]
    return F.array(
        *[entry for row in rotation for entry in (*row, dot(row, translation))]
    )


def pose_parameters(affine: Column) -> Vector:
    """Decompose a rigid affine into its six named pose parameters. Inverse of :func:`pose_affine`.

    The z rotation is derived from the x rotation. This keeps the pair consistent at gimbal lock, where
    the y rotation is +/-90 degrees and only their sum or difference is defined.
    """
    r = linear_rows(affine)
    rx = F.atan2(r[2][1], r[2][2])
    ry = F.atan2(-r[2][0], F.hypot(r[0][0], r[1][0]))
    cx, sx = F.cos(rx), F.sin(rx)
    rz = F.atan2(sx * r[0][2] - cx * r[0][1], cx * r[1][1] - sx * r[1][2])
    translation = [dot(column, origin(affine)) for column in zip(*r)]
    return alias_vector(
        [*translation, F.degrees(rx), F.degrees(ry), F.degrees(rz)], *POSE_PARAMS
    )
