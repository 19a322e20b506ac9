"""Fit a patient's upper and lower dental arches to a downsampled point cloud of tooth tissue.

Patient coordinates follow the NIfTI convention: +x right, +y forward and +z up.
"""

from collections.abc import Iterator

import numpy as np

# An arch is modelled as a half ellipse extended backward by straight lines. Its five parameters are
# front x, front y, half width, depth, and rotation about z in radians.
_DEFAULT_ARCH_SHAPE = (25.0, 38.0, 0.0)
_PRIOR_SCALES = np.array([10.0, 10.0, 5.0, 10.0, 0.1])

# Grid search values for the bite plane's slope along x and y.
_CANDIDATE_SLOPES = np.linspace(-0.2, 0.2, 11)

# A plane counts as a gap if its density is below this fraction of the peak density on each side.
_GAP_RATIO = 0.6

# Approximate number of (candidate, point) pairs per batch when evaluating planes and arches, to limit memory use.
_PAIRS_PER_STEP = 1 << 18


def _split_into_batches(rows: np.ndarray, pairs_per_row: int) -> list[np.ndarray]:
    batch_size = max(_PAIRS_PER_STEP // pairs_per_row, 1)
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]


def fit_bite_plane(
    xyz: np.ndarray, weights: np.ndarray, voxel_mm: float, centre_z: float
) -> np.ndarray:
    """Return plane coefficients ``(a, b, c)`` such that the upper arch satisfies ``z > a x + b y + c``.

    Selects the lowest-density plane with teeth on both sides. If there is no such gap, falls back to the
    volume's centre: teeth that lie mostly on one side of it are all assigned to the same jaw.
    """
    slopes = np.stack(
        np.meshgrid(_CANDIDATE_SLOPES, _CANDIDATE_SLOPES), axis=-1
    ).reshape(-1, 2)

    def iter_heights() -> Iterator[np.ndarray]:
        return (
            xyz[:, 2] - batch @ xyz[:, :2].T
            for batch in _split_into_batches(slopes, len(xyz))
        )

    low, high = np.hstack(
        [(batch.min(axis=1), batch.max(axis=1)) for batch in iter_heights()]
    )[:, :, None]
    bin_mm = max(voxel_mm, 1.0, (high - low).max() / 200) / 2
    origins = low - 2 * bin_mm
    n_bins = int(np.rint((high - origins) / bin_mm).max()) + 3
    bins = (
        np.rint((batch - origin) / bin_mm).astype(int)
        for batch, origin in zip(iter_heights(), _split_into_batches(origins, len(xyz)))
    )
    density = np.array(
        [np.bincount(row, weights, n_bins) for batch in bins for row in batch]
    )
    density = density[:, :-2] + 2 * density[:, 1:-1] + density[:, 2:]

    side_peaks = np.minimum(
        np.maximum.accumulate(density, axis=1),
        np.maximum.accumulate(density[:, ::-1], axis=1)[:, ::-1],
    )
    density_ratio = (density + 0.05 * density.max()) / np.maximum(side_peaks, 1e-9)
    if density_ratio.min() < _GAP_RATIO:
        # Average near-tied candidates so that the plane passes through the middle of the gap.
        slope_idx, bin_idx = np.nonzero(density_ratio <= 1.02 * density_ratio.min())
        return np.append(
            slopes[slope_idx].mean(axis=0),
            (origins[slope_idx, 0] + (bin_idx + 1) * bin_mm).mean(),
        )
    fraction_above = np.average(xyz[:, 2] > centre_z, weights=weights)
    return np.array(
        [
            0,
            0,
            (
                -np.inf
                if fraction_above > 0.75
                else np.inf if fraction_above < 0.25 else centre_z
            ),
        ]
    )


def is_upper(plane: np.ndarray, xyz: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the points above a plane from :func:`fit_bite_plane`."""
    return xyz[:, 2] > xyz[:, :2] @ plane[:2] + plane[2]


def _project_onto_ellipse(
    arch: np.ndarray, xyz: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each point's nearest ellipse angle, distance behind the ellipse, and signed distance (positive outside)."""
    front_x, front_y, half_width, depth, rotation = arch
    dx, dy = xyz[:, 0] - front_x, xyz[:, 1] - front_y
    local_x = dx * np.cos(rotation) + dy * np.sin(rotation)
    local_y = dy * np.cos(rotation) - dx * np.sin(rotation) + depth
    clamped_y = np.maximum(local_y, 0)
    angle = np.arctan2(local_x / half_width, clamped_y / depth)
    for _ in range(3):
        sin, cos = np.sin(angle), np.cos(angle)
        tangent_norm = np.hypot(half_width * cos, depth * sin)
        offset_x = local_x - half_width * sin
        offset_y = clamped_y - depth * cos
        signed_distance = (
            offset_x * depth * sin + offset_y * half_width * cos
        ) / tangent_norm
        angle = np.clip(
            angle
            + (offset_x * half_width * cos - offset_y * depth * sin) / tangent_norm**2,
            -np.pi / 2,
            np.pi / 2,
        )
    return angle, clamped_y - local_y, signed_distance


def to_arch_coordinates(
    arch: np.ndarray, xyz: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's arc length from the arch's front (positive to the right) and distance from the arch."""
    angle, distance_behind, signed_distance = _project_onto_ellipse(arch, xyz)
    angles = np.linspace(0, np.pi / 2, 65)
    arc_lengths = np.append(
        0,
        np.hypot(
            np.diff(arch[2] * np.sin(angles)), np.diff(arch[3] * np.cos(angles))
        ).cumsum(),
    )
    return np.sign(angle) * (
        np.interp(np.abs(angle), angles, arc_lengths) + distance_behind
    ), np.abs(signed_distance)


def fit_arch(
    xyz: np.ndarray, weights: np.ndarray, prior: np.ndarray | None = None
) -> np.ndarray:
    """Fit an arch to weighted points using Gauss-Newton iterations that downweight outliers.

    Parameters are regularized toward ``prior``, which matters when too few teeth constrain the fit.
    The prior defaults to a typical arch positioned at the front of the tissue.
    """
    if prior is None:
        front_y = np.quantile(xyz[:, 1], 0.9, weights=weights, method="inverted_cdf")
        prior = np.array(
            [np.average(xyz[:, 0], weights=weights), front_y, *_DEFAULT_ARCH_SHAPE]
        )
    arch = prior
    perturbations = np.column_stack([np.zeros(5), np.diag(_PRIOR_SCALES) * 1e-4])
    for _ in range(6 if len(xyz) else 0):
        candidates = (arch[:, None] + perturbations)[:, :, None]
        residuals, *perturbed = np.hstack(
            [
                _project_onto_ellipse(candidates, batch)[2]
                for batch in _split_into_batches(xyz, candidates.shape[1])
            ]
        )
        jacobian = (np.array(perturbed) - residuals) * 1e4
        weighted_jacobian = (
            jacobian * 30 * weights / weights.sum() / (1 + (residuals / 6) ** 2)
        )
        gradient = weighted_jacobian @ residuals + (arch - prior) / _PRIOR_SCALES
        arch = arch - _PRIOR_SCALES * np.linalg.solve(
            weighted_jacobian @ jacobian.T + np.eye(5), gradient
        ).clip(-1, 1)
        arch[2:4] = np.maximum(arch[2:4], 10)
    return arch
