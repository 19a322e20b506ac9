"""Segment and number teeth from the tissue volume at each station (a fixed-width bin along the arch).

The tissue profile is split at gaps and valleys. Average crown widths are used only to assign each segment
a tooth position and to split segments that are too long for one tooth. Boundaries from those splits are
flagged as ``guessed``.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

STATION_MM = 0.25

# Crown widths in millimetres from the central incisor to the wisdom tooth, averaged over both jaws.
CROWN_WIDTHS = (6.75, 6.0, 7.25, 7.0, 7.0, 10.5, 9.75, 9.25)

# The first digit of a tooth's FDI number, for the patient's left and right side.
QUADRANTS = {"upper": (2, 1), "lower": (3, 4)}

SHORTEST_TOOTH_MM, LONGEST_TOOTH_MM = 2.5, 13.5

# A valley (neck) has a cross-section below this fraction of the peak on each side, within this search radius.
_NECK_SHARE, _NECK_REACH_MM = 0.7, 3.0

# A segment is noise if its peak cross-section is below this area or this fraction of the arch's typical area.
_SPECK_MM2, _SPECK_SHARE = 6.0, 0.2

# Search grid of dentition scales and midline shifts, with the penalty for each combination.
_SCALES, _SHIFTS = (
    grid.ravel()
    for grid in np.meshgrid(np.geomspace(0.7, 1.5, 17), np.linspace(-4, 4, 9))
)
_DEFORMATION_PENALTY = (np.log(_SCALES) / 0.07) ** 2 + _SHIFTS**2

# Cost, in square millimetres, of leaving a segment without a tooth position.
_UNASSIGNED_PENALTY = 1000.0


class Tooth(NamedTuple):
    """A tooth spanning stations ``[start, stop)``. ``guessed`` is true if either boundary is based only on average widths."""

    start: int
    stop: int
    number: int
    guessed: bool


def _find_segments(area: np.ndarray, voxel_mm: float) -> list[tuple[int, int]]:
    """Split the area profile at gaps and valleys into station ranges, dropping noise segments."""
    radius = round(max(_NECK_REACH_MM, voxel_mm) / STATION_MM)
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(area, radius), 2 * radius + 1
    )
    side_peaks = np.minimum(
        windows[:, :radius].max(axis=1), windows[:, radius + 1 :].max(axis=1)
    )
    typical_area = np.average(area, weights=area)
    has_tissue = area > 0.1 * typical_area
    valley_ranges = np.flatnonzero(
        np.diff(area < _NECK_SHARE * side_peaks, prepend=False, append=False)
    ).reshape(-1, 2)
    valleys = [start + area[start:stop].argmin() for start, stop in valley_ranges]
    splits = np.flatnonzero(np.diff(has_tissue, prepend=False, append=False)).tolist()
    for valley in sorted(valleys, key=area.__getitem__):
        if (
            has_tissue[valley]
            and min(abs(valley - split) for split in splits) * STATION_MM
            >= SHORTEST_TOOTH_MM
        ):
            splits.append(valley)
    min_area = max(_SPECK_MM2, _SPECK_SHARE * typical_area)
    return [
        (start, stop)
        for start, stop in pairwise(sorted(splits))
        if area[start:stop].max() >= min_area
    ]


def _align_segments(spans: np.ndarray, boundaries: np.ndarray) -> list[range]:
    """Align each segment to a possibly empty range of tooth positions using dynamic programming.

    Segment order is preserved, and positions are skipped only where the gap is wide enough for the
    missing teeth. ``spans`` and ``boundaries`` are in millimetres.
    """
    # Costs are indexed by (boundary, grid candidate). Transitions are indexed by (from boundary, to boundary)
    # and cost 0 if allowed, or infinity otherwise.
    expected = boundaries[:, None] * _SCALES + _SHIFTS
    n_positions = np.arange(len(boundaries)) - np.arange(len(boundaries))[:, None]
    widths = boundaries - boundaries[:, None]
    cost = np.tile(_DEFORMATION_PENALTY, (len(boundaries), 1))
    prev_stop = -np.inf
    history = []
    for start, stop in spans:
        skip_cost = np.where(
            (n_positions >= 0) & (0.6 * widths <= start - prev_stop), 0, np.inf
        )
        match_cost = np.where(
            n_positions >= 1 if stop - start > LONGEST_TOOTH_MM else n_positions == 1,
            0,
            np.inf,
        )
        start_cost = (cost[:, None] + skip_cost[:, :, None]).min(axis=0) + (
            expected - start
        ) ** 2
        stop_cost = (start_cost[:, None] + match_cost[:, :, None]).min(axis=0) + (
            expected - stop
        ) ** 2
        is_assigned = stop_cost <= cost + _UNASSIGNED_PENALTY
        history.append((is_assigned, cost, skip_cost, start_cost, match_cost))
        cost = np.where(is_assigned, stop_cost, cost + _UNASSIGNED_PENALTY)
        prev_stop = stop

    (grid_idx, boundary_idx), assignments = (
        np.unravel_index(cost.T.argmin(), cost.T.shape),
        [],
    )
    for is_assigned, prev_cost, skip_cost, start_cost, match_cost in reversed(history):
        start_idx = (start_cost[:, grid_idx] + match_cost[:, boundary_idx]).argmin()
        assignments.append(
            range(start_idx, boundary_idx)
            if is_assigned[boundary_idx, grid_idx]
            else range(0)
        )
        boundary_idx = (
            (prev_cost[:, grid_idx] + skip_cost[:, start_idx]).argmin()
            if assignments[-1]
            else boundary_idx
        )
    return assignments[::-1]


def number_teeth(
    jaw: str, stations: np.ndarray, tissue_mm3: np.ndarray, voxel_mm: float
) -> list[Tooth]:
    """Return one arch's teeth from left to right, given the tissue volume per station. Station 0 is at the front."""
    # Smooth over one voxel length (at least 1 mm) so that voxel grid aliasing does not create false valleys.
    voxel_mm = min(max(voxel_mm, 1.0), LONGEST_TOOTH_MM)
    stations_per_voxel = round(voxel_mm / STATION_MM)
    kernel = np.convolve(
        np.ones(stations_per_voxel), np.ones(stations_per_voxel // 2 + 1)
    )
    area = np.convolve(
        np.bincount(stations - stations.min(), tissue_mm3),
        kernel / kernel.sum() / STATION_MM,
    )
    segments = (
        np.array(_find_segments(area, voxel_mm), int).reshape(-1, 2)
        + stations.min()
        - len(kernel) // 2
    )

    cumulative_widths = np.cumsum(CROWN_WIDTHS)
    boundaries, (left, right) = (
        np.concatenate([-cumulative_widths[::-1], [0], cumulative_widths]),
        QUADRANTS[jaw],
    )
    fdi_numbers = [
        *range(10 * left + 8, 10 * left, -1),
        *range(10 * right + 1, 10 * right + 9),
    ]
    teeth = []
    for (start, stop), positions in zip(
        segments, _align_segments(segments * STATION_MM, boundaries)
    ):
        if positions:
            segment_boundaries = boundaries[positions.start : positions.stop + 1]
            splits = (
                np.rint(
                    np.interp(
                        segment_boundaries, segment_boundaries[[0, -1]], (start, stop)
                    )
                )
                .astype(int)
                .tolist()
            )
            teeth += [
                Tooth(*span, fdi_numbers[position], len(positions) > 1)
                for span, position in zip(pairwise(splits), positions)
            ]
    return teeth
