"""Simplification and smoothing of cleaned tracks, per vessel-day (at most 86,400 rows)."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from searoom.operators.batches import Batches
from searoom.tracks.cleaning import POSITION_KEY
from searoom.tracks.scan import (
    Fixes,
    metres_between,
    map_vessel_days,
    rebatch_by_vessel_day,
)


def simplify(tracks: DataFrame, tolerance_m: float = 50.0) -> DataFrame:
    """Keep only the rows needed to interpolate each dropped row, at its timestamp, to within `tolerance_m`.

    Implements the top-down time-ratio algorithm of Meratnia and de By (EDBT 2004).
    """
    positions = tracks.select(POSITION_KEY)
    return map_vessel_days(
        positions, partial(_simplify_batches, tolerance_m=tolerance_m), positions.schema
    )


def _simplify_batches(batches: Batches, tolerance_m: float) -> Batches:
    for batch in rebatch_by_vessel_day(batches):
        yield batch.filter(_simplification_mask(Fixes.of(batch), tolerance_m))


def _simplification_mask(fixes: Fixes, tolerance_m: float) -> np.ndarray:
    """Return a mask of rows to keep, splitting segments at their maximum-error row until all are within tolerance."""
    seconds, latitude, longitude, is_day_start = fixes
    keep_mask = is_day_start | np.roll(is_day_start, -1)
    pending = np.flatnonzero(~keep_mask)
    while len(pending):
        vertices = np.flatnonzero(keep_mask)
        segment = np.searchsorted(vertices, pending)
        start, end = vertices[segment - 1], vertices[segment]
        fraction = (seconds[pending] - seconds[start]) / (seconds[end] - seconds[start])
        interpolated = (
            axis[start] + (axis[end] - axis[start]) * fraction
            for axis in (latitude, longitude)
        )
        error = metres_between(
            latitude[pending], longitude[pending], *interpolated
        ).round(3)

        max_error = np.zeros(len(vertices))
        np.maximum.at(max_error, segment, error)
        exceeds_tolerance = max_error[segment] > tolerance_m
        split_candidates = np.flatnonzero(
            exceeds_tolerance & (error == max_error[segment])
        )
        _, first_per_segment = np.unique(segment[split_candidates], return_index=True)
        keep_mask[pending[split_candidates[first_per_segment]]] = True
        pending = pending[exceeds_tolerance & ~keep_mask[pending]]
    return keep_mask


def smooth(
    tracks: DataFrame, stiffness: float = 1000.0, max_gap_seconds: int = 600
) -> DataFrame:
    """Reduce GPS noise in tracks with a Whittaker smoother for irregularly sampled data.

    For each coordinate, this minimizes the squared residuals plus `stiffness` times the squared acceleration
    integrated over time, so constant-velocity motion is unchanged. Tracks are split at day boundaries, long
    gaps and the antimeridian.
    """
    smooth_batches = partial(
        _smooth_batches, stiffness=stiffness, max_gap_seconds=max_gap_seconds
    )
    schema = (
        "mmsi string, ts timestamp, smooth_latitude double, smooth_longitude double"
    )
    return map_vessel_days(tracks.select(POSITION_KEY), smooth_batches, schema)


def _smooth_batches(
    batches: Batches, stiffness: float, max_gap_seconds: int
) -> Batches:
    for batch in rebatch_by_vessel_day(batches):
        smoothed = _smooth_positions(Fixes.of(batch), stiffness, max_gap_seconds)
        yield pa.record_batch(
            [batch["mmsi"], batch["ts"], smoothed.real, smoothed.imag],
            names=["mmsi", "ts", "smooth_latitude", "smooth_longitude"],
        )


def _smooth_positions(
    fixes: Fixes, stiffness: float, max_gap_seconds: int
) -> np.ndarray:
    """Smooth all segments of a batch as one banded system, encoding each position as a complex number.

    Solving for the small correction rather than the absolute position preserves the precision of the input.
    """
    position = fixes.latitude + 1j * fixes.longitude
    gap = np.diff(fixes.second)
    same_segment = (
        ~fixes.opens_day[1:]
        & (gap <= max_gap_seconds)
        & (np.abs(np.diff(fixes.longitude)) <= 180)
    )
    gap = np.where(same_segment, gap, 1)

    # Three-point stencil: each interior row's velocity change affects the previous, current and next rows.
    weight = np.where(
        same_segment[:-1] & same_segment[1:], 2 * stiffness / (gap[:-1] + gap[1:]), 0.0
    )
    stencil = (1 / gap[:-1], -1 / gap[:-1] - 1 / gap[1:], 1 / gap[1:])
    velocity_change = np.diff(np.diff(position) / gap)
    bands = np.zeros((3, len(position)))
    rhs = np.zeros_like(position)
    bands[0] = 1
    for offset, coefficient in enumerate(stencil):
        rows = slice(offset, offset + len(weight))
        rhs[rows] -= weight * coefficient * velocity_change
        for band in range(offset + 1):
            bands[band, rows] += weight * coefficient * stencil[offset - band]
    return position + _solve_banded(bands, rhs)


def _solve_banded(bands: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a positive definite pentadiagonal system; `bands[k, i]` is the entry at (i, i - k).

    Pairing up the rows makes the system block tridiagonal with 2x2 blocks.
    """
    size = len(rhs)
    diagonal, subdiag_1, subdiag_2 = np.pad(bands, [(0, 0), (0, size % 2)])
    diagonal[size:] = 1
    diag_blocks = np.array(
        [[diagonal[::2], subdiag_1[1::2]], [subdiag_1[1::2], diagonal[1::2]]]
    )
    lower_blocks = np.array(
        [
            [subdiag_2[::2], subdiag_1[::2]],
            [np.zeros_like(subdiag_2[::2]), subdiag_2[1::2]],
        ]
    )
    return _solve_by_cyclic_reduction(
        diag_blocks, lower_blocks, np.pad(rhs, (0, size % 2)).reshape(-1, 1, 2).T
    ).T.ravel()[:size]


def _solve_by_cyclic_reduction(
    diag: np.ndarray, lower: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a block tridiagonal system: eliminate the odd blocks, recurse on the even ones, then back-substitute.

    Blocks are stacked along the last axis. `lower` couples each block to the previous one. Its first block is
    zero, which cancels the values that `np.roll` wraps around.
    """
    size = diag.shape[2]
    if size == 1:
        return _multiply_blocks(_invert_blocks(diag), rhs)
    if size % 2:
        diag = np.dstack([diag, np.eye(2)])
        lower = np.dstack([lower, np.zeros((2, 2))])
        rhs = np.dstack([rhs, np.zeros((2, 1))])
    odd_inverse = _invert_blocks(diag[..., 1::2])
    even_lower = lower[..., ::2]
    even_upper = lower[..., 1::2].swapaxes(0, 1)
    # Each odd solution block is `constant` minus `left_coeff` and `right_coeff` times its even neighbours.
    constant = _multiply_blocks(odd_inverse, rhs[..., 1::2])
    left_coeff = _multiply_blocks(odd_inverse, lower[..., 1::2])
    right_coeff = _multiply_blocks(
        odd_inverse, np.roll(even_lower, -1, 2).swapaxes(0, 1)
    )
    even = _solve_by_cyclic_reduction(
        diag[..., ::2]
        - _multiply_blocks(even_upper, left_coeff)
        - _multiply_blocks(even_lower, np.roll(right_coeff, 1, 2)),
        -_multiply_blocks(even_lower, np.roll(left_coeff, 1, 2)),
        rhs[..., ::2]
        - _multiply_blocks(even_upper, constant)
        - _multiply_blocks(even_lower, np.roll(constant, 1, 2)),
    )
    odd = (
        constant
        - _multiply_blocks(left_coeff, even)
        - _multiply_blocks(right_coeff, np.roll(even, -1, 2))
    )
    return np.stack([even, odd], axis=3).reshape(2, 1, -1)[..., :size]


def _multiply_blocks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left[:, :1] * right[0] + left[:, 1:] * right[1]


def _invert_blocks(blocks: np.ndarray) -> np.ndarray:
    (a, b), (c, d) = blocks
    return np.array([[d, -b], [-c, a]]) / (a * d - b * c)
