"""Smoothers that operate on an entire series at once.

Each solves one pentadiagonal linear system per series. A Spark task receives thousands of packed
series and NumPy vectorises each time step across them, so the cost is linear in the number of
points.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.operators.arrays import flatten, list_lengths, to_list_array


def hodrick_prescott(
    packed_df: DataFrame, keys: Sequence[str], smoothness: float, min_months: int = 3
) -> DataFrame:
    """Return ``(*keys, month, value, trend)`` for packed series of at least ``min_months`` values.

    Missing months contribute to the trend's curvature penalty but not to the fit term.
    """

    @F.arrow_udf("array<double>")
    def fit_trend(months: pa.Array, values: pa.Array) -> pa.Array:
        sizes = list_lengths(months)
        return to_list_array(
            _fit_smoothing_spline(flatten(months), flatten(values), sizes, smoothness),
            sizes,
        )

    return (
        packed_df.filter(F.size("month") >= min_months)
        .withColumn("trend", fit_trend("month", "value"))
        .select(*keys, F.inline(F.arrays_zip("month", "value", "trend")))
    )


class _BandedSystems:
    """Batched LDL factorisation of concatenated symmetric pentadiagonal matrices.

    ``off_diag1[i]`` couples unknown ``i`` with ``i + 1``, and ``off_diag2[i]`` with ``i + 2``. Both
    are zero across system boundaries, so reads into an adjacent system or the padding add nothing.
    """

    def __init__(
        self,
        diagonal: np.ndarray,
        off_diag1: np.ndarray,
        off_diag2: np.ndarray,
        sizes: np.ndarray,
    ):
        positions = _positions_in_series(sizes)
        self.steps = np.split(
            np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))[:-1]
        )
        d = np.ones(len(positions) + 2)
        l1 = np.zeros(len(positions) + 2)
        l2 = np.zeros(len(positions) + 2)
        for i in self.steps:
            d[i] = diagonal[i] - l1[i - 1] ** 2 * d[i - 1] - l2[i - 2] ** 2 * d[i - 2]
            l1[i] = (off_diag1[i] - l1[i - 1] * l2[i - 1] * d[i - 1]) / d[i]
            l2[i] = off_diag2[i] / d[i]
        self.factors = d, l1, l2

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        d, l1, l2 = self.factors
        x = np.r_[rhs, 0.0, 0.0]
        for i in self.steps:
            x[i] -= l1[i - 1] * x[i - 1] + l2[i - 2] * x[i - 2]
        for i in reversed(self.steps):
            x[i] = x[i] / d[i] - l1[i] * x[i + 1] - l2[i] * x[i + 2]
        return x[:-2]

    def inverse_bands(self) -> np.ndarray:
        """Return the inverse's diagonal and first two off-diagonals, by Takahashi's recursion."""
        d, l1, l2 = self.factors
        bands = diagonal, off_diag1, off_diag2 = np.zeros((3, len(d)))
        for i in reversed(self.steps):
            off_diag2[i] = -l1[i] * off_diag1[i + 1] - l2[i] * diagonal[i + 2]
            off_diag1[i] = -l1[i] * diagonal[i + 1] - l2[i] * off_diag1[i + 1]
            diagonal[i] = 1 / d[i] - l1[i] * off_diag1[i] - l2[i] * off_diag2[i]
        return bands[:, :-2]


def _fit_smoothing_spline(
    months: np.ndarray, values: np.ndarray, sizes: np.ndarray, smoothness: float
) -> np.ndarray:
    """Fit the trend as a discrete smoothing spline in Reinsch form.

    The trend's curvature is linear across a gap, so the only unknowns are the curvatures at the
    interior observed months. Gaps of any length add no cost and do not reduce precision.
    """
    positions = _positions_in_series(sizes)
    is_interior = (positions > 0) & (_lead(positions) > 0)
    next_gap = np.where(_lead(positions) > 0, _lead(months) - months, 1.0)
    prev_gap = _lag(next_gap)
    q_left = is_interior / prev_gap
    q_right = is_interior / next_gap
    q_centre = -q_left - q_right

    r_diag = (2 * prev_gap**2 + 1) / (6 * prev_gap) + (2 * next_gap**2 + 1) / (
        6 * next_gap
    )
    r_off_diag = (is_interior & _lead(is_interior)) * (next_gap**2 - 1) / (6 * next_gap)
    scaled_curvature = _BandedSystems(
        r_diag / smoothness + q_left**2 + q_centre**2 + q_right**2,
        r_off_diag / smoothness + q_centre * _lead(q_left) + q_right * _lead(q_centre),
        q_right * _lead(q_left, 2),
        sizes,
    ).solve(q_left * (_lag(values) - values) + q_right * (_lead(values) - values))
    return (
        values
        - _lag(q_right * scaled_curvature)
        - q_centre * scaled_curvature
        - _lead(q_left * scaled_curvature)
    )


def compute_factor_moments(
    month_precision: np.ndarray,
    quarter_precision: np.ndarray,
    month_information: np.ndarray,
    quarter_information: np.ndarray,
    sizes: np.ndarray,
    ar_coefficient: float,
) -> list[np.ndarray]:
    """Compute posterior moments of latent monthly AR(1) factors with unit variance.

    Equivalent to a Kalman smoother. Precision and information are the sums of
    ``loading**2 / noise`` and ``loading * observation / noise`` over the observations of a month,
    and of the quarter ending in that month if the quarter lies within the series. Returns the
    monthly and quarterly means, followed by their variances.
    """
    positions = _positions_in_series(sizes)
    has_previous = positions > 0
    has_next = _lead(positions) > 0
    ar_coupling = ar_coefficient / (1 - ar_coefficient**2)
    scaled_precision = (positions > 1) * quarter_precision / 9
    scaled_information = (positions > 1) * quarter_information / 3
    prior_precision = (
        1
        + ar_coefficient * ar_coupling * has_previous
        + ar_coefficient * ar_coupling * has_next
    )
    systems = _BandedSystems(
        prior_precision
        + month_precision
        + scaled_precision
        + _lead(scaled_precision)
        + _lead(scaled_precision, 2),
        -ar_coupling * has_next + _lead(scaled_precision) + _lead(scaled_precision, 2),
        _lead(scaled_precision, 2),
        sizes,
    )
    mean = systems.solve(
        month_information
        + scaled_information
        + _lead(scaled_information)
        + _lead(scaled_information, 2)
    )
    variance, lag1_covariance, lag2_covariance = systems.inverse_bands()
    covariance_sum = (
        _lag(lag1_covariance) + _lag(lag1_covariance, 2) + _lag(lag2_covariance, 2)
    )
    return [
        mean,
        (mean + _lag(mean) + _lag(mean, 2)) / 3,
        variance,
        (variance + _lag(variance) + _lag(variance, 2) + 2 * covariance_sum) / 9,
    ]


def _positions_in_series(sizes: np.ndarray) -> np.ndarray:
    """Return the 0-based position of each point within its series."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _lead(values: np.ndarray, offset: int = 1) -> np.ndarray:
    return np.roll(values, -offset)


def _lag(values: np.ndarray, offset: int = 1) -> np.ndarray:
    return np.roll(values, offset)
