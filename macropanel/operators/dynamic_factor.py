"""A single-factor dynamic model for monthly and quarterly signals with gaps and ragged edges.

Each location has a latent monthly factor. A monthly reading is its signal's loading times the
factor, plus noise; a quarterly reading uses the factor's three-month mean instead (following
Mariano and Murasawa, 2003). Loadings and noise variances are pooled across locations, so locations
with few signals borrow strength from the rest. They are estimated by expectation-maximisation (EM):
each iteration smooths the locations within their partitions and aggregates five sufficient
statistics per signal.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.operators.arrays import flatten, list_lengths, spans
from macropanel.operators.iteration import solve_fixed_point
from macropanel.operators.smoothing import compute_factor_moments
from macropanel.operators.timeseries import pack
from macropanel.storage.scratch import stage_to_parquet

# Lower bound on the noise variance, so the factor cannot collapse onto a single signal.
_MIN_NOISE = 0.1

# Shrink loadings towards zero with this many pseudo-observations uncorrelated with the factor.
_PRIOR_READINGS = 10

_SUFFICIENT_STATS = ["readings", "square", "cross", "power", "energy"]


def fit_dynamic_factor(
    readings_df: DataFrame,
    anchor_signal: str,
    tolerance: float = 1e-4,
    persistence: float = 0.95,
) -> tuple[DataFrame, DataFrame]:
    """Estimate ``(location, month, factor, std_error)`` and ``(signal, loading, noise, readings)``.

    ``readings_df`` is ``(location, signal, month, quarterly, value)`` with one standardised value
    per signal and month; a quarter is dated by its last month. EM is initialised from
    ``anchor_signal``, which sets the factor's sign, and each iteration rescales the factor to a mean
    square of 1. It converges when no loading or log noise changes by more than ``tolerance``.
    """
    locations_df = stage_to_parquet(
        pack(readings_df, ["location"], "month", "signal", "quarterly", "value")
    )
    signals_df = locations_df.select(
        F.explode(F.array_distinct("signal")).alias("signal")
    ).distinct()
    signals = signals_df.orderBy("signal").toArrow()["signal"].combine_chunks()
    counts = np.zeros(len(signals), np.int64)

    def run_em_step(weights: np.ndarray) -> np.ndarray:
        def compute_partial_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield _Posterior(batch, signals, weights, persistence).sums()

        schema = ", ".join(
            ["signal long", *(f"{name} double" for name in _SUFFICIENT_STATS)]
        )
        stats = (
            locations_df.mapInArrow(compute_partial_stats, schema)
            .groupBy("signal")
            .sum(*_SUFFICIENT_STATS)
            .toArrow()
        )
        counts[:], sum_yy, sum_xy, sum_xx, sum_factor_sq = map(
            np.array, stats.sort_by("signal").columns[1:]
        )
        loading = sum_xy / (sum_xx + _PRIOR_READINGS)
        noise = (sum_yy - 2 * loading * sum_xy + loading**2 * sum_xx) / counts
        scale = np.sqrt(sum_factor_sq.sum() / max(counts.sum(), 1))
        return np.array([loading * scale, np.log(np.maximum(noise, _MIN_NOISE))])

    initial_loadings = np.where(pc.equal(signals, anchor_signal), 1.0, 0.01)
    weights = solve_fixed_point(
        run_em_step,
        np.array([initial_loadings, np.full(len(initial_loadings), -1.0)]),
        tolerance,
    )

    def smooth_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _Posterior(batch, signals, weights, persistence).factor()

    fitted_columns = [signals, weights[0], np.exp(weights[1]), counts]
    loadings = pa.table(fitted_columns, ["signal", "loading", "noise", "readings"])
    schema = "location string, month int, factor double, std_error double"
    return locations_df.mapInArrow(
        smooth_factors, schema
    ), readings_df.sparkSession.createDataFrame(loadings)


class _Posterior:
    """Factor posterior for a batch of locations, given each signal's loading and log noise."""

    def __init__(
        self,
        batch: pa.RecordBatch,
        signals: pa.Array,
        weights: np.ndarray,
        persistence: float,
    ):
        self.locations = batch["location"]
        self.values = flatten(batch["value"])
        self.signal = pc.index_in(pc.list_flatten(batch["signal"]), signals).to_numpy()
        self.kind = pc.list_flatten(batch["quarterly"]).cast(pa.int32()).to_numpy()
        months = flatten(batch["month"])
        counts = list_lengths(batch["month"])
        offsets = np.cumsum(counts) - counts
        self.first = np.minimum.reduceat(months - 2 * self.kind, offsets)
        self.sizes = np.maximum.reduceat(months, offsets) - self.first + 1
        self.slot = months + np.repeat(
            np.cumsum(self.sizes) - self.sizes - self.first, counts
        )

        loading = weights[0][self.signal]
        num_slots = self.sizes.sum()
        weighted_loading = loading / np.exp(weights[1])[self.signal]
        precision, information = (
            np.bincount(
                self.kind * num_slots + self.slot,
                weighted_loading * term,
                2 * num_slots,
            ).reshape(2, -1)
            for term in (loading, self.values)
        )
        moments = compute_factor_moments(
            *precision, *information, self.sizes, persistence
        )
        self.mean, self.variance = np.reshape(moments, (2, 2, -1))

    def sums(self) -> pa.RecordBatch:
        second_moment = self.mean**2 + self.variance
        observed_index = (self.kind, self.slot)
        cross_moment = self.values * self.mean[observed_index]
        terms = (
            None,
            self.values**2,
            cross_moment,
            second_moment[observed_index],
            second_moment[0, self.slot],
        )
        totals = [np.bincount(self.signal, term).astype(float) for term in terms]
        return pa.record_batch(
            [np.arange(len(totals[0])), *totals], ["signal", *_SUFFICIENT_STATS]
        )

    def factor(self) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "location": self.locations.take(
                    np.repeat(np.arange(len(self.sizes)), self.sizes)
                ),
                "month": spans(self.first, self.sizes).astype(np.int32),
                "factor": self.mean[0],
                "std_error": np.sqrt(self.variance[0]),
            }
        )
