"""Temporal disaggregation of quarterly means to months with the proportional Denton method.

The method minimises month-to-month changes in the value-to-indicator ratio. There is no initial
condition (Cholette, 1984), so a constant ratio is reproduced exactly.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.operators.arrays import flatten, list_lengths, spans, to_list_array
from macropanel.operators.timeseries import pack

# The sum of the two squared differences within a quarter, as a quadratic form of its three ratios.
_WITHIN_QUARTER_PENALTY = np.array([[1, -1, 0], [-1, 2, -1], [0, -1, 1]])


def disaggregate_quarters(quarters_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Expand each quarter into three ``(*keys, month, indicator, reported, value)`` rows.

    Each input row holds the index of the quarter's first ``month``, its ``reported`` mean and an
    array of three positive ``indicators``. Consecutive quarters of a key are fitted jointly.
    """

    @F.arrow_udf("array<double>")
    def fit_denton(
        months: pa.Array, reported: pa.Array, indicators: pa.Array
    ) -> pa.Array:
        sizes = list_lengths(months)
        has_previous = (spans(0, sizes) > 0) & (
            np.diff(flatten(months), prepend=0) == 3
        )
        values = denton(
            flatten(reported), flatten(indicators).reshape(-1, 3), has_previous
        )
        return to_list_array(values.ravel(), 3 * sizes)

    values = F.posexplode_outer(fit_denton("month", "reported", "indicators")).alias(
        "at", "value"
    )
    return (
        pack(quarters_df, keys, "month", "reported", "indicators")
        .withColumn("indicators", F.flatten("indicators"))
        .select("*", values)
        .selectExpr(
            *keys,
            "month[at DIV 3] + at % 3 AS month",
            "indicators[at] AS indicator",
            "reported[at DIV 3] AS reported",
            "value",
        )
    )


def denton(
    reported: np.ndarray, indicators: np.ndarray, has_previous: np.ndarray
) -> np.ndarray:
    """Return monthly values for concatenated runs of consecutive quarters.

    ``has_previous`` marks the quarters that continue a run. The backward pass solves each quarter's
    optimal ratios as a linear function of the preceding ratio, which leaves a quadratic cost in that
    ratio. The forward pass then substitutes the values. Both passes are vectorised across runs, so
    the cost is linear in the number of quarters.
    """
    num_quarters = len(reported)
    indicator_means = indicators.mean(axis=1)
    run_position = spans(0, np.diff(np.flatnonzero(~has_previous), append=num_quarters))
    indices_by_position = np.split(
        np.argsort(run_position, kind="stable"),
        np.cumsum(np.bincount(run_position))[:-1],
    )
    lhs = np.zeros((num_quarters, 4, 4))
    rhs = np.zeros((num_quarters, 4, 2))
    lhs[:, :3, :3] = _WITHIN_QUARTER_PENALTY
    lhs[:, 0, 0] += has_previous
    lhs[:, 3, :3] = lhs[:, :3, 3] = indicators / indicator_means[:, None] / 3
    rhs[:, 3, 0], rhs[:, 0, 1] = reported / indicator_means, has_previous
    for indices in reversed(indices_by_position):
        rhs[indices] = np.linalg.solve(lhs[indices], rhs[indices])
        successors = indices[has_previous[indices]]
        lhs[successors - 1, 2, 2] += 1 - rhs[successors, 0, 1]
        rhs[successors - 1, 2, 0] += rhs[successors, 0, 0]
    ratios = rhs[:, :3, 0]
    for indices in indices_by_position[1:]:
        ratios[indices] += rhs[indices, :3, 1] * ratios[indices - 1, 2:]
    return ratios * indicators
