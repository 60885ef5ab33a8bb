"""Outlier-robust linear regression. Each iteration runs a single fixed-size aggregation."""

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.operators.iteration import solve_fixed_point

# A row is downweighted once any of its values is this many inter-decile ranges from the median.
_LEVERAGE_THRESHOLD = 3.0

# Huber's constant: the loss is linear for residuals beyond this many standard deviations.
_HUBER_THRESHOLD = 1.345


def fit_robust_regression(
    training_df: DataFrame,
    feature_cols: Sequence[str],
    target_col: str,
    tolerance: float = 1e-6,
) -> Column:
    """Regress ``target_col`` on ``feature_cols`` and return the prediction as a column expression.

    Every row has a positive weight. Huber weights limit the influence of target outliers, and
    leverage weights that of feature outliers. Iteratively reweighted least squares runs until no
    coefficient changes by more than ``tolerance``, in units of the inter-decile ranges.
    """
    columns = [*feature_cols, target_col]
    deciles = training_df.approxQuantile(columns, [0.1, 0.5, 0.9], 1e-4)
    if not all(deciles):
        return F.lit(0.0)
    scaling_params = [(median, p90 - p10 or 1.0) for p10, median, p90 in deciles]
    scaled_cols = [
        (F.col(name) - median) / scale
        for name, (median, scale) in zip(columns, scaling_params)
    ]
    leverage_weight = (
        _LEVERAGE_THRESHOLD
        / F.greatest(F.lit(_LEVERAGE_THRESHOLD), *map(F.abs, scaled_cols))
    ) ** 6
    terms = [F.lit(1.0), *scaled_cols]
    term_names = [f"term_{i}" for i in range(len(terms))]
    moments_sql = ", ".join(
        f"avg(weight * {a} * {b})" for a, b in product(term_names, term_names)
    )

    def predict(coefficients: np.ndarray) -> Column:
        return sum(
            term * coefficient
            for term, coefficient in zip(terms, coefficients[:-1].tolist())
        )

    def refit(coefficients: np.ndarray) -> np.ndarray:
        """Return the updated intercept, slopes and residual standard deviation."""
        huber_delta = _HUBER_THRESHOLD * max(float(coefficients[-1]), tolerance)
        weight = (
            leverage_weight
            * huber_delta
            / F.greatest(F.abs(terms[-1] - predict(coefficients)), F.lit(huber_delta))
        )
        weighted_df = training_df.select(weight, *terms).toDF("weight", *term_names)
        gram = np.reshape(
            weighted_df.selectExpr(f"array({moments_sql})").first()[0], (len(terms), -1)
        )
        solution = np.linalg.lstsq(gram[:-1, :-1], gram[:-1, -1])[0]
        variance = (gram[-1, -1] - solution @ gram[:-1, -1]) / gram[0, 0]
        return np.r_[solution, max(variance, 0) ** 0.5]

    median, scale = scaling_params[-1]
    return median + scale * predict(
        solve_fixed_point(refit, np.eye(len(terms))[-1], tolerance)
    )
