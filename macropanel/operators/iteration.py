"""Accelerated fixed-point iteration, so that a fit converges in few passes over the data."""

from collections import deque
from collections.abc import Callable

import numpy as np

# Number of recent iterations used to extrapolate the next estimate.
_ANDERSON_DEPTH = 6


def solve_fixed_point(
    update_fn: Callable[[np.ndarray], np.ndarray],
    initial_estimate: np.ndarray,
    tolerance: float,
    max_iterations: int = 1000,
) -> np.ndarray:
    """Iterate ``update_fn`` until no coefficient changes by more than ``tolerance``.

    Uses Anderson acceleration (Anderson, 1965): the next estimate is the combination of recent
    results that minimises the residual. The history is reset whenever the residual norm grows.
    Raises ``ArithmeticError`` if the fit does not converge within ``max_iterations``.
    """
    estimate = initial_estimate
    residuals = deque(maxlen=_ANDERSON_DEPTH)
    results = deque(maxlen=_ANDERSON_DEPTH)
    for _ in range(max_iterations):
        result = update_fn(estimate)
        residual = (result - estimate).ravel()
        if np.abs(residual).max(initial=0) <= tolerance:
            return result
        if residuals and np.linalg.norm(residual) > np.linalg.norm(residuals[-1]):
            residuals.clear()
            results.clear()
        residuals.append(residual)
        results.append(result.ravel())
        weights = np.linalg.lstsq(np.diff(residuals, axis=0).T, residual)[0]
        estimate = result - (weights @ np.diff(results, axis=0)).reshape(result.shape)
    raise ArithmeticError(f"the fit has not settled after {max_iterations} passes")
