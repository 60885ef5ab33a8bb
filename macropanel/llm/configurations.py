"""Bin packing for few distinct item sizes, by solving and rounding the configuration LP.

A configuration is the number of items of each size in one bin. Runtime depends on the number of
sizes and the capacity, not on the number of items (Gilmore and Gomory, 1961).
"""

import numpy as np

_EPSILON = 1e-7

# Every basis is a feasible packing, so it is safe to stop early after this many stalled rounds.
_MAX_STALLED_ROUNDS = 25

PackingPlan = list[tuple[np.ndarray, int]]


def plan_bins(
    sizes: np.ndarray, counts: np.ndarray, capacity: int, tolerance: float = 1e-4
) -> PackingPlan:
    """Return ``(configuration, bin count)`` pairs that pack exactly ``counts`` items of each size.

    ``sizes`` must be non-increasing. The linear program is optimized until the relative improvement
    falls below ``tolerance``, then rounded. The few remaining items are packed first-fit decreasing.
    """
    if not len(sizes):
        return []
    basis, bin_counts = _solve_lp_relaxation(sizes, counts, capacity, tolerance)
    plan, remaining = [], counts.copy()

    def add_bins(configuration: np.ndarray, max_bins: float) -> None:
        is_used = configuration > 0
        num_bins = int(
            min(max_bins, (remaining[is_used] // configuration[is_used]).min())
        )
        if num_bins > 0:
            plan.append((configuration, num_bins))
            remaining[:] -= num_bins * configuration

    floor_counts = np.floor(bin_counts + _EPSILON)
    for configuration, num_bins in zip(basis, floor_counts):
        add_bins(configuration, num_bins)
    for i in np.argsort(floor_counts - bin_counts, kind="stable"):
        add_bins(basis[i], round(bin_counts[i] - floor_counts[i]))
    while remaining.any():
        add_bins(_first_fit(sizes, remaining, capacity), np.inf)
    return plan


def _first_fit(sizes: np.ndarray, available: np.ndarray, free_space: int) -> np.ndarray:
    configuration = np.zeros(len(sizes), np.int64)
    while (fits := (sizes <= free_space) & (configuration < available)).any():
        configuration[fits.argmax()] += 1
        free_space -= sizes[fits.argmax()]
    return configuration


def _solve_lp_relaxation(
    sizes: np.ndarray, counts: np.ndarray, capacity: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation using the revised simplex method with column generation.

    Return the basis, with one configuration per row, and the fractional bin count of each.
    """
    rng = np.random.default_rng(0)
    basis = np.diag(capacity // sizes)
    dual_prices = 1 / (capacity // sizes)
    basis_inverse = np.diag(dual_prices)
    # Groups have equal counts, so perturb them to avoid many degenerate pivots.
    bin_counts = dual_prices * (counts + rng.uniform(0, 1e-3, len(counts)))
    objective_history = [np.inf] * _MAX_STALLED_ROUNDS
    while bin_counts.sum() < objective_history[-_MAX_STALLED_ROUNDS] * (1 - tolerance):
        objective_history.append(bin_counts.sum())
        candidates = _solve_pricing_knapsack(sizes, dual_prices, capacity, rng)
        rows, cols = np.nonzero(candidates)
        # The current bin count divided by the highest candidate value is a lower bound on the optimum.
        is_optimal = True
        while (
            values := np.bincount(rows, candidates[rows, cols] * dual_prices[cols])
        ).max() > 1 + tolerance:
            entering = candidates[values.argmax()]
            is_optimal = False
            direction = (basis_inverse[:, entering > 0] * entering[entering > 0]).sum(
                axis=1
            )
            limiting = np.flatnonzero(direction > _EPSILON)
            leaving = limiting[(bin_counts[limiting] / direction[limiting]).argmin()]
            pivot_row, step = (
                array[leaving] / direction[leaving]
                for array in (basis_inverse, bin_counts)
            )
            direction[leaving] -= 1
            needs_update = np.abs(direction) > _EPSILON**2
            basis_inverse[needs_update] -= np.outer(direction[needs_update], pivot_row)
            bin_counts -= direction * step
            dual_prices -= (values.max() - 1) * pivot_row
            basis[leaving] = entering
        if is_optimal:
            break
    return basis, bin_counts


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int, rng: np.random.Generator
) -> np.ndarray:
    """Solve the pricing knapsack: for each size, find the highest-value configuration containing it.

    Ties are broken at random, so that the candidates do not all use the same few items.
    """
    best_value = np.r_[np.zeros(capacity + 1), np.full(capacity, -np.inf)]

    def evaluate_items(capacities: np.ndarray) -> np.ndarray:
        """Return the best value for each capacity and each choice of first item size."""
        return best_value[capacities[:, None] - sizes] + dual_prices

    for start in range(sizes[-1], capacity - sizes[-1] + 1, sizes[-1]):
        capacities = np.arange(start, start + sizes[-1])
        best_value[capacities] = evaluate_items(capacities).max(axis=1, initial=0)
    candidates = np.eye(len(sizes), dtype=np.int64)
    free_space = capacity - sizes
    while len(active_rows := np.flatnonzero(best_value[free_space] > 0)):
        item_values = evaluate_items(free_space[active_rows])
        best_items = (item_values + rng.uniform(0, _EPSILON, item_values.shape)).argmax(
            axis=1
        )
        candidates[active_rows, best_items] += 1
        free_space[active_rows] -= sizes[best_items]
    return candidates
