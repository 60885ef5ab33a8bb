"""Ordering of vectors by similarity, so that contiguous ranges have tight score bounds.

The ordering affects only how much a search can prune, never its results.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.llm.documents import broadcast
from macropanel.operators.arrays import ListColumn, flatten, list_lengths
from macropanel.operators.ranking import with_global_row_number

# Cells are collected and broadcast, so both their count and their dimensionality are capped.
_MAX_CELLS = 4096
_MAX_TERMS = 1024

# Target number of vectors per cell.
_ROWS_PER_CELL = 64


@dataclass
class CellBounds:
    """Each cell's inclusive position range and its min/max values in the leading dimensions."""

    first: np.ndarray
    last: np.ndarray
    minima: np.ndarray
    maxima: np.ndarray

    def bounds(self, queries: ListColumn) -> np.ndarray:
        """Return score upper bounds indexed ``[query, cell]``, with a margin for rounding error."""
        num_dims = self.minima.shape[1]
        weights = padded(queries, num_dims).astype(float)
        max_magnitude = np.abs(weights) @ np.maximum(self.maxima, -self.minima).T
        upper_bounds = (
            score_upper_bounds(weights, self.minima, self.maxima) + 1e-9 * max_magnitude
        )
        upper_bounds[list_lengths(queries) > num_dims] = np.inf
        return upper_bounds


def order_by_similarity(vectors: DataFrame) -> tuple[DataFrame, CellBounds]:
    """Add a 1-based ``position`` to a non-empty DataFrame of ``vec_id`` and ``vector``.

    Each vector is assigned to the cell of its nearest sampled pivot, and nearby cells are ordered
    consecutively. ``vectors`` is scanned multiple times.
    """
    num_pivots = min(vectors.count() // _ROWS_PER_CELL + 1, _MAX_CELLS)
    hashed_df = vectors.select(
        F.xxhash64("*").alias("draw"), F.slice("vector", 1, _MAX_TERMS)
    )
    sample = hashed_df.orderBy("draw").limit(num_pivots).toArrow()[1]
    num_dims = max(int(np.quantile(list_lengths(sample), 0.99, method="lower")), 1)
    pivots = np.unique(padded(sample, num_dims).astype(float), axis=0)
    pivots_bc = broadcast(vectors, pivots[bisection_order(pivots, 1)])

    @F.arrow_udf("bigint")
    def assign_cell(vector: pa.Array) -> pa.Array:
        half_sq_norms = (pivots_bc.value**2).sum(axis=1) / 2
        cells = []
        for start in range(0, len(vector), 1024):
            points = padded(vector.slice(start, 1024), num_dims).astype(float)
            cells.append((points @ pivots_bc.value.T - half_sq_norms).argmax(axis=1))
        return pa.array(np.concatenate(cells))

    ordered_df = with_global_row_number(
        vectors.withColumn("cell", assign_cell("vector")), ["cell", "vec_id"]
    )
    components = [f"coalesce(get(vector, {dim}), 0)" for dim in range(num_dims)]
    min_max_exprs = (
        ", ".join(f"{agg}({x})" for x in components) for agg in ("min", "max")
    )
    first, last, *min_max_arrays = (
        ordered_df.groupBy("cell")
        .agg(
            F.min("position"),
            F.max("position"),
            *(F.expr(f"array({e})") for e in min_max_exprs),
        )
        .drop("cell")
        .toArrow()
    )
    min_max_matrices = (
        padded(values, num_dims).astype(float) for values in min_max_arrays
    )
    return ordered_df.drop("cell"), CellBounds(
        first.to_numpy(), last.to_numpy(), *min_max_matrices
    )


def bisection_order(points: np.ndarray, leaf_size: int) -> np.ndarray:
    """Return an ordering in which each consecutive group of ``leaf_size`` points is compact.

    Points are recursively bisected along the axis between two distant points.
    """
    order = np.arange(len(points))
    stack = [(0, len(points))]
    while stack:
        start, end = stack.pop()
        if end - start > leaf_size:
            subset = points[order[start:end]]
            pivot_a = subset[((subset - subset[0]) ** 2).sum(axis=1).argmax()]
            pivot_b = subset[((subset - pivot_a) ** 2).sum(axis=1).argmax()]
            order[start:end] = order[start:end][
                np.argsort(subset @ (pivot_b - pivot_a), kind="stable")
            ]
            mid = start + leaf_size * ((end - start + leaf_size - 1) // leaf_size // 2)
            stack += [(start, mid), (mid, end)]
    return order


def score_upper_bounds(
    queries: np.ndarray, minima: np.ndarray, maxima: np.ndarray
) -> np.ndarray:
    """Return ``[query, range]`` dot product bounds: the sum of each dimension's max contribution."""
    return np.maximum(queries, 0) @ maxima.T + np.minimum(queries, 0) @ minima.T


def padded(vectors: ListColumn, width: int) -> np.ndarray:
    """Convert integer vectors to a matrix, truncating or zero-padding each to ``width``."""
    matrix = np.zeros((len(vectors), width), np.int64)
    if len(vectors):
        lengths = list_lengths(vectors)
        truncated = (
            pc.list_slice(vectors, 0, width) if lengths.max() > width else vectors
        )
        matrix[np.arange(width) < lengths[:, None]] = flatten(truncated)
    return matrix
