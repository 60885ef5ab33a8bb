"""Helpers for processing bounded batches of rows with NumPy inside Spark tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData

ListColumn = pa.Array | pa.ChunkedArray


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Repartition and group by ``keys``, for compute-heavy work on small data.

    An explicit partition count stops AQE from coalescing the small partitions into one task.
    """
    return df.repartition(get_shuffle_partitions(df), *keys).groupBy(*keys)


def repartition_round_robin(
    df: DataFrame, max_partitions: int | None = None
) -> DataFrame:
    """Distribute compute-heavy rows round-robin across all tasks, up to ``max_partitions``."""
    num_partitions = max(
        get_shuffle_partitions(df), df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartition(min(num_partitions, max_partitions or num_partitions))


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def flatten(lists: ListColumn) -> np.ndarray:
    """Flatten a list column into a NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def list_lengths(lists: ListColumn) -> np.ndarray:
    """Return the number of elements in each list."""
    return pc.list_value_length(lists).to_numpy()


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Split flat values into an Arrow list array with the given sizes (inverse of ``flatten``)."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), values
    )


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def densify(
    times: ListColumn,
    values: ListColumn,
    missing: float = 0.0,
    axis: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a dense matrix with one row per sparse vector, and the sorted times of its columns."""
    flat_times = flatten(times)
    axis = np.unique(flat_times) if axis is None else axis
    matrix = np.full((len(times), len(axis)), missing)
    row_indices = np.repeat(np.arange(len(times)), list_lengths(times))
    matrix[row_indices, np.searchsorted(axis, flat_times)] = flatten(values)
    return matrix, axis
