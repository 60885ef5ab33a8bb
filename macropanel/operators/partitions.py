"""Helpers for sizing shuffles by row count.

Spark sizes scans and shuffles by compressed bytes. Long-format tables repeat their keys, so a
default-sized task holds millions of rows, and its hash table or sort buffer is many times larger
than its input.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 500_000

# Minimum number of rows that justifies using another core.
_ROWS_PER_CORE = 10_000


def task_count(spark: SparkSession, num_rows: int) -> int:
    """Return enough tasks to stay within ``ROWS_PER_TASK`` rows each and keep the cores busy."""
    num_cores = min(spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_CORE)
    return max(2, num_cores, math.ceil(num_rows / ROWS_PER_TASK))


def max_unbuffered_task_count(spark: SparkSession) -> int:
    """Return the highest partition count at which shuffle writers do not buffer rows in memory."""
    return int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))


def repartition_by_row_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows and repartition by ``keys``, deriving the partition count from the result.

    Downstream aggregations and windows whose keys include ``keys`` need no further shuffle. This
    suits keys with few rows each, where map-side aggregation would use a lot of memory for little
    gain. All rows for a key go through one task, but occupy a single entry in its hash table.
    """
    return df.repartition(task_count(df.sparkSession, df.count()), *keys)
