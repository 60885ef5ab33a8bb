"""Deterministic deduplication and upserts.

These use aggregations, so map-side partial aggregation handles skew: a key with a billion
duplicates shuffles only one row per task. Null keys are treated like any other key, and all output
columns come from the same row. ``order`` is a list of SQL expressions, compared from left to right
with nulls first.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.operators.lookups import lookup

_NUMERIC_TYPES = {"int", "bigint", "double"}


def keep_last(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the last row by ``order``."""
    return _deduplicate_by(F.max_by, rows, keys, order)


def keep_first(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order``."""
    return _deduplicate_by(F.min_by, rows, keys, order)


def apply_changes(
    base: DataFrame, changes: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Upsert ``changes`` into ``base``, keeping the last row per key by ``order``.

    ``base`` must have one row per key. Only rows with a changed key are aggregated. If the changed
    keys are small enough for Spark to broadcast, the rest of the base is not shuffled.
    """
    changed_keys = changes.select(*keys).distinct()
    candidates_df = union_by_name(
        lookup(base, changed_keys, keys, "left_semi"), changes
    )
    return union_by_name(
        keep_last(candidates_df, keys, order),
        lookup(base, changed_keys, keys, "left_anti"),
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _deduplicate_by(
    agg_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    non_key_types = {name: dtype for name, dtype in rows.dtypes if name not in keys}
    if [non_key_types.get(name) for name in order] == ["bigint"] and set(
        non_key_types.values()
    ) <= _NUMERIC_TYPES:
        # Numeric columns allow hash aggregation, whereas a struct forces sort-based aggregation.
        sort_key = F.coalesce(*order, F.lit(-(2**63)))
        return rows.groupBy(*keys).agg(
            *(agg_func(F.col(name), sort_key).alias(name) for name in non_key_types)
        )
    selected_row = agg_func(
        F.struct(*non_key_types), F.struct(*map(F.expr, order))
    ).alias("winner")
    return rows.groupBy(*keys).agg(selected_row).select(*keys, "winner.*")
