"""Lookup joins that tolerate skewed join keys.

Lookup tables grow with the data, so nothing here forces a broadcast. Spark broadcasts a table whose
measured size is under ``spark.sql.autoBroadcastJoinThreshold``; otherwise it shuffles, and adaptive
query execution splits skewed partitions. That requires both sides to come directly from a shuffle,
which is not the case in a plain join to an aggregate on the same key. A null-safe join always
shuffles on its own derived keys, so also use ``lookup`` to join rows to per-key aggregates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.columns import all_of

# A member list: a single-column DataFrame, a sequence, or a semicolon-delimited string.
Members = DataFrame | Sequence[str] | str


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the non-key columns of ``lookup_df`` by null-safe join. Duplicate keys multiply rows."""
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def filter_by_members(df: DataFrame, column: str, members: Members) -> DataFrame:
    """Keep rows whose ``column`` is in ``members``, ignoring duplicate and null members."""
    if isinstance(members, DataFrame):
        return lookup(df, members.toDF(column).dropna(), [column], "left_semi")
    return df.filter(F.col(column).isin(_parse_members(members)))


def members_to_df(spark: SparkSession, members: Members) -> DataFrame:
    """Convert any form of member list to a DataFrame of distinct, non-null members."""
    if not isinstance(members, DataFrame):
        members = spark.range(1).select(
            F.explode(F.lit(_parse_members(members)).cast("array<string>"))
        )
    return members.dropna().distinct()


def _parse_members(members: Sequence[str] | str) -> list[str]:
    return members.split(";") if isinstance(members, str) else list(members)
