"""Distributed row numbering that avoids sending a whole table or skewed group to one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.functions.columns import long_array_literal
from macropanel.operators.lookups import lookup
from macropanel.storage.scratch import stage_to_parquet

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "position"
) -> DataFrame:
    """Add consecutive row numbers starting at 1; ``order_by`` must not have ties.

    Rows are range-partitioned, sorted and numbered within each partition. Only the row count of
    each partition is collected to the driver, to compute the partition offsets.
    """
    partitioned_df = _range_partition_with_ids(df, order_by, output_col)
    offset = _range_offset(partitioned_df, output_col, F.lit(1))
    return partitioned_df.withColumn(
        output_col, offset + F.col(output_col) % 2**_ROW_BITS + 1
    )


def with_preceding_sum(
    df: DataFrame,
    order_by: Sequence[Column | str],
    weight_col: str,
    output_col: str = "before",
) -> DataFrame:
    """Add the sum of ``weight_col``, a non-null integer column, over all preceding rows.

    Like ``with_global_row_number``, this works per range partition. Ties are broken in an
    arbitrary but fixed order.
    """
    partitioned_df = _range_partition_with_ids(df, order_by, output_col)
    window = Window.partitionBy(_range_partition_id(output_col)).orderBy(output_col)
    local_sum = F.sum(weight_col).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col(weight_col)
    return partitioned_df.withColumn(
        output_col,
        _range_offset(partitioned_df, output_col, F.col(weight_col)) + local_sum,
    )


def _range_partition_with_ids(
    df: DataFrame, order_by: Sequence[Column | str], row_id_col: str
) -> DataFrame:
    partitioned_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return stage_to_parquet(
        partitioned_df.withColumn(row_id_col, F.monotonically_increasing_id())
    )


def _range_partition_id(row_id_col: str) -> Column:
    return F.shiftright(row_id_col, _ROW_BITS).cast("int")


def _range_offset(partitioned_df: DataFrame, row_id_col: str, weight: Column) -> Column:
    """Return the total weight of all range partitions preceding each row's partition."""
    totals = dict(
        partitioned_df.groupBy(_range_partition_id(row_id_col))
        .agg(F.sum(weight))
        .collect()
    )
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    return long_array_literal(offsets)[_range_partition_id(row_id_col)]


def with_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str = "position",
) -> DataFrame:
    """Number the rows of each group from 1; ``order_by`` must not have ties within a group.

    All rows are numbered in one distributed sort and each group's offset is then subtracted, so
    large groups are spread across tasks.
    """
    numbered_df = with_global_row_number(df, [*keys, *order_by], output_col)
    group_starts_df = numbered_df.groupBy(*keys).agg(F.min(output_col).alias("_start"))
    return (
        lookup(numbered_df, group_starts_df, keys, "inner")
        .withColumn(output_col, F.col(output_col) - F.col("_start") + 1)
        .drop("_start")
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``position`` column.

    Spark applies the limit in each task before the shuffle, so large groups do not cause skew.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    ranked_df = df.withColumn("position", F.row_number().over(window))
    return ranked_df.filter(F.col("position") <= n)
