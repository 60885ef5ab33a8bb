"""As-of join without a range join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macropanel.operators.upsert import union_by_name


def asof_max_join(
    left_df: DataFrame, right_df: DataFrame, key_col: str, date_col: str, value_col: str
) -> DataFrame:
    """Add to each left row the maximum right ``value_col`` for its key, on or before its date.

    Both sides are first reduced to one row per key and date, so the window scans distinct dates
    rather than every row of a hot key. The running maximum is then joined back with an equi-join.
    """
    running_window = (
        Window.partitionBy(key_col)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_max_df = (
        union_by_name(
            left_df.select(key_col, date_col).distinct(),
            right_df.select(key_col, date_col, value_col),
        )
        .groupBy(key_col, date_col)
        .agg(F.max(value_col).alias(value_col))
        .withColumn(value_col, F.max(value_col).over(running_window))
    )
    return left_df.join(running_max_df, [key_col, date_col], "left")
