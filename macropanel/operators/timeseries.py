"""Operators on monthly time series: rows ``(*keys, month, value)``, one per series and month index.

``monthly_means`` aggregates any number of duplicate facts to that schema with bounded task memory.
After that, the number of calendar months bounds the size of a series, so per-series windows and
arrays are safe regardless of input skew. All windows over a series share one shuffle and one sort.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from macropanel.functions.columns import optimization_barrier, all_not_null
from macropanel.functions.numbers import TOLERANCE, is_finite
from macropanel.functions.periods import parse_month
from macropanel.operators.partitions import task_count, max_unbuffered_task_count


def monthly_means(
    facts: DataFrame, keys: Sequence[str], partition_by: Sequence[str] | None = None
) -> DataFrame:
    """Average finite values per series and valid ``YYYY-MM`` period, skipping rows with null keys.

    The result is partitioned for windows over each series or, with ``partition_by``, over a subset
    of the keys. The yearly arrays explode to far more than their shuffle size, so the partition
    count is derived from the input row count.
    """
    num_partitions = task_count(facts.sparkSession, facts.count())
    return (
        _monthly_means_by_year(facts, keys, num_partitions)
        .repartition(num_partitions, *(partition_by or keys))
        .sortWithinPartitions(*keys, "january")
        .selectExpr(*keys, "january", "posexplode(means) AS (place, value)")
        .filter(all_not_null("value"))
        .selectExpr(*keys, "january + place AS month", "value")
    )


def packed_monthly_means(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like ``monthly_means``, but return one row per series with ``month`` and ``value`` arrays."""
    months_sql = "array_compact(transform(means, (mean, i) -> if(mean IS NULL, NULL, january + i)))"
    num_partitions = task_count(facts.sparkSession, facts.count())
    yearly_df = _monthly_means_by_year(facts, keys, num_partitions).withColumns(
        {"month": F.expr(months_sql), "value": F.array_compact("means")}
    )
    return pack(yearly_df, keys, "january", "month", "value").selectExpr(
        *keys, "flatten(month) AS month", "flatten(value) AS value"
    )


def series_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by series and ordered by month."""
    return Window.partitionBy(*keys).orderBy("month")


def lag_calendar_months(
    value: Column | str, months: int, keys: Sequence[str]
) -> Column:
    """Return the value exactly ``months`` calendar months earlier, or null if it is missing."""
    return F.first(value).over(series_window(keys).rangeBetween(-months, -months))


def find_gaps(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``(*keys, gap_start, gap_end, months)`` for each run of missing months in a series."""
    month = F.col("month")
    next_month = F.lead("month").over(series_window(keys))
    return series.select(
        *keys,
        (month + 1).alias("gap_start"),
        (next_month - 1).alias("gap_end"),
        (next_month - month - 1).alias("months"),
    ).filter(F.col("months") > 0)


def interpolate_gaps(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Linearly interpolate missing months within each series and flag them as ``interpolated``."""
    window, step = series_window(keys), F.col("step")
    delta = F.when(step > 0, F.col("rise") * step / F.col("run")).otherwise(0)
    return (
        series.withColumns(
            {
                "run": F.coalesce(
                    F.lead("month").over(window) - F.col("month"), F.lit(1)
                ),
                "rise": F.lead("value").over(window) - F.col("value"),
            }
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("run") - 1)))
        .select(
            *keys,
            (F.col("month") + step).alias("month"),
            (F.col("value") + delta).alias("value"),
            (step > 0).alias("interpolated"),
        )
    )


def with_robust_score(
    series: DataFrame, keys: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Add each series' ``median`` and a robust z-score, ``score = (value - median) / MAD``.

    The score is null if the median absolute deviation (MAD) is zero within tolerance.
    """
    full_window = Window.partitionBy(*keys)
    deviation = F.col(value_col) - F.col("median")
    return (
        series.withColumn("median", F.median(value_col).over(full_window))
        .withColumn("spread", F.median(F.abs(deviation)).over(full_window))
        .withColumn(
            "score", F.when(F.col("spread") > TOLERANCE, deviation / F.col("spread"))
        )
        .drop("spread")
    )


def adjust_seasonally(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the centred 13-month ``trend`` and ``adjusted`` by classical additive decomposition.

    ``adjusted`` is null for the entire series if any month of the year has no trend values.
    """
    window = series_window(keys)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_contiguous = (
        F.lead("month", 6).over(window) - F.lag("month", 6).over(window) == 12
    )
    endpoint_sum = F.lag("value", 6).over(window) + F.lead("value", 6).over(window)
    inner_sum = F.sum("value").over(window.rowsBetween(-5, 5))
    seasonal_means = {
        f"_mean_{month}": F.expr(
            f"avg(if(month % 12 = {month}, value - trend, NULL))"
        ).over(full_window)
        for month in range(12)
    }
    seasonal_effect = F.expr(
        f"array({', '.join(seasonal_means)})[month % 12] - ({' + '.join(seasonal_means)}) / 12"
    )
    return (
        series.withColumn(
            "trend", F.when(is_contiguous, inner_sum / 12 + endpoint_sum / 24)
        )
        .withColumns(seasonal_means)
        .withColumn("adjusted", F.col("value") - seasonal_effect)
        .drop(*seasonal_means)
    )


def drop_outliers(
    series: DataFrame, keys: Sequence[str], max_score: float
) -> DataFrame:
    """Drop months whose absolute robust z-score exceeds ``max_score``, treating them as errors."""
    scored_df = with_robust_score(series, keys)
    return scored_df.filter(F.coalesce(F.abs("score"), F.lit(0)) <= max_score).drop(
        "median", "score"
    )


def find_turning_points(
    series: DataFrame,
    keys: Sequence[str],
    half_window: int,
    min_phase: int,
    min_cycle: int,
) -> DataFrame:
    """Find the alternating peaks and troughs of each series, based on the Bry-Boschan algorithm.

    A candidate is the extremum within ``half_window`` months on either side (the earliest wins
    ties) and is at least that far from both ends of the series. Candidates are processed in time
    order. One is appended if it reverses the last turning point, at least ``min_phase`` months
    after it and ``min_cycle`` months after the last of the same type. Otherwise, if it is more
    extreme than the last of the same type, it replaces that turning point and any later one.
    """
    window = series_window(keys)
    month = F.col("month")
    value = F.col("value")
    preceding = window.rangeBetween(-half_window, -1)
    following = window.rangeBetween(1, half_window)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_interior = month.between(
        F.min(month).over(full_window) + half_window,
        F.max(month).over(full_window) - half_window,
    )
    is_peak = (value > F.max(value).over(preceding)) & (
        value >= F.max(value).over(following)
    )
    is_trough = (value < F.min(value).over(preceding)) & (
        value <= F.min(value).over(following)
    )

    def merge_candidate(turns: Column, candidate: Column) -> Column:
        last_turn = F.try_element_at(turns, F.lit(-1))
        offset = F.when(last_turn["sign"] == candidate["sign"], 1).otherwise(2)
        last_same_type = F.try_element_at(turns, -offset)
        is_reversal = (
            (candidate["sign"] * (candidate["value"] - last_turn["value"]) > 0)
            & (offset == 2)
            & (candidate["month"] - last_turn["month"] >= min_phase)
            & (
                last_same_type.isNull()
                | (candidate["month"] - last_same_type["month"] >= min_cycle)
            )
        )
        is_more_extreme = (
            candidate["sign"] * (candidate["value"] - last_same_type["value"]) > 0
        )
        return (
            F.when(
                last_turn.isNull() | is_reversal, F.concat(turns, F.array(candidate))
            )
            .when(
                is_more_extreme,
                F.concat(F.slice(turns, 1, F.size(turns) - offset), F.array(candidate)),
            )
            .otherwise(turns)
        )

    initial_turns = F.array().cast(
        "array<struct<month: int, sign: int, value: double>>"
    )
    return (
        series.withColumn(
            "sign", F.when(is_interior, is_peak.cast("int") - is_trough.cast("int"))
        )
        .filter("sign != 0")
        .groupBy(*keys)
        .agg(
            F.sort_array(F.collect_list(F.struct(month, "sign", value))).alias(
                "candidates"
            )
        )
        .select(
            *keys, F.inline(F.aggregate("candidates", initial_turns, merge_candidate))
        )
        .select(
            *keys,
            month,
            F.expr("if(sign > 0, 'peak', 'trough') AS turn"),
            value,
            (month - F.lag(month).over(window)).alias("months_since_turn"),
            (value - F.lag(value).over(window)).alias("change_since_turn"),
        )
    )


def pack(df: DataFrame, keys: Sequence[str], *columns: str) -> DataFrame:
    """Collect each series into one row of arrays, sorted by the first of ``columns`` (the time)."""
    points = F.sort_array(F.collect_list(F.struct(*columns))).alias("points")
    # Repartition first: map-side aggregation would add a sort without reducing the shuffle size.
    packed_df = df.repartition(*keys).groupBy(*keys).agg(points)
    return packed_df.select(
        *keys, *(F.col("points")[name].alias(name) for name in columns)
    )


def to_unit_profiles(
    packed_df: DataFrame, keys: Sequence[str], min_months: int
) -> DataFrame:
    """Mean-centre and L2-normalize packed series into sparse vectors ``(months, weights)``.

    Short and constant series cannot be compared meaningfully and are dropped.
    """
    squares = F.transform("value", lambda value: value * value)
    return (
        packed_df.filter(F.size("value") >= min_months)
        .filter(F.array_max("value") - F.array_min("value") > TOLERANCE)
        .withColumn(
            "mean", optimization_barrier(_array_sum(F.col("value")) / F.size("value"))
        )
        .withColumn("value", F.transform("value", lambda value: value - F.col("mean")))
        .withColumn("norm", optimization_barrier(F.sqrt(_array_sum(squares))))
        .select(
            *keys,
            F.col("month").alias("months"),
            F.transform("value", lambda value: value / F.col("norm")).alias("weights"),
        )
    )


def _monthly_means_by_year(
    facts: DataFrame, keys: Sequence[str], num_partitions: int
) -> DataFrame:
    """Aggregate facts to one row per series and year, with an array of twelve monthly means.

    Keys are much larger than values, so this layout avoids repeating them for every month. One
    input split can hold millions of series-years, so facts are shuffled before aggregation. All
    duplicates within a series-year go to one task, where they use a single hash table entry.

    A scan task that writes too many shuffle partitions buffers its whole split to sort it. Each
    entry covers twelve months, so partitions may be up to twelve times their usual size if that
    avoids the map-side sort.
    """
    if num_partitions <= 12 * (
        max_partitions := max_unbuffered_task_count(facts.sparkSession)
    ):
        num_partitions = min(num_partitions, max_partitions)
    means_sql = ", ".join(
        f"avg(value) FILTER (WHERE place = {month_offset})"
        for month_offset in range(12)
    )
    return (
        facts.filter(all_not_null(*keys) & is_finite("value"))
        .select(
            *keys,
            "value",
            optimization_barrier(parse_month(F.col("period"))).alias("month"),
        )
        .filter(all_not_null("month"))
        .selectExpr(
            *keys, "value", "month % 12 AS place", "month - month % 12 AS january"
        )
        .repartition(num_partitions, *keys, "january")
        .groupBy(*keys, "january")
        .agg(F.expr(f"array({means_sql}) AS means"))
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
