"""Growth, rebasing, gaps, outliers, seasonality and trend of every monthly series."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macropanel.functions.numbers import TOLERANCE, percent_change
from macropanel.functions.periods import format_month
from macropanel.operators.lookups import lookup
from macropanel.operators.smoothing import hodrick_prescott
from macropanel.operators.timeseries import (
    adjust_seasonally,
    series_window,
    find_gaps,
    interpolate_gaps,
    monthly_means,
    lag_calendar_months,
    packed_monthly_means,
    with_robust_score,
)
from macropanel.sources.tables import read_table

SERIES_KEYS = ["source_file", "location", "subject_code", "measure"]

# A score must exceed the threshold by this margin, so floating-point error cannot flag an outlier.
_SCORE_EPSILON = 1e-6


def read_monthly_series(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the indicator facts and return the mean value per series and month index."""
    return monthly_means(read_table(spark, input_dir, "indicator_facts"), SERIES_KEYS)


def with_period(series: DataFrame) -> DataFrame:
    """Replace the ``month`` index column with a ``period`` string such as ``2020-01``."""
    formatted = series.withColumn("month", format_month(F.col("month")))
    return formatted.withColumnRenamed("month", "period")


def indicator_growth_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add month-over-month and year-over-year percent changes and a three-month moving average."""
    value = F.col("value")
    window_3m = series_window(SERIES_KEYS).rangeBetween(-2, 0)
    is_complete = F.count(value).over(window_3m) == 3
    rates = {
        "mom_pct": percent_change(value, lag_calendar_months(value, 1, SERIES_KEYS)),
        "yoy_pct": percent_change(value, lag_calendar_months(value, 12, SERIES_KEYS)),
        "mean_3m": F.when(is_complete, F.avg(value).over(window_3m)),
    }
    return with_period(read_monthly_series(spark, input_dir).withColumns(rates))


def indicator_rebase(
    spark: SparkSession, input_dir: str, base_year: int = 2019
) -> DataFrame:
    """Rebase each index to average 100 in the base year, if all twelve months are present."""
    indices = read_table(spark, input_dir, "indicator_facts").filter(
        F.col("unit") == "Index"
    )
    base_year_value = F.when(F.floor(F.col("month") / 12) == base_year, F.col("value"))
    window = Window.partitionBy(*SERIES_KEYS)
    base = F.avg(base_year_value).over(window)
    base_months = F.count(base_year_value).over(window)
    rebased = F.when(
        (base_months == 12) & (base > TOLERANCE), 100 * F.col("value") / base
    )
    return with_period(
        monthly_means(indices, SERIES_KEYS).withColumn("rebased", rebased)
    )


def monthly_series_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each series' date range, completeness and lag behind its file's latest month.

    A series that is many months behind has been discontinued or recoded, and would leave missing
    values in the most recent periods of every panel.
    """
    date_ranges = (
        read_monthly_series(spark, input_dir)
        .groupBy(*SERIES_KEYS)
        .agg(
            F.min("month").alias("first"),
            F.max("month").alias("last"),
            F.count("*").alias("n"),
        )
    )
    first, last = F.col("first"), F.col("last")
    latest_per_file = date_ranges.groupBy("source_file").agg(F.max(last).alias("edge"))
    return lookup(date_ranges, latest_per_file, ["source_file"]).select(
        *SERIES_KEYS,
        format_month(first).alias("first_period"),
        format_month(last).alias("last_period"),
        (F.col("n") / (last - first + 1)).alias("completeness"),
        (F.col("edge") - last).alias("months_behind"),
    )


def monthly_series_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find runs of consecutive missing months within each series."""
    gaps = find_gaps(read_monthly_series(spark, input_dir), SERIES_KEYS)
    return gaps.withColumns(
        {name: format_month(F.col(name)) for name in ("gap_start", "gap_end")}
    )


def indicator_gap_fill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fill gaps between each series' first and last month by linear interpolation."""
    return with_period(
        interpolate_gaps(read_monthly_series(spark, input_dir), SERIES_KEYS)
    )


def indicator_outliers(
    spark: SparkSession, input_dir: str, threshold: float = 10, min_months: int = 12
) -> DataFrame:
    """Return outliers far from their series' median, such as values with a misplaced decimal point."""
    series = read_monthly_series(spark, input_dir)
    with_counts = series.withColumn(
        "months", F.count("*").over(Window.partitionBy(*SERIES_KEYS))
    )
    return with_period(
        with_robust_score(with_counts, SERIES_KEYS)
        .filter(
            (F.col("months") >= min_months)
            & (F.abs("score") - threshold > _SCORE_EPSILON)
        )
        .selectExpr(
            *SERIES_KEYS,
            "month",
            "value",
            "median AS median_value",
            "abs(score) AS score",
        )
    )


def seasonal_adjustment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove monthly seasonality from every series."""
    return with_period(
        adjust_seasonally(read_monthly_series(spark, input_dir), SERIES_KEYS)
    )


def indicator_trend(
    spark: SparkSession, input_dir: str, smoothness: float = 14400, min_months: int = 24
) -> DataFrame:
    """Fit a Hodrick-Prescott trend to every series to separate its trend from its cycle."""
    series = packed_monthly_means(
        read_table(spark, input_dir, "indicator_facts"), SERIES_KEYS
    )
    return with_period(hodrick_prescott(series, SERIES_KEYS, smoothness, min_months))
