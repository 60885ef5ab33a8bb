"""Business cycle turning points and phases, based on the latest leading-index release."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.columns import all_not_null
from macropanel.operators.timeseries import (
    monthly_means,
    lag_calendar_months,
    find_turning_points,
    drop_outliers,
)
from macropanel.plans.indicators.releases import is_latest_release
from macropanel.plans.monthly.comparisons import LEADING_INDEX, levels
from macropanel.plans.monthly.series import with_period
from macropanel.sources.tables import read_table

# The leading index is scaled so that its long-term trend equals 100.
TREND_LEVEL = 100


def read_leading_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return ``(location, month, value)``, rounded so that summation order cannot affect ties."""
    facts = read_table(spark, input_dir, "indicator_facts")
    index = levels(facts).filter(
        is_latest_release(facts) & (F.col("subject_code") == LEADING_INDEX)
    )
    return monthly_means(index, ["location"]).withColumn("value", F.round("value", 9))


def cycle_turning_points(
    spark: SparkSession,
    input_dir: str,
    half_window: int = 6,
    min_phase: int = 5,
    min_cycle: int = 15,
    outlier_threshold: float = 10.0,
) -> DataFrame:
    """Find the peaks and troughs of each leading index, with each phase's duration and amplitude.

    Values more than ``outlier_threshold`` median absolute deviations from their median are treated
    as errors and dropped first; ``indicator_outliers`` lists such values. ``half_window``,
    ``min_phase`` and ``min_cycle`` are in months.
    """
    index = drop_outliers(
        read_leading_index(spark, input_dir), ["location"], outlier_threshold
    )
    return with_period(
        find_turning_points(index, ["location"], half_window, min_phase, min_cycle)
    )


def cycle_phase_by_region(
    spark: SparkSession, input_dir: str, months: int = 3
) -> DataFrame:
    """Compute the share of locations in each of the four cycle phases, per region and month.

    The phase depends on whether the index is above trend and has risen over the last ``months``.
    """
    value = F.col("value")
    above_trend = value >= TREND_LEVEL
    rising = value > F.col("earlier")
    phases = {
        "expansion": above_trend & rising,
        "downturn": above_trend & ~rising,
        "slowdown": ~above_trend & ~rising,
        "recovery": ~above_trend & rising,
    }
    shares = [
        F.avg(condition.cast("int")).alias(phase) for phase, condition in phases.items()
    ]
    countries = read_table(spark, input_dir, "country_master")
    return with_period(
        read_leading_index(spark, input_dir)
        .withColumn("earlier", lag_calendar_months(value, months, ["location"]))
        .join(
            countries.selectExpr("country_code AS location", "region").distinct(),
            "location",
        )
        .filter(all_not_null("earlier", "region"))
        .groupBy("region", "month")
        .agg(F.count("*").alias("locations"), *shares)
    )
