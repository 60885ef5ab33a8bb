"""Monthly activity index per location, built from daily, monthly and quarterly data."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macropanel.functions.columns import all_not_null
from macropanel.functions.numbers import is_finite
from macropanel.functions.periods import date_to_month_index
from macropanel.operators.dynamic_factor import fit_dynamic_factor
from macropanel.operators.timeseries import (
    monthly_means,
    lag_calendar_months,
    with_robust_score,
)
from macropanel.operators.upsert import union_by_name
from macropanel.plans.cubes.slices import slice_cube
from macropanel.plans.indicators.panels import SHORT_TERM_FILES
from macropanel.plans.indicators.releases import is_latest_release
from macropanel.plans.monthly.comparisons import INDUSTRIAL_OUTPUT, levels
from macropanel.plans.monthly.series import with_period
from macropanel.plans.prices.markets import read_watch_lists
from macropanel.plans.prices.quotes import monthly_bars, read_quotes
from macropanel.sources.tables import read_table
from macropanel.storage.scratch import stage_to_parquet
from macropanel.storage.store import Store

ANCHOR_SIGNAL = f"monthly:{INDUSTRIAL_OUTPUT}"

_SERIES_KEYS = ["location", "signal"]

MAX_SCORE = 5.0


def mixed_frequency_activity_index(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    min_observations: int = 5,
    max_score: float = MAX_SCORE,
) -> DataFrame:
    """Publish a monthly activity index per location, with its standard error.

    The index is the common factor of year-over-year growth in the monthly indicators and quarterly
    cube values, and of monthly returns on the location's watch list. 0 is the location's average
    growth and 1 is about one standard deviation above it. The index extends to the last month
    covered by any source, with a larger standard error where coverage is sparse. The factor loading
    of each signal is also published.

    A location's signal with fewer than ``min_observations`` observations, or with no dispersion,
    cannot be standardised, so it is excluded and reported as a reject. Robust scores are clipped to
    +/- ``max_score`` to limit the influence of errors such as a misplaced decimal point.
    """
    store = Store(spark, output_dir)
    has_enough_data = F.col("readings") >= max(min_observations, 2)
    signals = stage_to_parquet(read_signals(spark, input_dir, max_score))
    factor, loadings = fit_dynamic_factor(
        signals.filter(has_enough_data), ANCHOR_SIGNAL
    )
    excluded = (
        signals.filter(~has_enough_data)
        .groupBy(*_SERIES_KEYS)
        .agg(F.count("*").alias("readings"))
    )
    reject_reason = F.when(has_enough_data, "no_spread").otherwise("too_few_readings")
    store.publish(
        "activity_loadings",
        loadings,
        rejects=excluded.withColumn("problem", reject_reason),
    )
    index = with_period(factor.withColumnRenamed("factor", "activity_index"))
    return store.publish("activity_index", index)


def read_signals(
    spark: SparkSession, input_dir: str, max_score: float = MAX_SCORE
) -> DataFrame:
    """Return standardised signals as ``(location, signal, month, quarterly, value, readings)``."""
    raw_signals = union_by_name(
        _monthly_levels(read_table(spark, input_dir, "indicator_facts")),
        _quarterly_levels(read_table(spark, input_dir, "cube_observations")),
        _monthly_returns(
            read_quotes(spark, input_dir), read_watch_lists(spark, input_dir, "kind")
        ),
    )
    value, signal = F.col("value"), F.col("signal")
    yoy_growth = F.log(value) - F.log(lag_calendar_months(value, 12, _SERIES_KEYS))
    changes = raw_signals.withColumn(
        "value", F.when(signal.startswith("daily:"), value).otherwise(yoy_growth)
    )
    clipped = F.greatest(F.least("score", F.lit(max_score)), F.lit(-max_score))
    window = Window.partitionBy(*_SERIES_KEYS)
    z_score = F.try_divide(
        clipped - F.avg(clipped).over(window), F.stddev_pop(clipped).over(window)
    )
    return (
        with_robust_score(changes.filter(is_finite(value)), _SERIES_KEYS)
        .withColumn("readings", F.count("score").over(window))
        .withColumns({"quarterly": signal.startswith("quarterly:"), "value": z_score})
        .select(*_SERIES_KEYS, "month", "quarterly", "value", "readings")
    )


def _monthly_levels(facts: DataFrame) -> DataFrame:
    is_current = F.col("source_file").isin(*SHORT_TERM_FILES) | is_latest_release(facts)
    rows = (
        levels(facts)
        .filter(is_current)
        .withColumn("signal", _signal_name("monthly", "subject_code"))
    )
    return monthly_means(rows, _SERIES_KEYS)


def _quarterly_levels(cube: DataFrame) -> DataFrame:
    return (
        slice_cube(cube, "short_term", measure="ST", frequency="Q")
        .filter(all_not_null("country", "subject", "period") & is_finite("value"))
        .groupBy(
            F.col("country").alias("location"),
            _signal_name("quarterly", "subject"),
            (date_to_month_index(F.trunc("period", "quarter")) + 2).alias("month"),
        )
        .agg(F.avg("value").alias("value"))
    )


def _monthly_returns(quotes: DataFrame, watch_lists: DataFrame) -> DataFrame:
    return (
        monthly_bars(quotes)
        .join(watch_lists.filter(all_not_null("kind")), "instrument")
        .groupBy(
            F.col("market").alias("location"), _signal_name("daily", "kind"), "month"
        )
        .agg(F.avg(F.log1p("monthly_return")).alias("value"))
    )


def _signal_name(frequency: str, name_col: str) -> Column:
    return F.concat(F.lit(f"{frequency}:"), name_col).alias("signal")
