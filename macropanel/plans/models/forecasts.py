"""Out-of-sample forecasts, reported alongside the held-out actual values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.columns import all_not_null
from macropanel.functions.periods import parse_month_index
from macropanel.operators.forecast import forecast_next_year, with_outlier_flag
from macropanel.operators.regression import fit_robust_regression
from macropanel.operators.timeseries import monthly_means, lag_calendar_months
from macropanel.plans.indicators.panels import SHORT_TERM_FILES
from macropanel.plans.monthly.comparisons import align_leading_and_output
from macropanel.plans.monthly.series import SERIES_KEYS, with_period
from macropanel.sources.tables import read_table
from macropanel.storage.scratch import stage_to_parquet
from macropanel.storage.store import Store


def indicator_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_month: str = "2020-01",
    min_months: int = 36,
    wild_score: float = 10.0,
) -> DataFrame:
    """Backtest a twelve-month forecast of every short-term series with enough history.

    Outliers, more than ``wild_score`` median absolute deviations from their series' median, are
    excluded from training. If ``output_dir`` is set, the forecast is published with the outliers as
    its rejects.
    """
    facts = read_table(spark, input_dir, "indicator_facts")
    start = parse_month_index(first_month)
    series = monthly_means(
        facts.filter(F.col("source_file").isin(*SHORT_TERM_FILES)), SERIES_KEYS
    )
    forecast = with_period(
        forecast_next_year(series, SERIES_KEYS, start, min_months, wild_score)
    )
    if not output_dir:
        return forecast
    outliers = with_outlier_flag(series, SERIES_KEYS, start, wild_score).filter("wild")
    rejects = outliers.selectExpr(
        *SERIES_KEYS, "month", "value", "score", "'wild_value' AS problem"
    )
    return Store(spark, output_dir).publish(
        "indicator_forecast", forecast, with_period(rejects)
    )


def production_nowcast(
    spark: SparkSession,
    input_dir: str,
    first_month: str = "2019-01",
    leads: Sequence[int] = (3, 6, 9),
) -> DataFrame:
    """Estimate year-over-year growth of industrial output from lagged growth of the leading index.

    A single robust linear model, pooled across all locations, is trained on the months before
    ``first_month`` and applied from that month onwards.
    """
    partition_cols = ["location"]
    month = F.col("month")
    growth = {}
    for name in ("leading", "output"):
        current = F.col(name)
        prior_year = lag_calendar_months(name, 12, partition_cols)
        growth[name] = F.when(
            (current > 0) & (prior_year > 0), 100 * (current / prior_year - 1)
        )
    features = {
        f"lead_{months}": lag_calendar_months("leading", months, partition_cols)
        for months in leads
    }
    examples = stage_to_parquet(
        align_leading_and_output(read_table(spark, input_dir, "indicator_facts"))
        .withColumns(growth)
        .withColumns(features)
        .filter(all_not_null("output", *features))
    )
    start = parse_month_index(first_month)
    prediction = fit_robust_regression(
        examples.filter(month < start), list(features), "output"
    )
    return with_period(
        examples.filter(month >= start).select(
            "location",
            month,
            F.col("output").alias("actual"),
            prediction.alias("prediction"),
        )
    )
