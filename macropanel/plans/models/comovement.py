"""Co-movement of indicators, estimated by panel regression across all locations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.operators.fixed_effects import fit_two_way_fixed_effects
from macropanel.operators.timeseries import monthly_means, lag_calendar_months
from macropanel.plans.indicators.panels import SHORT_TERM_FILES
from macropanel.plans.monthly.comparisons import INDUSTRIAL_OUTPUT, levels
from macropanel.sources.tables import read_table
from macropanel.storage.scratch import stage_to_parquet

_SERIES_KEYS = ["location", "subject_code"]

# Tolerance so that floating-point error does not exclude growth rates exactly at a bound.
_EPSILON = 1e-6


def country_panel_regression(
    spark: SparkSession,
    input_dir: str,
    regressor: str = INDUSTRIAL_OUTPUT,
    growth_bounds: Sequence[float] = (-80, 400),
    min_locations: int = 3,
) -> DataFrame:
    """Regress each short-term indicator's growth on the growth of industrial output.

    Growth is year over year, in percent. The model includes location and month fixed effects.
    Growth outside ``growth_bounds`` is treated as a misplaced decimal point and excluded. Subjects
    observed in fewer than ``min_locations`` locations are omitted.
    """
    facts = levels(read_table(spark, input_dir, "indicator_facts"))
    series = monthly_means(
        facts.filter(F.col("source_file").isin(*SHORT_TERM_FILES)), _SERIES_KEYS
    )
    current = F.col("value")
    prior_year = lag_calendar_months("value", 12, _SERIES_KEYS)
    growth = F.when((current > 0) & (prior_year > 0), 100 * (current / prior_year - 1))
    min_growth, max_growth = map(float, growth_bounds)
    rates = stage_to_parquet(
        series.select("subject_code", "location", "month", growth)
        .toDF("group", "unit", "time", "y")
        .filter(F.col("y").between(min_growth - _EPSILON, max_growth + _EPSILON))
    )
    is_regressor = F.col("group") == regressor
    regressor_rates = rates.filter(is_regressor).selectExpr("unit", "time", "y AS x")
    slopes = fit_two_way_fixed_effects(
        rates.filter(~is_regressor).join(regressor_rates, ["unit", "time"])
    )
    return slopes.filter(F.col("units") >= min_locations).withColumnsRenamed(
        {"group": "subject_code", "units": "locations"}
    )
