"""Temporal disaggregation of the cube's quarterly values into monthly estimates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.numbers import TOLERANCE, is_finite
from macropanel.functions.periods import date_to_month_index, month_start, parse_month
from macropanel.operators.disaggregation import disaggregate_quarters
from macropanel.operators.lookups import lookup
from macropanel.plans.cubes.upkeep import SERIES_KEYS, read_quarters
from macropanel.plans.monthly.comparisons import (
    INDUSTRIAL_OUTPUT,
    PRODUCTION_FILE,
    levels,
)
from macropanel.sources.tables import read_table


def cube_monthly_disaggregation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Disaggregate quarterly cube values with a monthly indicator, preserving each quarter's mean.

    Uses the first indicator that is positive in all three months and records it in ``guide``: the
    series' ``own`` monthly values, its country's industrial ``output``, or a constant (``flat``).
    """
    quarterly_df = read_quarters(spark, input_dir).withColumn(
        "month", date_to_month_index("quarter_start")
    )
    industrial_output = _monthly_output_by_quarter(
        read_table(spark, input_dir, "indicator_facts")
    )
    indicators = {
        "own": F.col("monthly"),
        "output": F.col("output"),
        "flat": F.lit([1.0] * 3),
    }
    selected_indicator = F.coalesce(
        *(_guide_if_positive(name, values) for name, values in indicators.items())
    )
    joined_df = lookup(
        quarterly_df, industrial_output, ["country", "month"]
    ).withColumn("chosen", selected_indicator)
    monthly_df = disaggregate_quarters(
        joined_df.select("*", "chosen.*"), [*SERIES_KEYS, "guide"]
    )
    start_date = month_start(F.col("month")).alias("month_start")
    return monthly_df.select(
        *SERIES_KEYS, start_date, "guide", "indicator", "reported", "value"
    )


def _monthly_output_by_quarter(facts: DataFrame) -> DataFrame:
    """Return three monthly industrial output means per location and quarter start month."""
    month = parse_month(F.col("period"))
    means = [
        F.avg(F.when(month % 3 == month_offset, F.col("value")))
        for month_offset in range(3)
    ]
    return (
        levels(facts)
        .filter(F.col("source_file") == PRODUCTION_FILE)
        .filter((F.col("subject_code") == INDUSTRIAL_OUTPUT) & is_finite("value"))
        .groupBy(F.col("location").alias("country"), (month - month % 3).alias("month"))
        .agg(F.array(*means).alias("output"))
    )


def _guide_if_positive(name: str, monthly_values: Column) -> Column:
    indicator = F.struct(F.lit(name).alias("guide"), monthly_values.alias("indicators"))
    return F.when(F.forall(monthly_values, lambda value: value > TOLERANCE), indicator)
