"""Cross-location rollups and rankings, and correlation of the leading index with output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.columns import all_not_null
from macropanel.functions.numbers import TOLERANCE, is_finite
from macropanel.operators.ranking import top_n_per_group
from macropanel.operators.timeseries import (
    series_window,
    monthly_means,
    lag_calendar_months,
)
from macropanel.plans.indicators.releases import is_latest_release
from macropanel.plans.monthly.series import with_period
from macropanel.sources.tables import read_table

LEVEL_MEASURE = "Level"
LEADING_INDEX = "LDXAMP"
INDUSTRIAL_OUTPUT = "PRDIND"
PRODUCTION_FILE = "short_term/production.csv"


def levels(facts: DataFrame) -> DataFrame:
    """Filter facts to location-wide levels, excluding changes and breakdowns."""
    return facts.filter(F.col("measure") == LEVEL_MEASURE)


def align_leading_and_output(facts: DataFrame) -> DataFrame:
    """Pivot the latest leading index and industrial output to ``(location, month, leading, output)``."""
    subject = F.col("subject_code")
    is_leading = is_latest_release(facts) & (subject == LEADING_INDEX)
    is_output = (F.col("source_file") == PRODUCTION_FILE) & (
        subject == INDUSTRIAL_OUTPUT
    )
    selected_facts = levels(facts).filter(is_leading | is_output)
    return (
        monthly_means(
            selected_facts, ["location", "subject_code"], partition_by=["location"]
        )
        .groupBy("location", "month")
        .agg(
            F.max(F.when(subject == LEADING_INDEX, F.col("value"))).alias("leading"),
            F.max(F.when(subject == INDUSTRIAL_OUTPUT, F.col("value"))).alias("output"),
        )
    )


def region_income_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate indicator levels by region, by income group, by both and for the world.

    A location may have several master rows, so a cube over the joined rows would double-count it.
    Expanding the lookup into deduplicated memberships counts it once per group.
    """
    scopes = """stack(4, 'both', region, income_group, 'region', region, NULL,
        'income', NULL, income_group, 'world', NULL, NULL) AS (scope, region, income_group)"""
    memberships = (
        read_table(spark, input_dir, "country_master")
        .filter(all_not_null("region", "income_group"))
        .selectExpr("country_code AS location", scopes)
        .distinct()
    )
    group_keys = ["source_file", "subject_code", "period"]
    return (
        levels(read_table(spark, input_dir, "indicator_facts"))
        .filter(all_not_null(*group_keys) & is_finite("value"))
        .groupBy(*group_keys, "location")
        .agg(F.avg("value").alias("value"))
        .join(memberships, "location")
        .groupBy(*group_keys, "scope", "region", "income_group")
        .agg(
            F.count("*").alias("locations"),
            F.avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def country_rankings(spark: SparkSession, input_dir: str, top: int = 10) -> DataFrame:
    """Rank the top locations by year-over-year growth, per file, subject and month."""
    series_keys = ["source_file", "subject_code", "location"]
    group_keys = ["source_file", "subject_code", "month"]
    growth = (
        monthly_means(
            levels(read_table(spark, input_dir, "indicator_facts")), series_keys
        )
        .withColumn("earlier", lag_calendar_months("value", 12, series_keys))
        .filter((F.col("value") > TOLERANCE) & (F.col("earlier") > TOLERANCE))
        .withColumn("yoy_index", 100 * F.col("value") / F.col("earlier"))
    )
    group_sizes = growth.groupBy(*group_keys).agg(F.count("*").alias("competitors"))
    ranked = top_n_per_group(
        growth, group_keys, [F.round("yoy_index", 6).desc(), "location"], top
    )
    return with_period(
        ranked.select(*group_keys, "position", "location", "yoy_index").join(
            group_sizes, group_keys
        )
    )


def lead_lag_correlation(
    spark: SparkSession, input_dir: str, max_lead: int = 12, min_pairs: int = 24
) -> DataFrame:
    """Correlate each location's industrial output with lagged values of its leading index."""
    lookback_window = series_window(["location"]).rangeBetween(-max_lead, 0)
    observation = F.when(all_not_null("leading"), F.struct("month", "leading"))
    pairs = (
        align_leading_and_output(read_table(spark, input_dir, "indicator_facts"))
        .withColumn("earlier", F.collect_list(observation).over(lookback_window))
        .filter(all_not_null("output"))
        .withColumn("earlier", F.explode("earlier"))
        .selectExpr(
            "location",
            "month - earlier.month AS lead_months",
            "earlier.leading",
            "output",
        )
    )
    value_ranges = [F.max(name) - F.min(name) for name in ("leading", "output")]
    # The built-in corr raises an error for a constant series when ANSI mode is on.
    pearson = F.try_divide(
        F.covar_pop("leading", "output"),
        F.stddev_pop("leading") * F.stddev_pop("output"),
    )
    return (
        pairs.groupBy("location", "lead_months")
        .agg(
            F.count("*").cast("int").alias("pairs"),
            F.when(F.least(*value_ranges) > TOLERANCE, pearson).alias("correlation"),
        )
        .filter(F.col("pairs") >= min_pairs)
    )
