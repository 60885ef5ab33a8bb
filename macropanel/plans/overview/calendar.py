"""Country-month panel that aligns all sources on a monthly calendar."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.columns import optimization_barrier, all_not_null
from macropanel.functions.numbers import is_finite
from macropanel.functions.periods import format_month, date_to_month_index, parse_month
from macropanel.operators.upsert import union_by_name
from macropanel.plans.indicators.panels import SHORT_TERM_FILES
from macropanel.plans.indicators.releases import is_latest_release
from macropanel.plans.monthly.comparisons import levels
from macropanel.plans.prices.markets import read_watch_lists
from macropanel.plans.prices.quotes import read_quotes
from macropanel.sources.tables import read_table
from macropanel.storage.store import Store


def country_month_panel(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a country-month panel of indicators, cube values, surveys and closing prices.

    Dates map to their month, quarters to their last month and years to January. Gaps are not
    filled. Panel columns are named ``origin:frequency:series``. Returns the cells in long format.
    """
    watch_lists = read_watch_lists(spark, input_dir, "kind")
    quotes = read_quotes(spark, input_dir).join(watch_lists, "instrument")
    observations = union_by_name(
        _indicator_rows(read_table(spark, input_dir, "indicator_facts")),
        _cube_rows(read_table(spark, input_dir, "cube_observations")),
        quotes.select(
            F.col("market").alias("location"),
            format_month(date_to_month_index("trade_date")).alias("period"),
            _column_name(F.lit("prices"), F.lit("D"), "kind"),
            F.col("close_value").alias("value"),
        ),
    )
    cells = Store(spark, output_dir).publish_panel(
        "country_month_panel",
        observations.filter(is_finite("value")),
        ["location", "period"],
        "name",
    )
    return cells.withColumn("parts", F.split("name", ":", 3)).selectExpr(
        *("location", "period", "parts[0] AS origin", "parts[2] AS series"),
        *("parts[1] AS frequency", "value"),
    )


def _indicator_rows(facts: DataFrame) -> DataFrame:
    is_leading = is_latest_release(facts)
    period = F.col("period")
    frequency = (
        F.when(parse_month(period).isNotNull(), "M")
        .when(period.rlike(r"\A(?!0000)[0-9]{4}-Q[1-4]\z"), "Q")
        .when(period.rlike(r"\A(?!0000)[0-9]{4}\z"), "A")
    )
    month_sql = """CASE frequency WHEN 'M' THEN period WHEN 'A' THEN period || '-01'
        WHEN 'Q' THEN left(period, 5) || lpad(string(3 * int(right(period, 1))), 2, '0') END"""
    origin = F.when(is_leading, "leading").otherwise("short_term")
    return (
        levels(facts)
        .filter(is_leading | F.col("source_file").isin(*SHORT_TERM_FILES))
        .withColumn("frequency", optimization_barrier(frequency))
        .select(
            "location",
            F.expr(month_sql).alias("period"),
            _column_name(origin, F.col("frequency"), "subject_code"),
            "value",
        )
    )


def _cube_rows(cube: DataFrame) -> DataFrame:
    month = date_to_month_index("period")
    frequency = F.col("frequency")
    is_survey = F.col("dataset") == "pmi"
    aligned_month = (
        F.when(frequency == "M", month)
        .when(frequency == "Q", month - month % 3 + 2)
        .when(frequency == "A", month - month % 12)
    )
    is_included = is_survey | F.expr("dataset = 'short_term' AND measure = 'ST'")
    return cube.filter(is_included & all_not_null("period")).select(
        F.col("country").alias("location"),
        format_month(aligned_month).alias("period"),
        _column_name(F.when(is_survey, "pmi").otherwise("cube"), frequency, "subject"),
        "value",
    )


def _column_name(origin: Column, frequency: Column, series_col: str) -> Column:
    return F.concat(origin, F.lit(":"), frequency, F.lit(":"), series_col).alias("name")
