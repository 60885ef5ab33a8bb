"""Commodity prices in importers' local currencies, both nominal and inflation-adjusted."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macropanel.functions.columns import all_not_null
from macropanel.functions.numbers import TOLERANCE, is_finite
from macropanel.functions.periods import format_month, date_to_month_index, parse_month
from macropanel.operators.lookups import lookup
from macropanel.operators.reshape import align_series, mean_by_label
from macropanel.operators.upsert import union_by_name
from macropanel.plans.commodities.price_boards import read_item_prices
from macropanel.plans.indicators.panels import SHORT_TERM_FILES
from macropanel.plans.monthly.comparisons import levels
from macropanel.plans.prices.markets import read_watch_lists
from macropanel.plans.prices.quotes import read_quotes
from macropanel.sources.tables import read_table
from macropanel.storage.scratch import stage_to_parquet

# Exchange rate (local currency per dollar) subject code and instrument kind, and CPI subject code.
RATE_SUBJECT = "FXRATE"
RATE_KIND = "fx_rate"
PRICE_LEVEL = "CPIALL"

_MONTH_KEYS = ["location", "period"]


def local_commodity_prices(
    spark: SparkSession, input_dir: str, base_year: int = 2019
) -> DataFrame:
    """Convert dollar commodity prices into each location's currency and deflate them.

    The dollar price is the equally weighted mean across price boards. ``real_price`` is in constant
    ``base_year`` prices; it is null unless the CPI is available for the row's month and all twelve
    months of the base year. Missing rates and prices are not filled from other months.
    """
    board_prices = mean_by_label(
        read_item_prices(spark, input_dir), ["path", "period"], "item"
    )
    dollar_prices = stage_to_parquet(
        board_prices.groupBy("item", "period").agg(F.avg("value").alias("dollar_price"))
    )
    rates = compute_conversion_rates(
        _read_monthly_rates_and_prices(spark, input_dir), base_year
    )
    local_price = F.col("dollar_price") * F.col("rate")
    return lookup(rates, dollar_prices, ["period"], "inner").select(
        *("location", "item", "period", "dollar_price", "rate", "rate_origin"),
        local_price.alias("local_price"),
        (local_price * F.col("base") / F.col("level")).alias("real_price"),
    )


def compute_conversion_rates(monthly_df: DataFrame, base_year: int) -> DataFrame:
    """Return ``(location, period, rate, rate_origin, level, base)`` for each month with a rate.

    ``monthly_df`` holds each month's ``reported`` rate, ``quoted`` rate and price ``level``. Quoted
    rates are a fallback only for locations with no reported rates at all, so a series never
    switches between the two sources.
    """
    location_window = Window.partitionBy("location")
    has_reported_rate = F.count("reported").over(location_window) > 0
    base_year_cpi = F.when(
        F.col("period").startswith(f"{base_year:04d}-"), F.col("level")
    )
    mean_base_cpi = F.when(
        F.count(base_year_cpi).over(location_window) == 12,
        F.avg(base_year_cpi).over(location_window),
    )
    return monthly_df.select(
        *_MONTH_KEYS,
        F.when(has_reported_rate, F.col("reported"))
        .otherwise(F.col("quoted"))
        .alias("rate"),
        F.when(has_reported_rate, "short_term")
        .otherwise("prices")
        .alias("rate_origin"),
        "level",
        mean_base_cpi.alias("base"),
    ).filter(all_not_null("rate"))


def _read_monthly_rates_and_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    facts = levels(read_table(spark, input_dir, "indicator_facts")).filter(
        F.col("source_file").isin(*SHORT_TERM_FILES)
        & F.col("subject_code").isin(RATE_SUBJECT, PRICE_LEVEL)
        & parse_month(F.col("period")).isNotNull()
    )
    fx_instruments = read_watch_lists(spark, input_dir, "kind").filter(
        F.col("kind") == RATE_KIND
    )
    quotes = (
        read_quotes(spark, input_dir)
        .join(fx_instruments, "instrument")
        .select(
            "market",
            format_month(date_to_month_index("trade_date")),
            "kind",
            "close_value",
        )
    )
    columns = [*_MONTH_KEYS, "subject_code", "value"]
    combined_df = union_by_name(facts.select(*columns), quotes.toDF(*columns))
    column_by_subject = {
        RATE_SUBJECT: "reported",
        RATE_KIND: "quoted",
        PRICE_LEVEL: "level",
    }
    means_df = align_series(
        combined_df.filter(all_not_null(*_MONTH_KEYS) & is_finite("value")),
        _MONTH_KEYS,
        "subject_code",
        column_by_subject,
    )
    positive_values = {
        name: F.when(F.col(name) > TOLERANCE, F.col(name))
        for name in column_by_subject.values()
    }
    return means_df.withColumns(positive_values)
