"""Parse saved price strings into typed quotes and compute per-instrument statistics.

Window functions run after deduplication, so each instrument has at most one row per calendar day.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macropanel.functions.columns import optimization_barrier, all_not_null
from macropanel.functions.numbers import parse_percent, parse_price, parse_volume
from macropanel.functions.periods import (
    format_month,
    date_to_month_index,
    parse_korean_date,
)
from macropanel.plans.prices.history import PRICE_COLUMNS
from macropanel.sources.tables import read_table

# Number of quotes in the rolling window, roughly one trading month.
ROLLING_WINDOW_SIZE = 20


def read_quotes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``(instrument, trade_date, close_value)``, keeping the first saved row for each day.

    If that row has no valid positive close, the day is dropped with no fallback to later rows.
    """
    return (
        read_table(spark, input_dir, "price_history")
        .groupBy("instrument", parse_korean_date(F.col("period")).alias("trade_date"))
        .agg(F.min_by(parse_price(F.col("close_price")), "row_id").alias("close_value"))
        .filter(all_not_null("trade_date") & (F.col("close_value") > 0))
    )


def with_returns(quotes: DataFrame) -> DataFrame:
    """Add ``daily_return`` relative to the instrument's previous quote, regardless of date gaps."""
    previous_close = F.lag("close_value").over(
        Window.partitionBy("instrument").orderBy("trade_date")
    )
    return quotes.withColumn("daily_return", F.col("close_value") / previous_close - 1)


def price_quotes_typed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse every saved row into typed columns and count the fields that failed to parse."""
    parsers = {
        "period": parse_korean_date,
        **dict.fromkeys(PRICE_COLUMNS, parse_price),
        "volume": parse_volume,
        "change_pct": parse_percent,
    }
    typed_fields = F.struct(
        *(parse(F.col(name)).alias(name) for name, parse in parsers.items())
    )
    bad_fields_sql = " + ".join(
        f"int({name} IS NOT NULL AND typed.{name} IS NULL)" for name in parsers
    )
    return (
        read_table(spark, input_dir, "price_history")
        .withColumn("typed", optimization_barrier(typed_fields))
        .select(
            "row_id",
            "instrument",
            "typed.*",
            F.expr(bad_fields_sql).alias("bad_fields"),
        )
        .withColumnRenamed("period", "trade_date")
    )


def price_bar_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """List OHLC rule violations in the saved rows, which can indicate shifted page columns."""
    close_price, open_price, high_price, low_price = (
        F.col(f"bar.{name}") for name in PRICE_COLUMNS
    )
    rules = {
        "not_positive": F.least(close_price, open_price, high_price, low_price) <= 0,
        "high_below_low": high_price < low_price,
        "close_outside_range": ~close_price.between(low_price, high_price),
        "open_outside_range": ~open_price.between(low_price, high_price),
    }
    bar = F.struct(*(parse_price(F.col(name)).alias(name) for name in PRICE_COLUMNS))
    violations = F.array(
        *(F.when(is_violated, rule) for rule, is_violated in rules.items())
    )
    return (
        read_table(spark, input_dir, "price_history")
        .withColumn("bar", optimization_barrier(bar))
        .select(
            "row_id",
            "instrument",
            "period",
            F.explode(violations).alias("rule"),
            "bar.*",
        )
        .filter(all_not_null("rule"))
    )


def price_text_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count null, comma-formatted and unparsable values per instrument and price field."""
    text = F.col("text")
    return (
        read_table(spark, input_dir, "price_history")
        .unpivot("instrument", PRICE_COLUMNS, "field", "text")
        .groupBy("instrument", "field")
        .agg(
            F.count("*").alias("total"),
            F.count_if(text.isNull()).alias("null_values"),
            F.count_if(text.contains(",")).alias("with_comma"),
            F.count_if(text.isNotNull() & parse_price(text).isNull()).alias(
                "unparsable"
            ),
        )
    )


def price_returns_volatility(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each quote's return, 20-quote rolling mean and volatility, and drawdown."""
    date_window = Window.partitionBy("instrument").orderBy("trade_date")
    rolling_window = date_window.rowsBetween(1 - ROLLING_WINDOW_SIZE, 0)
    row_number = F.row_number().over(date_window)
    running_max = F.max("close_value").over(
        date_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return with_returns(read_quotes(spark, input_dir)).withColumns(
        {
            "mean_20": F.when(
                row_number >= ROLLING_WINDOW_SIZE,
                F.avg("close_value").over(rolling_window),
            ),
            "volatility_20": F.when(
                row_number > ROLLING_WINDOW_SIZE,
                F.stddev_samp("daily_return").over(rolling_window),
            ),
            "drawdown": F.col("close_value") / running_max - 1,
        }
    )


def price_forward_fill(spark: SparkSession, input_dir: str) -> DataFrame:
    """Expand each instrument to a daily calendar, forward-filling closes on days with no quote."""
    next_date = F.lead("trade_date").over(
        Window.partitionBy("instrument").orderBy("trade_date")
    )
    return (
        read_quotes(spark, input_dir)
        .withColumn(
            "days_off", F.coalesce(F.datediff(next_date, "trade_date") - 1, F.lit(0))
        )
        .withColumn("stale_days", F.explode(F.sequence(F.lit(0), "days_off")))
        .withColumn("calendar_date", F.date_add("trade_date", "stale_days"))
        .select("instrument", "calendar_date", "close_value", "stale_days")
    )


def monthly_bars(quotes: DataFrame) -> DataFrame:
    """Aggregate quotes by instrument and month index, adding the month-over-month return."""
    previous_month_window = (
        Window.partitionBy("instrument").orderBy("month").rangeBetween(-1, -1)
    )
    monthly_return = (
        F.col("last_close") / F.first("last_close").over(previous_month_window) - 1
    )
    return (
        quotes.groupBy("instrument", date_to_month_index("trade_date").alias("month"))
        .agg(
            F.count("*").cast("int").alias("quotes"),
            F.min_by("close_value", "trade_date").alias("first_close"),
            F.max_by("close_value", "trade_date").alias("last_close"),
            F.max("close_value").alias("high_close"),
            F.min("close_value").alias("low_close"),
            F.avg("close_value").alias("mean_close"),
        )
        .withColumn("monthly_return", monthly_return)
    )


def price_monthly_bars(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resample daily closes to monthly bars so they can be joined with monthly indicators."""
    bars = monthly_bars(read_quotes(spark, input_dir)).withColumnRenamed(
        "month", "period"
    )
    return bars.withColumn("period", format_month(F.col("period")))
