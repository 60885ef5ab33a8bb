"""Market-level panels and statistics for the instruments on each market's watch list."""

import json
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.columns import all_not_null
from macropanel.functions.numbers import parse_price
from macropanel.operators.asof import asof_max_join
from macropanel.operators.correlation import correlate_members
from macropanel.operators.ranking import with_group_row_number
from macropanel.operators.reshape import align_series
from macropanel.parallel import run_concurrently
from macropanel.plans.cubes.pmi import filter_monthly_pmi
from macropanel.plans.prices.history import (
    month_partitioned_table,
    history_table,
    price_history_update,
)
from macropanel.plans.prices.quotes import read_quotes, with_returns
from macropanel.sources.fingerprints import row_checksum
from macropanel.sources.tables import read_table
from macropanel.storage.history import HistoryTable
from macropanel.storage.store import Store

# The six kinds of instrument on a market's watch list.
WATCHED_KINDS = (
    "chip_index",
    "dollar_index",
    "fx_rate",
    "crude_oil",
    "world_equity",
    "emerging_equity",
)


def read_watch_lists(spark: SparkSession, input_dir: str, *columns: str) -> DataFrame:
    """Read the distinct ``(instrument, market, *columns)`` rows with a non-null market."""
    return _select_watch_lists(read_table(spark, input_dir, "instruments"), *columns)


def market_close_panel(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    kinds: Sequence[str] = WATCHED_KINDS,
    refresh: bool = True,
) -> DataFrame:
    """Publish each market's daily closes pivoted by instrument kind, numbered newest first.

    Non-numeric closes are reported as rejects, and a day is kept even if it has no numeric close.
    If ``refresh`` is False, the history already published in ``output_dir`` is used as is.

    The rows are also stored in the month-partitioned ``market_closes`` table, so only the months
    that changed in the history are read and pivoted again. Positions shift with every new day, so
    they are recomputed from that table.
    """
    store = Store(spark, output_dir)
    table_name = "market_close_panel"
    if refresh:
        price_history_update(spark, input_dir, store.folder)
    sources = [history_table(store)]
    instruments = read_table(spark, input_dir, "instruments")
    closes = publish_closes(
        store, "market_closes", sources, instruments, kinds, rejects=table_name
    )
    panel = with_group_row_number(closes, ["market"], [F.desc("period")])
    position = F.col("position").cast("int")
    return store.publish(table_name, panel.select("market", "period", position, *kinds))


def publish_closes(
    store: Store,
    table_name: str,
    sources: Sequence[HistoryTable],
    instruments: DataFrame,
    kinds: Sequence[str] = WATCHED_KINDS,
    build_history: Callable[..., DataFrame] = lambda df: df,
    rejects: str | None = None,
) -> DataFrame:
    """Incrementally refresh the changed months of a ``(market, period, *kinds)`` table.

    ``build_history`` receives the months read from ``sources`` and returns one ``close_price`` per
    ``instrument`` and ``period``. Non-numeric closes are written, also incrementally, to the
    rejects table named by ``rejects``, which defaults to ``table_name``. Changing ``instruments``
    or ``kinds`` triggers a full rebuild.
    """
    watch_lists = _select_watch_lists(instruments, "kind").filter(
        F.col("kind").isin(*kinds)
    )
    fingerprint = json.dumps([row_checksum(instruments), *kinds])

    def parse_closes(*source_dfs: DataFrame) -> DataFrame:
        raw_closes = build_history(*source_dfs).select(
            "instrument", "period", "close_price"
        )
        return raw_closes.withColumn("value", parse_price(F.col("close_price")))

    def pivot_closes(*source_dfs: DataFrame) -> DataFrame:
        watched_closes = (
            parse_closes(*source_dfs)
            .filter(all_not_null("period"))
            .join(watch_lists, "instrument")
        )
        return align_series(
            watched_closes, ["market", "period"], "kind", dict(zip(kinds, kinds))
        )

    def find_invalid_closes(*source_dfs: DataFrame) -> DataFrame:
        return (
            parse_closes(*source_dfs)
            .filter(all_not_null("close_price") & ~all_not_null("value"))
            .drop("value")
        )

    rejects_table = month_partitioned_table(
        store, f"rejects/{rejects or table_name}", "instrument"
    )
    panel, _ = run_concurrently(
        partial(
            month_partitioned_table(store, table_name, "market").derive_from,
            sources,
            pivot_closes,
            fingerprint,
        ),
        partial(rejects_table.derive_from, sources, find_invalid_closes, fingerprint),
    )
    return panel


def market_correlations(
    spark: SparkSession, input_dir: str, min_days: int = 20
) -> DataFrame:
    """Compute pairwise correlations of daily returns within each market, on overlapping days."""
    returns = with_returns(read_quotes(spark, input_dir)).filter(
        all_not_null("daily_return")
    )
    series = returns.select("instrument", F.unix_date("trade_date"), "daily_return")
    members = read_watch_lists(spark, input_dir)
    return correlate_members(
        series.toDF("member", "time", "value"),
        members.toDF("member", "group"),
        min_days,
    ).toDF("market", "instrument_a", "instrument_b", "days", "correlation")


def price_indicator_asof(
    spark: SparkSession, input_dir: str, subject: str = "KN.I1"
) -> DataFrame:
    """As-of join each close to the latest purchasing managers' index (PMI) known in its market.

    A value takes effect the day after it was loaded, which prevents look-ahead bias. A late
    revision of an earlier month does not override a more recent month.
    """
    quotes = read_quotes(spark, input_dir).join(
        read_watch_lists(spark, input_dir), "instrument"
    )
    monthly_pmi = filter_monthly_pmi(read_table(spark, input_dir, "cube_observations"))
    pmi_readings = monthly_pmi.filter(F.col("subject") == subject).select(
        F.col("country").alias("market"),
        F.date_add(F.col("loaded_at").cast("date"), 1).alias("trade_date"),
        F.struct("period", "loaded_at", "value").alias("pmi"),
    )
    return asof_max_join(
        quotes, pmi_readings, "market", "trade_date", "pmi"
    ).selectExpr(
        "instrument",
        "market",
        "trade_date",
        "close_value",
        "pmi.period AS pmi_period",
        "pmi.value AS pmi_value",
    )


def _select_watch_lists(instruments: DataFrame, *columns: str) -> DataFrame:
    return (
        instruments.filter(all_not_null("market"))
        .select("instrument", "market", *columns)
        .distinct()
    )
