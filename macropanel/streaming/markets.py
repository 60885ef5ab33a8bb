"""Streaming job for the panel of market closing prices."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.operators.lookups import filter_by_members, lookup
from macropanel.operators.upsert import keep_last, union_by_name
from macropanel.parallel import run_concurrently
from macropanel.plans.prices.history import (
    PRECEDENCE_ORDER,
    month_partitioned_table,
    read_saved_rows,
    deduplicate_history,
)
from macropanel.plans.prices.markets import WATCHED_KINDS, publish_closes
from macropanel.plans.prices.pages import CONTAINER_ID, PAGE_COLUMNS, REQUIRED_HEADERS
from macropanel.sources.html_tables import (
    extract_tables,
    get_table_problem,
    explode_table_rows,
)
from macropanel.sources.rejects import accepted, rejected
from macropanel.sources.tables import read_table, get_table_fingerprint
from macropanel.storage.scratch import cached, stage_to_parquet
from macropanel.storage.store import Store
from macropanel.storage.versions import ORIGIN_COLUMN
from macropanel.streaming.feeds import MicroBatch, StreamingJob

_PAGE_COLUMNS = ["page_id", "url", "batch_seq"]
_UPSERT_KEYS = ["url", "period"]
_CLOSE_COLUMNS = ["period", "close_price", "batch_seq", "page_id", "line"]
_STORED_CLOSES_SCHEMA = """url string, period string, close_price string, batch_seq bigint, page_id bigint,
    line bigint"""


def stream_market_closes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    poll: str | None = None,
    kinds: Sequence[str] = WATCHED_KINDS,
    buckets: int = 2,
) -> DataFrame:
    """Incrementally update each market's closing prices as pages arrive and instruments change.

    The latest close per URL and period is stored in ``buckets`` buckets per month, even for URLs
    with no matching instrument. A URL that is added later, or reassigned to another instrument or
    market, therefore keeps its history without reparsing any pages. Replacing a page retracts its
    closes and restores those it superseded. Each batch reads and writes only the month partitions
    that its pages cover, including in the panel. Changes to the instruments and the saved history
    are detected at startup and after each batch.
    """
    store = Store(spark, output_dir)
    job = StreamingJob(store, "live_page_closes", poll)
    by_url = month_partitioned_table(store, "live_page_closes", "url", buckets)
    saved = month_partitioned_table(store, "live_saved_closes", "instrument")

    def upsert_closes(batch: MicroBatch, tables: DataFrame) -> None:
        if batch.number <= by_url.note("increment", -1):
            return
        closes_df = _extract_closes(tables)
        retracted_keys = None
        if batch.withdrawn is not None:
            retracted_keys = stage_to_parquet(
                _extract_closes(_tables(batch.retracted))
                .select(*_UPSERT_KEYS)
                .distinct()
            )
            pages = read_table(spark, input_dir, "price_pages")
            candidates_df = _extract_closes(
                _tables(filter_by_members(pages, "url", retracted_keys.select("url")))
            )
            closes_df = union_by_name(
                closes_df,
                lookup(candidates_df, retracted_keys, _UPSERT_KEYS, "left_semi"),
            )
        latest_df = keep_last(closes_df, _UPSERT_KEYS, PRECEDENCE_ORDER)
        by_url.upsert(
            latest_df,
            _UPSERT_KEYS,
            PRECEDENCE_ORDER,
            retracted_keys,
            increment=batch.number,
        )

    def refresh_panel() -> None:
        if saved.note("stamp") != (
            fingerprint := get_table_fingerprint(spark, input_dir, "price_history")
        ):
            rows = read_saved_rows(spark, input_dir).select(
                "instrument", *_CLOSE_COLUMNS
            )
            saved.replace(rows, stamp=fingerprint)
        instruments = read_table(spark, input_dir, "instruments")
        build_history = partial(_build_close_history, instruments)
        publish_closes(
            store,
            "live_market_closes",
            [by_url, saved],
            instruments,
            kinds,
            build_history,
        )

    def process_batch(batch: MicroBatch) -> None:
        with cached(_tables(batch.added, ORIGIN_COLUMN)) as tables:
            rejects = rejected(tables, *_PAGE_COLUMNS, "problem", ORIGIN_COLUMN)
            run_concurrently(
                partial(upsert_closes, batch, tables),
                partial(job.rejects.apply, rejects, batch.number, batch.withdrawn),
            )
        refresh_panel()

    if not by_url.current():
        by_url.replace(by_url.read(if_missing=_STORED_CLOSES_SCHEMA))
    source, _ = run_concurrently(
        partial(job.follow, input_dir, "price_pages"), refresh_panel
    )
    job.run(source, process_batch)
    return store.table("live_market_closes").read()


def _tables(pages: DataFrame, *extra_columns: str) -> DataFrame:
    tables = extract_tables(
        pages.select(*_PAGE_COLUMNS, "html", *extra_columns), CONTAINER_ID
    )
    return tables.withColumn("problem", get_table_problem(REQUIRED_HEADERS))


def _extract_closes(tables: DataFrame) -> DataFrame:
    rows = explode_table_rows(
        accepted(tables), {name: PAGE_COLUMNS[name] for name in REQUIRED_HEADERS}
    )
    return rows.withColumn("line", F.col("row_idx").cast("bigint")).select(
        "url", *_CLOSE_COLUMNS
    )


def _build_close_history(
    instruments: DataFrame, by_url: DataFrame, saved: DataFrame
) -> DataFrame:
    """Deduplicate closes from all URLs and the saved history to one per instrument and period."""
    matched_df = by_url.join(instruments.select("url", "instrument"), "url").drop("url")
    return deduplicate_history(union_by_name(matched_df, saved))
