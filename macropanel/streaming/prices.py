"""Streaming upserts into the price history."""

from pyspark.sql import DataFrame, SparkSession

from macropanel.operators.lookups import filter_by_members, lookup
from macropanel.operators.upsert import union_by_name
from macropanel.parallel import run_concurrently
from macropanel.plans.prices.history import (
    VALUE_COLUMNS,
    HISTORY_KEYS,
    PRECEDENCE_ORDER,
    read_saved_rows,
    deduplicate_history,
)
from macropanel.plans.prices.pages import (
    REJECT_COLUMNS,
    extract_page_rows,
    price_tables,
)
from macropanel.sources.rejects import rejected
from macropanel.sources.tables import read_table, read_with_origin
from macropanel.storage.scratch import cached, stage_to_parquet
from macropanel.storage.store import Store
from macropanel.storage.versions import ORIGIN_COLUMN
from macropanel.streaming.feeds import MicroBatch, StreamingJob


def stream_price_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    poll: str | None = None,
) -> DataFrame:
    """Upsert incoming price pages into the saved history. Late pages never overwrite newer data.

    Replacing a page retracts its rows and restores those it superseded.
    """
    job = StreamingJob(
        Store(spark, output_dir),
        "live_price_history",
        poll,
        HISTORY_KEYS,
        PRECEDENCE_ORDER,
    )
    instruments = read_table(spark, input_dir, "instruments")

    def get_fallback_rows(withdrawn: DataFrame) -> DataFrame:
        """Return all remaining rows for the keys affected by the withdrawn pages."""
        retracted_keys = stage_to_parquet(
            job.table.rows_from(withdrawn).select(*HISTORY_KEYS).distinct()
        )
        urls = filter_by_members(
            instruments, "instrument", retracted_keys.select("instrument")
        ).select("url")
        pages = filter_by_members(
            read_with_origin(spark, input_dir, "price_pages"),
            "url",
            stage_to_parquet(urls),
        )
        rows = extract_page_rows(
            price_tables(pages, instruments, ORIGIN_COLUMN), ORIGIN_COLUMN
        )
        return lookup(
            union_by_name(rows, read_saved_rows(spark, input_dir)),
            retracted_keys,
            HISTORY_KEYS,
            "left_semi",
        )

    def process_batch(batch: MicroBatch) -> None:
        with cached(price_tables(batch.added, instruments, ORIGIN_COLUMN)) as tables:
            rows = extract_page_rows(tables, ORIGIN_COLUMN)
            if batch.withdrawn is not None:
                rows = union_by_name(rows, get_fallback_rows(batch.withdrawn))
            job.commit(
                batch,
                deduplicate_history(rows),
                rejected(tables, *REJECT_COLUMNS, ORIGIN_COLUMN),
            )

    _, source = run_concurrently(
        lambda: job.table.start_from(
            deduplicate_history(read_saved_rows(spark, input_dir))
        ),
        lambda: job.follow(input_dir, "price_pages"),
    )
    job.run(source, process_batch)
    return job.table.read().select(*HISTORY_KEYS, *VALUE_COLUMNS, "page_id")
