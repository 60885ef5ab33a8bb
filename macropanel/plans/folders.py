"""End-to-end pipelines from a folder of saved files to published tables. All are idempotent."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.columns import all_not_null
from macropanel.operators.upsert import union_by_name
from macropanel.parallel import run_concurrently
from macropanel.plans.landing import land_responses
from macropanel.plans.prices.history import unpivot_history, update_history
from macropanel.plans.prices.pages import DATE_HEADER
from macropanel.plans.series.catalog import series_catalog_refresh
from macropanel.plans.series.observations import (
    publish_series_panel,
    series_observations_refresh,
)
from macropanel.sources.csv_text import csv_records
from macropanel.sources.folders import list_files, with_content, with_text
from macropanel.sources.landed import UNCHANGED, LandedTable
from macropanel.sources.workbooks import decode_cells
from macropanel.storage.store import Store

FILE_CELLS_SCHEMA = "path string, sheet string, row_idx bigint, col_idx int, text string, problem string"

_COUNTS_SCHEMA = "path string, cells bigint, characters bigint, rejects bigint"


def download_cells(store: Store) -> LandedTable:
    """Return the table of downloaded cells (``FILE_CELLS_SCHEMA``). Rejects have null ``text``."""
    return LandedTable(store.spark, store.path("download_cells"))


def refresh_download_cells(
    spark: SparkSession, downloads_dir: str, output_dir: str
) -> DataFrame:
    """Ingest the cells of all CSV files and workbooks in a folder and publish a file inventory.

    For each file currently in the folder, the inventory reports its ``status`` in this run and its
    stored ``cells``, ``characters`` and ``rejects`` counts. Empty cells are skipped, and CSV rows
    are numbered from 1, excluding the header. Only new and replaced files are decoded and counted.
    """
    store = Store(spark, output_dir)
    cells_table = download_cells(store)
    files = list_files(spark, downloads_dir, "*.csv", "*.xlsx")
    cells_table.land(files, _cells, partial(with_content, folder=downloads_dir))

    counts_table = store.table("download_counts")
    last_counted_run = counts_table.note("run", 0)
    changed_files = cells_table.changed_files(after=last_counted_run)
    new_cells = cells_table.read(FILE_CELLS_SCHEMA, after=last_counted_run)
    new_counts = new_cells.groupBy("path").agg(
        F.count("text").alias("cells"),
        F.sum(F.length("text")).alias("characters"),
        F.count("problem").alias("rejects"),
    )
    unchanged_counts = counts_table.read(_COUNTS_SCHEMA).join(
        changed_files, "path", "left_anti"
    )
    if last_counted_run != cells_table.last_run():
        counts_table.replace(
            union_by_name(unchanged_counts, new_counts), run=cells_table.last_run()
        )
    statuses = (
        files.select("path").join(changed_files, "path", "left").fillna(UNCHANGED)
    )
    inventory = statuses.join(counts_table.read(_COUNTS_SCHEMA), "path", "left").fillna(
        0
    )
    return store.publish("download_inventory", inventory)


def panel_from_saved_answers(
    spark: SparkSession, downloads_dir: str, input_dir: str, output_dir: str
) -> DataFrame:
    """Ingest saved API responses and publish the series catalog, observations and panel.

    Returns the panel's cells. ``input_dir`` contains the series sheets and is also where the
    responses are written.
    """
    land_responses(spark, downloads_dir, input_dir, "series_fetches")
    run_concurrently(
        lambda: series_catalog_refresh(spark, input_dir, output_dir),
        lambda: series_observations_refresh(spark, input_dir, output_dir),
    )
    return publish_series_panel(Store(spark, output_dir), input_dir)


def history_from_saved_pages(
    spark: SparkSession, downloads_dir: str, input_dir: str, output_dir: str
) -> DataFrame:
    """Ingest saved price pages and merge those with a date column into the price history.

    Returns the unpivoted history. ``input_dir`` contains the instruments and any saved rows, and
    is also where the pages are written.
    """
    land_responses(spark, downloads_dir, input_dir, "price_pages")
    return unpivot_history(
        update_history(Store(spark, output_dir), input_dir, [DATE_HEADER])
    )


def _cells(files: DataFrame) -> DataFrame:
    is_csv = F.col("path").endswith(".csv")
    fields = F.posexplode_outer(
        F.when(~all_not_null("problem"), F.col("fields"))
    ).alias("slot", "text")
    csv_cells = (
        csv_records(with_text(files.filter(is_csv)))
        .select("path", "record_no", "problem", "rejected_text", fields)
        .filter(all_not_null("problem") | all_not_null("text"))
        .selectExpr(
            "* EXCEPT (record_no, slot)", "record_no AS row_idx", "slot + 1 AS col_idx"
        )
    )
    return union_by_name(csv_cells, decode_cells(files.filter(~is_csv)))
