"""The monitor's long-format fact table of country values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.columns import optimization_barrier, all_not_null
from macropanel.functions.numbers import parse_decimal
from macropanel.functions.periods import normalize_period
from macropanel.operators.lookups import filter_by_members
from macropanel.parallel import run_concurrently
from macropanel.plans.monitor.files import (
    monitor_file_catalog,
    monitor_files,
    filter_valid_settings,
)
from macropanel.sources.rejects import accepted
from macropanel.sources.tables import read_table
from macropanel.sources.workbooks import decode_cells
from macropanel.storage.store import Store

FACT_COLUMNS = [
    "period",
    "frequency",
    "indicator",
    "source_file",
    "seasonal_adj",
    "category",
    "country_name",
    "value",
]


def decode_monitor_cells(workbooks: DataFrame, settings: DataFrame) -> DataFrame:
    """Decode only the workbooks with valid settings, adding ``country_name`` to each cell."""
    enabled_files = filter_valid_settings(settings).select("source_file")
    files = filter_by_members(monitor_files(workbooks), "source_file", enabled_files)
    return decode_cells(files, {"country_name": 1})


def build_monitor_facts(
    cells: DataFrame, settings: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join numeric cells that have a period and a country to each valid settings row of their file."""
    return accepted(_build_facts_and_rejects(cells, settings)).select(
        *FACT_COLUMNS, *extra_cols
    )


def summarize_country_names(facts: DataFrame) -> DataFrame:
    """Count the files and facts that use each spelling of a country name."""
    return facts.groupBy("country_name").agg(
        F.count_distinct("source_file").alias("files"), F.count("*").alias("facts")
    )


def economic_monitor(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consolidate all sheets of the enabled workbooks into one long-format table and publish it.

    The workbook catalog and the list of country names are also published.
    """
    store = Store(spark, output_dir)
    settings = read_table(spark, input_dir, "workbook_settings")
    cells = decode_monitor_cells(read_table(spark, input_dir, "workbooks"), settings)
    rows = _build_facts_and_rejects(cells, settings)
    facts, _ = run_concurrently(
        lambda: store.publish_decoded(
            "economic_monitor", rows, FACT_COLUMNS, ["path", "problem"]
        ),
        lambda: monitor_file_catalog(spark, input_dir, store.folder),
    )
    store.publish("monitor_countries", summarize_country_names(facts))
    return facts


def monitor_country_list(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the monitor's country names without publishing its fact table."""
    settings = read_table(spark, input_dir, "workbook_settings")
    cells = decode_monitor_cells(read_table(spark, input_dir, "workbooks"), settings)
    countries = summarize_country_names(build_monitor_facts(cells, settings))
    return Store(spark, output_dir).publish("monitor_countries", countries)


def _build_facts_and_rejects(cells: DataFrame, settings: DataFrame) -> DataFrame:
    """Return the facts plus one reject row, with ``problem`` set, per unreadable file."""
    is_unreadable = all_not_null("problem")
    is_data_cell = (F.col("row_idx") > 1) & (F.col("col_idx") > 1)
    return (
        monitor_files(cells.filter(is_data_cell | is_unreadable))
        .withColumn("source_file", F.when(~is_unreadable, F.col("source_file")))
        .join(filter_valid_settings(settings), "source_file", "left")
        .select(
            "*",
            normalize_period(F.col("row_label"), F.col("sheet")).alias("period"),
            F.col("sheet").alias("frequency"),
            optimization_barrier(parse_decimal(F.col("text"))).alias("value"),
        )
        .filter(
            all_not_null("indicator", "period", "country_name", "value") | is_unreadable
        )
    )
