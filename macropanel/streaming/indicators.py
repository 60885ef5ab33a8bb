"""Streaming jobs for country means and the economic monitor."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.text import matches_path
from macropanel.operators.upsert import union_by_name
from macropanel.parallel import run_concurrently
from macropanel.plans.indicators.downloads import EXTRACT_FILES, parse_extract_records
from macropanel.plans.indicators.panels import (
    COUNTRY_ATTRIBUTES,
    PANEL_TAGS,
    ROW_KEYS,
    SHORT_TERM_FILES,
    enrich_facts_weighted,
    drop_rates,
)
from macropanel.plans.monitor.facts import decode_monitor_cells, build_monitor_facts
from macropanel.sources.csv_text import REJECT_COLUMNS
from macropanel.sources.rejects import accepted, rejected
from macropanel.sources.tables import read_table
from macropanel.storage.scratch import stage_to_parquet
from macropanel.storage.store import Store
from macropanel.storage.versions import ORIGIN_COLUMN
from macropanel.streaming.feeds import MicroBatch, StreamingJob
from macropanel.streaming.means import RunningMeans
from macropanel.streaming.relabelling import LabelledMeans

COUNTRY_MEAN_KEYS = ["indicator", "country_name", "frequency", "period"]

_LOOKUP_TABLES = ["country_master", "subject_labels"]
_MONITOR_SCHEMA = "source_file string, frequency string, country_name string, period string, value double"


def stream_short_term_panel(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    poll: str | None = None,
) -> DataFrame:
    """Incrementally update the labelled short-term means, publishing the changes of each batch.

    Facts from a replaced file are retracted from the means.
    """
    store = Store(spark, output_dir)
    name = "live_short_term_means"
    job = StreamingJob(store, name, poll, rereads=True)
    means = RunningMeans(store, name, ["source_file", *ROW_KEYS, "indicator"])
    lookups = job.fixed(input_dir, *_LOOKUP_TABLES)

    def process_batch(batch: MicroBatch) -> None:
        enriched_df = enrich_facts_weighted(batch.changes, *lookups)
        means.apply(
            enriched_df.withColumn("weight", F.expr("weight * copies")), batch.number
        )

    is_short_term = F.col("source_file").isin(*SHORT_TERM_FILES)
    job.run(job.follow(input_dir, "indicator_facts", is_short_term), process_batch)
    return means.read().withColumnRenamed("count", "pairings")


def stream_curated_panel(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    poll: str | None = None,
    lookup_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the labelled short-term means as facts arrive and lookups change.

    Lookup inserts, updates and deletes apply retroactively without rereading the facts. Changes
    are detected at startup and after each batch. Set ``lookup_dir`` if the lookup tables are
    stored separately from the facts.
    """

    def load_countries() -> DataFrame:
        rows = read_table(spark, lookup_dir or input_dir, "country_master")
        grouped = rows.groupBy(
            F.col("country_code").alias("location"), *COUNTRY_ATTRIBUTES
        )
        return grouped.agg(F.count("*").alias("copies"))

    def load_labels() -> DataFrame:
        rows = read_table(spark, lookup_dir or input_dir, "subject_labels")
        return rows.distinct().withColumn("copies", F.lit(1))

    def process_batch(batch: MicroBatch) -> None:
        means.apply(batch.changes, batch.number)
        means.relabel()

    store = Store(spark, output_dir)
    name = "live_curated_means"
    job = StreamingJob(store, name, poll, rereads=True)
    keys = ["source_file", *ROW_KEYS, "indicator"]
    means = LabelledMeans(
        store, name, keys, {"location": load_countries, "subject_code": load_labels}
    )
    source = job.follow(
        input_dir, "indicator_facts", F.col("source_file").isin(*SHORT_TERM_FILES)
    )
    means.relabel()
    job.run(source, process_batch)
    return means.read().withColumnRenamed("count", "pairings")


def stream_monitor_workbooks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    poll: str | None = None,
) -> DataFrame:
    """Append each new monitor workbook to the long table exactly once and return a table summary.

    A replaced workbook's rows or reject record are retracted without decoding it again.
    """
    job = StreamingJob(Store(spark, output_dir), "live_economic_monitor", poll)
    (settings,) = job.fixed(input_dir, "workbook_settings")

    def process_batch(batch: MicroBatch) -> None:
        cells = batch.with_origin(decode_monitor_cells(batch.added, settings))
        rejects = rejected(cells, "path", "problem", ORIGIN_COLUMN)
        job.commit(batch, build_monitor_facts(cells, settings, ORIGIN_COLUMN), rejects)

    job.run(job.follow(input_dir, "workbooks"), process_batch)
    return (
        job.table.read(_MONITOR_SCHEMA)
        .groupBy("source_file", "frequency")
        .agg(
            F.count("*").alias("facts"),
            F.count_distinct("country_name").alias("countries"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
            F.avg("value").alias("mean_value"),
        )
    )


def stream_country_means(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    poll: str | None = None,
) -> DataFrame:
    """Incrementally update country means from indicator downloads and monitor workbooks.

    Each mean aggregates many files. Replacing a file retracts all of its values, even if the new
    version is empty or unreadable, so the means always reflect the current files.
    """
    store = Store(spark, output_dir)

    def run_stream(
        source_type: str, table: str, lookup_tables: list[str], parse: Callable
    ) -> DataFrame:
        name = f"live_{source_type}_means"
        job = StreamingJob(store, name, poll, rereads=True)
        means = RunningMeans(store, name, COUNTRY_MEAN_KEYS)
        lookups = job.fixed(input_dir, *lookup_tables)

        def process_batch(batch: MicroBatch) -> None:
            values_df, rejects = parse(batch.added, *lookups)
            if batch.withdrawn is not None:
                retracted_df, _ = parse(batch.retracted, *lookups)
                values_df = union_by_name(
                    values_df, retracted_df.withColumn("weight", -F.col("weight"))
                )
            rejects = batch.with_origin(rejects)
            run_concurrently(
                partial(means.apply, values_df, batch.number),
                partial(job.rejects.apply, rejects, batch.number, batch.withdrawn),
            )

        job.run(job.follow(input_dir, table), process_batch)
        return means.read().select(
            F.lit(source_type).alias("origin"), *COUNTRY_MEAN_KEYS, "count", "value"
        )

    return union_by_name(
        *run_concurrently(
            partial(
                run_stream,
                "extract",
                "csv_files",
                _LOOKUP_TABLES,
                _parse_indicator_values,
            ),
            partial(
                run_stream,
                "monitor",
                "workbooks",
                ["workbook_settings"],
                _parse_monitor_values,
            ),
        )
    )


def _parse_indicator_values(
    files: DataFrame, countries: DataFrame, labels: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Parse the indicator downloads in ``files`` and return their weighted values and rejects."""
    records = stage_to_parquet(
        parse_extract_records(files.filter(matches_path(F.col("path"), EXTRACT_FILES)))
    )
    enriched_df = enrich_facts_weighted(
        drop_rates(accepted(records)), countries, labels
    )
    extra_columns = {
        "frequency": F.lit(PANEL_TAGS["frequency"]),
        "weight": F.col("copies"),
    }
    return enriched_df.dropna(subset=ROW_KEYS).withColumns(extra_columns), rejected(
        records, *REJECT_COLUMNS
    )


def _parse_monitor_values(
    workbooks: DataFrame, settings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    cells = decode_monitor_cells(workbooks, settings)
    values_df = build_monitor_facts(cells, settings).withColumn("weight", F.lit(1))
    return values_df, rejected(cells, "path", "problem")
