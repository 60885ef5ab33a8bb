"""Fetch failure and freshness reports for the listed series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.columns import all_not_null
from macropanel.operators.lookups import filter_by_members, lookup
from macropanel.operators.upsert import keep_last, union_by_name
from macropanel.plans.series.inputs import (
    read_listed_series_ids,
    get_latest_fetches,
    read_fetches,
)
from macropanel.sources.payloads import (
    FETCH_ORDER,
    explode_observations,
    parse_metadata,
    parse_observations,
)
from macropanel.sources.rejects import accepted
from macropanel.sources.tables import read_table
from macropanel.storage.scratch import stage_to_parquet
from macropanel.storage.store import Store

PARSERS = {"metadata": parse_metadata, "observations": parse_observations}


def series_fetch_rejects(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine listed series whose latest metadata or observations fetch is missing or invalid."""
    listed_ids = read_listed_series_ids(spark, input_dir)
    expected = listed_ids.withColumn("kind", F.explode(F.lit(list(PARSERS))))

    def read_latest_responses(kind: str) -> DataFrame:
        latest_fetches = get_latest_fetches(read_fetches(spark, input_dir, kind))
        responses = PARSERS[kind](
            filter_by_members(latest_fetches, "series_id", listed_ids)
        )
        return responses.select(
            "series_id", "kind", *FETCH_ORDER, "problem", "rejected_text"
        )

    batch_keys = ["series_id", "kind", "batch_seq"]
    attempt_counts = (
        read_table(spark, input_dir, "series_fetches").groupBy(*batch_keys).count()
    )
    reason = F.when(all_not_null("fetch_id"), F.col("problem")).otherwise(
        "never_fetched"
    )
    rejects = (
        expected.join(
            union_by_name(*map(read_latest_responses, PARSERS)),
            ["series_id", "kind"],
            "left",
        )
        .filter(reason.isNotNull())
        .join(attempt_counts, batch_keys, "left")
        .select(
            "series_id",
            "kind",
            reason.alias("reason"),
            "fetch_id",
            F.coalesce("count", F.lit(0)).alias("attempts"),
            F.col("rejected_text").alias("payload"),
        )
    )
    return (
        Store(spark, output_dir).quarantine("series_fetches", rejects).drop("payload")
    )


def series_freshness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each listed series' date range and failure count since its last successful fetch.

    Age is measured against the latest fetch date across all series, so the report is reproducible.
    """
    listed_ids = read_listed_series_ids(spark, input_dir)
    fetches = read_fetches(spark, input_dir, "observations")
    responses = parse_observations(filter_by_members(fetches, "series_id", listed_ids))
    valid_responses = accepted(responses).select("series_id", *FETCH_ORDER, "entries")
    latest_responses = stage_to_parquet(
        keep_last(valid_responses, ["series_id"], FETCH_ORDER)
    )
    date_ranges = (
        explode_observations(latest_responses, "series_id")
        .groupBy("series_id")
        .agg(
            F.count_distinct("period").alias("dates"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"),
        )
    )
    last_success = latest_responses.select(
        "series_id", F.struct(*FETCH_ORDER).alias("last_good")
    )
    failure_counts = (
        lookup(fetches, last_success, ["series_id"])
        .filter(
            ~all_not_null("last_good") | (F.struct(*FETCH_ORDER) > F.col("last_good"))
        )
        .groupBy("series_id")
        .agg(F.count("*").alias("failures"))
    )
    as_of_date = read_table(spark, input_dir, "series_fetches").agg(
        F.max("fetched_at").cast("date")
    )
    age_days = F.datediff(as_of_date.scalar(), "last_period").alias("age_days")
    columns = [
        "last_good.batch_seq",
        "dates",
        "first_period",
        "last_period",
        age_days,
        "failures",
    ]
    return (
        listed_ids.join(last_success, "series_id", "left")
        .join(date_ranges, "series_id", "left")
        .join(failure_counts, "series_id", "left")
        .select("series_id", *columns)
        .fillna(0, ["dates", "failures"])
    )
