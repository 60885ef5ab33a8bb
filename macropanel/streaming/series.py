"""Streaming jobs for the series catalog, observations and fetch health metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.columns import all_not_null
from macropanel.operators.lookups import filter_by_members, lookup
from macropanel.operators.upsert import keep_last, union_by_name
from macropanel.plans.series.catalog import (
    ATTRIBUTES,
    entries_from_responses,
    get_latest_entries,
    entries_from_sheet,
)
from macropanel.plans.series.inputs import read_listed_series_ids, read_sheet
from macropanel.plans.series.revisions import mean_values_by_date
from macropanel.sources.payloads import (
    FETCH_ORDER,
    REJECT_COLUMNS,
    parse_metadata,
    parse_observations,
)
from macropanel.sources.rejects import accepted, rejected
from macropanel.storage.increments import DailyLog
from macropanel.storage.scratch import cached
from macropanel.storage.store import Store
from macropanel.storage.versions import ORIGIN_COLUMN
from macropanel.streaming.feeds import MicroBatch, StreamingJob

_OBSERVATIONS_SCHEMA = "series_id string, period date, value double, fetch_id bigint"
_HEALTH_SCHEMA = """kind string, hour_start timestamp_ntz, fetches bigint, series bigint, failures bigint,
    failure_rate double"""
_HOURLY_KEYS = ["kind", "hour_start"]


def stream_series_catalog(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    poll: str | None = None,
) -> DataFrame:
    """Update the catalog of listed series as metadata responses arrive."""
    job = StreamingJob(
        Store(spark, output_dir),
        "live_series_catalog",
        poll,
        ["series_id"],
        FETCH_ORDER,
    )
    listed_ids = read_listed_series_ids(spark, input_dir)

    def process_batch(batch: MicroBatch) -> None:
        with cached(
            parse_metadata(
                filter_by_members(_get_new_fetches(batch), "series_id", listed_ids)
            )
        ) as responses:
            entries = get_latest_entries(entries_from_responses(responses))
            job.commit(batch, entries, rejected(responses, *REJECT_COLUMNS))

    stored_entries = entries_from_sheet(read_sheet(spark, input_dir, "stored"))
    job.table.start_from(
        stored_entries.withColumn("fetch_id", F.lit(None).cast("bigint"))
    )
    job.run(job.follow(input_dir, "series_fetches", "kind = 'metadata'"), process_batch)
    return job.table.read().select("series_id", *ATTRIBUTES, "fetch_id")


def stream_observation_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    poll: str | None = None,
) -> DataFrame:
    """Upsert incoming observations into a history that retains dates the publisher has dropped."""
    keys = ["series_id", "period"]
    job = StreamingJob(
        Store(spark, output_dir), "live_observations", poll, keys, FETCH_ORDER
    )

    def process_batch(batch: MicroBatch) -> None:
        with cached(parse_observations(_get_new_fetches(batch))) as responses:
            values = mean_values_by_date(accepted(responses), "series_id", *FETCH_ORDER)
            latest_values = keep_last(values, keys, FETCH_ORDER)
            job.commit(batch, latest_values, rejected(responses, *REJECT_COLUMNS))

    job.run(
        job.follow(input_dir, "series_fetches", "kind = 'observations'"), process_batch
    )
    return job.table.read(_OBSERVATIONS_SCHEMA).select(
        "series_id", "period", "value", "fetch_id"
    )


def stream_fetch_health(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    poll: str | None = None,
) -> DataFrame:
    """Track the fetch failure rate per kind and hour over deduplicated responses.

    Each batch appends the digest and outcome of its responses to a log, then reads only the affected
    days and recomputes the affected hours. Duplicates fall in the same hour, so no state is needed.
    """
    store = Store(spark, output_dir)
    job = StreamingJob(store, "live_fetch_health", poll, _HOURLY_KEYS, ["fetches"])
    fetch_log = DailyLog(spark, store.path("live_fetch_log"))

    def process_batch(batch: MicroBatch) -> None:
        fetch_log.apply(_get_fetch_outcomes(_get_new_fetches(batch)), batch.number)
        new_outcomes = fetch_log.last_increment()
        day_outcomes = fetch_log.read_days(
            day for (day,) in new_outcomes.select("day").distinct().collect()
        )
        hour_outcomes = lookup(
            day_outcomes,
            new_outcomes.select(*_HOURLY_KEYS).distinct(),
            _HOURLY_KEYS,
            "left_semi",
        )
        job.table.apply(
            _aggregate_hourly_health(hour_outcomes.distinct()), batch.number
        )

    job.run(job.follow(input_dir, "series_fetches"), process_batch)
    return job.table.read(_HEALTH_SCHEMA)


def _get_new_fetches(batch: MicroBatch) -> DataFrame:
    """Return new responses. Ingestion keeps the first response per id, so none is ever retracted."""
    if batch.withdrawn is not None:
        raise ValueError(
            "a stored answer has been replaced; save new answers under new ids"
        )
    return batch.added.drop(ORIGIN_COLUMN)


def _get_fetch_outcomes(fetches: DataFrame) -> DataFrame:
    dedup_key = F.array(
        *(F.col(name).cast("string") for name in fetches.drop("fetch_id").columns)
    )
    # Derive the hour from the date, because date_trunc would convert through the session time zone.
    hour_start = F.expr(
        "timestampadd(HOUR, hour(fetched_at), CAST(day AS timestamp_ntz))"
    )
    enriched = fetches.withColumn("day", F.col("fetched_at").cast("date")).withColumns(
        {"digest": F.unhex(F.sha2(F.to_json(dedup_key), 256)), "hour_start": hour_start}
    )
    is_observations = F.col("kind") == "observations"
    responses = union_by_name(
        parse_observations(enriched.filter(is_observations)),
        parse_metadata(enriched.filter(~is_observations)),
    )
    return responses.select(
        "digest",
        "day",
        *_HOURLY_KEYS,
        "series_id",
        all_not_null("problem").alias("failed")
    )


def _aggregate_hourly_health(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy(*_HOURLY_KEYS).agg(
        F.count("*").alias("fetches"),
        F.count_distinct("series_id").alias("series"),
        F.count_if("failed").alias("failures"),
        (F.count_if("failed") / F.count("*")).alias("failure_rate"),
    )
