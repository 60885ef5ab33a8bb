"""Revision history of the series. Each response is a full snapshot (vintage) of its series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.columns import all_not_null
from macropanel.functions.numbers import TOLERANCE
from macropanel.operators.ranking import with_group_row_number
from macropanel.operators.upsert import keep_last
from macropanel.plans.series.inputs import read_fetches
from macropanel.sources.payloads import (
    FETCH_ORDER,
    explode_observations,
    parse_observations,
)
from macropanel.sources.rejects import accepted
from macropanel.storage.scratch import stage_to_parquet


def mean_values_by_date(responses: DataFrame, *group_columns: str) -> DataFrame:
    """Return one ``value`` per ``group_columns`` and date, averaging duplicate dates."""
    observations = explode_observations(responses, *group_columns)
    return observations.groupBy(*group_columns, "period").agg(
        F.avg("value").alias("value")
    )


def series_vintages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the revision history (SCD Type 2) of every observation, with start and end fetch ids.

    A version ends at the first valid fetch that changes or removes the value. Each fetch is
    compared only with the previous one, so no step has to hold all fetches of a series at once.
    """
    responses = stage_to_parquet(
        _read_valid_responses(spark, input_dir).select(
            "series_id", *FETCH_ORDER, "entries"
        )
    )
    numbered_fetches = with_group_row_number(
        responses.drop("entries"), ["series_id"], FETCH_ORDER, "step"
    )
    next_fetches = numbered_fetches.selectExpr(
        "series_id", "step - 1 AS step", "fetch_id AS next_fetch"
    )
    timeline = numbered_fetches.join(next_fetches, ["series_id", "step"], "left").drop(
        "series_id", "batch_seq"
    )
    # Force a sort-merge join. Spark would otherwise broadcast the responses, which are only small on disk.
    sequenced_responses = responses.join(timeline.hint("merge"), "fetch_id")
    stack_expr = "stack(2, true, fetch_id, step, false, next_fetch, step + 1) AS (is_own, fetch, at)"
    value = F.col("value")
    is_current = F.col("is_own")
    is_start = F.col("starts")
    changes = (
        explode_observations(sequenced_responses, "series_id", *timeline.columns)
        .selectExpr("series_id", "period", "value", stack_expr)
        .filter(all_not_null("fetch"))
        .groupBy("series_id", "period", "fetch", "at")
        .agg(
            F.avg(F.when(is_current, value)).alias("now"),
            F.avg(F.when(~is_current, value)).alias("was"),
        )
        .filter(F.coalesce(F.abs(F.col("now") - F.col("was")) > TOLERANCE, F.lit(True)))
        .selectExpr(
            "* EXCEPT (now, was)", "stack(2, true, now, false, was) AS (starts, value)"
        )
        .filter(all_not_null("value"))
    )
    # For each series and date, pair the n-th start event with the n-th end event.
    numbered_changes = with_group_row_number(
        changes, ["series_id", "period", "starts"], ["at"]
    )
    return numbered_changes.groupBy(
        "series_id", "period", F.expr("int(position) AS version_no")
    ).agg(
        F.max(F.when(is_start, value)).alias("value"),
        F.max(F.when(is_start, F.col("fetch"))).alias("from_fetch"),
        F.max(F.when(~is_start, F.col("fetch"))).alias("to_fetch"),
    )


def series_as_of(
    spark: SparkSession, input_dir: str, cutoff: str = "2021-02-01 00:00:00"
) -> DataFrame:
    """Return each series' point-in-time values before ``cutoff`` (UTC) with its latest values."""
    fetch_order = F.struct(*FETCH_ORDER)
    as_of_order = F.when(
        F.col("fetched_at") < F.lit(cutoff).cast("timestamp_ntz"), fetch_order
    )
    snapshots = (
        _read_valid_responses(spark, input_dir)
        .groupBy("series_id")
        .agg(
            F.max_by("fetch_id", as_of_order).alias("fetch_id"),
            F.max_by("entries", as_of_order).alias("known"),
            F.max_by("entries", fetch_order).alias("latest"),
        )
        .filter(all_not_null("fetch_id"))
        .selectExpr("*", "stack(2, true, known, false, latest) AS (was_known, entries)")
    )
    was_known = F.col("was_known")
    value = F.col("value")
    return (
        explode_observations(snapshots, "series_id", "fetch_id", "was_known")
        .groupBy("series_id", "period", "fetch_id")
        .agg(
            F.avg(F.when(was_known, value)).alias("known_value"),
            F.avg(F.when(~was_known, value)).alias("latest_value"),
        )
        .filter(all_not_null("known_value"))
    )


def series_monthly_resample(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate each series' latest valid response by month, for any frequency (daily to annual)."""
    responses = _read_valid_responses(spark, input_dir).select(
        "series_id", *FETCH_ORDER, "entries"
    )
    return (
        mean_values_by_date(
            keep_last(responses, ["series_id"], FETCH_ORDER), "series_id"
        )
        .groupBy("series_id", F.trunc("period", "month").alias("month_start"))
        .agg(
            F.count("*").cast("int").alias("dates"),
            F.avg("value").alias("mean_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.max_by("value", "period").alias("end_value"),
        )
    )


def _read_valid_responses(spark: SparkSession, input_dir: str) -> DataFrame:
    return accepted(parse_observations(read_fetches(spark, input_dir, "observations")))
