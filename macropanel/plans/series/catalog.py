"""Series catalog with one metadata row per series, updated from API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.columns import all_not_null
from macropanel.operators.lookups import filter_by_members
from macropanel.operators.upsert import keep_first, keep_last, union_by_name
from macropanel.plans.series.inputs import (
    read_listed_series_ids,
    read_fetches,
    read_sheet,
)
from macropanel.sources.payloads import FETCH_ORDER, REJECT_COLUMNS, parse_metadata
from macropanel.sources.rejects import accepted, rejected
from macropanel.storage.scratch import stage_to_parquet
from macropanel.storage.store import Store

# Attributes stored as top-level columns.
ATTRIBUTES = [
    "title",
    "observation_start",
    "observation_end",
    "frequency_short",
    "units",
    "seasonal_adjustment",
    "last_updated",
]

# Response attributes excluded from the catalog.
DROPPED_ATTRIBUTES = [
    "realtime_start",
    "realtime_end",
    "frequency",
    "seasonal_adjustment_short",
    "popularity",
    "notes",
    "units_short",
]


def entries_from_responses(responses: DataFrame) -> DataFrame:
    """Build catalog rows from parsed metadata responses, keyed by the id in each payload.

    Unrecognized attributes are kept in the ``other_attributes`` map column.
    """
    attributes = F.col("attributes")
    known_attributes = ["id", *ATTRIBUTES, *DROPPED_ATTRIBUTES]
    return accepted(responses).select(
        attributes["id"].alias("series_id"),
        *(attributes[name].alias(name) for name in ATTRIBUTES),
        F.map_filter(attributes, lambda name, _: ~name.isin(known_attributes)).alias(
            "other_attributes"
        ),
        *FETCH_ORDER,
    )


def entries_from_sheet(sheet: DataFrame) -> DataFrame:
    """Deduplicate the stored catalog sheet, keeping the first row for each series."""
    entries = sheet.select("series_id", *ATTRIBUTES, "row_id")
    return keep_first(entries, ["series_id"], ["row_id"]).drop("row_id")


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest fetched entry for each series, falling back to its stored entry."""
    return keep_last(entries, ["series_id"], FETCH_ORDER)


def series_catalog_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the fetched metadata of the listed series into the catalog and publish it.

    Responses merged into the same output directory by earlier runs are retained until superseded.
    """
    store = Store(spark, output_dir)
    stored = entries_from_sheet(read_sheet(spark, input_dir, "stored"))
    responses = stage_to_parquet(_read_listed_metadata(spark, input_dir))
    fetched = entries_from_responses(responses)
    previously_fetched = (
        store.table("series_catalog")
        .read(fetched.schema)
        .filter(all_not_null("fetch_id"))
    )
    catalog = store.publish(
        "series_catalog",
        get_latest_entries(union_by_name(fetched, previously_fetched, stored)),
        rejects=rejected(responses, *REJECT_COLUMNS),
    )
    origin = F.when(all_not_null("fetch_id"), "fetched").otherwise("stored")
    return catalog.select("series_id", *ATTRIBUTES, origin.alias("origin"))


def series_catalog_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Preview a catalog refresh by returning every attribute it would insert or update."""
    fetched = entries_from_responses(_read_listed_metadata(spark, input_dir)).drop(
        "other_attributes"
    )
    stored = entries_from_sheet(read_sheet(spark, input_dir, "stored"))
    new_values = get_latest_entries(fetched).select(
        "series_id", F.array(*ATTRIBUTES).alias("new")
    )
    old_values = stored.select("series_id", F.array(*ATTRIBUTES).alias("old"))
    return (
        new_values.join(old_values, "series_id", "left")
        .select("series_id", "old", F.posexplode("new").alias("index", "new_value"))
        .select(
            "series_id",
            F.get(F.lit(ATTRIBUTES), "index").alias("attribute"),
            F.when(all_not_null("old"), "updated")
            .otherwise("inserted")
            .alias("status"),
            F.get("old", "index").alias("old_value"),
            "new_value",
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def series_attribute_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile the attributes of the metadata responses in each batch to detect schema drift."""
    responses = accepted(parse_metadata(read_fetches(spark, input_dir, "metadata")))
    profile = stage_to_parquet(
        responses.select(
            "batch_seq", F.explode("attributes").alias("attribute", "value")
        )
        .groupBy("batch_seq", "attribute")
        .agg(
            F.count("*").alias("payloads"),
            F.count_if(F.col("value").isNull()).alias("null_values"),
            F.count_distinct("value").alias("distinct_values"),
        )
    )
    # Every valid response has an id, so the count for that attribute is the batch size.
    batch_sizes = profile.filter("attribute = 'id'").selectExpr(
        "batch_seq", "payloads AS run_size"
    )
    absent_count = (F.col("run_size") - F.col("payloads")).alias("absent")
    return profile.join(batch_sizes, "batch_seq").select(
        "batch_seq",
        "attribute",
        "payloads",
        "null_values",
        absent_count,
        "distinct_values",
    )


def _read_listed_metadata(spark: SparkSession, input_dir: str) -> DataFrame:
    fetches = read_fetches(spark, input_dir, "metadata")
    return parse_metadata(
        filter_by_members(
            fetches, "series_id", read_listed_series_ids(spark, input_dir)
        )
    )
