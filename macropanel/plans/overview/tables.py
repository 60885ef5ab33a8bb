"""Union and reconcile the fact tables, and check the lookup tables for duplicate keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.columns import all_not_null
from macropanel.functions.numbers import TOLERANCE, is_finite, parse_price
from macropanel.functions.periods import date_to_month_index, parse_month
from macropanel.operators.partitions import repartition_by_row_count
from macropanel.operators.upsert import union_by_name
from macropanel.plans.cubes.slices import slice_cube
from macropanel.plans.indicators.panels import SHORT_TERM_FILES
from macropanel.plans.monthly.comparisons import levels
from macropanel.plans.series.inputs import read_sheet
from macropanel.sources.tables import read_table
from macropanel.storage.store import Store

ORIGINS = ("indicators", "cube", "prices")

_LABEL_COLUMNS = [
    "dataset",
    "location",
    "series",
    "measure",
    "unit",
    "frequency",
    "period",
]


def all_sources_long(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    origins: Sequence[str] = ORIGINS,
) -> DataFrame:
    """Union the observations of all sources into one long-format table, tagged by origin.

    The table is partitioned by origin. Only the partitions listed in ``origins`` are overwritten.
    """
    table = Store(spark, output_dir).table("all_sources")
    table.update(
        {origin: _read_observations(spark, input_dir, origin) for origin in origins}
    )
    return table.read()


def cube_download_compare(
    spark: SparkSession, input_dir: str, relative_tolerance: float = 0.01
) -> DataFrame:
    """Reconcile the monthly levels in the CSV downloads with those in the cube.

    For each location and subject, count the months found in only one source, the months found in
    both, and those whose values differ by more than ``relative_tolerance`` of the downloaded value.
    """
    series_keys = ["location", "subject_code"]
    facts = levels(read_table(spark, input_dir, "indicator_facts"))
    downloads = facts.filter(
        F.col("source_file").isin(*SHORT_TERM_FILES) & is_finite("value")
    )
    cube = read_table(spark, input_dir, "cube_observations").filter(is_finite("value"))
    combined = union_by_name(
        downloads.select(*series_keys, parse_month(F.col("period")), "value").toDF(
            *series_keys, "month", "download"
        ),
        slice_cube(cube, "short_term", measure="ST", frequency="M")
        .select("country", "subject", date_to_month_index("period"), "value")
        .toDF(*series_keys, "month", "cube"),
    )
    excess_diff = F.abs(F.col("cube") - F.col("download")) - relative_tolerance * F.abs(
        "download"
    )
    return (
        repartition_by_row_count(
            combined.filter(all_not_null(*series_keys, "month")), series_keys
        )
        .groupBy(*series_keys, "month")
        .agg(F.avg("download").alias("download"), F.avg("cube").alias("cube"))
        .groupBy(*series_keys)
        .agg(
            F.count_if(~all_not_null("cube")).alias("only_download"),
            F.count_if(~all_not_null("download")).alias("only_cube"),
            F.count(excess_diff).alias("shared"),
            F.count_if(excess_diff > TOLERANCE).alias("differing"),
        )
    )


def lookup_key_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate keys in manually maintained lookups, which could fan out or merge facts."""
    lookup_keys = {
        "country_master": "country_code",
        "subject_labels": "subject_code",
        "workbook_settings": "source_file",
    }
    curated = read_sheet(spark, input_dir, "curated").drop("row_id", "seq")
    variants = union_by_name(
        *(
            _count_key_variants(name, read_table(spark, input_dir, name), key)
            for name, key in lookup_keys.items()
        ),
        _count_key_variants("curated", curated, "series_id"),
    )
    return (
        variants.groupBy("lookup", "key_value")
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("variants"))
        .filter(F.col("row_count") > 1)
        .withColumn("conflicting", F.col("variants") > 1)
    )


def _read_observations(spark: SparkSession, input_dir: str, origin: str) -> DataFrame:
    if origin == "indicators":
        df = read_table(spark, input_dir, "indicator_facts").withColumnsRenamed(
            {"source_file": "dataset", "subject_code": "series"}
        )
    elif origin == "cube":
        df = read_table(spark, input_dir, "cube_observations").withColumnsRenamed(
            {"country": "location", "subject": "series"}
        )
    elif origin == "prices":
        df = read_table(spark, input_dir, "price_history").select(
            F.col("instrument").alias("series"),
            F.lit("D").alias("frequency"),
            "period",
            parse_price(F.col("close_price")).alias("value"),
        )
    else:
        raise ValueError(f"unknown origin {origin!r}; expected one of {ORIGINS}")
    label_cols = [
        (F.col(name) if name in df.columns else F.lit(None)).cast("string").alias(name)
        for name in _LABEL_COLUMNS
    ]
    valid_df = df.filter(all_not_null("period") & is_finite("value"))
    return valid_df.select(F.lit(origin).alias("origin"), *label_cols, "value")


def _count_key_variants(lookup_name: str, df: DataFrame, key_col: str) -> DataFrame:
    counts = df.groupBy(*df.columns).count()
    return counts.select(
        F.lit(lookup_name).alias("lookup"), F.col(key_col).alias("key_value"), "count"
    )
