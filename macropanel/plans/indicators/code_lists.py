"""Code lists derived from the indicator facts, used to maintain the lookup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.columns import all_not_null
from macropanel.functions.periods import (
    normalize_period,
    period_bounds,
    period_frequency,
)
from macropanel.functions.text import fold_code
from macropanel.operators.ranking import with_global_row_number
from macropanel.operators.upsert import keep_first, union_by_name
from macropanel.plans.indicators.releases import is_latest_release
from macropanel.sources.tables import read_table
from macropanel.storage.scratch import stage_to_parquet
from macropanel.storage.store import Store

MASTER_FILE = "short_term/master.csv"

_CODE_KEYS = ["dimension", "code"]


def get_distinct_subjects(facts: DataFrame) -> DataFrame:
    """Return the distinct subjects and units, including those without values."""
    return facts.select("subject_code", "subject_name", "unit").distinct()


def leading_subject_list(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the subjects of the latest leading-indicator release, for labelling."""
    facts = read_table(spark, input_dir, "indicator_facts")
    subjects = get_distinct_subjects(facts.filter(is_latest_release(facts)))
    return Store(spark, output_dir).publish("leading_subjects", subjects)


def short_term_catalog(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the short-term subjects, measures and units, numbered in sorted order."""
    columns = ["subject_code", "subject_name", "measure", "unit"]
    facts = read_table(spark, input_dir, "indicator_facts")
    entries = (
        facts.filter(F.col("source_file") == MASTER_FILE).select(*columns).distinct()
    )
    numbered = with_global_row_number(
        entries, [F.asc_nulls_last(name) for name in columns]
    )
    return Store(spark, output_dir).publish(
        "short_term_catalog", numbered.select("position", *columns)
    )


def period_calendar(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the frequency, normalized label and date range of each period in the facts."""
    period = F.col("period")
    frequency = F.col("frequency")
    first_day, last_day = period_bounds(period, frequency)
    return (
        read_table(spark, input_dir, "indicator_facts")
        .groupBy(period)
        .agg(F.count("*").alias("facts"))
        .withColumn("frequency", period_frequency(period))
        .select(
            period,
            F.coalesce(frequency, F.lit("invalid")).alias("frequency"),
            F.when(frequency.isNotNull(), normalize_period(period, frequency)).alias(
                "label"
            ),
            first_day.alias("first_day"),
            last_day.alias("last_day"),
            "facts",
        )
    )


def unmapped_codes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the location and subject codes missing from the lookups, with suggested matches."""
    known_codes = _known_codes(
        read_table(spark, input_dir, "country_master"),
        read_table(spark, input_dir, "subject_labels"),
    )
    normalized_code = fold_code(F.col("code")).alias("folded")
    near_matches = known_codes.groupBy("dimension", normalized_code).agg(
        F.min("code").alias("near_match")
    )
    usage_counts = _count_code_usage(read_table(spark, input_dir, "indicator_facts"))
    unmapped = stage_to_parquet(usage_counts.join(known_codes, _CODE_KEYS, "left_anti"))
    totals = unmapped.groupBy(*_CODE_KEYS).agg(
        F.sum("facts").alias("facts"), F.count_distinct("source_file").alias("files")
    )
    by_name = unmapped.filter(all_not_null("name")).groupBy(*_CODE_KEYS, "name")
    most_common_names = keep_first(
        by_name.agg(F.sum("facts").alias("n")), _CODE_KEYS, ["-n", "name"]
    )
    report = (
        totals.join(most_common_names, _CODE_KEYS, "left")
        .select("*", normalized_code)
        .join(near_matches, ["dimension", "folded"], "left")
        .select(*_CODE_KEYS, "name", "facts", "files", "near_match")
    )
    return Store(spark, output_dir).publish("unmapped_codes", report)


def _known_codes(countries: DataFrame, labels: DataFrame) -> DataFrame:
    return union_by_name(
        countries.selectExpr("'location' AS dimension", "country_code AS code"),
        labels.filter(all_not_null("indicator")).selectExpr(
            "'subject' AS dimension", "subject_code AS code"
        ),
    )


def _count_code_usage(facts: DataFrame) -> DataFrame:
    """Count facts by dimension, code, name and source file."""
    unpivoted_codes = F.expr(
        "stack(2, 'location', location, country, 'subject', subject_code, subject_name)"
    )
    return (
        facts.select("source_file", unpivoted_codes.alias(*_CODE_KEYS, "name"))
        .filter(all_not_null("code"))
        .groupBy(*_CODE_KEYS, "name", "source_file")
        .agg(F.count("*").alias("facts"))
    )
