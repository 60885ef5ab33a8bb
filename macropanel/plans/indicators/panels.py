"""Country-by-period panels with one column per indicator."""

from collections.abc import Sequence
from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.numbers import nan_to_null
from macropanel.operators.lookups import lookup
from macropanel.operators.reshape import validate_column_names, pivot_mean
from macropanel.operators.upsert import union_by_name
from macropanel.parallel import run_concurrently
from macropanel.plans.indicators.code_lists import get_distinct_subjects
from macropanel.plans.indicators.releases import is_latest_release
from macropanel.sources.tables import read_table
from macropanel.storage.store import Store

# Constant columns in every country panel: the frequency ("monthly" in Korean) and the publisher.
PANEL_TAGS = {"frequency": "월간", "source": "OECD"}

# Leading-indicator panels report levels, so rates in this unit are excluded.
RATE_UNIT = "Percentage"

COUNTRY_ATTRIBUTES = ["country_name", "income_group", "region"]
ROW_KEYS = ["period", "country_name", "country", "income_group", "region"]
PANEL_KEYS = [*ROW_KEYS, *PANEL_TAGS]

SHORT_TERM_FILES = ("short_term/production.csv", "short_term/group2.csv")
HEADLINE_SUBJECTS = ("PRDIND", "SALRET", "CPIALL", "UNERAT", "EXPGDS", "IMPGDS")


def read_lookups(spark: SparkSession, input_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the country master and subject label lookup tables."""
    return (
        read_table(spark, input_dir, "country_master"),
        read_table(spark, input_dir, "subject_labels"),
    )


def enrich_facts(
    facts: DataFrame, countries: DataFrame, labels: DataFrame
) -> DataFrame:
    """Left join facts to all matching country rows and distinct subject labels."""
    with_country = lookup(
        facts, countries.withColumnRenamed("country_code", "location"), ["location"]
    )
    return lookup(with_country, labels.distinct(), ["subject_code"])


def enrich_facts_weighted(
    facts: DataFrame, countries: DataFrame, labels: DataFrame
) -> DataFrame:
    """Enrich facts, collapsing duplicate country rows into a ``copies`` weight to avoid fan-out."""
    weighted_countries = countries.groupBy("country_code", *COUNTRY_ATTRIBUTES).agg(
        F.count("*").alias("copies")
    )
    return enrich_facts(facts, weighted_countries, labels)


def drop_rates(facts: DataFrame) -> DataFrame:
    """Filter out rates, keeping facts with a null unit."""
    return facts.filter(~F.col("unit").eqNullSafe(RATE_UNIT))


def publish_country_panel(
    store: Store,
    name: str,
    facts: DataFrame,
    input_dir: str,
    rejects: DataFrame | None = None,
) -> DataFrame:
    """Publish a panel of means and return its cells. See ``panel_loss_audit`` for dropped facts."""
    enriched = enrich_facts_weighted(facts, *read_lookups(store.spark, input_dir))
    return store.publish_panel(
        name, enriched, ROW_KEYS, "indicator", "copies", rejects, PANEL_TAGS
    )


def leading_indicator_panel(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the latest leading-indicator release as a labelled panel and return its cells."""
    store = Store(spark, output_dir)
    facts = read_table(spark, input_dir, "indicator_facts")
    latest_release = facts.filter(is_latest_release(facts))
    cells, _ = run_concurrently(
        lambda: publish_country_panel(
            store, "leading_panel", drop_rates(latest_release), input_dir
        ),
        lambda: store.publish(
            "leading_subjects", get_distinct_subjects(latest_release)
        ),
    )
    return cells


def short_term_table_name(file: str) -> str:
    """Return the output table name for a short-term file's panel."""
    return f"short_term_panel_{PurePosixPath(file).stem}"


def short_term_panel(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    files: Sequence[str] = SHORT_TERM_FILES,
) -> DataFrame:
    """Publish one labelled panel per short-term file and return the union of their cells."""
    store = Store(spark, output_dir)
    facts = read_table(spark, input_dir, "indicator_facts")

    def publish_file_panel(file: str) -> DataFrame:
        file_facts = facts.filter(F.col("source_file") == file)
        cells = publish_country_panel(
            store, short_term_table_name(file), file_facts, input_dir
        )
        return cells.select(F.lit(file).alias("source_file"), "*")

    return union_by_name(
        *run_concurrently(*(partial(publish_file_panel, file) for file in files))
    )


def indicator_wide_panel(
    spark: SparkSession, input_dir: str, subjects: Sequence[str] = HEADLINE_SUBJECTS
) -> DataFrame:
    """Pivot the given short-term subjects into columns named by lowercased subject code."""
    column_names = [subject.lower() for subject in subjects]
    validate_column_names(column_names)
    facts = read_table(spark, input_dir, "indicator_facts")
    return pivot_mean(
        facts.filter(F.col("source_file").isin(*SHORT_TERM_FILES)),
        ["location", "measure", "period"],
        "subject_code",
        dict(zip(subjects, column_names)),
    )


def facts_enriched(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add country attributes and indicator labels to the facts, keeping unmatched rows."""
    facts = read_table(spark, input_dir, "indicator_facts")
    fact_columns = ["source_file", "location", "subject_code", "measure", "period"]
    return enrich_facts(
        facts.select(*fact_columns, nan_to_null("value").alias("value")),
        *read_lookups(spark, input_dir),
    )
