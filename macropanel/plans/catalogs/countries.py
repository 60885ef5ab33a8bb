"""The country catalog, and matching of country names and former codes against it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.columns import all_not_null
from macropanel.operators.components import group_by_shared_values
from macropanel.operators.fuzzy import fuzzy_match
from macropanel.operators.upsert import keep_first, union_by_name
from macropanel.plans.monitor.files import MONITOR_FILES
from macropanel.sources.csv_text import REJECT_COLUMNS, csv_records
from macropanel.sources.rejects import accepted
from macropanel.sources.tables import read_files
from macropanel.sources.workbooks import decode_cells
from macropanel.storage.scratch import stage_to_parquet
from macropanel.storage.store import Store

CATALOG_FILES = "country_catalog/*.csv"

# Maps the CSV headers of the selected country attributes to output column names.
COUNTRY_COLUMNS = {
    "Country Code": "country_code",
    "Short Name": "short_name",
    "Table Name": "table_name",
    "Long Name": "long_name",
    "2-alpha code": "alpha2_code",
    "Region": "region",
    "Income Group": "income_group",
    "WB-2 code": "wb2_code",
}


def country_dimension(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the country dimension table from the catalog. The code ``NA`` is not read as null."""
    files = read_files(spark, input_dir, "csv_files", CATALOG_FILES)
    records = csv_records(files, COUNTRY_COLUMNS, required=True)
    return Store(spark, output_dir).publish_decoded(
        "country_dimension", records, list(COUNTRY_COLUMNS.values()), REJECT_COLUMNS
    )


def country_identity_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group country codes linked by shared names, to track history across name and code changes."""
    groups = group_by_shared_values(
        read_code_names(spark, input_dir), "country_code", "table_name"
    )
    return groups.toDF("country_code", "group_code", "group_size")


def country_name_match(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fuzzy-match the country names in monitor workbooks to catalog codes."""
    is_header = (F.col("row_idx") == 1) & (F.col("col_idx") > 1)
    files = read_files(spark, input_dir, "workbooks", MONITOR_FILES)
    cells = decode_cells(
        files, refine=lambda df: df.filter(is_header | all_not_null("problem"))
    )
    names_df = accepted(cells).select(F.col("text").alias("country_name"))
    return match_country_names(names_df, read_code_names(spark, input_dir))


def match_country_names(df: DataFrame, code_names: DataFrame) -> DataFrame:
    """Return ``(country_name, country_code, distance)`` per distinct name, with nulls if unmatched.

    Matching ignores case and leading or trailing spaces. The closest name within an edit distance
    of two is selected, with ties broken by the lowest code.
    """
    names_df = stage_to_parquet(
        df.select("country_name")
        .distinct()
        .withColumn("text", F.lower(F.trim("country_name")))
    )
    catalog_df = stage_to_parquet(
        code_names.filter(all_not_null("table_name"))
        .groupBy(F.lower(F.trim("table_name")).alias("match"))
        .agg(F.min("country_code").alias("country_code"))
    )
    exact_matches = catalog_df.selectExpr(
        "match AS text", "country_code", "0 AS distance"
    )
    unmatched_df = names_df.select("text").join(exact_matches, "text", "left_anti")
    fuzzy_matches = fuzzy_match(unmatched_df, catalog_df.select("match")).join(
        catalog_df, "match"
    )
    best_matches = keep_first(
        union_by_name(exact_matches, fuzzy_matches),
        ["text"],
        ["distance", "country_code"],
    )
    return names_df.join(best_matches, "text", "left").select(
        "country_name", "country_code", "distance"
    )


def read_code_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``(country_code, table_name)`` for all catalog records with a non-null code."""
    files = read_files(spark, input_dir, "csv_files", CATALOG_FILES)
    records = accepted(csv_records(files, COUNTRY_COLUMNS))
    return records.select("country_code", "table_name").filter(
        all_not_null("country_code")
    )
