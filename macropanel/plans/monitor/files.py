"""The monitor's workbooks and the manually maintained settings that enable them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.columns import all_not_null
from macropanel.functions.text import matches_path, extract_wildcard_match
from macropanel.operators.lookups import filter_by_members
from macropanel.sources.tables import read_table
from macropanel.sources.workbooks import count_sheets
from macropanel.storage.store import Store

MONITOR_FILES = "monitor/*.xlsx"

# The use_flag value of an enabled workbook: "in use" in Korean.
ENABLED_FLAG = "사용"

SETTINGS_COLUMNS = ["indicator", "seasonal_adj", "category"]


def monitor_files(files: DataFrame) -> DataFrame:
    """Keep rows whose ``path`` is a monitor workbook and add the file stem as ``source_file``."""
    path = F.col("path")
    return files.filter(matches_path(path, MONITOR_FILES)).withColumn(
        "source_file", extract_wildcard_match(path, MONITOR_FILES)
    )


def filter_valid_settings(settings: DataFrame) -> DataFrame:
    """Return the settings rows that are enabled and complete."""
    valid = settings.filter(
        (F.col("use_flag") == ENABLED_FLAG) & all_not_null(*SETTINGS_COLUMNS)
    )
    return valid.select("source_file", *SETTINGS_COLUMNS)


def monitor_file_catalog(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all workbook names, split on commas into columns, and return them unpivoted.

    Names describe the content ("Exports, US$, seas. adj."), so users fill in settings from them.
    """
    files = monitor_files(read_table(spark, input_dir, "workbooks"))
    names = files.select("source_file", F.split("source_file", ",").alias("pieces"))
    num_columns = names.agg(F.max(F.size("pieces"))).first()[0] or 1
    columns = {f"piece_{index}": F.get("pieces", index) for index in range(num_columns)}
    catalog = Store(spark, output_dir).publish(
        "monitor_files", names.withColumns(columns).drop("pieces")
    )
    return catalog.select(
        "source_file", F.posexplode(F.array(*columns)).alias("position", "piece")
    )


def monitor_workbook_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile workbooks with their settings and report the reason for each exclusion."""
    files = monitor_files(read_table(spark, input_dir, "workbooks"))
    settings = read_table(spark, input_dir, "workbook_settings").filter(
        all_not_null("source_file")
    )
    is_enabled = F.col("use_flag") == ENABLED_FLAG
    counts = settings.groupBy("source_file").agg(
        F.count("*").alias("settings"),
        F.count_if(is_enabled).alias("enabled"),
        F.count_if(is_enabled & all_not_null(*SETTINGS_COLUMNS)).alias("usable"),
    )
    enabled_files = filter_by_members(
        files, "source_file", filter_valid_settings(settings).select("source_file")
    )
    status = (
        F.when(~all_not_null("path"), "no_file")
        .when(F.col("settings") == 0, "unlisted")
        .when(F.col("enabled") == 0, "disabled")
        .when(F.col("usable") == 0, "incomplete_settings")
        .when(~all_not_null("sheets"), "unreadable")
        .otherwise("ok")
    )
    return (
        files.select("path", "source_file")
        .join(count_sheets(enabled_files), "path", "left")
        .join(counts, "source_file", "full")
        .fillna(0, ["settings", "enabled", "usable"])
        .select("source_file", "settings", "enabled", status.alias("status"), "sheets")
    )
