"""Parse and publish indicator downloads stored as raw CSV text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.numbers import parse_decimal
from macropanel.plans.indicators.panels import publish_country_panel, drop_rates
from macropanel.sources.csv_text import REJECT_COLUMNS, csv_records
from macropanel.sources.tables import read_files
from macropanel.storage.store import Store

EXTRACT_FILES = "indicator_extract/*.csv"

# Maps source CSV headers to column names. Some headers differ only by case.
EXTRACT_COLUMNS = {
    "LOCATION": "location",
    "Country": "country",
    "SUBJECT": "subject_code",
    "Subject": "subject_name",
    "TIME": "period",
    "Unit": "unit",
    "Value": "value",
}

# A record with no other problem is reported but retained with a null value.
BAD_VALUE_REASON = "not_a_number"


def with_typed_value(records: DataFrame) -> DataFrame:
    """Parse the ``value`` column of CSV records, flagging non-numeric values in ``problem``."""
    raw_value = F.col("value")
    parsed_value = parse_decimal(F.col("value"))
    is_invalid = raw_value.isNotNull() & parsed_value.isNull()
    return records.withColumns(
        {
            "value": parsed_value,
            "problem": F.coalesce("problem", F.when(is_invalid, BAD_VALUE_REASON)),
            "rejected_text": F.coalesce("rejected_text", F.when(is_invalid, raw_value)),
        }
    )


def parse_extract_records(files: DataFrame) -> DataFrame:
    """Parse indicator downloads stored as ``(path, content)`` rows into typed records."""
    return with_typed_value(
        csv_records(files, EXTRACT_COLUMNS).drop("header", "fields")
    )


def indicator_csv_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all indicator downloads as a typed table, nulling and reporting invalid values."""
    return Store(spark, output_dir).publish_decoded(
        "indicator_extracts",
        parse_extract_records(read_files(spark, input_dir, "csv_files", EXTRACT_FILES)),
        ["path", "record_no", *EXTRACT_COLUMNS.values()],
        REJECT_COLUMNS,
        tolerated=F.col("problem") == BAD_VALUE_REASON,
    )


def indicator_csv_panel(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the labelled country panel directly from the downloads and return its cells."""
    store = Store(spark, output_dir)
    facts = drop_rates(indicator_csv_ingest(spark, input_dir, store.folder))
    rejects = store.rejects("indicator_extracts").read()
    return publish_country_panel(
        store, "indicator_extract_panel", facts, input_dir, rejects
    )
