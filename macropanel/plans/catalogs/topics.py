"""The indicator catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.text import split_once
from macropanel.sources.csv_text import REJECT_COLUMNS, csv_records
from macropanel.sources.tables import read_files
from macropanel.storage.store import Store

CATALOG_FILES = "indicator_catalog/*.csv"

# Maps the CSV headers of the selected indicator attributes to output column names.
INDICATOR_COLUMNS = {
    "Series Code": "series_code",
    "Topic": "topic",
    "Indicator Name": "indicator_name",
    "Unit of measure": "unit_of_measure",
    "Periodicity": "periodicity",
    "Base Period": "base_period",
    "Aggregation method": "aggregation_method",
    "Source": "source",
}


def indicator_topics(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the indicator catalog with each topic split into theme and indicator."""
    files = read_files(spark, input_dir, "csv_files", CATALOG_FILES)
    theme, indicator = split_once(F.col("topic"), ":")
    topic_columns = {"theme": theme, "indicator": indicator}
    records = csv_records(files, INDICATOR_COLUMNS, required=True).withColumns(
        topic_columns
    )
    columns = [
        name
        for name in (*INDICATOR_COLUMNS.values(), *topic_columns)
        if name != "topic"
    ]
    store = Store(spark, output_dir)
    return store.publish_decoded("indicator_topics", records, columns, REJECT_COLUMNS)
