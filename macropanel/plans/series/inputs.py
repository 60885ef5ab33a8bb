"""Readers for the stored API responses and the sheets that list and describe the series."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.columns import all_not_null
from macropanel.sources.payloads import FETCH_ORDER
from macropanel.sources.tables import read_table


def read_fetches(spark: SparkSession, input_dir: str, kind: str) -> DataFrame:
    """Read the fetches of one kind: ``observations`` or ``metadata``."""
    return read_table(spark, input_dir, "series_fetches").filter(F.col("kind") == kind)


def read_sheet(spark: SparkSession, input_dir: str, sheet_name: str) -> DataFrame:
    """Read a sheet: ``codes`` (series to fetch), ``stored`` (catalog) or ``curated`` (labels)."""
    return read_table(spark, input_dir, "series_sheets").filter(
        F.col("sheet") == sheet_name
    )


def read_listed_series_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the distinct, non-null series ids from the ``codes`` sheet."""
    codes = read_sheet(spark, input_dir, "codes")
    return codes.select("series_id").filter(all_not_null("series_id")).distinct()


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch for each series.

    Aggregates only the id columns, then semi-joins on the unique ``fetch_id``, so superseded
    payloads are never sorted or parsed and frequently fetched series do not cause data skew.
    """
    latest_fetch_id = F.max_by("fetch_id", F.struct(*FETCH_ORDER)).alias("fetch_id")
    return fetches.join(
        fetches.groupBy("series_id").agg(latest_fetch_id), "fetch_id", "left_semi"
    )
