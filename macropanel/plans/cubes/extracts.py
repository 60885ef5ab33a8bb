"""Cube extracts: CSV files with a row per period and a column per series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.functions.columns import optimization_barrier, all_not_null
from macropanel.functions.numbers import parse_decimal
from macropanel.functions.periods import parse_iso_date
from macropanel.plans.cubes.slices import DIMENSIONS, with_dimension_columns
from macropanel.sources.csv_files import CsvFiles
from macropanel.sources.csv_text import field_value
from macropanel.storage.scratch import stage_to_parquet

# Extracts are stored as ``cubes/<dataset>.csv`` or ``cubes/<dataset>/<any name>.csv``.
CUBE_FILES = "cubes/*.csv"


def unpivot_extracts(extracts: CsvFiles) -> DataFrame:
    """Unpivot extracts to one row per non-empty cell, with the file's mtime as ``loaded_at``.

    The first column holds dates, and each remaining header lists the dimension members of a series,
    such as ``KOR;PRDIND;ST;M``. Records are unpivoted without their header and then joined to it by
    column position, so an extract can be both very long and very wide. Records with the wrong field
    count and non-numeric cells are flagged in ``problem``.
    """
    headers = extracts.headers.select(
        "path", F.posexplode("header").alias("position", "series")
    )
    series_dimensions = stage_to_parquet(
        with_dimension_columns(headers, DIMENSIONS).drop("series")
    )
    records = extracts.records().select(
        *("path", "problem", "rejected_text"),
        F.regexp_extract("path", r"/([^/]*?)(/|\.csv\z)", 1).alias("dataset"),
        parse_iso_date(field_value(F.get("fields", 0))).alias("period"),
        F.col("modified_at").alias("loaded_at"),
        F.when(~all_not_null("problem"), F.col("fields")).alias("fields"),
    )
    cells = (
        records.select("*", F.posexplode_outer("fields").alias("position", "field"))
        .withColumn("text", field_value(F.col("field")))
        .filter(
            all_not_null("problem") | all_not_null("text") & (F.col("position") > 0)
        )
        .withColumn("value", optimization_barrier(parse_decimal(F.col("text"))))
        .select(
            *("path", "position", "dataset", "period", "value", "loaded_at"),
            F.coalesce("problem", F.when(~all_not_null("value"), "not_a_number")).alias(
                "problem"
            ),
            F.when(~all_not_null("value"), F.coalesce("rejected_text", "text")).alias(
                "rejected_text"
            ),
        )
    )
    return cells.join(series_dimensions, ["path", "position"], "left").drop("position")
