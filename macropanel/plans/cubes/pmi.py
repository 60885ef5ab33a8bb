"""Purchasing managers' indices (PMI): monthly surveys in which a value above 50 means growth."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macropanel.functions.columns import all_not_null
from macropanel.functions.numbers import TOLERANCE, is_finite
from macropanel.functions.periods import date_to_month_index
from macropanel.operators.lookups import Members
from macropanel.plans.cubes.slices import mean_by_cell, read_country_codes, slice_cube
from macropanel.sources.tables import read_table
from macropanel.storage.store import Store
from macropanel.storage.versions import CsvTable

DATASET = "pmi"
NEUTRAL_LEVEL = 50

# Export defaults: the three PMI series, the month range and the date stamp in the table name.
INDICES = "KN.I1;KN.I2;KN.I3"
TIME_RANGE = "2002M1-2020M12"
EXPORT_STAMP = "202002"


def filter_monthly_pmi(cube: DataFrame) -> DataFrame:
    """Return the monthly PMI rows with non-null keys and a finite value."""
    pmi_df = slice_cube(cube, DATASET, frequency="M")
    return pmi_df.filter(
        all_not_null("country", "subject", "period") & is_finite("value")
    )


def pmi_export_table(store: Store, stamp: str = EXPORT_STAMP) -> CsvTable:
    """Return the CSV export table for the given date stamp."""
    return CsvTable(store.spark, store.path(f"pmi_series_{stamp}"))


def pmi_series(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    indicators: Members = INDICES,
    countries: Members | None = None,
    time_range: str = TIME_RANGE,
    stamp: str = EXPORT_STAMP,
) -> DataFrame:
    """Export the monthly PMI series to a date-stamped CSV table and return the data read back."""
    if countries is None:
        countries = read_country_codes(spark, input_dir)
    cube = read_table(spark, input_dir, "cube_observations")
    pmi_df = slice_cube(
        cube, DATASET, time_range, frequency="M", subject=indicators, country=countries
    ).withColumnRenamed("subject", "indicator")
    export_table = pmi_export_table(Store(spark, output_dir), stamp)
    return export_table.replace(
        mean_by_cell(pmi_df, ["country", "indicator", "frequency"])
    )


def pmi_spells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each index's runs of consecutive expansion, contraction or flat months."""
    deviation = F.col("value") - NEUTRAL_LEVEL
    phase = (
        F.when(deviation > TOLERANCE, "expansion")
        .when(deviation < -TOLERANCE, "contraction")
        .otherwise("flat")
    )
    # Gaps and islands: the month index minus the row number per phase is constant within a run.
    phase_window = Window.partitionBy("country", "subject", "phase").orderBy("month")
    return (
        filter_monthly_pmi(read_table(spark, input_dir, "cube_observations"))
        .groupBy("country", "subject", F.trunc("period", "month").alias("month"))
        .agg(F.avg("value").alias("value"))
        .withColumn("phase", phase)
        .withColumn(
            "spell", date_to_month_index("month") - F.row_number().over(phase_window)
        )
        .groupBy("country", "subject", "phase", "spell")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            F.count("*").cast("int").alias("months"),
            F.avg("value").alias("mean_value"),
        )
        .select(
            "country",
            "subject",
            "first_month",
            "last_month",
            "phase",
            "months",
            "mean_value",
        )
    )
