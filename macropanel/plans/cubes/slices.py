"""Slicing a cube by dimension members and time range."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.columns import all_not_null
from macropanel.functions.numbers import has_value
from macropanel.functions.periods import parse_month_range
from macropanel.operators.lookups import Members, filter_by_members, members_to_df
from macropanel.operators.reshape import unpivot
from macropanel.sources.tables import read_table
from macropanel.storage.store import Store

DIMENSIONS = ["country", "subject", "measure", "frequency"]


def slice_cube(
    cube: DataFrame, dataset: str, time_range: str | None = None, **members: Members
) -> DataFrame:
    """Filter the cube to a dataset and the given dimension members, e.g. ``frequency="M;Q"``.

    A ``time_range`` such as ``2002M1-2020M12`` is inclusive at both ends.
    """
    slice_df = cube.filter(F.col("dataset") == dataset)
    if time_range:
        slice_df = slice_df.filter(
            F.col("period").between(*parse_month_range(time_range))
        )
    for dimension, allowed_members in members.items():
        slice_df = filter_by_members(slice_df, dimension, allowed_members)
    return slice_df


def mean_by_cell(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Average ``value`` by period and dimensions, including duplicates and revisions."""
    valid_df = df.filter(all_not_null("period") & has_value("value"))
    return valid_df.groupBy("period", *dimensions).agg(F.avg("value").alias("value"))


def with_dimension_columns(df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Split ``series``, e.g. ``KOR;PRDIND;M``, into dimension columns; empty members become null."""
    members = F.split("series", ";")
    return df.withColumns(
        {
            name: F.nullif(F.get(members, index), F.lit(""))
            for index, name in enumerate(dimensions)
        }
    )


def wide_slice_to_long(wide_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Unpivot a table with ``period`` and a column per series, then apply ``mean_by_cell``."""
    return mean_by_cell(
        with_dimension_columns(unpivot(wide_df, ["period"], "series"), dimensions),
        dimensions,
    )


def read_country_codes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the codes in the country master table, used as the default country list."""
    return read_table(spark, input_dir, "country_master").select("country_code")


def cube_indicators(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    dataset: str = "short_term",
    measure: Members = "ST",
    frequencies: Members = "M;Q",
    countries: Members | None = None,
    subjects: Members | None = None,
) -> DataFrame:
    """Publish a slice of the indicator cube in long format and quarantine subjects without rows.

    Countries and subjects default to the codes in their lookup tables.
    """
    store = Store(spark, output_dir)
    if countries is None:
        countries = read_country_codes(spark, input_dir)
    if subjects is None:
        subjects = read_table(spark, input_dir, "subject_labels").select("subject_code")
    cube = read_table(spark, input_dir, "cube_observations")
    slice_df = slice_cube(
        cube,
        dataset,
        measure=measure,
        frequency=frequencies,
        country=countries,
        subject=subjects,
    )
    published_df = store.publish(
        "cube_indicators", mean_by_cell(slice_df, ["country", "subject", "frequency"])
    )
    requested_subjects = members_to_df(spark, subjects).toDF("subject")
    missing_subjects = requested_subjects.join(
        published_df.select("subject").distinct(), "subject", "left_anti"
    )
    store.quarantine(
        "cube_indicators", missing_subjects.withColumn("problem", F.lit("no_rows"))
    )
    return published_df


def cube_member_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each dimension's members with their counts and period range, to help define slices."""
    period_with_value = F.when(has_value("value"), F.col("period"))
    series_stats = (
        read_table(spark, input_dir, "cube_observations")
        .groupBy("dataset", *DIMENSIONS)
        .agg(
            F.count("*").alias("cells"),
            F.count_if(has_value("value")).alias("filled"),
            F.min(period_with_value).alias("first_period"),
            F.max(period_with_value).alias("last_period"),
        )
    )
    id_columns = [name for name in series_stats.columns if name not in DIMENSIONS]
    return (
        series_stats.unpivot(id_columns, DIMENSIONS, "dimension", "member")
        .groupBy("dataset", "dimension", "member")
        .agg(
            F.sum("cells").alias("cells"),
            F.sum("filled").alias("filled"),
            F.count("*").alias("series"),
            F.min("first_period").alias("first_period"),
            F.max("last_period").alias("last_period"),
        )
    )
