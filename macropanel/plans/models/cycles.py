"""Similarity search, common factors and clustering for the latest leading-indicator release.

A series' *profile* is its vector of monthly values, mean-centred and L2-normalised, with 0 for
missing months. The dot product of two profiles approximates the correlation of their series.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.operators.clusters import cluster_profiles
from macropanel.operators.factors import compute_leading_factors
from macropanel.operators.neighbours import find_nearest_neighbours
from macropanel.operators.timeseries import packed_monthly_means, to_unit_profiles
from macropanel.plans.indicators.releases import is_latest_release
from macropanel.plans.monthly.comparisons import LEADING_INDEX, LEVEL_MEASURE
from macropanel.plans.monthly.series import with_period
from macropanel.sources.tables import read_table
from macropanel.storage.scratch import stage_to_parquet
from macropanel.storage.store import Store

SERIES_KEYS = ["subject_code", "location", "measure"]
MIN_MONTHS = 24


def read_profiles(
    spark: SparkSession, input_dir: str, condition: Column | None = None
) -> DataFrame:
    """Return the latest release's profiles ``(*SERIES_KEYS, months, weights)``, staged for reuse."""
    facts = read_table(spark, input_dir, "indicator_facts")
    release = facts.filter(is_latest_release(facts))
    series = packed_monthly_means(
        release if condition is None else release.filter(condition), SERIES_KEYS
    )
    return stage_to_parquet(to_unit_profiles(series, SERIES_KEYS, MIN_MONTHS))


def similar_series_search(
    spark: SparkSession, input_dir: str, neighbours: int = 5
) -> DataFrame:
    """Find each series' nearest neighbours among series of the same subject in other locations."""
    profiles = read_profiles(spark, input_dir).toDF(
        "group", "owner", "name", "months", "weights"
    )
    matches = find_nearest_neighbours(profiles, neighbours).select(
        "group", "owner", "name", "position", "other_owner", "other_name", "similarity"
    )
    return matches.toDF(
        *SERIES_KEYS, "position", "other_location", "other_measure", "similarity"
    )


def common_cycle_factor(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each subject's common cycle and return the share of variance explained per series.

    The sign of the published cycle is chosen so that the sum of its loadings is non-negative.
    """
    profiles = read_profiles(spark, input_dir)
    factors = compute_leading_factors(
        profiles.withColumnRenamed("subject_code", "group"), min_profiles=3
    )
    factors = stage_to_parquet(factors.toDF("subject_code", "axis", "factor"))
    loading = F.expr("""aggregate(
            zip_with(months, weights, (m, w) -> w * factor[m - axis[0]]),
            0D, (total, term) -> total + term)""")
    loadings = profiles.join(factors, "subject_code").select(
        *SERIES_KEYS, F.size("months").alias("months"), loading.alias("loading")
    )
    signs = loadings.groupBy("subject_code").agg(
        F.expr("if(sum(loading) < 0, -1, 1)").alias("sign")
    )
    cycles = (
        factors.join(signs, "subject_code")
        .select("subject_code", "sign", F.inline(F.arrays_zip("axis", "factor")))
        .selectExpr("subject_code", "axis AS month", "sign * factor AS value")
    )
    Store(spark, output_dir).publish("common_cycles", with_period(cycles))
    return loadings.selectExpr(
        *SERIES_KEYS, "months", "least(pow(loading, 2), 1) AS explained"
    )


def country_cycle_clusters(
    spark: SparkSession, input_dir: str, clusters: int = 5
) -> DataFrame:
    """Cluster locations by the similarity of their leading-index profiles."""
    is_headline = (F.col("subject_code") == LEADING_INDEX) & (
        F.col("measure") == LEVEL_MEASURE
    )
    clustered = cluster_profiles(read_profiles(spark, input_dir, is_headline), clusters)
    return clustered.select(
        "location", F.size("months").alias("months"), "cluster_id", "distance"
    )
