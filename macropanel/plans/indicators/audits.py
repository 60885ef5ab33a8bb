"""Data quality audits of the country panels and approximate profiling of the indicator facts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macropanel.functions.columns import optimization_barrier, all_not_null
from macropanel.functions.numbers import has_value, is_finite
from macropanel.operators.lookups import lookup
from macropanel.operators.upsert import union_by_name
from macropanel.plans.indicators.panels import (
    COUNTRY_ATTRIBUTES,
    RATE_UNIT,
    read_lookups,
)
from macropanel.plans.indicators.releases import CELL_KEYS
from macropanel.sources.tables import read_table

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# The rank error of a quantile is at most the group size divided by this value.
_QUANTILE_ACCURACY = 5000

# 2**14 HyperLogLog registers take 8 KB and give a standard error of 0.8%.
_SKETCH_BITS = 14


def panel_loss_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each file's facts by their first reason for exclusion from a panel, or as ``kept``."""
    countries, labels = read_lookups(spark, input_dir)
    locations = countries.groupBy(F.col("country_code").alias("location")).agg(
        F.bool_or(all_not_null(*COUNTRY_ATTRIBUTES)).alias("is_complete")
    )
    subjects = labels.groupBy("subject_code").agg(F.count("indicator").alias("labels"))
    row_exclusion_reason = (
        F.when(
            F.col("source_file").startswith("leading/") & (F.col("unit") == RATE_UNIT),
            "percentage",
        )
        .when(~has_value("value"), "no_value")
        .when(~all_not_null("period", "country"), "no_key")
    )
    lookup_outcome = (
        F.when(F.col("is_complete").isNull(), "unknown_country")
        .when(~F.col("is_complete"), "incomplete_country")
        .when(F.col("labels") > 0, "kept")
        .otherwise("no_label")
    )
    counts = (
        read_table(spark, input_dir, "indicator_facts")
        .groupBy(
            "source_file",
            "location",
            "subject_code",
            row_exclusion_reason.alias("own_fault"),
        )
        .count()
    )
    file_total = F.sum("facts").over(Window.partitionBy("source_file"))
    return (
        lookup(lookup(counts, locations, ["location"]), subjects, ["subject_code"])
        .groupBy(
            "source_file", F.coalesce("own_fault", lookup_outcome).alias("outcome")
        )
        .agg(F.sum("count").alias("facts"))
        .withColumn("share", F.col("facts") / file_total)
    )


def averaged_cell_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the panel cells that average conflicting values, with counts of contributing codes.

    Distinct counts triple the rows of an aggregation, so a cheap pass over hashed cell keys first
    selects the candidates. A hash collision only adds a false positive, which the exact pass drops.
    """
    cell_keys = ["source_file", "location", "period", "indicator"]
    facts = read_table(spark, input_dir, "indicator_facts").filter(
        all_not_null("location", "period") & is_finite("value")
    )
    labels = (
        read_table(spark, input_dir, "subject_labels")
        .filter(all_not_null("indicator"))
        .distinct()
    )
    labelled_facts = lookup(facts, labels, ["subject_code"], "inner").withColumn(
        "hash", F.xxhash64(*cell_keys)
    )
    hashes = labelled_facts.groupBy("hash").agg(
        F.expr("min(value) < max(value) AS is_suspect")
    )
    # Shuffling the candidates separately lets Spark split skewed join partitions for hot keys.
    candidates = hashes.filter("is_suspect").hint("rebalance")
    return (
        labelled_facts.join(candidates, "hash", "left_semi")
        .groupBy(*cell_keys)
        .agg(
            F.count("*").alias("facts"),
            F.count_distinct("subject_code").alias("codes"),
            F.count_distinct("measure").alias("measures"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
        )
        .filter("min_value < max_value")
    )


def approx_value_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate value quantiles per subject and unit, for setting plausibility ranges."""
    percentiles = F.percentile_approx(
        "value", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_columns = [
        F.col("quantiles")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        read_table(spark, input_dir, "indicator_facts")
        .filter(is_finite("value"))
        .groupBy("subject_code", "unit")
        .agg(F.count("*").alias("facts"), percentiles.alias("quantiles"))
        .select("subject_code", "unit", "facts", *quantile_columns)
    )


def approx_series_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct locations, series and cells per file and overall.

    The overall row has a null ``source_file`` and is computed from the union of the per-file
    HyperLogLog sketches. Only fixed-size sketches are shuffled.
    """
    keys_by_metric = {
        "locations": CELL_KEYS[:1],
        "series": CELL_KEYS[:3],
        "cells": CELL_KEYS,
    }
    hashes = F.struct(
        *(F.xxhash64(*columns).alias(name) for name, columns in keys_by_metric.items())
    )
    sketches = [
        F.hll_sketch_agg(f"hashes.{name}", _SKETCH_BITS).alias(name)
        for name in keys_by_metric
    ]
    per_file = (
        read_table(spark, input_dir, "indicator_facts")
        .select(
            "source_file",
            optimization_barrier(F.when(all_not_null(*CELL_KEYS), hashes)).alias(
                "hashes"
            ),
        )
        .groupBy("source_file")
        .agg(F.count("*").alias("facts"), *sketches)
    )
    total = per_file.agg(
        F.coalesce(F.sum("facts"), F.lit(0)).alias("facts"),
        *(F.hll_union_agg(name).alias(name) for name in keys_by_metric),
    )
    estimates = [F.hll_sketch_estimate(name).alias(name) for name in keys_by_metric]
    return union_by_name(per_file, total).select("source_file", "facts", *estimates)
