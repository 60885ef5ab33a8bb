"""Incremental means that support exact retraction of values.

A floating-point sum cannot retract exactly: adding and then subtracting 1e20 loses the small values,
and an infinity can never be removed. Instead, each value is stored as an integer number of *units*
in its *band*, a range of eight binary exponents. Integer sums are exact in any order, and each key
has one sum for each of the few bands its values fall in.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.functions.columns import all_not_null
from macropanel.functions.numbers import has_value, is_finite
from macropanel.operators.partitions import repartition_by_row_count

_BAND_BITS = 8
_MAX_BAND = 127

# Number of units in a band's smallest value. No double in the band needs finer precision.
_MANTISSA_SCALE = 2.0**53


def compute_signed_sums(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``value``, weighted by ``weight``, into ``(*keys, band, count, units)``.

    A negative weight retracts a value. Rows with a null key or a null or NaN value are dropped.
    """
    value, weight = F.col("value"), F.col("weight")
    finite_band = F.floor(F.log2(F.abs(value)) / _BAND_BITS)
    finite_band = F.least(F.greatest(finite_band, F.lit(-_MAX_BAND)), F.lit(_MAX_BAND))
    # +inf and -inf each get their own band above _MAX_BAND, where the scale is also infinite.
    infinite_band = _MAX_BAND + 1 + (value < 0).cast("int")
    band = F.when(is_finite(value), finite_band).otherwise(infinite_band).cast("int")
    scaled = F.when(is_finite(value), value / _band_scale(F.col("band"))).otherwise(
        F.signum(value)
    )
    units = (scaled * _MANTISSA_SCALE).cast("bigint").cast("decimal(19)") * weight.cast(
        "decimal(18)"
    )
    valid_df = df.filter(all_not_null(*keys) & has_value(value))
    banded_df = repartition_by_row_count(valid_df, keys).withColumn("band", band)
    return _sum_by_band(banded_df.withColumns({"count": weight, "units": units}), keys)


def rekey_weighted_sums(sums_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Re-key the output of ``compute_signed_sums``, scaling each row by ``weight``.

    Rows with a null key are dropped. Rows that now share a key are not aggregated.
    """
    weight = F.col("weight")
    weighted_df = sums_df.filter(all_not_null(*keys)).withColumns(
        {
            "count": F.col("count") * weight,
            "units": F.col("units") * weight.cast("decimal(18)"),
        }
    )
    return weighted_df.select(*keys, "band", "count", "units")


def merge_weighted_sums(sums_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply ``rekey_weighted_sums`` and aggregate by key and band, dropping sums that cancel."""
    weighted_df = repartition_by_row_count(rekey_weighted_sums(sums_df, keys), keys)
    return _sum_by_band(weighted_df, keys).filter("count != 0 OR units != 0")


def compute_means_from_sums(
    sums_df: DataFrame, keys: Sequence[str], *max_cols: str
) -> DataFrame:
    """Compute ``(*keys, value, count, sums)`` from a union of a few ``compute_signed_sums`` outputs.

    Applying ``inline`` to ``sums`` restores the input format. A key whose values were all retracted
    has count 0. The per-key maximum of each column in ``max_cols`` is appended. Input that is
    already partitioned by a subset of the keys is not shuffled again.
    """
    band_sum = F.when(F.col("count") != 0, F.struct("band", "count", "units"))
    band_sums = F.sort_array(F.collect_list(band_sum)).alias("sums")
    max_aggs = [F.max(name).alias(name) for name in max_cols]
    totals_df = (
        _sum_by_band(sums_df, keys, *max_aggs)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), band_sums, *max_aggs)
    )

    def add_band(acc: Column, entry: Column) -> Column:
        return acc + entry["units"].cast("double") / _MANTISSA_SCALE / F.col(
            "count"
        ) * _band_scale(entry["band"])

    mean = F.when(F.col("count") != 0, F.aggregate("sums", F.lit(0.0), add_band))
    return totals_df.select(*keys, mean.alias("value"), "count", "sums", *max_cols)


def _sum_by_band(df: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> DataFrame:
    sum_aggs = (F.sum(name).alias(name) for name in ("count", "units"))
    return df.groupBy(*keys, "band").agg(*sum_aggs, *extra_aggs)


def _band_scale(band: Column) -> Column:
    return F.pow(2.0, band * _BAND_BITS)
