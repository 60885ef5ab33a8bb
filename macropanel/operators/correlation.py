"""Correlation matrices for groups of time series."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.operators.arrays import repartition_and_group, densify
from macropanel.operators.lookups import lookup
from macropanel.operators.timeseries import pack

# A series whose range is at most this is treated as constant, so its correlation is undefined.
_MIN_VALUE_RANGE = 1e-12


def correlate_members(
    series_df: DataFrame, members_df: DataFrame, min_overlap: int, block_size: int = 256
) -> DataFrame:
    """Compute pairwise Pearson correlations within each group, over each pair's common times.

    ``series_df`` is ``(member, time, value)`` with one row per member and time, and ``members_df``
    is ``(member, group)``. Returns ``(group, first, second, common, correlation)``.

    To avoid a self-join on observations, each member is shuffled as one vector. Large groups are
    split into blocks, and each pair of blocks is computed as one matrix tile, which bounds the work.
    """
    block_counts_df = members_df.groupBy("group").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    tiled_df = (
        pack(series_df, ["member"], "time", "value")
        .where(F.size("time") >= min_overlap)
        .join(lookup(members_df, block_counts_df, ["group"]), "member")
        .withColumn("block", F.pmod(F.xxhash64("member"), "blocks"))
        .withColumn("meets", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("tile", F.sort_array(F.array("block", "meets")))
    )

    def correlate(tile: pa.Table) -> pa.Table:
        return _correlate_tile(tile.sort_by("member"), min_overlap)

    return repartition_and_group(tiled_df, "group", "tile").applyInArrow(
        correlate,
        "group string, first string, second string, common int, correlation double",
    )


def _correlate_tile(tile: pa.Table, min_overlap: int) -> pa.Table:
    values, _ = densify(tile["time"], tile["value"], missing=np.nan)
    observed = np.isfinite(values).astype(float)
    filled = np.nan_to_num(values)
    overlap = observed @ observed.T
    in_tile = tile["meets"].to_numpy()[:, None] == tile["block"].to_numpy()
    first, second = np.nonzero(np.triu(in_tile & (overlap >= min_overlap), 1))

    # Entry [a, b] sums series a over the times at which series b is also observed.
    sums = filled @ observed.T
    sum_squares = filled**2 @ observed.T
    with np.errstate(all="ignore"):
        centered_squares = sum_squares - sums**2 / overlap
        pearson = (filled @ filled.T - sums * sums.T / overlap) / np.sqrt(
            centered_squares * centered_squares.T
        )
    # Nearly constant series suffer catastrophic cancellation above, so recompute those pairs.
    is_precise = centered_squares > np.maximum(
        1e-4 * sum_squares, overlap * _MIN_VALUE_RANGE**2
    )
    needs_recompute = ~(is_precise & is_precise.T)[first, second]
    for a, b in zip(first[needs_recompute], second[needs_recompute]):
        pearson[a, b] = _stable_pearson(values[[a, b]])
    return pa.table(
        {
            "group": tile["group"].take(first),
            "first": tile["member"].take(first),
            "second": tile["member"].take(second),
            "common": overlap[first, second].astype(np.int32),
            "correlation": pa.array(
                pearson[first, second].clip(-1, 1), from_pandas=True
            ),
        }
    )


def _stable_pearson(pair: np.ndarray) -> float:
    pair = pair[:, np.isfinite(pair).all(axis=0)]
    return (
        np.corrcoef(pair)[0, 1]
        if np.ptp(pair, axis=1).min() > _MIN_VALUE_RANGE
        else np.nan
    )
