"""First principal direction of each group of profiles, via tall-and-skinny QR (TSQR).

A block of profiles can be replaced by the R factor of its QR decomposition, which has the same
principal directions and at most one row per month. R factors are merged in a tree reduction until
one block per group remains, so the result is exact and no task has to load a whole large group.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.operators.arrays import densify, to_list_array
from macropanel.operators.lookups import lookup

_FAN_IN = 16
_SCHEMA = "group string, block bigint, months array<int>, weights array<double>"


def compute_leading_factors(
    profiles_df: DataFrame, min_profiles: int, block_size: int = 4096
) -> DataFrame:
    """Return each group's unit vector maximising the sum of squared dot products with its profiles.

    Input and output are ``(group, months, weights)``; ``profiles_df`` is read more than once. A
    factor's months are contiguous, so its weights can be indexed by offset from the first month.
    """
    block_counts_df = (
        profiles_df.groupBy("group")
        .count()
        .filter(F.col("count") >= min_profiles)
        .select("group", F.ceil(F.col("count") / block_size).alias("blocks"))
    )
    block = F.pmod(F.xxhash64(*profiles_df.columns), "blocks").alias("block")
    blocks_df = lookup(profiles_df, block_counts_df, ["group"], "inner").select(
        "group", block, "months", "weights"
    )
    num_blocks = block_counts_df.agg(F.max("blocks")).first()[0] or 1
    while num_blocks > 1:
        blocks_df = blocks_df.groupBy("group", "block").applyInArrow(
            _qr_reduce_block, _SCHEMA
        )
        blocks_df = blocks_df.withColumn("block", F.expr(f"block div {_FAN_IN}"))
        num_blocks = -(-num_blocks // _FAN_IN)
    return (
        blocks_df.groupBy("group")
        .applyInArrow(_leading_singular_vector, _SCHEMA)
        .drop("block")
    )


def _qr_reduce_block(block: pa.Table) -> pa.Table:
    matrix, months = densify(block["months"], block["weights"])
    return _matrix_to_rows(block, np.linalg.qr(matrix, mode="r"), months)


def _leading_singular_vector(block: pa.Table) -> pa.Table:
    matrix, months = densify(block["months"], block["weights"])
    month_range = np.arange(months[0], months[-1] + 1, dtype=np.int32)
    factor = np.zeros((1, len(month_range)))
    factor[0, months - months[0]] = np.linalg.svd(matrix, full_matrices=False).Vh[0]
    return _matrix_to_rows(block, factor, month_range)


def _matrix_to_rows(
    block: pa.Table, matrix: np.ndarray, months: np.ndarray
) -> pa.Table:
    sizes = np.full(len(matrix), len(months))
    return (
        block.select(["group", "block"])
        .slice(0, len(matrix))
        .append_column("months", to_list_array(np.tile(months, len(matrix)), sizes))
        .append_column("weights", to_list_array(matrix.ravel(), sizes))
    )
