"""Hilbert curve sharding, so that filters on any clustering column can skip most files.

Uses only built-in Spark SQL functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from macropanel.functions.columns import bucket_index, let, long_array_literal, quoted
from macropanel.operators.ranking import with_global_row_number, with_preceding_sum
from macropanel.storage.scratch import stage_to_parquet


def assign_shards(
    df: DataFrame,
    cluster_cols: Sequence[str],
    num_shards: int,
    tiebreak_cols: Sequence[str] = (),
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` (the row's position within its shard).

    Existing columns with those names are overwritten. Each clustering column, of any sortable
    type, is bucketed into ``2**bits`` cells by exact percentile rank, with nulls first. Rows are
    sorted along the Hilbert curve through those cells and split into shards whose row counts differ
    by at most one. Rows in the same cell are ordered by ``tiebreak_cols`` and then by a row hash,
    so a skewed cell is spread across tasks and shards. Duplicate rows get consecutive slots. If
    there are fewer rows than shards, the trailing shards are empty. ``df`` is scanned twice, and
    only the cell boundaries are collected to the driver.
    """
    if not 0 < bits * len(cluster_cols) <= 63:
        raise ValueError("the curve index must have between 1 and 63 bits")
    cells = _cells(df, cluster_cols, bits)
    data_cols = df.drop("curve_index", "shard", "slot").columns
    indexed_df = df.select(
        hilbert_index(cells, bits).alias("curve_index"),
        F.struct(F.lit(0), *map(quoted, tiebreak_cols)).alias("ties"),
        F.struct(*map(quoted, data_cols)).alias("row"),
    )
    ordered_df = with_global_row_number(
        stage_to_parquet(indexed_df),
        ["curve_index", "ties", F.xxhash64(F.to_json("row"))],
    )
    base_size, num_large_shards = divmod(ordered_df.count(), num_shards)
    in_large_shard = f"position <= {num_large_shards * (base_size + 1)}"
    rank = f"position - 1 - if({in_large_shard}, 0, {num_large_shards})"
    shard_size = f"if({in_large_shard}, {base_size + 1}, {max(base_size, 1)})"
    return ordered_df.selectExpr(
        "row.*",
        "curve_index",
        f"int(({rank}) DIV {shard_size}) AS shard",
        f"({rank}) % {shard_size} AS slot",
    )


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write Parquet to a new directory, partitioned by shard.

    Each file covers a contiguous range of the curve, so any reader can skip files using Parquet
    min/max statistics. A large shard is written by multiple tasks.
    """
    ordered_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered_df.write.partitionBy("shard").parquet(folder)


def shard_bounds(sharded_df: DataFrame, cluster_cols: Sequence[str]) -> DataFrame:
    """Return each column's ``min``, ``max`` and ``nulls`` per shard, for shard pruning."""

    def compute_stats(col_name: str) -> Column:
        value = F.col(quoted(col_name))
        null_count = F.count_if(value.isNull()).alias("nulls")
        return F.struct(
            F.min(value).alias("min"), F.max(value).alias("max"), null_count
        ).alias(col_name)

    return sharded_df.groupBy("shard").agg(*map(compute_stats, cluster_cols))


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert curve index of a point whose coordinates are below ``2**bits``.

    Starting from the most significant bit, the lower bits are inverted or swapped between axes. The
    interleaved result is the Gray code of the index (Skilling, "Programming the Hilbert curve").
    """
    axes = range(len(coordinates))
    bit_masks = long_array_literal(2**bit for bit in reversed(range(bits)))

    def rotate(point: Column, mask: Column, axis: int = 0) -> Column:
        if axis not in axes:
            return point
        lower_mask = mask - 1
        should_invert = point[axis].bitwiseAND(mask) != 0
        swap_mask = point[0].bitwiseXOR(point[axis]).bitwiseAND(lower_mask)
        new_coords = [point[i] for i in axes]
        new_coords[axis] = point[axis].bitwiseXOR(
            F.when(should_invert, 0).otherwise(swap_mask)
        )
        new_coords[0] = point[0].bitwiseXOR(
            F.when(should_invert, lower_mask).otherwise(swap_mask)
        )
        return let(
            F.array(*new_coords), lambda rotated: rotate(rotated, mask, axis + 1)
        )

    def decode_gray_code(point: Column) -> Column:
        def append_level(index: Column, mask: Column) -> Column:
            def append_bit(acc: Column, coord: Column) -> Column:
                return (
                    acc * 2 + (acc + (coord.bitwiseAND(mask) != 0).cast("bigint")) % 2
                )

            return F.aggregate(point, index, append_bit)

        return F.aggregate(bit_masks, F.lit(0).cast("bigint"), append_level)

    initial_point = F.array(*coordinates).cast("array<bigint>")
    return F.aggregate(
        bit_masks,
        initial_point,
        lambda point, mask: rotate(point, mask),
        decode_gray_code,
    )


def _cells(df: DataFrame, cluster_cols: Sequence[str], bits: int) -> list[Column]:
    """Return a cell index expression per column, bucketing values by midpoint percentile rank."""
    axes = [f"axis_{i}" for i in range(len(cluster_cols))]
    values_df = df.select(*map(quoted, cluster_cols)).toDF(*axes)
    counts_df = values_df.groupingSets([[axis] for axis in axes], *axes).agg(
        F.grouping_id().alias("dimension"), F.count("*").alias("n")
    )
    counts_df = stage_to_parquet(counts_df)
    num_rows = max((counts_df.agg(F.sum("n")).first()[0] or 0) // len(axes), 1)
    cell = F.floor(
        (F.col("before") % num_rows + F.col("n") / 2) / num_rows * 2**bits
    ).alias("cell")
    cumulative_df = with_preceding_sum(counts_df, ["dimension", *axes], "n")
    cell_minima = (
        cumulative_df.groupBy(cell)
        .agg(*(F.min(axis).alias(axis) for axis in axes))
        .collect()
    )
    cells = []
    for col_name, axis in zip(cluster_cols, axes):
        cell_bounds = sorted(
            (row["cell"], row[axis]) for row in cell_minima if row[axis] is not None
        )
        boundaries = F.lit([lower for _, lower in cell_bounds]).cast(
            ArrayType(values_df.schema[axis].dataType)
        )
        bucket = bucket_index(F.col(quoted(col_name)), boundaries, len(cell_bounds))
        cells.append(
            long_array_literal([0, *(cell_id for cell_id, _ in cell_bounds)])[bucket]
        )
    return cells
