"""Bin packing of pieces into sequences by linear grouping (Fernandez de la Vega and Lueker, 1981).

Large pieces are ranked by length and split into groups of equal cardinality, with each length
rounded up to its group's maximum. Bins are planned for those few sizes using only the length
histogram. Large pieces are then assigned to the planned slots, and small pieces are packed best-fit
into the remaining space.
"""

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.functions.columns import bucket_index, let, long_array_literal
from macropanel.llm.configurations import plan_bins
from macropanel.operators.arrays import repartition_and_group
from macropanel.operators.ranking import with_global_row_number, with_group_row_number
from macropanel.storage.scratch import stage_to_parquet


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    large_share: float = 0.25,
    num_groups: int = 256,
    task_pieces: int = 20_000,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Pack rows into sequences by ``length``, adding or replacing ``sequence_id`` and ``offset``.

    A piece is large if its length exceeds ``large_share * capacity``. Offsets are contiguous from
    0, but sequence ids may have gaps. A null length is treated as 0, and a length outside 0 to
    ``capacity`` raises an error. Equal lengths are ordered by a hash of the ``ties`` columns (all
    columns by default), so reruns are deterministic. Duplicate rows are packed separately, and
    empty input returns no rows.

    At most ``capacity + 1`` counts are collected to the driver. For the best-fit step, planned
    sequences and ranked small pieces are distributed round-robin to tasks of about ``task_pieces``
    pieces, so that every task gets a similar length distribution.
    """
    length = F.coalesce(F.col("length").cast("bigint"), F.lit(0)).alias("length")
    staged_df = stage_to_parquet(
        pieces.drop("sequence_id", "offset").select(length, F.struct("*").alias("row"))
    )
    clamped_length = F.greatest(F.least("length", F.lit(capacity + 1)), F.lit(-1))
    histogram = dict(staged_df.groupBy(clamped_length).count().collect())
    if not all(0 <= size <= capacity for size in histogram):
        raise ValueError(f"every length must be between 0 and {capacity}")
    large_histogram = {
        size: count
        for size, count in histogram.items()
        if size > large_share * capacity
    }
    sequence_id, num_planned = _plan_large_pieces(
        F.col("position") - 1, large_histogram, capacity, num_groups
    )
    num_tasks = sum(histogram.values()) // task_pieces + 1
    tiebreaker = (
        F.struct(*(F.col("row")[name] for name in ties)) if ties else F.col("row")
    )
    assigned_df = (
        with_global_row_number(
            staged_df, [F.desc("length"), F.xxhash64(F.to_json(tiebreaker))]
        )
        .withColumns({"sequence_id": sequence_id, "offset": F.lit(None).cast("bigint")})
        .withColumn("task", F.coalesce("sequence_id", "position") % num_tasks)
    )

    def pack_task(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        available_ids = range(num_planned + table["task"][0].as_py(), 2**63, num_tasks)
        lengths = table["length"].to_pylist()
        planned_ids = table["sequence_id"].to_pylist()
        placements = _pack_best_fit(lengths, planned_ids, capacity, available_ids)
        for name, values in zip(("sequence_id", "offset"), zip(*placements)):
            table = table.set_column(
                table.schema.get_field_index(name), name, pa.array(values)
            )
        return table

    packed_df = repartition_and_group(assigned_df, "task").applyInArrow(
        pack_task, assigned_df.schema
    )
    return packed_df.select("row.*", "sequence_id", "offset")


def pack_tokens(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack ``tokenize_to_pieces`` output that has a ``document`` column, preserving ``ids``.

    Documents that share an id, whether or not they are identical, are distinguished by a 0-based
    ``copy`` index, longest first. Token ids are staged once and joined back after packing, so they
    are shuffled only once.
    """
    indexed_df = pieces.withColumn("row_no", F.monotonically_increasing_id())
    staged_df = stage_to_parquet(indexed_df, compression="zstd")
    numbered_df = with_group_row_number(
        staged_df.drop("ids"), ["doc_id", "piece"], [F.desc("document")], "copy"
    )
    numbered_df = numbered_df.withColumn("copy", F.col("copy") - 1).drop("document")
    packed_df = stage_to_parquet(
        pack_pieces(numbered_df, capacity, ties=["doc_id", "copy", "piece"])
    )
    return packed_df.join(
        staged_df.select("row_no", "ids").hint("merge"), "row_no"
    ).drop("row_no")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``(sequence_id, ids, doc_ids, offsets)`` rows for training."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)).alias(
                "ids"
            ),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def group_sizes_linearly(
    histogram: dict[int, int], num_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return descending rounded sizes and their counts, merging groups with equal rounded size."""
    sizes = np.array(sorted(histogram, reverse=True), np.int64)
    cumulative_counts = np.cumsum([histogram[size] for size in sizes])
    total = sum(histogram.values())
    group_starts = np.arange(0, total, max(-(-total // num_groups), 1))
    size_indices, first_groups = np.unique(
        np.searchsorted(cumulative_counts, group_starts, "right"), return_index=True
    )
    return sizes[size_indices], np.diff(group_starts[first_groups], append=total)


def _plan_large_pieces(
    rank: Column, large_histogram: dict[int, int], capacity: int, num_groups: int
) -> tuple[Column, int]:
    """Return the sequence id for each rank (null for small pieces) and the planned sequence count.

    For each of its slots, a bin configuration used n times takes n consecutive ranks from that
    slot's group. Within such a range, the sequence id is therefore the rank plus a constant.
    """
    num_full = large_histogram.get(capacity, 0)
    sizes, counts = group_sizes_linearly(
        {s: n for s, n in large_histogram.items() if s < capacity}, num_groups
    )
    next_rank = num_full + np.cumsum(counts) - counts
    shift_by_start, num_planned = {0: 0}, num_full
    for configuration, num_bins in plan_bins(sizes, counts, capacity):
        for group in np.repeat(np.arange(len(sizes)), configuration):
            shift_by_start[next_rank[group]] = num_planned - next_rank[group]
            next_rank[group] += num_bins
        num_planned += num_bins
    starts = sorted(shift_by_start)
    shift = let(
        bucket_index(rank, long_array_literal(starts), len(starts)),
        lambda bucket: F.element_at(
            long_array_literal(shift_by_start[start] for start in starts), bucket
        ),
    )
    return F.when(rank < sum(large_histogram.values()), rank + shift), num_planned


def _pack_best_fit(
    lengths: list[int],
    planned_ids: list[int | None],
    capacity: int,
    available_ids: range,
) -> list[tuple[int, int]]:
    """Return ``(sequence_id, offset)`` for each piece, using best-fit for unplanned pieces.

    ``lengths`` must be in descending order, so that planned pieces come first.
    """
    placements = []
    used_by_sequence = {}
    id_iter = iter(available_ids)
    for length, sequence_id in zip(lengths, planned_ids):
        if sequence_id is not None:
            placements.append((sequence_id, used_by_sequence.get(sequence_id, 0)))
            used_by_sequence[sequence_id] = placements[-1][1] + length
    open_bins = sorted(
        (capacity - used, sequence_id) for sequence_id, used in used_by_sequence.items()
    )
    for length in lengths[len(placements) :]:
        best_index = bisect_left(open_bins, (length,))
        remaining, sequence_id = (
            open_bins.pop(best_index)
            if best_index < len(open_bins)
            else (capacity, next(id_iter))
        )
        placements.append((sequence_id, capacity - remaining))
        insort(open_bins, (remaining - length, sequence_id))
    return placements
