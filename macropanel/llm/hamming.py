"""Link 64-bit fingerprints within a Hamming distance, using the generalised pigeonhole principle.

Split the bits into m partitions and give partition i a threshold t_i >= -1. If the thresholds sum
to ``max_distance - m + 1``, two fingerprints within ``max_distance`` are within t_i in some
partition (Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Any such allocation is
exact, so each fingerprint uses the one with the fewest expected candidates.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations
from math import ceil, comb, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.llm.documents import broadcast
from macropanel.operators.arrays import repartition_and_group, spans
from macropanel.storage.scratch import stage_to_parquet

FINGERPRINT_BITS = 64

# Sentinel radius that distinguishes index entries from probe entries.
_INDEX_ENTRY = -1

# Number of candidate pairs that a task verifies per batch.
_CANDIDATE_BATCH_SIZE = 2**20


@dataclass
class BitPartition:
    """A group of bit positions, with exact neighbour counts for each half of the group.

    ``near[half][d, value]`` is the number of fingerprints whose half is ``d`` bits from ``value``.
    """

    bits: np.ndarray
    near: list[np.ndarray]

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate the cost (probes plus candidates), with one row per threshold -1, 0, 1, ...

        The estimate assumes that the two halves are independent.
        """
        low, high = (
            counts[:, _extract_bits(fingerprints, half)]
            for counts, half in zip(self.near, _split_in_half(self.bits))
        )
        total = max(self.near[0][0].sum(), 1)
        cost_by_distance = [
            comb(len(self.bits), d) + (low[: d + 1] * high[d::-1]).sum(axis=0) / total
            for d in range(len(low))
        ]
        return np.cumsum([np.zeros(len(fingerprints)), *cost_by_distance], axis=0)


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = 32_768
) -> DataFrame:
    """Return ``(node, parent)`` edges that connect fingerprints within ``max_distance``.

    The edges give exactly the same connected components as the full set of matching pairs.
    ``fingerprints`` must hold distinct, non-null ``fingerprint`` values and is scanned three times.

    The leading bits of each partition form a cell key. A fingerprint is indexed in its own cell and
    probes the cells within its threshold. A skewed cell is split into tiles of about ``tile_rows``
    index entries and as many probe entries, and each tile returns a spanning forest rather than all
    its pairs. Only counts over bit pairs and half partitions are collected to the driver, at most
    4 * 2**16 of them.
    """
    fingerprints = fingerprints.select("fingerprint")
    count, correlation = _bit_correlation(fingerprints)
    # A partition about log2(count) bits wide balances probes against false-positive candidates.
    bit_groups = group_correlated_bits(
        correlation, min(max(round(FINGERPRINT_BITS / log2(count + 2)), 2), 4)
    )
    partitions = broadcast(
        fingerprints, _profile_partitions(fingerprints, bit_groups, max_distance)
    )
    cell_bits = min(ceil(log2(4 * count / tile_rows + 1)), min(map(len, bit_groups)))

    def emit_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _generate_entries(
                _unsigned_fingerprints(batch), partitions.value, cell_bits
            )

    def probe(tile: pa.Table) -> pa.Table:
        return _probe_tile(
            tile, bit_groups[tile["part"][0].as_py()][cell_bits:], max_distance
        )

    schema = "part tinyint, cell bigint, fingerprint bigint, radius tinyint"
    tiles = _assign_tiles(
        stage_to_parquet(fingerprints.mapInArrow(emit_entries, schema)), tile_rows
    )
    return repartition_and_group(tiles, "part", "cell", "tile").applyInArrow(
        probe, "node long, parent long"
    )


def group_correlated_bits(correlation: np.ndarray, num_groups: int) -> list[np.ndarray]:
    """Greedily cluster the bit positions by correlation into groups of near-equal size.

    This concentrates skew in a few partitions, which a threshold allocation can skip, instead of
    spreading it across all of them.
    """
    abs_correlation = np.abs(correlation) * (1 - np.eye(FINGERPRINT_BITS))
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for remaining_groups in range(num_groups, 0, -1):
        size = len(unassigned) // remaining_groups
        group = [
            unassigned.pop(
                abs_correlation[np.ix_(unassigned, unassigned)].sum(axis=1).argmax()
            )
        ]
        while len(group) < size:
            group.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, group)].sum(axis=1).argmax()
                )
            )
        # Put the least correlated bits first, because they give the most even cell sizes.
        groups.append(np.array(group[::-1]))
    return groups


def allocate_thresholds(costs: list[np.ndarray]) -> np.ndarray:
    """Return the minimum-cost valid thresholds, indexed by ``[partition, fingerprint]``.

    Uses dynamic programming. ``costs[i][u]`` is the cost of giving partition i threshold ``u - 1``.
    The units ``u`` must sum to ``max_distance + 1``, the index of the last row.
    """
    num_thresholds, num_fingerprints = costs[0].shape
    min_cost, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[: total + 1] + min_cost[total::-1] for total in range(num_thresholds)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_cost = np.array([option.min(axis=0) for option in options])
    remaining = np.full(num_fingerprints, num_thresholds - 1)
    allocated = []
    for choice in reversed(choices):
        allocated.append(choice[remaining, np.arange(num_fingerprints)])
        remaining = remaining - allocated[-1]
    return np.array([remaining, *reversed(allocated)]) - 1


def _bit_correlation(fingerprints: DataFrame) -> tuple[int, np.ndarray]:
    def count_bit_pairs(values: np.ndarray) -> np.ndarray:
        bits = np.unpackbits(values.view(np.uint8), bitorder="little").reshape(
            -1, FINGERPRINT_BITS
        )
        padded = np.c_[bits, np.ones(len(bits))]
        return (padded.T @ padded).astype(np.int64).ravel()

    sums = _aggregate_counts(
        fingerprints, count_bit_pairs, (FINGERPRINT_BITS + 1) ** 2
    ).reshape(FINGERPRINT_BITS + 1, -1)
    count = int(sums[FINGERPRINT_BITS, FINGERPRINT_BITS])
    means = sums / max(count, 1)
    covariance = means[:FINGERPRINT_BITS, :FINGERPRINT_BITS] - np.outer(
        means[FINGERPRINT_BITS, :FINGERPRINT_BITS],
        means[FINGERPRINT_BITS, :FINGERPRINT_BITS],
    )
    stddev = np.sqrt(np.diag(covariance)) + 1e-12
    return count, covariance / np.outer(stddev, stddev)


def _profile_partitions(
    fingerprints: DataFrame, bit_groups: list[np.ndarray], max_distance: int
) -> list[BitPartition]:
    halves = [half for bits in bit_groups for half in _split_in_half(bits)]
    end_offsets = np.cumsum([2 ** len(half) for half in halves])

    def compute_histograms(values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(_extract_bits(values, half), minlength=2 ** len(half))
                for half in halves
            ]
        )

    histograms = np.split(
        _aggregate_counts(fingerprints, compute_histograms, end_offsets[-1]),
        end_offsets[:-1],
    )
    neighbor_counts = [
        _count_neighbors_by_distance(histogram, max_distance)
        for histogram in histograms
    ]
    return [
        BitPartition(bits, neighbor_counts[2 * i : 2 * i + 2])
        for i, bits in enumerate(bit_groups)
    ]


def _aggregate_counts(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum the length-``size`` count vectors that ``count_fn`` returns over all fingerprints."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = sum(
            (count_fn(_unsigned_fingerprints(batch)) for batch in batches),
            np.zeros(size, np.int64),
        )
        nonzero_idx = np.flatnonzero(counts)
        yield pa.record_batch({"entry": nonzero_idx, "count": counts[nonzero_idx]})

    partial_counts = fingerprints.mapInArrow(
        sum_partition, "entry bigint, count bigint"
    )
    aggregated = (
        partial_counts.groupBy("entry").agg(F.sum("count").alias("count")).toArrow()
    )
    totals = np.zeros(size)
    totals[aggregated["entry"].to_numpy()] = aggregated["count"].to_numpy()
    return totals


def _count_neighbors_by_distance(
    histogram: np.ndarray, max_distance: int
) -> np.ndarray:
    counts = np.zeros((max_distance + 1, len(histogram)))
    counts[0] = histogram
    for bit in range(len(histogram).bit_length() - 1):
        counts[1:] += counts[:-1, np.arange(len(histogram)) ^ (1 << bit)]
    return counts


def _generate_entries(
    fingerprints: np.ndarray, partitions: list[BitPartition], cell_bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield the index and probe entries for each bit partition.

    A probe's radius is its threshold minus the distance already used on the cell bits.
    """
    thresholds = allocate_thresholds(
        [partition.costs(fingerprints) for partition in partitions]
    )
    for partition_id, (partition, threshold) in enumerate(zip(partitions, thresholds)):
        index_cells = _extract_bits(fingerprints, partition.bits[:cell_bits])
        entries = [
            (index_cells, fingerprints, np.full(len(fingerprints), _INDEX_ENTRY))
        ]
        for distance in range(threshold.max(initial=-1) + 1):
            in_range = threshold >= distance
            cells, values, remaining = (
                index_cells[in_range],
                fingerprints[in_range],
                threshold[in_range] - distance,
            )
            entries += [
                (cells ^ mask, values, remaining)
                for mask in _bit_flip_masks(range(cell_bits), distance)
            ]
        cells, values, radii = map(np.concatenate, zip(*entries))
        yield pa.record_batch(
            {
                "part": np.full(len(cells), partition_id, np.int8),
                "cell": cells,
                "fingerprint": values.view(np.int64),
                "radius": radii.astype(np.int8),
            }
        )


def _assign_tiles(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Split each cell into a tile grid, replicating index entries across a row and probes down a column."""
    is_index_entry = F.col("radius") == _INDEX_ENTRY
    grids = entries.groupBy("part", "cell").agg(
        F.ceil(F.count_if(is_index_entry) / tile_rows).alias("height"),
        F.ceil(F.count_if(~is_index_entry) / tile_rows).alias("width"),
    )
    height = F.col("height")
    width = F.col("width")
    salt = F.xxhash64("fingerprint")
    row_start = F.pmod(salt, height) * width
    tile_ids = F.when(
        is_index_entry, F.sequence(row_start, row_start + width - 1)
    ).otherwise(F.sequence(F.pmod(salt, width), height * width - 1, width))
    return entries.join(
        stage_to_parquet(grids.filter(height * width > 0)), ["part", "cell"]
    ).select(*entries.columns, F.explode(tile_ids).alias("tile"))


def _probe_tile(tile: pa.Table, bits: np.ndarray, max_distance: int) -> pa.Table:
    nodes, node_ids = np.unique(_unsigned_fingerprints(tile), return_inverse=True)
    radius = tile["radius"].to_numpy()
    keys = nodes & np.uint64(sum(1 << int(bit) for bit in bits))
    index_nodes = node_ids[radius == _INDEX_ENTRY]
    index_nodes = index_nodes[np.argsort(keys[index_nodes])]
    index_keys = keys[index_nodes]
    roots = np.arange(len(nodes))
    for distance in range(radius.max() + 1):
        probe_nodes = node_ids[radius >= distance]
        for mask in _bit_flip_masks(bits, distance):
            for probe_pos, index_pos in _iter_key_matches(
                keys[probe_nodes] ^ np.uint64(mask), index_keys
            ):
                left = probe_nodes[probe_pos]
                right = index_nodes[index_pos]
                is_match = np.bitwise_count(nodes[left] ^ nodes[right]) <= max_distance
                roots = _union_components(roots, left[is_match], right[is_match])
    has_parent = roots != np.arange(len(nodes))
    signed_nodes = nodes.view(np.int64)
    return pa.table(
        {"node": signed_nodes[has_parent], "parent": signed_nodes[roots[has_parent]]}
    )


def _iter_key_matches(
    probe_keys: np.ndarray, index_keys: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield positions of equal keys in ``probe_keys`` and sorted ``index_keys``, in bounded batches."""
    starts = np.searchsorted(index_keys, probe_keys)
    match_counts = np.searchsorted(index_keys, probe_keys, "right") - starts
    hits = np.flatnonzero(match_counts)
    batch_ids = np.cumsum(match_counts[hits]) // _CANDIDATE_BATCH_SIZE
    for batch in np.split(hits, np.flatnonzero(np.diff(batch_ids)) + 1):
        yield np.repeat(batch, match_counts[batch]), spans(
            starts[batch], match_counts[batch]
        )


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _bit_flip_masks(bits: Iterable[int], distance: int) -> list[int]:
    return [
        sum(1 << int(bit) for bit in flipped_bits)
        for flipped_bits in combinations(bits, distance)
    ]


def _split_in_half(bits: np.ndarray) -> list[np.ndarray]:
    return np.array_split(bits, 2)


def _extract_bits(fingerprints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Pack the given bit positions of each fingerprint into an integer."""
    signed = fingerprints.view(np.int64)
    packed = np.zeros(len(fingerprints), np.int64)
    for position, bit in enumerate(bits):
        packed |= (signed >> bit & 1) << position
    return packed


def _unsigned_fingerprints(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)
