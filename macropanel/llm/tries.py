"""Assign node ids in a distributed trie that is too large for one machine.

Texts are range-partitioned on sampled boundaries. Any prefix shared by texts in two ranges is also
a prefix of the boundary between them. The small trie of boundaries is therefore assigned ids first.
Each range then assigns its remaining ids independently, in a single traversal that keeps one path
in memory at a time.
"""

from collections.abc import Iterator
from itertools import count, islice
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.functions.columns import bucket_index, string_array_literal
from macropanel.llm.documents import broadcast
from macropanel.operators.arrays import get_shuffle_partitions

# A text and the node ids along its path, starting at the root.
Path = tuple[str, list[int]]

_ROOT: Path = "", [0]

# Use more ranges than tasks so that hash partitioning spreads the load evenly.
_RANGES_PER_TASK = 8

# Any string is a valid boundary, so sampled texts are truncated to this length.
_MAX_BOUNDARY_LENGTH = 128

# A node id holds the range number in its high bits and a per-range counter in this many low bits.
_NODE_BITS = 40


def with_trie_nodes(
    df: DataFrame, text: Column, output_col: str, boundaries: list[str]
) -> DataFrame:
    """Add array ``output_col``, whose element ``d`` is the node id of the length-``d`` prefix.

    ``text`` must not be null, and prefix lengths are in code points. Two prefixes have the same id
    if and only if they are equal. An array may be truncated where no other row shares the prefix.
    ``boundaries`` only controls how the work is partitioned.
    """
    boundaries, boundary_walker = sorted(set(boundaries)), _TrieWalker(0, _ROOT, _ROOT)
    boundary_paths = broadcast(
        df,
        [
            _ROOT,
            *((bound, boundary_walker.visit(bound)[0]) for bound in boundaries),
            _ROOT,
        ],
    )
    columns = df.columns

    def assign_node_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        walker = None
        for batch in batches:
            visits = []
            for range_index, row_text in zip(
                batch["_range"].to_pylist(), batch["_text"].to_pylist()
            ):
                if walker is None or walker.number != range_index + 1:
                    walker = _TrieWalker(
                        range_index + 1,
                        *boundary_paths.value[range_index : range_index + 2],
                    )
                visits.append(walker.visit(row_text))
            nodes = pa.array(_iter_shared_prefix_nodes(visits), pa.list_(pa.int64()))
            yield batch.select(columns).append_column(output_col, nodes)

    bucketed_df = df.withColumn("_text", text).withColumn(
        "_range",
        bucket_index(F.col("_text"), string_array_literal(boundaries), len(boundaries)),
    )
    sorted_df = bucketed_df.repartition(
        get_shuffle_partitions(df), "_range"
    ).sortWithinPartitions("_text")
    schema = df.withColumn(output_col, F.lit(None).cast("array<bigint>")).schema
    return sorted_df.mapInArrow(assign_node_ids, schema)


def sample_range_boundaries(df: DataFrame, text: Column) -> list[str]:
    """Sample a few boundaries per task that split the sorted rows into ranges of similar size."""
    hashed = df.select(
        F.xxhash64(text).alias("draw"), F.substring(text, 1, _MAX_BOUNDARY_LENGTH)
    )
    sample = hashed.orderBy("draw").limit(_RANGES_PER_TASK * get_shuffle_partitions(df))
    return [boundary for _, boundary in sample.collect()]


class _TrieWalker:
    """Assigns node ids to ascending texts between two boundaries whose ids are already assigned."""

    def __init__(self, number: int, lower: Path, upper: Path):
        self.number = number
        self._last = lower
        self._upper = upper
        self._unused = count((number << _NODE_BITS) + 1)

    def visit(self, text: str) -> tuple[list[int], int]:
        """Return the node ids of the next text and how many of them already existed."""
        existing = max(
            _common_prefix_nodes(text, self._last),
            _common_prefix_nodes(text, self._upper),
            key=len,
        )
        nodes = [*existing, *islice(self._unused, len(text) + 1 - len(existing))]
        self._last = text, nodes
        return nodes, len(existing)


def _common_prefix_nodes(text: str, path: Path) -> list[int]:
    path_text, nodes = path
    return nodes[: len(commonprefix([text, path_text])) + 1]


def _iter_shared_prefix_nodes(
    visits: list[tuple[list[int], int]],
) -> Iterator[list[int]]:
    """Yield each text's node ids that already existed or that the next text may share."""
    for next_index, (nodes, num_existing) in enumerate(visits, 1):
        yield (
            nodes[: max(num_existing, visits[next_index][1])]
            if next_index < len(visits)
            else nodes
        )
