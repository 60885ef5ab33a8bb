"""Tests for Hilbert curve indexing, shard balance and shard pruning."""

from collections import Counter
from itertools import pairwise, product
from random import Random
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from macropanel.llm.queries import document_shards
from macropanel.llm.sharding import (
    assign_shards,
    hilbert_index,
    shard_bounds,
    write_shards,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    document,
    make_edge_case_documents,
    with_conflicting_columns,
    write_table,
)
from tests.support.compare import assert_same_rows, collect_rows


@pytest.mark.parametrize("axes, bits", [("x", 4), ("xy", 4), ("xyz", 3), ("wxyz", 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(frame, axes, bits):
    cells = list(product(range(2**bits), repeat=len(axes)))
    grid_df = frame(", ".join(f"{axis} bigint" for axis in axes), cells)
    traversal = sorted(
        collect_rows(grid_df.select(hilbert_index(list(map(F.col, axes)), bits), "*"))
    )
    assert [row[0] for row in traversal] == list(range(len(cells)))
    assert {
        sum(abs(p - q) for p, q in zip(a[1:], b[1:])) for a, b in pairwise(traversal)
    } == {1}
    assert max(max(row[1:]) for row in traversal[: 2 ** len(axes)]) == 1


@pytest.mark.parametrize(
    "rows",
    [
        [],
        make_edge_case_documents(),
        [document(1, "hot")] * 109 + make_edge_case_documents(),
    ],
)
def test_shard_sizes_differ_by_at_most_one_and_slots_are_contiguous(
    spark, tmp_path, rows
):
    sharded_df = document_shards(
        spark, write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, rows)
    )
    encoded_docs = [(row[0], (row[1] or "").encode()) for row in rows]
    assert_same_rows(
        sharded_df.select("doc_id", "size", "text_crc32", "law", "grown_shard"),
        [
            (doc_id, len(text) + 16, crc32(text), "rows", None)
            for doc_id, text in encoded_docs
        ],
    )
    counts = Counter(i % 40 for i in range(len(rows)))
    expected_slots = [
        (shard, slot) for shard, count in counts.items() for slot in range(count)
    ]
    assert_same_rows(sharded_df.select("shard", "slot"), expected_slots)


def test_shard_and_slot_assignments_match_recursive_hilbert_curve(frame):
    curve = [(0, 0)]
    for side in (1, 2, 4, 8):
        curve = [
            *((y, x) for x, y in curve),
            *((x, y + side) for x, y in curve),
            *((x + side, y + side) for x, y in curve),
            *((2 * side - 1 - y, side - 1 - x) for x, y in curve),
        ]
    rng = Random(1)
    rows = [(i, rng.choice("aaaabcdefgh"), rng.randrange(50)) for i in range(203)]

    def get_rank_bucket(row: tuple, axis: int) -> int:
        doubled_midrank = sum(
            (other[axis] < row[axis]) + (other[axis] <= row[axis]) for other in rows
        )
        return 16 * doubled_midrank // (2 * len(rows))

    sorted_rows = sorted(
        rows,
        key=lambda row: (
            curve.index((get_rank_bucket(row, 1), get_rank_bucket(row, 2))),
            row[0],
        ),
    )
    assignments = [
        (shard, slot) for shard in range(10) for slot in range(20 + (shard < 3))
    ]
    sharded_df = assign_shards(
        frame("no int, site string, n int", rows), ["site", "n"], 10, ["no"], 4
    )
    expected = [
        (row[0], *assignment) for row, assignment in zip(sorted_rows, assignments)
    ]
    assert_same_rows(sharded_df.select("no", "shard", "slot"), expected)


def test_filter_on_either_dimension_prunes_most_shards(spark, frame, tmp_path):
    rng = Random(0)
    rows = [
        (f"site{rng.randrange(100):02}", rng.lognormvariate(0, 3)) for _ in range(3000)
    ]
    df = with_conflicting_columns(
        frame("site string, n double", [*rows, (None, None)]), "shard", "position"
    )
    sharded_df = assign_shards(df, ["site", "n"], 64)
    bounds = shard_bounds(sharded_df, ["site", "n"]).collect()
    assert sum(row.site.min <= "site40" <= row.site.max for row in bounds) <= 16
    assert sum(row.n.min <= 2.0 <= row.n.max for row in bounds) <= 16
    assert [row.shard for row in bounds if row.n.nulls] == [0]
    assert_same_rows(sharded_df, assign_shards(df.repartition(3), ["site", "n"], 64))
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).to(sharded_df.schema), sharded_df
    )
