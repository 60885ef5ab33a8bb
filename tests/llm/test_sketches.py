"""Tests for bottom-k sketches against exact shingle sets."""

import re

import pytest
from pyspark.sql import functions as F

from macropanel.llm.sketches import (
    estimate_containment,
    estimate_distinct_count,
    merge,
    merge_sketches_by_key,
    estimate_jaccard,
    sketch,
    to_hex,
    with_sketch,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def build_sketches(frame, *rows):
    column_names = "abc"[: len(rows[0])]
    texts_df = frame(", ".join(f"{name} string" for name in column_names), rows)
    return texts_df.select(*(sketch(F.col(name)).alias(name) for name in column_names))


def compute_estimates(frame, *pairs) -> list[tuple]:
    a, b = F.col("a"), F.col("b")
    sketches_df = build_sketches(frame, *pairs)
    return collect_rows(
        sketches_df.select(
            estimate_jaccard(a, b),
            estimate_containment(a, b),
            estimate_distinct_count(a),
        )
    )


@pytest.mark.parametrize("words, tolerance", [(20, 1e-12), (3000, 0.15)])
def test_estimates_are_exact_for_short_texts_and_within_tolerance_for_long_texts(
    frame, words, tolerance
):
    x, y, z = (generate_text(seed, words) for seed in range(3))
    pairs = [
        (x, x),
        (x, y),
        (x, f"{x} {y}"),
        (f"{x} {y}", f"{y}\n{z}"),
        (f"{x} {x}", x),
    ]
    for (left, right), (jaccard, containment, distinct_count) in zip(
        pairs, compute_estimates(frame, *pairs)
    ):
        a, b = shingles(left), shingles(right)
        assert jaccard == pytest.approx(len(a & b) / len(a | b), abs=tolerance)
        assert containment == pytest.approx(len(a & b) / len(a), abs=tolerance)
        assert distinct_count == pytest.approx(len(a), rel=2 * tolerance)


def test_estimates_handle_blank_texts_and_insufficient_samples(frame):
    pairs = [(None, " "), ("", "a"), ("a", None), ("one two", generate_text(0, 30_000))]
    assert compute_estimates(frame, *pairs) == [
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
        (0, None, 1),
    ]


def test_merged_sketches_match_full_text_sketch(frame):
    words = generate_text(0, 9000).split()
    texts = [" ".join(part) for part in (words[:5004], words[5000:], words)]
    merged, full_sketch = (
        build_sketches(frame, texts).select(merge(F.col("a"), F.col("b")), "c").first()
    )
    assert merged == full_sketch == sorted(set(full_sketch))
    assert len(full_sketch) == 128
    rows = [("book", texts[0]), ("book", texts[1]), ("book", None), (None, "")]
    merged_df = merge_sketches_by_key(
        with_sketch(frame("hash string, text string", rows)), ["hash"]
    )
    assert_same_rows(merged_df, [("book", full_sketch), (None, [])])


def test_sketches_all_edge_case_rows_without_python_udfs(frame, capsys):
    docs = with_sketch(
        with_conflicting_columns(
            frame(DOCUMENTS_SCHEMA, make_edge_case_documents()), "sketch"
        )
    )
    rows = collect_rows(docs.select("text", to_hex(F.col("sketch"))))
    assert len(rows) == len(make_edge_case_documents())
    for text, sketch_hex in rows:
        assert re.fullmatch(
            f"[0-9a-f]{{{16 * min(len(shingles(text)), 128)}}}", sketch_hex
        )
    docs.repartition(2).transform(with_sketch).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    assert (
        merge_sketches_by_key(
            with_sketch(frame(DOCUMENTS_SCHEMA, [])), ["source"]
        ).count()
        == 0
    )
