"""Tests for source mixing: word targets, uniform repetition and output contents."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from macropanel.llm.documents import document_key
from macropanel.llm.mixing import (
    allocate_capped_shares,
    plan_source_mix,
    build_mixed_blocks,
    build_mixed_documents,
    permute,
    sample_shard_counts,
)
from macropanel.llm.queries import source_mix
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    document,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_table,
)
from tests.support.compare import assert_same_rows


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_redistributes_excess_until_no_source_exceeds_cap():
    weights = np.array([5.0, 2, 1, 0])
    assert allocate_capped_shares(
        weights, np.array([30, 42, 900, 900]), 100
    ).tolist() == [30, 42, 28, 0]
    assert allocate_capped_shares(weights, np.array([3, 0, 9, 900]), 100).tolist() == [
        3,
        0,
        9,
        0,
    ]


@settings(deadline=None)
@given(st.integers(1, 3000), st.integers(-(2**63), 2**63 - 1))
def test_permutation_is_bijective(count, key):
    permuted = permute(np.arange(count), np.full(count, count), np.full(count, key))
    assert sorted(permuted) == list(range(count))
    assert count < 500 or abs(np.corrcoef(permuted, np.arange(count))[0, 1]) < 0.3


def test_shard_counts_have_multinomial_variance_and_exact_totals():
    block_counts = np.array([30_000, 0, 10_000, 10_000, 7])
    shards = [
        shard
        for batch_id in range(8)
        for shard in sample_shard_counts(block_counts, batch_id, 100, seed=0)
    ]
    counts = np.array([shard["counts"] for shard in shards])
    assert [shard["shard"] for shard in shards] == list(range(501))
    assert counts.sum(axis=1).tolist() == [100] * 500 + [7]
    assert (counts.sum(axis=0) == block_counts).all()
    assert (
        np.cumsum(counts, axis=0) - counts == [shard["firsts"] for shard in shards]
    ).all()
    assert counts[:500, 0].var() == pytest.approx(100 * 0.6 * 0.4, rel=0.3)


def test_every_source_meets_target_with_edge_case_rows(spark, tmp_path):
    rows = [
        document(i, generate_text(i, 40 * i), source="Zé"[i % 2]) for i in range(15)
    ]
    rows += [document(20, None, source="silent"), *make_edge_case_documents()]
    actual = source_mix(
        spark, write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, rows)
    ).collect()
    assert_same_rows(
        [r[:2] for r in actual], [(r[0], len(split_words(r[1]))) for r in rows]
    )
    sizes = Counter()
    sampled_counts = Counter()
    targets = {row.source: row.target for row in actual}
    for row in actual:
        sizes[row.source] += row.size
        sampled_counts[row.source] += row.taken
        epochs = row.target / max(row.source_size, 1)
        assert np.floor(epochs) * row.size <= row.taken <= np.ceil(epochs) * row.size
    # Sources Z, silent, web, é and null get weights 5, 2, 1, 5 and 2. All but web hit their caps.
    capped_targets = {
        source: 3 * sizes[source] for source in ("Z", "silent", "é", None)
    }
    assert targets == pytest.approx(
        capped_targets | {"web": sizes.total() - sum(capped_targets.values())}
    )
    assert sampled_counts == {
        source: round(target) for source, target in targets.items()
    }


def test_blocks_and_documents_contain_same_words_regardless_of_partitioning(frame):
    texts = {i: " \n".join(f"{i}:{pos}" for pos in range(7 * i)) for i in range(20)}
    rows = [document(i, text, source="ab"[i % 2]) for i, text in texts.items()]
    docs = with_conflicting_columns(
        frame(DOCUMENTS_SCHEMA, rows + rows[-2:]), "size", "cuts", "key", "epoch"
    )
    options = {"weights": {"a": 3, "b": 1}, "block_words": 16, "shard_blocks": 10}
    mix = plan_source_mix(docs, **options)
    assert_same_rows(
        mix.stretches, plan_source_mix(docs.repartition(5), **options).stretches
    )

    blocks = build_mixed_blocks(docs, mix).collect()
    assert sorted(row.shard * 10 + row.slot for row in blocks) == list(
        range(len(blocks))
    )
    words_by_block = [split_words(" ".join(row.texts)) for row in blocks]
    assert sum(len(words) != 16 for words in words_by_block) <= 3
    mixed_df = build_mixed_documents(docs, mix)
    assert mixed_df.columns == docs.columns
    mixed_rows = mixed_df.collect()
    word_counts = Counter(word for row in mixed_rows for word in split_words(row.text))
    assert word_counts == Counter(word for block in words_by_block for word in block)
    assert {(i, texts[i]) for i in range(2, 20, 2)} <= {row[:2] for row in mixed_rows}
    sampled_counts = (
        mix.documents.filter("taken > 0").groupBy("doc_id").sum("taken").collect()
    )
    assert dict(sampled_counts) == Counter(
        int(word.split(":")[0]) for word in word_counts.elements()
    )


def test_blocks_match_chunks_of_each_concatenated_source(frame):
    rows = [
        document(i, generate_text(i, 11 * i), source="ab"[i % 2]) for i in range(16)
    ]
    docs = frame(DOCUMENTS_SCHEMA, rows)
    shuffled = docs.orderBy(F.xxhash64(document_key(), F.lit(0))).collect()
    mix = plan_source_mix(docs, {"a": 3, "b": 1}, block_words=16, shard_blocks=10)
    actual = build_mixed_blocks(docs, mix).collect()
    total_words = sum(len(split_words(row[1])) for row in rows)
    for source, share in {"a": 0.75, "b": 0.25}.items():
        words = [
            word
            for row in shuffled
            if row.source == source
            for word in split_words(row.text)
        ]
        blocks = [
            tuple(words[start : start + 16]) for start in range(0, len(words), 16)
        ]
        epochs, remainder = divmod(round(share * total_words), len(words))
        block_counts = Counter(
            tuple(split_words(" ".join(r.texts))) for r in actual if r.source == source
        )
        block_counts.subtract(blocks * epochs)
        assert set(block_counts.values()) <= {0, 1}
        assert sorted(map(len, +block_counts)) == [remainder % 16] + [16] * (
            remainder // 16
        )
        assert all(
            any(block[: len(prefix)] == prefix for block in blocks)
            for prefix in +block_counts
        )


@pytest.mark.parametrize("rows", [[], [document(1, None)]])
def test_corpus_without_words_produces_empty_mix(frame, rows):
    docs = frame(DOCUMENTS_SCHEMA, rows)
    mix = plan_source_mix(docs, [1])
    assert [row.taken for row in mix.documents.collect()] == [0] * len(rows)
    assert build_mixed_documents(docs, mix).count() == 0
