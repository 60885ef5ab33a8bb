"""Tests that pieces match the tokenizer output and are packed into valid, dense sequences."""

import os
from collections import defaultdict
from pathlib import Path
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from macropanel.llm.configurations import plan_bins
from macropanel.llm.packing import assemble_sequences, group_sizes_linearly, pack_pieces
from macropanel.llm.queries import TOKENIZER_FILE, packed_sequences
from macropanel.llm.tokens import Encoder, tokenize_to_pieces
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    TEXTS_SCHEMA,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_table,
)
from tests.support.compare import assert_same_rows, collect_rows

PIECES_SCHEMA = "no bigint, length bigint"

TRICKY_PARTS = [*"aSsé'.,1 \n\x0b\x1c\x85\xa0İΣ\u0301\u1100\u1161ǅª漢", "<|endoftext|>"]
TRICKY_TEXTS = st.lists(st.sampled_from(TRICKY_PARTS)).map("".join)


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_valid_sequences(packed_df, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    placements = collect_rows(
        packed_df.selectExpr("sequence_id", "offset", "nvl(length, 0)")
    )
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def test_edge_case_pieces_match_full_text_tokenization(spark, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = []
    for doc_id, text, *_ in make_edge_case_documents():
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), 2048)):
            piece = token_ids[start : start + 2048]
            expected.append((doc_id, piece_index, start, len(piece), crc32(piece)))
    packed_df = packed_sequences(
        spark,
        write_table(
            tmp_path, "documents", DOCUMENTS_SCHEMA, make_edge_case_documents()
        ),
    )
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    assert count_valid_sequences(packed_df, 2048) == -(
        -sum(row[3] for row in expected) // 2048
    )


def test_encoder_cache_respects_byte_limit_for_text_without_spaces():
    bounded_encoder = Encoder(Path(tokenizer_path()).read_bytes(), memo_bytes=50_000)
    texts = [("漢字" * 500 + str(i)).encode() for i in range(40)]
    assert bounded_encoder.by_word(texts) == list(map(bounded_encoder.whole, texts))
    assert (
        0 < sum(len(word) + len(ids) for word, ids in bounded_encoder.items()) <= 50_000
    )


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return Encoder(Path(tokenizer_path()).read_bytes())


@settings(deadline=None, max_examples=1000)
@given(st.lists(st.text() | TRICKY_TEXTS, min_size=1, max_size=3))
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    utf8_texts = [text.encode() for text in texts]
    assert encoder.by_word(utf8_texts) == list(map(encoder.whole, utf8_texts))


def test_sequences_decode_to_original_documents(frame):
    path = tokenizer_path("byte_bpe_50k.json")
    texts = {i: f" {generate_text(i, i)}\n\n" for i in range(12)}
    pieces_df = tokenize_to_pieces(
        frame(TEXTS_SCHEMA, texts.items()), path, 64, end_id=50256
    )
    tokenizer, decoded = Tokenizer.from_file(path), {}
    for row in assemble_sequences(pack_pieces(pieces_df, 64)).collect():
        parts = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        decoded |= {
            doc_id: tokenizer.decode(part.tolist())
            for doc_id, part in zip(row.doc_ids, parts)
        }
    assert decoded == texts


def test_multi_task_packing_is_within_half_percent_of_lower_bound(frame):
    lengths = (
        np.random.default_rng(0).lognormal(6.4, 1, 6000).astype(int) % 2049
    ).tolist()
    pieces_df = frame(PIECES_SCHEMA, enumerate(lengths))
    packed_df = pack_pieces(pieces_df, 2048, task_pieces=2000)
    assert count_valid_sequences(packed_df, 2048) <= 1.005 * sum(lengths) / 2048
    assert_same_rows(
        packed_df, pack_pieces(pieces_df.repartition(5), 2048, task_pieces=2000)
    )


def test_configurations_beat_best_fit_decreasing(frame):
    # Greedy packing pairs the 40s and needs 70 bins; 40 + 30 + 30 needs 60.
    pieces_df = frame(PIECES_SCHEMA, enumerate([40] * 60 + [30] * 120))
    assert (
        count_valid_sequences(pack_pieces(pieces_df, 100, large_share=0.25), 100) == 60
    )


def test_handles_nulls_duplicates_and_conflicting_columns(frame):
    rows = [(1, None), (None, 0), *[(2, 6)] * 3, (3, 10), (4, 4)]
    pieces_df = with_conflicting_columns(
        frame(PIECES_SCHEMA, rows), "position", "task", "offset"
    )
    packed_df = pack_pieces(pieces_df, 10)
    assert_same_rows(packed_df.drop("sequence_id", "offset"), pieces_df.drop("offset"))
    assert count_valid_sequences(packed_df, 10) == 4


def test_accepts_empty_table_and_rejects_oversized_piece(spark, frame, tmp_path):
    assert (
        packed_sequences(
            spark, write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, [])
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="between 0 and 10"):
        pack_pieces(frame(PIECES_SCHEMA, [(1, 11)]), 10)


def test_groups_have_equal_cardinality_and_round_up():
    sizes, counts = group_sizes_linearly({90: 1, 80: 3, 70: 1, 60: 6, 55: 1}, 4)
    assert (sizes.tolist(), counts.tolist()) == ([90, 80, 60], [3, 3, 6])


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(5, 99), st.integers(1, 10**10), min_size=1, max_size=20)
)
def test_bin_plan_assigns_every_item_once_within_capacity(histogram):
    sizes, counts = map(np.array, zip(*sorted(histogram.items(), reverse=True)))
    plan = plan_bins(sizes, counts, 100)
    assert (
        sum(configuration * num_bins for configuration, num_bins in plan) == counts
    ).all()
    assert all(configuration @ sizes <= 100 for configuration, _ in plan)
