"""Integration tests that each corpus pipeline stage's output propagates to the next stage."""

import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from macropanel.llm.queries import read_corpus, tokenizer_file
from macropanel.storage.scratch import stage_to_parquet
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    document,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_table,
)

FOOTER = "the ing er and the ly"


def test_every_stage_takes_effect_and_preserves_schema(spark, frame):
    langs = list(SYLLABLES) * 4
    base_rows = [
        document(i, f"{generate_text(i, 700, lang)}\n{FOOTER}", lang, "ab"[i % 2])
        for i, lang in enumerate(langs)
    ]
    duplicates = [
        document(20, base_rows[1][1], "bb"),
        document(21, f"{generate_text(3, 700)} x"),
    ]
    rows = [
        *base_rows,
        *duplicates,
        document(22, "漢字 かな", None),
        *make_edge_case_documents(),
    ]
    docs = with_conflicting_columns(
        frame(DOCUMENTS_SCHEMA, rows), "score", "dropped_lines", "length"
    )
    input_dtypes, results = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage_to_parquet(stage(spark, docs, ""))
        assert docs.dtypes == input_dtypes or name == "best_fit_packing"
        results.append(docs.collect())
    language_filtered, trimmed, deduplicated, mixed, packed = results

    def get_doc_ids(rows):
        return sorted(row.doc_id for row in rows if row.doc_id is not None)

    assert {*range(12), 20, 21, 904, 905} <= set(get_doc_ids(language_filtered))
    assert not {22, 900, 901, 902, 903} & set(get_doc_ids(language_filtered))
    assert all(row.lang for row in language_filtered)
    assert [row.doc_id for row in trimmed if FOOTER in row.text] == [0]
    assert (
        sorted([*get_doc_ids(deduplicated), 20, 21, 906])
        == get_doc_ids(trimmed)
        == get_doc_ids(language_filtered)
    )
    assert get_doc_ids(mixed).count(0) == 3
    assert all(row.n_chars == len(row.text) for row in trimmed + mixed)
    assert get_doc_ids(row for row in packed if row.piece == 0) == get_doc_ids(mixed)


@pytest.mark.parametrize("name", ["simhash_near_dedup", "source_mixing"])
def test_texts_are_shuffled_once(spark, frame, configure, capsys, name):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = stage_to_parquet(
        frame(DOCUMENTS_SCHEMA, [document(i, generate_text(i, 9)) for i in range(9)])
    )
    dict(corpus_pipeline.STAGES)[name](spark, docs, "").explain("formatted")
    assert len(re.findall(r"Exchange\nInput.*\brow#", capsys.readouterr().out)) == 1


def test_unlabeled_corpus_keeps_every_text_containing_a_letter(spark, frame):
    rows = [
        document(i, text, None)
        for i, text in enumerate(["漢字", "a 1", "12 ?", "", None])
    ]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, frame(DOCUMENTS_SCHEMA, rows), ""
    )
    assert sorted(filtered_df.collect()) == rows[:2]


def test_empty_corpus_produces_no_pieces_or_sequences(spark, tmp_path):
    output_dir = str(tmp_path / "plan")
    corpus_pipeline.main(
        [write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, []), output_dir]
    )
    assert read_corpus(spark, output_dir, "pieces").isEmpty()
    assert read_corpus(spark, output_dir, "sequences").isEmpty()


def test_written_sequences_match_tokenized_mixed_texts(spark, tmp_path, monkeypatch):
    def capture_and_pack(spark, docs, data_dir):
        mixed_rows.extend(docs.collect())
        return corpus_pipeline.pack_sequences(spark, docs, data_dir)

    mixed_rows = []
    rows = [
        document(i, generate_text(i, 300 * i), source="abb"[i % 3]) for i in range(1, 9)
    ]
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [corpus_pipeline.STAGES[3], ("pack", capture_and_pack)],
    )
    corpus_pipeline.main(
        [write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, rows), str(tmp_path)]
    )

    sequences = pq.read_table(tmp_path / "sequences.parquet").to_pylist()
    tokens_by_sequence = {
        row["sequence_id"]: np.frombuffer(row["ids"], "<u4").tolist()
        for row in sequences
    }
    reconstructed = {}
    for piece in (
        pq.read_table(tmp_path / "pieces.parquet").sort_by("piece").to_pylist()
    ):
        token_ids = tokens_by_sequence[piece["sequence_id"]][piece["offset"] :][
            : piece["length"]
        ]
        reconstructed.setdefault((piece["doc_id"], piece["copy"]), []).extend(token_ids)
    encode = Tokenizer.from_file(tokenizer_file()).encode
    expected = [
        (row.doc_id, [*encode(row.text, add_special_tokens=False).ids, 0])
        for row in mixed_rows
    ]
    assert sorted(
        (doc_id, token_ids) for (doc_id, _), token_ids in reconstructed.items()
    ) == sorted(expected)
    assert max(copy_index for _, copy_index in reconstructed) == 2
