"""Tests for trie-based spelling variant detection against brute-force edit enumeration."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from macropanel.llm.spelling import count_words, group_variants, extract_words
from macropanel.llm.tries import sample_range_boundaries, with_trie_nodes
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    document,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows

COUNTS_SCHEMA = "word string, n bigint"


def reference_words(text: str | None) -> list[str]:
    words = re.findall("[A-Za-zÀ-ÿ]+", text or "")
    return [word.encode().lower().decode() for word in words]


def reference_variants(counts: dict[str, int], dominance: float = 5) -> list[tuple]:
    letters = {"", *"".join(counts)}
    neighbors = {}
    corrections = {}
    for word, n in counts.items():
        edit_spans = [
            (pos, pos + num_deleted)
            for pos in range(len(word) + 1)
            for num_deleted in (0, 1)
        ]
        edits = {
            word[:start] + letter + word[end:]
            for start, end in edit_spans
            for letter in letters
        }
        neighbors[word] = (edits - {word}) & counts.keys()
        most_frequent = min(
            neighbors[word], key=lambda other: (-counts[other], other), default=None
        )
        corrections[word] = (
            most_frequent if counts.get(most_frequent, 0) >= dominance * n else None
        )

    def find_root(word: str) -> str:
        return word if corrections[word] is None else find_root(corrections[word])

    return [
        (
            word,
            corrections[word],
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections[word]),
        )
        for word, n in counts.items()
    ]


def test_matches_reference_on_dense_vocabulary_with_ties_runs_and_chains(
    frame, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = Random(1)
    words = {"".join(rng.choices("aab😀￮", k=rng.randint(0, 8))) for _ in range(4000)}
    counts = {word: 3 ** rng.randrange(12) for word in sorted(words)}
    counts |= {"z" * length: 5**length for length in range(4, 22)}
    assert_same_rows(
        group_variants(frame(COUNTS_SCHEMA, counts.items())), reference_variants(counts)
    )


def test_handles_long_words_duplicates_and_nulls(frame):
    long_word = "ab" * 50_000 + "c" * 50_000
    rows = [
        (long_word, 30),
        (long_word, 20),
        (long_word[:-1], 10),
        (f"x{long_word[1:]}", 11),
    ]
    rows += [(None, 5), ("lost", None), ("none", 0)]
    assert_same_rows(
        group_variants(
            with_conflicting_columns(
                frame(COUNTS_SCHEMA, rows), "id", "form", "prefixes", "_text"
            )
        ),
        [
            (long_word, None, long_word, 50, 2, None),
            (long_word[:-1], long_word, long_word, 10, 1, 50),
            (f"x{long_word[1:]}", None, f"x{long_word[1:]}", 11, 1, None),
        ],
    )


def test_word_counts_cover_full_document_text(frame):
    rows = [
        *make_edge_case_documents(),
        document(1, "ÉCOLE École école éCOLE×É, STRAßE straße"),
    ]
    counts = Counter(word for row in rows for word in reference_words(row[1]))
    docs = with_conflicting_columns(frame(DOCUMENTS_SCHEMA, rows), "word", "n")
    assert_same_rows(count_words(extract_words(docs), 1, 1), counts.items())
    frequent_words = [
        (word, n) for word, n in counts.items() if len(word) >= 6 and n >= 5
    ]
    assert_same_rows(count_words(extract_words(docs, 6)), frequent_words)


def test_empty_corpus_has_no_variants_and_dominance_of_one_is_rejected(frame):
    vocabulary_df = count_words(extract_words(frame(DOCUMENTS_SCHEMA, [])))
    assert group_variants(vocabulary_df).isEmpty()
    with pytest.raises(ValueError):
        group_variants(vocabulary_df, dominance=1)


def test_trie_nodes_map_one_to_one_to_prefixes_when_prefix_spans_all_partitions(frame):
    words_df = frame("word string", [(f"international{i}",) for i in range(3000)])
    word_col = F.col("word")
    nodes_df = with_trie_nodes(
        words_df, word_col, "nodes", sample_range_boundaries(words_df, word_col)
    )
    rows = collect_rows(nodes_df.withColumn("task", F.spark_partition_id()))
    pairs = {
        (text[:depth], node)
        for text, nodes, _ in rows
        for depth, node in enumerate(nodes)
    }
    assert len(pairs) == len(dict(pairs)) == len({node for _, node in pairs}) > 300
    assert (
        max(Counter(partition_id for *_, partition_id in rows).values()) < len(rows) / 3
    )
