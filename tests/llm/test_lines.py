"""Tests that line deduplication drops recurring templates and preserves prose."""

import re
from collections import Counter, defaultdict
from random import Random
from string import ascii_lowercase

import pytest

from macropanel.llm.lines import drop_recurring_lines
from macropanel.llm.queries import deduplicated_lines, read_corpus
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    TEXTS_SCHEMA,
    document,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, collect_rows


def clean_texts(frame, texts: list[str], **options) -> list[str]:
    result = drop_recurring_lines(
        frame(TEXTS_SCHEMA, enumerate(texts)).repartition(3), **options
    )
    return [text for _, text in sorted(collect_rows(result.select("doc_id", "text")))]


def test_drops_templates_with_variable_fields_and_keeps_other_lines(frame):
    def make_lines(i: int) -> list[tuple[str, bool]]:
        return [
            (generate_text(i, 30), True),
            ("Accept all  cookies now\r" if i % 2 else "Accept all cookies now", False),
            (
                f"Posted by {generate_text(i, 1)} in the {generate_text(-i - 50, 1)} forum",
                False,
            ),
            ("", True),
            (f"2021-03-0{i} page {i} was last changed", False),
            ("Yes.", True),
            (f"It was {generate_text(i + 100, 6)}", True),
            (f"{i} {i + 1} {i + 2} {i * 7}", True),
            *[("only four documents say this", True)] * (3 if i < 4 else 0),
        ]

    texts = ["\n".join(line for line, _ in make_lines(i)) for i in range(6)]
    expected = [
        "\n".join(line for line, should_keep in make_lines(i) if should_keep)
        for i in range(6)
    ]
    assert clean_texts(frame, texts) == expected


def test_drops_short_lines_only_when_exactly_duplicated_in_many_documents(frame):
    def make_retained_lines(i: int) -> list[str]:
        return [generate_text(i, 20), f"Chapter {i}", "}", "", *["Yes."] * (i > 0)]

    texts = [
        "\n".join(["Read more", *make_retained_lines(i), "版权所有，禁止转载。"])
        for i in range(10)
    ]
    assert clean_texts(frame, texts) == [
        "\n".join(make_retained_lines(i)) for i in range(10)
    ]


def test_drops_short_templates_with_variable_field_at_stricter_threshold(frame):
    # These dates and order numbers are synthetic.
    def make_lines(i: int) -> list[tuple[str, bool]]:
        return [
            (f"Posted on 2021-03-04T10:22:3{i}", False),
            (f"Order ID: 83920{i}", False),
            (f"{i} + {i} = {2 * i}", True),
            *[(f"Only nine {i}", True)] * (i < 9),
            *[("Copyright 2021 Example", False)] * (i < 5),
        ]

    texts = ["\n".join(line for line, _ in make_lines(i)) for i in range(10)]
    expected = [
        "\n".join(line for line, should_keep in make_lines(i) if should_keep)
        for i in range(10)
    ]
    assert clean_texts(frame, texts) == expected


def test_detects_rare_template_alongside_frequent_template(frame):
    frequent = [f"Sent from my {generate_text(i, 1)}{'x' * i} phone" for i in range(60)]
    unrelated = [f"Sent from {generate_text(i, 3)}" for i in range(100, 160)]
    rare = [f"Sent from {generate_text(i, 1)} with love" for i in range(200, 205)]
    assert (
        clean_texts(frame, frequent + rare + unrelated, similarity=0.8)
        == [""] * 65 + unrelated
    )


@pytest.mark.parametrize("others", [300, 20_000])
def test_detects_template_with_wildcards_at_both_ends_in_large_leaf(frame, others):
    # These forum lines are synthetic.
    rare = [
        f"Posted by {generate_text(i, 1)} in the forum {generate_text(i + 50, 1)}"
        for i in range(5)
    ]
    unrelated = [f"Posted by {generate_text(i, 5)}" for i in range(100, 100 + others)]
    assert clean_texts(frame, rare + unrelated) == [""] * 5 + unrelated


def test_keeps_unrelated_lines_in_large_leaf(frame):
    rng = Random(1)
    unique_words = ["".join(rng.choices(ascii_lowercase, k=10)) for _ in range(450_000)]
    common_words = rng.choices(unique_words[:20], k=30_000)
    lines = [
        " ".join([prefix, *words[pos : pos + 3]])
        for prefix, words in {"It was": unique_words, "He had": common_words}.items()
        for pos in range(0, len(words), 3)
    ]
    texts = list(dict.fromkeys(lines))
    assert clean_texts(frame, texts) == texts


def test_keeps_sentences_that_only_share_a_prefix(frame):
    endings = [
        "dark night",
        "good idea",
        "long way",
        "close call",
        "fine day",
        "real shame",
    ]
    texts = [f"It was a {ending}" for ending in endings]
    assert clean_texts(frame, texts) == texts


def reference_clean_lines(
    lines: list[str], min_documents: int, keep_first: bool
) -> list[str]:
    """Deduplicate on string tokens, assuming single-line documents with enough unmasked tokens."""
    masked_lines = [
        tuple("" if re.search(r"\d", word) else word for word in line.split())
        for line in lines
    ]
    line_keys = {}
    for tokens in set(masked_lines):
        step = -(-(len(tokens) - 2) // 12)
        chunks = [
            (len(tokens), tokens[:2], pos, tokens[pos : pos + step])
            for pos in range(2, len(tokens), step)
        ]
        line_keys[tokens] = [chunk for chunk in chunks if any(chunk[-1])], 2 + len(
            chunks
        )
    key_counts = Counter(key for keys, _ in line_keys.values() for key in keys)
    clusters = defaultdict(dict)

    def matches_template(tokens: tuple, fixed_keys: set) -> bool:
        keys, width = line_keys[tokens]
        num_wildcards = len({*keys} - fixed_keys)
        return (
            len(keys) - num_wildcards > max(num_wildcards, 1)
            and 5 * num_wildcards <= 2 * width
        )

    for anchor, count in key_counts.items():
        frequent_keys = {key for key in key_counts if key_counts[key] >= count >= 3}
        candidates = [
            tokens
            for tokens in line_keys
            if anchor in line_keys[tokens][0]
            and matches_template(tokens, frequent_keys)
        ]
        support = Counter(
            key
            for tokens in candidates
            for key in line_keys[tokens][0]
            if key in frequent_keys
        )
        fixed_keys = frozenset(key for key in support if 2 * support[key] > count)
        for tokens in candidates:
            if matches_template(tokens, fixed_keys):
                clusters[fixed_keys][tokens] = len({*line_keys[tokens][0]} - fixed_keys)
    templates = [{tokens: 0} for tokens in line_keys] + [
        variants
        for fixed_keys, variants in clusters.items()
        if len(variants) >= 3
        and 2 * len(variants) > min(map(key_counts.get, fixed_keys))
    ]
    result = list(lines)
    for variants in templates:
        doc_ids = [
            doc_id for doc_id, tokens in enumerate(masked_lines) if tokens in variants
        ]
        for doc_id in doc_ids[keep_first:]:
            if 2 * len(doc_ids) >= min_documents * max(
                variants[masked_lines[doc_id]], 2
            ):
                result[doc_id] = ""
    return result


@pytest.mark.parametrize("min_documents, keep_first", [(3, True), (5, False)])
def test_overlapping_templates_match_reference(
    frame, configure, min_documents, keep_first
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = Random(min_documents)
    words = generate_text(1, 60).split()
    patterns = [
        rng.choices(words, k=rng.choice([3, 4, 6, 12, 13, 70])) for _ in range(120)
    ]

    def generate_variant(pattern: list[str]) -> str:
        positions = rng.sample([0, 0, 0, 1, len(pattern) // 2, -2], rng.randint(0, 4))
        tokens = list(pattern)
        for pos in positions:
            tokens[pos] = rng.choice([*words, *"1234"])
        return " ".join(["So it", *tokens])

    texts = [generate_variant(rng.choice(patterns)) for _ in range(700)]
    expected = reference_clean_lines(texts, min_documents, keep_first)
    assert 100 < expected.count("") < 600
    assert (
        clean_texts(frame, texts, min_documents=min_documents, keep_first=keep_first)
        == expected
    )


def test_keep_first_preserves_lines_in_first_document(frame):
    text = f"{generate_text(1, 20)}\n{generate_text(2, 20)}"
    assert clean_texts(frame, [text] * 6, keep_first=True) == [text] + [""] * 5


def test_preserves_edge_case_rows_and_counts_duplicate_rows_once(frame):
    rows = make_edge_case_documents() + [document(1, "one row stored many times")] * 9
    docs = with_conflicting_columns(
        frame(DOCUMENTS_SCHEMA, rows), "lines", "dropped", "document", "n_lines"
    )
    result = drop_recurring_lines(docs)
    assert_same_rows(result.drop("n_lines", "dropped_lines"), docs.drop("n_lines"))
    assert drop_recurring_lines(frame(DOCUMENTS_SCHEMA, [])).count() == 0


def test_query_drops_frequent_exact_duplicates_with_few_false_positives(
    spark, sample_dir
):
    texts = dict(collect_rows(read_corpus(spark, sample_dir).select("doc_id", "text")))
    doc_frequency = Counter(
        line for text in texts.values() for line in set(text.split("\n"))
    )
    dropped_lines, retained_lines = set(), set()
    for doc_id, text, num_lines, dropped_indices in collect_rows(
        deduplicated_lines(spark, sample_dir)
    ):
        lines = texts[doc_id].split("\n")
        assert num_lines == len(lines)
        assert text == "\n".join(
            line for i, line in enumerate(lines) if i not in dropped_indices
        )
        dropped_lines.update(lines[i] for i in dropped_indices)
        retained_lines.update(text.split("\n"))
    assert dropped_lines
    assert not any(
        doc_frequency[line] >= 5 and len(line.split()) >= 3 for line in retained_lines
    )
    assert sum(doc_frequency[line] < 5 for line in dropped_lines) < 0.02 * len(
        doc_frequency
    )
