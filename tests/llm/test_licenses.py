"""Tests that the license scan matches a brute-force reference. The notices are synthetic."""

import re
from random import Random
from re import _parser

import pytest

from macropanel.llm.license_rules import CONFIDENCE, HINT, NAME, PRIORITY, RULES, Rule
from macropanel.llm.licenses import scan_licenses
from macropanel.llm.queries import document_licenses, read_corpus
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    TEXTS_SCHEMA,
    document,
    make_edge_case_documents,
    with_conflicting_columns,
    write_table,
)
from tests.support.compare import assert_same_rows, collect_rows

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": "apache-2.0",
    "Released under the MIT License.": "mit",
    "// SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0",
    "# SPDX-License-Identifier: MIT OR Apache-2.0": "apache-2.0,mit",
    " * under the terms of the GNU Lesser General Public\n * License as published by the Free"
    " Software Foundation; either\n * version 2.1 of the License": "lgpl-2.1",
    "// SPDX-License-Identifier: Apache-2.0 OR MIT": "apache-2.0,mit",
    "/* SPDX-License-Identifier: (GPL-2.0-or-later AND Zlib) */": "gpl-2.0,zlib",
    "SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note OR MIT-0": "gpl-2.0,mit-0",
    '"Secondary License" means either the GNU General Public License, Version 2.0, the GNU Lesser'
    " General Public License, Version 2.1, the GNU Affero General Public License, Version 3.0": "",
    "this license which gives you legal permission to copy, distribute and/or modify it": "",
    "If so, use the GNU Lesser General Public License instead of this License.": "",
    "Permission is granted to copy, distribute and/or modify this document under the terms of the"
    " GNU Free Documentation License, Version 1.3": "gfdl-1.3",
    "Creative Commons Namensnennung - Nicht-kommerziell - Keine Bearbeitung 4.0": "cc-by-nc-nd",
    "Creative Commons Atribución-NoComercial-CompartirIgual 4.0": "cc-by-nc-sa",
    "Creative Commons Attribution - Pas d’Utilisation Commerciale - Partage": "cc-by-nc-sa",
    "dual licensed under the PSF License Version 2 and the Zero-Clause BSD license": "0bsd,psf-2.0",
    "the GNU Affero General Public License": "agpl",
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3.0",
    "Photo: CC BY-NC-SA 4.0. Map: CC-BY.": "cc-by,cc-by-nc-sa",
    "a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 licence": "cc-by-nc-nd",
    '<a href="https://creativecommons.org/licenses/by-sa/3.0/">': "cc-by-sa",
    "Dual licensed: GPLv2 or the new BSD licence.": "bsd-3-clause,gpl-2.0",
    "Copyright (c) 2019 Example Ltd. ALL RIGHTS RESERVED": "all-rights-reserved,copyright",
    "© Exemple. Tous droits réservés.": "all-rights-reserved",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "Licensed under the Example Community License.": "other",
    'subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file'
    " except in compliance with the License. You may obtain a copy": "mpl-1.1",
    "may not be used to endorse or promote products derived from this software without specific"
    " prior written permission.\n\n10. THIS PACKAGE IS PROVIDED": "",
    "without being bound by section 3 of the GNU GPL.\n\n2. Conveying Modified Versions.": "",
    "and/or distribute this software for any purpose with or without fee is hereby granted."
    "\n\nTHE SOFTWARE IS PROVIDED": "0bsd",
    "and/or distribute this software for any purpose with or without fee is hereby granted,"
    " provided that": "isc",
    "other materials provided with the distribution.\n\nTHIS SOFTWARE IS PROVIDED": "bsd-2-clause",
    "The author gives unlimited permission to copy and/or distribute it.": "fsful",
    "Permission is granted to use these tables for anything.": "permissive",
    "She asked for permission to use the kitchen.": "",
    "This code is not licensed under the MIT License.": "",
    "The film is not in the public domain.": "",
    "I was put on CC by mistake.": "",
    "Er kam mit Lizenz und Hund. The Apache helicopter took artistic license.": "",
}


def split_words(text: str | None) -> list[str]:
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").lower())


def generate_matching_text(nodes, rng: Random) -> str:
    """Generate a random string that matches a parsed regex."""

    def render_node(opcode: str, value) -> str:
        match opcode:
            case "LITERAL":
                return chr(value)
            case "RANGE":
                return chr(rng.randint(*value))
            case "IN":
                return generate_matching_text([rng.choice(value)], rng)
            case "BRANCH":
                return generate_matching_text(rng.choice(value[1]), rng)
            case "SUBPATTERN":
                return generate_matching_text(value[-1], rng)
            case "MAX_REPEAT" | "MIN_REPEAT":
                num_repeats = rng.randint(value[0], min(value[1], 4))
                return "".join(
                    generate_matching_text(value[2], rng) for _ in range(num_repeats)
                )
        return "" if opcode == "ASSERT_NOT" else "x"

    return "".join(render_node(str(opcode), value) for opcode, value in nodes)


def example(rule: Rule, rng: Random) -> str:
    return generate_matching_text(_parser.parse(rule.pattern), rng).replace("#", "")


def reference_scan(text: str) -> tuple[list[tuple], list[tuple]]:
    """Return matches and detections by trying every rule at every word, with the full text as context."""
    words, matches = split_words(text), []
    for pos, word in enumerate(words):
        marked_text = " ".join(["", *words[:pos], f"#{word}", *words[pos + 1 :], ""])
        for rule_id, rule in enumerate(RULES):
            if regex_match := re.search(f" ({rule.pattern}) ", marked_text):
                start = marked_text.count(" ", 0, regex_match.start())
                matches.append((start, start + len(regex_match[1].split(" ")), rule_id))

    def suppresses(other: tuple, candidate: tuple) -> bool:
        other_span = set(range(*other[:2]))
        span = set(range(*candidate[:2]))
        priority_diff = (
            PRIORITY[RULES[other[2]].kind] - PRIORITY[RULES[candidate[2]].kind]
        )
        if priority_diff:
            return priority_diff > 0 and bool(other_span & span)
        return other_span > span or other_span == span and other[2] < candidate[2]

    unsuppressed = [
        match
        for match in matches
        if not any(suppresses(other, match) for other in matches)
    ]
    return sorted(matches), sorted(
        match for match in unsuppressed if RULES[match[2]].label
    )


def run_license_scan(frame, texts, **options) -> list:
    return sorted(
        scan_licenses(frame(TEXTS_SCHEMA, enumerate(texts)), **options).collect()
    )


def test_notices_get_their_most_specific_label(frame):
    assert {
        row.text: ",".join(row.licenses) for row in run_license_scan(frame, NOTICES)
    } == NOTICES


def test_every_rule_matches_its_generated_examples(frame):
    rng = Random(1)
    cases = sorted(
        {
            (rule_id, example(rule, rng))
            for rule_id, rule in enumerate(RULES)
            for _ in range(12)
        }
    )
    assert len(set(RULES)) == len(RULES) > 250
    for (rule_id, text), row in zip(
        cases, run_license_scan(frame, [text for _, text in cases]), strict=True
    ):
        assert rule_id in [match.rule for match in row.matches], (RULES[rule_id], text)


def test_dense_overlapping_notices_match_reference_scan(frame):
    rng = Random(2)

    def generate_fragment() -> str:
        return " ".join(
            example(rng.choice(RULES), rng).split()[rng.choice([0, 0, 1]) :]
        )

    texts = [
        separator.join(generate_fragment() for _ in range(12))
        for separator in [" ", ", ", "\n# "] * 17
    ]
    for row in run_license_scan(frame, texts):
        matches, detections = reference_scan(row.text)
        assert [match[:3] for match in row.matches] == matches
        assert [match[:3] for match in row.detections] == detections
        assert row.licenses == sorted(
            {RULES[rule_id].label for *_, rule_id in detections}
        )
        assert row.score == max(
            CONFIDENCE[RULES[rule_id].kind] for *_, rule_id in detections
        )


def test_custom_rules_resolve_by_priority_then_containment_then_order(frame):
    rules = [
        Rule(NAME, "first", "#a b"),
        Rule(NAME, "second", "a #b"),
        Rule(NAME, "longer", "a b #c"),
        Rule(NAME, "beside", "#c d"),
        Rule(HINT, "weak", "#x a b"),
    ]
    actual = run_license_scan(frame, ["a b", "a b c d", "x a b"], rules=rules)
    assert [row.licenses for row in actual] == [
        ["first"],
        ["beside", "longer"],
        ["first"],
    ]
    with pytest.raises(ValueError):
        run_license_scan(frame, [], rules=[Rule(NAME, "unmarked", "a b")])


def test_preserves_edge_case_rows_and_conflicting_columns_without_shuffle_or_udfs(
    frame, capsys
):
    docs = with_conflicting_columns(
        frame(DOCUMENTS_SCHEMA, make_edge_case_documents()), "score", "matches", "words"
    )
    result = scan_licenses(docs)
    output_columns = "n_words", "matches", "detections", "licenses", "score"
    assert_same_rows(
        result.filter("score = 0").drop(*output_columns), docs.drop(*output_columns)
    )
    assert scan_licenses(frame(DOCUMENTS_SCHEMA, [])).isEmpty()
    result.explain()
    assert not re.search("Exchange|Python|InArrow", capsys.readouterr().out)


def test_query_counts_every_literal_license_name(spark, sample_dir, tmp_path):
    texts = [
        *NOTICES,
        "CC-BY " * 60_000,
        "MİT license, émit license, mit_license, cc cc by by",
    ]
    rows = [
        *make_edge_case_documents(),
        *(document(i, text) for i, text in enumerate(texts)),
    ]
    for folder in (
        sample_dir,
        write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, rows),
    ):
        expected = []
        for doc_id, text in collect_rows(
            read_corpus(spark, folder).select("doc_id", "text")
        ):
            words = split_words(text)
            labels_by_pos = {
                pos: PHRASES[phrase]
                for pos in range(len(words))
                for phrase in (" ".join(words[pos : pos + length]) for length in (2, 4))
                if phrase in PHRASES
            }
            pos_bounds = min(labels_by_pos, default=None), max(
                labels_by_pos, default=None
            )
            labels = ",".join(sorted(set(labels_by_pos.values())))
            expected.append(
                (doc_id, len(words), len(labels_by_pos), *pos_bounds, labels)
            )
        actual = collect_rows(document_licenses(spark, folder))
        assert_same_rows([row[:6] for row in actual], expected)
        for *_, base_labels, labels, score, resolved_labels in actual:
            assert labels == ",".join(
                sorted({*base_labels.split(","), *resolved_labels.split(",")} - {""})
            )
            assert (score > 0) == bool(resolved_labels)
