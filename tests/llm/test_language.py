"""Tests for language identification: held-out accuracy and n-gram backoff order."""

import math
import re
from collections import Counter
from statistics import fmean
from zlib import crc32

import pytest

from macropanel.llm.language import identify_language, train_language_model
from macropanel.llm.queries import language_predictions, read_corpus
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    document,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_table,
)
from tests.support.compare import collect_rows

LABELLED_SCHEMA = "text string, lang string"


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    predictions = language_predictions(spark, sample_dir)
    rows = predictions.join(
        read_corpus(spark, sample_dir).drop("text"), "doc_id"
    ).collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows)
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 200


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    labels = ["secret" if crc32(b"%d" % i) % 4 == 2 else "aa" for i in range(20)]
    rows = [document(i, generate_text(i, 20), label) for i, label in enumerate(labels)]
    predictions = language_predictions(
        spark, write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, rows)
    )
    assert "secret" in labels
    assert {row.lang_pred for row in predictions.collect()} == {"aa"}


def test_backoff_prefers_known_words_then_longer_ngrams(frame):
    texts = [
        ("abab " + "xyzzy " * 50, "one"),
        ("ababa babab " * 50 + "qyxq " * 200, "two"),
    ]
    model = train_language_model(frame(LABELLED_SCHEMA, texts))
    languages, scores = model.predict(
        ["ABAB!", "ababab", "xyzzyxq", "kqk", "漢", "́ 7", ""]
    )
    assert list(languages) == ["one", "two", "one", "two", "one", "und", "und"]
    assert list(scores[-3:]) == [0.5, 0, 0]
    # "abab" has frequency 1/51, smoothed to a tenth of that in the language where it is unseen.
    assert scores[0] == pytest.approx(10 / 11)


def test_preserves_edge_case_rows_and_input_columns(frame):
    rows = [
        document(i, generate_text(i, 50, lang), lang)
        for i in range(5)
        for lang in SYLLABLES
    ]
    docs = with_conflicting_columns(
        frame(DOCUMENTS_SCHEMA, rows + make_edge_case_documents()),
        "score",
        "draw",
        "limit",
    )
    predictions = identify_language(docs, train_language_model(docs))
    assert predictions.columns == [*docs.drop("score").columns, "lang_pred", "score"]
    actual = collect_rows(predictions.select("doc_id", "text", "lang_pred", "score"))
    assert len(actual) == docs.count()
    for doc_id, text, lang, score in actual:
        assert (
            (lang == "und") == (score == 0) == (not any(map(str.isalpha, text or "")))
        )
        assert lang == "aa" or doc_id not in (904, 905, 906, 907)


def test_training_sample_is_bounded_and_independent_of_order_and_duplicates(frame):
    rows = [(generate_text(i, 40, lang), lang) for i in range(30) for lang in SYLLABLES]
    first_model, second_model = (
        train_language_model(
            frame(LABELLED_SCHEMA, training_rows), texts_per_language=5
        )
        for training_rows in (rows, rows[::-1] + rows[:40])
    )
    assert 0 < len(first_model.levels[0].gain) <= 3 * 5 * 40
    assert all(
        (a.gain == b.gain).all()
        for a, b in zip(first_model.levels, second_model.levels)
    )


def test_vocabulary_includes_every_sampled_word(frame):
    words = ["".join(chr(97 + int(digit)) for digit in str(i)) for i in range(50_000)]
    model = train_language_model(frame(LABELLED_SCHEMA, [(" ".join(words), "aa")]))
    assert len(model.levels[0].features) == len(words)


def test_scores_match_reference_backoff(frame):
    def extract_features(text: str, level: int) -> list[str]:
        words = [
            f" {word} " if level > 1 else word
            for word in re.findall(r"\w+", text.lower())
        ]
        ngrams = [
            word[pos : pos + level]
            for word in words
            for pos in range(len(word) - level + 1)
        ]
        return ngrams if level else words

    training_texts = {lang: generate_text(1, 150, lang) for lang in SYLLABLES}
    log_probs = []
    for level in range(6):
        counts = {
            lang: Counter(extract_features(text, level))
            for lang, text in training_texts.items()
        }
        log_probs.append(
            {
                (f, lang): math.log(c[f] / c.total())
                for lang, c in counts.items()
                for f in c
            }
        )

    def score_word(word: str, lang: str) -> float:
        for level in (0, 5, 4, 3, 2, 1):
            table, unseen_log_prob = log_probs[level], min(
                log_probs[level].values()
            ) - math.log(10)
            known_features = [
                f
                for f in extract_features(word, level)
                if any((f, label) in table for label in training_texts)
            ]
            if known_features:
                return fmean(
                    table.get((feature, lang), unseen_log_prob)
                    for feature in known_features
                )
        return 0

    texts = [
        f"{generate_text(i, i % 4)} {generate_text(i, 2, 'bb')} Zyq {'да' * (i % 3)}"
        for i in range(30)
    ]
    model = train_language_model(
        frame(LABELLED_SCHEMA, zip(training_texts.values(), training_texts))
    )
    for text, predicted_lang, score in zip(texts, *model.predict(texts)):
        words = extract_features(text, 0)
        likelihoods = {
            lang: math.exp(fmean(score_word(word, lang) for word in words))
            for lang in training_texts
        }
        assert predicted_lang == max(likelihoods, key=likelihoods.get)
        assert score == pytest.approx(
            likelihoods[predicted_lang] / sum(likelihoods.values()), rel=1e-4
        )


def test_empty_training_set_predicts_undetermined(frame):
    model = train_language_model(frame(LABELLED_SCHEMA, []))
    assert identify_language(frame(LABELLED_SCHEMA, []), model).count() == 0
    assert identify_language(frame(LABELLED_SCHEMA, [("a", None)]), model).first()[
        2:
    ] == ("und", 0)
