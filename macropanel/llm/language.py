"""Word-based language identification with backoff to progressively shorter character n-grams.

A word seen in any training language is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its known n-grams, at the longest length that has
any. A text's score is the mean over its words (Jauhiainen et al., "HeLI, a Word-Based Backoff
Method", 2016).
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.llm.documents import (
    broadcast,
    map_characters,
    slice_text_batches,
    get_texts,
    with_text_derived_columns,
)
from macropanel.operators.arrays import spans
from macropanel.operators.ranking import top_n_per_group
from macropanel.storage.scratch import stage_to_parquet

UNDETERMINED = "und"

# The model is collected to the driver and broadcast, so training fails above this many entries.
MAX_ENTRIES = 10_000_000

# Level 0 holds whole words; level n > 0 holds the character n-grams.
_WORD_LEVEL = 0

# The base must be odd to be invertible modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass
class Level:
    """Sparse feature weights for one backoff level. Entries for feature ``i`` begin at ``starts[i]``.

    Each entry holds a ``language`` that has the feature and its ``gain`` in log frequency over a
    language that lacks it. Only these differences affect the prediction, so nothing is stored for
    languages that lack the feature.
    """

    features: pd.Index
    starts: np.ndarray
    language: np.ndarray
    gain: np.ndarray


@dataclass
class LanguageModel:
    languages: list[str]
    levels: list[Level]

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and confidence (softmax of the mean word scores)."""
        labels = np.full(len(texts), UNDETERMINED, object)
        confidences = np.zeros(len(texts))
        if self.languages:
            words = _Words(texts)
            has_words = words.per_text > 0
            scores = (
                self._total_scores(words)[has_words] / words.per_text[has_words, None]
            )
            labels[has_words] = np.array(self.languages, object)[scores.argmax(axis=1)]
            confidences[has_words] = 1 / np.exp(
                scores - scores.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return labels, confidences

    def _total_scores(self, words: "_Words") -> np.ndarray:
        """Sum word scores into a ``[text, language]`` matrix. Words with no known letter score zero."""
        num_languages = len(self.languages)
        scores = np.zeros(len(words.per_text) * num_languages)
        row_offsets = np.repeat(
            np.arange(0, len(scores), num_languages), words.per_text
        )
        unscored = np.ones(len(row_offsets), bool)
        for level_idx in [_WORD_LEVEL, *range(len(self.levels) - 1, 0, -1)]:
            level, (word_idx, hashes) = self.levels[level_idx], words.features(
                level_idx, np.flatnonzero(unscored)
            )
            feature_idx = level.features.get_indexer(hashes)
            word_idx = word_idx[feature_idx >= 0]
            feature_idx = feature_idx[feature_idx >= 0]
            entry_counts = level.starts[feature_idx + 1] - level.starts[feature_idx]
            entry_idx = spans(level.starts[feature_idx], entry_counts)
            entry_word_idx = np.repeat(word_idx, entry_counts)
            gains = level.gain[entry_idx] / np.bincount(word_idx)[entry_word_idx]
            scores += np.bincount(
                row_offsets[entry_word_idx] + level.language[entry_idx],
                gains,
                len(scores),
            )
            unscored[word_idx] = False
        return scores.reshape(-1, num_languages)


def train_language_model(
    labelled_docs: DataFrame, texts_per_language: int = 1000, max_ngram_size: int = 5
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, skipping rows where either is null or the text has no letters.

    The sample for each language is the ``texts_per_language`` distinct texts with the smallest
    hashes, so it does not depend on ids, row order or duplicates. The model keeps every word and
    n-gram in the sample. Raises ``ValueError`` if that gives more than ``MAX_ENTRIES`` entries.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            for lang in batch["lang"].unique():
                words = _Words(get_texts(batch.filter(pc.equal(batch["lang"], lang))))
                for level in range(max_ngram_size + 1):
                    _, hashes = words.features(level, np.arange(len(words.starts)))
                    features, counts = np.unique(hashes, return_counts=True)
                    keys = [pa.repeat(key, len(features)) for key in (lang, level)]
                    yield pa.record_batch(
                        [*keys, features, counts], [*group_cols, "feature", "n"]
                    )

    group_cols = ["lang", "level"]
    sample = _sample_training_texts(
        labelled_docs, texts_per_language
    ).sortWithinPartitions("lang")
    partial_counts = sample.mapInArrow(
        count_features, "lang string, level bigint, feature bigint, n bigint"
    )
    counts = stage_to_parquet(
        partial_counts.groupBy(*group_cols, "feature").agg(F.sum("n").alias("n"))
    )
    if counts.count() > MAX_ENTRIES:
        raise ValueError(
            "the model is too large to broadcast; lower texts_per_language"
        )
    return _build_model(counts.toArrow().to_pandas(), max_ngram_size)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, replacing any existing columns of those names.

    The prediction uses the full ``text`` and no other column. If the text is null or has no
    letters, or the model has no languages, the result is ``und`` with score 0. Ties go to the
    language that sorts first. Duplicate rows are preserved, and no shuffle is needed.
    """
    broadcast_model = broadcast(docs, model)

    def predict(batch: pa.RecordBatch) -> list[pa.Array]:
        labels, scores = broadcast_model.value.predict(get_texts(batch))
        return [pa.array(labels, pa.string()), pa.array(scores)]

    return with_text_derived_columns(
        docs, {"lang_pred": "string", "score": "double"}, predict
    )


def _sample_training_texts(
    labelled_docs: DataFrame, texts_per_language: int
) -> DataFrame:
    valid_docs = labelled_docs.where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    hashed_docs = valid_docs.select("lang", "text", F.xxhash64("text").alias("draw"))
    hashes = stage_to_parquet(hashed_docs.drop("text").distinct())
    # Hashes are uniform, so this prefilter keeps about twice the sample size, however common the language.
    expected_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
    hashes_with_counts = hashes.join(
        stage_to_parquet(hashes.groupBy("lang").count()), "lang"
    )
    candidates = hashes_with_counts.where(expected_rank <= 2 * texts_per_language + 50)
    smallest_hashes = top_n_per_group(
        candidates, ["lang"], ["draw"], texts_per_language
    )
    cutoffs = stage_to_parquet(
        smallest_hashes.groupBy("lang").agg(F.max("draw").alias("limit"))
    )
    return (
        hashed_docs.join(cutoffs, "lang")
        .where("draw <= limit")
        .select("lang", "text")
        .distinct()
    )


def _build_model(counts: pd.DataFrame, max_ngram_size: int) -> LanguageModel:
    counts["language"], languages = pd.factorize(counts["lang"], sort=True)
    counts["total"] = counts.groupby(["language", "level"])["n"].transform("sum")
    levels = []
    for level_idx in range(max_ngram_size + 1):
        level_counts = counts[counts["level"] == level_idx].sort_values(
            ["feature", "language"]
        )
        features, starts = np.unique(level_counts["feature"], return_index=True)
        frequency = (level_counts["n"] / level_counts["total"]).to_numpy(np.float32)
        # Smoothing: a feature unseen in a language gets a tenth of the lowest frequency in any language.
        gain = np.log(10 * frequency / frequency.min(initial=1))
        language_ids = level_counts["language"].to_numpy(np.int32)
        levels.append(
            Level(
                pd.Index(features), np.r_[starts, len(level_counts)], language_ids, gain
            )
        )
    return LanguageModel(list(languages), levels)


class _Words:
    """A batch of texts tokenised into lower-cased runs of letters and their combining marks."""

    def __init__(self, texts: list[str]):
        codes = map_characters(f" {' '.join(texts)} ", _letter_code, np.uint32)
        boundaries = np.flatnonzero(np.diff(codes != 0)) + 1
        starts, ends = boundaries[::2], boundaries[1::2]
        has_letter = np.bitwise_or.reduceat(codes, starts) & 1 == 1
        self.starts = starts[has_letter]
        self.ends = ends[has_letter]
        text_ends = np.cumsum([len(text) + 1 for text in texts])
        self.per_text = np.diff(np.searchsorted(self.starts, text_ends), prepend=0)
        # Prefix sums of a polynomial hash give the hash of any substring in constant time.
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes + 1) * _powers(_HASH_BASE, len(codes)), out=self._sums[1:])
        self._unshift = _powers(pow(_HASH_BASE, -1, 2**64), len(codes))

    def features(
        self, level: int, word_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and hash of each feature of the words in ``word_idx``.

        For n-grams of two or more characters, the word is padded with a space on either side.
        """
        starts = self.starts[word_idx]
        ends = self.ends[word_idx]
        if level != _WORD_LEVEL:
            padding = int(level > 1)
            ngram_counts = np.maximum(ends - starts + 2 * padding - level + 1, 0)
            word_idx = np.repeat(word_idx, ngram_counts)
            starts = spans(starts - padding, ngram_counts)
            ends = starts + level
        hashes = (self._sums[ends] - self._sums[starts]) * self._unshift[starts]
        return word_idx, hashes.view(np.int64)


def _letter_code(character: str) -> int:
    """Return an odd code for a letter, an even code for a combining mark, and zero otherwise."""
    category = unicodedata.category(character)[0]
    return 2 * ord(character.lower()[0]) + (category == "L") if category in "LM" else 0


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))
