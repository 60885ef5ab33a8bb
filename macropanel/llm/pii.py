"""PII detection and masking using validated regex patterns and a trained tagger for the rest."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.llm.documents import (
    slice_text_batches,
    get_texts,
    with_text_derived_columns,
)
from macropanel.llm.pii_labels import SPANS_ARROW_TYPE
from macropanel.llm.pii_patterns import KINDS, SPANS_TYPE, Span, base_spans
from macropanel.llm.tagger import Tagger, fit, encode_symbols, init_tagger

# Tags are stored in one signed byte.
MAX_KINDS = 127


class SpanTagger(NamedTuple):
    """A trained network and its PII kinds. Tag ``n`` maps to ``kinds[n - 1]``; 0 means no PII."""

    kinds: list[str]
    network: Tagger


def train_tagger(
    labelled_df: DataFrame,
    max_windows: int = 16_000,
    window_size: int = 80,
    hidden_size: int = 8,
    steps: int = 1200,
) -> SpanTagger | None:
    """Train a tagger on ``text`` and its ``(kind, start, end)`` ``spans``.

    The PII kinds are inferred from the labels. Texts are split into windows on the executors, and
    the ``max_windows`` distinct windows with the lowest hashes are collected for training. This
    bounds driver memory and makes the result independent of row order. Spans that are null or have
    a null field are ignored. Returns None if there are no spans.
    """
    kinds_df = (
        labelled_df.select(F.explode("spans.kind"))
        .dropna()
        .distinct()
        .limit(MAX_KINDS + 1)
    )
    kinds = sorted(kind for (kind,) in kinds_df.collect())
    if len(kinds) > MAX_KINDS:
        raise ValueError(f"the labels name more than {MAX_KINDS} kinds")

    def split_into_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            rows = zip(get_texts(batch), batch["spans"].to_pylist())
            encoded = [
                window
                for row in rows
                for window in _encode_windows(*row, kinds, window_size)
            ]
            yield pa.record_batch({"example": pa.array(encoded, pa.binary())})

    windows_df = (
        labelled_df.select("text", "spans")
        .mapInArrow(split_into_windows, "example binary")
        .distinct()
    )
    sample = (
        windows_df.orderBy(F.xxhash64("example"), "example")
        .limit(max_windows)
        .collect()
    )
    if not sample or not kinds:
        return None
    examples = np.frombuffer(b"".join(row[0] for row in sample), np.uint8).reshape(
        -1, 2, window_size
    )
    network = init_tagger(len(kinds) + 1, hidden_size, hidden_size)
    return SpanTagger(kinds, fit(network, examples[:, 0], examples[:, 1], steps))


def detect_pii(docs_df: DataFrame, tagger: SpanTagger | None) -> DataFrame:
    """Add ``base_spans``, ``spans`` and ``masked_text``, overwriting any existing such columns.

    ``base_spans`` holds the validated regex matches. ``spans`` adds the tagger predictions that do
    not overlap them. Both use code point offsets and are sorted by kind (regex kinds first), then
    by start. ``masked_text`` replaces each span with ``<kind>``.

    Texts are never truncated, and each row is processed independently, without a shuffle. Null or
    empty texts have no spans and are returned unchanged. Duplicate rows are preserved, and empty
    input produces empty output.
    """

    def detect_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = get_texts(batch)
        regex_spans = [base_spans(text) for text in texts]
        spans = [
            _merge_spans(*pair)
            for pair in zip(regex_spans, _predict_spans(texts, tagger))
        ]
        masked = pa.array(
            map(_mask_spans, batch["text"].to_pylist(), spans), pa.string()
        )
        return [
            pa.array(regex_spans, SPANS_ARROW_TYPE),
            pa.array(spans, SPANS_ARROW_TYPE),
            masked,
        ]

    column_types = {
        "base_spans": SPANS_TYPE,
        "spans": SPANS_TYPE,
        "masked_text": "string",
    }
    return with_text_derived_columns(docs_df, column_types, detect_batch)


def _encode_windows(
    text: str, spans: list[dict] | None, kinds: list[str], window_size: int
) -> list[bytes]:
    """Split a labelled text into zero-padded windows, each encoded as symbols followed by tags."""
    encoded = np.zeros((2, -(-len(text) // window_size) * window_size), np.uint8)
    symbols, tags = encoded[:, : len(text)]
    symbols[:] = encode_symbols(text)
    for span in filter(None, spans or []):
        if None not in span.values():
            tags[span["start"] : span["end"]] = kinds.index(span["kind"]) + 1
    return [
        encoded[:, start : start + window_size].tobytes()
        for start in range(0, len(text), window_size)
    ]


def _predict_spans(texts: list[str], tagger: SpanTagger | None) -> list[list[Span]]:
    predictions = [[] for _ in texts]
    if tagger is not None:
        tags = tagger.network.tag(texts)
        offsets = np.cumsum([0, *map(len, texts)])
        boundaries = np.union1d(np.flatnonzero(np.diff(tags)) + 1, offsets)
        is_pii = tags[boundaries[:-1]] > 0
        for start, end in zip(boundaries[:-1][is_pii], boundaries[1:][is_pii]):
            i = np.searchsorted(offsets, start, "right") - 1
            predictions[i].append(
                (tagger.kinds[tags[start] - 1], start - offsets[i], end - offsets[i])
            )
    return predictions


def _merge_spans(regex_spans: list[Span], tagger_spans: list[Span]) -> list[Span]:
    covered = bytearray(max((end for _, _, end in regex_spans), default=0))
    for _, start, end in regex_spans:
        covered[start:end] = b"\1" * (end - start)
    new_spans = [
        (kind, start, end)
        for kind, start, end in tagger_spans
        if not any(covered[start:end])
    ]
    return sorted(
        regex_spans + new_spans,
        key=lambda span: ([*KINDS, span[0]].index(span[0]), span),
    )


def _mask_spans(text: str | None, spans: list[Span]) -> str | None:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if spans else text
