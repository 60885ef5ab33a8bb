"""Removal of boilerplate lines that recur across documents, including lines with variable fields.

Lines are parsed like log messages (He et al., "Drain", 2017): a fixed-depth tree routes each line
to a leaf by its token count and leading tokens. Within a leaf, lines that share a rare token at
one position form a template by majority vote on the other positions; positions without a majority
token become wildcards. Every step is an aggregation over 64-bit hash keys, so no task has to hold
an entire leaf in memory, even when leaf sizes are skewed.
"""

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from macropanel.functions.columns import optimization_barrier, let
from macropanel.llm.documents import (
    KEY_TYPE,
    document_key,
    get_encoded_texts,
    with_document_key,
    slice_text_batches,
)
from macropanel.operators.arrays import to_list_array
from macropanel.operators.lookups import lookup
from macropanel.storage.scratch import stage_to_parquet

_DIGITS = b"0123456789"
_DIGIT_PATTERN = re.compile(rb"[0-9]")
_LETTER_PATTERN = re.compile(r"[^\W\d_]")


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = 5,
    keep_first: bool = False,
    leading_tokens: int = 2,
    similarity: float = 0.6,
    min_tokens: int = 3,
    min_documents_if_short: int = 10,
    positions: int = 12,
    min_variants: int = 3,
) -> DataFrame:
    """Remove from ``text`` every line whose template occurs in at least ``min_documents`` documents.

    Adds or replaces ``n_lines`` and ``dropped_lines`` (0-based line numbers) and preserves other
    columns. Lines are split on line feeds and tokens on whitespace. Tokens containing a digit are
    masked, and each masked line is itself a template. With ``keep_first``, a template is retained
    in the document with the smallest id, so that duplicate documents do not all lose their text.

    The tokens after the leading tokens are split into at most ``positions`` positions; longer lines
    have several tokens per position. Each token at a position anchors an additional template, made
    up of that token and the tokens that are at least as frequent in the leaf and occur in a
    majority of the distinct lines containing the anchor. A line containing the anchor matches if it
    agrees on at least a ``similarity`` fraction of its positions and, excluding the leading tokens,
    agrees on more positions than it differs on. A template must match at least ``min_variants``
    distinct lines and a majority of those containing the anchor, which rules out common words that
    co-occur by chance. Each differing position beyond two raises a line's document threshold by
    half of ``min_documents``.

    Lines with fewer than ``min_tokens`` tokens, such as "Read more" or any line in a script without
    spaces, are never generalized. They are often identical by chance, so their threshold is
    ``min_documents_if_short``, and those without a letter, such as closing braces, are always kept.
    The same threshold applies when masking leaves too few tokens, as in "Order ID: 839201".

    Texts and lines are never truncated. Null or empty text is unchanged, text that loses all its
    lines becomes empty, and empty input returns no rows. Duplicate rows count as one document and
    get the same result. Rows with a null id are distinguished by their text. A tied vote produces a
    wildcard, so the result does not depend on row order or partitioning.
    """
    lines_df = stage_to_parquet(
        _parse_lines(docs, leading_tokens, min_tokens, positions)
    )
    templates_df = stage_to_parquet(
        _mine_templates(lines_df.filter("NOT short"), similarity, min_variants)
    )
    location_cols = ["document", "line_no"]
    exact_threshold = F.when(F.col("short"), min_documents_if_short).otherwise(
        min_documents
    )
    wildcard_threshold = min_documents * F.greatest(F.col("wildcards") / 2, F.lit(1))
    matched_df = lookup(lines_df, templates_df, ["line"], "inner")
    occurrences_df = stage_to_parquet(
        matched_df.select(
            *location_cols, "template", wildcard_threshold.alias("needed")
        )
    ).union(lines_df.select(*location_cols, "line", exact_threshold))
    docs_by_template = (
        occurrences_df.select("template", "document").distinct().groupBy("template")
    )
    doc_counts_df = docs_by_template.agg(
        F.count("*").alias("documents"), F.min("document").alias("first")
    )
    recurring_df = doc_counts_df.filter(
        F.col("documents") >= min(min_documents, min_documents_if_short)
    )
    boilerplate_df = lookup(
        occurrences_df, stage_to_parquet(recurring_df), ["template"], "inner"
    ).filter("documents >= needed")
    if keep_first:
        boilerplate_df = boilerplate_df.filter("document != first")
    dropped_lines_df = boilerplate_df.groupBy("document").agg(
        F.sort_array(F.collect_set("line_no")).alias("dropped")
    )
    return _remove_lines(
        with_document_key(docs.drop("n_lines", "dropped_lines")),
        stage_to_parquet(dropped_lines_df),
    )


def _parse_lines(
    docs: DataFrame, leading_tokens: int, min_tokens: int, positions: int
) -> DataFrame:
    """Return a row per line, with hashes of its leaf, its content and each unmasked position."""

    def extract_features(tokens: list[bytes]) -> tuple:
        leaf, chunks = (
            _hash_tokens(b"%d" % len(tokens), *tokens[:leading_tokens]),
            tokens[leading_tokens:],
        )
        if (chunk_size := -(-len(chunks) // positions)) > 1:
            chunks = [
                b" ".join(chunks[i : i + chunk_size])
                for i in range(0, len(chunks), chunk_size)
            ]
        keys = [
            xxh64_intdigest(chunk, seed)
            for seed, chunk in enumerate(chunks, leaf)
            if chunk.strip()
        ]
        return (
            _count_fixed_tokens(tokens) < min_tokens,
            leaf,
            _hash_tokens(*tokens),
            leading_tokens + len(chunks),
            keys,
        )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            records = [
                (row_index, line_no, *extract_features(tokens))
                for row_index, text in enumerate(get_encoded_texts(batch))
                for line_no, tokens in _iter_masked_lines(text, min_tokens)
            ]
            if records:
                row_indices, *columns, keys = zip(*records)
                flat_keys = np.fromiter(chain.from_iterable(keys), np.uint64).view(
                    np.int64
                )
                columns = [
                    *map(pa.array, columns),
                    to_list_array(flat_keys, list(map(len, keys))),
                ]
                yield pa.record_batch(
                    [batch["document"].take(pa.array(row_indices)), *columns],
                    column_names,
                )

    column_names = ["document", "line_no", "short", "leaf", "line", "width", "keys"]
    column_types = [KEY_TYPE, "long", "boolean", "long", "long", "long", "array<long>"]
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in zip(column_names, column_types)
    )
    return docs.select(document_key(), "text").mapInArrow(parse_batches, schema)


def _iter_masked_lines(
    text: bytes, min_tokens: int
) -> Iterator[tuple[int, list[bytes]]]:
    """Yield each line's number and tokens. Masked tokens are empty; numeric lines stay unmasked.

    If masking leaves a letter but too few fixed tokens, the line is yielded both masked and unmasked.
    """
    has_digit = any(digit in text for digit in _DIGITS)
    for line_no, line in enumerate(text.split(b"\n")):
        tokens = line.split()
        if has_digit and _DIGIT_PATTERN.search(line):
            masked = [
                b"" if _DIGIT_PATTERN.search(token) else token for token in tokens
            ]
            if _count_fixed_tokens(masked) >= min_tokens:
                tokens = masked
            elif len(tokens) >= min_tokens and _has_letter(b" ".join(masked)):
                yield line_no, masked
        if tokens and (len(tokens) >= min_tokens or _has_letter(line)):
            yield line_no, tokens


def _count_fixed_tokens(tokens: list[bytes]) -> int:
    return len(tokens) - tokens.count(b"")


def _has_letter(text: bytes) -> bool:
    return bool(_LETTER_PATTERN.search(text.decode(errors="ignore")))


def _hash_tokens(*tokens: bytes) -> int:
    return xxh64_intdigest(b" ".join(tokens)) - 2**63


def _mine_templates(
    lines_df: DataFrame, similarity: float, min_variants: int
) -> DataFrame:
    """Return ``(line, template, wildcards)`` for each template a distinct line shares with others."""
    leaf_sizes_df = lines_df.groupBy("leaf").agg(F.count_distinct("line").alias("size"))
    eligible_leaves_df = stage_to_parquet(
        leaf_sizes_df.filter(F.col("size") >= min_variants)
    )
    variants_df = (
        lines_df.join(eligible_leaves_df, "leaf", "left_semi")
        .select("line", "width", "keys")
        .distinct()
    )
    line_keys_df = stage_to_parquet(variants_df).selectExpr(
        "line", "width", "size(keys) AS own", "explode(keys) AS key"
    )
    key_counts_df = line_keys_df.groupBy("key").agg(F.count("*").alias("holders"))
    frequent_keys_df = lookup(
        line_keys_df,
        stage_to_parquet(key_counts_df.filter(F.col("holders") >= min_variants)),
        ["key"],
        "inner",
    )

    def filter_by_similarity(df: DataFrame, matching_keys: Column) -> DataFrame:
        wildcards = F.col("wildcards")
        width = F.col("width")
        return df.withColumn("wildcards", F.col("own") - F.size(matching_keys)).filter(
            (F.col("own") - wildcards > F.greatest(wildcards, F.lit(1)))
            & (width - wildcards >= similarity * width - 1e-9)
        )

    # Anchor each line only on its rarest keys, which leave enough more frequent keys for a match.
    cumulative_keys = F.collect_list("key").over(
        Window.partitionBy("line").orderBy(F.desc("holders"))
    )
    anchored_df = frequent_keys_df.withColumn(
        "keys", cumulative_keys
    ).withColumnRenamed("key", "anchor")
    eligible_lines_df = stage_to_parquet(
        filter_by_similarity(anchored_df, F.col("keys"))
    )
    majority_keys_df = (
        eligible_lines_df.select("anchor", "holders", F.explode("keys").alias("key"))
        .groupBy("anchor", "holders", "key")
        .count()
        .filter("2 * count > holders")
        .groupBy("anchor")
        .agg(F.collect_list("key").alias("fixed"), F.bit_xor("key").alias("template"))
    )
    joined_df = lookup(
        eligible_lines_df,
        majority_keys_df.filter("size(fixed) > 1"),
        ["anchor"],
        "inner",
    )
    matched_df = filter_by_similarity(joined_df, F.array_intersect("keys", "fixed"))
    candidates_df = stage_to_parquet(
        matched_df.select("line", "template", "wildcards", "holders").distinct()
    )
    has_min_support = (F.count("*") >= min_variants) & (
        2 * F.count("*") > F.min("holders")
    )
    accepted_df = (
        candidates_df.groupBy("template")
        .agg(has_min_support.alias("accepted"))
        .filter("accepted")
    )
    return lookup(candidates_df, accepted_df, ["template"], "left_semi").drop("holders")


def _remove_lines(docs: DataFrame, dropped_lines_df: DataFrame) -> DataFrame:
    text = F.col("row.text")
    dropped = F.col("dropped")

    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0).cast("bigint"), F.size(lines) - 1), dropped
        )
        cleaned_text = F.array_join(
            F.transform(retained_indices, lambda i: lines[i]), "\n"
        )
        return F.struct(
            F.when(dropped.isNotNull(), cleaned_text).otherwise(text).alias("text"),
            F.when(text != "", F.size(lines)).otherwise(0).alias("n_lines"),
        )

    updated_fields = optimization_barrier(let(F.split(text, "\n"), rebuild_text))
    return (
        docs.join(dropped_lines_df, "document", "left")
        .withColumn("new", updated_fields)
        .withColumn("row", F.col("row").withField("text", F.col("new.text")))
        .select(
            "row.*",
            "new.n_lines",
            F.coalesce(dropped, F.array()).alias("dropped_lines"),
        )
    )
