"""Block-level sampling of sources to match target mixture weights.

The words of each source are concatenated and split into fixed-size blocks. Each output shard
samples how many blocks it takes from each source. A source's n-th draw overall is mapped to a block
number by a pseudorandom permutation, reseeded every epoch, and then joined to that block. As a
result, no block repeats until every block of its source has been used.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.columns import let, long_array_literal
from macropanel.llm.documents import WHITESPACE_PATTERN, WORD_PATTERN, document_key
from macropanel.operators.arrays import get_shuffle_partitions, spans
from macropanel.operators.lookups import lookup
from macropanel.operators.ranking import top_n_per_group, with_preceding_sum
from macropanel.operators.upsert import union_by_name
from macropanel.storage.scratch import stage_to_parquet

# Per-source totals are collected to the driver, so the number of sources is capped.
MAX_SOURCES = 100_000

# Number of shards whose counts one task samples from their proportional share of each quota.
_SHARDS_PER_BATCH = 64

Weights = Mapping[str | None, float] | Sequence[float]


class MixPlan(NamedTuple):
    """Per-document statistics and output layout of a source mix.

    ``documents`` has one ``(doc_id, source, size, source_size, target, taken)`` row per input row.

    ``stretches`` has one row per contiguous segment of words in the output. A segment starts at
    ``offset`` in the block at ``(shard, slot)`` and covers ``words`` of the ``size`` words in
    ``document``, starting from ``first_word``. ``epoch`` is the number of previous passes over its
    ``source``, and ``place`` distinguishes duplicate rows.
    """

    documents: DataFrame
    stretches: DataFrame


def plan_source_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the total word count, weighted by ``source``.

    ``weights`` is either a mapping from source to weight, where missing sources get 0, or a sequence
    that is cycled over the sorted sources, nulls last. No source is used more than ``max_epochs``
    times; any shortfall is redistributed to the other sources by weight. Each source's target is
    met to the nearest word.

    A null source is treated as its own source. Null or blank text has size 0 and is never sampled,
    long text spans multiple blocks, and duplicate rows are counted separately. Other columns are
    ignored. The mix is deterministic for a given input and ``seed``, regardless of partitioning.
    Empty input returns an empty mix. The text column is never shuffled.
    """
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )
    doc_sizes_df = stage_to_parquet(
        docs.select(document_key(), "source", word_count.alias("size"))
    )
    source_sizes_df = doc_sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    source_stats = (
        source_sizes_df.orderBy(F.asc_nulls_last("source"))
        .limit(MAX_SOURCES + 1)
        .toArrow()
    )
    if len(source_stats) > MAX_SOURCES:
        raise ValueError(
            f"cannot mix more than {MAX_SOURCES} sources; group them first"
        )
    source_sizes = source_stats["source_size"].to_numpy()
    source_names = source_stats["source"].to_pylist()
    targets = allocate_capped_shares(
        _resolve_weights(source_names, weights),
        max_epochs * source_sizes,
        share * source_sizes.sum(),
    )
    source_stats = source_stats.append_column("target", [targets])
    source_stats = source_stats.append_column(
        "source_no", [np.arange(len(source_stats))]
    )
    sources_df = F.broadcast(docs.sparkSession.createDataFrame(source_stats))

    sort_keys = ["source_no", F.xxhash64("document", F.lit(seed)), "document"]
    doc_offsets_df = with_preceding_sum(
        lookup(doc_sizes_df, sources_df, ["source"], "inner"),
        sort_keys,
        "size",
        "place",
    )
    doc_offsets_df = stage_to_parquet(doc_offsets_df)
    quotas = np.rint(targets).astype(np.int64)
    slots_df = _assign_blocks_to_slots(
        docs.sparkSession, source_sizes, quotas, block_words, shard_blocks, seed
    )
    segments_df = (
        _split_at_block_boundaries(doc_offsets_df, source_sizes, block_words)
        .join(slots_df, ["source_no", "block"])
        .withColumn("words", F.least("words", F.col("limit") - F.col("offset")))
        .filter("words > 0")
        .drop("source_no", "block", "limit")
    )
    sampled_counts_df = segments_df.groupBy("place").agg(F.sum("words").alias("taken"))
    # Exclude empty documents from the join because their `place` is not unique.
    non_empty_df = doc_offsets_df.filter("size > 0").join(
        sampled_counts_df, "place", "left"
    )
    doc_stats_df = union_by_name(
        non_empty_df, doc_offsets_df.filter("size = 0")
    ).selectExpr(
        "document.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "nvl(taken, 0) AS taken",
    )
    return MixPlan(doc_stats_df, segments_df)


def build_mixed_blocks(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the mix of ``docs`` as one ``(shard, slot, source, doc_ids, texts)`` row per block."""
    selected_df = _with_selected_segments(docs, plan, ["shard", "slot", "offset"])
    segments_df = selected_df.select(
        "row.source", "row.doc_id", F.inline(_segments_with_text())
    )
    blocks_df = segments_df.groupBy("shard", "slot", "source").agg(
        F.sort_array(F.collect_list(F.struct("offset", "doc_id", "text"))).alias(
            "parts"
        )
    )
    return blocks_df.selectExpr(
        "* EXCEPT (parts)", "parts.doc_id AS doc_ids", "parts.text AS texts"
    )


def build_mixed_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the mix in the schema of ``docs``, with one row per sampled document and epoch.

    If an epoch samples only some of a document's blocks, the text is trimmed to those words.
    """
    partial_text = F.array_join(_segments_with_text()["text"], "")
    text = F.when(F.col("whole"), F.col("row.text")).otherwise(partial_text)
    row = F.col("row").withField("text", text)
    return (
        _with_selected_segments(docs, plan, []).select(row.alias("row")).select("row.*")
    )


def allocate_capped_shares(
    weights: np.ndarray, caps: np.ndarray, total: float
) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing the excess until no share exceeds its cap."""
    shares = np.zeros(len(weights))
    uncapped = weights > 0
    while uncapped.any():
        shares[uncapped] = (
            (total - shares[~uncapped].sum())
            * weights[uncapped]
            / weights[uncapped].sum()
        )
        over_cap = uncapped & (shares > caps)
        if not over_cap.any():
            break
        shares[over_cap], uncapped = caps[over_cap], uncapped & ~over_cap
    return shares


def permute(indices: np.ndarray, counts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the permutation of ``range(count)`` selected by its key.

    Uses a Feistel network over the next power of four, with cycle walking until the result is in
    range, so the permutation is never materialized.
    """
    values = indices.astype(np.uint64)
    keys = keys.astype(np.uint64)
    half_bits = ((np.frexp(counts)[1] + 1) // 2).astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_no in range(6):
            left, right = (
                right,
                left
                ^ _splitmix64_finalize(
                    _splitmix64_finalize(keys[pending] + round_no) ^ right
                )
                & mask,
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= counts[pending]]
    return values.astype(np.int64)


def sample_shard_counts(
    block_quotas: np.ndarray, batch_id: int, shard_blocks: int, seed: int
) -> Iterator[dict]:
    """Yield per-source block ``counts`` and global start offsets (``firsts``) per shard of a batch.

    Probabilities are proportional to the batch's remaining quotas, and draws that exceed a quota
    are resampled. Counts therefore vary randomly between shards while the totals are exact.
    """
    blocks_per_batch = _SHARDS_PER_BATCH * shard_blocks
    starts, ends = (
        _apportion_draws(block_quotas, i * blocks_per_batch)
        for i in (batch_id, batch_id + 1)
    )
    rng = np.random.default_rng([seed, batch_id])
    shard = batch_id * _SHARDS_PER_BATCH
    while shard_size := min(shard_blocks, (ends - starts).sum()):
        counts = np.zeros_like(starts)
        while shortfall := shard_size - counts.sum():
            remaining = ends - starts - counts
            counts += np.minimum(
                rng.multinomial(shortfall, remaining / remaining.sum()), remaining
            )
        yield {"shard": shard, "firsts": starts, "counts": counts}
        starts, shard = starts + counts, shard + 1


def _apportion_draws(block_quotas: np.ndarray, num_draws: int) -> np.ndarray:
    """Split the first ``num_draws`` draws among the sources in proportion to their quotas."""
    low, high = 0.0, 1.0
    for _ in range(64):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if np.floor(block_quotas * mid).sum() <= num_draws
            else (low, mid)
        )
    lower, upper = (
        np.floor(block_quotas * fraction).astype(np.int64) for fraction in (low, high)
    )
    return lower + np.diff(
        np.minimum(np.cumsum(upper - lower), num_draws - lower.sum()), prepend=0
    )


def _assign_blocks_to_slots(
    spark: SparkSession,
    source_sizes: np.ndarray,
    quotas: np.ndarray,
    block_words: int,
    shard_blocks: int,
    seed: int,
) -> DataFrame:
    """Return the block assigned to each slot and the ``limit`` on the words to take from it.

    A source's trailing partial block comes last in every epoch, and its final draw is truncated to
    the quota.
    """
    full_blocks = source_sizes // block_words
    blocks_per_epoch = -(-source_sizes // block_words)
    full_epochs, remainder = np.divmod(quotas, np.maximum(source_sizes, 1))
    block_quotas = full_epochs * blocks_per_epoch - (-remainder // block_words)

    def sample_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_batch_id in batch["id"].to_pylist():
                shard_counts = sample_shard_counts(
                    block_quotas, shard_batch_id, shard_blocks, seed
                )
                yield pa.RecordBatch.from_pylist(list(shard_counts))

    def build_shard_slots(
        shard: int, starts: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        source = np.repeat(np.arange(len(counts)), counts)
        epoch, block = np.divmod(spans(starts, counts), blocks_per_epoch[source])
        limit = quotas[source] - epoch * source_sizes[source] - block * block_words
        is_full = block < full_blocks[source]
        keys = _splitmix64_finalize(
            _splitmix64_finalize(
                _splitmix64_finalize(np.full(len(source), seed)) ^ source
            )
            ^ epoch
        )
        block[is_full] = permute(
            block[is_full], full_blocks[source[is_full]], keys[is_full]
        )
        slot = np.random.default_rng([seed, shard, 1]).permutation(len(source))
        columns = [np.full_like(slot, shard), slot, source, epoch, block, limit]
        return pa.record_batch(columns, column_names)

    def expand_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, starts, counts in zip(*batch.columns):
                yield build_shard_slots(
                    shard.as_py(), starts.values.to_numpy(), counts.values.to_numpy()
                )

    column_names = ["shard", "slot", "source_no", "epoch", "block", "limit"]
    num_batches = -(-int(block_quotas.sum()) // (_SHARDS_PER_BATCH * shard_blocks))
    shards_df = spark.range(
        num_batches, numPartitions=num_batches // 64 + 1
    ).mapInArrow(sample_shards, "shard long, firsts array<long>, counts array<long>")
    repartitioned_df = shards_df.repartition(
        min(num_batches * _SHARDS_PER_BATCH + 1, get_shuffle_partitions(shards_df))
    )
    # Materialize the slots, or Spark estimates their size from the batch count and broadcasts them.
    return stage_to_parquet(
        repartitioned_df.mapInArrow(
            expand_shards, ", ".join(f"{name} long" for name in column_names)
        )
    )


def _split_at_block_boundaries(
    doc_offsets_df: DataFrame, source_sizes: np.ndarray, block_words: int
) -> DataFrame:
    """Split each document into segments at the block boundaries of its source."""
    doc_start = (
        F.col("place")
        - long_array_literal(np.cumsum(source_sizes) - source_sizes)[F.col("source_no")]
    )
    spanned_blocks = F.expr(
        f"sequence(start DIV {block_words}, (start + size - 1) DIV {block_words})"
    )
    non_empty_df = doc_offsets_df.filter("size > 0").withColumn("start", doc_start)
    block_start = F.col("block") * block_words
    segment_start = F.greatest("start", block_start)
    segment_end = F.least(F.col("start") + F.col("size"), block_start + block_words)
    return non_empty_df.withColumn("block", F.explode(spanned_blocks)).select(
        *("source_no", "block", "source", "document", "place", "size"),
        (segment_start - block_start).alias("offset"),
        (segment_start - F.col("start")).alias("first_word"),
        (segment_end - segment_start).alias("words"),
    )


def _with_selected_segments(
    docs: DataFrame, plan: MixPlan, extra_cols: list[str]
) -> DataFrame:
    """Join each document ``row`` to its sampled segments (``cuts``), with one row per epoch.

    ``whole`` is true if the segments cover the entire document.
    """
    key_cols = ["document", "source"]
    selected_df = plan.stretches.groupBy(*key_cols, "place", "epoch").agg(
        F.sort_array(
            F.collect_list(F.struct("first_word", "words", *extra_cols))
        ).alias("cuts"),
        (F.sum("words") == F.max("size")).alias("whole"),
    )
    selected_df = selected_df.select(F.struct(*key_cols).alias("key"), "cuts", "whole")
    join_key = F.struct(document_key(), "source").cast(
        selected_df.schema["key"].dataType
    )
    keyed_df = docs.select(join_key.alias("key"), F.struct("*").alias("row"))
    # Deduplicate before joining, since the plan already accounts for each duplicate row.
    deduplicated_df = top_n_per_group(
        keyed_df, ["key"], [F.xxhash64(F.to_json("row"))], 1
    )
    return deduplicated_df.join(selected_df, "key")


def _segments_with_text() -> Column:
    """Add ``text`` from ``row`` to each segment in ``cuts``, preserving surrounding whitespace."""

    def extract_segments(words: Column) -> Column:
        def add_text(segment: Column) -> Column:
            segment_words = F.slice(
                words,
                (segment["first_word"] + 1).cast("int"),
                segment["words"].cast("int"),
            )
            return segment.withField("text", F.array_join(segment_words, ""))

        return F.transform("cuts", add_text)

    words = F.regexp_extract_all(
        "row.text",
        F.lit(f"{WHITESPACE_PATTERN}*+{WORD_PATTERN}{WHITESPACE_PATTERN}*+"),
        0,
    )
    return let(words, extract_segments)


def _resolve_weights(source_names: list[str | None], weights: Weights) -> np.ndarray:
    if isinstance(weights, Mapping):
        return np.array([weights.get(name, 0) for name in source_names], float)
    return np.fromiter(cycle(weights), float, len(source_names))


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, preserving the input dtype."""
    mixed = values.view(np.uint64) + 0x9E3779B97F4A7C15
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
    return (mixed ^ mixed >> 31).view(values.dtype)
