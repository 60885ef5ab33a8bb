"""Bottom-k MinHash sketches of a document's word shingles (Broder, 1997).

A sketch is an ascending array of at most k distinct 64-bit hashes. A sketch with fewer than k
hashes covers every shingle, so estimates from such sketches are exact. Sketches must be built with
the same parameters to be merged or compared. Only built-in Spark expressions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.functions.columns import let
from macropanel.llm.documents import WORD_PATTERN
from macropanel.operators.ranking import top_n_per_group

SKETCH_SIZE = 128

# Number of shingles hashed and sorted at once. Longer texts are sketched in chunks and merged.
_SHINGLES_PER_CHUNK = 4096


def with_sketch(
    docs: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = 5
) -> DataFrame:
    """Add or replace ``sketch`` and ``n_shingles``, the estimated distinct shingle count.

    Only ``text`` is read. All rows are kept, including duplicates, and empty input returns no rows.
    """
    sketched = docs.withColumn("sketch", sketch(F.col("text"), k, shingle_words))
    return sketched.withColumn(
        "n_shingles", estimate_distinct_count(F.col("sketch"), k)
    )


def sketch(text: Column, k: int = SKETCH_SIZE, shingle_words: int = 5) -> Column:
    """Build the sketch of the full text. It is case-sensitive and ignores whitespace differences.

    A text shorter than ``shingle_words`` forms one shingle. Null or blank text has an empty sketch.
    """

    def sketch_words(words: Column) -> Column:
        num_shingles = F.greatest(F.size(words) - shingle_words + 1, F.lit(1))

        def merge_chunk(acc: Column, chunk_start: Column) -> Column:
            starts = F.sequence(
                chunk_start,
                F.least(chunk_start + _SHINGLES_PER_CHUNK - 1, num_shingles),
            )
            hashes = F.transform(
                starts, lambda start: F.xxhash64(F.slice(words, start, shingle_words))
            )
            return merge(acc, hashes, k)

        empty = F.array().cast("array<bigint>")
        chunk_starts = F.sequence(F.lit(1), num_shingles, F.lit(_SHINGLES_PER_CHUNK))
        return F.when(
            F.size(words) > 0, F.aggregate(chunk_starts, empty, merge_chunk)
        ).otherwise(empty)

    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    return let(F.transform(words, lambda word: F.xxhash64(word)), sketch_words)


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Return the sketch of the union of two shingle sets."""
    return F.slice(F.sort_array(F.array_union(left, right)), 1, k)


def merge_sketches_by_key(
    df: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the ``sketch`` column per key, e.g. across a book's chapters or an entire source.

    Null keys form their own group, and null sketches are treated as empty. Each task emits only the
    k smallest hashes per key, so large groups are safe.
    """
    hashes = df.select(
        F.struct(*keys).alias("key"), F.explode_outer("sketch").alias("hash")
    )
    bottom_k = top_n_per_group(
        hashes.distinct(), ["key"], [F.asc_nulls_last("hash")], k
    )
    merged = bottom_k.groupBy("key").agg(
        F.sort_array(F.collect_list("hash")).alias("sketch")
    )
    return merged.select("key.*", "sketch")


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Two empty sketches have similarity 1."""
    intersection = F.array_intersect(left, right)
    return let(merge(left, right, k), lambda union: _overlap_ratio(union, intersection))


def estimate_containment(inner: Column, outer: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of ``inner`` shingles contained in ``outer``; 1 if ``inner`` is empty.

    If ``outer`` is full, only hashes up to its maximum can be tested for membership. The result is
    null if ``inner`` has no hash in that range, which can happen when it is a much smaller set.
    """
    comparable = F.filter(
        inner, lambda value: F.coalesce(value <= F.get(outer, k - 1), F.lit(True))
    )
    return let(
        comparable,
        lambda sample: F.when(
            _is_usable_sample(sample, inner), _overlap_ratio(sample, outer)
        ),
    )


def estimate_distinct_count(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles from the k-th minimum hash (KMV estimator)."""
    quantile = F.get(hashes, k - 1) / 2.0**64 + 0.5
    return F.coalesce(F.try_divide(F.lit(k - 1), quantile), F.size(hashes))


def to_hex(hashes: Column) -> Column:
    """Encode a sketch as a string with 16 lowercase hex digits per hash."""
    hex_hashes = F.transform(hashes, lambda value: F.lpad(F.hex(value), 16, "0"))
    return F.lower(F.array_join(hex_hashes, ""))


def _is_usable_sample(sample: Column, hashes: Column) -> Column:
    return (F.size(sample) > 0) | (F.size(hashes) == 0)


def _overlap_ratio(sample: Column, reference: Column) -> Column:
    num_matches = F.size(F.array_intersect(sample, reference))
    return F.when(F.size(sample) == 0, 1.0).otherwise(num_matches / F.size(sample))
