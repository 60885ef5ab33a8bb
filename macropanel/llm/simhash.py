"""Near-duplicate detection using SimHash fingerprints and connected components."""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from macropanel.llm.documents import (
    KEY_TYPE,
    document_key,
    get_encoded_texts,
    with_document_key,
    slice_text_batches,
)
from macropanel.llm.hamming import FINGERPRINT_BITS, find_hamming_edges
from macropanel.operators.components import connected_components
from macropanel.operators.lookups import lookup
from macropanel.operators.ranking import top_n_per_group
from macropanel.storage.scratch import stage_to_parquet

# Matches the seed of Spark's xxhash64, so shingle hashes can be reproduced in SQL.
SEED = 42


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every input row.

    Fingerprints within Hamming distance ``max_distance`` are connected, with no false negatives.
    ``component_id`` is the minimum id in the connected component, and is null only if all its ids
    are null. Fingerprints are deduplicated before the search, so exact copies add no search cost.

    Null or blank text has fingerprint zero, which is matched like any other. Long texts are not
    truncated. Duplicate rows are preserved, other columns are ignored, and empty input returns no
    rows.
    """
    fingerprints = stage_to_parquet(compute_fingerprints(docs, shingle_words))
    clusters = _cluster_fingerprints(fingerprints, max_distance)
    component_ids = clusters.groupBy("root").agg(
        F.min("least_id").alias("component_id")
    )
    labeled = lookup(clusters, component_ids, ["root"]).select(
        "fingerprint", "component_id"
    )
    return fingerprints.join(labeled, "fingerprint").select(
        "document.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``find_near_duplicate_groups`` group.

    The row with the minimum id is kept, with nulls ordered first. Duplicate rows collapse to one.
    """
    clusters = _cluster_fingerprints(
        stage_to_parquet(compute_fingerprints(docs, shingle_words)), max_distance
    )
    canonical_keys = clusters.groupBy("root").agg(F.min("first").alias("document"))
    canonical_docs = with_document_key(docs).join(
        canonical_keys, "document", "left_semi"
    )
    return top_n_per_group(
        canonical_docs, ["document"], [F.xxhash64(F.to_json("row"))], 1
    ).select("row.*")


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``(document, fingerprint)`` per row, with the SimHash as a signed 64-bit integer."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            fingerprints = [
                _simhash(text, shingle_words) for text in get_encoded_texts(batch)
            ]
            yield pa.record_batch(
                {"document": batch["document"], "fingerprint": fingerprints}
            )

    texts = docs.select(document_key(), "text")
    return texts.mapInArrow(
        fingerprint_batches, f"document {KEY_TYPE}, fingerprint long"
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    """Compute the bitwise strict majority of the shingle hashes. Only ASCII is lowercased."""
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0])


def _cluster_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint's minimum id, minimum document key and component root."""
    distinct = stage_to_parquet(
        fingerprints.groupBy("fingerprint").agg(
            F.min("document.doc_id").alias("least_id"), F.min("document").alias("first")
        )
    )
    components = connected_components(find_hamming_edges(distinct, max_distance)).toDF(
        "fingerprint", "root"
    )
    joined = distinct.join(components, "fingerprint", "left")
    return joined.withColumn("root", F.coalesce("root", "fingerprint"))
