"""Shared helpers for corpus operators: word patterns, document keys and size-bounded batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Patterns for words and word delimiters. ``bytes.split`` splits on the same characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

# The data type of ``document_key``.
KEY_TYPE = "struct<doc_id: bigint, digest: bigint>"


def doc_id() -> Column:
    """Return ``doc_id`` as bigint, regardless of its integer type in the table."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def document_key() -> Column:
    """Build the document join key: a struct of the id and a hash of the text.

    The key is never null and distinguishes different texts with the same id. Keys sort by id, nulls
    first.
    """
    # Cast to the type the key has when read back from storage. Otherwise a join would add its own
    # cast, and the next step could not reuse the join's shuffle partitioning.
    return F.struct(doc_id(), F.xxhash64("text")).cast(KEY_TYPE).alias("document")


def with_document_key(docs: DataFrame) -> DataFrame:
    """Return ``(document, row)``, nesting each row in a struct to avoid column name collisions."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of at most ``max_bytes`` of text plus one row.

    Intermediate arrays are many times larger than the text, so this bounds a task's memory usage.
    """
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        _, starts = np.unique(
            (np.cumsum(sizes) - sizes) // max_bytes, return_index=True
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def get_texts(batch: pa.RecordBatch) -> list[str]:
    """Return a batch's texts, replacing nulls with empty strings."""
    return batch["text"].fill_null("").to_pylist()


def get_encoded_texts(batch: pa.RecordBatch) -> list[bytes]:
    """Return a batch's texts as UTF-8 bytes, replacing nulls with empty bytes."""
    return batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()


def map_characters(
    text: str, char_to_int: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map each code point to an integer, calling ``char_to_int`` once per distinct code point."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
    counts = np.bincount(code_points, minlength=1)
    lookup_table = np.zeros(len(counts), dtype)
    distinct_codes = np.flatnonzero(counts)
    lookup_table[distinct_codes] = [char_to_int(chr(code)) for code in distinct_codes]
    return lookup_table[code_points]


def with_text_derived_columns(
    docs: DataFrame,
    column_types: Mapping[str, str],
    compute: Callable[[pa.RecordBatch], list[pa.Array]],
) -> DataFrame:
    """Add or replace the columns in ``column_types`` by applying ``compute`` to text batch slices.

    Only ``text`` is serialized to Python, and only once, regardless of downstream filters.
    """
    fields = ", ".join(f"{name}: {sql_type}" for name, sql_type in column_types.items())

    @F.arrow_udf(f"struct<{fields}>")
    def compute_columns(texts: pa.Array) -> pa.Array:
        slices = slice_text_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(compute(s), column_types) for s in slices]
        )

    return docs.drop(*column_types).select(
        "*", F.inline_outer(F.array(compute_columns("text")))
    )


def broadcast(df: DataFrame, value: object) -> Broadcast:
    """Broadcast a size-bounded object with cloudpickle, so its class definitions are included."""
    return df.sparkSession.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
