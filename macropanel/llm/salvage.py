"""Fault-tolerant WARC reader that recovers valid records and reports corrupt byte ranges.

The scan that resynchronises after corruption also locates the first record of an input split.
Archives of any size can therefore be split across tasks, each holding only a few records in memory.
Tasks open archives through Arrow file systems: HDFS, object stores or a shared mount.
"""

from collections.abc import Iterator
from io import BufferedReader
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from macropanel.llm.warc_members import get_corruption_reason, recover_members
from macropanel.operators.arrays import get_shuffle_partitions
from macropanel.storage.files import get_task_file_system
from macropanel.storage.scratch import stage_to_parquet

_BUFFER_BYTES = 2**20

# A run is either a contiguous sequence of valid members or one partially corrupt member. ``reason``
# is the check that failed immediately after the sequence, or inside the corrupt member.
_RUN_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "size": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "reason": pa.string(),
        "damaged": pa.bool_(),
    }
)

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


class RecoveryResult(NamedTuple):
    """Recovered records and corrupt byte ranges.

    ``records`` has columns ``(path, offset, record_type, fields, payload)``, and ``gaps`` has
    ``(path, start, end, reason)``.
    """

    records: DataFrame
    gaps: DataFrame


def read_archives(
    spark: SparkSession,
    path: str,
    split_bytes: int = 2**25,
    max_member_bytes: int = 2**28,
) -> RecoveryResult:
    """Read plain or gzip-compressed WARC archives from a directory or glob pattern.

    A valid record has a version line, a well-formed header with the mandatory fields, and a block
    that matches its declared length and digest. ``max_member_bytes`` limits the size of each
    record's header and block; a multi-record gzip member is streamed by one task regardless of its
    size. Every byte belongs to exactly one valid member or one gap, whose ``reason`` is the check
    that its first member failed. Field names are lower-cased. Duplicate records are preserved, and
    an empty archive or directory produces no rows.

    A single-record gzip member must pass the gzip checksum. A damaged multi-record member is also
    reported as a gap, but any valid records that can be decompressed from it are returned with the
    member's offset. If it is corrupt rather than truncated, only records verified by a block digest
    are returned.

    A first pass indexes the valid runs. Records are not stored; they are decoded again on use.
    """
    files_df = spark.read.format("binaryFile").load(path).where("length > 0")
    split_start = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    )
    splits_df = files_df.select(
        "path", F.col("length").alias("size"), split_start.alias("start")
    )
    splits_df = splits_df.withColumn(
        "end", F.least(F.col("start") + split_bytes, "size")
    )

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, split in _open_splits(batches):
            runs = _find_valid_runs(
                file, split["start"], split["end"], max_member_bytes
            )
            yield pa.RecordBatch.from_pylist([split | run for run in runs], _RUN_SCHEMA)

    def decode_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, run in _open_splits(batches):
            yield from _read_record_batches(file, run, max_member_bytes)

    runs_df = _drop_nested_runs(
        stage_to_parquet(
            _repartition_splits(splits_df).mapInArrow(
                scan_splits, from_arrow_schema(_RUN_SCHEMA)
            )
        )
    )
    next_run_start = F.lead("start").over(
        Window.partitionBy("path").orderBy("start", "end")
    )
    gap_start = F.when(F.col("damaged"), F.col("start")).otherwise(F.col("end"))
    gaps_df = runs_df.select(
        "path", gap_start, F.coalesce(next_run_start, "size"), "reason"
    )
    return RecoveryResult(
        _repartition_splits(runs_df.where("start < end")).mapInArrow(
            decode_runs, from_arrow_schema(_RECORD_SCHEMA)
        ),
        gaps_df.toDF("path", "start", "end", "reason").where("start < end"),
    )


def _repartition_splits(splits_df: DataFrame) -> DataFrame:
    return splits_df.repartition(get_shuffle_partitions(splits_df))


def _open_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[BinaryIO, dict]]:
    for batch in batches:
        for split in batch.to_pylist():
            fs, path = get_task_file_system(split["path"])
            with BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as file:
                yield file, split


def _find_valid_runs(
    file: BinaryIO, start: int, end: int, max_bytes: int
) -> list[dict]:
    """Return a split's runs. A file's first run may be empty so that every gap follows a run."""
    runs = [] if start else [{"start": 0, "end": 0, "reason": None, "damaged": False}]
    for member in recover_members(file, start, end, max_bytes):
        is_damaged = member.damage is not None
        if (
            not runs
            or runs[-1]["end"] != member.start
            or runs[-1]["damaged"]
            or is_damaged
        ):
            runs.append(
                {"start": member.start, "reason": member.damage, "damaged": is_damaged}
            )
        runs[-1]["end"] = member.end
    for run in runs:
        run["reason"] = run["reason"] or get_corruption_reason(
            file, run["end"], max_bytes
        )
    return runs


def _drop_nested_runs(runs_df: DataFrame) -> DataFrame:
    """Drop or trim runs that start inside the payload of a record from an earlier split."""
    file_window = Window.partitionBy("path").orderBy("start", "end")
    max_prev_end = F.max("end").over(
        file_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    top_level_df = runs_df.withColumn("reach", max_prev_end).where(
        "reach IS NULL OR end > reach"
    )
    return top_level_df.withColumn("start", F.greatest("start", "reach")).drop("reach")


def _read_record_batches(
    file: BinaryIO, run: dict, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for member in recover_members(file, run["start"], run["end"], max_bytes):
        for record in member.records:
            record_type = record.fields["warc-type"]
            rows.append(
                (
                    run["path"],
                    member.start,
                    record_type,
                    record.fields,
                    record.payload(),
                )
            )
            buffered_bytes += len(record.block) + sum(map(len, record.fields.values()))
            if buffered_bytes >= _BUFFER_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)
