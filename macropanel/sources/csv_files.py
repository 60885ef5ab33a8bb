"""Parallel reader for CSV files of any size on a shared file system.

A line break ends a record only outside quotes, and the quote state at any byte depends on all
preceding bytes. Each byte range is therefore first scanned under both initial states, to find the
offset of its first record and whether it ends inside quotes. A prefix scan over these few values
per range resolves the actual initial states. The record-aligned splits are then read independently.

Records and fields follow the same rules as in ``csv_text``.
"""

import codecs
import re
from collections.abc import Callable, Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from macropanel.functions.columns import (
    optimization_barrier,
    array_positions,
    all_not_null,
)
from macropanel.operators.arrays import repartition_round_robin
from macropanel.sources.csv_text import field_value, split_raw_fields, split_fields
from macropanel.storage.files import SharedPath, get_task_file_system
from macropanel.storage.scratch import stage_to_parquet

RANGE_BYTES = 2**24
MAX_RECORD_BYTES = 2**28

# _QUOTE matches either a whole quoted field (opening quote plus tail) or a literal mid-field quote.
_QUOTED_FIELD_TAIL = rb'(?:[^"]++|"")*+"'
_QUOTE = rb'(?<![^,\n])"%s|(?<=[^,\n])"' % _QUOTED_FIELD_TAIL
_UNTIL_LINE_BREAK = rb'(?:[^"\r\n]++|\r(?!\n)|%s)*+' % _QUOTE
_RECORD = re.compile(rb'(?!\r?\n|\Z)%s(?:".*)?' % _UNTIL_LINE_BREAK, re.DOTALL)

# Indexed by initial quote state: 0 for outside quotes, 1 for inside.
_ENDS_OUTSIDE_QUOTES = [
    re.compile(rb'%s(?:[^"]++|%s)*+' % (prefix, _QUOTE))
    for prefix in (b"", _QUOTED_FIELD_TAIL)
]
_FIRST_LINE_BREAK = [
    re.compile(rb"%s%s\r?\n" % (prefix, _UNTIL_LINE_BREAK))
    for prefix in (b"", _QUOTED_FIELD_TAIL)
]

_FILE_COLUMNS = ["path", "size", "modified_at"]
_HEADER_SCHEMA = pa.schema({"header": pa.binary(), "body_start": pa.int64()})
_RANGE_SCAN_SCHEMA = pa.schema(
    {"ends_inside": pa.list_(pa.int32()), "first_starts": pa.list_(pa.int64())}
)
_RECORDS_SCHEMA = pa.schema({"record": pa.binary(), "is_whole": pa.bool_()})

_PEEK_BYTES = 2**12


class CsvFiles:
    """Reader for CSV files listed by ``list_files``. Fails if a file changes while it is being read.

    ``headers`` has one row per non-blank file, with its first record as ``header``.
    ``range_bytes`` does not affect results. A task holds one byte range in memory, plus the record
    that crosses the end of that range.
    """

    def __init__(
        self,
        files: DataFrame,
        folder: str,
        range_bytes: int = RANGE_BYTES,
        max_record_bytes: int = MAX_RECORD_BYTES,
    ):
        self._root = SharedPath(files.sparkSession, folder).qualified()
        self._range_bytes = range_bytes
        self._limit = max_record_bytes
        headers_df = self._visit(
            files.select(*_FILE_COLUMNS),
            partial(_read_header, self._limit),
            _HEADER_SCHEMA,
            _FILE_COLUMNS,
        )
        self.headers = stage_to_parquet(
            headers_df.withColumn("header", split_fields(_decode_utf8("header")))
        )

    def records(self, **header_exprs: Column) -> DataFrame:
        """Return ``path``, ``modified_at`` and the raw (still quoted) ``fields`` of each data record.

        ``header_exprs`` defines extra columns, computed once per file from its ``header``. A record
        gets a ``problem`` and ``rejected_text`` if its field count differs from the header's or if
        it exceeds ``max_record_bytes``, for example because of an unclosed quote. Oversized records
        are truncated.
        """
        headers_df = self.headers.withColumns(
            {"width": F.size("header"), **header_exprs}
        )
        splits_df = self._pieces().join(
            headers_df.select("path", "width", *header_exprs), "path"
        )
        passthrough_cols = ["path", "modified_at", *header_exprs]
        read_fn = partial(_read_records, self._limit)
        parsed_df = (
            self._visit(
                splits_df, read_fn, _RECORDS_SCHEMA, [*passthrough_cols, "width"]
            )
            .withColumn("record", _decode_utf8("record"))
            .withColumn(
                "fields", optimization_barrier(split_raw_fields(F.col("record")))
            )
        )
        problem = F.when(~F.col("is_whole"), "record_too_long").when(
            F.size("fields") != F.col("width"), "field_count"
        )
        rejected_text = F.when(problem.isNotNull(), F.col("record")).alias(
            "rejected_text"
        )
        return parsed_df.select(
            *passthrough_cols, "fields", problem.alias("problem"), rejected_text
        )

    def _pieces(self) -> DataFrame:
        """Return splits from each range's first record ``start`` to the ``next_start`` in a later range."""
        step = self._range_bytes
        ranges_df = (
            self.headers.where("body_start < size")
            .selectExpr(
                *_FILE_COLUMNS,
                "body_start",
                f"explode(sequence(body_start, size - 1, {step}L))",
            )
            .selectExpr(
                *_FILE_COLUMNS,
                "body_start",
                "col AS start",
                f"least(col + {step}, size) AS end",
            )
        )
        file_window = Window.partitionBy("path").orderBy("end")
        preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
        # A range preserves the quote state, flips it, or resets it to a fixed value. The initial state
        # of a range is therefore the last reset value, flipped once for each flipping range since.
        from_outside, from_inside = (F.col("ends_inside")[state] for state in (0, 1))
        reset_value = F.when(from_outside == from_inside, from_outside + F.col("flips"))
        last_reset = F.coalesce(
            F.last(reset_value, ignorenulls=True).over(preceding_window), F.lit(0)
        )
        return (
            self._visit(
                ranges_df,
                _scan_range_boundaries,
                _RANGE_SCAN_SCHEMA,
                [*_FILE_COLUMNS, "end"],
            )
            .withColumn(
                "flips", F.count_if(from_outside > from_inside).over(preceding_window)
            )
            .withColumn("state", ((last_reset + F.col("flips")) % 2).cast("int"))
            .select(
                *_FILE_COLUMNS,
                "end",
                F.col("first_starts")[F.col("state")].alias("start"),
            )
            .where(all_not_null("start"))
            .withColumn(
                "next_start", F.coalesce(F.lead("start").over(file_window), "size")
            )
            .where("start < next_start")
        )

    def _visit(
        self,
        locations_df: DataFrame,
        read_fn: Callable[..., list],
        read_schema: pa.Schema,
        passthrough_cols: list[str],
    ) -> DataFrame:
        """Apply ``read_fn`` at each file location and return its columns plus ``passthrough_cols``."""
        root = self._root

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fs, base_path = get_task_file_system(root)
            for batch in batches:
                for index, location in enumerate(batch.to_pylist()):
                    path = f"{base_path}/{location['path']}"
                    with fs.open_input_file(path) as file:
                        rows = pa.record_batch(
                            read_fn(file, location), schema=read_schema
                        )
                    file_info = fs.get_file_info(path)
                    listed_mtime = batch["modified_at"][index].value
                    if (file_info.size, file_info.mtime_ns // 1000) != (
                        location["size"],
                        listed_mtime,
                    ):
                        raise OSError(f"{path} has changed since it was listed")
                    for chunk in pa.table(rows).to_batches(10_000):
                        passthrough = batch.select(passthrough_cols).take(
                            pa.repeat(index, len(chunk))
                        )
                        yield pa.record_batch(
                            chunk.columns + passthrough.columns,
                            read_schema.names + passthrough_cols,
                        )

        schema = StructType(
            [
                *from_arrow_schema(read_schema),
                *locations_df.select(*passthrough_cols).schema,
            ]
        )
        return repartition_round_robin(locations_df).mapInArrow(read_partition, schema)


def read_csv(files: CsvFiles, columns: Mapping[str, str]) -> DataFrame:
    """Read ``columns`` by exact header name, along with ``path``, ``problem`` and ``rejected_text``.

    Each file has its own header. A duplicate header name resolves to its leftmost column, and a
    missing one yields nulls.
    """
    records_df = files.records(positions=array_positions("header", columns))
    # With one expression per column, the generated method gets too large for the JVM to compile.
    raw_fields = F.transform(
        "positions", lambda position: F.get("fields", position - 1)
    )
    values_df = records_df.withColumn("values", F.transform(raw_fields, field_value))
    value_cols = (
        F.col("values")[index].alias(name)
        for index, name in enumerate(columns.values())
    )
    return values_df.select("path", *value_cols, "problem", "rejected_text")


def _decode_utf8(col_name: str) -> Column:
    return F.make_valid_utf8(F.col(col_name).cast("string"))


def _read_header(limit: int, file: pa.NativeFile, place: dict) -> list:
    """Return the first record and its end offset. An oversized one stays in the body as a reject."""
    start = len(codecs.BOM_UTF8) if file.read(3) == codecs.BOM_UTF8 else 0
    read_size = _PEEK_BYTES
    while True:
        data = file.read_at(read_size, start)
        record = _RECORD.search(data)
        # The last byte read may be the first half of a CRLF.
        is_final = (
            len(data) < read_size or record is not None and record.end() < len(data)
        )
        if record and len(record[0]) > limit + (not is_final):
            return [[b""], [start]]
        if is_final:
            return [[record[0]], [start + record.end()]] if record else [[], []]
        start, read_size = (
            (start, 4 * read_size) if record else (start + read_size, read_size)
        )


def _scan_range_boundaries(file: pa.NativeFile, place: dict) -> list:
    """Return, per initial quote state, whether a range ends inside quotes and its first record offset."""
    is_first = place["start"] == place["body_start"]
    if is_first and place["end"] == place["size"]:
        return [[[0, 0]], [[place["start"]] * 2]]
    start = place["start"] if is_first else _advance_past_quotes(file, place["start"])
    size = _advance_past_quotes(file, place["end"]) - start
    # The byte before the range determines whether a leading quote opens a field.
    data = (
        b"\n" + file.read_at(size, start)
        if is_first
        else file.read_at(size + 1, start - 1)
    )
    ends_inside = [int(not pattern.fullmatch(data)) for pattern in _ENDS_OUTSIDE_QUOTES]
    line_breaks = [pattern.match(data) for pattern in _FIRST_LINE_BREAK]
    return [
        [ends_inside],
        [[match and start - 1 + match.end() for match in line_breaks]],
    ]


def _advance_past_quotes(file: pa.NativeFile, offset: int) -> int:
    """Advance a split offset until it does not follow a quote, which could be half of an escaped one."""
    while offset < file.size():
        lookahead = file.read_at(_PEEK_BYTES, offset - 1)
        if not lookahead.startswith(b'"'):
            return offset
        offset += len(lookahead) - len(lookahead.lstrip(b'"'))
    return file.size()


def _read_records(limit: int, file: pa.NativeFile, place: dict) -> list:
    end = min(place["next_start"], _advance_past_quotes(file, place["end"]) + limit + 2)
    records = _RECORD.findall(file.read_at(end - place["start"], place["start"]))
    within_limit = [len(record) <= limit for record in records]
    if not all(within_limit):
        records = [
            record if fits else record[:_PEEK_BYTES]
            for record, fits in zip(records, within_limit)
        ]
    return [records, within_limit]
