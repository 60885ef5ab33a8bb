"""Extract cells from XLSX workbooks stored as ``(path, content)`` rows.

A workbook is a zip archive, so a single task unpacks it. Its sheets, which cost far more to parse,
are then distributed across all tasks, still compressed, with large sheets split into row ranges.
Only stored cell values are extracted; all interpretation happens in Spark.
"""

import gzip
import io
import posixpath
import shutil
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import suppress
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from macropanel.operators.arrays import repartition_round_robin
from macropanel.operators.upsert import union_by_name
from macropanel.sources.sheet_ranges import UnsplittableSheetError, split_row_ranges
from macropanel.storage.scratch import stage_to_parquet

# The cell text of one sheet, keyed by 1-based (row, column).
Grid = dict[tuple[int, int], str]

UNREADABLE = "unreadable"

# Approximate amount of sheet XML that a task parses at a time (roughly 100,000 cells).
RANGE_BYTES = 2**22

_BATCH_CELLS = 10_000

# A bundle is a unit of work: sheets plus a copy of their workbook's shared strings. Both are null
# if the workbook is corrupt.
_SHEETS_TYPE = pa.list_(
    pa.struct({"name": pa.string(), "rows_before": pa.int64(), "xml": pa.binary()})
)
_FILE_FIELDS = {"path": pa.string(), "file": pa.int64()}
_BUNDLE_SCHEMA = pa.schema(
    _FILE_FIELDS | {"strings": pa.binary(), "sheets": _SHEETS_TYPE}
)

# Sheets are added to a bundle while the shared strings exceed this multiple of their total size.
_MAX_OVERHEAD = 4

# Sheets with less XML than this are parsed in a single call rather than incrementally.
_SMALL_SHEET_BYTES = 2**17

# The gzip header for deflated data with no file name or timestamp.
_GZIP_HEADER = bytes.fromhex("1f8b08000000000000ff")

# A zip member's local header. It ends with the lengths of the two fields that precede the data.
_ZIP_LOCAL_HEADER_FORMAT = "<26xHH"

# Exceptions that reading a truncated, encrypted or otherwise corrupt file can raise.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)


def decode_cells(
    workbooks: DataFrame,
    header_rows: Mapping[str, int] | None = None,
    sheet: str | None = None,
    refine: Callable[[DataFrame], DataFrame] = lambda cells: cells,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Return one ``(path, sheet, row_idx, col_idx, row_label, text)`` row per non-empty cell.

    ``row_label`` is the text of column A in the same row. ``header_rows`` maps additional output
    columns to row numbers; each holds that row's text in the cell's column, which avoids shuffling
    all cells to join them to their headers. An unreadable file gives one row with a ``problem``
    and no cell data.

    Files are all-or-nothing: cells are staged, then those from files with a corrupt sheet are
    dropped. ``refine`` may apply row-wise filters and conversions before staging. It must preserve
    the ``problem`` column, the rows where it is set, and the ``file`` hash that identifies each
    workbook.

    A sheet with more than ``range_bytes`` of XML is split across tasks without affecting the
    result. Sheets with rows not numbered in order, or with XML comments, are parsed by one task.
    """
    header_rows = dict(header_rows or {})
    schema = pa.schema(
        [*_FILE_FIELDS.items(), ("sheet", pa.string())]
        + [("row_idx", pa.int32()), ("col_idx", pa.int32())]
        + [
            (name, pa.string())
            for name in ("row_label", "text", *header_rows, "problem")
        ]
    )

    def build_columns(
        file: dict, name: str, grid: Grid, coords: list
    ) -> list[Sequence]:
        rows, columns = zip(*coords)
        labels = [grid.get((row, 1)) for row in rows]
        headers = [
            [grid.get((row, column)) for column in columns]
            for row in header_rows.values()
        ]
        num_cells = len(coords)
        text_columns = [
            labels,
            [grid[coord] for coord in coords],
            *headers,
            [None] * num_cells,
        ]
        id_columns = [[value] * num_cells for value in (*file.values(), name)]
        return [*id_columns, rows, columns, *text_columns]

    def iter_chunks(bundles: Iterator[pa.RecordBatch]) -> Iterator[list[Sequence]]:
        for file, name, grid, rows_before in _read_sheets(bundles):
            if grid is None:
                reject = file | {"problem": UNREADABLE}
                yield [[reject.get(column)] for column in schema.names]
            elif sheet in (None, name):
                remaining = (coord for coord in grid if not 0 < coord[0] <= rows_before)
                while coords := list(islice(remaining, _BATCH_CELLS)):
                    yield build_columns(file, name, grid, coords)

    def decode(bundles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _coalesce_batches(iter_chunks(bundles), schema)

    bundles_df = _build_sheet_bundles(
        workbooks, range_bytes, max(header_rows.values(), default=0)
    )
    cells_df = stage_to_parquet(
        refine(bundles_df.mapInArrow(decode, from_arrow_schema(schema)))
    )
    corrupt_df = stage_to_parquet(
        cells_df.where(F.col("problem") == UNREADABLE).distinct()
    )
    return union_by_name(
        cells_df.join(corrupt_df.select("file"), "file", "left_anti"), corrupt_df
    ).drop("file")


def count_sheets(workbooks: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Return ``(path, sheets)``. The count includes empty sheets and is null for unreadable files."""
    schema = pa.schema(_FILE_FIELDS | {"sheet": pa.string(), "is_whole": pa.bool_()})

    def validate_sheets(bundles: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, name, grid, _ in _read_sheets(bundles):
            record = file | {"sheet": name, "is_whole": grid is not None}
            yield pa.RecordBatch.from_pylist([record], schema)

    sheet_count = (
        F.when(F.bool_and("is_whole"), F.count_distinct("sheet"))
        .cast("int")
        .alias("sheets")
    )
    sheets_df = _build_sheet_bundles(workbooks, range_bytes).mapInArrow(
        validate_sheets, from_arrow_schema(schema)
    )
    return sheets_df.groupBy(*_FILE_FIELDS).agg(sheet_count).drop("file")


def _coalesce_batches(
    chunks: Iterable[list[Sequence]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Concatenate small column chunks into larger batches to amortize the per-batch overhead."""
    buffers = [[] for _ in schema]
    for chunk in chunks:
        if len(buffers[0]) + len(chunk[0]) > _BATCH_CELLS:
            yield pa.record_batch(buffers, schema=schema)
            buffers = [[] for _ in schema]
        for column, values in zip(buffers, chunk):
            column.extend(values)
    if buffers[0]:
        yield pa.record_batch(buffers, schema=schema)


def _build_sheet_bundles(
    workbooks: DataFrame, range_bytes: int, head_rows: int = 0
) -> DataFrame:
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, content in enumerate(batch["content"]):
                file_columns = batch.select(list(_FILE_FIELDS)).slice(i, 1).columns
                try:
                    for strings, sheets in _unpack_workbook(
                        content.as_py(), range_bytes, head_rows
                    ):
                        yield pa.record_batch(
                            [*file_columns, [strings], [sheets]], schema=_BUNDLE_SCHEMA
                        )
                except _CORRUPT_FILE_ERRORS:
                    yield pa.record_batch(
                        [*file_columns, [None], [None]], schema=_BUNDLE_SCHEMA
                    )

    files = workbooks.select(
        "path", F.xxhash64("path", "content").alias("file"), "content"
    )
    return repartition_round_robin(
        files.mapInArrow(unpack, from_arrow_schema(_BUNDLE_SCHEMA))
    )


def _unpack_workbook(
    content: bytes, range_bytes: int, head_rows: int
) -> Iterator[tuple[bytes, list[tuple[str, int, bytes]]]]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts, shared_strings = {}, b""
        for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
            part = posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            ).lstrip("/")
            parts[rel.attrib["Id"]] = part
            if rel.attrib["Type"].endswith("/sharedStrings"):
                shared_strings = _gzip_part(archive, part)
        sheet_nodes = ElementTree.fromstring(archive.read("xl/workbook.xml")).findall(
            "{*}sheets/{*}sheet"
        )
        sheets = []
        for node in sheet_nodes:
            attributes = {
                name.rpartition("}")[2]: value for name, value in node.items()
            }
            for row_range in _gzip_sheet_ranges(
                archive, parts[attributes["id"]], range_bytes, head_rows
            ):
                if sheets and _MAX_OVERHEAD * sum(
                    len(xml) for *_, xml in sheets
                ) >= len(shared_strings):
                    yield shared_strings, sheets
                    sheets = []
                sheets.append((attributes["name"], *row_range))
        yield shared_strings, sheets


def _gzip_sheet_ranges(
    archive: zipfile.ZipFile, part: str, range_bytes: int, head_rows: int
) -> list[tuple[int, bytes]]:
    """Return a sheet's row ranges as gzip streams, each with the number of the preceding row."""
    if archive.getinfo(part).file_size > range_bytes:
        with suppress(UnsplittableSheetError), archive.open(part) as xml:
            ranges = split_row_ranges(xml, range_bytes, head_rows)
            return [
                (rows_before, gzip.compress(document, 1, mtime=0))
                for rows_before, document in ranges
            ]
    return [(0, _gzip_part(archive, part))]


def _gzip_part(archive: zipfile.ZipFile, part: str) -> bytes:
    """Return a part as a standalone gzip stream without holding it uncompressed in memory.

    A deflated part keeps its bytes and checksum, so corruption surfaces in the task that parses it.
    """
    member = archive.getinfo(part)
    buffer = io.BytesIO()
    with archive.open(member) as source:
        if member.compress_type == zipfile.ZIP_DEFLATED:
            trailer = struct.pack("<II", member.CRC, member.file_size % 2**32)
            return _GZIP_HEADER + _read_raw_member(archive.fp, member) + trailer
        with gzip.GzipFile(None, "wb", 1, buffer, mtime=0) as target:
            shutil.copyfileobj(source, target)
    return buffer.getvalue()


def _read_raw_member(archive: io.BytesIO, member: zipfile.ZipInfo) -> bytes:
    archive.seek(member.header_offset)
    header = archive.read(struct.calcsize(_ZIP_LOCAL_HEADER_FORMAT))
    archive.seek(sum(struct.unpack(_ZIP_LOCAL_HEADER_FORMAT, header)), io.SEEK_CUR)
    return archive.read(member.compress_size)


def _read_sheets(
    bundles: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, str | None, Grid | None, int]]:
    """Yield ``(file, sheet_name, grid, rows_before)`` for each sheet or row range.

    The grid is None if corruption is detected. A workbook without sheets yields one empty grid
    with no sheet name.
    """
    for batch in bundles:
        for bundle in batch.to_struct_array():
            file = bundle.as_py()
            gzipped_strings = file.pop("strings")
            sheets = file.pop("sheets")
            try:
                items = (
                    ElementTree.fromstring(gzip.decompress(gzipped_strings))
                    if gzipped_strings
                    else ()
                )
                shared_strings = [_extract_text(item) for item in items]
                for sheet in sheets or ():
                    with gzip.open(io.BytesIO(sheet["xml"])) as xml:
                        yield file, sheet["name"], _read_sheet(
                            xml, shared_strings
                        ), sheet["rows_before"]
            except _CORRUPT_FILE_ERRORS:
                sheets = None
            if not sheets:
                yield file, None, None if sheets is None else {}, 0


def _rows(xml: io.BufferedIOBase) -> Iterable[ElementTree.Element]:
    """Return a sheet's row elements. Incremental parsing is slower, so only large sheets use it."""
    if len(head := xml.read(_SMALL_SHEET_BYTES)) < _SMALL_SHEET_BYTES:
        return [
            node
            for node in ElementTree.fromstring(head).iter()
            if node.tag.endswith("}row")
        ]
    xml.seek(0)
    return (node for _, node in ElementTree.iterparse(xml) if node.tag.endswith("}row"))


def _read_sheet(xml: io.BufferedIOBase, shared_strings: list[str]) -> Grid:
    grid, column_cache, row_idx = {}, {}, 0
    for row in _rows(xml):
        namespace = row.tag.removesuffix("row")
        value_tag = f"{namespace}v"
        inline_tag = f"{namespace}is"
        row_idx = int(row.get("r", row_idx + 1))
        col_idx = 0
        for cell in row:
            address, cell_type = cell.get("r"), cell.get("t")
            col_idx += 1
            if address:
                letters = address.rstrip("0123456789")
                if letters not in column_cache:
                    column_cache[letters] = _parse_column_number(letters)
                row_idx = int(address[len(letters) :])
                col_idx = column_cache[letters]
            if cell_type == "inlineStr":
                text = "".join(map(_extract_text, cell.findall(inline_tag)))
            else:
                text = cell.findtext(value_tag)
                text = shared_strings[int(text)] if text and cell_type == "s" else text
            if text:
                grid[row_idx, col_idx] = text
        row.clear()
    return grid


def _parse_column_number(letters: str) -> int:
    number = 0
    for letter in letters.upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _extract_text(item: ElementTree.Element) -> str:
    """Concatenate plain text and rich-text runs, skipping phonetic runs."""
    if len(item) == 1 and len(item[0]) == 0 and item[0].tag.endswith("}t"):
        return item[0].text or ""
    return "".join(
        node.text or ""
        for child in item
        if not child.tag.endswith("}rPh")
        for node in child.iter()
        if node.tag.endswith("}t")
    )
