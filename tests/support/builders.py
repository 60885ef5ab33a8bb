"""Builders for small test documents and input tables."""

import io
import json
import zipfile
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import unquote, urlparse
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq

from macropanel.sources.tables import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
}
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build a table with a DDL schema like ``a string, b double``; pad short rows with nulls."""
    fields = dict(field.split() for field in schema.split(","))
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in fields.items()]
    )
    return pa.Table.from_pylist([dict(zip(fields, row)) for row in rows], arrow_schema)


def write_inputs(folder: Path, **tables: Iterable[Sequence] | None) -> str:
    """Write input tables as Parquet. Unspecified tables are empty; pass None to omit one."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in (dict.fromkeys(TABLE_SCHEMAS, ()) | tables).items():
        if rows is not None:
            pq.write_table(
                make_arrow_table(TABLE_SCHEMAS[name], rows), folder / f"{name}.parquet"
            )
    return str(folder)


def write_files(folder: Path, files: Mapping[str, str | bytes]) -> str:
    """Write files, keyed by relative path, under ``folder`` and return its path."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


@contextmanager
def unreadable(files: Iterable[str]) -> Iterator[None]:
    """Temporarily corrupt the files at the given URIs so any read inside the block fails."""
    paths = [Path(unquote(urlparse(uri).path)) for uri in files]
    original_contents = [path.read_bytes() for path in paths]
    assert paths
    for path in paths:
        path.write_bytes(b"corrupted by the test")
    yield
    for path, content in zip(paths, original_contents):
        path.write_bytes(content)


def make_sheet_xml(rows: Sequence[Sequence], first_row: int = 1) -> str:
    """Build worksheet row XML with numeric and inline string cells, omitting None values."""

    def make_cell_xml(cell_ref: str, value) -> str:
        if isinstance(value, str):
            return (
                f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    return "".join(
        f'<row r="{row_no}">'
        + "".join(
            make_cell_xml(f"{chr(65 + col_idx)}{row_no}", value)
            for col_idx, value in enumerate(row)
        )
        + "</row>"
        for row_no, row in enumerate(rows, first_row)
    )


def workbook(sheets: Mapping[str, str], shared: Sequence[str] = ()) -> bytes:
    """Build an XLSX file from row XML per sheet. Sheet files are numbered in reverse tab order."""
    sheet_ids = dict(zip(sheets, range(len(sheets), 0, -1)))
    sheets_xml = "".join(
        f'<sheet name={quoteattr(sheet)} r:id="r{n}"/>'
        for sheet, n in sheet_ids.items()
    )
    rels_xml = f'<Relationship Id="s" Type="{_DOCUMENT_RELS_NS}/sharedStrings" Target="/xl/strings.xml"/>'
    parts = {
        "xl/strings.xml": f'<sst xmlns="{_SPREADSHEET_NS}"><si>{"</si><si>".join(shared)}</si></sst>'
    }
    for sheet, n in sheet_ids.items():
        rels_xml += f'<Relationship Id="r{n}" Type="{_DOCUMENT_RELS_NS}/worksheet" Target="tabs/{n}.xml"/>'
        parts[f"xl/tabs/{n}.xml"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{sheets[sheet]}</sheetData></worksheet>'
        )
    parts["xl/_rels/workbook.xml.rels"] = (
        f'<Relationships xmlns="{_PACKAGE_RELS_NS}">{rels_xml}</Relationships>'
    )
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def make_price_page(
    rows: Sequence[Sequence[str]], headers: Sequence[str] = ("날짜", "종가")
) -> str:
    """Build an HTML page with a result table. Cell text is not escaped and may contain markup."""
    head = "".join(f"<th>{header}</th>" for header in headers)
    body = "".join(
        f"<tr>{''.join(f'<td>{text}</td>' for text in row)}</tr>" for row in rows
    )
    table = f"<table><thead><tr>{head}</tr></thead><tbody>{body}</tbody></table>"
    return f'<html><body><div id="results_box">{table}</div></body></html>'


def observations(*entries: tuple) -> str:
    """Build a JSON observations payload from ``(date, value)`` pairs."""
    return json.dumps(
        {"observations": [{"date": day, "value": value} for day, value in entries]}
    )
