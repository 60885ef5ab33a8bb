"""Extraction of the data table from stored HTML pages.

Pages are not well-formed XML, so Spark's ``xpath`` cannot parse them. A small Python tokenizer
finds the target table and returns its cell texts; Spark validates them and splits them into rows.
"""

import html
import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from macropanel.functions.columns import all_of, array_positions
from macropanel.sources.tables import spread

# (plain row cells, "/" for an end tag, tag name, attributes, text following the tag).
# A row whose cells contain no markup or entities is a single token, with its cells in the first item.
Token = tuple[str, str, str, str, str]

_TOKEN = re.compile(
    r"""< (?: !--.*?(?:-->|\Z)
            | script(?=[\s/>]).*?(?:</script\s*>|\Z)
            | style(?=[\s/>]).*?(?:</style\s*>|\Z)
            | tr> ((?:<td(?:\s[a-z-]++="[^"<>]*+")*+> [^<&]*+ </td>)++) </tr>
            | (/?) ([a-z][^\s/>]*+) ([^>=]*+ (?:=\s*+(?:"[^"]*+"|'[^']*+')?[^>=]*+)*+) >?
          ) ([^<]*+ (?:<(?!/?[a-z]|!--)[^<]*+)*+)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_CELL_TEXT = re.compile(r">([^<]*+)</")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")

# Elements that have no end tag.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

_TABLE_SCHEMA = pa.schema(
    [
        ("headers", pa.list_(pa.string())),
        ("cells", pa.list_(pa.string())),
        ("row_widths", pa.list_(pa.int32())),
    ]
)

# Bytes of HTML parsed at a time. As Python objects, a page's cells take several times its size.
_SLICE_BYTES = 2**20


def extract_tables(pages_df: DataFrame, container_id: str) -> DataFrame:
    """Replace ``html`` with the content of the table directly under the ``container_id`` element.

    ``headers`` holds the ``thead th`` texts, ``cells`` the ``tbody td`` texts in document order and
    ``row_widths`` the number of cells in each ``tbody tr``. Texts are untrimmed, with markup removed
    and entities decoded. The arrays are empty if there is no table, and null if ``html`` is null.
    """
    schema = StructType(
        [*pages_df.drop("html").schema, *from_arrow_schema(_TABLE_SCHEMA)]
    )
    return spread(pages_df).mapInArrow(
        partial(_extract_table_batches, container_id), schema
    )


def get_table_problem(required_headers: Sequence[str] = ()) -> Column:
    """Return the reason an extracted table cannot be split into rows, or null if it is valid.

    Only the last row, such as a footer, may differ in width from the header. An earlier short row
    would shift all subsequent cells into the wrong columns.
    """
    width = F.size("headers")
    has_headers = all_of(
        F.array_contains("headers", header) for header in required_headers
    )
    widths_except_last = F.slice(
        "row_widths", 1, F.greatest(F.size("row_widths") - 1, F.lit(0))
    )
    return (
        F.when(F.col("headers").isNull(), "no_response")
        .when(width == 0, "no_table")
        .when(~has_headers, "missing_header")
        .when(F.size(F.array_remove(widths_except_last, width)) > 0, "ragged")
        .when(F.size("cells") < width, "no_rows")
    )


def explode_table_rows(
    tables_df: DataFrame, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Explode the cells of valid tables into rows of header width, dropping an incomplete last row.

    Each row has ``row_idx`` (1-based), a ``row`` array of cell texts, and a column for each header
    in ``columns``. A duplicate header resolves to its leftmost column, and a missing one yields null.
    """
    columns = columns or {}
    return (
        tables_df.withColumn("positions", array_positions("headers", columns))
        .withColumn(
            "row_idx",
            F.expr("explode(sequence(1, int(size(cells) div size(headers))))"),
        )
        .withColumn(
            "row",
            F.expr("slice(cells, (row_idx - 1) * size(headers) + 1, size(headers))"),
        )
        .withColumns(
            {
                name: F.expr(f"get(row, positions[{index}] - 1)")
                for index, name in enumerate(columns.values())
            }
        )
        .drop("cells", "row_widths", "positions")
    )


def _extract_table_batches(
    container_id: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pages in _slice_batch(batch):
            tables = [
                _parse_page_table(page.as_py(), container_id) for page in pages["html"]
            ]
            result = pages.drop_columns("html")
            for index, field in enumerate(_TABLE_SCHEMA):
                column = pa.array([table[index] for table in tables], field.type)
                result = result.append_column(field, column)
            yield result


def _slice_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole pages, ending each slice once it reaches ``_SLICE_BYTES``."""
    start, size = 0, 0
    for end, length in enumerate(pc.binary_length(batch["html"]).to_pylist(), 1):
        size += length or 0
        if size >= _SLICE_BYTES or end == len(batch):
            yield batch.slice(start, end - start)
            start, size = end, 0


def _parse_page_table(page: str | None, container_id: str) -> tuple[list | None, ...]:
    if page is None:
        return None, None, None
    tokens = iter(_TOKEN.findall(page))
    _skip_to_table(tokens, container_id)
    return _read_table(tokens)


def _skip_to_table(tokens: Iterator[Token], container_id: str) -> None:
    """Consume tokens up to the first table directly under the container, or all if there is none."""
    tag_stack, id_stack = [], []
    for _, is_end_tag, tag, attributes, _ in tokens:
        tag = tag.lower()
        if is_end_tag:
            while tag in tag_stack:
                id_stack.pop()
                if tag_stack.pop() == tag:
                    break
        elif tag and tag not in _VOID_ELEMENTS:
            if (
                tag in ("table", "div", "p")
                and tag_stack[-1:] == ["p"]
                and id_stack[-1] != container_id
            ):
                del tag_stack[-1], id_stack[-1]
            if tag == "table" and id_stack[-1:] == [container_id]:
                return
            if not _is_self_closing(attributes):
                tag_stack.append(tag)
                id_stack.append(_parse_element_id(attributes))


def _is_self_closing(attributes: str) -> bool:
    """Return whether a tag ends in a slash that is not part of an unquoted attribute value."""
    matches = _ATTRIBUTE.finditer(attributes)
    return attributes.endswith("/") and all(
        match.end() < len(attributes) for match in matches
    )


def _parse_element_id(attributes: str) -> str | None:
    for name, *value_groups in _ATTRIBUTE.findall(attributes):
        if name.lower() == "id":
            return html.unescape("".join(value_groups))
    return None


def _read_table(tokens: Iterator[Token]) -> tuple[list[str], list[str], list[int]]:
    """Parse one table from the tokens. A nested table is flattened into the enclosing cell's text."""
    headers, cells, row_widths = [], [], []
    section, target_list, depth = None, None, 0
    for plain_row, is_end_tag, tag, _, text in tokens:
        tag = tag.lower()
        if plain_row:
            row = _CELL_TEXT.findall(plain_row)
            if not depth:
                target_list = None
                if section == "tbody":
                    row_widths.append(len(row))
                    cells.extend(row)
            elif target_list:
                target_list[-1] += "".join(row)
        elif tag == "table":
            depth += -1 if is_end_tag else 1
            if depth < 0:
                break
        elif not depth and tag in ("td", "th", "tr", "thead", "tbody", "tfoot"):
            target_list = None
            if tag in ("thead", "tbody", "tfoot"):
                section = None if is_end_tag else tag
            elif is_end_tag:
                continue
            elif section == "tbody" and tag == "tr":
                row_widths.append(0)
            elif section == "tbody" and tag == "td" and row_widths:
                row_widths[-1] += 1
                cells.append("")
                target_list = cells
            elif section == "thead" and tag == "th":
                headers.append("")
                target_list = headers
        if text and target_list:
            target_list[-1] += html.unescape(text)
    return headers, cells, row_widths
