"""Split the XML of a large worksheet into row ranges, each a standalone worksheet document.

Scanning for row tags is far cheaper than parsing, so one task can split a sheet for many tasks to
parse in parallel.
"""

import re
from collections.abc import Iterator
from itertools import pairwise
from typing import BinaryIO

# Matches everything before the first row and captures the namespace prefix, which may be empty.
_SHEET_PROLOG = re.compile(
    rb"(?s)[^<]*(?:<\?xml[^>]*>\s*)?<(\w+:|)worksheet[\s>].*?<\1sheetData>"
)

# Column widths and views precede the rows. This limit leaves room for 16,384 columns.
_MAX_PROLOG_BYTES = 2**22


class UnsplittableSheetError(Exception):
    """Rows cannot be located by scanning for tags, so the sheet must be parsed as a whole."""


def split_row_ranges(
    xml: BinaryIO, range_bytes: int, head_rows: int
) -> Iterator[tuple[int, bytes]]:
    """Yield ``(rows_before, document)`` per range of about ``range_bytes``, split between rows.

    Rows 1 to ``head_rows`` are repeated in every document so that each cell's headers are
    available. Only rows numbered higher than ``rows_before`` belong to the range itself. Corruption
    anywhere in the sheet surfaces when one of the documents is parsed.

    Raises ``UnsplittableSheetError``, at any point during iteration, if rows are not numbered in
    ascending order or the XML has comments or other markup in which a tag could be literal text.
    """
    buffer = xml.read(_MAX_PROLOG_BYTES)
    if not (match := _SHEET_PROLOG.match(buffer)) or _may_hide_tags(
        buffer[match.start(1) : match.end()]
    ):
        raise UnsplittableSheetError
    prolog, prefix = match.group(0, 1)
    row_tag = re.compile(rb'<%srow(?=[\s/>])(?:[^>]*?\sr="([0-9]{1,9})")?' % prefix)
    closing_tags = b"</%ssheetData></%sworksheet>" % (prefix, prefix)
    xml.seek(len(prolog))

    header, rows_before, row_numbers = b"", 0, [0]
    for chunk, is_last in _iter_row_chunks(xml, b"</%srow>" % prefix, range_bytes):
        tags = [(int(tag[1] or 0), tag.start()) for tag in row_tag.finditer(chunk)]
        row_numbers = [row_numbers[-1], *(number for number, _ in tags)]
        if _may_hide_tags(chunk) or any(
            prev >= curr for prev, curr in pairwise(row_numbers)
        ):
            raise UnsplittableSheetError
        if is_last or row_numbers[-1] > head_rows:
            yield rows_before, b"".join(
                [prolog, header, chunk, b"" if is_last else closing_tags]
            )
            rows_before = row_numbers[-1]
        if row_numbers[0] <= head_rows:
            header += chunk[
                : next((offset for number, offset in tags if number > head_rows), None)
            ]


def _iter_row_chunks(
    xml: BinaryIO, end_tag: bytes, size: int
) -> Iterator[tuple[bytes, bool]]:
    """Yield ``(chunk, is_last)``, split at row boundaries. The last chunk holds the remainder."""
    buffer = bytearray(xml.read(size))
    while block := xml.read(size):
        if (
            offset := buffer.rfind(end_tag, max(len(buffer) - size - len(end_tag), 0))
        ) >= 0:
            yield bytes(buffer[: offset + len(end_tag)]), False
            del buffer[: offset + len(end_tag)]
        buffer += block
    yield bytes(buffer), True


def _may_hide_tags(markup: bytes) -> bool:
    return b"<!" in markup or b"<?" in markup
