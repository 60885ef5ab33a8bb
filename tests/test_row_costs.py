"""Worksheet and HTML page decoding avoids redundant work. All test rows are synthetic."""

import gzip
import zipfile
from io import BytesIO

import pyarrow as pa
import pytest

from macropanel.sources import html_tables, workbooks
from tests.support.builders import make_sheet_xml


def test_small_sheets_are_coalesced_into_bounded_batches():
    sheet_size = workbooks._BATCH_CELLS // 100
    sheets = ([range(i * sheet_size, (i + 1) * sheet_size)] for i in range(250))
    batches = list(workbooks._coalesce_batches(sheets, pa.schema({"no": pa.int64()})))
    assert [len(batch) for batch in batches] == [
        100 * sheet_size,
        100 * sheet_size,
        50 * sheet_size,
    ]
    assert pa.Table.from_batches(batches)["no"].to_pylist() == list(
        range(250 * sheet_size)
    )


@pytest.mark.parametrize("count", [3, 10_000])
def test_reads_all_cells_from_small_and_large_sheets(count):
    rows_xml = make_sheet_xml([[i] for i in range(1, count + 1)])
    xml = f'<worksheet xmlns="urn:sheet"><sheetData>{rows_xml}</sheetData></worksheet>'
    expected = {(i, 1): str(i) for i in range(1, count + 1)}
    assert workbooks._read_sheet(BytesIO(xml.encode()), []) == expected


def test_deflated_parts_are_not_recompressed(monkeypatch):
    buffer = BytesIO()
    member = zipfile.ZipInfo("sheet.xml")
    member.extra = bytes.fromhex("feca02000102")
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("stored.xml", "<stored/>")
        archive.writestr(member, "<row/>" * 100, zipfile.ZIP_DEFLATED)
    with zipfile.ZipFile(buffer) as archive, monkeypatch.context() as patch:
        stored = workbooks._gzip_part(archive, "stored.xml")
        patch.delattr(gzip, "GzipFile")
        deflated = workbooks._gzip_part(archive, "sheet.xml")
        # Flip a CRC bit to simulate corruption.
        archive.getinfo("sheet.xml").CRC ^= 1
        corrupted = workbooks._gzip_part(archive, "sheet.xml")
    assert gzip.decompress(stored) == b"<stored/>"
    assert gzip.decompress(deflated) == b"<row/>" * 100
    with pytest.raises(workbooks._CORRUPT_FILE_ERRORS):
        gzip.decompress(corrupted)


def test_plain_html_row_is_one_token_and_parses_in_any_context():
    row = '<tr><td>a</td><td class="up"></td><td>1>0</td></tr>'
    assert len(html_tables._TOKEN.findall(row)) == 1
    page = (
        f'<table>{row}</table><div id="box"><table><thead><tr><th>head{row}loose</thead>'
        f"<tbody>{row}<!--{row}--><tr><td>&amp;<table>{row}</table>!</td></tr></tbody>"
        f"<tfoot>{row}</tfoot></table></div>"
    )
    assert html_tables._parse_page_table(page, "box") == (
        ["head"],
        ["a", "", "1>0", "&a1>0!"],
        [3, 1],
    )
