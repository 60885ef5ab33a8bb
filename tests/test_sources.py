"""Test document readers against the standard library's parsers and on very large documents.

All test documents are synthetic, and many are deliberately corrupted.
"""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from macropanel.sources.csv_text import csv_records
from macropanel.sources.html_tables import extract_tables
from macropanel.sources.payloads import (
    explode_observations,
    parse_metadata,
    parse_observations,
)
from macropanel.sources.tables import read_table
from macropanel.sources.workbooks import count_sheets, decode_cells
from tests.support.builders import (
    observations,
    make_price_page,
    make_sheet_xml,
    workbook,
    write_inputs,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.documents import csv_rows, parse_result_table

# Each example checks a whole list of generated documents in one Spark job.
batch_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def texts(*fragments: str) -> st.SearchStrategy[str]:
    return st.lists(st.sampled_from(fragments), max_size=14).map("".join)


@batch_settings
@given(
    st.lists(
        texts("a", " ", ",", '"', "\n", "\r\n", ',"",', ',"x,""y""\r\n"'), min_size=60
    )
)
def test_csv_records_match_stdlib_csv_parser(frame, contents):
    files = [(str(i), content) for i, content in enumerate(contents)]
    records_df = csv_records(frame("path string, content string", files))
    expected = [
        (path, record_no, csv_rows(content)[0], record)
        for path, content in files
        for record_no, record in enumerate(csv_rows(content)[1:], 1)
    ]
    assert_same_rows(
        records_df.select("path", "record_no", "header", "fields"), expected
    )


def test_csv_with_huge_field_and_many_columns_is_not_truncated(frame):
    note = 'a,"b"\n' * 200_000
    content = (
        "note" + ",x" * 50_000 + '\n"' + note.replace('"', '""') + '"' + ',"1"' * 50_000
    )
    records_df = csv_records(
        frame("path string, content string", [("a", content)]), {"note": "note"}
    )
    assert collect_rows(records_df.select("problem", "note")) == [(None, note)]


def test_single_large_csv_is_split_across_partitions(spark, tmp_path):
    content = "n\n" + "".join(f"{i}\n" for i in range(1, 4096))
    files_df = read_table(
        spark, write_inputs(tmp_path, csv_files=[("a", None, content)]), "csv_files"
    )
    records_df = csv_records(files_df, {"n": "n"})
    assert_same_rows(
        records_df.select("record_no", "n"), [(n, str(n)) for n in range(1, 4096)]
    )
    num_partitions = records_df.selectExpr("spark_partition_id()").distinct().count()
    assert num_partitions >= min(16, spark.sparkContext.defaultParallelism)


def test_large_csv_is_split_across_partitions_with_more_files_than_cores(
    spark, frame, tmp_path
):
    num_cores = spark.sparkContext.defaultParallelism
    rows = [
        ("long", "n\n" + "1\n" * 20_000),
        *((str(n), "n\n1") for n in range(2 * num_cores)),
    ]
    input_dir = str(tmp_path / "files")
    frame("path string, content string", rows).write.option(
        "maxRecordsPerFile", 1
    ).parquet(input_dir)
    records_df = csv_records(spark.read.parquet(input_dir))
    file_partitions = collect_rows(
        records_df.selectExpr("path", "spark_partition_id()").distinct()
    )
    assert sum(path == "long" for path, _ in file_partitions) >= min(num_cores, 64)


CELL_TEXTS = texts(
    "1",
    " ",
    "&amp;",
    "&#44;",
    "<b>x</b>",
    "<br>",
    "<!--<td>-->",
    " < ",
    "<i a='>'></i>",
)


@batch_settings
@given(st.lists(st.lists(st.lists(CELL_TEXTS, max_size=3), max_size=3), min_size=15))
def test_page_tables_match_stdlib_html_parser(frame, tables):
    pages = [(page_id, make_price_page(rows)) for page_id, rows in enumerate(tables)]
    expected = [
        (page_id, headers, sum(rows, []), [len(row) for row in rows])
        for page_id, page in pages
        for headers, rows in [parse_result_table(page)]
    ]
    assert_same_rows(
        extract_tables(frame("n int, html string", pages), "results_box"), expected
    )


def test_page_tables_may_omit_optional_end_tags(frame):
    page = "<div id=box><p>note<table><thead><tr><th>a<th>b<tbody><tr><td>1<td>2<tfoot><tr><td>3"
    tables_df = extract_tables(frame("html string", [(page,)]), "box")
    assert collect_rows(tables_df) == [(["a", "b"], ["1", "2"], [2])]


@pytest.mark.parametrize(
    "opening",
    [
        '<script-loader></script-loader><div id="results_box">',
        '<style-guide>x</style-guide><div id="results_box">',
        '<div id="results_box" data-u=/x/>',
        '<div id="results_box"><span a="b"/><script>"<table>"</script>',
    ],
)
def test_custom_elements_and_slashes_do_not_break_table_extraction(frame, opening):
    page = make_price_page([("mon", "1")]).replace('<div id="results_box">', opening)
    tables_df = extract_tables(frame("html string", [(page,)]), "results_box")
    assert [tables_df.first().cells] == parse_result_table(page)[1] == [["mon", "1"]]


def test_cells_without_references_get_sequential_positions(frame):
    rows_xml = '<row><c><v>1</v></c><c r="AB1"><v>2</v></c><c><v>3</v></c></row>'
    rows_xml += "<row><c><v>4</v></c></row>"
    cells_df = decode_cells(
        frame("path string, content binary", [("a", workbook({"s": rows_xml}))])
    )
    expected = [(1, 1, "1"), (1, 28, "2"), (1, 29, "3"), (2, 1, "4")]
    assert collect_rows(cells_df.select("row_idx", "col_idx", "text")) == expected


def test_large_sheet_is_fully_decoded_with_headers(frame):
    rows_xml = make_sheet_xml([["month", "Korea"], *([i, 1] for i in range(15_000))])
    files_df = frame("path string, content binary", [("a", workbook({"s": rows_xml}))])
    counts_df = decode_cells(files_df, {"header": 1}).groupBy("header").count()
    assert_same_rows(counts_df, [("month", 15_001), ("Korea", 15_001)])


def test_corrupt_workbooks_do_not_fail_the_job(frame):
    content = workbook({"a": make_sheet_xml([["x", 1]]), "b": ""})
    truncated = [(f"cut {end}", content[:end]) for end in range(len(content))]
    bit_flipped = [
        (
            f"flip {offset}",
            content[:offset] + bytes([content[offset] ^ mask]) + content[offset + 1 :],
        )
        for offset in range(len(content))
        for mask in (1, 4, 6, 255)
    ]
    sheet_counts = collect_rows(
        count_sheets(frame("path string, content binary", truncated + bit_flipped))
    )
    assert {count for path, count in sheet_counts if path.startswith("cut")} == {None}
    assert {count for path, count in sheet_counts if path.startswith("flip")} == {
        None,
        2,
    }


@batch_settings
@given(
    st.lists(
        st.tuples(texts(" ", "[", "{}", ","), texts(" ", "]", "}", ",", "1")),
        min_size=40,
    )
)
def test_payload_must_be_exactly_one_json_object(frame, affixes):
    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except json.JSONDecodeError:
            return False

    payloads = [
        f'{prefix}{{"id": "a", "observations": []}}{suffix}'
        for prefix, suffix in affixes
    ]
    fetches_df = frame("text string, payload string", zip(payloads, payloads))
    expected = [
        (text, None if is_json_object(text) else "malformed") for text in payloads
    ]
    for parse in (parse_metadata, parse_observations):
        assert_same_rows(parse(fetches_df).select("text", "problem"), expected)


def test_duplicate_attribute_keeps_last_value(frame):
    fetches_df = frame("payload string", [('{"id": 1, "title": "x", "id": "b"}',)])
    parsed_row = parse_metadata(fetches_df).first()
    assert (parsed_row.problem, parsed_row.attributes) == (
        None,
        {"id": "b", "title": "x"},
    )


def test_unquoted_metadata_numbers_are_preserved_verbatim(frame):
    payload = r'{"id": "a\":1", "n": 1.50, "big": -12345678901234567890.10e1, "all":[1], "t":true}'
    attributes = (
        parse_metadata(frame("payload string", [(payload,)])).first().attributes
    )
    numbers = {"n": "1.50", "big": "-12345678901234567890.10e1"}
    assert attributes == {"id": 'a":1', "all": "[1]", "t": "true"} | numbers


@pytest.mark.parametrize("tail", ["]}", ", 5]}"])
def test_long_series_is_not_truncated(frame, tail):
    payload = observations(*[("2020-01-01", "1")] * 50_000).removesuffix("]}") + tail
    parsed_df = parse_observations(frame("payload string", [(payload,)]))
    assert explode_observations(parsed_df).count() == 50_000
