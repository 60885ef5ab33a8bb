"""Test that large files and directories are split across tasks. All files are synthetic."""

from collections import Counter
from datetime import date, timedelta
from io import BytesIO
from random import Random
from xml.etree import ElementTree

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from macropanel.plans.cubes.pmi import filter_monthly_pmi
from macropanel.plans.landing import land_cube_extracts, land_facts
from macropanel.sources.csv_files import CsvFiles, read_csv
from macropanel.sources.csv_text import field_value
from macropanel.sources.folders import list_files, with_content
from macropanel.sources.sheet_ranges import split_row_ranges
from macropanel.sources.tables import append_rows, read_table
from macropanel.sources.workbooks import count_sheets, decode_cells
from tests.support.builders import make_sheet_xml, workbook, write_files
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.documents import csv_rows, parse_workbook_sheets

FILES_SCHEMA = "path string, content binary"


def csv_files(spark, folder, contents: dict, **options) -> CsvFiles:
    write_files(folder, contents)
    return CsvFiles(list_files(spark, str(folder), "*.csv"), str(folder), **options)


@pytest.mark.parametrize("range_bytes", [1, 3, 11, 10_000])
def test_records_are_independent_of_split_boundaries(spark, tmp_path, range_bytes):
    rng = Random(range_bytes)
    tokens = [
        "a",
        "금",
        " ",
        ",",
        ",",
        '"',
        '""',
        "\n",
        "\n",
        "\r\n",
        ',"",',
        ',"x,""y""\r\n"',
    ]
    prefixes = ["", "", "\N{BYTE ORDER MARK}", "\n" * 4095, "h" * 4095 + "\r\n"]
    contents = {
        f"{i}.csv": rng.choice(prefixes) + "".join(rng.choices(tokens, k=i % 40))
        for i in range(160)
    }
    records = csv_files(spark, tmp_path, contents, range_bytes=range_bytes).records(
        names=F.col("header")
    )
    expected = [
        (path, rows[0], record, None if len(record) == len(rows[0]) else "field_count")
        for path, rows in zip(contents, map(csv_rows, contents.values()))
        for record in rows[1:]
    ]
    actual = records.select(
        "path", "names", F.transform("fields", field_value), "problem"
    )
    assert_same_rows(actual, expected)


def test_lands_csv_with_record_like_multiline_fields_in_parallel(spark, tmp_path):
    notes = [
        "XXX,decoy,9\n" * (i % 7 if i != 900 else 2000) + 'say "hi"'
        for i in range(3000)
    ]
    escaped_notes = (note.replace('"', '""') for note in notes)
    lines = (f'L{i},"{note}",{i}\n' for i, note in enumerate(escaped_notes))
    content = "LOCATION,Subject,Value\n" + "".join(lines)
    downloads_dir = write_files(tmp_path / "in", {"short_term/a.csv": content})
    input_dir = str(tmp_path)
    land_facts(spark, downloads_dir, input_dir, range_bytes=5000)
    facts = read_table(spark, input_dir, "indicator_facts")
    expected = [(f"L{i}", note, float(i)) for i, note in enumerate(notes)]
    assert_same_rows(facts.select("location", "subject_name", "value"), expected)
    assert len(facts.inputFiles()) >= 8


def test_unclosed_quote_or_oversized_header_yields_one_truncated_reject(
    spark, tmp_path
):
    contents = {"a.csv": 'n\n1\n"2\n' + "3\n" * 50_000, "b.csv": "n" * 100_000}
    files = csv_files(
        spark, tmp_path, contents, range_bytes=1000, max_record_bytes=6000
    )
    actual = read_csv(files, {"n": "n"}).select(
        "path", "problem", F.length("rejected_text")
    )
    expected_rejects = [(path, "record_too_long", 4096) for path in contents]
    assert_same_rows(actual, [("a.csv", None, None), *expected_rejects])


def test_raises_if_file_changes_after_listing(spark, tmp_path):
    files = csv_files(spark, tmp_path, {"a.csv": "n\n1\n"})
    write_files(tmp_path, {"a.csv": "n\n22\n"})
    with pytest.raises(PythonException, match="has changed since it was listed"):
        files.records().collect()


def test_splits_large_extract_without_copying_header_to_records(spark, tmp_path):
    days = [date(2000, 1, 1) + timedelta(i) for i in range(60)]
    series = range(700)
    header = ",".join(["date", *(f'"C{i},\n;S;;M"' for i in series)])
    lines = (
        ",".join([str(day), *(str(i) * (i % 3 > 0) for i in series)]) for day in days
    )
    downloads_dir = write_files(
        tmp_path / "in", {"cubes/wide.csv": "\n".join([header, *lines])}
    )
    land_cube_extracts(spark, downloads_dir, str(tmp_path), range_bytes=4000)
    cube = read_table(spark, str(tmp_path), "cube_observations")
    expected = [
        (f"C{i},\n", None, day, float(i)) for day in days for i in series if i % 3
    ]
    assert_same_rows(cube.select("country", "measure", "period", "value"), expected)
    assert len(cube.inputFiles()) >= 8
    extracts = CsvFiles(list_files(spark, downloads_dir, "cubes/*.csv"), downloads_dir)
    assert "header" not in extracts.records().columns


def test_dataset_filter_prunes_other_partitions(spark, tmp_path, capsys):
    def make_extract(value: int) -> str:
        return f"date,KOR;I1;;M\n2020-01-01,{value}\n"

    downloads_dir, landed_dir, copied_dir = (
        str(tmp_path / name) for name in ("in", "landed", "copied")
    )
    paths = ["cubes/pmi/a.csv", "cubes/pmi/b.csv", "cubes/007.csv", "cubes/a=b 5%.csv"]
    for files in (
        dict.fromkeys(paths, make_extract(1)),
        {paths[0]: make_extract(50), paths[2]: make_extract(70)},
    ):
        write_files(tmp_path / "in", files)
        land_cube_extracts(spark, downloads_dir, landed_dir)
    append_rows(
        read_table(spark, landed_dir, "cube_observations"),
        copied_dir,
        "cube_observations",
    )
    cubes = [
        read_table(spark, input_dir, "cube_observations")
        for input_dir in (landed_dir, copied_dir)
    ]
    assert_same_rows(*cubes)
    expected = [("pmi", 50.0), ("pmi", 1.0), ("007", 70.0), ("a=b 5%", 1.0)]
    assert_same_rows(cubes[0].select("dataset", "value"), expected)

    for file in tmp_path.rglob("dataset=*/*.parquet"):
        if file.parent.name != "dataset=pmi":
            file.write_bytes(b"corrupted by the test")
    for cube in cubes:
        assert_same_rows(filter_monthly_pmi(cube).select("value"), [(50.0,), (1.0,)])
        filter_monthly_pmi(cube).explain("formatted")
        assert "PartitionFilters: [isnotnull(dataset" in capsys.readouterr().out


def test_parses_workbook_sheets_in_parallel(frame):
    workbook_bytes = workbook(
        {f"tab {i}": make_sheet_xml([[i, "x"]] * 50) for i in range(12)}
    )
    cells = decode_cells(
        frame(FILES_SCHEMA, [("a", workbook_bytes)]),
        refine=lambda df: df.withColumn("task", F.spark_partition_id()),
    )
    assert cells.count() == 12 * 100
    assert cells.select("task").distinct().count() >= 8


def test_rejects_entire_workbook_if_any_sheet_is_corrupt(frame):
    valid_sheets = {f"tab {i}": make_sheet_xml([[i]]) for i in range(5)}
    rng = Random(0)
    shared_strings = [f"<t>{rng.random()}</t>" for _ in range(500)]
    workbooks = {
        "whole": workbook(valid_sheets, shared_strings),
        "no sheets": workbook({}),
        "cut off": workbook(valid_sheets)[:-30],
        "bad sheets": workbook(
            valid_sheets | {"x": "<row>", "y": '<row><c t="s"><v>7</v></c></row>'}
        ),
    }
    files = frame(FILES_SCHEMA, workbooks.items())
    expected = [("whole", str(i), None) for i in range(5)]
    expected += [(path, None, "unreadable") for path in ("cut off", "bad sheets")]
    assert_same_rows(decode_cells(files).select("path", "text", "problem"), expected)
    assert_same_rows(count_sheets(files), zip(workbooks, [5, 0, None, None]))


@pytest.mark.parametrize("range_bytes", [7, 3000])
def test_parses_large_sheet_in_parallel_and_preserves_headers(frame, range_bytes):
    rng = Random(range_bytes)
    cell_values = [None, None, 1.5, "</row>", "금 & <row r='1'>"]
    workbook_bytes = workbook(
        {"long": make_sheet_xml([rng.choices(cell_values, k=6) for _ in range(400)], 2)}
    )
    cells = decode_cells(
        frame(FILES_SCHEMA, [("a", workbook_bytes)]),
        {"absent": 1, "name": 3, "unit": 5},
        refine=lambda df: df.withColumn("task", F.spark_partition_id()),
        range_bytes=range_bytes,
    )
    grid = parse_workbook_sheets(workbook_bytes)["long"]
    expected = [
        (
            row,
            column,
            grid.get((row, 1)),
            text,
            *(grid.get((i, column)) for i in (1, 3, 5)),
            None,
        )
        for (row, column), text in grid.items()
    ]
    assert_same_rows(cells.drop("path", "sheet", "task"), expected)
    assert cells.select("task").distinct().count() >= 8


def test_split_and_unsplit_parsing_match_for_irregular_and_corrupt_sheets(frame):
    top_rows = make_sheet_xml([["a", 1]] * 20)
    bottom_rows = make_sheet_xml([["b", 2]] * 20, 30)
    cdata_row = f'<row r="25"><c t="inlineStr"><is><t><![CDATA[{bottom_rows}]]></t></is></c></row>'
    sheets = {
        "comment": f"{top_rows}<!-- {bottom_rows} -->",
        "quoted rows": top_rows + cdata_row,
        "unnumbered": top_rows + "<row><c><v>7</v></c></row>" * 20,
        "out of order": bottom_rows + top_rows,
        "repeated": top_rows + top_rows.replace(">a<", ">c<"),
        "empty rows": top_rows
        + '<row r="21"/>\n<row spans="1:2" r="22"></row>\n'
        + bottom_rows,
        "bad middle": f'{top_rows}<row r="25"><c></row>{bottom_rows}',
        "bad end": f"{top_rows}{bottom_rows}<",
    }
    files = frame(
        FILES_SCHEMA, [(name, workbook({"tab": xml})) for name, xml in sheets.items()]
    )
    split_cells = decode_cells(files, {"name": 1}, range_bytes=300)
    assert_same_rows(split_cells, decode_cells(files, {"name": 1}))
    expected_counts = [(name, None if name.startswith("bad") else 1) for name in sheets]
    assert_same_rows(count_sheets(files, range_bytes=300), expected_counts)


def test_splits_namespace_prefixed_xml_into_bounded_documents():
    rows = "".join(
        f'\n<x:row r="{i}"><x:c><x:v>1</x:v></x:c></x:row>' for i in range(1, 500)
    )
    xml = (
        '\N{BYTE ORDER MARK}<?xml version="1.0"?>\r\n<x:worksheet xmlns:x="urn:test"><x:cols/>'
        f"<x:sheetData>{rows}</x:sheetData><x:rowBreaks/></x:worksheet>"
    )
    covered_rows = []
    for row_offset, document in split_row_ranges(
        BytesIO(xml.encode()), 500, head_rows=2
    ):
        row_numbers = [int(row.get("r")) for row in ElementTree.fromstring(document)[1]]
        assert row_numbers[:2] == [1, 2] and len(document) < 1000
        covered_rows += [i for i in row_numbers if i > row_offset]
    assert covered_rows == list(range(1, 500))


def test_reads_file_metadata_for_large_directory_in_parallel(spark, tmp_path):
    pages = {f"pages/{i}.html": "x" * (i % 3) for i in range(25_000)}
    pages |= {f"pages/folder{i}.html/inner.html": "y" for i in range(20)}
    folder = write_files(tmp_path, pages | {f"pages/.{i}.html": "" for i in range(20)})
    (tmp_path / "pages/dangling.html").symlink_to(tmp_path / "absent")
    files = list_files(spark, folder, "pages/*.html")
    assert_same_rows(
        files.select("path", "size"),
        [(path, len(text)) for path, text in pages.items()],
    )
    assert files.filter("modified_at IS NULL").isEmpty()
    files_per_task = Counter(collect_rows(files.select(F.input_file_name())))
    assert len(files_per_task) > 8 and max(files_per_task.values()) <= 10_000


def test_listing_includes_nested_and_empty_files_and_skips_hidden_files(
    spark, tmp_path
):
    included = {
        "a/1.csv": "x",
        "a/b/c/금 5%+[2].csv": "yy",
        "a/empty.csv": "",
        "z/d.csv/2.txt": "z",
    }
    excluded = [
        "a/.draft.csv",
        "a/_temporary/3.csv",
        "a/4.csv.bak",
        "ab/5.csv",
        "6.csv",
    ]
    folder = write_files(
        tmp_path / "down loads %20", included | dict.fromkeys(excluded, "x")
    )
    files = list_files(spark, folder, "a/*.csv", "a/b/*.csv", "z/*.txt", "absent/*.csv")
    assert_same_rows(
        files.select("path", "size"),
        [(path, len(text)) for path, text in included.items()],
    )
    assert files.filter("modified_at IS NULL").isEmpty()
    assert list_files(spark, f"{folder}/absent", "*.csv").isEmpty()

    missing_file = files.limit(1).withColumn("path", F.lit("a/gone.csv"))
    contents = with_content(files.union(missing_file), folder).select("path", "content")
    assert_same_rows(
        contents, [(path, text.encode()) for path, text in included.items()]
    )


def test_listing_plan_size_is_independent_of_file_count(spark, tmp_path, capsys):
    plans = []
    for name, count in {"a": 100, "b": 20_000}.items():
        pages = {f"{i % 20}/page{i}.html": "" for i in range(count)}
        files = list_files(spark, write_files(tmp_path / name, pages), "*.html")
        assert len(set(collect_rows(files.select("path")))) == count
        assert len(files.inputFiles()) > 8
        files.explain("formatted")
        plans.append(capsys.readouterr().out)
    assert "page7" not in plans[1]
    assert len(plans[1]) == pytest.approx(len(plans[0]), rel=0.05)
