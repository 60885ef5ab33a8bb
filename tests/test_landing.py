"""Tests for change detection and failure recovery during landing, using synthetic files."""

import json
from datetime import date

import pytest

from macropanel.plans.folders import (
    history_from_saved_pages,
    panel_from_saved_answers,
    refresh_download_cells,
)
from macropanel.plans.indicators.releases import leading_release_merge
from macropanel.plans.landing import (
    land_cube_extracts,
    land_documents,
    land_facts,
    land_responses,
)
from macropanel.plans.overview.raw_files import workbook_cells
from macropanel.plans.series.revisions import series_vintages
from macropanel.sources.landed import LandedTable
from macropanel.sources.tables import (
    TABLE_SCHEMAS,
    append_rows,
    get_landed_table,
    read_table,
    table_path,
)
from macropanel.storage.store import Store
from macropanel.storage.versions import VersionedTable
from macropanel.streaming.feeds import StreamingJob
from macropanel.streaming.series import stream_observation_upsert
from tests.support.builders import (
    observations,
    make_price_page,
    make_sheet_xml,
    workbook,
    write_files,
)
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture
def folders(tmp_path) -> list[str]:
    return [str(tmp_path / name) for name in ("downloads", "tables", "out")]


@pytest.fixture
def deliver(tmp_path):
    return lambda files: write_files(tmp_path / "downloads", files)


def make_listing_jsonl(*entries: dict) -> str:
    return "\n".join(
        json.dumps({"fetched_at": "2021-03-14T02:30:00"} | entry) for entry in entries
    )


def test_replaced_release_overwrites_its_facts_and_history(spark, folders, deliver):
    downloads_dir, input_dir, output_dir = folders
    header = "LOCATION,Subject,TIME,Value\n"
    deliver({"leading/1.csv": header + "A,x,jan,1\n"})
    for records, expected in [
        ("A,x,jan,2\nA,x,feb,2\n", [("jan", 2.0, 2), ("feb", 2.0, 1)]),
        (
            'A,"two\nlines, ""quoted""",feb,3\nA,5",mar,4',
            [("jan", 1.0, 1), ("feb", 3.0, 1), ("mar", 4.0, 1)],
        ),
    ]:
        deliver({"leading/2.csv": header + records})
        land_facts(spark, downloads_dir, input_dir)
        history = leading_release_merge(spark, input_dir, output_dir)
        assert_same_rows(history.select("period", "value", "releases"), expected)


def test_failed_landing_leaves_table_unchanged_and_retry_succeeds(
    spark, folders, deliver, monkeypatch
):
    downloads_dir, input_dir, _ = folders

    def land_workbook(text: str) -> None:
        deliver({"monitor/a.xlsx": workbook({"s": make_sheet_xml([[text]])})})
        land_documents(spark, downloads_dir, input_dir, "workbooks")

    def fail_commit(*_):
        raise OSError("stopped by the test")

    land_workbook("old")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionedTable, "commit", fail_commit)
        land_workbook("revised")
    assert collect_rows(workbook_cells(spark, input_dir).select("text")) == [("old",)]
    land_workbook("revised")
    assert collect_rows(workbook_cells(spark, input_dir).select("text")) == [
        ("revised",)
    ]


def test_file_is_marked_replaced_only_when_content_changes(spark, folders, deliver):
    downloads_dir, _, output_dir = folders
    unchanged_csv = 'a,b\n"é\r\nx",\n1,2,3\n'
    deliver(
        {
            "x/same, 5%.csv": unchanged_csv,
            "emptied.csv": "a\n1\n",
            "y/book.xlsx": b"cut off",
        }
    )
    assert_same_rows(
        refresh_download_cells(spark, downloads_dir, output_dir).drop("status"),
        [
            ("x/same, 5%.csv", 1, 4, 1),
            ("emptied.csv", 1, 1, 0),
            ("y/book.xlsx", 0, 0, 1),
        ],
    )
    workbook_bytes = workbook({"s": make_sheet_xml([["abc", 12]])})
    deliver(
        {
            "x/same, 5%.csv": unchanged_csv,
            "emptied.csv": "",
            "y/book.xlsx": workbook_bytes,
            "b.csv": "a",
        }
    )
    assert_same_rows(
        refresh_download_cells(spark, downloads_dir, output_dir),
        [
            ("x/same, 5%.csv", "unchanged", 1, 4, 1),
            ("emptied.csv", "replaced", 0, 0, 0),
            ("y/book.xlsx", "replaced", 2, 5, 0),
            ("b.csv", "new", 0, 0, 0),
        ],
    )
    assert (
        spark.read.parquet(f"{output_dir}/download_cells")
        .filter("path LIKE 'x/%'")
        .count()
        == 2
    )


def test_unpivots_series_columns_in_cube_extract(spark, folders, deliver):
    downloads_dir, input_dir, _ = folders
    deliver(
        {
            "cubes/pmi.csv": "date,KOR;I1;;M,JPN;I2;ST;M\n2020-01-01,50,\n2020-02-01,x,49\n1\n"
        }
    )
    land_cube_extracts(spark, downloads_dir, input_dir)
    assert_same_rows(
        read_table(spark, input_dir, "cube_observations").drop("loaded_at"),
        [
            ("pmi", "KOR", "I1", None, "M", date(2020, 1, 1), 50.0),
            ("pmi", "JPN", "I2", "ST", "M", date(2020, 2, 1), 49.0),
        ],
    )
    rejects = LandedTable(spark, table_path(input_dir, "cube_observations")).rejects()
    assert_same_rows(
        rejects.drop("path"), [("not_a_number", "x"), ("field_count", "1")]
    )


def test_panel_from_saved_responses_uses_extra_columns_as_keys(
    spark, folders, deliver, tmp_path
):
    sheet = (
        "row_id,value,sheet,series_id,title,observation_start,observation_end,frequency_short,"
        "units,seasonal_adjustment,last_updated,indicator,seq,desk no.\n"
        "1,,codes,A,,,,,,,,,,\n2,,codes,B,,,,,,,,,,\n"
        "3,v,curated,A,t,s,e,,u,,l,rate,,1\n4,v,curated,A,t,s,e,,u,,l,rate,,2\n"
        "5,v,curated,A,t,s,e,,u,,l,lost,,\n6,v,curated,B,t,s,e,,u,,l,rate,,1\n"
    )
    write_files(tmp_path / "tables", {"series_sheets.csv": sheet})
    response = observations(("2020-01-01", "1"), ("2020-01-01", "2"))
    fetches = [
        {
            "path": f"answers/{i}.json",
            "fetch_id": i,
            "batch_seq": i,
            "series_id": series,
        }
        for i, series in enumerate("ABBA")
    ]
    deliver(
        {"answers/0.json": response, "answers/1.json": response, "answers/2.json": ""}
    )
    deliver(
        {
            "answer_lists/a.json": make_listing_jsonl(
                *(f | {"kind": "observations"} for f in fetches)
            )
        }
    )
    panel = panel_from_saved_answers(spark, *folders)
    assert panel.columns[4:7] == ["coverage", "value_", "desk no."]
    keys = "A", "t", "u", "l", "s~e", "v"
    assert_same_rows(
        panel, [(*keys, desk, date(2020, 1, 1), "rate", 1.5, 0) for desk in "12"]
    )


def test_history_from_saved_pages_preserves_unknown_columns(
    spark, folders, deliver, tmp_path
):
    write_files(
        tmp_path / "tables",
        {"instruments.csv": "url,instrument,market,kind\nu,oil,,\n"},
    )
    pages = {
        "pages/1.html": make_price_page([("mon", "1")]),
        "pages/2.html": make_price_page(
            [("", "mon", "x", "9")], ["Bid", "날짜", "Bid", "bid"]
        ),
        "pages/3.html": make_price_page([("7",)], ["종가"]),
    }
    entries = (
        {"path": path, "page_id": i, "batch_seq": i, "url": "u"}
        for i, path in enumerate(pages)
    )
    deliver(pages | {"page_lists/a.json": make_listing_jsonl(*entries)})
    expected = [("oil", "mon", "Bid", "", 1), ("oil", "mon", "bid", "9", 1)]
    assert_same_rows(history_from_saved_pages(spark, *folders), expected)
    deliver({"pages/2.html": "blocked"})
    assert collect_rows(history_from_saved_pages(spark, *folders)) == [
        ("oil", "mon", "종가", "1", 0)
    ]


def test_streaming_landed_facts_skips_malformed_records(spark, folders, deliver):
    downloads_dir, input_dir, output_dir = folders
    deliver({"short_term/a.csv": "LOCATION,Value\nA,1\nB,2,3\n"})
    land_facts(spark, downloads_dir, input_dir)
    job = StreamingJob(Store(spark, output_dir), "copy")
    facts = job.follow(input_dir, "indicator_facts")
    job.run(facts, lambda batch: job.table.apply(batch.added, batch.number))
    assert collect_rows(job.table.read().select("location")) == [("A",)]


def fetch(fetch_id: int, path: str = "answers/A.json") -> dict:
    metadata = {"series_id": "A", "kind": "observations"}
    return {"path": path, "fetch_id": fetch_id, "batch_seq": fetch_id} | metadata


def test_overwritten_response_file_adds_vintage(spark, folders, deliver):
    downloads_dir, input_dir, output_dir = folders
    original = observations(("2020-01-01", "1"))
    revised = observations(("2020-01-01", "22"))

    def land_files(files: dict) -> tuple[list, list]:
        deliver(files)
        land_responses(spark, downloads_dir, input_dir, "series_fetches")
        fetches = read_table(spark, input_dir, "series_fetches").select(
            "fetch_id", "payload"
        )
        rejects = get_landed_table(spark, input_dir, "series_fetches").rejects()
        return sorted(collect_rows(fetches)), sorted(
            row.problem for row in rejects.collect()
        )

    original_only = [(1, original)]
    assert land_files(
        {"answers/A.json": original, "answer_lists/1": make_listing_jsonl(fetch(1))}
    ) == (original_only, [])
    assert land_files({"answers/A.json": revised}) == (original_only, [])
    both_vintages = [(1, original), (3, revised)]
    assert land_files({"answer_lists/2": make_listing_jsonl(fetch(2), fetch(3))}) == (
        both_vintages,
        ["overwritten"],
    )
    assert land_files({"answer_lists/3": make_listing_jsonl(fetch(4))}) == (
        both_vintages,
        ["not_saved", "overwritten"],
    )

    assert sorted(row.value for row in series_vintages(spark, input_dir).collect()) == [
        1,
        22,
    ]
    latest = stream_observation_upsert(spark, input_dir, output_dir)
    assert collect_rows(latest) == [("A", date(2020, 1, 1), 22, 3)]


def test_rejects_invalid_listing_lines_and_lands_valid_responses(
    spark, folders, deliver
):
    downloads_dir, input_dir, _ = folders
    lines = [make_listing_jsonl(fetch(i, f"answers/{i}.json")) for i in range(8)]
    malformed = [
        "not json",
        "[]",
        "null",
        lines[2][:-9],
        lines[3] + lines[3],
        f"{lines[4]}] x",
    ]
    malformed += [
        lines[5].replace(": 5,", ': "five",'),
        lines[6].replace('"kind"', '"sort"'),
    ]
    conflicting = [lines[7], lines[7].replace('"A"', '"B"')]
    deliver({f"answers/{i}.json": "{}" for i in range(8)})
    content = "\n".join([lines[0], "", *malformed, lines[1], lines[1], *conflicting])
    deliver({"answer_lists/a.json": "\N{BYTE ORDER MARK}" + content})
    land_responses(spark, downloads_dir, input_dir, "series_fetches")
    assert_same_rows(
        read_table(spark, input_dir, "series_fetches").select("fetch_id"), [(0,), (1,)]
    )
    assert_same_rows(
        get_landed_table(spark, input_dir, "series_fetches").rejects().drop("path"),
        [*(("malformed", line) for line in malformed), ("repeated_id", conflicting[1])],
    )


def test_landing_and_appending_are_mutually_exclusive(spark, frame, folders):
    downloads_dir, input_dir, _ = folders
    append_rows(frame(TABLE_SCHEMAS["csv_files"], [("a",)]), input_dir, "csv_files")
    with pytest.raises(ValueError, match="not landed"):
        land_documents(spark, downloads_dir, input_dir, "csv_files")
    land_documents(spark, downloads_dir, input_dir, "workbooks")
    assert read_table(spark, input_dir, "workbooks").isEmpty()
    with pytest.raises(ValueError, match="landed table"):
        append_rows(frame(TABLE_SCHEMAS["workbooks"], []), input_dir, "workbooks")


def test_inventory_recounts_only_changed_files_after_failure(
    spark, folders, deliver, tmp_path, monkeypatch
):
    downloads_dir, _, output_dir = folders

    def fail_replace(*_, **__):
        raise OSError("stopped by the test")

    deliver({"a.csv": "n\n1\n", "b.csv": "n\n2\n"})
    refresh_download_cells(spark, downloads_dir, output_dir)
    for file in (tmp_path / "out" / "download_cells").rglob("*.parquet"):
        file.write_bytes(b"corrupted by the test, so that reading it would fail")
    deliver({"b.csv": "n\n333\n4\n"})
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(VersionedTable, "replace", fail_replace)
        refresh_download_cells(spark, downloads_dir, output_dir)
    expected = [("a.csv", "unchanged", 1, 1, 0), ("b.csv", "replaced", 2, 4, 0)]
    assert_same_rows(refresh_download_cells(spark, downloads_dir, output_dir), expected)
