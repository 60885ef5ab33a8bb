"""Streams over landed tables match their batch jobs after replacements, edits and failures.

All test files are synthetic.
"""

import json
import math
import time
from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from macropanel.cli import main
from macropanel.operators.exact_means import (
    compute_means_from_sums,
    compute_signed_sums,
)
from macropanel.plans.indicators.panels import short_term_panel
from macropanel.plans.indicators.releases import leading_release_merge
from macropanel.plans.landing import (
    land_cube_extracts,
    land_documents,
    land_facts,
    land_responses,
)
from macropanel.plans.monitor.facts import FACT_COLUMNS, economic_monitor
from macropanel.plans.prices.history import (
    month_partitioned_table,
    price_history_update,
)
from macropanel.plans.prices.markets import market_close_panel
from macropanel.sources.tables import get_landed_table, read_table
from macropanel.storage.store import Store
from macropanel.storage.versions import VersionedTable
from macropanel.streaming.feeds import StreamingJob
from macropanel.streaming.indicators import (
    stream_country_means,
    stream_curated_panel,
    stream_monitor_workbooks,
    stream_short_term_panel,
)
from macropanel.streaming.markets import stream_market_closes
from macropanel.streaming.prices import stream_price_upsert
from tests.support.builders import (
    make_price_page,
    make_sheet_xml,
    unreadable,
    workbook,
    write_files,
)
from tests.support.compare import assert_same_rows, collect_rows

HEADER = "LOCATION,Country,SUBJECT,TIME,Value\n"
LOOKUP_CSV_FILES = {
    "country_master.csv": "country_code,country_name,income_group,region,country_class\n"
    "KOR,한국,High,Asia,\nKOR,한국,High,Asia,\n",
    "subject_labels.csv": "subject_code,indicator\nP,output\n",
    "workbook_settings.csv": "source_file,seasonal_adj,use_flag,category,indicator\n"
    "a,no,사용,prices,cpi\nb,no,사용,prices,cpi\n",
    "instruments.csv": "url,instrument,market,kind\nu,oil,,\nv,oil,,\nw,gas,,\n",
    "price_history.csv": "row_id,instrument,period,close_price,open_price,high_price,low_price,"
    "volume,change_pct\n1,oil,mon,saved,,,,,\n",
}


@pytest.fixture
def folders(tmp_path) -> list[str]:
    write_files(tmp_path / "tables", LOOKUP_CSV_FILES)
    return [str(tmp_path / name) for name in ("downloads", "tables", "out")]


@pytest.fixture
def deliver(tmp_path):
    return lambda files: write_files(tmp_path / "downloads", files)


@pytest.fixture
def stopped(monkeypatch):
    """Run an action and inject a failure just before or after it commits the named table."""
    original_commit = VersionedTable.commit

    def run_with_failure(action, table_name: str, after_commit: bool = False) -> None:
        def failing_commit(table, version):
            is_target = table.path.endswith(table_name) and "increment" in version.notes
            if after_commit or not is_target:
                original_commit(table, version)
            if is_target:
                raise OSError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            (OSError, StreamingQueryException)
        ):
            patch.setattr(VersionedTable, "commit", failing_commit)
            action()

    return run_with_failure


def facts(**values: float) -> str:
    return HEADER + "".join(
        f"KOR,Korea,P,{period},{value}\n" for period, value in values.items()
    )


def book(**values: float) -> bytes:
    return workbook(
        {"monthly": make_sheet_xml([[None, "Korea"], *map(list, values.items())])}
    )


def test_replaced_file_is_retracted_with_negative_weight(
    spark, folders, deliver, stopped
):
    downloads_dir, tables_dir, output_dir = folders
    job = StreamingJob(Store(spark, output_dir), "copy")
    batches = []

    def run_stream() -> None:
        def record_batch(batch) -> None:
            batches.append(
                sorted(collect_rows(batch.changes.select("value", "weight")))
            )

        job.run(job.follow(tables_dir, "indicator_facts"), record_batch)

    run_stream()
    deliver(
        {
            "short_term/a.csv": facts(jan=1) + "too,short\n",
            "short_term/b.csv": facts(jan=2),
        }
    )
    stopped(lambda: land_facts(spark, downloads_dir, tables_dir), ".ledger")
    run_stream()
    assert batches == []
    for files in ({}, {"short_term/a.csv": facts(jan=30)}, {"short_term/a.csv": ""}):
        deliver(files)
        land_facts(spark, downloads_dir, tables_dir)
    run_stream()
    assert batches == [[(1, 1), (2, 1)], [(1, -1), (30, 1)], [(30, -1)]]


def test_short_term_means_handle_replacements_and_failures(
    spark, folders, deliver, stopped, tmp_path
):
    downloads_dir, tables_dir, output_dir = folders

    def run_stream():
        return stream_short_term_panel(spark, tables_dir, output_dir)

    unchanged_csv = facts(**{f"day{i}": i for i in range(20)})
    deliver(
        {
            "short_term/production.csv": facts(jan=100, feb=5),
            "short_term/group2.csv": unchanged_csv,
        }
    )
    land_facts(spark, downloads_dir, tables_dir)
    run_stream()
    deliver({"short_term/production.csv": facts(jan=200)})
    stopped(lambda: land_facts(spark, downloads_dir, tables_dir), ".ledger")
    assert collect_rows(
        run_stream().filter("period = 'jan'").select("value", "pairings")
    ) == [(100, 2)]

    land_facts(spark, downloads_dir, tables_dir)
    stopped(run_stream, "/live_short_term_means")
    stopped(run_stream, "/live_short_term_means", after_commit=True)
    means_df = run_stream()
    assert collect_rows(
        means_df.filter("period = 'jan'").select("value", "pairings")
    ) == [(200, 2)]
    expected_df = short_term_panel(spark, tables_dir).drop("frequency", "source")
    assert_same_rows(means_df.drop("pairings"), expected_df)
    assert Store(spark, output_dir).table("live_short_term_means").read().count() == 21

    write_files(
        tmp_path / "tables", {"subject_labels.csv": "subject_code,indicator\nP,other\n"}
    )
    with pytest.raises(ValueError, match="subject_labels has changed"):
        run_stream()


def test_mirror_mode_retracts_deleted_and_renamed_files(
    spark, folders, deliver, stopped, tmp_path
):
    downloads_dir, tables_dir, output_dir = folders
    source_dir = tmp_path / "downloads/short_term"
    table = get_landed_table(spark, tables_dir, "indicator_facts")

    def land_and_read(mirror: bool = True) -> list[float]:
        land_facts(spark, downloads_dir, tables_dir, mirror=mirror)
        return sorted(row.value for row in table.read("value double").collect())

    deliver(
        {
            "short_term/a.csv": facts(jan=1) + "too,short\n",
            "short_term/b.csv": facts(jan=2),
        }
    )
    assert land_and_read() == [1, 2]
    (source_dir / "a.csv").unlink()
    stopped(land_and_read, ".ledger")
    assert land_and_read(mirror=False) == [1, 2] and table.rejects().count() == 1
    assert land_and_read() == land_and_read() == [2] and table.rejects().isEmpty()

    (source_dir / "b.csv").rename(source_dir / "a.csv")
    assert land_and_read() == [2]
    statuses = [("short_term/a.csv", "new"), ("short_term/b.csv", "withdrawn")]
    assert_same_rows(table.changed_files(after=2), statuses)
    assert len(table.ledger.note("live")) == 1

    job = StreamingJob(Store(spark, output_dir), "copy")
    batches = []
    job.run(
        job.follow(tables_dir, "indicator_facts"),
        lambda batch: batches.append(
            sorted(collect_rows(batch.changes.select("value", "weight")))
        ),
    )
    assert batches == [[(1, 1), (2, 1)], [(1, -1)], [(2, -1), (2, 1)]]


def test_release_is_retracted_if_deleted_but_not_if_skipped_or_dir_missing(
    spark, folders, deliver, tmp_path
):
    downloads_dir, tables_dir, output_dir = folders

    def merge_releases() -> list[tuple]:
        return collect_rows(
            leading_release_merge(spark, tables_dir, output_dir).select(
                "value", "releases"
            )
        )

    for release in (1, 2):
        deliver({f"leading/{release}.csv": facts(jan=release)})
        land_facts(
            spark, downloads_dir, tables_dir, newest_release_only=True, mirror=True
        )
    with pytest.raises(ValueError, match="absent or empty"):
        main(
            [
                "land",
                "--downloads",
                f"{downloads_dir}-lost",
                "--input",
                tables_dir,
                "--mirror",
            ]
        )
    assert merge_releases() == [(2, 2)]
    (tmp_path / "downloads/leading/2.csv").unlink()
    main(["land", "--downloads", downloads_dir, "--input", tables_dir, "--mirror"])
    assert merge_releases() == [(1, 1)]


def test_deleted_extract_is_removed_from_cube(spark, folders, deliver, tmp_path):
    downloads_dir, tables_dir, _ = folders
    deliver(
        {
            f"cubes/{name}.csv": "Date,KOR;P;ST;M\n2020-01-01,1\n"
            for name in ("pmi", "old")
        }
    )
    land_cube_extracts(spark, downloads_dir, tables_dir)
    (tmp_path / "downloads/cubes/old.csv").unlink()
    land_cube_extracts(spark, downloads_dir, tables_dir, mirror=True)
    assert collect_rows(
        read_table(spark, tables_dir, "cube_observations").select("dataset")
    ) == [("pmi",)]


def test_deleted_workbook_is_removed_from_monitor_stream(
    spark, folders, deliver, tmp_path
):
    downloads_dir, tables_dir, output_dir = folders
    deliver({"monitor/a.xlsx": book(jan=1), "monitor/b.xlsx": book(jan=3)})
    land_documents(spark, downloads_dir, tables_dir, "workbooks")
    (tmp_path / "downloads/monitor/a.xlsx").unlink()
    land_documents(spark, downloads_dir, tables_dir, "workbooks", mirror=True)
    summary_df = stream_monitor_workbooks(spark, tables_dir, output_dir)
    assert collect_rows(summary_df.select("source_file", "mean_value")) == [("b", 3)]
    assert collect_rows(read_table(spark, tables_dir, "workbooks").select("path")) == [
        ("monitor/b.xlsx",)
    ]


def test_lookup_edits_relabel_already_aggregated_facts(
    spark, folders, deliver, stopped, tmp_path
):
    downloads_dir, tables_dir, output_dir = folders
    means_table = Store(spark, output_dir).table("live_curated_means")

    def run_stream() -> list[tuple]:
        cells_df = stream_curated_panel(spark, tables_dir, output_dir)
        return sorted(
            collect_rows(
                cells_df.select("country_name", "indicator", "value", "pairings")
            )
        )

    def land_production(korean_output: float) -> None:
        other_rows = "KOR,Korea,Q,jan,4\nKOR,Korea,,jan,10\nJPN,Japan,P,jan,7\n"
        deliver({"short_term/production.csv": facts(jan=korean_output) + other_rows})
        land_facts(spark, downloads_dir, tables_dir)

    def write_lookup(filename: str, *lines: str) -> None:
        header = LOOKUP_CSV_FILES[filename].splitlines()[0]
        write_files(tmp_path / "tables", {filename: "\n".join([header, *lines])})

    land_production(1e300)
    assert run_stream() == [("한국", "output", 1e300, 2)]

    # Edit both lookups while a batch is committed to only one of the two tables.
    land_production(1)
    stopped(run_stream, "/by_code")
    write_lookup("subject_labels.csv", "P,output", "Q,output", "Q,sales", ",output")
    write_lookup("country_master.csv", "KOR,한국,High,Asia,", "JPN,일본,High,Asia,")
    assert run_stream() == [
        ("일본", "output", 7, 1),
        ("한국", "output", 5, 3),
        ("한국", "sales", 4, 1),
    ]

    write_lookup("subject_labels.csv", "P,output", "P,output")
    stopped(run_stream, "/live_curated_means")
    stopped(run_stream, "/live_curated_means", after_commit=True)
    version = means_table.current()
    assert run_stream() == [("일본", "output", 7, 1), ("한국", "output", 1, 1)]
    assert means_table.current() == version
    written_df = means_table.read().filter(F.col("batch") == version.notes["increment"])
    assert collect_rows(written_df.select("country_name")) == [("한국",)]


def test_polling_stream_processes_landings_as_they_complete(spark, folders, deliver):
    downloads_dir, tables_dir, output_dir = folders
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_short_term_panel, spark, tables_dir, output_dir, "100 milliseconds"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                for value in (100, 2000):
                    deliver({"short_term/production.csv": facts(jan=value)})
                    land_facts(spark, downloads_dir, tables_dir)
                # The first call may return after a poll that started before the landing completed.
                query.processAllAvailable()
                query.processAllAvailable()
            finally:
                query.stop()
    assert collect_rows(future.result().select("value")) == [(2000,)]


def test_replacing_workbook_retracts_its_rows_and_reject(
    spark, folders, deliver, stopped
):
    downloads_dir, tables_dir, output_dir = folders
    store = Store(spark, output_dir)
    for files, expected_values, rejected_paths in [
        ({"a": book(jan=1, feb=2), "b": b"cut off"}, [1, 2], ["monitor/b.xlsx"]),
        ({"b": book(jan=3)}, [1, 2, 3], []),
        ({"a": b"cut off"}, [3], ["monitor/a.xlsx"]),
    ]:
        deliver({f"monitor/{name}.xlsx": content for name, content in files.items()})
        stopped(
            lambda: land_documents(spark, downloads_dir, tables_dir, "workbooks"),
            ".ledger",
        )
        land_documents(spark, downloads_dir, tables_dir, "workbooks")
        stream_monitor_workbooks(spark, tables_dir, output_dir)
        live_df = store.table("live_economic_monitor").read()
        assert sorted(row.value for row in live_df.collect()) == expected_values
        assert_same_rows(
            store.rejects("live_economic_monitor").read().select("path"),
            zip(rejected_paths),
        )
    assert_same_rows(live_df.select(*FACT_COLUMNS), economic_monitor(spark, tables_dir))


def test_retracting_huge_value_leaves_no_rounding_error_in_mean(
    spark, folders, deliver
):
    downloads_dir, tables_dir, output_dir = folders

    def land_files(a_values: dict, b_values: dict) -> None:
        deliver(
            {
                "indicator_extract/a.csv": facts(**a_values),
                "indicator_extract/b.csv": facts(**b_values),
            }
        )
        deliver(
            {"monitor/a.xlsx": book(**a_values), "monitor/b.xlsx": book(**b_values)}
        )
        for table_name in ("csv_files", "workbooks"):
            land_documents(spark, downloads_dir, tables_dir, table_name)

    land_files({"jan": 1e300, "feb": 7, "mar": "x"}, {"jan": 0.25})
    land_files({"jan": 0.5}, {"jan": 0.25})
    assert_same_rows(
        stream_country_means(spark, tables_dir, output_dir),
        [
            ("extract", "output", "한국", "월간", "jan", 4, 0.375),
            ("monitor", "cpi", "Korea", "monthly", "jan", 2, 0.375),
        ],
        tolerance=0,
    )
    assert Store(spark, output_dir).rejects("live_extract_means").read().isEmpty()


def test_replacing_page_restores_rows_it_superseded(spark, folders, deliver):
    downloads_dir, tables_dir, output_dir = folders
    pages = {
        "v": make_price_page([("tue", "older")]),
        "u": make_price_page([(day, "wrong") for day in ("mon", "tue", "wed", "thu")]),
        "w": make_price_page([("mon", "other")]),
    }
    common_fields = {"batch_seq": 1, "fetched_at": "2021-03-14T02:30:00"}
    entries = [
        json.dumps(
            common_fields
            | {"path": f"pages/{url}.html", "page_id": page_id, "url": url}
        )
        for page_id, url in enumerate(pages)
    ]
    deliver({"page_lists/a.json": "\n".join(entries)})
    for page_batch in (pages, {"u": make_price_page([("thu", "right")])}):
        deliver({f"pages/{url}.html": page for url, page in page_batch.items()})
        land_responses(spark, downloads_dir, tables_dir, "price_pages")
        live_df = stream_price_upsert(spark, tables_dir, output_dir).drop("page_id")
        assert_same_rows(live_df, price_history_update(spark, tables_dir, output_dir))
    expected = [("mon", "saved"), ("tue", "older"), ("thu", "right"), ("mon", "other")]
    assert_same_rows(live_df.select("period", "close_price"), expected)


@pytest.fixture
def save_pages(spark, folders, deliver):
    """Write, list and land price pages from a ``{(page_id, url): {period: close}}`` mapping."""

    def write_and_land(pages: dict) -> None:
        for (page_id, url), closes in pages.items():
            entry = {
                "path": f"pages/{page_id}.html",
                "page_id": page_id,
                "url": url,
                "batch_seq": 1,
            }
            line = json.dumps(entry | {"fetched_at": "2021-03-14T02:30:00"})
            deliver(
                {
                    entry["path"]: make_price_page(closes.items()),
                    f"page_lists/{page_id}.json": line,
                }
            )
        land_responses(spark, *folders[:2], "price_pages")

    return write_and_land


def test_market_closes_handle_page_updates_failures_and_edits(
    spark, folders, save_pages, stopped, tmp_path
):
    _, tables_dir, output_dir = folders
    store = Store(spark, output_dir)
    kinds = ["crude_oil"]

    def run_stream():
        return stream_market_closes(spark, tables_dir, output_dir, kinds=kinds)

    def write_instruments(*lines: str) -> None:
        content = "url,instrument,market,kind\n" + "".join(
            f"{line},crude_oil\n" for line in lines
        )
        write_files(tmp_path / "tables", {"instruments.csv": content})

    def list_january_files(table_name: str) -> list[str]:
        return (
            month_partitioned_table(store, table_name, "any")
            .read_spans("2021-01", "2021-01")
            .inputFiles()
        )

    write_instruments("u,oil,KOR", "v,oil,KOR")
    save_pages(
        {
            (1, "u"): {"2021-01-29": "1", "2021-02-01": "2"},
            (2, "v"): {"2021-02-02": "3"},
            (3, "u"): dict.fromkeys(
                ["2021-02-01", "2021-02-02", "2021-03-01", "mon"], "99"
            ),
            (4, "w"): {"2021-01-29": "1,000"},
            (5, "v"): {},
        }
    )
    assert sorted(collect_rows(run_stream().select("crude_oil"))) == [
        (1,),
        *[(99,)] * 4,
    ]
    assert collect_rows(store.rejects("live_page_closes").read().select("page_id")) == [
        (5,)
    ]

    save_pages({(3, "u"): {"2021-02-03": "4"}, (5, "v"): {"2021-02-04": "5"}})
    with unreadable(
        list_january_files("live_page_closes")
        + list_january_files("live_market_closes")
    ):
        stopped(run_stream, "out/live_page_closes", after_commit=True)
        run_stream()
    days = ["2021-01-29", *(f"2021-02-0{day}" for day in range(1, 5))]
    expected = [("KOR", day, float(i)) for i, day in enumerate(days, 1)]
    assert_same_rows(
        store.table("live_market_closes").read(), [*expected, ("KOR", "mon", None)]
    )
    assert collect_rows(store.rejects("live_market_closes").read()) == [
        ("oil", "mon", "saved")
    ]

    write_instruments("u,oil,KOR", "w,gas,JPN")
    corrected_csv = LOOKUP_CSV_FILES["price_history.csv"].replace("saved", "7")
    write_files(tmp_path / "tables", {"price_history.csv": corrected_csv})
    with unreadable(read_table(spark, tables_dir, "price_pages").inputFiles()):
        closes_df = run_stream()
    assert {("JPN", "2021-01-29", 1000), ("KOR", "mon", 7)} < set(
        collect_rows(closes_df)
    )
    assert_same_rows(
        closes_df, market_close_panel(spark, tables_dir, kinds=kinds).drop("position")
    )


def test_means_remain_exact_after_retracting_extreme_values(frame):
    rng = Random(0)
    extremes = [math.inf, -math.inf, 0.0, 5e-324, 256.0]
    extremes += [math.nextafter(limit, 0) for limit in (256, math.inf)]
    values = extremes + [
        rng.gauss(0, 1) * 10.0 ** rng.randint(-30, 30) for _ in range(300)
    ]
    retained_rows = [
        (str(i % 9), value, i % 3 + 1) for i, value in enumerate(values[2:])
    ]
    retracted_rows = [(str(i % 10), value, 10**12) for i, value in enumerate(values)]
    inf_rows = [("inf", math.inf, 1), ("nan", math.inf, 1), ("nan", -math.inf, 1)]
    ignored_rows = [(None, 1.0, 1), ("0", None, 1), ("0", math.nan, 1)]

    def sum_by_key(rows):
        return compute_signed_sums(
            frame("key string, value double, weight bigint", rows), ["key"]
        )

    initial_df = compute_means_from_sums(
        sum_by_key(retained_rows + retracted_rows + inf_rows + ignored_rows), ["key"]
    )
    retractions_df = sum_by_key(
        (key, value, -weight) for key, value, weight in retracted_rows
    )
    final_df = compute_means_from_sums(
        initial_df.select("key", F.inline("sums")).union(retractions_df), ["key"]
    )

    expected = [("9", None, 0), ("inf", math.inf, 1), ("nan", math.nan, 2)]
    for key in map(str, range(9)):
        group_values = [
            Fraction(value)
            for k, value, weight in retained_rows
            if k == key
            for _ in range(weight)
        ]
        expected.append(
            (key, float(sum(group_values) / len(group_values)), len(group_values))
        )
    assert_same_rows(final_df.drop("sums"), expected, tolerance=1e-15)
    assert_same_rows(
        final_df.filter("count > 0"),
        compute_means_from_sums(sum_by_key(retained_rows + inf_rows), ["key"]),
        0,
    )
