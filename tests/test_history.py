"""Tests for incremental updates to history tables partitioned by month and bucket."""

from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from macropanel.functions.periods import month_partition
from macropanel.plans.prices.history import (
    month_partitioned_table,
    history_table,
    price_history_months,
    price_history_update,
)
from macropanel.plans.prices.markets import market_close_panel
from macropanel.sources.tables import TABLE_SCHEMAS, append_rows
from macropanel.storage.history import HistoryTable
from macropanel.storage.store import Store
from macropanel.storage.versions import VersionedTable
from tests.support import brute_force
from tests.support.awkward import NOON
from tests.support.builders import make_price_page, unreadable, write_inputs
from tests.support.compare import assert_same_rows, collect_rows

NAMES = [f"index {i}" for i in range(12)]
DAYS = [date(2020, 12, 20) + timedelta(i) for i in range(45)]


def label(day: date) -> str:
    return f"{day:%Y}년 {day:%m}월 {day:%d}일"


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "out"))


@pytest.fixture
def update(spark, frame, store, tmp_path):
    """Seed the history for all instruments and days, and return a function to merge new pages."""
    seed_rows = [(name, label(day), "old") for name in NAMES for day in DAYS]
    input_dir = write_inputs(
        tmp_path / "in",
        price_history=[(i, *row) for i, row in enumerate(seed_rows)],
        instruments=[(name, name, name, "crude_oil") for name in NAMES],
        price_pages=None,
    )

    def merge_pages(batch_seq: int, pages: dict[str, str]) -> None:
        rows = [
            (100 * batch_seq + i, url, batch_seq, NOON, pages[url])
            for i, url in enumerate(pages)
        ]
        append_rows(frame(TABLE_SCHEMAS["price_pages"], rows), input_dir, "price_pages")
        price_history_update(spark, input_dir, store.folder)

    merge_pages(0, {NAMES[0]: "blocked"})
    return merge_pages


def test_daily_update_does_not_read_or_rewrite_older_partitions(store, update):
    history = history_table(store)
    older_files = history.read_spans("2020-12", "2021-01").inputFiles()
    days = [DAYS[-1], DAYS[-1] + timedelta(1)]
    with unreadable(older_files):
        update(
            1,
            dict.fromkeys(
                NAMES, make_price_page([(label(day), "new") for day in days])
            ),
        )
    assert sorted(history.read_spans("2020-12", "2021-01").inputFiles()) == sorted(
        older_files
    )
    closes = dict.fromkeys(DAYS, "old") | dict.fromkeys(days, "new")
    expected = [
        (name, label(day), close) for name in NAMES for day, close in closes.items()
    ]
    assert_same_rows(
        history.read().select("instrument", "period", "close_price"), expected
    )


def test_market_panel_recomputes_only_changed_partitions(
    spark, store, update, tmp_path
):
    def build_panel(output_dir):
        return market_close_panel(
            spark, str(tmp_path / "in"), output_dir, kinds=["crude_oil"]
        )

    def list_older_files(name):
        return sorted(
            month_partitioned_table(store, name, "any")
            .read_spans("2020-12", "2021-01")
            .inputFiles()
        )

    build_panel(store.folder)
    derived_files = {
        name: list_older_files(name)
        for name in ("market_closes", "rejects/market_close_panel")
    }
    days = [DAYS[-1] + timedelta(1), DAYS[-1]]
    with unreadable(list_older_files("price_history")):
        update(
            1,
            dict.fromkeys(
                NAMES, make_price_page([(label(day), "1,200") for day in days])
            ),
        )
        actual = build_panel(store.folder)
    assert all(
        files and files == list_older_files(name)
        for name, files in derived_files.items()
    )
    expected = [
        (name, label(day), position, 1200.0 if day in days else None)
        for name in NAMES
        for position, day in enumerate([days[0], *reversed(DAYS)], 1)
    ]
    assert_same_rows(actual, expected)
    rejects = [(name, label(day), "old") for name in NAMES for day in DAYS[:-1]]
    assert_same_rows(store.rejects("market_close_panel").read(), rejects)


def test_derived_table_handles_missed_updates_emptied_partitions_and_transform_changes(
    frame, store
):
    schema = "name string, period string, n int"
    keys = ["name", "period"]
    processed_periods = []
    source = month_partitioned_table(store, "source", "name")
    target = month_partitioned_table(store, "target", "name")

    def refresh_target(factor: int):
        def scale(df):
            processed_periods.append(
                sorted(period for (period,) in collect_rows(df.select("period")))
            )
            return df.withColumn("n", F.col("n") * factor)

        return target.derive_from([source], scale, str(factor)).drop("name")

    source.replace(
        frame(schema, [("a", f"2021-0{month}", month) for month in (1, 2, 3)])
    )
    refresh_target(2)
    refresh_target(2)
    source.upsert(frame(schema, [("a", "2021-04", 4)]), keys, ["n"])
    source.upsert(
        frame(schema, []), keys, ["n"], frame(schema, [("a", "2021-02")]).drop("n")
    )
    assert_same_rows(
        refresh_target(2), [("2021-01", 2), ("2021-03", 6), ("2021-04", 8)]
    )
    assert_same_rows(
        refresh_target(10), [("2021-01", 10), ("2021-03", 30), ("2021-04", 40)]
    )
    assert processed_periods[1:] == [["2021-04"], ["2021-01", "2021-03", "2021-04"]]
    with pytest.raises(ValueError, match="other spans"):
        target.derive_from(
            [source], lambda df: df.withColumn("period", F.lit("1999")), "late"
        )
    assert target.read().count() == 3


def test_small_update_preserves_existing_files_and_appends_rejects(store, update):
    history = history_table(store)
    files_before = set(history.read().inputFiles())
    update(
        1,
        {
            NAMES[3]: make_price_page([(label(DAYS[20]), "revised")]),
            NAMES[4]: "blocked",
        },
    )
    assert files_before < set(history.read().inputFiles())
    for df in (history.read_key(NAMES[3]), store.table("price_history").read()):
        revised = df.filter("close_price != 'old'").select("instrument", "period")
        assert collect_rows(revised) == [(NAMES[3], label(DAYS[20]))]
    assert history.read().count() == len(NAMES) * len(DAYS)
    assert_same_rows(
        store.rejects("price_history").read().select("page_id"), [(0,), (101,)]
    )


def test_month_range_reads_only_matching_partitions(spark, sample_dir):
    actual = price_history_months(
        spark, sample_dir, first_month="2020-12", last_month="2021-02"
    )
    months = "2020년 12월", "2021년 01월", "2021년 02월"
    history = brute_force.price_history_update(sample_dir)
    assert_same_rows(
        actual, [row for row in history if (row[1] or "").startswith(months)]
    )
    partitions = {file.split("part=")[1][:7] for file in actual.inputFiles()}
    assert partitions == {"2020-12", "2021-01", "2021-02"}


def test_random_upserts_and_hard_and_soft_deletes_match_dict_model(
    spark, frame, tmp_path
):
    schema = "name string, period string, n int, shown boolean"
    keys = ["name", "period"]
    periods = [
        None,
        "total",
        *(f"2021-0{month}-1{day}" for month in (1, 2) for day in range(4)),
    ]
    all_keys = [(name, period) for name in (None, *NAMES) for period in periods]
    rng, expected, layer_counts = Random(1), {}, []
    for step, size in enumerate([len(all_keys), 2, 3, 2, 2, 60, 1, 0]):
        rows = [(*key, step, rng.random() < 0.8) for key in rng.sample(all_keys, size)]
        deleted_keys = rng.sample(all_keys, 2) if step in (3, 7) else []
        table = HistoryTable(
            spark, str(tmp_path), "name", 2 + step, month_partition(F.col("period"))
        )
        deletes_df = (
            frame("name string, period string", deleted_keys) if deleted_keys else None
        )
        table.upsert(frame(schema, rows), keys, ["n"], deletes_df, visible="shown")
        expected = {
            key: row for key, row in expected.items() if key not in deleted_keys
        }
        expected |= {row[:2]: row for row in rows}
        visible_rows = [row for row in expected.values() if row[-1]]
        assert_same_rows(VersionedTable(spark, table.path).read(), visible_rows)
        layer_counts.append(len(table.note("layer_rows", {})))
    assert table.note("buckets") == 2
    assert layer_counts[5] < layer_counts[4]


def test_month_partition_is_parsed_from_label_prefix(frame):
    expected = {
        "2020년 07월 03일 ": "2020-07",
        "2020-12-31": "2020-12",
        "2020M1": "2020-01",
    }
    expected |= {
        "2020-13": "2020",
        "2020": "2020",
        "합계": "undated",
        "": "undated",
        None: "undated",
    }
    labels = frame("label string", zip(expected))
    assert_same_rows(
        labels.select("label", month_partition(labels.label)), expected.items()
    )
