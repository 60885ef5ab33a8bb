"""Tests for published job outputs and for reruns against an existing output folder."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from macropanel.jobs import discover_jobs
from macropanel.plans.cubes.upkeep import (
    CELL_KEYS,
    cube_incremental_refresh,
    means_table,
)
from macropanel.plans.indicators.panels import PANEL_KEYS, short_term_panel
from macropanel.plans.indicators.releases import merge_releases, snapshot_recovery
from macropanel.plans.indicators.sql import LEADING_RELEASE_MERGE
from macropanel.plans.overview.sql import ALL_SOURCES_LONG
from macropanel.plans.overview.tables import all_sources_long
from macropanel.plans.prices.history import history_table, price_history_update
from macropanel.plans.series.catalog import series_catalog_refresh
from macropanel.sources.tables import read_table
from macropanel.storage.store import Store
from tests.support import awkward
from tests.support.builders import make_price_page, write_inputs
from tests.support.compare import assert_same_rows, collect_rows, run_sql

NOON = awkward.NOON


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "out"))


@pytest.mark.parametrize(
    "job, table, problems",
    [
        (
            "indicator_csv_ingest",
            "indicator_extracts",
            {"field_count": 4, "not_a_number": 1},
        ),
        (
            "indicator_csv_panel",
            "indicator_extract_panel",
            {"field_count": 4, "not_a_number": 1},
        ),
        ("country_dimension", "country_dimension", {"missing_column": 1}),
        ("indicator_topics", "indicator_topics", {"missing_column": 1}),
        ("economic_monitor", "economic_monitor", {"unreadable": 1}),
        (
            "monitor_country_panel",
            "monitor_country_panel",
            {"unknown_country": 1, "unknown_frequency": 1},
        ),
        ("workbook_cells", "workbook_cells", {"unreadable": 4}),
        ("cube_indicators", "cube_indicators", {"no_rows": 5}),
        ("series_catalog_refresh", "series_catalog", {"malformed": 5, "no_data": 1}),
        (
            "series_panel",
            "series_observations",
            {"malformed": 3, "no_data": 2, "no_response": 1},
        ),
    ],
)
def test_invalid_input_is_quarantined_with_reason(
    spark, awkward_dir, store, job, table, problems
):
    discover_jobs()[job](spark, awkward_dir, store.folder)
    assert (
        dict(collect_rows(store.rejects(table).read().groupBy("problem").count()))
        == problems
    )


def test_market_panel_reports_invalid_pages_and_close_prices(spark, awkward_dir, store):
    discover_jobs()["market_close_panel"](spark, awkward_dir, store.folder)
    rejected_pages = store.rejects("price_history").read()
    assert {row.page_id for row in rejected_pages.collect()} == {
        5,
        6,
        7,
        8,
        9,
        10,
        11,
        16,
    }
    rejected_closes = store.rejects("market_close_panel").read()
    assert {row.close_price for row in rejected_closes.collect()} == {
        " 7\xa0",
        "1 < 2",
        "-",
    }


def test_each_short_term_panel_has_its_own_sorted_label_columns(
    spark, sample_dir, store
):
    cells = short_term_panel(spark, sample_dir, store.folder)
    for stem in ("production", "group2"):
        labels_df = (
            cells.filter(F.col("source_file").contains(stem))
            .select("indicator")
            .distinct()
        )
        labels = sorted(label for (label,) in labels_df.collect())
        assert store.table(f"short_term_panel_{stem}").read().columns == [
            *PANEL_KEYS,
            *labels,
        ]


def test_catalog_keeps_unknown_attributes_and_prior_responses(
    spark, awkward_dir, store, tmp_path
):
    initial = series_catalog_refresh(spark, awkward_dir, store.folder)
    entry = store.table("series_catalog").read().filter("series_id = 'A'").first()
    assert entry.other_attributes == {"extra": "[1,2]"}
    no_fetches_dir = write_inputs(
        tmp_path / "in", series_sheets=awkward.tables()["series_sheets"]
    )
    for input_dir in (awkward_dir, no_fetches_dir):
        assert_same_rows(
            series_catalog_refresh(spark, input_dir, store.folder), initial
        )


def test_price_history_starts_empty_and_upserts_each_run(spark, store, tmp_path):
    def run_update(run_id: int, rows: list[tuple]) -> None:
        folder = tmp_path / str(run_id)
        pages = [(run_id, "url", run_id, NOON, make_price_page(rows))]
        write_inputs(
            folder, price_pages=pages, instruments=[("url", "a/b")], price_history=None
        )
        price_history_update(spark, str(folder), store.folder)

    run_update(2, [("tue", "2"), ("wed", "2")])
    run_update(1, [("mon", "1"), ("tue", "1")])
    history = history_table(store).read_key("a/b").select("period", "close_price")
    assert_same_rows(history, [("mon", "1"), ("tue", "2"), ("wed", "2")])


def test_only_new_and_newly_listed_pages_are_decoded(spark, store, tmp_path):
    pages = [
        (n, url, n, NOON, make_price_page([("mon", str(n))]))
        for n, url in enumerate("aba")
    ]
    folder = write_inputs(tmp_path / "in", price_history=None)
    for count, instruments, closes in [
        (2, "a", "0"),
        (2, "a", "0"),
        (3, "a", "2"),
        (3, "ab", "21"),
    ]:
        tables = {
            "price_pages": pages[:count],
            "instruments": zip(instruments, instruments),
        }
        write_inputs(tmp_path / "in", **tables, price_history=None)
        history = price_history_update(spark, folder, store.folder, buckets=3)
        assert_same_rows(
            history.select("instrument", "close_price"), zip(instruments, closes)
        )
    decoded = store.table("price_tables").read().select("page_id", "run")
    assert_same_rows(decoded, [(0, 0), (2, 1), (1, 2)])
    assert history_table(store).note("buckets") == 3
    assert store.rejects("price_history").read().isEmpty()


def test_incremental_release_merge_is_order_independent(spark, sample_dir, store):
    facts = read_table(spark, sample_dir, "indicator_facts")
    for month in ("03", "01", "03", "02", "01"):
        release = facts.filter(
            F.col("source_file") == f"leading/release_2021-{month}.csv"
        )
        history = merge_releases(store.table("history"), release)
    assert_same_rows(history, run_sql(LEADING_RELEASE_MERGE, sample_dir))


def test_interrupted_first_release_reads_as_empty(spark, tmp_path):
    folder = write_inputs(tmp_path, indicator_facts=[("leading/a.csv", "AAA")])
    assert collect_rows(snapshot_recovery(spark, folder).select("stage")) == [
        ("after_restart",)
    ]


def test_incremental_cube_refresh_matches_full_rebuild(
    spark, awkward_dir, store, tmp_path
):
    changes = cube_incremental_refresh(spark, awkward_dir, store.folder)
    version = means_table(store).current()
    assert_same_rows(
        cube_incremental_refresh(spark, awkward_dir, store.folder), changes
    )
    assert means_table(store).current() == version

    cube = awkward.tables()["cube_observations"]
    revision = (*cube[0][:6], 70.0, datetime(2021, 3, 14, 2, 30))
    revised_dir = write_inputs(tmp_path / "in", cube_observations=[*cube, revision])
    changes = cube_incremental_refresh(spark, revised_dir, store.folder)
    assert_same_rows(changes, [(*cube[0][:6], 50.0, 170 / 3, 1)])
    rebuild_sql = f"""SELECT {", ".join(CELL_KEYS)}, avg(value) FROM cube_observations
        WHERE country IS NOT NULL AND period IS NOT NULL AND isfinite(value) GROUP BY ALL"""
    assert_same_rows(
        means_table(store).read().select(*CELL_KEYS, "value"),
        run_sql(rebuild_sql, revised_dir),
    )


def test_split_or_retracted_load_matches_full_rebuild(spark, store, tmp_path):
    cell = awkward.tables()["cube_observations"][0][:6]
    loaded_at = datetime(2021, 2, 1)
    for values, change in [
        ([10], (None, 10, 1)),
        ([10, 30], (10, 20, 1)),
        ([30], (20, 30, -1)),
    ]:
        rows = [(*cell, value, loaded_at) for value in values]
        rows += [("other", *cell[1:], 1, datetime.min)]
        folder = write_inputs(tmp_path / "in", cube_observations=rows)
        assert_same_rows(
            cube_incremental_refresh(spark, folder, store.folder), [(*cell, *change)]
        )
        assert_same_rows(
            means_table(store).read().select("value"), [(1.0,), (float(change[1]),)]
        )


def test_overwriting_one_origin_preserves_the_others(
    spark, awkward_dir, store, tmp_path
):
    all_sources_long(spark, awkward_dir, store.folder)
    result = all_sources_long(
        spark, write_inputs(tmp_path / "in"), store.folder, origins=["cube"]
    )
    expected_sql = f"FROM ({ALL_SOURCES_LONG}) WHERE origin != 'cube'"
    assert_same_rows(result, run_sql(expected_sql, awkward_dir))
