"""Tests for linking tables between input directories without copying. All rows are synthetic."""

import pytest

from macropanel.plans.refresh import refresh_sources
from macropanel.sources.tables import (
    append_rows,
    link_table,
    read_table,
    get_table_fingerprint,
)
from macropanel.storage.store import Store
from tests.support.builders import write_inputs
from tests.support.compare import assert_same_rows

FACTS_TABLE = "indicator_facts"


def facts(*subjects: str) -> list[tuple]:
    return [
        (
            "short_term/master.csv",
            "KOR",
            "Korea",
            code,
            code,
            "Level",
            "Index",
            "2020-01",
            1.0,
        )
        for code in subjects
    ]


@pytest.fixture
def folders(spark, tmp_path) -> tuple[str, str]:
    source_dir = write_inputs(tmp_path / "home", indicator_facts=facts("A"))
    linked_dir = f"{tmp_path}/linked"
    link_table(spark, linked_dir, FACTS_TABLE, source_dir)
    return source_dir, linked_dir


def test_linked_table_reads_source_files(spark, folders, tmp_path):
    source_dir, linked_dir = folders
    link_table(spark, f"{tmp_path}/further", FACTS_TABLE, linked_dir)
    for input_dir in (linked_dir, f"{tmp_path}/further"):
        df = read_table(spark, input_dir, FACTS_TABLE)
        assert_same_rows(df, facts("A"))
        assert (
            df.inputFiles() == read_table(spark, source_dir, FACTS_TABLE).inputFiles()
        )
        assert get_table_fingerprint(
            spark, input_dir, FACTS_TABLE
        ) == get_table_fingerprint(spark, source_dir, FACTS_TABLE)


def test_cannot_append_to_link_or_link_over_existing_table(spark, folders):
    source_dir, linked_dir = folders
    with pytest.raises(ValueError, match="is linked"):
        append_rows(read_table(spark, source_dir, FACTS_TABLE), linked_dir, FACTS_TABLE)
    with pytest.raises(FileExistsError):
        link_table(spark, source_dir, FACTS_TABLE, linked_dir)


def test_refresh_detects_changes_in_linked_table(spark, folders, tmp_path):
    def run_refresh() -> tuple:
        store = Store(spark, f"{tmp_path}/out")
        summary = refresh_sources(store, folders[1], ["short_term_catalog"]).first()
        return summary.status, summary.row_count

    assert [run_refresh(), run_refresh()] == [("published", 1), ("unchanged", 1)]
    write_inputs(tmp_path / "home", indicator_facts=facts("A", "B"))
    assert run_refresh() == ("published", 2)
