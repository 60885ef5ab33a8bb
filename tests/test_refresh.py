"""Test that sources refresh independently, and only when their input has changed."""

from pathlib import Path

import pytest

from macropanel.jobs import discover_jobs
from macropanel.plans import refresh
from macropanel.plans.cubes.pmi import pmi_export_table
from macropanel.sources.fingerprints import row_checksum
from macropanel.storage.store import Store
from tests.support import awkward
from tests.support.builders import write_inputs
from tests.support.compare import assert_same_rows


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "out"))


def broken(*_):
    raise OSError("stopped by the test")


def collect_job_outcomes(report) -> dict[str, tuple]:
    return {row.job: (row.status, row.result_run) for row in report.collect()}


def test_refresh_isolates_a_failure_and_resumes(spark, awkward_dir, store, monkeypatch):
    unfinished = {
        "price_history_update": ("failed", None),
        "market_close_panel": ("blocked", None),
    }
    with monkeypatch.context() as patch, pytest.raises(refresh.RefreshError):
        patch.setitem(refresh.SOURCE_JOBS, "price_history_update", broken)
        refresh.refresh_all_sources(spark, awkward_dir, store.folder)
    report = store.table("refresh_report").read()
    assert (
        collect_job_outcomes(report)
        == dict.fromkeys(refresh.SOURCE_JOBS, ("published", 1)) | unfinished
    )

    for finished_job in refresh.SOURCE_JOBS.keys() - unfinished.keys():
        monkeypatch.setitem(refresh.SOURCE_JOBS, finished_job, broken)
    counts = refresh.refresh_all_sources(spark, awkward_dir, store.folder)
    expected = [
        (job, discover_jobs()[job](spark, awkward_dir).count())
        for job in refresh.SOURCE_JOBS
    ]
    assert_same_rows(counts, expected)
    with pytest.raises(refresh.RefreshError):
        refresh.refresh_all_sources(
            spark, awkward_dir, store.folder, ["pmi_series"], force=True
        )


def test_new_input_is_published_while_another_job_always_fails(
    store, tmp_path, monkeypatch
):
    monkeypatch.setitem(refresh.SOURCE_JOBS, "country_dimension", broken)
    tables = awkward.tables()
    cube = tables["cube_observations"]

    def run_refresh(rows: list) -> tuple:
        folder = write_inputs(tmp_path / "in", **tables | {"cube_observations": rows})
        if rows is None:
            Path(folder, "cube_observations.parquet").write_text(
                "corrupted by the test"
            )
        report = refresh.refresh_sources(
            store, folder, ["country_dimension", "pmi_series"]
        )
        assert collect_job_outcomes(report)["country_dimension"] == ("failed", None)
        outcome = report.filter("job = 'pmi_series'").first()
        assert outcome.row_count == pmi_export_table(store).read().count()
        assert (outcome.status == "failed") == (
            "cube_observations is unreadable" in str(outcome.error)
        )
        return outcome.status, outcome.result_run, outcome.row_count > 0

    assert run_refresh([]) == ("published", 1, False)
    assert run_refresh(cube) == ("published", 2, True)
    assert run_refresh(None) == ("failed", 2, True)
    assert run_refresh(cube[::-1]) == ("unchanged", 2, True)


def test_job_that_failed_after_publishing_reruns_even_if_input_is_reverted(
    store, tmp_path, monkeypatch
):
    job = refresh.SOURCE_JOBS["pmi_series"]
    empty_dir = write_inputs(tmp_path / "a")
    populated_dir = write_inputs(tmp_path / "b", **awkward.tables())
    refresh.refresh_sources(store, empty_dir, ["pmi_series"])
    with monkeypatch.context() as patch:
        patch.setitem(
            refresh.SOURCE_JOBS, "pmi_series", lambda *args: broken(job(*args))
        )
        refresh.refresh_sources(store, populated_dir, ["pmi_series"])
    outcome = refresh.refresh_sources(store, empty_dir, ["pmi_series"]).first()
    assert (outcome.status, outcome.row_count) == ("published", 0)


def test_checksum_is_sensitive_to_duplicates_and_null_position(frame):
    tables = [
        [],
        [("x", None)],
        [(None, "x")],
        [("x", None)] * 3,
        [(None, None)],
        [("", None)],
    ]
    assert len(
        {row_checksum(frame("a string, b string", rows)) for rows in tables}
    ) == len(tables)
