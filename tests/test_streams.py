"""Streams produce the same tables regardless of input arrival order or point of failure."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from macropanel.sources.tables import TABLE_SCHEMAS
from macropanel.storage.store import Store
from macropanel.storage.versions import VersionedTable
from macropanel.streaming import sql
from macropanel.streaming.indicators import (
    stream_monitor_workbooks,
    stream_short_term_panel,
)
from macropanel.streaming.prices import stream_price_upsert
from macropanel.streaming.series import (
    stream_fetch_health,
    stream_observation_upsert,
    stream_series_catalog,
)
from tests.support import awkward, brute_force
from tests.support.builders import make_arrow_table, write_inputs
from tests.support.compare import assert_same_rows, run_sql

# (streaming job, source table, sink table, expected reject count)
STREAMS = [
    (stream_price_upsert, "price_pages", "live_price_history", 8),
    (stream_series_catalog, "series_fetches", "live_series_catalog", 6),
    (stream_observation_upsert, "series_fetches", "live_observations", 8),
    (stream_fetch_health, "series_fetches", "live_fetch_health", 0),
    (stream_short_term_panel, "indicator_facts", "live_short_term_means", 0),
    (stream_monitor_workbooks, "workbooks", "live_economic_monitor", 1),
]


def expected_rows(job, input_dir: str):
    reference_sql = getattr(sql, job.__name__.upper(), None)
    if reference_sql:
        return run_sql(reference_sql, input_dir)
    return getattr(brute_force, job.__name__)(input_dir)


def make_empty_stream_input(folder: Path, input_dir: str, source_table: str) -> Path:
    """Create and return an empty source table directory, symlinking all other input tables."""
    source_dir = folder / f"{source_table}.parquet"
    source_dir.mkdir(parents=True)
    for name in TABLE_SCHEMAS.keys() - {source_table}:
        (folder / f"{name}.parquet").symlink_to(f"{input_dir}/{name}.parquet")
    return source_dir


@pytest.mark.parametrize("job, followed, kept, rejects", STREAMS)
def test_stream_handles_failures_and_late_data(
    spark, awkward_dir, tmp_path, monkeypatch, job, followed, kept, rejects
):
    source_dir = make_empty_stream_input(tmp_path / "in", awkward_dir, followed)
    job_dirs = str(source_dir.parent), str(tmp_path / "out")
    rows = awkward.tables()[followed]
    original_commit = VersionedTable.commit

    def write_source_part(part: int) -> None:
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[followed], rows[part::3]),
            source_dir / f"{part}.parquet",
        )

    def run_with_failure(after_commit: bool) -> None:
        def failing_commit(table, version):
            is_target = (
                table.path == f"{job_dirs[1]}/{kept}" and "increment" in version.notes
            )
            if after_commit or not is_target:
                original_commit(table, version)
            if is_target:
                raise OSError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(VersionedTable, "commit", failing_commit)
            job(spark, *job_dirs)

    write_source_part(2)
    run_with_failure(after_commit=False)
    job(spark, *job_dirs)
    write_source_part(0)
    run_with_failure(after_commit=True)
    write_source_part(1)
    assert_same_rows(job(spark, *job_dirs), expected_rows(job, awkward_dir))
    assert_same_rows(job(spark, *job_dirs), expected_rows(job, awkward_dir))
    assert (
        Store(spark, job_dirs[1]).rejects(kept).read("problem string").count()
        == rejects
    )


def test_polling_stream_processes_files_added_while_running(
    spark, awkward_dir, tmp_path
):
    source_dir = make_empty_stream_input(tmp_path / "in", awkward_dir, "price_pages")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            stream_price_upsert, spark, str(source_dir.parent), poll="100 milliseconds"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                (source_dir / "0.parquet").symlink_to(
                    f"{awkward_dir}/price_pages.parquet"
                )
                # The first call may return after a poll that started before the file arrived.
                query.processAllAvailable()
                query.processAllAvailable()
            finally:
                query.stop()
    assert_same_rows(future.result(), expected_rows(stream_price_upsert, awkward_dir))


def test_single_file_source_streams_in_multiple_batches_and_must_not_change(
    spark, tmp_path
):
    tables = awkward.tables()
    job_dirs = write_inputs(tmp_path / "in", **tables), str(tmp_path / "out")
    stream_price_upsert(spark, *job_dirs)
    assert Store(spark, job_dirs[1]).table("live_price_history").note("increment") >= 2
    write_inputs(tmp_path / "in", price_pages=tables["price_pages"][:1])
    with pytest.raises(ValueError, match="has changed"):
        stream_price_upsert(spark, *job_dirs)
