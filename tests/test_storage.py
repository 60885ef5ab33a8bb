"""Tests for published tables: atomic versioning, parts, bucketing, CSV and incremental writes."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from macropanel.parallel import run_concurrently
from macropanel.storage.history import HistoryTable
from macropanel.storage.increments import DailyLog, IncrementalTable
from macropanel.storage.scratch import (
    new_scratch_folder,
    stage_to_parquet,
    temporary_stages,
)
from macropanel.storage.versions import CsvTable, VersionedTable
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, str(tmp_path))


def test_table_without_versions_reads_as_empty_only_with_schema(table):
    assert table.read("a int").dtypes == [("a", "int")]
    assert table.read("a int").isEmpty()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_overwriting_table_from_itself_keeps_old_snapshots_readable(spark, table):
    snapshot_df = table.replace(spark.range(1))
    for _ in range(10):
        table.replace(table.read().selectExpr("id + 1 AS id"))
    assert collect_rows(table.read()) == [(10,)]
    assert collect_rows(snapshot_df) == [(0,)]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(2), source="first")
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull()))
    assert_same_rows(table.read(), [(0,), (1,)])
    assert table.note("source") == "first"


def test_replacing_one_part_does_not_rewrite_others(spark, table):
    table.update({"a": spark.range(1), "b": spark.range(5, 6)})
    original_files = table.read(parts=["a"]).inputFiles()
    table.update({"b": spark.range(7, 8)})
    assert_same_rows(table.read(), [(0,), (7,)])
    assert table.read(parts=["a"]).inputFiles() == original_files


def test_key_lookup_reads_only_one_bucket(spark, frame, tmp_path):
    names = ["USD/원 1.0", "", "a=b%20", "007", *map(str, range(40))]
    rows = [(name, n) for name in names for n in range(2)]
    table = HistoryTable(spark, str(tmp_path), "name")
    assert_same_rows(table.replace(frame("name string, n int", rows)), rows)
    for name in names[:4]:
        assert_same_rows(table.read_key(name), [(name, 0), (name, 1)])
    assert (
        len({file.rpartition("/")[0] for file in table.read_key("007").inputFiles()})
        == 1
    )
    assert len(table.current().parts) == table.buckets


def test_upsert_rewrites_only_affected_buckets(spark, frame, tmp_path):
    table = HistoryTable(spark, str(tmp_path), "name", buckets=5)
    table.replace(frame("name string, n int", [(str(name), 0) for name in range(200)]))
    original_parts = table.current().parts
    rewritten_counts = []
    reopened = HistoryTable(spark, str(tmp_path), "name")
    for n in range(1, 6):
        reopened.upsert(frame("name string, n int", [("7", n)]), ["name"], ["n"])
        rewritten_counts.append(
            len(original_parts.items() - table.current().parts.items())
        )
    assert rewritten_counts == [0, 0, 0, 0, 1]
    assert len(original_parts) == len(table.current().parts) == 5
    assert_same_rows(
        table.read(), [(str(name), 5 * (name == 7)) for name in range(200)]
    )


def test_csv_round_trip_is_lossless(spark, frame, tmp_path):
    texts = 'a,"b"', " padded ", "two\nlines", "back\\", "", "NA", None
    rows = [(text, 0.1 + 0.2) for text in texts]
    stored_df = CsvTable(spark, str(tmp_path)).replace(
        frame("text string, value double", rows)
    )
    assert_same_rows(stored_df, rows, tolerance=0)
    assert all(
        file.read_text().startswith("text,value\n") for file in tmp_path.rglob("*.csv")
    )


def test_increments_are_idempotent_and_compacted(spark, table, frame):
    history = IncrementalTable(spark, table.path, ["key"], ["n"], max_parts=3)
    for n in range(7):
        assert history.apply(frame("key int, n int", [(n % 2, n)]), n)
        assert not history.apply(frame("key int, n int", [(9, 9)]), n)
        assert len(table.current().parts) <= 3
    for reader in (history, table):
        assert_same_rows(reader.read(), [(0, 6), (1, 5)])
    assert collect_rows(history.last_increment()) == [(0, 6)]


@pytest.mark.parametrize("keys, count", [(["id"], 200_000), ([], 200_012)])
def test_small_batches_never_rewrite_a_large_history(spark, table, keys, count):
    history = IncrementalTable(spark, table.path, keys, ["n"], max_parts=4)
    history.start_from(spark.range(200_000).selectExpr("id", "5L AS n"))
    base_files = set(history.read().inputFiles())
    for n in range(12):
        history.apply(
            spark.range(n, n + 1, numPartitions=1).selectExpr("id", "id AS n"), n
        )
        current_files = set(history.read().inputFiles())
        assert base_files <= current_files and len(current_files - base_files) <= 3
    assert history.read().count() == count
    assert history.read().filter("n != 5").count() == (6 if keys else 11)


@pytest.mark.parametrize("base_rows", [1, 50_000])
def test_retracted_rows_do_not_reappear_after_compaction(
    spark, table, frame, base_rows
):
    log = IncrementalTable(spark, table.path, max_parts=3)
    log.apply(spark.range(base_rows).selectExpr("'0' AS origin", "id"), 0)
    for n in range(1, 8):
        retractions_df = frame("origin string", [(str(n - 1),)]) if n != 3 else None
        log.apply(frame("origin string, id bigint", [(str(n), n)]), n, retractions_df)
    assert_same_rows(table.read(), [("2", 2), ("7", 7)])
    assert len(table.note("withdrawn")) <= 3


def test_daily_log_scans_only_requested_days(spark, frame, tmp_path):
    log = DailyLog(spark, str(tmp_path), max_parts=3)
    days = [date(2021, 1, n) for n in range(1, 8)]
    for n, day in enumerate(days):
        log.apply(frame("day date, n int", [(day, n)]), n)
    result_df = log.read_days([days[1], date(2022, 1, 1)])
    assert len(result_df.inputFiles()) == 1
    assert collect_rows(result_df) == [(days[1], 1)]


def test_staged_files_are_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    for file in stage_to_parquet(spark.range(3)).inputFiles():
        assert urlparse(file).path.startswith(urlparse(checkpoint_dir).path)


def test_temporary_stages_cleans_up_only_its_own_files_across_threads(spark):
    outer_df = stage_to_parquet(spark.range(3))
    with temporary_stages():
        inner_dfs = [
            stage_to_parquet(outer_df),
            *run_concurrently(
                lambda: stage_to_parquet(outer_df), lambda: stage_to_parquet(outer_df)
            ),
        ]
    assert not any(Path(urlparse(df.inputFiles()[0]).path).exists() for df in inner_dfs)
    assert outer_df.count() == 3


def test_staging_on_cluster_rejects_default_local_warehouse():
    def make_fake_session(master: str, warehouse_dir: str) -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf={"spark.sql.warehouse.dir": warehouse_dir}, sparkContext=context
        )

    assert new_scratch_folder(
        make_fake_session("local[2]", "file:/home/spark-warehouse"), "x"
    )
    assert new_scratch_folder(
        make_fake_session("yarn", "hdfs://shared/warehouse"), "x"
    ).startswith("hdfs:")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_folder(make_fake_session("yarn", "file:/home/spark-warehouse"), "x")
