"""Running means shuffle and rewrite each row only a few times. All test rows are synthetic."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from macropanel.sources.tables import TABLE_SCHEMAS
from macropanel.storage.store import Store
from macropanel.streaming import feeds
from macropanel.streaming.indicators import stream_short_term_panel
from macropanel.streaming.means import RunningMeans
from macropanel.streaming.relabelling import LabelledMeans
from tests.support.builders import make_arrow_table, unreadable, write_inputs
from tests.support.compare import assert_same_rows

KEYS = ["period", "country_name"]
VALUES_SCHEMA = "period string, country_name string, value double, weight bigint"
CODED_VALUES_SCHEMA = "period string, code string, value double, weight bigint"
NAMES_SCHEMA = "code string, country_name string, copies bigint"


def test_batch_merges_with_stored_means_in_one_shuffle(
    spark, frame, tmp_path, monkeypatch, capsys
):
    means = RunningMeans(Store(spark, tmp_path), "means", KEYS)
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        original_write(writer, *args, **kwargs)

    means.apply(frame(VALUES_SCHEMA, [("2020-01", name, 1.0, 1) for name in "abc"]), 0)
    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    changes = [
        ("2020-01", "a", 3.0, 1),
        ("2020-01", "b", 1.0, -1),
        ("2021-01", "a", 5.0, 2),
    ]
    means.apply(frame(VALUES_SCHEMA, changes), 1)
    # One shuffle aggregates the batch; the other merges it with the stored means.
    assert len(re.findall(r"\(\d+\) Exchange", capsys.readouterr().out)) == 2
    expected = [
        ("2020-01", "a", 2.0, 2),
        ("2020-01", "c", 1.0, 1),
        ("2021-01", "a", 5.0, 2),
    ]
    assert_same_rows(means.read(), expected)


def test_small_batches_are_merged_on_read_until_compaction(spark, frame, tmp_path):
    means = RunningMeans(Store(spark, tmp_path), "means", KEYS)
    rows = [("2020-01", str(i), 1.0, 1) for i in range(20)]
    means.apply(frame(VALUES_SCHEMA, rows), 0)
    base_files = set(means.read().inputFiles())
    for batch_id in (1, 2, 3):
        means.apply(
            frame(VALUES_SCHEMA, [rows[0], ("2020-01", str(batch_id), 1.0, -1)]),
            batch_id,
        )
        assert (base_files < set(means.read().inputFiles())) == (batch_id < 3)
        assert_same_rows(
            means.read(), [("2020-01", "0", 1.0, batch_id + 1), *rows[batch_id + 1 :]]
        )


def test_batch_too_large_to_broadcast_causes_no_shuffle_on_read(
    spark, tmp_path, capsys
):
    means = RunningMeans(Store(spark, tmp_path), "means", KEYS)
    common_exprs = (
        "string(2019 + id % 2) AS period",
        "string(id) AS country_name",
        "1L AS weight",
    )
    means.apply(spark.range(300_000).selectExpr(*common_exprs, "1D AS value"), 0)
    means.apply(spark.range(60_000).selectExpr(*common_exprs, "3D AS value"), 1)
    means.read().explain()
    assert "Exchange" not in capsys.readouterr().out
    counts_df = means.read().groupBy("value", "count").agg(F.count("*").alias("cells"))
    assert_same_rows(counts_df, [(1.0, 1, 240_000), (2.0, 2, 60_000)])


def test_batch_does_not_read_previous_sums_by_code(spark, frame, tmp_path, monkeypatch):
    store = Store(spark, tmp_path)
    lookup_rows = [("x", "a", 1)]
    means = LabelledMeans(
        store, "means", KEYS, {"code": lambda: frame(NAMES_SCHEMA, lookup_rows)}
    )
    means.apply(frame(CODED_VALUES_SCHEMA, [("2020-01", "x", 1.0, 1)]), 0)
    second_batch_df = frame(CODED_VALUES_SCHEMA, [("2020-01", "x", 3.0, 1)])

    def failing_commit(version):
        raise OSError("stopped by the test")

    with unreadable(store.table("means/by_code").read().inputFiles()):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
            patch.setattr(means.labelled.table, "commit", failing_commit)
            means.apply(second_batch_df, 1)
        lookup_rows[0] = ("x", "b", 1)
        means.relabel()
        means.apply(second_batch_df, 1)
    means.relabel()
    assert_same_rows(means.read(), [("2020-01", "b", 2.0, 2)])


def test_sums_by_code_resume_from_stored_means_and_cancel_on_compaction(
    spark, frame, tmp_path
):
    store = Store(spark, tmp_path)
    first_batch_df = frame(CODED_VALUES_SCHEMA, [("2020-01", "x", 1.0, 1)]).withColumn(
        "codes", F.struct("code")
    )
    RunningMeans(store, "means/by_code", ["period", "codes"], sort_key="codes").apply(
        first_batch_df, 0
    )
    means = LabelledMeans(
        store, "means", KEYS, {"code": lambda: frame(NAMES_SCHEMA, [])}
    )
    means.coded.max_parts = 2
    means.apply(frame(CODED_VALUES_SCHEMA, [("2020-01", "x", 1.0, -1)]), 1)
    means.apply(frame(CODED_VALUES_SCHEMA, [("2020-01", "y", 1.0, 3)]), 2)
    assert_same_rows(means.coded.read().select("codes.code", "count"), [("y", 3)])


def test_batch_count_does_not_grow_with_backlog_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feeds, "_MAX_FILES_PER_CORE", 1)
    lookups = {
        "country_master": [("K", "k", "High", "Asia")],
        "subject_labels": [("P", "output")],
    }
    tables_dir = write_inputs(tmp_path / "in", indicator_facts=None, **lookups)
    source_dir = tmp_path / "in/indicator_facts.parquet"
    source_dir.mkdir()
    num_files = 5 * spark.sparkContext.defaultParallelism
    fact = (
        "short_term/production.csv",
        "K",
        "K",
        "P",
        None,
        None,
        None,
        "2020-01",
        2.0,
    )
    for i in range(num_files):
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS["indicator_facts"], [fact]),
            source_dir / f"{i}.parquet",
        )
    means_df = stream_short_term_panel(spark, tables_dir, str(tmp_path / "out"))
    assert_same_rows(means_df.select("value", "pairings"), [(2.0, num_files)])
    assert (
        Store(spark, tmp_path / "out").table("live_short_term_means").note("increment")
        == 2
    )
