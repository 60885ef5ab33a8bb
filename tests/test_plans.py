"""Tests for physical plan properties that determine whether a job scales to a large cluster."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from macropanel.jobs import discover_jobs
from macropanel.operators.lookups import filter_by_members, lookup
from macropanel.storage.scratch import stage_to_parquet

# Exclude the full refresh, which only orchestrates other jobs.
JOBS = [name for name in discover_jobs() if name != "refresh_all_sources"]


@pytest.fixture
def plans_of(spark, awkward_dir, monkeypatch, capsys):
    """Return a function that runs a job and captures the plans of its writes and result as text."""
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        original_write(writer, *args, **kwargs)

    def capture_plans(job_name: str) -> str:
        discover_jobs()[job_name](spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return capture_plans


def shuffles(plan: str) -> int:
    return len(re.findall(r"Arguments: (hash|range)partitioning", plan))


def test_panel_pushes_down_release_filter_and_prunes_columns(plans_of):
    plan = plans_of("leading_indicator_panel")
    assert "EqualTo(source_file,leading/release_2.csv)" in plan
    assert "measure:string" not in plan
    assert "Join type: LeftOuter" not in plan
    assert plan.count("ReadSchema: struct<subject_code:string,indicator:string>") == 1


def test_observations_are_averaged_before_joining_titles(plans_of):
    grouping_keys = re.findall(
        r"Keys \[\d+\]: (.*)\nFunctions.*avg\(", plans_of("series_panel")
    )
    assert grouping_keys and not any(
        "title" in keys or "keys" in keys for keys in grouping_keys
    )


@pytest.mark.parametrize(
    "name, count",
    [
        ("price_page_cells", 0),
        ("price_quotes_typed", 0),
        ("cube_frequency_reconcile", 1),
        ("indicator_wide_panel", 1),
        ("leading_release_revisions", 1),
        ("series_as_of", 1),
        ("series_monthly_resample", 1),
        ("cycle_turning_points", 2),
        ("indicator_forecast", 2),
        ("indicator_growth_rates", 2),
        ("indicator_outliers", 2),
        ("indicator_trend", 2),
        ("lead_lag_correlation", 2),
        ("pmi_spells", 2),
        ("seasonal_adjustment", 2),
    ],
)
def test_keyed_shuffle_count(plans_of, name, count):
    assert shuffles(plans_of(name)) == count


def test_workbook_cells_shuffles_only_rejects_by_key(plans_of):
    (shuffle_plan,) = filter(
        shuffles, plans_of("workbook_cells").split("== Physical Plan ==")
    )
    assert shuffles(shuffle_plan) == shuffle_plan.count("PushedFilters") == 1
    assert "EqualTo(problem,unreadable)" in shuffle_plan


def test_payload_is_parsed_once_despite_downstream_filters(plans_of):
    assert plans_of("series_monthly_resample").count("from_json(ArrayType") == 1


def test_skew_join_is_used_when_other_side_is_too_large_to_broadcast(
    spark, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    configure("spark.sql.shuffle.partitions", 40)
    df = stage_to_parquet(
        spark.range(90_000).selectExpr("if(id % 3 = 0, 0, id) AS key", "uuid() AS load")
    )
    counts = df.groupBy("key").count()
    for joined in (
        lookup(df, counts, ["key"]),
        filter_by_members(df, "key", counts.select("key")),
    ):
        result = joined.groupBy("key").agg(F.max(F.struct("*")))
        result.toArrow()
        result.explain()
        assert "skew=true" in capsys.readouterr().out
