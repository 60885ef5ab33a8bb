"""Tests for approximate and model-based jobs, using dense references or holdout accuracy."""

import math
import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from macropanel.operators.clusters import cluster_profiles
from macropanel.plans.indicators.audits import (
    QUANTILES,
    approx_series_counts,
    approx_value_quantiles,
)
from macropanel.plans.indicators.sql import IS_SHORT_TERM, LATEST_RELEASE
from macropanel.plans.models.activity import (
    ANCHOR_SIGNAL,
    mixed_frequency_activity_index,
)
from macropanel.plans.models.cycles import (
    common_cycle_factor,
    country_cycle_clusters,
    similar_series_search,
)
from macropanel.plans.models.forecasts import indicator_forecast, production_nowcast
from macropanel.plans.models.labels import series_label_suggestions
from macropanel.plans.monthly.series import SERIES_KEYS, indicator_trend
from macropanel.plans.monthly.sql import INDICATOR_GROWTH_RATES, MONTHLY_VALUES
from macropanel.storage.store import Store
from tests.support.builders import write_inputs
from tests.support.compare import assert_same_rows, collect_rows, run_sql


def compute_dense_profiles(input_dir: str) -> pd.DataFrame:
    values = run_sql(
        f"FROM ({MONTHLY_VALUES}) WHERE source_file = {LATEST_RELEASE}", input_dir
    )
    wide = values.to_pandas().pivot(
        index=["subject_code", "location", "measure"], columns="period", values="value"
    )
    wide = wide[
        (wide.count(axis=1) >= 24) & (wide.max(axis=1) - wide.min(axis=1) > 1e-9)
    ]
    centred = wide.sub(wide.mean(axis=1), axis=0).fillna(0)
    return centred.div(np.linalg.norm(centred, axis=1), axis=0)


def copy_inputs_with_facts(input_dir: str, folder: Path, sql: str) -> str:
    """Copy the input tables, replacing indicator_facts with the query result."""
    copy_dir = shutil.copytree(
        input_dir, folder / "changed", copy_function=shutil.copyfile
    )
    pq.write_table(run_sql(sql, input_dir), copy_dir / "indicator_facts.parquet")
    return str(copy_dir)


def test_approx_quantiles_are_within_rank_tolerance(spark, input_dir):
    sql = """SELECT subject_code, unit, list(value ORDER BY value)
        FROM indicator_facts WHERE isfinite(value) GROUP BY ALL"""
    groups = {row[:2]: row[2] for row in collect_rows(run_sql(sql, input_dir))}
    for subject, unit, count, *estimates in collect_rows(
        approx_value_quantiles(spark, input_dir)
    ):
        values = groups.pop((subject, unit))
        assert count == len(values)
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES.values(), estimates):
            ranks = 1 + np.flatnonzero(np.equal(values, estimate))
            assert np.abs(ranks - quantile * count).min() <= 0.002 * count + 1
    assert not groups


def test_distinct_counts_are_within_five_percent(spark, input_dir):
    sql = """SELECT source_file, count(*), count(DISTINCT location) FILTER (whole),
            count(DISTINCT [location, subject_code, measure]) FILTER (whole),
            count(DISTINCT [location, subject_code, measure, period]) FILTER (whole)
        FROM (SELECT *, location || subject_code || measure || period IS NOT NULL AS whole
            FROM indicator_facts)
        GROUP BY ROLLUP (source_file)"""
    exact = {file: counts for file, *counts in collect_rows(run_sql(sql, input_dir))}
    approx = {
        file: counts
        for file, *counts in collect_rows(approx_series_counts(spark, input_dir))
    }
    assert approx.keys() == exact.keys()
    for file, counts in approx.items():
        assert counts[0] == exact[file][0]
        assert counts == pytest.approx(exact[file], rel=0.05, abs=2)


def test_trend_matches_dense_hodrick_prescott_solution(spark, input_dir):
    expected = []
    for key, series in (
        run_sql(MONTHLY_VALUES, input_dir).to_pandas().groupby(SERIES_KEYS)
    ):
        if len(series) >= 24:
            identity = np.eye(series.t.max() - series.t.min() + 1)
            observed = identity[series.t - series.t.min()]
            second_diff = np.diff(identity, 2, axis=0)
            system = observed.T @ observed + 14400 * second_diff.T @ second_diff
            trend = observed @ np.linalg.solve(system, observed.T @ series.value)
            expected += [
                (*key, *point) for point in zip(series.period, series.value, trend)
            ]
    assert_same_rows(indicator_trend(spark, input_dir), expected, tolerance=1e-7)


def test_similar_series_match_exact_top_five(spark, input_dir):
    expected = []
    for _, profiles in compute_dense_profiles(input_dir).groupby(level="subject_code"):
        for key, similarities in (profiles @ profiles.T).iterrows():
            top_matches = similarities.drop(key[1], level="location").nlargest(5)
            for rank, (other_key, similarity) in enumerate(top_matches.items(), 1):
                expected.append((*key, rank, *other_key[1:], similarity))
    assert_same_rows(similar_series_search(spark, input_dir), expected)


def test_common_cycle_matches_first_principal_component(spark, input_dir, tmp_path):
    explained = common_cycle_factor(spark, input_dir, tmp_path).drop("months")
    cycles = Store(spark, tmp_path).table("common_cycles").read().toPandas()
    expected = []
    for subject, profiles in compute_dense_profiles(input_dir).groupby(
        level="subject_code"
    ):
        if len(profiles) >= 3:
            loadings = (
                profiles @ np.linalg.eigh(profiles.T @ profiles).eigenvectors[:, -1]
            )
            expected += [(*key, loading**2) for key, loading in loadings.items()]
            cycle = cycles[cycles.subject_code == subject].set_index("period").value
            assert (profiles[cycle.index] @ cycle).sum() == pytest.approx(
                abs(loadings.sum())
            )
    assert_same_rows(explained, expected)


def test_clusters_converge_with_low_inertia(spark, input_dir):
    profiles = compute_dense_profiles(input_dir).xs(
        ("LDXAMP", "Level"), level=["subject_code", "measure"]
    )
    result = (
        country_cycle_clusters(spark, input_dir)
        .toPandas()
        .set_index("location")
        .sort_index()
    )
    assert list(result.index) == list(profiles.index)
    assert set(result.cluster_id) == set(range(min(5, len(profiles))))
    centroids = profiles.groupby(result.cluster_id).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert np.allclose(
        result.distance, distances[np.arange(len(result)), result.cluster_id]
    )
    assert (distances.argmin(axis=1) == result.cluster_id).mean() >= 0.98
    assert (result.distance**2).sum() <= 0.7 * (
        (profiles - profiles.mean()) ** 2
    ).sum().sum()


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    monthly = run_sql(
        f"FROM ({MONTHLY_VALUES}) WHERE {IS_SHORT_TERM}", sample_dir
    ).to_pandas()
    history_counts = monthly[monthly.period < "2020"].groupby(SERIES_KEYS).size()
    result = indicator_forecast(spark, sample_dir).toPandas()
    assert result.groupby(SERIES_KEYS).period.nunique().to_dict() == dict.fromkeys(
        history_counts[history_counts >= 36].index, 12
    )
    assert np.isfinite(result.forecast).all()
    joined = result.merge(monthly, how="left")
    assert np.allclose(joined.actual, joined.value, equal_nan=True)
    scored = result.assign(period=result.period.str.replace("2020", "2019")).merge(
        monthly
    )
    scored = scored[scored.actual.abs() > 0]
    error, naive_error = (
        (scored[name] / scored.actual - 1).abs() for name in ("forecast", "value")
    )
    assert error.median() <= 0.7 * naive_error.median()


def test_nowcast_beats_constant_baseline(spark, sample_dir):
    result = production_nowcast(spark, sample_dir).toPandas()
    growth = run_sql(INDICATOR_GROWTH_RATES, sample_dir).to_pandas()
    production = growth.query(
        "source_file == 'short_term/production.csv' and subject_code == 'PRDIND'"
        " and measure == 'Level'"
    )
    assert result.period.min() == "2019-01"
    assert np.allclose(result.actual, result.merge(production, how="left").yoy_pct)
    baseline = production[production.period < "2019"].yoy_pct.median()
    error, naive_error = (
        (result.actual - pred).abs() for pred in (result.prediction, baseline)
    )
    assert error.median() <= 0.5 * naive_error.median()


@pytest.mark.parametrize(
    "job, year", [(indicator_forecast, 2020), (production_nowcast, 2019)]
)
def test_future_values_do_not_leak_into_predictions(
    spark, sample_dir, tmp_path, job, year
):
    scaled_dir = copy_inputs_with_facts(
        sample_dir,
        tmp_path,
        f"""SELECT * REPLACE (if({IS_SHORT_TERM} AND period >= '{year}', 7 * value, value) AS value)
        FROM indicator_facts""",
    )
    assert_same_rows(
        job(spark, scaled_dir).drop("actual"), job(spark, sample_dir).drop("actual")
    )


def test_activity_index_tracks_held_out_production(spark, sample_dir, tmp_path):
    train_dir = copy_inputs_with_facts(
        sample_dir,
        tmp_path,
        "FROM indicator_facts WHERE NOT (subject_code LIKE 'PRDIND%' AND period >= '2019')",
    )
    index = mixed_frequency_activity_index(
        spark, train_dir, tmp_path / "out"
    ).toPandas()
    assert not index.duplicated(["location", "period"]).any()
    assert index.std_error.between(0, 1).all()
    growth = run_sql(INDICATOR_GROWTH_RATES, sample_dir).to_pandas()
    holdout = growth.query(
        "subject_code == 'PRDIND' and measure == 'Level' and period >= '2019'"
    )
    scored = holdout.dropna(subset="yoy_pct").merge(index)
    assert scored.activity_index.rank().corr(scored.yoy_pct.rank()) > 0.7
    loadings = (
        Store(spark, tmp_path / "out").table("activity_loadings").read().toPandas()
    )
    assert set(loadings.signal.str.split(":").str[0]) == {
        "daily",
        "monthly",
        "quarterly",
    }
    by_signal = loadings.set_index("signal").loading
    assert by_signal[ANCHOR_SIGNAL] > 0.5 and by_signal["quarterly:PRDIND"] > 0.5
    assert by_signal["monthly:UNERAT"] < 0


@pytest.mark.parametrize("scale, accuracy", [("sf0.01", 0.3), ("sf0.1", 0.85)])
def test_suggested_labels_are_accurate_on_held_out_series(
    spark, samples, scale, accuracy
):
    folder = str(samples / scale)
    expected_sql = """WITH titled AS (FROM series_sheets WHERE series_id || title IS NOT NULL),
        labelled AS (
            SELECT series_id, 'test', arg_min(title, row_id), arg_min(indicator, row_id)
            FROM titled WHERE sheet = 'curated' AND indicator IS NOT NULL GROUP BY ALL)
        FROM labelled QUALIFY row_number() OVER (ORDER BY series_id) % 5 = 0
        UNION ALL SELECT series_id, 'suggest', arg_min(title, row_id), NULL
        FROM titled ANTI JOIN labelled USING (series_id) WHERE sheet = 'stored' GROUP BY ALL"""
    result = series_label_suggestions(spark, folder)
    assert_same_rows(result.drop("prediction"), run_sql(expected_sql, folder))
    holdout = result.where("role = 'test'").toPandas()
    assert (holdout.prediction == holdout.actual).mean() >= accuracy


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    def make_row(row_id, sheet, title, label=None):
        return row_id, sheet, f"S{row_id}", title, *[None] * 6, label

    sheets = [make_row(n, "curated", "bank rate", "rate") for n in (1, 2, 3)]
    sheets += [
        make_row(4, "curated", "Oil price", "oil"),
        make_row(5, "curated", "wages", "secret"),
    ]
    sheets += [
        make_row(6, "stored", "wages"),
        make_row(7, "stored", "OIL"),
        make_row(8, "stored", ""),
    ]
    result = series_label_suggestions(
        spark, write_inputs(tmp_path / "a", series_sheets=sheets)
    )
    expected = [("S5", "rate"), ("S6", "rate"), ("S7", "oil"), ("S8", "rate")]
    assert_same_rows(result.select("series_id", "prediction"), expected)
    unlabelled_dir = write_inputs(tmp_path / "b", series_sheets=sheets[5:])
    assert (
        collect_rows(
            series_label_suggestions(spark, unlabelled_dir).select("prediction")
        )
        == [(None,)] * 3
    )


@pytest.mark.parametrize("shapes", [1, 3, 6])
def test_duplicate_profiles_do_not_add_clusters(spark, tmp_path, shapes):
    facts = [
        (
            "leading/a.csv",
            f"L{n}",
            None,
            "LDXAMP",
            None,
            "Level",
            None,
            f"{2000 + t}-01",
            value,
        )
        for n in range(12)
        for t in range(24)
        for value in [math.sin(t + n % shapes)]
    ]
    result = country_cycle_clusters(
        spark, write_inputs(tmp_path, indicator_facts=facts)
    )
    assert {row.cluster_id for row in result.collect()} == set(range(min(shapes, 5)))


def test_clustering_raises_if_not_converged(frame, monkeypatch):
    monkeypatch.setattr("macropanel.operators.clusters._MAX_PASSES", 1)
    rows = [([0, 1], [math.sin(n), math.cos(n)]) for n in range(40)]
    with pytest.raises(ArithmeticError, match="have not settled"):
        cluster_profiles(frame("months array<int>, weights array<double>", rows), 3)
