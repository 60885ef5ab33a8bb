"""Test analyses on series small enough to verify by hand. All data entry errors are synthetic."""

from datetime import date

import numpy as np
import pytest

from macropanel.operators.disaggregation import denton
from macropanel.plans.cubes.months import cube_monthly_disaggregation
from macropanel.plans.indicators.releases import leading_revision_statistics
from macropanel.plans.models.forecasts import indicator_forecast
from macropanel.plans.monitor.files import ENABLED_FLAG
from macropanel.plans.monitor.panel import monitor_country_panel
from macropanel.plans.monthly.phases import cycle_turning_points
from macropanel.plans.overview.calendar import country_month_panel
from macropanel.storage.store import Store
from tests.support.awkward import NOON
from tests.support.builders import make_sheet_xml, workbook, write_inputs
from tests.support.compare import assert_same_rows, collect_rows

PRODUCTION_FILE = "short_term/production.csv"


def month(number: int) -> str:
    return f"{2000 + number // 12}-{number % 12 + 1:02}"


def facts(values, file="leading/1.csv", subject="LDXAMP", periods=None) -> list[tuple]:
    periods = periods or map(month, range(len(values)))
    return [
        (file, "A", None, subject, None, "Level", None, *pair)
        for pair in zip(periods, values)
    ]


def make_zigzag_series(knots: dict[int, float]) -> np.ndarray:
    return np.interp(range(max(knots) + 1), list(knots), list(knots.values()))


def collect_turning_points(spark, tmp_path, values) -> list[tuple]:
    result_df = cycle_turning_points(
        spark, write_inputs(tmp_path, indicator_facts=facts(values))
    )
    return sorted(collect_rows(result_df.select("period", "turn")))


def test_turning_points_ignore_misplaced_decimals_and_zeros(spark, tmp_path):
    values = make_zigzag_series({0: 98, 20: 102, 40: 98, 60: 102, 80: 98})
    values[[9, 26, 50]] = 1000.0, 0.0, 10.0
    expected = [(month(20), "peak"), (month(40), "trough"), (month(60), "peak")]
    assert collect_turning_points(spark, tmp_path, values) == expected


@pytest.mark.parametrize(
    "dip", [{20: 102, 23: 100, 40: 104}, {28: 103, 34: 101, 40: 104}]
)
def test_turning_points_ignore_short_phases_and_cycles(spark, tmp_path, dip):
    values = make_zigzag_series({0: 96} | dip | {60: 96, 80: 100})
    assert collect_turning_points(spark, tmp_path, values) == [
        (month(40), "peak"),
        (month(60), "trough"),
    ]


def test_data_entry_errors_are_counted_separately_and_excluded_from_revision_bias(
    spark, tmp_path
):
    first_release = make_zigzag_series({0: 98, 19: 102})
    latest_release = first_release + np.r_[0.5, -0.5, np.zeros(18)]
    first_release[5], latest_release[6] = 0, 10 * latest_release[6]
    input_dir = write_inputs(
        tmp_path,
        indicator_facts=facts(first_release) + facts(latest_release, "leading/2.csv"),
    )
    stats_df = leading_revision_statistics(spark, input_dir)
    assert_same_rows(stats_df, [("LDXAMP", 20, 2, 2, 0.0, 1 / 18, 0.5)])


def test_monitor_panel_does_not_aggregate_across_series_or_months(spark, tmp_path):
    def make_workbook(value: int) -> bytes:
        sheet_xml = make_sheet_xml(
            [[None, "Korea"], ["2020M01", value], ["2020M02", 2 * value]]
        )
        return workbook({"monthly": sheet_xml, "Monthly": sheet_xml})

    catalog = "Country Code,Short Name,Table Name,Long Name\nKOR,Korea,Korea,Korea"
    input_dir = write_inputs(
        tmp_path,
        workbooks=[
            ("monitor/index.xlsx", NOON, make_workbook(100)),
            ("monitor/usd.xlsx", NOON, make_workbook(3)),
        ],
        workbook_settings=[
            (name, "SA", ENABLED_FLAG, "trade", "exports") for name in ("index", "usd")
        ],
        csv_files=[("country_catalog/a.csv", NOON, catalog)],
    )
    panel_df = monitor_country_panel(spark, input_dir).select(
        "country_code", "period", "value"
    )
    expected = [
        ("KOR", f"2020-0{n}", n * value) for n in (1, 2) for value in (100.0, 3.0)
    ]
    assert_same_rows(panel_df, expected)


def test_forecast_writes_excluded_outliers_to_rejects(spark, tmp_path):
    values = make_zigzag_series({0: 90, 47: 110})
    values[30] *= 100
    input_dir = write_inputs(tmp_path, indicator_facts=facts(values, PRODUCTION_FILE))
    indicator_forecast(spark, input_dir, str(tmp_path / "out"), first_month=month(48))
    rejects_df = Store(spark, tmp_path / "out").rejects("indicator_forecast").read()
    assert collect_rows(rejects_df.select("period", "problem")) == [
        (month(30), "wild_value")
    ]


def test_month_panel_maps_quarters_to_last_month_and_years_to_january(spark, tmp_path):
    periods = ["2020-Q2", "2020", "2020-06", "2020-06", "2020-13", "2020Q2"]
    input_dir = write_inputs(
        tmp_path,
        indicator_facts=facts([1, 2, 3, 5, 9, 9], PRODUCTION_FILE, "a:b", periods),
        cube_observations=[
            ("pmi", "A", "I", None, freq, date(2020, 5, 9), 7, NOON) for freq in "QAW"
        ],
    )
    assert_same_rows(
        country_month_panel(spark, input_dir).drop("location"),
        [
            ("2020-06", "short_term", "a:b", "Q", 1.0),
            ("2020-01", "short_term", "a:b", "A", 2.0),
            ("2020-06", "short_term", "a:b", "M", 4.0),
            ("2020-06", "pmi", "I", "Q", 7.0),
            ("2020-01", "pmi", "I", "A", 7.0),
        ],
    )


def test_denton_matches_dense_constrained_least_squares():
    rng = np.random.default_rng(0)
    segment_sizes = [5, 1, 40, 2]
    benchmarks = rng.normal(3, 5, 48)
    indicators = rng.lognormal(0, 2, (48, 3))
    expected = []
    for segment in np.split(np.arange(48), np.cumsum(segment_sizes)[:-1]):
        indicator = indicators[segment].ravel()
        n_quarters = len(segment)
        diff_matrix = np.diff(np.eye(3 * n_quarters), axis=0)
        constraints = np.kron(np.eye(n_quarters), np.ones(3) / 3) * indicator
        kkt_matrix = np.block(
            [
                [diff_matrix.T @ diff_matrix, constraints.T],
                [constraints, np.zeros((n_quarters, n_quarters))],
            ]
        )
        ratios = np.linalg.solve(
            kkt_matrix, np.r_[np.zeros(3 * n_quarters), benchmarks[segment]]
        )[:-n_quarters]
        expected.extend(ratios * indicator)
    is_consecutive = np.concatenate([np.arange(size) > 0 for size in segment_sizes])
    assert denton(benchmarks, indicators, is_consecutive).ravel() == pytest.approx(
        expected, rel=1e-7
    )


def test_disaggregation_uses_first_valid_indicator_per_quarter_and_splits_at_gaps(
    spark, tmp_path
):
    def make_observation(freq: str, number: int, value: float) -> tuple:
        return (
            "d",
            "A",
            "S",
            None,
            freq,
            date.fromisoformat(f"{month(number)}-15"),
            value,
            NOON,
        )

    monthly_rows = [
        make_observation("M", month_idx, value)
        for month_idx, value in enumerate([1, 2, 3, 1, 0, 1])
    ]
    quarterly_rows = [
        make_observation("Q", month_idx, value)
        for month_idx, value in {0: 20, 4: 8, 6: -1, 12: 9}.items()
    ]
    production_rows = facts([7, 7, 7, 6, 4, 2, 5], PRODUCTION_FILE, "PRDIND")
    input_dir = write_inputs(
        tmp_path,
        cube_observations=monthly_rows + quarterly_rows,
        indicator_facts=production_rows,
    )
    actual = (
        cube_monthly_disaggregation(spark, input_dir).orderBy("month_start").collect()
    )
    assert [row.guide for row in actual[::3]] == ["own", "output", "flat", "flat"]
    expected = [10, 20, 30, 12, 8, 4, -1, -1, -1, 9, 9, 9]
    assert [row.value for row in actual] == pytest.approx(expected)
    assert actual[-1].month_start == date(2001, 3, 1)
