"""Test the panel regression against dense least squares, and local prices against known values."""

import re
from random import Random

import numpy as np
import pandas as pd
import pytest

from macropanel.operators.fixed_effects import fit_two_way_fixed_effects
from macropanel.plans.commodities.local_prices import local_commodity_prices
from macropanel.plans.models.comovement import country_panel_regression
from macropanel.plans.overview.sql import COUNTRY_MONTH_PANEL
from tests.support import brute_force
from tests.support.builders import make_sheet_xml, workbook, write_inputs
from tests.support.compare import assert_same_rows, collect_rows, run_sql


def fit_dense_fixed_effects(rows: list[tuple]) -> tuple:
    """Fit least squares to ``(unit, time, x, y)`` rows, with unit and time dummy variables."""
    units, times, *values = zip(*rows)
    dummies = np.hstack(
        [pd.get_dummies(list(labels)) for labels in (units, times)]
    ).astype(float)
    values = np.transpose(values)
    x, y = (values - dummies @ np.linalg.lstsq(dummies, values)[0]).T
    if x @ x < 1e-6:
        return len(rows), len(set(units)), None, None
    slope = x @ y / (x @ x)
    scores = pd.Series(x * (y - slope * x)).groupby(list(units)).sum()
    return len(rows), len(scores), float(slope), float(np.linalg.norm(scores) / (x @ x))


def read_monthly_values(
    input_dir: str, source_name: str
) -> dict[str, dict[tuple, float]]:
    """Return a source's monthly values, keyed by series and then by ``(location, period)``."""
    values_by_series = brute_force.group_by_key(
        (series, ((location, period), value))
        for location, period, source, series, frequency, value in collect_rows(
            run_sql(COUNTRY_MONTH_PANEL, input_dir)
        )
        if source == source_name and frequency in "MD"
    )
    return {series: dict(values) for series, values in values_by_series.items()}


def test_slopes_on_unbalanced_chained_disconnected_and_degenerate_panels(
    frame, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    rng = Random(0)
    layouts = {
        "gaps": [
            (unit, time)
            for unit in range(60)
            for time in range(20)
            if rng.random() < 0.5
        ],
        "chain": [(unit, unit + step) for unit in range(40) for step in range(3)],
        "islands": [
            (unit, 100_000 * (unit % 2) + time)
            for unit in range(8)
            for time in range(4)
        ],
        "no overlap": [
            (unit, 2 * unit + step) for unit in range(4) for step in range(2)
        ],
        "single": [(0, 0)],
    }
    panels = {
        name: [
            (unit, time, rng.gauss(unit, 1), rng.gauss(time % 7, 1))
            for unit, time in cells
        ]
        for name, cells in layouts.items()
    }
    rows = [(name, *row) for name, panel in panels.items() for row in panel]
    actual = fit_two_way_fixed_effects(
        frame("group string, unit int, time int, x double, y double", rows)
    )
    assert_same_rows(
        actual,
        [(name, *fit_dense_fixed_effects(panel)) for name, panel in panels.items()],
    )


@pytest.mark.parametrize("input_dir", ["sample_dir", "odd_dir"], indirect=True)
def test_regression_matches_dense_least_squares(spark, input_dir):
    growth = {}
    for series, values in read_monthly_values(input_dir, "short_term").items():
        for (location, period), current in values.items():
            prior = values.get((location, f"{int(period[:4]) - 1:04d}{period[4:]}"), 0)
            if (
                current > 0
                and prior > 0
                and -80.000001 <= 100 * (current / prior - 1) <= 400.000001
            ):
                growth[series, location, period] = 100 * (current / prior - 1)
    panels = brute_force.group_by_key(
        (series, (*key, growth["PRDIND", *key], rate))
        for (series, *key), rate in growth.items()
        if series != "PRDIND" and ("PRDIND", *key) in growth
    )
    fits = [
        (series, *fit_dense_fixed_effects(panel)) for series, panel in panels.items()
    ]
    expected = [fit for fit in fits if fit[2] >= 3]
    assert expected
    assert_same_rows(country_panel_regression(spark, input_dir), expected)


def test_falls_back_to_fx_quotes_only_for_locations_without_reported_rates(
    spark, tmp_path
):
    def make_fact(location: str, subject: str, period: str, value: float) -> tuple:
        return (
            "short_term/group2.csv",
            location,
            None,
            subject,
            None,
            "Level",
            None,
            period,
            value,
        )

    price_rows = [
        [None, "Oil"],
        [None, "($)"],
        [None, "OIL"],
        ["2020M01", 10],
        ["2020M02", 20],
    ]
    workbook_bytes = workbook(
        {"Monthly Prices": make_sheet_xml(price_rows, first_row=5)}
    )
    input_dir = write_inputs(
        tmp_path,
        workbooks=[("commodity_prices/a.xlsx", None, workbook_bytes)],
        indicator_facts=[
            *(
                make_fact("A", "CPIALL", f"2019-{month:02d}", 50)
                for month in range(1, 13)
            ),
            *(
                make_fact("B", "CPIALL", f"2019-{month:02d}", 50)
                for month in range(1, 12)
            ),
            *(
                make_fact("A", "CPIALL", "2020-01", 100),
                make_fact("B", "CPIALL", "2020-02", 100),
            ),
            *(
                make_fact("A", "FXRATE", "2020-01", 3),
                make_fact("B", "FXRATE", "2020-01", 0),
            ),
        ],
        instruments=[(market, "fx", market, "fx_rate") for market in "AB"],
        price_history=[(1, "fx", "2020년 02월 03일", "1,000")],
    )
    assert_same_rows(
        local_commodity_prices(spark, input_dir),
        [
            ("A", "Oil ($)", "2020-01", 10.0, 3.0, "short_term", 30.0, 15.0),
            ("B", "Oil ($)", "2020-02", 20.0, 1000.0, "prices", 20_000.0, None),
        ],
    )
