"""Table-driven tests for column expressions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from macropanel.functions import numbers, periods, text

CASES = {
    numbers.parse_decimal: {
        " +1.5e2 ": 150,
        ".5": 0.5,
        "5.": 5,
        **dict.fromkeys(
            ["", ".", "..", "NaN", "1d", "0x1p3", "12,5", "1e999", "1\n", "１", "1 2"]
        ),
    },
    numbers.parse_price: {"1,210.50": 1210.5, "-": None},
    numbers.parse_volume: {
        "61.5K": 61500,
        " 2M ": 2e6,
        "1B": 1e9,
        "84,000": 84000,
        "1 K": None,
    },
    numbers.parse_percent: {"-0.25%": -0.25, "3": 3, "3 %": None, "3%%": None},
    periods.dashed_month: {
        "2020M01": "2020-01",
        "2020M1": "2020-1",
        "2020Q1": "2020Q1",
    },
    periods.quarter_end: {
        "2020Q2": "2020-06-30",
        "2020-Q4": "2020-12-31",
        "2020Q5": None,
    },
    periods.year_start: {"2020": "2020-01-01", "2020.0": "2020-01-01"},
    periods.parse_month: {
        "2020-01": 24240,
        "2020-1": None,
        "2020-13": None,
        "0000-01": None,
    },
    periods.parse_month_code: {
        "2020M2": date(2020, 2, 1),
        "2020M00": None,
        "2020-02": None,
    },
    periods.parse_iso_date: {
        "2020-02-29": date(2020, 2, 29),
        "2021-02-29": None,
        "2020-02": None,
    },
    periods.parse_korean_date: {
        "2020년 07월 03일": date(2020, 7, 3),
        "2020년 7월 03일": None,
    },
    text.clean_label: {"\ta   b  c\xa0": "a  b c"},
    text.fold_code: {" aé ": "Aé"},
}


@pytest.mark.parametrize("function", CASES)
def test_expression(frame, function):
    expected = {**CASES[function], None: None}
    actual = frame("text string", zip(expected)).select("text", function(F.col("text")))
    assert dict(actual.collect()) == expected


def test_month_range_is_inclusive():
    assert periods.parse_month_range("2002M1-2020M02") == (
        date(2002, 1, 1),
        date(2020, 2, 29),
    )
    with pytest.raises(ValueError, match="range of months"):
        periods.parse_month_range("2002-2020")
