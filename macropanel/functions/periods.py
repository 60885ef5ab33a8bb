"""Helpers for period labels, dates and month indexes.

A *month index* counts months from January of year 0, so that calendar distances are plain
differences and can be used in range windows.
"""

import calendar
import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month and day on which each quarter ends.
QUARTER_ENDS = {"Q1": "-03-31", "Q2": "-06-30", "Q3": "-09-30", "Q4": "-12-31"}

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_MONTH_PATTERN = "(?:0?[1-9]|1[0-2])"


def dashed_month(label: Column) -> Column:
    """Convert ``2020M01`` to ``2020-01`` without padding or validation; others pass through."""
    return F.replace(label, F.lit("M"), F.lit("-"))


def quarter_end(label: Column) -> Column:
    """Convert ``2020Q2`` to ``2020-06-30``; null unless the label ends in Q1 to Q4."""
    quarter_ends = F.create_map(
        *(F.lit(item) for pair in QUARTER_ENDS.items() for item in pair)
    )
    return F.concat(
        F.substring(label, 1, 4),
        F.try_element_at(quarter_ends, F.substring(label, -2, 2)),
    )


def year_start(label: Column) -> Column:
    """Convert ``2020`` or ``2020.0`` to ``2020-01-01``."""
    return F.concat(F.substring(label, 1, 4), F.lit("-01-01"))


def normalize_period(label: Column, frequency: Column) -> Column:
    """Normalize a label by its frequency: ``monthly``, ``quarterly`` or otherwise annual."""
    return (
        F.when(frequency == "monthly", dashed_month(label))
        .when(frequency == "quarterly", quarter_end(label))
        .otherwise(year_start(label))
    )


def period_frequency(label: Column) -> Column:
    """Infer ``monthly``, ``quarterly`` or ``annual`` from a label's format; null if unknown."""
    year_pattern = r"\A[1-9][0-9]{3}"
    return (
        F.when(label.rlike(rf"{year_pattern}[-M]{_MONTH_PATTERN}\z"), "monthly")
        .when(label.rlike(rf"{year_pattern}-?Q[1-4]\z"), "quarterly")
        .when(label.rlike(rf"{year_pattern}(?:\.0)?\z"), "annual")
    )


def period_bounds(label: Column, frequency: Column) -> tuple[Column, Column]:
    """Return the first and last day of a period, given its label and ``period_frequency``."""
    period_months = (
        F.when(frequency == "monthly", 1)
        .when(frequency == "quarterly", 3)
        .when(frequency == "annual", 12)
    )
    ordinal = F.coalesce(
        F.regexp_extract(label, r"[-MQ]([0-9]+)\z", 1).try_cast("int"), F.lit(1)
    )
    year_start_date = F.when(
        period_months.isNotNull(), year_start(label).try_cast("date")
    )
    first_day = F.add_months(year_start_date, (ordinal - 1) * period_months)
    return first_day, F.last_day(F.add_months(first_day, period_months - 1))


def parse_iso_date(text: Column) -> Column:
    """Parse a date formatted exactly like ``2020-07-03``; null if invalid."""
    return F.when(
        text.rlike(rf"\A{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}\z"), text.try_cast("date")
    )


def parse_korean_date(text: Column) -> Column:
    """Parse a date formatted exactly like ``2020년 07월 03일``; null if invalid."""
    date_parts = (
        F.substring(text, 1, 4),
        F.substring(text, 7, 2),
        F.substring(text, 11, 2),
    )
    return F.when(
        text.rlike(rf"\A{_YEAR_PATTERN}년 [0-9]{{2}}월 [0-9]{{2}}일\z"),
        F.concat_ws("-", *date_parts).try_cast("date"),
    )


def parse_month_code(label: Column) -> Column:
    """Parse ``2020M1`` or ``2020M01`` into the first day of that month; null if invalid."""
    return F.when(
        label.rlike(rf"\A{_YEAR_PATTERN}M{_MONTH_PATTERN}\z"),
        dashed_month(label).try_cast("date"),
    )


def parse_month(label: Column) -> Column:
    """Parse a label formatted exactly like ``2020-01`` into a month index; null if invalid."""
    year = F.substring(label, 1, 4).try_cast("int")
    month = F.substring(label, 6, 2).try_cast("int")
    return F.when(
        label.rlike(rf"\A{_YEAR_PATTERN}-(?:0[1-9]|1[0-2])\z"), year * 12 + month - 1
    )


def year_partition(label: Column) -> Column:
    """Return the label's leading year, or ``undated``. Used only for storage partitioning."""
    return F.when(label.rlike(r"\A[0-9]{4}"), F.substring(label, 1, 4)).otherwise(
        "undated"
    )


def month_partition(label: Column) -> Column:
    """Return ``year_partition`` with the month appended if the label has one, as in ``2020-07``."""
    month = F.regexp_extract(
        label, rf"\A[0-9]{{4}}[^0-9]+({_MONTH_PATTERN})(?![0-9])", 1
    )
    return F.concat_ws(
        "-", year_partition(label), F.lpad(F.nullif(month, F.lit("")), 2, "0")
    )


def date_to_month_index(date_col: Column | str) -> Column:
    """Convert a date to its month index."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(month_index: Column) -> Column:
    """Convert a month index to the first day of that month."""
    return F.make_date(
        F.floor(month_index / 12).cast("int"), month_index % 12 + 1, F.lit(1)
    )


def format_month(month_index: Column) -> Column:
    """Format a month index like ``2020-01``."""
    year = F.floor(month_index / 12).cast("string")
    month_of_year = (month_index % 12 + 1).cast("string")
    return F.concat(F.lpad(year, 4, "0"), F.lit("-"), F.lpad(month_of_year, 2, "0"))


def parse_month_index(label: str) -> int:
    """Parse a job parameter such as ``2020-01`` into a month index."""
    first_day = date.fromisoformat(f"{label}-01")
    return first_day.year * 12 + first_day.month - 1


def parse_month_range(text: str) -> tuple[date, date]:
    """Parse a job parameter such as ``2002M1-2020M12`` into its first and last day."""
    match = re.fullmatch(
        rf"({_YEAR_PATTERN})M({_MONTH_PATTERN})-({_YEAR_PATTERN})M({_MONTH_PATTERN})",
        text,
    )
    if not match:
        raise ValueError(
            f"expected a range of months such as 2002M1-2020M12, got {text!r}"
        )
    first_year, first_month, last_year, last_month = map(int, match.groups())
    _, days_in_month = calendar.monthrange(last_year, last_month)
    return date(first_year, first_month, 1), date(last_year, last_month, days_in_month)
