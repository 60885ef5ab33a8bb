"""Strict number parsing and arithmetic that handles missing values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values closer than this are treated as equal, and smaller divisors as zero.
TOLERANCE = 1e-9

# A plain cast would also accept "NaN", "1d" and hexadecimal floats.
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Magnitude suffixes used in trading volumes.
_SUFFIX_MULTIPLIERS = {"K": 1e3, "M": 1e6, "B": 1e9}


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # Modulo infinity preserves finite values and maps the rest to NaN, evaluating the value once.
    return nan_to_null(value % float("inf"))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null; a single NaN would otherwise propagate through a mean."""
    return F.nanvl(value, F.lit(None))


def has_value(value: Column | str) -> Column:
    """Return true unless the value is null or NaN."""
    return nan_to_null(value).isNotNull()


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal with optional sign, exponent and outer spaces; null if invalid."""
    return finite_or_null(
        F.when(text.rlike(rf"\A *+{_DECIMAL_PATTERN} *+\z"), text.try_cast("double"))
    )


def parse_price(text: Column) -> Column:
    """Parse a decimal with optional thousands separators, such as ``1,210.50``."""
    return parse_decimal(_remove_commas(text))


def parse_volume(text: Column) -> Column:
    """Parse a price-formatted number with an optional K, M or B suffix, such as ``61.1K``."""
    multipliers = [
        F.when(text.contains(suffix), factor)
        for suffix, factor in _SUFFIX_MULTIPLIERS.items()
    ]
    number = _parse_number_before_suffix(text, "".join(_SUFFIX_MULTIPLIERS))
    return finite_or_null(number * F.coalesce(*multipliers, F.lit(1.0)))


def parse_percent(text: Column) -> Column:
    """Parse a price-formatted number with an optional ``%`` suffix, without dividing by 100."""
    return finite_or_null(_parse_number_before_suffix(text, "%"))


def percent_change(value: Column, base: Column) -> Column:
    """Return the percent change from ``base``; null if the base is missing or near zero."""
    return F.when(F.abs(base) > TOLERANCE, 100 * (value / base - 1))


def _remove_commas(text: Column) -> Column:
    return F.replace(text, F.lit(","))


def _parse_number_before_suffix(text: Column, suffixes: str) -> Column:
    without_commas = _remove_commas(text)
    number = F.btrim(without_commas, F.lit(f" {suffixes}")).try_cast("double")
    return F.when(
        without_commas.rlike(rf"\A *+{_DECIMAL_PATTERN}[{suffixes}]? *+\z"), number
    )
