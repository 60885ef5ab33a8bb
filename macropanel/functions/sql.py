"""DuckDB equivalents of the parsing rules, shared by the jobs' reference queries.

Each job package has a ``sql.py`` that defines the expected results in plain SQL. The library never
runs these queries; the tests compare job output against them.
"""


def parse_decimal_sql(expr: str) -> str:
    """Return SQL that parses a string expression as a finite decimal, or null if invalid."""
    return rf"""CASE
        WHEN regexp_full_match({expr}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            AND isfinite(TRY_CAST(trim({expr}, ' ') AS DOUBLE))
        THEN TRY_CAST(trim({expr}, ' ') AS DOUBLE) END"""


def parse_price_sql(expr: str) -> str:
    """Return SQL that removes commas and then parses like ``parse_decimal_sql``."""
    return parse_decimal_sql(f"replace({expr}, ',', '')")
