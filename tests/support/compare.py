"""Helpers for comparing results, ignoring row order and floating-point error."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from macropanel.sources.tables import TABLE_SCHEMAS


def collect_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect the rows of a result as plain tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run a DuckDB query with the input tables registered as views."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(input_dir, f"{name}.parquet")
            if path.is_file():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(sql).arrow().read_all()


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows, including duplicates, match in any order; floats use ``tolerance``."""
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _values_equal(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"found {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    unmatched = actual[len(expected) :] or expected[len(actual) :]
    assert (
        not unmatched
    ), f"found {len(actual)} rows, expected {len(expected)}; unmatched: {unmatched[0]}"


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) if not isinstance(value, float) else "" for value in row]
    floats = [value for value in row if isinstance(value, float)]
    return non_floats, [
        (1, 0) if math.isnan(x) else (0, float(f"{x:.9g}")) for x in floats
    ]


def _values_equal(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b
