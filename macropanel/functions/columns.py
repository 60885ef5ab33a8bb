"""Small building blocks for column expressions."""

import json
import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name that came from data and may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal, sent to the JVM in one call regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def long_array_literal(values: Iterable[int]) -> Column:
    """Build a bigint array literal, sent to the JVM in one call like ``string_array_literal``."""
    return F.from_json(
        F.lit(json.dumps([int(value) for value in values])), "array<bigint>"
    )


def bucket_index(value: Column, boundaries: Column, num_boundaries: int) -> Column:
    """Count the ascending ``boundaries`` at or below ``value`` by binary search; 0 for null."""
    steps = long_array_literal(
        2**power for power in reversed(range(num_boundaries.bit_length()))
    )

    def advance(index: Column, step: Column) -> Column:
        can_advance = F.try_element_at(boundaries, index + step) <= value
        return F.when(can_advance, index + step).otherwise(index)

    return F.aggregate(steps.cast("array<int>"), F.lit(0), advance)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it, even inside array functions."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def array_positions(array_col: str, values: Iterable[str]) -> Column:
    """Return the first 1-based position of each value in an array column, or 0 if absent."""
    return F.transform(
        string_array_literal(values),
        lambda x: F.array_position(array_col, x).cast("int"),
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def all_not_null(*names: str) -> Column:
    """Return true where none of the named columns is null.

    Unlike ``dropna``, this predicate is pushed down to the Parquet scan and lets the optimizer
    convert outer joins to inner joins.
    """
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in names))


def aggregate_checksum(hashes: Column) -> Column:
    """Sum 64-bit row hashes into a string checksum that ignores order but counts duplicates."""
    return F.sum(hashes.cast("decimal(38)")).cast("string")


def optimization_barrier(expression: Column) -> Column:
    """Block predicate pushdown through an expensive expression; use at most one per ``select``.

    Catalyst inlines a projected expression into every filter it pushes down, which would reparse
    a document for each predicate on it. Filters on a generator's output cannot be pushed below it.
    """
    return F.explode(F.array(expression))
