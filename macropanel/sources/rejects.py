"""Filters for valid and rejected rows. Readers flag bad input with a ``problem`` instead of failing."""

from pyspark.sql import DataFrame


def accepted(df: DataFrame) -> DataFrame:
    """Return the valid rows, dropping the ``problem`` and ``rejected_text`` columns."""
    return df.filter("problem IS NULL").drop("problem", "rejected_text")


def rejected(df: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the rows that have a ``problem``."""
    return df.filter("problem IS NOT NULL").select(*columns)
