"""An incrementally maintained table of means that supports retractions."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.functions.periods import year_partition
from macropanel.operators.exact_means import (
    compute_means_from_sums,
    compute_signed_sums,
)
from macropanel.storage.history import HistoryTable
from macropanel.storage.store import Store


class RunningMeans:
    """A running mean (``value``) and ``count`` grouped by ``keys``.

    ``keys`` must include ``period`` and ``sort_key``. Each batch reads only the affected year
    partitions and merges their sums with its own in one shuffle. Groups whose values have all been
    retracted are hidden from readers.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        keys: Sequence[str],
        buckets: int = 1,
        sort_key: str = "country_name",
    ):
        partition_expr = year_partition(F.col("period"))
        self.table = HistoryTable(
            store.spark, store.path(name), sort_key, buckets, partition_expr
        )
        self.keys = list(keys)

    def apply(self, rows: DataFrame, number: int) -> None:
        """Add each ``value`` with its signed ``weight``, skipping batches already applied."""
        self.add(compute_signed_sums(rows, self.keys), number)

    def add(self, sums: DataFrame, number: int, **notes: Any) -> None:
        """Like ``apply``, for ``compute_signed_sums`` output. ``notes`` go in the same commit."""
        if number <= self.last_number():
            return
        self.table.fold(
            sums.withColumn("batch", F.lit(number)),
            self.keys,
            ["batch"],
            combine=lambda partial_sums, keys: compute_means_from_sums(
                partial_sums, keys, "batch"
            ),
            terms_of=lambda means_df: means_df.select(
                *self.keys, F.inline("sums"), "batch"
            ),
            visible="count != 0",
            increment=number,
            **notes,
        )

    def last_number(self) -> int:
        """Return the number of the last applied batch, or -1 if there is none."""
        return self.table.note("increment", -1)

    def read(self) -> DataFrame:
        """Return the latest published means as ``(*keys, value, count)``."""
        schema = ", ".join(
            [*(f"{key} string" for key in self.keys), "value double, count bigint"]
        )
        return self.table.read(schema).select(*self.keys, "value", "count")
