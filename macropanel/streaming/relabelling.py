"""Running means grouped by labels from mutable lookup tables.

Values are summed twice: by their immutable codes, and by the labels that lookups map those codes
to. A lookup change is a small delta of weighted rows, negative for deletions. Joining the delta to
the sums by code gives the adjustment for each labelled group without rescanning the values.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.operators.exact_means import (
    merge_weighted_sums,
    compute_signed_sums,
    rekey_weighted_sums,
)
from macropanel.operators.lookups import lookup
from macropanel.operators.upsert import union_by_name
from macropanel.sources.fingerprints import row_checksum
from macropanel.storage.increments import IncrementalTable
from macropanel.storage.scratch import stage_to_parquet, temporary_stages
from macropanel.storage.store import Store
from macropanel.storage.versions import DEFAULT_PART, TableVersion
from macropanel.streaming.means import RunningMeans

# A row's codes as a composite key. The struct is never null, so null codes can still match a lookup.
_CODES_COLUMN = "codes"

# The stored ``version`` of a lookup table and the ``checksum`` of its rows.
LookupSnapshot = dict[str, Any]


class SumLog(IncrementalTable):
    """A log of the ``compute_signed_sums`` output of each batch.

    Sums are order-independent, so appending a batch does not read earlier ones. Compaction merges
    the sums for each key and drops those that cancel out.
    """

    def __init__(self, store: Store, name: str, keys: Sequence[str]):
        super().__init__(store.spark, store.path(name))
        self.keys = list(keys)
        if self.note("buckets"):
            # The directory holds a running means table; migrate its sums into the first part.
            sums = self.read().select(*keys, F.inline("sums"))
            number = self.last_number()
            self.commit(self.draft({str(number): sums}, increment=number))

    def _condensed(self, rows: DataFrame) -> DataFrame:
        return merge_weighted_sums(rows.withColumn("weight", F.lit(1)), self.keys)


class LabelledMeans:
    """The mean ``value`` and ``count`` grouped by ``keys``, some of which come from lookups.

    ``lookups`` maps each code column to a function that reads its current lookup table: the code,
    its labels and ``copies``, the multiplicity of that mapping. Joins are null-safe. Unmatched
    values are excluded from the means until a matching row is added to the lookup.

    The means are committed together with the lookup snapshots used to compute them.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        keys: Sequence[str],
        lookups: Mapping[str, Callable[[], DataFrame]],
    ):
        lookup_columns = {
            column
            for read_lookup in lookups.values()
            for column in read_lookup().columns
        }
        fact_keys = [key for key in keys if key not in lookup_columns]
        self.lookups = lookups
        self.labelled = RunningMeans(store, name, keys)
        self.coded = SumLog(store, f"{name}/by_code", [*fact_keys, _CODES_COLUMN])
        self._copies = store.table(f"{name}/lookups")

    def apply(self, rows: DataFrame, number: int) -> None:
        """Add each ``value`` with its ``weight``, skipping tables that already have this batch."""
        coded_df = rows.withColumn(_CODES_COLUMN, F.struct(*self.lookups))
        sums = compute_signed_sums(coded_df, self.coded.keys)
        if self.coded.apply(sums, number):
            sums = self.coded.last_increment()
        if number > self._last_batch():
            snapshots = self._counted_under() or {
                code: self._copy(code) for code in self.lookups
            }
            joined = _join_lookups(sums, self._tables(snapshots))
            self._publish(
                rekey_weighted_sums(joined, self.labelled.keys), number, snapshots
            )

    def relabel(self) -> None:
        """Regroup values according to the current lookups, writing only the affected groups.

        If an interrupted run left a batch in only one table, this is a no-op until it is replayed.
        """
        previous_snapshots = self._counted_under()
        if not previous_snapshots or self._last_batch() != self.coded.last_number():
            return
        changed_snapshots = {
            code: self._copy(code)
            for code, read_lookup in self.lookups.items()
            if row_checksum(read_lookup()) != previous_snapshots[code]["checksum"]
        }
        if not changed_snapshots:
            return
        sums = self.coded.read()
        tables = self._tables(previous_snapshots)
        adjustments = []
        with temporary_stages():
            for code, table in self._tables(changed_snapshots).items():
                # Stage the delta so its size is known, and join it first to filter the sums early.
                delta = stage_to_parquet(_compute_lookup_delta(table, tables.pop(code)))
                adjustments.append(_join_lookups(sums, {code: delta} | tables))
                tables[code] = table
            net_adjustments = merge_weighted_sums(
                union_by_name(*adjustments), self.labelled.keys
            )
            self._publish(
                net_adjustments,
                self._last_batch(),
                previous_snapshots | changed_snapshots,
            )

    def read(self) -> DataFrame:
        """Return the latest published ``(*keys, value, count)`` rows."""
        return self.labelled.read()

    def _last_batch(self) -> int:
        return self.labelled.table.note("batch", -1)

    def _counted_under(self) -> dict[str, LookupSnapshot]:
        return self.labelled.table.note("lookups", {})

    def _publish(
        self,
        sums: DataFrame,
        batch_number: int,
        snapshots: Mapping[str, LookupSnapshot],
    ) -> None:
        self.labelled.add(
            sums, self.labelled.last_number() + 1, batch=batch_number, lookups=snapshots
        )

    def _copy(self, code: str) -> LookupSnapshot:
        """Snapshot a lookup. Checksum the stored copy, since the source may change concurrently."""
        version = self._copies.draft({DEFAULT_PART: self.lookups[code]()})
        checksum = row_checksum(self._copies.read_version(version))
        return {"version": asdict(version), "checksum": checksum}

    def _tables(self, snapshots: Mapping[str, LookupSnapshot]) -> dict[str, DataFrame]:
        versions = {
            code: TableVersion(**snapshot["version"])
            for code, snapshot in snapshots.items()
        }
        return {
            code: self._copies.read_version(version)
            for code, version in versions.items()
        }


def _join_lookups(sums: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join the sums to each lookup in order, setting ``weight`` to the product of their ``copies``."""
    joined = sums.select("*", f"{_CODES_COLUMN}.*", F.lit(1).alias("weight"))
    for code, table in tables.items():
        matched = lookup(joined, table, [code], "inner")
        joined = matched.withColumn("weight", F.expr("weight * copies")).drop("copies")
    return joined


def _compute_lookup_delta(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Return the changed lookup rows, with ``copies`` set to the new count minus the old."""
    signed = union_by_name(new_df, old_df.withColumn("copies", -F.col("copies")))
    totals = signed.groupBy(*new_df.drop("copies").columns).agg(
        F.sum("copies").alias("copies")
    )
    return totals.filter("copies != 0")
