"""Versioned tables that apply numbered increments exactly once."""

from collections.abc import Iterable, Sequence
from datetime import date
from itertools import product
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from macropanel.storage.files import SharedPath
from macropanel.storage.versions import ORIGIN_COLUMN, TableVersion, VersionedTable

# The first part is treated as the base if it exceeds this multiple of all other parts combined.
_COMPACTION_RATIO = 4


class IncrementalTable(VersionedTable):
    """A versioned table that appends increments, or upserts them if ``keys`` are given.

    An increment has one row per key; across increments, the latest row by ``order`` is kept.
    Upserts are merge-on-read, so write cost scales with the increment rather than the table. Once
    the table reaches ``max_parts``, the newest parts are compacted into one. Compaction skips
    leading parts that are larger than all later parts combined.

    An increment may also delete earlier rows by ``origin``. Deletes are stored as tombstones and
    applied on read until the affected parts are compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        order: Sequence[str] = (),
        max_parts: int = 32,
    ):
        super().__init__(spark, path)
        self.upsert = {"keys": keys, "order": order} if keys else None
        self.max_parts = max_parts

    def start_from(self, rows: DataFrame) -> None:
        """Initialise the table with ``rows`` if it does not exist yet."""
        if not self.current():
            self.replace(rows)

    def apply(
        self,
        rows: DataFrame,
        number: int,
        withdrawn: DataFrame | None = None,
        **notes: Any,
    ) -> bool:
        """Commit an increment and return True, or return False if ``number`` was already reached."""
        version = self.current() or TableVersion({}, {}, {})
        if number <= version.notes.get("increment", number - 1):
            return False
        if len(version.parts) >= self.max_parts:
            version = self._compacted(version)
        draft = self.draft({str(number): rows})
        tombstone_dirs = version.notes.get("withdrawn", [])
        if withdrawn is not None:
            tombstone_dirs = [*tombstone_dirs, self._saved_list(withdrawn)]
        parts = version.parts | draft.parts
        names = list(parts)
        sizes = self._sizes(parts, version)
        first_size, *later_sizes = sizes.values()
        # Joining the base to its deltas only pays off when the base is much larger.
        base_count = int(first_size > _COMPACTION_RATIO * sum(later_sizes))
        increment_notes = {
            "increment": number,
            "upsert": self.upsert,
            "sizes": sizes,
            "overlap": [names[:base_count], names[base_count:]],
            "withdrawn": tombstone_dirs,
        }
        self.commit(
            TableVersion(parts, draft.schema, version.notes | increment_notes | notes)
        )
        return True

    def last_number(self) -> int | None:
        """Return the number of the last committed increment."""
        return self.note("increment")

    def last_increment(self) -> DataFrame:
        """Return the rows written by the last increment."""
        return self.read(parts=list(self.current().parts)[-1:])

    def read_since(self, number: int) -> DataFrame:
        """Read the parts with increments after ``number``. The first may include earlier ones."""
        names = list(self.current().parts)
        upper_bounds = [*map(int, names[1:]), self.last_number() + 1]
        return self.read(
            parts=[name for name, end in zip(names, upper_bounds) if end > number + 1]
        )

    def rows_from(self, origins: DataFrame) -> DataFrame:
        """Return all stored rows for ``origins``, including superseded and withdrawn rows."""
        version = self.current()
        stored_df = self.read_version(TableVersion(version.parts, version.schema, {}))
        return stored_df.join(origins, ORIGIN_COLUMN, "left_semi")

    def _compacted(self, version: TableVersion) -> TableVersion:
        names = list(version.parts)
        sizes = list(self._sizes(version.parts, version).values())
        start = 0
        while start < len(names) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        rows = self._condensed(self.read_version(version, names[start:])).hint(
            "rebalance"
        )
        compacted = self.draft({names[start]: rows})
        parts = {name: version.parts[name] for name in names[:start]} | compacted.parts
        tombstone_dirs = version.notes.get("withdrawn", []) if start else []
        if len(tombstone_dirs) > 1:
            tombstone_dirs = [self._saved_list(self._origins(tombstone_dirs))]
        return TableVersion(
            parts, version.schema, version.notes | {"withdrawn": tombstone_dirs}
        )

    def _condensed(self, rows: DataFrame) -> DataFrame:
        """Return the rows to write during compaction. Subclasses may override this."""
        return rows

    def _saved_list(self, origins: DataFrame) -> str:
        tombstones_df = origins.select(ORIGIN_COLUMN).hint("rebalance")
        return (
            VersionedTable(self.spark, self.path)
            .draft({ORIGIN_COLUMN: tombstones_df})
            .parts[ORIGIN_COLUMN]
        )

    def _sizes(
        self, parts: dict[str, str], previous_version: TableVersion
    ) -> dict[str, int]:
        cached_sizes = previous_version.notes.get("sizes", {})
        return {
            folder: cached_sizes.get(folder)
            or SharedPath(self.spark, f"{self.path}/{folder}").size()
            for folder in parts.values()
        }


class DailyLog(IncrementalTable):
    """An append log partitioned by ``day``. Selected days can be read without listing the rest."""

    def read_days(self, days: Iterable[date]) -> DataFrame:
        version = self.current()
        part_days = product(version.parts.values(), days)
        folders = [f"{self.path}/{part}/on={day}" for part, day in part_days]
        existing_folders = [
            folder for folder in folders if SharedPath(self.spark, folder).exists()
        ]
        return self._load(existing_folders, StructType.fromJson(version.schema))

    def _save(self, rows: DataFrame, folder: str) -> None:
        partitioned_df = rows.withColumn("on", rows["day"]).hint("rebalance", "on")
        partitioned_df.write.partitionBy("on").parquet(folder)

    def _load(self, folders: list[str], schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )
