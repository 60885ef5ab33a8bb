"""Versioned tables with atomic commits, so readers never see a partial write.

Spark's ``overwrite`` mode deletes the old files before the new ones exist. Here every write goes
to a new folder, and a numbered manifest then lists the folders that make up the table::

    <table>/data/<unique name>/...     data files written by Spark
    <table>/versions/<number>.json     manifest, written last; the highest number is current

An interrupted write leaves an orphaned folder that no manifest references. Files are never
deleted, and each table supports only one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from macropanel.functions.columns import quoted
from macropanel.operators.upsert import apply_changes, keep_last, union_by_name
from macropanel.parallel import run_concurrently
from macropanel.storage.files import SharedPath

DEFAULT_PART = "whole"

# Provenance column that identifies each row's source in tables that support withdrawals.
ORIGIN_COLUMN = "origin"

# Partition column used to split a single write into parts.
_PART_COLUMN = "part"


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: data folders by part name, the schema and commit metadata (``notes``)."""

    parts: dict[str, str]
    schema: dict[str, Any]
    notes: dict[str, Any]


class VersionedTable:
    """A Parquet table made of named parts that can be read and replaced independently."""

    def __init__(
        self, spark: SparkSession, path: str, max_rows_per_file: int | None = None
    ):
        self.spark = spark
        self.path = path
        self._options = (
            {"maxRecordsPerFile": max_rows_per_file} if max_rows_per_file else {}
        )

    def current(self) -> TableVersion | None:
        """Return the latest committed version, or None if there is none."""
        number = self._newest_number()
        return self.version(number) if number else None

    def version(self, number: int) -> TableVersion:
        """Load a committed version. Version numbers start at 1."""
        return TableVersion(**json.loads(self._version_file(number).read_text()))

    def version_files(self) -> str:
        """Return a glob matching all committed manifests, for use as a streaming source."""
        return f"{self.path}/versions/*.json"

    def note(self, name: str, default: Any = None) -> Any:
        """Return a value from the current version's commit metadata."""
        version = self.current()
        return version.notes.get(name, default) if version else default

    def read(
        self,
        if_missing: StructType | str | None = None,
        parts: Iterable[str] | None = None,
    ) -> DataFrame:
        """Read the current snapshot, which is isolated from later writes.

        If no version exists and ``if_missing`` provides a schema, return an empty DataFrame.
        """
        version = self.current()
        if version:
            return self.read_version(version, parts)
        if if_missing is None:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return self._load([], if_missing)

    def read_version(
        self, version: TableVersion, parts: Iterable[str] | None = None
    ) -> DataFrame:
        """Read a version, optionally limited to the given parts.

        The version's notes control merge-on-read. Rows with a ``withdrawn`` origin are dropped.
        The base and delta parts listed in ``overlap`` are merged by key as ``upsert`` specifies.
        The result is then filtered by the ``visible`` predicate.
        """
        names = list(version.parts if parts is None else parts)
        notes = version.notes
        schema = StructType.fromJson(version.schema)
        upsert = notes.get("upsert")

        def load_parts(part_names: Sequence[str]) -> DataFrame:
            rows = self._load(
                [f"{self.path}/{version.parts[name]}" for name in part_names], schema
            )
            if not notes.get("withdrawn"):
                return rows
            tombstones_df = self._origins(notes["withdrawn"])
            return rows.join(
                tombstones_df,
                rows[ORIGIN_COLUMN] == tombstones_df[ORIGIN_COLUMN],
                "left_anti",
            )

        base_parts, delta_parts = (
            sorted({*names} & {*group}) for group in notes.get("overlap", [[], names])
        )
        if not upsert or not delta_parts or len(names) < 2:
            rows = load_parts(names)
        else:
            changes_df = load_parts(delta_parts)
            merge = (
                partial(apply_changes, load_parts(base_parts))
                if base_parts
                else keep_last
            )
            rows = merge(changes_df, **upsert).select(*map(quoted, changes_df.columns))
            if disjoint_parts := sorted({*names} - {*base_parts, *delta_parts}):
                rows = union_by_name(rows, load_parts(disjoint_parts))
        return rows.filter(notes["visible"]) if "visible" in notes else rows

    def replace(self, rows: DataFrame, **notes: Any) -> DataFrame:
        """Atomically overwrite the table and return the stored rows."""
        version = self.draft({DEFAULT_PART: rows}, **notes)
        self.commit(version)
        return self.read_version(version)

    def update(self, parts: Mapping[str, DataFrame], **notes: Any) -> None:
        """Add or replace the named parts without rewriting the others."""
        previous = self.current()
        version = self.draft(parts, **notes)
        if previous:
            version = TableVersion(
                previous.parts | version.parts,
                version.schema,
                previous.notes | version.notes,
            )
        self.commit(version)

    def draft(self, parts: Mapping[str, DataFrame], **notes: Any) -> TableVersion:
        """Write a new version's data files. They are invisible to readers until committed."""
        folders = {name: f"data/{uuid.uuid4().hex}" for name in parts}
        run_concurrently(
            *(
                partial(self._save, parts[name], f"{self.path}/{folders[name]}")
                for name in parts
            )
        )
        return TableVersion(
            folders, next(iter(parts.values())).schema.jsonValue(), notes
        )

    def commit(self, version: TableVersion) -> None:
        """Write the manifest for a drafted version, making it current."""
        self._version_file(self._newest_number() + 1).create_text(
            json.dumps(asdict(version))
        )

    def draft_split(
        self, rows: DataFrame, partition_expr: Column, **notes: Any
    ) -> TableVersion:
        """Like ``draft``, but with a single partitioned write.

        ``partition_expr`` gives each row's part name, which must be a plain word or number.
        """
        folder = f"data/{uuid.uuid4().hex}"
        rows.withColumn(_PART_COLUMN, partition_expr).write.partitionBy(
            _PART_COLUMN
        ).parquet(f"{self.path}/{folder}")
        partition_dirs = SharedPath(self.spark, f"{self.path}/{folder}").subfolders()
        parts = {
            name.removeprefix(f"{_PART_COLUMN}="): f"{folder}/{name}"
            for name in partition_dirs
        }
        return TableVersion(parts, rows.schema.jsonValue(), notes)

    def _save(self, rows: DataFrame, folder: str) -> None:
        rows.write.options(**self._options).parquet(folder)

    def _load(self, folders: list[str], schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*folders)

    def _origins(self, folders: Iterable[str]) -> DataFrame:
        paths = (f"{self.path}/{folder}" for folder in folders)
        return self.spark.read.schema(f"{ORIGIN_COLUMN} string").parquet(*paths)

    def _version_file(self, number: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/versions/{number:08d}.json")

    def _newest_number(self) -> int:
        """Binary-search the contiguous version numbers for the latest, avoiding a folder listing."""

        def is_missing(number: int) -> bool:
            return not self._version_file(number).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )


class CsvTable(VersionedTable):
    """A versioned table stored as CSV files with headers, for consumers outside Spark."""

    def _save(self, rows: DataFrame, folder: str) -> None:
        rows.write.csv(
            folder,
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    def _load(self, folders: list[str], schema: StructType | str) -> DataFrame:
        # With the default nullValue, a quoted empty string would be read as null.
        return self.spark.read.csv(
            folders, schema, header=True, escape='"', multiLine=True, nullValue="\0"
        )
