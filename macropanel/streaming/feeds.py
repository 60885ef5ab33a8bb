"""Read input tables as change streams and apply them to output tables exactly once."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.parallel import run_concurrently
from macropanel.sources.fingerprints import row_checksum
from macropanel.sources.landed import LandedTable, origin
from macropanel.sources.tables import (
    TABLE_SCHEMAS,
    read_table,
    resolve_table_dir,
    table_path,
)
from macropanel.storage.files import SharedPath
from macropanel.storage.increments import IncrementalTable
from macropanel.storage.scratch import temporary_stages
from macropanel.storage.store import Store
from macropanel.storage.versions import ORIGIN_COLUMN, DEFAULT_PART, VersionedTable

# Split the initial load into roughly this many batches to limit the work lost on failure.
_FIRST_RUN_BATCHES = 3

# Maximum files per core in a batch, which bounds the work between commits.
_MAX_FILES_PER_CORE = 16


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch of changes. An unfinished batch is replayed on restart with the same ``number``.

    ``changes`` holds inserted rows with ``weight`` 1 and rows retracted from replaced or withdrawn
    files with ``weight`` -1. Each row has an ``origin``, and ``withdrawn`` lists the retracted
    origins. Rows from non-landed tables have a null origin and are never retracted.
    """

    number: int
    changes: DataFrame
    landing: str | None = None
    withdrawn: DataFrame | None = None

    @property
    def added(self) -> DataFrame:
        return self.changes.filter("weight > 0").drop("weight")

    @property
    def retracted(self) -> DataFrame:
        return self.changes.filter("weight < 0").drop("weight")

    def with_origin(self, rows: DataFrame) -> DataFrame:
        """Add ``origin`` to rows derived from the added files. Requires a ``path`` column."""
        return rows.select("*", origin(F.lit(self.landing).cast("string")))


@dataclass(frozen=True)
class Source:
    """A stream and a function mapping each batch to a ``MicroBatch``, or None if it is a no-op."""

    stream: DataFrame
    batch: Callable[[DataFrame, int], MicroBatch | None]


class StreamingJob:
    """A streaming job that stores its result table, rejects and checkpoint in an output folder.

    With ``keys``, rows are upserted, keeping the latest per key by ``order``; otherwise they are
    appended. With a ``poll`` interval such as ``"1 minute"``, the job keeps running after catch-up.

    Set ``rereads`` if each batch reads the job's own result. The backlog is then processed in a
    fixed number of batches, since fixed-size batches would make the work quadratic in the input.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        poll: str | None = None,
        keys: Sequence[str] = (),
        order: Sequence[str] = (),
        rereads: bool = False,
    ):
        self.spark = store.spark
        self.poll = poll
        self.rereads = rereads
        self.table = IncrementalTable(store.spark, store.path(name), keys, order)
        self.rejects = IncrementalTable(store.spark, store.rejects(name).path)

    def follow(
        self, input_dir: str, table: str, predicate: Column | str = "true"
    ) -> Source:
        """Return a change stream of rows matching ``predicate``, with the table's declared schema.

        A landed table, or one that does not exist yet, yields one batch per completed landing. Any
        other table is read as a Parquet file stream.
        """
        input_dir = resolve_table_dir(self.spark, input_dir, table)
        landed = LandedTable(self.spark, table_path(input_dir, table))
        exists = SharedPath(self.spark, landed.path).exists()
        is_landed = bool(landed.ledger.current()) or not exists
        self._insist(
            "source", is_landed, f"{table} is no longer delivered in the same way"
        )
        if is_landed:
            return self._landings(landed, TABLE_SCHEMAS[table], predicate)

        def to_micro_batch(rows: DataFrame, batch_id: int) -> MicroBatch:
            if landed.ledger.current():
                raise ValueError(
                    f"{table} is now a landed table; use a new output folder"
                )
            return MicroBatch(
                batch_id,
                rows.selectExpr("*", f"string(NULL) AS {ORIGIN_COLUMN}", "1 AS weight"),
            )

        return Source(self._files(input_dir, table, predicate), to_micro_batch)

    def fixed(self, input_dir: str, *tables: str) -> list[DataFrame]:
        """Return lookup table snapshots taken on the first run, raising if a table has changed.

        Lookups must not change because a row has to be retracted with the labels it was added with.
        """

        def get_or_create_snapshot(name: str) -> DataFrame:
            rows = read_table(self.spark, input_dir, name)
            self._insist(
                name, row_checksum(rows), f"{name} has changed since the first batch"
            )
            snapshot = VersionedTable(self.spark, f"{self.table.path}/lookups/{name}")
            return snapshot.read() if snapshot.current() else snapshot.replace(rows)

        return run_concurrently(
            *(partial(get_or_create_snapshot, name) for name in tables)
        )

    def run(self, source: Source, process_batch: Callable[[MicroBatch], None]) -> None:
        """Call ``process_batch`` on each new batch and delete its staged files afterwards."""

        def handle_batch(rows: DataFrame, batch_id: int) -> None:
            if batch := source.batch(rows, batch_id):
                with temporary_stages():
                    process_batch(batch)

        trigger = {"processingTime": self.poll} if self.poll else {"availableNow": True}
        (
            source.stream.writeStream.foreachBatch(handle_batch)
            .option("checkpointLocation", f"{self.table.path}/progress")
            .trigger(**trigger)
            .start()
            .awaitTermination()
        )

    def commit(self, batch: MicroBatch, rows: DataFrame, rejects: DataFrame) -> None:
        """Write rows and rejects, and retract those whose ``origin`` the batch withdraws.

        This is idempotent: each table skips a batch that it has already applied.
        """
        run_concurrently(
            partial(self.table.apply, rows, batch.number, batch.withdrawn),
            partial(self.rejects.apply, rejects, batch.number, batch.withdrawn),
        )

    def _landings(
        self, landed: LandedTable, schema: str, predicate: Column | str
    ) -> Source:
        """Stream the ledger's manifests, each of which marks a completed landing."""

        def to_micro_batch(_: DataFrame, batch_id: int) -> MicroBatch | None:
            # Versions are contiguous, so reading by number preserves order even if file mtimes tie.
            version = landed.ledger.version(batch_id + 1)
            if not (version.notes.get("landing") or version.notes.get("replaced")):
                return None
            changes_df = landed.changes(
                version, f"{schema}, {ORIGIN_COLUMN} string"
            ).filter(predicate)
            return MicroBatch(
                batch_id,
                changes_df,
                version.notes["landing"],
                landed.withdrawn(version),
            )

        reader = self.spark.readStream.option("maxFilesPerTrigger", 1)
        return Source(reader.text(landed.ledger.version_files()), to_micro_batch)

    def _files(self, input_dir: str, table: str, predicate: Column | str) -> DataFrame:
        folder = table_path(input_dir, table)
        schema = TABLE_SCHEMAS[table]
        if SharedPath(self.spark, folder).is_file():
            rows = read_table(self.spark, input_dir, table)
            folder = self._split_file(folder, rows.filter(predicate))
        max_files = _MAX_FILES_PER_CORE * self.spark.sparkContext.defaultParallelism
        if not self.poll:
            file_count = len(
                self.spark.read.schema(schema).parquet(folder).inputFiles()
            )
            files_per_batch = math.ceil(file_count / _FIRST_RUN_BATCHES) or 1
            max_files = (
                files_per_batch if self.rereads else min(max_files, files_per_batch)
            )
        reader = self.spark.readStream.schema(schema).option(
            "maxFilesPerTrigger", max_files
        )
        return reader.parquet(folder).filter(predicate)

    def _split_file(self, file: str, rows: DataFrame) -> str:
        """Split a single-file table on first use, since Spark streams whole files from folders."""
        source = SharedPath(self.spark, file)
        fingerprint = [source.size(), source.modified_at()]
        split_table = VersionedTable(self.spark, f"{self.table.path}/inbox")
        if not split_table.current():
            target_file_count = (
                _FIRST_RUN_BATCHES * self.spark.sparkContext.defaultParallelism
            )
            split_writer = VersionedTable(
                self.spark,
                split_table.path,
                math.ceil(rows.count() / target_file_count),
            )
            split_writer.replace(rows, source=fingerprint)
        if split_table.note("source") != fingerprint:
            raise ValueError(
                f"{file} has changed; deliver new rows as new files in a folder"
            )
        return f"{split_table.path}/{split_table.current().parts[DEFAULT_PART]}"

    def _insist(self, name: str, value: object, error_message: str) -> None:
        """Record ``value`` on the first run and raise ``ValueError`` if it later differs."""
        state_file = SharedPath(self.spark, f"{self.table.path}/premises/{name}")
        if not state_file.exists():
            state_file.create_text(str(value))
        elif state_file.read_text() != str(value):
            raise ValueError(f"{error_message}; use a new output folder")
