"""Input tables ingested incrementally from files, which may be replaced under the same name.

Each landing (ingestion run) writes the rows of its new and replaced files to its own folder. It
then commits these files to a ledger, which records the current landing of each file. Batch jobs and
streams both read through the ledger, so interrupted landings are invisible and replacements are
atomic. A withdrawn file gets a tombstone: a ledger entry with a null size and no rows.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.operators.upsert import union_by_name
from macropanel.storage.files import SharedPath
from macropanel.storage.increments import IncrementalTable
from macropanel.storage.scratch import stage_to_parquet, temporary_stages
from macropanel.storage.versions import ORIGIN_COLUMN, TableVersion, VersionedTable

NEW = "new"
REPLACED = "replaced"
WITHDRAWN = "withdrawn"
UNCHANGED = "unchanged"

_LEDGER_SCHEMA = """path string, size bigint, modified_at timestamp_ntz, digest string, landing string,
    replaces string, run int"""
_REJECTS_SCHEMA = "path string, problem string, rejected_text string"
_USABLE_FILTER = "unusable IS NOT TRUE"
_EXISTS_FILTER = "size IS NOT NULL"

Transform = Callable[[DataFrame], DataFrame]


def origin(landing: Column, path: Column | str = "path") -> Column:
    """Build the key that identifies one version of one file."""
    return F.concat(landing, F.lit("/"), path).alias(ORIGIN_COLUMN)


class LandedTable:
    """A table at ``path`` with an adjacent ledger. Only landings may write to it, one at a time.

    Rows are partitioned by the ``partition_by`` columns, so filters on them prune partitions.
    Any read schema may include the ``origin`` column.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self.ledger = IncrementalTable(spark, f"{path}.ledger", ["path"], ["run"])
        self._refused = VersionedTable(spark, f"{path}.rejects")

    def land(
        self,
        files_df: DataFrame,
        decode_fn: Transform,
        read_fn: Transform | None = None,
        keep_only: DataFrame | None = None,
    ) -> None:
        """Ingest the rows of new and replaced files.

        ``files_df`` has one row per ``path``. Files whose ``size`` and ``modified_at`` match the
        ledger are not opened. ``read_fn`` adds the ``content`` of the rest, which is compared by
        digest. If it is omitted, as for files too large to fit in memory, they all count as changed.
        ``decode_fn`` receives the changed files and returns rows with their ``path``.

        Landed files whose ``path`` is not in ``keep_only`` are withdrawn in the same commit, so a
        renamed file is never counted twice. A withdrawn file that reappears is treated as new.
        """
        self._open()
        run = self.last_run() + 1
        live_landings = self.ledger.note("live")
        landing = f"{_landing_prefix(run)}-{uuid.uuid4().hex}"
        with temporary_stages():
            modified_df = stage_to_parquet(
                _find_modified_files(files_df, self.files(), keep_only)
            )
            if modified_df.isEmpty():
                return
            compared_df = _detect_content_changes(
                modified_df.filter(_EXISTS_FILTER), read_fn
            )
            if keep_only is not None:
                withdrawn_df = modified_df.filter(f"NOT {_EXISTS_FILTER}")
                compared_df = union_by_name(
                    compared_df, withdrawn_df.withColumn("changed", F.lit(True))
                )
            changed_df = compared_df.filter("changed")
            landing_stats = (
                changed_df.groupBy("old_landing")
                .agg(F.count("*"), F.count("size"))
                .collect()
            )
            changed_counts = {
                old_landing: count for old_landing, count, _ in landing_stats
            }
            if incoming_count := sum(
                existing_count for *_, existing_count in landing_stats
            ):
                incoming_df = changed_df.filter(_EXISTS_FILTER)
                decoded_df = decode_fn(
                    incoming_df.select(
                        *files_df.columns, *(["content"] if read_fn else [])
                    )
                )
                decoded_df.write.partitionBy(self.partition_by).parquet(
                    self._folder(landing)
                )
                live_landings[landing] = {"files": incoming_count, "replaced": 0}
            replaced_landings = sorted(changed_counts.keys() - {None})
            for old_landing in replaced_landings:
                live_landings[old_landing]["replaced"] += changed_counts[old_landing]
                if (
                    live_landings[old_landing]["replaced"]
                    == live_landings[old_landing]["files"]
                ):
                    del live_landings[old_landing]
            entries_df = compared_df.select(
                *("path", "size", "modified_at", "digest"),
                F.when(F.col("changed"), landing)
                .otherwise(F.col("old_landing"))
                .alias("landing"),
                F.when(F.col("changed"), F.col("old_landing")).alias("replaces"),
                F.lit(run).alias("run"),
            )
            added_landing = landing if incoming_count else None
            self.ledger.apply(
                entries_df,
                run,
                landing=added_landing,
                replaced=replaced_landings,
                live=live_landings,
            )

    def refuse(self, rejects_df: DataFrame) -> None:
        """Overwrite the rejects that are not associated with any landed file."""
        self._refused.replace(rejects_df)

    def last_run(self) -> int:
        """Return the 1-based run number of the last completed landing, or 0 if there is none."""
        return self.ledger.note("increment", 0)

    def files(self) -> DataFrame:
        """Return the ledger entry of each file that has been landed and not withdrawn."""
        return self.ledger.read(_LEDGER_SCHEMA).filter(_EXISTS_FILTER)

    def changed_files(self, after: int) -> DataFrame:
        """Return ``(path, status)`` for files added, replaced or withdrawn after the given run."""
        status = F.when(F.col("replaces").isNull(), NEW).when(
            F.expr(_EXISTS_FILTER), REPLACED
        )
        entries_df = self.ledger.read(_LEDGER_SCHEMA).filter(
            F.col("landing") > _landing_prefix(after + 1)
        )
        return entries_df.select("path", status.otherwise(WITHDRAWN).alias("status"))

    def read(self, schema: str, after: int = 0) -> DataFrame:
        """Read the current version of each file, optionally only those landed ``after`` a given run.

        Rows marked ``unusable`` during decoding appear only in the rejects.
        """
        return self._current(schema, _USABLE_FILTER, after)

    def rejects(self) -> DataFrame:
        """Return ``(path, problem, rejected_text)`` for all current input that has a problem."""
        return union_by_name(
            self._current(_REJECTS_SCHEMA, "problem IS NOT NULL"),
            self._refused.read(_REJECTS_SCHEMA),
        )

    def changes(self, version: TableVersion, schema: str) -> DataFrame:
        """Return one landing's change feed: added rows with ``weight`` 1, retracted rows with -1."""
        columns = self._empty(schema).columns
        landing = version.notes["landing"]
        changes_df = self._rows([landing] if landing else [], schema).withColumn(
            "weight", F.lit(1)
        )
        if (withdrawn_df := self.withdrawn(version)) is not None:
            retracted_df = self._rows(version.notes["replaced"], schema).join(
                withdrawn_df, ORIGIN_COLUMN, "left_semi"
            )
            changes_df = union_by_name(
                changes_df, retracted_df.withColumn("weight", F.lit(-1))
            )
        return changes_df.filter(_USABLE_FILTER).select(*columns, "weight")

    def withdrawn(self, version: TableVersion) -> DataFrame | None:
        """Return the ``origin`` of each file a landing replaced or withdrew, or None if there are none."""
        if not version.notes["replaced"]:
            return None
        entries_df = self.ledger.read_version(version, list(version.parts)[-1:])
        return entries_df.filter("replaces IS NOT NULL").select(
            origin(F.col("replaces"))
        )

    def _open(self) -> None:
        """Initialize the ledger before writing any rows, so that reads never bypass it."""
        folder = SharedPath(self.spark, self.path)
        if not self.ledger.current():
            if folder.exists() and (folder.is_file() or folder.holds("[^._]*")):
                raise ValueError(
                    f"{self.path} holds rows that were not landed; use another folder"
                )
            folder.make_folder()
            self.ledger.commit(
                TableVersion({}, self.files().schema.jsonValue(), {"live": {}})
            )
        self._check_only_landings()

    def _check_only_landings(self) -> None:
        if SharedPath(self.spark, self.path).holds("[^._]*.parquet"):
            raise ValueError(
                f"{self.path} holds files beside its landings; use another folder"
            )

    def _current(self, schema: str, condition: str, after: int = 0) -> DataFrame:
        """Read current rows. Fully replaced landings are skipped; only partly replaced ones need a join."""
        self._check_only_landings()
        version = self.ledger.current()
        live_landings = {
            name: state
            for name, state in version.notes["live"].items()
            if name > _landing_prefix(after + 1)
        }
        partly_replaced = [
            name for name, state in live_landings.items() if state["replaced"]
        ]
        df = self._rows(sorted(live_landings.keys() - partly_replaced), schema)
        if partly_replaced:
            current_origins_df = self.ledger.read_version(version).select(
                origin(F.col("landing"))
            )
            df = union_by_name(
                df,
                self._rows(partly_replaced, schema).join(
                    current_origins_df, ORIGIN_COLUMN, "left_semi"
                ),
            )
        return df.filter(condition).select(*self._empty(schema).columns)

    def _rows(self, landings: Iterable[str], schema: str) -> DataFrame:
        metadata_cols = {
            "path": F.lit(""),
            "landing": F.lit(""),
            "unusable": F.lit(True),
        }
        reader = self.spark.read.schema(
            self._empty(schema).drop(ORIGIN_COLUMN).withColumns(metadata_cols).schema
        )
        df = reader.option("basePath", self.path).parquet(*map(self._folder, landings))
        return df.select("*", origin(F.col("landing")))

    def _empty(self, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet()

    def _folder(self, landing: str) -> str:
        return f"{self.path}/landing={landing}"


def _landing_prefix(run: int) -> str:
    """Return the prefix of a run's landing name, zero-padded so that names sort by run."""
    return f"{run:08d}"


def _find_modified_files(
    files_df: DataFrame, ledger_df: DataFrame, keep_only: DataFrame | None
) -> DataFrame:
    file_stat = F.struct("size", "modified_at")
    previous_df = ledger_df.withColumn("stamp", file_stat).selectExpr(
        "path", "stamp", "digest AS old_digest", "landing AS old_landing"
    )
    modified_df = files_df.join(previous_df, "path", "left").filter(
        ~file_stat.eqNullSafe(F.col("stamp"))
    )
    if keep_only is not None:
        modified_df = union_by_name(
            modified_df, previous_df.join(keep_only, "path", "left_anti")
        )
    return modified_df.drop("stamp")


def _detect_content_changes(
    modified_df: DataFrame, read_fn: Transform | None
) -> DataFrame:
    """Add ``digest`` and ``changed``. Content is staged so that the decoded bytes match the digest."""
    if read_fn is None:
        return modified_df.selectExpr("*", "string(NULL) AS digest", "true AS changed")
    return stage_to_parquet(
        read_fn(modified_df)
        .withColumn("digest", F.sha2("content", 256))
        .withColumn("changed", F.expr("digest IS DISTINCT FROM old_digest"))
        .withColumn("content", F.when(F.col("changed"), F.col("content")))
    )
