"""Time series tables, partitioned so that the cost of an update scales with the new data."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from hashlib import sha256
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.columns import long_array_literal, string_array_literal
from macropanel.operators.lookups import lookup
from macropanel.operators.partitions import task_count
from macropanel.operators.upsert import keep_last, union_by_name
from macropanel.storage.scratch import stage_to_parquet, temporary_stages
from macropanel.storage.versions import DEFAULT_PART, TableVersion, VersionedTable

# New rows are written as delta layers while the base partition has at least this many times as
# many rows as its layers and the layer count is within the limit. Otherwise it is compacted.
_COMPACTION_RATIO = 4
_MAX_LAYERS = 4

# Approximate row limit for broadcasting join keys. A larger join shuffles the whole partition.
_MAX_BROADCAST_ROWS = 50_000

# Approximate number of copies of each row that a task holds while aggregating and sorting to write.
_COPIES_IN_TASK = 3


class HistoryTable(VersionedTable):
    """A versioned table partitioned by time span and key bucket.

    ``span`` evaluates to a simple label for a row's time span, such as ``2021-03``. Keys are hashed
    into ``buckets`` and sorted within them, because partitioning by key would create millions of
    small files and names that are unsafe on file systems. The bucket count is fixed until the
    whole table is replaced.

    A partition is named ``<span>_<bucket>``, and its delta layers ``<part>+<number>``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        buckets: int = 8,
        span: Column | None = None,
    ):
        super().__init__(spark, path)
        self.key = key
        self.buckets = buckets
        self.span = F.lit("all") if span is None else span

    def read_key(self, value: str) -> DataFrame:
        """Read the current rows for one key, scanning only its bucket."""
        key_df = self.spark.range(1).select(F.lit(value).alias(self.key))
        return self.read_buckets_of(key_df).filter(F.col(self.key) == value)

    def read_spans(self, first: str, last: str) -> DataFrame:
        """Read the current rows in an inclusive range of spans, scanning only their partitions."""
        return self._read_where(lambda part: first <= _get_span(part) <= last)

    def read_buckets_of(self, rows: DataFrame) -> DataFrame:
        """Read the buckets that contain the keys in ``rows``, across all spans."""
        bucket_counts = _count_rows_by_part(
            rows, self._bucket(self.note("buckets", self.buckets))
        )
        return self._read_where(lambda part: part.rpartition("_")[2] in bucket_counts)

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        deletes: DataFrame | None = None,
        visible: str = "true",
        **notes: Any,
    ) -> None:
        """Upsert ``rows``, keeping the latest record for each key according to ``order``.

        ``keys`` must be unique in ``rows`` and determine each row's partition. Existing rows that
        match a key in ``deletes`` are removed first, regardless of ``order``. A latest record that
        fails the ``visible`` predicate is a tombstone that deletes its key.

        Unaffected partitions are neither read nor written. A partition that receives few rows
        keeps its files and gets a delta layer, which is merged on read. The rest are rewritten.
        """
        version = self.current()
        if not version:
            self.replace(rows.filter(visible), **notes)
            return
        buckets = version.notes["buckets"]
        part = self._part(buckets)
        with temporary_stages():
            rows = stage_to_parquet(rows)
            _, layers, rewrite_parts = self._weigh(version, rows)
            if deletes is not None:
                rewrite_parts |= _count_rows_by_part(deletes, part).keys()
            existing = self._read_where(rewrite_parts.__contains__)
            if deletes is not None:
                existing = lookup(existing, deletes, keys, "left_anti")
            latest = keep_last(union_by_name(existing, rows), keys, order).select(
                *existing.columns
            )
            output = latest.filter(F.expr(visible) | ~part.isin(list(rewrite_parts)))
            written = self.draft({DEFAULT_PART: output}, buckets=buckets)
        merge_rules = {"upsert": {"keys": keys, "order": order}, "visible": visible}
        self.commit(
            _build_layered_version(
                version, written, layers, rewrite_parts, merge_rules | notes
            )
        )

    def fold(
        self,
        terms: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        combine: Callable[[DataFrame, Sequence[str]], DataFrame],
        terms_of: Callable[[DataFrame], DataFrame],
        visible: str = "true",
        **notes: Any,
    ) -> None:
        """Like ``upsert``, but aggregate rows from ``terms``, which may have several per key.

        ``combine`` aggregates terms into table rows, grouping by the columns passed to it, and
        ``terms_of`` converts existing rows back into terms. New and existing terms are combined in
        a single shuffle, which also partitions them for writing.

        Delta layers are written only if the terms are small enough to broadcast. Otherwise the
        base partitions would be shuffled to match their keys, both now and on every read, so they
        are rewritten instead.
        """
        version = self.current() or TableVersion({}, {}, {"buckets": self.buckets})
        part = self._part(version.notes["buckets"])
        with temporary_stages():
            terms, existing_dfs = stage_to_parquet(terms), []
            sizes, layers, rewrite_parts = self._weigh(version, terms)
            if (
                sum(sum(layers[name]) for name in sizes.keys() - rewrite_parts)
                > _MAX_BROADCAST_ROWS
            ):
                rewrite_parts = set(sizes)
            if rewrite_parts & version.parts.keys():
                existing_dfs.append(self._read_where(rewrite_parts.__contains__))
            if layered_parts := sizes.keys() - rewrite_parts:
                updated_keys = terms.filter(part.isin(list(layered_parts))).select(
                    *keys
                )
                stored = self._read_where(layered_parts.__contains__)
                existing_dfs.append(lookup(stored, updated_keys, keys, "left_semi"))
            shuffled = self._in_tasks(
                union_by_name(terms, *map(terms_of, existing_dfs)), part, sizes
            )
            rows = combine(shuffled, [*keys, "_task"]).drop("_task")
            output = rows.withColumn("part", part).filter(
                F.expr(visible) | F.col("part").isin(list(layered_parts))
            )
            draft = self.draft_split(
                output.sortWithinPartitions("part", self.key), F.col("part")
            )
        written = TableVersion(draft.parts, rows.schema.jsonValue(), {})
        merge_rules = {"upsert": {"keys": keys, "order": order}, "visible": visible}
        self.commit(
            _build_layered_version(
                version, written, layers, rewrite_parts, merge_rules | notes
            )
        )

    def derive_from(
        self,
        sources: Sequence["HistoryTable"],
        transform: Callable[..., DataFrame],
        cache_key: str,
    ) -> DataFrame:
        """Incrementally refresh this table as ``transform`` of the sources, and return its rows.

        Each output span must depend only on the same span of the sources. Only spans that changed
        in any source since the last call are read and written, however many updates occurred in
        between. ``cache_key`` identifies all other inputs to ``transform``; changing it triggers a
        full rebuild.
        """
        fingerprints, version = _compute_span_fingerprints(sources), self.current()
        is_incremental = bool(version) and version.notes.get("basis") == cache_key
        if not is_incremental:
            version = TableVersion(
                {}, {}, {"buckets": self.buckets, "basis": cache_key, "spans": {}}
            )
        stale = {
            span for span, _ in fingerprints.items() ^ version.notes["spans"].items()
        }
        if stale or not is_incremental:
            rows = transform(
                *(s._read_where(lambda part: _get_span(part) in stale) for s in sources)
            )
            written = self.draft(
                {DEFAULT_PART: rows}, **(version.notes | {"spans": fingerprints})
            )
            unchanged = {
                name: folder
                for name, folder in version.parts.items()
                if _get_span(name) not in stale
            }
            if unexpected_spans := sorted({*map(_get_span, written.parts)} - stale):
                raise ValueError(
                    f"rows for {unexpected_spans} were derived from other spans"
                )
            self.commit(
                TableVersion(unchanged | written.parts, written.schema, written.notes)
            )
        return self.read()

    def draft(self, parts: Mapping[str, DataFrame], **notes: Any) -> TableVersion:
        if set(parts) != {DEFAULT_PART}:
            raise ValueError("the parts of a history follow from its rows")
        buckets = notes.setdefault("buckets", self.buckets)
        # Rebalancing writes a small partition as one file and splits a large one across tasks.
        rebalanced = (
            parts[DEFAULT_PART]
            .withColumn("part", self._part(buckets))
            .hint("rebalance", "part")
        )
        version = self.draft_split(
            rebalanced.sortWithinPartitions("part", self.key), F.col("part")
        )
        return TableVersion(
            version.parts, parts[DEFAULT_PART].schema.jsonValue(), notes
        )

    def _weigh(
        self, version: TableVersion, rows: DataFrame
    ) -> tuple[dict[str, int], dict[str, list[int]], set[str]]:
        """Plan the write of ``rows``.

        Returns the row counts of the affected partitions and of all delta layers, both including
        the new rows, and the partitions to rewrite.
        """
        part, layers = self._part(version.notes["buckets"]), version.notes.get(
            "layer_rows", {}
        )
        new_counts = _count_rows_by_part(rows, part)
        existing_parts = new_counts.keys() & version.parts.keys()
        base_counts = (
            _count_rows_by_part(self.read_version(version, existing_parts), part)
            if existing_parts
            else {}
        )
        layers = layers | {
            name: [*layers.get(name, []), count] for name, count in new_counts.items()
        }
        rewrite_parts = {
            name
            for name in new_counts
            if _needs_compaction(layers[name], base_counts.get(name, 0))
        }
        return (
            {name: base_counts.get(name, 0) + sum(layers[name]) for name in new_counts},
            layers,
            rewrite_parts,
        )

    def _in_tasks(
        self, rows: DataFrame, part: Column, sizes: Mapping[str, int]
    ) -> DataFrame:
        """Repartition by a new ``_task``, packing small partitions and splitting large ones by key."""
        *offsets, total_rows = accumulate(sizes.values(), initial=0)
        num_tasks = task_count(self.spark, _COPIES_IN_TASK * total_rows)
        offset, size = (
            F.element_at(long_array_literal(n), F.col("_no"))
            for n in (offsets, sizes.values())
        )
        position = offset + F.pmod(F.xxhash64(self.key, F.col("_no")), size)
        return (
            rows.withColumn(
                "_no", F.array_position(string_array_literal(sizes), part).cast("int")
            )
            .withColumn(
                "_task", (position * num_tasks / max(total_rows, 1)).cast("int")
            )
            .drop("_no")
            .repartitionById(num_tasks, "_task")
        )

    def _read_where(self, predicate: Callable[[str], bool]) -> DataFrame:
        version = self.current()
        if not version:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        return self.read_version(
            version, [n for n in version.parts if predicate(_get_base_part(n))]
        )

    def _part(self, buckets: int) -> Column:
        return F.concat_ws("_", self.span, self._bucket(buckets))

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("string")


def _get_base_part(name: str) -> str:
    """Return the base partition name, stripping the delta layer suffix if there is one."""
    return name.partition("+")[0]


def _get_span(part: str) -> str:
    return part.rpartition("_")[0]


def _compute_span_fingerprints(tables: Sequence[HistoryTable]) -> dict[str, str]:
    """Hash each span's directory paths. Directories are immutable, so new rows change the hash."""
    digests = defaultdict(sha256)
    for version in filter(None, (table.current() for table in tables)):
        for name, folder in sorted(version.parts.items()):
            digests[_get_span(name)].update(folder.encode())
    return {span: digest.hexdigest() for span, digest in digests.items()}


def _build_layered_version(
    version: TableVersion,
    written: TableVersion,
    layers: Mapping[str, list[int]],
    rewrite_parts: set[str],
    notes: dict[str, Any],
) -> TableVersion:
    """Build a version where ``written`` replaces ``rewrite_parts`` and adds layers to the rest."""
    layers = {
        name: counts for name, counts in layers.items() if name not in rewrite_parts
    }
    parts = {
        name: folder
        for name, folder in version.parts.items()
        if _get_base_part(name) not in rewrite_parts
    }
    for name, folder in written.parts.items():
        parts[name if name in rewrite_parts else f"{name}+{len(layers[name])}"] = folder
    layout = {
        "overlap": [
            list(layers),
            [name for name in parts if name != _get_base_part(name)],
        ],
        "layer_rows": layers,
    }
    return TableVersion(parts, written.schema, version.notes | layout | notes)


def _needs_compaction(layer_counts: list[int], rows: int) -> bool:
    return (
        len(layer_counts) > _MAX_LAYERS or _COMPACTION_RATIO * sum(layer_counts) > rows
    )


def _count_rows_by_part(rows: DataFrame, part: Column) -> dict[str, int]:
    return dict(rows.groupBy(part).count().collect())
