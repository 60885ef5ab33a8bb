"""Distributed listing and reading of downloaded files before they are ingested into input tables.

Folders are listed and files are read on executors. Paths stay in DataFrames throughout, so the
query plan does not grow with the number of files, and a join determines which files are opened.
"""

import os
from collections.abc import Iterator
from contextlib import suppress
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.columns import any_of, string_array_literal
from macropanel.functions.text import matches_path
from macropanel.operators.arrays import repartition_round_robin
from macropanel.operators.upsert import union_by_name
from macropanel.storage.files import SharedPath, get_task_file_system
from macropanel.storage.scratch import stage_to_parquet

LISTING_SCHEMA = "path string, size bigint, modified_at timestamp_ntz"

_ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "modified_at": pa.timestamp("us")}
)

# A task buffers about this many bytes of file content at a time, or one larger file.
_MAX_BUFFER_BYTES = 2**24

# A task listing a mounted folder buffers this many names at a time and stats only the first batch.
_ENTRIES_PER_BATCH = 10_000


def list_files(spark: SparkSession, folder: str, *patterns: str) -> DataFrame:
    """List ``(path, size, modified_at)`` for files matching any glob pattern, such as ``a/*.csv``.

    Paths are relative to the folder, and ``*`` matches across subfolders. Empty files are included.
    Names starting with a dot or an underscore are skipped, and a missing folder yields no files.
    Each level of the directory tree is one job, with its folders distributed across tasks.

    On a mounted file system every stat call is a separate request. For a large folder, one task
    therefore streams only the names, and the next job stats them in parallel.
    """
    root = SharedPath(spark, folder).qualified()

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = get_task_file_system(root)
        for batch in batches:
            paths_to_stat = []
            for path in batch["path"].to_pylist():
                if not path or path.endswith("/"):
                    yield from _list_entries(fs, base_path, path)
                else:
                    paths_to_stat.append(path)
            yield _stat_paths(fs, base_path, paths_to_stat)

    prefixes = {
        pattern[: pattern.rfind("/", 0, pattern.index("*")) + 1] for pattern in patterns
    }
    prefixes = sorted(
        prefix
        for prefix in prefixes
        if not prefix.startswith(tuple(prefixes - {prefix}))
    )
    pending_df = spark.range(1).select(
        F.explode(string_array_literal(prefixes)).alias("path")
    )
    pending_count = len(prefixes)
    level_dfs, path = [], F.col("path")
    while pending_count:
        level_dfs.append(
            stage_to_parquet(
                repartition_round_robin(pending_df, pending_count).mapInArrow(
                    list_partition, LISTING_SCHEMA
                )
            )
        )
        pending_df = level_dfs[-1].filter("size IS NULL").select(path)
        pending_count = pending_df.count()
    files_df = union_by_name(*level_dfs).filter("size IS NOT NULL")
    return files_df.filter(any_of(matches_path(path, pattern) for pattern in patterns))


def require_non_empty_folder(spark: SparkSession, folder: str) -> None:
    """Refuse a folder that is absent or empty, as an unmounted share or a mistyped path is."""
    if not SharedPath(spark, folder).holds("[^._]*"):
        raise ValueError(
            f"{folder} is absent or empty; mirroring it would withdraw every file"
        )


def with_content(files: DataFrame, folder: str, path: str = "path") -> DataFrame:
    """Add each listed file's bytes as ``content``, dropping files deleted since the listing."""
    root = SharedPath(files.sparkSession, folder).qualified()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = get_task_file_system(root)
        for batch in batches:
            sizes = batch["size"].to_numpy()
            _, chunk_starts = np.unique(
                (np.cumsum(sizes) - sizes) // _MAX_BUFFER_BYTES, return_index=True
            )
            for start, end in pairwise([*chunk_starts, len(batch)]):
                chunk = batch.slice(start, end - start)
                file_bytes = [
                    _read_content(fs, f"{base_path}/{name}")
                    for name in chunk[path].to_pylist()
                ]
                contents = pa.array(file_bytes, pa.binary())
                yield chunk.append_column("content", contents).filter(
                    contents.is_valid()
                )

    schema = files.withColumn("content", F.lit(None).cast("binary")).schema
    return repartition_round_robin(files).mapInArrow(read_partition, schema)


def with_text(files: DataFrame) -> DataFrame:
    """Decode ``content`` as UTF-8, with a replacement character for each invalid sequence."""
    return files.withColumn(
        "content", F.make_valid_utf8(F.col("content").cast("string"))
    )


def find_latest_file(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the matching path that sorts last. Names, unlike modification times, survive copying."""
    return list_files(spark, folder, pattern).agg(F.max("path")).first()[0]


def _list_entries(
    fs: FileSystem, base_path: str, parent: str
) -> Iterator[pa.RecordBatch]:
    """Yield a folder's entries in batches. Entries with a null size still need a listing or a stat."""
    folder = f"{base_path}/{parent}".rstrip("/")
    if not isinstance(fs, LocalFileSystem):
        entries = fs.get_file_info(FileSelector(folder, allow_not_found=True))
        for batch in _iter_batches(
            entry for entry in entries if _is_visible(entry.base_name)
        ):
            yield _to_entry_batch([parent + entry.base_name for entry in batch], batch)
        return
    with suppress(FileNotFoundError), os.scandir(folder) as entries:
        path_batches = _iter_batches(
            parent + entry.name for entry in entries if _is_visible(entry.name)
        )
        yield _stat_paths(fs, base_path, next(path_batches, []))
        for paths in path_batches:
            yield pa.RecordBatch.from_pylist(
                [{"path": path} for path in paths], _ENTRY_SCHEMA
            )


def _is_visible(name: str) -> bool:
    return name[0] not in "._"


def _iter_batches(items: Iterator) -> Iterator[list]:
    while batch := list(islice(items, _ENTRIES_PER_BATCH)):
        yield batch


def _stat_paths(fs: FileSystem, base_path: str, paths: list[str]) -> pa.RecordBatch:
    return _to_entry_batch(
        paths, fs.get_file_info([f"{base_path}/{path}" for path in paths])
    )


def _to_entry_batch(paths: list[str], entries: list[FileInfo]) -> pa.RecordBatch:
    """Convert file and folder entries to a record batch. Folder paths get a trailing slash."""
    rows = []
    for path, entry in zip(paths, entries):
        if entry.type == FileType.Directory:
            rows.append({"path": f"{path}/"})
        elif entry.type == FileType.File:
            mtime_us = (entry.mtime_ns or 0) // 1000
            rows.append({"path": path, "size": entry.size, "modified_at": mtime_us})
    return pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)


def _read_content(fs: FileSystem, path: str) -> bytes | None:
    try:
        with fs.open_input_file(path) as file:
            return file.read()
    except FileNotFoundError:
        return None
