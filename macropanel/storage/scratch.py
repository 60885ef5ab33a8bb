"""Staging and caching for reused intermediate results that must survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from macropanel.storage.files import SharedPath

# Paths staged within the innermost ``temporary_stages`` block.
_temp_paths: ContextVar[list[SharedPath]] = ContextVar("temporary")


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path on storage shared by all executors.

    The path is under ``spark.checkpoint.dir``, or under the warehouse if no checkpoint directory is
    set. Spark's default warehouse is on local disk, so using it on a cluster raises ``ValueError``.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
        is_default = root.startswith("file:") and root.rstrip("/").endswith(
            "/spark-warehouse"
        )
        if is_default and not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
    return f"{root.rstrip('/')}/macropanel-{purpose}-{uuid.uuid4().hex}"


def stage_to_parquet(rows: DataFrame, **options: str) -> DataFrame:
    """Materialise ``rows`` as shared Parquet files with the writer ``options`` and read them back.

    This truncates the lineage and gives downstream steps column pruning and accurate size
    statistics for join planning. The files are deleted when the application or the enclosing
    ``temporary_stages`` block exits.
    """
    spark = rows.sparkSession
    folder = new_scratch_folder(spark, "stage")
    rows.write.options(**options).parquet(folder)
    staged_path = SharedPath(spark, folder)
    staged_path.remove_at_exit()
    _temp_paths.get([]).append(staged_path)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Delete the block's staged files on exit so they do not accumulate in long-running jobs."""
    staged_paths = []
    token = _temp_paths.set(staged_paths)
    try:
        yield
    finally:
        _temp_paths.reset(token)
        for path in staged_paths:
            path.remove_early()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a bounded batch for multiple writes in the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
