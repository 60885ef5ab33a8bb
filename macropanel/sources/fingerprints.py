"""Checksums for detecting changes to a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.columns import aggregate_checksum, quoted
from macropanel.sources.tables import resolve_table_dir
from macropanel.storage.files import SharedPath


def row_checksum(df: DataFrame) -> str:
    """Return a checksum sensitive to column names, values and duplicates, but not to order or layout.

    Every value is read, so this fails if any part of the table is unreadable.
    """
    col_names = sorted(df.columns)
    # xxhash64 skips nulls. Interleaving the column names makes the hash depend on which one is null.
    hash_inputs = (
        expr for name in col_names for expr in (F.lit(name), F.col(quoted(name)))
    )
    row_count, checksum = df.agg(
        F.count("*"), aggregate_checksum(F.xxhash64(*hash_inputs))
    ).first()
    return f"{len(col_names)}:{row_count}:{checksum}"


def file_checksum(spark: SparkSession, input_dir: str, table_name: str) -> str | None:
    """Checksum the paths, sizes and modification times of an input table's files without opening them."""
    table_dir = resolve_table_dir(spark, input_dir, table_name)
    suffixes = "parquet", "csv", "parquet.ledger/versions"
    candidate_paths = (f"{table_dir}/{table_name}.{suffix}" for suffix in suffixes)
    existing_paths = [
        path for path in candidate_paths if SharedPath(spark, path).exists()
    ]
    files_df = spark.read.load(existing_paths, "binaryFile", recursiveFileLookup=True)
    return files_df.agg(
        aggregate_checksum(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]
