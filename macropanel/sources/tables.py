"""Access to the input tables, each a file or directory at ``<input_dir>/<name>.parquet``."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from macropanel.functions.columns import quoted
from macropanel.functions.text import matches_path
from macropanel.sources.landed import LandedTable
from macropanel.storage.files import SharedPath
from macropanel.storage.versions import ORIGIN_COLUMN

TABLE_SCHEMAS = {
    "indicator_facts": """source_file string, location string, country string,
        subject_code string, subject_name string, measure string, unit string, period string,
        value double""",
    "country_master": """country_code string, country_name string, income_group string,
        region string, country_class string""",
    "subject_labels": "subject_code string, indicator string",
    "cube_observations": """dataset string, country string, subject string, measure string,
        frequency string, period date, value double, loaded_at timestamp_ntz""",
    "series_fetches": """fetch_id bigint, series_id string, kind string, batch_seq bigint,
        fetched_at timestamp_ntz, payload string""",
    "series_sheets": """row_id bigint, sheet string, series_id string, title string,
        observation_start string, observation_end string, frequency_short string, units string,
        seasonal_adjustment string, last_updated string, indicator string, seq string""",
    "instruments": "url string, instrument string, market string, kind string",
    "price_history": """row_id bigint, instrument string, period string, close_price string,
        open_price string, high_price string, low_price string, volume string,
        change_pct string""",
    "price_pages": """page_id bigint, url string, batch_seq bigint, fetched_at timestamp_ntz,
        html string""",
    "csv_files": "path string, modified_at timestamp_ntz, content string",
    "workbooks": "path string, modified_at timestamp_ntz, content binary",
    "workbook_settings": """source_file string, seasonal_adj string, use_flag string,
        category string, indicator string""",
}

# Partition columns by table, so that filtered reads benefit from partition pruning.
PARTITION_COLUMNS = {"cube_observations": ["dataset"]}

# By default Spark does not create input splits smaller than this.
_MIN_SPLIT_BYTES = 4 * 2**20


def table_path(input_dir: str, name: str) -> str:
    return f"{input_dir}/{name}.parquet"


def link_table(spark: SparkSession, input_dir: str, name: str, source_dir: str) -> None:
    """Link a table from ``source_dir`` into ``input_dir`` without copying its data."""
    if get_table_fingerprint(spark, input_dir, name):
        raise FileExistsError(f"{input_dir} already has a table {name}")
    table_dir = SharedPath(spark, resolve_table_dir(spark, source_dir, name))
    _link_path(spark, input_dir, name).create_text(table_dir.qualified())


def resolve_table_dir(spark: SparkSession, input_dir: str, name: str) -> str:
    """Return the input directory that holds a table's files, following its link if it has one."""
    link = _link_path(spark, input_dir, name)
    return link.read_text() if link.exists() else input_dir


def get_landed_table(spark: SparkSession, input_dir: str, name: str) -> LandedTable:
    """Return the ``LandedTable`` for an input table that is populated by file ingestion."""
    if (table_dir := resolve_table_dir(spark, input_dir, name)) != input_dir:
        raise ValueError(f"{name} is linked; deliver its rows to {table_dir}")
    return LandedTable(
        spark, table_path(input_dir, name), PARTITION_COLUMNS.get(name, ())
    )


def append_rows(df: DataFrame, input_dir: str, name: str) -> None:
    """Append rows to an input table that is not populated by file ingestion."""
    if get_landed_table(df.sparkSession, input_dir, name).ledger.current():
        raise ValueError(f"{name} is a landed table; deliver its rows as files")
    df.write.parquet(table_path(input_dir, name), "append", PARTITION_COLUMNS.get(name))


def get_table_fingerprint(spark: SparkSession, input_dir: str, name: str) -> list[int]:
    """Return sizes and modification times that detect changes to a table without reading it."""
    input_dir = resolve_table_dir(spark, input_dir, name)
    paths = (
        SharedPath(spark, f"{input_dir}/{name}.{ext}") for ext in ("parquet", "csv")
    )
    return [
        n for path in paths if path.exists() for n in (path.size(), path.modified_at())
    ]


def read_table(
    spark: SparkSession,
    input_dir: str,
    name: str,
    missing_ok: bool = False,
    added_columns: bool = False,
) -> DataFrame:
    """Read an input table with its declared schema; with ``missing_ok`` a missing table is empty.

    A manually maintained sheet may instead be stored as ``<name>.csv``, with the table's columns in
    its header. With ``added_columns``, a sheet's undeclared columns follow the declared ones.
    """
    input_dir = resolve_table_dir(spark, input_dir, name)
    path = table_path(input_dir, name)
    csv_path = f"{input_dir}/{name}.csv"
    landed = LandedTable(spark, path)
    reader = spark.read.schema(TABLE_SCHEMAS[name])
    if landed.ledger.current():
        return landed.read(TABLE_SCHEMAS[name])
    if not SharedPath(spark, path).exists():
        if SharedPath(spark, csv_path).exists():
            return _read_sheet(reader.parquet(), csv_path, added_columns)
        if missing_ok:
            return reader.parquet()
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    if added_columns:
        schema = _extend_schema(
            reader.parquet(), spark.read.parquet(path, mergeSchema=True)
        )
    df = spark.read.schema(schema).parquet(path)
    # Spark moves partition columns to the end, so restore the declared column order.
    return df.select(*map(quoted, schema.names)) if name in PARTITION_COLUMNS else df


def read_with_origin(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with each ingested row's ``origin``.

    The origin changes when the row's source file is replaced.
    """
    landed = get_landed_table(spark, resolve_table_dir(spark, input_dir, name), name)
    if landed.ledger.current():
        return landed.read(f"{TABLE_SCHEMAS[name]}, {ORIGIN_COLUMN} string")
    return read_table(spark, input_dir, name).withColumn(
        ORIGIN_COLUMN, F.lit(None).cast("string")
    )


def _link_path(spark: SparkSession, input_dir: str, name: str) -> SharedPath:
    return SharedPath(spark, f"{input_dir}/{name}.link")


def _read_sheet(declared_df: DataFrame, path: str, added_columns: bool) -> DataFrame:
    reader = declared_df.sparkSession.read.options(
        header=True, enforceSchema=False, escape='"', multiLine=True, mode="FAILFAST"
    )
    raw_df = reader.csv(path)
    schema = _extend_schema(declared_df, raw_df)
    typed_df = reader.schema(StructType([schema[name] for name in raw_df.columns])).csv(
        path
    )
    return typed_df.select(
        *map(quoted, schema.names if added_columns else declared_df.columns)
    )


def _extend_schema(declared_df: DataFrame, actual_df: DataFrame) -> StructType:
    return StructType(
        [*declared_df.schema, *actual_df.drop(*declared_df.columns).schema]
    )


def read_files(
    spark: SparkSession, input_dir: str, name: str, pattern: str
) -> DataFrame:
    """Read the rows of a stored-files table whose path matches a glob such as ``a/*.csv``."""
    return read_table(spark, input_dir, name).filter(
        matches_path(F.col("path"), pattern)
    )


def spread(documents: DataFrame) -> DataFrame:
    """Repartition documents across all cores if their scan is too small to use them all.

    Decoding costs far more than reading the compressed bytes. Large inputs are not shuffled.
    """
    spark = documents.sparkSession
    cores = spark.sparkContext.defaultParallelism
    files = [] if documents.isStreaming else documents.inputFiles()
    if not 0 < len(files) < cores:
        return documents
    total_bytes = sum(SharedPath(spark, unquote(file)).size() for file in files)
    return (
        documents.repartition(cores)
        if total_bytes < cores * _MIN_SPLIT_BYTES
        else documents
    )
