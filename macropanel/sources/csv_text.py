"""Parser for CSV files stored as ``(path, content)`` rows.

Spark's CSV reader expects one header for all files and cannot tell ``SUBJECT`` from ``Subject``.
Each download has its own header, so files are split into records and fields with built-in
expressions. Only the split into records runs in the task that reads a file. Records are then always
repartitioned in chunks to avoid skew, so that a single large file is parsed by all tasks.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.functions.columns import (
    optimization_barrier,
    array_positions,
    all_not_null,
)
from macropanel.operators.arrays import repartition_round_robin

# A quote opens only at the start of a field and, if never closed, runs to the end of the file.
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"

# A quoted field is a sequence of adjacent quoted segments, with one escaped quote between each pair.
_QUOTED_SEGMENT_PATTERN = r'\G"([^"]*+)"?+(?=("?))'

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_CHUNK_RECORDS = 256

REJECT_COLUMNS = ["path", "record_no", "problem", "rejected_text"]


def csv_records(
    files_df: DataFrame,
    columns: Mapping[str, str] | None = None,
    required: bool = False,
) -> DataFrame:
    """Return one row per record after each file's header, skipping blank lines.

    ``columns`` maps exact header names to output column names. A duplicate header name resolves to
    its leftmost column. A missing one yields nulls or, if ``required``, one reject for the file.

    Rows also include ``path``, ``record_no`` (1-based) and the arrays ``header`` and ``fields``.
    Invalid rows have a ``problem`` and ``rejected_text``. Empty fields are null.
    """
    columns = columns or {}
    has_missing_column = F.array_contains("positions", 0) if required else F.lit(False)
    records = F.when(has_missing_column, F.array("header_text")).otherwise(
        F.regexp_extract_all("content", F.lit(_RECORD_PATTERN), 0)
    )
    file_cols = ["path", "header", "positions"]
    chunks_df = (
        _with_headers(files_df, list(columns))
        .select(*file_cols, optimization_barrier(records).alias("records"))
        .withColumn(
            "start", F.expr(f"explode(sequence(0, size(records), {_CHUNK_RECORDS}))")
        )
        .withColumn("records", F.slice("records", F.col("start") + 1, _CHUNK_RECORDS))
    )
    parsed_df = (
        repartition_round_robin(chunks_df)
        .selectExpr(
            *file_cols, "start", "posexplode_outer(records) AS (offset, record)"
        )
        .withColumn("record_no", F.expr("bigint(start + offset)"))
        .filter(
            all_not_null("record") & (has_missing_column | (F.col("record_no") > 0))
        )
        .withColumn("fields", optimization_barrier(split_fields(F.col("record"))))
    )
    problem = F.when(has_missing_column, "missing_column").when(
        F.size("fields") != F.size("header"), "field_count"
    )
    return parsed_df.select(
        "path",
        "record_no",
        "header",
        "fields",
        problem.alias("problem"),
        F.when(problem.isNotNull(), F.col("record")).alias("rejected_text"),
        *(
            F.expr(f"get(fields, positions[{index}] - 1)").alias(name)
            for index, name in enumerate(columns.values())
        ),
    )


def split_fields(record: Column) -> Column:
    """Split a record into unquoted field values."""
    return F.transform(split_raw_fields(record), field_value)


def split_raw_fields(record: Column) -> Column:
    """Split a record into raw fields, preserving any quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def field_value(field: Column) -> Column:
    """Unquote and unescape a raw field, returning null if the value is empty."""
    unquoted = F.when(
        field.startswith('"'), F.regexp_replace(field, _QUOTED_SEGMENT_PATTERN, "$1$2")
    )
    return F.when(~field.isin("", '"', '""'), unquoted.otherwise(field))


def _with_headers(files_df: DataFrame, header_names: list[str]) -> DataFrame:
    """Add each file's header and the 1-based positions of ``header_names`` (0 if missing)."""
    content = F.col("content")
    without_bom = F.when(
        content.startswith(_BYTE_ORDER_MARK), F.substr(content, F.lit(2))
    )
    return (
        files_df.select("path", without_bom.otherwise(content).alias("content"))
        .withColumn("header_text", F.regexp_extract("content", _RECORD_PATTERN, 0))
        .withColumn("header", optimization_barrier(split_fields(F.col("header_text"))))
        .withColumn("positions", array_positions("header", header_names))
    )
