"""Extract and validate the price tables in stored web pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.columns import all_not_null, string_array_literal
from macropanel.sources.html_tables import (
    extract_tables,
    get_table_problem,
    explode_table_rows,
)
from macropanel.sources.rejects import accepted
from macropanel.sources.tables import read_table
from macropanel.storage.store import Store

# ID of the HTML element that contains the price table.
CONTAINER_ID = "results_box"

# Maps the Korean price table headers to column names. Date and close are required.
PAGE_COLUMNS = {
    "날짜": "period",
    "종가": "close_price",
    "시가": "open_price",
    "고가": "high_price",
    "저가": "low_price",
    "거래량": "volume",
    "변동 %": "change_pct",
}
DATE_HEADER = "날짜"
REQUIRED_HEADERS = [DATE_HEADER, "종가"]

REJECT_COLUMNS = ["page_id", "url", "batch_seq", "instrument", "problem"]


def price_tables(
    pages: DataFrame, instruments: DataFrame, *passthrough_cols: str
) -> DataFrame:
    """Extract each page's table, join its instrument and set ``problem`` if the page is invalid."""
    problem = F.when(
        all_not_null("instrument"), get_table_problem(REQUIRED_HEADERS)
    ).otherwise("unlisted")
    return (
        extract_tables(
            pages.select("page_id", "url", "batch_seq", "html", *passthrough_cols),
            CONTAINER_ID,
        )
        .join(instruments.select("url", "instrument"), "url", "left")
        .withColumn("problem", problem)
    )


def extract_page_rows(tables: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode valid pages into raw price rows with their ``batch_seq``, ``page_id`` and ``line``.

    Values under headers that are not in ``PAGE_COLUMNS`` go into the ``other_columns`` map.
    """
    unknown_headers = F.array_except("headers", string_array_literal(PAGE_COLUMNS))
    first_match_sql = (
        "transform(unknown, header -> row[int(array_position(headers, header)) - 1])"
    )
    return explode_table_rows(
        accepted(tables).withColumn("unknown", unknown_headers), PAGE_COLUMNS
    ).select(
        "instrument",
        *PAGE_COLUMNS.values(),
        F.map_from_arrays("unknown", F.expr(first_match_sql)).alias("other_columns"),
        "batch_seq",
        "page_id",
        F.col("row_idx").cast("bigint").alias("line"),
        *passthrough_cols,
    )


def price_page_cells(
    spark: SparkSession, input_dir: str, container_id: str = CONTAINER_ID
) -> DataFrame:
    """Extract each stored page's table as one row per cell, without requiring specific headers."""
    pages = read_table(spark, input_dir, "price_pages").select("page_id", "html")
    tables = extract_tables(pages, container_id).filter(get_table_problem().isNull())
    return (
        explode_table_rows(tables)
        .select(
            "page_id", "row_idx", "headers", F.posexplode("row").alias("slot", "text")
        )
        .selectExpr(
            "page_id",
            "row_idx",
            "slot + 1 AS col_idx",
            "headers[slot] AS header",
            "text",
        )
    )


def price_page_audit(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the validation status of every stored page and quarantine the invalid pages."""
    store = Store(spark, output_dir)
    tables = price_tables(
        read_table(spark, input_dir, "price_pages"),
        read_table(spark, input_dir, "instruments"),
    )
    report = tables.select(
        "page_id",
        "url",
        "instrument",
        F.coalesce(F.array_size("headers"), F.lit(0)).alias("headers"),
        F.coalesce(F.array_size("row_widths"), F.lit(0)).alias("body_rows"),
        F.coalesce("problem", F.lit("ok")).alias("status"),
    )
    audit = store.publish("price_page_audit", report)
    store.quarantine("price_pages", audit.filter("status != 'ok'"))
    return audit.drop("url")
