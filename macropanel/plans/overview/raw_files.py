"""Jobs that scan all raw workbook and CSV files, regardless of which job consumes them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.sources.csv_text import csv_records
from macropanel.sources.rejects import rejected
from macropanel.sources.tables import read_files
from macropanel.sources.workbooks import decode_cells
from macropanel.storage.store import Store


def workbook_cells(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every sheet of every workbook as one table of cells, reporting unreadable files."""
    cells = decode_cells(read_files(spark, input_dir, "workbooks", "*.xlsx"))
    return Store(spark, output_dir).publish_decoded(
        "workbook_cells", cells, cells.drop("problem").columns, ["path", "problem"]
    )


def csv_record_rejects(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine CSV records whose field count differs from the header, keeping their raw text."""
    records = csv_records(
        read_files(spark, input_dir, "csv_files", "*.csv")
    ).withColumns(
        {"expected_fields": F.size("header"), "found_fields": F.size("fields")}
    )
    columns = ["path", "record_no", "expected_fields", "found_fields"]
    rejects = rejected(records, *columns, "rejected_text")
    return Store(spark, output_dir).quarantine("csv_records", rejects).select(*columns)
