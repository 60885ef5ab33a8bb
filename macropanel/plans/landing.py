"""Incrementally ingest a folder of downloads into the input tables that all jobs read.

Every function is idempotent. Only new and replaced files are decoded, and a replaced file's rows
overwrite its previous rows. Rows from files deleted from the folder are retained unless ``mirror``
is set. Saved API responses and pages are a record of what was fetched and are always retained.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.text import matches_path
from macropanel.parallel import run_concurrently
from macropanel.plans.catalogs import countries, topics
from macropanel.plans.commodities.index_files import INDEX_FILES, METADATA_FILES
from macropanel.plans.commodities.price_boards import BOARD_FILES
from macropanel.plans.cubes.extracts import CUBE_FILES, unpivot_extracts
from macropanel.plans.indicators.downloads import (
    BAD_VALUE_REASON,
    EXTRACT_COLUMNS,
    EXTRACT_FILES,
    with_typed_value,
)
from macropanel.plans.indicators.releases import RELEASE_FILES
from macropanel.plans.monitor.files import MONITOR_FILES
from macropanel.sources.csv_files import RANGE_BYTES, CsvFiles, read_csv
from macropanel.sources.folders import (
    list_files,
    find_latest_file,
    require_non_empty_folder,
    with_content,
    with_text,
)
from macropanel.sources.landed import LandedTable
from macropanel.sources.responses import match_responses_to_files, read_lists
from macropanel.sources.tables import get_landed_table, read_table
from macropanel.storage.scratch import temporary_stages

# Release and short-term files can be any size, so they are split across tasks and stored as facts.
SHORT_TERM_PATTERN = "short_term/*.csv"
FACT_COLUMNS = {**EXTRACT_COLUMNS, "Measure": "measure"}

# Glob patterns of the downloads that are stored unparsed, keyed by target table.
DOCUMENT_FILES = {
    "workbooks": (MONITOR_FILES, BOARD_FILES),
    "csv_files": (
        INDEX_FILES,
        METADATA_FILES,
        EXTRACT_FILES,
        countries.CATALOG_FILES,
        topics.CATALOG_FILES,
    ),
}


class SavedResponseSpec(NamedTuple):
    """Locations of saved responses and their manifests, and the column for the response body."""

    files: str
    list_folder: str
    text: str
    correctable: bool


# An API response is an immutable vintage. A page whose request was blocked may be saved again.
SAVED_RESPONSES = {
    "series_fetches": SavedResponseSpec(
        "answers/*.json", "answer_lists", "payload", False
    ),
    "price_pages": SavedResponseSpec("pages/*.html", "page_lists", "html", True),
}


def land_downloads(
    spark: SparkSession,
    downloads_dir: str,
    input_dir: str,
    newest_release_only: bool = False,
    mirror: bool = False,
) -> None:
    """Refresh all file-based input tables."""
    common_args = spark, downloads_dir, input_dir
    with temporary_stages():
        run_concurrently(
            *(
                partial(land_documents, *common_args, table, mirror)
                for table in DOCUMENT_FILES
            ),
            *(
                partial(land_responses, *common_args, table)
                for table in SAVED_RESPONSES
            ),
            partial(land_facts, *common_args, newest_release_only, mirror=mirror),
            partial(land_cube_extracts, *common_args, mirror=mirror),
        )


def land_documents(
    spark: SparkSession,
    downloads_dir: str,
    input_dir: str,
    table: str,
    mirror: bool = False,
) -> None:
    """Ingest the workbooks or the smaller CSV files as one row per file."""
    land_raw_files(
        get_landed_table(spark, input_dir, table), downloads_dir, table, mirror
    )


def land_raw_files(
    target: LandedTable, downloads_dir: str, file_type: str, mirror: bool = False
) -> None:
    """Ingest the files matching ``DOCUMENT_FILES[file_type]`` into the ``target`` table."""

    def decode(files: DataFrame) -> DataFrame:
        return (with_text(files) if file_type == "csv_files" else files).drop("size")

    files = list_files(target.spark, downloads_dir, *DOCUMENT_FILES[file_type])
    read_content = partial(with_content, folder=downloads_dir)
    target.land(
        files, decode, read_content, _files_to_retain(files, downloads_dir, mirror)
    )


def land_responses(
    spark: SparkSession, downloads_dir: str, input_dir: str, table: str
) -> None:
    """Ingest saved JSON responses or price pages. An empty file means there was no response.

    A response is ingested once it is both saved and listed in a manifest. If it is saved again
    under the same name and listed with a new id, a row is appended and the earlier row is retained.
    Invalid manifest lines are recorded as rejects.
    """
    pattern, manifest_dir, text_column, correctable = SAVED_RESPONSES[table]
    target = get_landed_table(spark, input_dir, table)
    manifest_template = read_table(
        spark, input_dir, table, missing_ok=True
    ).withColumnRenamed(text_column, "path")

    def decode(files: DataFrame) -> DataFrame:
        content = F.nullif("content", F.lit("")).alias(text_column)
        entries = with_text(files).withColumn(
            "entry", F.col("entry").dropFields("path")
        )
        return entries.select("path", "entry.*", content)

    manifest_entries, files = run_concurrently(
        partial(
            read_lists,
            spark,
            f"{downloads_dir}/{manifest_dir}",
            manifest_template.schema,
        ),
        partial(list_files, spark, downloads_dir, pattern),
    )
    pending, rejects = match_responses_to_files(
        manifest_entries, files, target.files(), correctable
    )
    read_content = partial(with_content, folder=downloads_dir, path="file")
    run_concurrently(
        partial(target.land, pending, decode, read_content),
        partial(target.refuse, rejects),
    )


def land_facts(
    spark: SparkSession,
    downloads_dir: str,
    input_dir: str,
    newest_release_only: bool = False,
    range_bytes: int = RANGE_BYTES,
    mirror: bool = False,
) -> None:
    """Ingest the records of the indicator files, reading them in splits of ``range_bytes``.

    The leading panel needs only the latest release; older ones are used for revision analysis.
    """

    def decode(files: DataFrame) -> DataFrame:
        records = read_csv(CsvFiles(files, downloads_dir, range_bytes), FACT_COLUMNS)
        metadata_columns = {
            "source_file": F.col("path"),
            "unusable": F.col("problem") != BAD_VALUE_REASON,
        }
        return with_typed_value(records).withColumns(metadata_columns)

    files, path = list_files(
        spark, downloads_dir, RELEASE_FILES, SHORT_TERM_PATTERN
    ), F.col("path")
    retained_files = _files_to_retain(files, downloads_dir, mirror)
    if newest_release_only:
        latest_release = find_latest_file(spark, downloads_dir, RELEASE_FILES)
        files = files.filter(
            ~matches_path(path, RELEASE_FILES) | (path == latest_release)
        )
    get_landed_table(spark, input_dir, "indicator_facts").land(
        files, decode, keep_only=retained_files
    )


def land_cube_extracts(
    spark: SparkSession,
    downloads_dir: str,
    input_dir: str,
    range_bytes: int = RANGE_BYTES,
    mirror: bool = False,
) -> None:
    """Ingest the cells of cube extracts by dataset, reading files in splits of ``range_bytes``."""

    def decode(files: DataFrame) -> DataFrame:
        cells = unpivot_extracts(CsvFiles(files, downloads_dir, range_bytes))
        return cells.withColumn("unusable", F.col("problem").isNotNull())

    target = get_landed_table(spark, input_dir, "cube_observations")
    files = list_files(spark, downloads_dir, CUBE_FILES)
    target.land(files, decode, keep_only=_files_to_retain(files, downloads_dir, mirror))


def _files_to_retain(
    listed_files: DataFrame, downloads_dir: str, mirror: bool
) -> DataFrame | None:
    """Return the files whose rows should be retained, or None to retain all."""
    if not mirror:
        return None
    require_non_empty_folder(listed_files.sparkSession, downloads_dir)
    return listed_files
