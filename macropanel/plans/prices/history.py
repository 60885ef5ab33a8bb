"""Price history with one row per instrument and period, upserted from newer pages.

Periods and prices are stored as raw strings, exactly as displayed, so parsing cannot lose data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.columns import all_not_null
from macropanel.functions.periods import parse_month_index, month_partition, parse_month
from macropanel.operators.lookups import filter_by_members, lookup
from macropanel.operators.ranking import with_group_row_number
from macropanel.operators.upsert import keep_last, union_by_name
from macropanel.parallel import run_concurrently
from macropanel.plans.prices.pages import (
    CONTAINER_ID,
    PAGE_COLUMNS,
    REJECT_COLUMNS,
    REQUIRED_HEADERS,
    extract_page_rows,
    price_tables,
)
from macropanel.sources.html_tables import extract_tables, get_table_problem
from macropanel.sources.rejects import rejected
from macropanel.sources.tables import (
    read_table,
    read_with_origin,
    get_table_fingerprint,
)
from macropanel.storage.history import HistoryTable
from macropanel.storage.increments import IncrementalTable
from macropanel.storage.scratch import stage_to_parquet
from macropanel.storage.store import Store
from macropanel.storage.versions import ORIGIN_COLUMN, VersionedTable

HISTORY_KEYS = ["instrument", "period"]
PRICE_COLUMNS = ["close_price", "open_price", "high_price", "low_price"]
VALUE_COLUMNS = [*PRICE_COLUMNS, "volume", "change_pct"]

# Page rows take precedence over saved rows, whose batch_seq and page_id are null. Ties are
# broken by the latest page, then by the lowest line number.
PRECEDENCE_ORDER = ["batch_seq", "page_id", "~line"]

# Input bytes per additional bucket. By default, a new history table has at least two buckets.
_BUCKET_BYTES = 2**34

_PAGE_COLUMNS = ["page_id", "url", "batch_seq", "instrument"]


def history_table(store: Store, buckets: int = 2) -> HistoryTable:
    """Return the published history table, partitioned by month and bucketed by instrument.

    Use ``read_key`` to read a single instrument, or ``read_spans("2021-01", "2021-03")`` to read a
    range of months.
    """
    return month_partitioned_table(store, "price_history", "instrument", buckets)


def month_partitioned_table(
    store: Store, name: str, bucket_key: str, buckets: int = 1
) -> HistoryTable:
    """Return a table partitioned by the month of ``period`` and bucketed by ``bucket_key``."""
    return HistoryTable(
        store.spark,
        store.path(name),
        bucket_key,
        buckets,
        month_partition(F.col("period")),
    )


def read_saved_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the saved history using the page row schema. The result is empty on a first run."""
    return read_table(spark, input_dir, "price_history", missing_ok=True).selectExpr(
        *HISTORY_KEYS,
        *VALUE_COLUMNS,
        "CAST(map() AS map<string, string>) AS other_columns",
        *("bigint(NULL) AS batch_seq", "bigint(NULL) AS page_id", "row_id AS line"),
    )


def deduplicate_history(df: DataFrame) -> DataFrame:
    """Keep the highest-precedence saved row or page row for each instrument and period."""
    return keep_last(df, HISTORY_KEYS, PRECEDENCE_ORDER)


def price_history_update(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert the rows of the stored pages into the saved history and publish it.

    Page rows that earlier runs merged into the same output directory are retained until newer
    rows replace them.
    """
    history = update_history(
        Store(spark, output_dir), input_dir, REQUIRED_HEADERS, buckets
    )
    return history.select(*HISTORY_KEYS, *VALUE_COLUMNS)


def update_history(
    store: Store,
    input_dir: str,
    required_headers: Sequence[str],
    buckets: int | None = None,
) -> DataFrame:
    """Incrementally merge unprocessed pages of listed instruments and return the full history.

    Only the affected month partitions and instrument buckets are rewritten. When a page is
    replaced, the rows it had superseded become candidates again. The history is fully rebuilt
    only if the saved rows or the required headers have changed.
    """
    spark = store.spark
    decoded = _decode_new_pages(store, input_dir)
    fingerprints = [
        get_table_fingerprint(spark, input_dir, name)
        for name in ("price_history", "price_pages")
    ]
    input_bytes = sum(fingerprint[0] for fingerprint in fingerprints if fingerprint)
    history = history_table(store, buckets or 2 + input_bytes // _BUCKET_BYTES)
    metadata = {
        "basis": [fingerprints[0], list(required_headers)],
        "run": decoded.last_number(),
    }

    def validate(tables: DataFrame) -> DataFrame:
        return tables.withColumn("problem", get_table_problem(required_headers))

    def read_new_tables(target: VersionedTable) -> DataFrame | None:
        """Return the tables decoded since ``target`` was published, or None to force a rebuild."""
        if target.note("basis") != metadata["basis"]:
            return None
        last_run = target.note("run")
        return validate(decoded.read_since(last_run).filter(F.col("run") > last_run))

    def merge_history() -> None:
        saved_rows = read_saved_rows(spark, input_dir)
        new_tables = read_new_tables(history)
        if new_tables is None:
            history.replace(
                deduplicate_history(
                    union_by_name(
                        extract_page_rows(validate(decoded.read())), saved_rows
                    )
                ),
                **metadata,
            )
        elif history.note("run") != metadata["run"]:
            updates = extract_page_rows(new_tables)
            stale_keys = None
            if decoded.note("replaced_in", -1) > history.note("run"):
                stale_keys = _keys_from_pages(history, new_tables.filter("replaces"))
                updates = union_by_name(
                    updates,
                    _candidate_rows_for_keys(
                        stale_keys, validate(decoded.read()), saved_rows
                    ),
                )
            history.upsert(
                deduplicate_history(updates),
                HISTORY_KEYS,
                PRECEDENCE_ORDER,
                stale_keys,
                **metadata,
            )

    def update_rejects() -> None:
        rejects = store.rejects("price_history")
        unlisted_pages = _read_pages(spark, input_dir).filter(
            ~all_not_null("instrument")
        )
        known_rejects = unlisted_pages.select(
            *_PAGE_COLUMNS, F.lit("unlisted").alias("problem")
        )
        if (new_tables := read_new_tables(rejects)) is None:
            new_tables = validate(decoded.read())
        else:
            previous_rejects = rejects.read().filter(all_not_null("instrument"))
            known_rejects = union_by_name(
                known_rejects,
                previous_rejects.join(new_tables, _PAGE_COLUMNS, "left_anti"),
            )
        rejects.replace(
            union_by_name(known_rejects, rejected(new_tables, *REJECT_COLUMNS)),
            **metadata,
        )

    run_concurrently(merge_history, update_rejects)
    return history.read()


def price_history_months(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_month: str = "2021-01",
    last_month: str = "2021-12",
    refresh: bool = True,
) -> DataFrame:
    """Return a range of months of the merged history, without opening the files of any other.

    Without ``refresh`` the history already published in ``output_dir`` is used as it is.
    """
    store = Store(spark, output_dir)
    month_bounds = [parse_month_index(first_month), parse_month_index(last_month)]
    if refresh:
        update_history(store, input_dir, REQUIRED_HEADERS)
    history = history_table(store).read_spans(first_month, last_month)
    month = parse_month(month_partition(F.col("period")))
    return history.filter(month.between(*month_bounds)).select(
        *HISTORY_KEYS, *VALUE_COLUMNS
    )


def unpivot_history(history: DataFrame) -> DataFrame:
    """Unpivot the non-null, non-date cells to ``(instrument, period, header, text, page_id)``."""
    headers = [header for header, name in PAGE_COLUMNS.items() if name in VALUE_COLUMNS]
    text_by_header = F.map_concat(
        F.map_from_arrays(F.lit(headers), F.array(*VALUE_COLUMNS)), "other_columns"
    )
    cells = history.select(
        *HISTORY_KEYS, F.explode(text_by_header).alias("header", "text"), "page_id"
    )
    return cells.filter(all_not_null("text"))


def price_upsert_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Dry-run the upsert, counting inserted, updated, unchanged and kept periods per instrument."""
    combined = union_by_name(
        extract_page_rows(_read_price_tables(spark, input_dir)),
        read_saved_rows(spark, input_dir),
    )
    values = F.struct(*VALUE_COLUMNS)
    is_page_row = all_not_null("page_id")
    precedence = F.struct(*map(F.expr, PRECEDENCE_ORDER))
    return (
        combined.groupBy(*HISTORY_KEYS)
        .agg(
            F.max_by(values, F.when(~is_page_row, precedence)).alias("old"),
            F.max_by(values, F.when(is_page_row, precedence)).alias("new"),
        )
        .groupBy("instrument")
        .agg(
            F.count_if(~all_not_null("old")).alias("inserted"),
            F.count_if(F.col("old") != F.col("new")).alias("updated"),
            F.count_if(F.col("old") == F.col("new")).alias("unchanged"),
            F.count_if(~all_not_null("new")).alias("kept"),
        )
    )


def price_history_export(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the deduplicated saved history by instrument, with rows numbered newest first."""
    deduplicated = deduplicate_history(read_saved_rows(spark, input_dir))
    numbered = with_group_row_number(
        deduplicated, ["instrument"], [F.desc_nulls_last("period")]
    )
    export_table = HistoryTable(
        spark, Store(spark, output_dir).path("price_export"), "instrument"
    )
    return export_table.replace(
        numbered.select(
            "instrument", F.col("position").cast("int"), "period", *VALUE_COLUMNS
        )
    )


def _read_price_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    return price_tables(
        read_table(spark, input_dir, "price_pages"),
        read_table(spark, input_dir, "instruments"),
    )


def _read_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    instruments = read_table(spark, input_dir, "instruments").select(
        "url", "instrument"
    )
    # Pages that bypassed the landing step have only one version, so page_id serves as the origin.
    origin = F.coalesce(ORIGIN_COLUMN, F.col("page_id").cast("string")).alias(
        ORIGIN_COLUMN
    )
    pages = read_with_origin(spark, input_dir, "price_pages")
    return pages.join(instruments, "url", "left").select(*_PAGE_COLUMNS, origin, "html")


def _decode_new_pages(store: Store, input_dir: str) -> IncrementalTable:
    """Incrementally extract the HTML tables from new or changed pages of listed instruments.

    Each row records the ``run`` that extracted it and whether it ``replaces`` an earlier version.
    """
    decoded = IncrementalTable(store.spark, store.path("price_tables"))
    pages = _read_pages(store.spark, input_dir).filter(all_not_null("instrument"))
    run_number = decoded.note("increment", -1) + 1

    def decode_pages(df: DataFrame) -> DataFrame:
        return extract_tables(df, CONTAINER_ID).withColumn("run", F.lit(run_number))

    if not decoded.current():
        decoded.apply(
            decode_pages(pages).withColumn("replaces", F.lit(False)), run_number
        )
        return decoded
    processed_pages = (
        decoded.read()
        .select(*_PAGE_COLUMNS, F.col(ORIGIN_COLUMN).alias("old"))
        .distinct()
    )
    joined = pages.drop("html").distinct().join(processed_pages, _PAGE_COLUMNS, "left")
    pending_pages = stage_to_parquet(
        joined.filter(~F.col("old").eqNullSafe(F.col(ORIGIN_COLUMN)))
    )
    min_page_id, replaced_count = pending_pages.agg(
        F.min("page_id"), F.count("old")
    ).first()
    if min_page_id is not None:
        replace_flags = pending_pages.select(
            *_PAGE_COLUMNS, all_not_null("old").alias("replaces")
        )
        # Page IDs increase over time, so the lower bound lets the scan skip files of older pages.
        tables = decode_pages(
            pages.filter(F.col("page_id") >= min_page_id).join(
                replace_flags, _PAGE_COLUMNS
            )
        )
        if replaced_count:
            replaced_origins = pending_pages.select(
                F.col("old").alias(ORIGIN_COLUMN)
            ).dropna()
            decoded.apply(tables, run_number, replaced_origins, replaced_in=run_number)
        else:
            decoded.apply(tables, run_number)
    return decoded


def _keys_from_pages(history: HistoryTable, pages: DataFrame) -> DataFrame:
    """Return the keys of the history rows that came from any of the given pages."""
    matched_rows = history.read_buckets_of(pages).join(
        pages, ["instrument", "page_id"], "left_semi"
    )
    return stage_to_parquet(matched_rows.select(*HISTORY_KEYS))


def _candidate_rows_for_keys(
    keys: DataFrame, tables: DataFrame, saved_rows: DataFrame
) -> DataFrame:
    matched_tables = filter_by_members(tables, "instrument", keys.select("instrument"))
    return lookup(
        union_by_name(extract_page_rows(matched_tables), saved_rows),
        keys,
        HISTORY_KEYS,
        "left_semi",
    )
