"""Incremental refresh of a cube's published means, and reconciliation across frequencies."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.columns import aggregate_checksum, all_not_null
from macropanel.functions.numbers import TOLERANCE, is_finite
from macropanel.operators.lookups import lookup
from macropanel.sources.tables import read_table
from macropanel.storage.increments import IncrementalTable
from macropanel.storage.scratch import stage_to_parquet
from macropanel.storage.store import Store

SERIES_KEYS = ["dataset", "country", "subject", "measure"]
CELL_KEYS = [*SERIES_KEYS, "frequency", "period"]

# Maximum relative difference between a quarterly value and the mean of its months.
AGREEMENT_TOLERANCE = 0.01


def means_table(store: Store) -> IncrementalTable:
    """Return the table of cell means, which stores ``total`` and ``rows`` for incremental updates.

    Each cell also records the ``run`` that last changed it, with its ``old_value`` and ``new_rows``.
    """
    return IncrementalTable(store.spark, store.path("cube_means"), CELL_KEYS, ["run"])


def apply_loads(table: IncrementalTable, cube: DataFrame) -> None:
    """Incrementally update the means table from a cube, writing only the cells with new rows.

    The high watermark (latest load time) and a checksum of all rows up to it are committed with the
    means. If that checksum has changed because of late-arriving or deleted rows, the table is fully
    rebuilt. Either way, the result matches a full aggregation of the cube.
    """
    valid_df = _filter_valid_rows(cube)
    previous_watermark = table.note("mark")
    is_processed = F.coalesce(
        F.col("loaded_at") <= F.lit(previous_watermark).cast("timestamp_ntz"),
        F.lit(False),
    )
    watermark, checksum, processed_checksum = valid_df.agg(
        F.max("loaded_at").cast("string"),
        _checksum(F.lit(True)),
        _checksum(is_processed),
    ).first()
    run_number = table.note("increment", -1) + 1
    metadata = {"mark": watermark, "checksum": checksum}
    if not table.current():
        totals = _aggregate_loads(valid_df).selectExpr(
            "*", "0D AS old_total", "0L AS old_rows"
        )
        table.apply(_cells(totals, run_number), run_number, **metadata)
    elif processed_checksum != table.note("checksum"):
        table.replace(
            _rebuild_cells(_aggregate_loads(valid_df), table.read(), run_number),
            increment=run_number,
            **metadata,
        )
    elif checksum != processed_checksum:
        # Staging gives Spark the increment's size; if it is small, the table is not shuffled.
        increment_df = stage_to_parquet(
            _aggregate_loads(valid_df.filter(~is_processed))
        )
        affected_df = _join_published_totals(
            increment_df,
            lookup(table.read(), increment_df, CELL_KEYS, "left_semi").hint("merge"),
        )
        totals = {name: F.expr(f"{name} + old_{name}") for name in ("total", "rows")}
        table.apply(
            _cells(affected_df.withColumns(totals), run_number), run_number, **metadata
        )


def cube_incremental_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2021-01-01 00:00:00",
) -> DataFrame:
    """Merge new rows, including late revisions, into the published means; return changed cells.

    If nothing is published yet, the table is first built from the rows loaded before ``cutoff``.
    """
    cube = read_table(spark, input_dir, "cube_observations")
    table = means_table(Store(spark, output_dir))
    if not table.current():
        apply_loads(
            table, cube.filter(F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz"))
        )
    apply_loads(table, cube)
    changed_df = table.last_increment().filter(
        F.col("run") == max(table.last_number(), 1)
    )
    return changed_df.selectExpr(
        *CELL_KEYS, "old_value", "value AS new_value", "new_rows"
    )


def read_quarters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each series' ``reported`` quarterly values with an array of three ``monthly`` means."""
    frequency = F.col("frequency")
    value = F.col("value")
    month_offset = (F.month("period") - 1) % 3
    month_means = [
        F.avg(F.when((frequency == "M") & (month_offset == n), value)) for n in range(3)
    ]
    return (
        _filter_valid_rows(read_table(spark, input_dir, "cube_observations"))
        .filter(frequency.isin("M", "Q"))
        .groupBy(*SERIES_KEYS, F.trunc("period", "quarter").alias("quarter_start"))
        .agg(
            F.avg(F.when(frequency == "Q", value)).alias("reported"),
            F.array(*month_means).alias("monthly"),
        )
        .filter(all_not_null("reported"))
    )


def cube_frequency_reconcile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile each quarterly value in the cube against the mean of its three months."""
    reported = F.col("reported")
    derived = F.col("derived")
    status = (
        F.when(derived.isNull(), "incomplete")
        .when(
            F.abs(reported - derived) - AGREEMENT_TOLERANCE * F.abs(derived)
            > TOLERANCE,
            "differs",
        )
        .otherwise("agrees")
    )
    comparison_df = read_quarters(spark, input_dir).selectExpr(
        "* EXCEPT (monthly)",
        "size(array_compact(monthly)) AS months",
        "(monthly[0] + monthly[1] + monthly[2]) / 3 AS derived",
    )
    return comparison_df.withColumn("status", status)


def _filter_valid_rows(cube: DataFrame) -> DataFrame:
    return cube.filter(
        all_not_null("country", "subject", "frequency", "period") & is_finite("value")
    )


def _checksum(condition: Column) -> Column:
    return aggregate_checksum(
        F.when(condition, F.xxhash64(*CELL_KEYS, "value", "loaded_at"))
    )


def _aggregate_loads(df: DataFrame) -> DataFrame:
    return df.groupBy(*CELL_KEYS).agg(
        F.sum("value").alias("total"), F.count("*").alias("rows")
    )


def _join_published_totals(totals: DataFrame, published_df: DataFrame) -> DataFrame:
    previous_totals = published_df.selectExpr(
        *CELL_KEYS, "total AS old_total", "rows AS old_rows"
    )
    return lookup(totals, previous_totals, CELL_KEYS).fillna(
        0, ["old_total", "old_rows"]
    )


def _rebuild_cells(
    totals: DataFrame, published_df: DataFrame, run_number: int
) -> DataFrame:
    relative_diff = F.abs(F.col("total") - F.col("old_total")) / F.greatest(
        F.abs("total"), F.lit(1)
    )
    is_changed = (F.col("rows") != F.col("old_rows")) | (relative_diff > TOLERANCE)
    return _cells(
        _join_published_totals(totals, published_df),
        F.when(is_changed, run_number).otherwise(0),
    )


def _cells(totals: DataFrame, run_number: Column | int) -> DataFrame:
    return totals.withColumn("run", F.lit(run_number)).selectExpr(
        *(*CELL_KEYS, "total / rows AS value", "total", "rows", "run"),
        *(
            "try_divide(old_total, old_rows) AS old_value",
            "rows - old_rows AS new_rows",
        ),
    )
