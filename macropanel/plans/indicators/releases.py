"""Leading-indicator releases. Each file restates past periods, and names sort chronologically."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macropanel.functions.columns import aggregate_checksum, string_array_literal
from macropanel.functions.numbers import (
    TOLERANCE,
    finite_or_null,
    is_finite,
    nan_to_null,
)
from macropanel.functions.text import matches_path
from macropanel.operators.partitions import repartition_by_row_count
from macropanel.operators.upsert import union_by_name
from macropanel.sources.landed import WITHDRAWN
from macropanel.sources.tables import get_landed_table, read_table, resolve_table_dir
from macropanel.storage.store import Store
from macropanel.storage.versions import DEFAULT_PART, VersionedTable

RELEASE_FILES = "leading/*.csv"
CELL_KEYS = ["location", "subject_code", "measure", "period"]


def list_release_names(facts: DataFrame, newest: int | None = None) -> list[str]:
    """Return release file names, oldest first, optionally limited to the ``newest`` N."""
    files = facts.select("source_file").filter(
        matches_path(F.col("source_file"), RELEASE_FILES)
    )
    names = files.distinct()
    if newest:
        names = names.orderBy(F.desc("source_file")).limit(newest)
    return sorted(name for (name,) in names.collect())


def is_latest_release(facts: DataFrame) -> Column:
    """Return a predicate for the latest release. It uses a literal so scans skip other files."""
    return F.col("source_file").isin(list_release_names(facts, newest=1))


def merge_releases(
    history: VersionedTable, facts: DataFrame, withdrawn: Sequence[str] = ()
) -> DataFrame:
    """Upsert the releases in ``facts`` into a history table with one row per cell.

    A checksum of each merged release is committed with the rows, so the merge is idempotent and
    order-independent. If a merged release has been replaced or ``withdrawn``, the history is
    rebuilt, which requires ``facts`` to still contain all other previously merged releases.
    """
    merged_checksums = history.note("releases", {})
    by_release = facts.filter(
        matches_path(F.col("source_file"), RELEASE_FILES)
    ).groupBy("source_file")
    input_checksums = dict(
        by_release.agg(aggregate_checksum(F.xxhash64(*CELL_KEYS, "value"))).collect()
    )
    current_checksums = dict.fromkeys(withdrawn) | input_checksums
    if any(
        current_checksums.get(name, checksum) != checksum
        for name, checksum in merged_checksums.items()
    ):
        if missing := sorted(merged_checksums.keys() - current_checksums.keys()):
            raise ValueError(
                f"a release was replaced, but {missing} are no longer there to merge"
            )
        merged_checksums = {}
    pending_releases = sorted(input_checksums.keys() - merged_checksums.keys())
    if merged_checksums and not pending_releases:
        return history.read()
    release_names = sorted(merged_checksums | input_checksums)
    new_cells = (
        repartition_by_row_count(
            facts.filter(F.col("source_file").isin(pending_releases)), CELL_KEYS
        )
        .groupBy(*CELL_KEYS, "source_file")
        .agg(
            F.avg(finite_or_null(F.col("value"))).alias("value"),
            F.lit(1).alias("releases"),
        )
    )
    # Compare release numbers instead of names so that Spark can use a hash aggregation.
    release_array = string_array_literal(release_names)
    numbered = (
        repartition_by_row_count(union_by_name(new_cells, history.read()), CELL_KEYS)
        if merged_checksums
        else new_cells
    ).withColumn(
        "number", F.array_position(release_array, F.col("source_file")).cast("int")
    )
    latest_cells = numbered.groupBy(*CELL_KEYS).agg(
        F.max_by("value", "number").alias("value"),
        F.element_at(release_array, F.max("number")).alias("source_file"),
        F.sum("releases").cast("int").alias("releases"),
    )
    return history.replace(latest_cells, releases=merged_checksums | input_checksums)


def leading_release_merge(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge all releases into one history table, keeping the latest value for each cell."""
    history = Store(spark, output_dir).table("leading_history")
    table_dir = resolve_table_dir(spark, input_dir, "indicator_facts")
    landed_table = get_landed_table(spark, table_dir, "indicator_facts")
    withdrawn = []
    if landed_table.ledger.current():
        withdrawn_files = landed_table.changed_files(after=0).filter(
            F.col("status") == WITHDRAWN
        )
        withdrawn = list_release_names(
            withdrawn_files.withColumnRenamed("path", "source_file")
        )
    return merge_releases(
        history, read_table(spark, input_dir, "indicator_facts"), withdrawn
    )


def leading_release_revisions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the cells added, removed or revised by the latest release."""
    facts = read_table(spark, input_dir, "indicator_facts")
    release_names = list_release_names(facts, newest=2)
    is_new = F.col("source_file").isin(release_names[-1:])
    value = finite_or_null(F.col("value"))
    comparison = (
        repartition_by_row_count(
            facts.filter(F.col("source_file").isin(release_names)), CELL_KEYS
        )
        .groupBy(*CELL_KEYS)
        .agg(
            F.bool_and(is_new).alias("only_new"),
            F.bool_and(~is_new).alias("only_old"),
            F.avg(F.when(~is_new, value)).alias("old_value"),
            F.avg(F.when(is_new, value)).alias("new_value"),
        )
    )
    old, new = F.col("old_value"), F.col("new_value")
    status = (
        F.when(F.col("only_new"), "added")
        .when(F.col("only_old"), "removed")
        .when(
            (old.isNull() != new.isNull()) | (F.abs(new - old) > TOLERANCE), "revised"
        )
    )
    return comparison.select(*CELL_KEYS, status.alias("status"), old, new).filter(
        "status IS NOT NULL"
    )


def leading_revision_statistics(
    spark: SparkSession, input_dir: str, outlier_mad_multiplier: float = 3.0
) -> DataFrame:
    """Compute per-subject statistics on revisions from the first to the latest published value.

    Only cells with a value in at least two releases are included. A mean revision far from zero
    indicates biased first estimates; the mean absolute revision measures their reliability.

    A revision larger than ``outlier_mad_multiplier`` times the median absolute deviation (MAD) of
    the whole series is treated as a data error, such as a misplaced decimal point. If the MAD is
    zero, the threshold is half the magnitude of the series median. These outliers are counted in
    ``gross_errors`` and excluded from the revision statistics.
    """
    facts = read_table(spark, input_dir, "indicator_facts")
    first_value = F.col("first")
    release_names = list_release_names(facts)
    series_window = Window.partitionBy(*CELL_KEYS[:-1])
    delta = F.col("latest") - first_value
    mad = F.col("spread")
    threshold = F.when(mad > TOLERANCE, outlier_mad_multiplier * mad).otherwise(
        F.abs("level") / 2
    )
    revision = F.when(F.abs(delta) <= threshold + TOLERANCE, delta)
    return (
        repartition_by_row_count(
            facts.filter(F.col("source_file").isin(release_names) & is_finite("value")),
            CELL_KEYS[:-1],
        )
        .groupBy(
            *CELL_KEYS,
            F.array_position(
                string_array_literal(release_names), F.col("source_file")
            ).alias("number"),
        )
        .agg(F.avg("value").alias("value"))
        .groupBy(*CELL_KEYS)
        .agg(
            F.count("*").alias("releases"),
            F.min_by("value", "number").alias("first"),
            F.max_by("value", "number").alias("latest"),
        )
        .withColumn("level", F.median(first_value).over(series_window))
        .withColumn(
            "spread", F.median(F.abs(first_value - F.col("level"))).over(series_window)
        )
        .filter(F.col("releases") > 1)
        .groupBy("subject_code")
        .agg(
            F.count("*").alias("cells"),
            F.count_if(revision.isNull()).alias("gross_errors"),
            F.count_if(F.abs(revision) > TOLERANCE).alias("revised"),
            F.avg(revision).alias("mean_revision"),
            F.avg(F.abs(revision)).alias("mean_absolute_revision"),
            F.max(F.abs(revision)).alias("largest_revision"),
        )
    )


def snapshot_recovery(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate an interrupted write and return the table contents before and after the retry.

    Each release is published as a version of one table. The last write is left uncommitted, so
    stage ``after_stop`` must show the previous release and ``after_restart`` the latest, exactly
    once. Run this to validate a new storage system before using it for real results.
    """
    facts = read_table(spark, input_dir, "indicator_facts")
    rows = facts.select("source_file", *CELL_KEYS, nan_to_null("value").alias("value"))
    releases = [
        rows.filter(F.col("source_file") == name) for name in list_release_names(facts)
    ]
    *earlier_releases, latest_release = releases or [rows.limit(0)]
    table = Store(spark, output_dir).table("leading_snapshot")
    for release in earlier_releases:
        table.replace(release)
    table.draft({DEFAULT_PART: latest_release})
    snapshots = {
        "after_stop": table.read(rows.schema),
        "after_restart": table.replace(latest_release),
    }
    return union_by_name(
        *(
            df.select(F.lit(stage).alias("stage"), "*")
            for stage, df in snapshots.items()
        )
    )
