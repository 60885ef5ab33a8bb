"""Long-format observations table and the labelled panel built from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.functions.columns import all_not_null, quoted
from macropanel.operators.lookups import filter_by_members, lookup
from macropanel.operators.reshape import (
    make_unique_column_names,
    get_label_columns,
    rename_panel_columns,
    panel_cells,
)
from macropanel.plans.series.inputs import (
    get_latest_fetches,
    read_fetches,
    read_listed_series_ids,
)
from macropanel.sources.payloads import (
    REJECT_COLUMNS,
    explode_observations,
    parse_observations,
)
from macropanel.sources.tables import read_table
from macropanel.storage.store import Store

OBSERVATIONS_TABLE = "series_observations"

# Declared columns of the curated sheet used as panel keys. All user-added columns are keys too.
SHOWN_COLUMNS = ["series_id", "title", "units", "last_updated"]

# Column names reserved by the panel. A conflicting user-added column is renamed with an underscore.
_RESERVED_COLUMNS = ["coverage", "period", "fetch_id", "value"]


def series_observations_refresh(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the observations table with the latest response for each listed series.

    A series whose latest response is invalid is reported as a reject and has no rows, since
    falling back to an older response would present stale values as current.
    """
    fetches = read_fetches(spark, input_dir, "observations")
    latest_fetches = filter_by_members(
        get_latest_fetches(fetches),
        "series_id",
        read_listed_series_ids(spark, input_dir),
    )
    observations = explode_observations(
        parse_observations(latest_fetches), *REJECT_COLUMNS
    )
    columns = ["series_id", "period", "value", "fetch_id"]
    published = Store(spark, output_dir).publish_decoded(
        OBSERVATIONS_TABLE, observations, columns, REJECT_COLUMNS
    )
    return published.drop("fetch_id")


def series_panel(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    refresh: bool = True,
) -> DataFrame:
    """Publish the stored observations as a panel with curated labels and return its cells.

    ``series_id`` is part of the panel key, so different series never share a row. If ``refresh``
    is false, the observations already published in ``output_dir`` are reused.
    """
    store = Store(spark, output_dir)
    if refresh:
        series_observations_refresh(spark, input_dir, store.folder)
    return publish_series_panel(store, input_dir).drop("fetch_id")


def publish_series_panel(store: Store, input_dir: str) -> DataFrame:
    """Publish the panel of stored observations and return its cells, including ``fetch_id``.

    Observations are averaged before the label columns are joined. A series has one mean per date
    regardless of its labels, so the wide format needs no second aggregation.
    """
    series_labels = _read_series_labels(store.spark, input_dir)
    observations = store.table(OBSERVATIONS_TABLE).read()
    observation_keys = ["period", "fetch_id"]
    keys = [*series_labels.select("keys.*").columns, *observation_keys]
    observed_labels = series_labels.join(
        observations.select("series_id").distinct(), "series_id"
    )
    label_sets = series_labels.groupBy("series_id", "keys").agg(
        F.collect_set("indicator").alias("labels")
    )
    means = observations.groupBy("series_id", *observation_keys).agg(
        F.avg("value").alias("value")
    )
    labelled = lookup(means, label_sets, ["series_id"], "inner")
    long_df = labelled.select(
        "keys.*", *observation_keys, F.explode("labels").alias("indicator"), "value"
    )

    def build_wide_panel() -> DataFrame:
        label_columns = get_label_columns(observed_labels, "indicator", keys)
        value_exprs = [
            F.when(F.array_contains("labels", label), F.col("value"))
            for label in label_columns
        ]
        return rename_panel_columns(
            labelled.select("keys.*", *observation_keys, *value_exprs),
            keys,
            label_columns,
        )

    panel = store.publish_both_forms("series_panel", long_df, build_wide_panel)
    return panel_cells(panel, keys, "indicator").selectExpr(
        "* EXCEPT (fetch_id)", "fetch_id"
    )


def _read_series_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``(series_id, keys, indicator)`` from the curated rows with no null key or indicator."""
    declared_columns = read_table(spark, input_dir, "series_sheets").columns
    sheets = read_table(spark, input_dir, "series_sheets", added_columns=True)
    added_columns = make_unique_column_names(
        sheets.columns[len(declared_columns) :], _RESERVED_COLUMNS
    )
    keys = F.struct(
        *SHOWN_COLUMNS,
        F.concat("observation_start", F.lit("~"), "observation_end").alias("coverage"),
        *(F.col(quoted(header)).alias(name) for header, name in added_columns.items()),
    )
    required_columns = [
        *SHOWN_COLUMNS,
        "observation_start",
        "observation_end",
        "indicator",
        *added_columns,
    ]
    curated = sheets.filter(
        (F.col("sheet") == "curated") & all_not_null(*required_columns)
    )
    return curated.select("series_id", keys.alias("keys"), "indicator")
