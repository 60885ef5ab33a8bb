"""The monitor as a panel keyed by country code, the identifier used by all other sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.operators.upsert import union_by_name
from macropanel.plans.catalogs.countries import match_country_names, read_code_names
from macropanel.plans.monitor.facts import economic_monitor
from macropanel.storage.scratch import stage_to_parquet
from macropanel.storage.store import Store

# Each workbook is one series. Several may share a label, so source_file is part of the key.
PANEL_KEYS = ["country_code", "source_file", "frequency", "period", "seasonal_adj"]

# The fact table assigns annual periods to all other sheets, which would merge distinct months.
DATED_SHEETS = ("monthly", "quarterly", "annual")


def monitor_country_panel(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    refresh: bool = True,
) -> DataFrame:
    """Map country name variants to codes, publish the monitor as a panel and return its cells.

    Names with no catalog match and sheets of unknown frequency are excluded and reported as rejects.
    If ``refresh`` is false, the fact table already published in ``output_dir`` is reused.
    """
    store = Store(spark, output_dir)
    if refresh:
        economic_monitor(spark, input_dir, store.folder)
    facts = store.table("economic_monitor").read()
    codes = stage_to_parquet(
        match_country_names(facts, read_code_names(spark, input_dir))
    )
    has_known_frequency = F.col("frequency").isin(*DATED_SHEETS)
    unmatched = codes.filter("country_code IS NULL").select("country_name")
    unknown_sheets = (
        facts.filter(~has_known_frequency).select("source_file", "frequency").distinct()
    )
    rejects = union_by_name(
        unmatched.withColumn("problem", F.lit("unknown_country")),
        unknown_sheets.withColumn("problem", F.lit("unknown_frequency")),
    )
    rows = facts.filter(has_known_frequency).join(codes, "country_name")
    return store.publish_panel(
        "monitor_country_panel", rows, PANEL_KEYS, "indicator", rejects=rejects
    )
