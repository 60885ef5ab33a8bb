"""DuckDB reference queries over the input tables for each stream's result after all input is processed."""

from macropanel.plans.indicators.sql import IS_SHORT_TERM, PANEL_ENRICHED_FACTS
from macropanel.plans.series.sql import PERIOD_VALUES, VALIDATED_FETCHES, MERGED_CATALOG

STREAM_SERIES_CATALOG = f"SELECT * FROM ({MERGED_CATALOG})"

STREAM_OBSERVATION_UPSERT = f"""
SELECT series_id, period, value, fetch_id
FROM {PERIOD_VALUES} JOIN series_fetches USING (fetch_id)
QUALIFY row_number() OVER (
    PARTITION BY series_id, period ORDER BY batch_seq DESC, fetch_id DESC) = 1
"""

STREAM_FETCH_HEALTH = f"""
SELECT kind, date_trunc('hour', fetched_at) AS hour_start, count(*) AS fetches,
    count(DISTINCT series_id) AS series, count(*) FILTER (NOT is_good) AS failures,
    failures / fetches AS failure_rate
FROM (SELECT DISTINCT * EXCLUDE fetch_id FROM {VALIDATED_FETCHES})
GROUP BY kind, hour_start
"""

STREAM_SHORT_TERM_PANEL = f"""
SELECT source_file, period, country_name, country, income_group, region, indicator,
    avg(value) AS value, count(*) AS pairings
FROM {PANEL_ENRICHED_FACTS} WHERE {IS_SHORT_TERM} GROUP BY ALL
"""

STREAM_CURATED_PANEL = STREAM_SHORT_TERM_PANEL
