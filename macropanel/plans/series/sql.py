"""DuckDB reference queries that compute the expected output of the series jobs from their inputs."""

from macropanel.functions.sql import parse_decimal_sql

_LISTED_SERIES = """(
    SELECT DISTINCT series_id FROM series_sheets WHERE sheet = 'codes' AND series_id IS NOT NULL)"""

_IS_LATEST_FETCH = """
    row_number() OVER (PARTITION BY series_id, kind ORDER BY batch_seq DESC, fetch_id DESC) = 1"""

VALIDATED_FETCHES = """(
    SELECT *, coalesce(CASE kind
        WHEN 'observations' THEN json_type(body, '$.observations') = 'ARRAY'
        ELSE json_type(body, '$.id') = 'VARCHAR' END, false) AS is_good
    FROM (
        SELECT *, if(json_type(TRY_CAST(payload AS JSON)) = 'OBJECT', payload, NULL) AS body
        FROM series_fetches))"""

VALID_OBSERVATION_FETCHES = (
    f"(FROM {VALIDATED_FETCHES} WHERE kind = 'observations' AND is_good)"
)

_VALID_METADATA_FETCHES = (
    f"(FROM {VALIDATED_FETCHES} WHERE kind = 'metadata' AND is_good)"
)

_OBSERVATION_ENTRIES = f"""(
    SELECT fetch_id, period, value FROM (
        SELECT fetch_id, entry ->> 'date' AS day, TRY_CAST(day AS DATE) AS period,
            {parse_decimal_sql("(entry ->> 'value')")} AS value
        FROM (
            SELECT fetch_id, unnest(body -> '$.observations[*]') AS entry
            FROM {VALID_OBSERVATION_FETCHES}))
    WHERE regexp_full_match(day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND day >= '0001'
        AND period IS NOT NULL AND value IS NOT NULL)"""

PERIOD_VALUES = f"(SELECT fetch_id, period, avg(value) AS value FROM {_OBSERVATION_ENTRIES} GROUP BY ALL)"

_ATTRIBUTES = """title, observation_start, observation_end, frequency_short, units,
    seasonal_adjustment, last_updated"""

_FETCHED_CATALOG = f"""(
    SELECT body ->> 'id' AS series_id, body ->> 'title' AS title,
        body ->> 'observation_start' AS observation_start,
        body ->> 'observation_end' AS observation_end,
        body ->> 'frequency_short' AS frequency_short, body ->> 'units' AS units,
        body ->> 'seasonal_adjustment' AS seasonal_adjustment,
        body ->> 'last_updated' AS last_updated, fetch_id
    FROM {_VALID_METADATA_FETCHES} SEMI JOIN {_LISTED_SERIES} USING (series_id)
    QUALIFY row_number() OVER (
        PARTITION BY body ->> 'id' ORDER BY batch_seq DESC, fetch_id DESC) = 1)"""

_STORED_CATALOG = f"""(
    SELECT series_id, {_ATTRIBUTES}, NULL::BIGINT AS fetch_id
    FROM series_sheets WHERE sheet = 'stored'
    QUALIFY row_id = min(row_id) OVER (PARTITION BY series_id))"""

MERGED_CATALOG = f"""
FROM {_FETCHED_CATALOG} UNION ALL FROM {_STORED_CATALOG} ANTI JOIN {_FETCHED_CATALOG} USING (series_id)
"""

SERIES_CATALOG_REFRESH = f"""
SELECT * EXCLUDE fetch_id, if(fetch_id IS NULL, 'stored', 'fetched') AS origin
FROM ({MERGED_CATALOG})
"""

SERIES_CATALOG_CHANGES = f"""
SELECT series_id, attribute, if(o.attribute IS NULL, 'inserted', 'updated') AS status,
    old_value, new_value
FROM (FROM {_FETCHED_CATALOG} UNPIVOT INCLUDE NULLS (new_value FOR attribute IN ({_ATTRIBUTES}))) n
LEFT JOIN (FROM {_STORED_CATALOG} UNPIVOT INCLUDE NULLS (old_value FOR attribute IN ({_ATTRIBUTES}))) o
    USING (series_id, attribute)
WHERE old_value IS DISTINCT FROM new_value
"""

SERIES_ATTRIBUTE_PROFILE = f"""
SELECT batch_seq, attribute, count(*) AS payloads, count(*) - count(value) AS null_values,
    max(run_size) - count(*) AS absent, count(DISTINCT value) AS distinct_values
FROM (
    SELECT batch_seq, run_size, unnest(json_keys(body)) AS attribute,
        unnest(body ->> '$.*') AS value
    FROM (SELECT *, count(*) OVER (PARTITION BY batch_seq) AS run_size FROM {_VALID_METADATA_FETCHES}))
GROUP BY ALL
"""

SERIES_OBSERVATIONS_REFRESH = f"""
SELECT series_id, period, value
FROM (FROM series_fetches QUALIFY {_IS_LATEST_FETCH})
JOIN {_LISTED_SERIES} USING (series_id) JOIN {_OBSERVATION_ENTRIES} USING (fetch_id)
"""

SERIES_PANEL = f"""
SELECT series_id, title, units, last_updated,
    observation_start || '~' || observation_end AS coverage, period, indicator, avg(value) AS value
FROM ({SERIES_OBSERVATIONS_REFRESH}) JOIN series_sheets USING (series_id)
WHERE sheet = 'curated' AND title || units || last_updated || coverage || indicator IS NOT NULL
GROUP BY ALL
"""

SERIES_FETCH_REJECTS = f"""
SELECT series_id, kind,
    CASE WHEN fetch_id IS NULL THEN 'never_fetched' WHEN payload IS NULL THEN 'no_response'
        WHEN body IS NULL THEN 'malformed' WHEN NOT is_good THEN 'no_data' END AS reason,
    fetch_id, coalesce(tries, 0) AS attempts
FROM (SELECT series_id, unnest(['metadata', 'observations']) AS kind FROM {_LISTED_SERIES})
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY series_id, kind, batch_seq) AS tries
    FROM {VALIDATED_FETCHES} QUALIFY {_IS_LATEST_FETCH}) USING (series_id, kind)
WHERE reason IS NOT NULL
"""

SERIES_FRESHNESS = f"""
WITH extents AS (
    SELECT series_id, batch_seq, fetch_id, count(period) AS dates,
        min(period) AS first_period, max(period) AS last_period
    FROM {_LISTED_SERIES}
    LEFT JOIN (FROM {VALID_OBSERVATION_FETCHES} QUALIFY {_IS_LATEST_FETCH}) USING (series_id)
    LEFT JOIN {PERIOD_VALUES} USING (fetch_id)
    GROUP BY ALL
)
SELECT * EXCLUDE fetch_id,
    ((SELECT max(fetched_at)::DATE FROM series_fetches) - last_period)::INTEGER AS age_days,
    (SELECT count(*) FROM series_fetches f
        WHERE f.series_id = e.series_id AND f.kind = 'observations'
            AND (e.fetch_id IS NULL OR (f.batch_seq, f.fetch_id) > (e.batch_seq, e.fetch_id))
    ) AS failures
FROM extents e
"""

SERIES_VINTAGES = f"""
WITH fetches AS (
    SELECT series_id, fetch_id, row_number() OVER (ORDER BY batch_seq, fetch_id) AS step
    FROM {VALID_OBSERVATION_FETCHES}
), dated AS (FROM {PERIOD_VALUES}), grid AS (
    SELECT *, value IS NULL OR coalesce(abs(value - lag(value) OVER w) > 1e-9, true) AS is_break
    FROM (SELECT DISTINCT series_id, period FROM dated JOIN fetches USING (fetch_id))
    JOIN fetches USING (series_id) LEFT JOIN dated USING (fetch_id, period)
    WINDOW w AS (PARTITION BY series_id, period ORDER BY step)
)
SELECT series_id, period, (count(value) OVER w)::INTEGER AS version_no, value,
    fetch_id AS from_fetch, lead(fetch_id) OVER w AS to_fetch
FROM grid WHERE is_break WINDOW w AS (PARTITION BY series_id, period ORDER BY step)
QUALIFY value IS NOT NULL
"""

SERIES_AS_OF = f"""
WITH fetches AS (FROM {VALID_OBSERVATION_FETCHES}), dated AS (FROM {PERIOD_VALUES})
SELECT series_id, period, known.fetch_id, known.value AS known_value, latest.value AS latest_value
FROM (
    FROM (FROM fetches WHERE fetched_at < TIMESTAMP '2021-02-01' QUALIFY {_IS_LATEST_FETCH})
    JOIN dated USING (fetch_id)) known
LEFT JOIN (FROM (FROM fetches QUALIFY {_IS_LATEST_FETCH}) JOIN dated USING (fetch_id)) latest
    USING (series_id, period)
"""

SERIES_MONTHLY_RESAMPLE = f"""
SELECT series_id, date_trunc('month', period)::DATE AS month_start, count(*)::INTEGER AS dates,
    avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
    arg_max(value, period) AS end_value
FROM (FROM {VALID_OBSERVATION_FETCHES} QUALIFY {_IS_LATEST_FETCH}) JOIN {PERIOD_VALUES} USING (fetch_id)
GROUP BY ALL
"""
