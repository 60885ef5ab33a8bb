"""DuckDB reference queries that compute the cross-source job results from the input tables."""

from macropanel.functions.sql import parse_price_sql
from macropanel.plans.indicators.sql import IS_SHORT_TERM, LATEST_RELEASE
from macropanel.plans.prices.sql import QUOTES

ALL_SOURCES_LONG = f"""
SELECT origin, dataset, location, series, measure, unit, frequency, period, value
FROM (
    SELECT 'indicators' AS origin, source_file AS dataset, location, subject_code AS series,
        measure, unit, period, value
    FROM indicator_facts
    UNION ALL BY NAME
    SELECT 'cube' AS origin, dataset, country AS location, subject AS series, measure, frequency,
        strftime(period, '%Y-%m-%d') AS period, value
    FROM cube_observations
    UNION ALL BY NAME
    SELECT 'prices' AS origin, instrument AS series, 'D' AS frequency, period,
        {parse_price_sql("close_price")} AS value
    FROM price_history)
WHERE period IS NOT NULL AND isfinite(value)
"""

CUBE_DOWNLOAD_COMPARE = f"""
SELECT location, subject_code, count(*) - count(c) AS only_download,
    count(*) - count(d) AS only_cube, count(c + d) AS shared,
    count(*) FILTER (abs(c - d) - 0.01 * abs(d) > 1e-9) AS differing
FROM (
    SELECT location, subject_code, period, avg(value) AS d FROM indicator_facts
    WHERE {IS_SHORT_TERM} AND measure = 'Level' AND isfinite(value)
        AND regexp_full_match(period, '[0-9]{{4}}-(0[1-9]|1[0-2])') AND period >= '0001'
    GROUP BY ALL
) FULL JOIN (
    SELECT country AS location, subject AS subject_code, strftime(period, '%Y-%m') AS period,
        avg(value) AS c
    FROM cube_observations
    WHERE dataset = 'short_term' AND measure = 'ST' AND frequency = 'M' AND isfinite(value)
    GROUP BY ALL
) USING (location, subject_code, period)
WHERE location || subject_code || period IS NOT NULL GROUP BY ALL
"""

LOOKUP_KEY_CONFLICTS = """
WITH curated AS (SELECT * EXCLUDE (row_id, seq) FROM series_sheets WHERE sheet = 'curated')
SELECT lookup, key_value, count(*) AS row_count, count(DISTINCT content) AS variants,
    count(DISTINCT content) > 1 AS conflicting
FROM (
    SELECT 'country_master' AS lookup, country_code AS key_value, to_json(t) AS content
    FROM country_master t
    UNION ALL SELECT 'subject_labels', subject_code, to_json(t) FROM subject_labels t
    UNION ALL SELECT 'workbook_settings', source_file, to_json(t) FROM workbook_settings t
    UNION ALL SELECT 'curated', series_id, to_json(t) FROM curated t)
GROUP BY ALL HAVING count(*) > 1
"""

COUNTRY_MONTH_PANEL = f"""
WITH dated AS (
    SELECT location, if({IS_SHORT_TERM}, 'short_term', 'leading') AS origin, subject_code AS series,
        CASE period[6] WHEN '' THEN 'A' WHEN 'Q' THEN 'Q' ELSE 'M' END AS frequency,
        try(make_date(period[:4]::INT, CASE frequency
            WHEN 'A' THEN 1 WHEN 'Q' THEN 3 * period[7]::INT ELSE period[6:]::INT END, 1)) AS day,
        value
    FROM indicator_facts
    WHERE measure = 'Level' AND ({IS_SHORT_TERM} OR source_file = {LATEST_RELEASE})
        AND regexp_full_match(period, '[0-9]{{4}}(-0[1-9]|-1[0-2]|-Q[1-4])?') AND period >= '0001'
    UNION ALL
    SELECT country, if(dataset = 'pmi', 'pmi', 'cube'), subject, frequency, period, value
    FROM cube_observations
    WHERE frequency IN ('M', 'Q', 'A')
        AND (dataset = 'pmi' OR dataset = 'short_term' AND measure = 'ST')
    UNION ALL
    SELECT market, 'prices', kind, 'D', trade_date, close_value
    FROM {QUOTES} JOIN (SELECT DISTINCT instrument, market, kind FROM instruments)
        USING (instrument)
)
SELECT location,
    printf('%04d-%02d', year(day), CASE frequency
        WHEN 'A' THEN 1 WHEN 'Q' THEN 3 * quarter(day) ELSE month(day) END) AS period,
    origin, series, frequency, avg(value) AS value
FROM dated WHERE location || series IS NOT NULL AND day IS NOT NULL AND isfinite(value)
GROUP BY ALL
"""
