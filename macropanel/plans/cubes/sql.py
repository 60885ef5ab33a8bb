"""DuckDB reference queries that compute the cube jobs' expected results from the input tables."""

CUBE_INDICATORS = """
SELECT period, country, subject, frequency, avg(value) AS value
FROM cube_observations
WHERE dataset = 'short_term' AND measure = 'ST' AND frequency IN ('M', 'Q')
    AND country IN (SELECT country_code FROM country_master)
    AND subject IN (SELECT subject_code FROM subject_labels)
    AND period IS NOT NULL AND NOT isnan(value)
GROUP BY ALL
"""

PMI_SERIES = """
SELECT period, country, subject AS indicator, frequency, avg(value) AS value
FROM cube_observations
WHERE dataset = 'pmi' AND frequency = 'M' AND subject IN ('KN.I1', 'KN.I2', 'KN.I3')
    AND country IN (SELECT country_code FROM country_master)
    AND period BETWEEN DATE '2002-01-01' AND DATE '2020-12-31' AND NOT isnan(value)
GROUP BY ALL
"""

CUBE_MEMBER_CATALOG = """
SELECT dataset, dimension, member, count(*) AS cells, count(*) FILTER (NOT isnan(value)) AS filled,
    count(DISTINCT [country, subject, measure, frequency]) AS series,
    min(period) FILTER (NOT isnan(value)) AS first_period,
    max(period) FILTER (NOT isnan(value)) AS last_period
FROM (
    SELECT *, unnest(['country', 'subject', 'measure', 'frequency']) AS dimension,
        unnest([country, subject, measure, frequency]) AS member
    FROM cube_observations)
GROUP BY ALL
"""

CUBE_FREQUENCY_RECONCILE = """
WITH usable AS (
    SELECT *, [dataset, country, subject, measure] AS series,
        date_trunc('quarter', period)::DATE AS quarter_start
    FROM cube_observations
    WHERE country || subject IS NOT NULL AND period IS NOT NULL AND isfinite(value)
), quarters AS (
    SELECT dataset, country, subject, measure, series, quarter_start, avg(value) AS reported
    FROM usable WHERE frequency = 'Q' GROUP BY ALL
), from_months AS (
    SELECT series, quarter_start, count(*) AS found, if(count(*) = 3, avg(value), NULL) AS derived
    FROM (
        SELECT series, quarter_start, month(period), avg(value) AS value
        FROM usable WHERE frequency = 'M' GROUP BY ALL)
    GROUP BY ALL
)
SELECT dataset, country, subject, measure, quarter_start, reported,
    coalesce(found, 0)::INTEGER AS months, derived,
    CASE WHEN derived IS NULL THEN 'incomplete'
        WHEN abs(reported - derived) - 0.01 * abs(derived) > 1e-9 THEN 'differs'
        ELSE 'agrees' END AS status
FROM quarters LEFT JOIN from_months USING (series, quarter_start)
"""

CUBE_INCREMENTAL_REFRESH = """
SELECT dataset, country, subject, measure, frequency, period,
    avg(value) FILTER (loaded_at < TIMESTAMP '2021-01-01') AS old_value, avg(value) AS new_value,
    count(*) FILTER (loaded_at >= TIMESTAMP '2021-01-01') AS new_rows
FROM cube_observations
WHERE country || subject || frequency IS NOT NULL AND period IS NOT NULL AND isfinite(value)
GROUP BY ALL HAVING new_rows > 0
"""

PMI_SPELLS = """
WITH monthly AS (
    SELECT country, subject, date_trunc('month', period)::DATE AS start, avg(value) AS mean,
        CASE WHEN mean - 50 > 1e-9 THEN 'expansion' WHEN 50 - mean > 1e-9 THEN 'contraction'
            ELSE 'flat' END AS phase
    FROM cube_observations
    WHERE dataset = 'pmi' AND frequency = 'M' AND country || subject IS NOT NULL
        AND period IS NOT NULL AND isfinite(value)
    GROUP BY country, subject, start
), turns AS (
    SELECT *, if(lag(phase) OVER w = phase
        AND datediff('month', lag(start) OVER w, start) = 1, 0, 1) AS turn
    FROM monthly WINDOW w AS (PARTITION BY country, subject ORDER BY start)
)
SELECT country, subject, min(start) AS first_month, max(start) AS last_month, phase,
    count(*)::INTEGER AS months, avg(mean) AS mean_value
FROM (SELECT *, sum(turn) OVER (PARTITION BY country, subject ORDER BY start) AS spell FROM turns)
GROUP BY country, subject, phase, spell
"""
