"""DuckDB reference queries for the monthly series jobs, run against the input tables."""

from macropanel.plans.indicators.sql import LATEST_RELEASE

_SERIES_KEYS = "source_file, location, subject_code, measure"

MONTHLY_VALUES = f"""
SELECT {_SERIES_KEYS}, period, avg(value) AS value,
    dense_rank() OVER (ORDER BY {_SERIES_KEYS}) AS series,
    period[:4]::INTEGER * 12 + period[6:]::INTEGER - 1 AS t
FROM indicator_facts
WHERE location || subject_code || measure IS NOT NULL AND isfinite(value)
    AND regexp_full_match(period, '[0-9]{{4}}-(0[1-9]|1[0-2])') AND period >= '0001'
GROUP BY {_SERIES_KEYS}, period
"""

_MONTH_LABEL_TEMPLATE = "printf('%04d-%02d', ({0}) // 12, ({0}) % 12 + 1)"

INDICATOR_GROWTH_RATES = f"""
WITH monthly AS ({MONTHLY_VALUES})
SELECT m.* EXCLUDE (series, t),
    if(abs(p1.value) > 1e-9, 100 * (m.value / p1.value - 1), NULL) AS mom_pct,
    if(abs(p12.value) > 1e-9, 100 * (m.value / p12.value - 1), NULL) AS yoy_pct,
    (m.value + p1.value + p2.value) / 3 AS mean_3m
FROM monthly m
LEFT JOIN monthly p1 ON p1.series = m.series AND p1.t = m.t - 1
LEFT JOIN monthly p2 ON p2.series = m.series AND p2.t = m.t - 2
LEFT JOIN monthly p12 ON p12.series = m.series AND p12.t = m.t - 12
"""

INDICATOR_REBASE = f"""
WITH indices AS (FROM indicator_facts WHERE unit = 'Index'),
monthly AS (WITH indicator_facts AS (FROM indices) {MONTHLY_VALUES}),
bases AS (
    SELECT series, avg(value) AS base FROM monthly WHERE period LIKE '2019-%'
    GROUP BY series HAVING count(*) = 12 AND base > 1e-9
)
SELECT {_SERIES_KEYS}, period, value, 100 * value / base AS rebased
FROM monthly LEFT JOIN bases USING (series)
"""

MONTHLY_SERIES_COVERAGE = f"""
SELECT {_SERIES_KEYS}, min(period) AS first_period, max(period) AS last_period,
    count(*) / (max(t) - min(t) + 1) AS completeness,
    max(max(t)) OVER (PARTITION BY source_file) - max(t) AS months_behind
FROM ({MONTHLY_VALUES}) GROUP BY {_SERIES_KEYS}
"""

_CALENDAR = """
SELECT * FROM (
    SELECT source_file, location, subject_code, measure, series,
        unnest(generate_series(min(t), max(t))) AS t
    FROM monthly GROUP BY source_file, location, subject_code, measure, series
) LEFT JOIN (SELECT series, t, value FROM monthly) USING (series, t)
"""

MONTHLY_SERIES_GAPS = f"""
WITH monthly AS ({MONTHLY_VALUES}), missing AS (
    SELECT *, t - row_number() OVER (PARTITION BY series ORDER BY t) AS gap
    FROM ({_CALENDAR}) WHERE value IS NULL
)
SELECT {_SERIES_KEYS}, {_MONTH_LABEL_TEMPLATE.format("min(t)")} AS gap_start, {_MONTH_LABEL_TEMPLATE.format("max(t)")} AS gap_end,
    count(*)::INTEGER AS months
FROM missing GROUP BY {_SERIES_KEYS}, gap
"""

INDICATOR_GAP_FILL = f"""
WITH monthly AS ({MONTHLY_VALUES})
SELECT c.* EXCLUDE (series, t, value), {_MONTH_LABEL_TEMPLATE.format("c.t")} AS period,
    coalesce(c.value, (a.value * (b.t - c.t) + b.value * (c.t - a.t)) / (b.t - a.t)) AS value,
    c.value IS NULL AS interpolated
FROM ({_CALENDAR}) c
ASOF JOIN monthly a ON c.series = a.series AND c.t >= a.t
ASOF JOIN monthly b ON c.series = b.series AND c.t <= b.t
"""

INDICATOR_OUTLIERS = f"""
WITH monthly AS ({MONTHLY_VALUES}), centres AS (
    SELECT series, median(value) AS median_value, mad(value) AS spread
    FROM monthly GROUP BY series HAVING count(*) >= 12 AND spread > 1e-9
)
SELECT {_SERIES_KEYS}, period, value, median_value, abs(value - median_value) / spread AS score
FROM monthly JOIN centres USING (series) WHERE score - 10 > 1e-6
"""

SEASONAL_ADJUSTMENT = f"""
WITH monthly AS ({MONTHLY_VALUES}), trends AS (
    SELECT series, t + shift AS t, sum(value / if(abs(shift) = 6, 24, 12)) AS trend
    FROM (SELECT *, unnest(range(-6, 7)) AS shift FROM monthly) GROUP BY ALL HAVING count(*) = 13
), seasons AS (
    SELECT series, t % 12 AS season, avg(value - trend) AS excess
    FROM monthly JOIN trends USING (series, t) GROUP BY ALL
), effects AS (
    SELECT series, season, excess - avg(excess) OVER (PARTITION BY series) AS effect
    FROM seasons QUALIFY count(*) OVER (PARTITION BY series) = 12
)
SELECT {_SERIES_KEYS}, period, value, trend, value - effect AS adjusted
FROM (SELECT *, t % 12 AS season FROM monthly)
LEFT JOIN trends USING (series, t) LEFT JOIN effects USING (series, season)
"""

REGION_INCOME_ROLLUP = """
WITH means AS (
    SELECT source_file, subject_code, period, location, avg(value) AS value
    FROM indicator_facts
    WHERE measure = 'Level' AND subject_code || period IS NOT NULL AND isfinite(value) GROUP BY ALL
), memberships AS (
    SELECT country_code AS location, region, income_group,
        ['both', 'region', 'income', 'world'][grouping(region, income_group) + 1] AS scope
    FROM country_master WHERE region || income_group IS NOT NULL
    GROUP BY country_code, CUBE (region, income_group)
)
SELECT source_file, subject_code, period, scope, region, income_group, count(*) AS locations,
    avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM means JOIN memberships USING (location) GROUP BY ALL
"""

COUNTRY_RANKINGS = f"""
WITH monthly AS ({MONTHLY_VALUES}), growth AS (
    SELECT m.*, 100 * m.value / p.value AS yoy_index
    FROM monthly m JOIN monthly p ON p.series = m.series AND p.t = m.t - 12
    WHERE m.measure = 'Level' AND m.value > 1e-9 AND p.value > 1e-9
)
SELECT source_file, subject_code, period,
    (row_number() OVER (contest ORDER BY round(yoy_index, 6) DESC, location))::INTEGER AS position,
    location, yoy_index, count(*) OVER contest AS competitors
FROM growth WINDOW contest AS (PARTITION BY source_file, subject_code, period)
QUALIFY position <= 10
"""

LEAD_LAG_CORRELATION = f"""
WITH monthly AS (FROM ({MONTHLY_VALUES}) WHERE measure = 'Level')
SELECT y.location, y.t - x.t AS lead_months, count(*)::INTEGER AS pairs,
    if(max(x.value) - min(x.value) > 1e-9 AND max(y.value) - min(y.value) > 1e-9,
        corr(x.value, y.value), NULL) AS correlation
FROM monthly y JOIN monthly x ON x.location = y.location AND y.t - x.t BETWEEN 0 AND 12
WHERE y.source_file = 'short_term/production.csv' AND y.subject_code = 'PRDIND'
    AND x.source_file = {LATEST_RELEASE} AND x.subject_code = 'LDXAMP'
GROUP BY ALL HAVING count(*) >= 24
"""

_LEADING_INDEX = f"""
SELECT location, period, t, round(value, 9) AS value FROM ({MONTHLY_VALUES})
WHERE source_file = {LATEST_RELEASE} AND subject_code = 'LDXAMP' AND measure = 'Level'
"""

CYCLE_TURNING_POINTS = f"""
WITH RECURSIVE monthly AS (
    FROM ({_LEADING_INDEX}) WINDOW w AS (PARTITION BY location)
    QUALIFY mad(value) OVER w <= 1e-9
        OR abs(value - median(value) OVER w) <= 10 * mad(value) OVER w
), inside AS (
    FROM monthly WINDOW w AS (PARTITION BY location)
    QUALIFY t BETWEEN min(t) OVER w + 6 AND max(t) OVER w - 6
), extremes AS (
    SELECT m.*, CASE
        WHEN bool_and(m.value > n.value OR (m.value = n.value AND m.t <= n.t)) THEN 1
        WHEN bool_and(m.value < n.value OR (m.value = n.value AND m.t <= n.t)) THEN -1 END AS sign
    FROM inside m JOIN monthly n ON m.location = n.location AND abs(m.t - n.t) <= 6
    GROUP BY ALL HAVING min(n.t) < m.t AND max(n.t) > m.t
), candidates AS (
    SELECT location, row_number() OVER (PARTITION BY location ORDER BY t) AS step,
        struct_pack(period, t, sign, value) AS c
    FROM extremes WHERE sign IS NOT NULL
), walk AS (
    SELECT location, step, [c] AS turns FROM candidates WHERE step = 1
    UNION ALL
    SELECT n.location, n.step, CASE
        WHEN turns[-1].sign = c.sign
            THEN if(c.sign * (c.value - turns[-1].value) > 0, turns[:-2] || [c], turns)
        WHEN c.sign * (c.value - turns[-1].value) > 0 AND c.t - turns[-1].t >= 5
            AND coalesce(c.t - turns[-2].t >= 15, true) THEN turns || [c]
        WHEN c.sign * (c.value - turns[-2].value) > 0 THEN turns[:-3] || [c]
        ELSE turns END
    FROM walk w JOIN candidates n ON n.location = w.location AND n.step = w.step + 1
), dated AS (
    SELECT location, unnest(arg_max(turns, step), recursive := true) FROM walk GROUP BY location
)
SELECT location, period, if(sign > 0, 'peak', 'trough') AS turn, value,
    t - lag(t) OVER w AS months_since_turn, value - lag(value) OVER w AS change_since_turn
FROM dated WINDOW w AS (PARTITION BY location ORDER BY t)
"""

CYCLE_PHASE_BY_REGION = f"""
WITH monthly AS ({_LEADING_INDEX})
SELECT region, m.period, count(*) AS locations,
    avg((m.value >= 100 AND m.value > p.value)::INTEGER) AS expansion,
    avg((m.value >= 100 AND m.value <= p.value)::INTEGER) AS downturn,
    avg((m.value < 100 AND m.value <= p.value)::INTEGER) AS slowdown,
    avg((m.value < 100 AND m.value > p.value)::INTEGER) AS recovery
FROM monthly m
JOIN monthly p ON p.location = m.location AND p.t = m.t - 3
JOIN (SELECT DISTINCT country_code, region FROM country_master) ON country_code = m.location
WHERE region IS NOT NULL GROUP BY ALL
"""
