"""DuckDB reference queries that compute each indicator job's expected output from its inputs."""

LATEST_RELEASE = """(
    SELECT max(source_file) FROM indicator_facts WHERE source_file LIKE 'leading/%.csv')"""

_PREVIOUS_RELEASE = f"""(
    SELECT max(source_file) FROM indicator_facts
    WHERE source_file LIKE 'leading/%.csv' AND source_file < {LATEST_RELEASE})"""

IS_SHORT_TERM = "source_file IN ('short_term/production.csv', 'short_term/group2.csv')"

PANEL_ENRICHED_FACTS = """(
    SELECT f.*, country_name, income_group, region, indicator
    FROM indicator_facts f
    JOIN country_master c ON f.location IS NOT DISTINCT FROM c.country_code
    JOIN (SELECT DISTINCT * FROM subject_labels) s
        ON f.subject_code IS NOT DISTINCT FROM s.subject_code
    WHERE NOT isnan(value)
        AND period || country_name || country || income_group || region || indicator IS NOT NULL)"""

_RELEASE_CELLS = """(
    SELECT source_file, location, subject_code, measure, period,
        avg(value) FILTER (isfinite(value)) AS value
    FROM indicator_facts WHERE source_file LIKE 'leading/%.csv' GROUP BY ALL)"""

LEADING_INDICATOR_PANEL = f"""
SELECT period, country_name, country, income_group, region, '월간' AS frequency, 'OECD' AS source,
    indicator, avg(value) AS value
FROM {PANEL_ENRICHED_FACTS}
WHERE source_file = {LATEST_RELEASE} AND unit IS DISTINCT FROM 'Percentage'
GROUP BY ALL
"""

SHORT_TERM_PANEL = f"""
SELECT source_file, period, country_name, country, income_group, region, '월간' AS frequency,
    'OECD' AS source, indicator, avg(value) AS value
FROM {PANEL_ENRICHED_FACTS} WHERE {IS_SHORT_TERM} GROUP BY ALL
"""

INDICATOR_WIDE_PANEL = f"""
SELECT location, measure, period,
    avg(value) FILTER (subject_code = 'PRDIND') AS prdind,
    avg(value) FILTER (subject_code = 'SALRET') AS salret,
    avg(value) FILTER (subject_code = 'CPIALL') AS cpiall,
    avg(value) FILTER (subject_code = 'UNERAT') AS unerat,
    avg(value) FILTER (subject_code = 'EXPGDS') AS expgds,
    avg(value) FILTER (subject_code = 'IMPGDS') AS impgds
FROM indicator_facts
WHERE {IS_SHORT_TERM} AND location || measure || period IS NOT NULL AND NOT isnan(value)
    AND subject_code IN ('PRDIND', 'SALRET', 'CPIALL', 'UNERAT', 'EXPGDS', 'IMPGDS')
GROUP BY ALL
"""

FACTS_ENRICHED = """
SELECT source_file, location, f.subject_code, measure, period,
    if(isnan(value), NULL, value) AS value,
    country_name, income_group, region, country_class, indicator
FROM indicator_facts f
LEFT JOIN country_master c ON f.location IS NOT DISTINCT FROM c.country_code
LEFT JOIN (SELECT DISTINCT * FROM subject_labels) s
    ON f.subject_code IS NOT DISTINCT FROM s.subject_code
"""

LEADING_SUBJECT_LIST = f"""
SELECT DISTINCT subject_code, subject_name, unit
FROM indicator_facts WHERE source_file = {LATEST_RELEASE}
"""

SHORT_TERM_CATALOG = """
SELECT row_number() OVER (ORDER BY subject_code, subject_name, measure, unit) AS position, *
FROM (
    SELECT DISTINCT subject_code, subject_name, measure, unit
    FROM indicator_facts WHERE source_file = 'short_term/master.csv')
"""

PERIOD_CALENDAR = r"""
WITH kinds AS (
    SELECT period, count(*) AS facts, CASE
        WHEN regexp_full_match(period, '[1-9][0-9]{3}[-M](0?[1-9]|1[0-2])') THEN 'monthly'
        WHEN regexp_full_match(period, '[1-9][0-9]{3}-?Q[1-4]') THEN 'quarterly'
        WHEN regexp_full_match(period, '[1-9][0-9]{3}(\.0)?') THEN 'annual'
        ELSE 'invalid' END AS frequency
    FROM indicator_facts GROUP BY period
), ranges AS (
    SELECT *,
        make_date(TRY_CAST(period[:4] AS INTEGER), CASE frequency
            WHEN 'monthly' THEN TRY_CAST(period[6:] AS INTEGER)
            WHEN 'quarterly' THEN TRY_CAST(period[-1] AS INTEGER) * 3 - 2
            WHEN 'annual' THEN 1 END, 1) AS first_day,
        last_day(first_day + to_months(
            CASE frequency WHEN 'monthly' THEN 0 WHEN 'quarterly' THEN 2 ELSE 11 END)) AS last_day
    FROM kinds
)
SELECT period, frequency, CASE frequency
        WHEN 'monthly' THEN replace(period, 'M', '-')
        WHEN 'quarterly' THEN last_day::VARCHAR
        WHEN 'annual' THEN first_day::VARCHAR END AS label,
    first_day, last_day, facts
FROM ranges
"""

_NORMALIZE_TEMPLATE = "translate(trim({}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

UNMAPPED_CODES = f"""
WITH used AS (
    SELECT 'location' AS dimension, location AS code, country AS name, source_file
    FROM indicator_facts
    UNION ALL SELECT 'subject', subject_code, subject_name, source_file FROM indicator_facts
), known AS (
    SELECT 'location' AS dimension, country_code AS code FROM country_master
    UNION SELECT 'subject', subject_code FROM subject_labels WHERE indicator IS NOT NULL
), missing AS (
    SELECT dimension, code, count(*) AS facts, count(DISTINCT source_file) AS files
    FROM used ANTI JOIN known USING (dimension, code) WHERE code IS NOT NULL GROUP BY ALL
)
SELECT dimension, code,
    (SELECT name FROM used u
        WHERE u.dimension = m.dimension AND u.code = m.code AND name IS NOT NULL
        GROUP BY name ORDER BY count(*) DESC, name LIMIT 1) AS name,
    facts, files,
    (SELECT min(k.code) FROM known k WHERE k.dimension = m.dimension
        AND {_NORMALIZE_TEMPLATE.format("k.code")} = {_NORMALIZE_TEMPLATE.format("m.code")}) AS near_match
FROM missing m
"""

PANEL_LOSS_AUDIT = """
WITH outcomes AS (
    SELECT source_file, CASE
        WHEN source_file LIKE 'leading/%' AND unit = 'Percentage' THEN 'percentage'
        WHEN value IS NULL OR isnan(value) THEN 'no_value'
        WHEN period IS NULL OR country IS NULL THEN 'no_key'
        WHEN NOT EXISTS (FROM country_master WHERE country_code IS NOT DISTINCT FROM f.location)
            THEN 'unknown_country'
        WHEN NOT EXISTS (FROM country_master WHERE country_code IS NOT DISTINCT FROM f.location
            AND country_name || income_group || region IS NOT NULL) THEN 'incomplete_country'
        WHEN NOT EXISTS (FROM subject_labels s WHERE indicator IS NOT NULL
            AND s.subject_code IS NOT DISTINCT FROM f.subject_code) THEN 'no_label'
        ELSE 'kept' END AS outcome
    FROM indicator_facts f
)
SELECT source_file, outcome, count(*) AS facts,
    count(*) / sum(count(*)) OVER (PARTITION BY source_file) AS share
FROM outcomes GROUP BY source_file, outcome
"""

AVERAGED_CELL_CONFLICTS = """
SELECT source_file, location, period, indicator, count(*) AS facts,
    count(DISTINCT f.subject_code) AS codes, count(DISTINCT measure) AS measures,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM indicator_facts f
JOIN (SELECT DISTINCT * FROM subject_labels) s ON f.subject_code IS NOT DISTINCT FROM s.subject_code
WHERE location || period || indicator IS NOT NULL AND isfinite(value)
GROUP BY ALL HAVING min(value) < max(value)
"""

LEADING_RELEASE_MERGE = f"""
SELECT location, subject_code, measure, period, value, source_file,
    (count(*) OVER cell)::INTEGER AS releases
FROM {_RELEASE_CELLS}
WINDOW cell AS (PARTITION BY location, subject_code, measure, period)
QUALIFY source_file = max(source_file) OVER cell
"""

LEADING_RELEASE_REVISIONS = f"""
WITH cells AS (
    SELECT [location, subject_code, measure, period] AS cell, source_file, value
    FROM {_RELEASE_CELLS}
)
SELECT cell[1] AS location, cell[2] AS subject_code, cell[3] AS measure, cell[4] AS period,
    CASE WHEN o.source_file IS NULL THEN 'added'
        WHEN n.source_file IS NULL THEN 'removed'
        WHEN (o.value IS NULL) <> (n.value IS NULL) OR abs(o.value - n.value) > 1e-9 THEN 'revised'
        END AS status,
    o.value AS old_value, n.value AS new_value
FROM (FROM cells WHERE source_file = {_PREVIOUS_RELEASE}) o
FULL JOIN (FROM cells WHERE source_file = {LATEST_RELEASE}) n USING (cell)
WHERE status IS NOT NULL
"""

LEADING_REVISION_STATISTICS = f"""
WITH cells AS (
    SELECT location, subject_code, measure, count(*) AS releases,
        arg_min(value, source_file) AS original, arg_max(value, source_file) - original AS moved
    FROM {_RELEASE_CELLS} WHERE value IS NOT NULL GROUP BY location, subject_code, measure, period
), judged AS (
    SELECT subject_code, releases, mad(original) OVER w AS spread,
        if(spread > 1e-9, 3 * spread, abs(median(original) OVER w) / 2) AS most,
        if(abs(moved) <= most + 1e-9, moved, NULL) AS revision
    FROM cells WINDOW w AS (PARTITION BY location, subject_code, measure)
)
SELECT subject_code, count(*) AS cells, count(*) - count(revision) AS gross_errors,
    count(*) FILTER (abs(revision) > 1e-9) AS revised,
    avg(revision) AS mean_revision, avg(abs(revision)) AS mean_absolute_revision,
    max(abs(revision)) AS largest_revision
FROM judged WHERE releases > 1 GROUP BY ALL
"""

SNAPSHOT_RECOVERY = f"""
SELECT if(source_file = {LATEST_RELEASE}, 'after_restart', 'after_stop') AS stage,
    source_file, location, subject_code, measure, period, if(isnan(value), NULL, value) AS value
FROM indicator_facts WHERE source_file IN ({LATEST_RELEASE}, {_PREVIOUS_RELEASE})
"""
