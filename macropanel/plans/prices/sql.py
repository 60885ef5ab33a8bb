"""DuckDB reference queries that compute the saved-price job results from the input tables."""

from macropanel.functions.sql import parse_decimal_sql, parse_price_sql

_DEDUPLICATED_ROWS = """(
    FROM price_history QUALIFY row_id = min(row_id) OVER (PARTITION BY instrument, period))"""

_TRADE_DATE = """if(regexp_full_match(period, '[0-9]{4}년 [0-9]{2}월 [0-9]{2}일') AND period >= '0001',
    try_strptime(period, '%Y년 %m월 %d일')::DATE, NULL)"""

QUOTES = f"""(
    SELECT instrument, {_TRADE_DATE} AS trade_date, {parse_price_sql("close_price")} AS close_value
    FROM {_DEDUPLICATED_ROWS} WHERE trade_date IS NOT NULL AND close_value > 0)"""

_RETURNS = f"""(
    SELECT *, close_value / lag(close_value) OVER (PARTITION BY instrument ORDER BY trade_date) - 1
        AS daily_return
    FROM {QUOTES})"""

PRICE_HISTORY_EXPORT = f"""
SELECT instrument,
    (row_number() OVER (PARTITION BY instrument ORDER BY period DESC NULLS LAST))::INTEGER
        AS position,
    period, close_price, open_price, high_price, low_price, volume, change_pct
FROM {_DEDUPLICATED_ROWS}
"""

PRICE_QUOTES_TYPED = rf"""
WITH texts AS (
    SELECT *, trim(replace(volume, ',', ''), ' ') AS amount,
        regexp_replace(amount, '([0-9.])[KMB]$', '\1') AS digits,
        regexp_replace(trim(replace(change_pct, ',', ''), ' '), '([0-9.])%$', '\1') AS change,
        list_count([period, close_price, open_price, high_price, low_price, volume, change_pct])
            AS given
    FROM price_history
), typed AS (
    SELECT row_id, instrument, {_TRADE_DATE} AS trade_date,
        {parse_price_sql("close_price")} AS close_price, {parse_price_sql("open_price")} AS open_price,
        {parse_price_sql("high_price")} AS high_price, {parse_price_sql("low_price")} AS low_price,
        {parse_decimal_sql("digits")}
            * CASE amount[-1] WHEN 'K' THEN 1e3 WHEN 'M' THEN 1e6 WHEN 'B' THEN 1e9 ELSE 1 END
            AS volume,
        {parse_decimal_sql("change")} AS change_pct, given
    FROM texts
)
SELECT * EXCLUDE given,
    (given - list_count([day(trade_date), close_price, open_price, high_price, low_price, volume,
        change_pct]))::INTEGER AS bad_fields
FROM typed
"""

PRICE_BAR_VIOLATIONS = f"""
SELECT row_id, instrument, period, rule, c AS close_price, o AS open_price, h AS high_price,
    l AS low_price
FROM (
    SELECT *, {parse_price_sql("close_price")} AS c, {parse_price_sql("open_price")} AS o,
        {parse_price_sql("high_price")} AS h, {parse_price_sql("low_price")} AS l,
        unnest(['not_positive', 'high_below_low', 'close_outside_range', 'open_outside_range'])
            AS rule
    FROM price_history)
WHERE CASE rule
    WHEN 'not_positive' THEN c <= 0 OR o <= 0 OR h <= 0 OR l <= 0
    WHEN 'high_below_low' THEN h < l
    WHEN 'close_outside_range' THEN c < l OR c > h
    ELSE o < l OR o > h END
"""

PRICE_TEXT_PROFILE = f"""
SELECT instrument, field, count(*) AS total, count(*) - count(text) AS null_values,
    count(*) FILTER (text LIKE '%,%') AS with_comma,
    count(text) - count({parse_price_sql("text")}) AS unparsable
FROM price_history
    UNPIVOT INCLUDE NULLS (text FOR field IN (close_price, open_price, high_price, low_price))
GROUP BY ALL
"""

PRICE_RETURNS_VOLATILITY = f"""
SELECT *, if(count(*) OVER recent = 20, avg(close_value) OVER recent, NULL) AS mean_20,
    if(count(daily_return) OVER recent = 20, stddev_samp(daily_return) OVER recent, NULL)
        AS volatility_20,
    close_value / max(close_value) OVER (PARTITION BY instrument ORDER BY trade_date) - 1
        AS drawdown
FROM {_RETURNS} WINDOW recent AS (PARTITION BY instrument ORDER BY trade_date ROWS 19 PRECEDING)
"""

PRICE_FORWARD_FILL = f"""
WITH quotes AS (FROM {QUOTES}), days AS (
    SELECT instrument,
        unnest(generate_series(min(trade_date), max(trade_date), INTERVAL 1 DAY))::DATE
            AS calendar_date
    FROM quotes GROUP BY instrument
)
SELECT d.*, close_value, (calendar_date - trade_date)::INTEGER AS stale_days
FROM days d ASOF JOIN quotes q ON d.instrument = q.instrument AND calendar_date >= trade_date
"""

PRICE_MONTHLY_BARS = f"""
WITH bars AS (
    SELECT instrument, strftime(trade_date, '%Y-%m') AS period, count(*)::INTEGER AS quotes,
        arg_min(close_value, trade_date) AS first_close,
        arg_max(close_value, trade_date) AS last_close,
        max(close_value) AS high_close, min(close_value) AS low_close,
        avg(close_value) AS mean_close, date_trunc('month', trade_date) AS start
    FROM {QUOTES} GROUP BY ALL
)
SELECT b.* EXCLUDE start, b.last_close / p.last_close - 1 AS monthly_return
FROM bars b LEFT JOIN bars p ON p.instrument = b.instrument AND p.start = b.start - INTERVAL 1 MONTH
"""

PRICE_INDICATOR_ASOF = f"""
SELECT instrument, market, trade_date, close_value, period AS pmi_period, value AS pmi_value
FROM {QUOTES}
JOIN (SELECT DISTINCT instrument, market FROM instruments WHERE market IS NOT NULL)
    USING (instrument)
LEFT JOIN (
    FROM cube_observations WHERE dataset = 'pmi' AND subject = 'KN.I1' AND frequency = 'M'
        AND period IS NOT NULL AND isfinite(value)
) ON country = market AND loaded_at < trade_date
QUALIFY row_number() OVER (
    PARTITION BY instrument, market, trade_date
    ORDER BY period DESC, loaded_at DESC, value DESC) = 1
"""

MARKET_CORRELATIONS = f"""
WITH listed AS (
    SELECT DISTINCT market, instrument, trade_date, daily_return AS r
    FROM {_RETURNS} JOIN instruments USING (instrument) WHERE daily_return IS NOT NULL
)
SELECT market, a.instrument AS instrument_a, b.instrument AS instrument_b,
    count(*)::INTEGER AS days,
    if(max(a.r) - min(a.r) > 1e-12 AND max(b.r) - min(b.r) > 1e-12, corr(a.r, b.r), NULL)
        AS correlation
FROM listed a JOIN listed b USING (market, trade_date)
WHERE a.instrument < b.instrument GROUP BY ALL HAVING count(*) >= 20
"""
