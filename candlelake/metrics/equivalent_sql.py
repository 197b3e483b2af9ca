"""What the dashboards return, stated independently in DuckDB's SQL. The tests compare the two."""

from candlelake.plans.equivalent_sql import SILVER_BARS_SQL, SILVER_LISTING_SQL

BAR_MEASURES = """count(*) AS bar_count, sum(volume)::BIGINT AS total_volume,
       avg(close) AS avg_close, max(close) AS max_close, min(close) AS min_close"""

METRICS_BY_SYMBOL_SQL = (
    f"SELECT symbol, {BAR_MEASURES} FROM ({SILVER_BARS_SQL}) GROUP BY symbol"
)

VOLUME_LEADERS_SQL = f"""
SELECT symbol, total_volume, bar_count FROM ({METRICS_BY_SYMBOL_SQL}) ORDER BY total_volume DESC, symbol LIMIT 5"""

FILTERED_METRICS_SQL = f"""
SELECT symbol, {BAR_MEASURES}
FROM ({SILVER_BARS_SQL})
WHERE symbol <> 'ZIDX0' AND close BETWEEN 10 AND 50 AND time::DATE BETWEEN '2025-01-01' AND '2025-06-27'
GROUP BY symbol"""

METRICS_BY_TIME_SQL = f"""
SELECT grain, date_trunc(grain, time)::TIMESTAMP AS period_start, {BAR_MEASURES}
FROM ({SILVER_BARS_SQL}), unnest(['hour', 'day', 'week', 'month', 'quarter', 'year']) grains(grain)
GROUP BY grain, period_start"""

METRIC_ROLLUP_SQL = f"""
SELECT ['symbol_year', 'symbol', 'year', 'total'][grouping(symbol, trade_year) + 1] AS group_level,
       symbol, trade_year, {BAR_MEASURES}
FROM (SELECT *, year(time)::INT AS trade_year FROM ({SILVER_BARS_SQL}))
GROUP BY CUBE (symbol, trade_year)"""

MONTHLY_VOLUME_LEADERS_SQL = f"""
SELECT month_start, row_number() OVER (PARTITION BY month_start ORDER BY total_volume DESC, symbol)::INT AS place,
       symbol, total_volume, bar_count
FROM (
    SELECT date_trunc('month', time)::DATE AS month_start, symbol, {BAR_MEASURES}
    FROM ({SILVER_BARS_SQL}) WHERE time IS NOT NULL GROUP BY month_start, symbol
)
QUALIFY place <= 5"""

VOLUME_BY_PRICE_SQL = f"""
SELECT symbol, close, count(*) AS bar_count, sum(volume)::BIGINT AS total_volume,
       sum(volume) / nullif(sum(sum(volume)) OVER (PARTITION BY symbol), 0) AS volume_share
FROM ({SILVER_BARS_SQL})
GROUP BY symbol, close"""

COMPANIES_BY_NAME_SQL = f"""
SELECT organ_name, count(*) AS company_count,
       coalesce(list(symbol ORDER BY symbol) FILTER (symbol IS NOT NULL), []) AS symbols
FROM ({SILVER_LISTING_SQL})
GROUP BY organ_name"""

SAVED_ANSWERS_SQL = f"""
WITH parsed AS (
    SELECT request_id, if(json_valid(json_text), json_text, NULL) AS body,
           coalesce(body ->> '$.measures[*]', []) AS m, coalesce(body ->> '$.dimensions[*]', []) AS d
    FROM metric_requests
), requests AS (
    SELECT *,
           CASE WHEN len(m) + len(d) = 0 THEN NULL
                WHEN m <@ ['Ohlcv.count', 'Ohlcv.totalVolume', 'Ohlcv.avgClose', 'Ohlcv.maxClose', 'Ohlcv.minClose']
                 AND d <@ ['Ohlcv.symbol', 'Ohlcv.time', 'Ohlcv.close'] THEN 'Ohlcv'
                WHEN m <@ ['Symbols.count'] AND d <@ ['Symbols.symbol', 'Symbols.organName'] THEN 'Symbols' END AS model
    FROM parsed
), silver AS (
    SELECT 'Ohlcv' AS model, * FROM ({SILVER_BARS_SQL})
    UNION ALL BY NAME
    SELECT 'Symbols' AS model, * FROM ({SILVER_LISTING_SQL})
)
SELECT request_id, if(r.model IS NULL, 'rejected', 'ok') AS status,
       if(list_contains(d, r.model || '.symbol'), s.symbol, NULL) AS symbol,
       if(list_contains(d, 'Ohlcv.time'), s.time, NULL) AS time,
       if(list_contains(d, 'Ohlcv.close'), s.close, NULL) AS close,
       if(list_contains(d, 'Symbols.organName'), s.organ_name, NULL) AS organ_name,
       if(list_contains(m, r.model || '.count'), count(s.model), NULL) AS row_count,
       if(list_contains(m, 'Ohlcv.totalVolume'), sum(s.volume)::BIGINT, NULL) AS total_volume,
       if(list_contains(m, 'Ohlcv.avgClose'), avg(s.close), NULL) AS avg_close,
       if(list_contains(m, 'Ohlcv.maxClose'), max(s.close), NULL) AS max_close,
       if(list_contains(m, 'Ohlcv.minClose'), min(s.close), NULL) AS min_close
FROM requests r LEFT JOIN silver s ON r.model = s.model
WHERE s.model IS NOT NULL OR r.model IS NULL OR len(d) = 0
GROUP BY 1, 2, 3, 4, 5, 6, r.model, m"""
