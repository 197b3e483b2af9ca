"""What the exact analyses return, stated independently in DuckDB's SQL. The tests compare the two."""

from candlelake.plans.equivalent_sql import SILVER_BARS_SQL, SILVER_LISTING_SQL

_HISTORY = "history AS (PARTITION BY symbol ORDER BY trade_date)"

DAILY_RETURNS_SQL = f"""
SELECT *, lag(close) OVER history AS prev_close, (trade_date - lag(trade_date) OVER history)::INT AS gap_days,
       close / prev_close - 1 AS daily_return
FROM (
    SELECT symbol, time::DATE AS trade_date, last(close ORDER BY time) AS close,
           sum(coalesce(volume, 0))::BIGINT AS volume
    FROM ({SILVER_BARS_SQL})
    WHERE time IS NOT NULL AND close > 0 AND isfinite(close)
    GROUP BY symbol, trade_date
)
WINDOW {_HISTORY}"""

MOVING_STATISTICS_SQL = f"""
SELECT symbol, trade_date, close,
       if(count(*) OVER short = 20, avg(close) OVER short, NULL) AS sma_20,
       if(count(*) OVER long = 50, avg(close) OVER long, NULL) AS sma_50,
       if(count(daily_return) OVER short = 20, stddev_samp(daily_return) OVER short, NULL) AS volatility_20
FROM ({DAILY_RETURNS_SQL})
WINDOW short AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING),
       long AS (PARTITION BY symbol ORDER BY trade_date ROWS 49 PRECEDING)"""

YEARLY_EXTREMES_SQL = f"""
SELECT symbol, trade_date, close, max(close) OVER weeks AS high_52w, min(close) OVER weeks AS low_52w,
       coalesce(close > max(close) OVER earlier, false) AS new_high
FROM ({DAILY_RETURNS_SQL})
WINDOW weeks AS (PARTITION BY symbol ORDER BY trade_date RANGE INTERVAL 363 DAY PRECEDING),
       earlier AS (
           PARTITION BY symbol ORDER BY trade_date
           RANGE BETWEEN INTERVAL 363 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)"""

MAX_DRAWDOWN_SQL = f"""
WITH days AS (
    SELECT *, max(close) OVER history AS peak FROM ({DAILY_RETURNS_SQL}) WINDOW {_HISTORY}
), troughs AS (
    SELECT symbol, trade_date, peak, close / peak AS ratio FROM days
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ratio, trade_date) = 1
)
SELECT symbol, 1 - ratio AS max_drawdown,
       min(d.trade_date) FILTER (ratio < 1 AND d.close = t.peak) AS peak_date,
       if(ratio < 1, t.trade_date, NULL) AS trough_date,
       min(d.trade_date) FILTER (ratio < 1 AND d.trade_date > t.trade_date AND d.close >= t.peak) AS recovery_date
FROM troughs t JOIN days d USING (symbol)
GROUP BY symbol, ratio, t.trade_date"""

TOP_MOVERS_SQL = f"""
SELECT trade_date, side,
       row_number() OVER (PARTITION BY trade_date, side ORDER BY direction * daily_return DESC, symbol)::INT AS place,
       symbol, close, daily_return
FROM ({DAILY_RETURNS_SQL}) JOIN (VALUES ('gainer', 1), ('loser', -1)) sides(side, direction)
  ON direction * daily_return > 0
QUALIFY place <= 5"""

MARKET_BREADTH_SQL = f"""
SELECT *, (sum(advancers - decliners) OVER (ORDER BY trade_date))::BIGINT AS ad_line
FROM (
    SELECT trade_date, count(*) AS symbol_count, sum(volume)::BIGINT AS total_volume,
           count(*) FILTER (close > prev_close) AS advancers, count(*) FILTER (close < prev_close) AS decliners,
           count(*) FILTER (close = prev_close) AS unchanged
    FROM ({DAILY_RETURNS_SQL})
    GROUP BY trade_date
)"""

VOLUME_SPIKES_SQL = f"""
SELECT symbol, trade_date, volume, median(volume) OVER recent AS median_volume, volume / median_volume AS volume_ratio
FROM ({DAILY_RETURNS_SQL})
WINDOW recent AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 20 AND median_volume > 0 AND volume > 3 * median_volume"""

LATEST_QUOTES_SQL = f"""
WITH days AS ({DAILY_RETURNS_SQL})
SELECT symbol, organ_name, trade_date, close, volume, daily_return,
       close / (SELECT arg_max(e.close, e.trade_date) FROM days e
                WHERE e.symbol = d.symbol AND year(e.trade_date) < year(d.trade_date)) - 1 AS ytd_return
FROM (FROM days QUALIFY trade_date = max(trade_date) OVER (PARTITION BY symbol)) d
LEFT JOIN ({SILVER_LISTING_SQL}) USING (symbol)"""

_MEMBER_RETURNS = f"""
member_returns AS (
    SELECT basket, symbol, trade_date, daily_return
    FROM (SELECT DISTINCT basket, symbol FROM basket_members) JOIN ({DAILY_RETURNS_SQL}) USING (symbol)
    WHERE daily_return IS NOT NULL
)"""

BASKET_INDEX_SQL = f"""
WITH {_MEMBER_RETURNS}
SELECT basket, trade_date, count(*) AS member_count,
       100 * product(1 + avg(daily_return)) OVER (PARTITION BY basket ORDER BY trade_date) AS index_level
FROM member_returns
GROUP BY basket, trade_date"""

BASKET_CORRELATIONS_SQL = f"""
WITH {_MEMBER_RETURNS}
SELECT basket, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_days,
       if(min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return),
          corr(a.daily_return, b.daily_return), NULL) AS correlation
FROM member_returns a JOIN member_returns b USING (basket, trade_date)
WHERE a.symbol < b.symbol
GROUP BY ALL
HAVING shared_days >= 20"""

YEARLY_BETA_SQL = f"""
SELECT symbol, year(trade_date)::INT AS trade_year, count(*) AS day_count,
       if(min(market) < max(market), regr_slope(daily_return, market), NULL) AS beta,
       if(min(market) < max(market), regr_intercept(daily_return, market), NULL) AS alpha
FROM (
    SELECT *, median(daily_return) OVER (PARTITION BY trade_date) AS market
    FROM ({DAILY_RETURNS_SQL}) WHERE daily_return IS NOT NULL
)
GROUP BY symbol, trade_year
HAVING day_count >= 20"""

RECURSIVE_INDICATORS_SQL = f"""
WITH RECURSIVE days AS MATERIALIZED (
    SELECT symbol, trade_date, close, row_number() OVER history AS number,
           greatest(close - prev_close, 0) AS rise, greatest(prev_close - close, 0) AS fall
    FROM ({DAILY_RETURNS_SQL})
    WINDOW {_HISTORY}
), steps AS (
    SELECT symbol, trade_date, number, close AS ema_12, close AS ema_26, NULL::DOUBLE AS gain, NULL::DOUBLE AS loss
    FROM days WHERE number = 1
    UNION ALL
    SELECT d.symbol, d.trade_date, d.number, (2 * close + 11 * ema_12) / 13, (2 * close + 25 * ema_26) / 27,
           coalesce((rise + 13 * gain) / 14, rise), coalesce((fall + 13 * loss) / 14, fall)
    FROM steps s JOIN days d ON d.symbol = s.symbol AND d.number = s.number + 1
)
SELECT symbol, trade_date, ema_12, ema_26, 100 * gain / nullif(gain + loss, 0) AS rsi_14 FROM steps"""
