"""Independent DuckDB reference queries that the tests compare with the final state of the streaming summaries."""

from candlelake.audit.equivalent_sql import MANIFESTS
from candlelake.metrics.equivalent_sql import BAR_MEASURES
from candlelake.plans.equivalent_sql import BARS_FROM_TRADES_SQL, SILVER_BARS_SQL

MONTHLY_METRICS_SQL = f"""
SELECT symbol, date_trunc('month', time)::DATE AS month_start, {BAR_MEASURES}
FROM ({SILVER_BARS_SQL})
WHERE time IS NOT NULL
GROUP BY symbol, month_start"""

QUARTER_HOUR_BARS_SQL = f"SELECT * EXCLUDE bar_interval FROM ({BARS_FROM_TRADES_SQL}) WHERE bar_interval = '15m'"

HOURLY_ERRORS_SQL = f"""
WITH {MANIFESTS}
SELECT left(d.created_at, 13) AS load_hour, count(DISTINCT file_path) AS batch_count,
       count(*) FILTER (status IN ('ok', 'error')) AS attempts, count(*) FILTER (status = 'error') AS error_items,
       count(*) FILTER (status = 'error' AND error_text ILIKE '%rate limit%') AS quota_errors,
       count(DISTINCT symbol) FILTER (status = 'error') AS failed_symbols
FROM documents d LEFT JOIN items USING (file_path)
WHERE d.dataset = 'ohlcv'
GROUP BY load_hour"""
