"""Independent DuckDB SQL reference queries that the tests compare with the output of this package's jobs."""

# DuckDB sorts nulls last in both directions, so they rank lowest here.
LATEST_BAR_FIRST = """
    _ingested_at DESC, _batch_id DESC, open DESC, high DESC, low DESC, close DESC, volume DESC, _source DESC"""
LATEST_NAME_FIRST = "_ingested_at DESC, _batch_id DESC, organ_name DESC, _source DESC"


def latest_bars_sql(bronze: str = "bronze_ohlcv") -> str:
    return f"""
    SELECT symbol, time, open, high, low, close, volume, _source AS source, _ingested_at AS ingested_at
    FROM {bronze}
    QUALIFY row_number() OVER (PARTITION BY symbol, time ORDER BY {LATEST_BAR_FIRST}) = 1"""


def latest_names_sql(bronze: str = "bronze_symbols") -> str:
    return f"""
    SELECT symbol, organ_name, _source AS source, _ingested_at AS ingested_at
    FROM {bronze}
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY {LATEST_NAME_FIRST}) = 1"""


SILVER_BARS_SQL = latest_bars_sql()
SILVER_LISTING_SQL = latest_names_sql()

_EARLIER_BARS_SQL = latest_bars_sql(
    "(FROM bronze_ohlcv WHERE ingest_date < '2025-06-23')"
)

WHITE_SPACE = r"[\t-\r\x{85}\pZ]"

_REQUESTS_CTE = f"""
typed AS (
    SELECT run_id, generate_subscripts(parts, 1) AS place,
           upper(regexp_replace(unnest(parts), '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')) AS symbol
    FROM (SELECT run_id, string_split(symbols, ',') AS parts FROM ingest_runs)
), listed AS (
    SELECT run_id, symbol, row_number() OVER (PARTITION BY run_id ORDER BY min(place))::INT AS pos
    FROM typed WHERE symbol <> '' GROUP BY run_id, symbol
), requests AS (
    SELECT *, make_timestamp(epoch_us(started_at)) AS clock, strftime(clock, '%Y-%m-%d') AS ingest_date
    FROM listed JOIN ingest_runs USING (run_id)
    WHERE coalesce(symbol_limit, 0) <= 0 OR pos <= symbol_limit
)"""


def _outcomes_sql(requests: str, loaded: str, failures: str) -> str:
    return f"""
    SELECT *,
           min(pos) FILTER (is_quota AND NOT skipped) OVER (PARTITION BY run_id) AS stop,
           CASE WHEN pos > stop THEN 'untried' WHEN skipped THEN 'skipped'
                WHEN is_quota IS NOT NULL THEN 'error' ELSE 'ok' END AS status
    FROM (
        SELECT r.*, f.is_quota, f.message,
               NOT force_reload AND EXISTS (
                   FROM {loaded} b WHERE b.symbol = r.symbol AND b.ingest_date = r.ingest_date) AS skipped,
               (SELECT count(*) FROM feed_bars b
                WHERE b.symbol = r.symbol AND b.bar_interval = r.bar_interval
                  AND b.time::DATE BETWEEN r.start_date AND r.end_date) AS available
        FROM {requests} r LEFT JOIN {failures} f USING (run_id, symbol)
    )"""


def _latest_successful_items_sql(items: str) -> str:
    return f"""
    FROM {items} WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY ingest_date, symbol ORDER BY started_at DESC, run_id DESC) = 1"""


_ITEMS_CTE = f"{_REQUESTS_CTE}, items AS ({_outcomes_sql('requests', 'bronze_ohlcv', 'feed_faults')})"

FETCH_REQUESTS_SQL = f"""
WITH {_REQUESTS_CTE}, sized AS (
    SELECT *, end_date - start_date + 1 AS days,
           regexp_replace(bar_interval, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g') AS code,
           try_cast(regexp_extract(code, '^([0-9]+)m$', 1) AS DOUBLE) AS minutes
    FROM requests
)
SELECT run_id, pos, symbol, ingest_date,
       (20 + CASE WHEN days < 1 THEN NULL
                  WHEN minutes > 0 THEN days * greatest(50, ceil(1440 / minutes))
                  WHEN upper(right(code, 1)) IN ('D', '') THEN days
                  WHEN upper(right(code, 1)) = 'W' THEN days // 7
                  WHEN upper(right(code, 1)) = 'M' THEN days // 28
                  ELSE days * 50 END)::BIGINT AS row_budget
FROM sized"""

BATCH_REPORT_SQL = f"""
WITH {_ITEMS_CTE}
SELECT run_id, count(status) AS requested,
       count(*) FILTER (status = 'ok') AS ok_count, count(*) FILTER (status = 'skipped') AS skipped_count,
       count(*) FILTER (status = 'error') AS error_count, count(*) FILTER (status = 'untried') AS untried_count,
       count(stop) > 0 AS rate_limited
FROM ingest_runs LEFT JOIN items USING (run_id)
GROUP BY run_id"""

# New batch IDs have a nondeterministic suffix, so this query and the next strip the suffix from all IDs.
BRONZE_BARS_AFTER_QUEUE_SQL = f"""
WITH {_ITEMS_CTE}, owners AS ({_latest_successful_items_sql("items")})
SELECT time, open, high, low, close, volume, NULL::BIGINT AS match_count,
       _ingested_at, _source, left(_batch_id, 17) AS _batch_id, _symbol, ingest_date, symbol
FROM bronze_ohlcv ANTI JOIN owners USING (ingest_date, symbol)
UNION ALL
SELECT time, open, high, low, close, volume, match_count, strftime(clock, '%Y-%m-%dT%H:%M:%S.%f+00:00'),
       source, strftime(clock, '%Y%m%dT%H%M%SZ-'), symbol, ingest_date, symbol
FROM owners JOIN feed_bars USING (symbol, bar_interval)
WHERE time::DATE BETWEEN start_date AND end_date"""

BRONZE_LISTING_AFTER_LOAD_SQL = """
SELECT symbol, organ_name, NULL::VARCHAR AS board, _ingested_at, _source, left(_batch_id, 17) AS _batch_id, ingest_date
FROM bronze_symbols WHERE ingest_date <> '2025-06-30'
UNION ALL
SELECT symbol, organ_name, board, '2025-06-30T08:30:00.000000+00:00', 'FEEDA', '20250630T083000Z-', '2025-06-30'
FROM feed_listing"""

QUEUE_MANIFEST_ITEMS_SQL = f"""
WITH {_ITEMS_CTE}, tried AS (
    SELECT run_id, pos AS item_pos, symbol, status, if(status = 'ok', available, NULL) AS row_count,
           if(status = 'error', message, NULL) AS error_text
    FROM items WHERE status <> 'untried'
)
SELECT *, count(*) OVER run AS summary_total, count(*) FILTER (status = 'ok') OVER run AS summary_ok,
       count(*) FILTER (status = 'error') OVER run AS summary_error,
       coalesce(sum(row_count) OVER run, 0)::BIGINT AS summary_rows
FROM tried
WINDOW run AS (PARTITION BY run_id)"""

RESUMED_RUNS_SQL = f"""
WITH {_ITEMS_CTE}, after_first AS (
    SELECT ingest_date, symbol, coalesce(available, held) AS held
    FROM (SELECT ingest_date, symbol, count(*) AS held FROM bronze_ohlcv GROUP BY ALL)
    FULL JOIN ({_latest_successful_items_sql("items")}) USING (ingest_date, symbol)
), stopped AS (
    FROM requests WHERE run_id IN (SELECT run_id FROM items WHERE stop IS NOT NULL)
), again AS (
    {_outcomes_sql("stopped", "(FROM after_first WHERE held > 0)", "(FROM feed_faults WHERE NOT is_quota)")}
)
SELECT a.run_id, a.symbol, i.status AS first_status, a.status AS second_status,
       coalesce(o.available, p.held, 0) AS row_count
FROM again a
JOIN items i ON i.run_id = a.run_id AND i.symbol = a.symbol
LEFT JOIN ({_latest_successful_items_sql("again")}) o ON o.ingest_date = a.ingest_date AND o.symbol = a.symbol
LEFT JOIN after_first p ON p.ingest_date = a.ingest_date AND p.symbol = a.symbol"""

PARTITIONS_AFTER_BACKFILL_SQL = """
SELECT ingest_date, symbol, count(*) AS row_count, sum(volume)::BIGINT AS total_volume,
       min(time) AS first_time, max(time) AS last_time, max(_ingested_at) AS last_ingested_at
FROM (
    SELECT ingest_date, symbol, time, volume, _ingested_at FROM bronze_ohlcv
    WHERE ingest_date <> '2025-06-30' OR symbol NOT IN (SELECT symbol FROM basket_members)
    UNION ALL
    SELECT '2025-06-30', symbol, time, volume, '2025-06-30T12:00:00.000000+00:00' FROM feed_bars
    WHERE bar_interval = '1D' AND year(time) = 2024 AND symbol IN (SELECT symbol FROM basket_members)
)
GROUP BY ingest_date, symbol"""

REGISTERED_PARTITIONS_SQL = """
SELECT *, if(ingest_date < '2025-06-23', row_count, 0) AS rows_at_first_sync
FROM (
    SELECT 'ohlcv' AS dataset, ingest_date, symbol, count(*) AS row_count FROM bronze_ohlcv GROUP BY ingest_date, symbol
    UNION ALL
    SELECT 'symbols', ingest_date, NULL, count(*) FROM bronze_symbols GROUP BY ingest_date
)"""

SILVER_ACROSS_RESTART_SQL = f"""
SELECT stage, symbol, count(*) AS bar_count, sum(volume)::BIGINT AS total_volume, max(ingested_at) AS last_ingested_at
FROM (
    SELECT 'after_stop' AS stage, * FROM ({_EARLIER_BARS_SQL})
    UNION ALL
    SELECT 'after_restart', * FROM ({SILVER_BARS_SQL})
)
GROUP BY stage, symbol"""

MERGED_SILVER_SQL = f"""
SELECT n.*,
       CASE WHEN o.symbol IS NULL THEN 'inserted'
            WHEN (n.open, n.high, n.low, n.close, n.volume) IS DISTINCT FROM (o.open, o.high, o.low, o.close, o.volume)
            THEN 'restated'
            WHEN n.ingested_at <> o.ingested_at THEN 'reloaded' ELSE 'kept' END AS outcome
FROM ({SILVER_BARS_SQL}) n
LEFT JOIN ({_EARLIER_BARS_SQL}) o ON n.symbol = o.symbol AND n.time IS NOT DISTINCT FROM o.time"""

SILVER_AFTER_REFRESH_SQL = f"""
WITH bars AS (
    FROM bronze_ohlcv
    UNION ALL BY NAME
    SELECT *, '2025-06-30T08:30:00.000000+00:00' AS _ingested_at, 'FEEDA' AS _source FROM feed_bars
    WHERE bar_interval = '1D' AND time::DATE BETWEEN '2025-06-25' AND '2025-06-30'
      AND symbol IN (SELECT symbol FROM basket_members)
      AND symbol NOT IN (SELECT symbol FROM bronze_ohlcv WHERE ingest_date = '2025-06-30')
), snapshots AS (
    FROM bronze_symbols WHERE ingest_date <> '2025-06-30'
    UNION ALL BY NAME
    SELECT *, '2025-06-30T08:30:00.000000+00:00' AS _ingested_at, 'FEEDA' AS _source FROM feed_listing
)
SELECT b.*, n.organ_name FROM ({latest_bars_sql("bars")}) b LEFT JOIN ({latest_names_sql("snapshots")}) n USING (symbol)"""

RUN_WINDOWS_SQL = """
WITH runs AS (
    SELECT day::DATE AS run_date FROM generate_series(DATE '2024-01-01', DATE '2025-06-30', INTERVAL 1 DAY) days(day)
    WHERE isodow(day) <= 5
)
SELECT run_date, symbol, (run_date || ' 15:30:00+07')::TIMESTAMPTZ AS run_at, count(*) AS bar_count,
       min(time) AS first_time, max(time) AS last_time, sum(volume)::BIGINT AS total_volume
FROM runs JOIN feed_bars ON time::DATE BETWEEN run_date - 5 AND run_date
WHERE bar_interval = '1D' AND symbol IN (SELECT symbol FROM basket_members)
GROUP BY run_date, symbol"""

BRONZE_ROWS_PER_SYMBOL_SQL = (
    "SELECT symbol, count(*) AS row_count FROM bronze_ohlcv GROUP BY symbol"
)

NEWEST_BARS_SQL = f"""
SELECT row_number() OVER (ORDER BY time DESC, symbol)::INT AS place, symbol, time, close
FROM ({SILVER_BARS_SQL})
QUALIFY place <= 5"""

BRONZE_VS_SILVER_SQL = f"""
WITH raw AS (
    SELECT symbol, count(*) AS bronze_rows, count(DISTINCT ingest_date) AS load_days FROM bronze_ohlcv GROUP BY symbol
), refined AS (
    SELECT symbol, count(*) OVER (PARTITION BY symbol) AS silver_rows, time AS last_time,
           if(time IS NULL, NULL, close) AS last_close
    FROM ({SILVER_BARS_SQL})
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY time DESC) = 1
)
SELECT symbol, organ_name, bronze_rows, load_days, silver_rows, last_time, last_close
FROM raw JOIN refined USING (symbol) LEFT JOIN ({SILVER_LISTING_SQL}) USING (symbol)"""

LAST_BARS_SQL = """
SELECT symbol, bar_interval,
       row_number() OVER (
           PARTITION BY symbol, bar_interval ORDER BY time DESC, open DESC, high DESC, low DESC, close DESC, volume DESC
       )::INT AS place,
       time, open, high, low, close, volume
FROM feed_bars
WHERE time::DATE BETWEEN '2024-01-01' AND '2025-05-30'
QUALIFY place <= 100"""

BARS_FROM_TRADES_SQL = """
SELECT bar_interval, symbol, period AS time,
       first(price ORDER BY traded_at, trade_id) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY traded_at, trade_id) AS close, sum(volume)::BIGINT AS volume, count(*) AS trade_count
FROM (
    SELECT DISTINCT trade_id, symbol, time AS traded_at, price, volume, bar_interval,
           time_bucket(to_minutes(minutes), time) AS period
    FROM trade_ticks, (VALUES ('1m', 1), ('15m', 15), ('1H', 60), ('1D', 1440)) intervals(bar_interval, minutes)
    WHERE price > 0 AND isfinite(price) AND volume > 0
)
GROUP BY bar_interval, symbol, period"""

RESAMPLED_BARS_SQL = f"""
SELECT bar_interval, symbol, period AS time,
       first(open ORDER BY b.time) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY b.time) FILTER (close IS NOT NULL) AS close,
       sum(volume)::BIGINT AS volume, count(*) AS bar_count
FROM (
    SELECT *, date_trunc(unit, time)::TIMESTAMP AS period
    FROM ({SILVER_BARS_SQL}), (VALUES ('1D', 'day'), ('1W', 'week'), ('1M', 'month')) intervals(bar_interval, unit)
    WHERE time IS NOT NULL
) b
GROUP BY bar_interval, symbol, period"""

BAR_VALIDATION_SQL = f"""
SELECT symbol, time, open, high, low, close, volume,
       CASE WHEN time IS NULL THEN 'no_time'
            WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL THEN 'missing_value'
            WHEN least(open, high, low, close) <= 0 OR NOT isfinite(greatest(open, high, low, close)) THEN 'bad_price'
            WHEN high < low OR open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high THEN 'bad_range'
            WHEN volume < 0 THEN 'negative_volume' ELSE 'ok' END AS verdict
FROM ({SILVER_BARS_SQL})"""

MICROSECOND_BARS_SQL = """
SELECT make_timestamp(((time_ns::HUGEINT - (time_ns % 1000 + 1000) % 1000) // 1000)::BIGINT) AS time, * EXCLUDE time_ns
FROM legacy_ohlcv"""

# The file count per compacted ingest date depends on the writer, so that column is omitted.
COMPACTED_LOADS_SQL = """
SELECT ingest_date, symbol, _batch_id, count(*) AS row_count, count(DISTINCT time) AS distinct_times,
       sum(volume)::BIGINT AS total_volume
FROM bronze_ohlcv
GROUP BY ingest_date, symbol, _batch_id"""

PARTITION_LIVENESS_SQL = """
SELECT ingest_date, symbol, count(*) AS row_count, count(*) FILTER (is_live) AS live_rows,
       live_rows = 0 AND ingest_date < '2025-06-23' AS expired
FROM (SELECT *, rank() OVER (PARTITION BY symbol, time ORDER BY _ingested_at DESC) = 1 AS is_live FROM bronze_ohlcv)
GROUP BY ingest_date, symbol"""

PERIOD_BARS_SQL = """
WITH days AS (
    FROM feed_bars
    WHERE bar_interval = '1D' AND time::DATE BETWEEN '2024-01-01' AND '2025-06-27'
      AND symbol IN (SELECT symbol FROM basket_members)
    QUALIFY row_number() OVER (
        PARTITION BY symbol, time
        ORDER BY open DESC, high DESC, low DESC, close DESC, volume DESC, match_count DESC) = 1
), periods AS (
    SELECT '1W' AS asked, date_trunc('week', time)::TIMESTAMP AS period, * FROM days
    UNION ALL
    SELECT '1M', date_trunc('month', time)::TIMESTAMP, * FROM days
)
SELECT asked AS bar_interval, symbol, period AS time,
       first(open ORDER BY periods.time) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
       last(close ORDER BY periods.time) FILTER (close IS NOT NULL) AS close,
       sum(volume)::BIGINT AS volume, sum(match_count)::BIGINT AS match_count,
       '2025-06-30T12:00:00.000000+00:00' AS _ingested_at, 'FEEDA' AS _source, '20250630T120000Z-' AS _batch_id,
       symbol AS _symbol, '2025-06-27' AS ingest_date
FROM periods GROUP BY asked, symbol, period"""

STEP_OUTCOMES_SQL = """
WITH new_bars AS (
    SELECT symbol, time FROM feed_bars
    WHERE bar_interval = '1D' AND time::DATE BETWEEN '2025-06-25' AND '2025-06-30'
      AND symbol IN (SELECT symbol FROM basket_members)
      AND symbol NOT IN (SELECT symbol FROM bronze_ohlcv WHERE ingest_date = '2025-06-30')
), bars AS (
    SELECT symbol, time FROM bronze_ohlcv UNION ALL FROM new_bars
), listed AS (
    SELECT symbol FROM bronze_symbols WHERE ingest_date <> '2025-06-30' UNION ALL SELECT symbol FROM feed_listing
)
SELECT 1 AS attempt, 'ingest_ohlcv' AS step, 'ok' AS status, count(*) AS row_count FROM new_bars
UNION ALL SELECT 1, 'silver_ohlcv', 'ok', count(*) FROM (SELECT DISTINCT * FROM bars)
UNION ALL SELECT 1, 'ingest_symbols', 'failed', NULL
UNION ALL SELECT 1, unnest(['register', 'silver_symbols']), 'blocked', NULL
UNION ALL SELECT 2, unnest(['ingest_ohlcv', 'silver_ohlcv']), 'kept', NULL
UNION ALL SELECT 2, 'ingest_symbols', 'ok', count(*) FROM feed_listing
UNION ALL SELECT 2, 'silver_symbols', 'ok', count(*) FROM (SELECT DISTINCT * FROM listed)
UNION ALL SELECT 2, 'register', 'ok', (SELECT count(*) FROM bars) + (SELECT count(*) FROM listed)"""

RETRACTED_BARS_SQL = f"""
SELECT r.symbol, r.time, retracted_rows,
       CASE WHEN n.symbol IS NULL THEN 'removed' WHEN o.source <> 'FEEDB' THEN 'kept'
            WHEN (o.open, o.high, o.low, o.close, o.volume) IS DISTINCT FROM (n.open, n.high, n.low, n.close, n.volume)
            THEN 'restated' ELSE 'confirmed' END AS outcome,
       n.open, n.high, n.low, n.close, n.volume, n.source, n.ingested_at
FROM (SELECT symbol, time, count(*) AS retracted_rows FROM bronze_ohlcv WHERE _source = 'FEEDB' GROUP BY ALL) r
JOIN ({SILVER_BARS_SQL}) o ON o.symbol = r.symbol AND o.time IS NOT DISTINCT FROM r.time
LEFT JOIN ({latest_bars_sql("(FROM bronze_ohlcv WHERE _source <> 'FEEDB')")}) n
       ON n.symbol = r.symbol AND n.time IS NOT DISTINCT FROM r.time"""
