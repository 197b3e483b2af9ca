"""What the exact audit reports return, stated independently in DuckDB's SQL. The tests compare the two."""

from candlelake.plans.equivalent_sql import (
    FETCH_REQUESTS_SQL,
    LATEST_BAR_FIRST,
    LATEST_NAME_FIRST,
    SILVER_BARS_SQL,
    WHITE_SPACE,
    latest_bars_sql,
)

MANIFESTS = """
bodies AS (
    SELECT file_path, if(json_valid(json_text), json_text, NULL) AS body FROM manifest_files
), documents AS (
    SELECT file_path, body ->> '$.dataset' AS dataset, body ->> '$.batch_id' AS batch_id,
           body ->> '$.created_at' AS created_at, body ->> '$.params.start' AS range_start,
           body ->> '$.params.end' AS range_end, body ->> '$.params.interval' AS bar_interval,
           body ->> '$.params.source' AS source, try_cast(body ->> '$.params.sleep_seconds' AS DOUBLE) AS sleep_seconds,
           body -> '$.items[*]' AS entries
    FROM bodies
    WHERE (body ->> '$.batch_id') IS NOT NULL
), items AS (
    SELECT * EXCLUDE (entries, item), item ->> '$.symbol' AS symbol, item ->> '$.status' AS status,
           try_cast(item ->> '$.rows' AS BIGINT) AS row_count, item ->> '$.error' AS error_text
    FROM (SELECT *, generate_subscripts(entries, 1)::INT AS item_pos, unnest(entries) AS item FROM documents)
)"""

MANIFEST_ITEMS_SQL = f"""
WITH {MANIFESTS}
SELECT file_path, item_pos, * EXCLUDE (file_path, item_pos) FROM items
UNION ALL BY NAME
SELECT file_path, 0 AS item_pos, 'unreadable' AS status FROM manifest_files ANTI JOIN documents USING (file_path)"""

ROW_COUNT_RECONCILIATION_SQL = f"""
WITH {MANIFESTS}, claims AS (
    SELECT batch_id, symbol, sum(coalesce(row_count, 0))::BIGINT AS claimed_rows
    FROM items WHERE dataset = 'ohlcv' AND status = 'ok' GROUP BY ALL
), held AS (
    SELECT _batch_id AS batch_id, symbol, count(*) AS n FROM bronze_ohlcv GROUP BY ALL
)
SELECT batch_id, symbol, claimed_rows, coalesce(n, 0) AS found_rows,
       CASE WHEN claimed_rows IS NULL THEN 'unclaimed' WHEN claimed_rows = found_rows THEN 'match'
            WHEN found_rows = 0 THEN 'gone' ELSE 'differs' END AS verdict
FROM claims FULL JOIN held USING (batch_id, symbol)"""

DAILY_HEALTH_SQL = f"""
WITH {MANIFESTS}
SELECT left(d.created_at, 10) AS load_date, d.dataset, d.source, count(DISTINCT file_path) AS batch_count,
       count(DISTINCT file_path) FILTER (status = 'error') AS failed_batches,
       count(*) FILTER (status = 'ok') AS ok_items, count(*) FILTER (status = 'skipped') AS skipped_items,
       count(*) FILTER (status = 'error') AS error_items, coalesce(sum(row_count), 0)::BIGINT AS rows_written,
       error_items / nullif(ok_items + error_items, 0) AS error_rate
FROM documents d LEFT JOIN items USING (file_path)
GROUP BY 1, 2, 3"""

RATE_LIMIT_STOPS_SQL = f"""
WITH {MANIFESTS}, batches AS (
    SELECT d.source, d.sleep_seconds, count(*) FILTER (status IN ('ok', 'error')) AS calls,
           count(*) FILTER (status = 'error' AND error_text ILIKE '%rate limit%') > 0 AS stopped
    FROM documents d LEFT JOIN items USING (file_path)
    WHERE d.dataset = 'ohlcv'
    GROUP BY file_path, d.source, d.sleep_seconds
)
SELECT source, sleep_seconds, count(*) AS batch_count, sum(calls)::BIGINT AS call_count,
       count(*) FILTER (stopped) AS stopped_batches, min(calls) FILTER (stopped) AS earliest_stop,
       stopped_batches / nullif(call_count, 0) AS stops_per_call
FROM batches
GROUP BY source, sleep_seconds"""

QUEUE_HAZARDS_SQL = f"""
WITH held AS (
    SELECT ingest_date, symbol, count(*) AS n, min(time)::DATE AS held_from, max(time)::DATE AS held_to
    FROM bronze_ohlcv GROUP BY ALL
), marked AS (
    SELECT *, n IS NOT NULL AND NOT force_reload AS skipped,
           EXISTS (
               FROM generate_series(start_date, end_date, INTERVAL 1 DAY) days(day)
               WHERE isodow(day) <= 5 AND (day BETWEEN held_from AND held_to) IS NOT TRUE) AS asks_for_more
    FROM ({FETCH_REQUESTS_SQL}) JOIN ingest_runs USING (run_id) LEFT JOIN held USING (ingest_date, symbol)
), owners AS (
    SELECT ingest_date, symbol, last(run_id ORDER BY started_at, run_id) AS last_run_id
    FROM marked WHERE NOT skipped GROUP BY ALL
)
SELECT run_id, symbol,
       CASE WHEN end_date < start_date THEN 'reversed_range'
            WHEN skipped THEN if(asks_for_more, 'skipped_backfill', NULL)
            WHEN run_id <> last_run_id THEN 'overwritten'
            WHEN held_from < start_date OR held_to > end_date THEN 'drops_bars' END AS hazard,
       start_date, end_date, held_from, held_to, last_run_id
FROM marked LEFT JOIN owners USING (ingest_date, symbol)
WHERE hazard IS NOT NULL"""

OBSERVED_INTERVALS_SQL = """
WITH days AS (
    SELECT symbol, time::DATE AS day,
           CASE WHEN bool_and(time = date_trunc('day', time)) THEN '1D'
                WHEN bool_or(time <> date_trunc('minute', time)) THEN 'irregular'
                WHEN bool_and(minute(time) = 0) THEN '1H' WHEN bool_and(minute(time) % 30 = 0) THEN '30m'
                WHEN bool_and(minute(time) % 15 = 0) THEN '15m' WHEN bool_and(minute(time) % 5 = 0) THEN '5m'
                ELSE '1m' END AS bar_interval,
           bool_or(time = date_trunc('day', time)) AS has_daily_bar
    FROM bronze_ohlcv WHERE time IS NOT NULL GROUP BY symbol, day
)
SELECT symbol, bar_interval, count(*) AS day_count,
       count(*) FILTER (has_daily_bar AND bar_interval <> '1D') AS mixed_days,
       min(day) AS first_date, max(day) AS last_date
FROM days
GROUP BY symbol, bar_interval"""

FAILURE_STREAKS_SQL = f"""
WITH {MANIFESTS}, attempts AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY created_at NULLS FIRST, file_path, item_pos) AS turn
    FROM items WHERE dataset = 'ohlcv' AND status IN ('ok', 'error')
), marked AS (
    SELECT *, coalesce(max(turn) FILTER (status = 'ok') OVER (PARTITION BY symbol), 0) AS last_ok FROM attempts
)
SELECT symbol, max(turn - last_ok) AS failure_streak, max(created_at) FILTER (turn = last_ok + 1) AS failing_since,
       last(error_text ORDER BY turn) AS last_error, max(created_at) FILTER (turn = last_ok) AS last_ok_at
FROM marked
GROUP BY symbol
HAVING failure_streak > 0"""

TRUNCATED_LOADS_SQL = f"""
WITH {MANIFESTS}
SELECT file_path, item_pos, symbol, range_start, range_end, count(DISTINCT time) AS available_bars
FROM items JOIN feed_bars USING (symbol, bar_interval)
WHERE dataset = 'ohlcv' AND status = 'ok' AND row_count = 100
  AND strftime(time, '%Y-%m-%d') BETWEEN range_start AND range_end
GROUP BY ALL
HAVING available_bars > 100"""

SILVER_AS_OF_SQL = f"""
SELECT p.* EXCLUDE source,
       (p.open, p.high, p.low, p.close, p.volume) IS DISTINCT FROM (n.open, n.high, n.low, n.close, n.volume)
       AS restated_since
FROM ({latest_bars_sql("(FROM bronze_ohlcv WHERE _ingested_at < '2025-06-17')")}) p
JOIN ({SILVER_BARS_SQL}) n ON p.symbol = n.symbol AND p.time IS NOT DISTINCT FROM n.time"""

_BAR_VERSIONS = f"""
sightings AS (
    SELECT *, row_number() OVER bar = 1 AS is_first,
           lag(close) OVER bar AS old_close, lag(volume) OVER bar AS old_volume,
           concat_ws(',', if(open IS DISTINCT FROM lag(open) OVER bar, 'open', NULL),
                          if(high IS DISTINCT FROM lag(high) OVER bar, 'high', NULL),
                          if(low IS DISTINCT FROM lag(low) OVER bar, 'low', NULL),
                          if(close IS DISTINCT FROM old_close, 'close', NULL),
                          if(volume IS DISTINCT FROM old_volume, 'volume', NULL)) AS changed_columns
    FROM (
        FROM bronze_ohlcv WHERE time IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY symbol, time, _ingested_at ORDER BY {LATEST_BAR_FIRST}) = 1
    )
    WINDOW bar AS (PARTITION BY symbol, time ORDER BY _ingested_at)
)"""

BAR_REVISIONS_SQL = f"""
WITH {_BAR_VERSIONS}
SELECT symbol, time, row_number() OVER (PARTITION BY symbol, time ORDER BY _ingested_at)::INT AS revision,
       _ingested_at AS ingested_at, changed_columns, old_close, close, old_volume, volume
FROM sightings
WHERE NOT is_first AND changed_columns <> ''"""

RELOAD_YIELD_SQL = f"""
WITH {_BAR_VERSIONS}
SELECT (try_strptime(left(_ingested_at, 10), '%Y-%m-%d')::DATE - time::DATE)::INT AS age_days,
       count(*) FILTER (is_first) AS new_bars,
       count(*) FILTER (NOT is_first AND changed_columns <> '') AS restated_bars,
       count(*) FILTER (NOT is_first AND changed_columns = '') AS unchanged_bars
FROM sightings
GROUP BY age_days"""

SOURCE_DISAGREEMENT_SQL = f"""
WITH latest AS (
    FROM bronze_ohlcv WHERE time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, time, _source ORDER BY {LATEST_BAR_FIRST}) = 1
)
SELECT symbol, a._source AS source_a, b._source AS source_b, count(*) AS shared_bars,
       count(*) FILTER (a.close IS DISTINCT FROM b.close) AS close_differs,
       count(*) FILTER (a.volume IS DISTINCT FROM b.volume) AS volume_differs,
       max(abs(a.close - b.close)) FILTER (isfinite(a.close) AND isfinite(b.close)) AS max_close_gap
FROM latest a JOIN latest b USING (symbol, time)
WHERE a._source < b._source
GROUP BY ALL"""

_FEED_COMPARISON = f"""
WITH provider AS (
    FROM feed_bars WHERE bar_interval = '1D'
    QUALIFY row_number() OVER (
        PARTITION BY symbol, time ORDER BY open DESC, high DESC, low DESC, close DESC, volume DESC) = 1
), compared AS (
    SELECT symbol, time,
           CASE WHEN s.symbol IS NULL THEN 'not_loaded' WHEN p.symbol IS NULL THEN 'withdrawn'
                WHEN (s.open, s.high, s.low, s.close, s.volume)
                     IS DISTINCT FROM (p.open, p.high, p.low, p.close, p.volume)
                THEN 'changed' END AS drift,
           s.close AS silver_close, p.close AS feed_close, s.volume AS silver_volume, p.volume AS feed_volume
    FROM ({SILVER_BARS_SQL}) s FULL JOIN provider p USING (symbol, time)
)
FROM compared WHERE time = date_trunc('day', time) AND time >= '2024-01-01'"""

FEED_DRIFT_SQL = f"FROM ({_FEED_COMPARISON}) WHERE drift IS NOT NULL"

ADJUSTED_HISTORIES_SQL = f"""
WITH ratios AS (
    SELECT symbol, time, feed_close / silver_close AS ratio, 0.005 + 0.01 / feed_close AS slack,
           min(time) OVER (PARTITION BY symbol) AS history_start
    FROM ({_FEED_COMPARISON})
    WHERE feed_close > 0 AND isfinite(feed_close) AND silver_close > 0 AND isfinite(silver_close)
), run_starts AS (
    SELECT symbol, time AS run_start FROM ratios
    QUALIFY coalesce(abs(ratio / lag(ratio) OVER (PARTITION BY symbol ORDER BY time) - 1) > slack, true)
), lasting AS (
    SELECT r.symbol, time, ratio, slack
    FROM ratios r ASOF JOIN run_starts s ON r.symbol = s.symbol AND time >= run_start
    QUALIFY count(*) OVER (PARTITION BY r.symbol, run_start) >= if(run_start = history_start, 2, 5)
), stretch_starts AS (
    SELECT symbol, time AS stretch_start FROM lasting
    QUALIFY coalesce(abs(ratio / lag(ratio) OVER (PARTITION BY symbol ORDER BY time) - 1) > slack, true)
)
SELECT l.symbol, count(*) AS bar_count, stretch_start::DATE AS first_date, max(time)::DATE AS last_date,
       median(ratio) AS factor
FROM lasting l ASOF JOIN stretch_starts s ON l.symbol = s.symbol AND time >= stretch_start
GROUP BY l.symbol, stretch_start
HAVING abs(factor - 1) > 0.005"""

MISSED_LOADS_SQL = """
WITH due AS (
    SELECT DISTINCT day::DATE AS run_date, symbol
    FROM generate_series(DATE '2025-06-09', DATE '2025-06-30', INTERVAL 1 DAY) days(day), basket_members
    WHERE isodow(day) <= 5
), loads AS (
    SELECT DISTINCT symbol, try_strptime(ingest_date, '%Y-%m-%d')::DATE AS loaded_on FROM bronze_ohlcv
)
SELECT run_date, due.symbol, min(loaded_on) AS made_up_on
FROM due LEFT JOIN loads ON loads.symbol = due.symbol AND loaded_on BETWEEN run_date AND run_date + 5
GROUP BY ALL
HAVING made_up_on IS DISTINCT FROM run_date"""

SESSION_GAPS_SQL = """
WITH days AS (
    SELECT DISTINCT symbol, time::DATE AS day FROM bronze_ohlcv WHERE time IS NOT NULL
), sessions AS (
    SELECT day, row_number() OVER (ORDER BY day) AS number FROM days GROUP BY day
), missed AS (
    SELECT symbol, day, number - row_number() OVER (PARTITION BY symbol ORDER BY day) AS gap
    FROM (SELECT symbol, min(day) AS first_day, max(day) AS last_day FROM days GROUP BY symbol)
    JOIN sessions ON day BETWEEN first_day AND last_day
    ANTI JOIN days USING (symbol, day)
)
SELECT symbol, min(day) AS gap_start, max(day) AS gap_end, count(*) AS session_count FROM missed GROUP BY symbol, gap"""

REPAIR_QUEUE_SQL = f"""
WITH {MANIFESTS}, intervals AS (
    SELECT symbol, last(bar_interval ORDER BY created_at NULLS FIRST, file_path) AS known
    FROM items WHERE dataset = 'ohlcv' AND status = 'ok' AND row_count > 0 GROUP BY symbol
), needs (symbol, since, reason) AS (
    SELECT symbol, first_date, 'adjusted' FROM ({ADJUSTED_HISTORIES_SQL})
    UNION ALL
    SELECT symbol, try_strptime(left(failing_since, 10), '%Y-%m-%d')::DATE - 5, 'failing' FROM ({FAILURE_STREAKS_SQL})
    UNION ALL
    SELECT symbol, gap_start, 'gap' FROM ({SESSION_GAPS_SQL})
    UNION ALL
    SELECT symbol, run_date, 'missed' FROM ({MISSED_LOADS_SQL}) WHERE made_up_on IS NULL
    UNION ALL
    SELECT symbol, try_strptime(range_start, '%Y-%m-%d')::DATE, 'truncated' FROM ({TRUNCATED_LOADS_SQL})
), doubts AS (
    SELECT symbol, coalesce(known, '1D') AS bar_interval,
           count(since) < count(*) AS undated, min(since) AS doubted_from,
           string_agg(DISTINCT reason, ',' ORDER BY reason) AS reasons
    FROM needs LEFT JOIN intervals USING (symbol)
    WHERE symbol = upper(symbol) AND NOT regexp_matches(symbol, '^$|,|^{WHITE_SPACE}|{WHITE_SPACE}$')
    GROUP BY symbol, known
), outstanding AS (
    SELECT symbol, time, open, high, low, close, volume FROM feed_bars JOIN doubts USING (symbol, bar_interval)
    WHERE (undated OR time >= doubted_from) AND time < '2025-07-01'
    QUALIFY row_number() OVER (
        PARTITION BY symbol, time ORDER BY open DESC, high DESC, low DESC, close DESC, volume DESC) = 1
    EXCEPT
    SELECT symbol, time, open, high, low, close, volume FROM ({SILVER_BARS_SQL})
)
SELECT row_number() OVER (ORDER BY symbol) AS run_id, TIMESTAMPTZ '2025-06-30 08:30:00+00' AS started_at,
       symbol AS symbols, least(first_day, DATE '2025-06-25') AS start_date, DATE '2025-06-30' AS end_date,
       bar_interval, 0 AS symbol_limit, true AS force_reload, 'FEEDA' AS source, 3::DOUBLE AS sleep_seconds, reasons
FROM doubts LEFT JOIN (SELECT symbol, min(time)::DATE AS first_day FROM outstanding GROUP BY symbol) USING (symbol)
WHERE undated OR first_day IS NOT NULL"""

SYMBOL_COVERAGE_SQL = """
WITH loaded AS (
    SELECT symbol, count(DISTINCT time) AS bars, max(time)::DATE AS last_date FROM bronze_ohlcv GROUP BY symbol
), listed AS (
    SELECT symbol, bool_or(ingest_date = (SELECT max(ingest_date) FROM bronze_symbols)) AS is_listed
    FROM bronze_symbols WHERE symbol IS NOT NULL GROUP BY symbol
)
SELECT symbol, CASE WHEN is_listed THEN 'listed' WHEN NOT is_listed THEN 'delisted' ELSE 'unknown' END AS listing_state,
       coalesce(bars, 0) AS bar_count, last_date, (max(last_date) OVER () - last_date)::INT AS days_behind,
       CASE WHEN bar_count = 0 THEN 'never_loaded' WHEN days_behind > 5 THEN 'stale' ELSE 'fresh' END AS freshness
FROM loaded FULL JOIN listed USING (symbol)"""

_NAMES = f"""
names AS (
    SELECT symbol, ingest_date, organ_name FROM bronze_symbols WHERE symbol IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, ingest_date ORDER BY {LATEST_NAME_FIRST}) = 1
)"""

NAME_HISTORY_SQL = f"""
WITH {_NAMES}, versions AS (
    SELECT symbol, organ_name, min(ingest_date) AS valid_from, max(ingest_date) AS last_seen
    FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ingest_date)
                - row_number() OVER (PARTITION BY symbol, organ_name ORDER BY ingest_date) AS stretch
        FROM names
    )
    GROUP BY symbol, organ_name, stretch
)
SELECT symbol, row_number() OVER history::INT AS version_no, organ_name, valid_from,
       lead(valid_from) OVER history AS valid_to, last_seen
FROM versions
WINDOW history AS (PARTITION BY symbol ORDER BY valid_from)"""

LISTING_CHANGES_SQL = f"""
WITH {_NAMES}, steps AS (
    SELECT ingest_date AS today, lag(ingest_date) OVER (ORDER BY ingest_date) AS before
    FROM (SELECT DISTINCT ingest_date FROM names)
    QUALIFY before IS NOT NULL
), earlier AS (
    SELECT today, symbol, organ_name FROM steps JOIN names ON ingest_date = before
), later AS (
    SELECT today, symbol, organ_name FROM steps JOIN names ON ingest_date = today
)
SELECT today AS ingest_date, symbol,
       CASE WHEN earlier.symbol IS NULL THEN 'listed' WHEN later.symbol IS NULL THEN 'delisted' ELSE 'renamed' END
       AS change_type,
       earlier.organ_name AS old_name, later.organ_name AS new_name
FROM earlier FULL JOIN later USING (today, symbol)
WHERE change_type <> 'renamed' OR old_name IS DISTINCT FROM new_name"""

BARS_WITH_NAME_SQL = f"""
WITH {_NAMES}, dated AS (
    SELECT symbol, time, close,
           coalesce(max(ingest_date) FILTER (ingest_date <= strftime(time, '%Y-%m-%d')), min(ingest_date)) AS name_date
    FROM ({SILVER_BARS_SQL}) LEFT JOIN names USING (symbol)
    WHERE time IS NOT NULL
    GROUP BY symbol, time, close
)
SELECT dated.*, organ_name FROM dated LEFT JOIN names ON names.symbol = dated.symbol AND ingest_date = name_date"""

ISSUER_GROUPS_SQL = f"""
WITH RECURSIVE named AS (
    SELECT DISTINCT symbol,
           nullif(trim(regexp_replace(lower(nfc_normalize(organ_name)), '{WHITE_SPACE}+', ' ', 'g')), '') AS name
    FROM bronze_symbols WHERE symbol IS NOT NULL
), links AS (
    SELECT DISTINCT a.symbol AS one, b.symbol AS other FROM named a JOIN named b USING (name)
), reach AS (
    SELECT symbol, symbol AS reached FROM named
    UNION
    SELECT symbol, other FROM reach JOIN links ON one = reached
)
SELECT symbol, min(reached) AS issuer, count(*) AS group_size FROM reach GROUP BY symbol"""
