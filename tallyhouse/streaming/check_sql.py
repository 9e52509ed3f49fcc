"""DuckDB reference queries that the tests use to verify the final output of the streaming jobs."""

from tallyhouse.plans.forex.check_sql import HOURLY_RATES
from tallyhouse.plans.prepared.check_sql import CONTROL_TOTALS
from tallyhouse.plans.usage.check_sql import (
    BILLABLE_RECORD,
    BILLABLE_USAGE,
    PRICED_USAGE,
    STORABLE_RECORD,
    TIMESTAMP_PATTERN,
    USAGE,
    USAGE_MESSAGES,
)

USAGE_EVENTS = f"""
SELECT topic, msisdn, event_time, tower_id, usage_type, up_bytes, down_bytes, ip_address, website_url,
       dest_nr, call_duration_sec
FROM {USAGE_MESSAGES} WHERE {STORABLE_RECORD}
QUALIFY row_number() OVER (
    PARTITION BY topic, msisdn, event_time ORDER BY broker_ts DESC, partition_no DESC, msg_offset DESC
) = 1
"""

DAILY_DATA_SUMMARY = f"""
SELECT msisdn, event_time::DATE AS event_date, usage_type AS data_type,
       sum(up_bytes)::BIGINT AS total_up_bytes,
       sum(down_bytes)::BIGINT AS total_down_bytes,
       (sum(up_bytes) + sum(down_bytes)) * 49e-9 AS total_cost_wak
FROM {USAGE_MESSAGES} WHERE is_data AND {BILLABLE_RECORD} GROUP BY ALL
"""

DAILY_VOICE_SUMMARY = f"""
SELECT msisdn, event_time::DATE AS event_date, usage_type AS call_type,
       sum(call_duration_sec)::BIGINT AS total_duration_sec, sum(call_duration_sec) / 60 AS total_cost_wak
FROM {USAGE_MESSAGES} WHERE NOT is_data AND {BILLABLE_RECORD} GROUP BY ALL
"""

CONSUMER_METRICS = f"""
SELECT topic, sum(deliveries)::BIGINT AS deliveries, count(*) AS messages,
       count(*) FILTER (good) AS processed,
       count(*) FILTER (NOT good) AS skipped, max(event_time) FILTER (good) AS last_event_time,
       max(broker_ts) FILTER (good) AS last_broker_ts
FROM (SELECT *, {BILLABLE_RECORD} AS good FROM {USAGE_MESSAGES}) GROUP BY ALL
"""

INGESTED_TICKS = f"""
WITH bodies AS (
    SELECT DISTINCT partition_no, msg_offset, if(json_valid(msg_value), msg_value, NULL) AS j
    FROM topic_messages WHERE topic = 'tick-data'
),
ticks AS (
    SELECT partition_no, msg_offset,
           TRY_CAST(if(regexp_full_match(j->>'timestamp', '{TIMESTAMP_PATTERN}'), j->>'timestamp', NULL) AS TIMESTAMP)
               AS tick_ts,
           j->>'pair_name' AS pair_name, TRY_CAST(j->>'bid_price' AS DECIMAL(10,4)) AS bid_price,
           TRY_CAST(j->>'ask_price' AS DECIMAL(10,4)) AS ask_price,
           TRY_CAST(j->>'spread' AS DECIMAL(10,4)) AS spread
    FROM bodies
)
FROM ticks WHERE COLUMNS(*) IS NOT NULL AND length(pair_name) <= 10
"""

TICK_MESSAGES = """
SELECT tick_id, to_json(pair_name || strftime(tick_ts, '-%Y-%m-%d %H:%M'))::VARCHAR AS msg_key,
       concat('{"timestamp":"',
              strftime(tick_ts, '%Y-%m-%d %H:%M:%S.%f'), '","pair_name":', to_json(pair_name),
              ',"bid_price":', bid_price, ',"ask_price":', ask_price, ',"spread":', spread, '}') AS msg_value
FROM forex_raw
"""

FLAT_CHANGES = """
SELECT DISTINCT 'crm.crm_system.' || source_table AS topic, row_key, lsn, op, epoch_ms(ts_ms) AS changed_at,
       account_id, image.*
FROM (SELECT *, coalesce(after, before) AS image FROM crm_changes)
WHERE source_table IN ('accounts', 'addresses', 'devices')
"""

PROFILE_WINDOWS = r"""
SELECT date_trunc('minute', landed_at) AS window_start,
       regexp_replace(string_split(line, ',')[2], '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS gender,
       count(*) AS profiles
FROM landing_lines WHERE feed = 'profiles' AND NOT starts_with(line, 'User,') AND contains(line, ',')
GROUP BY ALL
"""

TOWER_LOAD = f"""
SELECT tower_id, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS records,
       sum(amount)::BIGINT AS total_bytes
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start
    FROM {USAGE} WHERE category = 'data' AND tower_id IS NOT NULL AND event_time IS NOT NULL
)
GROUP BY ALL
"""

ACTIVITY_SESSIONS = f"""
WITH marked AS (
    SELECT *, if(event_time <= lag(event_time) OVER w + INTERVAL 10 MINUTE, 0, 1) AS opens
    FROM {BILLABLE_USAGE} WHERE category = 'data' WINDOW w AS (PARTITION BY msisdn ORDER BY event_time)
)
SELECT msisdn, min(event_time) AS session_start, max(event_time) AS last_event, count(*) AS records,
       sum(amount)::BIGINT AS total_bytes
FROM (SELECT *, sum(opens) OVER (PARTITION BY msisdn ORDER BY event_time) AS session_no FROM marked)
GROUP BY msisdn, session_no
"""

ON_TIME_USAGE = f"""
SELECT window_start, usage_type AS data_type, count(*) FILTER (NOT late) AS records,
       sum(if(late, 0, amount))::BIGINT AS total_bytes, count(*) FILTER (late) AS late_records
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start,
           created_at > window_start + INTERVAL 25 MINUTE AS late
    FROM {USAGE} WHERE category = 'data'
)
WHERE late IS NOT NULL GROUP BY ALL
"""

CALL_UPDATES = """
WITH slots AS (
    SELECT date_trunc('hour', start_time) AS hour_start,
           time_bucket(INTERVAL 5 MINUTE, created_at) + INTERVAL 5 MINUTE AS emitted_at,
           count(*) AS n, sum(coalesce(call_duration_sec, 0)) AS duration
    FROM cdr_voice WHERE start_time IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
)
SELECT hour_start, emitted_at, row_number() OVER w AS update_no,
       ['early', 'on_time', 'late'][2 + sign(date_diff('minute', hour_start, emitted_at) - 60)] AS timing,
       (sum(n) OVER w)::BIGINT AS calls, (sum(duration) OVER w)::BIGINT AS total_seconds
FROM slots WINDOW w AS (PARTITION BY hour_start ORDER BY emitted_at)
"""

DISTINCT_CALLS = """
SELECT DISTINCT msisdn, start_time, tower_id, call_type, dest_nr, call_duration_sec::INT AS call_duration_sec
FROM cdr_voice WHERE msisdn IS NOT NULL AND start_time IS NOT NULL
"""

DAILY_WAK_COSTS = f"""
SELECT msisdn, event_date, category, usage_type, sum(zar) AS cost_zar, coalesce(sum(wak), 0) AS cost_wak,
       count(*) - count(wak) AS unpriced_records
FROM {PRICED_USAGE} GROUP BY ALL
"""

LIVE_PRICES = f"""
WITH forex_raw AS ({INGESTED_TICKS}),
records AS (
    SELECT *, date_trunc('hour', event_time) AS hour_start,
           if(is_data, (up_bytes::DOUBLE + down_bytes) * 49e-9, call_duration_sec / 60) AS zar
    FROM {USAGE_MESSAGES} WHERE {BILLABLE_RECORD}
)
SELECT msisdn, event_time::DATE AS event_date, if(is_data, 'data', 'call') AS category, usage_type,
       sum(up_bytes)::BIGINT AS total_up_bytes, sum(down_bytes)::BIGINT AS total_down_bytes,
       sum(call_duration_sec)::BIGINT AS total_duration_sec,
       coalesce(sum(zar / nullif(zar_per_wak, 0)), 0) AS cost_wak,
       count(*) - count(nullif(zar_per_wak, 0)) AS unpriced_records
FROM records LEFT JOIN ({HOURLY_RATES}) USING (hour_start) GROUP BY ALL
"""

CONTROL_TOTALS_FROM_TOPICS = f"""
WITH events AS (SELECT *, NULL::TIMESTAMP AS created_at FROM ({USAGE_EVENTS})),
cdr_data AS (
    SELECT * RENAME (event_time AS event_datetime, usage_type AS data_type)
    FROM events WHERE topic = 'cdr_data'
),
cdr_voice AS (
    SELECT * RENAME (event_time AS start_time, usage_type AS call_type) FROM events WHERE topic = 'cdr_voice'
),
forex_raw AS (
    SELECT *, row_number() OVER (ORDER BY partition_no, msg_offset) AS tick_id, NULL AS ingested_at
    FROM ({INGESTED_TICKS})
)
{CONTROL_TOTALS}
"""
