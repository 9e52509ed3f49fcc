"""DuckDB reference queries that the tests use to verify the usage jobs."""

from tallyhouse.plans.forex.check_sql import HOURLY_RATES

USAGE = """(
SELECT msisdn, tower_id, event_datetime AS event_time, 'data' AS category, data_type AS usage_type,
       coalesce(up_bytes, 0) AS up, coalesce(down_bytes, 0) AS down, up + down AS amount,
       'bytes' AS measure, amount::DOUBLE * 49 / 1e9 AS zar, created_at
FROM cdr_data
UNION ALL BY NAME
SELECT msisdn, tower_id, start_time AS event_time, 'call' AS category, call_type AS usage_type,
       coalesce(call_duration_sec, 0) AS duration, duration AS amount,
       'seconds' AS measure, duration / 60 AS zar, created_at
FROM cdr_voice
)"""

BILLABLE_USAGE = f"""(
SELECT *, event_time::DATE AS event_date, date_trunc('hour', event_time) AS hour_start
FROM {USAGE} WHERE msisdn IS NOT NULL AND event_time IS NOT NULL
)"""

PRICED_USAGE = f"""(
SELECT *, zar / nullif(zar_per_wak, 0) AS wak FROM {BILLABLE_USAGE} LEFT JOIN ({HOURLY_RATES}) USING (hour_start)
)"""

UNIFIED_LOG = f"SELECT msisdn, tower_id, event_time, category, usage_type, amount, measure FROM {USAGE}"

SUBSCRIBER_TOTALS = f"""
SELECT msisdn, count(up) AS data_records, count(duration) AS calls,
       coalesce(sum(up + down), 0)::BIGINT AS total_bytes, coalesce(sum(duration), 0)::BIGINT AS total_seconds
FROM {USAGE} WHERE msisdn IS NOT NULL GROUP BY ALL
"""

DAILY_COSTS = f"""
SELECT msisdn, event_date, category, usage_type, sum(up)::BIGINT AS total_up_bytes,
       sum(down)::BIGINT AS total_down_bytes, sum(duration)::BIGINT AS total_duration_sec,
       sum(zar) AS cost_zar
FROM {BILLABLE_USAGE} GROUP BY ALL
"""

ROUNDED_DAILY_COSTS = f"""
SELECT msisdn, event_date, category, usage_type, sum(round_even(zar, 0))::BIGINT AS total_cost_wak,
       sum(zar) AS exact_cost_wak
FROM {BILLABLE_USAGE} GROUP BY ALL
"""

HOURLY_COSTS = f"""
SELECT msisdn, hour_start, sum(if(category = 'call', zar, 0)) AS call_cost_zar,
       sum(if(category = 'data', zar, 0)) AS data_cost_zar, sum(zar) AS total_cost_zar,
       sum(wak) AS total_cost_wak, sum(wak) IS NULL AS rate_missing
FROM {PRICED_USAGE} GROUP BY ALL
"""

ROLLUP = f"""
SELECT size_min, time_bucket(to_minutes(size_min), event_time) AS bucket_start, msisdn, category, usage_type,
       count(*) AS events, sum(amount)::BIGINT AS total
FROM (SELECT *, unnest([15, 30, 60]) AS size_min FROM {BILLABLE_USAGE}) GROUP BY ALL
"""

STATEMENT_ENTRIES = f"""
SELECT msisdn, category, usage_type, hour_start::VARCHAR AS start_time, sum(amount)::BIGINT AS total, measure
FROM {BILLABLE_USAGE} GROUP BY ALL
"""

LOADED_DAILY_TOTALS = f"""
SELECT msisdn, event_date, count(*) AS records, sum(amount)::BIGINT AS total_bytes,
       count(*) FILTER (created_at::DATE > event_date) AS late_records,
       count(DISTINCT created_at::DATE) AS loads, max(created_at::DATE) AS last_load
FROM {BILLABLE_USAGE} WHERE category = 'data' AND created_at IS NOT NULL GROUP BY ALL
"""

_CALL_COUNTS = """
count(*) AS total_calls, count(*) FILTER (call_type = 'voice') AS voice_calls,
count(*) FILTER (call_type = 'video') AS video_calls,
sum(call_duration_sec)::BIGINT AS total_duration_seconds,
avg(call_duration_sec) AS avg_duration_seconds
"""

DAILY_CALLS = f"""
SELECT msisdn, start_time::DATE AS call_date, {_CALL_COUNTS},
       min(call_duration_sec)::INT AS min_duration_seconds,
       max(call_duration_sec)::INT AS max_duration_seconds
FROM cdr_voice WHERE msisdn IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL
ORDER BY msisdn, call_date DESC
"""

CALL_SUMMARIES = f"""
SELECT msisdn, {_CALL_COUNTS}, count(DISTINCT start_time::DATE) AS active_days,
       min(start_time) AS first_call, max(start_time) AS last_call
FROM cdr_voice WHERE msisdn IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL
"""

_SESSIONS_TEMPLATE = f"""
WITH marked AS (
    SELECT msisdn, tower_id, event_time, row_number() OVER w AS place,
           if(lag(tower_id) OVER w = tower_id AND {{close_enough}}, 0, 1) AS opens
    FROM {BILLABLE_USAGE} WHERE tower_id IS NOT NULL AND category IN ({{categories}})
    WINDOW w AS (PARTITION BY msisdn ORDER BY event_time, tower_id)
)
SELECT msisdn, tower_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS interaction_count
FROM (SELECT *, sum(opens) OVER (PARTITION BY msisdn ORDER BY place) AS session_no FROM marked)
GROUP BY msisdn, tower_id, session_no HAVING count(*) >= 3 ORDER BY session_start DESC
"""
TOWER_SESSIONS = _SESSIONS_TEMPLATE.format(
    categories="'data'",
    close_enough="event_time <= lag(event_time) OVER w + INTERVAL 10 MINUTE",
)
TOWER_RUNS = _SESSIONS_TEMPLATE.format(categories="'data', 'call'", close_enough="true")

HOURLY_TOWER_RUNS = f"""
SELECT msisdn, tower_id, date_trunc('hour', r.session_start) AS hour_start, count(*) AS sessions,
       sum(interaction_count)::BIGINT AS interactions, min(r.session_start) AS session_start,
       max(r.session_end) AS session_end
FROM ({TOWER_RUNS}) r GROUP BY ALL
"""

TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z?"
_INTEGER_CAST = r"TRY_CAST(if(regexp_full_match({0}, '[+-]?\d+'), {0}, NULL) AS BIGINT)"

TYPED_FIELDS = f"""
nullif(msisdn_text, '') AS msisdn,
TRY_CAST(if(regexp_full_match(time_text, '{TIMESTAMP_PATTERN}'), time_text, NULL) AS TIMESTAMP) AS event_time,
{_INTEGER_CAST.format("tower_text")} AS tower_id, nullif(type_text, '') AS usage_type,
{_INTEGER_CAST.format("up_text")} AS up_bytes, {_INTEGER_CAST.format("down_text")} AS down_bytes,
nullif(ip_text, '') AS ip_address, nullif(url_text, '') AS website_url, nullif(dest_text, '') AS dest_nr,
{_INTEGER_CAST.format("duration_text")} AS call_duration_sec
"""

STORABLE_RECORD = """(
msisdn IS NOT NULL AND event_time IS NOT NULL AND (tower_text = '' OR tower_id IS NOT NULL)
AND (up_text = '' OR up_bytes IS NOT NULL) AND (down_text = '' OR down_bytes IS NOT NULL)
AND (duration_text = '' OR call_duration_sec IS NOT NULL)
)"""

BILLABLE_RECORD = """(
msisdn IS NOT NULL AND event_time IS NOT NULL AND usage_type IS NOT NULL
AND (up_bytes IS NOT NULL AND down_bytes IS NOT NULL OR call_duration_sec IS NOT NULL)
)"""

USAGE_MESSAGES = f"""(
WITH quoted AS (
    SELECT *, count(*) AS deliveries, topic = 'cdr_data' AS is_data,
           if(json_valid(msg_value), msg_value, replace(msg_value, '''', '"')) AS body
    FROM topic_messages WHERE topic IN ('cdr_data', 'cdr_voice') GROUP BY ALL
),
objects AS (
    SELECT *, if(json_valid(body) AND regexp_matches(body, '^\\s*[{{]'), body, NULL) AS j FROM quoted
),
fields AS (
    SELECT *, concat(j->>'msisdn') AS msisdn_text, concat(j->>'tower_id') AS tower_text,
           concat(j->>if(is_data, 'data_type', 'call_type')) AS type_text,
           concat(j->>if(is_data, 'event_datetime', 'start_time')) AS time_text,
           if(is_data, concat(j->>'up_bytes'), '') AS up_text,
           if(is_data, concat(j->>'down_bytes'), '') AS down_text,
           if(is_data, concat(j->>'ip_address'), '') AS ip_text,
           if(is_data, concat(j->>'website_url'), '') AS url_text,
           if(is_data, '', concat(j->>'dest_nr')) AS dest_text,
           if(is_data, '', concat(j->>'call_duration_sec')) AS duration_text
    FROM objects
)
SELECT *, {TYPED_FIELDS} FROM fields
)"""
