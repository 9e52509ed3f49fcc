"""DuckDB reference queries that the tests use to verify the monitoring jobs."""

from tallyhouse.plans.usage.check_sql import BILLABLE_RECORD, USAGE, USAGE_MESSAGES
from tallyhouse.schemas import CRM_TEXT_FIELDS

FILE_AUDIT = """
WITH kinds AS (
    SELECT feed, file_name,
           CASE feed WHEN 'cdr_data' THEN 8 WHEN 'cdr_voice' THEN 6 WHEN 'profiles' THEN 5
                     WHEN 'order_names' THEN 2 END AS needed,
           CASE WHEN line_no = 1 THEN 'header' WHEN starts_with(line, '#') THEN 'comment'
                WHEN len(string_split(line, ',')) < needed THEN 'short' ELSE 'kept' END AS kind
    FROM landing_lines WHERE needed IS NOT NULL
)
SELECT feed, file_name, count(*) AS total_lines, count(*) FILTER (kind = 'header') AS header_lines,
       count(*) FILTER (kind = 'comment') AS comment_lines, count(*) FILTER (kind = 'short') AS short_lines,
       count(*) FILTER (kind = 'kept') AS kept_lines
FROM kinds GROUP BY ALL
"""

BAD_MESSAGES = f"""
SELECT topic, partition_no, msg_offset, if(j IS NULL, 'undecodable', 'bad_field') AS reason, msg_value
FROM {USAGE_MESSAGES} WHERE NOT {BILLABLE_RECORD}
"""

LENGTH_VIOLATIONS = "\nUNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, {limit} AS max_length,
    count({prefix}{name}) AS checked, count(*) FILTER (length({prefix}{name}) > {limit}) AS violations,
    max(length({prefix}{name}))::INT AS longest FROM {table}"""
    for table, prefix, names, limit in (
        ("cdr_voice", "", ("msisdn", "call_type", "dest_nr"), 20),
        ("forex_raw", "", ("pair_name",), 10),
        ("crm_changes", "after.", CRM_TEXT_FIELDS, 100),
    )
    for name in names
)

_FEED = "if(category = 'data', 'cdr_data', 'cdr_voice')"

FEED_GAPS = f"""
WITH times AS (
    SELECT {_FEED} AS feed, event_time AS t FROM {USAGE} WHERE event_time IS NOT NULL
    UNION SELECT 'forex:' || pair_name, tick_ts FROM forex_raw
)
SELECT feed, lag(t) OVER (PARTITION BY feed ORDER BY t) AS gap_start, t AS gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM times QUALIFY gap_end > gap_start + INTERVAL 15 MINUTE
"""

LATENCIES = f"""
WITH hours AS (
    SELECT {_FEED} AS feed, date_trunc('hour', created_at) AS hour_start,
           list_sort(list(epoch_us(created_at) - epoch_us(event_time))) AS delays
    FROM {USAGE} WHERE event_time IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL
)
SELECT feed, hour_start, len(delays) AS records, len([d FOR d IN delays IF d >= 60000000]) AS missed_target,
       delays[ceil(records * 0.5)::BIGINT] AS median_delay_us,
       delays[ceil(records * 0.95)::BIGINT] AS p95_delay_us,
       delays[-1] AS max_delay_us
FROM hours
"""
