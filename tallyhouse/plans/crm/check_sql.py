"""DuckDB reference queries used by the tests to verify the output of the CRM jobs."""

from tallyhouse.plans.usage.check_sql import (
    BILLABLE_USAGE,
    HOURLY_COSTS,
    SUBSCRIBER_TOTALS,
)

CHANGES = "(SELECT DISTINCT source_table, row_key, lsn, op, ts_ms, account_id, after.* FROM crm_changes)"

CURRENT_ROWS = f"""
SELECT * EXCLUDE (op, ts_ms) FROM {CHANGES} WHERE source_table IN ('accounts', 'addresses', 'devices')
QUALIFY lsn = max(lsn) OVER (PARTITION BY source_table, row_key) AND op <> 'd'
"""

_COMMON_CTES = f"""
WITH live AS ({CURRENT_ROWS}),
accounts AS (FROM live WHERE source_table = 'accounts'),
addresses AS (FROM live WHERE source_table = 'addresses'),
devices AS (
    SELECT *, count(*) OVER (PARTITION BY account_id) AS device_count FROM live WHERE source_table = 'devices'
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY lsn DESC, row_key DESC) = 1
),
owners AS (
    SELECT *, count(*) OVER (PARTITION BY phone_number) AS holders FROM accounts
    QUALIFY row_number() OVER (PARTITION BY phone_number ORDER BY lsn DESC, row_key DESC) = 1
)
"""

CUSTOMER_PROFILES = f"""{_COMMON_CTES}
SELECT a.row_key AS account_id, a.owner_name, a.email, a.phone_number,
       h.street_address, h.city, h.state, h.postal_code, h.country,
       coalesce(device_count, 0) AS device_count, d.row_key AS device_id, d.device_name, d.device_type,
       d.device_os
FROM accounts a LEFT JOIN addresses h ON h.row_key = a.row_key LEFT JOIN devices d ON d.account_id = a.row_key
"""

RUNNING_BALANCES = f"""{_COMMON_CTES}
SELECT o.row_key AS account_id, hour_start, o.owner_name, o.email,
       d.row_key AS device_id, d.device_name, d.device_type, d.device_os,
       total_cost_zar AS hour_cost_zar, coalesce(total_cost_wak, 0) AS hour_cost_wak, rate_missing,
       sum(hour_cost_wak) OVER (PARTITION BY o.row_key ORDER BY hour_start) AS running_balance_wak
FROM ({HOURLY_COSTS}) JOIN owners o ON o.phone_number = msisdn LEFT JOIN devices d ON d.account_id = o.row_key
"""

USAGE_BY_OWNER = f"""{_COMMON_CTES}
SELECT msisdn, row_key AS account_id, owner_name, coalesce(holders, 0) AS holders, row_key IS NULL AS unowned,
       data_records, calls, total_bytes, total_seconds
FROM ({SUBSCRIBER_TOTALS}) LEFT JOIN owners ON phone_number = msisdn
"""

STATE_REVENUE = f"""{_COMMON_CTES}
SELECT h.state, event_date, count(DISTINCT msisdn) AS subscribers,
       sum(if(category = 'call', zar, 0)) AS call_revenue_zar,
       sum(if(category = 'data', zar, 0)) AS data_revenue_zar
FROM {BILLABLE_USAGE} LEFT JOIN owners o ON o.phone_number = msisdn LEFT JOIN addresses h ON h.row_key = o.row_key
GROUP BY ALL
"""

USAGE_BY_HOLDER = f"""
WITH records AS MATERIALIZED (SELECT *, row_number() OVER () AS record_no FROM {BILLABLE_USAGE}),
changes AS (FROM {CHANGES} WHERE source_table = 'accounts'),
holders AS (
    SELECT record_no, last(c.row_key ORDER BY c.lsn, c.row_key) AS account_id
    FROM records r JOIN changes c ON c.phone_number = r.msisdn AND epoch_ms(c.ts_ms) <= r.event_time
    WHERE c.op <> 'd' AND NOT EXISTS (
        FROM changes n WHERE n.row_key = c.row_key AND n.lsn > c.lsn AND epoch_ms(n.ts_ms) <= r.event_time
    )
    GROUP BY ALL
)
SELECT msisdn, account_id, event_date, count(*) AS records, sum(zar) AS cost_zar
FROM records LEFT JOIN holders USING (record_no) GROUP BY ALL
"""

ACCOUNT_VERSIONS = f"""
SELECT row_key AS account_id, count(*) FILTER (op <> 'd') OVER w AS version, lsn, owner_name, email,
       phone_number,
       epoch_ms(ts_ms) AS valid_from, epoch_ms(lead(ts_ms) OVER w) AS valid_to, valid_to IS NULL AS is_current
FROM {CHANGES} WHERE source_table = 'accounts' WINDOW w AS (PARTITION BY row_key ORDER BY lsn)
QUALIFY op <> 'd'
"""

_UPSERT_TEMPLATE = f"""
SELECT row_key AS account_id, {{columns}}, modified_ts,
       CASE WHEN op = 'r' THEN 'kept' WHEN bool_or(op = 'r') OVER (PARTITION BY row_key) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM {CHANGES} WHERE source_table = '{{table}}' AND op IN ('r', 'c', 'u')
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY op = 'r', lsn DESC) = 1
"""
UPSERTED_ACCOUNTS = _UPSERT_TEMPLATE.format(
    table="accounts", columns="owner_name, email, phone_number"
)
UPSERTED_ADDRESSES = _UPSERT_TEMPLATE.format(
    table="addresses", columns="street_address, city, state, postal_code, country"
)

UPSERTED_DEVICES = f"""
SELECT row_key AS device_id, first(account_id ORDER BY lsn) AS account_id,
       last(device_name ORDER BY lsn) AS device_name, last(device_type ORDER BY lsn) AS device_type,
       last(device_os ORDER BY lsn) AS device_os, last(modified_ts ORDER BY lsn) AS modified_ts,
       count(*) AS writes
FROM {CHANGES} WHERE source_table = 'devices' AND op <> 'd' GROUP BY ALL
"""
