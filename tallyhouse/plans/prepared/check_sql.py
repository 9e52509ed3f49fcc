"""DuckDB reference queries that the tests use to verify the prepared layer refresh."""

from tallyhouse.plans.crm.check_sql import RUNNING_BALANCES
from tallyhouse.plans.forex.check_sql import BARS, INDICATORS
from tallyhouse.plans.usage.check_sql import ROLLUP, TOWER_SESSIONS

LAYER_SUMMARIES = "\nUNION ALL ".join(
    f"""SELECT '{layer}' AS layer, count(*) AS row_count, count(DISTINCT {subject}) AS subjects,
    min({time}) AS first_time, max({time}) AS last_time FROM ({query})"""
    for layer, subject, time, query in (
        ("cdr_data_1", "msisdn", "bucket_start", ROLLUP),
        ("cdr_data_2", "msisdn", "session_start", TOWER_SESSIONS),
        ("crm_data_1", "account_id", "hour_start", RUNNING_BALANCES),
        ("forex_data_1", "pair_name", "bar_time", BARS),
    )
)

_BAR_MEASURES = "open_price::DOUBLE + high_price + low_price + close_price + ema_8 + ema_21 + atr_8 + atr_21"
CONTROL_TOTALS = "\nUNION ALL ".join(
    f"""SELECT '{layer}' AS layer, {subject}::VARCHAR AS subject, {time}::DATE AS layer_date,
    count(*) AS row_count, min({time}) AS first_time, max({time}) AS last_time,
    sum({measure})::DOUBLE AS control_total FROM ({query}) GROUP BY ALL"""
    for layer, subject, time, measure, query in (
        ("cdr_data_1", "msisdn", "bucket_start", "total", ROLLUP),
        ("cdr_data_2", "msisdn", "session_start", "interaction_count", TOWER_SESSIONS),
        (
            "crm_data_1",
            "account_id",
            "hour_start",
            "running_balance_wak",
            RUNNING_BALANCES,
        ),
        ("forex_data_1", "pair_name", "bar_time", _BAR_MEASURES, INDICATORS),
    )
)
