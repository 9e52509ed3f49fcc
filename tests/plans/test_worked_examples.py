"""Hand-computed results for a small synthetic network with ties, nulls, deletes and a missing exchange rate."""

import json
from datetime import UTC, date
from decimal import Decimal

import pytest

from tallyhouse.plans.crm import billing, current, history, upserts
from tallyhouse.plans.usage import costs, summaries, towers
from tallyhouse.streaming import crm, usage_topics, usage_windows
from tests.build import RawTables, at
from tests.compare import assert_rows_equal

GIGABYTE = 10**9


def make_cdc_event(lsn, table, key, op, account=None, **after):
    commit_ts_ms = int(at(lsn).replace(tzinfo=UTC).timestamp() * 1000)
    return lsn, table, key, account, op, commit_ts_ms, None, after or None


def make_tick(tick_id, minute, pair, price):
    return tick_id, at(minute), pair, Decimal(price), Decimal(price), Decimal(0), None


@pytest.fixture(scope="module")
def network(spark, tmp_path_factory):
    """Accounts 1 and 2 tie for phone number 001. Account 3 is deleted; account 4 is deleted and recreated."""
    tables = RawTables(tmp_path_factory.mktemp("network"))
    cdc_events = [
        make_cdc_event(1, "accounts", 1, "r", owner_name="Ann", phone_number="001"),
        make_cdc_event(1, "accounts", 2, "r", owner_name="Ben", phone_number="001"),
        make_cdc_event(2, "accounts", 3, "c", owner_name="Cat", phone_number="003"),
        make_cdc_event(3, "accounts", 3, "d"),
        make_cdc_event(1, "accounts", 4, "r", owner_name="Dan"),
        make_cdc_event(4, "accounts", 4, "d"),
        make_cdc_event(5, "accounts", 4, "c", email="dan@example.com"),
        make_cdc_event(6, "addresses", 2, "c", state="OH", city="Elm"),
        make_cdc_event(7, "addresses", 2, "u", state="NY"),
        make_cdc_event(
            8, "devices", 1, "c", account=1, device_name="old", device_os="Os"
        ),
        make_cdc_event(9, "devices", 1, "u", account=2, device_name="moved"),
        make_cdc_event(9, "devices", 2, "c", account=2, device_name="tied"),
        make_cdc_event(10, "devices", 3, "c", account=2, device_name="lost"),
        make_cdc_event(11, "devices", 3, "d"),
    ]
    tables.add("crm_changes", cdc_events[::-1] + cdc_events[7:11])
    voice_cdrs = [
        *[("001", 7, "voice", "003", 120, at(10), at(11))] * 2,
        ("001", 7, None, "003", None, at(59), at(59)),
        ("001", 8, "voice", "003", 60, at(60), at(200)),
        ("001", 8, "voice", "003", 180, at(120), None),
        ("003", 7, "voice", "001", 30, None, at(0)),
        (None, 7, "voice", "001", 6, at(15), at(61)),
    ]
    tables.add("cdr_voice", voice_cdrs)
    data_cdrs = [
        ("001", 7, GIGABYTE, None, at(15)),
        ("003", 7, None, 2 * GIGABYTE, at(44)),
    ]
    tables.add(
        "cdr_data", [(*row[:4], "text", None, None, row[4], None) for row in data_cdrs]
    )
    # One WAK costs 2 ZAR in the first hour and 6 in the third. The second hour has no WAKMRV tick.
    zar_quotes = [(2, 0, 3), (1, 0, 1), (3, 60, 5), (4, 120, 3)]
    ticks = [
        make_tick(tick_id, minute, "MRVZAR", price)
        for tick_id, minute, price in zar_quotes
    ]
    return tables.add(
        "forex_raw",
        [*ticks, make_tick(5, 30, "WAKMRV", 1), make_tick(6, 179, "WAKMRV", 2)],
    )


def test_running_balance(spark, network, any_key_size):
    balances = billing.crm_running_balance(spark, network).drop(
        "email", "device_type", "device_os"
    )
    assert_rows_equal(
        balances,
        [
            (2, at(0), "Ben", 2, "tied", 53.0, 26.5, False, 26.5),
            (2, at(60), "Ben", 2, "tied", 1.0, 0.0, True, 26.5),
            (2, at(120), "Ben", 2, "tied", 3.0, 0.5, False, 27.0),
        ],
    )


def test_hourly_costs(spark, network):
    assert_rows_equal(
        costs.hourly_usage_cost_wak(spark, network),
        [
            ("001", at(0), 4.0, 49.0, 53.0, 26.5, False),
            ("001", at(60), 1.0, 0.0, 1.0, None, True),
            ("001", at(120), 3.0, 0.0, 3.0, 0.5, False),
            ("003", at(0), 0.0, 98.0, 98.0, 49.0, False),
        ],
    )


def test_customer_profiles(spark, network):
    profiles = current.crm_customer_profile(spark, network)
    assert_rows_equal(
        profiles.select(
            "account_id", "owner_name", "city", "state", "device_count", "device_id"
        ),
        [
            (1, "Ann", None, None, 0, None),
            (2, "Ben", None, "NY", 2, 2),
            (4, None, None, None, 0, None),
        ],
    )


def test_account_history(spark, network, any_key_size):
    assert_rows_equal(
        history.crm_account_history(spark, network).drop("email", "phone_number"),
        [
            (1, 1, 1, "Ann", at(1), None, True),
            (2, 1, 1, "Ben", at(1), None, True),
            (3, 1, 2, "Cat", at(2), at(3), False),
            (4, 1, 1, "Dan", at(1), at(4), False),
            (4, 2, 5, None, at(5), None, True),
        ],
    )


def test_upserts_ignore_deletes_and_preserve_original_device_account(spark, network):
    accounts = upserts.crm_account_upsert(spark, network).select(
        "account_id", "owner_name", "outcome"
    )
    assert_rows_equal(
        accounts,
        [
            (1, "Ann", "kept"),
            (2, "Ben", "kept"),
            (3, "Cat", "inserted"),
            (4, None, "updated"),
        ],
    )
    addresses = upserts.crm_address_upsert(spark, network).select(
        "account_id", "city", "state", "outcome"
    )
    assert_rows_equal(addresses, [(2, None, "NY", "inserted")])
    devices = upserts.crm_device_upsert(spark, network).drop(
        "device_type", "modified_ts"
    )
    assert_rows_equal(
        devices,
        [(1, 1, "moved", None, 2), (2, 2, "tied", None, 1), (3, 2, "lost", None, 1)],
    )


def test_replicas_apply_deletes(spark, network):
    df = crm.crm_change_replication(spark, network).select(
        "source_table", "row_key", "lsn", "account_id"
    )
    accounts = [("accounts", key, lsn, None) for key, lsn in ((1, 1), (2, 1), (4, 5))]
    assert_rows_equal(
        df,
        [
            *accounts,
            ("addresses", 2, 7, None),
            ("devices", 1, 9, 2),
            ("devices", 2, 9, 2),
        ],
    )


def test_usage_by_owner_and_revenue_by_state(spark, network):
    assert_rows_equal(
        billing.usage_by_owner(spark, network),
        [
            ("001", 2, "Ben", 2, False, 1, 5, GIGABYTE, 480),
            ("003", None, None, 0, True, 1, 1, 2 * GIGABYTE, 30),
        ],
    )
    day = date(2024, 1, 1)
    revenue = billing.state_daily_revenue(spark, network)
    assert_rows_equal(revenue, [("NY", day, 1, 8.0, 49.0), (None, day, 1, 0.0, 98.0)])


def test_rollups(spark, network):
    first_hour_filter = "msisdn = '001' and hour(bucket_start) = 0"
    rollup = summaries.usage_rollup_15_30_60(spark, network).filter(first_hour_filter)
    expected = [(size, at(0), "voice", 2, 240) for size in (15, 30, 60)]
    expected += [
        (size, at(start), None, 1, 0) for size, start in ((15, 45), (30, 30), (60, 0))
    ]
    expected += [
        (size, at(start), "text", 1, GIGABYTE)
        for size, start in ((15, 15), (30, 0), (60, 0))
    ]
    assert_rows_equal(rollup.drop("msisdn", "category"), expected)


def test_hourly_tower_sessions(spark, network, any_key_size):
    assert_rows_equal(
        towers.tower_sessions_hourly(spark, network),
        [("001", 7, at(0), 1, 4, at(10), at(59))],
    )


def test_sliding_tower_load(spark, network):
    loads = {-30: (1, 1), -15: (2, 3), 0: (2, 3), 15: (2, 3), 30: (1, 2)}
    assert_rows_equal(
        usage_windows.stream_sliding_tower_load(spark, network),
        [
            (7, at(start), at(start + 60), count, size_gb * GIGABYTE)
            for start, (count, size_gb) in loads.items()
        ],
    )


def test_early_on_time_and_late_updates(spark, network):
    assert_rows_equal(
        usage_windows.stream_early_results(spark, network),
        [
            (at(0), at(15), 1, "early", 2, 240),
            (at(0), at(60), 2, "on_time", 3, 240),
            (at(0), at(65), 3, "late", 4, 246),
            (at(60), at(205), 1, "late", 1, 60),
        ],
    )


def test_upsert_keeps_latest_message_per_subscriber_and_event_time(spark, tables):
    def make_message(partition, offset, minute, duration_sec):
        body = {
            "msisdn": "001",
            "start_time": "2024-01-01T00:00:00Z",
            "call_duration_sec": duration_sec,
        }
        return "cdr_voice", partition, offset, None, json.dumps(body), at(minute)

    tied = [make_message(0, 9, 2, 20), make_message(1, 2, 2, "")]
    malformed = make_message(1, 3, 3, "long")
    tables.add("topic_messages", [make_message(2, 1, 1, 10), *tied, malformed])
    events = usage_topics.cdr_topics_upsert(spark, tables.path)
    assert_rows_equal(
        events.select("msisdn", "event_time", "call_duration_sec"),
        [("001", at(), None)],
    )
