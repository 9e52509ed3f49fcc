"""Tests for how each stream handles late-arriving records."""

import random
from datetime import timedelta
from decimal import Decimal
from functools import partial

import pytest

from tallyhouse.streaming import usage_billing, usage_sessions, usage_windows
from tallyhouse.streaming.runner import Pace
from tests.build import at, list_data_files, create_df, make_dirty_rows
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.operators.test_sessions import MAX_GAP, expected_stays, generate_visits

ONE_FILE_PER_BATCH = Pace(batch_size=1)


def calls(*minutes):
    return [
        {"call_type": "voice", "start_time": at(minute), "created_at": at(minute)}
        for minute in minutes
    ]


def make_data_cdrs(*minutes, tower=1):
    return [
        {"msisdn": "001", "tower_id": tower, "event_datetime": at(minute, day=2)}
        for minute in minutes
    ]


def test_closed_window_is_emitted_once_and_late_calls_are_dropped(
    spark, tables, out, events, crash
):
    run = partial(usage_windows.stream_closed_windows, spark, tables.path, out)
    tables.add("cdr_voice", calls(1, 14, 24))
    assert run().isEmpty()
    tables.add("cdr_voice", calls(2, 26))
    assert_rows_equal(run(), [(at(0), "voice", 3)])
    tables.add("cdr_voice", calls(3, 4, 16, 41))
    crash(run)
    assert_rows_equal(run(), [(at(0), "voice", 3), (at(15), "voice", 3)])
    assert [event["dropped"] for event in events("late_calls_dropped")] == [0, 0, 2]


@pytest.mark.parametrize(
    "pace", [Pace(), ONE_FILE_PER_BATCH], ids=["one batch", "file by file"]
)
def test_out_of_order_backlog_drops_no_calls(spark, sample, tables, pace):
    records = sorted(
        make_dirty_rows(sample, "cdr_voice"),
        key=lambda call: call["created_at"] or at(),
    )[::-1]
    for start in range(0, len(records), 250):
        tables.add("cdr_voice", records[start : start + 250])
    closed_windows_sql = """
    WITH calls AS (FROM cdr_voice WHERE start_time IS NOT NULL AND created_at IS NOT NULL)
    SELECT time_bucket(INTERVAL 15 MINUTE, start_time) AS window_start, call_type, count(*) AS calls
    FROM calls WHERE window_start + INTERVAL 25 MINUTE <= (SELECT max(start_time) FROM calls) GROUP BY ALL
    """
    windows = usage_windows.stream_closed_windows(spark, tables.path, pace=pace)
    assert_matches_sql(windows, tables.path, closed_windows_sql)


def test_records_beyond_allowed_lateness_go_to_side_output(spark, tables, out):
    arrival_times = [at(25), at(25, microseconds=1)]
    tables.add(
        "cdr_data",
        [
            {"event_datetime": at(14), "up_bytes": 5, "created_at": ts}
            for ts in arrival_times
        ],
    )
    assert_rows_equal(
        usage_windows.stream_late_usage(spark, tables.path, out),
        [(at(0), None, 1, 5, 1)],
    )
    assert_rows_equal(
        spark.read.parquet(f"{out}/late_records").select("created_at"),
        [(arrival_times[1],)],
    )


def test_late_record_merges_activity_sessions_across_midnight(spark, tables, out):
    tables.add("cdr_data", make_data_cdrs(-10, 10, 21))
    tables.add("cdr_data", make_data_cdrs(0))
    assert_rows_equal(
        usage_sessions.stream_activity_sessions(
            spark, tables.path, out, ONE_FILE_PER_BATCH
        ),
        [
            ("001", at(-10, day=2), at(10, day=2), 3, 0),
            ("001", at(21, day=2), at(21, day=2), 1, 0),
        ],
    )


def test_late_records_split_and_complete_tower_sessions(spark, tables, out):
    tables.add("cdr_data", make_data_cdrs(*range(-90, 51, 10)))
    tables.add("cdr_data", make_data_cdrs(35, tower=2))
    tables.add("cdr_data", make_data_cdrs(60))
    assert_rows_equal(
        usage_sessions.stream_tower_sessions(
            spark, tables.path, out, ONE_FILE_PER_BATCH
        ),
        [
            ("001", 1, at(-90, day=2), at(30, day=2), 13),
            ("001", 1, at(40, day=2), at(60, day=2), 3),
        ],
    )


@pytest.mark.parametrize(
    "max_gap, min_events",
    [(MAX_GAP, 3), (timedelta(seconds=5), 1), (timedelta(seconds=9), 4)],
)
def test_incremental_session_changes_match_full_recompute(spark, max_gap, min_events):
    rng = random.Random(min_events)
    on_time = []
    late = []
    for subscriber in range(150):
        sorted_visits = sorted(
            (ts, tower_id)
            for key, tower_id, ts in generate_visits(subscriber)
            if key == 1
        )
        late_start_index = rng.randrange(len(sorted_visits) + 10)
        for i, (ts, tower_id) in enumerate(sorted_visits):
            is_late = 0 <= i - late_start_index < subscriber % 40 and rng.random() < 0.3
            (late if is_late else on_time).append((subscriber, tower_id, ts))

    def get_qualifying_sessions(visits):
        return [
            session
            for session in expected_stays(visits, max_gap)
            if session[4] >= min_events
        ]

    schema = (
        "msisdn int, tower_id int, start timestamp_ntz, end timestamp_ntz, events int"
    )
    visit_dfs = [
        create_df(spark, [(*visit, visit[2], 1) for visit in batch], schema)
        for batch in (on_time, late)
    ]
    existing_df = create_df(spark, get_qualifying_sessions(on_time), schema)
    changes = usage_sessions.compute_session_changes(
        existing_df, lambda _: visit_dfs[0], visit_dfs[1], max_gap, min_events
    )
    before, after = (
        set(map(tuple, get_qualifying_sessions(batch)))
        for batch in (on_time, on_time + late)
    )
    assert_rows_equal(
        changes,
        [(*session, 1 if session in after else -1) for session in before ^ after],
    )


def test_late_tick_reprices_only_affected_day(spark, tables, out):
    def make_tick(tick_id, pair, price):
        return tick_id, at(59), pair, Decimal(price), Decimal(price), Decimal(0), None

    def compute_wak_costs():
        costs = usage_billing.stream_daily_cost_wak(spark, tables.path, out)
        return costs.select("cost_wak", "unpriced_records")

    tables.add("cdr_data", [])
    call = {"msisdn": "001", "call_duration_sec": 720}
    tables.add("cdr_voice", [{**call, "start_time": at(day=day)} for day in (1, 2)])
    tables.add("forex_raw", [make_tick(1, "MRVZAR", 2), make_tick(2, "WAKMRV", 1)])
    assert_rows_equal(compute_wak_costs(), [(6.0, 0), (0.0, 1)])
    jan_2_files = list_data_files(f"{out}/daily_cost/_runs/part=2024-01-02")
    tables.add("forex_raw", [make_tick(3, "WAKMRV", 2)])
    assert_rows_equal(compute_wak_costs(), [(4.0, 0), (0.0, 1)])
    assert (
        jan_2_files
        and list_data_files(f"{out}/daily_cost/_runs/part=2024-01-02") == jan_2_files
    )
