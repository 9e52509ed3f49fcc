"""Tests for volumes, costs, statements and sessions computed from stored usage records."""

import json
from datetime import date
from functools import partial

import pytest

from tallyhouse.plans.usage import (
    check_sql,
    costs,
    counters,
    daily_loads,
    records,
    summaries,
    towers,
    voice,
)
from tallyhouse.sinks.merged_table import MergedTable
from tests.build import at, list_data_files, read_text, create_raw_df
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    job_name,
    get_physical_plan,
)


def make_voice_cdr(start_time, duration_sec=60, call_type="voice", msisdn="001"):
    return {
        "msisdn": msisdn,
        "call_type": call_type,
        "call_duration_sec": duration_sec,
        "start_time": start_time,
    }


def make_data_cdr(event_time, tower_id=1, **overrides):
    record = {
        "msisdn": "001",
        "tower_id": tower_id,
        "down_bytes": 5,
        "data_type": "text",
    }
    return {**record, "event_datetime": event_time, **overrides}


@pytest.mark.parametrize(
    "job, sql",
    [
        (records.usage_unified_log, check_sql.UNIFIED_LOG),
        (costs.daily_usage_cost, check_sql.DAILY_COSTS),
        (costs.daily_usage_cost_compat, check_sql.ROUNDED_DAILY_COSTS),
        (costs.hourly_usage_cost_wak, check_sql.HOURLY_COSTS),
        (summaries.usage_rollup_15_30_60, check_sql.ROLLUP),
        (summaries.usage_statement, check_sql.STATEMENT_ENTRIES),
        (daily_loads.usage_late_row_refresh, check_sql.LOADED_DAILY_TOTALS),
        (voice.voice_daily_usage, check_sql.DAILY_CALLS),
        (voice.voice_usage_summary, check_sql.CALL_SUMMARIES),
        (towers.tower_sessions, check_sql.TOWER_SESSIONS),
        (towers.tower_runs, check_sql.TOWER_RUNS),
        (towers.tower_sessions_hourly, check_sql.HOURLY_TOWER_RUNS),
    ],
    ids=job_name,
)
def test_job_matches_reference_sql(spark, rough, job, sql):
    assert_matches_sql(job(spark, rough), rough, sql)


def test_integer_counters_round_each_record_half_to_even(spark, tables):
    tables.add("cdr_data", [])
    tables.add(
        "cdr_voice", [make_voice_cdr(at(), seconds) for seconds in (30, 90, 150, None)]
    )
    assert costs.daily_usage_cost_compat(spark, tables.path).first()[-2:] == (4, 4.5)


def test_statement_filters_by_msisdn_and_inclusive_time_range(spark, tables, out):
    tables.add(
        "cdr_data",
        [
            make_data_cdr(at(59)),
            make_data_cdr(at(60)),
            make_data_cdr(at(61), msisdn="002"),
        ],
    )
    tables.add(
        "cdr_voice", [make_voice_cdr(at(120), 89), make_voice_cdr(at(120, seconds=1))]
    )
    summaries.usage_statement(
        spark, tables.path, out, "001", "20240101010000", "20240101020000"
    )
    (document,) = map(json.loads, read_text(f"{out}/statements"))
    assert list(document) == ["msisdn", "start_time", "end_time", "usage"]
    assert [list(entry.values()) for entry in document["usage"]] == [
        ["call", "voice", "2024-01-01 02:00:00", 89, "seconds"],
        ["data", "text", "2024-01-01 01:00:00", 5, "bytes"],
    ]
    with pytest.raises(ValueError):
        summaries.usage_statement(spark, tables.path, out, start_time="2024-01-01")


def test_daily_loads_resume_without_rewriting_unaffected_partitions(
    spark, tables, out, events
):
    event_and_arrival_days = [(1, 1), (2, 2), (1, 3), (1, 3)]
    tables.add(
        "cdr_data",
        [
            make_data_cdr(at(day=a), created_at=at(day=b))
            for a, b in event_and_arrival_days
        ],
    )
    daily_loads.usage_late_row_refresh(
        spark, tables.path, out, through=date(2024, 1, 2)
    )
    day2_partition_path = f"{out}/daily_data_totals/_runs/part=2024-01-02"
    initial_files = list_data_files(day2_partition_path)
    for _ in range(2):
        totals_df = daily_loads.usage_late_row_refresh(spark, tables.path, out)
    day1, day2, day3 = (date(2024, 1, day) for day in (1, 2, 3))
    assert_rows_equal(
        totals_df, [("001", day1, 3, 15, 2, 2, day3), ("001", day2, 1, 5, 0, 1, day2)]
    )
    assert [event["day"] for event in events("load_merged")] == [
        str(day1),
        str(day2),
        str(day3),
    ]
    assert initial_files and list_data_files(day2_partition_path) == initial_files


def test_records_arriving_after_same_day_refresh_are_counted(spark, tables, out):
    tables.add("cdr_voice", [])
    tables.add(
        "cdr_data",
        [
            make_data_cdr(at(), created_at=at()),
            make_data_cdr(at(), created_at=at(day=2)),
        ],
    )
    daily_loads.usage_late_row_refresh(spark, tables.path, out)
    for batch in ([(1, 2), (1, 2), (2, 2)], [(1, 2), (1, 3)]):
        tables.add(
            "cdr_data",
            [make_data_cdr(at(day=a), created_at=at(600, day=b)) for a, b in batch],
        )
        totals_df = daily_loads.usage_late_row_refresh(spark, tables.path, out)
        assert_matches_sql(totals_df, tables.path, check_sql.LOADED_DAILY_TOTALS)
    assert_rows_equal(
        totals_df.select("records", "late_records", "loads"), [(6, 5, 3), (1, 0, 1)]
    )


def test_reconciliation_reports_and_repairs_incorrect_missing_and_orphaned_counters(
    spark, tables, out, monkeypatch
):
    def raise_os_error(*_):
        raise OSError("made-up failure")

    duplicates = [make_data_cdr(at(), created_at=at(minute)) for minute in (1, 2)]
    correct = make_data_cdr(at(day=2))
    orphaned = make_data_cdr(at(day=3))
    uncounted = make_voice_cdr(at(), None, None)
    tables.add("cdr_data", [*duplicates, correct])
    tables.add("cdr_voice", [uncounted, make_voice_cdr(None)])
    counter_table = counters.get_counter_table(spark, f"{out}/store")
    counted_df = create_raw_df(spark, "cdr_data", [*duplicates, correct, orphaned])
    counter_table.merge(
        counters.to_counter_increments(
            counted_df, create_raw_df(spark, "cdr_voice", [])
        )
    )
    reconcile = partial(
        counters.reconcile_counters, spark, tables.path, f"{out}/store", out
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(MergedTable, "replace", raise_os_error)
        reconcile()

    day1, day2, day3 = (date(2024, 1, day) for day in (1, 2, 3))
    expected_mismatches = [
        (day1, "data", 10, 5),
        (day1, "call", None, 0),
        (day3, "data", 5, None),
    ]
    assert_rows_equal(reconcile().drop("msisdn", "usage_type"), expected_mismatches)
    expected_counters = [
        (day1, "data", 1, 5),
        (day1, "call", 1, 0),
        (day2, "data", 1, 5),
    ]
    assert_rows_equal(
        counter_table.read().drop("msisdn", "usage_type"), expected_counters
    )
    assert (
        reconcile().isEmpty() and spark.read.parquet(f"{out}/differences").count() == 3
    )


def test_backfill_supports_multiple_loads_per_merge(spark, rough):
    totals_df = daily_loads.usage_late_row_refresh(spark, rough, loads_per_merge=5)
    assert_matches_sql(totals_df, rough, check_sql.LOADED_DAILY_TOTALS)


def test_lookups_prune_partitions_and_return_default_for_unknown_msisdn(
    spark, tables, out
):
    calls = [
        make_voice_cdr(at()),
        make_voice_cdr(at(day=2), 10, "video"),
        make_voice_cdr(at(1439, day=3), None, "fax"),
        make_voice_cdr(at(day=4)),
    ]
    voice.store_calls(
        spark,
        tables.add(
            "cdr_voice",
            [*calls, make_voice_cdr(at(day=2), msisdn="1"), make_voice_cdr(None)],
        ),
        out,
    )
    date_range = date(2024, 1, 2), date(2024, 1, 3)

    summary_df = voice.look_up_summary(spark, out, "001", *date_range)
    assert_rows_equal(
        summary_df, [("001", 2, 0, 1, 10, 10.0, 2, at(day=2), at(1439, day=3))]
    )
    assert_rows_equal(
        voice.look_up_summary(spark, out, "999"),
        [("999", 0, None, None, None, None, 0, None, None)],
    )

    daily_df = voice.look_up_days(spark, out, "001", *date_range)
    assert [row.call_date for row in daily_df.collect()] == [
        date_range[1],
        date_range[0],
    ]
    assert "PartitionFilters" in get_physical_plan(
        daily_df
    ) and "EqualTo(msisdn,001)" in get_physical_plan(daily_df)
