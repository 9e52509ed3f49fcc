"""Write amplification tests: a small batch writes few rows, regardless of table size or record age."""

import pytest

from tallyhouse.streaming import crm, usage_billing, usage_sessions, usage_topics
from tests.build import at, list_data_files, count_parquet_rows
from tests.compare import job_name
from tests.streaming.test_chains import make_voice_message


def call_messages(number, days):
    return [make_voice_message(10 * number + day, 60, str(number), day) for day in days]


def calls(number, days):
    return [
        {"msisdn": str(number), "start_time": at(day=day), "call_duration_sec": 60}
        for day in days
    ]


def downloads(number, days):
    event_times = [at(minute, day=day) for day in days for minute in range(3)]
    return [
        {"msisdn": str(number), "tower_id": 1, "event_datetime": event_time}
        for event_time in event_times
    ]


def changes(number, days):
    return [
        {
            "source_table": "accounts",
            "row_key": number,
            "lsn": lsn,
            "op": "u",
            "ts_ms": 0,
        }
        for lsn in days
    ]


@pytest.mark.parametrize(
    "job, table, records, rows_written",
    [
        (usage_topics.cdr_topics_upsert, "topic_messages", call_messages, 1),
        (usage_topics.stream_daily_voice_summary, "topic_messages", call_messages, 2),
        (usage_billing.stream_usage_dedup, "cdr_voice", calls, 1),
        (usage_billing.stream_daily_cost_wak, "cdr_voice", calls, 2),
        (usage_sessions.stream_activity_sessions, "cdr_data", downloads, 1),
        (usage_sessions.stream_tower_sessions, "cdr_data", downloads, 4),
        (crm.crm_change_replication, "crm_changes", changes, 1),
    ],
    ids=job_name,
)
def test_late_record_does_not_rewrite_other_subscribers(
    spark, tables, out, job, table, records, rows_written
):
    for table_name in ("cdr_data", "forex_raw"):
        tables.add(table_name, [])
    tables.add(
        table,
        [record for number in range(100) for record in records(number, days=(1, 2, 3))],
    )
    count_before = job(spark, tables.path, out).count()
    files_before = list_data_files(out)
    tables.add(table, records(100, days=(1,)))
    assert job(spark, tables.path, out).count() == count_before + 1
    assert (
        files_before < list_data_files(out)
        and count_parquet_rows(list_data_files(out) - files_before) == rows_written
    )
