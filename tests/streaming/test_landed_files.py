"""Tests for streams that ingest files from a landing directory. All records, valid or malformed, are synthetic."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from functools import partial
from threading import Event

import pytest

from tallyhouse.plans.usage import counters
from tallyhouse.plans.usage.costs import daily_usage_cost
from tallyhouse.plans.usage.records import VOICE_FEED
from tallyhouse.streaming import usage_files
from tallyhouse.streaming.runner import Pace
from tests.build import at, write_text
from tests.compare import assert_rows_equal

DATA_LINES = [
    "msisdn,tower_id,up_bytes,down_bytes,data_type,ip_address,website_url,event_datetime",
    '001,7,400000000,600000000,video,,"https://a.example/x,""é""",2024-01-01T00:01:00Z',
    "001,7,,5,text,192.0.2.1,,2024-01-01 00:02:00",
    "001,7,1,2",
    "",
]
VOICE_LINE = "001,7,voice,002,90,2024-01-01 00:03:00"
VOICE_LINES = [
    "msisdn,tower_id,call_type,dest_nr,call_duration_sec,start_time",
    VOICE_LINE,
    VOICE_LINE,
    f"001,7,voice,{'9' * 21},60,2024-01-02 00:00:00",
    "001,7,voice,002,90,2024-02-30 00:00:00",
]


@pytest.fixture
def landing(tmp_path):
    write_text(tmp_path / "landing" / "cdr_data" / "d1.csv", *DATA_LINES)
    return tmp_path / "landing"


def write_voice_file(landing_dir):
    write_text(landing_dir / "cdr_voice" / "v1.csv", *VOICE_LINES, end="\r\n")


def test_persists_valid_lines_exactly_once_and_quarantines_invalid_lines(
    spark, landing, out, crash
):
    run = partial(usage_files.persist_landed_records, spark, str(landing), out)
    run()
    write_voice_file(landing)
    crash(run)
    assert_rows_equal(
        run().drop("msisdn", "tower_id"),
        [
            (
                "cdr_data",
                at(1),
                "video",
                4 * 10**8,
                6 * 10**8,
                None,
                'https://a.example/x,"é"',
                None,
                None,
            ),
            ("cdr_data", at(2), "text", None, 5, "192.0.2.1", None, None, None),
            *[("cdr_voice", at(3), "voice", None, None, None, None, "002", 90)] * 2,
        ],
    )
    assert (
        usage_files.get_record_table(spark, out, VOICE_FEED)
        .read()
        .filter("created_at IS NOT NULL")
        .count()
        == 2
    )
    assert_rows_equal(
        spark.read.parquet(f"{out}/quarantine/persist_records").select(
            "file_name", "reason", "line"
        ),
        [
            ("d1.csv", "wrong_field_count", DATA_LINES[3]),
            ("v1.csv", "too_long", VOICE_LINES[3]),
            ("v1.csv", "bad_field", VOICE_LINES[4]),
        ],
    )


def test_ingests_new_file_with_old_modification_time(spark, landing, out):
    usage_files.publish_landed_records(spark, str(landing), out)
    os.utime(write_text(landing / "cdr_data" / "restored.csv", *DATA_LINES), (0, 0))
    assert usage_files.publish_landed_records(spark, str(landing), out).count() == 4


def test_batch_jobs_read_the_persisted_tables(spark, landing, out):
    write_voice_file(landing)
    usage_files.persist_landed_records(spark, str(landing), out)
    costs = daily_usage_cost(spark, out).select("usage_type", "cost_zar")
    assert_rows_equal(costs, [("video", 49.0), ("text", 5 * 49e-9), ("voice", 3.0)])


def test_publishes_lines_exactly_once_without_validating_values(
    spark, landing, out, crash
):
    run = partial(usage_files.publish_landed_records, spark, str(landing), out)
    bodies = [row.msg_value for row in run().collect()]
    assert (
        '{"msisdn":"001","tower_id":"7","up_bytes":"400000000","down_bytes":"600000000","data_type":"video",'
        '"ip_address":"","website_url":"https://a.example/x,\\"é\\"","event_datetime":"2024-01-01T00:01:00Z"}'
    ) in bodies
    write_voice_file(landing)
    crash(run)
    counts = run().groupBy("topic", "file_name").count()
    assert_rows_equal(counts, [("cdr_data", "d1.csv", 2), ("cdr_voice", "v1.csv", 4)])


def test_pipeline_recovers_from_failure_in_either_stage(
    spark, landing, out, crash, events
):
    run = partial(usage_files.run_usage_chain, spark, str(landing), out)
    crash(run, "publish_records")
    write_voice_file(landing)
    crash(run, "summarise_records")
    jan_1, jan_2 = date(2024, 1, 1), date(2024, 1, 2)
    expected = [
        ("001", jan_1, "data", "video", 1, 10**9, 49.0),
        ("001", jan_1, "call", "voice", 2, 180, 3.0),
        ("001", jan_2, "call", "voice", 1, 60, 1.0),
    ]
    assert_rows_equal(run(), expected)
    assert_rows_equal(
        counters.look_up_daily_usage(spark, f"{out}/daily_usage", "001", start=jan_2),
        expected[2:],
    )
    assert counters.look_up_daily_usage(spark, f"{out}/daily_usage", "002").isEmpty()
    last_event = events("records_processed")[-1]
    assert (last_event["stage"], last_event["processed"], last_event["skipped"]) == (
        "summarise_records",
        4,
        2,
    )


def test_bigint_overflow_does_not_fail_pipeline(spark, landing, out, events):
    write_text(
        landing / "cdr_data" / "huge.csv",
        f"002,7,{2**63 - 1},1,text,,,2024-01-01 00:02:00",
    )
    assert_rows_equal(
        usage_files.run_usage_chain(spark, str(landing), out).select("msisdn"),
        [("001",)],
    )
    assert [event["rows"] for event in events("totals_too_large")] == [1]


def test_archives_processed_files_without_skipping_late_files(
    spark, landing, out, tmp_path, configure
):
    configure({"spark.sql.streaming.fileSource.cleaner.numThreads": "0"})
    archive_dir = tmp_path / "archive"
    for i in range(4):
        os.utime(
            write_text(landing / "cdr_data" / f"restored-{i}.csv", *DATA_LINES), (0, 0)
        )
        persisted_df = usage_files.persist_landed_records(
            spark, str(landing), out, archive=str(archive_dir)
        )
    assert persisted_df.count() == 10
    assert (
        len([*landing.rglob("*.csv")]) == 1 and len([*archive_dir.rglob("*.csv")]) == 4
    )


def test_running_pipeline_ingests_new_files_and_drains_on_stop(spark, landing, out):
    trigger = Pace(interval=timedelta(milliseconds=200), stop=Event())
    counter_table = counters.get_counter_table(spark, f"{out}/daily_usage")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            usage_files.run_usage_chain, spark, str(landing), out, pace=trigger
        )
        try:
            deadline = time.monotonic() + 120
            while (
                not counter_table.partitions()
                and not future.done()
                and time.monotonic() < deadline
            ):
                time.sleep(0.2)
            assert counter_table.read().count() == 1
            write_voice_file(landing)
        finally:
            trigger.stop.set()
    assert future.result().count() == 3
    assert not spark.streams.active
