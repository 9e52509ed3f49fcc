"""End-to-end tests from topics to pricing, lookups, replicas and prepared layers. All messages are synthetic."""

import json
from datetime import date
from functools import partial
from tallyhouse.sinks.journal import Load
from tallyhouse.sources.tables import read_table
from tallyhouse.streaming import crm, usage_topics
from tallyhouse.streaming.envelopes import TOPIC_PREFIX
from tallyhouse.streaming.topics import FolderTopics
from tests.build import at, create_df
from tests.compare import assert_rows_equal, get_physical_plan

MAX_BIGINT = 2**63 - 1
PUBLISHED_SCHEMA = "topic string, msg_key string, msg_value string, origin string"


def message(topic, offset, body, partition=0):
    return topic, partition, offset, None, json.dumps(body), at(offset)


def make_voice_message(offset, duration_sec, msisdn="001", day=1):
    body = {"msisdn": msisdn, "call_type": "voice", "call_duration_sec": duration_sec}
    return message("cdr_voice", offset, {**body, "start_time": str(at(day=day))})


def make_data_message(offset, up_bytes, down_bytes, day=1):
    byte_counts = {"up_bytes": up_bytes, "down_bytes": down_bytes}
    body = {
        "msisdn": "001",
        "data_type": "text",
        **byte_counts,
        "event_datetime": str(at(day=day)),
    }
    return message("cdr_data", offset, body)


def test_bigint_overflow_is_quarantined_without_failing_stream(
    spark, tables, out, events
):
    run = partial(usage_topics.stream_daily_voice_summary, spark, tables.path, out)
    tables.add(
        "topic_messages",
        [make_voice_message(1, MAX_BIGINT), make_voice_message(2, 60, "002")],
    )
    assert_rows_equal(
        run().select("msisdn", "total_duration_sec"), [("001", MAX_BIGINT), ("002", 60)]
    )
    tables.add(
        "topic_messages", [make_voice_message(3, 1), make_voice_message(4, 60, "002")]
    )
    assert_rows_equal(run().select("msisdn", "total_duration_sec"), [("002", 120)])
    assert [event["rows"] for event in events("totals_too_large")] == [1]
    quarantined_df = spark.read.parquet(
        f"{out}/quarantine/daily_voice_summary_oversized"
    )
    assert_rows_equal(
        quarantined_df.select("msisdn", "total_duration_sec"), [("001", MAX_BIGINT + 1)]
    )


def test_lookup_returns_latest_day_first_and_prunes_partitions(spark, tables, out):
    tables.add(
        "topic_messages",
        [make_voice_message(day, 60, day=day) for day in (1, 2, 3)]
        + [make_voice_message(4, 6, "002", 2)],
    )
    usage_topics.stream_daily_voice_summary(spark, tables.path, out)
    tables.add(
        "topic_messages",
        [make_voice_message(5, 30, day=2), make_data_message(1, 10**9, 10**9, day=2)],
    )
    usage_topics.stream_daily_voice_summary(spark, tables.path, out)
    usage_topics.stream_daily_data_summary(spark, tables.path, out)

    jan_2, jan_3 = date(2024, 1, 2), date(2024, 1, 3)
    result_df = usage_topics.look_up_daily_summaries(spark, out, "001", start=jan_2)
    assert (
        get_physical_plan(result_df).count("EqualTo(msisdn,001)")
        == get_physical_plan(result_df).count("PushedFilters")
        == 3
    )
    assert not [file for file in result_df.inputFiles() if "part=2024-01-01" in file]
    assert result_df.collect() == [
        ("001", jan_3, "call", "voice", None, None, 60, 1.0),
        ("001", jan_2, "call", "voice", None, None, 90, 1.5),
        ("001", jan_2, "data", "text", 10**9, 10**9, None, 98.0),
    ]
    assert (
        usage_topics.look_up_daily_summaries(spark, out, "001", end=jan_2).count() == 3
    )
    assert usage_topics.look_up_daily_summaries(spark, out, "1").isEmpty()


def test_cdc_envelopes_are_replicated_or_quarantined(
    spark, out, tmp_path, crash, events
):
    def make_cdc_message(table, key, lsn, op, **row_images):
        body = {
            "op": op,
            "ts_ms": 1000,
            "source": {"table": table, "lsn": lsn, "db": "crm"},
            **row_images,
        }
        return TOPIC_PREFIX + table, json.dumps(key), json.dumps(body), None

    device = {
        "device_id": 7,
        "account_id": 1,
        "device_os": "Os",
        "modified_ts": 1704067200000001,
    }
    created = make_cdc_message(
        "devices", {"device_id": 7}, 1, "c", before=None, after=device
    )
    deleted = make_cdc_message(
        "accounts",
        {"account_id": 7},
        3,
        "d",
        before={"account_id": 7, "owner_name": "Ann"},
    )
    truncated = (*created[:2], created[2][:-1], None)
    invalid_ts = make_cdc_message(
        "addresses", {"account_id": 2}, 4, "c", after={"modified_ts": "soon"}
    )
    late = make_cdc_message(
        "accounts", None, 2, "c", after={"account_id": 7, "owner_name": "Ann"}
    )
    topics = FolderTopics(str(tmp_path / "broker"))
    run = partial(crm.ingest_change_topics, spark, topics.path, out)

    tombstone = (*deleted[:2], None, None)
    topics.publish(
        create_df(spark, [created, deleted, tombstone, truncated], PUBLISHED_SCHEMA),
        Load("test", 0),
    )
    run()
    assert [
        (event["processed"], event["skipped"]) for event in events("records_processed")
    ] == [(2, 1)]
    topics.publish(
        create_df(spark, [created, truncated, invalid_ts, late], PUBLISHED_SCHEMA),
        Load("test", 1),
    )
    crash(run)
    status_columns = ["changes", "quarantined", "last_lsn", "is_live"]
    assert_rows_equal(
        run().select(
            *crm.ROW_KEY_COLUMNS,
            *status_columns,
            "account_id",
            "owner_name",
            "device_os",
            "modified_ts",
        ),
        [
            ("devices", 7, 1, 1, 1, True, 1, None, "Os", at(microseconds=1)),
            ("accounts", 7, 2, 0, 3, False, None, None, None, None),
            ("addresses", 2, 0, 1, None, False, None, None, None, None),
        ],
    )
    changelog_df = read_table(spark, out, "crm_changes").select(
        "lsn", "before.owner_name", "after.owner_name"
    )
    assert_rows_equal(
        changelog_df, [(1, None, None), (2, None, "Ann"), (3, "Ann", None)]
    )
