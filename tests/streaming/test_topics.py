"""Tests for topic publishers and consumers. The malformed messages are synthetic."""

import json
from datetime import UTC

from tallyhouse.plans.crm.check_sql import CURRENT_ROWS
from tallyhouse.sinks.journal import Load
from tallyhouse.sources.tables import read_table, table_path
from tallyhouse.streaming import check_sql, crm, usage_topics
from tallyhouse.streaming.runner import Pace, Stage
from tallyhouse.streaming.topics import (
    FolderTopics,
    KafkaTopics,
    from_kafka,
    open_topics,
    to_kafka,
)
from tests.build import at, create_df, read_text
from tests.compare import assert_matches_sql, assert_rows_equal

VOICE_CDR = {
    "msisdn": "001",
    "call_type": "voice",
    "call_duration_sec": "90",
    "start_time": "2024-01-01 00:00:00",
}


def make_voice_message(offset, body):
    return "cdr_voice", 0, offset, None, body, at(offset)


def test_messages_are_deduplicated_by_offset_not_body(spark, tables, out):
    valid = [
        make_voice_message(1, json.dumps(VOICE_CDR)),
        make_voice_message(2, str({**VOICE_CDR, "call_duration_sec": 90})),
    ]
    invalid = [
        make_voice_message(3, json.dumps(VOICE_CDR)[:-1]),
        make_voice_message(4, json.dumps({**VOICE_CDR, "msisdn": ""})),
    ]
    tables.add("topic_messages", valid + valid + invalid)
    tables.add(
        "topic_messages",
        [
            valid[0],
            invalid[0],
            make_voice_message(5, json.dumps(VOICE_CDR)),
            make_voice_message(6, None),
        ],
    )
    totals = usage_topics.stream_daily_voice_summary(
        spark, tables.path, out, pace=Pace(1), wak_per_zar=2
    )
    assert_rows_equal(totals, [("001", at().date(), "voice", 270, 9.0)])
    quarantined_df = spark.read.parquet(f"{out}/quarantine/daily_voice_summary")
    assert_rows_equal(
        quarantined_df.select("msg_offset", "reason", "msg_value"),
        [
            (3, "undecodable", invalid[0][4]),
            (4, "bad_field", invalid[1][4]),
            (6, "undecodable", None),
        ],
    )


def test_streams_can_share_output_directory(spark, rough, out):
    data_summary = usage_topics.stream_daily_data_summary(spark, rough, out)
    voice_summary = usage_topics.stream_daily_voice_summary(spark, rough, out)
    assert_matches_sql(data_summary, rough, check_sql.DAILY_DATA_SUMMARY)
    assert_matches_sql(voice_summary, rough, check_sql.DAILY_VOICE_SUMMARY)


def test_stream_reads_partitioned_raw_table(spark, rough, tables):
    messages = read_table(spark, rough, "topic_messages")
    messages.write.parquet(
        table_path(tables.path, "topic_messages"), partitionBy="topic"
    )
    totals = usage_topics.stream_daily_voice_summary(spark, tables.path)
    assert_matches_sql(totals, rough, check_sql.DAILY_VOICE_SUMMARY)


def test_metrics_are_emitted_after_every_batch(spark, tables, out, events):
    tables.add("topic_messages", [make_voice_message(1, json.dumps(VOICE_CDR))])
    tables.add(
        "topic_messages",
        [make_voice_message(1, json.dumps(VOICE_CDR)), make_voice_message(2, "")],
    )
    usage_topics.consumer_metrics(spark, tables.path, out, pace=Pace(1))
    written_metrics = [
        json.loads(*read_text(f"{out}/metrics/batch={batch_id}")) for batch_id in (0, 1)
    ]
    logged_metrics = [event["topics"][0] for event in events("consumer_metrics")]
    for emitted_metrics in (written_metrics, logged_metrics):
        counts = [
            [metrics[name] for name in usage_topics.METRIC_COUNTS]
            for metrics in emitted_metrics
        ]
        assert counts == [[1, 1, 1, 0], [3, 2, 1, 1]]


def test_replication_consumes_published_cdc_events(spark, rough, tmp_path):
    broker = str(tmp_path / "broker")
    crm.crm_changes_to_topics(spark, rough, broker=broker)
    assert_matches_sql(
        crm.crm_change_replication(spark, rough, broker=broker), rough, CURRENT_ROWS
    )


def test_consumer_reads_only_subscribed_topics_even_if_created_later(spark, out):
    topics = FolderTopics(f"{out}/topics")
    stage = Stage(spark, "consumer", out)
    batches = []
    schema = "topic string, msg_key string, msg_value string, origin string"

    def consume():
        stream = topics.subscribe(spark, ["shop.a", "shop.b"], 1)
        stage.run(
            stream,
            lambda batch_df, _: batches.append(
                [row.topic for row in batch_df.collect()]
            ),
            Pace(),
        )

    consume()
    assert topics.read(spark, ["shop.a"]).isEmpty()
    for batch_id, topic in enumerate(["shop.ab", "shop.a", "other", "shop.b"]):
        topics.publish(
            create_df(spark, [(topic, None, "{}", None)], schema),
            Load("test", batch_id),
        )
        consume()
    assert batches == [["shop.a"], ["shop.b"]]
    assert len(topics.read(spark, ["shop.a", "shop.a", "unknown"]).inputFiles()) == 1


def test_uri_scheme_selects_broker_type():
    assert open_topics("kafka://broker.example:9092") == KafkaTopics(
        "broker.example:9092"
    )
    assert open_topics("s3a://example/topics") == FolderTopics("s3a://example/topics")


def test_messages_convert_to_and_from_kafka_connector_rows(spark):
    schema = """key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp,
        headers array<struct<key:string,value:binary>>"""
    headers = [{"key": "other", "value": b"x"}, {"key": "origin", "value": b"a.csv"}]
    kafka_df = create_df(
        spark,
        [(b"k", "é".encode(), "t", 2, 7, at(1).replace(tzinfo=UTC), headers)],
        schema,
    )
    assert_rows_equal(from_kafka(kafka_df), [("t", 2, 7, "k", "é", at(1), "a.csv")])
    assert_rows_equal(
        to_kafka(from_kafka(kafka_df)), [("t", "k", "é", [("origin", b"a.csv")])]
    )
