"""Ingest usage record files from the landing directory into raw tables, topics and daily totals."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.times import time_literal, utc_now
from tallyhouse.plans.usage.counters import (
    to_counter_increments,
    get_counter_table,
    price_counters,
    quarantine_oversized,
)
from tallyhouse.plans.usage.decoding import (
    select_valid_records,
    billing_rules,
    decode_lines,
    decode_messages,
    encode_lines,
    table_rules,
)
from tallyhouse.plans.usage.records import (
    BILLING_FEEDS,
    FEED_NAMES,
    FEEDS,
    Feed,
    union_feed_records,
)
from tallyhouse.schemas import (
    REJECTED_LINE_SCHEMA,
    REJECTED_MESSAGE_SCHEMA,
    TABLE_SCHEMAS,
)
from tallyhouse.sinks.journal import Load
from tallyhouse.sinks.log_table import LogTable
from tallyhouse.sinks.merged_table import MergedTable
from tallyhouse.sinks.partitioning import by_day
from tallyhouse.sources.landing import read_landing_stream
from tallyhouse.sources.tables import table_path
from tallyhouse.streaming.inbox import quarantine_rejected
from tallyhouse.streaming.runner import AVAILABLE_NOW, Pace, Stage, run_stages
from tallyhouse.streaming.topics import Topics, open_topics
from tallyhouse.workspace import cached, run_concurrently


def get_record_table(spark: SparkSession, folder: str, feed: Feed) -> LogTable:
    """Return a feed's raw table, where `created_at` holds each record's ingestion time."""
    return LogTable(
        spark,
        table_path(folder, feed.name),
        TABLE_SCHEMAS[feed.name],
        by_day(feed.time),
    )


def persist_landed_records(
    spark: SparkSession,
    landing: str,
    out: str,
    pace: Pace = AVAILABLE_NOW,
    line_end: str | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Append the valid lines of landed files to the raw data and voice tables in `out`.

    Invalid lines are quarantined with their file name. Returns the records of both tables.
    Batch jobs can read these tables by passing `out` as their `tables` argument.
    """
    stage = Stage(spark, "persist_records", out)
    tables = [get_record_table(spark, out, feed) for feed in FEEDS]

    def write_batch(lines: DataFrame, load: Load) -> None:
        with cached(decode_lines(lines, table_rules)) as decoded:
            quarantine_rejected(decoded, load, stage, REJECTED_LINE_SCHEMA)
            timestamped = decoded.withColumn("created_at", time_literal(utc_now()))
            records = [
                select_valid_records(timestamped, feed, "created_at") for feed in FEEDS
            ]
            run_concurrently(
                spark,
                [partial(table.append, df, load) for table, df in zip(tables, records)],
            )

    stage.run(
        read_landing_stream(
            spark, landing, FEED_NAMES, pace.batch_size, line_end, archive
        ),
        write_batch,
        pace,
    )
    return union_feed_records(*(table.read() for table in tables))


def _build_publish_stage(
    lines: DataFrame, topics: Topics, out: str
) -> DataStreamWriter:
    stage = Stage(lines.sparkSession, "publish_records", out)

    def publish_batch(batch: DataFrame, load: Load) -> None:
        with cached(encode_lines(batch)) as encoded:
            quarantine_rejected(encoded, load, stage, REJECTED_LINE_SCHEMA)
            messages = encoded.filter(isnull("reason")).select(
                col("feed").alias("topic"),
                lit(None).cast("string").alias("msg_key"),
                "msg_value",
                col("file_name").alias("origin"),
            )
            topics.publish(messages, load)

    return stage.writer(lines, publish_batch)


def publish_landed_records(
    spark: SparkSession,
    landing: str,
    out: str,
    broker: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    line_end: str | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Publish each line with the expected field count as a JSON message on its feed's topic.

    Without a broker, topics are stored in `<out>/topics`. Returns all messages in the topics.
    """
    topics = open_topics(broker or f"{out}/topics")
    lines = read_landing_stream(
        spark, landing, FEED_NAMES, pace.batch_size, line_end, archive
    )
    run_stages([_build_publish_stage(lines, topics, out)], pace)
    return topics.read(spark, FEED_NAMES).select(
        "topic", col("origin").alias("file_name"), "msg_value"
    )


def _build_summary_stage(
    messages: DataFrame, counter_table: MergedTable, out: str
) -> DataStreamWriter:
    stage = Stage(messages.sparkSession, "summarise_records", out)

    def merge_batch(batch: DataFrame, load: Load) -> None:
        with cached(decode_messages(batch, BILLING_FEEDS, billing_rules)) as decoded:
            quarantine_rejected(decoded, load, stage, REJECTED_MESSAGE_SCHEMA)
            counter_table.merge(
                to_counter_increments(
                    *(select_valid_records(decoded, feed) for feed in BILLING_FEEDS)
                ),
                load,
            )

    return stage.writer(messages, merge_batch)


def run_usage_chain(
    spark: SparkSession,
    landing: str,
    out: str,
    broker: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    line_end: str | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Publish landed files to topics, aggregate the messages by day, and return the stored totals.

    Each stage has its own checkpoint and quarantine, so it resumes independently after a stop.
    `look_up_daily_usage` reads individual subscribers from the totals in `<out>/daily_usage`, and
    `reconcile_counters` audits the totals.
    """
    topics = open_topics(broker or f"{out}/topics")
    counter_table = get_counter_table(spark, f"{out}/daily_usage")
    lines = read_landing_stream(
        spark, landing, FEED_NAMES, pace.batch_size, line_end, archive
    )
    stages = [
        _build_publish_stage(lines, topics, out),
        _build_summary_stage(topics.subscribe(spark, FEED_NAMES), counter_table, out),
    ]
    run_stages(stages, pace)
    quarantine_oversized(counter_table, ["total"], out, "daily_usage")
    return price_counters(counter_table.read())
