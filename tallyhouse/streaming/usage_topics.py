"""Streaming consumers for the usage topics. If no `broker` is set, they read the raw `topic_messages` table."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, isnull, lit, when

from tallyhouse.functions.pricing import usage_cost
from tallyhouse.operators.reduce import latest, totals
from tallyhouse.plans.usage.counters import (
    COUNTER_KEYS,
    cast_sums_to_bigint,
    quarantine_oversized,
)
from tallyhouse.plans.usage.decoding import (
    select_valid_records,
    billing_rules,
    decode_messages,
    event_rules,
)
from tallyhouse.plans.usage.records import (
    BILLING_FEEDS,
    DATA_FEED,
    EXACT_SUM_TYPE,
    FEED_NAMES,
    FEEDS,
    TOTAL_COLUMN_NAMES,
    VOICE_FEED,
    Feed,
    union_feed_records,
)
from tallyhouse.plans.usage.voice import UsageRequest
from tallyhouse.reporting import report
from tallyhouse.schemas import REJECTED_MESSAGE_SCHEMA
from tallyhouse.sinks.files import write_json
from tallyhouse.sinks.journal import Load
from tallyhouse.sinks.merged_table import MergedTable
from tallyhouse.sinks.partitioning import by_day, unpartitioned
from tallyhouse.streaming.inbox import first_deliveries, quarantine_rejected
from tallyhouse.streaming.runner import AVAILABLE_NOW, Pace, Stage
from tallyhouse.streaming.topics import subscribe
from tallyhouse.workspace import cached, run_concurrently, repartition_small_scan

MESSAGE_ORDER_SCHEMA = {
    "broker_ts": "timestamp_ntz",
    "partition_no": "bigint",
    "msg_offset": "bigint",
}
SUMMARY_TABLES = {
    DATA_FEED.name: "daily_data_summary",
    VOICE_FEED.name: "daily_voice_summary",
}
METRIC_COUNTS = ("deliveries", "messages", "processed", "skipped")
METRIC_TIMES = ("last_event_time", "last_broker_ts")
METRICS_SCHEMA = {
    "topic": "string",
    **dict.fromkeys(METRIC_COUNTS, "bigint"),
    **dict.fromkeys(METRIC_TIMES, "timestamp_ntz"),
}


def get_event_table(spark: SparkSession, folder: str, feed: Feed) -> MergedTable:
    """Return a feed's event table, keyed by subscriber and event time, with message ordering columns."""
    schema = {**feed.fields, **MESSAGE_ORDER_SCHEMA}
    keep_latest = partial(
        latest, keys=["msisdn", feed.time], order=list(MESSAGE_ORDER_SCHEMA)
    )
    return MergedTable(
        spark, f"{folder}/{feed.name}_events", schema, by_day(feed.time), keep_latest
    )


def cdr_topics_upsert(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    broker: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert each usage topic into its event table, keeping the latest message per subscriber and event time."""
    stage = Stage(spark, "usage_events", out)
    event_tables = {
        feed.name: get_event_table(spark, stage.out, feed) for feed in FEEDS
    }

    def upsert(decoded_df: DataFrame, feed: Feed, load: Load) -> None:
        event_tables[feed.name].merge(
            select_valid_records(decoded_df, feed, *MESSAGE_ORDER_SCHEMA), load
        )

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        with cached(
            decode_messages(repartition_small_scan(batch_df), FEEDS, event_rules)
        ) as decoded_df:
            quarantine_rejected(decoded_df, load, stage, REJECTED_MESSAGE_SCHEMA)
            run_concurrently(
                spark, [partial(upsert, decoded_df, feed, load) for feed in FEEDS]
            )

    stage.run(
        subscribe(spark, tables, broker, FEED_NAMES, pace.batch_size),
        process_batch,
        pace,
    )
    return union_feed_records(
        *(table.read() for table in event_tables.values())
    ).withColumnRenamed("feed", "topic")


def _get_volume_columns(feed: Feed) -> list[str]:
    return [TOTAL_COLUMN_NAMES[name] for name in feed.amounts]


def get_daily_summary_table(
    spark: SparkSession, folder: str, feed: Feed
) -> MergedTable:
    """Return a feed's table of daily totals per subscriber and usage type, readable while its stream runs."""
    keys = {"msisdn": "string", "event_date": "date", feed.usage_type: "string"}
    schema = {
        **keys,
        **dict.fromkeys(_get_volume_columns(feed), EXACT_SUM_TYPE),
        "total_cost_wak": "double",
    }
    partitioning = by_day("event_date", sorted_by=("msisdn",))
    aggregate_totals = partial(totals, keys=list(keys))
    return MergedTable(
        spark,
        f"{folder}/{SUMMARY_TABLES[feed.name]}",
        schema,
        partitioning,
        aggregate_totals,
    )


def update_daily_summary(
    messages_df: DataFrame, feed: Feed, out: str | None, wak_per_zar: float, pace: Pace
) -> DataFrame:
    """Aggregate each valid message exactly once into the feed's summary (see `get_daily_summary_table`).

    Sums are exact at any size. Rows whose sums overflow 64 bits are reported and quarantined, not returned.
    """
    stage = Stage(messages_df.sparkSession, SUMMARY_TABLES[feed.name], out)
    table = get_daily_summary_table(stage.spark, stage.out, feed)
    decode = partial(decode_messages, feeds=[feed.for_billing()], rules=billing_rules)
    keys = ["msisdn", col(feed.time).cast("date").alias("event_date"), feed.usage_type]
    sums = [
        F.sum(col(name).cast(EXACT_SUM_TYPE)).alias(TOTAL_COLUMN_NAMES[name])
        for name in feed.amounts
    ]
    cost = (
        usage_cost(lit(feed.category), sum(map(col, _get_volume_columns(feed))))
        * wak_per_zar
    )

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        with first_deliveries(batch_df, decode, load, stage) as deduplicated_df:
            quarantine_rejected(deduplicated_df, load, stage, REJECTED_MESSAGE_SCHEMA)
            batch_totals_df = (
                select_valid_records(deduplicated_df, feed.for_billing())
                .groupBy(keys)
                .agg(*sums)
            )
            table.merge(batch_totals_df.withColumn("total_cost_wak", cost), load)

    stage.run(messages_df, process_batch, pace)
    quarantine_oversized(table, _get_volume_columns(feed), stage.out, stage.name)
    return cast_sums_to_bigint(table.read(), _get_volume_columns(feed))


def stream_daily_data_summary(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    broker: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    wak_per_zar: float = 1.0,
) -> DataFrame:
    """Maintain daily bytes and cost per subscriber and data type, counting each message exactly once."""
    messages_df = subscribe(spark, tables, broker, [DATA_FEED.name], pace.batch_size)
    return update_daily_summary(messages_df, DATA_FEED, out, wak_per_zar, pace)


def stream_daily_voice_summary(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    broker: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    wak_per_zar: float = 1.0,
) -> DataFrame:
    """Maintain daily call duration and cost per subscriber and call type, counting each message exactly once."""
    messages_df = subscribe(spark, tables, broker, [VOICE_FEED.name], pace.batch_size)
    return update_daily_summary(messages_df, VOICE_FEED, out, wak_per_zar, pace)


def _read_summary_rows(
    spark: SparkSession, store: str, request: UsageRequest
) -> DataFrame:
    def read_feed_summary(feed: Feed) -> DataFrame:
        daily_df = get_daily_summary_table(spark, store, feed).read_days(
            request.start, request.end
        )
        usage_df = cast_sums_to_bigint(
            daily_df.filter(col("msisdn") == request.msisdn), _get_volume_columns(feed)
        )
        return usage_df.withColumns(
            {"category": lit(feed.category), "usage_type": col(feed.usage_type)}
        )

    combined_df = read_feed_summary(DATA_FEED).unionByName(
        read_feed_summary(VOICE_FEED), allowMissingColumns=True
    )
    return combined_df.select(
        *COUNTER_KEYS, *TOTAL_COLUMN_NAMES.values(), "total_cost_wak"
    )


def query_daily_summaries(
    spark: SparkSession, store: str, requests: Sequence[UsageRequest]
) -> DataFrame:
    """Return the daily summary rows for a small list of requests, tagged with a 1-based `request_no`."""
    result_dfs = [
        _read_summary_rows(spark, store, request).select(
            lit(request_no).alias("request_no"), "*"
        )
        for request_no, request in enumerate(requests, 1)
    ]
    sort_columns = ["request_no", desc("event_date"), "category", "usage_type"]
    return reduce(DataFrame.union, result_dfs).orderBy(sort_columns)


def look_up_daily_summaries(
    spark: SparkSession,
    store: str,
    msisdn: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return a subscriber's daily data and voice summaries, most recent date first.

    `store` is the output directory of the two summary streams. Both dates are optional and inclusive. Only
    partitions in that range are read, and their files are sorted by MSISDN, so most Parquet pages are skipped.
    """
    return query_daily_summaries(spark, store, [UsageRequest(msisdn, start, end)]).drop(
        "request_no"
    )


def _compute_message_metrics(deduplicated_df: DataFrame) -> DataFrame:
    is_valid = isnull("reason")
    event_times = [
        when(col("topic") == feed.name, col(f"record.{feed.time}")) for feed in FEEDS
    ]
    return deduplicated_df.select(
        "topic",
        lit(1).alias("messages"),
        is_valid.cast("int").alias("processed"),
        (~is_valid).cast("int").alias("skipped"),
        when(is_valid, coalesce(*event_times)).alias("last_event_time"),
        when(is_valid, col("broker_ts")).alias("last_broker_ts"),
    )


def _merge_metrics(rows: DataFrame) -> DataFrame:
    counts = [F.sum(name).alias(name) for name in METRIC_COUNTS]
    return rows.groupBy("topic").agg(
        *counts, *[F.max(name).alias(name) for name in METRIC_TIMES]
    )


def consumer_metrics(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    broker: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track delivered, processed and skipped message counts and the latest timestamps per usage topic.

    After each micro-batch, the running totals are logged and written as JSON to `<out>/metrics`.
    """
    stage = Stage(spark, "consumer_metrics", out)
    table = MergedTable(
        spark,
        f"{stage.out}/topic_totals",
        METRICS_SCHEMA,
        unpartitioned(),
        _merge_metrics,
    )
    decode = partial(decode_messages, feeds=BILLING_FEEDS, rules=billing_rules)

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        deliveries_df = batch_df.select("topic", lit(1).alias("deliveries"))
        with first_deliveries(batch_df, decode, load, stage) as deduplicated_df:
            metrics_df = deliveries_df.unionByName(
                _compute_message_metrics(deduplicated_df), allowMissingColumns=True
            )
            table.merge(metrics_df, load)
        topic_totals_df = table.read()
        write_json(topic_totals_df, f"{stage.out}/metrics", f"batch={load.number}")
        topic_metrics = [row.asDict() for row in topic_totals_df.take(len(FEEDS))]
        report("consumer_metrics", batch=load.number, topics=topic_metrics)

    stage.run(
        subscribe(spark, tables, broker, FEED_NAMES, pace.batch_size),
        process_batch,
        pace,
    )
    return table.read()
