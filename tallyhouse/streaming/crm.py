"""CRM change data capture (CDC): publish changes to topics, store them and apply them to replica tables."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    isnotnull,
    lit,
    max_by,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tallyhouse.functions.times import from_millis
from tallyhouse.operators.reduce import latest
from tallyhouse.plans.crm.current import DELETE_OP, SOURCE_TABLE_KEYS
from tallyhouse.reporting import report
from tallyhouse.schemas import CRM_IMAGE_SCHEMA, TABLE_SCHEMAS
from tallyhouse.sinks.journal import Load
from tallyhouse.sinks.log_table import LogTable
from tallyhouse.sinks.merged_table import MergedTable
from tallyhouse.sinks.partitioning import Partitioning, by_id_range
from tallyhouse.sources.tables import stream_table, table_path
from tallyhouse.streaming.envelopes import (
    CRM_TOPICS,
    REJECTED_CHANGE_SCHEMA,
    TOPIC_PREFIX,
    decode_changes,
    encode_changes,
    select_valid_changes,
)
from tallyhouse.streaming.inbox import read_quarantine, quarantine_rejected
from tallyhouse.streaming.runner import AVAILABLE_NOW, Pace, Stage, run_stages
from tallyhouse.streaming.topics import Topics, open_topics
from tallyhouse.workspace import (
    cached,
    new_output_path,
    run_concurrently,
    repartition_small_scan,
)

ROW_KEY_COLUMNS = ["source_table", "row_key"]
REPLICA_SCHEMA = {
    "row_key": "bigint",
    "lsn": "bigint",
    "op": "string",
    "account_id": "bigint",
    **CRM_IMAGE_SCHEMA,
}
CONSUMER_STAGE_NAME = "replicate_topics"


def flatten_changes(changes_df: DataFrame) -> DataFrame:
    """Flatten and deduplicate changes, using the after image or, if it is null, the before image."""
    with_image_df = changes_df.withColumn("image", coalesce("after", "before"))
    topic = concat(lit(TOPIC_PREFIX), "source_table").alias("topic")
    changed_at = from_millis(col("ts_ms")).alias("changed_at")
    return with_image_df.select(
        topic, "row_key", "lsn", "op", changed_at, "account_id", "image.*"
    ).distinct()


def get_change_log(spark: SparkSession, folder: str) -> LogTable:
    """Return the log of consumed changes, partitioned by commit day.

    Batch jobs read it as the raw table `crm_changes` in `folder`.
    """
    partitioning = Partitioning(
        "ts_ms", call_function("div", col("ts_ms"), lit(24 * 3600 * 1000))
    )
    return LogTable(
        spark,
        table_path(folder, "crm_changes"),
        TABLE_SCHEMAS["crm_changes"],
        partitioning,
    )


def _get_replica_table(spark: SparkSession, folder: str, table: str) -> MergedTable:
    keep_latest = partial(latest, keys=["row_key"], order=["lsn"])
    return MergedTable(
        spark,
        f"{folder}/replica/{table}",
        REPLICA_SCHEMA,
        by_id_range("row_key"),
        keep_latest,
    )


def read_replica(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the current rows of 'accounts', 'addresses' or 'devices'. Safe to call during replication."""
    current_df = (
        _get_replica_table(spark, folder, table).read().filter(col("op") != DELETE_OP)
    )
    return current_df.select(lit(table).alias("source_table"), "*").drop("op")


def _read_all_replicas(spark: SparkSession, folder: str) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        [read_replica(spark, folder, table) for table in SOURCE_TABLE_KEYS],
    )


def _build_replica_merges(
    changes_df: DataFrame, out: str, load: Load
) -> list[Callable[[], object]]:
    flattened_df = changes_df.select("*", "after.*")
    return [
        partial(
            _get_replica_table(changes_df.sparkSession, out, table).merge,
            flattened_df.filter(col("source_table") == table).select(*REPLICA_SCHEMA),
            load,
        )
        for table in SOURCE_TABLE_KEYS
    ]


def _build_publish_stage(
    changes_df: DataFrame, topics: Topics, out: str
) -> DataStreamWriter:
    return Stage(changes_df.sparkSession, "publish_changes", out).writer(
        encode_changes(changes_df), topics.publish
    )


def _build_replication_stage(changes_df: DataFrame, out: str) -> DataStreamWriter:
    stage = Stage(changes_df.sparkSession, "replicate_log", out)

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        with cached(batch_df):
            report(
                "changes_received",
                stage=stage.name,
                batch=load.number,
                changes=batch_df.count(),
            )
            run_concurrently(stage.spark, _build_replica_merges(batch_df, out, load))

    return stage.writer(changes_df.drop("before", "ts_ms"), process_batch)


def _build_consumer_stage(messages_df: DataFrame, out: str) -> DataStreamWriter:
    stage = Stage(messages_df.sparkSession, CONSUMER_STAGE_NAME, out)
    change_log = get_change_log(stage.spark, out)

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        with cached(decode_changes(repartition_small_scan(batch_df))) as decoded_df:
            quarantine_rejected(decoded_df, load, stage, REJECTED_CHANGE_SCHEMA)
            changes_df = select_valid_changes(decoded_df)
            append_to_log = partial(
                change_log.append_absent, changes_df, [*ROW_KEY_COLUMNS, "lsn"]
            )
            run_concurrently(
                stage.spark,
                [append_to_log, *_build_replica_merges(changes_df, out, load)],
            )

    return stage.writer(messages_df, process_batch)


def crm_changes_to_topics(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    broker: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Publish the change log, by default to `<out>/topics`, and return the topics' decoded changes.

    Messages without a valid change are counted and written to `<out>/quarantine/decode_changes`.
    """
    decode_stage = Stage(spark, "decode_changes", out)
    topics = open_topics(broker or f"{decode_stage.out}/topics")
    changes_df = stream_table(spark, tables, "crm_changes", pace.batch_size)
    run_stages([_build_publish_stage(changes_df, topics, decode_stage.out)], pace)
    decoded_df = decode_changes(topics.read(spark, CRM_TOPICS))
    quarantine_rejected(
        decoded_df, Load("topics", 0), decode_stage, REJECTED_CHANGE_SCHEMA
    )
    return flatten_changes(select_valid_changes(decoded_df))


def crm_change_replication(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    broker: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Replicate the three CRM tables from the change log, or from its topics if a broker is given.

    Snapshot reads are treated as regular changes. Deleted rows are kept as tombstones, so that an
    older change arriving after the delete cannot restore them.
    """
    out = out or new_output_path(spark, "crm_replica")
    if broker:
        stage = _build_consumer_stage(
            open_topics(broker).subscribe(spark, CRM_TOPICS, pace.batch_size), out
        )
    else:
        stage = _build_replication_stage(
            stream_table(spark, tables, "crm_changes", pace.batch_size), out
        )
    run_stages([stage], pace)
    return _read_all_replicas(spark, out)


def crm_end_to_end(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    broker: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Publish the change log to topics, consume them into replica tables and return the replicas."""
    out = out or new_output_path(spark, "crm_chain")
    topics = open_topics(broker or f"{out}/topics")
    stages = [
        _build_publish_stage(
            stream_table(spark, tables, "crm_changes", pace.batch_size), topics, out
        ),
        _build_consumer_stage(topics.subscribe(spark, CRM_TOPICS), out),
    ]
    run_stages(stages, pace)
    return _read_all_replicas(spark, out)


def ingest_change_topics(
    spark: SparkSession, broker: str, out: str, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Ingest a CDC connector's topics into a change log and replicas, and return a reconciliation report.

    The report has one row per source row referenced by a message, with the counts of distinct logged
    changes and distinct quarantined payloads, the latest log sequence number (LSN), and the row's current
    values unless it was deleted.
    """
    messages_df = open_topics(broker).subscribe(spark, CRM_TOPICS, pace.batch_size)
    run_stages([_build_consumer_stage(messages_df, out)], pace)

    changes_by_key = get_change_log(spark, out).read().groupBy(ROW_KEY_COLUMNS)
    change_stats_df = changes_by_key.agg(
        count("*").alias("changes"),
        F.max("lsn").alias("last_lsn"),
        max_by(isnotnull("after"), "lsn").alias("has_image"),
    )
    rejected_by_key = read_quarantine(
        Stage(spark, CONSUMER_STAGE_NAME, out), REJECTED_CHANGE_SCHEMA
    ).groupBy(ROW_KEY_COLUMNS)
    quarantine_counts_df = rejected_by_key.agg(
        count_distinct("msg_value").alias("quarantined")
    )
    account_id = when(col("source_table") == "devices", col("account_id")).otherwise(
        col("row_key")
    )
    return (
        change_stats_df.join(quarantine_counts_df, ROW_KEY_COLUMNS, "full")
        .join(_read_all_replicas(spark, out), ROW_KEY_COLUMNS, "left")
        .fillna(0, ["changes", "quarantined"])
        .withColumns({"is_live": isnotnull("lsn")})
        .withColumn("account_id", when(col("is_live") & col("has_image"), account_id))
        .select(
            *ROW_KEY_COLUMNS,
            "changes",
            "quarantined",
            "last_lsn",
            "is_live",
            "account_id",
            *CRM_IMAGE_SCHEMA,
        )
    )
