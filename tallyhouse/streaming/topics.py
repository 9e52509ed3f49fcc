"""Message topics backed by a Kafka cluster or a shared directory.

Messages follow MESSAGE_SCHEMA. Publishers supply topic, msg_key, msg_value and origin.
The origin identifies the message's source and is sent as a header.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, get, lit, pmod, struct, xxhash64

from tallyhouse import filesystem
from tallyhouse.functions.times import to_utc_ntz, time_literal, utc_now
from tallyhouse.schemas import TABLE_SCHEMAS, to_ddl
from tallyhouse.sinks.journal import Journal, Load
from tallyhouse.sources.tables import (
    create_file_stream_reader,
    create_empty_df,
    stream_table,
)

MESSAGE_SCHEMA = {**TABLE_SCHEMAS["topic_messages"], "origin": "string"}
KAFKA_PREFIX = "kafka://"


@dataclass(frozen=True)
class FolderTopics:
    """A file-based broker substitute that stores messages as Parquet under `<path>/<topic>/<load>`."""

    path: str
    partitions: int = 64

    def subscribe(
        self, spark: SparkSession, topics: Sequence[str], batch_size: int | None = None
    ) -> DataFrame:
        """Stream the topics' messages from the earliest offset."""
        reader = create_file_stream_reader(spark, batch_size).schema(
            to_ddl(MESSAGE_SCHEMA)
        )
        return reader.parquet(self._folders(topics), recursiveFileLookup=True)

    def read(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Read all messages currently in the topics."""
        if not filesystem.exists(spark, self._folders(topics)):
            return create_empty_df(spark, MESSAGE_SCHEMA)
        return spark.read.schema(to_ddl(MESSAGE_SCHEMA)).parquet(
            self._folders(topics), recursiveFileLookup=True
        )

    def publish(self, messages: DataFrame, load: Load) -> None:
        """Publish a micro-batch exactly once, with offsets higher than all previous ones.

        Messages are written to a staging directory, then moved into each topic that does not yet have the load.
        """
        spark = messages.sparkSession
        offset = Journal(spark, self.path).new_ids(messages)
        partition = pmod(
            xxhash64(coalesce("msg_key", "msg_value")), lit(self.partitions)
        )
        broker_columns = {
            "partition_no": partition,
            "msg_offset": offset,
            "broker_ts": time_literal(utc_now()),
        }
        staging_path = f"{self.path}/_drafts/{load.source}"
        rows = messages.withColumns(broker_columns).select(
            *MESSAGE_SCHEMA, col("topic").alias("to")
        )
        rows.write.parquet(staging_path, mode="overwrite", partitionBy="to")
        for partition_dir in filesystem.names(spark, f"{staging_path}/to=*"):
            target_path = (
                f"{self.path}/{partition_dir.removeprefix('to=')}/{load.label}"
            )
            if not filesystem.exists(spark, target_path):
                filesystem.rename(spark, f"{staging_path}/{partition_dir}", target_path)

    def _folders(self, topics: Sequence[str]) -> str:
        """Return a glob for only these topics, so a consumer does not list or track other topics' files."""
        return f"{self.path}/{{{','.join(sorted(set(topics)))}}}"


@dataclass(frozen=True)
class KafkaTopics:
    """Topics on a Kafka cluster. Requires the spark-sql-kafka-0-10 package."""

    servers: str

    def subscribe(
        self, spark: SparkSession, topics: Sequence[str], batch_size: int | None = None
    ) -> DataFrame:
        """Stream the topics' messages from the earliest offset."""
        rate_limit = {"maxOffsetsPerTrigger": batch_size} if batch_size else {}
        return from_kafka(
            spark.readStream.load(format="kafka", **self._options(topics), **rate_limit)
        )

    def read(self, spark: SparkSession, topics: Sequence[str]) -> DataFrame:
        """Read all messages currently in the topics."""
        return from_kafka(spark.read.load(format="kafka", **self._options(topics)))

    def publish(self, messages: DataFrame, load: Load) -> None:
        """Publish messages at least once: Spark's Kafka writer resends a replayed load."""
        to_kafka(messages).write.option("kafka.bootstrap.servers", self.servers).save(
            format="kafka"
        )

    def _options(self, topics: Sequence[str]) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }


Topics = FolderTopics | KafkaTopics


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to MESSAGE_SCHEMA."""
    origin_headers = F.filter("headers", lambda header: header["key"] == "origin")
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("msg_offset"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
        to_utc_ntz(col("timestamp")).alias("broker_ts"),
        get(origin_headers, 0)["value"].cast("string").alias("origin"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to rows for Spark's Kafka sink."""
    header = struct(
        lit("origin").alias("key"), col("origin").cast("binary").alias("value")
    )
    rows = messages.select("topic", "msg_key", "msg_value", array(header))
    return rows.toDF("topic", "key", "value", "headers")


def open_topics(address: str) -> Topics:
    """Return the topic backend for a `kafka://host:port,...` address or a directory path."""
    if address.startswith(KAFKA_PREFIX):
        return KafkaTopics(address.removeprefix(KAFKA_PREFIX))
    return FolderTopics(address)


def subscribe(
    spark: SparkSession,
    tables: str,
    broker: str | None,
    topics: Sequence[str],
    batch_size: int | None,
) -> DataFrame:
    """Stream messages from `broker` if given, otherwise from the raw `topic_messages` table."""
    if broker:
        return open_topics(broker).subscribe(spark, topics, batch_size)
    return stream_table(spark, tables, "topic_messages", batch_size).filter(
        col("topic").isin(*topics)
    )
