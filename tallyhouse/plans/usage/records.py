"""Normalize data and call records to a common schema."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, lit, when

from tallyhouse.schemas import DATA_RECORD_SCHEMA, VOICE_RECORD_SCHEMA, Schema
from tallyhouse.sources.tables import read_table

# Streams sum amounts in this type so that no message can cause an overflow and fail the query.
EXACT_SUM_TYPE = "decimal(38,0)"
TOTAL_COLUMN_NAMES = {
    "up_bytes": "total_up_bytes",
    "down_bytes": "total_down_bytes",
    "call_duration_sec": "total_duration_sec",
}


class Feed(NamedTuple):
    """Definition of a usage feed. `name` identifies its table, topic and landing directory.

    `time`, `usage_type` and `amounts` name its event time, usage type and usage amount fields.
    """

    name: str
    category: str
    measure: str
    fields: Schema
    time: str
    usage_type: str
    amounts: tuple[str, ...]

    def amount(self, dtype: str = "bigint") -> Column:
        """Return a record's total bytes or seconds, treating nulls as 0."""
        first, *rest = (
            coalesce(col(name).cast(dtype), lit(0)) for name in self.amounts
        )
        return sum(rest, first)

    def for_billing(self) -> "Feed":
        """Return a copy of this feed with only the fields required for billing."""
        required_fields = ("msisdn", self.usage_type, *self.amounts, self.time)
        return self._replace(
            fields={name: self.fields[name] for name in required_fields}
        )

    def in_common_shape(
        self, records_df: DataFrame, amount_type: str = "bigint"
    ) -> DataFrame:
        """Normalize records to include event_time, usage_type, feed, category, measure and amount."""
        renamed_df = records_df.withColumnsRenamed(
            {self.time: "event_time", self.usage_type: "usage_type"}
        )
        metadata_cols = {
            "feed": lit(self.name),
            "category": lit(self.category),
            "measure": lit(self.measure),
        }
        return renamed_df.withColumns(
            {**metadata_cols, "amount": self.amount(amount_type)}
        )


DATA_FEED = Feed(
    name="cdr_data",
    category="data",
    measure="bytes",
    fields=DATA_RECORD_SCHEMA,
    time="event_datetime",
    usage_type="data_type",
    amounts=("up_bytes", "down_bytes"),
)
VOICE_FEED = Feed(
    name="cdr_voice",
    category="call",
    measure="seconds",
    fields=VOICE_RECORD_SCHEMA,
    time="start_time",
    usage_type="call_type",
    amounts=("call_duration_sec",),
)
FEEDS = (DATA_FEED, VOICE_FEED)
BILLING_FEEDS = tuple(feed.for_billing() for feed in FEEDS)
FEED_NAMES = [feed.name for feed in FEEDS]


def build_usage_log(
    data_df: DataFrame, voice_df: DataFrame, amount_type: str = "bigint"
) -> DataFrame:
    """Union data and call records, casting amounts to `amount_type` and filling missing columns with null."""
    calls_df = VOICE_FEED.in_common_shape(voice_df, amount_type)
    return DATA_FEED.in_common_shape(data_df, amount_type).unionByName(
        calls_df, allowMissingColumns=True
    )


def union_feed_records(data_df: DataFrame, voice_df: DataFrame) -> DataFrame:
    """Union data and call records, keeping the feed name and the producer-supplied fields."""
    common_cols = ["feed", "msisdn", "event_time", "tower_id", "usage_type"]
    feed_specific_cols = [
        "up_bytes",
        "down_bytes",
        "ip_address",
        "website_url",
        "dest_nr",
        "call_duration_sec",
    ]
    return build_usage_log(data_df, voice_df).select(*common_cols, *feed_specific_cols)


def read_usage(spark: SparkSession, tables: str) -> DataFrame:
    """Read the raw data and voice tables as a single usage log."""
    return build_usage_log(*(read_table(spark, tables, name) for name in FEED_NAMES))


def filter_billable(usage_df: DataFrame) -> DataFrame:
    """Keep records with a non-null subscriber and event time."""
    return usage_df.filter(isnotnull("msisdn") & isnotnull("event_time"))


def event_date() -> Column:
    """Return the date of a usage record's `event_time`."""
    return col("event_time").cast("date").alias("event_date")


def usage_aggregates() -> list[Column]:
    """Return the usage log's aggregate expressions: data_records, calls, total_bytes and total_seconds."""
    is_data = col("category") == DATA_FEED.category
    amount = col("amount")
    return [
        count_if(is_data).alias("data_records"),
        count_if(~is_data).alias("calls"),
        F.sum(when(is_data, amount).otherwise(0)).alias("total_bytes"),
        F.sum(when(is_data, 0).otherwise(amount)).alias("total_seconds"),
    ]


def compute_subscriber_totals(usage_df: DataFrame) -> DataFrame:
    """Compute `usage_aggregates` per subscriber, including records with a null event time."""
    return (
        usage_df.filter(isnotnull("msisdn")).groupBy("msisdn").agg(*usage_aggregates())
    )


def usage_unified_log(spark: SparkSession, tables: str) -> DataFrame:
    """Return every data and call record with its amount and unit of measure."""
    columns = [
        "msisdn",
        "tower_id",
        "event_time",
        "category",
        "usage_type",
        "amount",
        "measure",
    ]
    return read_usage(spark, tables).select(columns)
