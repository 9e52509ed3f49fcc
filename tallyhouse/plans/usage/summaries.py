"""Usage aggregated by time bucket: the analyst rollup and subscriber statements."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    inline,
    lit,
    minute,
    sort_array,
    struct,
    when,
)

from tallyhouse.functions.times import (
    MINUTE,
    hour_start,
    time_literal,
    format_timestamp,
)
from tallyhouse.plans.usage.records import filter_billable, read_usage
from tallyhouse.sinks.files import write_json
from tallyhouse.sinks.prepared_table import rebuild
from tallyhouse.workspace import new_output_path

ROLLUP_MINUTES = (15, 30, 60)
RANGE_FORMAT = "%Y%m%d%H%M%S"


def build_usage_rollup(usage_df: DataFrame) -> DataFrame:
    """Aggregate record counts and volume per subscriber and type into 15-, 30- and 60-minute buckets.

    A single shuffle produces hourly rows with columns for each quarter hour; all buckets are summed
    from those columns.
    """
    group_keys = ["msisdn", "category", "usage_type"]
    step = min(ROLLUP_MINUTES)
    amounts_by_offset = {
        offset: when(col("quarter") == offset, col("amount"))
        for offset in range(0, 60, step)
    }
    event_time = col("event_time")
    hourly_df = (
        filter_billable(usage_df)
        .withColumn("quarter", minute(event_time) - minute(event_time) % step)
        .groupBy(*group_keys, hour_start(event_time))
        .agg(
            *[
                count(amount).alias(f"events_{offset}")
                for offset, amount in amounts_by_offset.items()
            ],
            *[
                F.sum(amount.otherwise(0)).alias(f"total_{offset}")
                for offset, amount in amounts_by_offset.items()
            ],
        )
    )

    def build_bucket(size: int, offset: int) -> Column:
        quarters = range(offset, offset + size, step)
        return struct(
            lit(size).alias("size_min"),
            (col("hour_start") + offset * MINUTE).alias("bucket_start"),
            *[
                sum(col(f"{name}_{q}") for q in quarters).alias(name)
                for name in ("events", "total")
            ],
        )

    buckets = array(
        *[
            build_bucket(size, offset)
            for size in ROLLUP_MINUTES
            for offset in range(0, 60, size)
        ]
    )
    non_empty_df = hourly_df.select(*group_keys, inline(buckets)).filter(
        col("events") > 0
    )
    return non_empty_df.select(
        "size_min", "bucket_start", *group_keys, "events", "total"
    )


def usage_rollup_15_30_60(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Rebuild the prepared table of usage in 15-, 30- and 60-minute buckets."""
    return rebuild(
        build_usage_rollup(read_usage(spark, tables)), out, "usage_rollup", run_time
    )


def build_statements(
    usage_df: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Build one statement per subscriber listing hourly usage totals within a time range.

    Both bounds are optional and inclusive. Records are aggregated before `collect_list`, so each
    array has one entry per hour and type regardless of the subscriber's record count.
    """
    billable_df = filter_billable(usage_df)
    event_time = col("event_time")
    if start:
        billable_df = billable_df.filter(event_time >= time_literal(start))
    if end:
        billable_df = billable_df.filter(event_time <= time_literal(end))
    hourly_df = (
        billable_df.groupBy(
            "msisdn", "category", "usage_type", "measure", hour_start(event_time)
        )
        .agg(F.sum("amount").alias("total"))
        .withColumn("start_time", format_timestamp(col("hour_start")))
    )
    entry = struct("category", "usage_type", "start_time", "total", "measure")
    return hourly_df.groupBy("msisdn").agg(
        lit(str(start or "")).alias("start_time"),
        lit(str(end or "")).alias("end_time"),
        sort_array(collect_list(entry)).alias("usage"),
    )


def _parse_range_bound(text: str | None) -> datetime | None:
    if text and len(text) != len("YYYYMMDDHHMMSS"):
        raise ValueError(f"{text!r} is not written YYYYMMDDHHMMSS")
    return datetime.strptime(text, RANGE_FORMAT) if text else None


def usage_statement(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    msisdn: str | None = None,
    start_time: str | None = None,
    end_time: str | None = None,
) -> DataFrame:
    """Write a JSON statement for one or all subscribers to `<out>/statements` and return their entries.

    The optional `start_time` and `end_time` bounds use the format YYYYMMDDHHMMSS.
    """
    out = out or new_output_path(spark, "statements")
    usage_df = read_usage(spark, tables)
    if msisdn is not None:
        usage_df = usage_df.filter(col("msisdn") == msisdn)
    statements_df = build_statements(
        usage_df, _parse_range_bound(start_time), _parse_range_bound(end_time)
    )
    output_path = write_json(statements_df, out, "statements")
    return spark.read.json(output_path, schema=statements_df.schema).select(
        "msisdn", inline("usage")
    )
