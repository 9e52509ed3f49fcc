"""Call statistics for the usage service.

Calls with a null duration are included in call counts but excluded from duration statistics.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    struct,
    try_divide,
)

from tallyhouse.functions.times import in_date_range
from tallyhouse.sources.files import read_parquet
from tallyhouse.sources.tables import read_table

CALL_DAY_SCHEMA = {
    "msisdn": "string",
    "call_date": "date",
    "total_calls": "bigint",
    "voice_calls": "bigint",
    "video_calls": "bigint",
    "timed_calls": "bigint",
    "total_duration_seconds": "bigint",
    "min_duration_seconds": "int",
    "max_duration_seconds": "int",
    "first_call": "timestamp_ntz",
    "last_call": "timestamp_ntz",
}


class UsageRequest(NamedTuple):
    """A subscriber lookup with optional, inclusive date bounds."""

    msisdn: str
    start: date | None = None
    end: date | None = None


def aggregate_daily_calls(
    calls_df: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Aggregate calls by subscriber and day. All reported statistics derive from these rows."""
    start_time = col("start_time")
    duration = col("call_duration_sec")
    return (
        calls_df.filter(
            col("msisdn").isNotNull() & in_date_range(start_time, start, end)
        )
        .groupBy("msisdn", start_time.cast("date").alias("call_date"))
        .agg(
            count("*").alias("total_calls"),
            count_if(col("call_type") == "voice").alias("voice_calls"),
            count_if(col("call_type") == "video").alias("video_calls"),
            count(duration).alias("timed_calls"),
            F.sum(duration).alias("total_duration_seconds"),
            F.min(duration).try_cast("int").alias("min_duration_seconds"),
            F.max(duration).try_cast("int").alias("max_duration_seconds"),
            F.min(start_time).alias("first_call"),
            F.max(start_time).alias("last_call"),
        )
    )


def format_daily_statistics(daily_df: DataFrame) -> DataFrame:
    """Format `aggregate_daily_calls` output for the service, with each subscriber's latest day first."""
    return daily_df.select(
        "msisdn",
        "call_date",
        "total_calls",
        "voice_calls",
        "video_calls",
        "total_duration_seconds",
        try_divide("total_duration_seconds", "timed_calls").alias(
            "avg_duration_seconds"
        ),
        "min_duration_seconds",
        "max_duration_seconds",
    ).orderBy("msisdn", desc("call_date"))


def _summary_aggregates() -> list[Column]:
    return [
        coalesce(F.sum("total_calls"), lit(0)).alias("total_calls"),
        *[
            F.sum(name).alias(name)
            for name in ("voice_calls", "video_calls", "total_duration_seconds")
        ],
        try_divide(F.sum("total_duration_seconds"), F.sum("timed_calls")).alias(
            "avg_duration_seconds"
        ),
        count("call_date").alias("active_days"),
        F.min("first_call").alias("first_call"),
        F.max("last_call").alias("last_call"),
    ]


def voice_daily_usage(
    spark: SparkSession, tables: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return call counts and duration statistics per subscriber and day."""
    return format_daily_statistics(
        aggregate_daily_calls(read_table(spark, tables, "cdr_voice"), start, end)
    )


def voice_usage_summary(
    spark: SparkSession, tables: str, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return each subscriber's call counts, durations, active days and first and last call times."""
    return (
        aggregate_daily_calls(read_table(spark, tables, "cdr_voice"), start, end)
        .groupBy("msisdn")
        .agg(*_summary_aggregates())
    )


def store_calls(
    spark: SparkSession,
    tables: str,
    store: str,
    start: date | None = None,
    end: date | None = None,
) -> None:
    """Write or overwrite a date range's partitions in the store that serves subscriber lookups.

    The store is partitioned by day and its files are sorted by MSISDN, so a lookup reads only the
    requested partitions and skips nearly all of their row groups.
    """
    daily_df = aggregate_daily_calls(
        read_table(spark, tables, "cdr_voice"), start, end
    ).orderBy("call_date", "msisdn")
    writer = daily_df.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(store, mode="overwrite", partitionBy="call_date")


def _read_daily_calls(
    spark: SparkSession, store: str, requests: Sequence[UsageRequest]
) -> DataFrame:
    msisdns, start_dates, end_dates = zip(*requests)
    min_date = min(start_dates) if all(start_dates) else None
    max_date = max(end_dates) if all(end_dates) else None
    daily_df = read_parquet(spark, store, CALL_DAY_SCHEMA)
    return daily_df.filter(
        col("msisdn").isin(*msisdns)
        & in_date_range(col("call_date"), min_date, max_date)
    )


def query_call_summaries(
    spark: SparkSession, store: str, requests: Sequence[UsageRequest]
) -> DataFrame:
    """Return one summary per request, numbered from 1, including requests with no matching calls."""
    request_structs = [
        struct(
            lit(request_no).alias("request_no"),
            lit(request.msisdn).alias("msisdn"),
            lit(request.start).cast("date").alias("start"),
            lit(request.end).cast("date").alias("end"),
        )
        for request_no, request in enumerate(requests, 1)
    ]
    requests_df = spark.tvf.inline(array(*request_structs)).alias("asked")
    daily_df = _read_daily_calls(spark, store, requests).alias("days")
    call_date = col("call_date")
    in_range = call_date.between(
        coalesce("start", call_date), coalesce("end", call_date)
    )
    joined_df = requests_df.join(
        daily_df, (col("asked.msisdn") == col("days.msisdn")) & in_range, "left"
    )
    return joined_df.groupBy("request_no", "asked.msisdn").agg(*_summary_aggregates())


def look_up_summary(
    spark: SparkSession,
    store: str,
    msisdn: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return one subscriber's call summary from the store."""
    return query_call_summaries(spark, store, [UsageRequest(msisdn, start, end)]).drop(
        "request_no"
    )


def look_up_days(
    spark: SparkSession,
    store: str,
    msisdn: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return one subscriber's daily call statistics from the store."""
    return format_daily_statistics(
        _read_daily_calls(spark, store, [UsageRequest(msisdn, start, end)])
    )
