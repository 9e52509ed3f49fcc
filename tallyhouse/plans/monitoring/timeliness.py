"""Timeliness checks: feed gaps and ingestion latency."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from tallyhouse.functions.times import (
    MICROSECOND,
    SECOND,
    hour_start,
    count_whole_units,
)
from tallyhouse.operators.quantiles import exact_quantiles
from tallyhouse.operators.sessions import find_gaps
from tallyhouse.plans.usage.records import FEEDS
from tallyhouse.sources.tables import read_table

MAX_FEED_GAP = timedelta(minutes=15)
LATENCY_TARGET = timedelta(seconds=60)


def _read_usage_timestamps(spark: SparkSession, tables: str) -> DataFrame:
    feed_dfs = [
        read_table(spark, tables, f.name).select(lit(f.name), f.time, "created_at")
        for f in FEEDS
    ]
    return reduce(DataFrame.union, feed_dfs).toDF("feed", "time", "created_at")


def feed_gap_alerts(
    spark: SparkSession, tables: str, max_gap: timedelta = MAX_FEED_GAP
) -> DataFrame:
    """Return one alert per gap longer than `max_gap` in a usage feed or a currency pair's ticks."""
    ticks = read_table(spark, tables, "forex_raw").select(
        concat(lit("forex:"), "pair_name"), "tick_ts"
    )
    events = (
        _read_usage_timestamps(spark, tables)
        .select("feed", "time")
        .union(ticks)
        .dropna()
    )
    gap_seconds = count_whole_units(col("end") - col("start"), SECOND)
    gaps = find_gaps(events, "feed", "time", max_gap).withColumn(
        "gap_seconds", gap_seconds
    )
    return gaps.withColumnsRenamed({"start": "gap_start", "end": "gap_end"})


def usage_latency_report(
    spark: SparkSession, tables: str, target: timedelta = LATENCY_TARGET
) -> DataFrame:
    """Report ingestion latency per usage feed and arrival hour, with exact percentiles."""
    latency = count_whole_units(col("created_at") - col("time"), MICROSECOND).alias(
        "delay"
    )
    latencies = (
        _read_usage_timestamps(spark, tables)
        .dropna()
        .select("feed", hour_start("created_at"), latency)
    )
    counts = {
        "records": lit(1),
        "missed_target": (col("delay") >= target // MICROSECOND).cast("int"),
    }
    percentiles = {"median_delay_us": 50, "p95_delay_us": 95, "max_delay_us": 100}
    group_keys = ["feed", "hour_start"]
    return exact_quantiles(
        latencies.withColumns(counts),
        group_keys,
        "delay",
        percentiles,
        sums=list(counts),
    )
