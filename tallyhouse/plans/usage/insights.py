"""Approximate aggregates and models for network planning and marketing."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    explode,
    floor,
    greatest,
    hour,
    lit,
    log1p,
    min_by,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from tallyhouse.functions.times import HOUR, in_date_range
from tallyhouse.operators.clustering import k_means, standardize_features
from tallyhouse.operators.frequent import frequent_values
from tallyhouse.operators.graph import page_rank
from tallyhouse.operators.ordered import numbered
from tallyhouse.operators.reduce import totals
from tallyhouse.plans.usage.records import (
    FEEDS,
    event_date,
    read_usage,
    compute_subscriber_totals,
)
from tallyhouse.sources.tables import read_table
from tallyhouse.workspace import checkpoint

# A sketch keeps 2^13 hashes: it is exact up to that many values and has a standard error of 1.1%.
SKETCH_BITS = 13
DURATION_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def approx_tower_subscribers(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the number of distinct subscribers per tower and day.

    A theta sketch depends only on the set of MSISDNs, so row order and duplicates do not affect it.
    """
    sketch = theta_sketch_agg(xxhash64("msisdn"), SKETCH_BITS)
    return (
        read_usage(spark, tables)
        .dropna(subset=["msisdn", "tower_id", "event_time"])
        .groupBy("tower_id", event_date())
        .agg(
            count("*").alias("records"),
            theta_sketch_estimate(sketch).alias("approx_subscribers"),
        )
    )


def approx_call_duration_quantiles(
    spark: SparkSession, tables: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the median and the upper percentiles of call duration per day and call type."""
    accuracy = round(1 / rank_error)
    probabilities = list(DURATION_QUANTILES.values())
    estimates = percentile_approx(
        "call_duration_sec", probabilities, accuracy
    ).try_cast("array<int>")
    quantiles = [
        estimates[index].alias(name) for index, name in enumerate(DURATION_QUANTILES)
    ]
    return (
        read_table(spark, tables, "cdr_voice")
        .dropna(subset=["start_time", "call_duration_sec"])
        .groupBy(col("start_time").cast("date").alias("call_date"), "call_type")
        .agg(count("*").alias("calls"), *quantiles)
    )


def approx_heavy_websites(
    spark: SparkSession, tables: str, share: float = 0.002
) -> DataFrame:
    """Find heavy-hitter URLs that account for at least `share` of the data records with a URL."""
    heavy_hitters_df = frequent_values(
        read_table(spark, tables, "cdr_data"), "website_url", share
    )
    return heavy_hitters_df.withColumnsRenamed(
        {"count": "approx_records", "total": "total_records"}
    )


def call_graph_rank(
    spark: SparkSession, tables: str, iterations: int = 20
) -> DataFrame:
    """Rank phone numbers by PageRank over the call graph, excluding self-loops."""
    calls_df = read_table(spark, tables, "cdr_voice").filter(
        col("msisdn") != col("dest_nr")
    )
    ranks_df = page_rank(
        calls_df.select("msisdn", "dest_nr").toDF("source", "target"), iterations
    )
    return ranks_df.toDF("phone_number", "score", "calls_made", "calls_received")


def subscriber_usage_segments(
    spark: SparkSession, tables: str, segments: int = 4
) -> DataFrame:
    """Cluster subscribers by usage with k-means, initialized from data volume quantile buckets.

    The four usage totals are log-transformed so that a few very heavy users do not form their own
    cluster.
    """
    totals_df = compute_subscriber_totals(read_usage(spark, tables))
    ranked_df = checkpoint(numbered(totals_df, [], ["total_bytes", "msisdn"], "rank"))
    metric_cols = totals_df.drop("msisdn").columns
    features = {f"scaled_{name}": log1p(greatest(name, lit(0))) for name in metric_cols}
    scaled_df = standardize_features(ranked_df, features)
    initial_cluster = floor(
        (col("rank") - 1) * segments / max(ranked_df.count(), 1)
    ).cast("int")
    return scaled_df.select(
        *totals_df.columns,
        k_means(scaled_df, list(features), initial_cluster).alias("segment"),
    )


def hourly_traffic_forecast(
    spark: SparkSession,
    tables: str,
    day: date = date(2024, 1, 7),
    training_days: int = 6,
) -> DataFrame:
    """Forecast a day's record counts per category and hour from the same hour on preceding days.

    The forecast is a trimmed mean that excludes the highest and lowest counts, so a single spike
    or outage does not distort it. With fewer than three training days, the plain mean is used.
    """
    if training_days < 1:
        raise ValueError("a forecast needs at least one training day")
    event_time = col("event_time")
    counts_df = (
        read_usage(spark, tables)
        .filter(in_date_range(event_time, day - timedelta(days=training_days), day))
        .select(
            "category",
            datediff(lit(day), event_time).alias("days_before"),
            hour(event_time).alias("hour"),
        )
        .withColumn("records", lit(1))
    )
    categories = explode(lit([feed.category for feed in FEEDS]))
    zero_counts_df = spark.range(24 * (training_days + 1), numPartitions=1).select(
        categories, floor(col("id") / 24), col("id") % 24, lit(0)
    )

    training_counts = when(col("days_before") > 0, col("records"))
    trimmed_mean = (
        F.sum(training_counts) - F.max(training_counts) - F.min(training_counts)
    ) / (training_days - 2)
    return (
        totals(counts_df.union(zero_counts_df), ["category", "days_before", "hour"])
        .groupBy(
            "category",
            (lit(day).cast("timestamp_ntz") + col("hour") * HOUR).alias("hour_start"),
        )
        .agg(
            min_by("records", "days_before").alias("actual_records"),
            (trimmed_mean if training_days > 2 else avg(training_counts)).alias(
                "forecast_records"
            ),
        )
    )
