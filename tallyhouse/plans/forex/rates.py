"""Hourly exchange rates for converting usage costs from ZAR to WAK.

There is no direct quote, so the cross rate is derived from MRVZAR (ZAR per MRV) and WAKMRV (MRV per WAK).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from tallyhouse.functions.pricing import mid_price
from tallyhouse.functions.times import hour_start
from tallyhouse.operators.joins import skew_join
from tallyhouse.sources.tables import read_table

PAIRS = ("mrvzar", "wakmrv")
QUOTE_SUMS_SCHEMA = {
    "hour_start": "timestamp_ntz",
    **{f"{pair}_ticks": "bigint" for pair in PAIRS},
    **{f"{pair}_sum": "decimal(28,6)" for pair in PAIRS},
}


def aggregate_hourly_quotes(ticks: DataFrame) -> DataFrame:
    """Return each pair's hourly tick count and sum of mid prices. Both are additive across loads."""
    price = mid_price(col("bid_price"), col("ask_price"))
    price_by_pair = {
        pair: when(col("pair_name") == pair.upper(), price) for pair in PAIRS
    }
    return (
        ticks.filter(col("pair_name").isin([pair.upper() for pair in PAIRS]))
        .groupBy(hour_start("tick_ts"))
        .agg(
            *[count(price_by_pair[pair]).alias(f"{pair}_ticks") for pair in PAIRS],
            *[F.sum(price_by_pair[pair]).alias(f"{pair}_sum") for pair in PAIRS],
        )
    )


def compute_hourly_rates(sums: DataFrame) -> DataFrame:
    """Compute each pair's mean price from `aggregate_hourly_quotes` output, and their product as `zar_per_wak`."""
    avg_cols = {
        f"{pair}_avg": try_divide(
            col(f"{pair}_sum").cast("double"), col(f"{pair}_ticks")
        )
        for pair in PAIRS
    }
    hourly_averages = sums.withColumns(avg_cols).drop(
        *[f"{pair}_sum" for pair in PAIRS]
    )
    return hourly_averages.withColumn(
        "zar_per_wak", col("mrvzar_avg") * col("wakmrv_avg")
    )


def add_exchange_rate(df: DataFrame, sums: DataFrame) -> DataFrame:
    """Add `zar_per_wak` by joining on `hour_start`. The rate is null if either pair had no ticks that hour."""
    return skew_join(
        df,
        compute_hourly_rates(sums).select("hour_start", "zar_per_wak"),
        ["hour_start"],
        "left",
    )


def forex_hourly_rates(spark: SparkSession, tables: str) -> DataFrame:
    """Return each pair's mean price and the ZAR-per-WAK cross rate for every hour with ticks."""
    return compute_hourly_rates(
        aggregate_hourly_quotes(read_table(spark, tables, "forex_raw"))
    )
