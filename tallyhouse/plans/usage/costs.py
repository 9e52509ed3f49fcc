"""Usage cost calculations. Each record is attributed entirely to the day or hour in which it starts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, when

from tallyhouse.functions.pricing import (
    call_cost,
    data_cost,
    convert_to_wak,
    usage_cost,
)
from tallyhouse.functions.times import hour_start
from tallyhouse.plans.forex.rates import aggregate_hourly_quotes, add_exchange_rate
from tallyhouse.plans.usage.records import (
    DATA_FEED,
    VOICE_FEED,
    Feed,
    filter_billable,
    event_date,
    read_usage,
    usage_aggregates,
)
from tallyhouse.sources.tables import read_table


def compute_daily_costs(usage_log: DataFrame) -> DataFrame:
    """Compute volume and cost per subscriber, day and usage type. Amounts are summed before pricing."""

    def sum_for_feed(feed: Feed, column: str) -> Column:
        return when(col("category") == feed.category, coalesce(F.sum(column), lit(0)))

    return (
        filter_billable(usage_log)
        .groupBy("msisdn", event_date(), "category", "usage_type")
        .agg(
            sum_for_feed(DATA_FEED, "up_bytes").alias("total_up_bytes"),
            sum_for_feed(DATA_FEED, "down_bytes").alias("total_down_bytes"),
            sum_for_feed(VOICE_FEED, "call_duration_sec").alias("total_duration_sec"),
            usage_cost(col("category"), F.sum("amount")).alias("cost_zar"),
        )
    )


def compute_rounded_daily_costs(usage_log: DataFrame, wak_per_zar: float) -> DataFrame:
    """Compute daily cost with each record rounded half to even to a whole WAK, alongside the exact cost."""
    category = col("category")
    rounded_cost = rint(usage_cost(category, col("amount")) * wak_per_zar).cast(
        "bigint"
    )
    exact_cost = usage_cost(category, F.sum("amount")) * wak_per_zar
    grouped = filter_billable(usage_log).groupBy(
        "msisdn", event_date(), category, "usage_type"
    )
    return grouped.agg(
        F.sum(rounded_cost).alias("total_cost_wak"), exact_cost.alias("exact_cost_wak")
    )


def compute_hourly_costs(usage_log: DataFrame, ticks: DataFrame) -> DataFrame:
    """Compute cost per subscriber and hour in ZAR, and in WAK if the same hour has an exchange rate."""
    grouped = filter_billable(usage_log).groupBy("msisdn", hour_start("event_time"))
    call_cost_zar = call_cost(col("total_seconds"))
    data_cost_zar = data_cost(col("total_bytes"))
    total_cost_wak = convert_to_wak(call_cost_zar + data_cost_zar, col("zar_per_wak"))
    return add_exchange_rate(
        grouped.agg(*usage_aggregates()), aggregate_hourly_quotes(ticks)
    ).select(
        "msisdn",
        "hour_start",
        call_cost_zar.alias("call_cost_zar"),
        data_cost_zar.alias("data_cost_zar"),
        (call_cost_zar + data_cost_zar).alias("total_cost_zar"),
        total_cost_wak.alias("total_cost_wak"),
        total_cost_wak.isNull().alias("rate_missing"),
    )


def daily_usage_cost(spark: SparkSession, tables: str) -> DataFrame:
    """Return each subscriber's daily volume and exact cost in ZAR, by usage type."""
    return compute_daily_costs(read_usage(spark, tables))


def daily_usage_cost_compat(
    spark: SparkSession, tables: str, wak_per_zar: float = 1.0
) -> DataFrame:
    """Return daily cost as accumulated by integer counters, for reconciliation with the exact cost."""
    return compute_rounded_daily_costs(read_usage(spark, tables), wak_per_zar)


def hourly_usage_cost_wak(spark: SparkSession, tables: str) -> DataFrame:
    """Return each subscriber's hourly cost, converted to WAK at that hour's mean exchange rates."""
    return compute_hourly_costs(
        read_usage(spark, tables), read_table(spark, tables, "forex_raw")
    )
