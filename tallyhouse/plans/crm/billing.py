"""Attribute usage to customers. Records are aggregated by MSISDN before being joined to accounts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, when

from tallyhouse.functions.pricing import call_cost, data_cost
from tallyhouse.functions.times import MILLISECOND, period_start
from tallyhouse.operators.intervals import as_of_join
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.crm.current import (
    get_current_rows,
    get_latest_devices,
    get_msisdn_owners,
)
from tallyhouse.plans.crm.history import build_ownership_timeline
from tallyhouse.plans.usage.costs import compute_hourly_costs
from tallyhouse.plans.usage.records import (
    filter_billable,
    event_date,
    read_usage,
    compute_subscriber_totals,
    usage_aggregates,
)
from tallyhouse.schemas import DEVICE_FIELDS
from tallyhouse.sinks.prepared_table import rebuild
from tallyhouse.sources.tables import read_table
from tallyhouse.workspace import materialize


def running_balances(
    changes: DataFrame, usage_log: DataFrame, forex_ticks: DataFrame
) -> DataFrame:
    """Compute each account's cost and running balance for every hour with usage.

    Hours without an exchange rate contribute 0 WAK.
    """
    owners = get_msisdn_owners(changes, "owner_name", "email")
    customers = owners.join(get_latest_devices(changes), "account_id", "left")
    cost_wak = coalesce("total_cost_wak", lit(0.0))
    # Each account has one MSISDN and each MSISDN has one row per hour, so window partitions are
    # small and reuse the join's partitioning.
    running_window = (
        Window.partitionBy("msisdn")
        .orderBy("hour_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        compute_hourly_costs(usage_log, forex_ticks)
        .join(customers, "msisdn")
        .select(
            "account_id",
            "hour_start",
            "owner_name",
            "email",
            "device_id",
            *DEVICE_FIELDS,
            col("total_cost_zar").alias("hour_cost_zar"),
            cost_wak.alias("hour_cost_wak"),
            "rate_missing",
            F.sum(cost_wak).over(running_window).alias("running_balance_wak"),
        )
    )


def usage_by_holder(changes: DataFrame, usage_log: DataFrame) -> DataFrame:
    """Compute daily record counts and cost by MSISDN and the account that owned it at event time.

    A record's exact timestamp matters only between its MSISDN's first and last ownership change of
    the day. Other records are aligned to midnight or to that last change and pre-aggregated, which
    leaves about one row per MSISDN and day for the as-of join.
    """
    timeline = materialize(build_ownership_timeline(changes))
    change_bounds = timeline.groupBy(
        "msisdn", col("time").cast("date").alias("event_date")
    ).agg(F.min("time").alias("first"), F.max("time").alias("last"))
    event_time = col("event_time")
    # Commit timestamps have millisecond precision, so truncating event times cannot change the owner.
    capped_time = least(period_start(event_time, MILLISECOND), "last")
    midnight = col("event_date").cast("timestamp_ntz")
    lookup_time = when(event_time >= col("first"), capped_time).otherwise(midnight)
    usage = (
        skew_join(
            filter_billable(usage_log).select("*", event_date()),
            change_bounds,
            ["msisdn", "event_date"],
            "left",
        )
        .groupBy("msisdn", "event_date", lookup_time.alias("time"))
        .agg(*usage_aggregates())
    )
    return (
        as_of_join(usage, timeline, "msisdn")
        .groupBy("msisdn", col("claim.account_id").alias("account_id"), "event_date")
        .agg(
            F.sum(col("data_records") + col("calls")).alias("records"),
            (call_cost(F.sum("total_seconds")) + data_cost(F.sum("total_bytes"))).alias(
                "cost_zar"
            ),
        )
    )


def crm_running_balance(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Rebuild the prepared table of hourly running balances in WAK, with owner and device details."""
    changes = read_table(spark, tables, "crm_changes")
    forex_ticks = read_table(spark, tables, "forex_raw")
    balances = running_balances(changes, read_usage(spark, tables), forex_ticks)
    return rebuild(balances, out, "running_balances", run_time)


def usage_by_owner(spark: SparkSession, tables: str) -> DataFrame:
    """Return usage totals per MSISDN with its current account, flagging MSISDNs that have no owner."""
    usage = compute_subscriber_totals(read_usage(spark, tables))
    owners = get_msisdn_owners(read_table(spark, tables, "crm_changes"), "owner_name")
    return usage.join(owners, "msisdn", "left").select(
        "msisdn",
        "account_id",
        "owner_name",
        coalesce("holders", lit(0)).alias("holders"),
        col("account_id").isNull().alias("unowned"),
        *usage.drop("msisdn").columns,
    )


def usage_owner_at_event_time(spark: SparkSession, tables: str) -> DataFrame:
    """Bill usage to the account that owned the MSISDN at event time, since MSISDNs can be reassigned."""
    return usage_by_holder(
        read_table(spark, tables, "crm_changes"), read_usage(spark, tables)
    )


def state_daily_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Compute daily revenue by the state in the owner's current address. `state` is null if unknown."""
    changes = read_table(spark, tables, "crm_changes")
    owner_states = get_msisdn_owners(changes).join(
        get_current_rows(changes, "addresses", "state"), "account_id"
    )
    return (
        filter_billable(read_usage(spark, tables))
        .groupBy("msisdn", event_date())
        .agg(*usage_aggregates())
        .join(owner_states, "msisdn", "left")
        .groupBy("state", "event_date")
        .agg(
            count("*").alias("subscribers"),
            call_cost(F.sum("total_seconds")).alias("call_revenue_zar"),
            data_cost(F.sum("total_bytes")).alias("data_revenue_zar"),
        )
    )
