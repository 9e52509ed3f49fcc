"""Daily usage counters: table definition, subscriber lookups and reconciliation."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, isnotnull, lit, struct

from tallyhouse.functions.pricing import usage_cost
from tallyhouse.operators.reduce import totals
from tallyhouse.plans.usage.records import (
    EXACT_SUM_TYPE,
    FEED_NAMES,
    filter_billable,
    event_date,
    build_usage_log,
)
from tallyhouse.reporting import report
from tallyhouse.sinks.files import quarantine, write_parquet
from tallyhouse.sinks.merged_table import MergedTable
from tallyhouse.sinks.partitioning import by_day
from tallyhouse.sources.tables import read_table
from tallyhouse.workspace import materialize, scratch_folder

COUNTER_KEYS = {
    "msisdn": "string",
    "event_date": "date",
    "category": "string",
    "usage_type": "string",
}
COUNTER_SCHEMA = {**COUNTER_KEYS, "records": "bigint", "total": EXACT_SUM_TYPE}

_OVERFLOW_RISK_THRESHOLD = 2**55


def get_counter_table(spark: SparkSession, path: str) -> MergedTable:
    """Return the table of record counts and usage (bytes or seconds) per subscriber, day and type.

    The table is safe to read while a stream writes to it.
    """
    aggregate_totals = partial(totals, keys=list(COUNTER_KEYS))
    return MergedTable(
        spark,
        path,
        COUNTER_SCHEMA,
        by_day("event_date", sorted_by=("msisdn",)),
        aggregate_totals,
    )


def to_counter_increments(data_df: DataFrame, voice_df: DataFrame) -> DataFrame:
    """Convert each record with a subscriber and an event time to a counter increment."""
    usage_df = filter_billable(build_usage_log(data_df, voice_df, EXACT_SUM_TYPE))
    increments_df = usage_df.select(
        "msisdn", event_date(), "category", "usage_type", lit(1), "amount"
    )
    return increments_df.toDF(*COUNTER_SCHEMA)


def _fits_bigint(sums: Sequence[str]) -> Column:
    return reduce(
        and_, [F.col(name).try_cast("bigint").eqNullSafe(F.col(name)) for name in sums]
    )


def cast_sums_to_bigint(df: DataFrame, sums: Sequence[str]) -> DataFrame:
    """Cast the `sums` columns to bigint, dropping the overflowing rows that `quarantine_oversized` reports."""
    return df.filter(_fits_bigint(sums)).withColumns(
        {name: F.col(name).try_cast("bigint") for name in sums}
    )


def quarantine_oversized(
    table: MergedTable, sums: Sequence[str], out: str, table_name: str
) -> None:
    """Report rows whose sums overflow bigint and write them to `<out>/quarantine/<table_name>_oversized`."""
    # A sum spans only a few runs, so it can overflow only if one of them holds a very large partial sum.
    # File statistics usually rule that out without a full scan.
    may_overflow = reduce(
        or_,
        [
            (col > _OVERFLOW_RISK_THRESHOLD) | (col < -_OVERFLOW_RISK_THRESHOLD)
            for col in map(F.col, sums)
        ],
    )
    if not table.read_runs().filter(may_overflow).count():
        return
    oversized_df = table.read().filter(~_fits_bigint(sums))
    if count := oversized_df.count():
        report("totals_too_large", logging.ERROR, table=table_name, rows=count)
        quarantine(oversized_df, out, f"{table_name}_oversized")


def price_counters(counters_df: DataFrame) -> DataFrame:
    """Convert stored counters to their published schema, adding `cost_zar`."""
    cost = usage_cost(F.col("category"), F.col("total"))
    return cast_sums_to_bigint(counters_df, ["total"]).withColumn("cost_zar", cost)


def look_up_daily_usage(
    spark: SparkSession,
    store: str,
    msisdn: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return one subscriber's counters, latest day first, reading only the partitions in the date range."""
    counters_df = (
        get_counter_table(spark, store)
        .read_days(start, end)
        .filter(F.col("msisdn") == msisdn)
    )
    return price_counters(counters_df).orderBy(
        desc("event_date"), "category", "usage_type"
    )


def reconcile_counters(
    spark: SparkSession, tables: str, store: str, out: str
) -> DataFrame:
    """Audit a counter table against the raw records, repair it, and return the mismatched counters.

    Raw records are deduplicated on all columns except arrival time. Differences are first written to
    `<out>/differences/audit=<table version>`, then a single journal entry replaces the affected day
    partitions, so an interrupted repair is safe to rerun. Stop the table's stream while this runs.
    """
    table = get_counter_table(spark, store)
    version = table.journal.latest().get("entry", 0)
    feed_dfs = (
        read_table(spark, tables, name).drop("created_at").distinct()
        for name in FEED_NAMES
    )
    metrics = struct("records", "total")
    stored_df = table.read().select(*COUNTER_KEYS, metrics.alias("stored"))
    actual_df = table.combine(to_counter_increments(*feed_dfs)).select(
        *COUNTER_KEYS, metrics.alias("actual")
    )
    # Use groupBy instead of a join so that counters with a null usage type also match.
    grouped = stored_df.unionByName(actual_df, allowMissingColumns=True).groupBy(
        *COUNTER_KEYS
    )
    agg_exprs = [F.max(name).alias(name) for name in ("stored", "actual")]

    with scratch_folder(spark) as scratch_dir:
        comparison_df = materialize(grouped.agg(*agg_exprs), scratch_dir)
        mismatched_df = comparison_df.filter(
            "not stored.total <=> actual.total"
        ).selectExpr(
            *COUNTER_KEYS, "stored.total AS stored_total", "actual.total AS true_total"
        )
        path = write_parquet(mismatched_df, out, f"differences/audit={version}")
        if affected_days := table.partitioning.names_in(
            comparison_df.filter("not stored <=> actual")
        ):
            repaired_df = comparison_df.filter(
                isnotnull("actual")
                & F.col("event_date").cast("string").isin(affected_days)
            )
            table.replace(affected_days, repaired_df.select(*COUNTER_KEYS, "actual.*"))
    differences_df = spark.read.schema(mismatched_df.schema).parquet(path)
    level = logging.WARNING if affected_days else logging.INFO
    report(
        "counters_audited",
        level,
        wrong=differences_df.count(),
        repaired_days=affected_days,
    )
    return cast_sums_to_bigint(differences_df, ["stored_total", "true_total"])
