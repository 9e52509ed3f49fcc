"""Incremental daily data usage totals that account for late-arriving records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from tallyhouse.functions.times import in_date_range
from tallyhouse.plans.usage.records import DATA_FEED, filter_billable, event_date
from tallyhouse.reporting import report
from tallyhouse.sinks.journal import Load
from tallyhouse.sinks.merged_table import MergedTable
from tallyhouse.sinks.partitioning import by_day
from tallyhouse.sources.tables import read_table
from tallyhouse.workspace import materialize, new_output_path, scratch_folder

LOAD_SOURCE = "arrival_day"
KEYS = ["msisdn", "event_date"]
COUNTERS = ("records", "total_bytes", "late_records", "loads")
TOTALS_SCHEMA = {
    "msisdn": "string",
    "event_date": "date",
    **dict.fromkeys(COUNTERS, "bigint"),
    # Arrival day of the row's latest load and the counter values merged from it so far.
    "latest": f"struct<day:date,{','.join(f'{name}:bigint' for name in COUNTERS)}>",
}


def compute_load_totals(records: DataFrame) -> DataFrame:
    """Aggregate billable records by subscriber, event date and arrival day (`day`)."""
    is_late = col("day") > col("event_date")
    return (
        filter_billable(DATA_FEED.in_common_shape(records))
        .groupBy("msisdn", event_date(), col("created_at").cast("date").alias("day"))
        .agg(
            count("*").alias("records"),
            F.sum("amount").alias("total_bytes"),
            lit(1).alias("loads"),
        )
        .withColumn("late_records", when(is_late, col("records")).otherwise(0))
        .withColumn("latest", struct("day", *COUNTERS))
    )


def _merge_totals(rows: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in COUNTERS]
    return rows.groupBy(KEYS).agg(*sums, F.max("latest").alias("latest"))


def _compute_load_delta(load: DataFrame, stored_totals: DataFrame) -> DataFrame:
    """Return the counter deltas for records that have arrived since the load was last merged."""
    already_merged = stored_totals.select(
        *KEYS, "latest.day", col("latest").alias("merged")
    )
    deltas = {name: col(name) - coalesce(f"merged.{name}", lit(0)) for name in COUNTERS}
    return (
        load.join(already_merged, [*KEYS, "day"], "left")
        .withColumns(deltas)
        .filter("records > 0")
    )


def usage_late_row_refresh(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    through: date | None = None,
    loads_per_merge: int = 1,
) -> DataFrame:
    """Merge one load per arrival day, up to `through`, into the stored totals.

    The latest merged day may be incomplete, so the next run merges any new records for that day
    before processing later days. The source is read once for all pending loads, and each merge writes
    only changed rows. To catch up on a long backlog, increase `loads_per_merge`: this produces the
    same totals with fewer writes but fewer checkpoints to resume from.
    """
    if loads_per_merge < 1:
        raise ValueError("a merge takes at least one load")
    out = out or new_output_path(spark, "daily_totals")
    table = MergedTable(
        spark,
        f"{out}/daily_data_totals",
        TOTALS_SCHEMA,
        by_day("event_date"),
        _merge_totals,
    )
    last_load_ordinal = table.last_load(LOAD_SOURCE)
    resume_day = (
        None if last_load_ordinal is None else date.fromordinal(last_load_ordinal)
    )
    records = read_table(spark, tables, DATA_FEED.name).filter(
        in_date_range(col("created_at"), resume_day, through)
    )

    with scratch_folder(spark) as scratch_dir:
        pending = materialize(
            compute_load_totals(records).sortWithinPartitions("day"), scratch_dir
        )
        partitions_by_load_day = dict(
            pending.groupBy("day").agg(table.partitioning.names()).collect()
        )
        if resume_day in partitions_by_load_day:
            stored_totals = table.read(partitions_by_load_day.pop(resume_day))
            if changed := table.merge(
                _compute_load_delta(
                    pending.filter(col("day") == resume_day), stored_totals
                )
            ):
                report("load_merged", day=resume_day, changed_days=changed)
        pending_days = sorted(partitions_by_load_day)
        while pending_days:
            batch_days, pending_days = (
                pending_days[:loads_per_merge],
                pending_days[loads_per_merge:],
            )
            batch_totals = pending.filter(
                col("day").between(batch_days[0], batch_days[-1])
            )
            table.merge(batch_totals, Load(LOAD_SOURCE, batch_days[-1].toordinal()))
            for load_day in batch_days:
                report(
                    "load_merged",
                    day=load_day,
                    changed_days=partitions_by_load_day[load_day],
                )
    return table.read().select(*KEYS, *COUNTERS, col("latest.day").alias("last_load"))
