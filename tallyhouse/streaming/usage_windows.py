"""Event-time window aggregations of usage, with different strategies for late data."""

import logging
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, when

from tallyhouse.functions.times import HOUR, hour_start, format_interval, period_start
from tallyhouse.operators.reduce import totals
from tallyhouse.plans.usage.records import DATA_FEED
from tallyhouse.reporting import report
from tallyhouse.schemas import TABLE_SCHEMAS
from tallyhouse.sinks.journal import Load
from tallyhouse.sinks.log_table import LogTable
from tallyhouse.sinks.merged_table import MergedTable
from tallyhouse.sinks.partitioning import by_day, unpartitioned
from tallyhouse.sources.tables import stream_table
from tallyhouse.streaming.runner import AVAILABLE_NOW, Pace, Stage
from tallyhouse.workspace import run_concurrently

QUARTER_HOUR = timedelta(minutes=15)
ALLOWED_LATENESS = timedelta(minutes=10)

TOWER_LOAD_SCHEMA = {
    "tower_id": "bigint",
    "window_start": "timestamp_ntz",
    "window_end": "timestamp_ntz",
    "records": "bigint",
    "total_bytes": "bigint",
}
ON_TIME_SCHEMA = {
    "window_start": "timestamp_ntz",
    "data_type": "string",
    "records": "bigint",
    "total_bytes": "bigint",
    "late_records": "bigint",
}
CLOSED_WINDOW_SCHEMA = {
    "window_start": "timestamp_ntz",
    "call_type": "string",
    "calls": "bigint",
}
ARRIVALS_SCHEMA = {**CLOSED_WINDOW_SCHEMA, "newest": "timestamp_ntz"}
UPDATE_SCHEMA = {
    "hour_start": "timestamp_ntz",
    "emitted_at": "timestamp_ntz",
    "update_no": "bigint",
    "timing": "string",
    "calls": "bigint",
    "total_seconds": "bigint",
    "new_calls": "bigint",
    "new_seconds": "bigint",
}


def stream_sliding_tower_load(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    length: timedelta = HOUR,
    slide: timedelta = QUARTER_HOUR,
) -> DataFrame:
    """Maintain data record counts and bytes per tower over sliding windows. Late records are never dropped.

    Records are pre-aggregated into one pane per slide, so only pane totals are copied into overlapping windows.
    """
    if length % slide:
        raise ValueError("the window length must be a multiple of the slide")
    stage = Stage(spark, "tower_load", out)
    aggregate_totals = partial(totals, keys=["tower_id", "window_start", "window_end"])
    table = MergedTable(
        spark,
        f"{stage.out}/tower_load",
        TOWER_LOAD_SCHEMA,
        by_day("window_start"),
        aggregate_totals,
    )

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        window = F.window("pane", format_interval(length), format_interval(slide))
        windowed_df = totals(batch_df, ["tower_id", "pane"]).select(
            "tower_id", window, "records", "total_bytes"
        )
        updates_df = windowed_df.select(
            "tower_id", "window.*", "records", "total_bytes"
        ).toDF(*TOWER_LOAD_SCHEMA)
        table.merge(updates_df, load)

    usage_df = stream_table(spark, tables, DATA_FEED.name, pace.batch_size).dropna(
        subset=["tower_id", DATA_FEED.time]
    )
    pane = period_start(DATA_FEED.time, slide).alias("pane")
    traffic_df = usage_df.select(
        "tower_id",
        pane,
        lit(1).alias("records"),
        DATA_FEED.amount().alias("total_bytes"),
    )
    stage.run(traffic_df, process_batch, pace)
    return table.read()


def stream_late_usage(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    length: timedelta = QUARTER_HOUR,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Maintain data usage totals per window and data type from on-time records.

    A record is late if it arrived more than `lateness` after its window's end. Late records are
    counted separately and written to `<out>/late_records`. Using arrival time instead of a
    watermark makes the result independent of micro-batch boundaries.
    """
    stage = Stage(spark, "late_usage", out)
    aggregate_totals = partial(totals, keys=["window_start", "data_type"])
    table = MergedTable(
        spark,
        f"{stage.out}/usage_windows",
        ON_TIME_SCHEMA,
        by_day("window_start"),
        aggregate_totals,
    )
    side_output = LogTable(
        spark, f"{stage.out}/late_records", TABLE_SCHEMAS[DATA_FEED.name]
    )
    is_late = col("created_at") > col("window_start") + (length + lateness)

    def process_batch(batch_df: DataFrame, load: Load) -> None:
        windowed_df = batch_df.withColumn(
            "window_start", period_start(DATA_FEED.time, length)
        )
        updates_df = windowed_df.select(
            "window_start",
            "data_type",
            (~is_late).cast("int").alias("records"),
            when(is_late, 0).otherwise(DATA_FEED.amount()).alias("total_bytes"),
            is_late.cast("int").alias("late_records"),
        )
        append_late_records = partial(
            side_output.append, windowed_df.filter(is_late), load
        )
        run_concurrently(
            spark, [partial(table.merge, updates_df, load), append_late_records]
        )

    usage_df = stream_table(spark, tables, DATA_FEED.name, pace.batch_size)
    stage.run(
        usage_df.dropna(subset=[DATA_FEED.time, "created_at"]), process_batch, pace
    )
    return table.read()


def stream_closed_windows(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    length: timedelta = QUARTER_HOUR,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Append each window's call counts per type once, when the maximum event time is `lateness` past its end.

    Micro-batches only update the counts in `<out>/window_arrivals`. Windows are closed after the stream
    has caught up, so neither batch size nor the file order of a backlog can make a call late.
    Calls that arrive after their window has closed are dropped, and the dropped count is reported.
    """
    stage = Stage(spark, "closed_windows", out)
    arrivals = MergedTable(
        spark,
        f"{stage.out}/window_arrivals",
        ARRIVALS_SCHEMA,
        unpartitioned(),
        _merge_arrivals,
    )
    closed_windows = LogTable(
        spark, f"{stage.out}/closed_windows", CLOSED_WINDOW_SCHEMA
    )
    window_start = col("window_start")

    def close_expired_windows() -> None:
        arrivals_df = arrivals.read()
        last_closed_start = closed_windows.read().agg(F.max(window_start)).scalar()
        expired_df = arrivals_df.filter(
            window_start + (length + lateness)
            <= arrivals.read().agg(F.max("newest")).scalar()
        )
        newly_expired_df = expired_df.filter(
            coalesce(window_start > last_closed_start, lit(True))
        )
        if not newly_expired_df.isEmpty():
            closed_windows.append(newly_expired_df)
        received, emitted = (
            df.agg(F.sum("calls")).first()[0] or 0
            for df in (expired_df, closed_windows.read())
        )
        level = logging.WARNING if received > emitted else logging.INFO
        report("late_calls_dropped", level, dropped=received - emitted)

    raw_df = stream_table(spark, tables, "cdr_voice", pace.batch_size)
    calls_df = raw_df.dropna(subset=["start_time", "created_at"])
    counts_df = calls_df.select(
        period_start("start_time", length), "call_type", lit(1), "start_time"
    )
    stage.run_and_settle(
        counts_df.toDF(*ARRIVALS_SCHEMA), arrivals.merge, close_expired_windows, pace
    )
    return closed_windows.read()


def _merge_arrivals(rows: DataFrame) -> DataFrame:
    grouped = rows.groupBy("window_start", "call_type")
    return grouped.agg(F.sum("calls").alias("calls"), F.max("newest").alias("newest"))


def _build_window_updates(rows: DataFrame) -> DataFrame:
    keys = ["hour_start", "emitted_at"]
    cumulative_window = Window.partitionBy("hour_start").orderBy("emitted_at")
    emitted_at = col("emitted_at")
    hour_end = col("hour_start") + HOUR
    return totals(rows.select(*keys, "new_calls", "new_seconds"), keys).withColumns(
        {
            "update_no": row_number().over(cumulative_window),
            "timing": when(emitted_at < hour_end, "early")
            .when(emitted_at == hour_end, "on_time")
            .otherwise("late"),
            "calls": F.sum("new_calls").over(cumulative_window),
            "total_seconds": F.sum("new_seconds").over(cumulative_window),
        }
    )


def stream_early_results(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    slot: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Emit updated hourly call totals for each arrival-time slot that contains calls for that hour.

    An update is early, on time or late depending on whether its slot ends before, at or after the hour's end.
    Updates are cumulative, so each one supersedes the previous one.
    """
    stage = Stage(spark, "call_updates", out)
    path = f"{stage.out}/call_updates"
    table = MergedTable(
        spark, path, UPDATE_SCHEMA, by_day("hour_start"), _build_window_updates
    )
    calls_df = stream_table(spark, tables, "cdr_voice", pace.batch_size)
    arrivals_df = (
        calls_df.dropna(subset=["start_time", "created_at"])
        .withColumn("emitted_at", period_start("created_at", slot) + slot)
        .select(
            hour_start("start_time"),
            "emitted_at",
            lit(1).alias("new_calls"),
            coalesce("call_duration_sec", lit(0)).alias("new_seconds"),
        )
    )
    stage.run(arrivals_df, table.merge, pace)
    return table.read().drop("new_calls", "new_seconds")
