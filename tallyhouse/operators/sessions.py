"""Sessionization and gap detection for event logs.

All operators work on spans: rows with `start` and `end` timestamps. A single event is a
zero-length span.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lag, lead, lit, when

from tallyhouse.functions.times import period_start
from tallyhouse.operators.skew import detect_hot_keys

# Size of the time buckets used to distribute a hot key's visits across tasks.
HOT_KEY_PERIOD = timedelta(seconds=30)


def _span_aggregates(sums: Sequence[str]) -> list[Column]:
    sum_exprs = [F.sum(name).alias(name) for name in sums]
    return [F.min("start").alias("start"), F.max("end").alias("end"), *sum_exprs]


def _session_number(is_continuation: Column, window: WindowSpec) -> Column:
    """Number sessions from 1, incrementing at each row that does not continue the previous row's session."""
    new_session_flag = when(is_continuation, 0).otherwise(1)
    return F.sum(new_session_flag).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def sessionize_visits(
    visits: DataFrame,
    key: str,
    location_col: str,
    max_gap: timedelta | None,
    min_events: int = 1,
) -> DataFrame:
    """Merge each key's consecutive visits to the same location into sessions.

    Input and output both have the columns (key, location_col, start, end, events). Visits are ordered
    by start, then location. A session ends when the location changes or, if `max_gap` is set, after
    a gap longer than `max_gap`. Sessions with fewer than `min_events` events are dropped.

    Visits for hot keys are first merged into partial sessions within short time buckets. Only the
    first and last partial session in a bucket can cross its boundary, so only those two are
    shuffled to the key's shared window partition.
    """
    window = Window.partitionBy(key, "_period").orderBy("start", location_col)
    is_continuation = lag(location_col).over(window) == col(location_col)
    if max_gap is not None:
        is_continuation &= col("start") - lag("end").over(window) <= lit(max_gap)
    has_min_events = col("events") >= min_events

    spans = visits.withColumns(
        {"_period": lit(None).cast("timestamp_ntz"), "_may_join": lit(True)}
    )
    is_hot_key = detect_hot_keys(visits, [key])
    if is_hot_key is not None:
        is_first = col("_piece") == 1
        is_interior = ~is_first & ~col("_last")
        partial_sessions = (
            visits.filter(is_hot_key)
            .groupBy(key, location_col, "start")
            .agg(F.max("end").alias("end"), F.sum("events").alias("events"))
            .withColumn("_period", period_start("start", HOT_KEY_PERIOD))
            .withColumns(
                {
                    "_continues": is_continuation,
                    "_last": lead("start").over(window).isNull(),
                }
            )
            .withColumn("_piece", _session_number(col("_continues"), window))
            .groupBy(key, "_period", "_piece", location_col)
            .agg(*_span_aggregates(["events"]), bool_or("_last").alias("_last"))
            .filter(~is_interior | has_min_events)
            .withColumns(
                {"_period": when(is_interior, col("_period")), "_may_join": is_first}
            )
        )
        spans = spans.filter(~is_hot_key).unionByName(
            partial_sessions.select(spans.columns)
        )
    return (
        spans.withColumn(
            "_stay", _session_number(col("_may_join") & is_continuation, window)
        )
        .groupBy(key, "_period", "_stay", location_col)
        .agg(*_span_aggregates(["events"]))
        .filter(has_min_events)
        .drop("_period", "_stay")
    )


def aggregate_bursts(
    events: DataFrame,
    key: str,
    time_col: str,
    max_gap: timedelta,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Aggregate events into one span per key and `max_gap`-sized time bucket, summing the `sums` columns.

    A bucket cannot contain a gap longer than `max_gap`, so the spans yield the same sessions and gaps
    as the raw events. The span count per key depends on the time range, not on event volume.
    """
    spans = events.withColumns({"start": col(time_col), "end": col(time_col)})
    time_bucket = period_start(time_col, max_gap).alias("_period")
    return spans.groupBy(key, time_bucket).agg(*_span_aggregates(sums)).drop("_period")


def join_spans(
    spans: DataFrame, key: str, max_gap: timedelta, sums: Sequence[str] = ()
) -> DataFrame:
    """Merge each key's bursts or sessions that overlap or are at most `max_gap` apart.

    A key has at most about one span per `max_gap` interval, so even a hot key fits in one window partition.
    """
    window = Window.partitionBy(key).orderBy("start", "end")
    max_prev_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    session_id = _session_number(col("start") - max_prev_end <= lit(max_gap), window)
    grouped = spans.withColumn("_session", session_id).groupBy(key, "_session")
    return grouped.agg(*_span_aggregates(sums)).drop("_session")


def find_gaps(
    events: DataFrame, key: str, time_col: str, max_gap: timedelta
) -> DataFrame:
    """Return (key, start, end) for gaps longer than `max_gap` between a key's consecutive events.

    Events are pre-aggregated into bursts, so window partitions stay small regardless of event volume.
    """
    prev_end = lag("end").over(Window.partitionBy(key).orderBy("start"))
    gaps = (
        aggregate_bursts(events, key, time_col, max_gap)
        .select(key, prev_end, "start")
        .toDF(key, "start", "end")
    )
    return gaps.filter(col("end") - col("start") > lit(max_gap))
