"""Incremental sessionization of data usage records, including arbitrarily late ones.

Sessions are partitioned by end date. A batch writes only the sessions it creates or changes,
so a very late record costs no more to process than a recent one.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct

from tallyhouse.functions.times import MICROSECOND
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.reduce import totals
from tallyhouse.operators.sessions import (
    aggregate_bursts,
    join_spans,
    sessionize_visits,
)
from tallyhouse.plans.usage.records import DATA_FEED, filter_billable
from tallyhouse.plans.usage.towers import (
    MIN_INTERACTIONS,
    SESSION_GAP,
    format_sessions,
    extract_tower_visits,
)
from tallyhouse.sinks.journal import Load
from tallyhouse.sinks.log_table import LogTable
from tallyhouse.sinks.merged_table import MergedTable
from tallyhouse.sinks.partitioning import by_day
from tallyhouse.sources.tables import stream_table
from tallyhouse.streaming.runner import AVAILABLE_NOW, Pace, Stage
from tallyhouse.workspace import checkpoint

_SPAN_SCHEMA = {"start": "timestamp_ntz", "end": "timestamp_ntz"}
ACTIVITY_SUM_COLUMNS = ("records", "total_bytes")
ACTIVITY_SCHEMA = {
    "msisdn": "string",
    **_SPAN_SCHEMA,
    **dict.fromkeys(ACTIVITY_SUM_COLUMNS, "bigint"),
}
TOWER_SESSION_SCHEMA = {
    "msisdn": "string",
    "tower_id": "bigint",
    **_SPAN_SCHEMA,
    "events": "bigint",
}
TOWER_VISIT_SCHEMA = {
    "msisdn": "string",
    "tower_id": "bigint",
    "event_time": "timestamp_ntz",
}


def _stream_data_records(spark: SparkSession, tables: str, pace: Pace) -> DataFrame:
    return filter_billable(
        DATA_FEED.in_common_shape(
            stream_table(spark, tables, DATA_FEED.name, pace.batch_size)
        )
    )


def stream_activity_sessions(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    max_gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Maintain each subscriber's data usage sessions, which end after more than `max_gap` of inactivity.

    Sessions can be merged in any order, so a batch writes its own without reading existing ones. Partial
    sessions that end on different days are merged on read.
    """
    stage = Stage(spark, "activity_sessions", out)
    merge_sessions = partial(
        join_spans, key="msisdn", max_gap=max_gap, sums=ACTIVITY_SUM_COLUMNS
    )
    table = MergedTable(
        spark,
        f"{stage.out}/activity_sessions",
        ACTIVITY_SCHEMA,
        by_day("end"),
        merge_sessions,
    )

    def merge_batch(batch: DataFrame, load: Load) -> None:
        table.merge(
            aggregate_bursts(
                batch, "msisdn", "event_time", max_gap, ACTIVITY_SUM_COLUMNS
            ),
            load,
        )

    records = _stream_data_records(spark, tables, pace).select(
        "msisdn", "event_time", lit(1), "amount"
    )
    stage.run(
        records.toDF("msisdn", "event_time", *ACTIVITY_SUM_COLUMNS), merge_batch, pace
    )
    return merge_sessions(table.read()).withColumnsRenamed(
        {"start": "session_start", "end": "last_event"}
    )


def compute_session_changes(
    stored_sessions: DataFrame,
    read_stored_visits: Callable[[DataFrame], DataFrame],
    new_visits: DataFrame,
    max_gap: timedelta,
    min_events: int,
) -> DataFrame:
    """Return retractions (`sign` -1) and inserts (1) for sessions that new visits create, extend, merge or split.

    Each subscriber is recomputed from `cut` (`min_events * max_gap` before their first new visit) to
    `until` (the same margin after their last one, or the end of a session extending past that point).
    `read_stored_visits` receives these ranges and must return at least the visits within them. A session
    with too few events to be stored cannot reach a new visit from outside the range. At most one stored
    session crosses the cutoff, and its prefix is collapsed into a single visit, so a live stream's work
    does not grow with session length.
    """
    start = col("start")
    end = col("end")
    cutoff = col("cut")
    margin = max_gap * min_events
    bounds = new_visits.groupBy("msisdn").agg(
        (F.min(start) - margin).alias("cut"), (F.max(start) + margin).alias("horizon")
    )
    affected_sessions = checkpoint(
        skew_join(stored_sessions, bounds, ["msisdn"]).filter(
            (end >= cutoff) & (start <= col("horizon"))
        )
    )
    # Timestamp ties are broken by tower, so a range's upper bound is a (timestamp, tower) pair.
    last_visits = affected_sessions.groupBy("msisdn").agg(
        F.max(struct(end, "tower_id")).alias("last")
    )
    horizon = struct(col("horizon").alias("end"), lit(2**63 - 1).alias("tower_id"))
    upper_bound = greatest(horizon, "last").alias("until")
    recompute_ranges = checkpoint(
        bounds.join(last_visits, "msisdn", "left").select("msisdn", cutoff, upper_bound)
    )
    is_in_range = (start >= cutoff) & (struct(end, "tower_id") <= col("until"))
    stored_visits = (
        skew_join(read_stored_visits(recompute_ranges), recompute_ranges, ["msisdn"])
        .filter(is_in_range)
        .select(*TOWER_SESSION_SCHEMA)
    )

    join_keys = ["msisdn", "tower_id"]
    boundary_sessions = affected_sessions.filter(start < cutoff)
    counts_after_cutoff = (
        skew_join(
            stored_visits,
            boundary_sessions.select(*join_keys, end.alias("stay_end")),
            join_keys,
        )
        .filter(start <= col("stay_end"))
        .groupBy("msisdn")
        .agg(F.sum("events").alias("events_after_cut"))
    )
    session_prefixes = boundary_sessions.join(
        counts_after_cutoff, "msisdn"
    ).withColumns(
        {"end": cutoff - MICROSECOND, "events": col("events") - col("events_after_cut")}
    )
    visits = checkpoint(
        session_prefixes.select(*TOWER_SESSION_SCHEMA).unionByName(stored_visits)
    ).unionByName(new_visits)
    new_sessions = sessionize_visits(
        visits, "msisdn", "tower_id", max_gap, min_events
    ).withColumn("sign", lit(1))
    return _consolidate_session_changes(
        new_sessions.unionByName(
            affected_sessions.select(*TOWER_SESSION_SCHEMA, lit(-1).alias("sign"))
        )
    )


def _consolidate_session_changes(changes: DataFrame) -> DataFrame:
    return totals(changes, list(TOWER_SESSION_SCHEMA)).filter("sign != 0")


def stream_tower_sessions(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    max_gap: timedelta = SESSION_GAP,
    min_interactions: int = MIN_INTERACTIONS,
) -> DataFrame:
    """Maintain tower sessions incrementally.

    Each record's subscriber, tower and event time are also stored, since a late record can split a session.
    """
    if min_interactions < 1:
        raise ValueError("a session has at least one interaction")
    stage = Stage(spark, "live_tower_sessions", out)
    schema = {**TOWER_SESSION_SCHEMA, "sign": "int"}
    session_table = MergedTable(
        spark,
        f"{stage.out}/live_tower_sessions",
        schema,
        by_day("end"),
        _consolidate_session_changes,
    )
    partitioning = by_day("event_time", sorted_by=("event_time",))
    visit_table = LogTable(
        spark, f"{stage.out}/tower_sightings", TOWER_VISIT_SCHEMA, partitioning
    )

    def read_stored_visits(recompute_ranges: DataFrame, load: Load) -> DataFrame:
        date_bounds = [
            col(name).cast("date").cast("string") for name in ("cut", "until.end")
        ]
        date_ranges = recompute_ranges.select(date_bounds).distinct().collect()
        days = [
            day
            for day in visit_table.partitions()
            if any(first <= day <= last for first, last in date_ranges)
        ]
        return extract_tower_visits(visit_table.read(days, without=load))

    def compute_batch_changes(batch: DataFrame, load: Load) -> DataFrame:
        visits = extract_tower_visits(batch)
        if not visit_table.partitions():
            return sessionize_visits(
                visits, "msisdn", "tower_id", max_gap, min_interactions
            ).withColumn("sign", lit(1))
        first_day_df = batch.agg(
            (F.min("event_time") - max_gap * min_interactions)
            .cast("date")
            .cast("string")
        )
        first_day = first_day_df.first()[0]
        stored_sessions = session_table.read(
            [
                day
                for day in session_table.partitions()
                if first_day and day >= first_day
            ]
        ).drop("sign")
        return compute_session_changes(
            stored_sessions,
            partial(read_stored_visits, load=load),
            visits,
            max_gap,
            min_interactions,
        )

    def process_batch(batch: DataFrame, load: Load) -> None:
        if not session_table.has(load):
            session_table.merge(compute_batch_changes(batch, load), load)
        visit_table.append(batch, load)

    stage.run(
        _stream_data_records(spark, tables, pace).select(*TOWER_VISIT_SCHEMA).dropna(),
        process_batch,
        pace,
    )
    return format_sessions(session_table.read().drop("sign"))
