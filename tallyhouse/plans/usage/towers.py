"""Sessionize subscriber activity by tower."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from tallyhouse.functions.times import hour_start
from tallyhouse.operators.sessions import sessionize_visits
from tallyhouse.plans.usage.records import DATA_FEED, filter_billable, read_usage
from tallyhouse.sinks.prepared_table import rebuild
from tallyhouse.sources.tables import read_table

# Maximum inactivity gap within a session and minimum record count per session.
SESSION_GAP = timedelta(minutes=10)
MIN_INTERACTIONS = 3


def extract_tower_visits(usage_df: DataFrame) -> DataFrame:
    """Convert billable records with a tower ID to single-event intervals."""
    event_time = col("event_time")
    tower_events_df = filter_billable(usage_df).filter(col("tower_id").isNotNull())
    interval_cols = [
        event_time.alias("start"),
        event_time.alias("end"),
        lit(1).alias("events"),
    ]
    return tower_events_df.select("msisdn", "tower_id", *interval_cols)


def format_sessions(sessions_df: DataFrame) -> DataFrame:
    """Select and rename tower session columns to match the published schema."""
    column_mapping = {
        "start": "session_start",
        "end": "session_end",
        "events": "interaction_count",
    }
    return sessions_df.select("msisdn", "tower_id", *column_mapping).withColumnsRenamed(
        column_mapping
    )


def build_tower_sessions(
    usage_df: DataFrame, max_gap: timedelta | None, min_interactions: int
) -> DataFrame:
    """Sessionize a subscriber's consecutive interactions with one tower that are at most `max_gap` apart."""
    return format_sessions(
        sessionize_visits(
            extract_tower_visits(usage_df),
            "msisdn",
            "tower_id",
            max_gap,
            min_interactions,
        )
    )


def data_sessions(
    records: DataFrame,
    max_gap: timedelta = SESSION_GAP,
    min_interactions: int = MIN_INTERACTIONS,
) -> DataFrame:
    """Apply `build_tower_sessions` to raw data records."""
    return build_tower_sessions(
        DATA_FEED.in_common_shape(records), max_gap, min_interactions
    )


def tower_sessions(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    run_time: datetime | None = None,
    max_gap: timedelta = SESSION_GAP,
    min_interactions: int = MIN_INTERACTIONS,
) -> DataFrame:
    """Rebuild the prepared table of tower sessions from data records and return it, latest first."""
    sessions_df = data_sessions(
        read_table(spark, tables, DATA_FEED.name), max_gap, min_interactions
    )
    return rebuild(sessions_df, out, "tower_sessions", run_time).orderBy(
        desc("session_start")
    )


def tower_runs(
    spark: SparkSession, tables: str, min_interactions: int = MIN_INTERACTIONS
) -> DataFrame:
    """Sessionize data and call records with no gap limit, so only a tower change ends a run."""
    return build_tower_sessions(read_usage(spark, tables), None, min_interactions)


def tower_sessions_hourly(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Rebuild the prepared table of tower runs aggregated by subscriber, tower and start hour."""
    hourly_df = (
        tower_runs(spark, tables)
        .groupBy("msisdn", "tower_id", hour_start("session_start"))
        .agg(
            count("*").alias("sessions"),
            F.sum("interaction_count").alias("interactions"),
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
        )
    )
    return rebuild(hourly_df, out, "hourly_tower_sessions", run_time)
