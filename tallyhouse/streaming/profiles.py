"""Streaming counts of customer profiles from landed files."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.functions.times import MINUTE, period_start
from tallyhouse.operators.reduce import totals
from tallyhouse.plans.profiles.reports import extract_report_items
from tallyhouse.sinks.merged_table import MergedTable
from tallyhouse.sinks.partitioning import by_day
from tallyhouse.sources.tables import stream_table
from tallyhouse.streaming.runner import AVAILABLE_NOW, Pace, Stage

COUNTS_SCHEMA = {
    "window_start": "timestamp_ntz",
    "gender": "string",
    "profiles": "bigint",
}


def stream_profile_gender_counts(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    length: timedelta = MINUTE,
) -> DataFrame:
    """Maintain profile counts per gender in tumbling windows over file arrival time."""
    stage = Stage(spark, "profile_counts", out)
    aggregate_totals = partial(totals, keys=["window_start", "gender"])
    table = MergedTable(
        spark,
        f"{stage.out}/gender_counts",
        COUNTS_SCHEMA,
        by_day("window_start"),
        aggregate_totals,
    )
    profiles = (
        stream_table(spark, tables, "landing_lines", pace.batch_size)
        .filter(col("feed") == "profiles")
        .select(
            period_start("landed_at", length),
            extract_report_items(col("line"))["gender"],
            lit(1),
        )
        .toDF(*COUNTS_SCHEMA)
        .dropna(subset="gender")
    )
    stage.run(profiles, table.merge, pace)
    return table.read()
