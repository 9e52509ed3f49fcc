"""End-to-end analytics pipeline: ingest topics into raw tables, then build the prepared layers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.prepared.refresh import (
    LAYERS,
    SCHEMA,
    compute_control_totals,
    rebuild_layers,
)
from tallyhouse.plans.usage.records import FEEDS
from tallyhouse.reporting import report
from tallyhouse.streaming.crm import get_change_log, crm_end_to_end
from tallyhouse.streaming.forex import forex_tick_ingest, in_message_order
from tallyhouse.streaming.usage_topics import cdr_topics_upsert, get_event_table
from tallyhouse.workspace import new_output_path, run_concurrently


def topics_to_prepared_layers(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    broker: str | None = None,
    schema: str = SCHEMA,
) -> DataFrame:
    """Ingest the available topic messages, rebuild all four layers and return control totals.

    Usage and ticks are read from `broker` if given, otherwise from the raw table `topic_messages`. The
    change log is first published to one topic per table. Each consumer resumes from its own checkpoint
    in `out` and has its own quarantine. The layers can then be queried as `<schema>.<layer>`.
    """
    out = out or new_output_path(spark, "analytics_chain")
    consumers = (forex_tick_ingest, cdr_topics_upsert, crm_end_to_end)
    ticks_df, *_ = run_concurrently(
        spark, [partial(consume, spark, tables, out, broker) for consume in consumers]
    )
    raw_tables = {
        **{
            feed.name: get_event_table(spark, out, feed).read().select(*feed.fields)
            for feed in FEEDS
        },
        "forex_raw": in_message_order(ticks_df),
        "crm_changes": get_change_log(spark, out).read(),
    }
    for name, count in zip(
        raw_tables, run_concurrently(spark, [df.count for df in raw_tables.values()])
    ):
        report("raw_table_stored", table=name, row_count=count)
    rebuild_layers(spark, raw_tables.__getitem__, out, list(LAYERS), schema)
    return compute_control_totals(spark, out)
