"""Micro-batch steps shared by consumers: deduplicate messages and quarantine rejected rows."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, count_if, isnotnull, isnull

from tallyhouse import filesystem
from tallyhouse.operators.joins import null_safe_anti_join
from tallyhouse.reporting import report
from tallyhouse.schemas import MESSAGE_ID_COLUMNS, TABLE_SCHEMAS, Schema
from tallyhouse.sinks.files import quarantine
from tallyhouse.sinks.journal import Load
from tallyhouse.sinks.log_table import LogTable
from tallyhouse.sinks.partitioning import by_day
from tallyhouse.sources.files import read_parquet
from tallyhouse.sources.tables import create_empty_df
from tallyhouse.streaming.runner import Stage
from tallyhouse.workspace import cached, repartition_small_scan

SEEN_SCHEMA = {
    name: TABLE_SCHEMAS["topic_messages"][name]
    for name in (*MESSAGE_ID_COLUMNS, "broker_ts")
}


@contextmanager
def first_deliveries(
    messages: DataFrame,
    decode: Callable[[DataFrame], DataFrame],
    load: Load,
    stage: Stage,
) -> Iterator[DataFrame]:
    """Yield the batch's messages not seen in any other load, decoded, deduplicated and cached.

    The stage retains message IDs indefinitely. A redelivered message keeps its broker timestamp, so a
    batch is compared only against IDs within its own time range.
    """
    seen_ids = LogTable(
        stage.spark, f"{stage.state}/seen_messages", SEEN_SCHEMA, by_day("broker_ts")
    )
    # Decode first so that only the required fields are shuffled.
    deduplicated = decode(
        repartition_small_scan(messages.select(*SEEN_SCHEMA, "msg_value"))
    ).distinct()
    with cached(
        null_safe_anti_join(
            deduplicated,
            seen_ids.read_around(messages, without=load),
            MESSAGE_ID_COLUMNS,
        )
    ) as new_messages:
        yield new_messages
        seen_ids.append(new_messages, load)


def quarantine_rejected(
    validated: DataFrame, load: Load, stage: Stage, schema: Schema
) -> None:
    """Write the rows that have a `reason` to `<out>/quarantine/<stage>` and log the batch's counts.

    This scans the whole batch once, so call it first to populate the cache for later steps.
    """
    counts = Observation()
    observed = validated.observe(
        counts,
        count_if(isnull("reason")).alias("processed"),
        count("reason").alias("skipped"),
    )
    rejected = observed.filter(isnotnull("reason")).select(*schema)
    quarantine(rejected, stage.out, f"{stage.name}/load={load.label}")
    level = logging.WARNING if counts.get["skipped"] else logging.INFO
    report(
        "records_processed", level, stage=stage.name, batch=load.number, **counts.get
    )


def read_quarantine(stage: Stage, schema: Schema) -> DataFrame:
    """Read all rows quarantined by a stage."""
    path = f"{stage.out}/quarantine/{stage.name}"
    if not filesystem.exists(stage.spark, path):
        return create_empty_df(stage.spark, schema)
    return read_parquet(stage.spark, path, schema).select(*schema)
