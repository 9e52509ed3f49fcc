"""Run a full refresh of the prepared layers concurrently."""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from tallyhouse.functions.times import utc_now
from tallyhouse.plans.crm.billing import running_balances
from tallyhouse.plans.forex.bars import PRICES
from tallyhouse.plans.forex.indicators import SPANS, indicators
from tallyhouse.plans.usage.records import build_usage_log
from tallyhouse.plans.usage.summaries import build_usage_rollup
from tallyhouse.plans.usage.towers import data_sessions
from tallyhouse.reporting import report
from tallyhouse.sinks.prepared_table import PreparedTable
from tallyhouse.sources.tables import read_table
from tallyhouse.workspace import checkpoint, new_output_path, run_concurrently

SCHEMA = "prepared_layers"


class Layer(NamedTuple):
    """A layer's raw input tables, build function, and subject (entity key), time and measure columns."""

    inputs: Sequence[str]
    build: Callable[..., DataFrame]
    subject: str
    time: str
    measures: Sequence[str]


LAYERS = {
    "cdr_data_1": Layer(
        inputs=["cdr_data", "cdr_voice"],
        build=lambda data, voice: build_usage_rollup(build_usage_log(data, voice)),
        subject="msisdn",
        time="bucket_start",
        measures=["total"],
    ),
    "cdr_data_2": Layer(
        inputs=["cdr_data"],
        build=data_sessions,
        subject="msisdn",
        time="session_start",
        measures=["interaction_count"],
    ),
    "crm_data_1": Layer(
        inputs=["crm_changes", "cdr_data", "cdr_voice", "forex_raw"],
        build=lambda changes, data, voice, ticks: running_balances(
            changes, build_usage_log(data, voice), ticks
        ),
        subject="account_id",
        time="hour_start",
        measures=["running_balance_wak"],
    ),
    "forex_data_1": Layer(
        inputs=["forex_raw"],
        build=indicators,
        subject="pair_name",
        time="bar_time",
        measures=[
            *PRICES,
            *(f"{name}_{span}" for name in ("ema", "atr") for span in SPANS),
        ],
    ),
}


def _get_layer_table(spark: SparkSession, out: str, layer: str) -> PreparedTable:
    return PreparedTable(spark, f"{out}/prepared_layers/{layer}")


def _summarize_layer(name: str, layer_df: DataFrame) -> DataFrame:
    layer = LAYERS[name]
    return layer_df.agg(
        lit(name).alias("layer"),
        count("*").alias("row_count"),
        count_distinct(layer.subject).alias("subjects"),
        F.min(layer.time).alias("first_time"),
        F.max(layer.time).alias("last_time"),
    )


def rebuild_layers(
    spark: SparkSession,
    read_raw: Callable[[str], DataFrame],
    out: str,
    layers: Sequence[str],
    schema: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Rebuild layers, using `read_raw` to load raw tables by name; see `prepared_layers_refresh`."""
    if not layers or set(layers) - set(LAYERS):
        raise ValueError(f"cannot build {list(layers)}; choose from {list(LAYERS)}")
    run_time, schema_location = run_time or utc_now(), f"{out}/prepared_layers"
    spark.sql(
        "CREATE SCHEMA IF NOT EXISTS IDENTIFIER({name}) LOCATION {path}",
        name=schema,
        path=schema_location,
    )

    def refresh_layer(name: str) -> DataFrame:
        layer = LAYERS[name]
        table = _get_layer_table(spark, out, name)
        try:
            layer_df = table.replace(
                layer.build(*map(read_raw, layer.inputs)), run_time
            )
            table.register(f"{schema}.{name}")
        except Exception as error:
            report("layer_failed", logging.ERROR, layer=name, error=error)
            raise
        summary = checkpoint(_summarize_layer(name, layer_df))
        report("layer_built", **summary.first().asDict())
        return summary

    summaries = run_concurrently(
        spark, [partial(refresh_layer, name) for name in dict.fromkeys(layers)]
    )
    return reduce(DataFrame.unionByName, summaries)


def compute_control_totals(spark: SparkSession, out: str) -> DataFrame:
    """Compute the row count, time range and sum of measures per stored layer, subject and day."""

    def aggregate_layer(name: str, layer: Layer) -> DataFrame:
        group_keys = [
            lit(name),
            col(layer.subject).cast("string"),
            col(layer.time).cast("date"),
        ]
        measure = sum(col(column).cast("double") for column in layer.measures)
        grouped = _get_layer_table(spark, out, name).read().groupBy(group_keys)
        return grouped.agg(
            count("*"), F.min(layer.time), F.max(layer.time), F.sum(measure)
        )

    totals = reduce(
        DataFrame.union,
        [aggregate_layer(name, layer) for name, layer in LAYERS.items()],
    )
    metric_columns = ["row_count", "first_time", "last_time", "control_total"]
    return totals.toDF("layer", "subject", "layer_date", *metric_columns)


def prepared_layers_refresh(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    layers: Sequence[str] = tuple(LAYERS),
    schema: str = SCHEMA,
    run_time: datetime | None = None,
) -> DataFrame:
    """Rebuild the given layers as `<schema>.<layer>` tables and return a summary of each.

    Data files are stored in `<out>/prepared_layers`. A failed layer keeps its previous table and does
    not stop the others; its error is raised once they finish.
    """
    out = out or new_output_path(spark, "refresh")
    return rebuild_layers(
        spark, partial(read_table, spark, tables), out, layers, schema, run_time
    )
