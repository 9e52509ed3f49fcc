"""Billing streams: deduplicated calls, and daily costs converted at hourly exchange rates."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tallyhouse.functions.pricing import convert_to_wak, usage_cost
from tallyhouse.functions.times import hour_start, time_literal
from tallyhouse.operators.reduce import totals
from tallyhouse.plans.forex.bars import price_bars
from tallyhouse.plans.forex.rates import (
    QUOTE_SUMS_SCHEMA,
    aggregate_hourly_quotes,
    add_exchange_rate,
)
from tallyhouse.plans.usage.counters import (
    COUNTER_KEYS,
    cast_sums_to_bigint,
    quarantine_oversized,
)
from tallyhouse.plans.usage.decoding import (
    select_valid_records,
    billing_rules,
    decode_messages,
)
from tallyhouse.plans.usage.records import (
    BILLING_FEEDS,
    EXACT_SUM_TYPE,
    FEED_NAMES,
    TOTAL_COLUMN_NAMES,
    VOICE_FEED,
    filter_billable,
    build_usage_log,
)
from tallyhouse.schemas import REJECTED_MESSAGE_SCHEMA, TABLE_SCHEMAS
from tallyhouse.sinks.journal import Load
from tallyhouse.sinks.log_table import LogTable
from tallyhouse.sinks.merged_table import MergedTable
from tallyhouse.sinks.partitioning import by_day
from tallyhouse.sources.tables import stream_table
from tallyhouse.streaming.forex import (
    TICK_TOPIC,
    decode_ticks,
    message_bar_table,
    ticks_of,
)
from tallyhouse.streaming.inbox import first_deliveries, quarantine_rejected
from tallyhouse.streaming.runner import AVAILABLE_NOW, Pace, Stage
from tallyhouse.streaming.topics import subscribe
from tallyhouse.workspace import cached, run_concurrently

CALL_COLUMNS = (
    "msisdn",
    "start_time",
    "tower_id",
    "call_type",
    "dest_nr",
    "call_duration_sec",
)
CALL_SCHEMA = {name: TABLE_SCHEMAS[VOICE_FEED.name][name] for name in CALL_COLUMNS}
VOLUME_COLUMNS = list(TOTAL_COLUMN_NAMES.values())
HOURLY_KEYS = {
    "msisdn": "string",
    "hour_start": "timestamp_ntz",
    "category": "string",
    "usage_type": "string",
}
_USAGE_SCHEMA = {"records": "bigint", **dict.fromkeys(VOLUME_COLUMNS, EXACT_SUM_TYPE)}
_PRICE_SCHEMA = {"cost_wak": "double", "unpriced_records": "bigint"}


def stream_usage_dedup(
    spark: SparkSession, tables: str, out: str | None = None, pace: Pace = AVAILABLE_NOW
) -> DataFrame:
    """Deduplicate and store calls, regardless of how late a duplicate arrives.

    Deduplication uses the stream's keyed state, which is never evicted. For a large feed, use the
    RocksDB state store, as the CLI does.
    """
    stage = Stage(spark, "distinct_calls", out)
    table = LogTable(spark, f"{stage.out}/calls", CALL_SCHEMA, by_day(VOICE_FEED.time))
    calls = stream_table(spark, tables, VOICE_FEED.name, pace.batch_size).dropna(
        subset=["msisdn", VOICE_FEED.time]
    )
    stage.run(calls.select(*CALL_COLUMNS).dropDuplicates(), table.append, pace)
    return table.read().withColumn(
        "call_duration_sec", col("call_duration_sec").try_cast("int")
    )


def _cost_zar() -> Column:
    volume = sum(coalesce(name, lit(0)) for name in VOLUME_COLUMNS)
    return usage_cost(col("category"), volume)


def _price_hourly_usage(hourly_usage: DataFrame, quotes: DataFrame) -> DataFrame:
    cost_wak = convert_to_wak(_cost_zar(), col("zar_per_wak"))
    price_columns = {
        "event_date": col("hour_start").cast("date"),
        "cost_wak": coalesce(cost_wak, lit(0.0)),
        "unpriced_records": when(cost_wak.isNull(), col("records")).otherwise(0),
    }
    return (
        add_exchange_rate(hourly_usage, quotes)
        .withColumns(price_columns)
        .drop("zar_per_wak")
    )


class DailyCosts:
    """The `<folder>/daily_cost` table, plus the hourly usage and quote tables used to reprice it."""

    def __init__(self, spark: SparkSession, folder: str):
        def build_table(
            name: str,
            keys: dict[str, str],
            measures: dict[str, str],
            time_column: str,
            sort_column: str,
        ) -> MergedTable:
            aggregate_totals = partial(totals, keys=list(keys))
            return MergedTable(
                spark,
                f"{folder}/{name}",
                keys | measures,
                by_day(time_column, (sort_column,)),
                aggregate_totals,
            )

        quote_keys = {"hour_start": "timestamp_ntz"}
        self.folder = folder
        self.usage = build_table(
            "hourly_usage", HOURLY_KEYS, _USAGE_SCHEMA, "hour_start", "hour_start"
        )
        self.quotes = build_table(
            "hourly_quotes", quote_keys, QUOTE_SUMS_SCHEMA, "hour_start", "hour_start"
        )
        self.costs = build_table(
            "daily_cost",
            COUNTER_KEYS,
            _USAGE_SCHEMA | _PRICE_SCHEMA,
            "event_date",
            "msisdn",
        )

    def add(self, usage_log: DataFrame, ticks: DataFrame, load: Load) -> None:
        """Add a batch's records at the latest rates and reprice the stored hours affected by its ticks.

        Costs are committed first, so a replay that has to recompute them sees the hourly tables unchanged.
        """
        volumes = [
            col(name).cast(EXACT_SUM_TYPE).alias(total_name)
            for name, total_name in TOTAL_COLUMN_NAMES.items()
        ]
        records = filter_billable(usage_log).select(
            "*", hour_start("event_time"), lit(1).alias("records"), *volumes
        )
        hourly_usage = self.usage.combine(records.select(*self.usage.schema))
        with cached(hourly_usage) as usage, cached(
            aggregate_hourly_quotes(ticks)
        ) as quotes:
            if not self.costs.has(load):
                self.costs.merge(self._changes(usage, quotes), load)
            merges = [
                partial(self.usage.merge, usage, load),
                partial(self.quotes.merge, quotes, load),
            ]
            run_concurrently(usage_log.sparkSession, merges)

    def read(self) -> DataFrame:
        """Return daily volumes with cost_zar, cost_wak and unpriced_records."""
        # Offsetting corrections can leave a rounding error, so force the cost to zero when no record is priced.
        cost_wak = when(
            col("unpriced_records") < col("records"), col("cost_wak")
        ).otherwise(0.0)
        return cast_sums_to_bigint(
            self.costs.read().withColumns(
                {"cost_zar": _cost_zar(), "cost_wak": cost_wak}
            ),
            VOLUME_COLUMNS,
        )

    def _changes(self, usage: DataFrame, quotes: DataFrame) -> DataFrame:
        previous_quotes = self.quotes.read()
        current_quotes = self.quotes.combine(previous_quotes.unionByName(quotes))
        new_costs = _price_hourly_usage(usage, current_quotes).select(
            *self.costs.schema
        )
        affected_hours = (
            quotes.select(col("hour_start").cast("string")).collect()
            if self.usage.partitions()
            else []
        )
        if not affected_hours:
            return new_costs
        is_affected = col("hour_start").isin(
            [time_literal(hour) for (hour,) in affected_hours]
        )
        stored_usage = self.usage.read(
            {hour.split()[0] for (hour,) in affected_hours}
        ).filter(is_affected)
        repriced = _price_hourly_usage(
            _price_hourly_usage(stored_usage, previous_quotes).withColumn(
                "old", struct(*_PRICE_SCHEMA)
            ),
            current_quotes,
        )
        corrections = [
            (col(name) - col("old")[name]).alias(name) for name in _PRICE_SCHEMA
        ]
        return new_costs.unionByName(
            repriced.select(*COUNTER_KEYS, *corrections), allowMissingColumns=True
        )


def _update_costs_from_tables(
    spark: SparkSession, tables: str, out: str | None, pace: Pace
) -> DailyCosts:
    stage = Stage(spark, "daily_cost", out)
    costs = DailyCosts(spark, stage.out)
    read_stream = partial(stream_table, spark, tables, files_per_batch=pace.batch_size)
    usage_log = build_usage_log(*map(read_stream, FEED_NAMES))
    records = usage_log.select(
        "msisdn", "event_time", "category", "usage_type", *TOTAL_COLUMN_NAMES
    )
    ticks = read_stream("forex_raw").select(
        "tick_ts", "pair_name", "bid_price", "ask_price"
    )
    # One query reads all three streams, so the daily costs have a single writer.
    usage_and_ticks = records.unionByName(ticks, allowMissingColumns=True)
    stage.run(usage_and_ticks, lambda batch, load: costs.add(batch, batch, load), pace)
    return costs


def _decode_usage_and_ticks(messages: DataFrame) -> DataFrame:
    ticks = decode_ticks(messages.filter(col("topic") == TICK_TOPIC)).withColumnRenamed(
        "record", "tick"
    )
    records = decode_messages(messages, BILLING_FEEDS, billing_rules)
    return records.unionByName(ticks, allowMissingColumns=True)


def _update_costs_from_topics(
    spark: SparkSession, tables: str, out: str | None, broker: str | None, pace: Pace
) -> DailyCosts:
    stage = Stage(spark, "live_pricing", out)
    costs = DailyCosts(spark, f"{stage.out}/live_pricing")
    bar_table = message_bar_table(spark, f"{costs.folder}/bars")

    def process_batch(batch: DataFrame, load: Load) -> None:
        with first_deliveries(
            batch, _decode_usage_and_ticks, load, stage
        ) as new_messages:
            quarantine_rejected(new_messages, load, stage, REJECTED_MESSAGE_SCHEMA)
            usage_log = build_usage_log(
                *(select_valid_records(new_messages, feed) for feed in BILLING_FEEDS)
            )
            ticks = ticks_of(new_messages, "tick")
            writes = [
                partial(costs.add, usage_log, ticks, load),
                partial(bar_table.merge, price_bars(ticks), load),
            ]
            run_concurrently(spark, writes)

    stage.run(
        subscribe(spark, tables, broker, [*FEED_NAMES, TICK_TOPIC], pace.batch_size),
        process_batch,
        pace,
    )
    return costs


def _read_cost_output(costs: DailyCosts, *columns: str) -> DataFrame:
    quarantine_oversized(costs.costs, VOLUME_COLUMNS, costs.folder, "daily_cost")
    return costs.read().select(*COUNTER_KEYS, *columns, *_PRICE_SCHEMA)


def stream_daily_cost_wak(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    broker: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain daily ZAR and WAK costs per subscriber and usage type from the usage and tick streams.

    A late tick changes its hour's rate, and only that hour is repriced. With a `broker`,
    records and ticks are read from its topics, as in `topics_live_pricing`.
    """
    if broker:
        return _read_cost_output(
            _update_costs_from_topics(spark, tables, out, broker, pace), "cost_zar"
        )
    return _read_cost_output(
        _update_costs_from_tables(spark, tables, out, pace), "cost_zar"
    )


def topics_live_pricing(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    broker: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain price bars, hourly rates, and daily volumes and WAK costs from the usage and tick topics.

    A single consumer deduplicates messages and quarantines invalid ones. Its tables are stored in
    `<out>/live_pricing` and can be read with `DailyCosts` and `message_bar_table`, even while it runs.
    """
    return _read_cost_output(
        _update_costs_from_topics(spark, tables, out, broker, pace), *VOLUME_COLUMNS
    )
