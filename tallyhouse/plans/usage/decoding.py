"""Decode landed CSV lines and JSON messages into typed usage records.

Both formats are first parsed into a `text` struct of raw string fields. Decoding converts it to
a typed `record` struct and adds a rejection `reason`, which is null for rows that pass validation.
Malformed input never raises an error.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    size,
    struct,
    to_json,
    when,
)

from tallyhouse.functions.parsing import (
    csv_fields,
    prevent_filter_pushdown,
    parse_json_object,
    parse_as,
)
from tallyhouse.operators.quality import any_null
from tallyhouse.plans.usage.records import FEEDS, Feed
from tallyhouse.schemas import LENGTH_LIMITS, Schema

HEADER_PREFIX = "msisdn,"

# Builds a feed's rejection reason expression from the `text` and `record` columns.
ValidationRules = Callable[[Feed], Column]


def billing_rules(feed: Feed) -> Column:
    """Require a subscriber, a usage type, all amounts and an event time."""
    return when(
        any_null(*[f"record.{name}" for name in feed.for_billing().fields]), "bad_field"
    )


def event_rules(feed: Feed) -> Column:
    """Require a subscriber and an event time. Numeric fields may be missing but not malformed."""
    numeric_fields = [name for name, dtype in feed.fields.items() if dtype == "bigint"]
    malformed_checks = [
        (col(f"text.{name}") != "") & isnull(f"record.{name}")
        for name in numeric_fields
    ]
    return when(
        reduce(or_, malformed_checks, any_null("record.msisdn", f"record.{feed.time}")),
        "bad_field",
    )


def table_rules(feed: Feed) -> Column:
    """Apply `event_rules` and the raw table's string length limits."""
    limits = LENGTH_LIMITS.get(feed.name, {})
    length_checks = [
        when(length(f"text.{name}") > limit, "too_long")
        for name, limit in limits.items()
    ]
    return coalesce(event_rules(feed), *length_checks)


def split_lines(lines_df: DataFrame) -> DataFrame:
    """Parse (feed, line) rows into a `text` struct, skipping headers and empty lines.

    `text` is null if a line's field count does not match its feed's schema.
    """
    line, fields = col("line"), col("fields")

    def build_text_struct(feed: Feed) -> Column:
        values = {name: get(fields, index) for index, name in enumerate(feed.fields)}
        text = struct(
            *[
                values.get(name, lit("")).alias(name)
                for name in _merge_feed_schemas(FEEDS)
            ]
        )
        return when(size(fields) == len(feed.fields), text)

    return (
        lines_df.filter((line != "") & ~line.startswith(HEADER_PREFIX))
        .withColumn("fields", prevent_filter_pushdown(csv_fields(line)))
        .withColumn("text", _dispatch_by_feed(FEEDS, build_text_struct))
        .drop("fields")
    )


def encode_lines(lines_df: DataFrame) -> DataFrame:
    """Serialize landed lines as JSON objects in `msg_value`, without validating field values.

    Lines with the wrong field count get a rejection `reason`.
    """
    payload = _dispatch_by_feed(
        FEEDS, lambda feed: to_json(struct(*[f"text.{name}" for name in feed.fields]))
    )
    is_malformed = isnull("text")
    rejection_cols = {
        "reason": when(is_malformed, "wrong_field_count"),
        "line": when(is_malformed, col("line")),
    }
    return (
        split_lines(lines_df)
        .withColumns({"msg_value": payload, **rejection_cols})
        .drop("text")
    )


def decode_lines(lines_df: DataFrame, rules: ValidationRules) -> DataFrame:
    """Decode (feed, line) rows, retaining the raw line only for rejected rows."""
    return _parse_and_validate(
        split_lines(lines_df), "line", "wrong_field_count", FEEDS, rules
    )


def decode_messages(
    messages: DataFrame, feeds: Sequence[Feed], rules: ValidationRules
) -> DataFrame:
    """Decode (topic, msg_value) rows for `feeds`, retaining the raw payload only for rejected rows.

    Single-quoted JSON is accepted because legacy producers send it.
    """
    text = prevent_filter_pushdown(
        parse_json_object(
            col("msg_value"), list(_merge_feed_schemas(feeds)), single_quotes=True
        )
    )
    filtered_df = messages.filter(col("topic").isin([feed.name for feed in feeds]))
    parsed_df = filtered_df.withColumns({"feed": col("topic"), "text": text})
    return _parse_and_validate(parsed_df, "msg_value", "undecodable", feeds, rules)


def select_valid_records(
    decoded_df: DataFrame, feed: Feed, *extra_cols: str
) -> DataFrame:
    """Return one feed's valid records with its schema's columns and `extra_cols`."""
    valid_df = decoded_df.filter((col("feed") == feed.name) & isnull("reason"))
    return valid_df.select(*[f"record.{name}" for name in feed.fields], *extra_cols)


def _merge_feed_schemas(feeds: Sequence[Feed]) -> Schema:
    return {name: dtype for feed in feeds for name, dtype in feed.fields.items()}


def _dispatch_by_feed(
    feeds: Sequence[Feed], build_expr: Callable[[Feed], Column]
) -> Column:
    return coalesce(
        *[when(col("feed") == feed.name, build_expr(feed)) for feed in feeds]
    )


def _parse_and_validate(
    df: DataFrame,
    raw_col: str,
    parse_error_reason: str,
    feeds: Sequence[Feed],
    rules: ValidationRules,
) -> DataFrame:
    typed_fields = [
        parse_as(col(f"text.{name}"), dtype).alias(name)
        for name, dtype in _merge_feed_schemas(feeds).items()
    ]
    return (
        df.withColumn("record", prevent_filter_pushdown(struct(*typed_fields)))
        .withColumn(
            "reason",
            when(isnull("text"), parse_error_reason).otherwise(
                _dispatch_by_feed(feeds, rules)
            ),
        )
        .withColumn(raw_col, when(isnotnull("reason"), col(raw_col)))
        .drop("text")
    )
