"""CDC messages: one topic per table, with a JSON envelope holding the before and after row images.

Two formats are supported. The native format uses the row ID as the message key, `source.source_table`, and
string timestamps. The CDC connector format uses a JSON object as the key, `source.table`, IDs inside the
row images, and timestamps in epoch microseconds.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    struct,
    substr,
    to_json,
    when,
)

from tallyhouse.functions.parsing import (
    prevent_filter_pushdown,
    parse_json_object,
    parse_integer,
    parse_time,
)
from tallyhouse.functions.times import from_micros
from tallyhouse.operators.quality import any_null, first_failed_rule
from tallyhouse.plans.crm.current import DELETE_OP, SOURCE_TABLE_KEYS
from tallyhouse.schemas import (
    CRM_IMAGE_SCHEMA,
    CRM_TEXT_FIELDS,
    REJECTED_MESSAGE_SCHEMA,
    TABLE_SCHEMAS,
)

# Each table's changes are published to `<TOPIC_PREFIX><table>` as JSON with the fields in ENVELOPE_FIELDS.
TOPIC_PREFIX = "crm.crm_system."
CRM_TOPICS = [TOPIC_PREFIX + table for table in SOURCE_TABLE_KEYS]
ENVELOPE_FIELDS = ("before", "after", "source", "op", "ts_ms", "account_id")
REJECTED_CHANGE_SCHEMA = {
    **REJECTED_MESSAGE_SCHEMA,
    "msg_key": "string",
    "source_table": "string",
    "row_key": "bigint",
}

_ID_FIELDS = ("account_id", "device_id")
# Spark's default JSON timestamp format truncates to milliseconds.
_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def encode_changes(changes: DataFrame) -> DataFrame:
    """Encode each change to a known table as a message for that table's topic, keyed by row key."""
    return (
        changes.filter(col("source_table").isin(*SOURCE_TABLE_KEYS))
        .withColumn("source", struct("source_table", "lsn"))
        .select(
            concat(lit(TOPIC_PREFIX), "source_table").alias("topic"),
            col("row_key").cast("string").alias("msg_key"),
            to_json(
                struct(*ENVELOPE_FIELDS),
                _JSON_TIMESTAMP_OPTIONS | {"ignoreNullFields": "false"},
            ).alias("msg_value"),
            col("lsn").cast("string").alias("origin"),
        )
    )


def decode_changes(messages: DataFrame) -> DataFrame:
    """Decode messages into change log columns, setting `reason` on invalid ones.

    Tombstones (null payloads that connectors send after a delete) are dropped. The raw payload is retained
    only for rejected messages, whose table and row key can still be derived from the topic and message key.
    """
    parsed_fields = {
        "key": parse_json_object(col("msg_key"), _ID_FIELDS),
        "source": parse_json_object(
            col("body.source"), ["table", "source_table", "lsn"]
        ),
        "old": parse_json_object(col("body.before"), [*_ID_FIELDS, *CRM_IMAGE_SCHEMA]),
        "new": parse_json_object(col("body.after"), [*_ID_FIELDS, *CRM_IMAGE_SCHEMA]),
    }
    table_from_topic = substr("topic", lit(len(TOPIC_PREFIX) + 1))
    table = coalesce("text.source.table", "text.source.source_table", table_from_topic)
    ids = {
        name: coalesce(*[f"text.{field}.{name}" for field in ("key", "new", "old")])
        for name in _ID_FIELDS
    }
    row_id = coalesce(
        *[when(table == name, ids[key]) for name, key in SOURCE_TABLE_KEYS.items()]
    )
    account_id_before_delete = when(
        col("body.op") == DELETE_OP, col("text.old.account_id")
    )
    device_account_id = when(
        table == "devices", coalesce("text.new.account_id", account_id_before_delete)
    )
    change_columns = {
        "lsn": parse_integer(col("text.source.lsn")),
        "source_table": table,
        "row_key": coalesce(parse_integer(col("msg_key")), parse_integer(row_id)),
        "account_id": parse_integer(coalesce("body.account_id", device_account_id)),
        "op": col("body.op"),
        "ts_ms": parse_integer(col("body.ts_ms")),
        "before": _parse_row_image(col("text.old")),
        "after": _parse_row_image(col("text.new")),
    }
    rules = {
        "undecodable": isnull("body"),
        "unknown_table": ~col("source_table").isin(*SOURCE_TABLE_KEYS),
        "bad_field": any_null("lsn", "row_key", "op", "ts_ms"),
        "bad_image": _is_malformed_image("before", "old")
        | _is_malformed_image("after", "new"),
    }
    return (
        messages.filter(isnotnull("msg_value"))
        .withColumn(
            "body",
            prevent_filter_pushdown(
                parse_json_object(col("msg_value"), ENVELOPE_FIELDS)
            ),
        )
        .withColumn(
            "text",
            prevent_filter_pushdown(
                struct(*[field.alias(name) for name, field in parsed_fields.items()])
            ),
        )
        .withColumns(change_columns)
        .withColumn("reason", first_failed_rule(rules))
        .withColumn("msg_value", when(isnotnull("reason"), col("msg_value")))
        .drop("body", "text")
    )


def select_valid_changes(decoded: DataFrame) -> DataFrame:
    """Return the valid decoded messages as change log rows."""
    return decoded.filter(isnull("reason")).select(*TABLE_SCHEMAS["crm_changes"])


def _parse_row_image(raw_image: Column) -> Column:
    modified_ts = coalesce(
        parse_time(raw_image["modified_ts"]),
        from_micros(parse_integer(raw_image["modified_ts"])),
    )
    fields = [raw_image[name].alias(name) for name in CRM_TEXT_FIELDS]
    return when(
        raw_image.isNotNull(), struct(*fields, modified_ts.alias("modified_ts"))
    )


def _is_malformed_image(image_column: str, raw_field: str) -> Column:
    has_invalid_timestamp = isnotnull(f"text.{raw_field}.modified_ts") & isnull(
        f"{image_column}.modified_ts"
    )
    return has_invalid_timestamp | (
        isnotnull(f"body.{image_column}") & isnull(image_column)
    )
