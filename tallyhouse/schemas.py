"""Raw table schemas, as ordered mappings of column names to Spark type names."""

from collections.abc import Mapping

Schema = Mapping[str, str]

DATA_RECORD_SCHEMA = {
    "msisdn": "string",
    "tower_id": "bigint",
    "up_bytes": "bigint",
    "down_bytes": "bigint",
    "data_type": "string",
    "ip_address": "string",
    "website_url": "string",
    "event_datetime": "timestamp_ntz",
}
VOICE_RECORD_SCHEMA = {
    "msisdn": "string",
    "tower_id": "bigint",
    "call_type": "string",
    "dest_nr": "string",
    "call_duration_sec": "bigint",
    "start_time": "timestamp_ntz",
}

ACCOUNT_FIELDS = ("owner_name", "email", "phone_number")
ADDRESS_FIELDS = ("street_address", "city", "state", "postal_code", "country")
DEVICE_FIELDS = ("device_name", "device_type", "device_os")
CRM_FIELDS = {
    "accounts": ACCOUNT_FIELDS,
    "addresses": ADDRESS_FIELDS,
    "devices": DEVICE_FIELDS,
}
CRM_TEXT_FIELDS = ACCOUNT_FIELDS + ADDRESS_FIELDS + DEVICE_FIELDS
CRM_IMAGE_SCHEMA = {
    **dict.fromkeys(CRM_TEXT_FIELDS, "string"),
    "modified_ts": "timestamp_ntz",
}

MESSAGE_ID_COLUMNS = ("topic", "partition_no", "msg_offset")
REJECTED_MESSAGE_SCHEMA = {
    "topic": "string",
    "partition_no": "bigint",
    "msg_offset": "bigint",
    "reason": "string",
    "msg_value": "string",
}
REJECTED_LINE_SCHEMA = {
    "feed": "string",
    "file_name": "string",
    "reason": "string",
    "line": "string",
}

QUOTE_TYPE = "decimal(10,4)"
AMOUNT_TYPE = "decimal(18,2)"

# Maximum string lengths, in characters, accepted by the databases backing the raw tables.
LENGTH_LIMITS = {
    "cdr_voice": {"msisdn": 20, "call_type": 20, "dest_nr": 20},
    "forex_raw": {"pair_name": 10},
    "crm_changes": dict.fromkeys(CRM_TEXT_FIELDS, 100),
}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def to_struct_type(schema: Schema) -> str:
    """Convert a schema to a `struct<...>` type string."""
    return f"struct<{to_ddl(schema)}>"


TABLE_SCHEMAS: dict[str, Schema] = {
    "cdr_data": {**DATA_RECORD_SCHEMA, "created_at": "timestamp_ntz"},
    "cdr_voice": {**VOICE_RECORD_SCHEMA, "created_at": "timestamp_ntz"},
    "topic_messages": {
        "topic": "string",
        "partition_no": "bigint",
        "msg_offset": "bigint",
        "msg_key": "string",
        "msg_value": "string",
        "broker_ts": "timestamp_ntz",
    },
    "landing_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "feed": "string",
        "line": "string",
        "landed_at": "timestamp_ntz",
    },
    "forex_raw": {
        "tick_id": "bigint",
        "tick_ts": "timestamp_ntz",
        "pair_name": "string",
        "bid_price": QUOTE_TYPE,
        "ask_price": QUOTE_TYPE,
        "spread": QUOTE_TYPE,
        "ingested_at": "timestamp_ntz",
    },
    "crm_changes": {
        "lsn": "bigint",
        "source_table": "string",
        "row_key": "bigint",
        "account_id": "bigint",
        "op": "string",
        "ts_ms": "bigint",
        "before": to_struct_type(CRM_IMAGE_SCHEMA),
        "after": to_struct_type(CRM_IMAGE_SCHEMA),
    },
    "shop_users": {
        "user_id": "bigint",
        "name": "string",
        "gender": "string",
        "age": "bigint",
        "address": "string",
        "date_joined": "string",
    },
    "shop_orders": {
        "order_no": "bigint",
        "user_id": "bigint",
        "product_list": "string",
        "date_purchased": "date",
        "store_id": "bigint",
    },
    "shop_stores": {
        "store_id": "bigint",
        "name": "string",
        "address": "string",
        "hours": "string",
    },
    "expenses": {
        "expense_id": "bigint",
        "person": "string",
        "description": "string",
        "amount": AMOUNT_TYPE,
        "expense_date": "date",
    },
    "payment_requests": {
        "request_id": "bigint",
        "expense_id": "bigint",
        "payer": "string",
        "amount": AMOUNT_TYPE,
        "due_date": "date",
        "is_paid": "boolean",
    },
    "payments": {"request_id": "bigint", "payer": "string", "payment_date": "date"},
    "documents": {"doc_id": "bigint", "text": "string"},
}
