"""Current state of the CRM tables, taken from the change with the highest LSN for each key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tallyhouse.operators.reduce import latest
from tallyhouse.schemas import ACCOUNT_FIELDS, ADDRESS_FIELDS, DEVICE_FIELDS
from tallyhouse.sources.tables import read_table

SOURCE_TABLE_KEYS = {
    "accounts": "account_id",
    "addresses": "account_id",
    "devices": "device_id",
}
DELETE_OP = "d"


def get_table_changes(changes: DataFrame, table_name: str) -> DataFrame:
    """Return a table's changes with `row_key` renamed to its primary key and the after image flattened."""
    key_col = col("row_key").alias(SOURCE_TABLE_KEYS[table_name])
    foreign_keys = ["account_id"] if table_name == "devices" else []
    table_changes = changes.filter(col("source_table") == table_name)
    return table_changes.select(key_col, *foreign_keys, "lsn", "op", "ts_ms", "after.*")


def get_current_rows(changes: DataFrame, table_name: str, *columns: str) -> DataFrame:
    """Return the key, LSN and requested columns of each row's latest version, excluding deleted rows."""
    key = SOURCE_TABLE_KEYS[table_name]
    latest_changes = latest(
        get_table_changes(changes, table_name).select(key, "lsn", "op", *columns),
        [key],
        ["lsn"],
    )
    return latest_changes.filter(col("op") != DELETE_OP).drop("op")


def get_msisdn_owners(changes: DataFrame, *columns: str) -> DataFrame:
    """Return the most recently changed account for each MSISDN, with the account count as `holders`."""
    accounts = get_current_rows(changes, "accounts", "phone_number", *columns).dropna(
        subset="phone_number"
    )
    owners = latest(accounts, ["phone_number"], ["lsn", "account_id"], count="holders")
    return owners.withColumnRenamed("phone_number", "msisdn").drop("lsn")


def get_latest_devices(changes: DataFrame) -> DataFrame:
    """Return the most recently changed device and the `device_count` for each account."""
    devices = get_current_rows(changes, "devices", "account_id", *DEVICE_FIELDS).dropna(
        subset="account_id"
    )
    return latest(
        devices, ["account_id"], ["lsn", "device_id"], count="device_count"
    ).drop("lsn")


def customer_profiles(changes: DataFrame) -> DataFrame:
    """Return one row per account, left-joined to its address and latest device."""
    device_count = coalesce("device_count", lit(0)).alias("device_count")
    return (
        get_current_rows(changes, "accounts", *ACCOUNT_FIELDS)
        .join(
            get_current_rows(changes, "addresses", *ADDRESS_FIELDS),
            "account_id",
            "left",
        )
        .join(get_latest_devices(changes), "account_id", "left")
        .select(
            "account_id",
            *ACCOUNT_FIELDS,
            *ADDRESS_FIELDS,
            device_count,
            "device_id",
            *DEVICE_FIELDS
        )
    )


def crm_customer_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Flatten every current account, its address and its latest device into one row."""
    return customer_profiles(read_table(spark, tables, "crm_changes"))
