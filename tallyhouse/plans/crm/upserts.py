"""Upsert CDC events into the account, address and device tables. Deletes are ignored."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, max_by, min_by, struct, when

from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.reduce import latest
from tallyhouse.plans.crm.current import DELETE_OP, get_table_changes
from tallyhouse.schemas import CRM_FIELDS, CRM_IMAGE_SCHEMA
from tallyhouse.sinks.log_table import LogTable
from tallyhouse.sinks.merged_table import MergedTable
from tallyhouse.sinks.partitioning import by_id_range
from tallyhouse.sources.tables import read_table
from tallyhouse.workspace import new_output_path

# Columns overwritten by an upsert, per table.
VALUE_SCHEMAS = {
    table_name: {name: CRM_IMAGE_SCHEMA[name] for name in (*fields, "modified_ts")}
    for table_name, fields in CRM_FIELDS.items()
}
DEVICE_SCHEMA = {
    "device_id": "bigint",
    "account_id": "bigint",
    **VALUE_SCHEMAS["devices"],
}
_PROVENANCE_SCHEMA = {"lsn": "bigint", "written": "boolean", "in_snapshot": "boolean"}


def _upsert_by_account(changes: DataFrame, table_name: str, out: str) -> DataFrame:
    value_schema = VALUE_SCHEMAS[table_name]
    op = col("op")
    written = col("written")
    in_snapshot = col("in_snapshot")

    def deduplicate_by_account(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("account_id").agg(
            max_by(struct(*value_schema, "lsn", written), struct(written, "lsn")).alias(
                "row"
            ),
            bool_or(in_snapshot).alias("in_snapshot"),
        )
        return grouped.select("account_id", "row.*", in_snapshot)

    schema = {"account_id": "bigint", **value_schema, **_PROVENANCE_SCHEMA}
    table = MergedTable(
        changes.sparkSession,
        f"{out}/{table_name}",
        schema,
        by_id_range("account_id"),
        deduplicate_by_account,
    )
    events = get_table_changes(changes, table_name).withColumns(
        {"written": op.isin("c", "u"), "in_snapshot": op == "r"}
    )
    table.merge(events.filter(in_snapshot))
    table.merge(events.filter(written))
    outcome = when(~written, "kept").when(in_snapshot, "updated").otherwise("inserted")
    return table.read().select("account_id", *value_schema, outcome.alias("outcome"))


def upsert_accounts(changes: DataFrame, out: str) -> DataFrame:
    """Upsert snapshot rows, then inserts and updates, into `<out>/accounts` and return the table.

    Inserts and updates take precedence over the snapshot and over lower LSNs, so loads are
    idempotent and can arrive in any order.
    `outcome` indicates whether an account was kept from the snapshot, updated or inserted.
    """
    return _upsert_by_account(changes, "accounts", out)


def upsert_addresses(changes: DataFrame, out: str) -> DataFrame:
    """Upsert each account's address into `<out>/addresses` with the same semantics as `upsert_accounts`."""
    return _upsert_by_account(changes, "addresses", out)


def upsert_devices(changes: DataFrame, out: str) -> DataFrame:
    """Upsert device change events into `<out>/devices` and return the table.

    `account_id` comes from a device's first event and all other attributes from its latest. The
    events are also logged, so that replayed and overlapping loads count each event only once.
    """
    spark = changes.sparkSession
    partitioning = by_id_range("device_id")
    event_log = LogTable(
        spark, f"{out}/device_writes", {**DEVICE_SCHEMA, "lsn": "bigint"}, partitioning
    )
    deduplicate_by_device = partial(latest, keys=["device_id"], order=["writes"])
    table = MergedTable(
        spark,
        f"{out}/devices",
        {**DEVICE_SCHEMA, "writes": "bigint"},
        partitioning,
        deduplicate_by_device,
    )
    events = (
        get_table_changes(changes, "devices")
        .filter(col("op") != DELETE_OP)
        .select(*event_log.schema)
    )
    event_log.append_absent(events, ["device_id", "lsn"])
    devices = (
        skew_join(
            event_log.read(partitioning.names_in(events)),
            events.select("device_id").distinct(),
            ["device_id"],
        )
        .groupBy("device_id")
        .agg(
            min_by("account_id", "lsn").alias("account_id"),
            max_by(struct(*VALUE_SCHEMAS["devices"]), "lsn").alias("last"),
            count("*").alias("writes"),
        )
    )
    table.merge(devices.select("device_id", "account_id", "last.*", "writes"))
    return table.read()


def crm_account_upsert(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Upsert account events from the change log into the accounts table."""
    return upsert_accounts(
        read_table(spark, tables, "crm_changes"),
        out or new_output_path(spark, "accounts"),
    )


def crm_address_upsert(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Upsert address events from the change log into the addresses table."""
    return upsert_addresses(
        read_table(spark, tables, "crm_changes"),
        out or new_output_path(spark, "addresses"),
    )


def crm_device_upsert(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Upsert device events from the change log into the devices table."""
    return upsert_devices(
        read_table(spark, tables, "crm_changes"),
        out or new_output_path(spark, "devices"),
    )
