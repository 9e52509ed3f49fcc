"""Account version history and phone number ownership over time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from tallyhouse.functions.times import from_millis
from tallyhouse.operators.intervals import resolve_overlapping_claims
from tallyhouse.operators.ordered import Running, running
from tallyhouse.plans.crm.current import DELETE_OP, get_table_changes
from tallyhouse.schemas import ACCOUNT_FIELDS
from tallyhouse.sinks.prepared_table import rebuild
from tallyhouse.sources.tables import read_table


def _get_account_changes(changes: DataFrame, *columns: str) -> DataFrame:
    exists = (col("op") != DELETE_OP).alias("exists")
    commit_time = from_millis(col("ts_ms")).alias("time")
    return (
        get_table_changes(changes, "accounts")
        .select("account_id", "lsn", exists, commit_time, *columns)
        .distinct()
    )


def account_versions(changes: DataFrame) -> DataFrame:
    """Return SCD Type 2 account versions, each valid from its commit time until that of the next change."""
    aggregates = {
        "version": Running(F.sum, col("exists").cast("int")),
        "next": Running(F.min, struct("lsn", "time"), "after"),
    }
    versioned = running(
        _get_account_changes(changes, *ACCOUNT_FIELDS),
        ["account_id"],
        ["lsn"],
        aggregates,
    )
    return versioned.filter(col("exists")).select(
        "account_id",
        "version",
        "lsn",
        *ACCOUNT_FIELDS,
        col("time").alias("valid_from"),
        col("next.time").alias("valid_to"),
        col("next").isNull().alias("is_current"),
    )


def build_ownership_timeline(changes: DataFrame) -> DataFrame:
    """Return (msisdn, time, claim) rows, where `claim.account_id` is the owner, if any, from `time` on.

    Commit times may be out of LSN order. A change is effective from its commit time until the
    earliest commit time of the account's higher-LSN changes, so it may never take effect. If several
    accounts hold a number at once, the one whose effective change has the highest LSN owns it.
    """
    aggregates = {"end": Running(F.min, col("time"), "after")}
    intervals = running(
        _get_account_changes(changes, "phone_number"),
        ["account_id"],
        ["lsn"],
        aggregates,
    )
    is_effective = col("end").isNull() | (col("time") < col("end"))
    claims = intervals.filter(
        col("exists") & col("phone_number").isNotNull() & is_effective
    ).select(
        col("phone_number").alias("msisdn"),
        col("time").alias("start"),
        "end",
        struct("lsn", "account_id").alias("claim"),
    )
    return resolve_overlapping_claims(claims, "msisdn")


def crm_account_history(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Rebuild the table of account versions and their validity intervals."""
    versions = account_versions(read_table(spark, tables, "crm_changes"))
    return rebuild(versions, out, "account_history", run_time)
