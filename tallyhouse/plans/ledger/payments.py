"""Validate payments, mark their requests as paid and record each payment as an expense for the payer."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    least,
    lit,
    monotonically_increasing_id,
    struct,
)

from tallyhouse.operators.joins import skew_join, null_safe_anti_join
from tallyhouse.operators.ordered import numbered
from tallyhouse.plans.ledger.rules import (
    DEFAULT_TODAY,
    filter_accepted,
    description_or_default,
    validate_payments,
    filter_rejected,
)
from tallyhouse.schemas import TABLE_SCHEMAS
from tallyhouse.sinks.files import quarantine
from tallyhouse.sinks.journal import Journal
from tallyhouse.sinks.log_table import LogTable
from tallyhouse.sinks.merged_table import MergedTable
from tallyhouse.sinks.partitioning import by_id_range
from tallyhouse.sources.tables import read_table
from tallyhouse.workspace import checkpoint, new_output_path

REQUEST_SCHEMA = {**TABLE_SCHEMAS["payment_requests"], "first_paid_on": "date"}
EXPENSE_SCHEMA = {
    "origin": "string",
    "source_id": "bigint",
    **TABLE_SCHEMAS["expenses"],
}
_PAYMENT_EXPENSE_KEYS = ["source_id", "person", "expense_date"]


def ledger_payment_validation(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Validate all payment attempts and quarantine the rejected ones."""
    payments = read_table(spark, tables, "payments")
    requests = read_table(spark, tables, "payment_requests")
    validated = validate_payments(payments, requests, today).drop("expense_id")
    quarantine(
        filter_rejected(validated),
        out or new_output_path(spark, "payment_validation"),
        "payments",
    )
    return validated


def mark_paid(requests: DataFrame, valid_payments: DataFrame) -> DataFrame:
    """Update each request's `is_paid` and `first_paid_on` from valid payments. Paid requests stay paid."""
    earliest_payments = valid_payments.groupBy("request_id").agg(
        F.min("payment_date").alias("paid_on")
    )
    paid_on = col("paid_on")
    first_paid_on = (
        least("first_paid_on", paid_on)
        if "first_paid_on" in requests.columns
        else paid_on
    )
    updates = {
        "is_paid": col("is_paid") | paid_on.isNotNull(),
        "first_paid_on": first_paid_on,
    }
    return (
        requests.join(earliest_payments, "request_id", "left")
        .withColumns(updates)
        .drop("paid_on")
    )


def _merge_request_states(requests: DataFrame) -> DataFrame:
    """Merge each request's versions, marking it paid if any is paid and keeping the earliest payment date."""
    immutable_cols = [
        name for name in TABLE_SCHEMAS["payment_requests"] if name != "is_paid"
    ]
    aggregates = [
        bool_or("is_paid").alias("is_paid"),
        F.min("first_paid_on").alias("first_paid_on"),
    ]
    return requests.groupBy(immutable_cols).agg(*aggregates)


def ledger_apply_payments(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Merge new requests and valid payments into the stored requests. Only changed rows are written."""
    out = out or new_output_path(spark, "paid_requests")
    table = MergedTable(
        spark,
        f"{out}/paid_requests",
        REQUEST_SCHEMA,
        by_id_range("request_id"),
        _merge_request_states,
    )
    stored_requests = table.read()
    new_requests = read_table(spark, tables, "payment_requests").join(
        stored_requests, "request_id", "left_anti"
    )
    payment_state = struct("is_paid", "first_paid_on")
    requests = stored_requests.withColumn("stored_state", payment_state).unionByName(
        new_requests, allowMissingColumns=True
    )
    valid_payments = filter_accepted(
        validate_payments(read_table(spark, tables, "payments"), requests, today)
    )
    table.merge(
        mark_paid(requests, valid_payments).filter(
            ~payment_state.eqNullSafe(col("stored_state"))
        )
    )
    return table.read()


def build_payment_expenses(
    payments: DataFrame, requests: DataFrame, expenses: DataFrame, today: date
) -> DataFrame:
    """Build an expense for the payer of each valid payment, using the original expense's description."""
    valid_payments = filter_accepted(validate_payments(payments, requests, today))
    return skew_join(
        valid_payments,
        expenses.select("expense_id", description_or_default()),
        ["expense_id"],
    ).select(
        lit("payment").alias("origin"),
        col("request_id").alias("source_id"),
        col("payer").alias("person"),
        "description",
        col("amount_paid").alias("amount"),
        col("payment_date").alias("expense_date"),
    )


def _exclude_stored_expenses(
    payment_expenses: DataFrame, stored_expenses: DataFrame
) -> DataFrame:
    """Return the payment expenses that are not stored yet.

    Payments have no ID, so this is a multiset difference: each stored row excludes one row with the same key.
    """
    if stored_expenses.isEmpty():
        return payment_expenses
    with_row_ids = checkpoint(
        payment_expenses.withColumn("row", monotonically_increasing_id())
    )
    stored_counts = stored_expenses.groupBy(_PAYMENT_EXPENSE_KEYS).count()
    joined = skew_join(
        numbered(with_row_ids, _PAYMENT_EXPENSE_KEYS, ["row"], "copy"),
        stored_counts,
        _PAYMENT_EXPENSE_KEYS,
        "left",
    )
    return joined.filter(col("copy") > coalesce("count", lit(0))).select(
        payment_expenses.columns
    )


def ledger_payment_expenses(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Maintain a table of submitted expenses plus one generated expense per valid payment.

    Every stored row gets a surrogate `expense_id`, so later submissions cannot collide with
    generated expenses. A submitted expense keeps its original ID as `source_id`.
    """
    out = out or new_output_path(spark, "all_expenses")
    table = LogTable(spark, f"{out}/all_expenses", EXPENSE_SCHEMA)
    stored_expenses = table.read()
    expenses = read_table(spark, tables, "expenses")
    submission_cols = {
        "origin": lit("submitted"),
        "source_id": col("expense_id"),
        "description": description_or_default(),
    }
    new_submissions = null_safe_anti_join(
        expenses.withColumns(submission_cols), stored_expenses, ["origin", "source_id"]
    )

    payments = read_table(spark, tables, "payments")
    requests = read_table(spark, tables, "payment_requests")
    payment_expenses = build_payment_expenses(payments, requests, expenses, today)
    new_payment_expenses = _exclude_stored_expenses(
        payment_expenses, stored_expenses.filter(col("origin") == "payment")
    )
    # Checkpoint to fix the row order, so that a retried task assigns the same IDs.
    new_expenses = checkpoint(
        new_submissions.drop("expense_id").unionByName(new_payment_expenses)
    )
    table.append(
        new_expenses.withColumn(
            "expense_id", Journal(spark, table.path).new_ids(new_expenses)
        )
    )
    return table.read().drop("expense_id")
