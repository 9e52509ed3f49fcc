"""Ledger validation rules. People are identified by an exact match on their email address.

Each `validate_` function adds a `status` column: 'accepted', or the first rule that the row fails.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tallyhouse.functions.text import empty_as_null, is_email
from tallyhouse.operators.admission import with_granted_before
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.quality import any_null, first_failed_rule

# Default as-of date for jobs. It is fixed rather than read from the clock so that runs are reproducible.
DEFAULT_TODAY = date(2024, 6, 15)
ACCEPTED = "accepted"
TOTAL_TYPE = "decimal(28,2)"


def description_or_default() -> Column:
    """Return the expense description, or 'Unspecified' if it is null or empty."""
    return coalesce(empty_as_null(col("description")), lit("Unspecified")).alias(
        "description"
    )


def total(amount: Column) -> Column:
    """Sum `amount`, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL_TYPE)


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter(col("status") == ACCEPTED).drop("status")


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with the failed rule as `reason`."""
    return validated.filter(col("status") != ACCEPTED).withColumnRenamed(
        "status", "reason"
    )


def _validation_status(rules: Mapping[str, Column]) -> Column:
    return coalesce(first_failed_rule(rules), lit(ACCEPTED)).alias("status")


def validate_expenses(
    expenses: DataFrame, today: date, check_addresses: bool = True
) -> DataFrame:
    """Validate that each expense has an owner, an amount and a date that is not in the future."""
    person = col("person")
    rules = {
        "bad_person": ~is_email(person) if check_addresses else person.isNull(),
        "incomplete": any_null("amount", "expense_date"),
        "future_date": col("expense_date") > today,
    }
    return expenses.withColumns(
        {"description": description_or_default(), "status": _validation_status(rules)}
    )


def validate_requests(requests: DataFrame, expenses: DataFrame) -> DataFrame:
    """Validate requests in ID order, rejecting any that would push the accepted total over the expense amount.

    A request must also be complete, not be due before the expense date and not be addressed to the
    expense owner. `accepted_total` is the running total of accepted amounts per expense, up to and
    including the current request.
    """
    expense_lookup = expenses.select(
        "expense_id", "person", "expense_date", col("amount").alias("limit")
    )
    integrity_rules = {
        "unknown_expense": col("known").isNull(),
        "incomplete": any_null(
            "payer", "amount", "due_date", "person", "limit", "expense_date"
        ),
    }
    business_rules = {
        "due_too_early": col("due_date") < col("expense_date"),
        "self_request": col("payer") == col("person"),
    }
    joined = skew_join(
        requests, expense_lookup.withColumn("known", lit(True)), ["expense_id"], "left"
    )
    eligible_amount = when(
        first_failed_rule(integrity_rules | business_rules).isNull(), col("amount")
    )
    with_totals = with_granted_before(
        joined, "expense_id", "request_id", eligible_amount, col("limit"), keys=requests
    )

    total_before = col("granted_before")
    total_after = (total_before + col("amount")).cast(TOTAL_TYPE)
    rules = (
        integrity_rules | {"over_amount": total_after > col("limit")} | business_rules
    )
    validated = with_totals.withColumn("status", _validation_status(rules))
    accepted_total = when(col("status") == ACCEPTED, total_after).otherwise(
        total_before
    )
    return validated.select(
        *requests.columns, "status", accepted_total.alias("accepted_total")
    )


def validate_payments(
    payments: DataFrame, requests: DataFrame, today: date
) -> DataFrame:
    """Validate that each payment comes from its request's payer and has a date that is not in the future.

    Late and repeat payments are accepted. Adds the request's `expense_id` and, for
    accepted payments, its amount as `amount_paid`.
    """
    request_lookup = requests.select(
        "request_id", "expense_id", "amount", col("payer").alias("debtor")
    )
    rules = {
        "unknown_request": col("expense_id").isNull(),
        "wrong_payer": any_null("payer", "debtor") | (col("payer") != col("debtor")),
        "bad_date": col("payment_date").isNull() | (col("payment_date") > today),
    }
    validated = skew_join(payments, request_lookup, ["request_id"], "left").withColumn(
        "status", _validation_status(rules)
    )
    amount_paid = when(col("status") == ACCEPTED, col("amount")).alias("amount_paid")
    return validated.select(*payments.columns, "status", amount_paid, "expense_id")
