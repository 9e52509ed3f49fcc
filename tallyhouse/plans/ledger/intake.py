"""Ingest people, expenses and payment requests, storing valid rows and quarantining the rest."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallyhouse.functions.text import display_name, is_email
from tallyhouse.plans.ledger.rules import (
    DEFAULT_TODAY,
    filter_accepted,
    validate_expenses,
    validate_requests,
    filter_rejected,
)
from tallyhouse.schemas import TABLE_SCHEMAS
from tallyhouse.sinks.files import quarantine
from tallyhouse.sinks.log_table import LogTable
from tallyhouse.sinks.prepared_table import rebuild
from tallyhouse.sources.tables import read_table
from tallyhouse.workspace import materialize, new_output_path, run_concurrently

PERSON_SCHEMA = {"email": "string", "display_name": "string", "first_seen_in": "string"}
EMAIL_COLUMNS = {"expenses": "person", "payment_requests": "payer", "payments": "payer"}


def register_people(emails: DataFrame, source_table: str, out: str) -> DataFrame:
    """Append new, valid `email` values to `<out>/people`, quarantine invalid ones and return the registry."""
    spark, email = emails.sparkSession, col("email")
    registry = LogTable(spark, f"{out}/people", PERSON_SCHEMA)
    people = emails.filter(is_email(email)).withColumns(
        {"display_name": display_name(email), "first_seen_in": lit(source_table)}
    )
    register_valid = partial(registry.append_absent, people, ["email"])
    quarantine_invalid = partial(
        quarantine, emails.filter(~is_email(email)), out, f"{source_table}_addresses"
    )
    run_concurrently(spark, [register_valid, quarantine_invalid])
    return registry.read()


def ledger_person_registry(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Register people from expenses, payment requests and payments, in that order."""
    out = out or new_output_path(spark, "people")
    for source_table, email_col in EMAIL_COLUMNS.items():
        emails = read_table(spark, tables, source_table).select(
            col(email_col).alias("email")
        )
        people = register_people(emails, source_table, out)
    return people


def ledger_expense_intake(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Validate submitted expenses, append accepted rows with new IDs and quarantine rejected rows."""
    out = out or new_output_path(spark, "expense_intake")
    validated = validate_expenses(read_table(spark, tables, "expenses"), today)
    table = LogTable(spark, f"{out}/accepted_expenses", TABLE_SCHEMAS["expenses"])
    write_accepted = partial(
        table.append_absent,
        filter_accepted(validated),
        ["expense_id"],
        may_repeat=False,
    )
    run_concurrently(
        spark,
        [
            write_accepted,
            partial(quarantine, filter_rejected(validated), out, "expenses"),
        ],
    )
    return validated


def ledger_request_admission(
    spark: SparkSession, tables: str, out: str | None = None
) -> DataFrame:
    """Validate payment requests in submission order, store accepted rows and quarantine rejected rows."""
    out = out or new_output_path(spark, "request_admission")
    requests = read_table(spark, tables, "payment_requests")
    expenses = read_table(spark, tables, "expenses")
    validated = materialize(validate_requests(requests, expenses))
    write_accepted = partial(
        rebuild, filter_accepted(validated), out, "accepted_requests"
    )
    run_concurrently(
        spark,
        [
            write_accepted,
            partial(quarantine, filter_rejected(validated), out, "payment_requests"),
        ],
    )
    return validated.select("request_id", "expense_id", "status", "accepted_total")
