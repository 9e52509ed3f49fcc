"""User-facing ledger statements and totals, computed from the raw expenses and payment requests.

Grand totals are aggregated and joined back, since a window partitioned by person would send all
rows of a skewed key, such as a busy treasurer, to one task. Each statement covers everyone unless
it is filtered by `person`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    datediff,
    explode,
    lit,
    when,
)

from tallyhouse.functions.text import display_name
from tallyhouse.functions.times import days_until_excluding_months
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.ordered import numbered
from tallyhouse.plans.ledger.rules import (
    DEFAULT_TODAY,
    TOTAL_TYPE,
    description_or_default,
    total,
)
from tallyhouse.sources.tables import read_table


def read_ledger_tables(spark: SparkSession, tables: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw expenses and payment requests."""
    return read_table(spark, tables, "expenses"), read_table(
        spark, tables, "payment_requests"
    )


def add_request_totals(expenses: DataFrame, requests: DataFrame) -> DataFrame:
    """Add the requested, available, received and outstanding amounts to each expense."""
    amount = col("amount")
    request_totals = requests.groupBy("expense_id").agg(
        count("*").alias("requests"),
        F.sum(amount).alias("requested"),
        F.sum(when(col("is_paid"), amount)).alias("received"),
    )
    balances = {
        "available": amount - col("requested"),
        "nett": amount - col("received"),
    }
    return (
        expenses.join(request_totals, "expense_id", "left")
        .withColumns(
            {
                name: coalesce(name, lit(0))
                for name in ("requests", "requested", "received")
            }
        )
        .withColumns({name: value.cast(TOTAL_TYPE) for name, value in balances.items()})
        .withColumn("fully_repaid", col("nett").eqNullSafe(0))
    )


def join_expenses(requests: DataFrame, expenses: DataFrame) -> DataFrame:
    """Inner-join requests to expenses, adding the expense's owner (`person`) and description."""
    return skew_join(
        requests,
        expenses.select("expense_id", "person", description_or_default()),
        ["expense_id"],
    )


def compute_person_balances(expenses: DataFrame, requests: DataFrame) -> DataFrame:
    """Sum each person's expenses and their sent and received requests, both total and unpaid."""
    person_by_role = create_map(
        lit("sent"), col("person"), lit("received"), col("payer")
    )
    request_entries = join_expenses(requests, expenses).select(
        explode(person_by_role).alias("role", "person"), "amount", "is_paid"
    )
    expense_entries = expenses.select(lit("expense").alias("role"), "person", "amount")
    spent, sent, received = (
        when(col("role") == role, col("amount"))
        for role in ("expense", "sent", "received")
    )
    is_unpaid = ~col("is_paid")
    return (
        request_entries.unionByName(expense_entries, allowMissingColumns=True)
        .dropna(subset="person")
        .groupBy("person")
        .agg(
            total(spent).alias("expense_total"),
            total(sent).alias("sent_total"),
            total(when(is_unpaid, sent)).alias("sent_unpaid"),
            total(received).alias("received_total"),
            total(when(is_unpaid, received)).alias("received_unpaid"),
        )
    )


def _filter_by_person(df: DataFrame, column: str, person: str | None) -> DataFrame:
    """Filter to `person`, if given. Catalyst pushes the predicate down through the joins to the scans."""
    return df if person is None else df.filter(col(column) == person)


def ledger_expense_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Return the requested, available, received and outstanding amounts for each expense."""
    metric_columns = [
        "amount",
        "requests",
        "requested",
        "available",
        "received",
        "nett",
        "fully_repaid",
    ]
    return add_request_totals(*read_ledger_tables(spark, tables)).select(
        "expense_id", *metric_columns
    )


def ledger_open_expenses(
    spark: SparkSession, tables: str, person: str | None = None
) -> DataFrame:
    """List expenses that are not fully repaid. Each person's grand total includes repaid expenses."""
    expenses, requests = read_ledger_tables(spark, tables)
    expenses = expenses.dropna(subset=["person", "amount"])
    grand_totals = expenses.groupBy("person").agg(
        total(col("amount")).alias("grand_total")
    )
    open_expenses = add_request_totals(expenses, requests).filter(~col("fully_repaid"))
    metric_columns = ["amount", "requested", "received", "nett", "grand_total"]
    statement = _filter_by_person(
        skew_join(open_expenses, grand_totals, ["person"]), "person", person
    )
    return statement.select(
        "expense_id",
        "person",
        "expense_date",
        description_or_default(),
        *metric_columns
    )


def ledger_requests_sent(
    spark: SparkSession,
    tables: str,
    today: date = DEFAULT_TODAY,
    person: str | None = None,
) -> DataFrame:
    """List sent requests, paid or unpaid, with the days left and the requester's grand total."""
    expenses, requests = read_ledger_tables(spark, tables)
    expense_totals = add_request_totals(expenses, requests)
    grand_totals = expense_totals.groupBy("person").agg(
        total(col("requested")).alias("grand_total")
    )
    sent = skew_join(join_expenses(requests, expenses), grand_totals, ["person"])
    return _filter_by_person(sent, "person", person).select(
        "request_id",
        "person",
        display_name(col("payer")).alias("payer_name"),
        "description",
        days_until_excluding_months(col("due_date"), today).alias("days_left"),
        "amount",
        "grand_total",
    )


def ledger_requests_received(
    spark: SparkSession,
    tables: str,
    today: date = DEFAULT_TODAY,
    person: str | None = None,
) -> DataFrame:
    """List received requests with the days left and the payer's grand total and unpaid total."""
    expenses, requests = read_ledger_tables(spark, tables)
    received = join_expenses(requests, expenses)
    amount = col("amount")
    totals = received.groupBy("payer").agg(
        total(amount).alias("grand_total"),
        total(when(~col("is_paid"), amount)).alias("unpaid_total"),
    )
    return _filter_by_person(
        skew_join(received, totals, ["payer"]), "payer", person
    ).select(
        "request_id",
        "payer",
        display_name(col("payer")).alias("payer_name"),
        col("person").alias("requester"),
        "description",
        days_until_excluding_months(col("due_date"), today).alias("days_left"),
        "amount",
        "is_paid",
        "grand_total",
        "unpaid_total",
    )


def ledger_requests_by_urgency(
    spark: SparkSession, tables: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """Rank each expense's requests by days left to pay, matching the order on the expense page."""
    expenses, requests = read_ledger_tables(spark, tables)
    due_date = col("due_date")
    with_days_left = join_expenses(requests, expenses).select(
        "request_id",
        "expense_id",
        due_date,
        "is_paid",
        days_until_excluding_months(due_date, today).alias("days_left"),
        datediff(due_date, lit(today)).alias("total_days"),
    )
    return numbered(
        with_days_left, ["expense_id"], ["days_left", "request_id"], "list_position"
    )


def ledger_person_balances(
    spark: SparkSession, tables: str, person: str | None = None
) -> DataFrame:
    """Return each person's total expenses, receivables and payables."""
    return _filter_by_person(
        compute_person_balances(*read_ledger_tables(spark, tables)), "person", person
    )
