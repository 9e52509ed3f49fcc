"""Ledger settlement: net positions and groups of people connected by outstanding debts."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.ledger.payments import mark_paid
from tallyhouse.plans.ledger.rules import (
    DEFAULT_TODAY,
    TOTAL_TYPE,
    filter_accepted,
    validate_expenses,
    validate_payments,
    validate_requests,
    filter_rejected,
)
from tallyhouse.plans.ledger.statements import (
    compute_person_balances,
    read_ledger_tables,
    join_expenses,
)
from tallyhouse.sinks.files import quarantine
from tallyhouse.sinks.prepared_table import rebuild
from tallyhouse.sources.tables import read_table
from tallyhouse.workspace import materialize, new_output_path, run_concurrently


def compute_net_positions(expenses: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute each person's amounts spent, received, receivable, paid out and payable.

    `nett` is their net out-of-pocket cost.
    """
    spent = col("expense_total")
    receivable = col("sent_unpaid")
    payable = col("received_unpaid")
    received = col("sent_total") - receivable
    paid_out = col("received_total") - payable
    metrics = {
        "spent": spent,
        "received": received,
        "owed_to_me": receivable,
        "paid_out": paid_out,
        "i_owe": payable,
        "nett": spent + paid_out - received,
    }
    metric_cols = [expr.cast(TOTAL_TYPE).alias(name) for name, expr in metrics.items()]
    return compute_person_balances(expenses, requests).select("person", *metric_cols)


def ledger_settlement_run(
    spark: SparkSession,
    tables: str,
    out: str | None = None,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Validate expenses and requests, apply payments and store each person's net position.

    The run depends only on the raw submissions and `today`, and overwrites all of its outputs.
    Email validation is skipped because a debt still applies when an address is malformed.
    """
    out = out or new_output_path(spark, "settlement")
    raw_expenses, raw_requests = read_ledger_tables(spark, tables)
    expenses = validate_expenses(raw_expenses, today, check_addresses=False)
    requests = materialize(validate_requests(raw_requests, filter_accepted(expenses)))
    payments = validate_payments(
        read_table(spark, tables, "payments"), filter_accepted(requests), today
    )
    updated_requests = mark_paid(filter_accepted(requests), filter_accepted(payments))

    stored_expenses, stored_requests, *_ = run_concurrently(
        spark,
        [
            partial(rebuild, filter_accepted(expenses), out, "settled_expenses"),
            partial(rebuild, updated_requests, out, "settled_requests"),
            partial(quarantine, filter_rejected(expenses), out, "unsettled_expenses"),
            partial(quarantine, filter_rejected(requests), out, "unsettled_requests"),
            partial(quarantine, filter_rejected(payments), out, "unsettled_payments"),
        ],
    )
    return rebuild(
        compute_net_positions(stored_expenses, stored_requests), out, "positions"
    )


def ledger_debt_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Find connected components of people linked by unpaid requests, using the minimum email as `group_id`."""
    expenses, requests = read_ledger_tables(spark, tables)
    debts = join_expenses(requests.filter(~col("is_paid")), expenses).select(
        "payer", "person"
    )
    members = connected_components(debts.toDF("source", "target")).toDF(
        "person", "group_id"
    )
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    return skew_join(members, group_sizes, ["group_id"])
