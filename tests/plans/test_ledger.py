"""Tests for ledger expenses, payment requests and payments. All names and email addresses are fictional."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tallyhouse.plans.ledger import check_sql, intake, payments, settlement, statements
from tallyhouse.plans.ledger.rules import DEFAULT_TODAY
from tests.build import list_data_files
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    job_name,
    get_physical_plan,
)

ANN, BEN, CAT = (f"{name}@example.com" for name in ("ann", "ben", "cat"))
SPENT = date(2024, 6, 1)
DUE = date(2024, 6, 10)
TOMORROW = DEFAULT_TODAY + timedelta(days=1)


@pytest.fixture
def books(tables):
    tables.add(
        "expenses",
        [(1, ANN, "", Decimal(300), SPENT), (2, BEN, "Taxi", Decimal(50), TOMORROW)],
    )
    requests = [
        (1, 1, BEN, Decimal(100), DUE),
        (2, 1, CAT, Decimal(300), DUE),
        (3, 1, ANN, Decimal(10), DUE),
        (4, 1, CAT, Decimal(10), date(2024, 5, 31)),
        (5, 1, CAT, None, DUE),
        (6, 1, CAT, Decimal(200), SPENT),
        (7, 9, CAT, Decimal(1), DUE),
    ]
    tables.add("payment_requests", [(*request, False) for request in requests])
    payment_attempts = [
        (1, BEN, DUE),
        (1, BEN, DUE),
        (6, BEN, DUE),
        (6, CAT, TOMORROW),
        (99, BEN, DUE),
    ]
    return tables.add("payments", payment_attempts)


@pytest.mark.parametrize(
    "job, sql",
    [
        (statements.ledger_expense_totals, check_sql.EXPENSE_TOTALS),
        (statements.ledger_open_expenses, check_sql.OPEN_EXPENSES),
        (statements.ledger_requests_sent, check_sql.REQUESTS_SENT),
        (statements.ledger_requests_received, check_sql.REQUESTS_RECEIVED),
        (statements.ledger_requests_by_urgency, check_sql.REQUESTS_BY_URGENCY),
        (statements.ledger_person_balances, check_sql.PERSON_BALANCES),
        (settlement.ledger_debt_groups, check_sql.DEBT_GROUPS),
    ],
    ids=job_name,
)
def test_job_matches_reference_sql(spark, rough, job, sql):
    assert_matches_sql(job(spark, rough), rough, sql)


@pytest.mark.parametrize(
    "job, sql",
    [
        (intake.ledger_person_registry, check_sql.PEOPLE),
        (intake.ledger_expense_intake, check_sql.VALIDATED_EXPENSES),
        (intake.ledger_request_admission, check_sql.VALIDATED_REQUESTS),
        (payments.ledger_payment_validation, check_sql.VALIDATED_PAYMENTS),
        (payments.ledger_apply_payments, check_sql.PAID_REQUESTS),
        (payments.ledger_payment_expenses, check_sql.ALL_EXPENSES),
        (settlement.ledger_settlement_run, check_sql.POSITIONS),
    ],
    ids=job_name,
)
def test_job_matches_reference_sql_and_is_idempotent(spark, rough, out, job, sql):
    for _ in range(2):
        assert_matches_sql(job(spark, rough, out), rough, sql)


def test_statements_filter_by_person(spark, books):
    assert_rows_equal(
        statements.ledger_open_expenses(spark, books, BEN).select("description"),
        [("Taxi",)],
    )
    assert statements.ledger_requests_sent(spark, books, person=BEN).isEmpty()
    assert_rows_equal(
        statements.ledger_person_balances(spark, books, BEN),
        [(BEN, 50, 0, 0, 100, 100)],
    )
    received_df = statements.ledger_requests_received(spark, books, person=BEN)
    assert get_physical_plan(received_df).count(f"EqualTo(payer,{BEN})") == 2
    assert_rows_equal(
        received_df, [(1, BEN, "Ben", ANN, "Unspecified", -5, 100, False, 100, 100)]
    )


def test_expenses_are_written_once_and_accepted_when_no_longer_future_dated(
    spark, books, out
):
    intake.ledger_expense_intake(spark, books, out)
    initial_files = list_data_files(f"{out}/accepted_expenses")
    assert (
        spark.read.parquet(f"{out}/quarantine/expenses").first().reason == "future_date"
    )
    intake.ledger_expense_intake(spark, books, out, today=TOMORROW)
    stored_df = spark.read.parquet(f"{out}/accepted_expenses").select(
        "expense_id", "description"
    )
    assert_rows_equal(stored_df, [(1, "Unspecified"), (2, "Taxi")])
    assert initial_files < list_data_files(f"{out}/accepted_expenses")


def test_new_payments_update_stored_requests(spark, tables, books, out):
    payments.ledger_apply_payments(spark, books, out)
    tables.add("payments", [(1, BEN, SPENT), (6, CAT, DUE)])
    paid_df = payments.ledger_apply_payments(spark, books, out).filter("is_paid")
    assert_rows_equal(
        paid_df.select("request_id", "first_paid_on"), [(1, SPENT), (6, DUE)]
    )


def test_duplicate_payment_creates_one_additional_expense(spark, tables, books, out):
    payments.ledger_payment_expenses(spark, books, out)
    tables.add("payments", [(1, BEN, DUE)])
    expenses_df = payments.ledger_payment_expenses(spark, books, out).filter(
        "origin = 'payment'"
    )
    assert_rows_equal(expenses_df, [("payment", 1, BEN, "Unspecified", 100, DUE)] * 3)
    assert (
        spark.read.parquet(f"{out}/all_expenses")
        .select("expense_id")
        .distinct()
        .count()
        == 5
    )


def test_new_submissions_do_not_collide_with_existing_expense_ids(
    spark, books, tables, out
):
    payments.ledger_payment_expenses(spark, books, out)
    tables.add(
        "expenses",
        [
            (expense_id, ANN, "Later", Decimal(1), SPENT)
            for expense_id in (-2, -1, 3, 4)
        ],
    )
    payments.ledger_payment_expenses(spark, books, out)
    assert_rows_equal(
        spark.read.parquet(f"{out}/all_expenses").select("expense_id"),
        [(n,) for n in range(1, 9)],
    )


def test_expense_is_fully_repaid_only_when_outstanding_balance_is_zero(spark, tables):
    amounts = {1: Decimal(300), 2: Decimal(300), 3: None, 4: Decimal(0)}
    tables.add(
        "expenses",
        [
            (expense_id, ANN, "Lunch", amount, SPENT)
            for expense_id, amount in amounts.items()
        ],
    )
    shares = [
        (1, 100, True),
        (1, 200, True),
        (1, None, True),
        (2, 400, False),
        (3, 5, True),
        (9, 1, True),
    ]
    requests = [
        (expense_id, BEN, amount and Decimal(amount), DUE, is_paid)
        for expense_id, amount, is_paid in shares
    ]
    tables.add(
        "payment_requests",
        [(request_id, *request) for request_id, request in enumerate(requests)],
    )
    assert_rows_equal(
        statements.ledger_expense_totals(spark, tables.path),
        [
            (1, 300, 3, 300, 0, 300, 0, True),
            (2, 300, 1, 400, -100, 0, 300, False),
            (3, None, 1, 5, None, 5, None, False),
            (4, 0, 0, 0, 0, 0, 0, True),
        ],
    )


def test_settlement_pays_each_request_at_most_once(spark, books, out):
    assert_rows_equal(
        settlement.ledger_settlement_run(spark, books, out),
        [
            (ANN, 300, 100, 200, 0, 0, 200),
            (BEN, 0, 0, 0, 100, 0, 100),
            (CAT, 0, 0, 0, 0, 200, 0),
        ],
    )
    reasons_df = spark.read.parquet(f"{out}/quarantine/unsettled_payments").select(
        "reason"
    )
    assert_rows_equal(
        reasons_df, [("wrong_payer",), ("bad_date",), ("unknown_request",)]
    )
