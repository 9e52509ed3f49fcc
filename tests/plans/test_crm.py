"""Tests for CRM tables rebuilt from the CDC log and for usage attribution."""

from datetime import UTC, date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tallyhouse.plans.crm import billing, check_sql, current, history, upserts
from tallyhouse.sources.tables import read_table
from tests.build import at
from tests.compare import assert_matches_sql, assert_rows_equal, job_name


def make_account_change(lsn, account, minutes, number):
    """Build a CDC event that sets the account's phone number, or deletes the account if no number is given."""
    return {
        "source_table": "accounts",
        "lsn": lsn,
        "row_key": account,
        "op": "u" if number else "d",
        "ts_ms": int(at(minutes).replace(tzinfo=UTC).timestamp() * 1000),
        "after": {"phone_number": number} if number else None,
    }


@pytest.mark.parametrize(
    "job, sql",
    [
        (current.crm_customer_profile, check_sql.CUSTOMER_PROFILES),
        (upserts.crm_account_upsert, check_sql.UPSERTED_ACCOUNTS),
        (upserts.crm_address_upsert, check_sql.UPSERTED_ADDRESSES),
        (upserts.crm_device_upsert, check_sql.UPSERTED_DEVICES),
        (history.crm_account_history, check_sql.ACCOUNT_VERSIONS),
        (billing.crm_running_balance, check_sql.RUNNING_BALANCES),
        (billing.usage_by_owner, check_sql.USAGE_BY_OWNER),
        (billing.usage_owner_at_event_time, check_sql.USAGE_BY_HOLDER),
        (billing.state_daily_revenue, check_sql.STATE_REVENUE),
    ],
    ids=job_name,
)
def test_job_matches_reference_sql(spark, rough, job, sql):
    assert_matches_sql(job(spark, rough), rough, sql)


@pytest.mark.parametrize(
    "upsert, sql",
    [
        (upserts.upsert_accounts, check_sql.UPSERTED_ACCOUNTS),
        (upserts.upsert_devices, check_sql.UPSERTED_DEVICES),
    ],
    ids=job_name,
)
def test_upsert_handles_overlapping_and_out_of_order_batches(
    spark, rough, out, upsert, sql
):
    changes_df = read_table(spark, rough, "crm_changes")
    bucket = pmod(F.hash("lsn", "row_key"), lit(3))
    upsert(changes_df.filter(bucket != 0), out)
    assert_matches_sql(upsert(changes_df.filter(bucket != 1), out), rough, sql)


def test_usage_of_reassigned_number_is_attributed_to_owner_at_event_time(spark, tables):
    changes = [
        make_account_change(1, account=10, minutes=10, number="001"),
        make_account_change(2, account=20, minutes=20, number="001"),
        make_account_change(3, account=20, minutes=30, number=None),
        # Never takes effect: the account's next change has an earlier commit timestamp.
        make_account_change(4, account=30, minutes=36, number="001"),
        make_account_change(5, account=30, minutes=35, number="002"),
        make_account_change(6, account=10, minutes=40, number="003"),
    ]
    call_times = [
        at(10, microseconds=-1),
        at(10),
        at(20),
        at(29),
        at(30),
        at(37),
        at(40),
        at(day=2),
    ]
    tables.add("crm_changes", changes[::-1] + changes[:2])
    tables.add("cdr_data", [])
    calls = [
        {"msisdn": "001", "start_time": time, "call_duration_sec": 60}
        for time in call_times
    ]
    tables.add("cdr_voice", calls)
    day1, day2 = date(2024, 1, 1), date(2024, 1, 2)
    assert_rows_equal(
        billing.usage_owner_at_event_time(spark, tables.path).drop("msisdn"),
        [
            (None, day1, 2, 2.0),
            (10, day1, 3, 3.0),
            (20, day1, 2, 2.0),
            (None, day2, 1, 1.0),
        ],
    )
