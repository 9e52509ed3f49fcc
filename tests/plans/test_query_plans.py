"""Tests for predicate pushdown and column pruning in physical query plans."""

import re
from datetime import date

import pytest

from tallyhouse.plans.crm.billing import state_daily_revenue, usage_by_owner
from tallyhouse.plans.ledger.statements import (
    ledger_expense_totals,
    ledger_person_balances,
)
from tallyhouse.plans.monitoring.timeliness import feed_gap_alerts
from tallyhouse.plans.usage.costs import daily_usage_cost
from tallyhouse.plans.usage.records import read_usage, usage_unified_log
from tallyhouse.plans.usage.summaries import build_usage_rollup
from tallyhouse.plans.usage.towers import tower_runs
from tallyhouse.plans.usage.voice import voice_usage_summary
from tests.compare import get_physical_plan


def rollup(spark, tables_path):
    return build_usage_rollup(read_usage(spark, tables_path))


def test_date_range_filter_is_pushed_down_to_scan(spark, sample):
    plan = get_physical_plan(
        voice_usage_summary(spark, sample, date(2024, 1, 2), date(2024, 1, 3))
    )
    assert "GreaterThanOrEqual(start_time,2024-01-02T00:00)" in plan
    assert "LessThan(start_time,2024-01-04T00:00)" in plan


def test_unused_columns_and_nested_fields_are_pruned(spark, sample):
    read_schemas = " ".join(
        re.findall(
            "ReadSchema: .*", get_physical_plan(state_daily_revenue(spark, sample))
        )
    )
    assert "after:struct<phone_number:string>" in read_schemas
    assert not re.search("website_url|before|owner_name", read_schemas)
