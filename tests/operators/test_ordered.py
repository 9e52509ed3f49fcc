"""Tests for order-dependent operators, checked against pure-Python reference implementations."""

import random
from collections import defaultdict
from decimal import Decimal
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tallyhouse.operators import admission
from tallyhouse.operators.admission import with_granted_before
from tallyhouse.operators.intervals import as_of_join, resolve_overlapping_claims
from tallyhouse.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    SLICE_COLUMN,
    detect_hot_keys,
    slice_by_range,
)
from tests.build import create_df
from tests.compare import assert_rows_equal, get_physical_plan


def random_skewed_key(rng):
    """Return a random key from a skewed distribution in which two hot keys get most of the rows."""
    return rng.choice([0, 0, 1, rng.randrange(2, 40)])


def test_detect_hot_keys_flags_only_high_volume_keys(spark):
    df = spark.range(300_000).withColumn(
        "key", when(col("id") % 3 > 0, col("id") % 1000)
    )
    assert_rows_equal(
        df.filter(detect_hot_keys(df, ["key"])).groupBy("key").count(),
        [(None, 100_000)],
    )
    assert detect_hot_keys(df.dropna(), ["key"]) is None


def test_hot_key_is_split_into_contiguous_balanced_slices(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(8000).withColumn("key", lit(1))
    slices = sorted(
        slice_by_range(df, ["key"], ["id"])
        .groupBy(SLICE_COLUMN)
        .agg(F.min("id"), F.max("id"))
        .collect()
    )
    assert [low for _, low, _ in slices] == [0] + [
        high + 1 for _, _, high in slices[:-1]
    ]
    assert max(high - low for _, low, high in slices) < 2000


@pytest.mark.parametrize(
    "amounts, limit",
    [
        pytest.param(range(1, 50), 10**6, id="everything fits"),
        pytest.param(range(1, 50), 700, id="the limit is reached"),
        pytest.param([None, 0, *range(-20, 60)], 100, id="refunds keep making room"),
        pytest.param([None, -30, -5, 5], -10, id="the limit is negative"),
        pytest.param([1 - 10**18], 0, id="totals pass 64 bits"),
    ],
)
def test_admission_matches_reference(spark, any_key_size, amounts, limit):
    rng = random.Random(2)
    rows, expected, totals = [], [], defaultdict(int)
    for position in range(240):
        key = random_skewed_key(rng)
        cents = rng.choice(amounts)
        rows.append(
            (
                key,
                position,
                None if cents is None else Decimal(cents) / 100,
                Decimal(limit) / 100,
            )
        )
        expected.append((position, Decimal(totals[key]) / 100))
        if cents is not None and totals[key] + cents <= limit:
            totals[key] += cents
    rng.shuffle(rows)
    claims_df = create_df(
        spark, rows, "key bigint, place int, claim decimal(18,2), cap decimal(18,2)"
    )
    result_df = with_granted_before(claims_df, "key", "place", col("claim"), col("cap"))
    assert_rows_equal(result_df.select("place", "granted_before"), expected)


def test_admission_avoids_python_udfs_without_hot_keys(spark):
    claims_df = spark.range(1000).withColumn("key", col("id") % 3)
    result_df = with_granted_before(claims_df, "key", "id", lit(1), lit(300))
    assert "Arrow" not in get_physical_plan(
        result_df
    ) and "Python" not in get_physical_plan(result_df)
    assert result_df.filter("granted_before != least(id div 3, 300)").isEmpty()


def test_hot_key_with_refunds_takes_bounded_number_of_passes(
    spark, configure, monkeypatch
):
    configure(
        {
            HOT_KEY_ROWS_SETTING: "100",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = random.Random(5)
    passes = []
    original_granted = admission._granted
    monkeypatch.setattr(
        admission, "_granted", lambda *args: passes.append(1) or original_granted(*args)
    )
    rows, expected, totals = [], [], defaultdict(int)
    for position in range(4000):
        key = position % 5 // 4
        amount = -700 if position % 97 == 0 else rng.randrange(300, 900)
        rows.append((key, position, amount))
        expected.append((position, totals[key]))
        totals[key] += amount * (totals[key] + amount <= 5000)
    claims_df = create_df(spark, rows, "key bigint, place int, claim bigint")
    result_df = with_granted_before(claims_df, "key", "place", col("claim"), lit(5000))
    assert_rows_equal(
        result_df.select("place", col("granted_before").cast("int")), expected
    )
    assert len(passes) == admission.MAX_TRIALS + 1


@pytest.mark.parametrize(
    "trials", [1, 3], ids=["settled in sequence", "settled on trial"]
)
def test_over_limit_claims_are_pruned_from_later_passes(
    spark, configure, monkeypatch, trials
):
    configure(
        {
            HOT_KEY_ROWS_SETTING: "100",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    pass_inputs = []
    original_granted = admission._granted
    monkeypatch.setattr(admission, "MAX_TRIALS", trials)
    monkeypatch.setattr(
        admission,
        "_granted",
        lambda *args: pass_inputs.append(args[0]) or original_granted(*args),
    )
    amounts = [
        {1700: 6, 2200: -2, 2201: 7, 2202: 5}.get(position, 100)
        for position in range(4000)
    ]
    totals = accumulate(
        amounts,
        lambda total, amount: total + amount * (total + amount <= 1010),
        initial=0,
    )
    claims_df = create_df(
        spark,
        [(0, *row) for row in enumerate(amounts)],
        "key bigint, place int, claim bigint",
    )
    result_df = with_granted_before(claims_df, "key", "place", col("claim"), lit(1010))
    assert_rows_equal(
        result_df.select("place", col("granted_before").cast("int")),
        zip(range(4000), totals),
    )
    assert len(pass_inputs) > 1 and all(
        input_df.count() <= 4 for input_df in pass_inputs[1:]
    )


def test_as_of_join_returns_highest_priority_claim_at_event_time(spark, any_key_size):
    rng = random.Random(3)
    claims = []
    for priority in range(80):
        start = rng.randrange(40)
        end = None if rng.random() < 0.1 else start + rng.randrange(1, 9)
        claims.append((random_skewed_key(rng), start, end, priority))
    events = [(key, time) for key in range(12) for time in range(-1, 52)]

    def get_expected_claim(key, time):
        active_claims = [
            c
            for k, start, end, c in claims
            if k == key and start <= time < (end or time + 1)
        ]
        return max(active_claims, default=None)

    timeline_df = resolve_overlapping_claims(
        create_df(spark, claims, "key int, start int, end int, claim int"), "key"
    )
    result_df = as_of_join(
        create_df(spark, events, "key int, time int"), timeline_df, "key"
    )
    assert_rows_equal(
        result_df, [(*event, get_expected_claim(*event)) for event in events]
    )
