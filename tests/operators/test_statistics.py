"""Tests for quantiles, frequent values, clustering and data profiling, checked against direct computation."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from tallyhouse.operators.clustering import k_means, standardize_features
from tallyhouse.operators.frequent import frequent_values
from tallyhouse.operators.quality import (
    check_schema,
    profile_columns,
    count_length_violations,
)
from tallyhouse.operators.quantiles import exact_quantiles
from tests.build import create_df
from tests.compare import assert_rows_equal


@pytest.mark.parametrize("bins", [8, 2**14])
def test_quantiles_are_exact_regardless_of_pass_count(spark, bins):
    rng = random.Random(1)
    groups = {
        "wide": [rng.randrange(-(10**15), 10**15) for _ in range(500)],
        "narrow": [10**12 + rng.randrange(10**5) for _ in range(501)],
        "copies": [7] * 300 + [0, 8],
        "single": [-3],
    }
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    rows = [(key, value, 1) for key, values in groups.items() for value in values]
    df = create_df(spark, rows, "key string, value bigint, rows int")
    expected = [
        (
            key,
            len(values),
            *[
                sorted(values)[math.ceil(len(values) * p / 100) - 1]
                for p in percentiles.values()
            ],
        )
        for key, values in groups.items()
    ]
    assert_rows_equal(
        exact_quantiles(df, ["key"], "value", percentiles, ["rows"], bins), expected
    )


def test_frequent_values_threshold_is_inclusive(spark):
    values = (
        ["hot"] * 330
        + ["just"] * 10
        + ["almost"] * 9
        + [str(number) for number in range(651)]
    )
    df = create_df(spark, [(value,) for value in values + [None] * 500], "value string")
    assert_rows_equal(
        frequent_values(df, "value", 0.01), [("hot", 330, 1000), ("just", 10, 1000)]
    )


def test_k_means_finds_separated_clusters_despite_poor_initialization(spark):
    rng = random.Random(2)
    points = [
        (cluster, rng.gauss(cluster * 10, 1), 5.0)
        for cluster in range(3)
        for _ in range(40)
    ]
    df = create_df(spark, points, "cloud int, x double, constant double")
    scaled_df = standardize_features(df, {"a": col("x"), "b": col("constant")})
    initial_labels = when(col("x") < 0, 0).when(col("x") < 20, 1).otherwise(2)
    labels = scaled_df.select(
        "cloud", k_means(scaled_df, ["a", "b"], initial_labels, tolerance=0), "b"
    ).collect()
    assert Counter(map(tuple, labels)) == {
        (cluster, cluster, 0.0): 40 for cluster in range(3)
    }


def test_schema_check_ignores_order_and_extra_columns_but_not_case(spark):
    df = create_df(spark, [], "extra int, b string, a bigint, C date")
    expected = {"a": "bigint", "b": "bigint", "c": "date"}
    assert check_schema(df, expected) == {"a": "ok", "b": "wrong_type", "c": "missing"}


def test_length_check_counts_code_points(spark):
    df = create_df(
        spark, [("😀😀", None), ("ab ", None), (None, None)], "a string, b string"
    )
    assert_rows_equal(
        count_length_violations(df, {"a": 2, "b": 2}),
        [("a", 2, 2, 1, 3), ("b", 2, 0, 0, None)],
    )


def test_profile_covers_every_column_even_for_empty_input(spark):
    df = create_df(spark, [(1, None), (1, None), (2, None)], "a int, b string")
    assert_rows_equal(profile_columns(df), [("a", 3, 3, 2), ("b", 3, 0, 0)])
    assert_rows_equal(profile_columns(df.limit(0)), [("a", 0, 0, 0), ("b", 0, 0, 0)])
