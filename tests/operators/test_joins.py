"""Tests for joins and reductions by key."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tallyhouse.operators.joins import skew_join, null_safe_anti_join
from tallyhouse.operators.reduce import latest
from tests.build import create_df
from tests.compare import assert_rows_equal, get_physical_plan


def test_skew_join_preserves_column_order_and_never_matches_null_keys(spark):
    left_df = create_df(
        spark, [("a", 1), ("b", None), ("c", 3)], "name string, key int"
    )
    right_df = create_df(spark, [(1, "one"), (None, "none")], "key int, word string")
    joined_df = skew_join(left_df, right_df, ["key"], "left")
    assert joined_df.columns == ["name", "key", "word"]
    assert_rows_equal(joined_df, [("a", 1, "one"), ("b", None, None), ("c", 3, None)])


def test_joins_match_keys_of_different_integer_types(spark):
    left_df = create_df(spark, [(1,)], "key int")
    right_df = create_df(spark, [(1, "one")], "key bigint, word string")
    assert_rows_equal(skew_join(left_df, right_df, ["key"]), [(1, "one")])
    assert null_safe_anti_join(left_df, right_df, ["key"]).isEmpty()


def test_anti_join_treats_nulls_as_equal(spark):
    left_df = create_df(
        spark, [(1, None), (1, 2), (None, 1), (None, None)], "a int, b int"
    )
    right_df = create_df(spark, [(1, None), (None, None)], "a int, b int")
    assert_rows_equal(
        null_safe_anti_join(left_df, right_df, ["a", "b"]), [(1, 2), (None, 1)]
    )


def test_skew_join_splits_hot_key_when_right_side_is_aggregated(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key = when(col("id") % 4 == 0, col("id")).otherwise(1)
    df = spark.range(0, 100_000, 1, 8).withColumn("key", skewed_key)
    result_df = skew_join(df, df.groupBy("key").count(), ["key"]).agg(
        F.sum("id"), F.max("count")
    )
    assert result_df.collect() == [(sum(range(100_000)), 75_000)]
    assert "skew=true" in get_physical_plan(result_df)


def test_latest_returns_entire_row_including_nulls(spark):
    df = create_df(
        spark,
        [(1, 1, "old"), (1, 2, None), (1, 2, None), (2, 1, "x")],
        "key int, no int, v string",
    )
    assert_rows_equal(
        latest(df, ["key"], ["no"], count="rows"), [(1, 2, None, 3), (2, 1, "x", 1)]
    )
