"""Tests for the shared working directory and concurrent step execution."""

from types import SimpleNamespace

import pytest

from tallyhouse import filesystem
from tallyhouse.workspace import (
    checkpoint,
    materialize,
    new_output_path,
    run_concurrently,
    shared_folder,
    repartition_small_scan,
    temporary_tables,
)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_output_path(spark, "job").startswith(checkpoint_dir)
    assert new_output_path(spark, "job") != new_output_path(spark, "job")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(5)).inputFiles()
    )
    assert checkpoint(spark.range(5)).count() == 5
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_temporary_tables_deletes_only_unnamed_tables_created_in_scope(spark, out):
    def tables_exist(*tables):
        return [filesystem.exists(spark, table.inputFiles()[0]) for table in tables]

    df = spark.range(0, 1, 1, 1)
    existing_df = materialize(df)
    with temporary_tables(spark):
        with temporary_tables(spark):
            inner_df = materialize(df)
            named_df = materialize(df, out)
        outer_df = materialize(df)
        assert tables_exist(inner_df, outer_df) == [False, True]
    assert tables_exist(existing_df, named_df, outer_df, materialize(df)) == [
        True,
        True,
        False,
        True,
    ]


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_repartitions_only_scans_with_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert repartition_small_scan(
        spark.range(0, 100, 1, 1)
    ).rdd.getNumPartitions() == min(parallelism, 8)
    large_df = spark.range(0, 100, 1, parallelism + 1)
    assert repartition_small_scan(large_df) is large_df


def test_all_steps_finish_before_a_failure_is_raised(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]
