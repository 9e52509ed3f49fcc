"""Tests for stage output retention and resuming a pipeline after a failure."""

from pathlib import Path

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import col, expr

from tallyhouse.llm.stages import resume_stages, run_stages
from tallyhouse.llm.steps import store
from tests.compare import assert_rows_equal


def doubled(rows):
    return store(rows).select((col("id") * 2).alias("id"))


def failing(rows):
    return rows.select(expr("1 div id").alias("id"))


def count_written_tables(folder):
    return len(list(Path(folder).rglob("_SUCCESS")))


@pytest.fixture
def shared(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "shared")
    monkeypatch.setattr("tallyhouse.workspace.shared_folder", lambda _: folder)
    return folder


@pytest.fixture
def source(spark, tmp_path):
    path = str(tmp_path / "source")
    spark.range(3).write.parquet(path)
    return path


def test_intermediate_tables_are_cleaned_up_after_each_stage(spark, shared):
    table_counts = []

    def record_table_count_and_double(rows):
        table_counts.append(count_written_tables(shared))
        return doubled(rows)

    result_df = run_stages(
        spark.range(3), [(name, record_table_count_and_double) for name in "abcd"]
    )
    assert_rows_equal(result_df, [(0,), (16,), (32,)])
    assert table_counts == [0, 1, 1, 1] and count_written_tables(shared) == 1


def test_failed_pipeline_cleans_up_all_tables(spark, shared):
    with pytest.raises(ArithmeticException):
        run_stages(spark.range(3), [("a", doubled), ("b", failing), ("c", doubled)])
    assert count_written_tables(shared) == 0


def test_resumes_from_stage_that_failed_during_write(spark, source, out, events):
    source_df = spark.read.parquet(source)
    with pytest.raises(ArithmeticException):
        resume_stages(source_df, [("a", doubled), ("b", failing)], out, [source])
    for second_stage in (doubled, failing):
        result_df = resume_stages(
            source_df, [("a", failing), ("b", second_stage)], out, [source]
        )
        assert_rows_equal(result_df, [(0,), (4,), (8,)])
    assert [event["stage"] for event in events("stage_written")] == ["a", "b"]
    assert [event["stage"] for event in events("stage_reused")] == ["a", "a", "b"]


def test_resume_rejects_changed_stages_or_inputs(spark, source, out):
    source_df = spark.read.parquet(source)
    resume_stages(source_df, [("a", doubled)], out, [source])
    with pytest.raises(ValueError):
        resume_stages(source_df, [("b", doubled)], out, [source])
    spark.range(1).write.parquet(source, mode="append")
    with pytest.raises(ValueError):
        resume_stages(source_df, [("a", doubled)], out, [source])


def test_resume_reuses_empty_output_and_preserves_columns(spark, source, out):
    for stage in (lambda rows: rows.filter("id < 0"), failing):
        result_df = resume_stages(
            spark.read.parquet(source), [("a", stage)], out, [source]
        )
        assert result_df.columns == ["id"] and result_df.isEmpty()
