"""Tests for table sinks under replayed, failed and concurrent writes."""

from datetime import date, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql.functions import count, lit, raise_error

from tallyhouse.operators.reduce import latest, totals
from tallyhouse.schemas import to_ddl
from tallyhouse.sinks.journal import Journal, Load
from tallyhouse.sinks.log_table import LogTable
from tallyhouse.sinks.merged_table import MIN_RUNS_PER_COMPACTION, MergedTable
from tallyhouse.sinks.partitioning import IDS_PER_RANGE, by_day, by_id_range
from tests.build import at, list_data_files, create_df, count_parquet_rows
from tests.compare import assert_rows_equal

SCHEMA = {"day": "date", "key": "bigint", "count": "bigint"}
MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))
aggregate_totals = partial(totals, keys=["day", "key"])


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, values, to_ddl(SCHEMA))


@pytest.fixture
def merged(spark, out):
    return MergedTable(spark, out, SCHEMA, by_day("day"), aggregate_totals)


@pytest.fixture
def log(spark, out):
    return LogTable(spark, out, SCHEMA, by_day("day"))


def with_failing_column(df):
    return df.repartition(2).withColumn(
        "count", raise_error(lit("made-up failure")).cast("bigint")
    )


def test_merge_writes_only_incoming_rows(spark, merged, rows, out):
    assert merged.read().isEmpty()
    merged.merge(
        rows((MONDAY, 1, 1), (MONDAY, 1, 2), (TUESDAY, None, 4), (TUESDAY, 2, 32))
    )
    files_before = list_data_files(out)
    merged.merge(rows((TUESDAY, None, 8), (WEDNESDAY, 1, 16)))
    assert_rows_equal(
        merged.read(),
        [(MONDAY, 1, 3), (TUESDAY, None, 12), (TUESDAY, 2, 32), (WEDNESDAY, 1, 16)],
    )
    assert (
        files_before < list_data_files(out)
        and count_parquet_rows(list_data_files(out) - files_before) == 2
    )
    with pytest.raises(AnalysisException):
        spark.read.parquet(out)


def test_merge_is_idempotent_per_source_and_batch(spark, merged, rows, out):
    for load in (Load("a", 0), Load("a", 0), Load("a", 1), Load("a", 0), Load("b", 0)):
        MergedTable(spark, out, SCHEMA, by_day("day"), aggregate_totals).merge(
            rows((MONDAY, 1, 1)), load
        )
    assert_rows_equal(merged.read(), [(MONDAY, 1, 3)])


def test_snapshots_are_isolated_from_merges_and_compaction(merged, rows):
    snapshots = []
    for _ in range(12):
        merged.merge(rows((MONDAY, 1, 1)))
        snapshots.append(merged.read())
    assert [snapshot.first()["count"] for snapshot in snapshots] == [*range(1, 13)]
    assert (
        max(len(snapshot.inputFiles()) for snapshot in snapshots)
        < MIN_RUNS_PER_COMPACTION
    )


def test_expired_directories_are_reused_and_compaction_skips_large_runs(
    spark, rows, out
):
    table = MergedTable(
        spark, out, SCHEMA, by_day("day"), aggregate_totals, read_time=timedelta(0)
    )
    table.merge(rows(*[(MONDAY, key, 1) for key in range(50_000)]))
    large_run_files = set(table.read().inputFiles())
    for _ in range(2 * MIN_RUNS_PER_COMPACTION):
        table.merge(rows((MONDAY, 7, 1)))
    assert_rows_equal(
        table.read().groupBy("count").agg(count("*")),
        [(1, 49_999), (1 + 2 * MIN_RUNS_PER_COMPACTION, 1)],
    )
    assert large_run_files < set(table.read().inputFiles())
    assert (
        len({file.parent for file in list_data_files(out)})
        == MIN_RUNS_PER_COMPACTION + 2
    )


def test_failure_before_commit_leaves_table_unchanged(merged, rows, monkeypatch):
    def fail_commit(*_, **__):
        raise OSError("made-up failure")

    merged.merge(rows((MONDAY, 1, 1)), Load("a", 0))
    merge_second_batch = partial(
        merged.merge, rows((MONDAY, 1, 2), (TUESDAY, 1, 2)), Load("a", 1)
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Journal, "append", fail_commit)
        merge_second_batch()
    assert_rows_equal(merged.read(), [(MONDAY, 1, 1)])
    merge_second_batch()
    assert_rows_equal(merged.read(), [(MONDAY, 1, 3), (TUESDAY, 1, 2)])


def test_task_retries_do_not_duplicate_rows(spark, merged, rows, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure")

    log = LogTable(spark, str(tmp_path / "log"), SCHEMA, by_day("day"))
    flaky_df = rows((MONDAY, 1, 1), (MONDAY, 1, 2)).mapInArrow(
        fail_first_attempt, to_ddl(SCHEMA)
    )
    merged.merge(flaky_df)
    assert log.append(flaky_df) == [str(MONDAY)]
    assert_rows_equal(merged.read(), [(MONDAY, 1, 3)])
    assert log.read().count() == 2


def test_merge_keeps_latest_row_per_key_across_id_ranges(spark, rows, out):
    keep_latest = partial(latest, keys=["key"], order=["count"])
    large_id = 5 * IDS_PER_RANGE
    table = MergedTable(spark, out, SCHEMA, by_id_range("key"), keep_latest)
    table.merge(rows((MONDAY, 1, 1), (MONDAY, 2, 1), (MONDAY, -large_id, 1)))
    table.merge(rows((None, 2, 2), (TUESDAY, large_id, 7)))
    assert_rows_equal(
        table.read(),
        [(MONDAY, 1, 1), (None, 2, 2), (MONDAY, -large_id, 1), (TUESDAY, large_id, 7)],
    )
    assert len(table.partitions()) == 3


def test_data_files_can_be_sorted_by_lookup_key(spark, rows, out):
    table = MergedTable(
        spark, out, SCHEMA, by_day("day", sorted_by=("key",)), aggregate_totals
    )
    for _ in range(2):
        table.merge(
            rows(*[(day, key, 1) for key in range(50) for day in (MONDAY, TUESDAY)])
        )
    assert [
        pq.ParquetFile(file).read()["key"].to_pylist() for file in list_data_files(out)
    ] == [[*range(50)]] * 4


def test_replace_drops_listed_partitions_with_no_incoming_rows(merged, rows):
    merged.replace((), rows((MONDAY, 1, 1), (TUESDAY, 1, 1)))
    merged.replace([str(MONDAY)], rows())
    assert merged.partitions() == [str(TUESDAY)]


def test_replayed_append_writes_only_missing_partitions(log, rows, out):
    log.append(rows((MONDAY, 1, 1)), Load("a", 0))
    log.append(rows((MONDAY, 1, 1)), Load("a", 1))
    for _ in range(2):
        files_before = list_data_files(out)
        assert log.append(rows((MONDAY, 1, 1), (TUESDAY, 2, 2)), Load("a", 1)) == [
            str(MONDAY),
            str(TUESDAY),
        ]
        assert files_before <= list_data_files(out)
    assert log.read().count() == 3
    assert_rows_equal(log.read(without=Load("a", 1)), [(MONDAY, 1, 1)])
    assert_rows_equal(log.read_around(rows((TUESDAY, 0, 0))), [(TUESDAY, 2, 2)])


def test_append_absent_inserts_only_new_keys(log, rows):
    log.append_absent(rows((MONDAY, None, 1), (MONDAY, None, 1)), ["day", "key"])
    log.append_absent(rows((MONDAY, None, 5), (MONDAY, 2, 5)), ["day", "key"])
    log.append_absent(rows(), ["day", "key"])
    assert_rows_equal(log.read(), [(MONDAY, None, 1), (MONDAY, 2, 5)])


def test_journal_rejects_conflicting_commit(spark, out):
    first_writer = Journal(spark, out)
    second_writer = Journal(spark, out)
    base_entry = second_writer.latest()
    first_writer.append(base_entry, writer="first")
    with pytest.raises(FileExistsError):
        second_writer.append(base_entry, writer="second")
    second_writer.append(second_writer.latest(), writer="second")
    assert first_writer.latest() == {"entry": 2, "writer": "second"}


def test_new_ids_are_sequential_across_batches(spark, out):
    batch_df = spark.range(0, 10, 1, 3)

    def allocate_ids():
        return {
            row_id
            for (row_id,) in batch_df.select(
                Journal(spark, out).new_ids(batch_df)
            ).collect()
        }

    assert (allocate_ids(), allocate_ids()) == ({*range(1, 11)}, {*range(11, 21)})


def test_id_allocation_retries_on_commit_conflict(spark, out, monkeypatch):
    batch_df = spark.range(0, 1, 1, 1)
    first_writer = Journal(spark, out)
    second_writer = Journal(spark, out)
    first_id = batch_df.select(first_writer.new_ids(batch_df)).first()[0]
    stale_then_current = iter([{}, first_writer.latest()])
    monkeypatch.setattr(second_writer, "latest", lambda: next(stale_then_current))
    assert batch_df.select(second_writer.new_ids(batch_df)).first()[0] > first_id
