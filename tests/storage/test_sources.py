"""Tests for source readers using handcrafted input files."""

import json
from datetime import date

import pytest

from tallyhouse.sinks.files import write_csv
from tallyhouse.sources import files
from tallyhouse.sources.files import (
    object_path,
    read_csv,
    read_documents,
    read_lines,
    read_parquet,
)
from tallyhouse.sources.tables import read_table
from tests.build import create_df, write_text
from tests.compare import assert_rows_equal

SCHEMA = {"id": "bigint", "name": "string", "day": "date"}


def test_csv_skips_comments_and_counts_malformed_values(spark, tmp_path, events):
    lines = [
        "# exported",
        "id;name;day",
        '1;"a;b";2000-01-02',
        "# 2;b;2000-01-02",
        "x; c ;never",
        "3;d",
    ]
    df = read_csv(spark, write_text(tmp_path / "in.csv", *lines), SCHEMA, ";")
    assert_rows_equal(
        df, [(1, "a;b", date(2000, 1, 2)), (None, " c ", None), (3, "d", None)]
    )
    assert events("broken_records")[0]["records"] == 1
    assert events("malformed_values")[0]["columns"] == {"id": 1, "day": 1}


def test_csv_validates_lines_and_values_of_all_files_in_one_scan(
    spark, tmp_path, events, monkeypatch
):
    header, input_dir = "name,id,day", tmp_path / "in"
    write_text(
        input_dir / "a.csv",
        f"\ufeff{header}\r",
        '"a,b","1","2000-01-02"\r',
        'c,"",\r',
        "d,x,\r",
    )
    write_text(
        input_dir / "b.csv",
        "# two exports in one file",
        header,
        "e,2",
        header,
        'f,"3,4",2000-02-30',
    )
    write_text(input_dir / "c.csv", header)
    write_text(input_dir / "d.csv")
    expected = files.misfits(
        files.read_csv_text(spark, str(input_dir), multi_line=False), SCHEMA
    )
    monkeypatch.delattr(files, "misfits")
    assert read_csv(spark, str(input_dir), SCHEMA).count() == 6
    assert (
        [event["columns"] for event in events("malformed_values")]
        == [expected]
        == [{"id": 3, "day": 2}]
    )
    assert [event["records"] for event in events("broken_records")] == [1]


def test_csv_validates_values_in_multiline_records(spark, tmp_path, events):
    path = write_text(tmp_path / "in.csv", "id,name,day", '1,"two', 'x,lines",never')
    assert_rows_equal(read_csv(spark, path, SCHEMA), [(1, "two\nx,lines", None)])
    assert [event["columns"] for event in events("malformed_values")] == [{"day": 1}]


def test_csv_resolves_columns_by_name_and_rejects_mismatched_header(spark, tmp_path):
    df = read_csv(
        spark, write_text(tmp_path / "in.csv", "name,id,day", "a,1,2000-01-02"), SCHEMA
    )
    assert_rows_equal(df, [(1, "a", date(2000, 1, 2))])
    with pytest.raises(ValueError, match="name"):
        read_csv(
            spark,
            write_text(tmp_path / "other.csv", "id,title,day", "1,a,2000-01-02"),
            SCHEMA,
        )


@pytest.mark.parametrize(
    "name, in_parallel", [('a ""b"", c', True), ("two\n2,lines", False)]
)
def test_csv_is_splittable_unless_records_are_multiline(
    spark, tmp_path, configure, name, in_parallel
):
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    path = write_text(
        tmp_path / "in.csv",
        "id,name,day",
        *[f'{row_id},"{name}",' for row_id in range(1000)],
    )
    df = read_csv(spark, path, SCHEMA)
    assert (df.rdd.getNumPartitions() > 3) == in_parallel
    assert_rows_equal(
        df, [(row_id, name.replace('""', '"'), None) for row_id in range(1000)]
    )


def test_csv_round_trip_preserves_special_characters(spark, out):
    names = [
        " padded ",
        'a "quote", a comma',
        "two\nlines",
        "back\\slash\\",
        "#hash",
        "é😀",
        None,
    ]
    rows = [(row_id, name, None) for row_id, name in enumerate(names)]
    path = write_csv(
        create_df(spark, rows, "id bigint, name string, day date"), out, "names"
    )
    assert_rows_equal(read_csv(spark, path, SCHEMA), rows)


def test_read_documents_casts_numeric_strings(spark, tmp_path):
    store = {"_default": {"1": {"id": "7", "name": "a", "extra": 1}, "2": {"id": 8}}}
    path = write_text(tmp_path / "store.json", json.dumps(store, indent=2))
    assert_rows_equal(
        read_documents(spark, path, SCHEMA), [(7, "a", None), (8, None, None)]
    )


def test_read_lines_preserves_carriage_returns_and_adds_file_name(spark, tmp_path):
    write_text(tmp_path / "in" / "a b+c.txt", "one\r", "")
    write_text(tmp_path / "in" / "file_name=large.txt" / "part-0", "two")
    expected = [("a b+c.txt", "one\r"), ("a b+c.txt", ""), ("large.txt", "two")]
    assert_rows_equal(read_lines(spark, str(tmp_path / "in")), expected)


@pytest.mark.parametrize("read", [read_csv, read_parquet, read_documents])
def test_missing_input_raises_and_logs_event(spark, tmp_path, events, read):
    path = object_path(f"file:{tmp_path}/", "/absent")
    with pytest.raises(FileNotFoundError):
        read(spark, path, SCHEMA)
    assert [event["path"] for event in events("input_missing")] == [
        f"file:{tmp_path}/absent"
    ]


def test_missing_raw_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="payments.parquet"):
        read_table(spark, str(tmp_path), "payments")
