"""Tests for column expressions on typical and edge-case values. The malformed inputs are synthetic."""

import csv
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.functions import parsing, pricing, text, times
from tests.build import create_df


def assert_maps(spark, column_fn, expected, dtype="string"):
    df = create_df(spark, [(value,) for value in expected], f"value {dtype}")
    assert dict(df.select("value", column_fn(col("value"))).collect()) == expected


def test_parse_integer_rejects_malformed_and_overflowing_values(spark):
    valid = {"7": 7, "-7": -7, "+007": 7, str(2**63 - 1): 2**63 - 1}
    invalid = dict.fromkeys([str(2**63), " 7", "7\n", "7.0", "1e3", "٧", "", None])
    assert_maps(spark, parsing.parse_integer, valid | invalid)


def test_parse_decimal_rounds_half_away_from_zero_and_rejects_invalid_values(spark):
    valid = {
        "1.00005": Decimal("1.0001"),
        "-1.00005": Decimal("-1.0001"),
        "1e-2": Decimal("0.01"),
    }
    invalid = dict.fromkeys(["999999.99995", "NaN", "1,5", "1e999", ""])
    assert_maps(
        spark,
        lambda value: parsing.parse_decimal(value, "decimal(10,4)"),
        valid | invalid,
    )


def test_parse_time_rejects_incomplete_and_invalid_timestamps(spark):
    valid = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-01-01T00:00:00.5Z": datetime(2024, 1, 1, 0, 0, 0, 500000),
    }
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01",
        "2024-01-01 00:00:00+02:00",
        "",
    ]
    assert_maps(spark, parsing.parse_time, valid | dict.fromkeys(invalid))


def test_parse_date_requires_consistent_separators(spark):
    valid = dict.fromkeys(["2000/02/29", "2000-02-29"], date(2000, 2, 29))
    assert_maps(
        spark,
        parsing.parse_date,
        valid | dict.fromkeys(["2000/02-29", "1999/02/29", "2000/2/9"]),
    )


def test_csv_fields_matches_stdlib_csv_reader(spark):
    lines = ["a,b", "a,,", ",", ' a ,"b,c"', '"say ""hi""",x', '"",""', 'a"b,c', "é,😀"]
    expected = {line: next(csv.reader([line])) for line in lines}
    assert_maps(spark, parsing.csv_fields, expected | {'a,"cut off': None})


def test_csv_fields_supports_single_character_delimiters_and_long_fields(spark):
    long_field = "x|" * 50_000
    expected = {"a|b,c": ["a", "b,c"], f'"{long_field}"|y': [long_field, "y"]}
    assert_maps(spark, lambda line: parsing.csv_fields(line, "|"), expected)
    with pytest.raises(ValueError):
        parsing.csv_fields(lit(""), "||")


def test_parse_json_object_requires_exactly_one_object(spark):
    valid = ['{"a": 1}', " {'a': '1'} ", "{}", '{"b": {"a": 2}}']
    invalid = [
        '[{"a": 1}]',
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
        "7",
        "null",
        "",
    ]
    invalid += ['{"a": 1}] junk }', '{"a": 1},{"a": 2}] junk }']
    expected = dict.fromkeys(valid, False) | dict.fromkeys([*invalid, None], True)
    assert_maps(
        spark,
        lambda body: parsing.parse_json_object(
            body, ["a"], single_quotes=True
        ).isNull(),
        expected,
    )


def test_parse_json_object_returns_strings_and_rejects_single_quotes_by_default(spark):
    expected = {
        '{"a": 12}': "12",
        '{"a": "012"}': "012",
        '{"a": null}': None,
        "{'a': '1'}": None,
    }
    assert_maps(
        spark, lambda body: parsing.parse_json_object(body, ["a"])["a"], expected
    )


def test_strip_removes_only_ascii_whitespace(spark):
    assert_maps(
        spark, text.strip, {" \t a b\r\n": "a b", " a": " a", "  ": "", None: None}
    )


def test_is_email_validates_addresses(spark):
    valid = ["ann@example.com", "o'neil.b+x@mail.example.org"]
    invalid = [
        "ann",
        "ann@example",
        "a..b@example.com",
        " ann@example.com",
        "ann@example.com\n",
        "",
        None,
    ]
    assert_maps(
        spark, text.is_email, dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    )


def test_display_name_capitalizes_only_first_character(spark):
    expected = {
        "mcDonald.x@example.com": "McDonald.x",
        "élan": "Élan",
        "@example.com": "",
        None: None,
    }
    assert_maps(spark, text.display_name, expected)


def test_days_until_excludes_whole_months(spark):
    expected = {
        date(2024, 6, 15): 0,
        date(2024, 7, 14): 29,
        date(2024, 7, 18): 3,
        date(2024, 8, 14): 30,
        date(2024, 5, 12): -3,
        date(2024, 4, 20): -25,
        None: None,
    }
    assert_maps(
        spark,
        lambda due: times.days_until_excluding_months(due, date(2024, 6, 15)),
        expected,
        "date",
    )


def test_time_functions_ignore_session_timezone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_timestamp = times.time_literal("2024-03-10 02:44:59.25")
    df = spark.range(1).select(dst_gap_timestamp.alias("time"))
    time_col = col("time")
    assert df.select(
        times.period_start(time_col, timedelta(minutes=30)),
        times.truncate_to_second(time_col),
        times.to_utc_ntz(lit("2024-03-10 02:44:59.25Z").cast("timestamp")),
        times.format_timestamp(time_col),
        times.format_timestamp_minutes(time_col),
    ).first() == (
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 2, 44, 59),
        datetime(2024, 3, 10, 2, 44, 59, 250000),
        "2024-03-10 02:44:59",
        "2024-03-10 02:44",
    )


def test_timezone_aware_and_epoch_timestamps_convert_to_utc(spark):
    noon = datetime(2024, 1, 1, 12, tzinfo=timezone(timedelta(hours=2)))
    actual = (
        spark.range(1)
        .select(times.time_literal(noon), times.from_millis(lit(-1)))
        .first()
    )
    assert actual == (
        noon.astimezone(UTC).replace(tzinfo=None),
        datetime(1969, 12, 31, 23, 59, 59, 999000),
    )


def test_usage_costs_and_currency_conversion(spark):
    assert_maps(
        spark, pricing.data_cost, {10**9: 49.0, 0: 0.0, 2 * 10**18: 98e9}, "bigint"
    )
    assert_maps(spark, pricing.call_cost, {60: 1.0, 30: 0.5}, "bigint")
    assert_maps(
        spark,
        lambda rate: pricing.convert_to_wak(lit(6.0), rate),
        {3: 2, 0: None, None: None},
        "double",
    )
