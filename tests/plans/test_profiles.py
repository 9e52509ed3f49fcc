"""Tests for user profile reports and text-processing jobs."""

from decimal import Decimal

import pytest

from tallyhouse.plans.profiles import reports
from tallyhouse.plans.text import check_sql, lines
from tests.build import create_df, read_text, write_text
from tests.compare import assert_matches_sql, assert_rows_equal

# Synthetic profiles, some of them deliberately incomplete.
RAW_PROFILE_LINES = [
    "User,Gender,Age,Address,Date joined",
    "Ada Ames,Female,20, Elm-OH-44001,2020/08/31",
    " Bo Best ,\tMALE,43, Oak-Hill-NY-11001,2020-08-31,extra",
    "Cy,Female,50,nowhere",
    "Di,Female,51,Ash-OH-1",
    "Ed,",
    "Fay,Female",
    "Gus,Female",
    "Hal,it's",
    "Ida",
    "",
]
FORMATTED_PROFILE_LINES = [
    "Ada Ames;female;20;Elm,OH,44001;2020-08-31",
    "Bo Best;male;43;Oak,Hill,NY,11001;2020-08-31",
    "User;Gender;Age;Address;Date joined",
]


@pytest.fixture
def path(tmp_path):
    return write_text(tmp_path / "profiles.csv", *RAW_PROFILE_LINES)


def test_marketing_file_overwrites_only_its_own_output(spark, path, tmp_path):
    for _ in range(2):
        result_df = reports.write_marketing_file(spark, path, str(tmp_path))
    assert (tmp_path / "profiles.csv").exists()
    assert read_text(tmp_path / "marketing_format") == FORMATTED_PROFILE_LINES
    assert_rows_equal(result_df, [(line,) for line in FORMATTED_PROFILE_LINES])


def test_gender_shares_round_half_to_even(spark, path, out):
    single_user_rows = [(gender, 1, Decimal("0.12")) for gender in ("", "MALE", "it's")]
    assert_rows_equal(
        reports.write_gender_split(spark, path, out),
        [("Female", 5, Decimal("0.62")), *single_user_rows],
    )
    (line,) = read_text(f"{out}/gender_totals")
    assert (
        line == r"('gender', {'': 0.12, 'Female': 0.62, 'MALE': 0.12, 'it\'s': 0.12})"
    )


def test_join_dates_are_normalized_before_counting(spark, path, out):
    assert_rows_equal(
        reports.write_join_date_counts(spark, path, out), [("2020-08-31", 2)]
    )
    assert read_text(f"{out}/customer_totals") == ["('2020-08-31', 2)"]


def test_state_is_parsed_from_second_address_field(spark, path, out):
    assert_rows_equal(
        reports.write_state_counts(spark, path, out), [("OH", 2), ("Hill", 1)]
    )
    assert read_text(f"{out}/state_totals") == ["('Hill', 1)", "('OH', 2)"]


def test_writes_all_reports_by_default(spark, path, out):
    counts_df = reports.write_profile_reports(spark, path, out)
    expected = [("formatted", 2), ("gender", 8), ("date", 2), ("state", 3)]
    assert_rows_equal(counts_df.groupBy("report").sum("total"), expected)
    assert read_text(f"{out}/marketing_format") == FORMATTED_PROFILE_LINES
    assert all(read_text(f"{out}/{folder}") for folder in reports.OUTPUT_NAMES.values())


def test_writes_only_selected_report_and_rejects_unknown_names(spark, path, out):
    assert_rows_equal(
        reports.write_profile_reports(spark, path, out, ["date"]),
        [("date", "2020-08-31", 2)],
    )
    assert not read_text(f"{out}/state_totals")
    with pytest.raises(ValueError, match="ages"):
        reports.write_profile_reports(spark, path, out, ["ages"])


def test_line_transforms_emit_zero_one_or_many_lines(spark, tmp_path, out):
    transforms = {
        "same": lines.identity,
        "fields": lines.fields,
        "own": lines.make_line_udf(str.split),
    }
    result_df = lines.transform_text_files(
        spark, write_text(tmp_path / "in.txt", "a b, ,É", ""), out, transforms
    )
    expected = {
        "same": ["", "a b, ,É"],
        "fields": ["a b", "É"],
        "own": [",É", "a", "b,"],
    }
    assert_rows_equal(
        result_df, [(name, line) for name in expected for line in expected[name]]
    )
    assert {name: read_text(f"{out}/{name}") for name in transforms} == expected


def test_words_are_tokenized_as_ascii_letters_and_apostrophes(spark):
    df = create_df(
        spark, [("It's it's’s\ncafé-it's 4x ''",), ("",), (None,)], "text string"
    )
    expected = {"It's": 1, "it's": 2, "s": 1, "caf": 1, "x": 1, "''": 1}
    assert_rows_equal(lines.count_words(df, "text"), expected.items())


def test_word_counts_match_reference_sql(spark, rough):
    assert_matches_sql(
        lines.text_word_counts(spark, rough), rough, check_sql.WORD_COUNTS
    )
