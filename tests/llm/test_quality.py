"""Tests for quality rules. The low-quality documents are synthetic."""

import re

import pytest

from tallyhouse.llm import check_sql, queries
from tallyhouse.llm.corpus import read_corpus
from tallyhouse.llm.quality import COUNT_COLUMNS, evaluate_quality
from tests.compare import assert_matches_sql
from tests.llm.texts import (
    collect_and_verify,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def make_tabular_text(seed):
    return generate_text(seed, 60).replace(" ", " | ")


FIVE_WORD_TEXT = generate_text("five", 5)
ROWS = [
    *((n, generate_text(n, 60 + n), "en", "web") for n in range(120)),
    *((200 + n, make_tabular_text(n), "en", "tables") for n in range(30)),
    (300, make_tabular_text(0), "en", "web"),
    (301, make_tabular_text(0), "en", "rare source"),
    (302, make_tabular_text(0), "rare language", None),
    (303, generate_text(303, 60).upper(), "en", "web"),
    (304, generate_text(304, 9), "en", "web"),
    (305, f"{FIVE_WORD_TEXT} {generate_text(305, 40)} {FIVE_WORD_TEXT}", "en", "web"),
    (306, f"{FIVE_WORD_TEXT} {generate_text(306, 39)} {FIVE_WORD_TEXT}", "en", "web"),
    (
        307,
        f"menu\n\n \nmenu\nmenu \n\n \nmenu\nmenu\n{generate_text(307, 60)}",
        "en",
        "web",
    ),
    (308, "a a a a a a b", "en", "web"),
    *make_edge_case_rows(),
]


@pytest.fixture(scope="module")
def judged(spark):
    return collect_and_verify(
        evaluate_quality(create_documents_df(spark, ROWS)), ROWS, "KEPT", "n_words"
    )


def test_counts_match_reference_implementation(judged):
    for row in judged:
        text, words, ngram_positions = row.text or "", split_words(row.text), {}
        for pos in range(len(words) - 4):
            ngram_positions.setdefault(tuple(words[pos : pos + 5]), []).append(pos)
        repeated_positions = {
            pos + offset
            for starts in ngram_positions.values()
            if len(starts) > 1
            for pos in starts
            for offset in range(5)
        }
        lines = [line for line in text.split("\n") if split_words(line)]
        n_symbols = len(re.findall("[#*$%&|<>]", text))
        expected = (
            len(words),
            len("".join(words)),
            n_symbols,
            len(lines) - len(set(lines)),
            len(repeated_positions),
        )
        assert tuple(row[name] for name in COUNT_COLUMNS) == expected


def test_outlier_thresholds_are_per_source(judged):
    outliers = {row.doc_id: row.outliers for row in judged}
    assert outliers[200] == [] and "symbols" in outliers[300]
    assert (outliers[303], outliers[307]) == (["capitals"], ["duplicate_lines"])


def test_small_groups_fall_back_to_language_or_corpus_thresholds(judged):
    assert all("symbols" in row.outliers for row in judged if row.doc_id in (301, 302))


def test_keeps_clean_documents_and_rejects_base_rule_failures(judged):
    kept_ids = {row.doc_id for row in judged if row.kept}
    assert kept_ids == {*range(120), *range(200, 230), 9005, 9007, 9008, None}
    failed_ids = {row.doc_id for row in judged if row.base_failed}
    assert failed_ids == {304, 306, 308, 9001, 9002, 9003, 9004, 9006, None}


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no sound rows"])
def test_handles_no_valid_rows_for_threshold_fitting(spark, rows):
    assert [
        row.kept for row in evaluate_quality(create_documents_df(spark, rows)).collect()
    ] == [False] * len(rows)


def test_report_matches_sql_and_quality_labels(spark, larger_sample):
    report_df = queries.quality_verdicts(spark, larger_sample)
    assert_matches_sql(
        report_df.drop("kept", "outliers"), larger_sample, check_sql.QUALITY_COUNTS
    )
    labelled_df = report_df.filter("not base_failed").join(
        read_corpus(spark, larger_sample, "labels"), "doc_id"
    )
    assert (
        labelled_df.filter("kept != (quality = 1)").count()
        <= 0.01 * labelled_df.count()
    )
