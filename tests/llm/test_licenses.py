"""Tests for license scanning on synthetic texts containing real license notices."""

import pytest

from tallyhouse.llm import check_sql, queries
from tallyhouse.llm.license_templates import NOTICES, Template
from tallyhouse.llm.licenses import scan_licenses
from tests.compare import assert_matches_sql, get_physical_plan
from tests.llm.texts import (
    collect_and_verify,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
)

MIT = next(text for label, text in NOTICES if label == "mit")
ROWS = [
    (1, f"{generate_text(1, 7)} {MIT} {generate_text(2, 5)}"),
    (
        2,
        MIT.replace("any person", "any kind and honest person").replace(
            "associated ", ""
        ),
    ),
    (3, " ".join(MIT.split()[:12])),
    (4, " ".join(MIT.split()[15:] + MIT.split()[:15])),
    (5, "CC BY cc-by\ncc_by, ALL Rights\treserved"),
    (6, "Licensed under CC BY-NC 4.0."),
    (7, "écc by general public licensé all rights"),
    *[(8, "cc by")] * 2,
    (9, f"{generate_text(3, 20_000)} general public license"),
    *make_edge_case_rows(10),
]


@pytest.fixture(scope="module")
def spans(spark):
    results = collect_and_verify(scan_licenses(create_documents_df(spark, ROWS)), ROWS)
    return {
        row.doc_id: [(s.label, s.start, s.end, s.score) for s in row.licenses]
        for row in results
    }


def test_verbatim_notice_matches_as_single_span(spans):
    assert spans[1] == [("mit", 7, 7 + len(MIT.split()), 1.0)]
    assert spans[9] == [("gpl", 20_000, 20_003, 1.0)]


def test_alignment_tolerates_insertions_and_deletions(spans):
    # The 29-word notice has one word deleted and three inserted.
    assert spans[2] == [("mit", 0, 31, 28 / 31)]


def test_partial_or_reordered_notice_fails_verification(spans):
    assert spans[3] == spans[4] == spans[7] == []


def test_adjacent_phrases_are_not_merged_and_license_names_add_labels(spans):
    assert [span[:2] for span in spans[5]] == [
        ("cc-by", 0),
        ("cc-by", 2),
        ("cc-by", 4),
        ("reserved", 6),
    ]
    assert [span[0] for span in spans[6]] == ["cc-by", "cc-by-nc"]


def test_edge_case_rows_have_no_spans_and_duplicate_rows_count_once(spans):
    assert all(spans[doc_id] == [] for doc_id, _ in make_edge_case_rows(0))
    assert spans[8] == [("cc-by", 0, 2, 1.0)]


def test_handles_empty_input_and_rejects_empty_template(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(create_documents_df(spark, []), [Template("none", "...")])


def test_report_matches_sql_and_does_not_shuffle_text(spark, larger_sample, configure):
    report_df = queries.license_scan(spark, larger_sample)
    assert_matches_sql(
        report_df.drop("labels", "score"), larger_sample, check_sql.KEY_PHRASE_POSITIONS
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan_nodes = get_physical_plan(queries.license_scan(spark, larger_sample)).split(
        "\n\n"
    )
    assert not [
        node
        for node in plan_nodes[1:]
        if ") Exchange" in node and ("text#" in node or "row#" in node)
    ]
