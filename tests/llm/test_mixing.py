"""Tests for weighted source mixing."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tallyhouse.llm import check_sql, queries
from tallyhouse.llm.mixing import mix_sources, plan_mix, pivotal_round
from tests.compare import assert_matches_sql
from tests.llm.texts import (
    COLUMNS,
    collect_and_verify,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)

ROWS = [
    (n, generate_text(n, 1 + n % 37), "en", "aabBé"[n % 5]) for n in range(300)
] + make_edge_case_rows(300)


def test_pivotal_round_preserves_sum_and_expected_values():
    capacity = np.array([1, 5, 20, 3, 8, 8, 2])
    rng = np.random.default_rng(0)
    mass = capacity * np.array([0.5, 0.1, 0.4, 0.9, 0.0, 1.0, 0.3])
    partially_rounded = pivotal_round(mass, capacity, rng, finish=False)
    assert partially_rounded.sum() == pytest.approx(mass.sum())
    assert (
        np.count_nonzero((partially_rounded > 0) & (partially_rounded < capacity)) <= 1
    )
    draws = (
        np.array([pivotal_round(mass, capacity, rng, finish=True) for _ in range(4000)])
        / capacity
    )
    assert set(draws.ravel()) == {0, 1}
    assert draws.mean(axis=0) == pytest.approx(mass / capacity, abs=0.03)


def test_deep_tree_meets_targets_within_one_document_and_is_deterministic(spark):
    docs_df = create_documents_df(spark, ROWS)
    plan = collect_and_verify(plan_mix(docs_df, (5, 2, 1), fan_in=6), ROWS, "size")
    assert all(
        row.size == len(split_words(row.text)) and row.copies <= 2 * bool(row.size)
        for row in plan
    )
    targets = {row.source: row.target for row in plan}
    sizes = {row.source: row.source_size for row in plan}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    # Sources sort by code point as B, a, b, é and null, so their weights are 5, 2, 1, 5 and 2.
    assert all(targets[source] == 2 * sizes[source] for source in ("B", "é", None))
    assert targets["a"] == pytest.approx(2 * targets["b"])
    for source, target in targets.items():
        assert (
            abs(
                sum(row.copies * row.size for row in plan if row.source == source)
                - target
            )
            < 37
        )

    rerun_df = plan_mix(
        docs_df.orderBy(desc("text")).repartition(3), (5, 2, 1), fan_in=6
    )
    assert Counter(rerun_df.collect()) == Counter(plan)


def test_named_weights_exclude_unlisted_sources_and_copies_are_numbered(spark):
    mixed_df = mix_sources(create_documents_df(spark, ROWS), {"b": 1, None: 3})
    assert mixed_df.columns == [*COLUMNS, "copy"]
    selected_ids = [
        row[0] for row in ROWS if row[3:] in ((), ("b",)) and split_words(row[1])
    ]
    expected = Counter((doc_id, copy) for doc_id in selected_ids for copy in (0, 1))
    assert Counter(mixed_df.select("doc_id", "copy").collect()) == expected


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert plan_mix(create_documents_df(spark, []), (1,)).collect() == []
    with pytest.raises(ValueError):
        plan_mix(create_documents_df(spark, []), {"a": -1})


def test_report_matches_sql(spark, sample):
    report_df = queries.source_mix(spark, sample)
    assert_matches_sql(
        report_df.drop("taken", "copies"), sample, check_sql.SOURCE_TARGETS
    )
