"""Tests for near-duplicate grouping, using brute-force pairwise comparison as the reference."""

from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm import check_sql, queries
from tallyhouse.llm.arrays import splitmix64
from tallyhouse.llm.near_duplicates import (
    SimilarityConfig,
    find_near_duplicates,
    minhash_signatures,
    odd_sketches,
)
from tests.compare import assert_matches_sql
from tests.llm.texts import (
    collect_and_verify,
    create_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def build_corpus():
    """Build rows with variants around the similarity threshold, a pair exactly at it, an edit chain and exact duplicates."""
    chain = [generate_text("chain", 150)]
    base_words = generate_text("even", 24).split()
    while len(chain) < 25:
        chain.append(replace_random_words(chain[-1], len(chain), 3))
    variants = [
        replace_random_words(generate_text("family", 150), n, n % 6) for n in range(90)
    ]
    borderline = [
        " ".join(base_words),
        " ".join(base_words[:20]),
        " ".join(base_words[5:]),
    ]
    texts = [*variants[::-1], *chain, *borderline, *[generate_text("copy", 30)] * 20]
    texts += ["Tiny TEXT", "tiny\ntext", "É", "é"]
    return [
        *enumerate(texts, -5),
        *make_edge_case_rows(),
        (None, generate_text("copy", 30)),
    ]


def expected_components(rows, shingle_size=5):
    shingles = {}
    for row in rows:
        words = split_words(row[1], lower=True)
        shingles[row] = {
            tuple(words[pos : pos + shingle_size])
            for pos in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    groups = {row: {row} for row in shingles}
    for left, right in combinations(shingles, 2):
        if shingles[left] and 5 * len(shingles[left] & shingles[right]) >= 4 * len(
            shingles[left] | shingles[right]
        ):
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    representatives = {
        row: min(group, key=lambda doc: (doc[0] is None, doc[0]))
        for row, group in groups.items()
    }
    return {
        row: (len(shingles[row]), representatives[row][0], representatives[row] == row)
        for row in shingles
    }


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(block_members=8, links_per_task=20)],
    ids=["whole groups", "groups split into blocks"],
)
def test_components_match_brute_force(spark, similarity):
    rows = build_corpus()
    results = collect_and_verify(
        find_near_duplicates(create_documents_df(spark, rows), similarity), rows, "KEPT"
    )
    assert {
        row[:2]: (row.n_shingles, row.component_id, row.kept) for row in results
    } == expected_components(rows)


@pytest.mark.parametrize("shared", [800, 900, 980])
def test_odd_sketches_estimate_high_similarities(shared):
    similarity = SimilarityConfig()
    set_size = (1000 + shared) // 2
    unions = splitmix64(np.arange(200_000)).reshape(200, 1000)
    left, right = (
        odd_sketches(minhash_signatures(sets, 288), 8)
        for sets in (unions[:, :set_size], unions[:, -set_size:])
    )
    odd_bits = np.bitwise_count(left ^ right).sum(axis=1)
    errors = similarity.estimate(odd_bits) - shared / 1000
    assert (
        abs(errors.mean()) < 0.006 and errors.std() < 0.08 * (1 - shared / 1000) ** 0.5
    )
    assert odd_bits.max() <= similarity.max_odd_bits() < 0.3 * 512


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        find_near_duplicates(
            create_documents_df(spark, []), SimilarityConfig(threshold=0.01)
        )


def test_report_matches_sql(spark, larger_sample):
    report_df = queries.near_duplicate_groups(spark, larger_sample)
    assert_matches_sql(report_df, larger_sample, check_sql.JACCARD_COMPONENTS)
