"""Tests for log-frequency Bloom filter scores, using the same model with exact counts as the reference."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import check_sql, count_tables, queries
from tallyhouse.llm.arrays import splitmix64
from tallyhouse.llm.language_model import (
    LogFrequencyFilter,
    score_texts,
    train_language_model,
)
from tests.compare import assert_matches_sql
from tests.llm.texts import (
    collect_and_verify,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)

PHRASES = [generate_text(seed, 6) for seed in range(12)]


def make_fluent_text(seed):
    return " ".join(random.Random(seed).choices(PHRASES, k=10))


def shuffle_words(text):
    return " ".join(random.Random(text).sample(text.split(), len(text.split())))


TRAINING_ROWS = [
    (n, make_fluent_text(n).capitalize()) for n in range(60)
] + make_edge_case_rows(2000)
ROWS = TRAINING_ROWS + [(100 + n, make_fluent_text(100 + n)) for n in range(20)]
ROWS += [(200 + n, shuffle_words(make_fluent_text(100 + n))) for n in range(20)]


def extract_ngrams(text, order):
    tokens = [" ", *split_words(text, lower=True), " "]
    return [
        (order, *tokens[max(end - order, 0) : end]) for end in range(2, len(tokens) + 1)
    ]


@pytest.fixture(scope="module")
def model(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(count_tables, "_SHARD_TEXT_BYTES", 8000)
        yield train_language_model(
            create_documents_df(spark, TRAINING_ROWS),
            3,
            LogFrequencyFilter(bits_per_entry=4000),
        )


@pytest.fixture(scope="module")
def scored(spark, model):
    return collect_and_verify(
        score_texts(create_documents_df(spark, ROWS), model, prior=5), ROWS
    )


def test_filter_never_underestimates_and_rarely_overestimates():
    keys = splitmix64(np.arange(100_000))
    counts = np.random.default_rng(0).zipf(2.5, 50_000)
    packed = LogFrequencyFilter().pack(keys[:50_000], counts)
    seen_counts, unseen_counts = LogFrequencyFilter().read(packed, keys).reshape(2, -1)
    quantised = (3 * 2 ** np.floor(np.log2(counts)) - 1) / 2
    assert (
        (seen_counts >= quantised).all()
        and (seen_counts > quantised).mean() < 0.02
        and (unseen_counts > 0).mean() < 0.02
    )
    assert len(packed) < 2.2 * len(counts)


def test_scores_match_exact_count_reference(scored):
    counts = Counter(
        ngram
        for _, text in TRAINING_ROWS
        for order in (1, 2, 3)
        for ngram in extract_ngrams(text, order)
    )
    unigram_counts = [count for ngram, count in counts.items() if ngram[0] == 1]
    smoothed_total = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)

    def get_quantised_count(ngram):
        return counts[ngram] and (3 * 2 ** (counts[ngram].bit_length() - 1) - 1) / 2

    for row in scored:
        exact_counts = [counts[ngram] for ngram in extract_ngrams(row.text, 1)]
        assert (row.n_tokens, row.n_known) == (
            len(exact_counts),
            np.count_nonzero(exact_counts),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((count + 0.5) / smoothed_total) for count in exact_counts)
        )
        score = 0
        context_counts = [get_quantised_count((1, " "))] * 2
        for ngram_counts in zip(
            *(
                map(get_quantised_count, extract_ngrams(row.text, order))
                for order in (1, 2, 3)
            )
        ):
            probability = (ngram_counts[0] + 0.5) / smoothed_total
            for count, context_count in zip(ngram_counts[1:], context_counts):
                weight = 0.5 * context_count / (context_count + 5)
                probability = (
                    weight * (context_count and count / context_count)
                    + (1 - weight) * probability
                )
            score = score + math.log10(probability)
            context_counts = ngram_counts
        assert row.score == pytest.approx(score)


def test_held_out_text_scores_higher_than_shuffled_text(scored):
    rows_by_id = {row.doc_id: row for row in scored}
    for held_out, shuffled in (
        (rows_by_id[100 + n], rows_by_id[200 + n]) for n in range(20)
    ):
        assert held_out.base_score == pytest.approx(shuffled.base_score)
        assert held_out.score > held_out.base_score > shuffled.score


def test_scores_match_when_model_exceeds_broadcast_limit(spark, model, scored):
    assert model.ngrams.n_shards > 3
    non_broadcast_df = score_texts(
        create_documents_df(spark, ROWS), model, prior=5, max_broadcast_bytes=0
    )
    assert Counter(non_broadcast_df.collect()) == Counter(scored)


def test_model_trained_on_empty_input_has_no_known_tokens(spark):
    empty_model = train_language_model(create_documents_df(spark, []))
    assert score_texts(create_documents_df(spark, []), empty_model).collect() == []
    row = score_texts(create_documents_df(spark, [(1, "a b")]), empty_model).first()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (3, 0, 0, 0)


def test_report_matches_sql_and_outperforms_unigram_baseline(spark, sample, tmp_path):
    docs = pq.read_table(f"{sample}/documents.parquet")
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 5 == 1
        for doc_id in docs["doc_id"].to_pylist()
    ]
    pq.write_table(docs, tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"doc_id": docs["doc_id"], "held_out": held_out}),
        tmp_path / "folds.parquet",
    )
    report_df = queries.language_model_scores(spark, sample)
    assert_matches_sql(report_df.drop("score"), tmp_path, check_sql.UNIGRAM_SCORES)
    assert (
        sum(
            row.score - row.base_score for row in report_df.filter("held_out").collect()
        )
        > 0
    )
