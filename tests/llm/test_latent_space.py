"""Tests for the latent space, using a dense SVD as the reference. All texts are synthetic."""

import numpy as np
import pytest

from tallyhouse.llm.corpus import keyed_texts
from tallyhouse.llm.latent_space import (
    NUM_FEATURES,
    split_passages,
    featurize_corpus,
    fit_space,
    hash_normalized_words,
)
from tallyhouse.llm.steps import scratch
from tests.llm.texts import create_documents_df, generate_text

TEXTS = [
    *(f"common {generate_text(n, n % 50)} common" for n in range(80)),
    "",
    " ",
    None,
]
ITEMS = [generate_text(("item", n), 40) for n in range(3)]


def feature_counts(texts):
    features = split_passages(
        *hash_normalized_words([(text or "").encode() for text in texts])
    ).features()
    return np.array(
        [
            np.bincount(row, minlength=NUM_FEATURES + 1)[:NUM_FEATURES]
            for row in features
        ]
    )


@pytest.mark.parametrize("fit_passages", [5, 50_000])
def test_latent_space_matches_svd_of_all_distinct_texts(spark, fit_passages):
    texts = [*TEXTS, *TEXTS[:10]]
    with scratch(spark) as materialize:
        corpus = featurize_corpus(
            keyed_texts(create_documents_df(spark, enumerate(texts))),
            fit_passages,
            materialize,
        )
        space = fit_space(corpus, [item.encode() for item in ITEMS], 128)[:NUM_FEATURES]

    corpus_counts, distinct_counts, item_counts = map(
        feature_counts, (texts, TEXTS, ITEMS)
    )
    counts = np.vstack([distinct_counts, item_counts])
    feature_mask = counts.any(axis=0)
    idf = np.log((len(corpus_counts) + 2) / ((corpus_counts > 0).sum(axis=0) + 1))[
        feature_mask
    ]
    tfidf = counts[:, feature_mask] * idf
    weights = np.repeat(
        [1 / len(corpus_counts), 1 / len(item_counts)],
        [len(distinct_counts), len(item_counts)],
    )
    tfidf *= (np.sqrt(weights) / np.linalg.norm(tfidf, axis=1))[:, None]
    _, singular_values, singular_vectors = np.linalg.svd(tfidf, full_matrices=False)
    rank = np.count_nonzero(singular_values > 1e-9)
    expected = singular_vectors[:rank].T * idf[:, None] / singular_values[:rank]

    # Compare Gram matrices, which are invariant to the arbitrary signs of the singular vectors.
    actual = space[feature_mask] @ space[feature_mask].T
    expected = expected @ expected.T
    assert rank < 128 and not space[~feature_mask].any()
    assert np.abs(actual - expected).max() < 1e-4 * np.abs(expected).max()
