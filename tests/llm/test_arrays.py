"""Tests comparing the array helpers with pure Python equivalents."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import (
    rolling_hashes,
    hash_words,
    splitmix64,
    iter_text_slices,
    rebatch_by_key,
)
from tests.llm.texts import parametrize_random_cases, random_list

PARTS = [b"a", b" ", b"aaaaaaa", b"\0", b"\n", b"\xff"]


@parametrize_random_cases(
    lambda rng: (
        [b"".join(random_list(rng, PARTS, 20)) for _ in range(rng.randrange(6))],
    )
)
def test_word_hashes_match_only_for_equal_words(texts):
    hashes, offsets = hash_words(texts)
    words = [word for text in texts for word in text.split()]
    assert np.diff(offsets).tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(words, hashes.tolist())))
        == len(set(words))
        == len(set(hashes.tolist()))
    )


@parametrize_random_cases(
    lambda rng: (random_list(rng, [1, 2], 40), rng.randint(1, 12))
)
def test_rolling_hashes_match_only_for_equal_ngrams(symbols, length):
    ngrams = [
        tuple(symbols[start : start + length])
        for start in range(len(symbols) - length + 1)
    ]
    hashes = rolling_hashes(splitmix64(np.array(symbols)), length).tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )


def test_iter_text_slices_yields_each_text_once():
    texts = [b"a" * size for size in (0, 3, 50, 0, 0, 4, 4, 4)]
    assert [
        text
        for _, text_slice in iter_text_slices(pa.array(texts), 8)
        for text in text_slice
    ] == texts
    assert list(iter_text_slices(pa.array([], pa.binary()))) == []


def test_rebatch_by_key_never_splits_a_key_across_batches():
    keys = [1, 1, 2, *[3] * 20, 4, 5, 5, 6]
    batches = pa.table({"key": keys}).to_batches(3)
    keys_per_batch = [
        batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key", 16)
    ]
    assert sum(keys_per_batch, []) == keys and len(keys_per_batch) > 2
    assert all(
        previous[-1] < current[0] for previous, current in pairwise(keys_per_batch)
    )
