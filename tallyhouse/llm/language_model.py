"""An n-gram language model backed by a log-frequency Bloom filter (Talbot and Osborne, 2007).

The n-grams themselves are not stored. Each count is quantized to its logarithm q, and the pairs
(n-gram, 1) to (n-gram, q) are inserted into a Bloom filter. A lookup probes successive levels until a
pair is missing. This uses under two bytes per distinct n-gram and never underestimates q; the
probability of an overestimate decays geometrically with its size.

Texts are tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an end token. A null
or empty text consists of the end token only.
"""

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import HASH_MULTIPLIER, hash_words, splitmix64
from tallyhouse.llm.corpus import keyed_texts, join_doc_results
from tallyhouse.llm.count_tables import (
    CountTable,
    count_keys,
    summarize_counts,
    total_text_bytes,
)

MAX_BROADCAST_BYTES = 256 * 2**20

_END_TOKEN_HASH = 0x2545F4914F6CDD1D


class LogFrequencyFilter(NamedTuple):
    """Count quantization and hashing. An entry's bits share one 64-bit word, so each probe is a single read."""

    base: int = 2
    bits_per_entry: int = 12
    hashes: int = 5

    def pack(self, keys: np.ndarray, counts: np.ndarray) -> bytes:
        """Build and serialize a Bloom filter sized for the given counts."""
        levels = []
        while len(keys):
            levels.append(keys)
            keys = keys[counts >= self.base]
            counts = counts[counts >= self.base] // self.base
        bitset = np.zeros(
            sum(map(len, levels)) * self.bits_per_entry // 64 + 1, np.uint64
        )
        for level, entries in enumerate(levels, 1):
            np.bitwise_or.at(bitset, *self._locate(entries, level, len(bitset)))
        return bitset.tobytes()

    def read(self, data: bytes, keys: np.ndarray) -> np.ndarray:
        """Estimate each key's count as the midpoint of the count range at its last matching level."""
        bitset = np.frombuffer(data, np.uint64)
        counts = np.zeros(len(keys))
        active_idx = np.arange(len(keys))
        for level in range(1, math.ceil(math.log(2**63, self.base)) + 1):
            word_idx, mask = self._locate(keys[active_idx], level, len(bitset))
            active_idx = active_idx[bitset[word_idx] & mask == mask]
            if not len(active_idx):
                break
            counts[active_idx] = (self.base ** (level - 1) + self.base**level - 1) / 2
        return counts

    def _locate(
        self, keys: np.ndarray, level: int, n_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        hashes = splitmix64(keys + level * HASH_MULTIPLIER % 2**64)
        bits = hashes >> np.arange(0, 6 * self.hashes, 6, dtype=np.uint64)[:, None] & 63
        return ((hashes >> 32) * n_words >> 32).view(np.int64), np.bitwise_or.reduce(
            1 << bits
        )


class LanguageModel(NamedTuple):
    """Approximate counts of all n-grams up to the model's order, plus exact unigram counts."""

    ngrams: CountTable
    vocabulary: CountTable


def train_language_model(
    docs: DataFrame, order: int = 2, codec: LogFrequencyFilter = LogFrequencyFilter()
) -> LanguageModel:
    """Train a model by counting all n-grams, without deduplicating rows or pruning.

    Empty input produces a model with an empty vocabulary.
    """
    if order < 1 or codec.base < 2 or not 1 <= codec.hashes <= 5:
        raise ValueError(
            "give an order of 1 or more, a base of 2 or more and 1 to 5 hashes"
        )
    texts = keyed_texts(docs)
    total_bytes = total_text_bytes(texts)
    return LanguageModel(
        count_keys(
            texts, total_bytes, partial(ngram_keys, order), codec.pack, codec.read
        ),
        count_keys(
            texts,
            total_bytes,
            partial(ngram_keys, 1),
            _pack_exact_counts,
            _read_exact_counts,
        ),
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    trust: float = 0.5,
    prior: float = 10.0,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Add `n_tokens`, `n_known`, `base_score` and `score`. Scores are log10 probabilities of the whole text.

    `base_score` uses exact unigram counts with add-0.5 smoothing. `score` applies the same formula to
    the Bloom filter's counts, then interpolates each higher order with weight trust * c / (c + prior),
    where c is the context count.
    """
    mass = model.vocabulary.total + 0.5 * (model.vocabulary.n_keys + 1)
    texts = keyed_texts(docs)
    schema = "n_tokens bigint, n_known bigint, base_score double"
    base_scores = summarize_counts(
        texts,
        model.vocabulary,
        partial(_base_scores, mass),
        schema,
        max_broadcast_bytes,
    )
    score_fn = partial(_interpolated_scores, mass, trust, prior)
    scores = summarize_counts(
        texts, model.ngrams, score_fn, "score double", max_broadcast_bytes
    )
    return join_doc_results(
        docs,
        base_scores.dropDuplicates(["doc"]).join(scores.dropDuplicates(["doc"]), "doc"),
    )


def ngram_keys(order: int, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix of n-gram hashes and the token offsets of each text.

    Row n holds the (n + 1)-gram ending at each token. The end token is also each text's initial context.
    """
    words, offsets = hash_words([text.lower() for text in texts])
    keys = [np.insert(words, offsets[1:], _END_TOKEN_HASH)]
    offsets += np.arange(len(offsets))
    for length in range(2, order + 1):
        contexts = np.roll(keys[-1], 1)
        contexts[offsets[:-1]] = _END_TOKEN_HASH
        keys.append(splitmix64(contexts * HASH_MULTIPLIER + keys[0] + length))
    return np.stack(keys), offsets


def _pack_exact_counts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    return keys.tobytes() + counts.tobytes()


def _read_exact_counts(data: bytes, keys: np.ndarray) -> np.ndarray:
    stored_keys, counts = np.frombuffer(data, np.uint64).reshape(2, -1)
    indices = np.minimum(np.searchsorted(stored_keys, keys), len(stored_keys) - 1)
    return np.where(stored_keys[indices] == keys, counts[indices], 0)


def _base_scores(
    mass: float, counts: np.ndarray, bounds: np.ndarray
) -> dict[str, np.ndarray]:
    return {
        "n_tokens": np.diff(bounds),
        "n_known": np.add.reduceat(counts[0] > 0, bounds[:-1], dtype=np.int64),
        "base_score": np.add.reduceat(np.log10((counts[0] + 0.5) / mass), bounds[:-1]),
    }


def _interpolated_scores(
    mass: float, trust: float, prior: float, counts: np.ndarray, bounds: np.ndarray
) -> dict[str, np.ndarray]:
    ngram_counts = counts[0]
    probability = np.minimum((ngram_counts + 0.5) / mass, 1)
    for higher_order_counts in counts[1:]:
        context_counts = np.roll(ngram_counts, 1)
        context_counts[bounds[:-1]] = counts[0, -1]
        # An n-gram cannot be more frequent than its prefix or suffix; this cap removes many false positives.
        ngram_counts = np.minimum(
            higher_order_counts, np.minimum(ngram_counts, context_counts)
        )
        probability += (
            trust
            * (ngram_counts - context_counts * probability)
            / (context_counts + prior)
        )
    return {"score": np.add.reduceat(np.log10(probability), bounds[:-1])}
