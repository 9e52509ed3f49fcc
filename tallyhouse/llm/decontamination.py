"""Detect benchmark contamination in training texts, including paraphrases, using latent semantic retrieval.

Every text passage is compared with the benchmark passages by cosine similarity in a latent space that
is robust to word order, case, punctuation and small edits. Candidates are then verified at the word
level, using the longest common subsequence and the presence of the item's answer.
The search runs within each partition and never shuffles the texts.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from tallyhouse.llm.arrays import rolling_hashes, iter_text_slices
from tallyhouse.llm.corpus import (
    DOC_KEY_TYPE,
    keyed_texts,
    text_or_empty,
    join_doc_results,
)
from tallyhouse.llm.latent_space import (
    BLOCK_WORDS,
    Passages,
    split_passages,
    featurize_corpus,
    fit_space,
    hash_normalized_words,
)
from tallyhouse.llm.steps import scratch, store
from tallyhouse.operators.joins import skew_join

# A block of benchmark items as (text, answer, key) tuples.
ItemBlock = list[tuple[bytes, bytes, int]]

_LEAKS_SCHEMA = f"doc {DOC_KEY_TYPE}, item bigint, overlap double, has_answer boolean, cosine double"


class LeakSearchConfig(NamedTuple):
    """Matching thresholds and retrieval settings for leak detection.

    Overlap is the fraction of an item's words that appear, in order, in a text window of up to 1.5 times
    the item's length. An item is flagged at `min_overlap`, or at `min_overlap_with_answer` if its answer
    appears verbatim nearby. An excerpt is flagged if it has `min_run` consecutive words of the item. Items
    shorter than `min_words` are never flagged because they would match by chance.

    A passage is a candidate if it reaches `min_cosine` and shares at least `min_shared_weight` of the item
    passage's TF-IDF weight. The benchmark is split into blocks of about `block_bytes`. Each block has its
    own latent space, fitted on all passages of all distinct texts. A task processes about `fit_passages`
    passages at a time, which only limits memory use. Each corpus scan searches `blocks_per_pass` blocks,
    which limits the broadcast size: a latent space takes 128 KB per dimension.
    """

    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    min_run: int = 20
    min_words: int = 8
    closing_words: int = 5
    min_cosine: float = 0.5
    min_shared_weight: float = 0.25
    dimensions: int = 128
    fit_passages: int = 50_000
    block_bytes: int = 2**18
    blocks_per_pass: int = 8


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, search: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Add `contaminated` and `leaks`, an array of (overlap, item_id, has_answer, cosine), best match first.

    The benchmark needs `item_id` and `text` columns and may have `answer`. If an item has no answer, its
    last `closing_words` words are used instead. Null or empty texts and items never match, a null
    `item_id` is reported as null, and duplicate items count once.
    """
    if search.blocks_per_pass < 1:
        raise ValueError("a pass searches for at least one block")
    answer = (
        col("answer").cast("string") if "answer" in benchmark.columns else lit(None)
    )
    item_cols = {
        "text": text_or_empty().cast("binary"),
        "answer": coalesce(answer, lit("")).cast("binary"),
    }
    items = benchmark.withColumns(item_cols).select(
        "item_id", *item_cols, xxhash64(*item_cols).alias("item")
    )
    spark = docs.sparkSession
    texts = keyed_texts(docs)
    match_dfs = []
    with scratch(spark) as materialize:
        corpus = featurize_corpus(texts, search.fit_passages, materialize)
        blocks = _iter_item_blocks(
            items.drop("item_id").distinct().orderBy("item"), search.block_bytes
        )
        while pass_blocks := list(islice(blocks, search.blocks_per_pass)):
            spaces = [
                fit_space(corpus, [text for text, _, _ in block], search.dimensions)
                for block in pass_blocks
            ]
            shared = spark.sparkContext.broadcast((corpus.idf, spaces, pass_blocks))
            match_dfs.append(
                materialize(
                    texts.mapInArrow(
                        partial(_search_texts, search, shared), _LEAKS_SCHEMA
                    )
                )
            )
            shared.destroy()
        leak = struct("overlap", "item_id", "has_answer", "cosine")
        leaks = skew_join(
            reduce(DataFrame.union, match_dfs),
            items.select("item", "item_id"),
            ["item"],
        )
        leaks_by_doc = store(
            leaks.groupBy("doc").agg(
                sort_array(collect_set(leak), asc=False).alias("found")
            )
        )
    columns = {
        "contaminated": col("found").isNotNull(),
        "leaks": coalesce("found", array()),
    }
    return join_doc_results(docs, leaks_by_doc, columns)


def _iter_item_blocks(items: DataFrame, block_bytes: int) -> Iterator[ItemBlock]:
    """Yield items in blocks of about `block_bytes`. Empty input yields one empty block."""
    block, size = [], 0
    for text, answer, item_key in items.toLocalIterator():
        if size >= block_bytes:
            yield block
            block, size = [], 0
        block.append((bytes(text), bytes(answer), item_key))
        size += len(text) + len(answer) + 8
    yield block


class _ItemMatcher:
    """Bit-parallel word matcher for a single benchmark item."""

    def __init__(
        self, words: np.ndarray, answer: np.ndarray, search: LeakSearchConfig
    ) -> None:
        self.size, self.search = len(words), search
        self.answer = (
            answer if len(answer) else words[-search.closing_words :]
        ).tobytes()
        self.runs = set(rolling_hashes(words, search.min_run).tolist())
        self.places: dict[int, int] = {}
        for position, word in enumerate(words.tolist()):
            self.places[word] = self.places.get(word, 0) | 1 << position

    def overlap(self, words: list[int]) -> float:
        """Return the fraction of the item in its longest common subsequence with `words` (Hyyrö, 2004)."""
        unmatched = full_mask = (1 << self.size) - 1
        for position_mask in filter(None, map(self.places.get, words)):
            matches = unmatched & position_mask
            unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
        return (self.size - unmatched.bit_count()) / self.size

    def check(self, text: np.ndarray, start: int) -> tuple[float, bool] | None:
        """Return (overlap, has_answer) if the item matches near the candidate word offset `start`, else None."""
        margin = 2 * BLOCK_WORDS + self.size // 2
        context = text[
            max(start - margin, 0) : start + self.size + margin + len(self.answer) // 8
        ]
        has_answer = self.answer in context.tobytes()
        words = context.tolist()
        threshold = (
            self.search.min_overlap_with_answer
            if has_answer
            else self.search.min_overlap
        )
        if not self.runs.isdisjoint(
            rolling_hashes(context, self.search.min_run).tolist()
        ):
            threshold = 0
        if self.size < self.search.min_words or self.overlap(words) < threshold:
            return None
        window_starts = range(0, len(words), self.size // 16 + 1)
        overlap = max(
            self.overlap(words[offset : offset + self.size * 3 // 2])
            for offset in window_starts
        )
        return (overlap, has_answer) if overlap >= threshold else None


class _Retriever:
    """Candidate retriever backed by embeddings of the benchmark passages."""

    def __init__(
        self,
        queries: Passages,
        idf: np.ndarray,
        space: np.ndarray,
        search: LeakSearchConfig,
    ) -> None:
        self.queries = queries
        self.idf = idf
        self.space = space
        self.search = search
        self.targets = np.vstack(
            [space[:0], *(vectors for _, vectors in queries.embed(space))]
        )

    def candidates(self, passages: Passages) -> Iterator[tuple[int, int, int, float]]:
        """Yield (text index, item index, estimated start word, cosine) for each pair of similar passages."""
        for batch_offset, vectors in passages.embed(self.space):
            cosines = vectors @ self.targets.T
            row_idx, query_idx = np.divmod(
                np.flatnonzero(cosines >= self.search.min_cosine), len(self.targets)
            )
            passage_idx = batch_offset + row_idx
            # A single rare word can dominate the cosine, so also require enough shared TF-IDF weight.
            query_features = self.queries.features(query_idx)
            passage_features = passages.features(passage_idx)
            weights = self.idf[query_features]
            is_shared = np.zeros(query_features.shape, bool)
            for feature in passage_features.T:
                is_shared |= query_features == feature[:, None]
            is_candidate = (weights * is_shared).sum(
                axis=1
            ) >= self.search.min_shared_weight * weights.sum(axis=1)
            start = passages.start[passage_idx] - self.queries.start[query_idx]
            columns = (
                passages.text[passage_idx],
                self.queries.text[query_idx],
                start,
                cosines[row_idx, query_idx],
            )
            yield from zip(*(column[is_candidate].tolist() for column in columns))


class _LeakSearcher:
    """Candidate retrieval and verification for one block of benchmark items."""

    def __init__(
        self,
        block: ItemBlock,
        idf: np.ndarray,
        space: np.ndarray,
        search: LeakSearchConfig,
    ) -> None:
        item_words, item_offsets = hash_normalized_words([text for text, _, _ in block])
        answer_words, answer_offsets = hash_normalized_words(
            [answer for _, answer, _ in block]
        )
        item_answer_pairs = zip(
            np.split(item_words, item_offsets[1:-1]),
            np.split(answer_words, answer_offsets[1:-1]),
        )
        self.keys = [key for _, _, key in block]
        self.items = [_ItemMatcher(*pair, search) for pair in item_answer_pairs]
        self.retriever = _Retriever(
            split_passages(item_words, item_offsets), idf, space, search
        )

    def leaks(
        self, passages: Passages, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple]:
        """Yield ((text index, item key), (overlap, has_answer, cosine)) for each verified candidate."""
        for text_idx, item_idx, start, cosine in self.retriever.candidates(passages):
            if leak := self.items[item_idx].check(
                words[offsets[text_idx] : offsets[text_idx + 1]], start
            ):
                yield (text_idx, self.keys[item_idx]), (*leak, round(cosine, 3))


def _search_texts(
    search: LeakSearchConfig, shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    idf, spaces, blocks = shared.value
    searchers = [
        _LeakSearcher(block, idf, space, search) for block, space in zip(blocks, spaces)
    ]

    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            words, offsets = hash_normalized_words(texts)
            passages, leaks = split_passages(words, offsets), {}
            for searcher in searchers:
                for key, leak in searcher.leaks(passages, words, offsets):
                    leaks[key] = max(leaks.get(key, ()), leak)
            if leaks:
                text_indices, *columns = map(
                    list, zip(*(key + leak for key, leak in leaks.items()))
                )
                names = ["doc", "item", "overlap", "has_answer", "cosine"]
                yield pa.record_batch(
                    [batch["doc"][rows].take(text_indices), *columns], names
                )
