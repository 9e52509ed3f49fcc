"""Cross-document phrase deduplication using sharded Aho-Corasick automata.

Each shard verifies which of its word windows repeat across documents, merges consecutive windows that
always co-occur into phrases, and compiles the phrases into an automaton. Each document chunk is routed
by its anchor to a single automaton, so the work scales with corpus size rather than corpus size times
the number of shards.
"""

import re
from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, size, when

from tallyhouse.llm.arrays import (
    rolling_hashes,
    concat_ranges,
    splitmix64,
    rebatch_by_key,
)
from tallyhouse.llm.pieces import (
    CHUNK_KEY,
    WORDS,
    find_candidate_chunks,
    total_span_length,
    with_removed_spans,
)
from tallyhouse.llm.steps import scratch, store
from tallyhouse.operators.joins import skew_join

# Each word is encoded as one code point for the automaton, so a shard must stay below a million distinct words.
MAX_ANCHOR_WORDS = 400_000

_SHARD_BYTES = 2**16
_HITS_SCHEMA = (
    "anchor bigint, content bigint, offset bigint, words bigint, first_id bigint"
)


def remove_repeated_phrases(
    docs: DataFrame, min_words: int = 50, max_anchor_words: int = MAX_ANCHOR_WORDS
) -> DataFrame:
    """Remove every window of `min_words` words that also occurs in a document with a smaller ID.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against
    the original input. Repeats within a document or between rows with the same ID are preserved. Adds
    `removed` (maximal, end-exclusive word spans) and `n_removed`. Words are removed from `text` along
    with their trailing whitespace. Null and empty texts are unchanged.
    """
    duplicate_spans = locate_phrases(docs, min_words, max_anchor_words).filter(
        col("doc.id") > col("first_id")
    )
    docs_with_spans = with_removed_spans(docs, duplicate_spans)

    @arrow_udf("binary")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [text and _remove_word_spans(text, doc_spans) for text, doc_spans in rows],
            pa.binary(),
        )

    affected_text = when(size("removed") > 0, col("text").cast("binary"))
    cleaned_text = coalesce(
        remove_spans(affected_text, "removed").cast("string"), "text"
    )
    return docs_with_spans.withColumns(
        {"text": cleaned_text, "n_removed": total_span_length(col("removed"))}
    )


def locate_phrases(
    docs: DataFrame, min_words: int, max_anchor_words: int = MAX_ANCHOR_WORDS
) -> DataFrame:
    """Return (doc, start, size, first_id) for every occurrence of a repeated phrase, including the first.

    `start` and `size` are in words. Every window shared by two or more document IDs is covered by an
    occurrence whose `first_id` is the minimum ID containing that window.
    """
    with scratch(docs.sparkSession) as materialize:
        in_multiple_docs = F.min("doc.id") < F.max("last_id")
        chunks = find_candidate_chunks(
            docs, WORDS, min_words, in_multiple_docs, max_anchor_words, materialize
        )
        phrase_matches = chunks.shards.mapInArrow(
            partial(_scan_shards, min_words), _HITS_SCHEMA
        )
        repeated_windows = chunks.crowded_windows.filter(
            col("first.doc.id") < col("last_id")
        )
        window_matches = repeated_windows.select(
            *CHUNK_KEY, "offset", lit(min_words), "first.doc.id"
        )
        # Identical chunks are scanned only once, so join their matches back to every occurrence.
        occurrences = skew_join(
            chunks.places, phrase_matches.union(window_matches), CHUNK_KEY
        )
        start = (col("start") + col("offset")).alias("start")
        return store(
            occurrences.select("doc", start, col("words").alias("size"), "first_id")
        )


def _remove_word_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    words = re.findall(rb"\S+\s*", text)
    for span in spans:
        words[span["start"] : span["end"]] = [b""] * (span["end"] - span["start"])
    return text[: len(text) - len(text.lstrip())] + b"".join(words)


def _scan_shards(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in rebatch_by_key(batches, "anchor", _SHARD_BYTES):
        # Dictionary-encode the shard's words as code points, reserving 1 as the chunk terminator.
        words = pc.split_pattern(shard["text"], " ")
        offsets = words.offsets.to_numpy()
        token_ids = np.insert(
            words.flatten().dictionary_encode().indices.to_numpy() + 2, offsets[1:], 1
        )
        chunk_offsets = offsets + np.arange(len(offsets))
        encoded_text = (
            token_ids.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")
        )

        id_bounds = shard["doc"].field("id").to_numpy(), shard["last_id"].to_numpy()
        starts, lengths, first_ids = _find_repeated_phrases(
            token_ids, chunk_offsets, *id_bounds, min_words
        )
        if not len(starts):
            continue
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for phrase_id, (start, length) in enumerate(
            zip(starts.tolist(), lengths.tolist())
        ):
            automaton.add_word(encoded_text[start : start + length], phrase_id)
        automaton.make_automaton()

        match_ends, phrase_ids = np.array(list(automaton.iter(encoded_text))).T
        chunk_indices = np.searchsorted(chunk_offsets, match_ends, "right") - 1
        yield pa.record_batch(
            {
                "anchor": shard["anchor"].take(chunk_indices),
                "content": shard["content"].take(chunk_indices),
                "offset": match_ends
                + 1
                - lengths[phrase_ids]
                - chunk_offsets[chunk_indices],
                "words": lengths[phrase_ids],
                "first_id": first_ids[phrase_ids],
            }
        )


def _find_repeated_phrases(
    token_ids: np.ndarray,
    chunk_offsets: np.ndarray,
    first_ids: np.ndarray,
    last_ids: np.ndarray,
    min_words: int,
) -> tuple[np.ndarray, ...]:
    """Return the start, length and minimum document ID for one occurrence of each phrase shared across IDs.

    A phrase is a run of consecutive windows that always occur together, so matching the phrases finds
    every occurrence of every window they contain.
    """
    window_counts = np.diff(chunk_offsets) - min_words
    starts = concat_ranges(chunk_offsets[:-1], window_counts)
    hashes = rolling_hashes(splitmix64(token_ids), min_words)[starts]
    _, hash_ids, frequencies = np.unique(
        hashes, return_inverse=True, return_counts=True
    )

    def reduce_by_hash(reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        """For each window, return the minimum or maximum value across all windows with the same hash."""
        reduced = np.empty(len(frequencies), values.dtype)
        reduced[hash_ids] = values
        reducer.at(reduced, hash_ids, values)
        return reduced[hash_ids]

    successors = np.append(np.where(np.diff(starts) == 1, hash_ids[1:], -1), -1)
    has_unique_successor = (successors >= 0) & (
        reduce_by_hash(np.minimum, successors) == reduce_by_hash(np.maximum, successors)
    )
    run_ends = np.flatnonzero(
        ~has_unique_successor | (frequencies[successors] != frequencies[hash_ids])
    )
    run_starts = np.append(0, run_ends[:-1] + 1)

    min_doc_ids = reduce_by_hash(np.minimum, np.repeat(first_ids, window_counts))[
        run_starts
    ]
    in_multiple_docs = (
        min_doc_ids
        < reduce_by_hash(np.maximum, np.repeat(last_ids, window_counts))[run_starts]
    )
    is_selected = in_multiple_docs & (
        reduce_by_hash(np.minimum, starts)[run_starts] == starts[run_starts]
    )
    return (
        starts[run_starts[is_selected]],
        (run_ends - run_starts + min_words)[is_selected],
        min_doc_ids[is_selected],
    )
