"""Partition a corpus to co-locate identical byte or word windows without shuffling every window.

A window's anchor is its minimizer (the minimum hash of its n-grams), so identical windows have the
same anchor. Consecutive windows usually share an anchor and are grouped into one chunk. A chunk whose
anchor occurs only once contains no duplicates, so its text is never shuffled. Identical chunks are
deduplicated before their text is shuffled, so a million copies of a page cost a shard the same as two.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tallyhouse.llm.arrays import (
    HASH_MULTIPLIER,
    sizes_to_offsets,
    run_start_mask,
    rolling_hashes,
    hash_words,
    concat_ranges,
    run_offsets,
    iter_text_slices,
)
from tallyhouse.llm.corpus import (
    DOC_KEY_TYPE,
    keyed_texts,
    join_doc_results,
    join_texts,
)
from tallyhouse.llm.steps import Materializer, scratch, store
from tallyhouse.operators.joins import skew_join

# The columns that identify the text of a chunk.
CHUNK_KEY = ["anchor", "content"]

_SEGMENT_SIZE = 2**15
_DISTINCT_CHUNK_SCHEMA = (
    f"doc {DOC_KEY_TYPE}, anchor bigint, content bigint, start bigint, last_id bigint"
)


class TextUnit(NamedTuple):
    """Window granularity: how to encode texts as a ragged numeric array, and how to split and join a text."""

    symbols: Callable[[Sequence[bytes]], tuple[np.ndarray, np.ndarray]]
    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]


def _byte_symbols(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), np.uint8), sizes_to_offsets(
        [len(text) for text in texts]
    )


BYTES = TextUnit(_byte_symbols, bytes, bytes)
WORDS = TextUnit(hash_words, bytes.split, b" ".join)


class CandidateChunks(NamedTuple):
    """Chunks that may contain a duplicate window.

    places: (anchor, content, doc, start, size) for every occurrence of a chunk.
    firsts: the first occurrence of each chunk, with its count (`copies`) and highest doc ID (`last_id`).
    shards: (doc, anchor, content, start, last_id, text) for those first occurrences, partitioned by anchor
        and sorted by anchor and position.
    crowded_windows: one row per window for skewed anchors that are too large for one shard. Each row has
        its chunk, its `offset` in that chunk, and the `first` (doc, start) and `last_id` of identical windows.
    """

    places: DataFrame
    firsts: DataFrame
    shards: DataFrame
    crowded_windows: DataFrame


def find_candidate_chunks(
    docs: DataFrame,
    unit: TextUnit,
    window: int,
    anchor_filter: Column,
    max_symbols: int,
    materialize: Materializer,
) -> CandidateChunks:
    """Split texts into chunks and shard those whose anchor passes `anchor_filter`, an aggregate over `firsts`.

    An anchor is skewed (`crowded`) if its distinct chunks total more than `max_symbols`, for example when
    one footer follows a million different pages. Its windows are partitioned by their own hashes instead.
    """
    if window < 1:
        raise ValueError("a window needs at least one symbol")
    schema = f"doc {DOC_KEY_TYPE}, anchor bigint, content bigint, start bigint, size bigint, anchors bigint"
    with scratch(docs.sparkSession) as materialize_temp:
        all_chunks = materialize_temp(
            keyed_texts(docs).mapInArrow(partial(_chunk_texts, unit, window), schema)
        )
        repeated_anchors = (
            all_chunks.groupBy("anchor")
            .agg(F.sum("anchors").alias("n"))
            .filter("n > 1")
            .drop("n")
        )
        occurrences = materialize(
            skew_join(all_chunks, repeated_anchors.hint("shuffle_hash"), ["anchor"])
        )

    aggs = [
        F.min(struct("doc", "start", "size", "anchors")).alias("first"),
        F.max("doc.id").alias("last_id"),
        F.count("*").alias("copies"),
    ]
    distinct_chunks = materialize(
        occurrences.groupBy(CHUNK_KEY)
        .agg(*aggs)
        .select(*CHUNK_KEY, "first.*", "last_id", "copies")
    )
    anchors = distinct_chunks.groupBy("anchor").agg(
        anchor_filter.alias("wanted"), (F.sum("size") > max_symbols).alias("crowded")
    )
    chunk = struct(*CHUNK_KEY, "start", "last_id", "size", "crowded")
    candidates_by_doc = skew_join(
        distinct_chunks, anchors.filter("wanted"), ["anchor"]
    ).groupBy("doc")
    texts = materialize(
        join_texts(
            candidates_by_doc.agg(collect_list(chunk).alias("pieces")), docs
        ).mapInArrow(
            partial(_extract_chunk_texts, unit),
            f"{_DISTINCT_CHUNK_SCHEMA}, size bigint, crowded boolean, text binary",
        )
    )
    unskewed_chunks = texts.filter("not crowded").drop("size", "crowded")
    shards = unskewed_chunks.repartition("anchor").sortWithinPartitions(
        "anchor", "doc", "start"
    )
    return CandidateChunks(
        occurrences,
        distinct_chunks,
        shards,
        _compare_windows(texts.filter("crowded"), unit, window, materialize),
    )


def with_removed_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Add a `removed` column with each document's (doc, start, size) spans merged into maximal intervals."""
    # The spans grow with the corpus, so never broadcast them. A hash join also avoids sorting the texts.
    merged_spans = store(_merge_spans(spans)).hint("shuffle_hash")
    return join_doc_results(docs, merged_spans, {"removed": coalesce("spans", array())})


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent (doc, start, size) rows into sorted (start, end) `spans`, one row per doc."""
    doc_window = Window.partitionBy("doc").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy("doc", "start")
        .agg(F.max(col("start") + col("size")).alias("end"))
        .withColumn("opens", when(col("start") <= prev_max_end, 0).otherwise(1))
        .withColumn("run", F.sum("opens").over(doc_window))
        .groupBy("doc", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("doc")
        .agg(sort_array(collect_list("span")).alias("spans"))
    )


def total_span_length(spans: Column) -> Column:
    """Return the total number of symbols in `spans`, which must not overlap."""
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def _chunk_texts(
    unit: TextUnit, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            symbols, offsets = unit.symbols(texts)
            if len(symbols) < window:
                continue
            text_idx, anchor, start, end, anchor_counts = split_into_chunks(
                symbols, offsets, window
            )
            view = memoryview(symbols)
            content_hashes = [
                xxh3_64_intdigest(view[a:b])
                for a, b in zip(start.tolist(), end.tolist())
            ]
            yield pa.record_batch(
                {
                    "doc": batch["doc"][row_slice].take(text_idx),
                    "anchor": anchor.view(np.int64),
                    "content": np.array(content_hashes, np.uint64).view(np.int64),
                    "start": start - offsets[text_idx],
                    "size": end - start,
                    "anchors": anchor_counts,
                }
            )


def split_into_chunks(
    symbols: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return each chunk's text index, anchor, start, end and number of selected anchor positions.

    Every window that lies within a single text belongs to exactly one chunk.
    """
    segment_starts = range(0, len(symbols) - window + 1, _SEGMENT_SIZE)
    segment_anchors = [
        _choose_anchors(symbols, offsets, window, pos) for pos in segment_starts
    ]
    start, anchor = map(np.concatenate, zip(*segment_anchors))
    text_idx = np.searchsorted(offsets, start, "right") - 1
    end = np.minimum(
        np.append(start[1:], len(symbols)) + window - 1, offsets[text_idx + 1]
    )
    is_valid = end - start >= window
    text_idx = text_idx[is_valid]
    anchor = anchor[is_valid]
    start = start[is_valid]
    end = end[is_valid]
    # Periodic text produces consecutive chunks with the same anchor. Merge them, up to a bounded size.
    runs = run_offsets(text_idx, anchor, (start - offsets[text_idx]) // (2 * window))
    return (
        text_idx[runs[:-1]],
        anchor[runs[:-1]],
        start[runs[:-1]],
        end[runs[1:] - 1],
        np.diff(runs),
    )


def _choose_anchors(
    symbols: np.ndarray, offsets: np.ndarray, window: int, start: int
) -> tuple[np.ndarray, ...]:
    """Return positions and anchors of a segment's windows that start a text or select a new anchor position."""
    ngram_size = max(window // 3, 1)
    hashes = (
        rolling_hashes(
            symbols[start : start + _SEGMENT_SIZE + window - 1].astype(np.uint64),
            ngram_size,
        )
        * HASH_MULTIPLIER
    )
    # Pack the position into the low 32 bits so the sliding minimum also gives the argmin (leftmost on ties).
    minima = hashes & 0xFFFFFFFF00000000 | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, window - ngram_size + 1 - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    is_chunk_start = run_start_mask(minima)
    is_chunk_start[
        offsets[(offsets >= start) & (offsets < start + len(minima))] - start
    ] = True
    return (
        start + np.flatnonzero(is_chunk_start),
        hashes[minima[is_chunk_start] & 0xFFFFFFFF],
    )


def _extract_chunk_texts(
    unit: TextUnit, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            chunk_lists, split_texts = batch["pieces"][row_slice], [
                unit.split(text) for text in texts
            ]
            chunks = pa.RecordBatch.from_struct_array(chunk_lists.flatten())
            text_idx = np.repeat(
                np.arange(len(texts)), chunk_lists.value_lengths().to_numpy()
            )
            spans = zip(
                text_idx.tolist(),
                *(chunks[name].to_numpy().tolist() for name in ("start", "size")),
            )
            chunk_texts = [
                unit.join(split_texts[i][start : start + size])
                for i, start, size in spans
            ]
            keyed_chunks = chunks.add_column(
                0, "doc", batch["doc"][row_slice].take(text_idx)
            )
            yield keyed_chunks.append_column("text", pa.array(chunk_texts, pa.binary()))


def _compare_windows(
    chunks: DataFrame, unit: TextUnit, window: int, materialize: Materializer
) -> DataFrame:
    schema = f"{_DISTINCT_CHUNK_SCHEMA}, offset bigint, digest binary"
    windows = materialize(
        chunks.mapInArrow(partial(_hash_windows, unit, window), schema)
    )
    position = struct("doc", (col("start") + col("offset")).alias("start"))
    digest_stats = windows.groupBy("digest").agg(
        F.min(position).alias("first"), F.max("last_id").alias("last_id")
    )
    return skew_join(windows.drop("last_id"), digest_stats, ["digest"])


def _hash_windows(
    unit: TextUnit, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            split_texts = [unit.split(text) for text in texts]
            window_counts = np.array(
                [len(symbols) - window + 1 for symbols in split_texts]
            )
            digests = [
                xxh3_128_digest(unit.join(symbols[offset : offset + window]))
                for symbols, count in zip(split_texts, window_counts)
                for offset in range(count)
            ]
            chunks = batch[row_slice].select(["doc", *CHUNK_KEY, "start", "last_id"])
            windows = chunks.take(np.repeat(np.arange(len(texts)), window_counts))
            with_offsets = windows.append_column(
                "offset", pa.array(concat_ranges(0, window_counts))
            )
            yield with_offsets.append_column("digest", pa.array(digests, pa.binary()))
