"""Exact substring deduplication on bytes, using longest previous factor (LPF) arrays.

A suffix's longest earlier match is with one of two candidates: its nearest predecessor or successor
in suffix order that starts at a smaller position (Crochemore and Ilie, 2008). Suffixes with a common
prefix of `min_bytes` share an anchor, so each shard from the `pieces` module builds its own suffix
array, and together they find every match that a single array over the whole corpus would.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    length,
    lit,
    octet_length,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from tallyhouse.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    concat_ranges,
    rebatch_by_key,
)
from tallyhouse.llm.corpus import DOC_KEY_TYPE, let, text_or_empty
from tallyhouse.llm.pieces import (
    BYTES,
    CHUNK_KEY,
    find_candidate_chunks,
    total_span_length,
    with_removed_spans,
)
from tallyhouse.llm.steps import scratch, store
from tallyhouse.operators.joins import skew_join

MAX_ANCHOR_BYTES = 2_000_000

_SHARD_BYTES = 2**16
_FACTORS_SCHEMA = f"doc {DOC_KEY_TYPE}, start bigint, size bigint, source {DOC_KEY_TYPE}, source_start bigint"


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 200,
    keep_first: bool = True,
    max_anchor_bytes: int = MAX_ANCHOR_BYTES,
) -> DataFrame:
    """Remove the UTF-8 bytes covered by any substring of length `min_bytes` that also occurs earlier.

    Earlier means a smaller ID or a smaller offset in the same text. Matches may overlap but never cross
    documents, and all are computed on the original input. If `keep_first` is False, the first occurrence
    is removed too.

    Adds n_bytes, n_removed, `removed` (maximal spans of start and exclusive end) and `kept_bytes`.
    `text` is replaced by the remaining text, dropping any characters split by a span boundary. Null and
    empty texts are unchanged.
    """
    factors = find_previous_factors(docs, min_bytes, max_anchor_bytes)
    spans = factors.select("doc", "start", "size")
    if not keep_first:
        # The only possible source of a second occurrence is the first one.
        spans = spans.union(factors.select("source", "source_start", "size"))
    docs_with_spans = with_removed_spans(docs, spans)

    removed = col("removed")
    encoded = text_or_empty().cast("binary")
    raw_parts = let(encoded, lambda data: _text_between_spans(data, removed))
    utf8_parts = let(
        encoded,
        lambda data: _text_between_spans(
            data, _align_to_utf8_boundaries(data, removed)
        ),
    )
    return docs_with_spans.withColumns(
        {
            "text": when(F.size(removed) > 0, array_join(utf8_parts, "")).otherwise(
                col("text")
            ),
            "n_bytes": octet_length(text_or_empty()).cast("bigint"),
            "n_removed": total_span_length(removed),
            "kept_bytes": array_join(raw_parts, "").cast("binary"),
        }
    )


def find_previous_factors(
    docs: DataFrame, min_bytes: int, max_anchor_bytes: int = MAX_ANCHOR_BYTES
) -> DataFrame:
    """Return (doc, start, size, source, source_start) rows linking substrings to an earlier occurrence.

    Every substring of length `min_bytes` that also occurs earlier is contained in one of these spans.
    """
    with scratch(docs.sparkSession) as materialize:
        chunks = find_candidate_chunks(
            docs, BYTES, min_bytes, F.sum("anchors") > 1, max_anchor_bytes, materialize
        )
        shard_factors = chunks.shards.mapInArrow(
            partial(_factorize_shards, min_bytes), _FACTORS_SCHEMA
        )

        # Identical chunks enter a suffix array only once, since the first is a previous factor of the others.
        sources = chunks.firsts.filter("copies > 1").select(
            *CHUNK_KEY, col("doc").alias("source"), col("start").alias("source_start")
        )
        chunk_factors = skew_join(chunks.places, sources, CHUNK_KEY).select(
            shard_factors.columns
        )
        window_factors = chunks.crowded_windows.select(
            "doc",
            col("start") + col("offset"),
            lit(min_bytes),
            "first.doc",
            "first.start",
        )
        is_duplicate = (col("doc") != col("source")) | (
            col("start") != col("source_start")
        )
        return store(
            shard_factors.union(
                chunk_factors.union(window_factors).filter(is_duplicate)
            )
        )


def _text_between_spans(data: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], lit(0).cast("bigint"))
    ends = array_append(spans["start"], length(data).cast("bigint"))
    return zip_with(
        starts,
        ends,
        lambda start, end: substr(data, start + 1, end - start).cast("string"),
    )


def _align_to_utf8_boundaries(data: Column, spans: Column) -> Column:
    """Expand byte spans outward to the nearest UTF-8 character boundaries."""

    def find_boundary(offset: Column, step: int) -> Column:
        def boundary_or_null(pos: Column) -> Column:
            return when(
                ~substr(data, pos + 1, lit(1)).between(lit(b"\x80"), lit(b"\xbf")), pos
            )

        # A UTF-8 character has at most three continuation bytes.
        return coalesce(
            *[boundary_or_null(offset + step * distance) for distance in range(4)],
            offset,
        )

    def expand_span(span: Column) -> Column:
        return struct(
            find_boundary(span["start"], -1).alias("start"),
            find_boundary(span["end"], 1).alias("end"),
        )

    return transform(spans, expand_span)


def _factorize_shards(
    min_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the longest previous factors in each shard.

    An anchor's chunks arrive in corpus order, so a smaller position in a shard is an earlier occurrence.
    """
    for shard in rebatch_by_key(batches, "anchor", _SHARD_BYTES):
        texts = shard["text"].to_pylist()
        offsets = sizes_to_offsets([len(text) + 1 for text in texts])
        symbols = (
            np.frombuffer(b" ".join([*texts, b""]), np.uint8).astype(np.uint32) + 1
        )
        symbols[offsets[1:] - 1] = 257
        window_counts = np.diff(offsets) - min_bytes
        starts = concat_ranges(offsets[:-1], window_counts)
        chunk_idx = np.repeat(np.arange(len(texts)), window_counts)

        order, lcp = sort_suffixes(symbols, starts, depth=max(map(len, texts)))
        size, source = longest_previous_factors(order, lcp, min_bytes)
        size = np.minimum(size, offsets[chunk_idx + 1] - 1 - starts)
        # A factor with the same end as the preceding one is contained in it, so drop it.
        matches = np.flatnonzero(size)
        matches = matches[run_start_mask(starts[matches] + size[matches])]
        doc_positions = (
            starts - offsets[chunk_idx] + shard["start"].to_numpy()[chunk_idx]
        )
        yield pa.record_batch(
            {
                "doc": shard["doc"].take(chunk_idx[matches]),
                "start": doc_positions[matches],
                "size": size[matches],
                "source": shard["doc"].take(chunk_idx[source[matches]]),
                "source_start": doc_positions[source[matches]],
            }
        )


def sort_suffixes(
    symbols: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, as indices into `starts`, and its longest common prefix (LCP) array.

    Symbols must be positive, and suffixes are compared on at least `depth` symbols. Each pass ranks
    longer prefixes by packing as many ranks from the previous pass as fit into a 64-bit key.
    """
    # The trailing 0 is a sentinel rank for all positions past the end.
    ranks = np.append(symbols, 0).astype(np.uint32)
    prefix_len = 1
    levels = []
    while prefix_len < depth:
        bits = int(ranks.max()).bit_length()
        levels.append((ranks, prefix_len, 64 // bits))
        keys = np.zeros(len(ranks), np.uint64)
        for shift in range(0, prefix_len * (64 // bits), prefix_len):
            keys <<= bits
            keys[: len(ranks[shift:])] |= ranks[shift:]
        order = np.argsort(keys)
        ranks = np.empty_like(ranks)
        prefix_len = prefix_len * (64 // bits)
        ranks[order] = np.cumsum(run_start_mask(keys[order]), dtype=np.uint32) - 1

    order = np.argsort(ranks[starts])
    prev_pos = starts[order[:-1]]
    curr_pos = starts[order[1:]]
    for ranks, prefix_len, ranks_per_key in reversed([*levels, (ranks, prefix_len, 2)]):
        matching = np.arange(len(curr_pos))
        for _ in range(ranks_per_key - 1):
            matching = matching[ranks[prev_pos[matching]] == ranks[curr_pos[matching]]]
            prev_pos[matching] += prefix_len
            curr_pos[matching] += prefix_len
    return order, np.append(0, curr_pos - starts[order[1:]])


def longest_previous_factors(
    order: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, ...]:
    """Return the length and position of each suffix's longest previous factor, in text order.

    Lengths below `min_length` are set to 0.
    """
    left_size, left = _find_previous_smaller(order, lcp, min_length)
    right_size, right = _find_previous_smaller(
        order[::-1], np.append(0, lcp[:0:-1]), min_length
    )
    size = np.maximum(left_size, right_size)
    return np.where(size >= min_length, size, 0), np.where(
        left_size >= right_size, left, right
    )


def _find_previous_smaller(
    order: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each suffix's previous smaller position by pointer jumping, tracking the minimum LCP."""
    nearest = np.arange(-1, len(order) - 1)
    min_lcp = lcp.copy()
    active = np.flatnonzero(min_lcp >= min_length)
    while len(active):
        active = active[order[nearest[active]] > order[active]]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[nearest[active]])
        nearest[active] = nearest[nearest[active]]
        active = active[min_lcp[active] >= min_length]
    size = np.empty_like(min_lcp)
    position = np.empty_like(order)
    size[order], position[order] = min_lcp, order[nearest]
    return size, position
