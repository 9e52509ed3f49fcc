"""Vectorized executor-side helpers for batches of text: slicing, tokenization and n-gram hashing.

A ragged array is a flat array plus `offsets`: the items of text i are `flat[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**19
HASH_MULTIPLIER = 0x9E3779B97F4A7C15

_LOW_BYTE_MASKS = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment sizes to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of consecutive equal rows."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield (row slice, texts) chunks of about `target_bytes` from a binary column, never splitting a text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    for start, stop in pairwise(run_offsets(end_offsets // target_bytes).tolist()):
        yield slice(start, stop), texts[start:stop].to_pylist()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by an integer key to about `target_bytes`, keeping each key in one batch."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        key_starts = run_offsets(rows[key].to_numpy())[:-1]
        splits = key_starts[
            run_start_mask(
                key_starts // max(target_bytes * len(rows) // rows.nbytes, 1)
            )
        ].tolist()
        yield from (rows[start:stop] for start, stop in pairwise(splits))
        pending = [rows[splits[-1] :]]
    yield from pending


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective avalanche mix of 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= factor
    values ^= values >> 31
    return values


def hash_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return 64-bit word hashes as a ragged array (hashes, offsets)."""
    data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    sizes = boundaries[1::2] - boundaries[::2]

    # Read each word in 8-byte blocks; most words fit in a single block.
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = splitmix64(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    ) + sizes.view(np.uint64)
    long_word_idx = np.flatnonzero(sizes > 8)
    n_extra_blocks = (sizes[long_word_idx] - 1) >> 3
    word_idx = np.repeat(long_word_idx, n_extra_blocks)
    offsets = 8 * concat_ranges(1, n_extra_blocks)
    extra_blocks = (
        blocks[starts[word_idx] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - offsets, 8)]
    )
    np.add.at(hashes, word_idx, splitmix64(extra_blocks + splitmix64(offsets)))
    return splitmix64(hashes), np.searchsorted(
        starts, sizes_to_offsets([len(text) + 1 for text in texts])
    )


def rolling_hashes(symbols: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of 64-bit symbols in O(log window_size) passes."""
    if window_size <= 1:
        return symbols
    half_size = window_size // 2
    half_hashes = rolling_hashes(symbols, half_size)
    hashes = half_hashes[:-half_size] * pow(HASH_MULTIPLIER, half_size, 2**64)
    hashes += half_hashes[half_size:]
    return (
        hashes[:-1] * HASH_MULTIPLIER + symbols[window_size - 1 :]
        if window_size % 2
        else hashes
    )
