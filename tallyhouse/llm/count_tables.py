"""Build and query corpus-wide counts of hashed keys, stored in shards of bounded size.

Keys are pre-aggregated and shuffled as sorted arrays, one per text slice and shard, so even the most
frequent word costs one entry per slice. A table is broadcast if its measured size is small enough.
Otherwise it stays distributed and the lookup keys are shuffled to its shards, with identical results.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, coalesce, length, lit, pmod, xxhash64

from tallyhouse.llm.arrays import run_offsets, iter_text_slices
from tallyhouse.llm.corpus import DOC_KEY_TYPE
from tallyhouse.llm.steps import scratch, store

_SLICE_BYTES = 2 * 2**20
_SHARD_TEXT_BYTES = 8 * 2**20
_MERGE_BYTES = 16 * 2**20

# Maps texts to a key matrix (one row per key type, one column per token) and the offsets of each text.
KeyExtractor = Callable[[Sequence[bytes]], tuple[np.ndarray, np.ndarray]]
# Looks up the counts of the given keys in a serialized shard.
ShardReader = Callable[[bytes, np.ndarray], np.ndarray]


class CountTable(NamedTuple):
    """A table of (shard, data) rows with its size statistics, key extractor and shard reader."""

    shards: DataFrame
    n_shards: int
    n_bytes: int
    n_keys: int
    total: int
    keys_of: KeyExtractor
    read: ShardReader


def total_text_bytes(texts: DataFrame) -> int:
    """Return the total text size, in bytes, of a (doc, text) DataFrame."""
    return texts.agg(F.sum(length("text"))).first()[0] or 0


def count_keys(
    texts: DataFrame,
    size: int,
    key_fn: KeyExtractor,
    serializer: Callable[[np.ndarray, np.ndarray], bytes],
    reader: ShardReader,
) -> CountTable:
    """Count keys in texts totaling `size` bytes; `serializer` encodes a shard's sorted keys and counts."""
    n_shards = size // _SHARD_TEXT_BYTES + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, text_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
                keys, counts = np.unique(key_fn(text_slice)[0], return_counts=True)
                yield _split_by_shard(
                    n_shards, keys=keys, counts=counts.astype(np.uint32)
                )

    def merge_counts(
        shard: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys = np.empty(0, np.uint64)
        counts = np.empty(0, np.int64)
        for batch in batches:
            for rows, key_buffers in iter_text_slices(batch["keys"], _MERGE_BYTES):
                keys = np.append(keys, _concat_buffers(key_buffers, np.uint64))
                counts = np.append(
                    counts,
                    _concat_buffers(batch["counts"][rows].to_pylist(), np.uint32),
                )
                order = np.argsort(keys)
                run_starts = run_offsets(keys[order])[:-1]
                keys = keys[order[run_starts]]
                counts = np.add.reduceat(counts[order], run_starts)
        data = serializer(keys, counts)
        stats = {"keys": len(keys), "total": counts.sum(), "bytes": len(data)}
        yield pa.RecordBatch.from_pylist(
            [{"shard": shard[0].as_py(), "data": data, **stats}]
        )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "shard bigint, keys binary, counts binary"
    )
    schema = "shard bigint, data binary, keys bigint, total bigint, bytes bigint"
    shards = store(partial_counts.groupBy("shard").applyInArrow(merge_counts, schema))
    stats = shards.agg(
        *[coalesce(F.sum(name), lit(0)) for name in ("bytes", "keys", "total")]
    ).first()
    return CountTable(shards.select("shard", "data"), n_shards, *stats, key_fn, reader)


def summarize_counts(
    texts: DataFrame,
    table: CountTable,
    summarize: Callable[[np.ndarray, np.ndarray], dict[str, np.ndarray]],
    schema: str,
    max_broadcast_bytes: int,
) -> DataFrame:
    """Look up key counts for (doc, text) rows; return `doc` and the columns of `summarize(counts, offsets)`."""
    key_fn = table.keys_of
    reader = table.read
    n_shards = table.n_shards

    def summarize_slice(
        doc_keys: pa.Array, text_slice: list[bytes], lookup: Callable
    ) -> pa.RecordBatch:
        keys, offsets = key_fn(text_slice)
        unique_keys, inverse = np.unique(keys, return_inverse=True)
        return pa.record_batch(
            {"doc": doc_keys, **summarize(lookup(unique_keys)[inverse], offsets)}
        )

    def summarize_partition(
        shards: Broadcast, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        def lookup(keys: np.ndarray) -> np.ndarray:
            slices = _shard_slices(keys, n_shards).items()
            return np.concatenate(
                [
                    _read_counts(reader, shards.value.get(shard), keys[span])
                    for shard, span in slices
                ]
            )

        for batch in batches:
            for rows, text_slice in iter_text_slices(batch["text"], _SLICE_BYTES):
                yield summarize_slice(batch["doc"][rows], text_slice, lookup)

    def summarize_block(block: pa.Table, shard_counts: pa.Table) -> pa.Table:
        counts = _concat_buffers(
            shard_counts.sort_by("shard")["counts"].to_pylist(), np.float64
        )
        summary = summarize_slice(
            block["doc"].combine_chunks(), block["text"].to_pylist(), lambda _: counts
        )
        return pa.Table.from_batches([summary])

    output_schema = f"doc {DOC_KEY_TYPE}, {schema}"
    if table.n_bytes <= max_broadcast_bytes:
        shards = texts.sparkSession.sparkContext.broadcast(
            dict(table.shards.toLocalIterator())
        )
        try:
            return store(
                texts.mapInArrow(partial(summarize_partition, shards), output_schema)
            )
        finally:
            shards.destroy()
    n_blocks = total_text_bytes(texts) // _SHARD_TEXT_BYTES + 1
    blocks = texts.dropDuplicates(["doc"]).withColumn(
        "block", pmod(xxhash64("doc"), lit(n_blocks))
    )
    with scratch(texts.sparkSession) as materialize:
        shard_counts = materialize(_lookup_shard_counts(blocks, table)).groupBy("block")
        return store(
            blocks.groupBy("block")
            .cogroup(shard_counts)
            .applyInArrow(summarize_block, output_schema)
        )


def _lookup_shard_counts(blocks: DataFrame, table: CountTable) -> DataFrame:
    """Return (block, shard, counts) rows for the distinct keys in each block of texts."""
    key_fn = table.keys_of
    reader = table.read
    n_shards = table.n_shards

    def build_requests(block: pa.Table) -> pa.Table:
        requests = _split_by_shard(
            n_shards, data=np.unique_counts(key_fn(block["text"].to_pylist())[0]).values
        )
        return pa.table(
            requests.append_column("block", pa.repeat(block["block"][0], len(requests)))
        )

    def process_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_cache = {}
        for batch in batches:
            results = []
            for shard, data, block in zip(*batch.to_pydict().values()):
                if block is None:
                    shard_cache = {shard: data}
                else:
                    counts = _read_counts(
                        reader, shard_cache.get(shard), np.frombuffer(data, np.uint64)
                    )
                    results.append(
                        {"block": block, "shard": shard, "counts": counts.tobytes()}
                    )
            if results:
                yield pa.RecordBatch.from_pylist(results)

    # A shard's data row has a null block, so it sorts before the lookup requests for that shard.
    requests = blocks.groupBy("block").applyInArrow(
        build_requests, "shard bigint, data binary, block bigint"
    )
    combined_df = requests.unionByName(table.shards, allowMissingColumns=True)
    sorted_df = combined_df.repartition("shard").sortWithinPartitions(
        "shard", asc_nulls_first("block")
    )
    return sorted_df.mapInArrow(
        process_requests, "block bigint, shard bigint, counts binary"
    )


def _concat_buffers(buffers: list[bytes], kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(buffers), kind)


def _read_counts(
    reader: ShardReader, data: bytes | None, keys: np.ndarray
) -> np.ndarray:
    return reader(data, keys).astype(np.float64) if data else np.zeros(len(keys))


def _shard_slices(keys: np.ndarray, n_shards: int) -> dict[int, slice]:
    """Map each shard id to its slice of the sorted keys. Shards are range-partitioned by key."""
    shard_ids = (keys >> 32) * n_shards >> 32
    return {
        int(shard_ids[start]): slice(start, stop)
        for start, stop in pairwise(run_offsets(shard_ids).tolist())
    }


def _split_by_shard(n_shards: int, **columns: np.ndarray) -> pa.RecordBatch:
    """Split the columns into one row of byte buffers per shard. The first column must hold the sorted keys."""
    slices = _shard_slices(next(iter(columns.values())), n_shards)
    packed = {
        name: [values[span].tobytes() for span in slices.values()]
        for name, values in columns.items()
    }
    return pa.record_batch({"shard": list(slices), **packed})
