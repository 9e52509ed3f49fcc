"""Connect similar documents within groups, preserving connectivity without materializing all pairs.

Each group is hash-partitioned into blocks of bounded size, and its representative (the member with the
highest `typicality`) is replicated to every block. A task compares only members that are not yet
connected and emits at most one edge per member. In a group of duplicates of any size, this connects
nearly all members to the representative in linear time. Only the remaining unmatched members need to be
compared across blocks.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tallyhouse.llm.arrays import run_start_mask, run_offsets, rebatch_by_key
from tallyhouse.llm.corpus import DOC_KEY_TYPE
from tallyhouse.llm.steps import Materializer
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import skew_join

# Builds a comparator for a batch. It takes a row index and candidate indices, and returns the matching candidates.
ComparatorFactory = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]

EDGES_PER_TASK = 500_000

_INITIAL_COMPARISONS = 8
_BATCH_BYTES = 2**19


def build_group_edges(
    members: DataFrame, comparer: ComparatorFactory, materialize: Materializer
) -> DataFrame:
    """Return (source, target) edges with the same connectivity as all matching pairs within each group.

    `members` must have an integer `group`, `doc`, `typicality`, `load` (the fraction of a block's
    capacity that the member uses) and any columns that `comparer` reads.
    """
    members = members.withColumn("load", least("load", lit(0.5)))
    representative = max_by(struct("*"), struct("typicality", "doc")).alias("typical")
    group_stats = members.groupBy("group").agg(
        ceil(F.sum("load")).alias("blocks"), representative
    )
    large_groups = materialize(group_stats.filter("blocks > 1"))
    with_block_counts = skew_join(
        members, large_groups.select("group", "blocks"), ["group"], "left"
    )
    replicas = large_groups.select(
        "typical.*", "blocks", _explode_buckets("blocks").alias("block")
    )
    block_members = with_block_counts.withColumns(
        {"block": _hash_bucket("blocks"), "guest": lit(False)}
    )
    blocks = block_members.unionByName(replicas.withColumn("guest", lit(True)))
    tile_columns = {
        "tile": xxhash64("group", "block"),
        "asks": lit(True),
        "answers": lit(True),
    }
    edges = materialize(_find_tile_edges(blocks.withColumns(tile_columns), comparer))

    unmatched_keys = edges.filter("stray").select("group", "doc")
    if not unmatched_keys.isEmpty():
        unmatched = materialize(
            skew_join(block_members, unmatched_keys, ["group", "doc"])
        )
        edges = edges.union(
            _find_tile_edges(
                _build_unmatched_tiles(unmatched, block_members, materialize), comparer
            )
        )
    return edges.filter("doc != root").select("doc", "root").toDF("source", "target")


def find_components(
    edges: DataFrame, materialize: Materializer, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (doc, component) for each linked document, labeling components by their minimum document key.

    Edges are partitioned by source to avoid skew, since a whole group of duplicates may share a target.
    Each task compresses its edges into star graphs, about `edges_per_task` at a time, and distributed
    star contraction merges the results.
    """
    schema = f"source {DOC_KEY_TYPE}, target {DOC_KEY_TYPE}"
    star_edges = edges.repartition("source").mapInArrow(
        partial(_compress_edges, edges_per_task), schema
    )
    return connected_components(materialize(star_edges)).toDF("doc", "component")


def _build_unmatched_tiles(
    unmatched: DataFrame, members: DataFrame, materialize: Materializer
) -> DataFrame:
    """Split each group's unmatched members into block-sized buckets and build a tile per (bucket, block) pair."""
    bucket_counts = materialize(
        unmatched.groupBy("group").agg(ceil(F.sum("load")).alias("parties"))
    )
    probes = skew_join(unmatched, bucket_counts, ["group"]).withColumns(
        {"party": _hash_bucket("parties"), "asks": lit(True)}
    )
    candidates = skew_join(members, bucket_counts, ["group"]).withColumn(
        "asks", lit(False)
    )
    replicated_probes = probes.withColumn("block", _explode_buckets("blocks"))
    tile_rows = replicated_probes.unionByName(
        candidates.withColumn("party", _explode_buckets("parties"))
    )
    return tile_rows.withColumns(
        {"tile": xxhash64("group", "block", "party"), "answers": ~col("asks")}
    )


def _hash_bucket(count_col: str) -> Column:
    return pmod(xxhash64("doc", lit(count_col)), col(count_col))


def _explode_buckets(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _find_tile_edges(tile_rows: DataFrame, comparer: ComparatorFactory) -> DataFrame:
    sort_keys = [desc(name) for name in ("guest", "asks", "typicality")]
    sorted_rows = tile_rows.repartition("tile").sortWithinPartitions(
        "tile", *sort_keys, "doc"
    )
    schema = f"group bigint, doc {DOC_KEY_TYPE}, root {DOC_KEY_TYPE}, stray boolean"
    return sorted_rows.mapInArrow(partial(_find_batch_edges, comparer), schema)


def _find_batch_edges(
    comparer: ComparatorFactory, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare each probe row (`asks`) with later, unconnected candidate rows (`answers`) in its tile."""
    for batch in rebatch_by_key(batches, "tile", _BATCH_BYTES):
        find_matches = comparer(batch)
        roots = np.arange(len(batch))
        is_replica, is_probe, is_candidate = (
            batch[name].to_numpy(False) for name in ("guest", "asks", "answers")
        )
        is_unmatched = np.zeros(len(batch), bool)
        for start, stop in pairwise(run_offsets(batch["tile"].to_numpy()).tolist()):
            tile_roots = roots[start:stop]
            for row in range(
                start, min(start + np.count_nonzero(is_probe[start:stop]), stop - 1)
            ):
                # One match often connects the row to most of the tile, so try a few candidates before the rest.
                for limit in (_INITIAL_COMPARISONS, None):
                    candidates = (
                        np.flatnonzero(
                            is_candidate[row:stop] & (roots[row:stop] != roots[row])
                        )
                        + row
                    )
                    if len(candidates) and len(
                        matches := find_matches(row, candidates[:limit])
                    ):
                        merge_mask = np.zeros(len(tile_roots), bool)
                        merge_mask[roots[matches] - start] = merge_mask[
                            roots[row] - start
                        ] = True
                        tile_roots[merge_mask[tile_roots - start]] = (
                            start + merge_mask.argmax()
                        )
                    if len(candidates) <= _INITIAL_COMPARISONS:
                        break
            is_unmatched[start:stop] = is_replica[start] & (tile_roots != start)
        columns = {
            "group": batch["group"],
            "doc": batch["doc"],
            "root": batch["doc"].take(roots),
            "stray": is_unmatched,
        }
        yield pa.record_batch(columns).filter(
            is_unmatched | (roots != np.arange(len(batch)))
        )


def _compress_edges(
    at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), at_once):
            buffer.append(batch[start : start + at_once])
            if sum(map(len, buffer)) >= at_once:
                yield _build_star_edges(buffer)
                buffer = []
    if buffer:
        yield _build_star_edges(buffer)


def _build_star_edges(edge_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Return an edge from each document to the minimum key in its local component, excluding self-loops."""
    endpoints = pa.concat_arrays(
        [batch[side] for side in ("source", "target") for batch in edge_batches]
    )
    ids = endpoints.field("id").to_numpy()
    hashes = endpoints.field("text_hash").to_numpy()
    order = np.lexsort((hashes, ids))
    is_new = run_start_mask(ids[order], hashes[order])
    vertex_ids = np.empty(len(endpoints), np.int64)
    vertex_ids[order] = np.cumsum(is_new) - 1
    docs, (sources, targets) = endpoints.take(order[is_new]), vertex_ids.reshape(2, -1)

    roots = np.arange(len(docs))
    while (roots[sources] != roots[targets]).any():
        endpoint_roots = roots[sources], roots[targets]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return pa.record_batch({"source": docs, "target": docs.take(roots)}).filter(
        roots != np.arange(len(docs))
    )
