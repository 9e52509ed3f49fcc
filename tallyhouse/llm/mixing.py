"""Mix sources to target weights by sampling whole documents with pivotal dependent rounding.

All documents in a source have the same expected number of copies, e.g. 1.4. Rounding each one
independently would let the source's total drift from its target. Instead, fractional allocations are
paired and mass (in words) is randomly transferred between them until one is integral, preserving their
sum and each one's expected value (Deville and Tille, 1998). Each block's remainder is passed up an
aggregation tree, so a source deviates from its target by less than one document.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import WORD_PATTERN, doc_key, text_or_empty, join_doc_results
from tallyhouse.llm.steps import scratch, store
from tallyhouse.operators.joins import skew_join

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 8192,
) -> DataFrame:
    """Add `size`, `source_size`, `target` and `copies` to `docs`, which must also have a `source` column.

    Sizes are word counts. A budget of `volume` times the total word count is allocated to sources by
    weight. Each source is capped at `max_copies` times its size, and the excess is redistributed.
    `weights` is either a mapping from source to weight (0 if missing) or a sequence that is cycled over
    the sources in code point order. Null is treated as a separate source and sorts last. Documents with
    no words get zero copies.

    Each tree node rounds about `fan_in` documents, regardless of source size. The result is
    deterministic for the same rows and seed, independent of row order and partitioning.
    """
    if (
        fan_in < 2
        or not weights
        or min(weights.values() if isinstance(weights, Mapping) else weights) < 0
    ):
        raise ValueError(
            "give at least one weight, none below 0, and a fan_in of 2 or more"
        )
    join_key = struct(doc_key(), "source")
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")
    doc_sizes = docs.select(
        join_key.alias("doc"), struct("source").alias("group"), word_count.alias("size")
    )
    with scratch(docs.sparkSession) as materialize:
        unique_docs = materialize(
            doc_sizes.groupBy("doc", "group", "size").agg(F.sum("size").alias("words"))
        )
        source_aggs = [
            F.sum("words").alias("source_size"),
            ceil(count("*") / fan_in).alias("nodes"),
        ]
        sources = materialize(
            _with_weights(unique_docs.groupBy("group").agg(*source_aggs), weights)
        )
        docs_with_targets = skew_join(
            unique_docs, _with_target_sizes(sources, volume, max_copies), ["group"]
        )

        sampling_rate = when(
            col("size") > 0, col("target") / col("source_size")
        ).otherwise(0.0)
        seeded_hash = xxhash64("doc", lit(seed))
        allocations = docs_with_targets.withColumns(
            {
                "whole": floor(sampling_rate),
                "mass": (sampling_rate - floor(sampling_rate)) * col("words"),
                "draw": seeded_hash,
                "node": pmod(seeded_hash, col("nodes")),
            }
        )
        rounded = _round_in_tree(
            allocations, sources.agg(F.max("nodes")).first()[0] or 1, fan_in
        )
    copies = (col("whole") + (col("mass") > 0).cast("bigint")).alias("copies")
    return join_doc_results(
        docs,
        rounded.select("doc", "size", "source_size", "target", copies),
        key=join_key,
    )


def mix_sources(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Repeat each row by its `copies` count from `plan_mix`, adding a zero-based `copy` index."""
    packed = docs.drop("copy").select(
        "doc_id", "text", "source", struct("*").alias("given")
    )
    sampled = plan_mix(packed, weights, **options).filter(col("copies") > 0)
    return sampled.select(
        "given.*", explode(sequence(lit(0), col("copies") - 1)).alias("copy")
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    spark = sources.sparkSession
    if isinstance(weights, Mapping):
        rows = [((source,), float(weight)) for source, weight in weights.items()]
        source_weights = spark.createDataFrame(
            rows, "group struct<source: string>, weight double"
        )
        return sources.join(source_weights, "group", "left").fillna({"weight": 0.0})

    # monotonically_increasing_id() stores the row offset in the lower 33 bits and the partition ID in the
    # upper bits, so per-partition row counts are enough to rank any number of sources.
    sorted_sources = sources.orderBy(col("group.source").asc_nulls_last())
    indexed_sources = store(
        sorted_sources.withColumn("serial", monotonically_increasing_id())
    )
    partition_id = shiftright("serial", 33).cast("int")
    row_counts = dict(indexed_sources.groupBy(partition_id).count().collect())
    partition_offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
        )
    )
    weight_index = (
        lit(partition_offsets)[partition_id] + col("serial") % 2**33
    ) % len(weights)
    return indexed_sources.withColumn(
        "weight", lit([float(weight) for weight in weights])[weight_index.cast("int")]
    )


def _with_target_sizes(sources: DataFrame, volume: float, max_copies: int) -> DataFrame:
    """Compute each source's target word count by water-filling.

    Increases the words per unit of weight until the uncapped sources absorb the remaining budget.
    """
    capacity = max_copies * col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= capacity
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, capacity)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_words_per_weight = (
            (volume * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            target = least(col("weight") * words_per_weight, capacity.cast("double"))
            return sources.select(
                "group", "source_size", "nodes", target.alias("target")
            )
        words_per_weight = next_words_per_weight


def _round_in_tree(allocations: DataFrame, num_nodes: int, fan_in: int) -> DataFrame:
    """Round each row's `mass` to 0 or `words`. Each node passes at most one fractional row to its parent."""
    rounded = store(
        allocations.groupBy("group", "node").applyInArrow(
            _round_node, allocations.schema
        )
    )
    if num_nodes == 1:
        return rounded
    is_fractional = (col("mass") > 0) & (col("mass") < col("words"))
    parent_columns = {
        "node": floor(col("node") / fan_in),
        "nodes": ceil(col("nodes") / fan_in),
    }
    rounded_remainders = _round_in_tree(
        rounded.filter(is_fractional).withColumns(parent_columns),
        -(-num_nodes // fan_in),
        fan_in,
    )
    return rounded.filter(~is_fractional).unionByName(rounded_remainders)


def _round_node(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("draw")
    num_nodes = rows["nodes"][0].as_py()
    rng = np.random.default_rng([rows["draw"][0].as_py() % 2**64, num_nodes])
    mass = pivotal_round(
        rows["mass"].to_numpy(), rows["words"].to_numpy(), rng, finish=num_nodes == 1
    )
    mass_index = rows.schema.get_field_index("mass")
    return rows.set_column(mass_index, rows.field(mass_index), pa.array(mass))


def pivotal_round(
    mass: np.ndarray, capacity: np.ndarray, rng: np.random.Generator, finish: bool
) -> np.ndarray:
    """Transfer mass within pairs until at most one item is strictly between 0 and its capacity.

    If `finish` is true, randomly round that remaining item as well.
    """
    mass = mass.copy()
    while len(fractional := np.flatnonzero((mass > 0) & (mass < capacity))) > 1:
        left, right = fractional[:-1:2], fractional[1::2]
        total = mass[left] + mass[right]
        max_left = np.minimum(capacity[left], total)
        max_right = np.minimum(capacity[right], total)
        min_left = total - max_right
        increase_left = (
            rng.random(len(left)) * (max_left - min_left) < mass[left] - min_left
        )
        mass[left] = np.where(increase_left, max_left, min_left)
        mass[right] = np.where(increase_left, total - max_left, max_right)
    if finish:
        mass[fractional] = capacity[fractional] * (
            rng.random() * capacity[fractional] < mass[fractional]
        )
    return mass
