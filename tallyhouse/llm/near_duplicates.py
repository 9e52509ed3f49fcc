"""Near-duplicate detection using MinHash LSH, odd sketch filtering and exact Jaccard verification.

Each MinHash sample of a document flips one bit in a small bitmap. Samples shared by two documents
cancel in the XOR of their bitmaps, so its popcount reflects only the symmetric difference, which makes
the estimate precise at high similarities (Mitzenmacher, Pagh and Pham, 2014). LSH candidates are
filtered on these 64-byte sketches. Text is fetched only for the candidate groups that pass, once per
document.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    first,
    greatest,
    length,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tallyhouse.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    rolling_hashes,
    hash_words,
    splitmix64,
    iter_text_slices,
)
from tallyhouse.llm.corpus import (
    DOC_KEY_TYPE,
    doc_key,
    doc_id_from_key,
    keyed_texts,
    join_doc_results,
    join_texts,
)
from tallyhouse.llm.linking import EDGES_PER_TASK, find_components, build_group_edges
from tallyhouse.llm.steps import Materializer, scratch, store
from tallyhouse.operators.joins import skew_join

_SIGNATURES_SCHEMA = f"doc {DOC_KEY_TYPE}, n_shingles long, fingerprint binary, sketch array<long>, bands array<long>"


class SimilarityConfig(NamedTuple):
    """Similarity threshold and tuning parameters for near-duplicate detection.

    A pair exactly at the threshold shares no LSH band with probability at most `miss_rate`, and fails
    the sketch filter only if the estimate is off by `deviations` standard deviations. The last three
    fields limit the work per task and do not affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    samples: int = 288
    sketch_words: int = 8
    miss_rate: float = 1e-6
    deviations: float = 5.5
    block_members: int = 2048
    block_bytes: int = 4 * 2**20
    links_per_task: int = EDGES_PER_TASK

    def banding(self) -> tuple[int, int]:
        """Return (number of bands, samples per band) for the largest band size that satisfies `miss_rate`."""
        for band_size in range(self.samples, 0, -1):
            if (1 - self.threshold**band_size) ** (
                self.samples // band_size
            ) <= self.miss_rate:
                return self.samples // band_size, band_size
        raise ValueError(
            f"{self.samples} samples are too few for a threshold of {self.threshold}"
        )

    def estimate(self, odd_bits: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from `odd_bits`, the Hamming distance between two sketches."""
        num_bits = 64 * self.sketch_words
        with np.errstate(divide="ignore"):
            symmetric_diff = (
                -num_bits / 2 * np.log(np.maximum(1 - 2 * odd_bits / num_bits, 0))
            )
        return np.maximum(1 - symmetric_diff / (2 * self.samples), 0)

    def max_odd_bits(self) -> int:
        """Return the largest sketch Hamming distance at which a pair may still meet the threshold."""
        num_bits = 64 * self.sketch_words
        load = 8 * self.samples * (1 - self.threshold) / num_bits
        sketch_variance = (
            num_bits / 4 * (math.exp(load) - 1 - load) / (2 * self.samples) ** 2
        )
        sampling_variance = self.threshold * (1 - self.threshold) / self.samples
        min_estimate = self.threshold - self.deviations * math.sqrt(
            sketch_variance + sampling_variance
        )
        return (
            int(
                np.count_nonzero(self.estimate(np.arange(num_bits + 1)) >= min_estimate)
            )
            - 1
        )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add `n_shingles`, `component_id` (the minimum ID in the connected component) and `kept` columns.

    Each text is split on ASCII whitespace, lowercased (A-Z only) and represented as a set of word
    shingles. A text shorter than the shingle size yields a single shingle. Null texts and texts with no
    words never match. Two documents are connected if their Jaccard similarity is at least the threshold.
    `kept` marks the document with the minimum ID in each component, breaking ties between texts that
    share that ID deterministically.
    """
    result_columns = {
        "n_shingles": col("n_shingles"),
        "component_id": doc_id_from_key("component"),
        "kept": col("doc") == col("component"),
    }
    return join_doc_results(docs, _assign_components(docs, similarity), result_columns)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the original rows that `find_near_duplicates` marks as kept, deduplicated by document key."""
    kept_keys = (
        _assign_components(docs, similarity).filter("doc = component").select("doc")
    )
    unique_docs = docs.select(doc_key(), struct("*").alias("row")).dropDuplicates(
        ["doc"]
    )
    return unique_docs.join(kept_keys, "doc").select("row.*")


def _assign_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return (doc, n_shingles, component) for every document.

    Identical shingle sets are deduplicated before the search, keeping the minimum document key.
    """
    if similarity.shingle_words < 1 or not 0 < similarity.threshold <= 1:
        raise ValueError(
            "shingles need a word or more, and the threshold lies above 0 and up to 1"
        )
    compute_signatures = partial(_compute_signatures, similarity, similarity.banding())
    with scratch(docs.sparkSession) as materialize:
        signatures = materialize(
            keyed_texts(docs).mapInArrow(compute_signatures, _SIGNATURES_SCHEMA)
        )
        dedup_aggs = [
            F.min("doc").alias("doc"),
            *(first(name).alias(name) for name in ("sketch", "bands")),
        ]
        unique_sets = materialize(
            signatures.filter("n_shingles > 0").groupBy("fingerprint").agg(*dedup_aggs)
        )
        components = _verify_candidate_groups(
            _find_candidate_groups(unique_sets, similarity, materialize),
            docs,
            similarity,
            materialize,
        )
        set_components = skew_join(
            unique_sets.select("fingerprint", "doc"), components, ["doc"], "left"
        ).select("fingerprint", coalesce("component", "doc").alias("component"))
        doc_fingerprints = signatures.select(
            "doc", "n_shingles", "fingerprint"
        ).distinct()
        doc_components = skew_join(
            doc_fingerprints, set_components, ["fingerprint"], "left"
        )
        return store(
            doc_components.select(
                "doc", "n_shingles", coalesce("component", "doc").alias("component")
            )
        )


def _find_candidate_groups(
    signatures: DataFrame, similarity: SimilarityConfig, materialize: Materializer
) -> DataFrame:
    """Return candidates that share an LSH band and pass the sketch filter, with their component as `group`."""
    doc_bands = signatures.select("doc", explode("bands").alias("band"))
    shared_bands = doc_bands.groupBy("band").count().filter("count > 1")
    # Documents in larger LSH buckets are more central to their candidate group.
    doc_buckets = (
        skew_join(doc_bands, shared_bands.hint("shuffle_hash"), ["band"])
        .groupBy("doc")
        .agg(collect_list("band").alias("buckets"), F.sum("count").alias("typicality"))
    )
    candidates = materialize(
        doc_buckets.join(signatures.select("doc", "sketch"), "doc")
    )
    members = candidates.withColumn("group", explode("buckets")).drop("buckets")
    members_with_load = members.withColumn("load", lit(1 / similarity.block_members))
    edges = build_group_edges(
        members_with_load,
        partial(_make_sketch_comparator, similarity.max_odd_bits()),
        materialize,
    )
    components = find_components(edges, materialize, similarity.links_per_task)
    doc_groups = components.select("doc", xxhash64("component").alias("group"))
    return doc_groups.join(candidates.drop("buckets"), "doc")


def _verify_candidate_groups(
    candidates: DataFrame,
    docs: DataFrame,
    similarity: SimilarityConfig,
    materialize: Materializer,
) -> DataFrame:
    load = greatest(
        length("text") / similarity.block_bytes, lit(1 / similarity.block_members)
    )
    members = materialize(join_texts(candidates, docs).withColumn("load", load))
    edges = build_group_edges(
        members, partial(_make_set_comparator, similarity), materialize
    )
    return find_components(edges, materialize, similarity.links_per_task)


def shingle_sets(texts: Sequence[bytes], shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    word_hashes, offsets = hash_words([text.lower() for text in texts])
    shingles = rolling_hashes(word_hashes, shingle_words)
    hash_sets = []
    for start, stop in pairwise(offsets.tolist()):
        if stop - start < shingle_words:
            hash_sets.append(rolling_hashes(word_hashes[start:stop], stop - start))
        else:
            sorted_hashes = np.sort(shingles[start : stop - shingle_words + 1])
            hash_sets.append(sorted_hashes[run_start_mask(sorted_hashes)])
    return hash_sets


def minhash_signatures(hash_sets: Sequence[np.ndarray], num_samples: int) -> np.ndarray:
    """Return one MinHash signature row per set. Each sample hashes a permutation's ID and its minimum value."""
    padded_sets = [
        shingles if len(shingles) else np.zeros(1, np.uint64) for shingles in hash_sets
    ]
    values = splitmix64(np.concatenate(padded_sets)).astype(np.uint32) | 1
    starts = sizes_to_offsets([len(shingles) for shingles in padded_sets])[:-1]
    sample_ids = np.arange(1, num_samples + 1)
    multipliers = splitmix64(sample_ids).astype(np.uint32) | 1
    min_hashes = [
        np.minimum.reduceat(values * multiplier, starts) for multiplier in multipliers
    ]
    return splitmix64(np.column_stack(min_hashes) | sample_ids << 32)


def odd_sketches(
    hash_sets: Sequence[np.ndarray] | np.ndarray, sketch_words: int
) -> np.ndarray:
    """Build an odd sketch for each set: a parity bitmap of 64-bit words in which each hash flips one bit."""
    hashes = np.concatenate(hash_sets)
    sketches = np.zeros(len(hash_sets) * sketch_words, np.uint64)
    row_starts = np.repeat(
        sketch_words * np.arange(len(hash_sets)),
        [len(hash_set) for hash_set in hash_sets],
    )
    np.bitwise_xor.at(
        sketches,
        row_starts + ((hashes >> 6) % sketch_words).view(np.int64),
        1 << (hashes & 63),
    )
    return sketches.reshape(-1, sketch_words)


def _hamming_distances(
    sketches: np.ndarray, row: int, candidates: np.ndarray
) -> np.ndarray:
    return np.bitwise_count(sketches.take(candidates, axis=0) ^ sketches[row]).sum(
        axis=1, dtype=np.int64
    )


def _compute_signatures(
    similarity: SimilarityConfig,
    banding: tuple[int, int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, texts in iter_text_slices(batch["text"]):
            hash_sets = shingle_sets(texts, similarity.shingle_words)
            signatures = minhash_signatures(hash_sets, similarity.samples)
            bands = (
                signatures[:, : math.prod(banding)].reshape(-1, *banding).sum(axis=2)
            )
            yield pa.record_batch(
                {
                    "doc": batch["doc"][row_slice],
                    "n_shingles": [len(shingles) for shingles in hash_sets],
                    "fingerprint": [
                        xxh3_128_digest(shingles) for shingles in hash_sets
                    ],
                    "sketch": list(
                        odd_sketches(signatures, similarity.sketch_words).view(np.int64)
                    ),
                    "bands": list(bands.view(np.int64)),
                }
            )


def _make_sketch_comparator(
    max_odd_bits: int, rows: pa.RecordBatch
) -> Callable[[int, np.ndarray], np.ndarray]:
    sketches = (
        rows["sketch"].flatten().to_numpy().view(np.uint64).reshape(len(rows), -1)
    )

    def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
        return candidates[_hamming_distances(sketches, row, candidates) <= max_odd_bits]

    return find_matches


def _make_set_comparator(
    similarity: SimilarityConfig, rows: pa.RecordBatch
) -> Callable[[int, np.ndarray], np.ndarray]:
    filter_by_sketch = _make_sketch_comparator(similarity.max_odd_bits(), rows)
    numerator, denominator = (
        Fraction(similarity.threshold).limit_denominator(10**6).as_integer_ratio()
    )
    hash_sets = shingle_sets(rows["text"].to_pylist(), similarity.shingle_words)
    sizes = np.array([len(shingles) for shingles in hash_sets])
    unique_hashes, shingle_ids = np.unique(
        np.concatenate(hash_sets), return_inverse=True
    )
    id_sets = np.split(shingle_ids, sizes_to_offsets(sizes)[1:-1])
    in_row = np.zeros(len(unique_hashes), bool)
    # Odd sketches of the full sets give a lower bound on the symmetric difference, so they reject most
    # pairs just below the threshold with no false negatives.
    full_set_sketches = odd_sketches(hash_sets, int(sizes.mean()) // 16 + 1)

    def find_matches(row: int, candidates: np.ndarray) -> np.ndarray:
        candidates = filter_by_sketch(row, candidates)
        max_distances = (
            (denominator - numerator)
            * (sizes[row] + sizes[candidates])
            // (denominator + numerator)
        )
        candidates = candidates[
            _hamming_distances(full_set_sketches, row, candidates) <= max_distances
        ]
        in_row[id_sets[row]] = True
        overlaps = np.array(
            [
                np.count_nonzero(in_row[id_sets[candidate]])
                for candidate in candidates.tolist()
            ],
            np.int64,
        )
        in_row[id_sets[row]] = False
        return candidates[
            denominator * overlaps
            >= numerator * (sizes[row] + sizes[candidates] - overlaps)
        ]

    return find_matches
