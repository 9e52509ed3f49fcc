"""Latent semantic analysis of short passages, using hashed TF-IDF features and a distributed randomized SVD.

A passage is two consecutive blocks of words, so adjacent passages overlap by half. The model is fitted
on the whole corpus but has a fixed size (features x dimensions). Only the model is broadcast or collected.
"""

import math
import string
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from tallyhouse.llm.arrays import (
    sizes_to_offsets,
    hash_words,
    concat_ranges,
    run_offsets,
    iter_text_slices,
)
from tallyhouse.llm.steps import Materializer, scratch

NUM_FEATURES = 2**15
BLOCK_WORDS = 16

# Each task emits a model-sized matrix, so it should process several times that much text.
_PASSAGES_PER_TASK = 500_000
_OVERSAMPLING = 8
_SUM_PARTS = 64
_CACHED_ROWS = 512
_FAN_IN = 8
_BLOCK_BYTES = 2 * BLOCK_WORDS
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


class Passages(NamedTuple):
    """Word features (one row per block), plus each passage's first block, text index and word offset.

    Features are deduplicated within a block so that a repeated word cannot dominate it. Unused slots
    are padded with the zero-weight feature NUM_FEATURES.
    """

    blocks: np.ndarray
    first_block: np.ndarray
    text: np.ndarray
    start: np.ndarray

    def features(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return one row of features per selected passage."""
        return np.hstack(
            [self.blocks[self.first_block[indices] + block] for block in (0, 1)]
        )

    def embed(
        self, space: np.ndarray, size: int = 512
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (first passage index, L2-normalized embeddings) in batches of `size` passages."""
        for offset in range(0, len(self.text), size):
            first_blocks = self.first_block[offset : offset + size]
            columns = self.blocks[first_blocks[0] : first_blocks[-1] + 2].T
            sums = space.take(columns[0], axis=0)
            for column in columns[1:]:
                sums += space.take(column, axis=0)
            vectors = (sums[:-1] + sums[1:])[first_blocks - first_blocks[0]]
            yield offset, vectors / np.sqrt(
                np.einsum("ij,ij->i", vectors, vectors) + 1e-30
            )[:, None]


def hash_normalized_words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes as a ragged array, after lowercasing and replacing ASCII punctuation with spaces."""
    lowercased = (text.decode(errors="replace").lower().encode() for text in texts)
    return hash_words([text.translate(_PUNCTUATION_TO_SPACE) for text in lowercased])


def split_passages(words: np.ndarray, offsets: np.ndarray) -> Passages:
    """Split texts into overlapping passages covering every word. Texts without words produce no passages."""
    return _pair_blocks(*_split_blocks(words, offsets))


class CorpusFeatures(NamedTuple):
    """Per-feature IDF values and one (blocks, weight) row per distinct text.

    Each passage has weight 1 / total passages. Tasks multiply in batches of about `fit_passages` passages.
    """

    idf: np.ndarray
    rows: DataFrame
    fit_passages: int


def featurize_corpus(
    texts: DataFrame, fit_passages: int, materialize: Materializer
) -> CorpusFeatures:
    """Compute passage features and IDF from a binary `text` column, materializing the features for fitting."""
    hashed = texts.select(xxhash64("text").alias("text_hash"), "text")
    packed = materialize(
        hashed.mapInArrow(_pack_texts, "text_hash bigint, blocks binary")
    )
    counts = np.empty(NUM_FEATURES + 1, np.int64)
    _sum_over_tasks(packed.select("blocks"), _passage_frequencies, into=counts)
    n_passages = max(float(counts[-1]), 1)
    idf = np.append(np.log((n_passages + 2) / (counts[:-1] + 1)), 0).astype(np.float32)
    rows = packed.distinct().select("blocks", lit(1 / n_passages).alias("weight"))
    return CorpusFeatures(
        idf,
        materialize(rows.repartition(math.ceil(n_passages / _PASSAGES_PER_TASK))),
        fit_passages,
    )


def fit_space(
    corpus: CorpusFeatures, queries: list[bytes], dimensions: int, iterations: int = 2
) -> np.ndarray:
    """Fit an embedding for each feature: its IDF times its row of V, divided by the singular values.

    The queries are included in the matrix with the same total weight as the corpus, so the space captures
    what distinguishes them rather than only what all texts share. Randomized subspace iteration (Halko,
    Martinsson and Tropp, 2011) only requires summing per-task matrix products.
    """
    spark = corpus.rows.sparkSession
    query_weight = lit(
        1 / max(len(split_passages(*hash_normalized_words(queries)).text), 1)
    )
    query_df = spark.createDataFrame(
        pa.table({"blocks": _pack_blocks(queries)})
    ).coalesce(1)
    training_df = corpus.rows.union(query_df.withColumn("weight", query_weight))
    basis = np.random.default_rng(0).standard_normal(
        (NUM_FEATURES + 1, dimensions + _OVERSAMPLING), np.float32
    )
    for _ in range(iterations):
        basis_broadcast = spark.sparkContext.broadcast(basis)
        product_fn = partial(
            _gram_product, corpus.idf, basis_broadcast, corpus.fit_passages
        )
        _sum_over_tasks(training_df, product_fn, into=basis.reshape(-1))
        basis_broadcast.destroy()
        inverse_eigenvalues = _orthonormalize(basis)
    basis *= np.sqrt(inverse_eigenvalues)
    return basis[:, :dimensions] * corpus.idf[:, None]


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    """Overwrite a tall matrix with its left singular vectors and return the inverse singular values.

    Results are ordered by descending singular value. Vectors and inverses beyond the rank are zero.
    """
    blocks = np.array_split(matrix, _SUM_PARTS)
    eigenvalues, eigenvectors = np.linalg.eigh(
        sum(block.T @ block.astype(np.float64) for block in blocks)
    )
    inverses = np.where(
        eigenvalues > eigenvalues[-1] * 1e-10,
        np.maximum(eigenvalues, 1e-300) ** -0.5,
        0,
    )
    for block in blocks:
        block[:] = block @ (eigenvectors * inverses)[:, ::-1]
    return inverses[::-1]


def _deduplicate_row_features(features: np.ndarray) -> np.ndarray:
    features = np.sort(features)
    features[:, 1:][features[:, 1:] == features[:, :-1]] = NUM_FEATURES
    return features


def _split_blocks(
    words: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature row per block of words, and the number of blocks in each text."""
    sizes = np.diff(offsets)
    n_blocks = np.where(sizes > 0, np.maximum(-(-sizes // BLOCK_WORDS), 2), 0)
    block_offsets = sizes_to_offsets(n_blocks)
    features = np.full(block_offsets[-1] * BLOCK_WORDS, NUM_FEATURES, np.int32)
    features[concat_ranges(block_offsets[:-1] * BLOCK_WORDS, sizes)] = (
        words & NUM_FEATURES - 1
    )
    return _deduplicate_row_features(features.reshape(-1, BLOCK_WORDS)), n_blocks


def _pair_blocks(blocks: np.ndarray, n_blocks: np.ndarray) -> Passages:
    n_passages = np.maximum(n_blocks - 1, 0)
    return Passages(
        blocks,
        concat_ranges(sizes_to_offsets(n_blocks)[:-1], n_passages),
        np.repeat(np.arange(len(n_blocks)), n_passages),
        concat_ranges(0, n_passages) * BLOCK_WORDS,
    )


def _pack_blocks(texts: Sequence[bytes]) -> pa.Array:
    """Serialize each text's feature blocks, using two bytes per feature."""
    blocks, n_blocks = _split_blocks(*hash_normalized_words(texts))
    data = blocks.astype("<u2").tobytes()
    offsets = sizes_to_offsets(n_blocks) * _BLOCK_BYTES
    return pa.array(
        [data[start:stop] for start, stop in pairwise(offsets.tolist())], pa.binary()
    )


def _unpack_passages(packed: list[bytes]) -> Passages:
    blocks = (
        np.frombuffer(b"".join(packed), "<u2").astype(np.int32).reshape(-1, BLOCK_WORDS)
    )
    return _pair_blocks(
        blocks, np.array([len(buffer) // _BLOCK_BYTES for buffer in packed])
    )


def _pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            yield pa.record_batch(
                {"text_hash": batch["text_hash"][rows], "blocks": _pack_blocks(texts)}
            )


def _passage_frequencies(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """For each slice, yield the number of passages containing each feature, with the passage count appended."""
    for _, packed in iter_text_slices(batch["blocks"]):
        features = _deduplicate_row_features(_unpack_passages(packed).features())
        yield np.append(
            np.bincount(features.ravel(), minlength=NUM_FEATURES)[:NUM_FEATURES],
            len(features),
        )


def _gram_product(
    idf: np.ndarray, basis: Broadcast, size: int, batch: pa.RecordBatch
) -> Iterator[np.ndarray]:
    """Yield A'WA times the basis, where A holds the passages' normalized TF-IDF rows and W their weights.

    Both products run over blocks, about `size` at a time, so overlapping passages reuse their shared block.
    """
    scaled_basis = basis.value * idf[:, None]
    product = np.zeros_like(scaled_basis)
    for rows, packed in iter_text_slices(batch["blocks"], size * _BLOCK_BYTES):
        passages = _unpack_passages(packed)
        squared_norms = _squared_norms(passages.features(), idf)
        # A text's last block starts no passage and has zero weight, so sums never cross text boundaries.
        weights = np.zeros(len(passages.blocks) + 1, np.float32)
        weights[passages.first_block] = (
            batch["weight"][rows].to_numpy()[passages.text] / squared_norms
        )
        vectors = _sum_rows(scaled_basis, passages.blocks)
        vectors[:-1] += vectors[1:]
        vectors *= weights[:, None]
        vectors[1:] += vectors[:-1]
        _add_by_feature(passages.blocks, vectors, into=product)
    product *= idf[:, None]
    yield product.ravel()


def _squared_norms(features: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each passage's TF-IDF row. A feature present in both blocks counts twice."""
    features = np.sort(features)
    squares = np.square(idf).take(features)
    return squares.sum(axis=1) + 2 * (
        squares[:, 1:] * (features[:, 1:] == features[:, :-1])
    ).sum(axis=1)


def _sum_rows(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sum the vectors selected by each row of `indices`, and append a zero vector to the result."""
    sums = np.zeros((len(indices) + 1, vectors.shape[1]), vectors.dtype)
    for offset in range(0, len(indices), _CACHED_ROWS):
        chunk = sums[:-1][offset : offset + _CACHED_ROWS]
        for column in indices[offset : offset + _CACHED_ROWS].T:
            chunk += vectors.take(column, axis=0)
    return sums


def _add_by_feature(blocks: np.ndarray, vectors: np.ndarray, into: np.ndarray) -> None:
    """Scatter-add each block's vector to its features' rows in `into`. `vectors` must end with a zero vector.

    Each feature's vectors are summed by tree reduction, in groups of _FAN_IN.
    """
    features = blocks.ravel().astype(np.uint16)
    order = np.argsort(features, kind="stable")[
        : np.count_nonzero(features < NUM_FEATURES)
    ]
    features = features[order]
    rows = order // BLOCK_WORDS
    while len(rows):
        offsets = run_offsets(features)
        sizes = np.diff(offsets)
        n_groups = -(-sizes // _FAN_IN)
        groups = np.full(n_groups.sum() * _FAN_IN, len(vectors) - 1)
        groups[concat_ranges(sizes_to_offsets(n_groups)[:-1] * _FAN_IN, sizes)] = rows
        vectors = _sum_rows(vectors, groups.reshape(-1, _FAN_IN))
        features = np.repeat(features[offsets[:-1]], n_groups)
        is_reduced = np.repeat(n_groups == 1, n_groups)
        into[features[is_reduced]] += vectors[:-1][is_reduced]
        features = features[~is_reduced]
        rows = np.flatnonzero(~is_reduced)


def _sum_over_tasks(
    df: DataFrame,
    map_fn: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    into: np.ndarray,
) -> None:
    """Sum vectors within each task, merge across tasks in chunks, and collect each chunk into `into`."""
    dtype = into.dtype

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(vector for batch in batches for vector in map_fn(batch))
        for chunk_id, values in enumerate(
            np.array_split(total, _SUM_PARTS) if np.ndim(total) else []
        ):
            yield pa.record_batch(
                {"part": [chunk_id], "values": [values.astype(dtype).tobytes()]}
            )

    def merge_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        partial_sums = (
            values for batch in batches for values in batch["values"].to_pylist()
        )
        total = sum(np.frombuffer(values, dtype) for values in partial_sums)
        yield pa.record_batch({"part": [key[0].as_py()], "values": [total.tobytes()]})

    schema = "part bigint, values binary"
    chunks = np.array_split(into, _SUM_PARTS)
    into[:] = 0
    with scratch(df.sparkSession) as materialize:
        sums = materialize(
            df.mapInArrow(sum_partition, schema)
            .groupBy("part")
            .applyInArrow(merge_sums, schema)
        )
        for chunk_id, values in sums.toLocalIterator():
            chunks[chunk_id][:] = np.frombuffer(values, dtype)
