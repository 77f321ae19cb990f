"""An embedding model trained on the corpus with latent semantic analysis (Deerwester et al., 1990).

Tokens are hashed into a fixed-size feature space. The principal components of the chunk-feature matrix are computed
by subspace iteration (Halko et al., 2011), with one pass over all chunks per iteration.
"""

import hashlib
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from filingscope.functions.matrices import normalize_rows
from filingscope.inputs import Inputs
from filingscope.models.embedders import EmbedCall, encode_tokens
from filingscope.operators.chunking import explode_chunks, with_chunks
from filingscope.operators.moments import principal_axes, sum_over_batches
from filingscope.plans.indexing import embed_corpus_and_queries
from filingscope.sources.files import (
    materialize,
    output_folder,
    read_json,
    report_folder,
    write_json,
)

_GRID = (256, 256)
FEATURES = _GRID[0] * _GRID[1]
_OVERSAMPLING_DIMENSIONS = 16
_POWER_ITERATIONS = 3
_TEXTS_PER_BLOCK = 64
_DECODE_BATCH_SIZE = 256


def _extract_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash the tokens and return the distinct (text index, feature index) pairs as two arrays, sorted by text."""
    tokens, text_indices, token_indices = encode_tokens(texts)
    features = np.array(
        [zlib.crc32(token.encode()) % FEATURES if token else -1 for token in tokens]
    )[token_indices]
    pairs = np.sort(
        (text_indices.astype(np.int64) * FEATURES + features)[features >= 0]
    )
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], FEATURES)


def _iter_incidence_blocks(
    text_indices: np.ndarray, features: np.ndarray, num_texts: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split ``_extract_features`` output into blocks, yielding the active features and a binary text-by-feature matrix.

    A small block of texts has few active features, so dense multiplication is much faster than summing its nonzeros.
    """
    feature_to_column = np.empty(FEATURES, np.intp)
    for start in range(0, num_texts, _TEXTS_PER_BLOCK):
        stop = min(start + _TEXTS_PER_BLOCK, num_texts)
        pair_slice = slice(
            *np.searchsorted(text_indices, np.array([start, stop], text_indices.dtype))
        )
        is_active = np.zeros(FEATURES, bool)
        is_active[features[pair_slice]] = True
        active_features = np.flatnonzero(is_active)
        feature_to_column[active_features] = np.arange(len(active_features))
        block = np.zeros((stop - start, len(active_features)))
        block[
            text_indices[pair_slice] - start, feature_to_column[features[pair_slice]]
        ] = 1
        yield active_features, block


@dataclass(frozen=True)
class CorpusEmbedder:
    """Embeds a text as the L2-normalized sum of its feature vectors. Implements the embedder interface."""

    features: np.ndarray
    vectors: np.ndarray

    @property
    def name(self) -> str:
        return f"corpus-{hashlib.sha256(self.features.tobytes() + self.vectors.tobytes()).hexdigest()[:16]}"

    def open(self) -> EmbedCall:
        embedding_table = np.zeros((FEATURES, self.vectors.shape[1]), np.float32)
        embedding_table[self.features] = self.vectors

        def embed(texts: list[str]) -> np.ndarray:
            sums = [
                block @ embedding_table[active_features].astype(np.float64)
                for active_features, block in _iter_incidence_blocks(
                    *_extract_features(texts), len(texts)
                )
            ]
            return normalize_rows(np.concatenate(sums or [embedding_table[:0]]))

        return embed

    def save(self, spark: SparkSession, path: str) -> None:
        write_json(
            spark,
            path,
            {"features": self.features.tolist(), "axes": self.vectors.T.tolist()},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CorpusEmbedder":
        model_data = read_json(spark, path)
        return cls(
            np.array(model_data["features"], np.int64),
            np.array(model_data["axes"], np.float32).T,
        )


def _list_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _DECODE_BATCH_SIZE):
            texts = batch["text"].slice(start, _DECODE_BATCH_SIZE).to_pylist()
            text_indices, features = _extract_features(texts)
            offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
            yield pa.record_batch(
                {
                    "features": pa.ListArray.from_arrays(
                        offsets, features.astype(np.int32)
                    )
                }
            )


def _multiply_by_cooccurrence(
    chunks: DataFrame, observed_features: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Multiply the chunk-level co-occurrence matrix of ``observed_features`` by ``matrix`` without materializing it."""
    broadcast_matrix = chunks.sparkSession.sparkContext.broadcast(
        np.ascontiguousarray(matrix)
    )
    feature_to_row = np.searchsorted(observed_features, np.arange(FEATURES))

    def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
        feature_lists = batch["features"]
        text_indices = feature_lists.value_parent_indices().to_numpy()
        row_indices = feature_to_row[feature_lists.flatten().to_numpy()]
        product = np.zeros(broadcast_matrix.value.shape)
        for active_rows, block in _iter_incidence_blocks(
            text_indices, row_indices, len(batch)
        ):
            product[active_rows] += block.T @ (
                block @ broadcast_matrix.value[active_rows]
            )
        return product

    return sum_over_batches(chunks, multiply_batch, matrix.shape)


def train_embedder(
    filings: DataFrame, dimensions: int = 64, seed: int = 0
) -> CorpusEmbedder:
    """Learn an IDF-weighted vector for every feature that occurs in at least one chunk."""
    texts = explode_chunks(with_chunks(filings), "text").select("text")
    chunks = materialize(texts.mapInArrow(_list_features, "features array<int>"))

    def count_features(batch: pa.RecordBatch) -> np.ndarray:
        return np.bincount(
            batch["features"].flatten().to_numpy(), minlength=FEATURES
        ).reshape(_GRID)

    num_chunks = chunks.count()
    doc_freq = sum_over_batches(chunks, count_features, _GRID).ravel()
    observed_features = np.flatnonzero(doc_freq)
    if not len(observed_features):
        return CorpusEmbedder(observed_features, np.zeros((0, dimensions), np.float32))
    doc_freq = doc_freq[observed_features, None]
    idf = np.log((2 + num_chunks) / (1 + doc_freq))
    sketch = np.random.default_rng(seed).normal(
        size=(len(observed_features), dimensions + _OVERSAMPLING_DIMENSIONS)
    )
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(sketch)[0]
        weighted_basis = idf * basis
        sketch = idf * (
            _multiply_by_cooccurrence(chunks, observed_features, weighted_basis)
            - doc_freq @ (doc_freq.T @ weighted_basis) / num_chunks
        )
    components = basis @ principal_axes(basis.T @ sketch, dimensions)
    return CorpusEmbedder(
        observed_features,
        np.pad(
            idf * components, [(0, 0), (0, dimensions - components.shape[1])]
        ).astype(np.float32),
    )


def trained_embedder(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dimensions: int = 64,
    seed: int = 0,
) -> DataFrame:
    """Train an embedder on the filing chunks, save it, and use it to embed all chunks and queries."""
    inputs = Inputs(spark, data_dir)
    folder = output_folder(spark, out_dir)
    embedder = train_embedder(inputs.corpus, dimensions, seed)
    embedder.save(spark, f"{report_folder(folder, 'embedder')}/model.json")
    return embed_corpus_and_queries(inputs, folder, embedder)
