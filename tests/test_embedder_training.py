"""Numerical tests for the trained embedder, using synthetic texts."""

import numpy as np

from filingscope.learning.embedder import (
    FEATURES,
    CorpusEmbedder,
    _iter_incidence_blocks,
    _extract_features,
    _multiply_by_cooccurrence,
)

TEXTS = [
    "",
    *(" ".join(f"w{(7 * n + k) % 900}" for k in range(n % 40)) for n in range(200)),
    *["?"] * 130,
]


def test_incidence_blocks_contain_only_features_present_in_their_texts():
    text_ids, features = _extract_features(TEXTS)
    blocks = list(_iter_incidence_blocks(text_ids, features, len(TEXTS)))
    assert len(blocks) > 1 and all(block.any(axis=0).all() for _, block in blocks)
    actual = [
        block_features[row > 0].tolist()
        for block_features, block in blocks
        for row in block
    ]
    assert actual == [
        features[text_ids == text_id].tolist() for text_id in range(len(TEXTS))
    ]


def test_cooccurrence_product_matches_dense_multiplication(spark):
    text_ids, features = _extract_features(TEXTS)
    unique_features, column_indices = np.unique(features, return_inverse=True)
    incidence = np.zeros((len(TEXTS), len(unique_features)))
    matrix = np.random.default_rng(0).normal(size=(len(unique_features), 3))
    incidence[text_ids, column_indices] = 1
    chunks = spark.createDataFrame(
        [(unique_features[row > 0].tolist(),) for row in incidence],
        "features array<int>",
    ).coalesce(2)
    assert np.allclose(
        _multiply_by_cooccurrence(chunks, unique_features, matrix),
        incidence.T @ incidence @ matrix,
        rtol=1e-12,
        atol=1e-10,
    )


def test_embedding_is_independent_of_other_texts_in_batch():
    vectors = np.random.default_rng(0).normal(size=(FEATURES, 4)).astype(np.float32)
    embed = CorpusEmbedder(np.arange(FEATURES), vectors).open()
    assert np.allclose(
        embed(TEXTS), [embed([text])[0] for text in TEXTS], rtol=0, atol=1e-12
    )
