"""Test hard-negative mining against brute-force inner products. All vectors are synthetic."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from filingscope.llm import negatives
from filingscope.llm.bit_planes import (
    SubsetSums,
    bits_needed,
    pack_planes,
    unpack_planes,
)
from filingscope.llm.negatives import MiningConfig, mine_hard_negatives
from filingscope.llm.recipe import mine_training_triples
from filingscope.llm.tables import SCHEMAS, read_table
from tests.helpers import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    get_executed_plan,
    make_df,
    session_settings,
    to_sorted_tuples,
)
from tests.llm.corpora import run_sql_definition, add_conflicting_columns, write_corpus

EMBEDDINGS_SCHEMA = SCHEMAS["embeddings"]


def mine_reference_negatives(rows: list[tuple], anchor_stride: int) -> list[tuple]:
    points = {
        vec_id: (label, [math.floor(256 * x) for x in vector])
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    triples = []
    for anchor, (label, anchor_vector) in (
        (vec_id, point)
        for vec_id, point in points.items()
        if vec_id % anchor_stride == 0
    ):
        scores = {
            candidate: sum(a * b for a, b in zip(anchor_vector, vector))
            for candidate, (_, vector) in points.items()
        }
        ranked = sorted(
            points.keys() - {anchor},
            key=lambda candidate: (-scores[candidate], candidate),
        )
        for positive in [
            candidate for candidate in ranked if points[candidate][0] == label
        ][:5]:
            in_band = [
                candidate
                for candidate in ranked
                if 50 * scores[positive]
                <= 100 * scores[candidate]
                <= 95 * scores[positive]
            ]
            for rank, negative in enumerate(
                [candidate for candidate in in_band if points[candidate][0] != label][
                    :3
                ],
                1,
            ):
                triples.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return triples


@pytest.mark.parametrize("largest", [0, 1, 128, 4096, 2**28])
@pytest.mark.parametrize("dimensions", [1, 8, 21, 64])
def test_lookup_table_scores_equal_inner_products(largest, dimensions):
    vectors = np.random.default_rng(0).integers(-largest, largest + 1, (40, dimensions))
    vectors[0], vectors[1] = largest, -largest
    planes = pack_planes(vectors, bits_needed(vectors).max())
    padded = unpack_planes(planes)
    assert (padded[:, :dimensions] == vectors).all() and not padded[
        :, dimensions:
    ].any()
    assert (SubsetSums(padded[:7]).scores(planes) == vectors @ vectors[:7].T).all()


def test_lookup_table_contains_all_subset_sums_of_eight_dimensions():
    anchor = np.arange(-5, 11)
    expected = [
        [
            sum(anchor[offset + bit] for bit in range(8) if mask >> bit & 1)
            for mask in range(256)
        ]
        for offset in (0, 8)
    ]
    assert SubsetSums(anchor[None]).tables[:, :, 0].tolist() == expected
    assert bits_needed(np.array([[0], [-1], [1], [-128], [127], [128]])).tolist() == [
        1,
        1,
        2,
        8,
        8,
        9,
    ]


def test_scores_exceeding_64_bits_raise_overflow_error():
    vectors = np.full((1, 8), 2**31)
    with pytest.raises(OverflowError):
        SubsetSums(vectors).scores(pack_planes(vectors, 33))


@pytest.mark.parametrize(
    "mining",
    [MiningConfig(), MiningConfig(anchors_per_block=40, candidates_per_block=90)],
)
def test_mining_matches_brute_force_with_edge_cases_ties_and_label_skew(
    spark, monkeypatch, mining
):
    monkeypatch.setattr(negatives, "_CANDIDATES_AT_ONCE", 32)
    rng = random.Random(0)

    def generate_vector() -> list | None:
        valid = [rng.randint(-300, 400) / 512 for _ in range(11)]
        invalid = rng.choice(
            [None, [None, *valid[1:]], [math.nan] * 11, [*valid[1:], -math.inf]]
        )
        edge_case = rng.choice(
            [[], valid[:3], valid * 90, [0.0] * 11, [x * 2**16 for x in valid]]
        )
        return rng.choices([valid, [0.25] * 11, invalid, edge_case], [10, 7, 2, 2])[0]

    rows = [
        (vec_id, generate_vector(), rng.choice([0] * 5 + [1, 2, -3, vec_id, None]))
        for vec_id in range(-50, 450)
    ]
    rows += [*rows[:30], (None, [1.0], 0), (2**63 - 3, [0.5] * 11, 1)]
    with session_settings(spark, LARGE_TABLE_CONF):
        mined = mine_hard_negatives(
            add_conflicting_columns(make_df(spark, EMBEDDINGS_SCHEMA, rows)),
            col("vec_id") % 5 == 0,
            mining,
        )
        assert len(expected := mine_reference_negatives(rows, 5)) > 500
        assert_same_rows(mined, expected)
        assert not any(
            keyword in get_executed_plan(mined)
            for keyword in ("Broadcast", "Cartesian", "SinglePartition")
        )


def test_score_bounds_are_inclusive_and_ids_are_deduplicated(spark):
    quantized_points = {
        0: (1, 7),
        1: (200, 7),
        2: (191, 8),
        3: (190, 8),
        4: (100, 8),
        5: (99, 8),
    }
    rows = [
        (vec_id, [value / 256], label)
        for vec_id, (value, label) in quantized_points.items()
    ] + [(3, [150 / 256], 9)]
    assert to_sorted_tuples(
        mine_training_triples(make_df(spark, EMBEDDINGS_SCHEMA, rows))
    ) == [(0, 1, 1, 3, 200, 190), (0, 1, 2, 4, 200, 100)]


def test_mining_matches_sql_on_sample_embeddings(spark, sample_dir):
    expected = run_sql_definition(sample_dir, "hard_negatives")
    mined = mine_training_triples(read_table(spark, sample_dir, "embeddings"))
    assert mined.columns == expected.column_names and len(expected)
    assert_same_rows(mined, expected)


def test_empty_input_returns_no_triples(spark, tmp_path):
    assert mine_training_triples(
        read_table(spark, write_corpus(tmp_path), "embeddings")
    ).isEmpty()
