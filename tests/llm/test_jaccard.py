import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filingscope.llm import jaccard, signature_tree
from filingscope.llm.batches import splitmix64
from filingscope.llm.jaccard import JaccardJoin
from filingscope.llm.queries import similar_documents
from filingscope.llm.shingles import Similarity
from filingscope.llm.signature_tree import SignatureTree
from filingscope.operators import skew
from tests.helpers import LARGE_TABLE_CONF, assert_same_rows, session_settings
from tests.llm.corpora import (
    run_sql_definition,
    documents,
    edited,
    tokenize_lowercase,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)


def is_similar(left: set, right: set, threshold: Fraction) -> bool:
    return bool(left) and len(left & right) >= threshold * len(left | right)


def brute_force_components(rows: list[tuple], similarity: Similarity) -> list[tuple]:
    """Compute ``doc_id, n_shingles, component_id, n_links`` by comparing all pairs of rows."""
    width = similarity.words
    tokenized = [tokenize_lowercase(row[1]) for row in rows]
    shingle_sets = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, bool(tokens)))
        }
        for tokens in tokenized
    ]
    components = [{i} for i in range(len(rows))]
    link_counts = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if is_similar(shingle_sets[a], shingle_sets[b], similarity.threshold):
            link_counts[a], link_counts[b], merged = (
                link_counts[a] + 1,
                link_counts[b] + 1,
                components[a] | components[b],
            )
            for member in merged:
                components[member] = merged
    component_ids = [
        min((rows[i][0] for i in component if rows[i][0] is not None), default=None)
        for component in components
    ]
    return list(
        zip(
            (row[0] for row in rows), map(len, shingle_sets), component_ids, link_counts
        )
    )


def make_adversarial_corpus() -> list[tuple]:
    """Build a corpus of exact duplicates, near-threshold variants, chained edits, prefixes and shared boilerplate."""
    rng = random.Random(0)
    chain = [generate_text(11, 150)]
    for step in range(25):
        chain.append(edited(chain[-1], step, 2))
    texts = (
        [generate_text(10, 90)] * 60
        + [edited(generate_text(10, 90), n, rng.randrange(1, 4)) for n in range(70)]
        + chain
    )
    texts += [generate_text(12, length) for length in range(1, 45)] + [
        f"{generate_text(13, 60)} {generate_text(n, n)}" for n in range(30)
    ]
    return make_edge_case_documents() + list(
        zip(rng.sample(range(100, 999), len(texts)), texts)
    )


def hash_token_sets(token_sets: list[set]) -> list[np.ndarray]:
    return [
        np.sort(splitmix64(np.array(list(tokens), np.uint64))) for tokens in token_sets
    ]


@settings(deadline=None)
@given(
    st.integers(1, 400),
    st.sampled_from([0.3, 0.5, 0.8, 0.9, 1.0]),
    st.floats(0, 1),
    st.randoms(),
)
def test_sets_at_threshold_share_more_keys_than_can_be_dropped(
    overlap, threshold, split_ratio, rng
):
    similarity = Similarity(least=threshold)
    hash_rng = np.random.default_rng(rng.getrandbits(32))
    num_differing = int(overlap / similarity.threshold) - overlap
    hashes = hash_rng.integers(0, 2**64, overlap + num_differing, np.uint64)
    split = round(num_differing * split_ratio)
    left, right = (
        list(similarity.part_keys(np.sort(part)))
        for part in (hashes[: overlap + split], hashes[split:])
    )
    assert any(
        len(set(left_keys) & set(right_keys)) > max_dropped
        for max_dropped, left_keys in left
        for _, right_keys in right
    )


@pytest.mark.parametrize("bits_per_token", [0, 16])
@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(9, 10)])
def test_signature_tree_finds_all_pairs_despite_bitmap_collisions(
    monkeypatch, bits_per_token, threshold
):
    monkeypatch.setattr(signature_tree, "_BITS_PER_TOKEN", bits_per_token)
    rng = random.Random(0)
    base_sets = [set(rng.sample(range(900), rng.randrange(1, 120))) for _ in range(12)]
    token_sets = [
        (rng.choice(base_sets) ^ set(rng.sample(range(900), rng.randrange(9)))) or {0}
        for _ in range(150)
    ]
    actual = SignatureTree(hash_token_sets(token_sets), np.arange(150)).links(
        threshold, spanning=False
    )
    expected = [
        [a, b]
        for a, b in combinations(range(150), 2)
        if is_similar(token_sets[a], token_sets[b], threshold)
    ]
    assert expected and sorted(map(sorted, actual)) == expected


@pytest.mark.parametrize("group_size", [2, 2000])
def test_signature_tree_prunes_dissimilar_and_already_connected_nodes(group_size):
    token_sets = [
        {*range(n // group_size * 50, n // group_size * 50 + 50), 10**6 + n}
        for n in range(2000)
    ]
    tree = SignatureTree(hash_token_sets(token_sets), np.arange(2000))
    assert (
        len(list(tree.links(Fraction(9, 10), spanning=True)))
        == 2000 - 2000 // group_size
    )
    assert tree.compared_nodes < 0.1 * 2000**2 / 2
    assert group_size == 2000 or tree.pruned_above_leaves > 1000


def test_small_candidate_groups_are_batched_into_trees_of_bounded_weight():
    group_ids, nodes = zip(
        *[
            (group_id, node)
            for group_id in range(300)
            for node in (group_id, group_id + 1)
        ]
    )
    rows = {
        "meeting": group_ids,
        "node": nodes,
        "class": nodes,
        "shingles": [bytes(8 * 1000)] * len(nodes),
    }
    trees = list(
        jaccard._iter_tree_batches(pa.table(rows).to_batches(7), most_weight=101_000)
    )
    assert [list(tree) for tree in trees] == [
        list(range(start, start + 101)) for start in (0, 100, 200)
    ]


@pytest.mark.parametrize(
    ("similarity", "tile"), [(Similarity(3, 0.9), 3000), (Similarity(), 1500)]
)
def test_components_match_brute_force_with_split_blocks_and_salted_keys(
    spark, monkeypatch, similarity, tile
):
    monkeypatch.setattr(skew, "CROWDED_ROWS", 20)
    rows = make_adversarial_corpus()
    with session_settings(spark, LARGE_TABLE_CONF):
        actual = (
            JaccardJoin(
                add_conflicting_columns(documents(spark, rows)), similarity, tile
            )
            .components()
            .collect()
        )
    assert_same_rows(
        actual, [row[:3] for row in brute_force_components(rows, similarity)]
    )


def test_links_are_counted_and_listed_once_across_tiles(spark):
    rows = make_adversarial_corpus()
    join = JaccardJoin(documents(spark, rows), tile_shingles=3000)
    assert_same_rows(join.link_counts(), brute_force_components(rows, Similarity()))
    distinct_rows = [(0, text) for text in {row[1] for row in rows}]
    assert 2 * join.pairs().count() == sum(
        row[3] for row in brute_force_components(distinct_rows, Similarity())
    )


def test_large_near_duplicate_cluster_is_connected_without_all_pairs_comparison(
    spark, monkeypatch
):
    input_counts = []
    original_search = JaccardJoin._search
    monkeypatch.setattr(
        JaccardJoin,
        "_search",
        lambda *args: input_counts.append(args[1].count()) or original_search(*args),
    )
    near_duplicates = [(n, generate_text(0, 40) + " " * n) for n in range(2000)]
    components = JaccardJoin(
        documents(spark, near_duplicates), tile_shingles=20_000
    ).components()
    assert components.groupBy("component_id").count().collect() == [(0, 2000)]
    assert input_counts == [2 * 2000, 0]


@pytest.mark.parametrize("crowded_rows", [1, 1000])
def test_deduplication_keeps_one_unmodified_row_per_component(
    spark, monkeypatch, crowded_rows
):
    monkeypatch.setattr("filingscope.operators.skew.CROWDED_ROWS", crowded_rows)
    text = generate_text(1, 200)
    expected = [
        (3, edited(text, 0, 1)),
        (5, "alone"),
        (6, None),
        (6, None),
        (7, ""),
        (None, "no id"),
    ]
    rows = [
        (None, text),
        (9, text),
        (4, text.upper().replace("É", "é")),
        (5, "alone"),
        *expected,
        expected[0],
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    deduplicated = JaccardJoin(docs).without_duplicates()
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated.select("doc_id", "text"), expected)


def test_empty_input_returns_no_components_and_zero_threshold_raises(spark):
    assert JaccardJoin(documents(spark, [])).components().isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        Similarity(least=0)


def test_similar_documents_matches_sql(spark, sample_dir):
    assert_same_rows(
        similar_documents(spark, sample_dir),
        run_sql_definition(sample_dir, "similar_documents"),
    )
