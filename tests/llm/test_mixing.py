import random
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, split, struct, xxhash64

from filingscope.llm import mixing
from filingscope.llm.mixing import SourceMixer, compute_capped_targets, route_tokens
from filingscope.llm.queries import source_mix
from filingscope.operators import skew
from tests.helpers import LARGE_TABLE_CONF, assert_same_rows, session_settings
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
    words,
    write_corpus,
)


def test_capped_targets_redistribute_excess_to_remaining_sources():
    weights = {"a": 3, "b": 2, "c": 1, None: 1}
    caps = {"a": 10, "b": 40, "c": 99, None: 99, "unweighted": 9}
    assert compute_capped_targets(weights, caps, 100) == {
        "a": 10,
        "b": 40,
        "c": 25,
        None: 25,
        "unweighted": 0,
    }
    assert compute_capped_targets(weights, caps, 10**6) == caps | {"unweighted": 0}


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 5), min_size=5, max_size=5),
    st.lists(st.integers(0, 7), min_size=3, max_size=3),
)
def test_route_tokens_finds_min_cost_max_flow(sizes, demands):
    supplies = dict(zip([("a",), ("a", "b"), ("b", "c"), ("c",), ()], sizes))
    quotas = dict(zip("abc", demands))
    arcs = [(pattern, source) for pattern in supplies for source in pattern]
    # Each pass over a pattern is split into eight tiers; a token's marginal cost is its tier index across passes.
    marginal_costs = {
        p: [k for k in range(16) for _ in range(n * k // 8, n * (k + 1) // 8)]
        for p, n in supplies.items()
    }

    def compute_objective(flows) -> tuple[int, int]:
        used = Counter()
        for (pattern, source), flow in zip(arcs, flows):
            used.update({pattern: flow, source: flow})
        if any(used[p] > len(marginal_costs[p]) for p in supplies) or any(
            used[s] > quotas[s] for s in quotas
        ):
            return 1, 0
        return -sum(flows), sum(
            sum(marginal_costs[pattern][: used[pattern]]) for pattern in supplies
        )

    splits = [
        [(x, y) for x in range(quota + 1) for y in range(quota + 1 - x)]
        for quota in demands
    ]
    routes = route_tokens(supplies, quotas, max_passes=2)
    flows = [routes[pattern][source] for pattern, source in arcs]
    assert min(flows) >= 0 and compute_objective(flows) == min(
        compute_objective(a + b + c) for a, b, c in product(*splits)
    )


def test_many_overlapping_patterns_need_few_shortest_path_searches(monkeypatch):
    rng = random.Random(0)
    sources = "abcdefghijklmnopqrst"
    search_calls = []
    original_search = mixing._ResidualNetwork._shortest_ways
    monkeypatch.setattr(
        mixing._ResidualNetwork,
        "_shortest_ways",
        lambda network: search_calls.append(1) or original_search(network),
    )
    supplies = {
        tuple(sorted(rng.sample(sources, rng.randint(1, 8)))): rng.randrange(8, 8000, 8)
        for _ in range(8000)
    }
    quotas = {
        source: sum(supplies.values()) * weight // 210
        for weight, source in enumerate(sources, 1)
    }
    routes = route_tokens(supplies, quotas, max_passes=2)
    assert (
        sum(map(Counter, routes.values()), Counter()) == quotas
        and len(search_calls) < 60
    )
    assert all(
        7 / 8 <= sum(route.values()) / supplies[pattern] <= 1
        for pattern, route in routes.items()
    )


def test_sampling_follows_seeded_order_on_every_pass(spark):
    docs = documents(
        spark, [(n, generate_text(n, n % 17), None, "ab"[n % 2]) for n in range(200)]
    )
    mixer = SourceMixer(docs)
    plan = mixer.plan({"a": 3, "b": 1})
    expected = Counter()
    sort_key = xxhash64(lit(5), struct("doc_id", xxhash64("text"), array("source")))
    cumulative_tokens = Counter()
    sorted_rows = docs.orderBy(sort_key).collect()
    for row in sorted_rows * 2:
        size = len(words(row.text))
        expected[row.doc_id] += size > 0 and cumulative_tokens[
            row.source
        ] + size / 2 < round(plan.targets[row.source])
        cumulative_tokens[row.source] += size
    assert {
        row.doc_id: len(row.drawn_for) for row in mixer.draw(plan, seed=5).collect()
    } == dict(expected)


def test_multi_source_documents_are_allocated_to_minimize_repeats(spark):
    rows = [
        (
            n,
            generate_text(n, 10),
            None,
            "web" if n < 600 else "web news" if n < 900 else "news",
        )
        for n in range(1000)
    ]
    mixer = SourceMixer(
        documents(spark, [*rows, (1000, "no source")]), sources=split("source", " ")
    )
    assert mixer.source_sizes == {"news": 4000, "web": 9000}
    plan = mixer.plan({"news": 1, "web": 1})
    tokens_by_source = Counter()
    allocation_counts = Counter()
    with session_settings(spark, LARGE_TABLE_CONF):
        sampled = mixer.draw(plan).collect()
    for row in sampled:
        tokens_by_source.update(row.drawn_for * row.size)
        allocation_counts[row.source, tuple(row.drawn_for)] += 1
    assert tokens_by_source == pytest.approx({"news": 5001, "web": 5001}, abs=10)
    news_allocations = [
        (source, ("news",) * repeats)
        for source in ("news", "web news")
        for repeats in (1, 2)
    ]
    assert set(allocation_counts) == {
        (None, ()),
        ("web", ()),
        ("web", ("web",)),
        *news_allocations,
    }
    reseeded_unsampled = mixer.draw(plan, seed=1).filter(F.size("drawn_for") == 0)
    assert {row.doc_id for row in reseeded_unsampled.collect()} != {
        row.doc_id for row in sampled if not row.drawn_for
    }


def test_edge_case_sampling_is_independent_of_partitioning(spark, monkeypatch):
    rows = make_edge_case_documents() + [(7, "again and again", None, "hot", None)] * 40
    mixer = SourceMixer(add_conflicting_columns(documents(spark, rows)))
    plan = mixer.plan({"a": 1, "B": 1, "": 1, None: 1, "hot": 1}, budget_share=0.02)
    sampled = mixer.draw(plan).collect()
    assert_same_rows(
        [(*row[:5], row.size) for row in sampled],
        [(*row, len(words(row[1]))) for row in rows],
    )
    assert all(len(row.drawn_for) <= (2 if row.size else 0) for row in sampled)
    assert sum(3 * row.drawn_for.count("hot") for row in sampled) == pytest.approx(
        plan.targets["hot"], abs=2
    )
    reordered = add_conflicting_columns(documents(spark, rows[::-1]).repartition(3))
    monkeypatch.setattr(skew, "CROWDED_ROWS", 20)
    mixed = SourceMixer(reordered).mix(plan)
    assert mixed.columns == reordered.columns
    assert_same_rows(
        [row[:5] for row in mixed.collect()],
        [row[:5] for row in sampled for _ in row.drawn_for],
    )


def test_exceeding_max_patterns_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 2 patterns"):
        SourceMixer(documents(spark, make_edge_case_documents()), max_patterns=2)


def test_source_mix_assigns_weights_in_code_point_order(spark, tmp_path):
    sizes = {"Z": 100, "a": 2000, "é": 1500, None: 2400}
    sources = [source for source, size in sizes.items() for _ in range(size // 10)]
    corpus = [
        (n, generate_text(n, 10), None, source) for n, source in enumerate(sources)
    ]
    report = source_mix(spark, write_corpus(tmp_path, documents=corpus))
    totals = (
        report.groupBy("source_size", "target")
        .agg(F.sum("taken"), F.max("taken"))
        .collect()
    )
    expected = [
        (100, 200.0, 200, 20),
        (2000, 8800 / 6, 1470, 10),
        (1500, 8800 / 3, 2930, 20),
        (2400, 4400.0, 4400, 20),
    ]
    assert_same_rows(totals, expected)


def test_empty_corpus_returns_empty_mix(spark, tmp_path):
    assert source_mix(spark, write_corpus(tmp_path)).isEmpty()
