"""Test spelling variants against a brute-force all-pairs reference. All words and misspellings are synthetic."""

import operator
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filingscope.llm import spelling
from filingscope.llm.automata import MAY_COPY, MUST_EDIT, Acceptor, Composition
from filingscope.llm.spelling import (
    count_words,
    group_variants,
    find_one_edit_pairs,
    partition_words,
    extract_word_occurrences,
)
from filingscope.sources.files import materialize
from tests.helpers import (
    LARGE_TABLE_CONF,
    assert_same_rows,
    make_df,
    session_settings,
    to_sorted_tuples,
)
from tests.llm.corpora import (
    documents,
    tokenize_lowercase,
    make_edge_case_documents,
    add_conflicting_columns,
)

word_lists = st.sets(st.text("abé", max_size=6), min_size=1, max_size=60).map(sorted)


def is_near_match(word: str, other: str) -> bool:
    if len(word) == len(other):
        return sum(map(operator.ne, word, other)) == 1
    short, long = sorted((word, other), key=len)
    return len(long) == len(short) + 1 and any(
        long[:i] + long[i + 1 :] == short for i in range(len(long))
    )


def brute_force_near_pairs(words) -> list[tuple[str, str]]:
    return [
        pair
        for pair in combinations(sorted(words, key=lambda word: (-len(word), word)), 2)
        if is_near_match(*pair)
    ]


def compute_reference_groups(counts: dict[str, int], pairs) -> list[tuple]:
    neighbours = {word: [] for word in counts}
    parents = {}
    for word, other in pairs:
        neighbours[word].append(other)
        neighbours[other].append(word)
    for word in counts:
        best = min(
            neighbours[word], key=lambda other: (-counts[other], other), default=None
        )
        parents[word] = (
            best if best is not None and counts[best] >= 2 * counts[word] else None
        )

    def find_root(word: str) -> str:
        return word if parents[word] is None else find_root(parents[word])

    return [
        (
            word,
            parents[word],
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(parents[word]),
        )
        for word, n in counts.items()
    ]


def make_vocabulary_df(spark, counts: dict[str, int]):
    return materialize(make_df(spark, "word string, n bigint", counts.items()))


@settings(deadline=None)
@given(word_lists, word_lists)
def test_acceptor_has_one_state_per_distinct_suffix_set(first, second):
    def get_suffix_sets(words: list[str]) -> set[frozenset]:
        prefixes = {word[:length] for word in words for length in range(len(word) + 1)}
        return {
            frozenset(word[len(prefix) :] for word in words if word.startswith(prefix))
            for prefix in prefixes
        }

    assert len(Acceptor([first, second]).final) == len(
        get_suffix_sets(first) | get_suffix_sets(second)
    )


@settings(deadline=None)
@given(word_lists, word_lists)
def test_composition_accepts_each_one_edit_pair_once(may_copy_words, must_edit_words):
    automaton = Composition(
        Acceptor([may_copy_words, must_edit_words]), np.array([MAY_COPY, MUST_EDIT])
    )
    words = may_copy_words + must_edit_words
    index_pairs = np.concatenate(
        list(automaton.accepted_pairs(np.array([0, len(may_copy_words)])))
    )
    expected = brute_force_near_pairs(may_copy_words) + [
        pair
        for pair in brute_force_near_pairs(must_edit_words)
        if pair[0][:1] != pair[1][:1]
    ]
    assert sorted((words[i], words[j]) for i, j in index_pairs) == sorted(expected)


def test_partitions_are_bounded_and_keep_all_pairs_with_skewed_prefix_and_suffix(
    spark, monkeypatch
):
    rng = random.Random(0)

    def random_string(max_length: int) -> str:
        return "".join(rng.choices("ab\U0001f4c8", k=rng.randint(0, max_length)))

    words = {random_string(5) for _ in range(900)} | {
        f"{'x' * 90}{random_string(4)}{'y' * 60}" for _ in range(600)
    }
    words |= {"x" * 89 + "y" * 60, "x" * 90 + "y" * 59, "y" + "x" * 89 + "y" * 60}
    vocabulary_df = make_vocabulary_df(spark, dict.fromkeys(words, 1))
    partitioned_df = partition_words(vocabulary_df, max_words=90)
    sizes_df = partitioned_df.groupBy("prefix", "suffix", "edits_first").count()
    assert 30 < max(row["count"] for row in sizes_df.collect()) <= 90
    monkeypatch.setattr(spelling, "partition_words", lambda *_: partitioned_df)
    with session_settings(spark, LARGE_TABLE_CONF):
        assert_same_rows(
            find_one_edit_pairs(vocabulary_df, max_words=90),
            brute_force_near_pairs(words),
        )


def test_variants_resolve_to_root_and_ties_break_lexicographically(spark):
    chain = {"c" * (5 + step): 3 * 2**step for step in range(9)}
    counts = chain | {
        "tiedx": 3,
        "tiedé": 6,
        "tiedz": 6,
        "close": 10,
        "closer": 19,
        "alone": 3,
    }
    rows = to_sorted_tuples(group_variants(make_vocabulary_df(spark, counts)))
    assert_same_rows(
        rows, compute_reference_groups(counts, brute_force_near_pairs(counts))
    )
    assert ("ccccc", "cccccc", "c" * 13, 3, 1, 6) in rows and (
        "close",
        None,
        "close",
        10,
        1,
        None,
    ) in rows
    assert ("tiedx", "tiedz", "tiedz", 3, 2, 6) in rows and (
        "alone",
        None,
        "alone",
        3,
        0,
        None,
    ) in rows


def test_edge_case_documents_are_counted_without_truncation(spark):
    accented = (
        "Étoile étoile ÉTOILE étoile×2 étoiles İstanbul \N{KELVIN SIGN}elvins " * 3
    )
    rows = make_edge_case_documents() + [
        (7, accented),
        (8, f"{'x' * 30_000} " * 5 + f"{'x' * 29_999}1" * 3),
    ]
    tokens = [
        token
        for row in rows
        for token in re.findall("[a-zÀ-ÿ]+", " ".join(tokenize_lowercase(row[1])))
    ]
    counts = {
        word: n for word, n in Counter(tokens).items() if len(word) >= 5 and n >= 3
    }
    grouped_df = group_variants(
        count_words(
            extract_word_occurrences(add_conflicting_columns(documents(spark, rows)))
        ),
        max_words=1000,
    )
    assert counts["Étoile"] == 6 and counts["x" * 30_000] == 6
    assert_same_rows(
        grouped_df, compute_reference_groups(counts, brute_force_near_pairs(counts))
    )


def test_empty_input_returns_no_groups_and_invalid_ratio_raises(spark):
    empty_df = count_words(extract_word_occurrences(documents(spark, [])))
    assert group_variants(empty_df).isEmpty()
    with pytest.raises(ValueError, match="commoner"):
        group_variants(empty_df, ratio=1)
