"""Spelling variant grouping: maps each word to a much more frequent neighbour at edit distance 1.

The one-edit pairs are those accepted by the composition of acceptor, one-edit transducer and acceptor. No task holds
the whole automaton. A *partition* is one of its initial states, together with the words on the paths from that state.
An oversized partition is split along the outgoing arcs of its initial state:

- An arc that copies a letter leads to a new initial state, for the words with that longer ``prefix``.
- The edit arcs stay together, flagged ``edits_first``. Everything after an edit is copied, so both words on such a
  path have the same ending, and these partitions are split by ``suffix``.

Every pair therefore belongs to exactly one partition, no matter how many words share a prefix or suffix.
"""

import math
import string
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    min_by,
    octet_length,
    pmod,
    reverse,
    split,
    struct,
    substring,
    translate,
    when,
    xxhash64,
    zip_with,
)

from filingscope.llm.automata import MAY_COPY, MUST_EDIT, Acceptor, Composition
from filingscope.llm.batches import lengths_to_offsets, run_starts
from filingscope.llm.steps import stored
from filingscope.llm.text import extract_words
from filingscope.operators.skew import salted_join
from filingscope.sources.files import scratch_scope

LETTER_RUN = r"[A-Za-zÀ-ÿ]+"
PARTITION_WORDS = 16_384
_PARTITION_COLUMNS = ["prefix", "suffix", "edits_first"]


def extract_word_occurrences(docs: DataFrame, pattern: str = LETTER_RUN) -> DataFrame:
    """Return ``doc_id, word`` for each match of the pattern in the full ``text``, lower-casing only A to Z.

    Null and empty texts produce no rows, duplicate rows are not deduplicated, and other columns are ignored.
    """
    token = col("run")
    translated = translate(token, string.ascii_uppercase, string.ascii_lowercase)
    lowercased = when(octet_length(token) == length(token), lower(token)).otherwise(
        translated
    )
    tokens = docs.select("doc_id", explode(extract_words("text", pattern)).alias("run"))
    return tokens.select("doc_id", lowercased.alias("word"))


def count_words(
    occurrences: DataFrame, min_length: int = 5, min_count: int = 3
) -> DataFrame:
    """Materialize the vocabulary ``word, n`` of non-null words meeting the minimum code point length and count."""
    counts = (
        occurrences.filter(length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    return stored(counts.filter(col("n") >= min_count))


def _infix_length() -> Column:
    """Return the number of letters in a word between its partition's prefix and suffix."""
    return length("word") - length("prefix") - length("suffix")


def _extend_affix(end: str, num_letters: Column | int) -> Column:
    return (F.left if end == "prefix" else F.right)(
        "word", length(end) + num_letters
    ).alias(end)


def _crowded(members: DataFrame, max_words: int) -> DataFrame:
    """Find the partitions to split. ``shared`` counts the infix letters common to all their words before they diverge."""
    infix = substring("word", length("prefix") + 1, _infix_length())
    remaining = when(col("edits_first"), reverse(infix)).otherwise(infix)
    partition_stats = members.groupBy(*_PARTITION_COLUMNS).agg(
        count("*").alias("words"),
        F.max(_infix_length()).alias("longest"),
        F.min(remaining).alias("least"),
        F.max(remaining).alias("most"),
    )
    matches = zip_with(
        split("least", ""),
        split("most", ""),
        lambda left, right: left.eqNullSafe(right),
    )
    oversized = partition_stats.filter(
        (col("words") > max_words) & (col("longest") > 1)
    )
    return stored(
        oversized.select(
            *_PARTITION_COLUMNS,
            (array_position(matches, False) - 1).cast("int").alias("shared"),
        )
    )


def _split_oversized_partitions(members: DataFrame) -> DataFrame:
    """Reassign the words of oversized partitions to the child partitions at the next branch point."""
    edits_first = col("edits_first")
    shared_length = col("shared")
    at_branch = members.withColumns(
        {
            "prefix": _extend_affix(
                "prefix", when(edits_first, 0).otherwise(shared_length)
            ),
            "suffix": _extend_affix(
                "suffix", when(edits_first, shared_length).otherwise(0)
            ),
        }
    )

    def child_key(prefix_step: int, suffix_step: int, edits: bool) -> Column:
        return struct(
            _extend_affix("prefix", prefix_step),
            _extend_affix("suffix", suffix_step),
            lit(edits).alias("edits_first"),
        )

    child_keys = array(
        when((_infix_length() >= 1) & ~edits_first, child_key(1, 0, False)),
        when(_infix_length() >= 1, child_key(0, 1, True)),
        # These words end with the edit, so there is at most one of them per letter.
        when(_infix_length() <= 1, child_key(0, 0, True)),
    )
    return at_branch.select("word", "n", inline(child_keys)).dropna(
        subset=["edits_first"]
    )


def partition_words(
    vocabulary: DataFrame, max_words: int = PARTITION_WORDS
) -> DataFrame:
    """Return ``word, n`` once per partition the word is in. None exceeds ``max_words`` unless the alphabet is that large."""
    if max_words < 1:
        raise ValueError("a partition must have room for a word")
    members = vocabulary.select("word", "n").withColumns(
        dict(zip(_PARTITION_COLUMNS, map(lit, ("", "", False))))
    )
    finalized = []
    while not (oversized := _crowded(members, max_words)).isEmpty():
        flagged = stored(salted_join(members, oversized, _PARTITION_COLUMNS, "left"))
        finalized.append(flagged.filter(isnull("shared")).drop("shared"))
        members = _split_oversized_partitions(flagged.filter(isnotnull("shared")))
    return reduce(DataFrame.unionByName, finalized, members)


def _match_partition_words(members: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Given complete partitions, return their words in code point order and the one-edit pairs as row indices."""
    members, partitions = members.sort_by("word"), {}
    words = members["word"].to_pylist()
    for row, partition in enumerate(
        zip(*(members[name].to_pylist() for name in _PARTITION_COLUMNS))
    ):
        partitions.setdefault(partition, []).append(row)
    acceptor = Acceptor(
        [
            [words[row][len(prefix) :] for row in rows]
            for (prefix, _, _), rows in partitions.items()
        ]
    )
    automaton = Composition(
        acceptor,
        np.array([MUST_EDIT if edits else MAY_COPY for _, _, edits in partitions]),
    )
    pair_indices = automaton.accepted_pairs(
        lengths_to_offsets(list(map(len, partitions.values())))[:-1]
    )
    return (
        members,
        np.concatenate(list(partitions.values()))[np.concatenate(list(pair_indices))],
    )


def _map_partition_buckets(
    vocabulary: DataFrame, max_words: int, transform: Callable, schema: str
) -> DataFrame:
    """Hash partitions into buckets of about ``max_words`` words and apply ``transform`` to each bucket's matches."""
    members = partition_words(vocabulary, max_words)
    bucket_id = pmod(
        xxhash64(*_PARTITION_COLUMNS),
        lit(max(1, math.ceil(members.count() / max_words))),
    )
    buckets = members.withColumn("bundle", bucket_id).groupBy("bundle")
    return buckets.applyInArrow(
        lambda table: transform(*_match_partition_words(table)), schema
    )


def find_one_edit_pairs(
    vocabulary: DataFrame, max_words: int = PARTITION_WORDS
) -> DataFrame:
    """Return each pair of words at edit distance 1 once. ``word`` is the longer one or, on a tie, the one sorting first."""

    def resolve_pairs(members: pa.Table, pairs: np.ndarray) -> pa.Table:
        return pa.table(
            {
                "word": members["word"].take(pairs[:, 0]),
                "other": members["word"].take(pairs[:, 1]),
            }
        )

    return _map_partition_buckets(
        vocabulary, max_words, resolve_pairs, "word string, other string"
    )


def _aggregate_neighbours(members: pa.Table, pairs: np.ndarray) -> pa.Table:
    """Return each paired word's neighbour count and most frequent neighbour, so that pairs are never shuffled."""
    word_idx, neighbour_idx = np.concatenate([pairs, pairs[:, ::-1]]).T
    order = np.lexsort(
        (neighbour_idx, -members["n"].to_numpy()[neighbour_idx], word_idx)
    )
    starts = run_starts(word_idx[order])
    words, best = (
        members.take(indices[order[starts]]) for indices in (word_idx, neighbour_idx)
    )
    counts = np.diff(starts, append=len(order))
    return pa.table(
        {
            "word": words["word"],
            "n_near": counts,
            "best": best["word"],
            "best_n": best["n"],
        }
    )


def _with_roots(words: DataFrame) -> DataFrame:
    """Add ``root`` by pointer jumping. Chains are short, as counts multiply along them, and each pass halves them."""
    pointers = words.withColumn("root", coalesce("form", "word"))
    while True:
        next_hops = pointers.filter(isnotnull("form")).select(
            col("word").alias("root"), col("root").alias("next")
        )
        joined = stored(salted_join(pointers, next_hops, ["root"], "left"))
        pointers = joined.withColumn("root", coalesce("next", "root")).drop("next")
        if joined.filter(isnotnull("next")).isEmpty():
            return pointers


def group_variants(
    vocabulary: DataFrame, ratio: float = 2, max_words: int = PARTITION_WORDS
) -> DataFrame:
    """Return ``word, form, root, n, n_near, form_n`` for each word from ``count_words``; empty input yields no rows.

    Words of any length are neighbours if they differ by one inserted, deleted or substituted code point. A word's
    ``form`` is its most frequent neighbour (first in code point order on a tie) if that occurs at least ``ratio``
    times as often, and null otherwise. ``root`` is the last word in the chain of forms and identifies the group.
    """
    if ratio <= 1:
        raise ValueError(
            "a form must be commoner than its variant, or two words could lead to each other"
        )
    with scratch_scope(vocabulary.sparkSession) as in_outer_scope:
        schema = "word string, n_near bigint, best string, best_n bigint"
        neighbour_stats = _map_partition_buckets(
            vocabulary, max_words, _aggregate_neighbours, schema
        )
        defaults = vocabulary.select(
            "word", "n", lit(0).alias("n_near"), lit(0).alias("best_n")
        )
        best = min_by(struct("best", "best_n"), struct(-col("best_n"), "best")).alias(
            "near"
        )
        grouped = defaults.unionByName(
            neighbour_stats, allowMissingColumns=True
        ).groupBy("word")
        is_variant = col("near.best_n") >= ratio * col("n")
        form_cols = {
            "form": when(is_variant, col("near.best")),
            "form_n": when(is_variant, col("near.best_n")),
        }
        words = grouped.agg(
            F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best
        ).withColumns(form_cols)
        with_roots = _with_roots(stored(words.drop("near")))
        return in_outer_scope(
            stored, with_roots.select("word", "form", "root", "n", "n_near", "form_n")
        )
