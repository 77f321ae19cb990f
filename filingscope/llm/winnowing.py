"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003), in built-in functions only.

Every run of ``gram`` tokens gets a rolling hash, and of every ``window`` consecutive hashes the least is kept with its
position, the rightmost if several tie. Two texts that share ``gram + window - 1`` consecutive tokens are therefore
certain to share a kept hash, and its positions show where.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_position,
    array_union,
    coalesce,
    element_at,
    flatten,
    greatest,
    lit,
    lower,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from filingscope.functions.columns import let
from filingscope.llm.text import WORD_PATTERN, extract_words

# Appending to an array copies it, so the hash is rolled over short stretches and started afresh for each.
_ROLLING_HASH_BLOCK_SIZE = 16


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits % 64).bitwiseOR(shiftrightunsigned(value, -bits % 64))


def rolling_hashes(tokens: Column, gram: int) -> Column:
    """The cyclic-polynomial hash of each run of ``gram`` token hashes. Fewer tokens than that count as one run."""

    def roll(value: Column, change: Column) -> Column:
        return _rotate_left(value, 1).bitwiseXOR(change)

    def extend(hashes: Column, change: Column) -> Column:
        return array_append(hashes, roll(element_at(hashes, -1), change))

    def stretch(changes: Column, start: Column) -> Column:
        first = aggregate(F.slice(tokens, start + 1, gram), lit(0).cast("bigint"), roll)
        return aggregate(
            F.slice(changes, start + 1, _ROLLING_HASH_BLOCK_SIZE - 1),
            array(first),
            extend,
        )

    moves = greatest(size(tokens) - gram, lit(0))
    leaving = F.slice(tokens, 1, moves)
    entering = F.slice(tokens, gram + 1, moves)
    exchanged = zip_with(
        leaving, entering, lambda old, new: _rotate_left(old, gram).bitwiseXOR(new)
    )
    starts = sequence(lit(0), moves, lit(_ROLLING_HASH_BLOCK_SIZE))
    return let(
        exchanged,
        lambda changes: flatten(
            transform(starts, lambda start: stretch(changes, start))
        ),
    )


def window_minima(hashes: Column, window: int) -> Column:
    """``hash, position`` of each window's rightmost minimum, once each. Fewer hashes than that are one window.

    The winner of a window is that of its two halves' winners, so the windows are doubled until they are wide enough.
    """

    def winner(left: Column, right: Column) -> Column:
        return when(hashes[right] <= hashes[left], right).otherwise(left)

    def widen(winners: Column, step: Column) -> Column:
        kept = greatest(size(winners) - step, lit(1))
        return zip_with(
            F.slice(winners, 1, kept), F.slice(winners, -kept, kept), winner
        )

    steps = [
        min(1 << done, window - (1 << done))
        for done in range((window - 1).bit_length())
    ]
    winners = aggregate(
        lit(steps).cast("array<int>"), transform(hashes, lambda _, at: at), widen
    )
    return transform(
        array_distinct(winners),
        lambda at: struct(hashes[at].alias("hash"), at.alias("position")),
    )


@dataclass(frozen=True)
class Winnowing:
    """Tokens are the matches of ``token_pattern`` in the lower-cased text: words, or characters with ``\\S``."""

    gram: int = 5
    window: int = 8
    token_pattern: str = WORD_PATTERN

    def __post_init__(self):
        if min(self.gram, self.window) < 1:
            raise ValueError("gram and window must be at least 1")

    @property
    def guaranteed_tokens(self) -> int:
        """A shared passage of this many tokens is always found."""
        return self.gram + self.window - 1

    def fingerprint(self, text: Column | str = "text") -> Column:
        """The kept ``hash, position`` pairs in text order. Positions count tokens from 0."""

        def winnow(tokens: Column) -> Column:
            kept = let(
                rolling_hashes(tokens, self.gram),
                lambda hashes: window_minima(hashes, self.window),
            )
            return when(size(tokens) > 0, kept).otherwise(array())

        return let(
            transform(
                extract_words(text, self.token_pattern),
                lambda token: xxhash64(lower(token)),
            ),
            winnow,
        )


def fingerprint_documents(
    docs: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Adds, or replaces, the column ``fingerprint``. Nothing is shuffled, and the work is linear in a text's length.

    It depends on the whole text alone, so equal texts and repeated rows have equal ones. A null, empty or wordless
    text has an empty fingerprint; any other has at least one hash. An empty table gives an empty one.
    """
    return docs.withColumn("fingerprint", winnowing.fingerprint())


def jaccard_similarity(one: Column, other: Column) -> Column:
    """The Jaccard similarity of two fingerprints' hashes. Two empty fingerprints are alike."""
    hashes = one["hash"], other["hash"]
    return coalesce(
        try_divide(size(array_intersect(*hashes)), size(array_union(*hashes))), lit(1.0)
    )


def shared_positions(one: Column, other: Column) -> Column:
    """``position, other_position`` for each hash that two fingerprints share, at its first occurrence in each."""

    def located(shared: Column) -> Column:
        here, there = (
            side["position"][array_position(side["hash"], shared) - 1]
            for side in (one, other)
        )
        return struct(here.alias("position"), there.alias("other_position"))

    return transform(array_intersect(one["hash"], other["hash"]), located)
