"""Convert texts to sets of hashed word shingles and generate blocking keys that send similar sets to the same task."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa

from filingscope.llm.batches import (
    lengths_to_offsets,
    run_starts,
    splitmix64,
    split_words,
)

_MIN_BAND_GROWTH = Fraction(5, 4)
_MAX_SET_SIZE = 1 << 31


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(max(0, len(word_hashes) - width + 1), np.uint64)
    for offset in range(width):
        hashes = splitmix64(hashes + word_hashes[offset : offset + len(hashes)])
    return hashes


@dataclass(frozen=True)
class Similarity:
    """Two texts are similar if their sets of ``words``-word shingles have a Jaccard similarity of ``least`` or more."""

    words: int = 5
    least: float = 0.8

    def __post_init__(self):
        if self.words < 1 or not 0 < self.least <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie above 0 and at most at 1"
            )

    @cached_property
    def threshold(self) -> Fraction:
        return Fraction(self.least).limit_denominator(1_000_000)

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingle hashes in ascending order.

        A text shorter than the shingle width yields a single shingle, or none if it has no words.
        """
        tokenized = split_words(texts)
        word_hashes = tokenized.hashes[tokenized.codes]
        offsets = lengths_to_offsets(tokenized.per_text).tolist()
        shingles = _hash_shingles(word_hashes, self.words)
        for start, end in zip(offsets, offsets[1:]):
            if end - start >= self.words:
                sorted_shingles = np.sort(shingles[start : end - self.words + 1])
                yield sorted_shingles[run_starts(sorted_shingles)]
            else:
                yield _hash_shingles(word_hashes[start:end], max(1, end - start))

    @cached_property
    def _band_ends(self) -> np.ndarray:
        """Maximum set size of each band. The growth factor keeps similar sets in the same or adjacent bands."""
        growth = max(_MIN_BAND_GROWTH, 1 / self.threshold)
        ends = [1]
        while ends[-1] < _MAX_SET_SIZE:
            ends.append(math.ceil(ends[-1] * growth))
        return np.array(ends)

    def part_keys(self, shingles: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``slack`` and the blocking keys for each size band that may hold a similar set no larger than this one.

        If the smaller of two similar sets falls in a band, they differ in at most ``max_diff`` shingles. The hash range
        is split into ``max_diff + slack + 1`` buckets, and each key fingerprints the set's shingles in one bucket.
        Similar sets therefore share more than ``slack`` keys, while unrelated sets share a key only for buckets in
        which neither has a shingle that the other lacks.
        """
        if not len(shingles):
            return
        numerator, denominator = self.threshold.as_integer_ratio()
        first, last = self._band_ends.searchsorted(
            [-(-len(shingles) * numerator // denominator), len(shingles)]
        ).tolist()
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
        for band in range(first, last + 1):
            max_diff = (
                int(self._band_ends[band]) * (denominator - numerator) // numerator
            )
            slack = max_diff // 4 + 3
            buckets = np.arange(max_diff + slack + 1, dtype=np.uint64)
            bounds = np.append(
                shingles.searchsorted(buckets * np.uint64(2**64 // len(buckets))),
                len(shingles),
            )
            bucket_sums = prefix_sums[bounds[1:]] - prefix_sums[bounds[:-1]]
            yield slack, (bucket_sums + buckets + np.uint64(band << 40)).view(np.int64)
