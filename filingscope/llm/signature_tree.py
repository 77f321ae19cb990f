"""Find similar pairs among a bounded number of sets using a signature tree.

Each leaf represents one set as a bitmap of its tokens. Each internal node stores the OR of its children's bitmaps and
the range of their sizes, which together give an upper bound on the overlap of any two sets under two nodes. A dual-tree
traversal prunes a node pair as soon as that bound cannot meet the similarity threshold.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

FANOUT = 4
_BITS_PER_TOKEN = 16
# Bitmaps are sized for a node covering this many average-sized sets, so that such nodes remain distinguishable.
_SETS_PER_BITMAP = 8
_PAIR_BATCH_SIZE = 8192
_WORD_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class _Level:
    """The nodes at one depth. ``hidden`` is each node's maximum number of tokens lost to bit collisions in one set."""

    bitmaps: np.ndarray
    least_size: np.ndarray
    most_size: np.ndarray
    hidden: np.ndarray

    def parents(self) -> "_Level":
        starts = np.arange(0, len(self.bitmaps), FANOUT)
        return _Level(
            np.bitwise_or.reduceat(self.bitmaps, starts),
            np.minimum.reduceat(self.least_size, starts),
            np.maximum.reduceat(self.most_size, starts),
            np.maximum.reduceat(self.hidden, starts),
        )

    def most_overlap(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        common_bits = np.bitwise_count(self.bitmaps[left] & self.bitmaps[right]).sum(
            axis=1, dtype=np.int64
        )
        bitmap_bound = common_bits + np.minimum(self.hidden[left], self.hidden[right])
        return np.minimum(
            bitmap_bound, np.minimum(self.most_size[left], self.most_size[right])
        )


def _meets_jaccard_threshold(overlap, total_size, threshold: Fraction):
    return overlap * threshold.denominator >= threshold.numerator * (
        total_size - overlap
    )


class SignatureTree:
    """A signature tree over non-empty sets, each given as an ascending array of distinct tokens.

    Sets with the same label in ``components`` are already known to be connected.
    """

    def __init__(self, sets: Sequence[np.ndarray], components: np.ndarray):
        sizes = np.array([len(tokens) for tokens in sets])
        _, token_ids, doc_freqs = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        # Tokens unique to one set cannot overlap and need no bit. The most frequent tokens get distinct bits.
        is_shared = doc_freqs[token_ids] > 1
        set_ids = np.repeat(np.arange(len(sets)), sizes)[is_shared]
        token_ids = token_ids[is_shared]
        num_words = (
            min(
                np.count_nonzero(doc_freqs > 1),
                int(_BITS_PER_TOKEN * _SETS_PER_BITMAP * sizes.mean()),
            )
            // 64
            + 1
        )
        bits = (np.argsort(np.argsort(-doc_freqs)) % (64 * num_words))[token_ids]
        bitmaps = np.zeros((len(sets), num_words), np.uint64)
        np.bitwise_or.at(
            bitmaps.ravel(),
            set_ids * num_words + bits // 64,
            np.uint64(1) << (bits % 64).astype(np.uint64),
        )
        collisions = np.bincount(set_ids, minlength=len(sets)) - np.bitwise_count(
            bitmaps
        ).sum(axis=1, dtype=np.int64)

        # Sort leaves by component (singletons together), size band and minimum shared token to keep node bounds tight.
        _, components, component_sizes = np.unique(
            components, return_inverse=True, return_counts=True
        )
        min_shared_token = np.full(len(sets), len(doc_freqs))
        np.minimum.at(min_shared_token, set_ids, token_ids)
        size_band = (2 * np.log2(sizes)).astype(int)
        self._order = np.lexsort(
            (
                sizes,
                min_shared_token,
                size_band,
                np.where(component_sizes[components] > 1, components, -1),
            )
        )
        self._sets, self._classes = sets, components[self._order]
        self._levels = [
            _Level(
                *(values[self._order] for values in (bitmaps, sizes, sizes, collisions))
            )
        ]
        while len(self._levels[-1].bitmaps) > 1:
            self._levels.append(self._levels[-1].parents())
        self.compared_nodes = self.pruned_above_leaves = 0

    def _are_one_class(
        self, depth: int, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        starts = np.arange(0, len(self._classes), FANOUT**depth)
        min_label = np.minimum.reduceat(self._classes, starts)
        max_label = np.maximum.reduceat(self._classes, starts)
        return np.minimum(min_label[left], min_label[right]) == np.maximum(
            max_label[left], max_label[right]
        )

    def _candidates(self, threshold: Fraction) -> Iterator[tuple[int, int]]:
        """Yield unpruned leaf pairs. The traversal is depth-first, so component merges take effect as it runs."""
        left_child, right_child = np.divmod(np.arange(FANOUT**2), FANOUT)
        batch_size = max(
            1,
            min(_PAIR_BATCH_SIZE, _WORD_BATCH_SIZE // self._levels[0].bitmaps.shape[1]),
        )
        root = np.zeros(1, np.int64)
        stack = [(len(self._levels) - 1, root, root)]
        while stack:
            depth, left, right = stack.pop()
            level = self._levels[depth]
            spans_components = ~self._are_one_class(depth, left, right)
            left = left[spans_components]
            right = right[spans_components]
            self.compared_nodes += len(left)
            min_total_size = level.least_size[left] + level.least_size[right]
            is_candidate = _meets_jaccard_threshold(
                level.most_overlap(left, right), min_total_size, threshold
            )
            if not depth:
                yield from zip(
                    left[is_candidate].tolist(), right[is_candidate].tolist()
                )
                continue
            self.pruned_above_leaves += np.count_nonzero(~is_candidate)
            left = (left[is_candidate, None] * FANOUT + left_child).ravel()
            right = (right[is_candidate, None] * FANOUT + right_child).ravel()
            is_valid = (left <= right) & (right < len(self._levels[depth - 1].bitmaps))
            left, right = left[is_valid], right[is_valid]
            for start in range(0, len(left), batch_size):
                stack.append(
                    (
                        depth - 1,
                        left[start : start + batch_size],
                        right[start : start + batch_size],
                    )
                )

    def links(self, threshold: Fraction, spanning: bool) -> Iterator[tuple[int, int]]:
        """Yield index pairs of sets in different components whose exact Jaccard similarity meets the threshold.

        With ``spanning``, each edge merges its two components, so a group of n similar sets yields n - 1 edges.
        """
        for left, right in self._candidates(threshold):
            if self._classes[left] == self._classes[right]:
                continue
            left_set = self._sets[self._order[left]]
            right_set = self._sets[self._order[right]]
            if _meets_jaccard_threshold(
                len(np.intersect1d(left_set, right_set, assume_unique=True)),
                len(left_set) + len(right_set),
                threshold,
            ):
                yield self._order[left], self._order[right]
                if spanning:
                    self._classes[self._classes == self._classes[right]] = (
                        self._classes[left]
                    )
