"""Find word pairs within one edit by composing a minimal acceptor with a single-edit transducer and with itself.

The acceptor is built from a bounded set of words. The transducer copies letters, substitutes or deletes one, and
copies the rest. Each word pair has at most one path: a letter is only replaced by a greater one, an insertion is
represented as a deletion in the opposite direction, and only the last letter in a run of equal letters is deleted.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np

from filingscope.llm.batches import lengths_to_offsets, run_starts

# Transducer states. Deleting the letter with index n leads to DELETED + n. States >= EDITED are final.
MUST_EDIT, MAY_COPY, EDITED, DELETED = range(4)
_PATH_BATCH_SIZE = 1 << 16


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the ranges ``starts[i]:ends[i]`` into parallel arrays of range indices ``i`` and values."""
    range_indices = np.repeat(np.arange(len(starts)), ends - starts)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - lengths_to_offsets(ends - starts)[:-1])[range_indices],
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def _register_words(words: Sequence[str], register: dict[tuple, int]) -> int:
    """Add the states for sorted, distinct ``words`` to ``register`` and return the initial state ID.

    A state is ``(final, letter, target, letter, target, ...)``. It is registered once no later word can pass through
    it, and equivalent states are merged (Daciuk et al., 2000).
    """
    path, previous_word = [[False]], ""

    def register_suffix(depth: int) -> None:
        while len(path) > depth + 1:
            state = register.setdefault(tuple(path.pop()), len(register))
            path[-1] += (ord(previous_word[len(path) - 1]), state)

    for word in words:
        prefix_length = len(commonprefix((previous_word, word)))
        register_suffix(prefix_length)
        path += ([False] for _ in word[prefix_length:])
        path[-1][0], previous_word = True, word
    register_suffix(0)
    return register.setdefault(tuple(path[0]), len(register))


class Acceptor:
    """A minimal automaton shared by several lists of sorted, distinct words, with one ``initial`` state per list.

    The arcs of state ``s`` are ``first_arc[s]:first_arc[s + 1]``. Summing ``skipped`` along a word's path gives its
    index in its list. States are numbered by ``height``, the length of the longest word they accept.
    """

    def __init__(self, word_lists: Sequence[Sequence[str]]):
        register: dict[tuple, int] = {}
        initial = [_register_words(words, register) for words in word_lists]
        heights, word_counts, arcs = [], [], []
        for source, (num_accepted, *transitions) in enumerate(register):
            height = 0
            for letter, target in zip(transitions[::2], transitions[1::2]):
                arcs += (source, letter, target, num_accepted)
                num_accepted = num_accepted + word_counts[target]
                height = max(height, heights[target] + 1)
            heights.append(height)
            word_counts.append(num_accepted)

        height_order = np.argsort(heights, kind="stable")
        state_ids = np.argsort(height_order)
        self.initial = state_ids[initial]
        self.height = np.array(heights)[height_order]
        self.final = np.array([state[0] for state in register])[height_order]
        arc_table = np.array(arcs, np.int64).reshape(-1, 4)
        source, code_point, target, self.skipped = arc_table[
            np.argsort(state_ids[arc_table[:, 0]], kind="stable")
        ].T
        self.alphabet, self.letter = np.unique(code_point, return_inverse=True)
        self.target = state_ids[target]
        self.first_arc = np.searchsorted(
            state_ids[source], np.arange(len(state_ids) + 1)
        )
        self._arc_keys = np.append(
            state_ids[source] * len(self.alphabet) + self.letter, np.iinfo(np.int64).max
        )

    def arc_for(self, state: np.ndarray, letter: np.ndarray) -> np.ndarray:
        """Return the arc index for each (state, letter) pair, or -1 if there is no such arc."""
        keys = state * len(self.alphabet) + letter
        arcs = np.searchsorted(self._arc_keys, keys)
        return np.where(self._arc_keys[arcs] == keys, arcs, -1)


@dataclass(frozen=True)
class _Arcs:
    """Arcs of the composition. ``skipped`` has a column for each of the two acceptors."""

    source: np.ndarray
    target: np.ndarray
    skipped: np.ndarray


class Composition:
    """The acceptor-transducer-acceptor composition, in which each state is a triple of component states.

    Only reachable states are built, each once regardless of how many words pass through it. States that cannot reach
    a final state are trimmed. ``start_states`` gives the transducer's initial state for each word list.
    """

    def __init__(self, acceptor: Acceptor, start_states: np.ndarray):
        self._acceptor = acceptor
        self._shape = (
            len(acceptor.final),
            DELETED + len(acceptor.alphabet),
            len(acceptor.final),
        )
        initial = np.ravel_multi_index(
            (acceptor.initial, start_states, acceptor.initial), self._shape
        )
        layers = list(self._explore(initial))[::-1]
        self.states = np.concatenate([states for states, _ in layers])
        self._initial = np.searchsorted(self.states, initial)
        left, edit, right = np.unravel_index(self.states, self._shape)
        self._final = acceptor.final[left] & (edit >= EDITED) & acceptor.final[right]
        self._arcs = self._trimmed(layers)

    def _arcs_from(self, states: np.ndarray) -> _Arcs:
        acceptor = self._acceptor
        left, edit, right = np.unravel_index(states, self._shape)
        source, input_arcs = _expand_ranges(
            acceptor.first_arc[left], acceptor.first_arc[left + 1]
        )
        edit = edit[source]
        right = right[source]
        letter = acceptor.letter[input_arcs]

        matching_arcs = acceptor.arc_for(right, letter)
        copied = np.flatnonzero(
            (matching_arcs >= 0) & (edit != MUST_EDIT) & (edit != DELETED + letter)
        )
        deleted = np.flatnonzero(edit < EDITED)
        # Before the edit both acceptors are in the same state, so the arcs with greater letters follow the input arc.
        substitution_indices, substitution_arcs = _expand_ranges(
            input_arcs[deleted] + 1, acceptor.first_arc[right[deleted] + 1]
        )

        selected = np.concatenate([copied, deleted[substitution_indices], deleted])
        output_arcs = np.concatenate([matching_arcs[copied], substitution_arcs])
        next_edit = [
            np.minimum(edit[copied], EDITED),
            np.full(len(substitution_arcs), EDITED),
            DELETED + letter[deleted],
        ]
        next_right = np.concatenate([acceptor.target[output_arcs], right[deleted]])
        target = np.ravel_multi_index(
            (
                acceptor.target[input_arcs[selected]],
                np.concatenate(next_edit),
                next_right,
            ),
            self._shape,
        )
        skipped = acceptor.skipped[input_arcs[selected]], np.pad(
            acceptor.skipped[output_arcs], (0, len(deleted))
        )
        return _Arcs(
            source[selected], target, np.stack(skipped, axis=1, dtype=np.int32)
        )

    def _explore(self, initial: np.ndarray) -> Iterator[tuple[np.ndarray, _Arcs]]:
        """Yield reachable states and their arcs by descending height in the first acceptor, which every arc reduces."""
        pending_by_height = defaultdict(list)

        def enqueue(states: np.ndarray) -> None:
            states = _distinct(states)
            heights = self._acceptor.height[states // (self._shape[1] * self._shape[2])]
            starts = run_starts(heights)
            for height, run in zip(
                heights[starts].tolist(), np.split(states, starts[1:])
            ):
                pending_by_height[height].append(run)

        enqueue(initial)
        while pending_by_height:
            states = _distinct(
                np.concatenate(pending_by_height.pop(max(pending_by_height)))
            )
            arcs = self._arcs_from(states)
            enqueue(arcs.target)
            yield states, arcs

    def _trimmed(self, layers: list[tuple[np.ndarray, _Arcs]]) -> _Arcs:
        """Return the arcs on accepting paths, sorted by source, with source and target as indices into ``states``."""
        can_reach_final = self._final.copy()
        live_arcs = []
        for offset, (_, arcs) in zip(
            lengths_to_offsets([len(states) for states, _ in layers]), layers
        ):
            target = np.searchsorted(self.states, arcs.target)
            is_live = can_reach_final[target]
            can_reach_final[offset + arcs.source[is_live]] = True
            live_arcs.append(
                (offset + arcs.source[is_live], target[is_live], arcs.skipped[is_live])
            )
        source, target, skipped = map(np.concatenate, zip(*live_arcs))
        order = np.argsort(source)
        return _Arcs(source[order], target[order], skipped[order])

    def accepted_pairs(self, list_offsets: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of word index pairs, one pair per accepting path. List ``i`` starts at ``list_offsets[i]``."""
        first_arc = np.searchsorted(self._arcs.source, np.arange(len(self.states) + 1))
        pending = [(self._initial, np.stack([list_offsets, list_offsets], axis=1))]
        while pending:
            state, word_indices = pending.pop()
            yield word_indices[self._final[state]]
            path, arc = _expand_ranges(first_arc[state], first_arc[state + 1])
            state = self._arcs.target[arc]
            word_indices = word_indices[path] + self._arcs.skipped[arc]
            for start in range(0, len(arc), _PATH_BATCH_SIZE):
                pending.append(
                    (
                        state[start : start + _PATH_BATCH_SIZE],
                        word_indices[start : start + _PATH_BATCH_SIZE],
                    )
                )
