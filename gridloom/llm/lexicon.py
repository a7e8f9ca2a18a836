"""A lexicon mapping words to token ids, as a minimal acyclic transducer (Mihov and Maurel 2001).

Each arc consumes a byte or the end-of-word marker and emits the ids that are determined at that
point. Words share prefixes as in a trie and, because ids are emitted as early as possible, suffixes
too. The automaton is serialized as one flat array that is read directly from a memory-mapped file.
"""

from collections.abc import Iterable, Sequence
from itertools import chain
from os.path import commonprefix

import numpy as np

from gridloom.llm.arrays import lengths_to_offsets, concat_ranges

# An arc's key is ``state << LABEL_BITS | label``. The label is 0 for end of word, else byte + 1.
LABEL_BITS = 9
MAX_STATES = (1 << (32 - LABEL_BITS)) - 1

Arc = tuple[int, tuple[int, ...], int]


def _build_minimal_states(
    entries: Iterable[tuple[bytes, Sequence[int]]],
) -> list[tuple[Arc, ...]]:
    """Return each state's (label, output, target) arcs. The last state is the start state."""
    state_ids: dict[tuple[Arc, ...], int] = {}
    path: list[list[Arc]] = [[]]

    def freeze_suffix(suffix: bytes) -> None:
        """Merge the suffix's states with equivalent ones, since no later word can modify them."""
        for byte in reversed(suffix):
            arcs = path.pop()
            common_output = (
                commonprefix([arc[1] for arc in arcs]) if len(arcs) > 1 else arcs[0][1]
            )
            state = tuple(
                [
                    (label, ids[len(common_output) :], target)
                    for label, ids, target in arcs
                ]
            )
            path[-1].append(
                (byte + 1, common_output, state_ids.setdefault(state, len(state_ids)))
            )

    previous_word = b""
    for word, ids in sorted(entries):
        prefix_length = len(commonprefix([previous_word, word]))
        freeze_suffix(previous_word[prefix_length:])
        path.extend([] for _ in word[prefix_length:])
        path[-1].append((0, tuple(ids), 0))
        previous_word = word
    freeze_suffix(previous_word)
    return [*state_ids, tuple(path[0])]


def compile_lexicon(entries: Iterable[tuple[bytes, Sequence[int]]]) -> np.ndarray:
    """Compile distinct words and their ids into an array: five section sizes, then the sections."""
    states = _build_minimal_states(entries)
    if len(states) > MAX_STATES:
        raise ValueError(f"a lexicon can have at most {MAX_STATES} states")
    outputs = {(): 0}
    arcs = (
        (state_id << LABEL_BITS | label, target, outputs.setdefault(ids, len(outputs)))
        for state_id, state in enumerate(states)
        for label, ids, target in state
    )
    # The sentinel arc never matches. It keeps binary searches in bounds and targets the start state.
    sentinel = (0xFFFFFFFF, len(states) - 1, 0)
    sections = [
        *np.fromiter(chain(arcs, [sentinel]), (np.uint32, 3)).T,
        lengths_to_offsets(np.fromiter(map(len, outputs), np.int64)),
        np.fromiter(chain.from_iterable(outputs), np.uint32),
    ]
    return np.concatenate([list(map(len, sections)), *sections]).astype("<u4")


class Lexicon:
    """Zero-copy word lookup over an array built by ``compile_lexicon``."""

    def __init__(self, compiled: np.ndarray):
        sections = np.split(
            np.asarray(compiled[5:]), np.cumsum(compiled[:4], dtype=np.int64)
        )
        self._keys, self._targets, self._outputs, self._output_offsets, self._ids = (
            sections
        )

    @classmethod
    def mapped(cls, path: str) -> "Lexicon":
        """Memory-map a lexicon file, so all processes on a machine share its pages."""
        return cls(np.memmap(path, "<u4", "r"))

    @property
    def n_states(self) -> int:
        """The number of states in the automaton."""
        return int(self._targets[-1]) + 1

    def look_up(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Look up a ragged array of words in one vectorized traversal of the automaton.

        Returns a mask of the words found, followed by parallel arrays of word indices and token
        ids. Each word's ids are in order, but ids of different words are interleaved.
        """
        found = np.zeros(len(offsets) - 1, bool)
        labels = np.insert(data.astype(np.uint32) + 1, offsets[1:], 0)
        word_indices = np.arange(len(found))
        positions = offsets[:-1] + word_indices
        states = np.full(len(word_indices), self._targets[-1])
        emitted = [(word_indices[:0], self._outputs[:0])]
        while len(word_indices):
            keys = states << LABEL_BITS | labels[positions]
            arcs = np.searchsorted(self._keys, keys)
            matched = self._keys[arcs] == keys
            at_end = labels[positions] == 0
            found[word_indices[matched & at_end]] = True
            has_output = matched & (self._outputs[arcs] > 0)
            emitted.append((word_indices[has_output], self._outputs[arcs[has_output]]))
            active = matched & ~at_end
            word_indices = word_indices[active]
            positions = positions[active] + 1
            states = self._targets[arcs[active]]

        word_indices, outputs = map(np.concatenate, zip(*emitted, strict=True))
        word_indices, outputs = (
            word_indices[found[word_indices]],
            outputs[found[word_indices]],
        )
        starts = self._output_offsets[outputs].astype(np.int64)
        lengths = self._output_offsets[outputs + 1] - starts
        return (
            found,
            np.repeat(word_indices, lengths),
            self._ids[concat_ranges(starts, lengths)],
        )
