"""A variable-length gram index (Li, Wang and Yang 2007) over words of similar length.

A gram starts at every position of a padded word and is extended one character at a time while the
dictionary marks it as frequent. Common substrings therefore get long grams, which keeps posting
lists short. A gram depends only on its own characters, so an edit affects only the grams that
cover it.

Words are stored as rows of code points. Each word has length ``size`` or ``size + 1``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridloom.llm.arrays import to_ragged_bytes, concat_ranges, run_starts

SHORTEST, LONGEST = 2, 5
PADDING = "\0"

# Candidates are compared in batches of about this many characters to bound memory usage.
LETTERS_PER_BATCH = 1 << 20

_DICTIONARY_BITS = 20
_ROW_BITS = 24


def _extend_hashes(hashes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    return (hashes ^ hashes >> 15 ^ code_points) * np.uint32(0x9E3779B1)


def to_code_point_matrix(words: pa.Array, width: int) -> np.ndarray:
    """Return one row of code points per word, zero-padded to ``width``."""
    code_points = np.frombuffer(
        to_ragged_bytes(words)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    matrix = np.zeros((len(words), width), np.uint32)
    matrix[np.arange(width) < pc.utf8_length(words).to_numpy()[:, None]] = code_points
    return matrix


class GramDictionary:
    """Hashed set of frequent grams that must be extended. A collision only makes a gram longer."""

    def __init__(self, frequent_grams: Iterable[str]):
        grams = pa.array(frequent_grams, pa.string())
        hashes = np.ones(len(grams), np.uint32)
        lengths = pc.utf8_length(grams).to_numpy()
        for position, code_points in enumerate(
            to_code_point_matrix(grams, LONGEST - 1).T
        ):
            hashes = np.where(
                position < lengths, _extend_hashes(hashes, code_points), hashes
            )
        self._is_frequent = np.zeros(1 << _DICTIONARY_BITS, bool)
        self._is_frequent[hashes >> 32 - _DICTIONARY_BITS] = True

    def decompose(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return gram hashes and lengths. The first ``LONGEST - 1`` grams start in the padding."""
        padded = np.pad(words, ((0, 0), (LONGEST - 1, LONGEST)))
        n_grams = words.shape[1] + LONGEST
        hashes = np.ones((len(words), n_grams), np.uint32)
        lengths = np.zeros(hashes.shape, np.int8)
        should_extend = np.ones(hashes.shape, bool)
        for offset in range(LONGEST):
            if offset >= SHORTEST:
                should_extend &= self._is_frequent[hashes >> 32 - _DICTIONARY_BITS]
            hashes = np.where(
                should_extend,
                _extend_hashes(hashes, padded[:, offset : offset + n_grams]),
                hashes,
            )
            lengths += should_extend
        return hashes, lengths


def count_affected_grams(lengths: np.ndarray, size: int) -> np.ndarray:
    """Count the grams that an edit can change, for each word and position up to ``size``."""
    left_pad = LONGEST - 1
    return sum(
        lengths[:, left_pad - offset : left_pad - offset + size + 1] > offset
        for offset in range(LONGEST)
    )


def find_edit_positions(
    left: np.ndarray, right: np.ndarray, is_longer: np.ndarray
) -> np.ndarray:
    """Return each pair's first mismatch position, or -1 if not one substitution or insertion apart."""
    size = left.shape[1] - 1
    mismatches = left != right
    mismatches[:, size] = is_longer
    first_mismatch = mismatches.argmax(axis=1)
    suffix_mask = np.arange(size) >= first_mismatch[:, None]
    is_insertion = ~((left[:, :size] != right[:, 1:]) & suffix_mask).any(axis=1)
    return np.where(
        np.where(is_longer, is_insertion, mismatches.sum(axis=1) == 1),
        first_mismatch,
        -1,
    )


class GramIndex:
    """Inverted index of words keyed by cell, gram and position.

    Longer words are also indexed with their grams shifted by one position to match insertions.
    """

    def __init__(
        self, words: pa.Array, size: int, cells: np.ndarray, dictionary: GramDictionary
    ):
        self.size = size
        self.cells = cells
        self.letters = to_code_point_matrix(words, size + 1)
        self.is_longer = pc.utf8_length(words).to_numpy() > size
        self.grams, lengths = dictionary.decompose(self.letters)
        self.affected = count_affected_grams(lengths, size)
        all_rows = np.arange(len(words))
        longer_rows = np.flatnonzero(self.is_longer)
        self._keys = self._list_keys(all_rows, self.grams[:, :-1])
        shifted_keys = self._list_keys(longer_rows, self.grams[longer_rows, 1:])
        self._entries = np.sort(
            np.append(
                self._keys | all_rows[:, None], shifted_keys | longer_rows[:, None]
            )
        )

    def _list_keys(self, rows: np.ndarray, grams: np.ndarray) -> np.ndarray:
        positional_grams = grams.astype(np.int64) | np.arange(grams.shape[1]) << 32
        hashes = (positional_grams ^ self.cells[rows, None]) * 0x2545F4914F6CDD1D
        return hashes >> _ROW_BITS << _ROW_BITS

    def _merged_lists(
        self, rows: np.ndarray, bounds: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Pair each word with the words in its ``bound + 1`` shortest posting lists.

        Each pair is packed into one integer. A word one edit away is missing from at most
        ``bound`` lists, so it must appear in one of these.
        """
        keys = self._keys[rows]
        row_mask = (1 << _ROW_BITS) - 1
        starts = self._entries.searchsorted(keys)
        sizes = self._entries.searchsorted(keys | row_mask, "right") - starts
        sizes[sizes.argsort(axis=1).argsort(axis=1) > bounds[:, None]] = 0
        totals = sizes.sum(axis=1)
        batch_starts = run_starts(totals.cumsum() * keys.shape[1] // LETTERS_PER_BATCH)
        for batch in (slice(*span) for span in pairwise([*batch_starts, len(rows)])):
            candidate_rows = (
                self._entries[
                    concat_ranges(starts[batch].ravel(), sizes[batch].ravel())
                ]
                & row_mask
            )
            pairs = np.sort(
                rows[batch].repeat(totals[batch]) << _ROW_BITS | candidate_rows
            )
            yield pairs[run_starts(pairs)]

    def candidates(self, zones: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield same-cell pairs that share enough grams to be one edit apart in the left word's zone.

        ``zones`` is a per-word mask of the positions where the first mismatch may occur.
        """
        bounds = (self.affected * zones).max(axis=1)
        shorter_rows = np.flatnonzero(~self.is_longer)
        for pairs in self._merged_lists(shorter_rows, bounds[shorter_rows]):
            left, right = np.divmod(pairs, 1 << _ROW_BITS)
            keep_mask = self.is_longer[right] | (left < right)
            keep_mask &= self.cells[left] == self.cells[right]
            left, right = left[keep_mask], right[keep_mask]
            left_grams = self.grams[:, :-1].take(left, axis=0)
            right_grams = self.grams.take(right, axis=0)
            shared = (left_grams == right_grams[:, :-1]) | (
                left_grams == right_grams[:, 1:]
            ) & self.is_longer[right, None]
            within_bound = np.count_nonzero(~shared, axis=1) <= bounds[left]
            yield left[within_bound], right[within_bound]

    def near_pairs(self, zones: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the distinct candidates at edit distance 1 whose first mismatch is in the zone."""
        for left, right in self.candidates(zones):
            edit_positions = find_edit_positions(
                self.letters[left], self.letters[right], self.is_longer[right]
            )
            is_match = (edit_positions >= 0) & zones[left, edit_positions]
            yield left[is_match], right[is_match]
