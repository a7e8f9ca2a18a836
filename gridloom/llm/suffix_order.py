"""Blockwise suffix sorting with a difference cover (Kärkkäinen 2007), run within a single task.

The *sample* is the set of positions whose residue modulo ``COVER_PERIOD`` is in
``DIFFERENCE_COVER``. For any two positions, some shift smaller than the period moves both into the
sample. Once the sampled suffixes are ranked, comparing any two suffixes takes at most
``COVER_PERIOD`` bytes and one pair of ranks, regardless of the length of their common prefix. The
suffix array can therefore be built one small bucket at a time and is never fully held in memory.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Every residue modulo the period is the difference of two elements of the cover.
COVER_PERIOD = 64
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

SUFFIXES_PER_BUCKET = 1 << 16
SPLITTER_CANDIDATES = 127

_IS_SAMPLED = np.isin(np.arange(COVER_PERIOD), DIFFERENCE_COVER)
_COVER_INDEX = np.cumsum(_IS_SAMPLED) - 1
_IS_SAMPLED_AFTER_SHIFT = _IS_SAMPLED[
    np.add.outer(np.arange(COVER_PERIOD), np.arange(COVER_PERIOD)) % COVER_PERIOD
]
_SHIFTS = (_IS_SAMPLED_AFTER_SHIFT[:, None] & _IS_SAMPLED_AFTER_SHIFT[None, :]).argmax(
    axis=2
)


class _PartialOrder:
    """An ordering of positions that is refined one sort key at a time.

    ``slots`` holds the indices into ``order`` that are still tied with a neighbour. For each of
    them, ``groups`` holds the first index of its tie group.
    """

    def __init__(self, positions: np.ndarray):
        self.order = positions.copy()
        self.slots = np.arange(len(positions))
        self.groups = np.zeros(len(positions), np.int64)

    def tied(self) -> np.ndarray:
        return self.order[self.slots]

    def refine(self, keys: np.ndarray) -> None:
        """Sort each tie group by ``keys``, which has one entry per ``tied`` position."""
        same_group = self.groups[1:] == self.groups[:-1]
        is_unsorted = np.zeros(len(self.order), bool)
        is_unsorted[self.groups[1:][same_group & (keys[1:] < keys[:-1])]] = True
        unsorted_idx = np.flatnonzero(is_unsorted[self.groups])
        by_key = unsorted_idx[np.argsort(keys[unsorted_idx])]
        by_group = np.sort(self.groups[by_key] << 32 | np.arange(len(unsorted_idx)))
        sorted_idx = by_key[by_group & 0xFFFFFFFF]
        self.order[self.slots[unsorted_idx]] = self.order[self.slots[sorted_idx]]
        keys[unsorted_idx] = keys[sorted_idx]

        is_group_start = np.ones(len(keys) + 1, bool)
        is_group_start[1:-1] = ~same_group | (keys[1:] != keys[:-1])
        still_tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        self.slots = self.slots[still_tied]
        self.groups = np.maximum.accumulate(self.slots * is_group_start[still_tied])

    def ranks(self) -> np.ndarray:
        """Return the rank of each position in ``order``. Ties share the lowest rank."""
        ranks = np.arange(len(self.order))
        ranks[self.slots] = self.groups
        return ranks


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return (
        positions // COVER_PERIOD * len(DIFFERENCE_COVER)
        + _COVER_INDEX[positions % COVER_PERIOD]
    )


class SuffixSorter:
    """Sorts selected suffixes of a byte array."""

    def __init__(self, data: np.ndarray):
        self._data = np.concatenate([data, np.zeros(3 * COVER_PERIOD, np.uint8)])
        # Overlapping view that reads the eight bytes starting at each position as a uint64.
        self._eights = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        self._sample_ranks = self._rank_sample(len(data))

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        return self._eights[positions].byteswap()

    def _by_first_period(self, positions: np.ndarray) -> _PartialOrder:
        ordering = _PartialOrder(positions)
        for depth in range(0, COVER_PERIOD, 8):
            ordering.refine(self._keys(ordering.tied() + depth))
        return ordering

    def _rank_sample(self, n_bytes: int) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling.

        This works because a sampled position shifted by a multiple of the period is also sampled.
        """
        sample = np.add.outer(
            np.arange(0, n_bytes + COVER_PERIOD, COVER_PERIOD), DIFFERENCE_COVER
        ).ravel()
        ordering = self._by_first_period(sample)
        ranks = np.empty_like(sample)
        depth = COVER_PERIOD
        while True:
            ranks[_sample_index(ordering.order)] = ordering.ranks()
            if not len(ordering.slots):
                return ranks
            shifted = ordering.tied() + depth
            shifted_ranks = ranks.take(_sample_index(shifted), mode="clip")
            ordering.refine(np.where(shifted < n_bytes, shifted_ranks, -shifted))
            depth *= 2

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffix pairs that share their first ``COVER_PERIOD`` bytes. Return -1, 0 or 1."""
        shift = _SHIFTS[left % COVER_PERIOD, right % COVER_PERIOD]
        ranks = self._sample_ranks
        return np.sign(
            ranks[_sample_index(left + shift)] - ranks[_sample_index(right + shift)]
        )

    def _sorted(self, positions: np.ndarray) -> np.ndarray:
        """Radix sort on the first ``COVER_PERIOD`` bytes, then quicksort all tie groups at once."""
        ordering = self._by_first_period(positions)
        rng = np.random.default_rng(0)
        while len(ordering.slots):
            group_sizes = np.bincount(ordering.groups)[ordering.groups]
            pivots = ordering.order[
                ordering.groups + (group_sizes * rng.random()).astype(np.int64)
            ]
            ordering.refine(self._compare_tied(ordering.tied(), pivots))
        return ordering.order

    def _precede(self, positions: np.ndarray, splitter: np.int64) -> np.ndarray:
        is_before = np.zeros(len(positions), bool)
        tied = np.arange(len(positions))
        for depth in range(0, COVER_PERIOD, 8):
            keys = self._keys(positions[tied] + depth)
            splitter_key = self._keys(splitter + depth)
            is_before[tied] = keys < splitter_key
            tied = tied[keys == splitter_key]
        is_before[tied] = self._compare_tied(positions[tied], splitter) < 0
        return is_before

    def buckets(
        self, positions: np.ndarray, bucket_size: int = SUFFIXES_PER_BUCKET
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of ``positions`` in order, in chunks of up to ``bucket_size``."""
        if len(positions) <= bucket_size:
            yield self._sorted(positions)
            return
        candidates = self._sorted(
            positions[:: max(1, len(positions) // SPLITTER_CANDIDATES)]
        )
        is_before = self._precede(positions, candidates[len(candidates) // 2])
        yield from self.buckets(positions[is_before], bucket_size)
        yield from self.buckets(positions[~is_before], bucket_size)

    def repeated(
        self, positions: np.ndarray, length: int, bucket_size: int = SUFFIXES_PER_BUCKET
    ) -> Iterator[np.ndarray]:
        """Yield the positions that share a ``length``-byte prefix with another of ``positions``."""
        windows = sliding_window_view(self._data, length)
        previous = positions[:0]
        for bucket in self.buckets(positions, bucket_size):
            order = np.concatenate([previous, bucket])
            previous = bucket[-1:]
            last_bytes = self._data[order + length - 1]
            match_idx = np.flatnonzero(last_bytes[1:] == last_bytes[:-1])
            match_idx = match_idx[
                (windows[order[match_idx]] == windows[order[match_idx + 1]]).all(axis=1)
            ]
            yield order[np.concatenate([match_idx, match_idx + 1])]
