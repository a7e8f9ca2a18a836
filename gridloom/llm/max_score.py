"""A ranked index shard, searched using MaxScore (Turtle and Flood 1995) with term-pair bounds.

A term's *impact* on a document is its weight times a saturation that grows with term frequency.
MaxScore fully scans only the posting lists of the essential terms: the highest-weighted query
terms, at least one of which a document needs to reach the score threshold. The contribution of the
other terms is bounded by the sum of their maximum impacts. That bound is loose, because two terms
rarely have their maximum impact in the same document. For selected term pairs, the shard therefore
stores the top entries of their intersection list by joint impact, and a query's upper bound uses
the joint maximum wherever it is tighter (after Kumar, Punera, Suel and Vassilvitskii 2009).

All scores are integers, so bounds and ties are exact.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridloom.llm.arrays import (
    to_binary_array,
    to_ragged_bytes,
    parent_indices,
    concat_ranges,
    run_starts,
    split_words,
)

# Fixed-point BM25: k1 in tenths, b in percent, and the saturation at infinite term frequency.
K1_TENTHS = 8
B_PERCENT = 90
FULL_SATURATION = 1_000_000

PAIR_LIST_HEAD_SIZE = 4
POSTINGS_PER_RUN = 1 << 19

# Terms consist of lowercased ASCII alphanumerics and non-ASCII code points. Other bytes map to 0.
_TERM_TRANSLATION_TABLE = bytes(
    b if b > 127 or bytes([b]).isalnum() else 0 for b in range(256)
).lower()


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


@dataclass
class Postings:
    """Per-term posting lists: ``docs`` in ascending order, with term frequencies in ``counts``."""

    ids: np.ndarray
    lengths: np.ndarray
    term_bytes: np.ndarray
    term_offsets: np.ndarray
    offsets: np.ndarray
    docs: np.ndarray
    counts: np.ndarray

    @classmethod
    def of_texts(cls, ids: np.ndarray, texts: pa.Array) -> "Postings":
        """Tokenize the full texts and build their posting lists."""
        data, offsets = to_ragged_bytes(texts)
        data = np.frombuffer(
            data.tobytes().translate(_TERM_TRANSLATION_TABLE), np.uint8
        )
        terms, doc_offsets = split_words(data, offsets, data > 0)
        occurrences = np.sort(
            terms.indices.to_numpy().astype(np.int64) * len(ids)
            + parent_indices(doc_offsets)
        )
        posting_starts = run_starts(occurrences)
        term_ids, docs = np.divmod(occurrences[posting_starts], len(ids))
        list_offsets = np.append(run_starts(term_ids), len(docs))
        counts = np.diff(posting_starts, append=len(occurrences))
        term_bytes, term_offsets = to_ragged_bytes(terms.dictionary)
        downcast_arrays = map(_downcast, (term_offsets, list_offsets, docs, counts))
        return cls(ids, np.diff(doc_offsets), term_bytes, *downcast_arrays)

    @property
    def terms(self) -> pa.Array:
        """The vocabulary, in posting list order."""
        return to_binary_array(self.term_bytes, self.term_offsets).cast(pa.string())

    def numbers(self, terms: pa.Array) -> np.ndarray:
        """Return each term's id (its posting list index), or -1 if it is not in the vocabulary."""
        return pc.index_in(terms, self.terms).fill_null(-1).to_numpy().astype(np.int64)

    def extents(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and length of each term's posting list."""
        starts = self.offsets[terms].astype(np.int64)
        return starts, self.offsets[terms + 1] - starts


@dataclass
class Shard(Postings):
    """Postings plus corpus-dependent data: length ``norms``, per-term maxima and pair lists.

    A pair is keyed by ``lighter << 32 | heavier``, the ids of its lower- and higher-weighted terms.
    Its row in ``pair_docs`` and ``pair_impacts`` holds the top entries of its intersection list, so
    the first impact is the joint maximum. Rows are zero-padded.
    """

    norms: np.ndarray
    max_saturations: np.ndarray = None
    pairs: np.ndarray = None
    pair_docs: np.ndarray = None
    pair_impacts: np.ndarray = None

    @classmethod
    def of_postings(
        cls, postings: Postings, n_docs: int, n_terms: int, pairs: pa.Table
    ) -> "Shard":
        """Build a shard. ``pairs`` has ``lighter`` and ``heavier`` term columns and their weights."""
        relative_lengths = [
            B_PERCENT * length * n_docs // n_terms
            for length in postings.lengths.tolist()
        ]
        shard = cls(
            **vars(postings),
            norms=100 - B_PERCENT + np.array(relative_lengths, np.int64),
        )
        saturations = shard.saturations(slice(None))
        shard.max_saturations = _downcast(
            np.maximum.reduceat(saturations, shard.offsets[:-1])
        )
        shard._intersect(pairs, saturations)
        return shard

    def saturations(self, postings: np.ndarray | slice) -> np.ndarray:
        """Return the BM25 term frequency saturation of the given postings."""
        counts = 1000 * self.counts[postings].astype(np.int64)
        return (
            FULL_SATURATION
            * counts
            // (counts + K1_TENTHS * self.norms[self.docs[postings]])
        )

    def _intersect(self, pairs: pa.Table, saturations: np.ndarray) -> None:
        lighter = self.numbers(pairs["lighter"])
        heavier = self.numbers(pairs["heavier"])
        valid_rows = np.flatnonzero((lighter >= 0) & (heavier >= 0))
        valid_rows = valid_rows[np.lexsort((heavier[valid_rows], lighter[valid_rows]))]
        lighter = lighter[valid_rows]
        lighter_weights = pairs["lighter_weight"].to_numpy()[valid_rows]
        heavier = heavier[valid_rows]
        heavier_weights = pairs["heavier_weight"].to_numpy()[valid_rows]
        self.pairs = lighter << 32 | heavier
        self.pair_docs = np.zeros(
            (len(valid_rows), PAIR_LIST_HEAD_SIZE), self.docs.dtype
        )
        self.pair_impacts = np.zeros(self.pair_docs.shape, np.int64)

        keys, (starts, sizes) = parent_indices(
            self.offsets
        ) << 32 | self.docs, self.extents(heavier)
        for begin, end in pairwise(
            [*run_starts(sizes.cumsum() // POSTINGS_PER_RUN), len(sizes)]
        ):
            pair_idx = np.arange(begin, end).repeat(sizes[begin:end])
            heavier_idx = concat_ranges(starts[begin:end], sizes[begin:end])
            probe_keys = lighter[pair_idx] << 32 | self.docs[heavier_idx]
            lighter_idx = keys.searchsorted(probe_keys, "right") - 1
            matched = keys[lighter_idx] == probe_keys
            pair_idx = pair_idx[matched]
            lighter_idx = lighter_idx[matched]
            heavier_idx = heavier_idx[matched]
            joint_impacts = lighter_weights[pair_idx] * saturations[lighter_idx]
            joint_impacts += heavier_weights[pair_idx] * saturations[heavier_idx]
            rank = np.arange(len(pair_idx)) - pair_idx.searchsorted(pair_idx)
            in_head = rank < PAIR_LIST_HEAD_SIZE
            top_idx = np.lexsort((-joint_impacts, pair_idx))[in_head]
            self.pair_docs[pair_idx[in_head], rank[in_head]] = self.docs[
                heavier_idx[top_idx]
            ]
            self.pair_impacts[pair_idx[in_head], rank[in_head]] = joint_impacts[top_idx]

    def _pair_lists(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of terms that have a pair list with the next term, and the list rows."""
        keys = terms[:-1] << 32 | terms[1:]
        rows = self.pairs.searchsorted(keys)
        positions = np.flatnonzero(self.pairs.searchsorted(keys, "right") > rows)
        return positions, rows[positions]

    def bounds(self, terms: np.ndarray, weights: np.ndarray) -> list[int]:
        """Return upper bounds on a document's score from the first 0, 1, 2, ... terms.

        Each bound is the minimum over all ways to cover the prefix with single terms and indexed
        pairs. A pair's bound also accounts for documents that contain only one of its terms.
        """
        max_impacts = weights * self.max_saturations[terms]
        pair_bounds, (positions, rows) = max_impacts[:-1] + max_impacts[
            1:
        ], self._pair_lists(terms)
        single_term_bounds = np.maximum(
            max_impacts[positions], max_impacts[positions + 1]
        )
        pair_bounds[positions] = np.maximum(
            self.pair_impacts[rows, 0], single_term_bounds
        )
        bounds = [0, *max_impacts[:1].tolist()]
        for term_bound, pair_bound in zip(
            max_impacts[1:].tolist(), pair_bounds.tolist(), strict=True
        ):
            bounds.append(min(bounds[-1] + term_bound, bounds[-2] + pair_bound))
        return bounds

    def _add_impacts(
        self, term: int, weight: int, docs: np.ndarray, scores: np.ndarray
    ) -> None:
        """Add a term's impacts to ``scores`` in place, using binary search to avoid a full scan."""
        start, end = self.offsets[term : term + 2].tolist()
        positions = start + self.docs[start : end - 1].searchsorted(docs)
        has_term = self.docs[positions] == docs
        scores[has_term] += weight * self.saturations(positions[has_term])

    def first_floor(self, terms: np.ndarray, weights: np.ndarray, k: int) -> int:
        """Return an initial score threshold that at least ``k`` documents reach.

        This is the k-th best score among the top pair list documents, or 0 if there are too few.
        """
        _, rows = self._pair_lists(terms)
        top_idx = self.pair_impacts[rows].ravel().argsort()[-PAIR_LIST_HEAD_SIZE * k :]
        docs = np.unique(self.pair_docs[rows].ravel()[top_idx])
        if len(docs) < k:
            return 0
        scores = np.zeros(len(docs), np.int64)
        for term, weight in zip(terms.tolist(), weights.tolist(), strict=True):
            self._add_impacts(term, weight, docs, scores)
        return int(np.partition(scores, -k)[-k])

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int, floor: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` documents scoring at least ``floor``.

        ``floor`` must be positive. ``terms`` are term ids in ascending order of weight.
        """
        bounds = self.bounds(terms, weights)
        n_non_essential = np.searchsorted(bounds, floor) - 1
        starts, sizes = self.extents(terms[n_non_essential:])
        essential_postings = concat_ranges(starts, sizes)
        scores = np.zeros(len(self.ids), np.int64)
        impacts = weights[n_non_essential:].repeat(sizes) * self.saturations(
            essential_postings
        )
        np.add.at(scores, self.docs[essential_postings], impacts)
        docs = np.flatnonzero(scores).astype(self.docs.dtype)
        scores = scores[docs]
        for n_remaining in range(n_non_essential, -1, -1):
            is_candidate = scores + bounds[n_remaining] >= floor
            docs = docs[is_candidate]
            scores = scores[is_candidate]
            if not (n_remaining and len(docs)):
                break
            self._add_impacts(
                terms[n_remaining - 1], weights[n_remaining - 1], docs, scores
            )
        top_k = np.lexsort((self.ids[docs], -scores))[:k]
        return self.ids[docs[top_k]], scores[top_k]
