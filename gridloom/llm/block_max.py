"""An inverted index shard and block-max WAND search over it (Ding and Suel 2011).

A shard consists of *sections* of similar documents, each with its own posting lists. A section's
documents are sorted by descending length and grouped into blocks, and all posting lists share the
same block boundaries. Scores depend on corpus-wide statistics, so the per-list and per-block
maximum scores are computed when a shard is loaded, amortized over thousands of queries.

Instead of advancing one cursor per term, the search evaluates a batch of queries per section:

- a query skips a section if the sum of its lists' maximum scores is below its ``k``-th best score;
- otherwise its short lists are scored, and a document is a *pivot* if that partial score plus the
  block maxima of the long lists can reach the threshold. Blocks without a pivot are skipped;
- in the remaining blocks, the long lists are scored in single precision first, then exactly for
  the few documents that are still candidates at the end of the section.

For a query with many terms, the sum of maxima is a very loose upper bound, so it is capped at the
highest total score of any document in the section or block. Each query searches the section with
its highest upper bound first, to raise the threshold early.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np

from gridloom.llm import arrays
from gridloom.llm.arrays import Ragged
from gridloom.llm.top_k import TopKHits

BLOCK_DOCUMENTS, SECTION_DOCUMENTS = 256, 4096
N_CLUSTERS = 6
CLUSTER_TERMS = 256
CLUSTER_PASSES = 4

# Long lists are scored with one matrix product, where a (query, document) pair costs about this
# fraction of reading a single posting. A list is long if it covers over this fraction of all pairs.
LONG_LIST_MIN_FRACTION = 1 / 200
MAX_LONG_LISTS = 1024
# Upper bound on the relative error of summing MAX_LONG_LISTS positive numbers in single precision.
ROUNDING_TOLERANCE = 2e-4

# Batch sizes that keep intermediate arrays small.
QUERIES_AT_ONCE = 512
PAIRS_AT_ONCE = 1024
POSTINGS_AT_ONCE = 1 << 15

Shard = dict[str, np.ndarray]

# Names of a section's per-document, per-list and per-posting arrays.
_SECTION_LAYOUT = (
    ("ids", "lengths"),
    ("terms", "n_postings"),
    ("places", "frequencies"),
)

# Maps (term id, term frequency, document length) to the term's score in the document. The score is
# an integer below 2**47, so it can be packed into one 64-bit word with the document index.
ImpactFunction = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
DOC_INDEX_BITS = 16


def _cluster_documents(
    doc_indices: np.ndarray, terms: np.ndarray, n_documents: int
) -> np.ndarray:
    """Run spherical k-means on the most frequent terms. Similar documents give low block maxima."""
    counts = np.bincount(terms)
    term_to_column = np.full(len(counts), CLUSTER_TERMS)
    top_terms = np.argsort(-counts, kind="stable")[:CLUSTER_TERMS]
    term_to_column[top_terms] = np.arange(len(top_terms))
    features = np.zeros((n_documents, CLUSTER_TERMS + 1), np.float32)
    features[doc_indices, term_to_column[terms]] = 1
    features /= np.linalg.norm(features, axis=1, keepdims=True)
    # Initialize centroids by farthest-first traversal, excluding the sparsest documents.
    n_nonzero = np.count_nonzero(features, axis=1)
    candidates = features[n_nonzero >= np.quantile(n_nonzero, 0.05)]
    centroids = candidates[:1]
    for _ in range(min(N_CLUSTERS, n_documents // BLOCK_DOCUMENTS) - 1):
        centroids = np.vstack(
            [centroids, candidates[(candidates @ centroids.T).max(axis=1).argmin()]]
        )
    for _ in range(CLUSTER_PASSES):
        clusters = (features @ centroids.T).argmax(axis=1)
        centroids = (np.unique(clusters)[:, None] == clusters) @ features
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return clusters


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max()))


def _invert_postings(
    doc_indices: np.ndarray, terms: np.ndarray, frequencies: np.ndarray
) -> Shard:
    """Build a section's posting lists from postings sorted by document index."""
    sorted_keys = np.sort(terms.astype(np.int64) << 32 | np.arange(len(terms)))
    terms = sorted_keys >> 32
    order = sorted_keys & 0xFFFFFFFF
    starts = arrays.run_starts(terms)
    return {
        "terms": terms[starts].astype(np.int32),
        "n_postings": _downcast(np.diff(starts, append=len(terms))),
        "places": doc_indices.take(order),
        "frequencies": _downcast(frequencies).take(order),
    }


def build_shard(
    ids: np.ndarray, offsets: np.ndarray, terms: np.ndarray, frequencies: np.ndarray
) -> Shard:
    """Build an index shard from non-empty documents, given as ragged arrays of distinct terms."""
    lengths = np.add.reduceat(frequencies, offsets[:-1])
    n_terms = np.diff(offsets)
    clusters = _cluster_documents(arrays.parent_indices(offsets), terms, len(ids))
    order = np.lexsort((-lengths, clusters))
    sections = []
    for cluster in np.split(order, arrays.run_starts(clusters[order])[1:]):
        for start in range(0, len(cluster), SECTION_DOCUMENTS):
            members = cluster[start : start + SECTION_DOCUMENTS]
            postings = arrays.concat_ranges(offsets[members], n_terms[members])
            doc_indices = np.repeat(
                np.arange(len(members), dtype=np.uint16), n_terms[members]
            )
            section = _invert_postings(
                doc_indices, terms.take(postings), frequencies.take(postings)
            )
            section.update(ids=ids[members], lengths=lengths[members])
            section["sizes"] = np.array(
                [[len(section[name]) for name, _ in _SECTION_LAYOUT]]
            )
            sections.append(section)
    return {name: np.concatenate([s[name] for s in sections]) for name in sections[0]}


def _split_sections(shard: Shard) -> list[Shard]:
    ends = np.cumsum(shard["sizes"], axis=0)[:-1]
    parts = {
        name: np.split(shard[name], ends[:, group_index])
        for group_index, names in enumerate(_SECTION_LAYOUT)
        for name in names
    }
    return [
        dict(zip(parts, values, strict=True))
        for values in zip(*parts.values(), strict=True)
    ]


class _Section:
    """A section's posting lists for the queried terms, with their ``sizes`` and ``maxima``."""

    def __init__(
        self, section_data: Shard, is_queried: np.ndarray, impact_fn: ImpactFunction
    ):
        list_indices = np.flatnonzero(is_queried.take(section_data["terms"]))
        # Sort by size so that the most frequently read lists are adjacent in memory.
        list_indices = list_indices[
            np.argsort(section_data["n_postings"].take(list_indices), kind="stable")
        ]
        self.ids = section_data["ids"]
        self.terms = section_data["terms"].take(list_indices).astype(np.intp)
        self.sizes = section_data["n_postings"].take(list_indices).astype(np.intp)
        self.block_starts = np.arange(0, len(self.ids), BLOCK_DOCUMENTS)

        postings = arrays.concat_ranges(
            arrays.lengths_to_offsets(section_data["n_postings"]).take(list_indices),
            self.sizes,
        )
        doc_indices = section_data["places"].take(postings)
        frequencies = section_data["frequencies"].take(postings)
        impacts = impact_fn(
            self.terms.repeat(self.sizes),
            frequencies,
            section_data["lengths"].take(doc_indices),
        )
        self._offsets = arrays.lengths_to_offsets(self.sizes)
        self._postings = impacts.astype(np.int64) << DOC_INDEX_BITS | doc_indices
        self.maxima = np.maximum.reduceat(impacts, self._offsets[:-1])
        self.highest_total = np.bincount(doc_indices, impacts, minlength=1).max()

    def scores(self, query_lists: Ragged) -> np.ndarray:
        """Return exact (query, document) scores by accumulating each query's postings."""
        scores = np.empty((len(query_lists), len(self.ids)), np.int64)
        sizes = self.sizes.take(query_lists.values)
        offsets = arrays.lengths_to_offsets(sizes)
        shifts = self._offsets.take(query_lists.values) - offsets[:-1]
        query_offsets = offsets[query_lists.offsets]
        row_offsets = np.arange(len(query_lists)) * len(self.ids)
        n_postings = np.diff(query_offsets)
        positions = np.arange(POSTINGS_AT_ONCE + n_postings.max(initial=0))
        batch_starts = arrays.run_starts(query_offsets[:-1] // POSTINGS_AT_ONCE)
        for start, end in pairwise([*batch_starts.tolist(), len(query_lists)]):
            list_slice = slice(query_lists.offsets[start], query_lists.offsets[end])
            indices = (shifts[list_slice] + query_offsets[start]).repeat(
                sizes[list_slice]
            )
            indices += positions[: len(indices)]
            postings = self._postings.take(indices, mode="wrap")
            np.bitwise_and(postings, (1 << DOC_INDEX_BITS) - 1, out=indices)
            indices += row_offsets[start:end].repeat(n_postings[start:end])
            postings >>= DOC_INDEX_BITS
            # Zero the rows just before accumulating so that they are in the CPU cache.
            scores[start:end] = 0
            np.add.at(scores.ravel(), indices, postings)
        return scores


class _DensePostingLists:
    """A subset of a section's posting lists, stored as a dense (list, document) matrix."""

    def __init__(self, section: _Section, list_indices: np.ndarray):
        self._exact = section.scores(
            Ragged(list_indices, np.arange(len(list_indices) + 1))
        )
        self._rounded = self._exact.astype(np.float32)
        self._maxima = np.maximum.reduceat(self._rounded, section.block_starts, axis=1)
        self._totals = np.maximum.reduceat(
            self._exact.sum(axis=0), section.block_starts
        )

    def selectors(self, query_lists: Ragged) -> np.ndarray:
        """Return a (query, list) indicator matrix that is 1 where the query uses the list."""
        selectors = np.zeros((len(query_lists), len(self._exact)), np.float32)
        selectors[arrays.parent_indices(query_lists.offsets), query_lists.values] = 1
        return selectors

    def bounds(self, selectors: np.ndarray) -> np.ndarray:
        """Return an upper bound on the document score for each query and block."""
        return np.minimum(
            selectors @ self._maxima * (1 + ROUNDING_TOLERANCE), self._totals
        )

    def estimates(self, selectors: np.ndarray, block: slice) -> np.ndarray:
        """Return single-precision (query, document) scores for one block."""
        return selectors @ self._rounded[:, block]

    def scores(self, query_lists: Ragged, doc_indices: np.ndarray) -> np.ndarray:
        """Return the exact score of each query against its corresponding document."""
        flat_indices = query_lists.values * self._exact.shape[1] + np.repeat(
            doc_indices, query_lists.lengths
        )
        return query_lists.reduce(np.add, self._exact.take(flat_indices))


class WandSearcher:
    """Searches one shard for a block of queries.

    ``queries`` and ``terms`` are parallel arrays of query indices and shard-local term ids, sorted
    by query. ``n_visits`` counts the (query, block) pairs that were not skipped.
    """

    def __init__(
        self,
        top_hits: TopKHits,
        queries: np.ndarray,
        terms: np.ndarray,
        shard: Shard,
        impact_fn: ImpactFunction,
    ):
        self._best = top_hits
        self._n_terms = shard["terms"].max() + 1
        self.n_visits = 0
        offsets = np.searchsorted(queries, np.arange(len(top_hits.floors) + 1))
        self._asked = Ragged(terms.astype(np.intp), offsets)
        is_queried = np.bincount(self._asked.values, minlength=self._n_terms) > 0
        self._sections = [
            _Section(data, is_queried, impact_fn) for data in _split_sections(shard)
        ]
        self.n_blocks = sum(len(section.block_starts) for section in self._sections)

        # Initial threshold: a term with k postings guarantees k hits at or above its minimum score.
        has_k_postings = is_queried & (
            np.bincount(shard["terms"], shard["n_postings"]) >= top_hits.k
        )
        min_scores = impact_fn(
            np.flatnonzero(has_k_postings), 1, shard["lengths"].max()
        )
        np.maximum(
            top_hits.floors,
            self._per_query(np.maximum, has_k_postings, min_scores),
            out=top_hits.floors,
        )

    def _per_query(
        self, operation: np.ufunc, terms: np.ndarray, scores: np.ndarray
    ) -> np.ndarray:
        term_scores = np.zeros(self._n_terms)
        term_scores[terms] = scores
        return self._asked.reduce(operation, term_scores.take(self._asked.values))

    def _renumbered(
        self, query_terms: Ragged, terms: np.ndarray, new_ids: np.ndarray
    ) -> Ragged:
        """Filter each query's terms to those in ``terms`` and remap them to ``new_ids``."""
        id_map = np.full(self._n_terms, -1, np.int32)
        id_map[terms] = new_ids
        new_ids = id_map.take(query_terms.values)
        matched = np.flatnonzero(new_ids >= 0)
        return Ragged(
            new_ids.take(matched).astype(np.intp),
            np.searchsorted(matched, query_terms.offsets),
        )

    def _search_section(self, section: _Section, queries: np.ndarray) -> None:
        query_terms = self._asked.take(queries)
        terms = section.terms
        n_pairs = (
            np.bincount(query_terms.values, minlength=self._n_terms)[terms]
            * section.sizes
        )
        eligible = np.flatnonzero(
            n_pairs > LONG_LIST_MIN_FRACTION * len(queries) * len(section.ids)
        )
        long_indices = eligible[np.argsort(-n_pairs[eligible])[:MAX_LONG_LISTS]]
        short_indices = np.delete(np.arange(len(terms)), long_indices)
        query_short_lists = self._renumbered(
            query_terms, terms[short_indices], short_indices
        )
        query_long_lists = self._renumbered(
            query_terms, terms[long_indices], np.arange(len(long_indices))
        )
        dense_lists = _DensePostingLists(section, long_indices)
        for batch_start in range(0, len(queries), QUERIES_AT_ONCE):
            batch = slice(batch_start, batch_start + QUERIES_AT_ONCE)
            batch_queries = queries[batch]
            batch_long_lists = query_long_lists[batch]
            partial_scores = section.scores(query_short_lists[batch])
            candidates = self._contenders(
                self._best.floors[batch_queries],
                partial_scores,
                dense_lists,
                batch_long_lists,
            )
            for start in range(0, len(candidates[0]), PAIRS_AT_ONCE):
                rows, doc_indices = (
                    column[start : start + PAIRS_AT_ONCE] for column in candidates
                )
                scores = partial_scores[rows, doc_indices] + dense_lists.scores(
                    batch_long_lists.take(rows), doc_indices
                )
                self._best.offer(batch_queries[rows], section.ids[doc_indices], scores)

    def _contenders(
        self,
        thresholds: np.ndarray,
        partial_scores: np.ndarray,
        dense_lists: _DensePostingLists,
        query_lists: Ragged,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (row, document) indices that may reach the top k once long lists are added."""
        selectors = dense_lists.selectors(query_lists)
        k = self._best.k
        starts = np.arange(0, partial_scores.shape[1], BLOCK_DOCUMENTS)
        bounds = np.maximum.reduceat(
            partial_scores, starts, axis=1
        ) + dense_lists.bounds(selectors)
        top_scores = np.zeros((len(thresholds), k), np.float32)
        candidates = []
        for block_index in np.argsort(-bounds.sum(axis=0)):
            rows = np.flatnonzero(bounds[:, block_index] >= thresholds)
            self.n_visits += len(rows)
            block = slice(starts[block_index], starts[block_index] + BLOCK_DOCUMENTS)
            estimates = dense_lists.estimates(selectors[rows], block)
            estimates += partial_scores[rows, block].astype(np.float32)

            has_candidate = estimates.max(axis=1) >= thresholds[rows] * (
                1 - ROUNDING_TOLERANCE
            )
            rows = rows[has_candidate]
            estimates = estimates[has_candidate]
            top_scores[rows] = np.partition(
                np.hstack([top_scores[rows], estimates]), -k, axis=1
            )[:, -k:]
            thresholds[rows] = np.maximum(
                thresholds[rows], top_scores[rows, 0] * (1 - ROUNDING_TOLERANCE)
            )
            flat_indices = np.flatnonzero(
                estimates >= thresholds[rows, None] * (1 - ROUNDING_TOLERANCE)
            )
            row_indices, doc_indices = np.divmod(flat_indices, estimates.shape[1])
            candidates.append(
                (
                    rows[row_indices],
                    block.start + doc_indices,
                    estimates.take(flat_indices),
                )
            )
        rows, doc_indices, estimates = map(
            np.concatenate, zip(*candidates, strict=True)
        )
        meets_threshold = estimates >= thresholds[rows] * (1 - ROUNDING_TOLERANCE)
        return np.divmod(
            np.sort((rows * partial_scores.shape[1] + doc_indices)[meets_threshold]),
            partial_scores.shape[1],
        )

    def run(self) -> TopKHits:
        """Search the shard and return the updated top-k hits."""
        max_score_sums = [
            self._per_query(np.add, section.terms, section.maxima)
            for section in self._sections
        ]
        bounds = np.minimum(
            np.transpose(max_score_sums),
            [section.highest_total for section in self._sections],
        )
        is_best_section = bounds.argmax(axis=1)[:, None] == np.arange(
            len(self._sections)
        )
        for pass_mask in (is_best_section, ~is_best_section):
            for section_index in np.argsort(-bounds.sum(axis=0)):
                active_queries = np.flatnonzero(
                    pass_mask[:, section_index]
                    & (bounds[:, section_index] >= self._best.floors)
                )
                if len(active_queries):
                    self._search_section(self._sections[section_index], active_queries)
        return self._best
