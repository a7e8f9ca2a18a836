"""Tests that compare BM25 search with brute-force scoring of every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from gridloom.llm import arrays
from gridloom.llm.block_max import WandSearcher, build_shard
from gridloom.llm.bm25 import Bm25Settings, build_index, search
from gridloom.llm.top_k import TopKHits
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text

QUERY_SCHEMA = "query_id long, text string"


def count_terms_by_id(rows: list[tuple]) -> dict[int, Counter]:
    texts = dict(
        sorted((row_id, text or "") for row_id, text in rows if row_id is not None)
    )
    term_counts = {
        row_id: Counter(re.findall(r"[^\W_]+", text.lower()))
        for row_id, text in texts.items()
    }
    return {row_id: counts for row_id, counts in term_counts.items() if counts}


def brute_force_bm25(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    docs = count_terms_by_id(rows)
    doc_freqs = Counter(term for term_freqs in docs.values() for term in term_freqs)
    idf = {
        term: math.log(1 + (len(docs) - freq + 0.5) / (freq + 0.5))
        for term, freq in doc_freqs.items()
    }
    mean_length = sum(term_freqs.total() for term_freqs in docs.values()) / len(docs)
    expected = []
    for query_id, query_terms in count_terms_by_id(queries).items():
        scores = []
        for doc_id, term_freqs in docs.items():
            norm = 1.2 * (0.25 + 0.75 * term_freqs.total() / mean_length)
            term_scores = [
                idf[t] * 2.2 * term_freqs[t] / (term_freqs[t] + norm)
                for t in query_terms.keys() & term_freqs.keys()
            ]
            scores += [(-math.fsum(term_scores), doc_id)] if term_scores else []
        expected += [
            (query_id, rank, doc_id, pytest.approx(-score, rel=1e-7))
            for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return expected


@pytest.mark.parametrize(
    "settings", [Bm25Settings(), Bm25Settings(shard_bytes=40_000, block_queries=16)]
)
def test_edge_cases_match_brute_force_across_shard_sizes(spark, settings):
    rows = corpus.make_edge_case_texts() + [
        (100 + n, generate_text(n, 1 + n % 40)) for n in range(2400)
    ]
    rows += [(5000 + n, "The same KA, over and over") for n in range(600)]
    keyword_queries = [(-100 - n, generate_text(n, 1 + n % 3)) for n in range(20)]
    queries = [
        *corpus.make_edge_case_texts(),
        *rows[30::150],
        *keyword_queries,
        (-1, "unheard"),
        (-2, "tail?"),
    ]
    index = build_index(documents(spark, rows), settings)
    hits_df = search(index, documents(spark, queries, QUERY_SCHEMA), 4, settings)
    assert sorted(map(tuple, hits_df.collect())) == brute_force_bm25(rows, queries, 4)


def test_selective_query_skips_most_blocks():
    rng = random.Random(0)
    terms = np.array([[0, 1 + n % 5, rng.randrange(10, 3000)] for n in range(5000)])
    terms[[17, 4000], 2] = 9
    offsets = arrays.lengths_to_offsets(np.full(5000, 3))
    shard = build_shard(
        np.arange(5000), offsets, terms.ravel(), np.ones(terms.size, int)
    )
    doc_freqs = np.bincount(terms.ravel())

    def compute_impact(terms, frequencies, lengths):
        return np.ceil(5000 / doc_freqs[terms])

    top_k = TopKHits(np.array([1]), 2, floor=1.0)
    searcher = WandSearcher(
        top_k, np.array([0, 0]), np.array([0, 9]), shard, compute_impact
    )
    assert searcher.run().rows()["ids"].to_pylist() == [[17, 4000]]
    assert searcher.n_visits <= 2 < 20 <= searcher.n_blocks


@pytest.mark.parametrize(
    "n_documents, n_terms", [(3, 5), (700, 2), (30_000, 1), (30_000, 400)]
)
def test_multi_section_shard_matches_brute_force(n_documents, n_terms):
    rng = np.random.default_rng(n_terms)
    counts = rng.poisson(rng.random((n_documents, 1)) * 5 / np.arange(1, n_terms + 1))
    counts[:, -1] += ~counts.any(axis=1) | (np.arange(n_documents) == 0)
    query_term_mask = rng.random((600, n_terms)) < rng.random((600, 1)) ** 4
    weights = rng.integers(1, 50, n_terms)

    def compute_impact(terms, frequencies, lengths):
        return np.ceil(weights[terms] * frequencies / (frequencies + lengths / 10))

    ids = rng.permutation(n_documents)
    offsets = arrays.lengths_to_offsets((counts > 0).sum(axis=1))
    shard = build_shard(ids, offsets, counts.nonzero()[1], counts[counts > 0])
    actual = WandSearcher(
        TopKHits(np.arange(600), 5, floor=1.0),
        *query_term_mask.nonzero(),
        shard,
        compute_impact,
    ).run()

    scores = (
        query_term_mask
        @ compute_impact(np.arange(n_terms), counts, counts.sum(axis=1)[:, None]).T
    )
    expected = []
    for query_id, query_scores in enumerate(scores):
        candidates = np.flatnonzero(
            query_scores >= max(1, np.sort(query_scores)[-5:][0])
        )
        top_indices = candidates[
            np.lexsort((ids[candidates], -query_scores[candidates]))[:5]
        ]
        hits = {
            "query_id": query_id,
            "ids": ids[top_indices].tolist(),
            "scores": query_scores[top_indices].tolist(),
        }
        expected += [hits] if len(top_indices) else []
    assert actual.rows().to_pylist() == expected


def test_distinguishes_terms_with_colliding_hashes(spark):
    terms = [f"t{n * n:x}" for n in range(400_000)]
    term_by_hash = {xxhash.xxh32_intdigest(term.encode()): term for term in terms}
    pairs = (
        (term, term_by_hash[xxhash.xxh32_intdigest(term.encode())]) for term in terms
    )
    (term_a, indexed_collision), (term_b, unindexed_collision), *_ = (
        pair for pair in pairs if pair[0] != pair[1]
    )
    rows = [(1, term_a), (2, indexed_collision), (3, term_b)]
    queries_df = documents(spark, [*rows, (4, unindexed_collision)], QUERY_SCHEMA)
    hits = search(build_index(documents(spark, rows).coalesce(1)), queries_df).collect()
    assert sorted((hit.query_id, hit.doc_id) for hit in hits) == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]


def test_empty_input_or_unknown_terms_return_no_hits(spark):
    queries_df = documents(spark, [(1, "word")], QUERY_SCHEMA)
    for rows in ([], [(1, None), (2, "...")]):
        assert search(build_index(documents(spark, rows)), queries_df).collect() == []
    index = build_index(documents(spark, [(1, "word")]))
    assert search(index, queries_df.limit(0)).collect() == []
    assert (
        search(index, documents(spark, [(1, "unheard")], QUERY_SCHEMA)).collect() == []
    )
