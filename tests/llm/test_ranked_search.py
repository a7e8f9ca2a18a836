"""Test ranked search against brute-force scoring of every document. All texts are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from gridloom.llm import max_score, ranked_search
from gridloom.llm.max_score import Postings, Shard
from gridloom.llm.ranked_search import TERM_PATTERN, build_index, search
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_texts,
    generate_text,
    collect_sorted_rows,
)

QUERY_SCHEMA = "query_id long, text string"


def extract_terms(text):
    return re.findall(TERM_PATTERN, (text or "").encode().lower().decode())


def compute_impacts(texts):
    """Return the IDF weight of each term and the term impact scores of each document."""
    term_counts = [Counter(extract_terms(text)) for text in texts]
    n_docs = sum(map(bool, term_counts))
    n_terms = sum(map(Counter.total, term_counts))
    doc_freqs = Counter(term for counts in term_counts for term in counts)
    weights = {
        t: int(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
        for t, n in doc_freqs.items()
    }

    def compute_doc_impacts(counts):
        norm = 10 + 90 * counts.total() * n_docs // n_terms
        return {
            t: weights[t] * (10**9 * tf // (1000 * tf + 8 * norm))
            for t, tf in counts.items()
        }

    return weights, list(map(compute_doc_impacts, term_counts))


def brute_force_search(rows, queries, k):
    query_terms, hits, (_, doc_impacts) = (
        defaultdict(set),
        [],
        compute_impacts(text for _, text in rows),
    )
    for query_id, text in queries:
        query_terms[query_id].update(extract_terms(text))
    for query_id, terms in query_terms.items():
        scored = [
            (row[0], sum(impacts.get(t, 0) for t in terms))
            for row, impacts in zip(rows, doc_impacts)
        ]
        scored.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        hits += [
            (query_id, rank, *hit) for rank, hit in enumerate(scored[:k], 1) if hit[1]
        ]
    return sort_rows(hits)


def run_search(spark, rows, queries, k, log=None, **options):
    queries_df = documents(spark, queries, QUERY_SCHEMA)
    log = queries_df if log is None else documents(spark, log, QUERY_SCHEMA)
    hits_df = search(build_index(documents(spark, rows), log, **options), queries_df, k)
    return collect_sorted_rows(hits_df, "query_id", "rank", "doc_id", "score")


def generate_skewed_texts(seed, n_texts, length_range):
    rng = random.Random(seed)
    vocabulary = [f"w{n}" for n in range(2000)]
    zipf_weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    return [
        " ".join(rng.choices(vocabulary, zipf_weights, k=rng.randint(*length_range)))
        for _ in range(n_texts)
    ]


@pytest.mark.parametrize("k", [1, 30])
def test_edge_case_documents_and_queries_match_brute_force(spark, k):
    rows = [
        *make_edge_case_texts(),
        (20, "École ÉCOLE école_x 7UP"),
        (21, "la " * 70_000),
    ]
    queries = [
        *rows,
        (30, "unknownword"),
        (31, "7up ÉCOLE"),
        (31, "la LA"),
        (32, generate_text(9, 9000)),
    ]
    assert run_search(spark, rows, queries, k, shard_bytes=900) == brute_force_search(
        rows, queries, k
    )


@pytest.mark.parametrize("n_logged", [0, 40])
def test_threshold_and_pair_pruning_preserve_hits_and_ties(
    spark, monkeypatch, n_logged
):
    monkeypatch.setattr(ranked_search, "TERMS_PER_QUERY_BLOCK", 200)
    texts = generate_skewed_texts(0, 1000, (5, 80))
    rows = list(enumerate(texts + texts[:1] * 500))[::-1]
    queries = list(enumerate([texts[0], *generate_skewed_texts(1, 59, (1, 20))]))
    actual = run_search(
        spark, rows, queries, 10, log=queries[:n_logged], shard_bytes=5000
    )
    assert actual == brute_force_search(rows, queries, 10)


def test_returns_no_hits_for_zero_idf_term_or_empty_input(spark):
    assert run_search(spark, [(n, "the") for n in range(600)], [(1, "the")], 3) == []
    assert (
        run_search(spark, [], [(1, "the")], 3)
        == run_search(spark, [(1, "the")], [], 3)
        == []
    )


def test_term_pair_bounds_are_tight_and_reduce_postings_read(monkeypatch):
    monkeypatch.setattr(max_score, "POSTINGS_PER_RUN", 1000)
    texts = generate_skewed_texts(2, 3000, (20, 200))
    weights, doc_impacts = compute_impacts(texts)
    postings = Postings.of_texts(np.arange(len(texts)), pa.array(texts))
    queries = [
        sorted({(weights[t], t) for t in extract_terms(text)})
        for text in generate_skewed_texts(3, 40, (10, 30))
    ]
    pairs = sorted(
        {(*left, *right) for query in queries for left, right in pairwise(query)}
    )
    pair_table = pa.table(
        list(zip(*pairs)), ["lighter_weight", "lighter", "heavier_weight", "heavier"]
    )
    corpus_stats = len(texts), int(postings.lengths.sum())
    baseline, paired = (
        Shard.of_postings(postings, *corpus_stats, table)
        for table in (pair_table[:0], pair_table)
    )

    for low_weight, low_term, high_weight, high_term in pairs[::10]:
        max_pair_score = max(
            impacts.get(low_term, 0) + impacts.get(high_term, 0)
            for impacts in doc_impacts
        )
        pair_query = baseline.numbers(pa.array([low_term, high_term])), np.array(
            [low_weight, high_weight]
        )
        assert (
            paired.bounds(*pair_query)[-1]
            == max_pair_score
            <= baseline.bounds(*pair_query)[-1]
        )

    def run_queries(shard):
        reads = []
        saturations = shard.saturations
        hits = []
        monkeypatch.setattr(
            shard,
            "saturations",
            lambda indices: reads.extend(indices) or saturations(indices),
        )
        for query in queries:
            query_weights, terms = np.array([w for w, _ in query]), [
                t for _, t in query
            ]
            threshold = sorted(
                sum(impacts.get(t, 0) for t in terms) for impacts in doc_impacts
            )[-10]
            hits += shard.search(
                shard.numbers(pa.array(terms)), query_weights, 10, threshold
            )[0].tolist()
        return hits, len(reads)

    (baseline_hits, baseline_reads), (paired_hits, paired_reads) = run_queries(
        baseline
    ), run_queries(paired)
    total_postings = sum(
        term in impacts
        for query in queries
        for _, term in query
        for impacts in doc_impacts
    )
    assert paired_hits == baseline_hits and len(baseline_hits) == 400
    assert paired_reads < 0.9 * baseline_reads and baseline_reads < total_postings / 2
