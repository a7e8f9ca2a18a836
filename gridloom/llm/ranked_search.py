"""Ranked keyword search with exact integer scores, using MaxScore with term-pair bounds.

Terms are runs of ASCII letters, digits and non-ASCII code points, with A-Z lowercased. A term in
``df`` of the ``N`` documents that have any term has weight ``floor(1000 ln((2N + 2) / (2df + 1)))``.

Shards are indexed within their input partitions, so no text is shuffled. A few pilot shards are
searched first, and their scores set the initial pruning thresholds for the remaining shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.llm.arrays import (
    to_list_array,
    serialize_arrays,
    iter_slices,
    deserialize_arrays,
)
from gridloom.llm.documents import MISSING_ID, sanitize_text
from gridloom.llm.max_score import Postings, Shard
from gridloom.llm.skew import count_partitions
from gridloom.operators.partitioning import join_lookup
from gridloom.schema import require_columns
from gridloom.scratch import Store, materialize, temporary_tables

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

SHARD_BYTES = 8 << 20
TERMS_PER_QUERY_BLOCK = 1 << 16
# Less frequent pairs, and pairs whose terms are too long, fall back to per-term bounds.
MAX_PAIRS = 1 << 15
MAX_PAIR_CHARS = 128
# About one in this many shards is a pilot shard, which is searched first.
PILOT_DIVISOR = 8

_POSTINGS_SCHEMA = (
    "n_docs long, n_terms long, terms array<string>, df array<long>, postings binary"
)


@dataclass(frozen=True)
class RankedIndex:
    """A sharded inverted index.

    ``shards`` has one serialized ``shard`` per row; ``weights`` has each ``term``'s ``weight``.
    """

    shards: DataFrame
    weights: DataFrame


def _id_or_sentinel(name: str) -> Column:
    return F.coalesce(F.col(name).cast("long"), F.lit(MISSING_ID))


def _collect_weighted_terms(
    queries: DataFrame, weights: DataFrame, store: Store
) -> DataFrame:
    """Collect each ``query``'s distinct ``terms`` that have a weight, in ascending weight order."""
    require_columns(queries, ["query_id", "text"], "queries")
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    terms = F.regexp_extract_all(
        F.translate(sanitize_text(), uppercase, uppercase.lower()),
        F.lit(TERM_PATTERN),
        0,
    )
    query_terms = (
        queries.select(_id_or_sentinel("query_id"), F.explode(terms))
        .toDF("query", "term")
        .distinct()
    )
    matched_weights = store(
        weights.join(query_terms.select("term").distinct(), "term", "semi")
    )
    by_query = join_lookup(
        query_terms, matched_weights, ["term"], salt_by=["query"]
    ).groupBy("query")
    sorted_terms = F.sort_array(F.collect_list(F.struct("weight", "term")))
    return store(by_query.agg(sorted_terms.alias("terms")))


def _find_frequent_term_pairs(queries: DataFrame) -> pa.Table:
    """Return the most frequent adjacent term pairs in the queries' weight-sorted term lists."""
    adjacent_terms = queries.selectExpr(
        "inline(arrays_zip(terms, slice(terms, 2, size(terms))))"
    )
    names = ["lighter_weight", "lighter", "heavier_weight", "heavier"]
    pairs = adjacent_terms.toDF("one", "next").select("one.*", "next.*").toDF(*names)
    pair_counts = (
        pairs.filter(f"length(lighter || heavier) <= {MAX_PAIR_CHARS}")
        .groupBy(names)
        .count()
    )
    return pair_counts.orderBy(F.desc("count"), *names).limit(MAX_PAIRS).toArrow()


def build_index(
    docs: DataFrame, query_log: DataFrame, shard_bytes: int = SHARD_BYTES
) -> RankedIndex:
    """Build a full-text inverted index, with term-pair posting lists for the logged queries.

    ``query_log`` needs ``query_id`` and ``text``, and only determines which pairs are indexed.
    Results are exact for any query, but pruning works best for queries similar to the logged ones.

    Every row is a document, including duplicates. Null and empty texts have no terms and are not
    counted. Each text is indexed in a single task, however long. Other columns are ignored.
    """
    require_columns(docs, ["doc_id", "text"], "documents")

    def build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_docs in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"], shard_bytes)
        ):
            postings = Postings.of_texts(
                shard_docs["id"].to_numpy(), shard_docs["text"]
            )
            list_offsets = [0, len(postings.offsets) - 1]
            doc_freqs = np.diff(postings.offsets).astype(np.int64)
            totals = [np.count_nonzero(postings.lengths)], [postings.lengths.sum()]
            columns = [
                *totals,
                to_list_array(postings.terms, list_offsets),
                to_list_array(doc_freqs, list_offsets),
            ]
            names = ["n_docs", "n_terms", "terms", "df", "postings"]
            yield pa.record_batch(
                [*columns, [serialize_arrays(**vars(postings))]], names
            )

    with temporary_tables(docs.sparkSession) as store:
        texts = docs.select(
            _id_or_sentinel("doc_id").alias("id"), sanitize_text().alias("text")
        )
        shard_postings = store(
            texts.mapInArrow(build_postings, _POSTINGS_SCHEMA).filter("n_docs > 0")
        )
        n_docs, n_terms = (
            shard_postings.agg(F.sum("n_docs"), F.sum("n_terms")).fillna(0).first()
        )
        shard_doc_freqs = shard_postings.selectExpr(
            "inline(arrays_zip(terms, df)) AS (term, df)"
        )
        weight = F.floor(1000 * F.ln((2 * n_docs + 2) / (2 * F.sum("df") + 1))).alias(
            "weight"
        )
        weights = materialize(
            shard_doc_freqs.groupBy("term").agg(weight).filter("weight > 0")
        )
        pairs = _find_frequent_term_pairs(
            _collect_weighted_terms(query_log, weights, store)
        )

        def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for serialized in (
                value for batch in batches for value in batch["postings"]
            ):
                shard = Shard.of_postings(
                    Postings(**deserialize_arrays(serialized)), n_docs, n_terms, pairs
                )
                yield pa.record_batch(
                    {
                        "first_id": shard.ids[:1],
                        "shard": [serialize_arrays(**vars(shard))],
                    }
                )

        shards = shard_postings.select("postings").mapInArrow(
            build_shards, "first_id long, shard binary"
        )
        is_pilot = F.pmod(F.xxhash64("first_id"), F.lit(PILOT_DIVISOR)) == 0
        return RankedIndex(
            materialize(shards.select("shard", is_pilot.alias("is_pilot"))), weights
        )


def _search_shard(
    shard: Shard, queries: pa.StructArray, top_scores: np.ndarray
) -> pa.RecordBatch:
    """Return the shard's hits that can still reach the top k.

    ``top_scores`` holds each query's best scores so far, ascending, and is updated in place.
    """
    term_lists = queries.field("terms")
    k = top_scores.shape[1]
    hits = []
    weights, terms = term_lists.flatten().flatten()
    boundaries = term_lists.value_lengths().to_numpy().cumsum()[:-1]
    per_query_arrays = (
        np.split(flat, boundaries)
        for flat in (shard.numbers(terms), weights.to_numpy())
    )
    for query_id, query_top_scores, terms, weights in zip(
        queries.field("query").to_numpy(), top_scores, *per_query_arrays
    ):
        terms, weights = terms[terms >= 0], weights[terms >= 0]
        threshold = query_top_scores[0] or shard.first_floor(terms, weights, k) or 1
        ids, scores = shard.search(terms, weights, k, threshold)
        query_top_scores[:] = np.sort(np.append(query_top_scores, scores))[-k:]
        hits.append([np.full(len(ids), query_id), ids, scores])
    return pa.record_batch(list(np.hstack(hits)), ["query", "id", "score"])


def _search_all_shards(
    queries: DataFrame, shards: DataFrame, k: int, store: Store
) -> DataFrame:
    """Search each shard with each query block. The join shuffles and broadcasts neither side."""

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_scores_by_block = {}
        for batch in batches:
            for shard, block_id, block_queries in zip(*batch.columns, strict=True):
                thresholds = block_queries.values.field("floor").to_numpy()
                top_scores = top_scores_by_block.setdefault(
                    block_id.as_py(), thresholds[:, None].repeat(k, axis=1)
                )
                yield _search_shard(
                    Shard(**deserialize_arrays(shard)), block_queries.values, top_scores
                )

    n_blocks = count_partitions(
        queries.agg(F.sum(F.size("terms"))).first()[0], TERMS_PER_QUERY_BLOCK
    )
    by_block = queries.groupBy(
        F.pmod(F.xxhash64("query"), F.lit(n_blocks)).alias("block")
    )
    blocks = store(
        by_block.agg(F.collect_list(F.struct(queries.columns)).alias("members"))
    )
    shard_block_pairs = shards.select("shard").crossJoin(
        blocks.hint("shuffle_replicate_nl")
    )
    return shard_block_pairs.mapInArrow(
        search_shards, "query long, id long, score long"
    )


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "id")
    )
    return hits.withColumn("rank", rank).filter(F.col("rank") <= k)


def search(index: RankedIndex, queries: DataFrame, k: int = 10) -> DataFrame:
    """Return ``query_id, rank, doc_id, score`` for each query's top ``k`` documents scoring above 0.

    Each distinct query term counts once, regardless of ``text`` length. Ties are broken by
    ascending ``doc_id``, nulls last. Rows sharing a ``query_id``, including null, are merged into
    one query. A query with no indexed terms returns no rows, as does any query on an empty index.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    with temporary_tables(queries.sparkSession) as store:
        query_terms = _collect_weighted_terms(queries, index.weights, store)
        pilot_shards = index.shards.filter("is_pilot")
        remaining_shards = index.shards.filter("NOT is_pilot")
        pilot_hits = store(
            _rank_top_k(
                _search_all_shards(
                    query_terms.selectExpr("*", "0L AS floor"), pilot_shards, k, store
                ),
                k,
            )
        )
        thresholds = pilot_hits.filter(F.col("rank") == k).selectExpr(
            "query", "score AS floor"
        )
        remaining_hits = _search_all_shards(
            query_terms.join(thresholds, "query", "left").fillna(0, ["floor"]),
            remaining_shards,
            k,
            store,
        )
        top_hits = _rank_top_k(
            remaining_hits.unionByName(pilot_hits.drop("rank")), k
        ).selectExpr(
            f"nullif(query, {MISSING_ID}) AS query_id",
            "rank",
            f"nullif(id, {MISSING_ID}) AS doc_id",
            "score",
        )
        return materialize(top_hits)
