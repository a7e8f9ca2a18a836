"""Exact top-k BM25 keyword search over a sharded inverted index.

Each shard indexes documents read by a single task, so building the index shuffles no text, and a
term that occurs in every document causes no skew. Shards are searched with corpus-wide statistics,
which makes their scores comparable and the merged ranking exact.

Terms are lowercased runs of letters and digits. Each distinct term of a query scores
``idf * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / mean length))``, where
``idf = ln(1 + (N - df + 0.5) / (df + 0.5))`` and ``N`` is the number of documents with any terms.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.llm import arrays
from gridloom.llm.block_max import WandSearcher, build_shard
from gridloom.llm.documents import sanitize_text
from gridloom.llm.skew import count_partitions
from gridloom.llm.top_k import TopKHits, search_blocks
from gridloom.scratch import materialize, temporary_tables

# The vocabulary is stored as one space-delimited string, which transfers far faster than an array.
SHARD_SCHEMA = (
    "n_documents long, length long, terms string, dfs array<long>, postings binary"
)

# Term scores are rounded up to a multiple of this value. Their sums are then exact in any order,
# so identical documents tie exactly, even across shards.
SCORE_RESOLUTION = 2.0**-30


@dataclass(frozen=True)
class Bm25Settings:
    """BM25 scoring parameters, plus size limits that only affect how the work is partitioned."""

    k1: float = 1.2
    b: float = 0.75
    shard_bytes: int = 32 << 20
    block_queries: int = 4096
    block_query_bytes: int = 16 << 20


class _BagsOfWords(NamedTuple):
    """Texts with at least one term, stored as a ragged array of their distinct term ids."""

    ids: np.ndarray
    offsets: np.ndarray
    terms: np.ndarray
    frequencies: np.ndarray
    vocabulary: pa.Array


def _count_slice_terms(texts: pa.RecordBatch) -> tuple:
    data, offsets = arrays.to_ragged_bytes(pc.utf8_lower(texts["text"]))
    is_term_byte = arrays.classify_bytes(data, str.isalnum).view(bool)
    words, offsets = arrays.split_words(data, offsets, is_term_byte)
    pairs = arrays.parent_indices(offsets) << 32 | words.indices.to_numpy()
    pairs, frequencies = np.unique(pairs, return_counts=True)
    rows, n_terms = np.unique(pairs >> 32, return_counts=True)
    terms = pa.DictionaryArray.from_arrays(pairs.astype(np.int32), words.dictionary)
    return texts["id"].to_numpy()[rows], n_terms, frequencies.astype(np.int32), terms


def _iter_bags_of_words(
    batches: Iterable[pa.RecordBatch], max_bytes: float = np.inf
) -> Iterator[_BagsOfWords]:
    def merge_parts(parts: list[tuple]) -> Iterator[_BagsOfWords]:
        if any(len(part[0]) for part in parts):
            *columns, terms = zip(*parts, strict=True)
            ids, n_terms, frequencies = map(np.concatenate, columns)
            terms = pa.chunked_array(terms).unify_dictionaries().combine_chunks()
            term_ids = terms.indices.to_numpy()
            vocabulary = terms.dictionary.view(pa.string())
            yield _BagsOfWords(
                ids,
                arrays.lengths_to_offsets(n_terms),
                term_ids,
                frequencies,
                vocabulary,
            )

    # Every shard adds a fixed cost per query, so merge a small remainder into the last shard.
    pending_shard, buffer, n_bytes = [], [], 0
    for batch in batches:
        for row_slice in arrays.iter_slices(
            batch["text"], min(max_bytes, arrays.SLICE_BYTES)
        ):
            buffer.append(_count_slice_terms(batch[row_slice]))
            n_bytes += batch[row_slice].nbytes
            if pending_shard and n_bytes >= max_bytes / 4:
                yield from merge_parts(pending_shard)
                pending_shard = []
            if n_bytes >= max_bytes:
                pending_shard, buffer, n_bytes = buffer, [], 0
    yield from merge_parts(pending_shard + buffer)


def _join_terms(vocabulary: pa.Array) -> pa.Array:
    return pc.binary_join(
        arrays.to_list_array(vocabulary, np.array([0, len(vocabulary)])), " "
    )


def _build_term_hash_index(vocabulary: pa.Array) -> np.ndarray:
    """Return a two-row array of sorted term hashes and their corresponding term ids."""
    terms = vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, terms), np.uint64)
    packed = np.sort(hashes << 32 | np.arange(len(terms), dtype=np.uint64))
    return np.stack([packed >> 32, packed]).astype(np.uint32)


def _lookup_term_ids(
    shard_vocab: pa.Array,
    shard_hashes: np.ndarray,
    query_vocab: pa.Array,
    query_hashes: np.ndarray,
) -> np.ndarray:
    """Map each query term to its shard term id, or -1 if absent, by joining on sorted hashes."""
    start, end = (
        shard_hashes[0].searchsorted(query_hashes[0], side)
        for side in ("left", "right")
    )
    query_term_ids = query_hashes[1].repeat(end - start)
    shard_term_ids = shard_hashes[1].take(arrays.concat_ranges(start, end - start))
    is_match = pc.equal(
        query_vocab.take(query_term_ids), shard_vocab.take(shard_term_ids)
    ).to_numpy(zero_copy_only=False)
    term_ids = np.full(len(query_vocab), -1, np.int32)
    term_ids[query_term_ids[is_match]] = shard_term_ids[is_match]
    return term_ids


def _merge_texts_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate to one ``text`` per ``id``. Texts are shuffled only if duplicate ids exist."""
    texts = df.select(
        F.col(id_column).cast("long").alias("id"), sanitize_text().alias("text")
    )
    texts = texts.filter("id IS NOT NULL")
    if texts.groupBy("id").count().filter("count > 1").isEmpty():
        return texts
    return texts.groupBy("id").agg(F.max("text").alias("text"))


def build_index(docs: DataFrame, settings: Bm25Settings = Bm25Settings()) -> DataFrame:
    """Build and materialize the index, one row per shard. It can be saved as Parquet and reused.

    Rows with a null ``doc_id`` or no terms are dropped. Duplicate ids keep the lexicographically
    greatest text. A very long text is indexed whole, in a single task.
    """

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bags in _iter_bags_of_words(batches, settings.shard_bytes):
            postings = arrays.serialize_arrays(
                hashed=_build_term_hash_index(bags.vocabulary), **build_shard(*bags[:4])
            )
            columns = {
                "n_documents": [len(bags.ids)],
                "length": [int(bags.frequencies.sum())],
                "terms": _join_terms(bags.vocabulary),
                "dfs": [np.bincount(bags.terms)],
                "postings": [postings],
            }
            yield pa.record_batch(columns)

    return materialize(
        _merge_texts_by_id(docs, "doc_id").mapInArrow(build_shards, SHARD_SCHEMA)
    )


def _to_query_block(texts: pa.Table) -> pa.Table:
    rows = [
        {
            "block": texts["block"][0].as_py(),
            "terms": _join_terms(bags.vocabulary)[0].as_py(),
            "queries": arrays.serialize_arrays(
                hashed=_build_term_hash_index(bags.vocabulary),
                ids=bags.ids,
                offsets=bags.offsets,
                terms=bags.terms,
            ),
        }
        for bags in _iter_bags_of_words(texts.to_batches())
    ]
    fields = {"block": pa.int64(), "terms": pa.string(), "queries": pa.binary()}
    return pa.Table.from_pylist(rows, pa.schema(fields))


def _build_query_blocks(
    queries: DataFrame, index: DataFrame, settings: Bm25Settings
) -> DataFrame:
    """Materialize blocks of queries, each with its ``terms`` and their corpus-wide ``dfs``."""
    texts = _merge_texts_by_id(queries, "query_id")
    n_queries, n_bytes = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    n_blocks = max(
        count_partitions(n_queries, settings.block_queries),
        count_partitions(n_bytes, settings.block_query_bytes),
    )
    texts_by_block = texts.withColumn(
        "block", F.pmod(F.xxhash64("id"), F.lit(n_blocks))
    ).groupBy("block")
    terms = F.split("terms", " ")
    shard_doc_freqs = index.select(
        F.inline(F.arrays_zip(terms, "dfs")).alias("term", "df")
    )
    corpus_doc_freqs = shard_doc_freqs.groupBy("term").agg(F.sum("df").alias("df"))
    with temporary_tables(queries.sparkSession) as materialize_temp:
        schema = "block long, terms string, queries binary"
        blocks = materialize_temp(texts_by_block.applyInArrow(_to_query_block, schema))
        query_terms = blocks.select(
            "block", F.posexplode(terms).alias("number", "term")
        )
        matched_by_block = query_terms.join(corpus_doc_freqs, "term").groupBy("block")
        pairs = F.collect_list(F.struct("number", "df"))
        block_doc_freqs = matched_by_block.agg(
            pairs["number"].alias("numbers"), pairs["df"].alias("dfs")
        )
        return materialize(blocks.join(block_doc_freqs.hint("merge"), "block"))


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    settings: Bm25Settings = Bm25Settings(),
) -> DataFrame:
    """Return the top ``k`` hits per ``query_id`` and ``text`` as ``query_id, rank, doc_id, score``.

    Only documents that share a term with the query match, and ties are broken by ascending id.
    Queries with a null id or no terms return no rows, and duplicate ids keep the lexicographically
    greatest text. Other columns are ignored. If either input is empty, the result is empty.
    """
    n_documents, total_length = index.agg(F.sum("n_documents"), F.sum("length")).first()

    def search_shard(block: pa.StructScalar, shard: pa.StructScalar) -> TopKHits:
        query_data = arrays.deserialize_arrays(block["queries"])
        postings = arrays.deserialize_arrays(shard["postings"])
        query_vocab, shard_vocab = (
            pc.split_pattern(row["terms"], " ").values for row in (block, shard)
        )
        shard_term_ids = _lookup_term_ids(
            shard_vocab, postings["hashed"], query_vocab, query_data["hashed"]
        )
        query_term_ids, doc_freqs = (
            block[name].values.to_numpy() for name in ("numbers", "dfs")
        )
        idfs = np.zeros(len(shard_vocab) + 1)
        idfs[shard_term_ids[query_term_ids]] = np.log1p(
            (n_documents - doc_freqs + 0.5) / (doc_freqs + 0.5)
        )

        def compute_impacts(
            terms: np.ndarray, frequencies: np.ndarray, lengths: np.ndarray
        ) -> np.ndarray:
            norms = 1 - settings.b + settings.b * (n_documents / total_length) * lengths
            scores = (
                idfs[terms]
                * (settings.k1 + 1)
                / (1 + settings.k1 * norms / frequencies)
            )
            return np.ceil(scores / SCORE_RESOLUTION)

        terms = shard_term_ids.take(query_data["terms"])
        query_term_pairs = (
            arrays.parent_indices(query_data["offsets"])[terms >= 0],
            terms[terms >= 0],
        )
        top_hits = TopKHits(query_data["ids"], k, floor=1.0)
        return WandSearcher(
            top_hits, *query_term_pairs, postings, compute_impacts
        ).run()

    shards = index.select("terms", "postings")
    hits = search_blocks(
        _build_query_blocks(queries, index, settings), shards, search_shard, k
    )
    return hits.withColumnRenamed("id", "doc_id").withColumn(
        "score", F.col("score") * SCORE_RESOLUTION
    )
