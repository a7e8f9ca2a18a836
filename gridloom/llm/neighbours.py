"""Nearest neighbour search by cosine similarity, as a block matrix join on 8-bit codes.

Unit vectors are quantised to int8 codes, each stored with the norm ``e`` of its quantisation error.
By Cauchy-Schwarz, the dot product of two codes is within ``e1 + e2 + e1 * e2`` of the true cosine.
Only pairs whose upper bound reaches a query's ``k``-th best score are rescored in double precision,
so no true neighbour is missed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.llm.arrays import to_binary_array, serialize_arrays, deserialize_arrays
from gridloom.llm.skew import count_partitions
from gridloom.llm.top_k import TopKHits, kth_largest, search_blocks
from gridloom.scratch import materialize

# Vector components per block: 16 MB of doubles, regardless of dimension.
BLOCK_VALUES = 1 << 21
TILE_QUERIES, TILE_CANDIDATES = 256, 4096

# Allows for rounding error in the bounds, which are computed in single precision.
BOUND_TOLERANCE = 1e-5

Block = dict[str, np.ndarray]


def quantise(vectors: np.ndarray) -> Block:
    """Quantise rows to int8, returning the rescaled ``vectors`` and their ``norms`` as well.

    ``codes * scales`` approximates each unit vector, and ``errors`` is the norm of the residual.
    """
    # Scaling by a power of two preserves cosines and prevents overflow and underflow when squaring.
    vectors = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1))[1][:, None])
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    unit_vectors = vectors / norms[:, None]
    scales = (np.abs(unit_vectors).max(axis=1) / 127).astype(np.float32)
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1).astype(
        np.float32
    )
    return {
        "vectors": vectors,
        "norms": norms,
        "codes": codes,
        "scales": scales,
        "errors": errors,
    }


def cosine_bounds(left: Block, right: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return matrices of lower and upper cosine bounds, using only the quantised vectors."""
    # BLAS only multiplies floats, so pick a type wide enough to hold the integer sums exactly.
    exact_dtype = np.float32 if left["codes"].shape[1] * 127**2 < 2**24 else np.float64
    estimates = left["codes"].astype(exact_dtype) @ right["codes"].astype(exact_dtype).T
    estimates *= left["scales"][:, None]
    estimates *= right["scales"]
    margins = np.outer(1 + left["errors"], 1 + right["errors"]) - np.float32(
        1 - BOUND_TOLERANCE
    )
    return estimates - margins, estimates + margins


def _split_into_tiles(block: Block, size: int) -> list[tuple[int, Block]]:
    return [
        (start, {name: values[start : start + size] for name, values in block.items()})
        for start in range(0, len(block["ids"]), size)
    ]


def _search_tile(
    top_hits: TopKHits, query_offset: int, queries: Block, candidates: Block
) -> None:
    lower, upper = cosine_bounds(queries, candidates)
    is_self_match = queries["ids"][:, None] == candidates["ids"]
    lower[is_self_match] = -np.inf
    thresholds = top_hits.floors[query_offset : query_offset + len(lower)]
    thresholds = np.maximum(thresholds, kth_largest(lower, top_hits.k))
    pairs_to_rescore = np.flatnonzero((upper >= thresholds[:, None]) & ~is_self_match)
    n_values = len(pairs_to_rescore) * queries["vectors"].shape[1]
    for batch in np.array_split(
        pairs_to_rescore, count_partitions(n_values, BLOCK_VALUES)
    ):
        rows, columns = np.divmod(batch, upper.shape[1])
        dot_products = (queries["vectors"][rows] * candidates["vectors"][columns]).sum(
            axis=1
        )
        cosines = dot_products / (queries["norms"][rows] * candidates["norms"][columns])
        top_hits.offer(query_offset + rows, candidates["ids"][columns], cosines)


def _search_block(queries: Block, candidates: Block, k: int) -> TopKHits:
    top_hits = TopKHits(queries["ids"], k)
    if queries["codes"].shape[1] == candidates["codes"].shape[1]:
        for query_offset, query_tile in _split_into_tiles(queries, TILE_QUERIES):
            for _, candidate_tile in _split_into_tiles(candidates, TILE_CANDIDATES):
                _search_tile(top_hits, query_offset, query_tile, candidate_tile)
    return top_hits


def _count_prior_duplicates(vectors: np.ndarray) -> np.ndarray:
    """Count the identical rows that precede each row."""
    rows = to_binary_array(
        vectors.ravel(), np.arange(len(vectors) + 1) * vectors.shape[1]
    )
    group_ids = rows.dictionary_encode().indices.to_pandas()
    return group_ids.groupby(group_ids).cumcount().to_numpy()


def _build_vector_blocks(
    df: DataFrame, block_values: int, max_copies: float = np.inf
) -> DataFrame:
    """Quantise the valid vectors and materialize them in blocks of equal-dimension vectors."""

    def build_block(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        vectors = (
            table["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(table), -1)
        )
        keep_mask = _count_prior_duplicates(vectors) < max_copies
        arrays = serialize_arrays(
            ids=table["id"].to_numpy()[keep_mask],
            **quantise(vectors[keep_mask].astype(float))
        )
        return pa.table({"arrays": [arrays]})

    valid_vectors = df.selectExpr(
        "CAST(vec_id AS long) AS id", "embedding AS vector"
    ).where(
        "id IS NOT NULL AND exists(vector, x -> x != 0)"
        " AND forall(vector, x -> abs(x) < double('infinity'))"
    )
    n_blocks = count_partitions(
        valid_vectors.agg(F.sum(F.size("vector"))).first()[0], block_values
    )
    deduplicated = valid_vectors.groupBy("id").agg(F.min("vector").alias("vector"))
    with_block_keys = deduplicated.withColumns(
        {
            "dimension": F.size("vector"),
            "block": F.pmod(F.xxhash64("id"), F.lit(n_blocks)),
        }
    )
    blocks = with_block_keys.groupBy("dimension", "block").applyInArrow(
        build_block, "arrays binary"
    )
    return materialize(blocks)


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's top ``k`` candidates by cosine as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches
    its own id or a vector of a different dimension, and ties are broken by ascending id. Rows are
    skipped if the id is null, or the vector is null, empty, zero or has a null or non-finite
    component. Duplicate ids are deduplicated, keeping the lexicographically smallest vector. If
    either input is empty, no rows are returned.
    """
    # Identical vectors tie, so only the first k copies other than the query itself can rank.
    hits = search_blocks(
        _build_vector_blocks(queries, block_values),
        _build_vector_blocks(candidates, block_values, max_copies=k + 1),
        lambda left, right: _search_block(
            deserialize_arrays(left["arrays"]), deserialize_arrays(right["arrays"]), k
        ),
        k,
    )
    return hits.withColumnRenamed("id", "vec_id")
