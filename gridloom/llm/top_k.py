"""Shared top-k search utilities: cross join query and data blocks and keep the best hits."""

import heapq
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter, neg

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.llm.arrays import run_starts

HITS_SCHEMA = "query_id long, ids array<long>, scores array<double>"
QUERIES_PER_BATCH = 4096

# (score, -id), so the root of the min-heap is the worst hit and ties go to the smaller id.
Hit = tuple[float, int]
Heap = list[Hit]


def _push(heap: Heap, k: int, hits_desc: Iterable[Hit]) -> None:
    for hit in hits_desc:
        if len(heap) < k:
            heapq.heappush(heap, hit)
        elif heapq.heappushpop(heap, hit) is hit:
            break


def _heaps_to_record_batch(heaps: list[tuple[int, Heap]]) -> pa.RecordBatch:
    sorted_hits = [sorted(heap, reverse=True) for _, heap in heaps]
    columns = {
        "query_id": pa.array([query_id for query_id, _ in heaps], pa.int64()),
        "ids": pa.array(
            [[-hit[1] for hit in hits] for hits in sorted_hits], pa.list_(pa.int64())
        ),
        "scores": pa.array(
            [[hit[0] for hit in hits] for hits in sorted_hits], pa.list_(pa.float64())
        ),
    }
    return pa.record_batch(columns)


def kth_largest(matrix: np.ndarray, k: int) -> np.ndarray:
    """Return each row's ``k``-th largest value, or ``-inf`` with fewer than ``k`` columns."""
    if matrix.shape[1] < k:
        return np.full(len(matrix), -np.inf)
    return np.partition(matrix, -k, axis=1)[:, -k]


class TopKHits:
    """Track the top ``k`` hits for each query in a block, using one heap per query.

    ``floors`` holds each query's minimum score for a hit to be considered.
    """

    def __init__(self, query_ids: np.ndarray, k: int, floor: float = -np.inf):
        self.k = k
        self.floors = np.full(len(query_ids), floor)
        self._heaps = [(query_id, []) for query_id in query_ids.tolist()]

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Add candidate hits. ``query_idx`` is the index of each hit's query within the block."""
        order = np.lexsort((ids, -scores, query_idx))
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        order = order[
            (rank < self.k) & (scores[order] >= self.floors[query_idx[order]])
        ]
        hits = list(
            zip(scores[order].tolist(), map(neg, ids[order].tolist()), strict=True)
        )
        starts = run_starts(query_idx[order])
        query_idx = query_idx[order].tolist()
        for start, end in pairwise([*starts.tolist(), len(hits)]):
            _, heap = self._heaps[query_idx[start]]
            _push(heap, self.k, hits[start:end])
            if len(heap) == self.k:
                self.floors[query_idx[start]] = heap[0][0]

    def rows(self) -> pa.RecordBatch:
        """Return one ``HITS_SCHEMA`` row for each query with at least one hit."""
        return _heaps_to_record_batch([entry for entry in self._heaps if entry[1]])


def _merged(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[tuple[int, Heap]]:
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for query_id, query_rows in groupby(rows, itemgetter(0)):
        heap = []
        for _, ids, scores in query_rows:
            _push(heap, k, zip(scores, map(neg, ids), strict=True))
        yield query_id, heap


def search_blocks(
    query_blocks: DataFrame,
    data_blocks: DataFrame,
    search: Callable[[pa.StructScalar, pa.StructScalar], TopKHits],
    k: int,
) -> DataFrame:
    """Search every data block with every query block and return ``query_id, rank, id, score``.

    Each input row is one block. Both inputs should be materialized tables, so that each task reads
    its pair of splits directly and neither side is shuffled, copied or broadcast. Only the top
    ``k`` hits from each pair are shuffled, then merged using one heap per query.
    """

    def search_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, data in zip(*batch.columns, strict=True):
                yield search(queries, data).rows()

    def merge_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = _merged(batches, k)
        while chunk := list(islice(heaps, QUERIES_PER_BATCH)):
            yield _heaps_to_record_batch(chunk)

    if k < 1:
        raise ValueError("k must be at least 1")
    queries = query_blocks.select(F.struct("*").alias("queries"))
    data = data_blocks.select(F.struct("*").alias("data"))
    hits = queries.crossJoin(data.hint("shuffle_replicate_nl")).mapInArrow(
        search_pairs, HITS_SCHEMA
    )
    top_hits = (
        hits.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge_hits, HITS_SCHEMA)
    )
    ranked = top_hits.select("query_id", F.posexplode(F.arrays_zip("ids", "scores")))
    return ranked.selectExpr(
        "query_id", "pos + 1 AS rank", "col.ids AS id", "col.scores AS score"
    )
