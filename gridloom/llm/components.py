"""Connected components of a graph represented as an edge list of integer node ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.llm.skew import count_partitions
from gridloom.operators.partitioning import join_skewed
from gridloom.scratch import Store

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 1_000_000


def to_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges to one per non-root node, pointing to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes[roots] != nodes
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )


def _contract_edges(edges: DataFrame, links_per_task: int) -> DataFrame:
    def contract_batches(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        return to_star_edges(
            *(column.to_numpy() for column in pa.Table.from_batches(buffer).columns)
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield contract_batches(buffer)
                buffer = []
        if buffer:
            yield contract_batches(buffer)

    return edges.coalesce(count_partitions(edges.count(), links_per_task)).mapInArrow(
        contract_partition, EDGE_SCHEMA
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("n_links"), F.min("end").alias("end")
    )
    return degrees.filter("end = 0 AND n_links > 1").isEmpty()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.min("root").alias("least"), F.count("*").alias("n_rows")
    )
    return join_skewed(edges, min_neighbours, ["node"], ["root"])


def _large_star(edges: DataFrame) -> DataFrame:
    symmetric_edges = edges.union(edges.select("root", "node"))
    larger_neighbours = _with_min_neighbour(symmetric_edges).filter("root > node")
    return (
        larger_neighbours.selectExpr("root", "least(node, least)")
        .toDF("node", "root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    rewired_edges = _with_min_neighbour(edges).selectExpr(
        "if(root = least, node, root)", "least"
    )
    return rewired_edges.toDF("node", "root").distinct()


def connected_components(
    edges: DataFrame, store: Store, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Every input edge must point from a ``node`` to a smaller ``root``. Edges are contracted within
    each partition, and the large-star and small-star steps of Kiveris et al. (2014) merge
    components across partitions. Even a long chain converges in a polylogarithmic number of passes.
    """
    while True:
        edges = store(_contract_edges(store(edges), links_per_task))
        if _is_star_forest(edges):
            return edges
        edges = _small_star(store(_large_star(edges)))
