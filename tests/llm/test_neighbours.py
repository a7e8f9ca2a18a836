"""Tests for nearest neighbour search against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from gridloom.llm.neighbours import cosine_bounds, nearest_neighbours, quantise
from tests.llm.corpus import documents

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(
    vectors: dict[int, list], query_ids: list[int], k: int
) -> list[tuple]:
    unit_vectors = {
        vec_id: np.array(vector) / math.hypot(*vector)
        for vec_id, vector in vectors.items()
    }
    expected = []
    for query_id in query_ids:
        query = unit_vectors[query_id]
        candidates = (
            (vec_id, unit)
            for vec_id, unit in unit_vectors.items()
            if vec_id != query_id and len(unit) == len(query)
        )
        top_k = sorted(
            (-math.fsum(query * unit), vec_id) for vec_id, unit in candidates
        )[:k]
        expected += [
            (query_id, rank, vec_id, pytest.approx(-score, abs=1e-12))
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return expected


@pytest.mark.parametrize("dimension", [1, 2, 64, 1500])
def test_cosine_bounds_are_valid_and_tight(dimension):
    vectors = np.random.default_rng(0).standard_t(4, (200, dimension))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    lower, upper = cosine_bounds(quantise(vectors), quantise(vectors))
    assert (
        (lower <= unit_vectors @ unit_vectors.T)
        & (unit_vectors @ unit_vectors.T <= upper)
    ).all()
    assert np.median(upper - lower) < 0.1


@pytest.mark.parametrize("block_values", [800, 1 << 21])
def test_full_recall_with_edge_case_rows_at_any_block_size(spark, block_values):
    rng = np.random.default_rng(1)
    vectors = dict(enumerate(rng.normal(size=(400, 8)).tolist()))
    vectors |= dict.fromkeys(range(400, 600), vectors[7])
    vectors |= {
        600 + n: (vectors[14] + rng.normal(0, 1e-3, 8)).tolist() for n in range(30)
    }
    vectors |= {
        700: [1e200, 3e200],
        701: [1e-200, 2e-200],
        707: [-1.0, 0.0],
        714: [1.0] * 3,
    }
    invalid_vectors = [
        None,
        [],
        [0.0] * 8,
        *([value] + [1.0] * 7 for value in (None, math.nan, -math.inf)),
    ]
    rows = [*vectors.items(), (21, vectors[21]), (None, vectors[0])]
    vectors_df = documents(
        spark,
        rows + [(7000 + 7 * n, v) for n, v in enumerate(invalid_vectors)],
        VECTOR_SCHEMA,
    )

    result = nearest_neighbours(
        vectors_df.filter("vec_id % 7 = 0"), vectors_df, 5, block_values
    )
    assert result.dtypes[1] == ("rank", "int")
    query_ids = [vec_id for vec_id in sorted(vectors) if vec_id % 7 == 0]
    assert sorted(map(tuple, result.collect())) == brute_force_neighbours(
        vectors, query_ids, 5
    )


def test_empty_input(spark):
    empty_df = documents(spark, [], VECTOR_SCHEMA)
    single_row_df = documents(spark, [(1, [1.0])], VECTOR_SCHEMA)
    assert (
        nearest_neighbours(empty_df, single_row_df).collect()
        == nearest_neighbours(single_row_df, empty_df).collect()
        == []
    )
