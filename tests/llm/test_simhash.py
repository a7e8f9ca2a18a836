"""Test SimHash fingerprints, edges and connected components against all-pairs comparison."""

import random
from itertools import combinations

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from gridloom.llm import simhash
from gridloom.llm.components import connected_components
from gridloom.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    group_near_duplicates,
)
from gridloom.scratch import materialize
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text, collect_sorted_rows


def signed(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return signed(
        sum(1 << bit for bit, n in enumerate(bit_counts) if 2 * n > len(hashes))
    )


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_cluster_roots(fingerprints: set[int], radius: int) -> dict:
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
    return reference_connected_components(fingerprints, edges)


@given(st.sets(st.integers(0, 63), max_size=3), st.sampled_from([1, 10**5, 10**8]))
def test_at_least_one_mask_excludes_all_bit_flips_within_radius(flipped_bits, n_cells):
    masks = simhash.cell_masks(3, n_cells)
    assert any(mask & sum(1 << bit for bit in flipped_bits) == 0 for mask in masks)
    assert all(2 ** (mask % 2**64).bit_count() >= n_cells for mask in masks)


def test_edge_case_rows_match_brute_force(spark):
    near_duplicates = [
        (30 + n, f"{generate_text(30, 500)} {generate_text(n, n)}".upper())
        for n in range(12)
    ]
    rows = [
        *corpus.make_edge_case_texts(),
        *near_duplicates,
        (50, "Two words"),
        (51, "two\nWORDS"),
        (52, "Ä"),
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    roots = brute_force_cluster_roots(set(fingerprints), 3)
    doc_ids_by_root = {root: [] for root in roots.values()}
    for (doc_id, _), fingerprint in zip(rows, fingerprints, strict=True):
        doc_ids_by_root[roots[fingerprint]] += [] if doc_id is None else [doc_id]
    min_doc_ids = {
        root: min(ids, default=None) for root, ids in doc_ids_by_root.items()
    }
    assert len(min_doc_ids) < len(roots)

    docs_df = documents(spark, rows)
    grouped_df = group_near_duplicates(docs_df)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert collect_sorted_rows(
        grouped_df, "doc_id", "fingerprint", "component_id"
    ) == corpus.sort_rows(
        (row[0], fingerprint, min_doc_ids[roots[fingerprint]])
        for row, fingerprint in zip(rows, fingerprints, strict=True)
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id") == corpus.sort_rows(
        (min_id,) for min_id in min_doc_ids.values()
    )
    assert deduplicated_df.columns == docs_df.columns
    corpus.assert_preserves_other_columns(grouped_df)


@pytest.mark.parametrize("radius", [3, 5])
def test_small_tiles_and_cells_preserve_connectivity(spark, radius):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(40)] + [0, 2**64 - 1]
    for _ in range(700):
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.randint(radius, radius + 1))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = set(map(signed, fingerprints))
    fingerprints_df = documents(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    settings = SimHashSettings(radius=radius, tile_size=4, cell_size=100)
    edges = simhash.build_fingerprint_edges(
        fingerprints_df, settings, materialize
    ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == brute_force_cluster_roots(fingerprints, radius)


def test_finds_components_spanning_multiple_tasks(spark):
    nodes = random.Random(0).sample(range(-5000, 5000), 1500)
    chain, star = nodes[:150], nodes[150:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((max(star), node) for node in sorted(star)[:-1]),
    ]
    edges_df = documents(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, root long"
    )
    components_df = connected_components(
        edges_df.select("node", "root"), materialize, links_per_task=400
    )
    expected = {
        node: min(group)
        for group in (chain, star)
        for node in group
        if node != min(group)
    }
    assert collect_sorted_rows(components_df, "node", "root") == corpus.sort_rows(
        expected.items()
    )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
