"""Test suffix sorting against sorted() and byte deduplication against sliding-window counts."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridloom.llm.suffix_dedup import SuffixDedupSettings, remove_repeated_bytes
from gridloom.llm.suffix_order import DIFFERENCE_COVER, COVER_PERIOD, SuffixSorter
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text, collect_sorted_rows

COLUMNS = ("doc_id", "removed_spans", "kept_bytes")

# Repeating a few short segments yields suffixes whose common prefix spans several cover periods.
REPEATED_SEGMENTS = st.tuples(
    st.text("ab\0", min_size=1, max_size=4), st.integers(1, 120)
)


def reference_suffix_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        raw[i : i + window_size] for _, raw in encoded_rows for i in range(len(raw))
    )
    expected = []
    for doc_id, raw in encoded_rows:
        starts = [
            i
            for i in range(len(raw) - window_size + 1)
            if counts[raw[i : i + window_size]] > 1
        ]
        removed_positions = {
            i for start in starts for i in range(start, start + window_size)
        }
        kept_bytes = bytes(
            byte for i, byte in enumerate(raw) if i not in removed_positions
        )
        expected.append(
            (doc_id, corpus.positions_to_spans(removed_positions), kept_bytes)
        )
    return corpus.sort_rows(expected)


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % COVER_PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(COVER_PERIOD))


@settings(deadline=None, max_examples=60)
@given(
    st.lists(REPEATED_SEGMENTS, min_size=1, max_size=5),
    st.sampled_from([16, 100, 10_000]),
)
def test_buckets_respect_size_limit_and_concatenate_to_suffix_array(
    segments, max_bucket_size
):
    text = "".join(segment * repeats for segment, repeats in segments).encode()
    buckets = list(
        SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
            np.arange(len(text)), max_bucket_size
        )
    )
    assert max(map(len, buckets)) <= max_bucket_size
    assert np.concatenate(buckets).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


def test_edge_case_rows_match_reference(spark):
    shared_text = generate_text(20, 60).encode("ascii", "ignore").decode()
    rows = [
        *corpus.make_edge_case_texts(),
        *((20, f"A{shared_text[:199]}B"), (21, f"C{shared_text[:199]}D")),
        *((22, f"ä{shared_text[::-1][:199]}é"), (23, f"ö{shared_text[::-1][:199]}è")),
    ]
    result_df = remove_repeated_bytes(documents(spark, rows))
    assert collect_sorted_rows(result_df, *COLUMNS) == reference_suffix_dedup(rows, 200)
    texts = dict(collect_sorted_rows(result_df, "doc_id", "text"))
    assert [texts[doc_id] for doc_id in (1, 2, 4, 11, 22)] == [None, "", "", "", "ä"]
    assert len(texts[20]) == 201
    corpus.assert_preserves_other_columns(result_df)


@pytest.mark.parametrize("max_fragments_per_anchor", [3, 10_000])
def test_small_shards_and_skewed_anchors_match_reference(
    spark, max_fragments_per_anchor
):
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices("ab", [3, 1], k=rng.randrange(90)))) for n in range(150)
    ]
    rows += [(200, "one row, stored a hundred times")] * 100
    dedup_settings = SuffixDedupSettings(
        17, shard_bytes=2000, max_fragments_per_anchor=max_fragments_per_anchor
    )
    result_df = remove_repeated_bytes(documents(spark, rows), dedup_settings)
    assert collect_sorted_rows(result_df, *COLUMNS) == reference_suffix_dedup(rows, 17)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(remove_repeated_bytes(documents(spark, [])), *COLUMNS) == []
    )
