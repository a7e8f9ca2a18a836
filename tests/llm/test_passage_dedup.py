"""Tests for passage deduplication against a reference that maps each window to its first document."""

import math
import random

import pyarrow as pa
import pytest

from gridloom.llm import passage_dedup
from gridloom.llm.passage_dedup import (
    PassageDedupSettings,
    remove_repeated_passages,
    find_repeated_passages,
)
from gridloom.llm.post import MessageRouter
from tests.comparison import get_physical_plan
from tests.llm import corpus
from tests.llm.corpus import documents, generate_text, collect_sorted_rows


def reference_passage_dedup(rows: list[tuple], window: int) -> list[tuple]:
    docs = [
        (math.inf if doc_id is None else doc_id, doc_id, (text or "").encode().split())
        for doc_id, text in rows
    ]
    first_seen, expected = {}, []
    for sort_key, doc_id, words in sorted(docs, key=lambda doc: doc[0]):
        removed_positions = set()
        for start in range(len(words) - window + 1):
            if (
                first_seen.setdefault(tuple(words[start : start + window]), sort_key)
                < sort_key
            ):
                removed_positions.update(range(start, start + window))
        kept_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        expected.append(
            (
                doc_id,
                len(words),
                corpus.positions_to_spans(removed_positions),
                kept_words,
            )
        )
    return corpus.sort_rows(expected)


def collect_word_rows(df) -> list[tuple]:
    rows = collect_sorted_rows(df, "doc_id", "n_words", "removed_spans", "text")
    return corpus.sort_rows((*row[:3], (row[3] or "").encode().split()) for row in rows)


@pytest.mark.parametrize(
    "settings", [PassageDedupSettings(), PassageDedupSettings(50, 12_000, 50_000)]
)
def test_matches_reference_for_edge_cases_and_all_alignments(spark, settings):
    rows = corpus.make_edge_case_texts()
    for offset in range(26):
        for n_words in (49, 50):
            passage = generate_text(1000 * n_words + offset, n_words)
            base_id = 1000 * n_words + 2 * offset
            rows += [
                (base_id, f"{'A ' * offset}{passage} B"),
                (base_id + 1, f"C\n{passage}\t\nD  "),
            ]
    result = remove_repeated_passages(documents(spark, rows), settings)
    assert collect_word_rows(result) == reference_passage_dedup(rows, 50)
    texts = dict(collect_sorted_rows(result, "doc_id", "text"))
    assert [texts[doc_id] for doc_id in (1, 2, 5, 50_001)] == [None, "", "", "C\nD  "]
    corpus.assert_preserves_other_columns(result)


@pytest.mark.parametrize(
    ("window", "max_direct"), [(1, 100), (7, 100), (10, 100), (10, 1)]
)
def test_blocks_repeated_in_different_contexts(spark, window, max_direct):
    rng = random.Random(window)
    rows = [
        (n, " ".join(rng.choices("abc", [5, 2, 1], k=rng.randrange(60))))
        for n in range(120)
    ]
    rows += [(50, "a b a a c one row stored a hundred times")] * 100
    settings = PassageDedupSettings(window, 900, 3000, max_direct)
    result = remove_repeated_passages(documents(spark, rows), settings)
    assert collect_word_rows(result) == reference_passage_dedup(rows, window)


def test_chunk_messages_pack_into_few_batches_at_100_tb_scale():
    settings = PassageDedupSettings()
    n_chunks = 10**14 // settings.chunk_bytes
    n_buckets = 10**14 // settings.bucket_bytes
    texts = pa.table(
        {
            "chunk": [n_chunks - 1],
            "id": [1],
            "tag": [1],
            "text": [generate_text(0, 400_000)],
        }
    )
    messages = passage_dedup._index_and_probe(
        passage_dedup._Chunk(texts, settings, n_buckets)
    )
    router = MessageRouter(
        passage_dedup.HEADER_DTYPE, ("chunk", n_chunks), ("bucket", n_buckets)
    )

    batches = router.send(messages)

    assert len(batches) < 3000 and len(messages) > 400_000
    sort_keys = [("kind", "ascending"), ("bucket", "ascending")]
    assert router.open(batches).cast(messages.schema).sort_by(
        sort_keys
    ) == messages.sort_by(sort_keys)


def test_both_passes_reuse_the_text_shuffle(spark, small_dir):
    result = find_repeated_passages(
        spark.read.parquet(f"{small_dir}/documents.parquet")
    )
    assert result.collect()
    assert "ReusedExchange" in get_physical_plan(result)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_words(spark, rows):
    result = remove_repeated_passages(documents(spark, rows))
    assert collect_word_rows(result) == reference_passage_dedup(rows, 50)
