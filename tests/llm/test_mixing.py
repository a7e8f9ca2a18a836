"""Tests for source mixing against hand-computed targets and a sort-based reference ordering."""

from collections import Counter
from itertools import accumulate

import pytest
import xxhash
from pyspark.sql import functions as F

from gridloom.llm.documents import MISSING_ID
from gridloom.llm.mixing import (
    MixSettings,
    assign_mix_positions,
    compute_mix_shares,
    build_ordered_mix,
)
from gridloom.session import setting
from tests.comparison import to_pandas
from tests.llm.corpus import documents, collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
RECIPE = MixSettings(weights=(3, 1, 2), budget_ratio=1.5, max_epochs=2)


@pytest.fixture(scope="module")
def rows():
    """Return rows for five sources with 200, 6000, 1000, 0 and 800 words, in code point order."""
    doc_counts = {"B": 40, "a": 1200, "é": 200, None: 158}
    docs = [(source, n) for source, n_docs in doc_counts.items() for n in range(n_docs)]
    base_rows = [
        (doc_id, "w\n" * (4 + n % 2 * 2), source)
        for doc_id, (source, n) in enumerate(docs)
    ]
    return (
        base_rows + [(None, "a b c d e", None)] * 2 + [(-1, None, "世"), (-2, " ", "a")]
    )


def test_redistributes_unused_budget_of_small_sources(spark, rows):
    shares = to_pandas(
        compute_mix_shares(documents(spark, rows, DOCUMENT_SCHEMA), RECIPE)
    ).fillna({"source": "-"})
    aggregations = {"source_size": "max", "target": "max", "taken": "sum"}
    by_source = shares.groupby("source").agg(aggregations)
    assert len(shares) == len(rows)
    assert by_source.source_size.to_dict() == {
        "B": 200,
        "a": 6000,
        "é": 1000,
        "世": 0,
        "-": 800,
    }
    assert by_source.target.to_dict() == {
        "B": 400,
        "a": 8000,
        "é": 2000,
        "世": 0,
        "-": 1600,
    }
    assert (abs(by_source.taken - by_source.target) <= 6).all()
    assert 12_000 - 6 < shares.taken.sum() <= 12_000
    assert set((shares.taken / shares["size"]).dropna()) == {1, 2}


def test_positions_follow_finish_time_across_range_partitions(spark, rows):
    settings = MixSettings({"a": 1, "é": 0.25, None: 0.125}, budget_ratio=0.5, seed=3)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        positions = to_pandas(
            assign_mix_positions(documents(spark, rows, DOCUMENT_SCHEMA), settings)
        )
    mix = (
        positions.dropna(subset="position")
        .sort_values("position")
        .fillna({"source": "-"})
    )
    assert mix.position.tolist() == (mix["size"].cumsum() - mix["size"]).tolist()
    assert (mix.groupby("source")["size"].cumsum() / mix.target).tolist() == sorted(
        mix.finish
    )
    for prefix in (mix[:100], mix):
        shares = prefix.groupby("source")["size"].sum() / prefix["size"].sum()
        assert shares.to_dict() == pytest.approx(
            {"a": 8 / 11, "é": 2 / 11, "-": 1 / 11}, abs=0.02
        )


def test_mix_is_ordered_by_position_regardless_of_partitioning(spark, rows):
    docs_df = documents(spark, rows, DOCUMENT_SCHEMA)
    mixed_df = build_ordered_mix(docs_df, RECIPE)
    positions_df = assign_mix_positions(docs_df.repartition(5), RECIPE).where(
        "position IS NOT NULL"
    )
    ids = [row.doc_id for row in mixed_df.collect()]
    assert mixed_df.columns == docs_df.columns
    assert ids == [row.doc_id for row in positions_df.orderBy("position").collect()]
    assert Counter(ids)[None] == 4


def spark_xxhash64(*values) -> int:
    """Compute Spark's ``xxhash64`` of byte strings, skipping nulls as Spark does."""
    state = 42
    for value in values:
        state = state if value is None else xxhash.xxh64_intdigest(value, state)
    return (state + 2**63) % 2**64 - 2**63


def reference_mix(rows, targets, budget) -> list:
    def int_to_bytes(value, width=8):
        return value.to_bytes(width, "little", signed=True)

    def random_sort_key(doc_id, text, source, epoch):
        key = MISSING_ID if doc_id is None else doc_id
        content_hash = spark_xxhash64(text.encode(), source and source.encode())
        return spark_xxhash64(
            int_to_bytes(key),
            int_to_bytes(content_hash),
            int_to_bytes(epoch, 4),
            int_to_bytes(0, 4),
        )

    queues, mix = [], []
    for source, target in targets.items():
        source_rows = [row for row in rows if row[2] == source and row[1].split()]
        queue = [
            row
            for epoch in (0, 1)
            for row in sorted(source_rows, key=lambda r: random_sort_key(*r, epoch))
        ]
        sizes = [len(text.split()) for _, text, _ in queue]
        finish_times = [total / target for total in accumulate(sizes)]
        queues.append(
            list(zip(finish_times, sizes, (row[0] for row in queue), strict=True))
        )
    while True:
        _, size, doc_id = min(filter(None, queues), key=lambda queue: queue[0][0]).pop(
            0
        )
        if (budget := budget - size) < 0:
            return mix
        mix.append(doc_id)


def test_mix_matches_sequential_fair_queueing_reference(spark, rows):
    mixed_df = build_ordered_mix(documents(spark, rows, DOCUMENT_SCHEMA), RECIPE)
    targets = {"B": 400, "a": 8000, "é": 2000, None: 1600}
    expected_ids = reference_mix(rows, targets, budget=12_000)
    assert [row.doc_id for row in mixed_df.collect()] == expected_ids


def test_long_text_with_custom_size_expression(spark):
    docs_df = documents(
        spark, [(1, "w " * 200_000, "a"), (2, None, "a")], DOCUMENT_SCHEMA
    )
    shares_df = compute_mix_shares(docs_df, MixSettings([1]), size=F.length("text"))
    assert collect_sorted_rows(shares_df, "doc_id", "size", "taken") == [
        (1, 400_000, 400_000),
        (2, 0, 0),
    ]


def test_empty_input(spark):
    assert (
        compute_mix_shares(documents(spark, [], DOCUMENT_SCHEMA), RECIPE).collect()
        == []
    )


@pytest.mark.parametrize("arguments", [([],), ([1, -1],), ([1], -1.0), ([1], 1.0, 0)])
def test_rejects_invalid_settings(arguments):
    with pytest.raises(ValueError, match="recipe"):
        MixSettings(*arguments)
