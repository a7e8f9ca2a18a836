"""Exact substring deduplication: remove long repeated byte sequences using suffix arrays.

A *window* is the first ``length`` bytes of a suffix, so identical windows are adjacent in suffix
order. A single suffix array would be many times larger than the corpus, so the suffixes are first
partitioned in a way that co-locates identical windows:

1. A window's *anchor* (its minimizer) is the smallest hash among its substrings of a quarter of
   the window length. A run of consecutive windows with the same anchor is a *fragment*.
2. A fragment with a unique anchor shares no window with any other fragment and is skipped.
   Identical fragments are deduplicated, so copies add no sorting cost. Up to this point only
   hashes are shuffled.
3. The remaining fragments are sharded by anchor, and each shard's suffixes are sorted one bucket
   at a time. The repeated spans are then joined back to every occurrence of the fragment.

An anchor in a very common line is a hot key that would skew its shard. Its distinct fragments go
through the same steps again with whole windows as anchors, which distributes them evenly.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.llm import arrays
from gridloom.llm.arrays import SPANS_TYPE
from gridloom.llm.documents import (
    KEY_COLUMNS,
    expand_to_at_most_two_copies,
    join_results,
    select_keyed_texts,
)
from gridloom.llm.skew import count_partitions
from gridloom.llm.suffix_order import SuffixSorter
from gridloom.operators.partitioning import join_skewed
from gridloom.scratch import Store, compact_for_write, materialize, temporary_tables

FRAGMENT_KEY = ["anchor", "digest"]
OCCURRENCE_SCHEMA = "anchor long, digest long, id long, tag long, start int, size int"
FRAGMENTS_PER_BATCH = 8192

# Windows per chunk when computing anchors, small enough to keep the arrays in the CPU cache.
STRIDE = 1 << 15
_BYTE_HASHES = np.array(
    [xxhash.xxh64_intdigest(bytes([byte])) for byte in range(256)], np.uint64
)


@dataclass(frozen=True)
class SuffixDedupSettings:
    """``length`` is the minimum repeat size in bytes. Other settings only affect partitioning."""

    length: int = 200
    shard_bytes: int = 2 << 20
    max_fragments_per_anchor: int = 16_384


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_anchor_changes(
    data: np.ndarray, length: int, anchor_length: int
) -> list[np.ndarray]:
    """Return the offsets where the anchor changes, the new anchors, and the recurrence offsets."""
    rolling_hash = arrays.RollingHash(STRIDE + length)
    width = length - anchor_length + 1
    chunk_results = [np.zeros((3, 0), np.int64)]
    for chunk_start in range(0, len(data) - length + 1, STRIDE):
        byte_hashes = _BYTE_HASHES.take(
            data[chunk_start : chunk_start + STRIDE + length]
        )
        hashes = rolling_hash(byte_hashes, anchor_length).view(np.int64)
        minima = _sliding_minima(hashes, width)
        changes = arrays.run_starts(minima)
        recurrences = 1 + np.flatnonzero(hashes[: len(minima) - 1] == minima[1:])
        chunk_results.append(
            (chunk_start + changes, minima[changes], chunk_start + recurrences)
        )
    starts, anchors, recurrences = map(np.concatenate, zip(*chunk_results, strict=True))
    changes = arrays.run_starts(anchors)
    return [starts[changes], anchors[changes], recurrences]


def _pieces(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> Iterator[memoryview]:
    return map(memoryview(data).__getitem__, map(slice, starts.tolist(), ends.tolist()))


def _split_into_fragments(
    texts: pa.RecordBatch, length: int, anchor_length: int
) -> pa.RecordBatch:
    data, offsets = arrays.to_ragged_bytes(texts["text"])
    changes, anchors, recurrences = _find_anchor_changes(data, length, anchor_length)
    boundaries = np.union1d(changes, offsets)
    # A run can only contain a repeat of itself if its anchor recurs. Splitting at some of those
    # recurrences marks the anchor as shared and keeps the fragments of periodic text short.
    recurrences = np.setdiff1d(recurrences, boundaries, assume_unique=True)
    segment_ids = np.searchsorted(boundaries, recurrences) + recurrences // length
    boundaries = np.sort(
        np.concatenate([boundaries, recurrences[arrays.run_starts(segment_ids)]])
    )

    text_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    ends = np.minimum(boundaries[1:] + length - 1, offsets[text_idx + 1])
    has_full_window = ends - boundaries[:-1] >= length
    text_idx, starts, ends = (
        text_idx[has_full_window],
        boundaries[:-1][has_full_window],
        ends[has_full_window],
    )
    fragment_bytes = _pieces(data, starts, ends)
    columns = {
        "anchor": anchors[np.searchsorted(changes, starts, "right") - 1],
        "digest": np.fromiter(
            map(xxhash.xxh3_64_intdigest, fragment_bytes), np.uint64
        ).view(np.int64),
        **{name: texts[name].take(text_idx) for name in KEY_COLUMNS},
        "start": (starts - offsets[text_idx]).astype(np.int32),
        "size": (ends - starts).astype(np.int32),
    }
    return pa.record_batch(columns)


def _find_shared_anchor_occurrences(
    texts: DataFrame, length: int, anchor_length: int, store: Store
) -> DataFrame:
    """Return fragment occurrences whose anchor is not unique, with its count as ``n_fragments``."""

    @arrays.releases_memory
    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in arrays.iter_slices(batch["text"]):
                yield _split_into_fragments(batch[row_slice], length, anchor_length)

    # Scanning the texts twice is cheaper than materializing every occurrence.
    occurrences = texts.mapInArrow(split_batches, OCCURRENCE_SCHEMA)
    shared_anchors = store(
        occurrences.groupBy("anchor")
        .agg(F.count("*").alias("n_rows"))
        .filter("n_rows > 1")
    )
    shared_occurrences = join_skewed(
        occurrences, shared_anchors, ["anchor"], [*KEY_COLUMNS, "start"]
    )
    return store(shared_occurrences.withColumnRenamed("n_rows", "n_fragments"))


def _fetch_distinct_fragments(texts: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Fetch the bytes of each distinct fragment from one of its ``n_copies`` occurrences."""
    metadata_columns = [*FRAGMENT_KEY, "n_fragments", "n_copies"]

    @arrays.releases_memory
    def extract_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = arrays.to_ragged_bytes(batch["text"])
            fragments = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
            starts = np.repeat(offsets[:-1], batch["wanted"].value_lengths().to_numpy())
            starts += fragments["start"].to_numpy()
            ends = starts + fragments["size"].to_numpy()
            for batch_start in range(0, len(fragments), FRAGMENTS_PER_BATCH):
                row_slice = slice(batch_start, batch_start + FRAGMENTS_PER_BATCH)
                fragment_bytes = pa.array(
                    _pieces(data, starts[row_slice], ends[row_slice]), pa.binary()
                )
                yield fragments[row_slice].select(metadata_columns).append_column(
                    "text", fragment_bytes
                )

    distinct_fragments = occurrences.groupBy(*FRAGMENT_KEY, "n_fragments", "size").agg(
        F.count("*").alias("n_copies"),
        F.min(F.struct(*KEY_COLUMNS, "start")).alias("place"),
    )
    by_text = distinct_fragments.select(*metadata_columns, "size", "place.*").groupBy(
        *KEY_COLUMNS
    )
    fragments_per_text = by_text.agg(
        F.collect_list(F.struct(*metadata_columns, "start", "size")).alias("wanted")
    )
    schema = ", ".join(f"{name} long" for name in metadata_columns)
    return texts.join(fragments_per_text, KEY_COLUMNS).mapInArrow(
        extract_fragments, f"{schema}, text binary"
    )


def _search_shard(fragments: pa.Table, length: int) -> pa.Table:
    fragments = fragments.group_by(
        [*FRAGMENT_KEY, "n_copies", "text"], use_threads=False
    ).aggregate([])
    data, offsets = arrays.to_ragged_bytes(fragments["text"])
    n_windows = np.diff(offsets) - length + 1
    starts = arrays.concat_ranges(offsets[:-1], n_windows)
    is_repeated = np.zeros(len(data), bool)
    is_repeated[starts] = np.repeat(fragments["n_copies"].to_numpy() > 1, n_windows)
    for positions in SuffixSorter(data).repeated(starts, length):
        is_repeated[positions] = True
    spans = arrays.covered_spans(np.flatnonzero(is_repeated), length, offsets)
    return fragments.select([*FRAGMENT_KEY, "n_copies"]).append_column("spans", spans)


def _find_fragment_spans(
    fragments: DataFrame, settings: SuffixDedupSettings
) -> DataFrame:
    n_shards = count_partitions(
        1.5 * settings.length * fragments.count(), settings.shard_bytes
    )
    sharded = fragments.withColumn(
        "shard", F.pmod(F.xxhash64("anchor"), F.lit(n_shards))
    )
    return sharded.groupBy("shard").applyInArrow(
        lambda shard: _search_shard(shard, settings.length),
        f"anchor long, digest long, n_copies long, spans {SPANS_TYPE}",
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ``start, end`` intervals into a sorted array per key."""
    key_window = Window.partitionBy(*KEY_COLUMNS).orderBy("start", "end")
    previous_max_end = F.max("end").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = key_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        spans.withColumn("after_gap", F.col("start") > previous_max_end)
        .withColumn("run", F.count_if("after_gap").over(running_window))
        .groupBy(*KEY_COLUMNS, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _find_repeated_spans(
    texts: DataFrame, anchor_length: int, settings: SuffixDedupSettings, store: Store
) -> DataFrame:
    """Return the byte ``spans`` covered by repeated windows, omitting keys that have none."""
    occurrences = _find_shared_anchor_occurrences(
        texts, settings.length, anchor_length, store
    )
    fragments = store(_fetch_distinct_fragments(texts, occurrences))
    is_hot = F.col("n_fragments") > settings.max_fragments_per_anchor
    is_hot &= F.lit(anchor_length < settings.length)
    fragment_spans = _find_fragment_spans(fragments.filter(~is_hot), settings)
    if not fragments.filter(is_hot).isEmpty():
        hot_fragments = fragments.filter(is_hot).withColumnsRenamed(
            dict(zip(FRAGMENT_KEY, KEY_COLUMNS, strict=True))
        )
        hot_texts = expand_to_at_most_two_copies(
            hot_fragments.select(*KEY_COLUMNS, "text", "n_copies"), "n_copies"
        )
        hot_spans = _find_repeated_spans(hot_texts, settings.length, settings, store)
        fragment_spans = fragment_spans.union(
            hot_fragments.select(*KEY_COLUMNS, "n_copies")
            .distinct()
            .join(hot_spans, KEY_COLUMNS)
        )

    fragment_spans = store(
        fragment_spans.filter("size(spans) > 0").withColumnRenamed("n_copies", "n_rows")
    )
    occurrence_spans = join_skewed(
        occurrences, fragment_spans, FRAGMENT_KEY, [*KEY_COLUMNS, "start"]
    )
    relative_spans = occurrence_spans.select(
        *KEY_COLUMNS, "start", F.explode("spans").alias("span")
    )
    absolute_spans = relative_spans.selectExpr(
        *KEY_COLUMNS, "start + span.end AS end", "start + span.start AS start"
    )
    return _merge_spans(absolute_spans)


def _remove_byte_spans(rows: pa.StructArray) -> pa.StructArray:
    cleaned_texts, kept_bytes = [], []
    raw_texts = rows.field("text").cast(pa.large_binary()).to_pylist()
    for text, spans in zip(raw_texts, rows.field("spans").to_pylist(), strict=True):
        bounds = [0, *(bound for span in spans for bound in span.values()), None]
        segments = [
            (text or b"")[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        ]
        kept_bytes.append(b"".join(segments))
        cleaned_texts.append(
            "".join(segment.decode(errors="ignore") for segment in segments)
            if spans
            else text
        )
    columns = [pa.array(cleaned_texts, pa.binary()), pa.array(kept_bytes, pa.binary())]
    return pa.StructArray.from_arrays(columns, ["text", "kept_bytes"])


def remove_repeated_bytes(
    docs: DataFrame, settings: SuffixDedupSettings = SuffixDedupSettings()
) -> DataFrame:
    """Remove from ``text`` every byte covered by a window that occurs more than once in the corpus.

    All occurrences are removed, including the first, and windows never cross document boundaries.
    Adds ``removed_spans`` (maximal spans, as byte offsets into the input) and ``kept_bytes`` (the
    exact remaining bytes). Partially removed multi-byte characters are also dropped from ``text``.

    Null, empty and short texts are unchanged. Each row is a separate document, with or without a
    ``doc_id``, so duplicate rows count as repeats. Long texts are not truncated, and empty input
    produces empty output.
    """
    with temporary_tables(docs.sparkSession) as store:
        spans = _find_repeated_spans(
            select_keyed_texts(docs), max(1, settings.length // 4), settings, store
        )
        spans = materialize(
            compact_for_write(spans.withColumnRenamed("spans", "removed_spans"))
        )
    removed_spans = F.coalesce("removed_spans", F.array())
    cleaned = arrays.sliced_udf(_remove_byte_spans, "text binary, kept_bytes binary")(
        F.struct(
            F.col("text").cast("string").alias("text"), removed_spans.alias("spans")
        )
    )
    return join_results(docs, spans).withColumns(
        {
            "text": cleaned.text.cast("string"),
            "removed_spans": removed_spans,
            "kept_bytes": cleaned.kept_bytes,
        }
    )
