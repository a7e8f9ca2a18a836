"""Remove passages that appear in an earlier document, detected using fixed-block anchors.

Each text is indexed by non-overlapping blocks of half a window, so every window contains a full
block. Documents are partitioned into *chunks* of a few megabytes and hashes into *buckets*. The two
exchange packed arrays, which cost about four bytes per word instead of forty for a row per word:

1. Chunks send their blocks to the index and probe it with the rolling hash at every word. Buckets
   respond with the anchors: blocks matched from more than one position.
2. Chunks extend each hit to the surrounding windows and send their fingerprints (96 bits, plus the
   bits that select the bucket). Buckets respond with those that also occur in an earlier document.
3. The confirmed windows are merged into maximal repeated spans.

Hits are therefore extended against all earlier occurrences at once rather than pairwise. A chunk
sends each hash at most twice, so even a passage shared by a third of all documents causes no bucket
skew. ``MessageRouter`` batches the arrays into large rows regardless of the number of buckets.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from gridloom.llm import arrays
from gridloom.llm.arrays import SPANS_TYPE
from gridloom.llm.documents import KEY_COLUMNS, join_results, select_keyed_texts
from gridloom.llm.post import ENVELOPE_SCHEMA, MAX_DIRECT_RECEIVERS, MessageRouter
from gridloom.llm.skew import count_partitions
from gridloom.scratch import materialize

HEADER_DTYPE = np.dtype([("chunk", np.int32), ("bucket", np.int32), ("kind", np.int8)])
# Window fields sent to a bucket. Each field is a separate message so that ids compress well.
SHUFFLED_FIELDS = {"fingerprint": "V12", "id": np.int64, "position": np.int32}
WINDOW_DTYPE = np.dtype([*SHUFFLED_FIELDS.items(), ("bucket", np.uint32)])
MESSAGE_KINDS = ("blocks", "probes", "anchors", *SHUFFLED_FIELDS, "note", "repeated")
HASH_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4D)

# Per-row overhead added to the text size, so that many empty texts do not all land in one chunk.
ROW_BYTES = 32


@dataclass(frozen=True)
class PassageDedupSettings:
    """Configuration for passage deduplication.

    ``window`` is in words. The other fields only affect partitioning, with sizes in bytes of text.
    """

    window: int = 50
    chunk_bytes: int = 4 << 20
    bucket_bytes: int = 12 << 20
    max_direct_receivers: int = MAX_DIRECT_RECEIVERS

    @property
    def block(self) -> int:
        """The largest block size, in words, such that every window contains a full block."""
        return (self.window + 1) // 2


def _non_whitespace_mask(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


class _Chunk:
    """The hashed words of a chunk's documents, ordered by id. A *position* indexes these words."""

    def __init__(self, texts: pa.Table, settings: PassageDedupSettings, n_buckets: int):
        self.number = texts["chunk"][0].as_py()
        self.settings = settings
        self.n_buckets = n_buckets
        self.texts = texts.sort_by([(name, "ascending") for name in KEY_COLUMNS])
        data, offsets = arrays.to_ragged_bytes(self.texts["text"])
        words, self.offsets = arrays.split_words(
            data, offsets, _non_whitespace_mask(data)
        )
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)
        self.words = hashes[words.indices.to_numpy()]
        self.n_words = np.diff(self.offsets)
        self.rolling = arrays.RollingHash(len(self.words), HASH_BASES[0])

    def starts(self, length: int) -> np.ndarray:
        """Return the positions with at least ``length`` words remaining in their document."""
        return arrays.concat_ranges(
            self.offsets[:-1], np.maximum(self.n_words - length + 1, 0)
        )

    def block_keys(self) -> np.ndarray:
        """Return the hash of the block at each position; bits above the low 32 are its bucket.

        The bucket count grows with the corpus, so false positives stay rare and cost only a check.
        """
        return (self.rolling(self.words, self.settings.block) >> 4) % (
            self.n_buckets << 32
        )

    def messages(self, kind: str, buckets: np.ndarray, values: np.ndarray) -> pa.Table:
        """Build one message for each run of equal values in ``buckets``."""
        starts = arrays.run_starts(buckets)
        return _build_messages(
            self.number, buckets[starts], kind, values, np.append(starts, len(values))
        )


def _build_messages(
    chunks, buckets, kind: str, values: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    chunks, buckets = (
        ids.astype(np.int64) for ids in np.broadcast_arrays(chunks, buckets)
    )
    content = arrays.to_binary_array(values, offsets)
    columns = [
        chunks,
        buckets,
        pa.repeat(MESSAGE_KINDS.index(kind), len(content)),
        content,
    ]
    return pa.table(columns, ["chunk", "bucket", "kind", "content"]).filter(
        np.diff(offsets) > 0
    )


class _MessageBatch:
    """Messages of a single kind, with their contents decoded into one ragged array."""

    def __init__(self, messages: pa.Table, kind: str, dtype: np.dtype):
        kind_mask = pc.equal(messages["kind"], MESSAGE_KINDS.index(kind))
        self.messages = messages.filter(kind_mask).sort_by("chunk")
        data, offsets = arrays.to_ragged_bytes(self.messages["content"])
        self.values = data.view(dtype)
        self.offsets = offsets // self.values.itemsize

    def answer(self, kind: str, values: np.ndarray, selected: np.ndarray) -> pa.Table:
        """Build responses that return each ``selected`` value to its originating chunk."""
        selected = np.flatnonzero(selected)
        addresses = (self.messages[name].to_numpy() for name in ("chunk", "bucket"))
        return _build_messages(
            *addresses, kind, values[selected], np.searchsorted(selected, self.offsets)
        )


def _min_by_fingerprint(fingerprints: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each window, the minimum value among windows with the same fingerprint."""
    fingerprints = arrays.to_binary_array(
        np.ascontiguousarray(fingerprints), np.arange(len(values) + 1)
    )
    encoded = fingerprints.dictionary_encode()
    min_values = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_values, encoded.indices.to_numpy(), np.ascontiguousarray(values))
    return min_values[encoded.indices.to_numpy()]


def _index_and_probe(chunk: _Chunk) -> pa.Table:
    block_size = chunk.settings.block
    keys = chunk.block_keys()
    n_blocks = chunk.n_words // block_size
    offsets_in_text = block_size * arrays.concat_ranges(
        np.zeros_like(n_blocks), n_blocks
    )
    blocks = np.sort(keys[np.repeat(chunk.offsets[:-1], n_blocks) + offsets_in_text])
    blocks = blocks[arrays.run_starts(blocks)]
    probes = np.sort(keys[chunk.starts(block_size)])
    probes = np.concatenate([probes[:2], probes[2:][probes[2:] != probes[:-2]]])
    return pa.concat_tables(
        chunk.messages(kind, hashes >> 32, hashes.astype(np.uint32))
        for kind, hashes in (("blocks", blocks), ("probes", probes))
    )


def _find_anchors(messages: pa.Table) -> pa.Table:
    index = pa.array(_MessageBatch(messages, "blocks", np.uint32).values)
    probes = _MessageBatch(messages, "probes", np.uint32)
    match_indices = (
        pc.index_in(probes.values, value_set=index).fill_null(len(index)).to_numpy()
    )
    is_anchor = np.bincount(match_indices, minlength=len(index) + 1) > 1
    is_anchor[len(index)] = False
    return probes.answer("anchors", probes.values, is_anchor[match_indices])


def _windows_around_hits(chunk: _Chunk, responses: pa.Table) -> np.ndarray:
    window = chunk.settings.window
    anchors = _MessageBatch(responses, "anchors", np.uint32)
    buckets = np.repeat(anchors.messages["bucket"].to_numpy(), np.diff(anchors.offsets))
    keys = pa.array(buckets.astype(np.uint64) << 32 | anchors.values)
    hits = pc.is_in(chunk.block_keys(), value_set=keys).to_numpy(zero_copy_only=False)
    cumulative_hits, starts = arrays.lengths_to_offsets(hits), chunk.starts(window)
    starts = starts[
        cumulative_hits[starts + window - chunk.settings.block + 1]
        > cumulative_hits[starts]
    ]

    hashers = (chunk.rolling, arrays.RollingHash(len(chunk.words), HASH_BASES[1]))
    hashes = np.column_stack(
        [hasher(chunk.words, window)[starts] for hasher in hashers]
    )
    windows = np.empty(len(starts), WINDOW_DTYPE)
    windows[["fingerprint", "bucket"]] = hashes.ravel().view("V12, u4")
    windows["bucket"] %= chunk.n_buckets
    windows["id"] = np.repeat(chunk.texts["id"].to_numpy(), chunk.n_words)[starts]
    windows["position"] = starts
    return windows


def _extend_hits(chunk: _Chunk, responses: pa.Table) -> pa.Table:
    """Build requests for each distinct window, plus a state message to resolve local duplicates."""
    windows = _windows_around_hits(chunk, responses)
    first = windows[
        _min_by_fingerprint(windows["fingerprint"], np.arange(len(windows)))
    ]
    is_first = windows["position"] == first["position"]
    in_later_doc = windows["id"] > first["id"]
    state = arrays.serialize_arrays(
        offsets=chunk.offsets,
        repeated=windows["position"][in_later_doc],
        followers=windows["position"][~is_first & ~in_later_doc],
        leaders=first["position"][~is_first & ~in_later_doc],
        **{name: chunk.texts[name].to_numpy() for name in KEY_COLUMNS},
    )
    distinct_windows = windows[is_first]
    distinct_windows = distinct_windows[
        np.argsort(distinct_windows["bucket"], kind="stable")
    ]
    requests = [
        chunk.messages(name, distinct_windows["bucket"], distinct_windows[name].copy())
        for name in SHUFFLED_FIELDS
    ]
    state_bucket = [-1 - chunk.number]
    content = np.frombuffer(state, np.uint8)
    state_message = _build_messages(
        chunk.number, state_bucket, "note", content, np.array([0, len(state)])
    )
    return pa.concat_tables([*requests, state_message])


def _confirm_windows(messages: pa.Table) -> pa.Table:
    if MESSAGE_KINDS[messages["kind"][0].as_py()] == "note":
        return messages
    fingerprints, ids, positions = (
        _MessageBatch(messages, *field) for field in SHUFFLED_FIELDS.items()
    )
    in_later_doc = ids.values > _min_by_fingerprint(fingerprints.values, ids.values)
    return positions.answer("repeated", positions.values, in_later_doc)


def _merge_repeated_spans(responses: pa.Table, window: int) -> pa.Table:
    state = arrays.deserialize_arrays(
        _MessageBatch(responses, "note", np.uint8).messages["content"][0]
    )
    is_repeated = np.zeros(state["offsets"][-1], bool)
    is_repeated[state["repeated"]] = True
    is_repeated[_MessageBatch(responses, "repeated", np.int32).values] = True
    is_repeated[state["followers"]] = is_repeated[state["leaders"]]
    spans = arrays.covered_spans(np.flatnonzero(is_repeated), window, state["offsets"])
    doc_spans = pa.table(
        {"id": state["id"], "tag": state["tag"], "removed_spans": spans}
    )
    doc_spans = doc_spans.take(
        np.union1d(*(arrays.run_starts(state[name]) for name in KEY_COLUMNS))
    )
    return doc_spans.filter(
        pc.greater(pc.list_value_length(doc_spans["removed_spans"]), 0)
    )


def find_repeated_passages(
    docs: DataFrame, settings: PassageDedupSettings = PassageDedupSettings()
) -> DataFrame:
    """Return ``removed_spans``, in words, once per key whose text repeats an earlier passage."""
    texts = select_keyed_texts(docs)
    n_bytes = texts.agg(
        F.sum(F.zeroifnull(F.octet_length("text")) + ROW_BYTES)
    ).first()[0]
    n_chunks = count_partitions(n_bytes, settings.chunk_bytes)
    n_buckets = count_partitions(n_bytes, settings.bucket_bytes)
    endpoints = ("chunk", n_chunks), ("bucket", n_buckets)
    to_buckets, to_chunks = (
        MessageRouter(HEADER_DTYPE, *route, settings.max_direct_receivers)
        for route in (endpoints, endpoints[::-1])
    )

    def probe(chunk: pa.Table) -> pa.Table:
        return to_buckets.send(_index_and_probe(_Chunk(chunk, settings, n_buckets)))

    def extend(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        if not responses:
            return responses
        return to_buckets.send(
            _extend_hits(_Chunk(chunk, settings, n_buckets), to_chunks.open(responses))
        )

    def process_requests(
        requests: DataFrame, handler: Callable[[pa.Table], pa.Table]
    ) -> GroupedData:
        def respond(envelopes: pa.Table) -> pa.Table:
            return to_chunks.send(handler(to_buckets.open(envelopes)))

        return to_chunks.deliver(
            to_buckets.deliver(requests).applyInArrow(respond, ENVELOPE_SCHEMA)
        )

    # Both passes over the chunks reuse the same shuffle output.
    chunks = texts.withColumn(
        "chunk", F.pmod(F.xxhash64(*KEY_COLUMNS), F.lit(n_chunks))
    ).groupBy("chunk")
    anchors = process_requests(
        chunks.applyInArrow(probe, ENVELOPE_SCHEMA), _find_anchors
    )
    repeats = process_requests(
        chunks.cogroup(anchors).applyInArrow(extend, ENVELOPE_SCHEMA), _confirm_windows
    )
    return repeats.applyInArrow(
        lambda responses: _merge_repeated_spans(
            to_chunks.open(responses), settings.window
        ),
        f"id long, tag long, removed_spans {SPANS_TYPE}",
    )


def _remove_word_spans(rows: pa.StructArray) -> pa.StructArray:
    data, offsets = arrays.to_ragged_bytes(rows.field("text"))
    word_starts = np.append(
        np.flatnonzero(arrays.word_start_mask(_non_whitespace_mask(data), offsets)),
        len(data),
    )
    word_offsets = np.searchsorted(word_starts, offsets)
    row_indices = np.repeat(
        np.arange(len(rows)), pc.list_value_length(rows.field("spans")).to_numpy()
    )
    byte_starts, byte_ends = (
        np.minimum(
            word_starts[word_offsets[row_indices] + bound.to_numpy()],
            offsets[row_indices + 1],
        )
        for bound in rows.field("spans").flatten().flatten()
    )
    removed_indices = arrays.concat_ranges(byte_starts, byte_ends - byte_starts)
    remaining_text = arrays.to_binary_array(
        np.delete(data, removed_indices),
        offsets - np.searchsorted(removed_indices, offsets),
    )
    return pa.StructArray.from_arrays(
        [remaining_text, np.diff(word_offsets)], ["text", "n_words"]
    )


def remove_repeated_passages(
    docs: DataFrame, settings: PassageDedupSettings = PassageDedupSettings()
) -> DataFrame:
    """Remove from ``text`` every window that also occurs in a document with a smaller ``doc_id``.

    Words are delimited by ASCII whitespace and removed along with their trailing whitespace. Adds
    ``removed_spans`` (maximal spans, as word offsets into the input) and the input's ``n_words``.
    Null, empty and short texts are unchanged. Rows sharing a ``doc_id``, identical or not, are not
    deduplicated against each other, and null ids sort last. Each text is processed in a single
    task, however long. Empty input returns no rows.
    """
    removed_spans = F.coalesce("removed_spans", F.array())
    deduplicated = arrays.sliced_udf(_remove_word_spans, "text binary, n_words long")(
        F.struct(
            F.col("text").cast("string").alias("text"), removed_spans.alias("spans")
        )
    )
    text = F.when(F.col("text").isNotNull(), deduplicated.text.cast("string"))
    return join_results(
        docs, materialize(find_repeated_passages(docs, settings))
    ).withColumns(
        {"text": text, "removed_spans": removed_spans, "n_words": deduplicated.n_words}
    )
