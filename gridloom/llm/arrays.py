"""Helpers for processing text as flat NumPy arrays inside Spark tasks.

A *ragged* array is a pair of flat ``values`` and ``offsets``: item ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

import ctypes
import io
import sys
from collections.abc import Callable, Iterator
from functools import cached_property, wraps
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Intermediate arrays use tens of bytes per byte of text, so the slice size bounds task memory.
SLICE_BYTES = 4 << 20

SPANS_TYPE = "array<struct<start: long, end: long>>"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to ragged array offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def to_ragged_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert strings or binary values to a ragged byte array, treating nulls as empty."""
    values = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array without copying the values."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class Ragged:
    """Container for a ragged array's values and offsets, e.g. the terms of each query."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        self.values, self.offsets = values, offsets

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, item_slice: slice) -> "Ragged":
        offsets = self.offsets[item_slice.start : item_slice.stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of values in each item."""
        return np.diff(self.offsets)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the items at the given indices."""
        lengths = self.lengths.take(indices)
        values = self.values.take(concat_ranges(self.offsets.take(indices), lengths))
        return Ragged(values, lengths_to_offsets(lengths))

    def reduce(self, ufunc: np.ufunc, operands: np.ndarray) -> np.ndarray:
        """Reduce ``operands`` (one per value) within each item, returning 0 for empty items."""
        results = np.zeros(len(self))
        non_empty = np.flatnonzero(self.lengths)
        results[non_empty] = ufunc.reduceat(operands, self.offsets[non_empty])
        return results


def classify_bytes(data: np.ndarray, classify: Callable[[str], int]) -> np.ndarray:
    """Label each byte of valid UTF-8 data with the class of the character it belongs to."""
    ascii_table = bytes(classify(chr(code_point)) for code_point in range(128)).ljust(
        256, b"\0"
    )
    classes = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    class_lookup = np.zeros(0x110000, np.uint8)
    unique_code_points = np.unique(code_points)
    class_lookup[unique_code_points] = [
        classify(chr(code_point)) for code_point in unique_code_points
    ]
    classes[non_ascii] = class_lookup[code_points][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return classes


def word_start_mask(in_word: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of word start bytes. A word is a run of ``in_word`` bytes within one text."""
    after_boundary = np.ones(len(in_word) + 1, bool)
    after_boundary[1:] = ~in_word
    after_boundary[offsets] = True
    return in_word & after_boundary[:-1]


def split_words(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into words, returning the dictionary-encoded words and per-text word offsets."""
    is_word_start = word_start_mask(in_word, offsets)
    word_bytes = data[in_word]
    words = to_binary_array(
        word_bytes, np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    )
    return words.dictionary_encode(), np.searchsorted(
        np.flatnonzero(is_word_start), offsets
    )


def covered_spans(starts: np.ndarray, length: int, offsets: np.ndarray) -> pa.Array:
    """Merge fixed-length windows at the sorted ``starts`` into maximal spans per ragged item."""
    item_indices = np.searchsorted(offsets, starts, "right") - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(starts) > length) | (np.diff(item_indices) > 0)
    item_indices = item_indices[is_boundary[:-1]]
    bounds = [
        starts[is_boundary[:-1]] - offsets[item_indices],
        starts[is_boundary[1:]] + length - offsets[item_indices],
    ]
    spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
    return to_list_array(spans, np.searchsorted(item_indices, np.arange(len(offsets))))


class RollingHash:
    """Polynomial hashes modulo 2**64 of every sliding window in up to ``capacity`` random values."""

    def __init__(self, capacity: int, base: int = 0x9E3779B97F4A7C15):
        self._powers = np.cumprod(np.full(capacity, base, np.uint64))
        self._inverses = np.cumprod(
            np.full(capacity, pow(base, -1, 1 << 64), np.uint64)
        )

    def __call__(self, values: np.ndarray, length: int) -> np.ndarray:
        prefix_sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self._powers[: len(values)], out=prefix_sums[1:])
        hashes = prefix_sums[length:] - prefix_sums[:-length]
        hashes *= self._inverses[: len(hashes)]
        return hashes


def serialize_arrays(**arrays: np.ndarray) -> bytes:
    """Serialize named arrays to a single binary value in ``.npz`` format."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def deserialize_arrays(payload: pa.BinaryScalar) -> dict[str, np.ndarray]:
    """Deserialize the named arrays written by ``serialize_arrays``."""
    return dict(np.load(pa.BufferReader(payload.as_buffer())))


def iter_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts or id lists, each about ``max_bytes`` plus its first item."""
    if pa.types.is_struct(values.type):
        values = values.field(0)
    if pa.types.is_list(values.type):
        sizes = pc.list_value_length(values)
        max_bytes = max_bytes // 4
    else:
        sizes = pc.binary_length(values)
    end_offsets = lengths_to_offsets(sizes.fill_null(0).to_numpy())[1:]
    for start, end in pairwise(
        [*run_starts(end_offsets // max_bytes).tolist(), len(values)]
    ):
        yield slice(start, end)


def releases_memory(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Decorate a batch iterator function to release freed memory to the OS when it finishes.

    Spark reuses Python workers, and their allocators retain freed memory. Without this, a worker
    would keep the peak memory footprint of its largest task through all later stages.
    """

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        pa.default_memory_pool().release_unused()
        # NumPy arrays are allocated on the C heap, and only glibc provides a way to trim it.
        if sys.platform == "linux" and hasattr(
            libc := ctypes.CDLL(None), "malloc_trim"
        ):
            libc.malloc_trim(0)

    return wrapper


def sliced_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES // 4,
) -> Callable[[Column], Column]:
    """Create a single-column Arrow UDF that applies ``func`` to each slice from ``iter_slices``."""

    @releases_memory
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch, max_bytes):
                yield func(batch[batch_slice])

    return F.arrow_udf(apply_to_slices, return_type)
