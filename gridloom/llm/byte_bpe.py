"""A byte-level BPE tokenizer with each step vectorized over a slice of texts or words."""

import heapq
import json
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from gridloom.llm import arrays
from gridloom.llm.vocabularies import added_tokens, build_alternation_pattern

# Contraction suffixes that the byte-level pre-tokenizer keeps attached to their apostrophe.
CONTRACTION_PATTERN = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")

# One sample each for letters, numbers and symbols. A character belongs to the class whose sample it
# forms a single word with, and is whitespace otherwise.
CHAR_CLASS_SAMPLES = "a1."
WHITESPACE_CLASS = len(CHAR_CLASS_SAMPLES)

# Words up to this length are merged in vectorized passes, one merge each. Longer words use a heap.
LONG_WORD_BYTES = 64
NO_MERGE = 2**31 - 1


def _byte_alphabet() -> dict[str, int]:
    """Map characters to bytes. Printable bytes represent themselves; the rest start at U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {
        chr(256 + n): b for n, b in enumerate(non_printable)
    }


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if not (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(map(model.get, unsupported_options))
    ):
        raise ValueError(
            "only byte-level BPE without a normalizer or a prefix space is supported"
        )


class ByteBpeTokenizer:
    """A trained tokenizer loaded from a ``.json`` file in the tokenizers library's format."""

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_bytes())
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        alphabet = _byte_alphabet()
        added_vocab = added_tokens(config)
        self.added_ids = {
            token.encode(): [token_id] for token, token_id in added_vocab.items()
        }
        self._added_token = re.compile(build_alternation_pattern(added_vocab).encode())
        self._splitter = ByteLevel(add_prefix_space=False)
        self._byte_ids = np.array(
            [vocab[char] for char in sorted(alphabet, key=alphabet.get)]
        )

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], "int64"
        )
        self._merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int64
        )

        token_bytes = [b""] * (max([*vocab.values(), *added_vocab.values()]) + 2)
        for token, token_id in (vocab | added_vocab).items():
            in_alphabet = alphabet.keys() >= set(token)
            token_bytes[token_id] = (
                bytes(map(alphabet.get, token)) if in_alphabet else token.encode()
            )
        self._spellings = pa.array(token_bytes, pa.large_binary())

    def _class_of(self, character: str) -> int:
        """Classify a character via tokenizers, whose Unicode tables may differ from Python's."""
        n_words = [
            len(self._splitter.pre_tokenize_str(sample + character))
            for sample in CHAR_CLASS_SAMPLES
        ]
        return n_words.index(1) if 1 in n_words else WHITESPACE_CLASS

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize texts into a flat array of words and each text's offsets into that array.

        A word is an added token, a contraction, or a run of characters of the same class. The last
        whitespace character before a word is split off, and prefixes the word if it is a space.
        """
        data, offsets = arrays.to_ragged_bytes(texts)
        text_spans = zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
        added_spans = [
            m.span()
            for a, b in text_spans
            for m in self._added_token.finditer(data, a, b)
        ]
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[offsets] = is_hard_boundary[
            np.array(added_spans, np.int64)
        ] = True

        classes = arrays.classify_bytes(data, self._class_of)
        is_word_start = np.ones(len(data) + 1, bool)
        is_word_start[1:-1] = classes[1:] != classes[:-1]
        last_whitespace = np.flatnonzero(
            (classes[:-1] == WHITESPACE_CLASS)
            & is_word_start[1:-1]
            & ~is_hard_boundary[1:-1]
        )
        is_word_start[last_whitespace + 1] = data[last_whitespace] != 0x20
        while (is_continuation_byte := data[last_whitespace] & 0xC0 == 0x80).any():
            last_whitespace -= is_continuation_byte
        is_word_start[last_whitespace] = True
        is_word_start |= is_hard_boundary

        for start, end in map(re.Match.span, CONTRACTION_PATTERN.finditer(data)):
            if is_word_start[start] and not is_hard_boundary[start + 1 : end].any():
                is_word_start[start + 1], is_word_start[end] = False, True
        for start, end in added_spans:
            is_word_start[start + 1 : end] = False
        word_offsets = np.flatnonzero(is_word_start)
        return arrays.to_binary_array(data, word_offsets).view(
            pa.string()
        ), np.searchsorted(word_offsets, offsets)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get_indexer(left << 32 | right) & NO_MERGE

    def _merge_in_step(
        self, word_indices: np.ndarray, ids: np.ndarray, lengths: np.ndarray
    ) -> list:
        """Merge each word's leftmost lowest-rank pair on every pass until no merges remain."""
        ranks = self._ranks(ids, np.roll(ids, -1))
        ranks[np.cumsum(lengths) - 1] = NO_MERGE
        finished = []
        while len(word_indices):
            starts = np.cumsum(lengths) - lengths
            best_pairs = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), starts)
            can_merge = best_pairs >> 32 != NO_MERGE
            keep_mask = np.repeat(can_merge, lengths)
            finished.append(
                (
                    np.repeat(word_indices[~can_merge], lengths[~can_merge]),
                    ids[~keep_mask],
                )
            )

            pos = best_pairs[can_merge] & 0xFFFFFFFF
            ids[pos], ranks[pos], keep_mask[pos + 1] = (
                self._merged_ids[ranks[pos]],
                NO_MERGE,
                False,
            )
            pos_in_word = pos - starts[can_merge]
            word_indices = word_indices[can_merge]
            lengths = lengths[can_merge] - 1
            ids = ids[keep_mask]
            ranks = ranks[keep_mask]
            pos = np.cumsum(lengths) - lengths + pos_in_word
            changed_pos = np.concatenate(
                [pos[pos_in_word > 0] - 1, pos[pos_in_word < lengths - 1]]
            )
            ranks[changed_pos] = self._ranks(ids[changed_pos], ids[changed_pos + 1])
        return finished

    def _merge_by_heap(self, byte_ids: np.ndarray) -> np.ndarray:
        """Merge a single word in O(n log n) time, in the same order as ``_merge_in_step``."""
        ranks = self._ranks(byte_ids[:-1], byte_ids[1:]).tolist()
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank != NO_MERGE)
        ids = [*byte_ids.tolist(), -1]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))

        def get_rank(pos: int) -> int:
            pair = (
                ids[pos] << 32 | ids[next_pos[pos]]
                if pos >= 0 and ids[pos] >= 0
                else -1
            )
            return self._pairs.get_loc(pair) if pair in self._pairs else NO_MERGE

        while heap:
            rank, pos = heapq.heappop(heap)
            if rank != NO_MERGE and rank == get_rank(pos):
                ids[pos], ids[next_pos[pos]] = int(self._merged_ids[rank]), -1
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    heapq.heappush(heap, (get_rank(changed_pos), changed_pos))
        return np.array([token_id for token_id in ids if token_id >= 0])

    def merge(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE to non-empty words. Return (word indices, token ids), in order within words."""
        data, offsets = arrays.to_ragged_bytes(words)
        byte_ids = self._byte_ids[data]
        lengths = np.diff(offsets)
        is_short = lengths <= LONG_WORD_BYTES
        merged = [(lengths[:0], byte_ids[:0])] + self._merge_in_step(
            np.flatnonzero(is_short),
            byte_ids[np.repeat(is_short, lengths)],
            lengths[is_short],
        )
        for word_index in np.flatnonzero(~is_short):
            ids = self._merge_by_heap(
                byte_ids[offsets[word_index] : offsets[word_index + 1]]
            )
            merged.append((np.full(len(ids), word_index), ids))
        return tuple(map(np.concatenate, zip(*merged, strict=True)))

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode to text, skipping null and unknown ids and replacing invalid UTF-8 with U+FFFD."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._spellings) - 1
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        data, offsets = arrays.to_ragged_bytes(self._spellings.take(ids))
        id_offsets = arrays.lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        raw_texts = arrays.to_binary_array(data, offsets[id_offsets]).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in raw_texts], pa.string()
        )
