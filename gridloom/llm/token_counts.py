"""Count tokens per document without encoding each document.

A *pre-token* (roughly a word) is tokenized the same way regardless of context. The pieces of each
distinct pre-token are therefore counted once for the whole corpus, and a document's token count is
the sum of those counts weighted by its pre-token frequencies.

The most frequent pre-tokens are the hot keys of that join and account for nearly all of its rows.
A bounded number of them are broadcast and joined map-side; only the remainder is shuffled.
"""

import json
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from gridloom.llm import arrays
from gridloom.llm.documents import KEY_COLUMNS, join_results, key_columns, sanitize_text
from gridloom.llm.skew import most_frequent
from gridloom.llm.vocabularies import (
    added_tokens,
    build_alternation_pattern,
    count_pre_tokens,
)
from gridloom.scratch import materialize, temporary_tables

# Broadcast size limits: the number of pre-tokens and the byte length of each.
MAX_BROADCAST_PRE_TOKENS = 400_000
MAX_BROADCAST_PRE_TOKEN_BYTES = 64


class SentencePiecePreTokenizer:
    """Pre-tokenizer for a SentencePiece model with identity normalization and byte fallback.

    Text is split next to whitespace and ASCII punctuation, wherever no vocabulary piece contains
    the byte pair spanning the split point. No merge can cross such a boundary.
    """

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        piece_ids = range(processor.get_piece_size())
        probe = " \ufb01\tA  b\n"
        if processor.normalize(probe) != f" {probe}".replace(" ", "▁"):
            raise ValueError(
                "the model must keep text as it is, but for a leading space"
            )
        if not any(map(processor.is_byte, piece_ids)):
            raise ValueError("the model must fall back to bytes")

        pieces = [
            processor.id_to_piece(piece_id).replace("▁", " ").encode()
            for piece_id in piece_ids
        ]
        vocab_bytes = np.frombuffer(b"\xff".join(pieces), np.uint8)
        is_separator = np.array(
            [byte < 128 and not chr(byte).isalnum() for byte in range(256)]
        )
        self._can_cut = is_separator[:, None] | is_separator
        self._can_cut[vocab_bytes[:-1], vocab_bytes[1:]] = False
        # Prefixing a character that occurs in no piece stops a pre-token from merging with the
        # leading space that the model adds.
        self._shield = chr(np.setdiff1d(np.arange(1, 128), vocab_bytes)[0])

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat array of pre-tokens and per-text offsets into that array."""
        normalized = (
            b" " + text.replace("▁".encode(), b" ") if text else b""
            for text in _to_bytes_list(texts)
        )
        data, offsets = arrays.to_ragged_bytes(pa.array(normalized, pa.large_binary()))
        boundaries = np.ones(len(data) + 1, bool)
        boundaries[1:-1] = self._can_cut.ravel().take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        return arrays.to_binary_array(data, boundaries).view(
            pa.string()
        ), np.searchsorted(boundaries, offsets)

    def count(self, pre_tokens: list[str]) -> list[int]:
        """Return the number of pieces in each pre-token."""
        prefixed = [self._shield + pre_token for pre_token in ["", *pre_tokens]]
        prefix_count, *counts = map(
            len, self._processor.encode(prefixed, num_threads=1)
        )
        return [count - prefix_count for count in counts]


class JsonPreTokenizer:
    """Pre-tokenizer that applies a ``tokenizers`` definition's normalizer and pre-tokenizer."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._added = added_tokens(json.loads(definition))
        self._around_added = re.compile(f"({build_alternation_pattern(self._added)})")

    def _pre_tokens(self, text: str) -> Iterator[str]:
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        for part in filter(None, self._around_added.split(text)):
            if part in self._added:
                yield part
                continue
            part = normalizer.normalize_str(part) if normalizer else part
            yield from (
                (pre_token for pre_token, _ in splitter.pre_tokenize_str(part))
                if splitter
                else [part]
            )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat array of pre-tokens and per-text offsets into that array."""
        pre_token_lists = [list(self._pre_tokens(text)) for text in texts.to_pylist()]
        pre_token_lists = pa.array(pre_token_lists, pa.list_(pa.string()))
        return pre_token_lists.values, pre_token_lists.offsets.to_numpy()

    def count(self, pre_tokens: list[str]) -> list[int]:
        """Return the number of pieces in each pre-token."""
        model = self._tokenizer.model
        return [
            1 if pre_token in self._added else len(model.tokenize(pre_token))
            for pre_token in pre_tokens
        ]


PreTokenizer = SentencePiecePreTokenizer | JsonPreTokenizer


def _to_bytes_list(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def load_pre_tokenizer(path: str | Path) -> PreTokenizer:
    """Load a ``.json`` file as a ``tokenizers`` definition, or any other file as SentencePiece."""
    content = Path(path).read_bytes()
    return (
        JsonPreTokenizer(content.decode())
        if Path(path).suffix == ".json"
        else SentencePiecePreTokenizer(content)
    )


def count_pieces_per_pre_token(
    docs: DataFrame, pre_tokenizer: PreTokenizer
) -> DataFrame:
    """Return each distinct ``pre_token`` in the corpus with its ``count`` and ``n_pieces``."""
    n_pieces_udf = arrays.sliced_udf(
        lambda pre_tokens: pa.array(
            pre_tokenizer.count(pre_tokens.to_pylist()), pa.int64()
        ),
        "long",
    )
    counts = count_pre_tokens(docs, lambda texts: pre_tokenizer.split(texts)[0])
    return counts.withColumn("n_pieces", n_pieces_udf(F.col("pre_token")))


def _compute_pre_token_frequencies(
    batch: pa.RecordBatch, pre_tokenizer: PreTokenizer, hot_keys: pa.Table
) -> pa.RecordBatch:
    """Return each text's token subtotal for ``hot_keys`` and its other pre-tokens' frequencies."""
    pre_tokens, offsets = pre_tokenizer.split(batch["text"])
    pre_tokens = pre_tokens.dictionary_encode()
    pairs = arrays.parent_indices(offsets) << 32 | pre_tokens.indices.to_numpy()
    pairs, frequencies = np.unique(pairs, return_counts=True)
    text_idx = pairs >> 32
    pre_token_idx = pairs & 0xFFFFFFFF

    matches = pc.index_in(pre_tokens.dictionary, value_set=hot_keys["pre_token"])
    n_pieces = (
        hot_keys["n_pieces"].take(matches).fill_null(-1).to_numpy()[pre_token_idx]
    )
    is_rare = n_pieces < 0
    subtotals = np.bincount(
        text_idx, np.where(is_rare, 0, frequencies * n_pieces), len(batch)
    )
    rare_counts = pa.StructArray.from_arrays(
        [pre_tokens.dictionary.take(pre_token_idx[is_rare]), frequencies[is_rare]],
        ["pre_token", "frequency"],
    )
    rare_counts = arrays.to_list_array(
        rare_counts, np.searchsorted(text_idx[is_rare], np.arange(len(batch) + 1))
    )
    columns = [
        *batch.select(KEY_COLUMNS).columns,
        subtotals.astype(np.int64),
        rare_counts,
    ]
    return pa.record_batch(columns, [*KEY_COLUMNS, "subtotal", "rest"])


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | Path,
    n_broadcast: int = MAX_BROADCAST_PRE_TOKENS,
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text without adding special tokens.

    Null and empty texts get 0. All rows are preserved, including duplicates, and an empty input
    produces an empty output.
    """
    pre_tokenizer = load_pre_tokenizer(tokenizer_path)
    spark = docs.sparkSession
    with temporary_tables(spark) as store:
        vocabulary = store(count_pieces_per_pre_token(docs, pre_tokenizer))
        candidates = vocabulary.filter(
            F.octet_length("pre_token") <= MAX_BROADCAST_PRE_TOKEN_BYTES
        )
        hot_keys = (
            most_frequent(candidates, n_broadcast)
            .drop("count")
            .toArrow()
            .combine_chunks()
        )
        hot_keys_bc = spark.sparkContext.broadcast(hot_keys)

        def join_hot_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in arrays.iter_slices(batch["text"]):
                    yield _compute_pre_token_frequencies(
                        batch[row_slice], pre_tokenizer, hot_keys_bc.value
                    )

        texts = docs.select(*key_columns(), sanitize_text().alias("text"))
        rare_counts_type = "array<struct<pre_token: string, frequency: long>>"
        partial_counts = texts.mapInArrow(
            join_hot_keys, f"id long, tag long, subtotal long, rest {rare_counts_type}"
        )
        # A text with no rare pre-tokens keeps one row, with a synthetic join key to avoid skew.
        exploded = partial_counts.select(
            *KEY_COLUMNS, "subtotal", F.posexplode_outer("rest")
        ).selectExpr(
            *KEY_COLUMNS,
            "if(pos > 0, null, subtotal) AS subtotal",
            "coalesce(col.pre_token, hex(hash(id, tag))) AS pre_token",
            "col.frequency",
        )
        grouped = exploded.join(vocabulary, "pre_token", "left").groupBy(*KEY_COLUMNS)
        # Documents that share a key are duplicates and contribute equally, so divide by their count.
        n_tokens_expr = (
            "max(subtotal) + zeroifnull(sum(frequency * n_pieces)) DIV count(subtotal)"
        )
        totals = materialize(grouped.agg(F.expr(n_tokens_expr).alias("n_tokens")))
        hot_keys_bc.destroy()
    return join_results(docs, totals)
