"""Encode documents to byte-level BPE token ids and decode them back to text.

Frequent words account for nearly all of a corpus. Their token ids are precomputed and compiled into
a lexicon, which each executor fetches once and memory-maps. Only the remaining words go through
BPE merging. The ids match those of the tokenizers library regardless of the lexicon's contents.
"""

import uuid
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.llm import arrays
from gridloom.llm.byte_bpe import ByteBpeTokenizer
from gridloom.llm.documents import sanitize_text
from gridloom.llm.lexicon import Lexicon, compile_lexicon
from gridloom.llm.skew import most_frequent
from gridloom.llm.vocabularies import count_pre_tokens
from gridloom.scratch import new_scratch_path, temporary_tables
from gridloom.sources.filesystem import write_new_file

# Limits on the number of words in a lexicon and on the byte length of each word.
MAX_LEXICON_WORDS = 150_000
MAX_LEXICON_WORD_BYTES = 32


@dataclass(frozen=True)
class Codec:
    """A tokenizer and the ``SparkFiles`` name of its lexicon in the current session."""

    tokenizer: ByteBpeTokenizer
    lexicon_file: str

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode a slice of texts to token ids. Runs inside a Spark task."""
        lexicon = Lexicon.mapped(SparkFiles.get(self.lexicon_file))
        return encode_texts(texts, self.tokenizer, lexicon)


def _group_ids_by_word(
    n_words: int, word_indices: np.ndarray, ids: np.ndarray
) -> pa.ListArray:
    sorted_ids = ids[np.argsort(word_indices, kind="stable")].astype(np.int32)
    return arrays.to_list_array(
        sorted_ids,
        arrays.lengths_to_offsets(np.bincount(word_indices, minlength=n_words)),
    )


def build_lexicon(tokenizer: ByteBpeTokenizer, words: pa.Array) -> np.ndarray:
    """Compile a lexicon from distinct words and the tokenizer's added tokens."""
    ids = _group_ids_by_word(len(words), *tokenizer.merge(words))
    entries = dict(
        zip(words.cast(pa.binary()).to_pylist(), ids.to_pylist(), strict=True)
    )
    return compile_lexicon((entries | tokenizer.added_ids).items())


def encode_texts(
    texts: pa.Array, tokenizer: ByteBpeTokenizer, lexicon: Lexicon
) -> pa.ListArray:
    """Encode a slice of texts to token ids, looking up or merging each distinct word once."""
    words, offsets = tokenizer.split(texts)
    words = words.dictionary_encode()
    in_lexicon, cached_word_indices, cached_ids = lexicon.look_up(
        *arrays.to_ragged_bytes(words.dictionary)
    )
    missing_indices = np.flatnonzero(~in_lexicon)
    merged_word_indices, merged_ids = tokenizer.merge(
        words.dictionary.take(missing_indices)
    )
    ids = _group_ids_by_word(
        len(in_lexicon),
        np.concatenate([cached_word_indices, missing_indices[merged_word_indices]]),
        np.concatenate([cached_ids, merged_ids]),
    ).take(words.indices)
    return arrays.to_list_array(ids.values, ids.offsets.to_numpy()[offsets])


def build_codec(
    docs: DataFrame, tokenizer_path: str | Path, max_words: int = MAX_LEXICON_WORDS
) -> Codec:
    """Build a lexicon of up to ``max_words`` most frequent words and distribute it to executors."""
    spark = docs.sparkSession
    tokenizer = ByteBpeTokenizer(tokenizer_path)
    counts = count_pre_tokens(docs, lambda texts: tokenizer.split(texts)[0])
    is_cacheable = (F.col("count") > 1) & (
        F.octet_length("pre_token") <= MAX_LEXICON_WORD_BYTES
    )
    with temporary_tables(spark) as materialize_temp:
        words = most_frequent(
            materialize_temp(counts.filter(is_cacheable)), max_words
        ).toArrow()["pre_token"]
    file_name = f"lexicon-{uuid.uuid4().hex}"
    content = build_lexicon(tokenizer, words.combine_chunks()).tobytes()
    lexicon_path = write_new_file(
        spark, f"{new_scratch_path(spark)}/{file_name}", content
    )
    spark.sparkContext.addFile(lexicon_path)
    return Codec(tokenizer, file_name)


def encode(docs: DataFrame, codec: Codec) -> DataFrame:
    """Add an ``ids`` column encoding the full ``text``, without extra tokens or a shuffle.

    A special token's string is encoded as that token. Null and empty texts have no ids. All rows
    are preserved, including duplicates, and empty input produces empty output.
    """
    return docs.withColumn(
        "ids", arrays.sliced_udf(codec.encode, "array<int>")(sanitize_text())
    )


def decode(encoded_df: DataFrame, tokenizer: ByteBpeTokenizer) -> DataFrame:
    """Add the ``decoded`` text of ``ids``, keeping special tokens. Null ids decode to ``""``."""
    decode_udf = arrays.sliced_udf(tokenizer.decode, "string")
    return encoded_df.withColumn("decoded", decode_udf(F.col("ids")))


def encode_and_decode(docs: DataFrame, codec: Codec) -> DataFrame:
    """Apply ``encode`` and then ``decode`` using one Python worker per task instead of two."""

    def round_trip(texts: pa.Array) -> pa.StructArray:
        ids = codec.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.tokenizer.decode(ids)], ["ids", "decoded"]
        )

    result = arrays.sliced_udf(round_trip, "ids array<int>, decoded string")(
        sanitize_text()
    )
    return docs.withColumns({"ids": result.ids, "decoded": result.decoded})
