"""Tokenizer file and corpus vocabulary helpers shared by token counting and encoding."""

import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.llm.arrays import releases_memory, iter_slices
from gridloom.llm.documents import sanitize_text


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``TOKENIZER_DIR``.

    The file is read on the driver and serialized with the tasks, so executors need no local copy.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of tokenizer files, or set TOKENIZER_DIR")
    return Path(folder, name)


def added_tokens(definition: dict) -> dict[str, int]:
    """Map the added tokens of a ``tokenizers`` definition to their ids.

    Added tokens are matched verbatim, before any other tokenization step.
    """
    tokens = definition["added_tokens"]
    if any(
        token[option]
        for token in tokens
        for option in ("single_word", "lstrip", "rstrip")
    ):
        raise ValueError(
            "added tokens that depend on their surroundings are not supported"
        )
    if definition["normalizer"] and any(token["normalized"] for token in tokens):
        raise ValueError("added tokens that match normalized text are not supported")
    return {token["content"]: token["id"] for token in tokens}


def build_alternation_pattern(tokens: dict[str, int]) -> str:
    """Build a longest-match regex for ``tokens``. It never matches if ``tokens`` is empty."""
    return "|".join(map(re.escape, sorted(tokens, key=len, reverse=True))) or "(?!)"


def count_pre_tokens(
    docs: DataFrame, split: Callable[[pa.Array], pa.Array]
) -> DataFrame:
    """Return each distinct ``pre_token`` produced by ``split``, with its corpus ``count``."""

    @releases_memory
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                counts = split(batch["text"][row_slice]).value_counts()
                yield pa.record_batch(counts.flatten(), ["pre_token", "count"])

    texts = docs.select(sanitize_text().alias("text"))
    partial_counts = texts.mapInArrow(count_partition, "pre_token string, count long")
    return partial_counts.groupBy("pre_token").agg(F.sum("count").alias("count"))
