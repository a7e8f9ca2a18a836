"""Group rare spelling variants of a word under its canonical form.

Two words are *neighbours* if their edit distance is one (a single code point inserted, deleted or
substituted). Neighbours are found with a variable-length n-gram index, partitioned into *cells*.
Each cell covers one word length and one *zone*, a range of positions where a pair may first differ.
It holds the words of that length or one longer that match outside the zone, so every neighbour pair
belongs to exactly one cell. Oversized cells are split by halving their zone.

Tasks return only each word's neighbour count and most frequent neighbour, never the pairs.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.llm.arrays import run_starts
from gridloom.llm.documents import sanitize_text
from gridloom.llm.grams import LONGEST, PADDING, SHORTEST, GramDictionary, GramIndex
from gridloom.llm.skew import most_frequent, count_partitions
from gridloom.operators.partitioning import join_lookup
from gridloom.schema import require_columns
from gridloom.scratch import Store, materialize, temporary_tables

LETTER_PATTERN = r"[A-Za-z\u00C0-\u00FF]"
MIN_WORD_LENGTH = 7

# An n-gram is extended if it occurs more than once per this many words.
WORDS_PER_FREQUENT_GRAM = 2000
MAX_FREQUENT_GRAMS = 1 << 16
MAX_CELL_WORDS = 4096
WORDS_PER_TASK = 50_000

_NEIGHBOUR_STATS_SCHEMA = "word string, n_near long, nearest string, nearest_n long"


def extract_latin_words(
    docs: DataFrame, min_length: int = MIN_WORD_LENGTH
) -> DataFrame:
    """Return a ``doc_id, word`` row for each run of at least ``min_length`` Latin letters.

    Only A-Z is lowercased. Long texts are not truncated, null and empty texts produce no rows, and
    input rows are not deduplicated.
    """
    require_columns(docs, ["doc_id", "text"], "documents")
    tokens = F.regexp_extract_all(
        sanitize_text(), F.lit(f"{LETTER_PATTERN}{{{min_length},}}+"), 0
    )
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = docs.select("doc_id", F.explode(tokens).alias("word"))
    return words.withColumn("word", F.translate("word", uppercase, uppercase.lower()))


def find_frequent_grams(words: DataFrame) -> list[str]:
    """Return the frequent n-grams of a vocabulary, which make up its gram dictionary."""
    padded = words.select(
        F.concat(F.lit(PADDING * (LONGEST - 1)), "word").alias("word")
    )
    starts = padded.selectExpr("word", "explode(sequence(1, length(word))) AS start")
    longest_grams = starts.groupBy(
        F.expr(f"substr(word, start, {LONGEST - 1}) AS gram")
    ).count()
    # Derive the counts of shorter n-grams from the longer ones they are a prefix of.
    with_sizes = longest_grams.selectExpr(
        "*", f"explode(sequence({SHORTEST}, {LONGEST - 1})) AS size"
    )
    by_gram = with_sizes.filter("size <= length(gram)").groupBy(
        F.expr("left(gram, size) AS gram")
    )
    counts = by_gram.agg(F.sum("count").alias("count"))
    with temporary_tables(words.sparkSession) as store:
        frequent_grams = store(
            counts.filter(F.col("count") > 1 + words.count() / WORDS_PER_FREQUENT_GRAM)
        )
        return [
            row.gram
            for row in most_frequent(frequent_grams, MAX_FREQUENT_GRAMS).collect()
        ]


def _split_zones_in_half(cell_words: DataFrame) -> DataFrame:
    split_expr = "stack(2, start, int((start + end) / 2), int((start + end) / 2), end) AS (start, end)"
    cell_expr = (
        "xxhash64(size, start, end, left(word, start), right(word, size - end)) AS cell"
    )
    return cell_words.selectExpr("word", "n", "size", split_expr).selectExpr(
        "*", cell_expr
    )


def _assign_cells(words: DataFrame, max_cell_words: int, store: Store) -> DataFrame:
    """Return one row per word and cell. Only single-position zones can exceed the size limit."""
    with_sizes = words.selectExpr(
        "*", "explode(array(length(word), length(word) - 1)) AS size"
    )
    cell_words = with_sizes.filter("size > 0").selectExpr(
        "*", "0 AS start", "size + 1 AS end"
    )
    assigned = []
    while True:
        cell_words = _split_zones_in_half(cell_words)
        cell_sizes = cell_words.filter("end - start > 1").groupBy("cell").count()
        oversized_cells = store(cell_sizes.filter(F.col("count") > max_cell_words))
        if oversized_cells.isEmpty():
            return reduce(DataFrame.unionByName, assigned, cell_words)
        cell_words = join_lookup(
            cell_words, oversized_cells, ["cell"], "left", salt_by=["word"]
        )
        assigned.append(cell_words.filter("count IS NULL").drop("count"))
        cell_words = store(cell_words.filter("count IS NOT NULL"))


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``size`` and ``cell`` so each batch has one size and whole cells."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_cell_start = run_starts(rows["cell"].to_numpy())[-1]
        for start, end in pairwise(
            [*run_starts(rows["size"].to_numpy()[:last_cell_start]), last_cell_start]
        ):
            yield rows[start:end]
        pending = [rows[last_cell_start:]]
    yield from pending


def _compute_neighbour_stats(
    batch: pa.RecordBatch, dictionary: GramDictionary
) -> pa.RecordBatch:
    """Return ``_NEIGHBOUR_STATS_SCHEMA`` rows for the words with neighbours in these cells."""
    sort_keys = [("n", "descending"), ("word", "ascending")]
    size, batch = batch["size"][0].as_py(), batch.take(
        pc.sort_indices(batch, sort_keys)
    )
    cells, start, end = (batch[name].to_numpy() for name in ("cell", "start", "end"))
    zone_masks = (start[:, None] <= np.arange(size + 1)) & (
        np.arange(size + 1) < end[:, None]
    )
    n_neighbours = np.zeros(len(batch), np.int64)
    nearest_idx = np.full(len(batch), len(batch))
    for pair in GramIndex(batch["word"], size, cells, dictionary).near_pairs(
        zone_masks
    ):
        for word_idx, neighbour_idx in (pair, pair[::-1]):
            np.add.at(n_neighbours, word_idx, 1)
            np.minimum.at(nearest_idx, word_idx, neighbour_idx)
    matched_idx = np.flatnonzero(n_neighbours)
    nearest = batch.take(nearest_idx[matched_idx])
    columns = [
        batch["word"].take(matched_idx),
        n_neighbours[matched_idx],
        nearest["word"],
        nearest["n"],
    ]
    return pa.record_batch(columns, ["word", "n_near", "nearest", "nearest_n"])


def _with_nearest_word(
    words: DataFrame, max_cell_words: int, store: Store
) -> DataFrame:
    """Add neighbour count ``n_near``, most frequent neighbour ``nearest`` and its ``nearest_n``."""
    frequent_grams = find_frequent_grams(words)

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary = GramDictionary(frequent_grams)
        return (
            _compute_neighbour_stats(batch, dictionary)
            for batch in _rebatch_by_cell(batches)
        )

    n_cores = words.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(n_cores, count_partitions(words.count(), WORDS_PER_TASK))
    cell_words = _assign_cells(words, max_cell_words, store).repartition(
        n_tasks, "cell"
    )
    partial_stats = cell_words.sortWithinPartitions("size", "cell").mapInArrow(
        compute_stats, _NEIGHBOUR_STATS_SCHEMA
    )
    sort_key = F.struct((-F.col("nearest_n")).alias("negated_n"), "nearest")
    by_word = words.unionByName(partial_stats, allowMissingColumns=True).groupBy("word")
    word_stats = by_word.agg(
        F.max("n").alias("n"),
        F.zeroifnull(F.sum("n_near")).alias("n_near"),
        F.min(F.when(F.isnotnull("nearest"), sort_key)).alias("best"),
    )
    return word_stats.selectExpr(
        "word", "n", "n_near", "best.nearest", "-best.negated_n AS nearest_n"
    )


def _resolve_form_roots(words: DataFrame, store: Store) -> DataFrame:
    """Return ``word, root`` for each form that has a form of its own, using pointer doubling."""
    edges = words.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    edges = store(
        edges.join(edges.selectExpr("root AS word").distinct(), "word", "semi")
    )
    while True:
        next_hops = join_lookup(
            edges, edges.toDF("root", "next"), ["root"], "left", salt_by=["word"]
        )
        if next_hops.filter("next IS NOT NULL").isEmpty():
            return edges
        edges = store(next_hops.selectExpr("word", "coalesce(next, root) AS root"))


def group_spelling_variants(
    occurrences: DataFrame,
    min_length: int = MIN_WORD_LENGTH,
    min_count: int = 2,
    min_ratio: float = 10,
    max_cell_words: int = MAX_CELL_WORDS,
) -> DataFrame:
    """Aggregate ``word`` occurrences into one ``word, form, root, n, n_near, form_n`` row per word.

    Only words with at least ``min_length`` code points and ``min_count`` occurrences are included.
    A word's ``form`` is its most frequent neighbour (ties broken by code point order), provided it
    occurs at least ``min_ratio`` times as often. Otherwise ``form`` and ``form_n`` are null.
    ``root`` is the last word in the chain of forms, or the word itself if it has no form.

    Null and empty words are ignored, as are other columns. Each input row counts as one occurrence,
    including duplicates. There is no maximum word length, and empty input produces empty output.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must be above 1, or two words could be each other's form"
        )
    require_columns(occurrences, ["word"], "the words")
    sanitized = occurrences.select(sanitize_text("word").alias("word"))
    counts = (
        sanitized.filter(F.length("word") >= max(min_length, 1)).groupBy("word").count()
    )
    with temporary_tables(occurrences.sparkSession) as store:
        words = store(counts.toDF("word", "n").filter(F.col("n") >= min_count))
        has_form = F.col("nearest_n") >= F.col("n") * min_ratio
        form_columns = {"form": F.col("nearest"), "form_n": F.col("nearest_n")}
        with_nearest = _with_nearest_word(words, max_cell_words, store)
        words = store(
            with_nearest.withColumns(
                {name: F.when(has_form, c) for name, c in form_columns.items()}
            )
        )
        roots = _resolve_form_roots(words, store).withColumnRenamed("word", "step")
        with_join_key = words.withColumn("step", F.coalesce("form", "word"))
        with_roots = join_lookup(
            with_join_key, roots, ["step"], "left", salt_by=["word"]
        )
        root = F.coalesce("root", "step").alias("root")
        return materialize(
            with_roots.select("word", "form", root, "n", "n_near", "form_n")
        )
