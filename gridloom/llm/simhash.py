"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints.

Fingerprints are deduplicated first, so any number of exact copies is processed as a single value.
The distinct fingerprints are split into tiles with the same popcount. Two tiles are compared
exhaustively (XOR and popcount) unless their popcounts differ by more than the radius.

The popcount filter alone prunes only half of all pairs, so tiles are built within hash buckets
(*cells*) whose number grows with the input. Two fingerprints within the radius match exactly under
at least one of a small set of bit masks, and the masked bits serve as the blocking key that selects
a cell. No matches are missed, and the cost stays linear.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.llm.arrays import sliced_udf
from gridloom.llm.components import EDGE_SCHEMA, to_star_edges, connected_components
from gridloom.llm.documents import (
    KEY_COLUMNS,
    MISSING_ID,
    join_results,
    key_columns,
    select_keyed_rows,
)
from gridloom.llm.skew import count_partitions
from gridloom.operators.partitioning import join_skewed
from gridloom.scratch import Store, compact_for_write, materialize, temporary_tables

# Split text on word boundaries into chunks small enough for per-bit counts to fit in uint16.
_TEXT_CHUNK_PATTERN = re.compile(rb".{1,65536}\S*", re.DOTALL)


@dataclass(frozen=True)
class SimHashSettings:
    """Fingerprinting and matching settings. Tile and cell sizes only affect partitioning."""

    shingle_words: int = 3
    radius: int = 3
    seed: int = 42
    tile_size: int = 1024
    cell_size: int = 8192


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterable[bytes]]:
    overlap, n_words = [], 0
    for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
        words = overlap + chunk[0].lower().split()
        yield map(
            b" ".join,
            zip(*(words[offset:] for offset in range(shingle_words)), strict=False),
        )
        n_words += len(words) - len(overlap)
        overlap = words[max(len(words) - shingle_words + 1, 0) :]
    if 0 < n_words < shingle_words:
        yield [b" ".join(overlap)]


def _fingerprint(text: bytes, shingle_words: int, seed: int) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def fingerprint(text: Column, settings: SimHashSettings = SimHashSettings()) -> Column:
    """Compute a 64-bit SimHash: each bit is set if it is set in over half of the shingle hashes.

    Text is split on ASCII whitespace, A-Z is lowercased, and word shingles are hashed with XXH64.
    Text shorter than one shingle is treated as a single shingle. Null text and text without words
    get a fingerprint of zero.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        fingerprints = [
            _fingerprint(raw, settings.shingle_words, settings.seed)
            for raw in raw_texts
        ]
        return pa.array(fingerprints, pa.int64())

    return sliced_udf(fingerprint_batch, "long")(text.cast("string"))


def cell_masks(radius: int, n_cells: int) -> list[int]:
    """Return bit masks such that flipping any ``radius`` bits leaves at least one mask unaffected.

    The bits are split into ``radius + n`` blocks, and each combination of ``n`` blocks forms a
    mask. ``n`` is chosen so that the masks are wide enough to populate ``n_cells`` cells.
    """
    if not 0 <= radius < 64:
        raise ValueError("the radius must be between 0 and 63")
    n_blocks = radius + 1
    while n_blocks < 64 and 2 ** (64 * (n_blocks - radius) / n_blocks) < n_cells:
        n_blocks += 1
    blocks = [
        sum(1 << bit for bit in range(offset, 64, n_blocks))
        for offset in range(n_blocks)
    ]
    masks = [sum(subset) for subset in combinations(blocks, n_blocks - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _candidate_tile_pairs(
    fingerprints: DataFrame, settings: SimHashSettings, store: Store
) -> DataFrame:
    """Return each unordered pair of tiles in the same cell with popcounts within the radius."""
    n_cells = count_partitions(fingerprints.count(), settings.cell_size)
    fingerprint_col = F.col("fingerprint")
    cell_ids = [
        F.pmod(F.xxhash64(fingerprint_col.bitwiseAND(mask)), F.lit(n_cells))
        + mask_index * n_cells
        for mask_index, mask in enumerate(cell_masks(settings.radius, n_cells))
    ]
    cell_entries = fingerprints.select(
        fingerprint_col,
        F.explode(F.array(*cell_ids)).alias("cell"),
        F.bit_count(fingerprint_col).alias("n_bits"),
    )
    group_sizes = store(
        cell_entries.groupBy("cell", "n_bits").agg(F.count("*").alias("n_rows"))
    )
    n_tiles = F.ceil(F.col("n_rows") / settings.tile_size)
    tiles = store(
        join_skewed(cell_entries, group_sizes, ["cell", "n_bits"], ["fingerprint"])
        .groupBy(
            "cell", "n_bits", F.pmod(F.hash(fingerprint_col), n_tiles).alias("tile")
        )
        .agg(F.collect_list(fingerprint_col).alias("members"))
    )
    candidate_popcounts = F.sequence("own_bits", F.col("own_bits") + settings.radius)
    return (
        tiles.toDF("cell", "own_bits", "own_tile", "own_members")
        .withColumn("n_bits", F.explode(candidate_popcounts))
        .join(group_sizes, ["cell", "n_bits"])
        .withColumn("tile", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .filter("n_bits > own_bits OR tile >= own_tile")
        .join(tiles, ["cell", "n_bits", "tile"])
        .select("own_members", "members")
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, settings: SimHashSettings, store: Store
) -> DataFrame:
    """Build edges connecting all distinct ``fingerprint`` values within the Hamming radius."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile_pair in zip(*batch.columns, strict=True):
                left, right = (tile.values.to_numpy() for tile in tile_pair)
                distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                matches = np.flatnonzero(
                    (distances <= settings.radius) & (distances > 0)
                )
                if len(matches):
                    yield to_star_edges(
                        left[matches // len(right)], right[matches % len(right)]
                    )

    return _candidate_tile_pairs(fingerprints, settings, store).mapInArrow(
        compare_tiles, EDGE_SCHEMA
    )


def _compute_fingerprints(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    return docs.select(
        *key_columns(), fingerprint(F.col("text"), settings).alias("fingerprint")
    )


def _assign_components(
    fingerprinted: DataFrame, settings: SimHashSettings, store: Store
) -> DataFrame:
    """Return each fingerprint's ``first`` document key, ``n_documents`` and component ``root``."""
    unique_fingerprints = store(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(F.struct(*KEY_COLUMNS)).alias("first"),
            F.count("*").alias("n_documents"),
        )
    )
    roots = connected_components(
        build_fingerprint_edges(unique_fingerprints, settings, store), store
    )
    with_roots = unique_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return with_roots.withColumn("root", F.coalesce("root", "fingerprint"))


def group_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Add ``fingerprint`` and ``component_id``, the smallest ``doc_id`` in the connected component.

    Null and empty texts have a fingerprint of zero and are matched like any other text. All rows
    are preserved, including duplicates, and empty input produces empty output. ``component_id`` is
    null if no row in the component has a ``doc_id``. Long texts are not truncated, and a bit that
    is set in exactly half of the shingle hashes resolves to 0.
    """
    with temporary_tables(docs.sparkSession) as store:
        fingerprinted = store(_compute_fingerprints(docs, settings).distinct())
        with_roots = store(_assign_components(fingerprinted, settings, store))
        components = with_roots.groupBy("root").agg(
            F.nullif(F.min("first.id"), F.lit(MISSING_ID)).alias("component_id"),
            F.count("*").alias("n_rows"),
        )
        labels = join_skewed(with_roots, store(components), ["root"], ["fingerprint"])
        labels = store(
            labels.selectExpr("fingerprint", "component_id", "n_documents AS n_rows")
        )
        labelled = join_skewed(fingerprinted, labels, ["fingerprint"], KEY_COLUMNS)
        return join_results(docs, materialize(labelled.drop("n_rows")))


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep one row per ``group_near_duplicates`` component, preserving the input schema.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties are broken by text hash, then
    arbitrarily. All texts without words belong to the same component.
    """
    with temporary_tables(docs.sparkSession) as store:
        with_roots = _assign_components(
            store(_compute_fingerprints(docs, settings)), settings, store
        )
        representatives = with_roots.groupBy("root").agg(F.min("first").alias("first"))
        keys_to_keep = materialize(compact_for_write(representatives.select("first.*")))
    return (
        select_keyed_rows(docs)
        .join(keys_to_keep, KEY_COLUMNS, "semi")
        .dropDuplicates(KEY_COLUMNS)
        .select("row.*")
    )
