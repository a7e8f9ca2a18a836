"""Repartitioning and skew handling for cases where Spark's size-based planning unbalances tasks."""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.schema import SERIES, SERIES_DAY
from gridloom.session import setting

# Lookup tables have a few fixed-width columns, so this row count amounts to tens of megabytes.
BROADCAST_ROWS = 200_000
NUM_SALTS = 32

# A series with more stored rows than this (over a century of days) is not sent to one task as is.
MAX_SERIES_ROWS = 40_000

# Each window re-sorts a task's rows, using a few hundred bytes per row regardless of compression.
ROWS_PER_TASK = 500_000

ROWS_PER_SALT = 1024
MAX_HOT_KEYS = 100_000


def repartition_by_key(
    df: DataFrame, keys: Sequence[str] = (SERIES,), at_least: int = 1
) -> DataFrame:
    """Repartition by key across all cores, before row-expanding or compute-heavy steps.

    Adaptive query execution sizes partitions by bytes and would coalesce such work into few tasks.
    A cluster may scale up, so outside local mode the configured shuffle partition count is the
    minimum.
    """
    spark = df.sparkSession
    n_partitions = max(at_least, spark.sparkContext.defaultParallelism)
    if not spark.sparkContext.master.startswith("local"):
        n_partitions = max(
            n_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
    return df.repartition(n_partitions, *keys)


def allow_copartitioned_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let data partitioned by series join without a shuffle, even on additional keys.

    By default Spark reshuffles on all join keys to guard against skew. That is unnecessary with one
    row per series and day, since the number of calendar days bounds the size of a series.
    """
    return setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] = SERIES_DAY,
) -> DataFrame:
    """Inner or left join with a lookup table on join keys that may be heavily skewed.

    The lookup table is broadcast only if its row count is small. Otherwise all rows are salted by
    a hash of ``salt_by``, and the lookup table is replicated for each salt.
    """
    if lookup_df.count() <= BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    salted_df = df.withColumn(
        "salt", F.pmod(F.xxhash64(*salt_by), F.lit(NUM_SALTS)).cast("int")
    )
    replicated_df = lookup_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "salt"], how).drop(
        "salt"
    )


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    counts_df: DataFrame | None = None,
) -> DataFrame:
    """Inner join with a large table of one row per key, replicating only the rows of hot keys.

    ``counts_df`` (default: ``lookup_df``) holds each key's row count in ``n_rows``. A key is hot if
    it has more than ``ROWS_PER_SALT`` rows and over ``1 / MAX_HOT_KEYS`` of all rows, so the list of
    hot keys is small enough to broadcast. Their rows are salted by a hash of ``salt_by``.
    """
    keys = list(keys)
    counts_df = lookup_df if counts_df is None else counts_df
    total_rows, max_key_rows = counts_df.agg(F.sum("n_rows"), F.max("n_rows")).first()
    rows_per_salt = max(ROWS_PER_SALT, math.ceil((total_rows or 0) / MAX_HOT_KEYS))
    if (max_key_rows or 0) <= rows_per_salt:
        return df.join(lookup_df, keys)
    hot_keys_df = counts_df.filter(F.col("n_rows") > rows_per_salt)
    hot_keys_df = F.broadcast(
        hot_keys_df.select(*keys, F.ceil(F.col("n_rows") / rows_per_salt).alias("salt"))
    )
    n_salts = F.coalesce("salt", F.lit(1))
    row_salt = F.pmod(F.xxhash64(*salt_by), n_salts)
    exploded_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    salted_df = df.join(hot_keys_df, keys, "left").withColumn("salt", row_salt)
    replicated_df = lookup_df.join(hot_keys_df, keys, "left").withColumn(
        "salt", exploded_salts
    )
    return salted_df.join(replicated_df, [*keys, "salt"]).drop("salt")
