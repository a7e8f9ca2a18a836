"""Helpers to cache and materialize intermediate results so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gridloom.session import setting
from gridloom.sources.filesystem import delete_folder

Store = Callable[[DataFrame], DataFrame]

# Bytes of source data per output file when writing a small intermediate table.
SOURCE_BYTES_PER_FILE = 4 << 20

_AQE_COALESCE_CONFS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)


def new_scratch_path(spark: SparkSession) -> str:
    """An unused path in the shared folder that ``spark.checkpoint.dir`` names.

    Only a local session without that setting falls back to a temporary folder, because on a
    cluster the other machines could not see it.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/gridloom-{uuid.uuid4().hex}"


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of a plan's sources. Spark treats an unknown size as very large."""
    leaf_nodes = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )


def compact_for_write(rows: DataFrame) -> DataFrame:
    """Repartition a small result to write fewer files, unless AQE already coalesces partitions.

    Opening and committing a file costs far more than writing a few rows. Using a separate shuffle
    keeps the full parallelism of upstream joins and aggregations. Row order is not preserved.
    """
    spark = rows.sparkSession
    if all(spark.conf.get(key).lower() == "true" for key in _AQE_COALESCE_CONFS):
        return rows
    n_cores = spark.sparkContext.defaultParallelism
    n_files = max(n_cores, _estimate_input_bytes(rows) // SOURCE_BYTES_PER_FILE)
    should_repartition = 2 * n_files < int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return rows.repartition(n_files) if should_repartition else rows


def _materialize_to_parquet(rows: DataFrame, folder: str) -> DataFrame:
    spark = rows.sparkSession
    # Upstream shuffle files are no longer needed once the table is written.
    with setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once, write it to the shared scratch directory and read it back."""
    return _materialize_to_parquet(rows, new_scratch_path(rows.sparkSession))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``materialize`` whose tables are unordered and deleted on exit."""
    scratch_dir = new_scratch_path(spark)
    try:
        yield lambda rows: _materialize_to_parquet(
            compact_for_write(rows), f"{scratch_dir}/{uuid.uuid4().hex}"
        )
    finally:
        delete_folder(spark, scratch_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the block. Lineage is kept, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
