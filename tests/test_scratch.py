"""Test that temporary tables contain the same rows regardless of file compaction."""

import pytest
from pyspark.sql import functions as F

from gridloom import scratch
from gridloom.scratch import compact_for_write, materialize, temporary_tables
from gridloom.session import setting


@pytest.fixture
def n_partitions(spark):
    """Set a high shuffle partition count, with AQE partition coalescing disabled."""
    partition_count = 3 * spark.sparkContext.defaultParallelism
    with (
        setting(spark, "spark.sql.shuffle.partitions", str(partition_count)),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield partition_count


def test_small_table_is_computed_in_all_partitions_and_compacted_on_write(
    spark, n_partitions
):
    ids_df = materialize(spark.range(50 * n_partitions))
    partitioned_df = ids_df.repartitionByRange("id").withColumn(
        "range", F.spark_partition_id()
    )
    with temporary_tables(spark) as store:
        stored_df = store(partitioned_df)
        ids, partition_ids = zip(*sorted(stored_df.collect()), strict=True)
        assert len(stored_df.inputFiles()) <= spark.sparkContext.defaultParallelism
    assert list(ids) == list(range(50 * n_partitions))
    assert (
        list(partition_ids) == sorted(partition_ids)
        and len(set(partition_ids)) == n_partitions
    )


def test_compaction_is_skipped_for_large_sources(spark, n_partitions, monkeypatch):
    monkeypatch.setattr(scratch, "SOURCE_BYTES_PER_FILE", 8)
    counts_df = spark.range(n_partitions).groupBy("id").count()
    assert compact_for_write(counts_df) is counts_df


def test_compaction_is_skipped_when_aqe_coalesces_partitions(spark):
    counts_df = spark.range(10).groupBy("id").count()
    with setting(spark, "spark.sql.shuffle.partitions", "1000"):
        assert compact_for_write(counts_df) is counts_df
