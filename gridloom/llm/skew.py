"""Top-N selection and running totals that keep tasks balanced under heavy key skew."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridloom.scratch import Store


def count_partitions(total: float | None, partition_size: float) -> int:
    """Return the number of partitions needed to hold ``total``, with a minimum of one."""
    return max(1, math.ceil((total or 0) / partition_size))


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the highest ``count``, keeping or dropping ties together.

    The cutoff comes from a histogram because a sort would fetch ``limit`` rows per partition.
    """
    histogram = counts.groupBy("count").agg(F.count("*").alias("n_rows"))
    remaining = limit
    for count, n_rows in histogram.orderBy(F.desc("count")).take(limit + 1):
        remaining -= n_rows
        if remaining < 0:
            return counts.filter(F.col("count") > count)
    return counts


def with_running_totals(
    df: DataFrame, order_by: Sequence[str], store: Store, **totals: str
) -> DataFrame:
    """Add a cumulative sum for each SQL expression in ``totals``. The ordering must have no ties.

    The rows are range-partitioned and materialized so that the partition boundaries cannot change.
    Each partition is then summed independently and offset by the totals of the preceding
    partitions, which are broadcast as one row per partition.
    """
    partitioned = store(
        df.repartitionByRange(*order_by).withColumn("range", F.spark_partition_id())
    )
    sums = {name: F.sum(F.expr(expression)) for name, expression in totals.items()}
    partition_totals = partitioned.groupBy("range").agg(
        *(total.alias(name) for name, total in sums.items())
    )
    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = partition_totals.withColumns(
        {name: F.sum(name).over(preceding_window) for name in sums}
    )
    running_window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(F.broadcast(offsets), "range").withColumns(
        {
            name: F.zeroifnull(name) + total.over(running_window)
            for name, total in sums.items()
        }
    )
