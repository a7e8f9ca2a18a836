"""Check that the number of tasks scales with a table's row count."""

from gridloom.schema import DEMAND
from gridloom.sources import tables


def test_history_partition_count_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 10)
    n_tasks = 3 * spark.sparkContext.defaultParallelism + 20
    daily_df = spark.range(10 * n_tasks).selectExpr(
        "id DIV 5 AS series_id",
        "date_add(DATE '2024-01-01', int(id % 5)) AS obs_date",
        f"double(id) AS {DEMAND}",
    )
    history_df = tables.read_daily_by_series(
        spark, tables.InputTables(None, daily_df), [DEMAND]
    )
    assert history_df.rdd.getNumPartitions() == n_tasks
    assert sorted(history_df.collect()) == sorted(daily_df.collect())
