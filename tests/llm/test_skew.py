"""Test that the hot-key helpers match their naive equivalents."""

from gridloom.llm.skew import most_frequent


def test_most_frequent_keeps_or_drops_tied_rows_together(spark):
    counts_df = spark.sql("SELECT explode(array(9, 5, 5, 1)) AS count")
    assert [most_frequent(counts_df, limit).count() for limit in (0, 1, 2, 3, 9)] == [
        0,
        1,
        1,
        3,
        4,
    ]
