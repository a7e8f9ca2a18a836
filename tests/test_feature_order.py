"""Test that feature tables have the sort order required for model fitting and scoring."""

from gridloom.operators.features import HYBRID_FEATURES, build_feature_table
from gridloom.plans.inputs import read_split_days


def test_feature_table_is_sorted_within_partitions(spark, small_dir):
    features_df = build_feature_table(
        read_split_days(spark, small_dir), HYBRID_FEATURES
    )
    selected_df = features_df.selectExpr(
        "spark_partition_id()", "series_id", "obs_date", "temp_anomaly", "lag1"
    )
    sort_keys = [row[:3] for row in selected_df.collect()]
    assert sort_keys and sort_keys == sorted(sort_keys)
