"""Test time-series operators against pandas and hand-computed expected values."""

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pytest import approx

from gridloom.operators import (
    features,
    imputation,
    metrics,
    partitioning,
    selection,
    splits,
    timeline,
)
from gridloom.schema import DEMAND, MEASURES, TEMPERATURE, MissingColumnsError
from gridloom.session import setting
from gridloom.sources.tables import (
    MAX_SERIES_ROWS,
    read_daily_table,
    read_daily_by_series,
    read_recent_days,
    read_table,
)
from tests.comparison import assert_same_rows, get_physical_plan, to_pandas
from tests.odd_rows import to_input_table, day, generate_history, write_tables


def make_daily_df(spark, rows):
    return spark.createDataFrame(to_input_table("grid_daily", rows))


@pytest.fixture
def holey():
    """Return a series with missing dates and isolated, consecutive, leading and trailing nulls."""
    rng = np.random.default_rng(7)
    rows = [row for row in generate_history(1, 200) if rng.random() > 0.1]
    for idx in [0, 1, 20, *range(90, 99), -1]:
        rows[idx][DEMAND] = None
    return rows[:120] + rows[140:]


def demand_by_date(rows):
    dates = pd.DatetimeIndex([row["obs_date"] for row in rows])
    return pd.Series([row[DEMAND] for row in rows], dates, float)


def test_split_boundaries_are_rounded_down(spark):
    daily_df = make_daily_df(
        spark,
        generate_history(1, 6042) + generate_history(2, 90) + generate_history(3, 1),
    )
    counts_df = (
        splits.chronological_split(daily_df)
        .groupBy("series_id")
        .pivot("split_name")
        .count()
    )
    actual = {
        row.series_id: (row.train, row.val, row.test)
        for row in counts_df.fillna(0).collect()
    }
    assert actual == {1: (4229, 906, 907), 2: (62, 14, 14), 3: (0, 0, 1)}


def test_lag_and_rolling_features_use_row_based_windows(spark, holey):
    feature_names = ["lag1", "lag30", "roll7_mean", "roll7_std", "roll30_mean"]
    daily_df = make_daily_df(spark, holey + generate_history(2, 50))
    result = to_pandas(
        features.with_features(daily_df, feature_names)
        .where("series_id = 1")
        .sort("obs_date")
    )

    demand = demand_by_date(holey)
    rolling_7 = demand.shift().rolling(7)
    rolling_30 = demand.shift().rolling(30)
    expected = [
        demand.shift(),
        demand.shift(30),
        rolling_7.mean(),
        rolling_7.std(),
        rolling_30.mean(),
    ]
    for name, values in zip([*feature_names, "target"], [*expected, demand.shift(-7)]):
        np.testing.assert_allclose(result[name], values, err_msg=name)


def test_unknown_feature_raises_missing_columns_error(spark):
    with pytest.raises(MissingColumnsError, match="moon_phase"):
        features.with_features(
            make_daily_df(spark, generate_history(1, 1)), ["lag1", "moon_phase"]
        )


def test_interpolation_is_time_weighted_and_does_not_extrapolate(spark, holey):
    filled_df = imputation.interpolate_linear(
        make_daily_df(spark, holey), [DEMAND]
    ).sort("obs_date")
    expected = demand_by_date(holey).interpolate("time", limit_area="inside")
    np.testing.assert_allclose(to_pandas(filled_df)[DEMAND], expected)


def test_imputation_is_idempotent(spark, odd_dir):
    imputed_once = (
        imputation.impute_daily(read_daily_table(spark, odd_dir))
        .drop("is_added")
        .toArrow()
    )
    imputed_twice = imputation.impute_daily(spark.createDataFrame(imputed_once))
    assert_same_rows(imputed_twice.where("NOT is_added").drop("is_added"), imputed_once)


def test_weekly_resampling_keeps_empty_weeks(spark, holey):
    weekly_df = timeline.resample_weekly(
        make_daily_df(spark, holey), [F.avg(DEMAND).alias("mean")]
    )
    result = to_pandas(weekly_df.sort("week_end"))
    expected = demand_by_date(holey).resample("W").mean()
    assert list(result.week_end) == list(expected.index.date)
    np.testing.assert_allclose(result["mean"], expected)


def test_forty_rows_produce_three_sequence_windows(spark):
    rows = [
        row | {DEMAND: float(i)} for i, row in enumerate(generate_history(1, 40))
    ] + generate_history(2, 37)
    windows_df = features.sequence_windows(
        splits.chronological_split(make_daily_df(spark, rows))
    )
    first, *rest = windows_df.sort("obs_date").collect()

    train = np.arange(28)
    assert len(rest) == 2
    assert (first.obs_date, first.target_date, first.label_mw) == (day(30), day(37), 37)
    assert [z[0] * train.std() + train.mean() for z in first.window_values] == approx(
        range(30)
    )


@pytest.mark.parametrize("build", [features.standardize, features.leak_free_features])
def test_future_data_does_not_leak_into_train_split(spark, build):
    rows = generate_history(1, 600)
    modified_rows = rows[:420] + [
        row | {DEMAND: 1.0, TEMPERATURE: 99.0} for row in rows[420:]
    ]
    original_df, modified_df = (
        splits.filter_splits(
            build(splits.chronological_split(make_daily_df(spark, input_rows))), "train"
        )
        for input_rows in (rows, modified_rows)
    )
    assert_same_rows(original_df, modified_df)


def test_metrics_ignore_incomplete_pairs_and_are_null_when_undefined(spark):
    pairs = [
        *[("usual", 100.0, 110.0), ("usual", 200.0, 190.0), ("usual", 300.0, 330.0)],
        *[("usual", 0.0, None), ("usual", None, 5.0), ("unpaired", None, 1.0)],
        *[("zero", 0.0, 1.0), ("zero", 2.0, 1.0), *[("flat", 0.1, 0.2)] * 30],
    ]
    df = spark.createDataFrame(
        pairs, "model_name string, actual_mw double, predicted_mw double"
    )
    actual = {
        row[0]: row[1:]
        for row in metrics.forecast_metrics(df, ["model_name"]).collect()
    }
    assert actual == {
        "usual": approx((3, 19.148542, 16.666667, 8.333333, 0.945)),
        "zero": (2, 1, 1, None, 0),
        "flat": (30, approx(0.1), approx(0.1), approx(100), None),
    }


def test_trailing_days_bounds_are_inclusive(spark):
    daily_df = make_daily_df(spark, generate_history(1, 200) + generate_history(2, 10))
    counts = (
        selection.trailing_days(daily_df, 90).groupBy("series_id").count().collect()
    )
    assert dict(counts) == {1: 91, 2: 10}


def test_read_recent_days_drops_old_and_duplicate_rows_before_shuffle(spark, tmp_path):
    rows = generate_history(1, 900)
    data_dir = write_tables(
        tmp_path, grid_daily=rows + [rows[-2]] * 20_000 + generate_history(2, 700)[::9]
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        recent_df = read_recent_days(spark, data_dir, [DEMAND], 90)
        after_shuffle, before_shuffle, *_ = get_physical_plan(recent_df).split(
            "Exchange"
        )
        assert dict(recent_df.groupBy("series_id").count().collect()) == {1: 91, 2: 11}
    assert (
        re.search(r"WindowGroupLimit .* 91, Partial", before_shuffle)
        and "lag(" in after_shuffle
    )
    assert re.search(f"FileScan .*{DEMAND}", before_shuffle)
    fallback_df = selection.trailing_days(
        read_table(spark, data_dir, "grid_daily"), 90, max_listed=0
    )
    assert "Broadcast" not in get_physical_plan(fallback_df)


def test_coerce_numeric_trims_column_names_and_drops_invalid_required_values(spark):
    raw_df = spark.createDataFrame([("2024", "x"), ("total", "3")], [" year", "value "])
    typed_df = selection.coerce_numeric(raw_df, ["year", "value"], required=["year"])
    assert [row.asDict() for row in typed_df.collect()] == [
        {"year": 2024, "value": None}
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_lookup_salts_hot_key_when_table_is_too_large_to_broadcast(
    spark, monkeypatch, how
):
    daily_df = make_daily_df(
        spark, generate_history(1, 500, 901) + generate_history(2, 5, 902)
    )
    lookup_df = spark.createDataFrame(
        [(901, "hot"), (903, "unused")], "area_id bigint, label string"
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        partitioning.join_lookup(daily_df, lookup_df, ["area_id"], how)
    )

    monkeypatch.setattr(partitioning, "BROADCAST_ROWS", 1)
    salted_df = partitioning.join_lookup(daily_df, lookup_df, ["area_id"], how)
    assert "Broadcast" not in get_physical_plan(salted_df)
    assert_same_rows(salted_df, daily_df.join(lookup_df, "area_id", how))


def test_query_prunes_columns_and_deduplicates_before_shuffle(spark, odd_dir):
    recent_df = selection.slice_series(
        read_daily_table(spark, odd_dir), day(900), {DEMAND: "mw"}
    )
    after_shuffle, before_shuffle = get_physical_plan(recent_df).split("Exchange")
    assert "partial_max" in before_shuffle and "partial_max" not in after_shuffle
    assert "GreaterThanOrEqual(obs_date" in before_shuffle
    assert [name for name in MEASURES if name in before_shuffle] == [DEMAND]


def test_date_range_filter_is_pushed_down_to_scan(spark, odd_dir):
    other_df = make_daily_df(spark, generate_history(99, 3, first=990))
    daily_df = selection.filter_to_date_range(
        read_daily_table(spark, odd_dir, [DEMAND]), "obs_date", other_df, "obs_date"
    )
    assert sorted(row.obs_date for row in daily_df.collect()) == [
        day(990),
        day(991),
        day(992),
    ]
    assert f"GreaterThanOrEqual(obs_date,{day(990)})" in get_physical_plan(daily_df)


def test_feature_table_requires_one_shuffle(spark, odd_dir):
    daily_df = splits.chronological_split(read_daily_by_series(spark, odd_dir))
    plan = get_physical_plan(
        features.build_feature_table(daily_df, features.HYBRID_FEATURES)
    )
    assert plan.count("Exchange") == 1


def test_oversized_series_is_deduplicated_before_shuffle(spark, tmp_path):
    unique_rows = to_input_table(
        "grid_daily", generate_history(1, 50) + generate_history(2, 50)
    )
    duplicates = unique_rows.take([7] * MAX_SERIES_ROWS)
    pq.write_table(
        pa.concat_tables([unique_rows, duplicates]), tmp_path / "grid_daily.parquet"
    )

    daily_df = read_daily_by_series(spark, str(tmp_path))

    assert "partial_max" in get_physical_plan(daily_df).split("Exchange")[-1]
    assert_same_rows(daily_df, unique_rows)


def test_join_skewed_spreads_hot_key_across_partitions_without_losing_rows(spark):
    skewed_df = spark.range(90_000).selectExpr(
        "id", "if(id % 3 = 0, id % 900, -1) AS key"
    )
    counts_df = skewed_df.groupBy("key").agg(F.count("*").alias("n_rows")).hint("merge")
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = partitioning.join_skewed(skewed_df, counts_df, ["key"], ["id"])
        partition_stats = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.sum("id"))
            .collect()
        )
    assert sum(row[2] for row in partition_stats) == sum(range(90_000))
    assert max(row[1] for row in partition_stats) < 25_000


def count_rows_per_partition(df):
    spark = df.sparkSession
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        return [
            n_rows for _, n_rows in df.groupBy(F.spark_partition_id()).count().collect()
        ]


@pytest.fixture
def one_hot_day(spark):
    """Return 90,000 rows of one series, skewed so that two thirds share a single date."""
    date_expr = (
        "date_add(DATE '2024-01-01', int(if(id % 3 = 0, id % 900, 0))) AS obs_date"
    )
    return spark.range(90_000).selectExpr("id", "1L AS series_id", date_expr)


def test_relabel_split_lines_spreads_skewed_date_across_partitions(one_hot_day):
    lines_df = one_hot_day.selectExpr(
        "*", "1 AS file_id", "id AS line_no", "'train' AS file_role"
    )
    partition_sizes = count_rows_per_partition(
        splits.filter_splits(splits.relabel_split_lines(lines_df), "train")
    )
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 25_000
