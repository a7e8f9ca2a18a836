"""Test the trained models on sample tables: holdout accuracy, reproducibility and persistence.

The tests share one output folder, as the jobs of a real run do.
"""

import math
from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pytest import approx
from gridloom.models.boosted import fit_boosted
from gridloom.models.explain import permutation_importance
from gridloom.operators.features import (
    BOOSTED_FEATURES,
    HYBRID_FEATURES,
    MODEL_COLUMNS,
    RESIDUAL_FEATURES,
    build_feature_table,
    with_features,
)
from gridloom.operators.splits import chronological_split
from gridloom.plans import explain, training
from gridloom.plans.features import boosted_features
from gridloom.schema import DEMAND
from gridloom.settings import BoostingConfig
from gridloom.sources import catalog
from gridloom.sources.outputs import OutputFolder
from tests.comparison import assert_same_rows, run_reference_query, scores, to_pandas
from tests.odd_rows import day

DAY_KEYS = ["series_id", "obs_date"]
LABELLED_COLUMNS = [*DAY_KEYS, "split_name", "target_date", "actual_mw"]


def compute_mae(pdf, column):
    return (pdf.actual_mw - pdf[column]).abs().mean()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return OutputFolder(spark, tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def run(spark, mixed_dir, folder):
    return lambda job: to_pandas(job(spark, mixed_dir, folder.root))


@pytest.fixture(scope="module")
def boosted(run):
    return run(training.train_boosted_model)


@pytest.fixture(scope="module")
def hybrid(run):
    return run(training.train_hybrid_model)


@pytest.fixture(scope="module")
def sequence(run):
    return run(training.train_sequence_model)


@pytest.fixture(scope="module")
def samples(mixed_dir):
    """Return the sequence windows that contain no nulls."""
    pdf = (
        run_reference_query("sequence_windows", mixed_dir)
        .dropna(subset="label_z")
        .sort_values(DAY_KEYS)
    )
    pdf["window_values"] = pdf.window_values.map(np.stack)
    return pdf[~pdf.window_values.map(lambda window: np.isnan(window).any())]


def filter_by_min_train_rows(pdf, min_train_rows):
    n_train = pdf.split_name.eq("train").groupby(pdf.series_id).transform("sum")
    return pdf[n_train >= min_train_rows].rename(
        columns={"target": "actual_mw", "label_mw": "actual_mw"}
    )


def test_each_model_writes_metrics_and_leaderboard_entries(
    folder, boosted, hybrid, sequence
):
    leaderboard = to_pandas(folder.read(catalog.LEADERBOARD))
    for name, predictions, metrics_table in [
        ("boosted", boosted, catalog.BOOSTED_METRICS),
        ("hybrid", hybrid, catalog.HYBRID_METRICS),
        ("sequence", sequence, catalog.SEQUENCE_METRICS),
    ]:
        pairs = predictions.set_index(["split_name", "series_id"])[
            ["actual_mw", "predicted_mw"]
        ]
        expected = pd.concat(
            scores(pairs.loc[split]).assign(model_name=split)
            for split in ("val", "test")
        ).rename(columns={"model_name": "split_name"})
        assert_same_rows(folder.read(metrics_table), expected)
        leaderboard_rmse = (
            leaderboard[leaderboard.model_name == name].sort_values("series_id").rmse
        )
        np.testing.assert_allclose(
            leaderboard_rmse, expected.query("split_name == 'test'").rmse, atol=5e-4
        )


def test_best_trained_model_has_lowest_mape(run, folder, boosted, hybrid, sequence):
    best_mape = run(training.best_trained_model).set_index("series_id").best_mape
    comparison = to_pandas(folder.read(catalog.MODEL_COMPARISON))
    assert (
        best_mape.to_dict()
        == comparison.groupby("series_id").mape.min().dropna().to_dict()
    )


def reference_merit_order_dispatch(demand, solar, wind):
    """Dispatch the standard sources in merit order.

    Return the generation mix with its cost and CO2 emissions, and the unmet demand.
    """
    limits = {"hydro": (300, 1200), "solar": (0, solar), "wind": (0, wind)}
    limits |= {"nuclear": (1000, 50), "gas": (200, 1800), "coal": (2000, 7000)}
    mix, remaining = pd.DataFrame(), demand - 3500
    for name, (min_mw, headroom_mw) in limits.items():
        mix[f"{name}_mw"] = min_mw + np.minimum(remaining, headroom_mw)
        remaining = remaining - np.minimum(remaining, headroom_mw)
    mix = mix.where((demand >= 3500) & (remaining == 0)).sort_index(axis="columns")
    cost = mix @ [3500, 5200, 1200, 2800, 2200, 2400]
    emissions = mix @ [950, 450, 24, 12, 41, 11]
    return (
        mix.assign(total_cost=24 * cost, total_tonnes=24 * emissions / 1000),
        remaining,
    )


def assert_ranked(importance, feature_names, by="importance_mean"):
    assert sorted(importance.feature_name) == sorted(feature_names)
    ordered = importance.sort_values([by, "feature_name"], ascending=[False, True])
    assert list(ordered.importance_rank) == list(range(1, len(feature_names) + 1))
    return list(ordered.feature_name)


def test_boosted_model_ranks_recent_demand_in_top_features(run, folder, boosted):
    importance = run(explain.permutation_importance)
    ranking = assert_ranked(importance, BOOSTED_FEATURES)
    assert any(name.startswith(("lag", "roll")) for name in ranking[:3])
    assert importance.set_index("feature_name").importance_mean["precip"] == approx(
        0, abs=0.01
    )
    assert (
        list(to_pandas(folder.read(catalog.TOP_FEATURES)).feature_name) == ranking[:10]
    )
    assert list(run(explain.top_features).feature_name) == ranking[:10]


def test_residual_model_ranks_weekday_in_top_features(run, hybrid):
    ranking = assert_ranked(run(explain.residual_importance), RESIDUAL_FEATURES)
    assert {"dayofweek", "is_weekend"} & set(ranking[:3])


def test_sequence_model_ranks_past_demand_first(run, sequence):
    attribution = run(explain.sequence_attribution)
    assert assert_ranked(attribution, MODEL_COLUMNS, by="mean_abs_shap")[0] == DEMAND
    assert attribution.share_pct.sum() == approx(100)
    assert set(attribution.n_samples) == {sequence.split_name.eq("test").sum()}


def test_permutation_importance_of_only_predictive_feature_is_two(spark, small_dir):
    df = boosted_features(spark, small_dir).withColumn(
        "label", F.col("is_weekend") * 100.0
    )
    stump_config = BoostingConfig(
        max_trees=1, depth=1, learning_rate=1.0, subsample=1.0
    )
    model = fit_boosted(df, ["precip", "is_weekend"], "label", stump_config)

    actual = {
        row[0]: row[1:] for row in permutation_importance(df, model, "label").collect()
    }
    empty_input_result = permutation_importance(df.limit(0), model, "label").collect()

    assert actual == {
        "is_weekend": (approx(2, abs=0.1), approx(0, abs=0.1), 1),
        "precip": (0, 0, 2),
    }
    assert sorted(empty_input_result) == [
        ("is_weekend", None, None, 1),
        ("precip", None, None, 2),
    ]
