"""Test the NumPy routines that run on executors against naive reference implementations."""

import subprocess
import sys
from dataclasses import replace
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from gridloom.models.explain import shapley_values
from gridloom.models.forest import fit_forest
from gridloom.settings import BoostingConfig


def fit_exhaustive_tree(x, y, depth):
    """Return the fitted values of a greedy tree built by exhaustive split search."""
    splits = [
        x[:, f] > value for f in range(x.shape[1]) for value in np.unique(x[:, f])[:-1]
    ]
    if depth == 0 or not splits:
        return np.full(len(y), y.mean())
    right_mask = min(
        splits,
        key=lambda split: sum(y[mask].var() * mask.sum() for mask in (split, ~split)),
    )
    fitted = np.empty(len(y))
    for child_mask in (right_mask, ~right_mask):
        fitted[child_mask] = fit_exhaustive_tree(
            x[child_mask], y[child_mask], depth - 1
        )
    return fitted


@settings(deadline=None, derandomize=True, max_examples=25)
@given(seed=st.integers(0, 2**32), depth=st.integers(1, 4))
def test_boosting_matches_exhaustive_search_on_low_cardinality_features(seed, depth):
    rng = np.random.default_rng(seed)
    x = rng.integers(0, 6, (300, 3)).astype(float)
    y = x[:, 0] * (x[:, 1] > 2) + rng.normal(size=300)
    expected = np.full(300, y.mean())
    for _ in range(4):
        expected += 0.5 * fit_exhaustive_tree(x, y - expected, depth)

    config = BoostingConfig(max_trees=4, depth=depth, learning_rate=0.5, subsample=1.0)
    np.testing.assert_allclose(fit_forest(x, y, config).predict(x), expected, atol=1e-9)


def test_boosting_stops_early_only_when_holdout_loss_plateaus():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(600, 4))
    noise = rng.normal(size=600)
    config = BoostingConfig(max_trees=100, holdout=0.15)
    assert fit_forest(x, noise, config).leaf.shape[1] < 50
    assert fit_forest(x, 10 * x[:, 0], config).leaf.shape[1] == 100
    assert fit_forest(x, noise, replace(config, holdout=0.0)).leaf.shape[1] == 100


@pytest.mark.parametrize("n_rows", [1, 2, 50])
def test_constant_training_data_produces_constant_predictions(n_rows):
    forest = fit_forest(
        np.ones((n_rows, 2)), np.full(n_rows, 7.0), BoostingConfig(5, holdout=0.15)
    )
    np.testing.assert_array_equal(
        forest.predict(np.array([[0.0, 9.0], [9.0, 0.0]])), [7, 7]
    )


def test_shapley_values_match_mean_marginal_contribution_over_all_permutations():
    rng = np.random.default_rng(4)
    windows = rng.normal(size=(5, 3, 4))
    baseline = rng.normal(size=(3, 4))

    def predict(x):
        return x[:, 0, 0] * x[:, 2, 1] + np.tanh(x[:, :, 2].sum(axis=1) * x[:, 1, 0])

    expected = np.zeros((5, 4))
    for order in permutations(range(4)):
        current = np.tile(baseline, (5, 1, 1))
        for feature_idx in order:
            before = predict(current)
            current[:, :, feature_idx] = windows[:, :, feature_idx]
            expected[:, feature_idx] += (predict(current) - before) / 24

    np.testing.assert_allclose(
        shapley_values(predict, windows, baseline), expected, atol=1e-12
    )
    assert not expected[:, 3].any()


def test_pickled_task_runs_without_package_installed(tmp_path):
    def task():
        x = np.arange(4.0)[:, None]
        return (
            fit_forest(x, np.full(4, 7.0), BoostingConfig(max_trees=2))
            .predict(x)
            .tolist()
        )

    script = "import pickle, sys; sys.modules['gridloom'] = None\n"
    script += "print(pickle.load(sys.stdin.buffer)())"
    output = subprocess.check_output(
        [sys.executable, "-c", script], input=cloudpickle.dumps(task), cwd=tmp_path
    )
    assert output.strip() == b"[7.0, 7.0, 7.0, 7.0]"
