"""Test a forest's per-feature step functions against predictions with that feature replaced."""

import numpy as np
import pytest

from gridloom.models.explain import _feature_step_functions
from gridloom.models.forest import Forest


@pytest.mark.parametrize("depth", [1, 3, 5])
def test_step_functions_match_prediction_deltas(depth):
    rng = np.random.default_rng(depth)
    shape = (2**depth - 1, 20)
    feature = rng.choice([0, 1, 3], shape)
    threshold = rng.choice([-1, 0, 1, np.inf], shape)
    forest = Forest(2.0, feature, threshold, rng.normal(size=(2**depth, 20)))
    x = rng.choice([-2.0, -1.0, 0.0, 0.5, 2.0], (300, 4))

    def predict_with_value(feature_idx, value):
        return forest.predict(np.where(np.arange(4) == feature_idx, value, x))

    step_functions = list(_feature_step_functions(forest, x))
    assert [feature_idx for feature_idx, _, _ in step_functions] == [0, 1, 3]
    for feature_idx, thresholds, deltas in step_functions:
        for value in (-1.0, -0.5, 0.0, 1.0, 7.0):
            expected = predict_with_value(feature_idx, value) - predict_with_value(
                feature_idx, -9.0
            )
            np.testing.assert_allclose(
                deltas[(value > thresholds).sum()], expected, atol=1e-12
            )


def test_split_outside_decision_path_has_exactly_zero_delta():
    feature = np.array([[0], [0], [1]])
    threshold = np.array([[0.0], [-5.0], [0.0]])
    forest = Forest(0.0, feature, threshold, np.array([[0.1], [0.2], [0.3], [0.7]]))
    _, (_, _, deltas) = _feature_step_functions(
        forest, np.array([[-1.0, 0.0], [1.0, 0.0]])
    )
    assert deltas.tolist() == [[0.0, 0.0], [0.0, 0.7 - 0.3]]
