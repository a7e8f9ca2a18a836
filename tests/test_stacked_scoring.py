"""Compare batched scoring of one row per series with scoring each forest individually."""

import numpy as np
import pytest

from gridloom.models.forest import Forest, ForestStack


def make_random_forest(rng, depth, n_trees):
    feature = rng.integers(0, 3, (2**depth - 1, n_trees), dtype=np.int32)
    threshold = rng.choice([-1.0, 0.0, 0.5, np.inf], feature.shape)
    return Forest(
        rng.normal(), feature, threshold, rng.normal(size=(2**depth, n_trees))
    )


@pytest.mark.parametrize("depth", [1, 3, 4, 9])
def test_stack_matches_individual_forests_with_different_tree_counts(depth):
    rng = np.random.default_rng(depth)
    forests = [make_random_forest(rng, depth, n_trees) for n_trees in (20, 1, 7)]
    features = rng.choice([-np.inf, -1.0, 0.0, 0.2, 1.0, np.inf, np.nan], (50, 3, 4))
    stack = ForestStack(forests, 4)
    expected = np.column_stack(
        [forest.predict(features[:, i]) for i, forest in enumerate(forests)]
    )
    np.testing.assert_allclose(
        [stack.predict(x) for x in features], expected, atol=1e-12
    )


def test_comparison_count_scales_with_distinct_thresholds_not_tree_count():
    comparison_counts = []

    class ComparisonCountingArray(np.ndarray):
        def __gt__(self, other):
            comparison_counts.append(np.broadcast(self, other).size)
            return np.asarray(self) > other

    stack = ForestStack([make_random_forest(np.random.default_rng(0), 3, 300)], 3)
    stack.predict(np.zeros((1, 3)).view(ComparisonCountingArray))
    assert sum(comparison_counts) == 3 * 4
