"""Test forest predictions against a naive traversal of each tree."""

import numpy as np
import pytest

from gridloom.models.forest import Forest


@pytest.mark.parametrize("depth", [1, 3, 9])
def test_predict_with_deduplicated_splits_matches_tree_traversal(depth):
    rng = np.random.default_rng(depth)
    n_nodes = 2**depth - 1
    feature = rng.integers(0, 3, (n_nodes, 20))
    threshold = rng.choice([-1.0, 0.0, np.inf], feature.shape)
    forest = Forest(2.0, feature, threshold, rng.normal(size=(n_nodes + 1, 20)))
    x = rng.choice([-2.0, -1.0, 0.0, 1.0, np.nan], (260, 3))

    def traverse_tree(row, tree):
        node = 0
        while node < n_nodes:
            node = 2 * node + 1 + int(row[feature[node, tree]] > threshold[node, tree])
        return forest.leaf[node - n_nodes, tree]

    assert len(forest.distinct_splits()[0]) <= 9
    expected = [2.0 + sum(traverse_tree(row, tree) for tree in range(20)) for row in x]
    np.testing.assert_allclose(forest.predict(x), expected, atol=1e-12)
    assert not forest.using(3).predict(x).any()
