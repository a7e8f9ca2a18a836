"""Test that histogram subtraction scans only the smaller sibling and selects the same splits."""

import numpy as np
import pytest

from gridloom.models import forest
from gridloom.settings import BoostingConfig


def make_tables_with_tied_splits(rng):
    """Yield datasets with redundant or negated features, so that many splits tie on gain."""
    for n_rows in (1, 5, 64, 65, 400):
        weekday = rng.integers(0, 7, n_rows)
        temp = rng.normal(size=n_rows)
        x = np.column_stack(
            [weekday, weekday > 4, temp, -temp, np.maximum(temp, 1), np.ones(n_rows)]
        )
        yield x, 3.0 * (weekday > 4) + temp + rng.standard_t(2, n_rows)


@pytest.mark.parametrize("depth", [1, 3, 5])
@pytest.mark.parametrize("holdout", [0.0, 0.15])
def test_histogram_subtraction_matches_full_histograms(monkeypatch, depth, holdout):
    datasets = list(make_tables_with_tied_splits(np.random.default_rng(depth)))
    config = BoostingConfig(30, holdout=holdout, depth=depth, learning_rate=0.3)
    actual_forests = forest.fit_forests(datasets, config)
    monkeypatch.setattr(
        forest, "_clear_cells", lambda left, _: np.full(left.shape[2], -1)
    )
    for actual_forest, expected_forest in zip(
        actual_forests, forest.fit_forests(datasets, config), strict=True
    ):
        for actual, expected in zip(actual_forest, expected_forest, strict=True):
            np.testing.assert_array_equal(actual, expected)


def test_depth_three_histograms_scan_at_most_twice_the_sampled_rows(monkeypatch):
    row_counts = []
    histogram = forest._BatchTreeBuilder._histogram

    def histogram_spy(self, rows, *args):
        row_counts.append(len(rows))
        return histogram(self, rows, *args)

    monkeypatch.setattr(forest._BatchTreeBuilder, "_histogram", histogram_spy)
    x = np.random.default_rng(0).normal(size=(1000, 4))
    forest.fit_forest(x, x[:, 0] * x[:, 1], BoostingConfig(20))
    assert sum(row_counts) <= 2 * 20 * 800
