"""Test that boosting series in a batch produces the same trees as fitting each separately."""

import numpy as np
import pyarrow as pa
import pytest

from gridloom.models import forest, per_series
from gridloom.settings import BoostingConfig


@pytest.mark.parametrize("holdout", [0.0, 0.15])
def test_batched_fit_matches_individual_fits(monkeypatch, holdout):
    monkeypatch.setattr(forest, "_ROWS_TOGETHER", 500)
    rng = np.random.default_rng(0)
    config = BoostingConfig(40, holdout=holdout, patience=5)
    features = [rng.normal(size=(n, 4)).round(1) for n in (300, 1, 90, 700, 2, 150)]
    datasets = [
        (x, x[:, 0] * (n % 2) + rng.normal(size=len(x))) for n, x in enumerate(features)
    ]
    for batched_forest, dataset in zip(
        forest.fit_forests(datasets, config), datasets, strict=True
    ):
        for actual, expected in zip(
            batched_forest, forest.fit_forest(*dataset, config), strict=True
        ):
            np.testing.assert_array_equal(actual, expected)


@pytest.mark.parametrize("batch_rows", [1, 2, 3, 100])
def test_series_are_reassembled_across_batch_boundaries(batch_rows):
    table = pa.table({"series_id": [1, 1, 1, 1, 2, 5, 5], "day": range(7)})
    batches = [
        pa.RecordBatch.from_pylist([], table.schema),
        *table.to_batches(batch_rows),
    ]
    actual = [
        series["day"].to_pylist()
        for series in per_series._iter_series_tables(iter(batches))
    ]
    assert actual == [[0, 1, 2, 3], [4], [5, 6]]
