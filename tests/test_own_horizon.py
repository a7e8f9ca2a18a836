"""Test forecasters with a custom horizon and custom split fractions."""

import numpy as np
import pandas as pd
import pytest

from gridloom.plans import features, training
from gridloom.settings import DEFAULT_SETTINGS
from gridloom.sources import catalog
from tests.comparison import scores, to_pandas
from tests.odd_rows import day, generate_history, write_tables

PREDICTIONS = {
    "boosted": catalog.BOOSTED_PREDICTIONS,
    "hybrid": catalog.HYBRID_PREDICTIONS,
    "sequence": catalog.SEQUENCE_PREDICTIONS,
}
MODELS = (catalog.BOOSTED_MODEL, catalog.HYBRID_MODEL, catalog.SEQUENCE_MODEL)


def reference_regression_forecast(features, demand, horizon, n_train):
    """Fit least squares on the training rows and return forecasts aligned to their target dates."""
    x = pd.concat([demand * 0 + 1, *features], axis=1)
    target = demand.shift(-horizon)
    train_mask = x.notna().all(axis=1) & (np.arange(len(x)) < n_train)
    coefficients = np.linalg.lstsq(x[train_mask], target[train_mask])[0]
    return pd.Series(x.to_numpy() @ coefficients, demand.index).shift(horizon)


@pytest.mark.parametrize(
    ("job", "first", "last"),
    [
        (features.boosted_features, 540, 596),
        (features.hybrid_features, 540, 596),
        (features.leak_free_features, 537, 599),
        (features.sequence_windows, 537, 596),
    ],
)
def test_baselines_and_features_use_custom_settings(spark, tmp_path, job, first, last):
    overrides = {"horizon": 3, "train_fraction": 0.8, "val_fraction": 0.1}
    data_dir = write_tables(tmp_path, grid_daily=generate_history(1, 600))
    pdf = to_pandas(job(spark, data_dir, DEFAULT_SETTINGS.changed(training=overrides)))
    test_pdf = pdf[pdf.split_name == "test"] if "split_name" in pdf else pdf
    assert (test_pdf.obs_date.min(), test_pdf.obs_date.max()) == (day(first), day(last))
    for naive_col in pdf.columns.intersection(["naive", "naive_mw"]):
        sorted_pdf = pdf.sort_values("obs_date")
        assert list(sorted_pdf[naive_col][3:]) == list(sorted_pdf.actual_mw[:-3])
