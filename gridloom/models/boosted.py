"""Per-series gradient-boosted trees: training, scoring and serialization."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.models.forest import Forest, fit_forests
from gridloom.models.per_series import (
    apply_with_models,
    apply_per_series_batch,
    to_matrix,
    get_model_array,
)
from gridloom.schema import PREDICTED, SERIES, SERIES_DAY, require_columns
from gridloom.settings import MIN_TRAIN_ROWS, BoostingConfig

FOREST_COLUMNS = {
    "n_trees": "int",
    "base": "double",
    "split_features": "array<int>",
    "split_thresholds": "array<double>",
    "leaf_values": "array<double>",
}

# Labels produced by another model can carry floating-point noise that varies between runs. Round
# them so that this noise does not break ties between equally good splits.
_LABEL_DECIMALS = 6


def load_forest(model: pa.Table) -> Forest:
    """Deserialize a ``Forest`` from a single-row model table."""
    n_trees = model["n_trees"][0].as_py()
    base = model["base"][0].as_py()
    array_columns = ("split_features", "split_thresholds", "leaf_values")
    return Forest(
        base,
        *(get_model_array(model, name).reshape(-1, n_trees) for name in array_columns),
    )


@dataclass(frozen=True)
class BoostedModel:
    """Fitted trees. ``forests`` has one row per series, and its splits index into ``features``."""

    features: Sequence[str]
    forests: DataFrame

    def predict(
        self, df: DataFrame, keep: Sequence[str], output: str = PREDICTED
    ) -> DataFrame:
        """Return series, date, the ``keep`` columns and the prediction for series with a model."""
        require_columns(df, self.features)
        features = self.features
        passthrough_columns = [*SERIES_DAY, *keep]

        def predict_series(series: pa.Table, model: pa.Table) -> dict:
            predictions = load_forest(model).predict(to_matrix(series, features))
            return {
                **{name: series[name] for name in passthrough_columns},
                output: predictions,
            }

        inputs = df.selectExpr(*dict.fromkeys([*passthrough_columns, *features]))
        schema = inputs.select(
            *passthrough_columns, F.lit(None).cast("double").alias(output)
        ).schema
        return apply_with_models(inputs, self.forests, predict_series, schema)


def fit_boosted(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    config: BoostingConfig,
    min_rows: int = MIN_TRAIN_ROWS,
) -> BoostedModel:
    """Fit boosted trees for each series with at least ``min_rows`` rows. Nulls are not allowed.

    Each model depends only on its own series' rows, not on partitioning, row order or other series.
    """

    def fit_batch(series_batch: list[pa.Table]) -> dict:
        eligible = [series for series in series_batch if series.num_rows >= min_rows]
        labels = (
            series[label].to_numpy().round(_LABEL_DECIMALS) for series in eligible
        )
        datasets = zip(
            (to_matrix(series, features) for series in eligible), labels, strict=True
        )
        forests = fit_forests(datasets, config)
        return {
            SERIES: [series[SERIES][0].as_py() for series in eligible],
            "n_trees": [forest.leaf.shape[1] for forest in forests],
            "base": [forest.base for forest in forests],
            "split_features": [
                forest.feature.ravel().astype("int32") for forest in forests
            ],
            "split_thresholds": [forest.threshold.ravel() for forest in forests],
            "leaf_values": [forest.leaf.ravel() for forest in forests],
        }

    columns = {SERIES: "bigint", **FOREST_COLUMNS}
    schema = ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
    inputs = df.selectExpr(*SERIES_DAY, *features, label)
    return BoostedModel(
        tuple(features), apply_per_series_batch(inputs, fit_batch, schema)
    )
