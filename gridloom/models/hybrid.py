"""The main forecaster: a seasonal and trend regression, plus boosted trees on its residuals.

The stages are complementary: trees cannot extrapolate a trend, and the regression cannot capture
nonlinear temperature or weekend effects.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.models.boosted import BoostedModel, fit_boosted
from gridloom.models.linear import LinearModel, fit_per_series
from gridloom.operators.features import RESIDUAL_FEATURES, SEASONAL_FEATURES
from gridloom.schema import PREDICTED, TARGET
from gridloom.settings import MIN_TRAIN_ROWS, RESIDUAL_BOOSTING, BoostingConfig

LINEAR = "linear_mw"
RESIDUAL = "residual_mw"


@dataclass(frozen=True)
class HybridModel:
    """A linear model and boosted trees on its residuals, fitted to the same series."""

    linear: LinearModel
    trees: BoostedModel

    @property
    def features(self) -> list[str]:
        """The deduplicated feature columns of both stages."""
        return list(dict.fromkeys([*self.linear.features, *self.trees.features]))

    def predict(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Return series, date, the ``keep`` columns, ``linear_mw`` and the combined prediction."""
        scored_df = self.trees.predict(self.linear.predict(df, LINEAR), [*keep, LINEAR])
        return scored_df.withColumn(PREDICTED, F.col(LINEAR) + F.col(PREDICTED))


def with_residual(df: DataFrame, linear: LinearModel) -> DataFrame:
    """Add the linear prediction and its residual (target minus prediction)."""
    return linear.predict(df, LINEAR).withColumn(
        RESIDUAL, F.col(TARGET) - F.col(LINEAR)
    )


def fit_hybrid(
    df: DataFrame,
    linear_features: Sequence[str] = SEASONAL_FEATURES,
    tree_features: Sequence[str] = RESIDUAL_FEATURES,
    settings: BoostingConfig = RESIDUAL_BOOSTING,
    min_rows: int = MIN_TRAIN_ROWS,
) -> HybridModel:
    """Fit both stages for each series with at least ``min_rows`` rows."""
    linear = fit_per_series(df, linear_features, min_rows=min_rows)
    trees = fit_boosted(
        with_residual(df, linear), tree_features, RESIDUAL, settings, min_rows
    )
    return HybridModel(linear, trees)
