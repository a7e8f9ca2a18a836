"""Model explainability jobs: feature importance and attribution.

Each job loads the workspace's saved model, training it if missing, and evaluates it with the
horizon and splits it was trained with.
"""

from pyspark.sql import DataFrame, SparkSession

from gridloom.models import explain, store
from gridloom.models.hybrid import RESIDUAL, with_residual
from gridloom.operators.features import (
    BOOSTED_FEATURES,
    HYBRID_FEATURES,
    build_feature_table,
)
from gridloom.operators.splits import filter_splits
from gridloom.plans.inputs import model_days
from gridloom.plans.training import (
    fit_and_save_boosted,
    fit_and_save_hybrid,
    fit_and_save_sequence,
)
from gridloom.schema import TARGET
from gridloom.scratch import cached
from gridloom.sources import catalog
from gridloom.sources.workspace import Workspace, open_workspace, publishes


@publishes(catalog.FEATURE_IMPORTANCE, catalog.TOP_FEATURES)
def rank_features(work: Workspace) -> DataFrame:
    """Compute and publish the boosted model's permutation importance on the test split."""
    work = work.as_made(catalog.BOOSTED_MODEL)
    horizon = work.settings.training.horizon
    with cached(
        build_feature_table(model_days(work), BOOSTED_FEATURES, horizon)
    ) as features_df:
        if not work.has(catalog.BOOSTED_MODEL):
            fit_and_save_boosted(features_df, work)
        model = store.load_boosted(work)
        importance_df = explain.permutation_importance(
            filter_splits(features_df, "test"), model, TARGET
        )
        ranking_df = work.publish(catalog.FEATURE_IMPORTANCE, importance_df)
    work.publish(catalog.TOP_FEATURES, explain.top_features(ranking_df))
    return ranking_df


def permutation_importance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the boosted model's features by permutation importance on the test split.

    Importance is the drop in R2 across all series, reported as the mean and standard deviation of
    ten permutations. The top ten features are also published separately.
    """
    return rank_features(open_workspace(spark, data_dir, out_dir))


def top_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the boosted model's top ten features, computing the ranking first if needed."""
    return explain.top_features(
        rank_features.current(open_workspace(spark, data_dir, out_dir))
    )


def residual_importance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the hybrid model's tree features by permutation importance on the residuals.

    Each feature is permuted ten times, and the drop in R2 is measured on the regression residuals.
    This shows what weather and short lags add beyond seasonality and trend.
    """
    work = open_workspace(spark, data_dir, out_dir).as_made(catalog.HYBRID_MODEL)
    horizon = work.settings.training.horizon
    with cached(
        build_feature_table(model_days(work), HYBRID_FEATURES, horizon)
    ) as features_df:
        if not work.has(catalog.HYBRID_MODEL):
            fit_and_save_hybrid(features_df, work)
        model = store.load_hybrid(work)
        residuals_df = with_residual(filter_splits(features_df, "test"), model.linear)
        importance_df = explain.permutation_importance(
            residuals_df, model.trees, RESIDUAL
        )
        return work.publish(
            catalog.RESIDUAL_IMPORTANCE, importance_df.drop("importance_std")
        )


def sequence_attribution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Attribute the sequence model's test forecasts to its six inputs using exact Shapley values.

    Returns one ranked row per input, with its mean absolute contribution in z-scores and in MW.
    Each input's 30-day window is attributed as a whole, with the series' mean training window as
    the baseline.
    """
    work = open_workspace(spark, data_dir, out_dir).as_made(catalog.SEQUENCE_MODEL)
    with cached(model_days(work)) as daily_df:
        if not work.has(catalog.SEQUENCE_MODEL):
            fit_and_save_sequence(daily_df, work)
        attribution_df = explain.sequence_attribution(
            daily_df, store.load_sequence(work)
        )
        return work.publish(catalog.SEQUENCE_ATTRIBUTION, attribution_df)
