"""Forecast model training jobs. Each publishes its model, predictions, metrics and ranking."""

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.models import store
from gridloom.models.baselines import DISTINCT_BASELINES, on_target_day
from gridloom.models.boosted import fit_boosted
from gridloom.models.hybrid import fit_hybrid
from gridloom.models.sequence import fit_sequence
from gridloom.operators.features import (
    BOOSTED_FEATURES,
    HYBRID_FEATURES,
    build_feature_table,
    with_history_features,
)
from gridloom.operators.metrics import SCORES, best_model, forecast_metrics, rank_models
from gridloom.operators.partitioning import allow_copartitioned_joins
from gridloom.operators.splits import filter_splits
from gridloom.plans.inputs import model_days, written_splits
from gridloom.plans.leaderboard import METRICS, as_scores, post_scores
from gridloom.plans.prepare import make_splits
from gridloom.schema import (
    ACTUAL,
    DATE,
    MODEL,
    PREDICTED,
    SERIES,
    SERIES_DAY,
    SPLIT,
    TARGET,
    TARGET_DATE,
)
from gridloom.scratch import cached
from gridloom.settings import (
    DEFAULT_SETTINGS,
    DEMAND_BOOSTING,
    Settings,
    TrainingConfig,
)
from gridloom.sources import catalog
from gridloom.sources.workspace import Workspace, open_workspace, publishes

# Day-ahead dispatch needs a large training set; two-week planning needs a long test period.
DEFAULT_TRAINING_CONFIGS = (
    TrainingConfig(1, 0.80, 0.10),
    TrainingConfig(14, 0.60, 0.20),
)

_LABEL_COLUMNS = (SPLIT, TARGET_DATE, TARGET)


def fit_and_save_boosted(features_df: DataFrame, work: Workspace) -> None:
    """Fit the boosted model on the train split of its feature table and save it."""
    model = fit_boosted(
        filter_splits(features_df, "train"), BOOSTED_FEATURES, TARGET, DEMAND_BOOSTING
    )
    store.save_boosted(work, model)


def fit_and_save_hybrid(features_df: DataFrame, work: Workspace) -> None:
    """Fit the hybrid model on the train split of its feature table and save it."""
    model = fit_hybrid(filter_splits(features_df, "train"))
    with cached(model.linear.coefficients):
        store.save_hybrid(work, model)


def fit_and_save_sequence(days: DataFrame, work: Workspace) -> None:
    """Fit the sequence model on daily rows labelled with their split and save it."""
    store.save_sequence(
        work, fit_sequence(days, horizon=work.settings.training.horizon)
    )


def _scoped_feature_table(
    work: Workspace, feature_cols: Sequence[str], shared: DataFrame | None
) -> AbstractContextManager[DataFrame]:
    """Return a context manager that yields a model's feature table.

    The table is cached within the block, unless ``shared`` already holds the expensive features.
    """
    horizon = work.settings.training.horizon
    if shared is None:
        return cached(build_feature_table(written_splits(work), feature_cols, horizon))
    return nullcontext(build_feature_table(shared, feature_cols, horizon))


def _publish_scores(predictions_df: DataFrame, name: str, work: Workspace) -> None:
    holdout_df = filter_splits(predictions_df, "val", "test")
    metrics_df = forecast_metrics(holdout_df, [SERIES, SPLIT])
    post_scores(work, as_scores(metrics_df, name), [name])
    work.publish(METRICS[name], metrics_df)


@publishes(
    catalog.BOOSTED_PREDICTIONS,
    catalog.BOOSTED_MODEL,
    catalog.LEADERBOARD,
    METRICS["boosted"],
)
def train_boosted(work: Workspace, shared: DataFrame | None = None) -> DataFrame:
    """Fit, save and evaluate the boosted model on the saved splits."""
    with _scoped_feature_table(work, BOOSTED_FEATURES, shared) as features_df:
        fit_and_save_boosted(features_df, work)
        scored_df = store.load_boosted(work).predict(
            filter_splits(features_df, "val", "test"), _LABEL_COLUMNS
        )
        predictions_df = work.publish(
            catalog.BOOSTED_PREDICTIONS, scored_df.withColumnRenamed(TARGET, ACTUAL)
        )
    _publish_scores(predictions_df, "boosted", work)
    return predictions_df


@publishes(
    catalog.HYBRID_PREDICTIONS,
    catalog.HYBRID_MODEL,
    catalog.LEADERBOARD,
    METRICS["hybrid"],
)
def train_hybrid(work: Workspace, shared: DataFrame | None = None) -> DataFrame:
    """Fit, save and evaluate the hybrid model on the saved splits."""
    with _scoped_feature_table(work, HYBRID_FEATURES, shared) as features_df:
        fit_and_save_hybrid(features_df, work)
        scored_df = store.load_hybrid(work).predict(features_df, _LABEL_COLUMNS)
        predictions_df = work.publish(
            catalog.HYBRID_PREDICTIONS, scored_df.withColumnRenamed(TARGET, ACTUAL)
        )
    _publish_scores(predictions_df, "hybrid", work)
    return predictions_df


@publishes(
    catalog.SEQUENCE_PREDICTIONS,
    catalog.SEQUENCE_MODEL,
    catalog.LEADERBOARD,
    METRICS["sequence"],
)
def train_sequence(work: Workspace, shared: DataFrame | None = None) -> DataFrame:
    """Fit, save and evaluate the sequence model."""
    with (
        cached(model_days(work)) if shared is None else nullcontext(shared)
    ) as daily_df:
        fit_and_save_sequence(daily_df, work)
        scored_df = store.load_sequence(work).predict(daily_df)
        predictions_df = work.publish(catalog.SEQUENCE_PREDICTIONS, scored_df)
    _publish_scores(predictions_df, "sequence", work)
    return predictions_df


@publishes(catalog.MODEL_COMPARISON)
def compare_models(work: Workspace) -> DataFrame:
    """Rank all models on their common test days, first training any that are missing or stale.

    The saved splits and their lag and rolling features are cached and shared by all models.
    """
    train_steps = {
        "boosted": train_boosted,
        "hybrid": train_hybrid,
        "sequence": train_sequence,
    }
    with cached(with_history_features(written_splits(work))) as daily_df:
        predictions_by_model = {
            name: step.current(work, daily_df) for name, step in train_steps.items()
        }
        forecasts_df = on_target_day(daily_df, horizon=work.settings.training.horizon)
        for name, predictions_df in predictions_by_model.items():
            model_forecast_df = predictions_df.selectExpr(
                SERIES, f"{TARGET_DATE} AS {DATE}", f"{PREDICTED} AS {name}"
            )
            forecasts_df = forecasts_df.join(model_forecast_df, SERIES_DAY)
        ranking_df = rank_models(forecasts_df, [*DISTINCT_BASELINES, *train_steps])
        with allow_copartitioned_joins(work.spark):
            return work.publish(catalog.MODEL_COMPARISON, ranking_df)


def train_boosted_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train boosted trees to forecast demand seven rows ahead and return val and test forecasts.

    Fits up to 400 trees for each series with at least 365 training rows, with early stopping on a
    holdout from those rows. Trees cannot extrapolate a trend beyond the training range; the hybrid
    model addresses this. ``settings.training`` sets the horizon and splits.
    """
    return train_boosted(open_workspace(spark, data_dir, out_dir, settings))


def train_hybrid_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train the primary model, a regression plus trees, and return both stages' predictions.

    For each series with at least 365 training rows, a regression models seasonality and trend
    (``linear_mw``), and 300 trees fit its residuals from weather and recent demand. Training rows
    are also returned, to show the in-sample fit.
    """
    return train_hybrid(open_workspace(spark, data_dir, out_dir, settings))


def train_sequence_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train a neural network on 30-day demand and weather windows; return val and test forecasts.

    The model needs no feature engineering and supports any series with at least one complete
    training window. Training uses early stopping on the val split and keeps the best weights.
    """
    return train_sequence(open_workspace(spark, data_dir, out_dir, settings))


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Rank the three trained models and four baselines per series, all on the same test days.

    Unlike the leaderboard, which scores each model on whichever days it covers, this is a
    like-for-like comparison. Models with missing or stale predictions are trained first.
    """
    return compare_models(open_workspace(spark, data_dir, out_dir, settings))


def best_trained_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each series' lowest-MAPE model, running ``model_comparison`` first if needed."""
    return best_model(
        compare_models.current(open_workspace(spark, data_dir, out_dir, settings))
    )


def _comparison_with_split_boundaries(work: Workspace) -> DataFrame:
    make_splits.current(work)
    split_filters = {f"{name}_end": F.col(SPLIT) == name for name in ("train", "val")}
    end_date_exprs = (
        F.max(F.when(in_split, F.col("last_date"))).alias(name)
        for name, in_split in split_filters.items()
    )
    boundaries_df = work.read(catalog.SPLIT_SPANS).groupBy(SERIES).agg(*end_date_exprs)
    horizon_col = F.lit(work.settings.training.horizon).alias("horizon")
    ranking_df = compare_models.current(work).join(boundaries_df, SERIES)
    return ranking_df.select(
        horizon_col, SERIES, MODEL, *split_filters, "n_pairs", *SCORES, "model_rank"
    )


def train_with_settings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Split the data, then train and rank all seven forecasters for one training configuration.

    Returns the ``model_comparison`` rows with the horizon and each series' last train and val date.
    The splits and models are saved in the workspace itself. Existing ones are reused if they were
    built with the same settings and rebuilt otherwise.
    """
    return _comparison_with_split_boundaries(
        open_workspace(spark, data_dir, out_dir, settings)
    )


def train_multiple_horizons(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trainings: Sequence[TrainingConfig] = DEFAULT_TRAINING_CONFIGS,
) -> DataFrame:
    """Rank all forecasters for several horizons and splits, by default 1 and 14 days ahead.

    The best model usually differs by horizon. This is equivalent to running ``train_with_settings``
    on the workspace's daily table for each config in ``trainings``. Each run writes its splits,
    models and scores to a separate subdirectory, so it overwrites neither another run nor the
    workspace's own model.
    """
    work = open_workspace(spark, data_dir, out_dir)
    ranking_dfs = []
    for config in trainings:
        run_name = f"horizon{config.horizon}_train{config.train_fraction}_val{config.val_fraction}"
        settings = replace(work.settings, training=config)
        run_workspace = Workspace(
            spark, f"{work.root}/trainings/{run_name}", work.edition, settings
        )
        ranking_dfs.append(_comparison_with_split_boundaries(run_workspace))
    return reduce(DataFrame.unionByName, ranking_dfs)
