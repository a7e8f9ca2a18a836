"""Forecast accuracy metrics and model leaderboards."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.functions.numeric import round_columns
from gridloom.operators.selection import drop_incomplete_rows
from gridloom.schema import (
    ACTUAL,
    DATE,
    DEMAND,
    FORECAST,
    MODEL,
    PREDICTED,
    SERIES,
    TARGET_DATE,
)

SCORES = ("rmse", "mae", "mape", "r2")
SCORE_DECIMALS = 3


def align_predictions(forecasts: DataFrame, days: DataFrame) -> DataFrame:
    """Inner join logged forecasts to actual demand on series and target date."""
    actuals = days.select(
        SERIES, F.col(DATE).alias(TARGET_DATE), F.col(DEMAND).alias(ACTUAL)
    )
    return forecasts.withColumnRenamed(FORECAST, PREDICTED).join(
        actuals, [SERIES, TARGET_DATE]
    )


def error_aggregates() -> list[Column]:
    """Return aggregates for ``n_pairs``, ``bias_mw``, RMSE, MAE, MAPE and R2.

    Rows with a null actual or prediction are ignored. MAPE is null if any actual is 0, and R2 is
    null if all actuals are equal.
    """
    actual = F.when(F.col(PREDICTED).isNotNull(), F.col(ACTUAL))
    error = F.col(ACTUAL) - F.col(PREDICTED)
    mse = F.avg(error * error)
    mape = F.when(
        F.count_if(actual == 0) == 0, F.avg(F.abs(F.try_divide(error, actual))) * 100.0
    )
    r2 = F.when(
        F.min(actual) < F.max(actual), 1.0 - F.try_divide(mse, F.var_pop(actual))
    )
    return [
        F.count(error).alias("n_pairs"),
        F.avg(error).alias("bias_mw"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        mape.alias("mape"),
        r2.alias("r2"),
    ]


def forecast_metrics(
    predictions: DataFrame, keys: Sequence[str] = (SERIES, MODEL)
) -> DataFrame:
    """Compute scores for each group with at least one ``actual_mw`` and ``predicted_mw`` pair."""
    scores = predictions.groupBy(*keys).agg(*error_aggregates())
    return scores.filter("n_pairs > 0").select(*keys, "n_pairs", *SCORES)


def score_models(forecasts: DataFrame, models: Sequence[str]) -> DataFrame:
    """Score models per series from a wide table with one forecast column named after each model."""
    return forecast_metrics(
        forecasts.unpivot([SERIES, ACTUAL], list(models), MODEL, PREDICTED)
    )


def rank_models(forecasts: DataFrame, models: Sequence[str]) -> DataFrame:
    """Score models on the days they all cover, and rank them per series by MAPE, then name."""
    scores = score_models(drop_incomplete_rows(forecasts, models), models)
    rank_window = Window.partitionBy(SERIES).orderBy(
        F.round("mape", SCORE_DECIMALS), MODEL
    )
    return scores.withColumn("model_rank", F.row_number().over(rank_window))


def update_leaderboard(leaderboard: DataFrame, scores: DataFrame) -> DataFrame:
    """Upsert scores into a leaderboard keyed by series and model, fully replacing matched rows."""
    join_keys = [SERIES, MODEL]
    old_scores = leaderboard.select(*join_keys, F.struct(*SCORES).alias("old"))
    new_scores = scores.withColumns(round_columns(SCORES, SCORE_DECIMALS)).select(
        *join_keys, F.struct(*SCORES).alias("new")
    )
    change_type = (
        F.when(F.col("new").isNull(), "kept")
        .when(F.col("old").isNull(), "added")
        .otherwise("replaced")
    )
    merged = old_scores.join(new_scores, join_keys, "full").select(
        *join_keys,
        change_type.alias("change_type"),
        F.coalesce("new", "old").alias("scores")
    )
    return merged.select(*join_keys, "change_type", "scores.*")


def replace_model_scores(
    leaderboard: DataFrame, scores: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Upsert ``scores`` and drop any rows for ``models`` that did not receive a new score."""
    is_stale = F.col(MODEL).isin(*models) & (F.col("change_type") == "kept")
    return update_leaderboard(leaderboard, scores).filter(~is_stale)


def best_model(leaderboard: DataFrame, tie_break: str = MODEL) -> DataFrame:
    """Return each series' model with the lowest non-null MAPE, then the lowest ``tie_break``."""
    return (
        leaderboard.filter("mape IS NOT NULL")
        .groupBy(SERIES)
        .agg(
            F.min_by(MODEL, F.struct("mape", tie_break)).alias("best_model"),
            F.min("mape").alias("best_mape"),
        )
    )
