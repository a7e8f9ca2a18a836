"""Feature tables for the forecast models. ``settings.training`` sets the horizon and splits."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.models.rollout import start_state
from gridloom.operators import features
from gridloom.plans.inputs import read_split_days
from gridloom.schema import DEMAND, SERIES_DAY, SPLIT, TEMPERATURE
from gridloom.settings import DEFAULT_SETTINGS, Settings
from gridloom.sources.tables import DataDir, read_daily_by_series


def boosted_features(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the boosted model's 22 lag, rolling, calendar and weather features and its target.

    Returns one row per day on which all of them are non-null. The most recent demand feature is
    from the previous day, and the target is the demand seven rows ahead.
    """
    daily_df = read_split_days(spark, data_dir, settings=settings)
    return features.build_feature_table(
        daily_df, features.BOOSTED_FEATURES, settings.training.horizon
    )


def hybrid_features(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the hybrid model's 25 seasonal, trend, lag and weather features and its target.

    Returns one row per day on which all of them are non-null. The regression uses the Fourier
    terms, the trend and ``lag1``; the trees use everything except the Fourier terms and the trend.
    """
    daily_df = read_split_days(spark, data_dir, settings=settings)
    return features.build_feature_table(
        daily_df, features.HYBRID_FEATURES, settings.training.horizon
    )


def leak_free_features(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build demand features by calendar day, with no data leakage from later periods.

    This is the strict variant of the model features: a missing day yields a null instead of
    shifting the lags, rows are assigned to splits by target date, and normals are computed from
    the train split only.
    """
    daily_df = read_split_days(spark, data_dir, [DEMAND, TEMPERATURE], settings)
    return features.leak_free_features(daily_df, settings.training.horizon)


def standardize_features(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Standardize demand and weather to z-scores using each series' training statistics.

    Neural networks need inputs on a similar scale. Computing the statistics from the train split
    alone avoids leakage from later periods.
    """
    standardized_df = features.standardize(
        read_split_days(spark, data_dir, settings=settings)
    )
    return standardized_df.select(*SERIES_DAY, SPLIT, *features.Z_SCORES)


def sequence_windows(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build 30-row sliding windows of z-scores per series, labelled with demand seven rows ahead.

    The result can train any sequence model, including those outside this package. Each sample is
    assigned to the split of its label, and nulls are preserved.
    """
    daily_df = read_split_days(spark, data_dir, settings=settings)
    return features.sequence_windows(daily_df, horizon=settings.training.horizon)


def forecast_start_state(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the initial rollout state: the last 30 non-null demand values and the trend index.

    ``is_ready`` flags the series that have enough history to be forecast.
    """
    return start_state(read_daily_by_series(spark, data_dir, [DEMAND]))
