"""Feature engineering. ``days`` must include ``split_name``, added by ``chronological_split``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions import windows
from gridloom.functions.dates import calendar_features, fourier_features
from gridloom.functions.numeric import excess
from gridloom.operators.selection import drop_incomplete_rows
from gridloom.operators.splits import last_date_where, split_by_cutoffs
from gridloom.schema import (
    DATE,
    DEMAND,
    HUMIDITY,
    IRRADIANCE,
    PRECIPITATION,
    SERIES_DAY,
    SPLIT,
    TARGET,
    TARGET_DATE,
    TEMPERATURE,
    WIND_SPEED,
    MissingColumnsError,
)
from gridloom.settings import DEMAND_LAGS, HEAT_THRESHOLD_C, HORIZON, LOOKBACK

# Maps model feature names to weather columns.
WEATHER_INPUTS = {
    "temperature": TEMPERATURE,
    "humidity": HUMIDITY,
    "wind_speed": WIND_SPEED,
    "solar_irr": IRRADIANCE,
    "precip": PRECIPITATION,
}
SEQUENCE_INPUTS = {"peak_demand": DEMAND, **WEATHER_INPUTS}
MODEL_COLUMNS = tuple(SEQUENCE_INPUTS.values())
REGRESSION_COLUMNS = (DEMAND, TEMPERATURE, HUMIDITY)
Z_SCORES = tuple(f"{name}_z" for name in SEQUENCE_INPUTS)
SCALING = tuple(
    f"{name}_{stat}" for name in SEQUENCE_INPUTS for stat in ("mean", "std")
)

# Ordered features for each model. Boosted trees omit the trend because they cannot extrapolate.
_FOURIER_TERMS = ("sin365", "cos365", "sin182", "cos182", "sin7", "cos7")
RECENT_DEMAND_FEATURES = (
    *(f"lag{lag}" for lag in DEMAND_LAGS),
    "roll7_mean",
    "roll7_std",
    "roll30_mean",
)
HISTORY_FEATURES = (*RECENT_DEMAND_FEATURES, "trend", "temp_lag1", "temp_anomaly")
BOOSTED_FEATURES = (
    *RECENT_DEMAND_FEATURES,
    *("dayofweek", "month", "dayofyear", "is_weekend", "sin365", "cos365"),
    *WEATHER_INPUTS,
    *("temp_lag1", "temp_anomaly"),
)
SEASONAL_FEATURES = (*_FOURIER_TERMS, "trend", "lag1")
RESIDUAL_FEATURES = (
    *RECENT_DEMAND_FEATURES,
    *("dayofweek", "is_weekend"),
    *WEATHER_INPUTS,
    *("temp_anomaly", "heat_spike"),
)
HYBRID_FEATURES = (*_FOURIER_TERMS, "trend", *RESIDUAL_FEATURES)
LAG_REGRESSION_FEATURES = ("lag1", "lag7", "roll7_mean", "temperature", "humidity")
FOURIER_REGRESSION_FEATURES = (
    *_FOURIER_TERMS,
    "trend",
    "temperature",
    "humidity",
    "lag1",
)


def same_day_features(date_column: str = DATE) -> dict[str, Column]:
    """Return features that need only a row's date and weather, so also work for future dates."""
    return {
        **calendar_features(date_column),
        **fourier_features(date_column),
        **{name: F.col(column) for name, column in WEATHER_INPUTS.items()},
        "heat_spike": excess(F.col(TEMPERATURE), HEAT_THRESHOLD_C),
    }


def _history_features() -> dict[str, Column]:
    return {
        **windows.lag_features(),
        **windows.rolling_features(),
        "trend": windows.trend_index(),
        "temp_lag1": F.lag(TEMPERATURE).over(windows.date_ordered_window()),
        "temp_anomaly": windows.seasonal_anomaly(TEMPERATURE),
    }


def with_history_features(
    days: DataFrame, feature_names: Sequence[str] = HISTORY_FEATURES
) -> DataFrame:
    """Add the requested window-based features that are not already present.

    These are the most expensive features and are independent of horizon and split, so several
    models can share them.
    """
    missing = set(feature_names) - set(days.columns)
    new_columns = {
        name: column for name, column in _history_features().items() if name in missing
    }
    if "temp_anomaly" in new_columns:
        # This window sorts by day of year. Compute it first, while rows are still narrow, so that
        # later steps can reuse the date ordering left by the other windows.
        days = days.withColumn("temp_anomaly", new_columns.pop("temp_anomaly"))
        days = days.sortWithinPartitions(*SERIES_DAY)
    return days.withColumns(new_columns)


def with_features(
    days: DataFrame, feature_names: Sequence[str], horizon: int = HORIZON
) -> DataFrame:
    """Add the requested features, ``target`` and ``target_date``, keeping rows with nulls.

    Lags are row-based and cross split boundaries. Columns already added by
    ``with_history_features`` are reused.
    """
    same_day = same_day_features()
    if unknown := [
        name for name in feature_names if name not in (*same_day, *HISTORY_FEATURES)
    ]:
        raise MissingColumnsError(f"unknown features: {', '.join(unknown)}")
    target = windows.lead_target(horizon=horizon)
    new_columns = {
        **target,
        **{name: same_day[name] for name in feature_names if name in same_day},
    }
    column_order = dict.fromkeys([*days.columns, *target, *feature_names])
    return (
        with_history_features(days, feature_names)
        .withColumns(new_columns)
        .select(*(f"`{c}`" for c in column_order))
    )


def build_feature_table(
    days: DataFrame,
    feature_names: Sequence[str],
    horizon: int = HORIZON,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Build the training and evaluation table, dropping rows with a null feature or target."""
    complete_rows = drop_incomplete_rows(
        with_features(days, feature_names, horizon), [*feature_names, TARGET]
    )
    return complete_rows.selectExpr(
        *SERIES_DAY, *extra_columns, SPLIT, *feature_names, TARGET, TARGET_DATE
    )


def leak_free_features(days: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Build demand features by calendar day without leaking later data into the training split.

    Rows are assigned to a split by target date, and the seasonal temperature baseline is fitted
    on training days only.
    """

    def demand_at_offset(offset: int) -> Column:
        return F.max(DEMAND).over(windows.days_between(offset, offset))

    is_train = F.col(SPLIT) == "train"
    target_date = F.date_add(DATE, horizon)
    split = split_by_cutoffs(
        target_date, last_date_where(is_train), last_date_where(F.col(SPLIT) == "val")
    )
    columns = {
        SPLIT: split,
        **{f"lag{n_days}": demand_at_offset(-n_days) for n_days in DEMAND_LAGS},
        **windows.rolling_features(frame=windows.days_between),
        "temp_anomaly": windows.seasonal_anomaly(TEMPERATURE, fit_on=is_train),
        TARGET: demand_at_offset(horizon),
        TARGET_DATE: target_date,
    }
    return days.select(
        *SERIES_DAY, *(column.alias(name) for name, column in columns.items())
    )


def with_train_scaling(days: DataFrame) -> DataFrame:
    """Add each input's mean and population standard deviation over its series' training rows.

    A standard deviation of 0 is replaced with 1.
    """
    series_window = windows.full_series_window()
    is_train = F.col(SPLIT) == "train"
    scaling = {}
    for name, column in SEQUENCE_INPUTS.items():
        train_value = F.when(is_train, F.col(column))
        stddev = F.stddev_pop(train_value).over(series_window)
        scaling[f"{name}_mean"] = F.avg(train_value).over(series_window)
        scaling[f"{name}_std"] = F.when(stddev == 0, 1.0).otherwise(stddev)
    return days.withColumns(scaling)


def with_z_scores(days: DataFrame) -> DataFrame:
    """Add z-score columns. The input must include the ``SCALING`` columns."""
    return days.withColumns(
        {
            f"{name}_z": F.expr(f"({column} - {name}_mean) / {name}_std")
            for name, column in SEQUENCE_INPUTS.items()
        }
    )


def standardize(days: DataFrame) -> DataFrame:
    """Add demand and weather z-scores using statistics from the training split only."""
    return with_z_scores(with_train_scaling(days))


def sequence_windows(
    days: DataFrame, lookback: int = LOOKBACK, horizon: int = HORIZON
) -> DataFrame:
    """Build sliding-window samples for sequence models.

    Each sample holds the z-scores of the preceding ``lookback`` rows and is labelled with the
    demand ``horizon`` rows ahead. A sample belongs to the split of its label. Nulls are preserved.
    """
    date_window = windows.date_ordered_window()
    labels = {
        TARGET_DATE: DATE,
        SPLIT: SPLIT,
        "label_mw": DEMAND,
        "label_z": Z_SCORES[0],
    }
    samples = standardize(days).select(
        *SERIES_DAY,
        windows.trend_index().alias("position"),
        F.collect_list(F.array(*Z_SCORES))
        .over(windows.rows_between(-lookback, -1))
        .alias("window_values"),
        *(
            F.lead(column, horizon).over(date_window).alias(name)
            for name, column in labels.items()
        ),
    )
    complete_samples = samples.filter(
        (F.col("position") >= lookback) & F.col(TARGET_DATE).isNotNull()
    )
    return complete_samples.select(
        *SERIES_DAY, TARGET_DATE, SPLIT, "window_values", "label_mw", "label_z"
    )
