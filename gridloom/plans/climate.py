"""Climate normals, anomalies and simulated future weather."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.operators import climate
from gridloom.operators.selection import last_dates
from gridloom.schema import (
    AREA,
    FORECAST_DATE,
    PRECIPITATION,
    SERIES,
    SERIES_DAY,
    TEMPERATURE,
    WEATHER,
)
from gridloom.sources.tables import DataDir, read_daily_by_series, read_table


def climatology(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each series' climate normals: the mean and spread per day of year.

    The normals are the baseline for anomalies and for sampling future weather. No smoothing is
    applied, and a day of year with a single observation has no spread.
    """
    return climate.climatology(read_daily_by_series(spark, data_dir, WEATHER))


def future_weather(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Extend each series with three years of weather sampled deterministically from its normals.

    This substitutes for a climate forecast in the long-range demand forecast. Values are clipped to
    plausible ranges, and are null for any day of year missing from the series' history.
    """
    dates_df = read_table(spark, data_dir, "grid_daily", SERIES_DAY)
    future_dates_df = climate.future_days(last_dates(dates_df))
    sampled_df = climate.future_covariates(
        future_dates_df, climatology(spark, data_dir)
    )
    return sampled_df.select(SERIES, FORECAST_DATE, climate.DAY_OF_YEAR, *WEATHER)


def area_climate_anomalies(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute temperature and precipitation anomalies and heat metrics per area and month.

    These help distinguish weather-driven changes in demand from lasting ones. The heat metrics count
    the days and degrees above 33 degrees Celsius, where cooling load begins.
    """
    daily_df = read_daily_by_series(spark, data_dir, [AREA, TEMPERATURE, PRECIPITATION])
    return climate.area_climate_anomalies(daily_df)
