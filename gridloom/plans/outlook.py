"""Demand and supply outlook reports built from the logged forecast runs."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from gridloom.operators import forecast_runs
from gridloom.schema import DEMAND, IRRADIANCE, WIND_SPEED
from gridloom.sources.tables import (
    DataDir,
    read_daily_table,
    read_forecast_runs,
    read_daily_by_series,
    read_table,
)

OUTLOOK_START = datetime.date(2024, 1, 1)


def forecast_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize every forecast run per calendar year and overall.

    Reports the date range, day count and minimum, maximum and mean demand, which helps compare runs
    and detect those submitted in the wrong unit.
    """
    return forecast_runs.forecast_summary(read_forecast_runs(spark, data_dir))


def demand_growth(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each run's growth in mean demand from its first to its last year.

    Yearly means are in whole MW, and partial years are treated as full years.
    """
    return forecast_runs.demand_growth(read_forecast_runs(spark, data_dir))


def weekly_demand_outlook(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each series' weekly demand: actuals since 2024, followed by its latest forecasts.

    This feeds the history and forecast chart. Forecasts from any model start after the series' last
    observed day. Weeks without values are kept so that the chart shows a gap.
    """
    daily_df = read_daily_table(spark, data_dir, [DEMAND])
    forecast_log_df = read_table(spark, data_dir, "forecast_log")
    return forecast_runs.weekly_demand_outlook(daily_df, forecast_log_df, OUTLOOK_START)


def future_supply_gap(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare each run with normal-weather renewable output and firm capacity, per year.

    ``short_days`` counts the days on which the gap exceeds all coal, gas, hydro and nuclear
    capacity combined, which indicates that new capacity is needed.
    """
    daily_df = read_daily_by_series(spark, data_dir, [IRRADIANCE, WIND_SPEED])
    return forecast_runs.future_supply_gap(
        read_forecast_runs(spark, data_dir), daily_df
    )
