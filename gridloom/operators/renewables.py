"""Solar and wind potential, and the share of demand it covers."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.numeric import excess, mean_percent, percent
from gridloom.functions.renewables import (
    hub_wind_speed,
    solar_potential,
    wind_potential,
)
from gridloom.operators.timeline import resample_weekly
from gridloom.schema import (
    AREA,
    DATE,
    DEMAND,
    DEMAND_GAP,
    IRRADIANCE,
    RENEWABLE_POTENTIAL,
    SERIES,
    SERIES_DAY,
    SOLAR_POTENTIAL,
    WIND_POTENTIAL,
    WIND_SPEED,
    YEAR,
)
from gridloom.settings import DEFAULT_SITE, Site

POTENTIAL_INPUTS = (IRRADIANCE, WIND_SPEED, DEMAND)
POTENTIALS = (SOLAR_POTENTIAL, WIND_POTENTIAL, RENEWABLE_POTENTIAL)


def with_potentials(
    daily_df: DataFrame, site: Site = DEFAULT_SITE, demand_col: str = DEMAND
) -> DataFrame:
    """Add solar, wind and combined potential, and the demand gap (negative means surplus)."""
    hub_speed = hub_wind_speed(F.col(WIND_SPEED), site.hub_height_m, site.shear_alpha)
    renewable = F.col(SOLAR_POTENTIAL) + F.col(WIND_POTENTIAL)
    return daily_df.withColumns(
        {
            SOLAR_POTENTIAL: solar_potential(
                F.col(IRRADIANCE), site.solar_installed_mw
            ),
            WIND_POTENTIAL: wind_potential(hub_speed, site.wind_installed_mw),
        }
    ).withColumns(
        {RENEWABLE_POTENTIAL: renewable, DEMAND_GAP: F.col(demand_col) - renewable}
    )


def renewable_potential(
    daily_df: DataFrame, site: Site = DEFAULT_SITE, keep: Sequence[str] = ()
) -> DataFrame:
    """Return potentials, demand and demand gap per series and day, plus the ``keep`` columns."""
    return with_potentials(daily_df, site).select(
        *SERIES_DAY, *POTENTIALS, DEMAND, DEMAND_GAP, *keep
    )


def renewable_coverage(potentials_df: DataFrame) -> DataFrame:
    """Compute the mean daily coverage and the number of fully covered days per series."""
    renewable = F.col(RENEWABLE_POTENTIAL)
    demand = F.col(DEMAND)
    return potentials_df.groupBy(SERIES).agg(
        mean_percent(renewable, demand).alias("mean_coverage_pct"),
        F.count_if(renewable >= demand).alias("surplus_days"),
    )


def weekly_renewable_gap(potentials_df: DataFrame) -> DataFrame:
    """Compare weekly mean demand with weekly mean potential, including weeks without data."""
    aggregates = [
        F.count("*").alias("n_days"),
        F.avg(DEMAND).alias("mean_demand_mw"),
        F.avg(RENEWABLE_POTENTIAL).alias("mean_renewable_mw"),
    ]
    renewable = F.col("mean_renewable_mw")
    demand = F.col("mean_demand_mw")
    weekly_df = resample_weekly(potentials_df, aggregates).withColumns(
        {"coverage_pct": percent(renewable, demand), "is_surplus": renewable >= demand}
    )
    return weekly_df.fillna({"n_days": 0, "is_surplus": False})


def site_capacity_factors(
    daily_df: DataFrame, registry_df: DataFrame, default_site: Site = DEFAULT_SITE
) -> DataFrame:
    """Compute yearly capacity factors per series, with and without the wind-shear correction.

    Settings that are null or missing from the registry fall back to ``default_site``.
    """
    defaults = asdict(default_site)
    joined_df = daily_df.join(
        registry_df.select(SERIES, *defaults), SERIES, "left"
    ).fillna(defaults)
    wind_speed = F.col(WIND_SPEED)
    hub_speed = hub_wind_speed(wind_speed, F.col("hub_height_m"), F.col("shear_alpha"))
    solar_factor = F.avg(solar_potential(F.col(IRRADIANCE), installed_mw=1.0))
    wind_factor = F.avg(wind_potential(hub_speed, installed_mw=1.0))
    return joined_df.groupBy(SERIES, F.year(DATE).alias(YEAR)).agg(
        F.count("*").alias("n_days"),
        solar_factor.alias("solar_factor"),
        wind_factor.alias("wind_factor"),
        F.avg(wind_potential(wind_speed, installed_mw=1.0)).alias("wind_factor_10m"),
        (solar_factor * F.max("solar_installed_mw")).alias("mean_solar_mw"),
        (wind_factor * F.max("wind_installed_mw")).alias("mean_wind_mw"),
    )


def is_measured() -> Column:
    """Check that demand and solar potential are non-null. Missing wind is treated as calm."""
    return F.col(DEMAND).isNotNull() & F.col(SOLAR_POTENTIAL).isNotNull()


def area_daily_balance(potentials_df: DataFrame) -> DataFrame:
    """Compute daily totals per area, and how much deficit its other series' surplus could cover."""
    gap = F.col(DEMAND_GAP)
    deficit = F.sum(excess(gap))
    surplus = F.sum(excess(0.0 - gap))
    return (
        potentials_df.filter(is_measured())
        .groupBy(AREA, DATE)
        .agg(
            F.count("*").alias("n_series"),
            F.sum(DEMAND).alias("demand_mw"),
            F.sum(RENEWABLE_POTENTIAL).alias("renewable_mw"),
            deficit.alias("deficit_mw"),
            surplus.alias("surplus_mw"),
            F.least(deficit, surplus).alias("shareable_mw"),
        )
    )
