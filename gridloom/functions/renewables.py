"""Solar and wind output as a function of daily weather."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridloom.functions.numeric import clip
from gridloom.settings import DEFAULT_SITE

# Solar plant: rated daily irradiance (kWh/m2), the cap on the ratio of actual to rated
# irradiance, and the fraction of output remaining after system losses.
RATED_IRRADIANCE = 5.5
MAX_IRRADIANCE_RATIO = 1.3
PERFORMANCE_RATIO = 0.8

# Wind turbine: wind measurement height (m) and power curve thresholds (m/s).
MEASURING_HEIGHT = 10.0
CUT_IN_SPEED = 3.0
RATED_SPEED = 12.0
CUT_OUT_SPEED = 25.0


def solar_potential(
    irradiance: Column, installed_mw: Column | float = DEFAULT_SITE.solar_installed_mw
) -> Column:
    """Return solar output in MW, or null if irradiance is null.

    Pass ``installed_mw=1`` to get the capacity factor.
    """
    irradiance_ratio = clip(irradiance / RATED_IRRADIANCE, 0.0, MAX_IRRADIANCE_RATIO)
    return irradiance_ratio * (installed_mw * PERFORMANCE_RATIO)


def hub_wind_speed(
    speed: Column,
    hub_height_m: Column | float = DEFAULT_SITE.hub_height_m,
    shear_alpha: Column | float = DEFAULT_SITE.shear_alpha,
) -> Column:
    """Extrapolate measured wind speed to hub height using the wind-shear power law."""
    return speed * (hub_height_m / MEASURING_HEIGHT) ** shear_alpha


def wind_potential(
    hub_speed: Column, installed_mw: Column | float = DEFAULT_SITE.wind_installed_mw
) -> Column:
    """Return wind output in MW, following a cubic power curve up to the rated speed.

    Output is 0 if the wind speed is below cut-in, above cut-out or null.
    """
    ramp = (F.least(hub_speed, F.lit(RATED_SPEED)) - CUT_IN_SPEED) / (
        RATED_SPEED - CUT_IN_SPEED
    )
    is_operating = hub_speed.between(CUT_IN_SPEED, CUT_OUT_SPEED)
    return F.when(is_operating, ramp * ramp * ramp).otherwise(0.0) * installed_mw
