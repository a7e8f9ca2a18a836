"""Daily CO2 emissions for the actual generation mix and for coal-to-solar-and-wind scenarios."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridloom.functions.numeric import sum_columns
from gridloom.schema import GENERATION, SHARES
from gridloom.settings import EMISSION_FACTORS

# MWh times g/kWh gives kilograms.
KG_PER_TONNE = 1000.0


def _share(source: str) -> Column:
    return F.col(f"{source}_share")


def _weighted_emission_factor(factors: Mapping[str, float]) -> Column:
    return sum_columns(_share(source) * factor for source, factor in factors.items())


def normalize_shares(share_cols: Sequence[str] = SHARES) -> dict[str, Column]:
    """Divide each share by the sum of the row's non-null shares; null if that sum is 0."""
    total = sum_columns(F.zeroifnull(share) for share in share_cols)
    return {share: F.try_divide(share, total) for share in share_cols}


def daily_emissions(factors: Mapping[str, float] = EMISSION_FACTORS) -> Column:
    """Return tonnes of CO2 without normalizing shares; null if generation or any share is null."""
    return F.col(GENERATION) * _weighted_emission_factor(factors) / KG_PER_TONNE


def emissions_intensity(
    tonnes: Column, generation_mwh: Column | str = GENERATION
) -> Column:
    """Return grams of CO2 per kWh, or null if generation is zero."""
    return F.try_divide(tonnes * KG_PER_TONNE, generation_mwh)


def scenario_terms(
    factors: Mapping[str, float] = EMISSION_FACTORS,
) -> dict[str, Column]:
    """Precompute the terms that do not depend on the shift, for reuse across scenarios.

    ``kept_share`` and ``kept_grams`` cover all non-coal sources. ``added_factor`` is the
    share-weighted average emission factor of solar and wind, or null if the day has neither.
    """
    non_coal_factors = {
        source: factor for source, factor in factors.items() if source != "coal"
    }
    solar_wind_factors = {source: factors[source] for source in ("solar", "wind")}
    return {
        "kept_share": sum_columns(map(_share, non_coal_factors)),
        "kept_grams": _weighted_emission_factor(non_coal_factors),
        "added_factor": F.try_divide(
            _weighted_emission_factor(solar_wind_factors),
            sum_columns(map(_share, solar_wind_factors)),
        ),
    }


def scenario_emissions(
    shift: Column | float, factors: Mapping[str, float] = EMISSION_FACTORS
) -> Column:
    """Return tonnes of CO2 after moving the generation share ``shift`` from coal to solar and wind.

    The coal share is floored at 0, so the shares are renormalized to sum to 1 afterwards. Requires
    the columns produced by ``scenario_terms``.
    """
    coal_share = _share("coal") - F.least(_share("coal"), F.lit(shift))
    grams = (
        F.col("kept_grams")
        + F.col("added_factor") * shift
        + coal_share * factors["coal"]
    )
    total_share = F.col("kept_share") + shift + coal_share
    return F.col(GENERATION) * F.try_divide(grams, total_share) / KG_PER_TONNE
