"""Dashboard KPIs built from the potential, emissions and leaderboard reports.

``latest_dates`` has one row per series with its ``latest_date``. Reports are left-joined to it, so
a report with no matching row yields null KPIs instead of falling back to an earlier date.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.numeric import percent
from gridloom.functions.text import format_quantity
from gridloom.operators.renewables import renewable_coverage
from gridloom.operators.selection import trailing_days
from gridloom.schema import DATE, DEMAND, INTENSITY, RENEWABLE_POTENTIAL, SERIES

LATEST_DATE = "latest_date"


def _select_latest_day(report: DataFrame, **columns_by_alias: str) -> DataFrame:
    """Select the given columns on each series' latest date, without shuffling the other rows."""
    latest_values = (
        F.max_by(column, DATE).alias(name) for name, column in columns_by_alias.items()
    )
    return report.groupBy(SERIES).agg(F.max(DATE).alias(LATEST_DATE), *latest_values)


def latest_kpis(
    latest_dates: DataFrame, potentials: DataFrame, emissions: DataFrame
) -> DataFrame:
    """Return each series' latest demand, renewable potential, carbon intensity and coverage."""
    join_keys = [SERIES, LATEST_DATE]
    latest_potentials = _select_latest_day(
        potentials, latest_demand_mw=DEMAND, latest_renewable_mw=RENEWABLE_POTENTIAL
    )
    latest_intensity = _select_latest_day(
        emissions, latest_intensity_g_per_kwh=INTENSITY
    )
    coverage = percent("latest_renewable_mw", "latest_demand_mw")
    kpis = latest_dates.join(latest_potentials, join_keys, "left").join(
        latest_intensity, join_keys, "left"
    )
    return kpis.withColumn("latest_coverage_pct", coverage)


def expert_kpis(
    latest_dates: DataFrame,
    potentials: DataFrame,
    emissions: DataFrame,
    best_models: DataFrame,
) -> DataFrame:
    """Return the latest KPIs with the best model and the mean coverage over the full history."""
    kpis = latest_kpis(latest_dates, potentials, emissions).drop("latest_coverage_pct")
    return (
        kpis.join(best_models, SERIES, "left")
        .join(renewable_coverage(potentials), SERIES, "left")
        .select(
            SERIES, "best_model", "best_mape", *kpis.columns[1:], "mean_coverage_pct"
        )
    )


def public_kpis(
    latest_dates: DataFrame, potentials: DataFrame, emissions: DataFrame
) -> DataFrame:
    """Format the latest KPIs as text and add the trailing year's coverage and surplus days."""
    trailing_coverage = renewable_coverage(trailing_days(potentials, 365))
    demand = F.col("latest_demand_mw")
    renewable = F.col("latest_renewable_mw")
    intensity = F.col("latest_intensity_g_per_kwh")
    kpis = latest_kpis(latest_dates, potentials, emissions).join(
        trailing_coverage, SERIES, "left"
    )
    return kpis.select(
        SERIES,
        LATEST_DATE,
        format_quantity(demand, " MW", commas=True).alias("demand_text"),
        format_quantity(renewable, " MW", commas=True).alias("renewable_text"),
        format_quantity(F.col("latest_coverage_pct"), "%").alias("coverage_text"),
        format_quantity(intensity, " g CO₂/kWh").alias("intensity_text"),
        F.col("mean_coverage_pct").alias("year_coverage_pct"),
        "surplus_days",
    )
