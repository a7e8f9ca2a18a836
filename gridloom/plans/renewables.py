"""Jobs that estimate solar and wind potential and the remaining demand gap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.operators import quality, renewables, targets
from gridloom.plans.inputs import (
    read_area_potentials,
    read_daily_potentials,
    read_recent_potentials,
)
from gridloom.schema import (
    AREA,
    DATE,
    DEMAND,
    DEMAND_GAP,
    RENEWABLE_POTENTIAL,
    SERIES,
    TEMPERATURE,
    YEAR,
)
from gridloom.settings import DEFAULT_SETTINGS, Settings
from gridloom.sources import catalog
from gridloom.sources.tables import DataDir, read_daily_by_series, read_table
from gridloom.sources.workspace import Workspace, open_workspace, publishes


@publishes(catalog.POTENTIALS)
def make_potentials(work: Workspace) -> DataFrame:
    """Compute and publish daily potentials using the workspace's inputs and site settings."""
    potentials_df = read_daily_potentials(work.spark, work.inputs, work.settings.site)
    return work.publish(catalog.POTENTIALS, potentials_df)


def renewable_potential(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish daily solar and wind output and the demand gap.

    The default site has 6,000 MW of solar and 10,000 MW of wind. This table is the input to
    dispatch and the dashboards. A negative gap is a surplus.
    """
    return make_potentials(open_workspace(spark, data_dir, out_dir, settings))


def renewable_summary(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute summary statistics of each series' potentials and demand gap over its full history.

    Returns four rows per series. The spread and the minimum show how reliable solar and wind are.
    """
    stats_df = quality.describe_columns(
        read_daily_potentials(spark, data_dir, settings.site),
        [*renewables.POTENTIALS, DEMAND_GAP],
    )
    return stats_df.select(SERIES, quality.COLUMN_NAME, "n_values", *quality.STATISTICS)


def renewable_coverage(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each series' mean daily demand coverage and its number of fully covered days."""
    return renewables.renewable_coverage(
        read_daily_potentials(spark, data_dir, settings.site)
    )


def recent_renewable_potential(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return daily renewable potential and demand for each series' last two years."""
    return read_recent_potentials(spark, data_dir, 730)


def weekly_renewable_gap(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare weekly demand and renewable potential over each series' last year.

    This feeds the demand and supply chart. Values are Monday-to-Sunday means; empty weeks are kept
    and surplus weeks are flagged.
    """
    return renewables.weekly_renewable_gap(read_recent_potentials(spark, data_dir, 365))


def weekly_renewable_coverage(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the last year's coverage from weekly means, which smooth out calm and windy days."""
    weekly_df = weekly_renewable_gap(spark, data_dir).withColumnsRenamed(
        {"mean_demand_mw": DEMAND, "mean_renewable_mw": RENEWABLE_POTENTIAL}
    )
    return renewables.renewable_coverage(weekly_df).withColumnRenamed(
        "surplus_days", "surplus_weeks"
    )


def site_capacity_factors(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate yearly solar and wind yield from each series' registered capacity and hub height.

    ``wind_factor_10m`` is the yield without the wind-shear correction, and shows how much
    near-ground measurements underestimate it. Missing settings fall back to the default site.
    """
    daily_df = read_daily_by_series(spark, data_dir, renewables.POTENTIAL_INPUTS)
    return renewables.site_capacity_factors(
        daily_df, read_table(spark, data_dir, "series_registry")
    )


def area_daily_balance(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate demand, renewable potential and shareable surplus per area and day.

    ``shareable_mw`` is the smaller of the total gap and the total surplus across the area's series,
    which is the most that interconnectors between them could save.
    """
    return renewables.area_daily_balance(read_area_potentials(spark, data_dir))


def capacity_for_coverage_target(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find the solar and wind scale factor that each area needs to serve 80% of its peak demand.

    Surplus is curtailed, so added capacity has diminishing returns. The factor is below 1 if the
    target is already met, and null if the target is unreachable.
    """
    return targets.capacity_for_coverage_target(read_area_potentials(spark, data_dir))


def approx_area_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute approximate quantiles of demand, temperature and the demand gap per area and year.

    Grids are sized for extreme days rather than the mean. Each quantile is an observed value with a
    relative rank error of at most 0.001.
    """
    daily_df = read_area_potentials(spark, data_dir, TEMPERATURE).withColumn(
        YEAR, F.year(DATE)
    )
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
    agg_exprs = [
        F.count("value").alias("n_values"),
        *quality.approx_quantiles("value", quantiles),
    ]
    columns = [DEMAND, TEMPERATURE, DEMAND_GAP]
    return quality.aggregate_columns(daily_df, [AREA, YEAR], columns, agg_exprs).filter(
        "n_values > 0"
    )
