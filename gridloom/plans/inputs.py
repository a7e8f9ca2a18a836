"""Input readers shared by several jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridloom.operators.emissions import EMISSION_INPUTS, carbon_emissions
from gridloom.operators.features import MODEL_COLUMNS
from gridloom.operators.partitioning import repartition_by_key
from gridloom.operators.renewables import POTENTIAL_INPUTS, renewable_potential
from gridloom.operators.splits import chronological_split
from gridloom.schema import AREA, SERIES_DAY, SPLIT
from gridloom.settings import (
    DEFAULT_SETTINGS,
    DISPATCH_DAYS,
    DEFAULT_SITE,
    Settings,
    Site,
)
from gridloom.sources import catalog
from gridloom.sources.deliveries import (
    leaderboard_lines,
    read_daily_files,
    restore_daily_files,
)
from gridloom.sources.outputs import OutputFolder
from gridloom.sources.tables import (
    DataDir,
    read_daily_table,
    read_daily_by_series,
    read_recent_days,
    read_table,
)
from gridloom.sources.workspace import Workspace


def read_delivered_files(
    spark: SparkSession, data_dir: DataDir, out: OutputFolder
) -> DataFrame:
    """Restore the archived daily files to a directory and read them from there."""
    restored_dir = restore_daily_files(
        read_table(spark, data_dir, "dataset_files"), out
    )
    return read_daily_files(spark, restored_dir)


def read_archived_leaderboards(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the lines of each series' delivered leaderboard directly from the archived CSV text."""
    return leaderboard_lines(read_table(spark, data_dir, "leaderboard_files"))


def read_daily_potentials(
    spark: SparkSession, data_dir: DataDir, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return daily demand, renewable potentials and demand gap for each series."""
    return renewable_potential(
        read_daily_by_series(spark, data_dir, POTENTIAL_INPUTS), site
    )


def read_area_potentials(
    spark: SparkSession, data_dir: DataDir, *also: str
) -> DataFrame:
    """Return daily potentials for area-level jobs, with the area and the columns in ``also``."""
    daily_df = read_daily_table(spark, data_dir, [*POTENTIAL_INPUTS, AREA, *also])
    return renewable_potential(daily_df, keep=[AREA, *also])


def read_recent_potentials(
    spark: SparkSession,
    data_dir: DataDir,
    n_days: int = DISPATCH_DAYS,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Return daily potentials for each series' last date and the ``n_days`` before it."""
    return renewable_potential(
        read_recent_days(spark, data_dir, POTENTIAL_INPUTS, n_days), site
    )


def read_daily_emissions(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return emissions, emission intensity and scenario emissions for each daily row."""
    daily_df = read_daily_by_series(spark, data_dir, EMISSION_INPUTS)
    return carbon_emissions(daily_df, factors=settings.emission_factors)


def read_split_days(
    spark: SparkSession,
    data_dir: DataDir,
    columns: Sequence[str] = MODEL_COLUMNS,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Read model inputs from the daily table and label each row with its split."""
    return chronological_split(
        read_daily_by_series(spark, data_dir, columns), settings.training
    )


def read_labelled_days(work: Workspace) -> DataFrame:
    """Read all columns of the workspace's daily table and label each row with its split."""
    return chronological_split(
        read_daily_by_series(work.spark, work.inputs), work.settings.training
    )


def written_splits(
    work: Workspace, columns: Sequence[str] = MODEL_COLUMNS
) -> DataFrame:
    """Read model inputs from the workspace's three CSV splits, writing them if missing or stale."""
    if not work.is_current(catalog.SPLIT_DAYS):
        work.publish(catalog.SPLIT_DAYS, read_labelled_days(work))
    return repartition_by_key(
        work.read(catalog.SPLIT_DAYS).select(*SERIES_DAY, SPLIT, *columns)
    )


def model_days(work: Workspace) -> DataFrame:
    """Read the same rows as ``written_splits`` from the daily table, which is faster than CSV."""
    daily_df = read_daily_by_series(
        work.spark, work.inputs, MODEL_COLUMNS, on_all_cores=True
    )
    return chronological_split(daily_df, work.settings.training)
