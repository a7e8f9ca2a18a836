"""KPIs for the expert and public dashboards.

With ``out_dir``, these jobs serve the reports already in that directory, whatever settings produced
them, and a missing report yields null KPIs. A report built from a different version of the daily
data is first recomputed with its original settings. Without ``out_dir``, the jobs publish the
reports to a new directory.
"""

from pyspark.sql import DataFrame, SparkSession

from gridloom.operators import kpis
from gridloom.operators.emissions import EMISSION_INPUTS, carbon_emissions
from gridloom.operators.metrics import best_model
from gridloom.operators.renewables import POTENTIAL_INPUTS, renewable_potential
from gridloom.operators.selection import last_dates
from gridloom.plans.carbon import make_emissions
from gridloom.plans.inputs import read_archived_leaderboards
from gridloom.plans.renewables import make_potentials
from gridloom.schema import SERIES_DAY
from gridloom.sources import catalog
from gridloom.sources.outputs import Table
from gridloom.sources.tables import DataDir, read_daily_by_series, read_table
from gridloom.sources.workspace import Step, Workspace, open_workspace


def _daily_reports(spark: SparkSession, data_dir: DataDir) -> dict[Table, DataFrame]:
    # The two reports share no measure columns, so each scans and shuffles only its own. That is
    # cheaper than caching the history for both.
    daily_df = read_daily_by_series(
        spark, data_dir, [*POTENTIAL_INPUTS, *EMISSION_INPUTS]
    )
    return {
        catalog.POTENTIALS: renewable_potential(daily_df),
        catalog.DAILY_EMISSIONS: carbon_emissions(daily_df),
    }


def _latest_dates(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return last_dates(
        read_table(spark, data_dir, "grid_daily", SERIES_DAY), kpis.LATEST_DATE
    )


def _read_or_recompute_report(workspace: Workspace, step: Step) -> DataFrame:
    report = step.tables[0]
    input_version = (
        workspace.origin(workspace.location(report)).get(catalog.DAYS)
        if workspace.has(report)
        else None
    )
    return (
        workspace.read(report)
        if input_version in (None, workspace.edition.version)
        else step(workspace.as_made(report))
    )


def latest_kpis(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the latest day's unformatted KPIs from the daily table, bypassing stored reports."""
    potentials_df, emissions_df = _daily_reports(spark, data_dir).values()
    return kpis.latest_kpis(_latest_dates(spark, data_dir), potentials_df, emissions_df)


def expert_dashboard_kpis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the best model, the latest day's KPIs and mean renewable coverage per series.

    The best model comes from the ingested leaderboards; see ``best_trained_model`` for models
    trained by this project. A KPI missing on the latest day is not filled from earlier days.
    """
    workspace = open_workspace(spark, data_dir, out_dir)
    if not out_dir:
        lines_df = read_archived_leaderboards(spark, data_dir)
        workspace.publish_all(
            {**_daily_reports(spark, data_dir), catalog.LEADERBOARD_LINES: lines_df}
        )
    best_model_df = best_model(
        workspace.read(catalog.LEADERBOARD_LINES), tie_break="line_no"
    )
    potentials_df = _read_or_recompute_report(workspace, make_potentials)
    emissions_df = _read_or_recompute_report(workspace, make_emissions)
    return kpis.expert_kpis(
        _latest_dates(spark, workspace.inputs),
        potentials_df,
        emissions_df,
        best_model_df,
    )


def public_dashboard_kpis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return four formatted KPI cards and the last year's coverage and surplus days per series.

    Cards are display-ready strings, such as ``10,964 MW`` and ``57%``, and are null where the value
    is missing.
    """
    workspace = open_workspace(spark, data_dir, out_dir)
    if not out_dir:
        workspace.publish_all(_daily_reports(spark, data_dir))
    potentials_df = _read_or_recompute_report(workspace, make_potentials)
    emissions_df = _read_or_recompute_report(workspace, make_emissions)
    return kpis.public_kpis(
        _latest_dates(spark, workspace.inputs), potentials_df, emissions_df
    )
