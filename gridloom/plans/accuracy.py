"""Accuracy metrics for logged forecasts, and model leaderboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.numeric import percent
from gridloom.operators import metrics
from gridloom.operators.quality import approx_quantiles
from gridloom.operators.revisions import keep_latest, latest_forecasts
from gridloom.operators.selection import filter_to_date_range
from gridloom.plans.inputs import read_archived_leaderboards
from gridloom.schema import ACTUAL, DATE, DEMAND, MODEL, PREDICTED, SERIES, TARGET_DATE
from gridloom.scratch import cached
from gridloom.sources import catalog
from gridloom.sources.deliveries import (
    leaderboard_lines,
    get_misnamed_files,
    read_leaderboard_files,
    restore_leaderboards,
)
from gridloom.sources.outputs import OutputFolder
from gridloom.sources.tables import (
    DataDir,
    read_daily_table,
    read_forecast_runs,
    read_table,
)
from gridloom.sources.workspace import open_workspace


def _with_actuals(
    spark: SparkSession, data_dir: DataDir, forecasts_df: DataFrame
) -> DataFrame:
    target_dates_df = read_table(spark, data_dir, "forecast_log", [TARGET_DATE])
    actuals_df = filter_to_date_range(
        read_daily_table(spark, data_dir, [DEMAND]), DATE, target_dates_df, TARGET_DATE
    )
    return metrics.align_predictions(forecasts_df, actuals_df)


def forecast_metrics(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Score every series and model in the forecast log, using the latest forecast for each day.

    This shows which external provider is most accurate for each grid. Days without an actual are
    excluded, outliers are kept, and model names are matched exactly.
    """
    forecasts_df = latest_forecasts(read_table(spark, data_dir, "forecast_log"))
    return metrics.forecast_metrics(_with_actuals(spark, data_dir, forecasts_df))


def approx_error_quantiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute percentage error quantiles per model and lead time over all runs, to size reserves.

    Superseded runs are included, since reserves are based on what was known at the time. A positive
    error means that demand exceeded the forecast.
    """
    aligned_df = _with_actuals(spark, data_dir, read_forecast_runs(spark, data_dir))
    errors_df = aligned_df.select(
        MODEL,
        F.datediff(TARGET_DATE, F.col("issued_at").cast("date")).alias("lead_days"),
        percent(F.col(ACTUAL) - F.col(PREDICTED), ACTUAL).alias("error_pct"),
    ).filter("error_pct IS NOT NULL")
    quantile_aggs = approx_quantiles(
        "error_pct", {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    )
    return errors_df.groupBy(MODEL, "lead_days").agg(
        F.count("*").alias("n_pairs"), *quantile_aggs
    )


def ingest_leaderboards(files_df: DataFrame, output_folder: OutputFolder) -> DataFrame:
    """Publish the lines of the given leaderboard files, and quarantine misnamed files."""
    with cached(files_df):
        output_folder.publish(
            catalog.MISNAMED_LEADERBOARDS, get_misnamed_files(files_df)
        )
        return output_folder.publish(
            catalog.LEADERBOARD_LINES, leaderboard_lines(files_df)
        )


def read_leaderboards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the lines of each series' leaderboard file, using the fallback directory if needed.

    Non-numeric scores become null; model names are kept exactly as written.
    """
    output_folder = OutputFolder(spark, out_dir)
    parent_dir = restore_leaderboards(
        read_table(spark, data_dir, "leaderboard_files"), output_folder
    )
    return ingest_leaderboards(read_leaderboard_files(spark, parent_dir), output_folder)


def best_model(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the lowest-MAPE model on each archived leaderboard. Ties go to the earliest line."""
    return metrics.best_model(
        read_archived_leaderboards(spark, data_dir), tie_break="line_no"
    )


def update_leaderboard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the forecast log's scores into the archived leaderboards and publish the result.

    The output has one row per series and model, marked added, replaced or kept. Archived lines are
    deduplicated to the last one per model, so reruns do not accumulate rows.
    """
    lines_df = read_archived_leaderboards(spark, data_dir).filter(
        F.col(MODEL).isNotNull()
    )
    leaderboard_df = keep_latest(lines_df, [SERIES, MODEL], ["line_no"])
    workspace = open_workspace(spark, data_dir, out_dir)
    updated_df = metrics.update_leaderboard(
        leaderboard_df, forecast_metrics(spark, workspace.inputs)
    )
    return workspace.publish(catalog.UPDATED_LEADERBOARD, updated_df)
