"""Jobs that ingest feeds and delivered files into the daily table."""

from pyspark.sql import DataFrame, SparkSession

from gridloom.operators import merging
from gridloom.operators.csv_text import accepted_lines
from gridloom.operators.revisions import undated_feed_messages, undated_messages
from gridloom.plans.inputs import read_delivered_files
from gridloom.schema import AREA, INDICATORS, SERIES, SERIES_DAY
from gridloom.scratch import cached
from gridloom.sources import catalog
from gridloom.sources.deliveries import parse_delivered_lines, rejected_lines
from gridloom.sources.outputs import OutputFolder
from gridloom.sources.tables import DataDir, read_daily_table, read_table
from gridloom.sources.text_files import packing_small_files
from gridloom.sources.workspace import open_base_workspace


def build_merged_dataset(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the weather and load feeds into a gap-free, imputed daily table and publish it.

    Returns one row per series and calendar day between the series' first and last message. Each
    feed is deduplicated to the latest message per day, without merging fields across messages.
    Shares are normalized to sum to 1, and other missing values are imputed as in ``impute_daily``.
    Messages without a date are quarantined.
    """
    weather_df = read_table(spark, data_dir, "weather_feed")
    load_df = read_table(spark, data_dir, "load_feed")
    registry_df = read_table(spark, data_dir, "series_registry", [SERIES, AREA])
    annual_df = read_table(spark, data_dir, "annual_indicators")
    out = OutputFolder(spark, out_dir)
    out.set_aside(catalog.UNDATED_MESSAGES, undated_feed_messages(weather_df, load_df))
    return out.publish(
        catalog.MERGED_DAILY,
        merging.merge_feeds(weather_df, load_df, registry_df, annual_df),
    )


def ingest_files(files_df: DataFrame, out: OutputFolder) -> DataFrame:
    """Parse delivered files, publish the valid lines by file role and quarantine the rest."""
    lines_df = parse_delivered_lines(files_df.drop("received_at"))
    with packing_small_files(out.spark), cached(lines_df):
        # The input is many small files, so rebalance to avoid writing many small output files.
        out.publish(catalog.REJECTED_LINES, rejected_lines(lines_df).hint("rebalance"))
        accepted_df = accepted_lines(lines_df.drop("file_name"))
        return out.publish(catalog.INGESTED_DAILY, accepted_df.hint("rebalance"))


def ingest_daily_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load delivered CSV files into one typed table, regardless of their column order.

    Returns one row per accepted line, traceable by file and line number. Non-numeric values become
    null. Lines with too many fields or no valid date are quarantined with a rejection reason, so a
    malformed line never fails the whole delivery.
    """
    out = OutputFolder(spark, out_dir)
    return ingest_files(read_delivered_files(spark, data_dir, out), out)


def refresh_annual_indicators(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Join each daily row to the latest version of its area's annual CO2 and population figures.

    Annual figures are revised long after the daily rows are stored. If the latest version has no
    match, the figures are null and ``has_annual`` is false; there is no fallback to old values.
    """
    annual_df = read_table(spark, data_dir, "annual_indicators")
    daily_df = merging.join_annual_indicators(
        read_daily_table(spark, data_dir, [AREA]), annual_df, decimals=3
    )
    return daily_df.select(*SERIES_DAY, AREA, "has_annual", *INDICATORS)


def upsert_load_corrections(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the load feed's new days and late corrections into the stored daily table.

    Returns the full table, with each row marked inserted, updated or unchanged relative to the
    base table. The base is always the input or imported table, even in a refreshed workspace.

    The first run in a workspace creates the stored table. The upsert is idempotent, does not depend
    on message order and rewrites only the year partitions affected by the feed. If the base table
    has changed, the stored table is rebuilt and earlier corrections are reapplied. Undated messages
    from all runs remain quarantined.
    """
    out = open_base_workspace(spark, data_dir, out_dir)
    table = catalog.CORRECTED_DAILY
    load_df = read_table(spark, data_dir, "load_feed")
    registry_df = read_table(spark, data_dir, "series_registry", [SERIES, AREA])
    out.set_aside(catalog.UNDATED_CORRECTIONS, undated_messages(load_df))
    if not out.is_current(table):
        daily_df = merging.to_correctable_table(read_daily_table(spark, out.inputs))
        if out.has(table):
            prior_corrections_df = merging.latest_load_corrections(
                merging.applied_messages(out.read(table)), registry_df
            )
            daily_df = merging.apply_corrections(daily_df, prior_corrections_df)
        out.publish(table, daily_df)
    out.upsert(
        table,
        merging.latest_load_corrections(load_df, registry_df),
        merging.apply_corrections,
    )
    return out.read(table).drop(*merging.CORRECTION_HISTORY)
