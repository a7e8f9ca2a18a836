"""Streaming ingestion of daily files from a landing directory into a live table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gridloom.operators.csv_text import accepted_lines
from gridloom.operators.revisions import keep_latest
from gridloom.schema import MEASURES, SERIES_DAY, double_columns
from gridloom.scratch import cached, temporary_tables
from gridloom.sources.deliveries import (
    LARGE_FILE,
    parse_delivered_lines,
    read_large_daily_files,
    rejected_lines,
    restore_daily_files,
    watch_daily_files,
)
from gridloom.sources.outputs import OutputFolder
from gridloom.sources.tables import read_table
from gridloom.sources.text_files import packing_small_files
from gridloom.streaming.changes import ChangeLog
from gridloom.streaming.live import (
    LiveTable,
    compute_files_per_batch,
    make_quarantine_table,
)

# Deduplication order: columns are compared left to right, and the highest values take precedence.
LINE_ORDER = ("received_at", "file_id", "line_no")

CURRENT_DAILY = ChangeLog(
    "current_daily",
    "series_id bigint, obs_date date, received_at timestamp_ntz, file_id bigint, line_no int, "
    + double_columns(MEASURES),
    SERIES_DAY,
    part="year(obs_date)",
    order=LINE_ORDER,
)
REJECTED_LINES_QUARANTINE = make_quarantine_table(
    CURRENT_DAILY, "file_name string, file_id bigint, line_no int, line string"
)


def _build_live_table(files_df: DataFrame, out: OutputFolder) -> LiveTable:
    lines_df = parse_delivered_lines(files_df.drop("file_role"))
    latest_df = keep_latest(
        accepted_lines(lines_df.drop("file_name")), SERIES_DAY, LINE_ORDER
    )
    return LiveTable(
        out,
        CURRENT_DAILY,
        latest_df,
        set_aside=(REJECTED_LINES_QUARANTINE, rejected_lines(lines_df)),
    )


@dataclass(frozen=True, kw_only=True)
class _LargeFileLiveTable(LiveTable):
    """A live table whose micro-batches also read the large files listed in the ``paths`` stream.

    Rows from these files bypass Spark's state store, so the table's ordering columns resolve
    conflicts with other rows. The number of paths is bounded by the files-per-batch limit, and a
    replayed batch receives the same paths.
    """

    paths: DataFrame

    def _all_rows(self) -> DataFrame:
        return super()._all_rows().unionByName(self.paths, allowMissingColumns=True)

    def _sort_out_and_write(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with cached(batch_df), temporary_tables(spark) as materialize:
            rows_df = batch_df.filter(f"{LARGE_FILE} IS NULL").drop(LARGE_FILE)
            if paths := [
                path for (path,) in batch_df.select(LARGE_FILE).dropna().collect()
            ]:
                splits_df = read_large_daily_files(spark, paths, materialize)
                rows_df = rows_df.unionByName(
                    _build_live_table(splits_df, self.out)._all_rows()
                )
            super()._sort_out_and_write(rows_df, batch_id)


def track_daily_files(files_df: DataFrame, out: OutputFolder) -> LiveTable:
    """Build a live table of the latest row per series and day, by file arrival and line number.

    ``files_df`` is a stream from ``watch_daily_files``. Large files are split across tasks and
    produce the same rows and line numbers as if they had been read whole.
    """
    small_file_table = _build_live_table(
        files_df.filter(f"{LARGE_FILE} IS NULL").drop(LARGE_FILE), out
    )
    return _LargeFileLiveTable(
        **vars(small_file_table), paths=files_df.select(LARGE_FILE).dropna()
    )


def stream_ingest_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Stream CSV files from a landing directory and upsert one row per series and day.

    Lines are parsed as in ``ingest_daily_files``. The most recently received file takes precedence
    for a given day, however late it arrives. Rejected lines are quarantined.
    """
    out = OutputFolder(spark, out_dir)
    archive_df = read_table(spark, data_dir, "dataset_files")
    landing_dir = restore_daily_files(archive_df, out)
    files_per_batch = compute_files_per_batch(archive_df.count())
    with packing_small_files(spark):
        files_df = watch_daily_files(spark, landing_dir, files_per_batch)
        return track_daily_files(files_df, out).catch_up().drop("received_at")
