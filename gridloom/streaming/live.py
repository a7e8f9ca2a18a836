"""Write streams to an output folder and replay archived tables as streams."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridloom.operators.revisions import MESSAGE_ORDER, RUN_ORDER
from gridloom.scratch import cached, temporary_tables
from gridloom.sources.filesystem import create_file_stream_reader, make_folder
from gridloom.sources.outputs import OutputFolder, Table
from gridloom.sources.tables import (
    get_input_schema,
    replace_missing_with_null,
    read_table,
)
from gridloom.streaming.changes import BATCH_ID, ChangeLog, with_batch_id

REPLAY_BATCHES = 3

# For each archived feed, the timestamp column and the ID column that identifies a message.
FEED_ORDER_COLUMNS = {
    "weather_feed": MESSAGE_ORDER,
    "load_feed": MESSAGE_ORDER,
    "forecast_log": RUN_ORDER,
}


def make_quarantine_table(table: ChangeLog, schema: str) -> Table:
    """Define the table that holds a live table's rejected rows, with their reason and batch ID."""
    return Table(
        f"quarantine/{table.name}",
        f"{schema}, reason string, {BATCH_ID} bigint",
        part=BATCH_ID,
    )


@dataclass(frozen=True)
class LiveTable:
    """A ``table`` maintained incrementally from a stream of ``updates``.

    ``derive``     maps a micro-batch of updates and its batch ID to the table's changed rows
    ``set_aside``  a quarantine table and the stream of invalid rows to write to it
    """

    out: OutputFolder
    table: ChangeLog
    updates: DataFrame
    derive: Callable[[DataFrame, int], DataFrame] | None = None
    set_aside: tuple[Table, DataFrame] | None = None

    def _write(self, updates_df: DataFrame, batch_id: int) -> None:
        if self.derive:
            # Spark commits state when the batch is read, so read it exactly once and in full.
            with temporary_tables(self.out.spark) as materialize:
                self.table.write(
                    self.out, self.derive(materialize(updates_df), batch_id), batch_id
                )
        else:
            self.table.write(self.out, updates_df, batch_id)
        self.out.discard_superseded()

    def _sort_out_and_write(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            invalid_df = batch_df.filter("unusable IS NOT NULL").select("unusable.*")
            self.out.publish(self.set_aside[0], with_batch_id(invalid_df, batch_id))
            self._write(batch_df.filter("unusable IS NULL").drop("unusable"), batch_id)

    def _all_rows(self) -> DataFrame:
        """Union the updates with the invalid rows so that one micro-batch processes both."""
        if not self.set_aside:
            return self.updates
        invalid_df = self.set_aside[1].select(F.struct("*").alias("unusable"))
        return self.updates.unionByName(invalid_df, allowMissingColumns=True)

    def start(self, **trigger_options) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint. Accepts Spark's trigger options."""
        apply_batch = self._sort_out_and_write if self.set_aside else self._write
        writer = (
            self._all_rows().writeStream.outputMode("update").foreachBatch(apply_batch)
        )
        writer.option(
            "checkpointLocation", f"{self.out.root}/_checkpoints/{self.table.name}"
        )
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self.table.read(self.out)

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query, and return the table."""
        self.start(availableNow=True).awaitTermination()
        return self.read()


def compute_files_per_batch(n_files: int, n_batches: int = REPLAY_BATCHES) -> int:
    """Return the batch size that spreads ``n_files`` over about ``n_batches`` micro-batches."""
    return max(1, math.ceil(n_files / n_batches))


def watch_feed(
    spark: SparkSession, folder: str, feed_name: str, max_files: int
) -> DataFrame:
    """Stream the Parquet files arriving in a folder, using the named feed's schema."""
    reader = create_file_stream_reader(spark, max_files).schema(
        get_input_schema(feed_name)
    )
    return replace_missing_with_null(reader.parquet(folder), feed_name)


def _find_unstaged_messages(
    archive_df: DataFrame, staged_df: DataFrame, time_col: str, id_col: str
) -> DataFrame:
    """Return archived messages not yet staged, even if the archive was repartitioned or rewritten.

    Only arrival dates whose row count or checksum differs are compared row by row.
    """
    day = F.to_date(time_col).alias("day")
    checksum_aggs = F.count("*"), F.sum(F.hash(id_col))
    mismatched_df = (
        archive_df.groupBy(day)
        .agg(*checksum_aggs)
        .subtract(staged_df.groupBy(day).agg(*checksum_aggs))
    )
    is_mismatched_day = day.isin([row.day for row in mismatched_df.collect()])
    return archive_df.filter(is_mismatched_day).exceptAll(
        staged_df.filter(is_mismatched_day)
    )


def replay_feed(
    out: OutputFolder, data_dir: str, feed_name: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay an archived feed or the forecast log as a stream of several micro-batches.

    The stream always reads the same staging directory in the output folder. Each run appends only
    the missing messages, so a resumed stream sees the same files and picks up new archive rows.
    """
    staging_dir = f"{out.root}/inbox/{feed_name}"
    archive_df = read_table(out.spark, data_dir, feed_name)
    make_folder(out.spark, staging_dir)

    def read_staged() -> DataFrame:
        return out.spark.read.schema(archive_df.schema).parquet(staging_dir)

    new_df = (
        _find_unstaged_messages(
            archive_df, read_staged(), *FEED_ORDER_COLUMNS[feed_name]
        )
        if read_staged().inputFiles()
        else archive_df
    )
    if n_new := new_df.count():
        new_df.write.option("maxRecordsPerFile", math.ceil(n_new / n_batches)).parquet(
            staging_dir, "append"
        )
    return watch_feed(
        out.spark,
        staging_dir,
        feed_name,
        compute_files_per_batch(len(read_staged().inputFiles()), n_batches),
    )
