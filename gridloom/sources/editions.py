"""The versioned daily table shared by all jobs of an output folder.

It starts as the *input* table in the data folder. Merging the feeds into it creates a *refreshed*
snapshot, and overwriting it with user data creates an *imported* one. Both are stored in the output
folder, partitioned by year, and stay current until the next change, whichever jobs run in between.
"""

import hashlib
import posixpath
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gridloom.operators import merging
from gridloom.operators.revisions import undated_feed_messages
from gridloom.schema import SERIES
from gridloom.scratch import temporary_tables
from gridloom.sources import catalog
from gridloom.sources.filesystem import get_file_status, is_file, glob_paths
from gridloom.sources.outputs import OutputFolder, Table
from gridloom.sources.tables import (
    DataDir,
    InputTables,
    empty_table,
    read_daily_table,
    get_table_path,
)

INPUT = "input"
REFRESHED = "refreshed"
IMPORTED = "imported"

# ``base`` is the kind of table that messages are merged into, and ``fingerprint`` identifies it.
# Each full overwrite gets a new lineage id (``line``), which supersedes all earlier year partitions.
HISTORY = Table(
    "current_history",
    merging.HISTORY_SCHEMA,
    part="year(obs_date)",
    made_from=("base", "fingerprint", "line"),
)


@dataclass(frozen=True)
class DailySnapshot:
    """A snapshot of the daily table.

    ``kind``     input, refreshed or imported
    ``version``  changes whenever the data changes; None if no daily table exists
    ``base``     the version before any messages were merged
    ``inputs``   the input tables, with this snapshot as ``grid_daily``
    """

    kind: str
    version: str | None
    base: str | None
    inputs: DataDir


def compute_files_fingerprint(spark: SparkSession, path: str) -> str | None:
    """Hash the file names, sizes and modification times at a path, or return None if it is missing."""
    if not glob_paths(spark, path):
        return None
    if is_file(spark, path):
        return hashlib.sha256(repr(get_file_status(spark, path)).encode()).hexdigest()[
            :16
        ]
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    digest_expr = "hex(zeroifnull(bit_xor(xxhash64(path, length, modificationTime))))"
    return (
        files_df.coalesce(spark.sparkContext.defaultParallelism)
        .selectExpr(digest_expr)
        .first()[0]
    )


class DailyTable:
    """An output folder's daily table. Each change is one write, so an interruption loses no data."""

    def __init__(
        self, spark: SparkSession, data_dir: str | None, out_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.out = OutputFolder(spark, out_dir)

    def current(self) -> DailySnapshot:
        """Return the current snapshot.

        If the input table behind a refreshed snapshot has changed, the effective messages are first
        merged into the new input table, so that data from both is preserved.
        """
        lineage, commits = self._stored()
        if lineage.get("base") is None:
            return self._input()
        if lineage["base"] == IMPORTED and len(commits) == 1:
            return self.before_feeds()
        if lineage["base"] == INPUT and self._fingerprint() not in (
            None,
            lineage["fingerprint"],
        ):
            self._store_input_with(merging.messages_in_force(self.out.read(HISTORY)))
            lineage, commits = self._stored()
        base = f"{lineage['base']}-{lineage['fingerprint']}"
        version = f"{base}+{posixpath.basename(commits[-1])}"
        return DailySnapshot(
            REFRESHED, version, base, self._as_inputs(self.out.read(HISTORY))
        )

    def before_feeds(self) -> DailySnapshot:
        """Return the input or imported snapshot that the current snapshot is based on."""
        lineage, commits = self._stored()
        if lineage.get("base") != IMPORTED:
            return self._input()
        version = f"{IMPORTED}-{lineage['fingerprint']}"
        history_df = self.out.read(HISTORY, commits[0])
        return DailySnapshot(IMPORTED, version, version, self._as_inputs(history_df))

    def refresh(self, weather_df: DataFrame, load_df: DataFrame) -> DailySnapshot:
        """Upsert weather and load messages into the table, and quarantine those without a date.

        A feed's latest message for a day overwrites that feed's measures, including with nulls.
        Only year partitions with effective updates are rewritten; if there are none, the snapshot
        and all downstream results stay current.
        """
        self.out.set_aside(
            catalog.UNDATED_UPDATES, undated_feed_messages(weather_df, load_df)
        )
        updates_df = merging.to_history_updates(weather_df, load_df)
        if self.current().kind == INPUT:
            self._store_input_with(updates_df)
            return self.current()
        with temporary_tables(self.spark) as store:
            effective_df = store(
                merging.filter_effective_updates(self.out.read(HISTORY), updates_df)
            )
            if not effective_df.isEmpty():
                same_lineage_out = OutputFolder(
                    self.spark, self.out.root, self._stored()[0]
                )
                same_lineage_out.upsert(HISTORY, effective_df, merging.update_history)
        return self.current()

    def changed_series(
        self, since_version: str | None, snapshot: DailySnapshot
    ) -> DataFrame | None:
        """Return the series with effective updates between ``since_version`` and ``snapshot``.

        Only the year partitions rewritten in between are read. Returns None if the snapshot does
        not derive from that version through refreshes alone.
        """
        commits = {
            f"{snapshot.base}+{posixpath.basename(commit)}": commit
            for commit in self._stored()[1]
        }
        start = (commits | {snapshot.base: ""}).get(since_version)
        end = commits.get(snapshot.version)
        if start is None or end is None or start > end:
            return None
        partition_dfs = self.out.rewritten_parts(HISTORY, start, end)
        before_df, after_df = map(merging.messages_in_force, partition_dfs)
        return after_df.subtract(before_df).select(SERIES).distinct()

    def replace(self, days: DataFrame, fingerprint: str) -> DailySnapshot:
        """Overwrite the table with ``days``, which must have one row per series and date.

        The write is skipped if the current snapshot is already an import with this fingerprint.
        """
        lineage, commits = self._stored()
        stored_key = lineage.get("base"), lineage.get("fingerprint")
        if stored_key != (IMPORTED, fingerprint) or len(commits) > 1:
            self._store(IMPORTED, fingerprint, merging.days_to_history(days))
        return self.current()

    def reset(self) -> DailySnapshot:
        """Revert to the input table, discarding imported data and merged messages."""
        if self._stored()[0].get("base"):
            self._store(
                None,
                None,
                merging.days_to_history(empty_table(self.spark, "grid_daily")),
            )
        return self._input()

    def _fingerprint(self) -> str | None:
        if self.data_dir is None:
            return None
        return compute_files_fingerprint(
            self.spark, get_table_path(self.data_dir, "grid_daily")
        )

    def _input(self) -> DailySnapshot:
        fingerprint = self._fingerprint()
        version = fingerprint and f"{INPUT}-{fingerprint}"
        return DailySnapshot(INPUT, version, version, self.data_dir)

    def _as_inputs(self, history_df: DataFrame) -> InputTables:
        return InputTables(self.data_dir, merging.history_to_days(history_df))

    def _stored(self) -> tuple[dict, list[str]]:
        """Return the stored table's lineage and its commits from the last full overwrite onwards."""
        commits = self.out.of_last_origin(HISTORY, self.out.versions(HISTORY))
        return self.out.origin(commits[-1]) if commits else {}, commits

    def _store_input_with(self, updates_df: DataFrame) -> None:
        fingerprint = self._fingerprint()
        days = read_daily_table(self.spark, self.data_dir)
        self._store(
            INPUT,
            fingerprint,
            merging.update_history(merging.days_to_history(days), updates_df),
        )

    def _store(
        self, base: str | None, fingerprint: str | None, history_df: DataFrame
    ) -> None:
        lineage = {"base": base, "fingerprint": fingerprint, "line": uuid.uuid4().hex}
        OutputFolder(self.spark, self.out.root, lineage).publish(HISTORY, history_df)
