"""An output folder bound to one snapshot of the daily table and to a job's settings.

A job opens its workspace once and passes it to every step. All steps therefore read the same
snapshot, and each table's lineage records the snapshot and settings that were actually used.
"""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from gridloom.schema import SERIES
from gridloom.settings import DEFAULT_SETTINGS, Settings
from gridloom.sources.catalog import BASE_DAYS, DAYS, PLANNING, TRAINING_KEYS
from gridloom.sources.editions import REFRESHED, DailyTable, DailySnapshot
from gridloom.sources.outputs import OutputFolder, Table

# Incremental writes list their series IDs in the lineage. Above this limit, rewrite the full table.
MAX_AMENDED_SERIES = 10_000


class Workspace(OutputFolder):
    """An output folder whose ``inputs`` take their daily table from the ``edition`` snapshot."""

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None,
        edition: DailySnapshot,
        settings: Settings = DEFAULT_SETTINGS,
    ):
        snapshot_facts = {DAYS: edition.version, BASE_DAYS: edition.base}
        settings_facts = {PLANNING: settings.planning, **asdict(settings.training)}
        super().__init__(spark, out_dir, snapshot_facts | settings_facts)
        self.edition = edition
        self.inputs = edition.inputs
        self.settings = settings
        self._changes: dict[str | None, str | None] = {}

    def with_settings(self, settings: Settings) -> "Workspace":
        """Return a workspace with the same folder and snapshot but different settings."""
        return Workspace(self.spark, self.root, self.edition, settings)

    def as_made(self, table: Table) -> "Workspace":
        """Return a workspace that applies any settings recorded in the table's lineage."""
        lineage = self.origin(self.location(table)) if self.has(table) else {}
        training = {
            name: lineage[name]
            for name in TRAINING_KEYS
            if lineage.get(name) is not None
        }
        recorded_planning = lineage.get(PLANNING) or {}
        planning = {
            name: recorded_planning.get(name) for name in self.settings.planning
        }
        return self.with_settings(self.settings.changed(**planning, training=training))

    def narrowed_to_changes(self, tables: Sequence[Table]) -> "Workspace":
        """Return a workspace filtered to the series changed since the tables' last full write.

        It publishes incrementally on top of those writes. Returns ``self`` if the tables are stale
        for any reason other than a refresh, or if so many series changed that a rewrite is better.
        """
        if self.edition.kind != REFRESHED or not all(
            t.amendable and self.has(t) for t in tables
        ):
            return self
        base_versions = {table: self.last_whole(table) for table in tables}
        lineages = {
            table: self.origin(folder) for table, folder in base_versions.items()
        }
        since = lineages[tables[0]].get(DAYS)
        expected = self.facts | {DAYS: since}
        if any(
            lineages[t].get(key) != expected[key] for t in tables for key in t.made_from
        ):
            return self
        if since not in self._changes:
            self._changes[since] = self._few_changed(since)
        if (predicate := self._changes[since]) is None:
            return self
        inputs = replace(self.inputs, days=self.inputs.days.filter(predicate))
        workspace = Workspace(
            self.spark, self.root, replace(self.edition, inputs=inputs), self.settings
        )
        for table, folder in base_versions.items():
            workspace.amend(table, folder, predicate)
        return workspace

    def _few_changed(self, since: str | None) -> str | None:
        """Return a SQL predicate for the series changed by refreshes after version ``since``.

        Returns None if they are unknown, exceed ``MAX_AMENDED_SERIES`` or are at least half of all.
        """
        changed_df = DailyTable(self.spark, None, self.root).changed_series(
            since, self.edition
        )
        if changed_df is None:
            return None
        ids = sorted(
            series_id for (series_id,) in changed_df.take(MAX_AMENDED_SERIES + 1)
        )
        all_series_df = self.inputs.days.select(SERIES).distinct()
        if len(ids) > MAX_AMENDED_SERIES or 2 * len(ids) >= all_series_df.count():
            return None
        return f"{SERIES} IN ({', '.join(map(str, ids))})" if ids else "false"


def open_workspace(
    spark: SparkSession,
    data_dir: str | None,
    out_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> Workspace:
    """Open a workspace on the current daily table, whether original, refreshed or imported."""
    daily_table = DailyTable(spark, data_dir, out_dir)
    return Workspace(spark, daily_table.out.root, daily_table.current(), settings)


def open_base_workspace(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> Workspace:
    """Open a workspace on the daily table before any refresh, for jobs that need that baseline."""
    daily_table = DailyTable(spark, data_dir, out_dir)
    return Workspace(spark, daily_table.out.root, daily_table.before_feeds())


@dataclass(frozen=True)
class Step:
    """A pipeline step that publishes ``tables`` to a workspace and returns the first of them.

    Its final write is to a table no other step writes, so it is complete once all are up to date.
    """

    run: Callable[..., DataFrame]
    tables: tuple[Table, ...]

    def __call__(self, workspace: Workspace) -> DataFrame:
        return self.run(workspace)

    def is_done(self, workspace: Workspace) -> bool:
        """Return whether all output tables are up to date, so a rerun would not change them."""
        return all(map(workspace.is_current, self.tables))

    def current(self, workspace: Workspace, *shared_dfs: DataFrame) -> DataFrame:
        """Read the step's stored result, first recomputing anything missing or stale.

        ``shared_dfs`` are already loaded inputs covering all series, for steps that accept them.
        """
        if not self.is_done(workspace):
            self.run(
                workspace if shared_dfs else workspace.narrowed_to_changes(self.tables),
                *shared_dfs,
            )
        return workspace.read(self.tables[0])


def publishes(*tables: Table) -> Callable[[Callable[..., DataFrame]], Step]:
    """Return a decorator that wraps a function in a ``Step`` that writes the given tables."""
    return lambda func: Step(func, tables)
