"""Change logs for live tables, where each micro-batch writes only the rows it changed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.operators.revisions import keep_latest
from gridloom.schema import DATE
from gridloom.sources.outputs import OutputFolder, Table

BATCH_ID = "batch_id"
RETRACTED = "retracted"


def month_partition_expr(date_col: str = DATE) -> str:
    """Return a SQL expression that partitions a time-based table by month."""
    return f"trunc({date_col}, 'month')"


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add a column with the ID of the micro-batch that writes the rows."""
    return df.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))


@dataclass(frozen=True)
class ChangeLog:
    """A merge-on-read table with the latest row per key, ranked by ``order`` and then batch ID.

    Batches write to ``n_slots`` slots round-robin, so a replayed batch overwrites its own rows.
    Before the first slot is reused, all slots are merged into a compacted table, rewriting only the
    affected partitions. ``n_slots`` must not change for an existing output folder.

    A row with ``retracted`` set to true is a tombstone: it deletes its key until the key reappears.
    """

    name: str
    schema: str
    keys: Sequence[str]
    part: str | None = None
    order: Sequence[str] = ()
    n_slots: int = 32

    @property
    def _recent(self) -> Table:
        schema = f"{self.schema}, {RETRACTED} boolean, {BATCH_ID} bigint"
        return Table(self.name, schema, part=f"{BATCH_ID} % {self.n_slots}")

    @property
    def _compacted(self) -> Table:
        return Table(f"{self.name}_compacted", self._recent.schema, part=self.part)

    def _merged(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        latest_df = keep_latest(
            existing_df.unionByName(new_df), self.keys, [*self.order, BATCH_ID]
        )
        return latest_df.select(*existing_df.columns)

    def read(self, out: OutputFolder, among: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to the key columns in ``among``."""
        dfs = [out.read(self._compacted), out.read(self._recent)]
        if among is not None:
            dfs = [
                df.join(among, among.columns, "semi").select(*df.columns) for df in dfs
            ]
        return (
            self._merged(*dfs)
            .filter(f"{RETRACTED} IS NOT TRUE")
            .drop(RETRACTED, BATCH_ID)
        )

    def write(self, out: OutputFolder, changes: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch's inserts, updates and retractions, and read them back."""
        if batch_id and batch_id % self.n_slots == 0:
            out.upsert(self._compacted, out.read(self._recent), self._merged)
        return out.publish(self._recent, with_batch_id(changes, batch_id)).drop(
            RETRACTED, BATCH_ID
        )
