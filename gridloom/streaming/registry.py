"""Change data capture for the area assignments in the series registry.

The registry arrives as a full snapshot, but live aggregates need incremental changes. Each snapshot
is diffed against the changes published so far, and the delta is appended to a staging directory.
Each change also records the previous area, so a replayed batch needs no earlier state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.operators.revisions import keep_latest
from gridloom.schema import AREA, SERIES
from gridloom.scratch import cached
from gridloom.sources.filesystem import create_file_stream_reader, make_folder
from gridloom.sources.outputs import OutputFolder

UNREGISTERED_AREA = -1
PREVIOUS_AREA = "former_area_id"
REVISION = "revision"
AREA_CHANGE_SCHEMA = (
    f"{SERIES} bigint, {AREA} bigint, {PREVIOUS_AREA} bigint, {REVISION} bigint"
)

AREA_CHANGE_FILES_PER_BATCH = 1000


def _get_inbox_path(out: OutputFolder) -> str:
    staging_dir = f"{out.root}/inbox/area_moves"
    make_folder(out.spark, staging_dir)
    return staging_dir


def publish_registry_changes(registry_df: DataFrame, out: OutputFolder) -> None:
    """Publish added, removed and reassigned series to the folder's streams, running or stopped."""
    published_df = out.spark.read.schema(AREA_CHANGE_SCHEMA).parquet(
        _get_inbox_path(out)
    )
    latest_df = keep_latest(published_df, [SERIES], [REVISION])
    previous_df = latest_df.select(SERIES, F.col(AREA).alias(PREVIOUS_AREA), REVISION)
    joined_df = registry_df.select(SERIES, AREA).join(previous_df, SERIES, "full")
    filled_df = joined_df.fillna(UNREGISTERED_AREA, [AREA, PREVIOUS_AREA])
    changes_df = filled_df.filter(F.col(AREA) != F.col(PREVIOUS_AREA))
    with cached(
        changes_df.withColumn(REVISION, F.zeroifnull(REVISION) + 1)
    ) as versioned_df:
        if not versioned_df.isEmpty():
            versioned_df.write.parquet(_get_inbox_path(out), "append")


def watch_area_changes(out: OutputFolder) -> DataFrame:
    """Stream the published area changes. The highest revision per series is the current one."""
    return (
        create_file_stream_reader(out.spark, AREA_CHANGE_FILES_PER_BATCH)
        .schema(AREA_CHANGE_SCHEMA)
        .parquet(_get_inbox_path(out))
    )
