"""Versioned output folder where jobs publish tables and models for other jobs and for users.

Writes never modify existing data. Each one goes to the table's next version folder, such as
``quality_report/v00000002``, and supersedes the previous version once Spark commits it with a
``_SUCCESS`` marker. A job that fails midway therefore leaves the previous version active, and a
job can read the table it is about to overwrite.

Each version also stores its lineage (``origin``): the daily data, settings and upstream tables it
was derived from. Downstream jobs use this to decide whether the version can be reused.
"""

import hashlib
import json
import posixpath
import random
import threading
import time
import uuid
from collections import defaultdict, deque
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import takewhile

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridloom.scratch import new_scratch_path
from gridloom.sources.filesystem import (
    make_folder,
    glob_paths,
    read_small_file,
    delete_folder,
    write_new_file,
)
from gridloom.sources.text_files import read_text_chunks, write_texts

# Use standard quoting and disable trimming so that any name round-trips unchanged.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_ORIGIN_PREFIX = "_origin"
_AMENDS = "amends"
_VERSION_DIGITS = 8
_VERSION_PATTERN = "v" + "[0-9]" * _VERSION_DIGITS
_MAX_CLAIM_BACKOFF_SECONDS = 0.2


@dataclass(frozen=True)
class Table:
    """Storage specification for a published table.

    ``schema``         DDL; required for CSV, with ``divided_by`` and to read a missing table
    ``divided_by``     column to partition the output by, with one subfolder per value
    ``part``           SQL partition expression, e.g. the year; writes replace only their partitions
    ``free_text``      whether CSV fields may be empty strings or contain line breaks
    ``rows_per_file``  maximum rows per file, or 0 for no limit
    ``made_from``      dependencies (``facts`` keys and upstream tables) whose changes make it stale
    ``amendable``      whether each series depends only on its own data and can be updated alone
    """

    name: str
    schema: str | None = None
    format: str = "parquet"
    divided_by: str | None = None
    part: str | None = None
    free_text: bool = False
    rows_per_file: int = 0
    made_from: tuple["str | Table", ...] = ()
    amendable: bool = False


class OutputFolder:
    """Versioned tables under ``root``, which defaults to a new folder in the shared scratch space.

    ``facts`` is JSON-serializable metadata about the job, such as its daily data version and
    settings. Threads may share an instance as long as they write different tables. Multiple jobs
    may write the same table concurrently: the later version wins, and upserts retry on conflict.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        facts: Mapping[str, object] | None = None,
    ):
        self.spark, self.facts = spark, dict(facts or {})
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark)
        if set(self.root) & set("*?[]{}"):
            raise ValueError(
                f"Spark would read the folder name {self.root} as a pattern"
            )
        # The version of each table that this instance last read or wrote.
        self._used: dict[Table, str] = {}
        # This instance's writes per table: recent versions, and the latest older one per partition.
        self._recent: dict[Table, deque[str]] = defaultdict(deque)
        self._settled: dict[Table, dict[str, str]] = defaultdict(dict)
        self._amending: dict[Table, dict[str, object]] = {}
        self._lock = threading.Lock()

    def versions(self, table: Table) -> list[str]:
        """Return the paths of the table's committed versions, oldest first."""
        markers = self._in_versions(table, "/_SUCCESS")
        return [
            f"{self.root}/{table.name}/{marker.split('/')[-2]}" for marker in markers
        ]

    def has(self, table: Table) -> bool:
        """Return whether the table has a committed version."""
        return bool(self.versions(table))

    def location(self, table: Table) -> str:
        """Return the path of the table's latest committed version."""
        versions = self.versions(table)
        if not versions:
            raise FileNotFoundError(f"{self.root} holds no finished {table.name}")
        return versions[-1]

    def last_whole(self, table: Table) -> str:
        """Return the path of the latest version, or of its base version if it is incremental."""
        latest = self.location(table)
        amendment = self.origin(latest).get(_AMENDS)
        return (
            f"{self.root}/{table.name}/{amendment['version']}" if amendment else latest
        )

    def origin(self, version: str) -> dict[str, object]:
        """Return the lineage metadata stored in a version folder."""
        paths = glob_paths(self.spark, f"{version}/{_ORIGIN_PREFIX}-*.json")
        return json.loads(read_small_file(self.spark, paths[0])) if paths else {}

    def of_last_origin(self, table: Table, versions: list[str]) -> list[str]:
        """Return the versions since the lineage last changed. Older partitions are obsolete."""
        paths = self._in_versions(table, f"/{_ORIGIN_PREFIX}-*")
        lineage_files = dict(path.split("/")[-2:] for path in paths)
        lineages = {
            version: lineage_files.get(posixpath.basename(version))
            for version in versions
        }
        return sorted(
            takewhile(lambda v: lineages[v] == lineages[versions[-1]], versions[::-1])
        )

    def is_current(self, table: Table) -> bool:
        """Return whether the lineage matches the latest upstream versions and all known facts."""
        if not self.has(table):
            return False
        recorded = self.origin(self.location(table))
        expected = self._origin_now(table, used={})
        return all(
            value in (None, recorded.get(name)) for name, value in expected.items()
        )

    def read(self, table: Table, version: str | None = None) -> DataFrame:
        """Read the table's current rows, or those of a specific version.

        A missing table is read as empty if it declares a schema.
        """
        folders = (
            [version] if version else self._current_folders(table, self.versions(table))
        )
        if not (folders or table.schema):
            raise FileNotFoundError(f"{self.root} holds no finished {table.name}")
        if folders and not table.part:
            self._used[table] = folders[0]
        df = self._load(table, folders, table.schema)
        if (
            table.amendable
            and folders
            and (amendment := self.origin(folders[0]).get(_AMENDS))
        ):
            base = f"{self.root}/{table.name}/{amendment['version']}"
            base_df = self._load(table, [base], table.schema).filter(
                f"NOT ({amendment['where']})"
            )
            return base_df.unionByName(df)
        return df

    def rewritten_parts(self, table: Table, since: str, until: str) -> list[DataFrame]:
        """Return the old and new contents of the partitions rewritten between two versions."""
        versions = self.versions(table)
        before, after = (
            set(self._current_folders(table, [v for v in versions if v <= cutoff]))
            for cutoff in (since, until)
        )
        diffs = (before - after, after - before)
        return [self._load(table, sorted(folders), table.schema) for folders in diffs]

    def amend(self, table: Table, whole: str, where: str) -> None:
        """Make this instance's writes to a table incremental, replacing only rows matching ``where``.

        All other rows are read from the base version ``whole``, which must be a full snapshot.
        A read therefore never spans more than two folders, whatever other jobs write in between.
        """
        self._amending[table] = {
            _AMENDS: {"version": posixpath.basename(whole), "where": where}
        }

    def begin_version(self, table: Table) -> str:
        """Claim the next version folder and record its lineage. ``_SUCCESS`` later commits it.

        A writer creates a claim marker in the folder, then checks for competing claims. If two
        writers race, at least one sees both claims and retries with the next version number. This
        requires no atomic operation, so it also works on object stores.
        """
        while True:
            existing = (
                int(folder.rpartition("v")[2]) for folder in self._in_versions(table)
            )
            folder = f"{self.root}/{table.name}/v{max(existing, default=0) + 1:0{_VERSION_DIGITS}}"
            make_folder(self.spark, f"{folder}/_claim-{uuid.uuid4().hex}")
            if len(glob_paths(self.spark, f"{folder}/_claim-*")) == 1:
                break
            time.sleep(random.uniform(0, _MAX_CLAIM_BACKOFF_SECONDS))
        if table.made_from:
            lineage = self._origin_now(table, self._used) | self._amending.get(
                table, {}
            )
            payload = json.dumps(lineage, indent=1).encode()
            digest = hashlib.sha256(payload).hexdigest()[:16]
            write_new_file(
                self.spark, f"{folder}/{_ORIGIN_PREFIX}-{digest}.json", payload
            )
        return folder

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table, or only the partitions in ``df``, and read back the written rows."""
        folder = self.begin_version(table)
        if table.part:
            writer = df.withColumn("part", F.expr(table.part)).write.partitionBy("part")
        else:
            writer = df.write.partitionBy(table.divided_by or [])
        writer.options(
            **(CSV_OPTIONS if table.format == "csv" else {}),
            **{"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"},
            maxRecordsPerFile=table.rows_per_file,
        ).save(folder, table.format, "append")
        with self._lock:
            self._used[table] = folder
            self._recent[table].append(folder)
        return self._load(table, [folder], table.schema or df.schema)

    def publish_files(self, table: Table, files_df: DataFrame) -> DataFrame:
        """Overwrite the table by writing each ``text`` to its ``path``, and read the files back."""
        folder = self.begin_version(table)
        write_texts(files_df, folder)
        write_new_file(self.spark, f"{folder}/_SUCCESS", b"")
        return read_text_chunks(self.spark, folder, suffix="")

    def publish_all(self, tables: Mapping[Table, DataFrame]) -> list[DataFrame]:
        """Publish independent tables concurrently to keep all cores busy."""
        with ThreadPoolExecutor(len(tables)) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self.spark)(self.publish), table, df
                )
                for table, df in tables.items()
            ]
            return [future.result() for future in futures]

    def upsert(
        self,
        table: Table,
        updates: DataFrame,
        merge: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> DataFrame:
        """Publish ``merge(existing, updates)`` and read back the result.

        If the table sets ``part``, only the partitions affected by ``updates`` are read and
        rewritten, so the cost scales with those partitions rather than the full history. If another
        job writes the table concurrently, this write is rolled back and the merge is retried.
        """
        partitions = None
        if table.part:
            (partitions,) = updates.agg(
                F.collect_set(F.expr(table.part).cast("string"))
            ).first()
        while True:
            base_versions = self.versions(table)
            folders = self._current_folders(table, base_versions, partitions)
            existing_df = self._load(table, folders, table.schema or updates.schema)
            merged_df = self.publish(table, merge(existing_df, updates))
            if self.versions(table) == [*base_versions, self._used[table]]:
                return merged_df
            with self._lock:
                delete_folder(self.spark, self._recent[table].pop())

    def set_aside(self, quarantine: Table, df: DataFrame) -> DataFrame:
        """Append rows to a quarantine table and deduplicate the result."""
        return self.upsert(
            quarantine, df, lambda old, new: old.unionByName(new).distinct()
        )

    def discard_superseded(self, keep: int = 3) -> None:
        """Delete data that this instance wrote and then superseded at least ``keep`` writes ago.

        This prevents a long-running stream from filling the disk, while giving readers a grace
        period of ``keep`` writes. Versions written by other runs are never deleted.
        """
        with self._lock:
            for table, recent_versions in self._recent.items():
                while len(recent_versions) > keep:
                    self._settle(table, recent_versions.popleft())

    def _settle(self, table: Table, version: str) -> None:
        """Delete the partitions of this instance's earlier writes that ``version`` superseded."""
        retained, partitions = self._settled[table], [""]
        if table.part:
            partitions = list(
                map(posixpath.basename, glob_paths(self.spark, f"{version}/part=*"))
            )
        if not partitions:
            delete_folder(self.spark, version)
        for partition in partitions:
            previous, retained[partition] = retained.get(partition), version
            if previous:
                still_used = previous in retained.values()
                delete_folder(
                    self.spark, f"{previous}/{partition}" if still_used else previous
                )

    def _origin_now(self, table: Table, used: Mapping[Table, str]) -> dict[str, object]:
        """Build a write's lineage from the ``used`` upstream versions, defaulting to the latest."""
        lineage = {}
        for source in table.made_from:
            if isinstance(source, Table):
                version = used.get(source) or max(self.versions(source), default="")
                lineage[source.name] = posixpath.basename(version)
            else:
                lineage[source] = self.facts.get(source)
        return lineage

    def _in_versions(self, table: Table, suffix: str = "") -> list[str]:
        return glob_paths(
            self.spark, f"{self.root}/{table.name}/{_VERSION_PATTERN}{suffix}"
        )

    def _current_folders(
        self,
        table: Table,
        versions: list[str],
        partitions: Collection[str] | None = None,
    ) -> list[str]:
        if not table.part:
            return versions[-1:]
        active_versions = set(
            map(posixpath.basename, self.of_last_origin(table, versions))
        )
        latest = {
            folder.rpartition("=")[2]: folder
            for folder in self._in_versions(table, "/part=*")
            if folder.split("/")[-2] in active_versions
        }
        return [
            folder
            for key, folder in latest.items()
            if partitions is None or key in partitions
        ]

    def _load(
        self, table: Table, folders: list[str], schema: StructType | str | None
    ) -> DataFrame:
        if schema is None:
            return self.spark.read.load(folders, table.format)
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        options = dict(CSV_OPTIONS) if table.format == "csv" else {}
        if table.free_text:
            # Use a null marker that never occurs in names, so quoted empty strings stay non-null.
            options.update(multiLine="true", nullValue="\0")
        df = self.spark.read.load(folders, table.format, schema, **options)
        return df.selectExpr(*schema.names)
