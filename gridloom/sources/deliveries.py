"""Read folders of delivered CSV files, and restore them from archived file contents.

File names encode the metadata, so a folder can be read or streamed without a lookup table:

    daily files    <series_id>_<file_id>_<received, epoch microseconds>_<role>.csv
    leaderboards   <series_id>_<file_id>.csv, under reports/ or root/

Files may be in any subfolder. Restored files are bucketed into subfolders to keep each one small.
Readers return one row per file, or one row per chunk for large files (see ``text_files``).
"""

import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.operators.csv_text import (
    LINES_BEFORE,
    SCORE_HEADERS,
    parse_daily_lines,
    parse_report_lines,
)
from gridloom.operators.partitioning import repartition_by_key
from gridloom.schema import MODEL, SERIES
from gridloom.scratch import Store
from gridloom.sources.filesystem import create_file_stream_reader, is_file, glob_paths
from gridloom.sources.outputs import OutputFolder, Table
from gridloom.sources.text_files import (
    MAX_WHOLE_FILE_BYTES,
    decode_utf8,
    read_large_files,
    read_text_chunks,
    write_texts,
)

# Folders searched for a series' leaderboard, in order of precedence.
LEADERBOARD_FOLDERS = ("reports", "root")
NUM_SERIES_BUCKETS = 256
INVALID_FILE_NAME_REASON = "file name not understood"
LARGE_FILE = "large_file"

_DAILY_FILE_PATTERN = r"(?:\A|/)(-?\d+)_(-?\d+)_(-?\d+)_([^/]*)\.csv\z"
_SERIES_FILE_PATTERN = r"(?:\A|/)(-?\d+)\.csv\z"
_LEADERBOARD_FILE_PATTERN = r"/(-?\d+)_(-?\d+)\.csv\z"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _listing(name: str) -> Table:
    return Table(f"{name}_listing", "path string, digest bigint")


def _series_bucket() -> Column:
    return F.format_string("%03d", F.pmod(F.hash(SERIES), F.lit(NUM_SERIES_BUCKETS)))


def _restore_files(
    archive_df: DataFrame, out: OutputFolder, name: str, *path_parts: Column
) -> str:
    """Write files that are new or changed since the last run, and publish the current manifest."""
    folder = f"{out.root}/{name}"
    files_df = archive_df.select(
        F.concat_ws("/", *path_parts).alias("path"),
        F.xxhash64("csv_text").alias("digest"),
        F.col("csv_text").alias("text"),
    )
    manifest_df = out.read(_listing(name))
    write_texts(
        repartition_by_key(
            files_df.join(manifest_df, manifest_df.columns, "anti"), ["path"]
        ),
        folder,
    )
    out.publish(_listing(name), files_df.select(manifest_df.columns))
    return folder


def restore_daily_files(archive_df: DataFrame, out: OutputFolder) -> str:
    """Sync the folder of daily files with the archive and return its path."""
    file_name = F.format_string(
        "%d_%d_%d_%s.csv",
        SERIES,
        "file_id",
        F.expr(f"timestampdiff(MICROSECOND, {_EPOCH}, received_at)"),
        # A percent sign would be double-encoded in the paths that Spark reports.
        F.translate(F.url_encode("file_role"), "%", "~"),
    )
    received_date = F.to_date("received_at").cast("string")
    return _restore_files(
        archive_df,
        out,
        "delivered_daily_files",
        received_date,
        _series_bucket(),
        file_name,
    )


def restore_series_files(archive_df: DataFrame, out: OutputFolder) -> str:
    """Restore one file per series, named by series id, and return the folder path."""
    file_name = F.format_string("%d.csv", SERIES)
    return _restore_files(
        archive_df, out, "plain_daily_files", _series_bucket(), file_name
    )


def restore_leaderboards(archive_df: DataFrame, out: OutputFolder) -> str:
    """Sync both leaderboard folders with the archive and return their parent path."""
    valid_df = archive_df.filter(F.col("folder").isin(*LEADERBOARD_FOLDERS))
    file_name = F.format_string("%d_%d.csv", SERIES, "file_id")
    return _restore_files(
        valid_df,
        out,
        "delivered_leaderboards",
        F.col("folder"),
        _series_bucket(),
        file_name,
    )


def _read_csv_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``path``, ``lines_before`` and ``csv_text`` for a folder's files, including empty ones.

    Files are never deleted from a restored folder, so its manifest is used to exclude stale ones.
    """
    parent_dir, name = posixpath.split(folder.rstrip("/"))
    parent_out = OutputFolder(spark, parent_dir or ".")
    chunks_df = read_text_chunks(spark, folder, ".csv").toDF(
        "path", LINES_BEFORE, "csv_text"
    )
    is_restored = parent_out.has(_listing(name))
    return (
        chunks_df.join(parent_out.read(_listing(name)), "path", "semi")
        if is_restored
        else chunks_df
    )


def _parse_daily_file_names(files_df: DataFrame) -> DataFrame:
    series_id, file_id, micros, role = (
        F.regexp_extract("path", _DAILY_FILE_PATTERN, i) for i in (1, 2, 3, 4)
    )
    received_at = F.timestamp_add(
        "MICROSECOND", micros.try_cast("bigint"), F.expr(_EPOCH)
    )
    return files_df.select(
        file_id.try_cast("bigint").alias("file_id"),
        series_id.try_cast("bigint").alias(SERIES),
        F.try_url_decode(F.translate(role, "~", "%")).alias("file_role"),
        received_at.alias("received_at"),
        LINES_BEFORE,
        "csv_text",
        F.col("path").alias("file_name"),
    )


def read_daily_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the text of a folder's daily files, with metadata parsed from the file names."""
    return _parse_daily_file_names(_read_csv_texts(spark, folder))


def watch_daily_files(
    spark: SparkSession,
    folder: str,
    files_per_batch: int,
    whole_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Stream the rows of ``read_daily_files`` as files arrive, ingesting each file only once.

    Files larger than ``whole_bytes`` are not opened. Their rows contain only the path, in
    ``large_file``, to be passed to ``read_large_daily_files``. The binary source is used because
    it opens a small file in a third of the time the text source takes.
    """
    stream_df = create_file_stream_reader(spark, files_per_batch).load(
        folder,
        "binaryFile",
        _BINARY_FILE_SCHEMA,
        pathGlobFilter="*.csv",
        recursiveFileLookup=True,
    )
    small_df = stream_df.filter(F.col("length") <= whole_bytes)
    large_df = stream_df.filter(F.col("length") > whole_bytes).select(
        F.col("path").alias(LARGE_FILE)
    )
    parsed_df = _parse_watched_file_names(
        small_df.select("path", F.lit(0), decode_utf8(F.col("content")))
    )
    return parsed_df.unionByName(large_df, allowMissingColumns=True)


def read_large_daily_files(
    spark: SparkSession, paths: Sequence[str], store: Store
) -> DataFrame:
    """Read the large files deferred by ``watch_daily_files``, splitting each across tasks."""
    return _parse_watched_file_names(read_large_files(spark, paths, store))


def _parse_watched_file_names(chunks_df: DataFrame) -> DataFrame:
    files_df = chunks_df.toDF("path", LINES_BEFORE, "csv_text")
    return _parse_daily_file_names(
        files_df.withColumn("path", F.substring_index("path", "/", -1))
    )


def read_series_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name``, ``series_id`` and ``csv_text`` from a CSV file or a folder of them.

    A numeric file name such as ``17.csv`` gives the series id. Otherwise the id is 1 for a single
    file, or a hash of the relative path for a file in a folder.
    """
    if not glob_paths(spark, path):
        raise FileNotFoundError(f"there is no file or folder {path}")
    fallback_id = (
        F.lit(1)
        if is_file(spark, path)
        else F.shiftrightunsigned(F.xxhash64("path"), 1)
    )
    parsed_id = F.regexp_extract("path", _SERIES_FILE_PATTERN, 1).try_cast("bigint")
    files_df = _read_csv_texts(spark, path).select(
        F.coalesce(parsed_id, fallback_id), "*"
    )
    return files_df.toDF(SERIES, "file_name", LINES_BEFORE, "csv_text")


def parse_delivered_lines(files_df: DataFrame) -> DataFrame:
    """Parse delivered files into lines, rejecting every line of a file with an invalid name."""
    reason = F.when(F.col(SERIES).isNull(), INVALID_FILE_NAME_REASON).otherwise(
        F.col("reason")
    )
    return parse_daily_lines(files_df).withColumn("reason", reason)


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return quarantine records for the rejected lines."""
    rejected_df = lines_df.filter("reason IS NOT NULL")
    return rejected_df.select("file_name", "file_id", "line_no", "line", "reason")


def read_leaderboard_files(spark: SparkSession, parent_dir: str) -> DataFrame:
    """Read the files in both leaderboard folders under ``parent_dir``; either may be missing.

    Files with an invalid name have a null series id.
    """
    series_id, file_id = (
        F.regexp_extract("path", _LEADERBOARD_FILE_PATTERN, i) for i in (1, 2)
    )
    files_df = _read_csv_texts(spark, parent_dir).select(
        file_id.try_cast("bigint").alias("file_id"),
        series_id.try_cast("bigint").alias(SERIES),
        F.substring_index("path", "/", 1).alias("folder"),
        LINES_BEFORE,
        "csv_text",
        F.col("path").alias("file_name"),
    )
    return files_df.filter(F.col("folder").isin(*LEADERBOARD_FOLDERS))


def get_misnamed_files(files_df: DataFrame) -> DataFrame:
    """Return quarantine records for files whose names cannot be parsed."""
    misnamed_df = files_df.filter(F.col(SERIES).isNull())
    return misnamed_df.select(
        "file_name", "csv_text", F.lit(INVALID_FILE_NAME_REASON).alias("reason")
    )


def leaderboard_lines(files_df: DataFrame) -> DataFrame:
    """Parse one leaderboard per series, preferring a file in ``reports`` even if it is empty."""
    folder = F.col("folder")
    priority = F.struct(folder == LEADERBOARD_FOLDERS[0], "file_id")
    selected_keys_df = (
        files_df.filter(folder.isin(*LEADERBOARD_FOLDERS) & F.col(SERIES).isNotNull())
        .groupBy(SERIES)
        .agg(F.max_by(F.struct(folder, "file_id"), priority).alias("file"))
        .select(SERIES, "file.*")
    )
    selected_files_df = files_df.join(
        selected_keys_df, selected_keys_df.columns, "semi"
    )
    return parse_report_lines(selected_files_df).select(
        SERIES, "line_no", "folder", MODEL, *SCORE_HEADERS
    )
