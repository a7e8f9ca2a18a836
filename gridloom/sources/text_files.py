"""Read and write named text files with a header line on any file system that Spark supports.

Files are read as *chunks*. A small file is a single chunk and needs no shuffle. A large file is
split across tasks into multiple chunks, each of which repeats the header so it can be parsed on its
own. ``lines_before`` is the number of lines between the header and the chunk's first data line.
"""

import codecs
import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridloom.scratch import Store, materialize
from gridloom.session import setting
from gridloom.sources.filesystem import (
    get_qualified_uri,
    is_file,
    list_input_files,
    make_folder,
    glob_paths,
    move_file,
    delete_folder,
    write_new_file,
)

CHUNK_SCHEMA = "path string, lines_before bigint, text string"
MAX_WHOLE_FILE_BYTES = 4 << 20
LINES_PER_CHUNK = 2048

_BYTE_ORDER_MARK = "\ufeff"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_OPEN_COST_KEY = "spark.sql.files.openCostInBytes"
_SMALL_FILE_OPEN_COST_BYTES = 32 << 10


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap file listing tasks. Spark's default of one per path takes longer than the read itself."""
    return setting(
        spark, _LISTING_PARALLELISM_KEY, str(spark.sparkContext.defaultParallelism)
    )


@contextmanager
def packing_small_files(spark: SparkSession) -> Iterator[None]:
    """Pack many small files into each task for scans run, or streams started, in this context.

    Spark's default file open cost is 4 MB, so each task gets only a few kilobytes of small files,
    and the overhead of scheduling it and reporting to the driver outweighs the actual work.
    """
    with setting(
        spark, _OPEN_COST_KEY, str(_SMALL_FILE_OPEN_COST_BYTES)
    ), limit_listing_parallelism(spark):
        yield


def _uri_to_path(uri: Column) -> Column:
    path = F.regexp_replace(uri, r"\A[^/]*(//[^/]*)?|/\z", "")
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def decode_utf8(content: Column) -> Column:
    """Decode a file as UTF-8, stripping the BOM and replacing invalid bytes with U+FFFD."""
    text = F.make_valid_utf8(content.cast("string"))
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)


def _read_lines_with_offsets(text_df: DataFrame, path: Column) -> DataFrame:
    lines_df = text_df.select(
        path, "_metadata.file_size", "_metadata.file_block_start", "value"
    )
    return lines_df.toDF("path", "size", "split", "line")


def _group_lines_into_chunks(
    lines_df: DataFrame, store: Store = materialize
) -> DataFrame:
    """Build chunks from rows of ``line``, file ``path``, file ``size`` and ``split`` offset.

    A task reads its split sequentially, so the offset and a monotonically increasing ID order all
    lines of a file. The per-file window runs over chunk sizes only, not over individual lines.
    """
    numbered_df = lines_df.withColumn("number", F.monotonically_increasing_id())
    chunk_id = F.expr(f"number DIV {LINES_PER_CHUNK}").alias("run")
    keys = ["path", "split", "run"]
    chunks_df = numbered_df.groupBy("path", "size", "split", chunk_id).agg(
        F.sort_array(F.collect_list(F.struct("number", "line")))["line"].alias("lines"),
        F.count("*").alias("n_lines"),
        F.sum(F.octet_length("line") + 1).alias("n_bytes"),
    )
    # Materialize once, because a second scan could split the files at different offsets.
    chunks_df = store(chunks_df.withColumn("first_line", F.col("lines")[0]))
    file_window = Window.partitionBy("path").orderBy("split", "run")
    # A file with no trailing newline is one byte shorter than the sum of its lines, BOM aside.
    bytes_left = F.col("size") + 1 - F.sum("n_bytes").over(file_window)
    no_newline = F.lead("run").over(file_window).isNull() & bytes_left.isin(
        0, len(codecs.BOM_UTF8)
    )
    positions_df = chunks_df.select(
        *keys,
        (F.sum("n_lines").over(file_window) - F.col("n_lines")).alias("start"),
        F.first("first_line").over(file_window).alias("header"),
        F.when(~no_newline, "").alias("ending"),
    )
    return chunks_df.join(positions_df, keys).selectExpr(
        "path",
        "greatest(start - 1, 0) AS lines_before",
        r"make_valid_utf8(concat_ws('\n', if(start > 0, header, null), lines, ending)) AS text",
    )


def read_large_files(
    spark: SparkSession, paths: Sequence[str], store: Store
) -> DataFrame:
    """Read files as ``CHUNK_SCHEMA`` rows, split across tasks. Paths are literal, not globs."""
    escaped_paths = [re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", path) for path in paths]
    text_df = spark.read.text(escaped_paths, lineSep="\n")
    return _group_lines_into_chunks(
        _read_lines_with_offsets(text_df, _uri_to_path(F.col("_metadata.file_path"))),
        store,
    )


def read_text_chunks(
    spark: SparkSession,
    path: str,
    suffix: str,
    max_whole_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read a file, or recursively a folder's files ending in ``suffix``, as ``CHUNK_SCHEMA`` rows.

    The ``path`` column is relative to the folder. An empty file yields an empty chunk, and a
    missing folder yields no rows. Names starting with a dot or an underscore are skipped. The BOM
    is stripped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    if not glob_paths(spark, path):
        return spark.createDataFrame([], CHUNK_SCHEMA).limit(0)
    root, options = get_qualified_uri(spark, path), {}
    if is_file(spark, path):
        root = posixpath.dirname(root)
    else:
        options = {"pathGlobFilter": f"*{suffix}", "recursiveFileLookup": True}

    def to_relative(uri_col: str) -> Column:
        start = F.length(_uri_to_path(F.lit(root))) + 2
        return F.substr(_uri_to_path(F.col(uri_col)), start).alias("path")

    with limit_listing_parallelism(spark):
        files_df = spark.read.load(path, "binaryFile", **options)
    rel_path = to_relative("_metadata.file_path")
    whole_file_cols = [rel_path, F.lit(0).cast("bigint"), decode_utf8(F.col("content"))]
    chunks_df = files_df.filter(F.col("length") <= max_whole_bytes).select(
        whole_file_cols
    )

    is_large = F.col("_metadata.file_size") > max_whole_bytes
    if not files_df.filter(is_large).isEmpty():
        with limit_listing_parallelism(spark):
            lines_df = spark.read.text(path, lineSep="\n", **options).filter(is_large)
        chunks_df = chunks_df.union(
            _group_lines_into_chunks(_read_lines_with_offsets(lines_df, rel_path))
        )

    empty_files_df = (
        list_input_files(files_df)
        .select(to_relative("uri"))
        .join(files_df.select(rel_path), "path", "anti")
    )
    return chunks_df.union(empty_files_df.selectExpr("path", "0L", "''")).toDF(
        "path", "lines_before", "text"
    )


def _open(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a:", "s3:", 1))


def _is_arrow_accessible(uri: str) -> bool:
    try:
        filesystem, folder = _open(uri)
        return filesystem.get_file_info(folder).type == FileType.Directory
    except (pa.ArrowException, OSError):
        return False


def _write_with_arrow(files_df: DataFrame, uri: str) -> None:
    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _open(uri)
        for batch in batches:
            for path, text in zip(*batch.columns, strict=True):
                target = posixpath.join(root, path.as_py())
                filesystem.create_dir(posixpath.dirname(target))
                temp_path = posixpath.join(
                    posixpath.dirname(target), f".{uuid.uuid4().hex}"
                )
                with filesystem.open_output_stream(temp_path) as sink:
                    sink.write(text.as_buffer())
                filesystem.move(temp_path, target)
            yield batch.select(["path"])

    files_df.mapInArrow(write_batches, "path string").write.save(
        format="noop", mode="append"
    )


def _write_with_spark(files_df: DataFrame, folder: str) -> None:
    spark = files_df.sparkSession
    staging = f"{folder}/.{uuid.uuid4().hex}"
    hashed_df = files_df.withColumn("name", F.sha2("path", 256))
    stripped_text = F.regexp_replace("text", r"\n\z", "")
    try:
        hashed_df.select("name", stripped_text).write.partitionBy("name").text(
            staging, lineSep="\n"
        )
        for path, name, is_empty in hashed_df.selectExpr(
            "path", "name", "text = ''"
        ).toLocalIterator():
            if is_empty:
                write_new_file(spark, staged_path := f"{staging}/{name}", b"")
            else:
                (staged_path,) = glob_paths(spark, f"{staging}/name={name}/part-*")
            move_file(spark, staged_path, f"{folder}/{path}")
    finally:
        delete_folder(spark, staging)


def write_texts(files_df: DataFrame, folder: str) -> None:
    """Write each ``text`` to its ``path`` under ``folder``. Null text produces an empty file.

    Executors write to hidden temporary paths, so readers never see a partial file. Spark's writers
    cannot set file names, so PyArrow is used when it can access the folder. Otherwise Spark writes
    the files, ending each with a newline, and the driver renames them one by one.
    """
    make_folder(files_df.sparkSession, folder)
    text = F.coalesce("text", F.lit(""))
    uri = get_qualified_uri(files_df.sparkSession, folder)
    # Reading strips one BOM, so text that starts with a BOM needs a second one to round-trip.
    extra_bom = F.when(text.startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK).otherwise(
        ""
    )
    files_df = files_df.select("path", F.concat(extra_bom, text).alias("text"))
    if _is_arrow_accessible(uri):
        _write_with_arrow(files_df, uri)
    else:
        _write_with_spark(files_df, folder)
