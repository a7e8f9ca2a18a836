"""Test text file I/O for any file size and Spark-supported file system, using synthetic data."""

import random
import uuid

import pytest
from gridloom.plans import accuracy
from gridloom.session import setting
from gridloom.sources import catalog
from gridloom.sources.deliveries import restore_daily_files, watch_daily_files
from gridloom.sources.outputs import OutputFolder
from gridloom.sources.tables import read_table
from gridloom.sources.text_files import (
    MAX_WHOLE_FILE_BYTES,
    read_text_chunks,
    write_texts,
)
from gridloom.streaming.files import REJECTED_LINES_QUARANTINE, track_daily_files
from tests.comparison import assert_matches_reference_query, assert_same_rows
from tests.interruption import stopped_after_writing
from tests.odd_rows import day

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
BINARY_FILE_MAX_LENGTH_KEY = "spark.sql.sources.binaryFile.maxLength"


@pytest.fixture
def mounted(spark, tmp_path):
    """Return a ViewFS URI for tmp_path that resolves only through Hadoop's mount table."""
    mount_table = f"mount{uuid.uuid4().hex}"
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set(f"fs.viewfs.mounttable.{mount_table}.link./in", tmp_path.as_uri())
    return f"viewfs://{mount_table}/in"


def test_streamed_large_file_is_read_in_chunks_and_ranked_by_received_time(
    spark, tmp_path, out
):
    input_dir = tmp_path / "inbox" / "a [b]"
    input_dir.mkdir(parents=True)
    lines = [f"{day(line_number % 3)},{line_number}" for line_number in range(2, 6001)]
    lines[5000 - 2] = "no date,1"
    (input_dir / "1_1_5_m*.csv").write_text("\n".join(["date,peak_demand_mw", *lines]))

    def ingest_and_collect_demand():
        live_table = track_daily_files(
            watch_daily_files(spark, str(input_dir.parent), 10, 1000), out
        )
        return [
            row.peak_demand_mw
            for row in live_table.catch_up().orderBy("obs_date").collect()
        ]

    with setting(spark, BINARY_FILE_MAX_LENGTH_KEY, "1000"), setting(
        spark, MAX_PARTITION_BYTES_KEY, "20000"
    ):
        with stopped_after_writing(REJECTED_LINES_QUARANTINE):
            ingest_and_collect_demand()
        (input_dir / "1_2_4_older.csv").write_text(
            f"date,peak_demand_mw\n{day(0)},1\n{day(3)},2"
        )
        (input_dir / "1_3_6_newer.csv").write_text(
            f"\ufeffdate,peak_demand_mw\n{day(1)},3"
        )
        assert ingest_and_collect_demand() == [6000, 3, 5999, 2]
    (rejected_row,) = out.read(REJECTED_LINES_QUARANTINE).collect()
    assert rejected_row[:4] == ("1_1_5_m*.csv", 1, 5000, "no date,1")


def test_streamed_rows_are_independent_of_large_file_threshold(
    spark, odd_dir, tmp_path, out
):
    input_dir = restore_daily_files(read_table(spark, odd_dir, "dataset_files"), out)
    rejected_dfs = []
    for max_whole_file_bytes in (0, MAX_WHOLE_FILE_BYTES):
        output_folder = OutputFolder(spark, tmp_path / str(max_whole_file_bytes))
        live_table = track_daily_files(
            watch_daily_files(spark, input_dir, 1000, max_whole_file_bytes),
            output_folder,
        )
        assert_matches_reference_query(
            live_table.catch_up().drop("received_at"), "stream_ingest_files", odd_dir
        )
        rejected_dfs.append(output_folder.read(REJECTED_LINES_QUARANTINE))
    assert_same_rows(*rejected_dfs)


@pytest.mark.parametrize("only_spark_reaches_it", [False, True])
def test_arbitrary_file_names_and_contents_round_trip(
    spark, tmp_path, mounted, only_spark_reaches_it
):
    folder = f"{mounted if only_spark_reaches_it else tmp_path}/a folder+é"
    texts = {"empty.csv": "", "a b/50%+é#=.csv": "x\r\n\n", "1/2/3.csv": "\ufeffdate\n"}
    for files in ({name: "replaced\n" for name in texts}, texts | {"other.txt": None}):
        write_texts(
            spark.createDataFrame(files.items(), "path string, text string"), folder
        )

    chunks_df = read_text_chunks(spark, folder, ".csv")

    assert sorted(chunks_df.collect()) == sorted(
        (name, 0, text) for name, text in texts.items()
    )


@pytest.mark.parametrize("job", [accuracy.read_leaderboards])
def test_jobs_support_viewfs_output_directory(spark, odd_dir, mounted, job):
    assert_matches_reference_query(
        job(spark, odd_dir, f"{mounted}/out"), job.__name__, odd_dir
    )
