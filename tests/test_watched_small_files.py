"""Check that streaming ingestion packs many small files into few tasks."""

from datetime import datetime

from gridloom.sources.tables import get_input_schema
from gridloom.streaming import files


def test_micro_batch_packs_small_files_into_few_tasks(spark, tmp_path, monkeypatch):
    csv_text = "date,peak_demand_mw\n2024-01-01,5\n"
    received_at = datetime(2024, 1, 2)
    columns = ["file_id", "series_id", "file_role", "received_at", "csv_text"]
    rows = [(n, n, "merged", received_at, csv_text) for n in range(600)]
    archive_df = spark.createDataFrame(rows, get_input_schema("dataset_files", columns))
    monkeypatch.setattr(files, "read_table", lambda *_: archive_df)
    task_counts = []
    original_write = files._LargeFileLiveTable._sort_out_and_write

    def record_task_count_and_write(table, batch_df, batch_id):
        task_counts.append(batch_df._jdf.queryExecution().toRdd().getNumPartitions())
        original_write(table, batch_df, batch_id)

    monkeypatch.setattr(
        files._LargeFileLiveTable, "_sort_out_and_write", record_task_count_and_write
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8m")
    session.conf.set("spark.sql.files.minPartitionNum", "2")
    listing_parallelism = []
    original_watch = files.watch_daily_files

    def record_parallelism_and_watch(stream_session, *args):
        key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
        listing_parallelism.append(int(stream_session.conf.get(key)))
        return original_watch(stream_session, *args)

    monkeypatch.setattr(files, "watch_daily_files", record_parallelism_and_watch)
    assert files.stream_ingest_files(session, "", str(tmp_path)).count() == 600
    assert listing_parallelism == [spark.sparkContext.defaultParallelism]
    assert len(task_counts) == 3 and max(task_counts) < 30
