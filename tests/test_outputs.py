"""Test publishing, overwriting and upserting tables, and recovery from interrupted writes."""

import threading
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from gridloom.operators.revisions import keep_latest
from gridloom.scratch import new_scratch_path
from gridloom.sources import outputs
from gridloom.sources.outputs import OutputFolder, Table

SCHEMA = "year int, name string, revision int"
UNPARTITIONED_TABLE = Table("whole", SCHEMA)
PARTITIONED_TABLE = Table("yearly", SCHEMA, part="year")


def upsert_rows(out, table, *rows):
    return out.upsert(
        table,
        out.spark.createDataFrame(list(rows), SCHEMA),
        lambda existing_df, new_df: keep_latest(
            existing_df.unionByName(new_df), ["year", "name"], ["revision"]
        ),
    )


def content(out, table):
    return sorted(map(tuple, out.read(table).collect()))


def list_folders(out, pattern):
    return sorted(
        str(path.relative_to(out.root)) for path in Path(out.root).glob(pattern)
    )


def test_missing_table_is_empty_with_schema_and_raises_without(out):
    assert not out.has(UNPARTITIONED_TABLE)
    assert out.read(UNPARTITIONED_TABLE).columns == [
        "year",
        "name",
        "revision",
    ] and not content(out, UNPARTITIONED_TABLE)
    with pytest.raises(FileNotFoundError, match="undeclared"):
        out.read(Table("undeclared"))


def test_output_path_with_glob_characters_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="pattern"):
        OutputFolder(spark, tmp_path / "results [new]")


def test_publish_can_overwrite_its_source_table(out):
    upsert_rows(out, UNPARTITIONED_TABLE, (2024, "a", 1), (2025, "b", 1))
    out.publish(
        UNPARTITIONED_TABLE, out.read(UNPARTITIONED_TABLE).filter("year = 2025")
    )
    assert content(OutputFolder(out.spark, out.root), UNPARTITIONED_TABLE) == [
        (2025, "b", 1)
    ]


@pytest.mark.parametrize("table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE])
def test_uncommitted_write_leaves_previous_version_current(out, table):
    upsert_rows(out, table, (2024, "a", 1))
    failing_df = out.read(table).withColumn(
        "revision", F.raise_error("stopped").cast("int")
    )
    with pytest.raises(PySparkException, match="stopped"):
        out.publish(table, failing_df)
    upsert_rows(out, table, (2024, "a", 2))
    (Path(out.location(table)) / "_SUCCESS").unlink()
    assert content(out, table) == [(2024, "a", 1)]

    upsert_rows(out, table, (2024, "b", 1))
    assert content(out, table) == [(2024, "a", 1), (2024, "b", 1)]


def test_publish_all_propagates_concurrent_write_failure(spark, out):
    valid_df = spark.createDataFrame([(2024, "a", 1)], SCHEMA)
    failing_df = valid_df.withColumn("revision", F.raise_error("stopped").cast("int"))
    with pytest.raises(PySparkException, match="stopped"):
        out.publish_all({UNPARTITIONED_TABLE: valid_df, PARTITIONED_TABLE: failing_df})
    assert out.has(UNPARTITIONED_TABLE) and not out.has(PARTITIONED_TABLE)


def test_concurrent_writers_get_distinct_versions(spark, out, monkeypatch):
    n_writers, make_folder = 4, outputs.make_folder
    barrier = threading.Barrier(n_writers, timeout=60)

    def make_folder_after_barrier(session, path):
        if "/v00000001/" in path:
            barrier.wait()
        make_folder(session, path)

    def write(writer_id):
        df = spark.createDataFrame([(2024, "a", writer_id)], SCHEMA)
        return OutputFolder(spark, out.root).publish(UNPARTITIONED_TABLE, df)

    monkeypatch.setattr(outputs, "make_folder", make_folder_after_barrier)
    with ThreadPoolExecutor(n_writers) as pool:
        published_dfs = list(pool.map(write, range(n_writers)))

    assert [df.collect() for df in published_dfs] == [
        [(2024, "a", n)] for n in range(n_writers)
    ]
    assert [
        out.read(UNPARTITIONED_TABLE, version).count()
        for version in out.versions(UNPARTITIONED_TABLE)
    ] == [1] * n_writers


@pytest.mark.parametrize("table", [UNPARTITIONED_TABLE, PARTITIONED_TABLE])
def test_upsert_preserves_rows_from_concurrent_writer(spark, out, table):
    concurrent_writers = [OutputFolder(spark, out.root)]

    def merge(existing_df, new_df):
        if concurrent_writers:
            upsert_rows(concurrent_writers.pop(), table, (2024, "theirs", 1))
        return existing_df.unionByName(new_df)

    out.upsert(table, spark.createDataFrame([(2024, "ours", 1)], SCHEMA), merge)

    assert content(out, table) == [(2024, "ours", 1), (2024, "theirs", 1)]
    assert len(out.versions(table)) == 2


def test_lineage_records_input_version_at_read_time(spark, out):
    result_table = Table("result", SCHEMA, made_from=("setting", UNPARTITIONED_TABLE))
    job_out = OutputFolder(spark, out.root, {"setting": [1, 2]})
    upsert_rows(out, UNPARTITIONED_TABLE, (2024, "a", 1))
    input_df = job_out.read(UNPARTITIONED_TABLE)
    upsert_rows(out, UNPARTITIONED_TABLE, (2024, "a", 2))

    job_out.publish(result_table, input_df)
    assert job_out.origin(job_out.location(result_table)) == {
        "setting": [1, 2],
        "whole": "v00000001",
    }
    assert not job_out.is_current(result_table)

    job_out.publish(result_table, job_out.read(UNPARTITIONED_TABLE))
    assert job_out.is_current(result_table)
    assert not OutputFolder(spark, out.root, {"setting": [1, 3]}).is_current(
        result_table
    )


def test_upsert_rewrites_only_affected_partitions(out):
    upsert_rows(out, PARTITIONED_TABLE, (2023, "a", 1), (2024, "a", 5), (2024, "b", 1))
    rewritten_df = upsert_rows(
        out, PARTITIONED_TABLE, (2024, "a", 2), (2024, "b", 2), (2025, "a", 1)
    )
    upsert_rows(out, PARTITIONED_TABLE)

    assert {row.year for row in rewritten_df.collect()} == {2024, 2025}
    assert list_folders(out, "*/*/part=2023") == ["yearly/v00000001/part=2023"]
    assert content(out, PARTITIONED_TABLE) == [
        (2023, "a", 1),
        (2024, "a", 5),
        (2024, "b", 2),
        (2025, "a", 1),
    ]


def test_discard_superseded_deletes_only_expired_versions_from_current_run(out):
    earlier_run = OutputFolder(out.spark, out.root)
    for table in (UNPARTITIONED_TABLE, PARTITIONED_TABLE):
        upsert_rows(earlier_run, table, (2024, "a", 1))
        upsert_rows(out, table, (2023, "a", 2), (2024, "a", 2))
        for revision in (3, 4, 5):
            upsert_rows(out, table, (2024, "a", revision))

    out.discard_superseded(keep=1)

    assert (
        content(out, UNPARTITIONED_TABLE)
        == content(out, PARTITIONED_TABLE)
        == [(2023, "a", 2), (2024, "a", 5)]
    )
    assert list_folders(out, "whole/*") == [f"whole/v0000000{n}" for n in (1, 4, 5)]
    assert list_folders(out, "yearly/*/part=*") == [
        f"yearly/v0000000{n}/part={year}"
        for n, year in {1: 2024, 2: 2023, 4: 2024, 5: 2024}.items()
    ]


def test_csv_round_trip_preserves_special_strings_and_numbers(spark, out):
    names = [
        "",
        " a ",
        'b,"c"',
        "d\r\ne\nf",
        "g\\",
        '\\"',
        "#h",
        "NaN",
        "null",
        "需要 é",
        None,
    ]
    rows = [(i, name, 0.1 * i if i % 2 else None) for i, name in enumerate(names)]
    table = Table("names", "id int, name string, value double", "csv", free_text=True)
    out.publish(table, spark.createDataFrame(rows, table.schema))
    assert content(out, table) == rows


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    session = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session).startswith("hdfs:///shared/gridloom-")
    assert new_scratch_path(session) != new_scratch_path(session)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(make_cluster_session({}))
