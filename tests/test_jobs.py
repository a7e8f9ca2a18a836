"""Test job input validation, side outputs, recovery after interruption and the CLI."""

import logging
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from gridloom.__main__ import main
from gridloom.definitions import load_sql_definition
from gridloom.jobs import discover_jobs
from gridloom.plans import ingest, renewables
from gridloom.schema import INPUT_TABLES, MissingColumnsError
from gridloom.sources import catalog
from gridloom.sources.csv_import import read_daily_csv
from gridloom.sources.deliveries import (
    leaderboard_lines,
    read_daily_files,
    read_leaderboard_files,
    restore_daily_files,
)
from gridloom.sources.tables import read_table
from tests.comparison import assert_same_rows, run_reference_query, run_sql, to_pandas
from tests.interruption import stopped_after_writing
from tests.odd_rows import (
    to_input_table,
    generate_history,
    make_edge_case_tables,
    write_tables,
)


@pytest.mark.parametrize(
    ("job", "absent"),
    [
        (
            renewables.renewable_potential,
            ["solar_irradiance_kwh_m2", "wind_speed_10m_ms"],
        ),
    ],
)
def test_missing_columns_are_reported_before_any_write(
    spark, tmp_path, out, job, absent
):
    table = to_input_table("grid_daily", generate_history(1, 3)).drop_columns(absent)
    pq.write_table(table, tmp_path / "grid_daily.parquet")
    with pytest.raises(MissingColumnsError, match=", ".join(absent)):
        job(spark, str(tmp_path), out.root)
    assert not Path(out.root).exists()


def test_archived_files_round_trip_unchanged(spark, odd_dir, out):
    archive_df = read_table(spark, odd_dir, "dataset_files")
    restored_df = read_daily_files(spark, restore_daily_files(archive_df, out))
    assert_same_rows(
        restored_df.drop("file_name", "lines_before"),
        archive_df.fillna("", ["csv_text"]),
    )


def test_each_line_is_ingested_or_quarantined_exactly_once_after_rerun(
    spark, odd_dir, out
):
    for _ in range(2):
        accepted_df = ingest.ingest_daily_files(spark, odd_dir, out.root)
    rejected_df = out.read(catalog.REJECTED_LINES)
    keys = ["file_id", "line_no"]

    all_lines = run_reference_query("file_lines", odd_dir)[keys]
    assert_same_rows(
        accepted_df.select(keys).union(rejected_df.select(keys)), all_lines
    )
    reasons = {row.line: row.reason for row in rejected_df.collect()}
    assert reasons["2024-01-03,3,a,b"] == "more fields than the header"
    assert reasons["2024-02-30,5"] == "no valid date"
    assert (Path(out.location(catalog.INGESTED_DAILY)) / "file_role=train").is_dir()


def test_misnamed_and_undecodable_files_are_quarantined(spark, tmp_path, out):
    # Synthetic files; the first contains deliberately corrupted bytes.
    (tmp_path / "7_1_0_train.csv").write_bytes(
        b"date,population\n\xff\xfe\n2024-01-01,\xc3\n"
    )
    (tmp_path / "notes.csv").write_text("date\n2024-01-02\n")
    rows = ingest.ingest_files(read_daily_files(spark, str(tmp_path)), out).collect()
    assert [(row.series_id, row.line_no, row.population) for row in rows] == [
        (7, 3, None)
    ]
    assert dict(
        out.read(catalog.REJECTED_LINES).select("file_name", "reason").collect()
    ) == {
        "7_1_0_train.csv": "no valid date",
        "notes.csv": "file name not understood",
    }


def test_missing_leaderboard_folders_are_ignored(spark, tmp_path):
    assert leaderboard_lines(
        read_leaderboard_files(spark, str(tmp_path / "nowhere"))
    ).isEmpty()
    (tmp_path / "root").mkdir()
    (tmp_path / "root" / "7_1.csv").write_text(",MAPE\nmade-up model,2.5\n")
    (line,) = leaderboard_lines(read_leaderboard_files(spark, str(tmp_path))).collect()
    assert (line.series_id, line.folder, line.mape) == (7, "root", 2.5)


def test_undated_messages_from_both_feeds_are_quarantined(spark, odd_dir, out):
    ingest.build_merged_dataset(spark, odd_dir, out.root)
    counts = out.read(catalog.UNDATED_MESSAGES).groupBy("feed_name").count().collect()
    assert dict(counts) == {"weather": 2, "load": 2}


def test_corrections_upsert_handles_any_batching_replays_and_interruption(
    spark, odd_dir, tmp_path, out
):
    tables = make_edge_case_tables()
    feed = tables["load_feed"]
    first_batch = feed[1::2]
    second_batch = feed[::-2] + feed[::2]
    data_dir = write_tables(tmp_path / "data", **{**tables, "load_feed": first_batch})
    with stopped_after_writing(catalog.UNDATED_CORRECTIONS):
        ingest.upsert_load_corrections(spark, data_dir, out.root)
    for batch in (first_batch, second_batch, first_batch):
        write_tables(tmp_path / "data", load_feed=batch)
        merged_df = ingest.upsert_load_corrections(spark, data_dir, out.root)

    assert_same_rows(
        merged_df, run_sql(load_sql_definition("upsert_load_corrections"), odd_dir)
    )
    assert len(list(Path(out.root).glob("corrected_daily/*/part=2024"))) == 1

    # Earlier corrections still apply to a new daily table that is missing entire years.
    tables["grid_daily"] = [
        row for row in tables["grid_daily"] if row["obs_date"].year > 2024
    ]
    expected = run_reference_query(
        "upsert_load_corrections", write_tables(tmp_path / "new", **tables)
    )
    new_dir = write_tables(tmp_path / "new", load_feed=[])
    assert_same_rows(ingest.upsert_load_corrections(spark, new_dir, out.root), expected)


def test_single_grid_csv_is_read_with_daily_schema(spark, tmp_path):
    # Synthetic file with an unnamed date column, a padded column name and a non-numeric value.
    path = tmp_path / "grid.csv"
    path.write_text(", peak_demand_mw ,note\n2024-01-01,5.5,a\n2024-01-02,n/a,b\n")
    df = read_daily_csv(spark, str(path), series_id=7, area_id=3)
    assert dict(df.dtypes) == INPUT_TABLES["grid_daily"]
    actual = [
        (r.series_id, r.area_id, r.obs_date.day, r.peak_demand_mw) for r in df.collect()
    ]
    assert actual == [(7, 3, 1, 5.5), (7, 3, 2, None)]


def test_cli_reports_missing_model_in_one_line(spark, small_dir, out, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["run", "forecast_week_ahead", small_dir, out.root])
    assert (
        capsys.readouterr().err
        == f"gridloom: {out.root} holds no finished hybrid_model\n"
    )


def test_cli_lists_every_job_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_jobs().keys()


@pytest.mark.parametrize(
    "name",
    [
        "ingest_daily_files",
        "upsert_load_corrections",
        "update_leaderboard",
        "stream_forecast_errors",
    ],
)
def test_empty_inputs_produce_empty_results(spark, tmp_path, name):
    data_dir = write_tables(tmp_path, **dict.fromkeys(INPUT_TABLES, []))
    assert discover_jobs()[name](spark, data_dir).isEmpty()
