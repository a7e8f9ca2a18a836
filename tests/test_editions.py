"""Test that jobs sharing an output folder read the same daily data, regardless of order or settings."""

import inspect
from pathlib import Path

import pandas as pd
import pytest

from gridloom.__main__ import main
from gridloom.plans import dashboards, ingest, renewables
from gridloom.schema import DEMAND
from gridloom.settings import DEFAULT_SETTINGS
from gridloom.sources import catalog
from gridloom.sources.editions import HISTORY, DailyTable
from gridloom.sources.outputs import Table
from gridloom.sources.tables import empty_table, read_daily_table
from tests.odd_rows import (
    to_input_table,
    day,
    generate_history,
    make_timestamp,
    write_tables,
)

MORE_SOLAR_SETTINGS = DEFAULT_SETTINGS.changed({"solar_installed_mw": 6001})


def message(message_id, day_offset, demand, series_id=1):
    metadata = {"message_id": message_id, "received_at": make_timestamp(message_id)}
    return metadata | {
        "series_id": series_id,
        "obs_date": day_offset and day(day_offset),
        DEMAND: demand,
    }


def refresh(table, *messages):
    load_df = table.spark.createDataFrame(to_input_table("load_feed", list(messages)))
    return table.refresh(empty_table(table.spark, "weather_feed"), load_df)


def replace(table, rows, fingerprint):
    return table.replace(
        table.spark.createDataFrame(to_input_table("grid_daily", rows)), fingerprint
    )


def collect_demand_by_day(table):
    rows = read_daily_table(table.spark, table.current().inputs, [DEMAND]).collect()
    return {
        (series_id, (date - day(0)).days): demand for series_id, date, demand in rows
    }


def list_success_markers(out):
    return sorted(Path(out.root).glob("*/v*/_SUCCESS"))


def test_refresh_rewrites_only_affected_year_partition_and_survives_input_change(
    spark, tmp_path, out
):
    data_dir = write_tables(
        tmp_path, grid_daily=generate_history(1, 60, **{DEMAND: 5.0})
    )
    table = DailyTable(spark, data_dir, out.root)
    editions = [
        table.current(),
        refresh(table, message(1, 1, 1.0), message(2, 50, 2.0)),
    ]
    editions.append(refresh(table, message(1, 1, 1.0), message(3, 70, None)))
    assert [
        partition.name for partition in Path(out.location(HISTORY)).glob("part=*")
    ] == ["part=2024"]

    write_tables(tmp_path, grid_daily=generate_history(1, 3, **{DEMAND: 6.0}))
    editions.append(table.current())

    assert collect_demand_by_day(table) == {
        (1, 0): 6,
        (1, 1): 1,
        (1, 2): 6,
        (1, 50): 2,
        (1, 70): None,
    }
    assert [edition.kind for edition in editions] == ["input", *["refreshed"] * 3]
    assert len({edition.version for edition in [*editions, table.current()]}) == 4


def test_import_overwrites_all_rows_and_persists_until_reset(spark, tmp_path, out):
    data_dir = write_tables(tmp_path, grid_daily=generate_history(1, 60))
    table = DailyTable(spark, data_dir, out.root)
    imported_rows = generate_history(2, 1, first=900, **{DEMAND: 7.0})
    refresh(table, message(1, 1, 1.0))
    imported_edition = replace(table, imported_rows, "own")
    write_tables(tmp_path, grid_daily=generate_history(3, 1, **{DEMAND: 3.0}))
    assert collect_demand_by_day(table) == {(2, 900): 7}

    assert refresh(table, message(2, 5, 8.0, series_id=2)).kind == "refreshed"
    assert collect_demand_by_day(table) == {(2, 900): 7, (2, 5): 8}
    assert read_daily_table(spark, table.before_feeds().inputs).count() == 1

    for _ in range(2):
        assert replace(table, imported_rows, "own").version == imported_edition.version
    assert (
        collect_demand_by_day(table) == {(2, 900): 7}
        and len(out.versions(HISTORY)) == 4
    )

    replace(table, [], "none")
    assert collect_demand_by_day(table) == {}
    main(["reset", out.root])
    assert collect_demand_by_day(table) == {(3, 0): 3}


def test_dashboard_recomputes_stale_report_with_original_report_settings(
    spark, tmp_path, out
):
    data_dir = write_tables(tmp_path, grid_daily=generate_history(1, 5))
    zero_capacity_settings = DEFAULT_SETTINGS.changed(
        {"solar_installed_mw": 0, "wind_installed_mw": 0}
    )
    renewables.renewable_potential(spark, data_dir, out.root, zero_capacity_settings)
    refresh(DailyTable(spark, data_dir, out.root), message(1, 4, 1234.0))

    (kpis,) = dashboards.expert_dashboard_kpis(spark, data_dir, out.root).collect()

    assert (kpis.latest_demand_mw, kpis.latest_renewable_mw) == (1234, 0)
    assert kpis.latest_intensity_g_per_kwh is None


def test_upsert_diffs_against_original_data_and_retains_quarantined_rows(
    spark, tmp_path, out
):
    data_dir = write_tables(
        tmp_path, grid_daily=generate_history(1, 2), series_registry=[]
    )
    refresh(DailyTable(spark, data_dir, out.root), message(1, 1, 1.0))
    for feed in (
        [message(1, 1, 1.0), message(2, None, 2.0)],
        [],
        [message(2, None, 2.0)] * 2,
    ):
        write_tables(tmp_path, load_feed=feed)
        upserted_df = ingest.upsert_load_corrections(spark, data_dir, out.root)
        assert [
            row.message_id for row in out.read(catalog.UNDATED_CORRECTIONS).collect()
        ] == [2]
    assert sorted(row.change_type for row in upserted_df.collect()) == [
        "unchanged",
        "updated",
    ]
