"""Test that incremental updates recompute only changed series and match a full recompute."""

import pytest
from gridloom.plans.renewables import make_potentials
from gridloom.schema import DEMAND, SERIES
from gridloom.settings import DEFAULT_SETTINGS
from gridloom.sources import catalog, workspace
from gridloom.sources.editions import DailyTable
from gridloom.sources.workspace import Workspace, open_workspace
from tests.comparison import assert_same_rows
from tests.odd_rows import generate_history, write_tables
from tests.test_editions import MORE_SOLAR_SETTINGS, message, refresh, replace

SERIES_IDS = {1, 2, 3, 4, 5}


def make_daily_rows(**measures):
    return [
        row
        for series_id in SERIES_IDS
        for row in generate_history(series_id, 60, **measures)
    ]


@pytest.fixture
def table(spark, tmp_path, out):
    """Return the daily table of an output folder with precomputed potentials for five series."""
    data_dir = write_tables(tmp_path, grid_daily=make_daily_rows(), weather_feed=[])
    make_potentials(open_workspace(spark, data_dir, out.root))
    return DailyTable(spark, data_dir, out.root)


def get_last_written_series(out, output_table):
    """Return the series IDs in the files from an output table's latest write."""
    written_df = out.spark.read.load(
        out.location(output_table), output_table.format, header=True
    )
    return {int(series_id) for (series_id,) in written_df.select(SERIES).collect()}


def refresh_and_verify_potentials(table, settings=DEFAULT_SETTINGS):
    """Update the potentials, check them against a full recompute, and return the series IDs written."""
    incremental_workspace = open_workspace(
        table.spark, table.data_dir, table.out.root, settings
    )
    fresh_workspace = Workspace(
        table.spark, None, incremental_workspace.edition, settings
    )
    assert_same_rows(
        make_potentials.current(incremental_workspace), make_potentials(fresh_workspace)
    )
    assert make_potentials.is_done(incremental_workspace)
    return get_last_written_series(incremental_workspace, catalog.POTENTIALS)


def test_incremental_updates_accumulate_until_half_of_series_change(table):
    written_series = []
    for message_id, series_id in enumerate([1, 2, 3, 1], start=1):
        refresh(table, message(message_id, 10, float(message_id), series_id))
        written_series.append(refresh_and_verify_potentials(table))
    assert written_series == [{1}, {1, 2}, SERIES_IDS, {1}]


def test_first_refresh_with_only_undated_messages_writes_no_series(table):
    refresh(table, message(1, None, 1.0))
    assert refresh_and_verify_potentials(table) == set()


def test_changed_settings_or_too_many_changed_series_trigger_full_recompute(
    table, monkeypatch
):
    refresh(table, message(1, 10, 1.0))
    assert refresh_and_verify_potentials(table, MORE_SOLAR_SETTINGS) == SERIES_IDS

    monkeypatch.setattr(workspace, "MAX_AMENDED_SERIES", 1)
    refresh(table, message(2, 10, 2.0), message(3, 10, 3.0, series_id=2))
    assert refresh_and_verify_potentials(table, MORE_SOLAR_SETTINGS) == SERIES_IDS


def test_reset_removes_incrementally_added_series(table):
    refresh(table, message(1, 10, 1.0, series_id=9))
    assert refresh_and_verify_potentials(table) == {9}

    table.reset()
    refresh(table, message(2, 10, 2.0))
    assert refresh_and_verify_potentials(table) == {1}


def test_changed_base_data_triggers_full_recompute(tmp_path, table):
    refresh(table, message(1, 10, 1.0))
    write_tables(tmp_path, grid_daily=make_daily_rows(**{DEMAND: 6.0}))
    assert refresh_and_verify_potentials(table) == SERIES_IDS

    replace(table, make_daily_rows(**{DEMAND: 7.0}), "own")
    refresh(table, message(2, 10, 2.0))
    assert refresh_and_verify_potentials(table) == SERIES_IDS
