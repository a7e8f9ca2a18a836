"""Check that each series' trailing days are selected without scanning or shuffling older rows."""

import random

import pyarrow.parquet as pq
import pytest

from gridloom.operators import selection
from gridloom.schema import DEMAND
from gridloom.sources.tables import read_recent_days
from tests.comparison import get_physical_plan
from tests.odd_rows import to_input_table, day, generate_history


def corrupt_column(path, column_name):
    """Deliberately corrupt one column of a Parquet file, so that any read of it fails."""
    metadata = pq.read_metadata(path)
    chunk = metadata.row_group(0).column(metadata.schema.names.index(column_name))
    with open(path, "r+b") as file:
        file.seek(chunk.dictionary_page_offset)
        file.write(b"\xff" * chunk.total_compressed_size)


def test_skips_out_of_range_files_and_retains_series_that_end_early(spark, tmp_path):
    rows = generate_history(1, 1900, first=-1000) + generate_history(2, 100, first=-900)
    table_dir = tmp_path / "grid_daily.parquet"
    table_dir.mkdir()
    for year in range(2021, 2027):
        year_rows = [row for row in rows if row["obs_date"].year == year]
        pq.write_table(
            to_input_table("grid_daily", year_rows), table_dir / f"{year}.parquet"
        )
    for year in range(2022, 2026):
        corrupt_column(table_dir / f"{year}.parquet", DEMAND)

    recent_df = read_recent_days(spark, str(tmp_path), [DEMAND], 30)

    expected_rows = rows[1900 - 31 : 1900] + rows[-31:]
    assert sorted(recent_df.collect()) == [
        (r["series_id"], r["obs_date"], r[DEMAND]) for r in expected_rows
    ]
    with pytest.raises(Exception, match="2025.parquet"):
        read_recent_days(spark, str(tmp_path), [DEMAND], 300).collect()


@pytest.mark.parametrize(
    ("n_days", "max_listed"), [(0, 1000), (9, 1000), (9, 20), (400, 0)]
)
def test_matches_naive_filter_for_arbitrary_series_end_dates(spark, n_days, max_listed):
    rng, rows = random.Random(1), []
    for series_id in range(-40, 60):
        end_offset = rng.choice([5000, rng.randrange(-30_000, 5000)])
        rows += [
            (series_id, day(end_offset - rng.randrange(30)), None) for _ in range(25)
        ]
    last_dates = {series_id: date for series_id, date, _ in sorted(set(rows))}
    daily_df = spark.createDataFrame(
        rows, "series_id long, obs_date date, value double"
    )

    trailing_df = selection.trailing_days(daily_df, n_days, max_listed)

    assert sorted(trailing_df.collect()) == sorted(
        {r for r in rows if (last_dates[r[0]] - r[1]).days <= n_days}
    )


def test_deduplicates_hot_key_before_shuffle(spark):
    duplicates_df = spark.range(50_000).selectExpr(
        "1L AS series_id", "DATE '2024-01-01' AS obs_date"
    )
    trailing_df = selection.trailing_days(duplicates_df, 90)
    assert (
        "HashAggregate" in get_physical_plan(trailing_df) and trailing_df.count() == 1
    )
    assert selection.trailing_days(duplicates_df.limit(0), 90).collect() == []
