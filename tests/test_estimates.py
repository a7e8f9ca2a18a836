"""Test that quantile sketches and random samples meet their error bounds and ignore row order."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from gridloom.plans.accuracy import approx_error_quantiles
from gridloom.plans.climate import future_weather
from gridloom.plans.renewables import approx_area_quantiles
from gridloom.schema import WEATHER
from gridloom.settings import WEATHER_LIMITS
from tests.comparison import assert_same_rows, run_reference_query, run_sql, to_pandas


def assert_quantiles_within_tolerance(result_df, values, group_keys):
    groups = {
        key: np.sort(group.value) for key, group in values.dropna().groupby(group_keys)
    }
    estimates = to_pandas(result_df).set_index(group_keys)
    assert sorted(estimates.index) == sorted(groups)
    for key, (count, *quantiles) in zip(estimates.index, estimates.to_numpy()):
        assert count == len(groups[key])
        assert quantiles == sorted(quantiles)
        for name, estimate in zip(estimates.columns[1:], quantiles):
            ranks = np.flatnonzero(np.isclose(groups[key], estimate, 1e-9, 1e-9)) + 1
            assert np.abs(ranks - int(name[1:]) / 100 * count).min() <= count / 1000 + 1


def test_area_quantiles_are_within_tolerance(spark, mixed_dir):
    potentials = run_reference_query("day_potentials", mixed_dir)
    values = potentials.assign(
        obs_year=potentials.obs_date.map(lambda obs_date: obs_date.year)
    ).melt(
        ["area_id", "obs_year"],
        ["peak_demand_mw", "temperature_2m_c", "demand_gap_mw"],
        "column_name",
    )
    group_keys = ["area_id", "obs_year", "column_name"]
    assert_quantiles_within_tolerance(
        approx_area_quantiles(spark, mixed_dir), values, group_keys
    )


def test_error_quantiles_are_within_tolerance(spark, mixed_dir):
    actuals = run_reference_query("days", mixed_dir).rename(
        columns={"obs_date": "target_date"}
    )
    joined = (
        run_reference_query("forecast_runs", mixed_dir)
        .merge(actuals)
        .query("peak_demand_mw != 0")
    )
    values = joined[["model_name"]].assign(
        lead_days=(joined.target_date - joined.issued_at.dt.date).map(
            lambda delta: delta.days
        ),
        value=100 * (joined.peak_demand_mw - joined.predicted) / joined.peak_demand_mw,
    )
    group_keys = ["model_name", "lead_days"]
    assert_quantiles_within_tolerance(
        approx_error_quantiles(spark, mixed_dir), values, group_keys
    )


@pytest.fixture(scope="module")
def drawn(spark, mixed_dir):
    return to_pandas(future_weather(spark, mixed_dir))


def test_future_weather_is_normally_distributed_around_climatology(drawn, mixed_dir):
    joined = drawn.merge(run_reference_query("climatology", mixed_dir), how="left")
    z_scores = joined[[]].copy()
    for name in WEATHER:
        value = joined[name]
        mean = joined[f"{name}_mean"]
        std = joined[f"{name}_std"]
        low, high = WEATHER_LIMITS[name]
        assert (value.isna() == mean.isna()).all()
        assert value.dropna().between(low, high).all()
        np.testing.assert_allclose(value[std.isna()], mean[std.isna()].clip(low, high))
        within_limits = (std > 1e-6) & (mean - std > low) & (mean + std < high)
        z_scores[name] = z = ((value - mean) / std)[within_limits]
        assert (z > 0).mean() == pytest.approx(0.5, abs=0.03)
        assert (z.abs() < 1).mean() == pytest.approx(0.683, abs=0.03)
        assert z.abs().max() < 7
    np.testing.assert_allclose(z_scores.corr(), np.eye(len(WEATHER)), atol=0.06)


def test_future_weather_is_deterministic_per_series(spark, drawn, mixed_dir, tmp_path):
    single_series = pq.read_table(
        f"{mixed_dir}/grid_daily.parquet", filters=[("series_id", "=", 1)]
    )
    duplicated = pa.concat_tables([single_series.sort_by("obs_date"), single_series])
    pq.write_table(duplicated, tmp_path / "grid_daily.parquet")
    assert_same_rows(future_weather(spark, str(tmp_path)), drawn[drawn.series_id == 1])
