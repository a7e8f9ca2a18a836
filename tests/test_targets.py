"""Check the emission and coverage target searches against brute-force calculations."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from gridloom.operators import targets
from gridloom.schema import GENERATION, SHARES
from tests.odd_rows import to_input_table, day, generate_history

EMISSION_FACTORS = np.array([950, 450, 24, 12, 41, 11])


def compute_emissions_per_shift(daily_pdf):
    shifts = np.arange(10_001) / 10_000
    totals = np.zeros(10_001)
    for generation, *shares in daily_pdf[[GENERATION, *SHARES]].to_numpy():
        mix = np.tile(shares, (len(shifts), 1))
        mix[:, 0] = np.maximum(shares[0] - shifts, 0)
        mix[:, 4:] += np.outer(shifts, shares[4:]) / sum(shares[4:])
        totals += generation * (mix @ EMISSION_FACTORS) / mix.sum(axis=1) / 1000
    return totals


def test_finds_target_met_only_between_whole_percentage_points(spark):
    rows = generate_history(
        1, 5, **dict(zip(SHARES, (0.0067, 0.0, 0.0, 0.99, 0.0033, 0.0)))
    )
    totals = compute_emissions_per_shift(pd.DataFrame(rows))
    feasible_indices = np.flatnonzero(totals <= totals[0] * 0.67)
    assert 0 < feasible_indices[0] <= feasible_indices[-1] < 100

    daily_df = spark.createDataFrame(to_input_table("grid_daily", rows))
    assert (
        targets.shift_for_emission_target(daily_df, 0.67).first().shift_pp
        == feasible_indices[0] / 100
    )


@pytest.mark.parametrize("target", [0.05, 0.8, 0.97])
def test_capacity_multiple_meets_coverage_target_exactly(spark, target):
    rng = np.random.default_rng(3)
    demand = rng.uniform(5000, 9000, 4000)
    potential_by_area = {
        1: rng.lognormal(8, 2, 4000),
        2: demand * (1 + rng.normal(0, 1e-6, 4000)),
        3: demand * (np.arange(4000) % 10 > 0),
    }
    input_pdf = pd.concat(
        pd.DataFrame(
            {"peak_demand_mw": demand, "renewable_potential_mw": potential}
        ).assign(
            area_id=area_id,
            series_id=range(4000),
            obs_date=day(0),
            solar_potential_mw=0.0,
        )
        for area_id, potential in potential_by_area.items()
    )

    results = targets.capacity_for_coverage_target(
        spark.createDataFrame(input_pdf), target
    ).collect()

    assert len(results) == 3
    for row in results:
        if row.area_id == 3 and target > 0.9:
            assert row.capacity_multiple is None
        else:
            served_demand = np.minimum(
                row.capacity_multiple * potential_by_area[row.area_id], demand
            )
            assert served_demand.sum() / demand.sum() == approx(target, abs=1e-8)
