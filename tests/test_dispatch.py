"""Test dispatch against known allocations and a brute-force search over all source orderings."""

from itertools import permutations

import numpy as np
import pytest
from pytest import approx
from gridloom.operators import dispatch
from gridloom.operators.selection import trailing_days
from gridloom.settings import SOURCE_CATALOG, Objective, Source
from gridloom.sources.tables import read_table
from tests.comparison import assert_same_rows, run_sql
from tests.odd_rows import day


def make_potentials_df(spark, rows):
    return spark.createDataFrame(
        [
            (1, day(i), *(v if v is None else float(v) for v in row))
            for i, row in enumerate(rows)
        ],
        "series_id bigint, obs_date date, peak_demand_mw double,"
        " solar_potential_mw double, wind_potential_mw double",
    )


def outputs(mix_df):
    return [tuple(row) for row in mix_df.select(*dispatch.MIX).collect()]


def test_each_source_can_be_marginal(spark):
    expected_mixes = {
        (10964.2, 4875.054545, 0): (2000, 1539.145455, 1500, 1050, 4875.054545, 0),
        (11875.9, 5162.181818, 22.215053): (
            2141.503129,
            2000,
            1500,
            1050,
            5162.181818,
            22.215053,
        ),
        (11618.5, 6240, 1000): (2000, 200, 1500, 1000, 6240, 678.5),
        (10739.1, 6240, 500): (2000, 200, 1500, 1000, 6039.1, 0),
        (4720, 0, 0): (2000, 200, 1500, 1020, 0, 0),
        (4000, 6240, 0): (2000, 200, 800, 1000, 0, 0),
    }
    actual = outputs(
        dispatch.optimal_dispatch(make_potentials_df(spark, expected_mixes))
    )
    assert actual == [approx(mix) for mix in expected_mixes.values()]


def test_infeasible_days_are_retained_with_null_mix(spark):
    rows = [
        (3499, 0, 0),
        (3500, 0, 0),
        (13550, 0, 0),
        (13551, 0, 0),
        (None, 0, 0),
        (9e3, None, 0),
    ]
    mix_rows = dispatch.optimal_dispatch(make_potentials_df(spark, rows)).collect()
    assert [row.feasible for row in mix_rows] == [
        False,
        True,
        True,
        False,
        False,
        False,
    ]
    assert all(
        (row[name] is not None) == row.feasible
        for row in mix_rows
        for name in dispatch.MIX
    )


def test_naive_dispatch_allocates_minimums_and_assigns_remainder_to_coal(spark):
    potentials_df = make_potentials_df(
        spark, [(demand, 5000, 5000) for demand in (10964.2, 3400, 1200, -5, None)]
    )
    assert outputs(dispatch.naive_dispatch(potentials_df)) == [
        approx((9464.2, 200, 300, 1000, 0, 0)),
        (2000, 100, 300, 1000, 0, 0),
        (0, 0, 300, 900, 0, 0),
        (0,) * 6,
        (None,) * 6,
    ]


@pytest.mark.parametrize("weight", [0, 60, 100])
def test_optimal_dispatch_matches_best_source_ordering(spark, weight):
    rows = np.random.default_rng(weight).uniform(
        [3500, 0, 0], [13550, 6240, 3000], (20, 3)
    )
    objective = Objective(cost_weight_pct=weight)
    scores = np.array(
        [objective.score(s.cost_per_mwh, s.g_per_kwh) for s in SOURCE_CATALOG]
    )
    min_mw = np.array([source.min_mw for source in SOURCE_CATALOG])
    orders = np.array(list(permutations(range(len(SOURCE_CATALOG)))))

    mixes = outputs(
        dispatch.optimal_dispatch(make_potentials_df(spark, rows), objective=objective)
    )

    for (demand, solar, wind), mix in zip(rows, np.array(mixes)):
        headroom = np.array([9000, 2000, 1500, 1050, solar, wind]) - min_mw
        preceding_headroom = headroom[orders].cumsum(axis=1) - headroom[orders]
        extra_mw = np.clip(
            demand - min_mw.sum() - preceding_headroom, 0, headroom[orders]
        )
        assert mix.sum() == approx(demand)
        assert (mix >= min_mw).all() and (mix <= min_mw + headroom).all()
        assert (mix - min_mw) @ scores == approx(
            (extra_mw * scores[orders]).sum(axis=1).min()
        )


def test_savings_support_forecast_demand_column(spark):
    potentials_df = make_potentials_df(spark, [(9000, 4000, 500), (3000, 0, 0)])
    forecast_df = potentials_df.withColumnRenamed("peak_demand_mw", "forecast_mw")
    assert_same_rows(
        dispatch.dispatch_savings(
            dispatch.optimal_dispatch(forecast_df, "forecast_mw"), "forecast_mw"
        ),
        dispatch.dispatch_savings(dispatch.optimal_dispatch(potentials_df)),
    )


def test_dispatch_supports_custom_source_catalog(spark):
    catalog = [
        Source("diesel", 9000.0, 700.0, 0.0, 50.0),
        Source("solar", 10.0, 40.0, 5.0, None),
    ]
    mix_df = dispatch.optimal_dispatch(
        make_potentials_df(spark, [(40, 30, 0), (40, 0, 0)]), catalog=catalog
    )
    assert [(row.diesel_mw, row.solar_mw) for row in mix_df.collect()] == [
        (10, 30),
        (35, 5),
    ]
