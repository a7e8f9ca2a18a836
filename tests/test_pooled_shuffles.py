"""Test that pooled dispatch shuffles its daily and unit inputs, but never the joined rows."""

import re

from gridloom.operators import fleet, partitioning
from gridloom.schema import DEMAND, IRRADIANCE, SOLAR_POTENTIAL, WIND_POTENTIAL
from gridloom.session import setting


def test_joined_unit_days_are_aggregated_without_extra_shuffle(spark, monkeypatch):
    plans, materialize = [], fleet.materialize

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(fleet, "materialize", materialize_spy)
    monkeypatch.setattr(partitioning, "BROADCAST_ROWS", 0)
    daily_df = spark.range(12).selectExpr(
        "id % 3 AS series_id",
        "7L AS area_id",
        "date_add(DATE '2024-01-01', int(id DIV 3)) AS obs_date",
        *(
            f"15D AS {name}"
            for name in (DEMAND, IRRADIANCE, SOLAR_POTENTIAL, WIND_POTENTIAL)
        ),
    )
    units_df = spark.range(6).selectExpr(
        *("id AS unit_id", "id % 3 AS series_id", "'gas' AS energy_source"),
        *(
            "0D AS min_mw",
            "10D AS max_mw",
            "double(id) AS cost_per_mwh",
            "1D AS g_per_kwh",
        ),
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        pools = fleet.area_pooled_dispatch(daily_df, units_df).collect()
    assert [(p.n_units, p.total_cost, p.marginal_unit_id) for p in pools] == [
        (6, 1920, 4)
    ] * 4
    join_plans = [plan for plan in plans if "room_mw" in plan]
    assert join_plans and not any(
        re.search("Exchange.*ENSURE_REQUIREMENTS", p) for p in join_plans
    )
