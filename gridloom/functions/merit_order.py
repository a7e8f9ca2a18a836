"""Merit-order dispatch of daily demand across a catalog of generation sources.

Meeting total demand within per-source bounds at minimum linear cost is a continuous knapsack
problem. Greedy allocation in merit order is therefore optimal (Dantzig, 1957) and needs no solver:
an allocation is a simple column projection.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridloom.functions.carbon import KG_PER_TONNE
from gridloom.functions.numeric import sum_columns, excess
from gridloom.settings import (
    HOURS_AT_PEAK,
    PRIORITY_ORDER,
    SLACK_SOURCE,
    Objective,
    Source,
)

Allocation = Mapping[Source, Column]


def sort_by_merit(
    catalog: Sequence[Source], objective: Objective
) -> tuple[Source, ...]:
    """Sort sources from best to worst objective score, breaking ties by name."""
    return tuple(
        sorted(
            catalog,
            key=lambda s: (objective.score(s.cost_per_mwh, s.g_per_kwh), s.name),
        )
    )


def sort_by_priority(
    catalog: Sequence[Source], priority_order: Sequence[str] = PRIORITY_ORDER
) -> tuple[Source, ...]:
    """Sort sources by the position of their name in ``priority_order``."""
    return tuple(sorted(catalog, key=lambda source: priority_order.index(source.name)))


def potential(source: Source) -> Column:
    """Return the column holding a weather-dependent source's potential output in MW."""
    return F.col(f"{source.name}_potential_mw")


def headroom(source: Source) -> Column:
    """Return a source's available capacity above its minimum output for the day, in MW."""
    if source.max_mw is None:
        return excess(potential(source), source.min_mw)
    return F.lit(source.max_mw - source.min_mw)


def _demand_above_minimums(demand: Column, sources: Sequence[Source]) -> Column:
    return demand - sum(source.min_mw for source in sources)


def is_feasible(demand: Column, sources: Sequence[Source]) -> Column:
    """Check that demand and potentials are non-null and demand is within the combined bounds."""
    within_bounds = _demand_above_minimums(demand, sources).between(
        0.0, sum_columns(map(headroom, sources))
    )
    return F.coalesce(within_bounds, F.lit(False))


def capacity_shortfall(demand: Column, sources: Sequence[Source]) -> Column:
    """Return the demand in MW that exceeds total capacity, or null if any potential is null."""
    return excess(
        _demand_above_minimums(demand, sources), sum_columns(map(headroom, sources))
    )


def allocate_in_order(demand: Column, dispatch_order: Sequence[Source]) -> Allocation:
    """Dispatch every source at its minimum, then allocate the remaining demand in order.

    The result is only valid for feasible days.
    """
    allocation = {}
    unmet_demand = _demand_above_minimums(demand, dispatch_order)
    zero = F.lit(0.0)
    for source in dispatch_order:
        headroom_mw = headroom(source)
        allocation[source] = (
            F.greatest(F.least(unmet_demand, headroom_mw), zero) + source.min_mw
        )
        unmet_demand = unmet_demand - headroom_mw
    return allocation


def allocate_minimums(
    demand: Column, dispatch_order: Sequence[Source], slack_source: str = SLACK_SOURCE
) -> Allocation:
    """Allocate up to each source's minimum in order, and the rest to ``slack_source``, uncapped."""
    allocation = {}
    residual_demand = _demand_above_minimums(demand, dispatch_order)
    for position, source in enumerate(dispatch_order):
        min_mw = source.min_mw
        unmet_demand = _demand_above_minimums(demand, dispatch_order[:position])
        output = F.when(
            (residual_demand >= 0) | (unmet_demand > min_mw), min_mw
        ).otherwise(excess(unmet_demand))
        allocation[source] = (
            output + excess(residual_demand) if source.name == slack_source else output
        )
    return allocation


def daily_cost(allocation: Allocation, hours: float = HOURS_AT_PEAK) -> Column:
    """Return the cost of running an allocation for ``hours``."""
    return (
        sum_columns(mw * source.cost_per_mwh for source, mw in allocation.items())
        * hours
    )


def daily_tonnes(allocation: Allocation, hours: float = HOURS_AT_PEAK) -> Column:
    """Return the tonnes of CO2 emitted by running an allocation for ``hours``."""
    hourly_kg = sum_columns(mw * source.g_per_kwh for source, mw in allocation.items())
    return hourly_kg * hours / KG_PER_TONNE


def daily_curtailment(allocation: Allocation, hours: float = HOURS_AT_PEAK) -> Column:
    """Return the solar and wind energy curtailed under an allocation, in MWh."""
    curtailed_mw = (
        potential(source) - mw
        for source, mw in allocation.items()
        if source.max_mw is None
    )
    return sum_columns(curtailed_mw) * hours
