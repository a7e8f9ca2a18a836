"""Dispatch over the standard catalog of energy sources, and cost comparisons between policies.

``potentials_df`` is a daily table with demand and the solar and wind potential. ``mix_df`` adds
``feasible`` and one ``<source>_mw`` column per source.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.merit_order import (
    Allocation,
    sort_by_merit,
    sort_by_priority,
    capacity_shortfall,
    daily_cost,
    daily_curtailment,
    daily_tonnes,
    allocate_in_order,
    allocate_minimums,
    is_feasible,
)
from gridloom.functions.numeric import sum_columns, percent
from gridloom.schema import DEMAND, ENERGY_SOURCES, SERIES, SERIES_DAY
from gridloom.settings import (
    SOURCE_CATALOG,
    HOURS_AT_PEAK,
    DEFAULT_OBJECTIVE,
    Objective,
    Source,
)

MIX = tuple(f"{source}_mw" for source in ENERGY_SOURCES)
MIX_COLUMNS = (*SERIES_DAY, DEMAND, "feasible", *MIX)


def optimal_dispatch(
    potentials_df: DataFrame,
    demand_col: str = DEMAND,
    catalog: Sequence[Source] = SOURCE_CATALOG,
    objective: Objective = DEFAULT_OBJECTIVE,
) -> DataFrame:
    """Add the mix that minimises the objective. Infeasible days are kept, with null outputs."""
    allocation = allocate_in_order(F.col(demand_col), sort_by_merit(catalog, objective))
    feasible = F.col("feasible")
    return potentials_df.withColumn(
        "feasible", is_feasible(F.col(demand_col), catalog)
    ).withColumns(
        {
            f"{source.name}_mw": F.when(feasible, allocation[source])
            for source in catalog
        }
    )


def naive_dispatch(
    daily_df: DataFrame,
    demand_col: str = DEMAND,
    catalog: Sequence[Source] = SOURCE_CATALOG,
) -> DataFrame:
    """Compute the baseline mix: minimum outputs in priority order, with coal for the remainder.

    It uses no solar or wind and ignores coal's capacity limit, which overstates the savings of any
    policy compared with it. ``compare_policies`` also reports a fairer baseline.
    """
    allocation = allocate_minimums(F.col(demand_col), sort_by_priority(catalog))
    outputs = (allocation[source].alias(f"{source.name}_mw") for source in catalog)
    return daily_df.select(*SERIES_DAY, demand_col, *outputs)


def _mix_columns(sources: Sequence[Source]) -> Allocation:
    return {source: F.col(f"{source.name}_mw") for source in sources}


def with_daily_totals(
    mix_df: DataFrame, catalog: Sequence[Source] = SOURCE_CATALOG
) -> DataFrame:
    """Add each day's ``total_cost`` and ``total_tonnes``; both are null on infeasible days."""
    outputs = _mix_columns(catalog)
    totals = {"total_cost": daily_cost(outputs), "total_tonnes": daily_tonnes(outputs)}
    return mix_df.withColumns(totals)


def compute_savings(
    mix_df: DataFrame, daily_metric: Callable[[str, str], Column]
) -> DataFrame:
    """Compute both policies' total cost and CO2 on feasible days, and the savings, per series.

    ``daily_metric`` takes a policy name and a metric name and returns the daily value as a column.
    """
    feasible = F.col("feasible")
    totals_df = mix_df.groupBy(SERIES).agg(
        F.count("*").alias("n_days"),
        F.count_if(feasible).alias("feasible_days"),
        *(
            F.sum(F.when(feasible, daily_metric(policy, metric))).alias(
                f"{policy}_{metric}"
            )
            for metric in ("cost", "tonnes")
            for policy in ("optimal", "naive")
        ),
    )

    def saving_pct(metric: str) -> Column:
        return (1.0 - F.try_divide(f"optimal_{metric}", f"naive_{metric}")) * 100.0

    return totals_df.withColumns(
        {
            "cost_saving_pct": saving_pct("cost"),
            "emissions_saving_pct": saving_pct("tonnes"),
        }
    )


def dispatch_savings(
    mix_df: DataFrame,
    demand_col: str = DEMAND,
    catalog: Sequence[Source] = SOURCE_CATALOG,
    hours: float = HOURS_AT_PEAK,
) -> DataFrame:
    """Compare the cost and CO2 of a mix with the baseline per series, on feasible days only."""
    policies = {
        "optimal": _mix_columns(catalog),
        "naive": allocate_minimums(F.col(demand_col), sort_by_priority(catalog)),
    }
    metrics = {"cost": daily_cost, "tonnes": daily_tonnes}
    return compute_savings(
        mix_df, lambda policy, metric: metrics[metric](policies[policy], hours)
    )


def generation_plan(
    mix_df: DataFrame,
    keys: Sequence[Column | str],
    demand_col: str,
    catalog: Sequence[Source] = SOURCE_CATALOG,
) -> DataFrame:
    """Summarise feasibility, demand and feasible-day cost by key, from ``with_daily_totals``."""
    shortfall = capacity_shortfall(F.col(demand_col), catalog)
    feasible = F.col("feasible")
    solar_wind_mw = F.sum(F.col("solar_mw") + F.col("wind_mw"))
    return mix_df.groupBy(*keys).agg(
        F.count("*").alias("n_days"),
        F.count_if(shortfall.isNull()).alias("unknown_days"),
        F.count_if(shortfall > 0).alias("short_days"),
        F.count_if(feasible).alias("feasible_days"),
        F.avg(demand_col).alias("mean_demand_mw"),
        F.max(demand_col).alias("max_demand_mw"),
        F.zeroifnull(F.max(shortfall)).alias("max_shortfall_mw"),
        F.sum("total_cost").alias("total_cost"),
        F.sum("total_tonnes").alias("total_tonnes"),
        percent(solar_wind_mw, F.sum(F.when(feasible, F.col(demand_col)))).alias(
            "solar_wind_pct"
        ),
    )


def dispatch_totals(
    daily_df: DataFrame,
    policies: Mapping[str | int, Allocation],
    policy_col: str,
    keys: Sequence[str] = (SERIES,),
    hours: float = HOURS_AT_PEAK,
) -> DataFrame:
    """Aggregate cost, CO2 and curtailment by key and policy, with its name in ``policy_col``.

    All three are linear in MW, so only each source's output is summed over the days, in one pass
    for all policies, and prices are applied to the sums.
    """
    sources = list(next(iter(policies.values())))
    potential_cols = [
        f"{source.name}_potential_mw" for source in sources if source.max_mw is None
    ]
    outputs = [
        F.struct(
            F.lit(name).alias(policy_col),
            *(F.sum(mix[s]).alias(f"{s.name}_mw") for s in sources),
        )
        for name, mix in policies.items()
    ]
    sums_df = daily_df.groupBy(*keys).agg(
        F.count("*").alias("n_days"),
        *(F.sum(name).alias(name) for name in potential_cols),
        F.array(*outputs).alias("outputs"),
    )
    total_outputs = _mix_columns(sources)
    return sums_df.select("*", F.inline("outputs")).select(
        *keys,
        policy_col,
        "n_days",
        daily_cost(total_outputs, hours).alias("total_cost"),
        daily_tonnes(total_outputs, hours).alias("total_tonnes"),
        daily_curtailment(total_outputs, hours).alias("curtailed_mwh"),
    )


def compare_policies(
    potentials_df: DataFrame,
    keys: Sequence[str] = (SERIES,),
    catalog: Sequence[Source] = SOURCE_CATALOG,
    objective: Objective = DEFAULT_OBJECTIVE,
) -> DataFrame:
    """Compute feasible-day totals for the optimal, naive and priority-order fill policies."""
    demand = F.col(DEMAND)
    policies = {
        "optimal": allocate_in_order(demand, sort_by_merit(catalog, objective)),
        "priority_fill": allocate_in_order(demand, sort_by_priority(catalog)),
        "naive": allocate_minimums(demand, sort_by_priority(catalog)),
    }
    feasible_df = potentials_df.filter(is_feasible(demand, catalog))
    return dispatch_totals(feasible_df, policies, "policy_name", keys)


def weight_sweep(
    potentials_df: DataFrame,
    cost_weights_pct: Sequence[int] = range(0, 110, 10),
    catalog: Sequence[Source] = SOURCE_CATALOG,
    objective: Objective = DEFAULT_OBJECTIVE,
) -> DataFrame:
    """Compute each series' trade-off curve: its total cost and CO2 at each cost weight."""
    demand = F.col(DEMAND)
    merit_orders = {
        weight: sort_by_merit(catalog, replace(objective, cost_weight_pct=weight))
        for weight in cost_weights_pct
    }
    allocations = {
        order: allocate_in_order(demand, order) for order in set(merit_orders.values())
    }
    policies = {weight: allocations[order] for weight, order in merit_orders.items()}
    feasible_df = potentials_df.filter(is_feasible(demand, catalog))
    return dispatch_totals(feasible_df, policies, "cost_weight_pct").drop(
        "curtailed_mwh"
    )


def average_mix(
    mix_df: DataFrame, sources: Sequence[str] = ENERGY_SOURCES
) -> DataFrame:
    """Compute each source's mean output on feasible days and its share of the total, per series."""
    means_df = (
        mix_df.filter("feasible")
        .groupBy(SERIES)
        .agg(
            F.count("*").alias("n_days"),
            *(F.avg(f"{name}_mw").alias(name) for name in sources),
        )
    )
    total = sum_columns(map(F.col, sources))
    wide_df = means_df.withColumns(
        {
            "total_mw": total,
            "solar_wind_pct": percent(F.col("solar") + F.col("wind"), total),
        }
    )
    long_df = wide_df.unpivot(
        [SERIES, "n_days", "total_mw", "solar_wind_pct"],
        list(sources),
        "energy_source",
        "mean_mw",
    )
    share = percent("mean_mw", "total_mw").alias("share_pct")
    return long_df.select(
        SERIES, "energy_source", "n_days", "mean_mw", share, "solar_wind_pct"
    )


def stacked_mix(
    mix_df: DataFrame, sources: Sequence[str] = ENERGY_SOURCES
) -> DataFrame:
    """Compute the stacked-chart bands for feasible days, with the first source at the bottom."""
    bands, lower = [], F.lit(0.0)
    for position, name in enumerate(sources, 1):
        output = F.col(f"{name}_mw")
        upper = lower + output
        bands.append(
            F.struct(
                F.lit(name).alias("energy_source"),
                F.lit(position).alias("stack_position"),
                output.alias("output_mw"),
                lower.alias("lower_mw"),
                upper.alias("upper_mw"),
            )
        )
        lower = upper
    return mix_df.filter("feasible").select(*SERIES_DAY, F.inline(F.array(*bands)))
