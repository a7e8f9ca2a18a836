"""Renewable potential, emissions and dispatch with per-series settings.

Settings are stored as columns: one per ``Site`` field, plus one struct per source, named after the
source, with ``cost_per_mwh``, ``g_per_kwh``, ``min_mw`` and ``max_mw``. Once they are joined to the
daily data, every calculation is a projection.
"""

from collections.abc import Sequence
from dataclasses import asdict, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.merit_order import potential
from gridloom.functions.numeric import sum_columns, excess
from gridloom.schema import DEMAND, SERIES
from gridloom.settings import Objective, Settings, Site, Source

# Costs are weighted means, so round scores to keep floating-point error from breaking merit ties.
_MERIT_DECIMALS = 6


def site_from_columns() -> Site:
    """Return a ``Site`` whose fields reference the per-row settings columns."""
    return Site(*(F.col(field.name) for field in fields(Site)))


class _ColumnSource(Source):
    """A ``Source`` with identity-based equality, since Columns cannot be compared or hashed."""

    __eq__ = object.__eq__
    __hash__ = object.__hash__


def catalog_from_columns(catalog: Sequence[Source]) -> list[Source]:
    """Return sources backed by per-row settings columns, for the baseline mix and the totals."""

    def to_column_source(source: Source) -> Source:
        source_col = _source_column(source)
        max_mw = None if source.max_mw is None else source_col.max_mw
        return _ColumnSource(
            source.name,
            source_col.cost_per_mwh,
            source_col.g_per_kwh,
            source_col.min_mw,
            max_mw,
        )

    return list(map(to_column_source, catalog))


def emission_factors_from_columns(catalog: Sequence[Source]) -> dict[str, Column]:
    """Map each source name to its per-row CO2 emission factor column."""
    return {source.name: _source_column(source).g_per_kwh for source in catalog}


def _source_column(source: Source) -> Column:
    return F.col(source.name)


def _aggregate_units_by_source(units_df: DataFrame) -> DataFrame:
    """For each series with units, map each source to the totals of its units with capacity > 0."""
    capacity = F.when(F.col("max_mw") > 0, F.col("max_mw"))
    total_min_mw = F.sum(F.when(capacity.isNotNull(), F.col("min_mw")))
    totals = F.struct(
        *(
            (F.sum(capacity * F.col(c)) / F.sum(capacity)).alias(c)
            for c in ("cost_per_mwh", "g_per_kwh")
        ),
        total_min_mw.alias("min_mw"),
        F.greatest(F.sum(capacity), total_min_mw).alias("max_mw"),
    )
    source_name = F.lower(F.trim("energy_source")).alias("name")
    source_totals_df = units_df.groupBy(SERIES, source_name).agg(totals.alias("totals"))
    fleet = F.map_from_entries(F.collect_list(F.struct("name", "totals")))
    return source_totals_df.groupBy(SERIES).agg(fleet.alias("fleet"))


def _source_settings(default: Source) -> Column:
    source_totals = F.col("fleet")[default.name]
    has_fleet = F.col("fleet").isNotNull()

    def resolve_limit(name: str) -> Column:
        default_limit = F.lit(getattr(default, name)).cast("double")
        if default.max_mw is None:
            return default_limit.alias(name)
        return (
            F.when(has_fleet, F.zeroifnull(source_totals[name]))
            .otherwise(default_limit)
            .alias(name)
        )

    rate_cols = (
        F.coalesce(source_totals[name], F.lit(getattr(default, name))).alias(name)
        for name in ("cost_per_mwh", "g_per_kwh")
    )
    return F.struct(*rate_cols, resolve_limit("min_mw"), resolve_limit("max_mw"))


def with_series_settings(
    daily_df: DataFrame, sites_df: DataFrame, units_df: DataFrame, defaults: Settings
) -> DataFrame:
    """Add per-series settings from a registry-like site table and a table of generating units.

    A source's output limits are summed over its units; its cost and emission factor are
    capacity-weighted means. If a series has units, sources without any get zero capacity, except
    solar and wind, which are limited only by weather. Other null or missing values use the defaults.
    """
    site_defaults = {
        name: float(value) for name, value in asdict(defaults.site).items()
    }
    return (
        daily_df.join(sites_df.select(SERIES, *site_defaults), SERIES, "left")
        .fillna(site_defaults)
        .join(_aggregate_units_by_source(units_df), SERIES, "left")
        .withColumns(
            {source.name: _source_settings(source) for source in defaults.catalog}
        )
        .drop("fleet")
    )


def optimal_dispatch(
    daily_df: DataFrame, catalog: Sequence[Source], objective: Objective
) -> DataFrame:
    """Add ``feasible`` and each source's output, dispatching demand above minimums in merit order."""

    def build_offer(source: Source) -> Column:
        source_col = _source_column(source)
        merit = F.round(
            objective.score(source_col.cost_per_mwh, source_col.g_per_kwh),
            _MERIT_DECIMALS,
        )
        capacity = potential(source) if source.max_mw is None else source_col.max_mw
        return F.struct(
            merit.alias("merit"),
            F.lit(source.name).alias("name"),
            excess(capacity, source_col.min_mw).alias("room"),
        )

    def sum_headroom(offers: Column) -> Column:
        return F.aggregate(offers, F.lit(0.0), lambda acc, offer: acc + offer.room)

    def compute_output(source: Source) -> Column:
        merit_index = F.array_position(offers["name"], source.name).cast("int") - 1
        unmet_demand = demand_above_min - sum_headroom(F.slice(offers, 1, merit_index))
        return _source_column(source).min_mw + F.least(
            excess(unmet_demand), offers[merit_index].room
        )

    offers = F.col("offers")
    demand_above_min = F.col(DEMAND) - sum_columns(
        _source_column(source).min_mw for source in catalog
    )
    is_feasible = demand_above_min.between(0.0, sum_headroom(offers))
    return (
        daily_df.withColumn("offers", F.sort_array(F.array(*map(build_offer, catalog))))
        .withColumn("feasible", F.coalesce(is_feasible, F.lit(False)))
        .withColumns(
            {
                f"{s.name}_mw": F.when(F.col("feasible"), compute_output(s))
                for s in catalog
            }
        )
        .drop("offers")
    )
