"""Dispatch of individual generating units, per series or pooled over an area.

Merit-order dispatch is a running sum over a pool's units, and the data can be skewed, with one
pool holding most of the units. The merit order is therefore range-partitioned into bands of
similar size. Band totals, which use map-side aggregation, determine how much each band must
supply, so units are only sorted within a band.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gridloom.functions.carbon import KG_PER_TONNE
from gridloom.functions.numeric import excess
from gridloom.operators.partitioning import NUM_SALTS, repartition_by_key
from gridloom.operators.renewables import is_measured
from gridloom.schema import (
    AREA,
    DATE,
    DEMAND,
    SERIES,
    SERIES_DAY,
    SOLAR_POTENTIAL,
    WIND_POTENTIAL,
)
from gridloom.scratch import materialize
from gridloom.session import setting
from gridloom.settings import HOURS_AT_PEAK, DEFAULT_OBJECTIVE, DEFAULT_SITE, Objective

UNITS_PER_BAND = 250_000

# A unit counts as dispatched once its output exceeds its minimum by more than this.
MARGINAL_MW = 0.001

# Relative tolerance, so floating-point error in summed limits does not affect feasibility.
_SUM_TOLERANCE = 1e-13

# A slice is a salted partition key covering a subset of an area's dates. It keeps each pool
# together while spreading even the largest area across partitions.
_SLICE = "slice"
_POOL_KEYS = [_SLICE, AREA, DATE]
_REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"
_RATES = ("cost_per_mwh", "g_per_kwh")


def _assign_merit_bands(
    units: DataFrame,
    objective: Objective,
    units_per_band: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Assign each unit a ``band`` and a ``place`` that increases with the merit order.

    Range partitioning samples its boundaries, so the result is materialized to keep both stable.
    """
    source = F.lower(F.trim("energy_source"))
    scored = units.select(
        "*",
        (source == "solar").alias("is_solar"),
        (source == "wind").alias("is_wind"),
        objective.score(*map(F.col, _RATES)).alias("merit"),
    )
    parallelism = units.sparkSession.sparkContext.defaultParallelism
    n_bands = max(parallelism, math.ceil(units.count() / units_per_band))
    sort_keys = [*within, "merit", "unit_id"]
    partitioned = scored.repartitionByRange(n_bands, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    position_columns = {
        "band": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    return materialize(
        partitioned.withColumns(position_columns).drop("merit", "energy_source")
    )


def _with_headroom(unit_days: DataFrame) -> DataFrame:
    """Add ``room_mw``, a unit's available capacity above its minimum given its series' weather."""
    availability = (
        F.when(
            F.col("is_solar"), F.col(SOLAR_POTENTIAL) / DEFAULT_SITE.solar_installed_mw
        )
        .when(F.col("is_wind"), F.col(WIND_POTENTIAL) / DEFAULT_SITE.wind_installed_mw)
        .otherwise(1.0)
    )
    return unit_days.withColumn(
        "room_mw", excess(F.col("max_mw") * availability, F.col("min_mw"))
    )


def _preceding_headroom(partition_keys: Sequence[str], order: str) -> Column:
    preceding_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.zeroifnull(F.sum("room_mw").over(preceding_window))


def _all_bands_window(pool_keys: Sequence[str]) -> WindowSpec:
    ordered_window = Window.partitionBy(*pool_keys).orderBy("band")
    return ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _with_residual_demand(
    band_totals: DataFrame, pool_keys: Sequence[str]
) -> DataFrame:
    """Add ``feasible`` and ``wanted_mw``, the demand left after minimums and cheaper bands."""
    demand = F.col("demand_mw")
    all_bands = _all_bands_window(pool_keys)
    demand_above_min = demand - F.sum("min_mw").over(all_bands)
    tolerance = F.abs(demand) * _SUM_TOLERANCE
    is_feasible = demand_above_min.between(
        -tolerance, F.sum("room_mw").over(all_bands) + tolerance
    )
    return band_totals.withColumns(
        {
            "feasible": F.coalesce(is_feasible, F.lit(False)),
            "wanted_mw": demand_above_min - _preceding_headroom(pool_keys, "band"),
        }
    )


def _output_above_minimum(band: Sequence[str]) -> Column:
    """Return the portion of a band's residual demand that is allocated to each unit."""
    remaining_mw = F.col("wanted_mw") - _preceding_headroom(band, "place")
    return F.greatest(F.least(remaining_mw, "room_mw"), F.lit(0.0))


def fleet_dispatch(
    potentials: DataFrame,
    units: DataFrame,
    objective: Objective = DEFAULT_OBJECTIVE,
    units_per_band: int = UNITS_PER_BAND,
) -> DataFrame:
    """Compute each unit's output for each input day of its series, or null on infeasible days."""
    days = potentials.select(
        *SERIES_DAY,
        SOLAR_POTENTIAL,
        WIND_POTENTIAL,
        F.when(is_measured(), F.col(DEMAND)).alias("demand_mw"),
    )
    banded_units = _assign_merit_bands(
        units, objective, units_per_band, within=[SERIES]
    )
    band_keys = [SERIES, "band"]

    def join_units(day_bands: DataFrame) -> DataFrame:
        # Partition by the join keys so the many unit rows are summed and sorted without a shuffle.
        return _with_headroom(
            repartition_by_key(day_bands, band_keys).join(banded_units, band_keys)
        )

    day_bands = days.join(banded_units.select(*band_keys).distinct(), SERIES)
    band_totals = (
        join_units(day_bands)
        .groupBy(*day_bands.columns)
        .agg(F.sum("min_mw").alias("min_mw"), F.sum("room_mw").alias("room_mw"))
    )
    band_demand = _with_residual_demand(band_totals, SERIES_DAY).drop(
        "min_mw", "room_mw"
    )
    output = F.when(
        F.col("feasible"), F.col("min_mw") + _output_above_minimum([*band_keys, DATE])
    )
    return join_units(band_demand).select(
        "unit_id", DATE, SERIES, "feasible", output.alias("output_mw")
    )


def _cost_and_emission_aggregates(mw: Column, prefix: str) -> list[Column]:
    """Return aggregates for the hourly cost and emissions (kg) of running units at ``mw``."""
    return [F.sum(mw * F.col(rate)).alias(f"{prefix}_{rate}") for rate in _RATES]


def _marginal_unit(mw: Column) -> Column:
    """Return an aggregate for a band's last unit in merit order with ``mw > MARGINAL_MW``."""
    return F.max_by("unit_id", F.when(mw > MARGINAL_MW, F.col("place"))).alias(
        "last_unit"
    )


def _with_first_unit_flag(units: DataFrame) -> DataFrame:
    """Flag one unit per series so that the series' demand is counted exactly once."""
    first_units = units.groupBy(SERIES).agg(F.min("unit_id").alias("unit_id"))
    return units.join(
        first_units.select("unit_id", F.lit(True).alias("is_first")), "unit_id", "left"
    )


def _slice_id(salt: Column) -> Column:
    return F.xxhash64(AREA, salt.cast("bigint"))


def _repartition_by_slice(df: DataFrame) -> DataFrame:
    """Repartition by slice into at least ``spark.sql.shuffle.partitions`` partitions.

    With fewer partitions, Spark would shuffle again for a join.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return repartition_by_key(df, [_SLICE], at_least=shuffle_partitions)


def _replicate_units_per_slice(days: DataFrame, banded_units: DataFrame) -> DataFrame:
    """Replicate each unit to every slice of the areas in which its series has rows."""
    units_with_area = materialize(
        banded_units.join(days.select(SERIES, AREA).distinct(), SERIES)
    )
    salted = units_with_area.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    )
    return _repartition_by_slice(
        salted.withColumn(_SLICE, _slice_id(F.col("salt"))).drop("salt", AREA)
    )


def _pooled_band_totals(days: DataFrame, units: DataFrame) -> DataFrame:
    """Aggregate output limits, cost and emissions per area, day and band, and add area demand.

    Cost and emissions are summed separately for minimum output and for headroom.
    """
    min_output = F.col("min_mw")
    headroom = F.col("room_mw")
    totals = (
        _with_headroom(days.join(units.hint("merge"), [_SLICE, SERIES]))
        .groupBy(*_POOL_KEYS, "band")
        .agg(
            F.count("*").alias("n_units"),
            F.sum(F.when(F.col("is_first"), F.col(DEMAND))).alias("demand_mw"),
            F.sum(min_output).alias("min_mw"),
            F.sum(headroom).alias("room_mw"),
            *_cost_and_emission_aggregates(min_output, "min"),
            *_cost_and_emission_aggregates(headroom, "extra"),
            _marginal_unit(headroom),
        )
    )
    return totals.withColumn(
        "demand_mw", F.sum("demand_mw").over(_all_bands_window(_POOL_KEYS))
    )


def _partially_loaded_band_totals(
    days: DataFrame, units: DataFrame, band_demand: DataFrame
) -> DataFrame:
    """Compute above-minimum cost and emissions and the marginal unit of partially loaded bands."""
    partial_bands = band_demand.filter(
        "feasible AND wanted_mw > 0 AND wanted_mw < room_mw"
    )
    day_bands = days.join(
        _repartition_by_slice(partial_bands.select(*_POOL_KEYS, "band", "wanted_mw")),
        _POOL_KEYS,
    )
    extra_mw = F.col("extra_mw")
    return (
        _with_headroom(day_bands.join(units.hint("merge"), [_SLICE, SERIES, "band"]))
        .withColumn("extra_mw", _output_above_minimum(_POOL_KEYS))
        .groupBy(*_POOL_KEYS, "band")
        .agg(
            *_cost_and_emission_aggregates(extra_mw, "extra"), _marginal_unit(extra_mw)
        )
    )


def area_pooled_dispatch(
    potentials: DataFrame,
    units: DataFrame,
    objective: Objective = DEFAULT_OBJECTIVE,
    units_per_band: int = UNITS_PER_BAND,
    hours: float = HOURS_AT_PEAK,
) -> DataFrame:
    """Compute cost, CO2 and the marginal unit per area and day, pooling its units and demand.

    Bands running at full or minimum output are computed from their totals. Only the one partially
    loaded band per area and day is dispatched unit by unit. Days and units are co-partitioned by
    slice, so each unit-day row is produced and aggregated in one task and never shuffled.
    """
    banded_units = _assign_merit_bands(
        _with_first_unit_flag(units), objective, units_per_band
    )
    measured = potentials.filter(is_measured())
    sliced = measured.withColumn(
        _SLICE, _slice_id(F.pmod(F.xxhash64(DATE), F.lit(NUM_SALTS)))
    )
    materialized = materialize(
        sliced.select(*_POOL_KEYS, SERIES, DEMAND, SOLAR_POTENTIAL, WIND_POTENTIAL)
    )
    days = _repartition_by_slice(materialized)
    replicated_units = _replicate_units_per_slice(materialized, banded_units)
    with setting(units.sparkSession, _REQUIRE_ALL_CLUSTER_KEYS_CONF, "false"):
        band_demand = materialize(
            _with_residual_demand(
                _pooled_band_totals(days, replicated_units), _POOL_KEYS
            )
        )
        partial_totals = materialize(
            _partially_loaded_band_totals(days, replicated_units, band_demand)
        )
    is_fully_loaded = F.col("wanted_mw") >= F.col("room_mw")
    above_min_columns = [
        name for name in partial_totals.columns if name not in (*_POOL_KEYS, "band")
    ]
    band_totals = band_demand.withColumns(
        {name: F.when(is_fully_loaded, F.col(name)) for name in above_min_columns}
    )

    def daily_total(rate: str) -> Column:
        return (F.sum(f"min_{rate}") + F.zeroifnull(F.sum(f"extra_{rate}"))) * hours

    is_feasible = F.bool_and("feasible")
    marginal_unit = F.max_by(
        "last_unit", F.when(F.col("last_unit").isNotNull(), F.col("band"))
    )
    return (
        band_totals.unionByName(partial_totals, allowMissingColumns=True)
        .groupBy(AREA, DATE)
        .agg(
            F.sum("n_units").alias("n_units"),
            F.max("demand_mw").alias("demand_mw"),
            is_feasible.alias("feasible"),
            F.when(is_feasible, daily_total("cost_per_mwh")).alias("total_cost"),
            F.when(is_feasible, daily_total("g_per_kwh") / KG_PER_TONNE).alias(
                "total_tonnes"
            ),
            F.when(is_feasible, marginal_unit).alias("marginal_unit_id"),
        )
    )
