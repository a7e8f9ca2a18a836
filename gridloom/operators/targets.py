"""Solvers for the coal shift or renewable capacity needed to meet an emission or coverage target."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.functions.carbon import KG_PER_TONNE
from gridloom.functions.numeric import clip, percent, sum_or_zero
from gridloom.operators.emissions import filter_shiftable_days
from gridloom.operators.partitioning import join_lookup
from gridloom.operators.renewables import is_measured
from gridloom.schema import AREA, DEMAND, GENERATION, RENEWABLE_POTENTIAL, SERIES, YEAR
from gridloom.scratch import materialize
from gridloom.settings import EMISSION_FACTORS

# Number of equal steps in the search grid, which covers shifts from 0% to 100% of generation.
_NUM_SHIFT_STEPS = 10_000
_MIX_COLUMNS = (GENERATION, "coal_share", "kept_share", "kept_grams", "added_factor")

# Each of the two histograms of the capacity search divides its range into this many buckets,
# which bounds the relative error at 3e-9.
_NUM_BUCKETS = 2**14


def _find_min_shift(year_table: pa.Table, remaining_fraction: float) -> pa.Table:
    """Find the smallest shift that meets the target for one series and year (at most 366 rows).

    Emissions can rise again once the coal share reaches zero, so bisection could miss the smallest
    solution. That is a day's only turning point, however, which gives a lower bound for any range
    of shifts. Branch and bound splits each range into ten and prunes those bounded above the target.
    """
    generation, coal_share, kept_share, kept_grams, added_factor = (
        year_table[c].to_numpy() for c in _MIX_COLUMNS
    )

    def compute_daily_tonnes(shift: np.ndarray | float) -> np.ndarray:
        remaining_coal = np.maximum(coal_share - shift, 0.0)
        grams = (
            kept_grams
            + added_factor * shift
            + remaining_coal * EMISSION_FACTORS["coal"]
        )
        return generation * grams / (kept_share + shift + remaining_coal) / KG_PER_TONNE

    def iter_feasible_steps(first_step: int, stride: int) -> Iterator[int]:
        steps = first_step + stride * np.arange(11)
        shifts = steps[:, None] / _NUM_SHIFT_STEPS
        tonnes = compute_daily_tonnes(shifts)
        if stride == 1:
            yield from steps[tonnes.sum(axis=1) <= target_tonnes]
            return
        turning_point_tonnes = compute_daily_tonnes(
            np.clip(coal_share, shifts[:-1], shifts[1:])
        )
        lower_bounds = np.minimum(
            np.minimum(tonnes[:-1], tonnes[1:]), turning_point_tonnes
        ).sum(axis=1)
        for start in steps[:-1][lower_bounds <= target_tonnes]:
            yield from iter_feasible_steps(start, stride // 10)

    base_tonnes = compute_daily_tonnes(0.0).sum()
    target_tonnes = base_tonnes * remaining_fraction
    shift_pp = reached_tonnes = None
    if (step := next(iter_feasible_steps(0, _NUM_SHIFT_STEPS // 10), None)) is not None:
        shift_pp = 100 * step / _NUM_SHIFT_STEPS
        reached_tonnes = compute_daily_tonnes(step / _NUM_SHIFT_STEPS).sum()
    return pa.table(
        {
            SERIES: year_table[SERIES][:1],
            YEAR: year_table[YEAR][:1],
            "n_days": [year_table.num_rows],
            "base_tonnes": [base_tonnes],
            "shift_pp": pa.array([shift_pp], pa.float64()),
            "reached_tonnes": pa.array([reached_tonnes], pa.float64()),
        }
    )


def shift_for_emission_target(
    daily_df: DataFrame, remaining_fraction: float = 2 / 3
) -> DataFrame:
    """Find the smallest shift away from coal that meets the emission target, per series and year.

    The target is ``remaining_fraction`` of baseline emissions. ``shift_pp`` and ``reached_tonnes``
    are null if no shift of up to 100 percentage points meets it.
    """
    grouped = (
        filter_shiftable_days(daily_df)
        .select(SERIES, YEAR, *_MIX_COLUMNS)
        .groupBy(SERIES, YEAR)
    )
    return grouped.applyInArrow(
        lambda year_table: _find_min_shift(year_table, remaining_fraction),
        f"{SERIES} bigint, {YEAR} int, n_days bigint,"
        " base_tonnes double, shift_pp double, reached_tonnes double",
    )


def _capacity_multiplier_lower_bound(
    daily_df: DataFrame, bucket: Column, target: float
) -> DataFrame:
    """Compute a lower bound on each area's capacity multiplier, in the same bucket as the true value.

    Served demand is concave in the multiplier k. Each bucket boundary defines a tangent: days below
    the boundary contribute their demand, and the others k times their potential. The target cannot
    be met until every tangent reaches it.
    """
    demand = F.col(DEMAND)
    potential = F.col(RENEWABLE_POTENTIAL)
    histogram_df = daily_df.groupBy(AREA, bucket.alias("bucket")).agg(
        F.count("*").alias("n_days"),
        F.sum(demand).alias("demand"),
        F.sum(potential).alias("potential"),
        F.sum(F.least(demand, potential)).alias("served"),
    )
    # These windows run over an area's buckets, so partition size does not grow with its row count.
    area_window = Window.partitionBy(AREA)
    below_window = area_window.orderBy(F.asc_nulls_last("bucket")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    at_or_above_window = area_window.orderBy(F.desc_nulls_first("bucket"))
    unserved_demand = F.sum("demand").over(area_window) * target - F.zeroifnull(
        F.sum("demand").over(below_window)
    )
    tangents_df = histogram_df.withColumn(
        "needed",
        F.try_divide(unserved_demand, F.sum("potential").over(at_or_above_window)),
    )
    max_coverage = sum_or_zero(F.when(F.col("potential") > 0, F.col("demand"))) / F.sum(
        "demand"
    )
    return tangents_df.groupBy(AREA).agg(
        F.sum("n_days").alias("n_days"),
        percent(F.sum("served"), F.sum("demand")).alias("current_served_pct"),
        F.when(max_coverage >= target, F.max("needed")).alias("capacity_multiple"),
    )


def capacity_for_coverage_target(
    potentials_df: DataFrame, target: float = 0.8
) -> DataFrame:
    """Find the solar and wind capacity multiplier that serves ``target`` of each area's demand.

    Surplus is curtailed, so a day saturates once the multiplier reaches its demand-to-potential
    ratio. To avoid sorting an area's days by that ratio in one task, two passes aggregate them into
    histograms, the second refining the bucket found by the first. The multiplier is null if days
    with zero potential make the target unreachable.
    """
    daily_df = potentials_df.filter(is_measured() & (F.col(DEMAND) > 0))
    saturation_ratio = F.try_divide(DEMAND, RENEWABLE_POTENTIAL)
    coarse_bound_df = _capacity_multiplier_lower_bound(
        daily_df, F.floor(F.log2(saturation_ratio) * _NUM_BUCKETS), target
    )
    joined_df = join_lookup(
        daily_df, materialize(coarse_bound_df.select(AREA, "capacity_multiple")), [AREA]
    )
    log_offset = F.log2(saturation_ratio) - F.zeroifnull(F.log2("capacity_multiple"))
    fine_bucket = clip(F.floor(log_offset * _NUM_BUCKETS**2), -1, _NUM_BUCKETS)
    return _capacity_multiplier_lower_bound(joined_df, fine_bucket, target)
