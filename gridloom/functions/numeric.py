"""Arithmetic helpers that propagate nulls and guard against division by zero."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_columns(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns, or null if any term is null."""
    return reduce(operator.add, terms)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def excess(value: Column, threshold: Column | float = 0.0) -> Column:
    """Return ``max(value - threshold, 0)``, or null if either input is null."""
    difference = value - threshold
    return F.when(difference < 0, 0.0).otherwise(difference)


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is 0."""
    return F.try_divide(
        (F.col(numerator) if isinstance(numerator, str) else numerator) * 100.0,
        denominator,
    )


def sum_or_zero(value: Column | str) -> Column:
    """Aggregate function: return the sum of the non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0.0))


def mean_percent(numerator: Column, denominator: Column) -> Column:
    """Aggregate function: average ``100 * numerator / denominator``, ignoring rows with a null.

    A single zero denominator makes the mean undefined, so the result is null rather than a mean
    that silently excludes that row.
    """
    zero_denominator_count = F.count_if(numerator.isNotNull() & (denominator == 0))
    return F.when(
        zero_denominator_count == 0, F.avg(F.try_divide(numerator, denominator)) * 100.0
    )


def round_half_even(
    value: Column, decimals: int = 0, tolerance: float = 1e-6
) -> Column:
    """Round half to even, treating scaled values within ``tolerance`` of a midpoint as ties.

    Floating-point sums depend on summation order. The tolerance stops that error from deciding
    which way a tie rounds, so results are reproducible across runs.
    """
    scaled = value * 10.0**decimals
    midpoint = F.floor(scaled) + 0.5
    return (
        F.rint(
            F.when(F.abs(scaled - midpoint) <= tolerance, midpoint).otherwise(scaled)
        )
        / 10.0**decimals
    )


def round_columns(columns: Iterable[str], decimals: int) -> dict[str, Column]:
    """Round the named columns to ``decimals`` places for reporting."""
    return {name: round_half_even(F.col(name), decimals) for name in columns}


def standard_normal(*key_cols: Column | str) -> Column:
    """Return a deterministic standard normal sample, using Box-Muller on the hash of ``key_cols``.

    ``randn`` depends on how rows are partitioned, so a retried task could produce different values.
    """
    key_hash = F.xxhash64(*key_cols)
    u1 = (F.shiftrightunsigned(key_hash, 32) + 1) / 2.0**32
    u2 = key_hash.bitwiseAND(2**32 - 1) / 2.0**32
    return F.sqrt(F.log(u1) * -2.0) * F.cos(u2 * math.tau)
