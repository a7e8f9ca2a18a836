"""Window specs and window expressions for per-series time series features.

All assume one row per series and day. Window partition size is therefore bounded by the date range
(36,525 rows per century) regardless of table size, and all the windows share a single shuffle.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from gridloom.schema import DATE, DEMAND, SERIES, TARGET, TARGET_DATE
from gridloom.settings import DEMAND_LAGS, HORIZON


def date_ordered_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by ascending date."""
    return Window.partitionBy(SERIES).orderBy(DATE)


def cumulative_window() -> WindowSpec:
    """Return a window from the start of the series up to and including the current row."""
    return date_ordered_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def full_series_window(*extra_partition_cols: Column) -> WindowSpec:
    """Return an unbounded per-series window, date-ordered to make float sums deterministic."""
    window = Window.partitionBy(SERIES, *extra_partition_cols).orderBy(DATE)
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def rows_between(first: int, last: int) -> WindowSpec:
    """Return a row-based frame, which spans a longer period when dates are missing."""
    return date_ordered_window().rowsBetween(first, last)


def days_between(first: int, last: int) -> WindowSpec:
    """Return a range frame in calendar days, which contains fewer rows when dates are missing."""
    return (
        Window.partitionBy(SERIES).orderBy(F.unix_date(DATE)).rangeBetween(first, last)
    )


FrameFactory = Callable[[int, int], WindowSpec]


def trend_index() -> Column:
    """Return the zero-based row index within each series."""
    return (F.row_number().over(date_ordered_window()) - 1).cast("bigint")


def lag_features(
    column: str = DEMAND, lags: Iterable[int] = DEMAND_LAGS
) -> dict[str, Column]:
    """Return lag features, where ``lagK`` is the column's value K rows earlier."""
    window = date_ordered_window()
    return {f"lag{lag}": F.lag(column, lag).over(window) for lag in lags}


def lead_target(column: str = DEMAND, horizon: int = HORIZON) -> dict[str, Column]:
    """Return the forecast target and its date, taken from ``horizon`` rows ahead."""
    window = date_ordered_window()
    return {
        TARGET: F.lead(column, horizon).over(window),
        TARGET_DATE: F.lead(DATE, horizon).over(window),
    }


def _aggregate_if_full_window(
    agg_expr: Column, column: str, window_size: int, frame: FrameFactory
) -> Column:
    trailing_window = frame(-window_size, -1)
    return F.when(
        F.count(column).over(trailing_window) == window_size,
        agg_expr.over(trailing_window),
    )


def rolling_mean(
    column: str, window_size: int, frame: FrameFactory = rows_between
) -> Column:
    """Return the mean of the preceding ``window_size`` values, or null if any are missing."""
    return _aggregate_if_full_window(F.avg(column), column, window_size, frame)


def rolling_std(
    column: str, window_size: int, frame: FrameFactory = rows_between
) -> Column:
    """Return the sample stddev of the preceding ``window_size`` values; null if any are missing."""
    return _aggregate_if_full_window(F.stddev_samp(column), column, window_size, frame)


def rolling_features(
    column: str = DEMAND, frame: FrameFactory = rows_between
) -> dict[str, Column]:
    """Return the 7-day rolling mean and standard deviation, and the 30-day rolling mean."""
    return {
        "roll7_mean": rolling_mean(column, 7, frame),
        "roll7_std": rolling_std(column, 7, frame),
        "roll30_mean": rolling_mean(column, 30, frame),
    }


def seasonal_anomaly(column: str, fit_on: Column | None = None) -> Column:
    """Return the value minus the series mean for the same day of year.

    The mean uses all rows unless ``fit_on`` restricts it to a subset, such as the training period.
    """
    value = F.col(column)
    baseline_value = value if fit_on is None else F.when(fit_on, value)
    return value - F.avg(baseline_value).over(full_series_window(F.dayofyear(DATE)))
