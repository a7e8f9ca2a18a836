"""Time series imputation: add missing dates and fill nulls with a per-column strategy."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.numeric import percent
from gridloom.functions.windows import cumulative_window
from gridloom.operators.quality import COLUMN_NAME, STATISTICS, describe_columns
from gridloom.operators.timeline import fill_calendar
from gridloom.schema import AREA, DATE, INDICATORS, LOAD, PRECIPITATION, SERIES, WEATHER

# Weather and load change smoothly, missing precipitation is treated as zero, and annual
# indicators remain valid until the next value is reported.
INTERPOLATED_COLUMNS = (*(name for name in WEATHER if name != PRECIPITATION), *LOAD)
ZERO_FILLED_COLUMNS = (PRECIPITATION,)
FORWARD_FILLED_COLUMNS = INDICATORS
IMPUTED_COLUMNS = (*INTERPOLATED_COLUMNS, *ZERO_FILLED_COLUMNS, *FORWARD_FILLED_COLUMNS)


def interpolate_linear(days: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls by linear interpolation, by date, between the nearest non-null values.

    Leading and trailing nulls are not filled. ``lag`` and ``lead`` with IGNORE NULLS find both
    neighbours with one sort and in linear time, regardless of gap length.
    """

    def nearest_non_null(window_function: str, column: str) -> Column:
        point = f"named_struct('day', unix_date({DATE}), 'value', {column})"
        return F.expr(
            f"{window_function}(if({column} IS NULL, null, {point})) IGNORE NULLS"
            f" OVER (PARTITION BY {SERIES} ORDER BY {DATE})"
        )

    def interpolate(column: str) -> Column:
        before, after = f"{column}_lag", f"{column}_lead"
        fraction = f"(unix_date({DATE}) - {before}.day) / ({after}.day - {before}.day)"
        return F.expr(
            f"coalesce({column}, {before}.value + ({after}.value - {before}.value) * ({fraction}))"
        )

    neighbours = {
        f"{column}_{window_function}": nearest_non_null(window_function, column)
        for column in columns
        for window_function in ("lag", "lead")
    }
    interpolated = days.withColumns(neighbours).withColumns(
        {name: interpolate(name) for name in columns}
    )
    return interpolated.drop(*neighbours)


def forward_fill(days: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with the series' previous non-null value. Leading nulls are not filled."""
    window = cumulative_window()
    filled_columns = {
        name: F.last(name, ignorenulls=True).over(window) for name in columns
    }
    return days.withColumns(filled_columns)


def fill_constant(
    days: DataFrame, columns: Sequence[str], value: float = 0.0
) -> DataFrame:
    """Fill nulls with a fixed value."""
    return days.fillna(value, list(columns))


def impute_measures(days: DataFrame) -> DataFrame:
    """Apply each column's imputation strategy. Generation shares are not imputed."""
    interpolated = interpolate_linear(days, INTERPOLATED_COLUMNS)
    return fill_constant(
        forward_fill(interpolated, FORWARD_FILLED_COLUMNS), ZERO_FILLED_COLUMNS
    )


def impute_daily(days: DataFrame) -> DataFrame:
    """Add missing dates to each series and impute, so row-based lags match calendar days."""
    return impute_measures(fill_calendar(days, carry=[AREA]))


def imputation_report(days: DataFrame) -> DataFrame:
    """Report the strategy, null counts before and after, and statistics per area and column."""
    stats_before = describe_columns(days, IMPUTED_COLUMNS, [AREA]).select(
        AREA, COLUMN_NAME, F.col("n_values").alias("known_before")
    )
    stats_after = describe_columns(impute_daily(days), IMPUTED_COLUMNS, [AREA])
    column_name = F.col(COLUMN_NAME)
    missing_before = F.col("n_rows") - F.col("known_before")
    strategy = (
        F.when(column_name.isin(*ZERO_FILLED_COLUMNS), "fill_zero")
        .when(column_name.isin(*FORWARD_FILLED_COLUMNS), "forward_fill")
        .otherwise("interpolate")
    )
    return stats_after.join(stats_before, [AREA, COLUMN_NAME]).select(
        AREA,
        COLUMN_NAME,
        strategy.alias("strategy"),
        "n_rows",
        missing_before.alias("missing_before"),
        F.col("null_count").alias("missing_after"),
        percent(missing_before, "n_rows").alias("before_pct"),
        F.col("null_pct").alias("after_pct"),
        *STATISTICS,
    )
