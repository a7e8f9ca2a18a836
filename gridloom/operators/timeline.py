"""Date spines, gap detection, gap filling and weekly resampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridloom.functions.dates import week_end
from gridloom.functions.windows import date_ordered_window
from gridloom.schema import DATE, SERIES, WEEK


def date_spine(
    df: DataFrame,
    start: Column | str,
    end: Column | str,
    output_col: str,
    step_days: int = 1,
) -> DataFrame:
    """Explode each row into one row per date from ``start`` to ``end``, inclusive."""
    dates = F.sequence(start, end, F.expr(f"INTERVAL {step_days} DAYS"))
    return df.withColumn(output_col, F.explode(dates))


def date_gaps(daily_df: DataFrame) -> DataFrame:
    """Return every missing date within a series, with the start and length of its gap.

    Only the gaps are exploded, which avoids building and joining a full calendar.
    """
    next_date = F.lead(DATE).over(date_ordered_window())
    gaps_df = daily_df.select(
        SERIES,
        F.date_add(DATE, 1).alias("gap_start"),
        (F.datediff(next_date, DATE) - 1).alias("gap_days"),
    ).filter("gap_days > 0")
    gap_end = F.date_add("gap_start", F.col("gap_days") - 1)
    missing_df = date_spine(gaps_df, "gap_start", gap_end, "missing_date")
    return missing_df.select(SERIES, "missing_date", "gap_start", "gap_days")


def fill_calendar(
    df: DataFrame,
    keys: Sequence[str] = (SERIES,),
    date_col: str = DATE,
    step_days: int = 1,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add a row, flagged ``is_added``, for every missing step between a key's first and last date.

    In added rows, the ``carry`` columns are forward-filled and all other value columns are null.
    """
    next_date = F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    spans_df = df.withColumn(
        "span_end", F.coalesce(F.date_sub(next_date, step_days), date_col)
    )
    spine_df = date_spine(spans_df, date_col, "span_end", "step_date", step_days)
    value_cols = [name for name in df.columns if name not in (*keys, date_col, *carry)]
    return spine_df.selectExpr(
        *keys,
        f"step_date AS {date_col}",
        *carry,
        f"step_date > {date_col} AS is_added",
        *(f"if(step_date = {date_col}, {name}, null) AS {name}" for name in value_cols),
    )


def resample_weekly(
    df: DataFrame,
    aggregates: Sequence[Column],
    keys: Sequence[str] = (SERIES,),
    date_col: str = DATE,
) -> DataFrame:
    """Aggregate by Monday-to-Sunday week. Empty weeks within the range get null aggregates."""
    weekly_df = df.groupBy(*keys, week_end(date_col).alias(WEEK)).agg(*aggregates)
    return fill_calendar(weekly_df, keys, WEEK, step_days=7).drop("is_added")
