"""Row filters and column selection for time series."""

import datetime
import heapq
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from gridloom.functions.text import parse_decimal
from gridloom.operators.partitioning import BROADCAST_ROWS, MAX_SERIES_ROWS
from gridloom.operators.revisions import drop_exact_duplicates
from gridloom.schema import DATE, SERIES, SERIES_DAY

# Maximum number of date ranges pushed down to a scan.
MAX_SCAN_RANGES = 32


def slice_series(
    daily_df: DataFrame, start: datetime.date, column_mapping: Mapping[str, str]
) -> DataFrame:
    """Filter to dates on or after ``start``, then select and rename the mapped columns."""
    renamed_cols = [F.col(old).alias(new) for old, new in column_mapping.items()]
    return daily_df.filter(F.col(DATE) >= start).select(*SERIES_DAY, *renamed_cols)


def filter_to_date_range(
    df: DataFrame, date_col: str, other_df: DataFrame, other_date_col: str
) -> DataFrame:
    """Filter to rows between the minimum and maximum date of another DataFrame, inclusive.

    The bounds are collected first, because only literals are pushed down to the scan of ``df``.
    """
    min_date, max_date = other_df.agg(
        F.min(other_date_col), F.max(other_date_col)
    ).first()
    return df.filter(F.col(date_col).between(min_date, max_date))


def filter_to_dates(df: DataFrame, date_col: str, dates_df: DataFrame) -> DataFrame:
    """Filter to the dates in a single-column DataFrame. Distinct dates are few enough to collect."""
    return df.filter(
        F.col(date_col).isin([day for (day,) in dates_df.distinct().collect()])
    )


def last_dates(df: DataFrame, output_col: str = "last_date") -> DataFrame:
    """Return the last date of each series. The input may contain duplicates."""
    return df.groupBy(SERIES).agg(F.max(DATE).alias(output_col))


def _trailing_days_predicate(end_dates: Sequence[Row], n_days: int) -> str:
    """Build a pushdown predicate that matches every series' trailing days and few other rows.

    ``end_dates`` holds one row per distinct series end date, in ascending order. These are split
    into groups at the widest gaps, and each group yields a date range and a series ID range.
    """
    gaps = {i: b.day - a.day for i, (a, b) in enumerate(pairwise(end_dates), 1)}
    widest_gap_indices = heapq.nlargest(MAX_SCAN_RANGES - 1, gaps, key=gaps.get)
    split_indices = sorted(i for i in widest_gap_indices if gaps[i] > n_days + 1)
    groups = (
        end_dates[start:end]
        for start, end in pairwise([0, *split_indices, len(end_dates)])
    )
    return " OR ".join(
        f"{DATE} >= date_from_unix_date({group[0].day - n_days})"
        f" AND {DATE} <= date_from_unix_date({group[-1].day})"
        f" AND {SERIES} >= {min(row.first_series for row in group)}"
        f" AND {SERIES} <= {max(row.last_series for row in group)}"
        for group in groups
    )


def trailing_days(
    df: DataFrame, n_days: int, max_listed: int = BROADCAST_ROWS
) -> DataFrame:
    """Return deduplicated rows for each series' last date and the ``n_days`` calendar days before it.

    A first pass over IDs and dates collects the distinct series end dates, whose number is bounded
    by the calendar. They are pushed down as range filters, so unrelated files and row groups are
    skipped. Up to ``max_listed`` of the earliest-ending series are broadcast with their end dates;
    all others are filtered using the next end date. This avoids sorting or shuffling old rows.
    """
    last_day = F.unix_date(F.max(DATE)).alias("day")
    series_stats_df = df.groupBy(SERIES).agg(last_day, F.count("*").alias("n_rows"))
    end_date_stats_df = series_stats_df.groupBy("day").agg(
        F.count("*").alias("n_series"),
        F.max("n_rows").alias("most_rows"),
        F.min(SERIES).alias("first_series"),
        F.max(SERIES).alias("last_series"),
    )
    end_dates = sorted(end_date_stats_df.collect())
    if not end_dates:
        return df.limit(0)

    cumulative_counts = list(accumulate(row.n_series for row in end_dates[:-1]))
    default_end_day = end_dates[bisect_right(cumulative_counts, max_listed)].day
    candidates_df = df.filter(_trailing_days_predicate(end_dates, n_days))
    if end_dates[0].day < default_end_day - n_days:
        early_ends_df = series_stats_df.filter(
            F.col("day") < default_end_day
        ).selectExpr(SERIES, "day AS listed_end")
        is_candidate = (
            F.unix_date(DATE)
            >= F.coalesce("listed_end", F.lit(default_end_day)) - n_days
        )
        candidates_df = (
            candidates_df.join(F.broadcast(early_ends_df), SERIES, "left")
            .filter(is_candidate)
            .select(df.columns)
        )
    if max(row.most_rows for row in end_dates) > MAX_SERIES_ROWS:
        candidates_df = drop_exact_duplicates(candidates_df, SERIES_DAY)

    date_desc_window = Window.partitionBy(SERIES).orderBy(F.desc(DATE))
    # Filter on a rank so that Spark also applies the limit in each task, before the shuffle.
    ranked_df = candidates_df.withColumn(
        "recency", F.dense_rank().over(date_desc_window)
    )
    is_duplicate = F.lag(DATE).over(date_desc_window).eqNullSafe(F.col(DATE))
    is_recent = F.datediff(F.first(DATE).over(date_desc_window), DATE) <= n_days
    flagged_df = ranked_df.filter(F.col("recency") <= n_days + 1).withColumn(
        "stays", is_recent & ~is_duplicate
    )
    return flagged_df.filter("stays").select(df.columns)


def last_rows(df: DataFrame, n_rows: int, time_col: str = DATE) -> DataFrame:
    """Return the latest ``n_rows`` rows per series. Spark applies the limit before shuffling too."""
    recency = F.row_number().over(Window.partitionBy(SERIES).orderBy(F.desc(time_col)))
    return (
        df.withColumn("recency", recency)
        .filter(F.col("recency") <= n_rows)
        .drop("recency")
    )


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any given column. Apply only after window functions."""
    return df.dropna(subset=list(columns))


def coerce_numeric(
    df: DataFrame, columns: Sequence[str], required: Sequence[str] = ()
) -> DataFrame:
    """Trim column names, parse ``columns`` as numbers and drop rows missing a required value."""
    renamed_df = df.toDF(*(name.strip() for name in df.columns))
    parsed_df = renamed_df.withColumns({name: parse_decimal(name) for name in columns})
    return drop_incomplete_rows(parsed_df, required)
