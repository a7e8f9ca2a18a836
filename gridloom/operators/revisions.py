"""Deduplication of repeated and revised records to one row per key.

``drop_exact_duplicates`` and ``keep_latest`` benefit from map-side partial aggregation, so even a
heavily skewed key sends only one row per task into the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.windows import date_ordered_window
from gridloom.schema import DATE, MODEL, SERIES, SERIES_DAY, TARGET_DATE

# Ordering columns, compared from left to right; the highest value marks the latest record.
MESSAGE_ORDER = ("received_at", "message_id")
RUN_ORDER = ("issued_at", "run_id")


def drop_exact_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by key, assuming that rows with the same key are identical.

    ``max`` needs half the aggregation buffer of the ``first`` used by ``dropDuplicates``, and
    unlike ``distinct`` it lets Spark prune unused columns.
    """
    aggregates = [
        F.expr(f"max(`{name}`) AS `{name}`") for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*aggregates) if aggregates else df.distinct()


def drop_exact_duplicates_in_series(df: DataFrame) -> DataFrame:
    """Drop exact duplicates per series and day, reusing the sort that window functions need.

    Each series goes to one task with all its duplicates, so the caller must ensure none is too large.
    """
    is_duplicate = F.lag(DATE).over(date_ordered_window()).eqNullSafe(F.col(DATE))
    return df.withColumn("is_copy", is_duplicate).filter("NOT is_copy").drop("is_copy")


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, preserving its null values."""
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = F.max(F.struct(*order_by, *value_cols)).alias("latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "latest.*")


def latest_messages(feed_df: DataFrame) -> DataFrame:
    """Return the latest message for each series and day."""
    return keep_latest(
        feed_df.filter(F.col(DATE).isNotNull()), SERIES_DAY, MESSAGE_ORDER
    )


def latest_forecasts(forecast_log_df: DataFrame) -> DataFrame:
    """Return the latest forecast per series, model and target date, even if its value is null."""
    return keep_latest(forecast_log_df, [SERIES, MODEL, TARGET_DATE], RUN_ORDER)


def days_late() -> Column:
    """Return the number of calendar days from a message's event date to its arrival date."""
    return F.datediff(F.col("received_at").cast("date"), DATE)


def undated_messages(feed_df: DataFrame) -> DataFrame:
    """Return the messages with a null date, tagged with a quarantine reason."""
    return feed_df.filter(F.col(DATE).isNull()).withColumn("reason", F.lit("no date"))


def undated_feed_messages(weather_df: DataFrame, load_df: DataFrame) -> DataFrame:
    """Return the undated messages of the weather and load feeds, tagged with ``feed_name``."""
    combined_df = weather_df.withColumn("feed_name", F.lit("weather")).unionByName(
        load_df.withColumn("feed_name", F.lit("load")), allowMissingColumns=True
    )
    return undated_messages(combined_df)
