"""Live table derived from the weather feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.dates import week_end
from gridloom.functions.numeric import sum_columns
from gridloom.operators.revisions import MESSAGE_ORDER, days_late
from gridloom.schema import DATE, SERIES, WEATHER, WEEK, double_columns
from gridloom.sources.outputs import OutputFolder
from gridloom.sources.tables import get_input_schema
from gridloom.streaming.changes import ChangeLog, month_partition_expr
from gridloom.streaming.live import LiveTable, make_quarantine_table, replay_feed

WEEKLY_WEATHER = ChangeLog(
    "weekly_weather",
    f"series_id bigint, week_end date, n_days bigint, {double_columns(WEATHER)}",
    [SERIES, WEEK],
    month_partition_expr(WEEK),
)
WEATHER_QUARANTINE = make_quarantine_table(
    WEEKLY_WEATHER, get_input_schema("weather_feed")
)


def _count_non_null(columns: Sequence[str]) -> Column:
    return sum_columns(F.col(name).isNotNull().cast("bigint") for name in columns)


def _mean(columns: Sequence[str]) -> Column:
    return F.try_divide(
        sum_columns(map(F.zeroifnull, columns)), _count_non_null(columns)
    )


def track_weekly_weather(
    weather_df: DataFrame, out: OutputFolder, max_days_late: int = 14
) -> LiveTable:
    """Build a live table of weekly mean weather per series, including partial weeks.

    Lateness is based on each message's own arrival time. A watermark would measure it against the
    other data seen so far, making the result depend on micro-batch boundaries.
    """
    reason = F.when(F.col(DATE).isNull(), "no date").when(
        days_late() > max_days_late, "too late"
    )
    invalid_df = weather_df.withColumn("reason", reason).filter("reason IS NOT NULL")

    # The state for a week holds the latest message for each of its seven days.
    message = F.struct(*MESSAGE_ORDER, *WEATHER)
    day_cols = [f"day{weekday}" for weekday in range(7)]
    latest_per_day = (
        F.max(F.when(F.weekday(DATE) == n, message)).alias(d)
        for n, d in enumerate(day_cols)
    )
    grouped_by_week = weather_df.filter(reason.isNull()).groupBy(
        SERIES, week_end(DATE).alias(WEEK)
    )
    means = (
        _mean([f"{day}.{name}" for day in day_cols]).alias(name) for name in WEATHER
    )
    weekly_df = grouped_by_week.agg(*latest_per_day).select(
        SERIES, WEEK, _count_non_null(day_cols).alias("n_days"), *means
    )
    return LiveTable(
        out, WEEKLY_WEATHER, weekly_df, set_aside=(WEATHER_QUARANTINE, invalid_df)
    )


def stream_weekly_weather(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish weekly mean weather, quarantining messages that are undated or over two weeks late.

    The lateness threshold lets consumers treat a week as final once it is two weeks old.
    """
    out = OutputFolder(spark, out_dir)
    return track_weekly_weather(
        replay_feed(out, data_dir, "weather_feed"), out
    ).catch_up()
