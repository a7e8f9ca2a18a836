"""Live tables that combine the weather and load feeds.

The two streams are unioned rather than joined. The state holds the latest message from each feed
per series and date, so either one can arrive or be revised at any time after the other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.carbon import daily_emissions, emissions_intensity
from gridloom.functions.numeric import percent
from gridloom.operators.dispatch import MIX, MIX_COLUMNS, optimal_dispatch
from gridloom.operators.renewables import with_potentials
from gridloom.operators.revisions import MESSAGE_ORDER, days_late
from gridloom.schema import (
    DATE,
    DEMAND,
    IRRADIANCE,
    LOAD,
    RENEWABLE_POTENTIAL,
    SERIES,
    SERIES_DAY,
    SHARES,
    WEATHER,
    WIND_SPEED,
    double_columns,
)
from gridloom.sources.outputs import OutputFolder
from gridloom.streaming.changes import ChangeLog, month_partition_expr
from gridloom.streaming.live import LiveTable, replay_feed

LIVE_DISPATCH = ChangeLog(
    "live_dispatch",
    "series_id bigint, obs_date date, peak_demand_mw double, feasible boolean, "
    + double_columns(MIX),
    SERIES_DAY,
    month_partition_expr(),
)
LIVE_KPIS = ChangeLog(
    "live_kpis",
    "series_id bigint, latest_date date, "
    + double_columns(
        [DEMAND, RENEWABLE_POTENTIAL, "coverage_pct", "intensity_g_per_kwh"]
    ),
    [SERIES],
    order=["latest_date"],
)
FEED_MESSAGES = ChangeLog(
    "feed_messages",
    "feed_name string, message_id bigint, series_id bigint, received_on date, obs_date date,"
    " is_late boolean, is_incomplete boolean, n_deliveries bigint",
    ["feed_name", "message_id"],
    month_partition_expr("received_on"),
)


def _union_feeds(
    weather_df: DataFrame, load_df: DataFrame, *load_cols: Column | str
) -> DataFrame:
    """Union both feeds as ``weather`` and ``load`` structs, dropping messages with a null date."""
    weather_struct = F.struct(*MESSAGE_ORDER, IRRADIANCE, WIND_SPEED).alias("weather")
    load_struct = F.struct(*MESSAGE_ORDER, *load_cols).alias("load")
    combined_df = weather_df.select(*SERIES_DAY, weather_struct).unionByName(
        load_df.select(*SERIES_DAY, load_struct), allowMissingColumns=True
    )
    return combined_df.filter(F.col(DATE).isNotNull())


def _compute_paired_potentials(messages: DataFrame) -> DataFrame:
    """Return the latest values and renewable potentials for days reported by both feeds."""
    latest = messages.groupBy(*SERIES_DAY).agg(
        *(F.max(c).alias(c) for c in ("weather", "load"))
    )
    paired = latest.filter("weather IS NOT NULL AND load IS NOT NULL")
    return with_potentials(
        paired.select(*SERIES_DAY, "weather.*", "load.*").drop(*MESSAGE_ORDER)
    )


def track_daily_dispatch(
    weather_df: DataFrame, load_df: DataFrame, out: OutputFolder
) -> LiveTable:
    """Track the optimal generation mix for each day reported by both feeds."""
    mix_df = optimal_dispatch(
        _compute_paired_potentials(_union_feeds(weather_df, load_df, DEMAND))
    )
    return LiveTable(out, LIVE_DISPATCH, mix_df.select(*MIX_COLUMNS))


def track_latest_kpis(
    weather_df: DataFrame, load_df: DataFrame, out: OutputFolder
) -> LiveTable:
    """Track each series' KPIs for the latest day reported by both feeds.

    That date never decreases, so the table picks the latest row by date first and then by batch.
    """
    intensity = emissions_intensity(daily_emissions()).alias("intensity_g_per_kwh")
    kpis_df = _compute_paired_potentials(
        _union_feeds(weather_df, load_df, DEMAND, intensity)
    ).select(
        SERIES,
        F.col(DATE).alias("latest_date"),
        DEMAND,
        RENEWABLE_POTENTIAL,
        percent(RENEWABLE_POTENTIAL, DEMAND).alias("coverage_pct"),
        "intensity_g_per_kwh",
    )
    return LiveTable(out, LIVE_KPIS, kpis_df)


def _flag_message_quality(
    df: DataFrame, feed_name: str, measures: Sequence[str], late_after_days: int
) -> DataFrame:
    return df.select(
        F.lit(feed_name).alias("feed_name"),
        "message_id",
        SERIES,
        F.to_date("received_at").alias("received_on"),
        DATE,
        (days_late() > late_after_days).alias("is_late"),
        F.expr(" OR ".join(f"{column} IS NULL" for column in measures)).alias(
            "is_incomplete"
        ),
    )


def track_feed_quality(
    weather_df: DataFrame,
    load_df: DataFrame,
    out: OutputFolder,
    late_after_days: int = 3,
) -> LiveTable:
    """Track quality flags and delivery counts per message, for ``aggregate_feed_quality``."""
    deliveries = _flag_message_quality(
        weather_df, "weather", WEATHER, late_after_days
    ).unionByName(
        _flag_message_quality(load_df, "load", [*LOAD, *SHARES], late_after_days)
    )
    messages = deliveries.groupBy(*deliveries.columns).agg(
        F.count("*").alias("n_deliveries")
    )
    return LiveTable(out, FEED_MESSAGES, messages)


def aggregate_feed_quality(messages: DataFrame) -> DataFrame:
    """Aggregate quality counts per feed and series, including missing days in the date range."""
    first_date, last_date = F.min(DATE), F.max(DATE)
    return messages.groupBy("feed_name", SERIES).agg(
        F.sum("n_deliveries").alias("n_deliveries"),
        F.count("*").alias("n_messages"),
        F.count_if(F.col(DATE).isNull()).alias("n_undated"),
        F.count_if("is_late").alias("n_late"),
        F.count_if("is_incomplete").alias("n_incomplete"),
        first_date.alias("first_date"),
        last_date.alias("last_date"),
        (F.datediff(last_date, first_date) + 1 - F.count_distinct(DATE)).alias(
            "missing_days"
        ),
    )


def _replay_both_feeds(out: OutputFolder, data_dir: str) -> list[DataFrame]:
    return [replay_feed(out, data_dir, name) for name in ("weather_feed", "load_feed")]


def stream_daily_dispatch(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit each day's optimal mix once weather and load have arrived, and update it on revisions.

    The mix matches ``optimize_generation_mix`` for every day reported by both feeds.
    """
    out = OutputFolder(spark, out_dir)
    return track_daily_dispatch(*_replay_both_feeds(out, data_dir), out).catch_up()


def stream_latest_kpis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep the dashboard's demand, potential, coverage and carbon intensity KPIs up to date.

    Returns one row per series, for the latest day reported by both feeds.
    """
    out = OutputFolder(spark, out_dir)
    return track_latest_kpis(*_replay_both_feeds(out, data_dir), out).catch_up()


def stream_feed_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor both feeds for gaps, duplicates, late messages and missing values per series.

    Returns one row per feed and series, for checking provider SLAs. A message is late after three
    days, and redeliveries count only toward ``n_deliveries``.
    """
    out = OutputFolder(spark, out_dir)
    return aggregate_feed_quality(
        track_feed_quality(*_replay_both_feeds(out, data_dir), out).catch_up()
    )
