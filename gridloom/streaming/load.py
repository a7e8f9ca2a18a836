"""Live tables derived from the load feed."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.functions.carbon import daily_emissions, emissions_intensity
from gridloom.functions.dates import week_end
from gridloom.functions.numeric import sum_or_zero
from gridloom.operators.features import RECENT_DEMAND_FEATURES
from gridloom.operators.metrics import error_aggregates
from gridloom.operators.revisions import (
    MESSAGE_ORDER,
    RUN_ORDER,
    keep_latest,
    latest_messages,
    undated_messages,
)
from gridloom.operators.selection import filter_to_dates
from gridloom.schema import (
    ACTUAL,
    AREA,
    DATE,
    DEMAND,
    FORECAST,
    GENERATION,
    LOAD,
    MODEL,
    PREDICTED,
    SERIES,
    SERIES_DAY,
    SHARES,
    TARGET_DATE,
    WEEK,
    double_columns,
)
from gridloom.settings import DEMAND_LAGS, LOOKBACK
from gridloom.sources.outputs import OutputFolder
from gridloom.sources.tables import get_input_schema, read_table
from gridloom.streaming.changes import RETRACTED, ChangeLog, month_partition_expr
from gridloom.streaming.live import LiveTable, make_quarantine_table, replay_feed
from gridloom.streaming.registry import (
    PREVIOUS_AREA,
    AREA_CHANGE_SCHEMA,
    REVISION,
    UNREGISTERED_AREA,
    publish_registry_changes,
    watch_area_changes,
)

CURRENT_LOAD = ChangeLog(
    "current_load",
    "series_id bigint, obs_date date, message_id bigint, n_versions bigint, "
    + double_columns([*LOAD, *SHARES]),
    SERIES_DAY,
    month_partition_expr(),
)
LOAD_QUARANTINE = make_quarantine_table(CURRENT_LOAD, get_input_schema("load_feed"))

RECENT_DAYS = ChangeLog(
    "recent_demand",
    "series_id bigint, days array<struct<"
    "obs_date date, received_at timestamp_ntz, message_id bigint, peak_demand_mw double>>",
    [SERIES],
)
DEMAND_FEATURES = ChangeLog(
    "demand_features",
    f"series_id bigint, last_date date, {double_columns(RECENT_DEMAND_FEATURES)}",
    [SERIES],
)

SERIES_EMISSIONS = ChangeLog(
    "series_emissions",
    "series_id bigint, obs_date date, generation_mwh double, tonnes double",
    [DATE, SERIES],
    month_partition_expr(),
)
SERIES_AREAS = ChangeLog("series_areas", AREA_CHANGE_SCHEMA, [SERIES], order=[REVISION])
AREA_EMISSIONS = ChangeLog(
    "area_emissions",
    "area_id bigint, obs_date date, n_series bigint, n_complete bigint, emissions_tonnes double,"
    " generation_mwh double, intensity_g_per_kwh double",
    [AREA, DATE],
    month_partition_expr(),
)

# The latest forecast per model, series and day. Rows with a null model hold the actuals.
DEMAND_VALUES = ChangeLog(
    "demand_values",
    "obs_date date, series_id bigint, model_name string, mw double",
    [DATE, SERIES, MODEL],
    month_partition_expr(),
)
FORECAST_ERRORS = ChangeLog(
    "forecast_errors",
    "model_name string, week_end date, n_pairs bigint, "
    + double_columns(["bias_mw", "rmse", "mae", "mape"]),
    [MODEL, WEEK],
    month_partition_expr(WEEK),
)


def track_current_load(load_df: DataFrame, out: OutputFolder) -> LiveTable:
    """Build a live table of the latest message and the version count per series and day."""
    versions_df = load_df.filter(F.col(DATE).isNotNull()).dropDuplicates(["message_id"])
    daily_df = versions_df.groupBy(*SERIES_DAY).agg(
        F.count("*").alias("n_versions"),
        F.max(F.struct(*MESSAGE_ORDER, *LOAD, *SHARES)).alias("latest"),
    )
    current_df = daily_df.select(*SERIES_DAY, "n_versions", "latest.*").drop(
        "received_at"
    )
    return LiveTable(
        out,
        CURRENT_LOAD,
        current_df,
        set_aside=(LOAD_QUARANTINE, undated_messages(load_df)),
    )


def _get_latest_demand(load_df: DataFrame) -> DataFrame:
    return latest_messages(load_df.select(*SERIES_DAY, *MESSAGE_ORDER, DEMAND))


def _compute_next_day_features(recent_df: DataFrame) -> DataFrame:
    """Compute next-day lag and rolling features from each series' ``days``, sorted newest first."""
    row_offset = F.col("pos") + 1
    demand = F.col(f"col.{DEMAND}")

    def rolling_agg(agg_func: Callable[[Column], Column], window_size: int) -> Column:
        values = F.when(row_offset <= window_size, demand)
        return F.when(F.count(values) == window_size, agg_func(values))

    return (
        recent_df.select(SERIES, F.posexplode("days"))
        .groupBy(SERIES)
        .agg(
            F.max(f"col.{DATE}").alias("last_date"),
            *(
                F.max(F.when(row_offset == lag, demand)).alias(f"lag{lag}")
                for lag in DEMAND_LAGS
            ),
            rolling_agg(F.avg, 7).alias("roll7_mean"),
            rolling_agg(F.stddev_samp, 7).alias("roll7_std"),
            rolling_agg(F.avg, 30).alias("roll30_mean"),
        )
    )


def track_demand_features(load_df: DataFrame, out: OutputFolder) -> LiveTable:
    """Build a live table of the lag and rolling features for each series' next forecast.

    Only the latest 30 days per series are stored and reread, because a day that leaves the
    lookback window can never re-enter it.
    """

    def derive_changes(updates_df: DataFrame, batch_id: int) -> DataFrame:
        stored_df = RECENT_DAYS.read(out, among=updates_df.select(SERIES))
        daily_df = latest_messages(
            stored_df.select(SERIES, F.inline("days")).unionByName(updates_df)
        )
        newest_first = F.sort_array(
            F.collect_list(F.struct(DATE, *MESSAGE_ORDER, DEMAND)), False
        )
        recent_df = daily_df.groupBy(SERIES).agg(
            F.slice(newest_first, 1, LOOKBACK).alias("days")
        )
        return _compute_next_day_features(RECENT_DAYS.write(out, recent_df, batch_id))

    return LiveTable(out, DEMAND_FEATURES, _get_latest_demand(load_df), derive_changes)


def track_area_emissions(
    load_df: DataFrame, registry_df: DataFrame, out: OutputFolder
) -> LiveTable:
    """Build a live table of daily CO2 emissions per area.

    Affected days are re-aggregated in full, so revised values replace earlier ones. When a series
    changes area, its entire history is reassigned, and any area-day left without a series is
    retracted. Use ``publish_registry_changes`` to send a newer registry to a running stream.
    """
    emissions = daily_emissions().alias("tonnes")
    total_tonnes = sum_or_zero("tonnes")
    total_generation = sum_or_zero(
        F.when(F.col("tonnes").isNotNull(), F.col(GENERATION))
    )
    aggregates = [
        F.count("*").alias("n_series"),
        F.count("tonnes").alias("n_complete"),
        total_tonnes.alias("emissions_tonnes"),
        total_generation.alias(GENERATION),
        emissions_intensity(total_tonnes, total_generation).alias(
            "intensity_g_per_kwh"
        ),
    ]

    def with_area(df: DataFrame) -> DataFrame:
        areas_df = SERIES_AREAS.read(out).select(SERIES, AREA)
        return df.join(areas_df, SERIES, "left").fillna(UNREGISTERED_AREA, [AREA])

    def derive_changes(batch_df: DataFrame, batch_id: int) -> DataFrame:
        is_area_change = F.col(REVISION).isNotNull()
        updates_df = SERIES_EMISSIONS.write(
            out, batch_df.filter(~is_area_change).select(emissions_df.columns), batch_id
        )
        daily_df = SERIES_EMISSIONS.read(out)
        reassigned_df = batch_df.filter(is_area_change).select(area_changes_df.columns)
        reassigned_df = (
            reassigned_df.limit(0)
            if reassigned_df.isEmpty()
            else SERIES_AREAS.write(out, reassigned_df, batch_id)
        )
        affected_areas_df = reassigned_df.select(
            SERIES, F.explode(F.array(AREA, PREVIOUS_AREA)).alias(AREA)
        )
        reassigned_keys_df = daily_df.join(affected_areas_df, SERIES).select(AREA, DATE)
        affected_keys_df = (
            with_area(updates_df)
            .select(AREA, DATE)
            .union(reassigned_keys_df)
            .distinct()
        )
        affected_dates_df = updates_df.select(DATE).union(
            reassigned_keys_df.select(DATE)
        )
        totals_df = (
            with_area(filter_to_dates(daily_df, DATE, affected_dates_df))
            .groupBy(AREA, DATE)
            .agg(*aggregates)
        )
        changes_df = affected_keys_df.join(totals_df, [AREA, DATE], "left")
        return changes_df.withColumn(RETRACTED, F.isnull("n_series"))

    publish_registry_changes(registry_df, out)
    latest_df = latest_messages(
        load_df.select(*SERIES_DAY, *MESSAGE_ORDER, GENERATION, emissions)
    )
    emissions_df = latest_df.drop(*MESSAGE_ORDER)
    area_changes_df = watch_area_changes(out)
    return LiveTable(
        out,
        AREA_EMISSIONS,
        emissions_df.unionByName(area_changes_df, allowMissingColumns=True),
        derive_changes,
    )


def track_forecast_errors(
    load_df: DataFrame, forecast_log_df: DataFrame, out: OutputFolder
) -> LiveTable:
    """Build a live table of weekly error metrics per logged model, across all series.

    The actual and forecast streams share one state, so a pair is scored whichever side arrives
    last, and rescored when either is revised. A week left without any pairs is retracted.
    """
    columns = [*DEMAND_VALUES.keys, *MESSAGE_ORDER, "mw"]
    actuals_df = load_df.select(
        DATE, SERIES, F.lit(None).cast("string"), *MESSAGE_ORDER, DEMAND
    )
    forecasts_df = forecast_log_df.dropna(subset=MODEL).select(
        TARGET_DATE, SERIES, MODEL, *RUN_ORDER, FORECAST
    )
    combined_df = actuals_df.union(forecasts_df).toDF(*columns).dropna(subset=DATE)

    def derive_changes(updates_df: DataFrame, batch_id: int) -> DataFrame:
        week_end_date = week_end(DATE)
        affected_dates_df = DEMAND_VALUES.write(out, updates_df, batch_id).select(
            F.explode(F.sequence(F.date_sub(week_end_date, 6), week_end_date))
        )
        values_df = filter_to_dates(DEMAND_VALUES.read(out), DATE, affected_dates_df)
        observed_df = values_df.filter(F.isnull(MODEL)).select(
            *SERIES_DAY, F.col("mw").alias(ACTUAL)
        )
        predicted_df = values_df.dropna(subset=MODEL).withColumnRenamed("mw", PREDICTED)
        pairs_df = predicted_df.join(observed_df, SERIES_DAY, "left")
        weekly_df = (
            pairs_df.groupBy(MODEL, week_end_date.alias(WEEK))
            .agg(*error_aggregates())
            .drop("r2")
        )
        return weekly_df.withColumn(RETRACTED, F.col("n_pairs") == 0)

    latest_df = keep_latest(combined_df, DEMAND_VALUES.keys, MESSAGE_ORDER).drop(
        *MESSAGE_ORDER
    )
    return LiveTable(out, FORECAST_ERRORS, latest_df, derive_changes)


def stream_current_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the current load and mix per series and day, handling duplicates and late revisions.

    The most recently received message replaces the entire row, and ``n_versions`` counts the
    distinct messages for that day. Messages without a date are quarantined.
    """
    out = OutputFolder(spark, out_dir)
    return track_current_load(replay_feed(out, data_dir, "load_feed"), out).catch_up()


def stream_demand_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each series' demand features for the next forecast as messages arrive.

    Returns one row per series, computed relative to its latest day, so that a forecast can be
    issued without scanning the history.
    """
    out = OutputFolder(spark, out_dir)
    return track_demand_features(
        replay_feed(out, data_dir, "load_feed"), out
    ).catch_up()


def stream_area_emissions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain daily CO2 emissions and intensity per area; unregistered series map to area -1.

    ``n_complete`` is the number of series with enough data that day to be included. If the registry
    has changed since the last run in this folder, the affected series' history is reassigned too.
    """
    out = OutputFolder(spark, out_dir)
    registry_df = read_table(spark, data_dir, "series_registry", [SERIES, AREA])
    return track_area_emissions(
        replay_feed(out, data_dir, "load_feed"), registry_df, out
    ).catch_up()


def stream_forecast_errors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each logged model's weekly bias and error as actuals arrive.

    Returns one row per model and week across all series, to detect provider drift early. A revised
    actual or a reissued forecast replaces the earlier one, and either side may arrive first.
    """
    out = OutputFolder(spark, out_dir)
    load_df, forecast_log_df = (
        replay_feed(out, data_dir, name) for name in ("load_feed", "forecast_log")
    )
    return track_forecast_errors(load_df, forecast_log_df, out).catch_up()
