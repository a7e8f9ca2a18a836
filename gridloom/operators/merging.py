"""Build the daily table from its feeds and upsert later corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.functions.carbon import normalize_shares
from gridloom.operators.imputation import impute_measures
from gridloom.operators.partitioning import join_lookup
from gridloom.operators.revisions import MESSAGE_ORDER, latest_messages
from gridloom.operators.selection import filter_to_date_range
from gridloom.operators.timeline import fill_calendar
from gridloom.schema import (
    AREA,
    CO2_PER_CAPITA,
    DATE,
    INDICATORS,
    LOAD,
    MEASURES,
    SERIES,
    SERIES_DAY,
    SHARES,
    WEATHER,
    double_columns,
)

TONNES_PER_MT = 1e6
CORRECTABLE_COLUMNS = (*LOAD, *SHARES)

# Each correctable row stores its last applied message and its original values, so corrections
# are idempotent and independent of message order and batching.
CORRECTION_HISTORY = {
    "applied": "struct<received_at timestamp_ntz, message_id bigint>",
    "original": f"struct<{double_columns(CORRECTABLE_COLUMNS)}>",
}

# The history table holds each feed's measures in a struct that starts with the message's
# ordering fields. These are null for initial values, so the greatest struct is the latest version.
FEED_MEASURES = {"weather": WEATHER, "load": CORRECTABLE_COLUMNS}
HISTORY_SCHEMA = ", ".join(
    [
        f"{SERIES} bigint, {DATE} date, {AREA} bigint, {double_columns(INDICATORS)}",
        *(
            f"{feed} struct<received_at timestamp_ntz, message_id bigint, {double_columns(columns)}>"
            for feed, columns in FEED_MEASURES.items()
        ),
    ]
)


def join_annual_indicators(
    days: DataFrame, annual: DataFrame, decimals: int | None = None
) -> DataFrame:
    """Join annual indicators by area and year, adding CO2 per capita and ``has_annual``."""
    per_capita = F.try_divide(F.col("owid_co2") * TONNES_PER_MT, "population")
    indicators = annual.withColumns(
        {
            CO2_PER_CAPITA: (
                per_capita if decimals is None else F.round(per_capita, decimals)
            ),
            "has_annual": F.lit(True),
        }
    )
    days_with_year = days.withColumn("report_year", F.year(DATE))
    joined = join_lookup(
        days_with_year, indicators, [AREA, "report_year"], "left"
    ).drop("report_year")
    return joined.fillna(False, ["has_annual"])


def merge_feeds(
    weather: DataFrame, load: DataFrame, registry: DataFrame, annual: DataFrame
) -> DataFrame:
    """Build the gap-free, imputed daily table from the two raw feeds and the annual indicators."""
    weather_days, load_days = (
        latest_messages(feed).drop(*MESSAGE_ORDER) for feed in (weather, load)
    )
    joined = weather_days.join(
        load_days.withColumns(normalize_shares()), SERIES_DAY, "full"
    )
    days_with_area = fill_calendar(joined).join(
        registry.select(SERIES, AREA), SERIES, "left"
    )
    return impute_measures(join_annual_indicators(days_with_area, annual)).select(
        *SERIES_DAY, AREA, *MEASURES
    )


def to_correctable_table(days: DataFrame) -> DataFrame:
    """Convert the daily table to the ``apply_corrections`` schema, marking all rows unchanged."""
    return days.selectExpr(
        *SERIES_DAY,
        AREA,
        "'unchanged' AS change_type",
        *MEASURES,
        *(
            f"cast(null AS {data_type}) AS {name}"
            for name, data_type in CORRECTION_HISTORY.items()
        ),
    )


def latest_load_corrections(load: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the latest load message per series and day, with the area to use for inserts."""
    latest = latest_messages(load).select(
        *SERIES_DAY,
        F.struct(*MESSAGE_ORDER).alias("message"),
        F.struct(*CORRECTABLE_COLUMNS).alias("sent"),
    )
    return latest.join(
        registry.select(SERIES, F.col(AREA).alias("new_area")), SERIES, "left"
    )


def applied_messages(stored: DataFrame) -> DataFrame:
    """Return the messages currently applied to a corrected table, in the load feed's schema."""
    return stored.filter("applied IS NOT NULL").select(
        *SERIES_DAY, "applied.*", *CORRECTABLE_COLUMNS
    )


def apply_corrections(stored: DataFrame, corrections: DataFrame) -> DataFrame:
    """Upsert corrections: insert new days, and update load and shares from newer messages.

    ``change_type`` is always relative to the original row, before any correction.
    """
    message = F.col("message")
    applied = F.col("applied")
    new_values = F.col("sent")
    is_newer = message.isNotNull() & (applied.isNull() | (message > applied))
    should_apply = F.col("takes_message")
    previous_change_type = F.col("change_type")
    original = F.coalesce(
        "original", F.when(should_apply, F.struct(*CORRECTABLE_COLUMNS))
    )
    change_type = (
        F.when(
            previous_change_type.isNull() | (previous_change_type == "inserted"),
            "inserted",
        )
        .when(~should_apply, previous_change_type)
        .when(new_values.eqNullSafe(original), "unchanged")
        .otherwise("updated")
    )
    joined = stored.join(corrections, SERIES_DAY, "full").withColumn(
        "takes_message", is_newer
    )
    merged = joined.withColumns(
        {
            AREA: F.when(previous_change_type.isNull(), F.col("new_area")).otherwise(
                F.col(AREA)
            ),
            "change_type": change_type,
            "applied": F.when(should_apply, message).otherwise(applied),
            "original": original,
            **{
                name: F.when(should_apply, new_values[name]).otherwise(F.col(name))
                for name in CORRECTABLE_COLUMNS
            },
        }
    )
    return merged.select(*stored.columns)


def to_history_updates(weather: DataFrame, load: DataFrame) -> DataFrame:
    """Convert both feeds to the ``update_history`` input schema, dropping rows with a null date."""
    weather, load = (
        messages.select(*SERIES_DAY, F.struct(*MESSAGE_ORDER, *columns).alias(feed))
        for messages, (feed, columns) in zip(
            (weather, load), FEED_MEASURES.items(), strict=True
        )
    )
    return weather.unionByName(load, allowMissingColumns=True).filter(
        F.col(DATE).isNotNull()
    )


def update_history(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert into the history, keeping each feed's measures from its latest message.

    The history has one row per series and day. It is joined rather than re-aggregated, so it is
    not shuffled if it is already partitioned by those keys.
    """
    value_columns = (AREA, *INDICATORS, *FEED_MEASURES)
    has_series = F.col(SERIES).isNotNull()
    # Null join keys never match, so rows without a series are aggregated with the updates instead.
    candidates = history.filter(~has_series).unionByName(
        updates, allowMissingColumns=True
    )
    latest = candidates.groupBy(*SERIES_DAY).agg(
        *(F.max(name).alias(f"sent_{name}") for name in value_columns)
    )
    joined = history.filter(has_series).join(latest, SERIES_DAY, "full")
    return joined.select(
        *SERIES_DAY, *(F.greatest(c, f"sent_{c}").alias(c) for c in value_columns)
    )


def filter_effective_updates(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest updates per series and day, excluding no-op updates.

    Only history rows within the updates' date range are read.
    """
    latest = updates.groupBy(*SERIES_DAY).agg(
        *(F.max(feed).alias(feed) for feed in FEED_MEASURES)
    )
    existing = filter_to_date_range(history, DATE, updates, DATE).select(
        *SERIES_DAY, *(F.col(feed).alias(f"held_{feed}") for feed in FEED_MEASURES)
    )
    is_unchanged = " AND ".join(
        f"greatest({f}, held_{f}) <=> held_{f}" for f in FEED_MEASURES
    )
    return (
        latest.join(existing, SERIES_DAY, "left")
        .filter(f"NOT ({is_unchanged})")
        .select(latest.columns)
    )


def days_to_history(days: DataFrame) -> DataFrame:
    """Convert a daily table to the history schema, with null message ordering fields."""
    typed_nulls = [F.lit(None).cast("timestamp_ntz"), F.lit(None).cast("bigint")]
    order_fields = [
        value.alias(name)
        for value, name in zip(typed_nulls, MESSAGE_ORDER, strict=True)
    ]
    feed_structs = (
        F.struct(*order_fields, *columns).alias(feed)
        for feed, columns in FEED_MEASURES.items()
    )
    return days.select(*SERIES_DAY, AREA, *INDICATORS, *feed_structs)


def messages_in_force(history: DataFrame) -> DataFrame:
    """Return the messages currently applied to a history, as updates for another history."""
    applied_structs = (
        F.when(F.col(feed).message_id.isNotNull(), F.col(feed)).alias(feed)
        for feed in FEED_MEASURES
    )
    return history.select(*SERIES_DAY, *applied_structs).dropna(
        how="all", subset=list(FEED_MEASURES)
    )


def history_to_days(history: DataFrame) -> DataFrame:
    """Flatten a history to the daily table schema."""
    flattened = history.select("*", *(f"{feed}.*" for feed in FEED_MEASURES))
    return flattened.select(*SERIES_DAY, AREA, *MEASURES)
