"""Input table readers that apply the declared schemas and normalize missing values to null."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.operators.partitioning import (
    MAX_SERIES_ROWS,
    ROWS_PER_TASK,
    repartition_by_key,
)
from gridloom.operators.revisions import (
    drop_exact_duplicates,
    drop_exact_duplicates_in_series,
)
from gridloom.operators.selection import trailing_days
from gridloom.schema import (
    AREA,
    DATE,
    INPUT_TABLES,
    MEASURES,
    SERIES,
    SERIES_DAY,
    TARGET_DATE,
    require_columns,
)

# The value that the weather provider sends for a missing reading.
WEATHER_MISSING_SENTINEL = -999


@dataclass(frozen=True)
class InputTables:
    """The input tables in ``folder``, with the daily table overridden by ``days``."""

    folder: str | None
    days: DataFrame


DataDir = str | InputTables


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which is a Parquet file or a folder of Parquet files."""
    return f"{data_dir}/{name}.parquet"


def get_input_schema(name: str, columns: Sequence[str] | None = None) -> str:
    """Return the DDL schema of an input table, optionally limited to the given columns."""
    types = INPUT_TABLES[name]
    return ", ".join(f"{column} {types[column]}" for column in columns or types)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the schema of an input table."""
    return spark.createDataFrame([], get_input_schema(name)).limit(0)


def replace_missing_with_null(df: DataFrame, name: str) -> DataFrame:
    """Replace NaN and the weather feed's sentinel value with null. Also works on streams."""

    def build_clean_expr(column: str) -> str:
        if INPUT_TABLES[name][column] != "double":
            return column
        value = (
            f"nullif({column}, {WEATHER_MISSING_SENTINEL})"
            if name == "weather_feed"
            else column
        )
        return f"nanvl({value}, null) AS {column}"

    return df.selectExpr(*map(build_clean_expr, df.columns))


def read_table(
    spark: SparkSession,
    data_dir: DataDir,
    name: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read an input table without deduplicating. Raises an error naming any missing column."""
    columns = list(columns or INPUT_TABLES[name])
    has_override = isinstance(data_dir, InputTables)
    if has_override and name == "grid_daily":
        df = data_dir.days
        require_columns(df, columns, name)
    else:
        path = get_table_path(data_dir.folder if has_override else data_dir, name)
        # With an explicit schema, a missing column would silently be read as null.
        require_columns(spark.read.parquet(path), columns, name)
        df = spark.read.schema(get_input_schema(name, columns)).parquet(path)
    return replace_missing_with_null(df.selectExpr(*columns), name)


def _read_raw_daily_table(
    spark: SparkSession, data_dir: DataDir, columns: Sequence[str]
) -> DataFrame:
    raw_df = read_table(spark, data_dir, "grid_daily", [*SERIES_DAY, *columns])
    # Filter null keys up front. Joins would add these filters to only some branches of the plan,
    # and branches that differ cannot reuse the same scan and shuffle.
    return raw_df.filter(f"{SERIES} IS NOT NULL AND {DATE} IS NOT NULL")


def read_daily_table(
    spark: SparkSession, data_dir: DataDir, columns: Sequence[str] = (AREA, *MEASURES)
) -> DataFrame:
    """Read the key columns and ``columns`` of the daily table, deduplicated by series and date.

    Both keys must be non-null, and stored rows that share them must be exact duplicates.
    """
    return drop_exact_duplicates(
        _read_raw_daily_table(spark, data_dir, columns), SERIES_DAY
    )


def read_daily_by_series(
    spark: SparkSession,
    data_dir: DataDir,
    columns: Sequence[str] = (AREA, *MEASURES),
    on_all_cores: bool = False,
) -> DataFrame:
    """Read the deduplicated daily table, partitioned and sorted by series for per-series jobs.

    This takes one shuffle, which downstream windows and aggregations reuse. If a row count shows
    that duplicates skew a series, they are first removed map-side at the cost of a second shuffle,
    so each task receives only distinct days. The same count is used to give a large table enough
    partitions to keep each near ``ROWS_PER_TASK`` rows.
    """
    df = _read_raw_daily_table(spark, data_dir, columns)
    capped_total = F.sum(F.least("count", F.lit(MAX_SERIES_ROWS)))
    max_count, n_rows = (
        df.groupBy(SERIES).count().agg(F.max("count"), capped_total).first()
    )
    if (max_count or 0) > MAX_SERIES_ROWS:
        df = drop_exact_duplicates(df, SERIES_DAY)
    n_tasks = math.ceil((n_rows or 0) / ROWS_PER_TASK)
    if on_all_cores or n_tasks > spark.sparkContext.defaultParallelism:
        df = repartition_by_key(df, at_least=n_tasks)
    return drop_exact_duplicates_in_series(df)


def read_recent_days(
    spark: SparkSession, data_dir: DataDir, columns: Sequence[str], n_days: int
) -> DataFrame:
    """Like ``read_daily_table``, but only each series' latest date and the ``n_days`` before it."""
    return trailing_days(_read_raw_daily_table(spark, data_dir, columns), n_days)


def read_forecast_runs(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the forecast log, deduplicated by run and target date."""
    return drop_exact_duplicates(
        read_table(spark, data_dir, "forecast_log"), ["run_id", TARGET_DATE]
    )


def read_feeds(spark: SparkSession, data_dir: DataDir) -> tuple[DataFrame, DataFrame]:
    """Read the archived messages of the weather and load feeds."""
    return read_table(spark, data_dir, "weather_feed"), read_table(
        spark, data_dir, "load_feed"
    )
