"""Import daily data from plain CSV as an alternative to the Parquet input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from gridloom.operators.csv_text import DATE_HEADER
from gridloom.operators.selection import coerce_numeric
from gridloom.schema import AREA, DATE, MEASURES, SERIES, require_columns
from gridloom.sources.tables import get_table_path


def read_daily_csv(
    spark: SparkSession, path: str, series_id: int = 1, area_id: int = 1
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, into the daily table schema.

    The date comes from ``obs_date``, ``date`` or an unnamed first column; an invalid date raises
    an error. Input without ``series_id`` or ``area_id`` is treated as a single grid and assigned
    the given ids. Missing or non-numeric measures become null.
    """
    headers = spark.read.csv(path, header=True).columns
    # Validate every file's header so that a file with a different column order is not misread.
    raw_schema = StructType(
        [StructField("" if h == "_c0" else h, StringType()) for h in headers]
    )
    raw_df = spark.read.csv(path, raw_schema, header=True, enforceSchema=False).toDF(
        *headers
    )
    column_names = [header.strip() for header in headers]
    df = coerce_numeric(raw_df, [name for name in MEASURES if name in column_names])
    date_col = next(
        (name for name in (DATE, DATE_HEADER, "_c0") if name in column_names),
        DATE_HEADER,
    )
    require_columns(df, [date_col], path)

    def column_or_default(name: str, default: int | None, dtype: str) -> Column:
        return (
            (F.col(name) if name in column_names else F.lit(default))
            .cast(dtype)
            .alias(name)
        )

    return df.select(
        column_or_default(SERIES, series_id, "bigint"),
        F.to_date(F.trim(date_col)).alias(DATE),
        column_or_default(AREA, area_id, "bigint"),
        *(column_or_default(name, None, "double") for name in MEASURES),
    )


def import_daily_csv(
    spark: SparkSession, path: str, data_dir: str, series_id: int = 1, area_id: int = 1
) -> None:
    """Write CSV data as the daily table in ``data_dir``. The table must not already exist."""
    df = read_daily_csv(spark, path, series_id, area_id)
    df.write.parquet(get_table_path(data_dir, "grid_daily"))
