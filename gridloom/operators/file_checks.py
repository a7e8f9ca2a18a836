"""Validation of daily input files. ``files`` has one row per file, with its ``csv_text``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.operators.csv_text import DATE_HEADER, daily_header, parse_all_lines
from gridloom.operators.splits import split_continuity
from gridloom.schema import DATE, DEMAND, GENERATION, MEASURES, SERIES, WEATHER

FILE_KEYS = ("file_id", SERIES, "file_role")

# Columns a file must contain to be used for training.
REQUIRED_COLUMNS = (
    DATE_HEADER,
    *WEATHER,
    DEMAND,
    "demand_mwh",
    GENERATION,
    "coal_share",
    "solar_share",
    "wind_share",
)


def missing_header_columns(columns: Sequence[str]) -> Column:
    """Return the columns missing from a file's header, in the given order."""
    return F.array_except(F.lit(list(columns)), daily_header())


def check_required_columns(
    files: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Return one row per file and required column, flagging whether it is in the header."""
    headers = files.select(*FILE_KEYS, daily_header().alias("header"))
    exploded = headers.withColumn("column_name", F.explode(F.lit(list(required))))
    is_present = F.array_contains("header", F.col("column_name"))
    return exploded.select(*FILE_KEYS, "column_name", is_present.alias("present"))


def summarize_files(files: DataFrame) -> DataFrame:
    """Replace each file's ``csv_text`` with summary counts and its date range.

    Null cells are counted only for columns present in the file's header.
    """
    metadata_columns = [name for name in files.columns if name != "csv_text"]
    with_column_counts = files.withColumns(
        {
            "n_columns": F.size(daily_header()),
            "n_absent": F.size(missing_header_columns(MEASURES)),
        }
    )
    null_count_sql = (
        " + ".join(f"int(isnull({name}))" for name in MEASURES) + " - n_absent"
    )
    lines = parse_all_lines(with_column_counts).withColumn(
        "accepted", F.expr("is_data AND reason IS NULL")
    )
    is_accepted = F.col("accepted")
    return lines.groupBy(*metadata_columns, "n_columns").agg(
        F.count_if(is_accepted).alias("n_rows"),
        F.count_if(F.col("is_data") & ~is_accepted).alias("n_rejected"),
        F.sum(F.when(is_accepted, F.expr(null_count_sql)).otherwise(0)).alias(
            "null_cells"
        ),
        F.min(F.when(is_accepted, F.col(DATE))).alias("first_date"),
        F.max(F.when(is_accepted, F.col(DATE))).alias("last_date"),
    )


def check_split_files(
    files: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Report split continuity and the train file's missing required columns for each series."""
    missing = F.when(F.col("file_role") == "train", missing_header_columns(required))
    summary = summarize_files(
        files.select(*FILE_KEYS, missing.alias("missing_columns"), "csv_text")
    )
    train_missing_columns = F.max("missing_columns").alias("missing_columns")
    return split_continuity(
        summary, part="file_role", whole="merged", also=[train_missing_columns]
    )
