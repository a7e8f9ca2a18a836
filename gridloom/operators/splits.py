"""Assigning, combining and validating train, validation and test splits."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.numeric import sum_columns
from gridloom.functions.text import label_or_all
from gridloom.functions.windows import date_ordered_window, full_series_window
from gridloom.schema import DATE, MEASURES, SERIES, SERIES_DAY, SPLIT, SPLITS
from gridloom.settings import DEFAULT_TRAINING, TrainingConfig

# Maximum number of salts that one day's lines are spread over in a join.
NUM_LINE_SALTS = 4096


def chronological_split(
    daily_df: DataFrame, config: TrainingConfig = DEFAULT_TRAINING
) -> DataFrame:
    """Label each series' rows as train, val or test in chronological order.

    The fractions apply to row counts, not calendar days, and the cutoffs are rounded down.
    """
    row_number = F.row_number().over(date_ordered_window())
    n_rows = F.count("*").over(full_series_window())
    cutoffs = n_rows * config.train_fraction, n_rows * config.val_end
    return daily_df.withColumn(SPLIT, split_by_cutoffs(row_number, *cutoffs))


def split_by_cutoffs(time: Column, train_cutoff: Column, val_cutoff: Column) -> Column:
    """Return the split label for ``time``. Cutoffs are inclusive; a null cutoff matches nothing."""
    train, val, test = SPLITS
    return (
        F.when(time <= train_cutoff, train)
        .when(time <= val_cutoff, val)
        .otherwise(test)
    )


def last_date_where(condition: Column) -> Column:
    """Return a window expression for the series' latest date that satisfies ``condition``."""
    return F.max(F.when(condition, F.col(DATE))).over(full_series_window())


def filter_splits(df: DataFrame, *split_names: str) -> DataFrame:
    """Filter to rows in any of the given splits."""
    return df.filter(F.col(SPLIT).isin(*split_names))


def union_splits(split_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Label and union separately stored splits, so that lags can cross split boundaries."""
    labelled_dfs = (df.withColumn(SPLIT, F.lit(name)) for name, df in split_dfs.items())
    return reduce(DataFrame.unionByName, labelled_dfs)


def _days_with_split_flags(lines_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the distinct days in the split files, with one flag per split, such as ``in_train``."""
    file_role = F.col("file_role")
    flags = (F.bool_or(file_role == name).alias(f"in_{name}") for name in SPLITS)
    return (
        lines_df.filter(file_role.isin(*SPLITS))
        .groupBy(*SERIES_DAY)
        .agg(*flags, *extra_aggs)
    )


def join_split_labels(df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Emit each row once per split whose files contain its day, ignoring duplicate lines.

    A day may be heavily skewed, so rows are salted and its labels replicated for each salt in use.
    """
    split_names = F.array_compact(
        F.array(*(F.when(F.col(f"in_{name}"), name) for name in SPLITS))
    )
    salted_df = df.withColumn("salt", F.pmod(F.hash("*"), NUM_LINE_SALTS))
    join_keys = [*SERIES_DAY, "salt"]
    salted_flags_df = (
        salted_df.select(join_keys)
        .distinct()
        .join(_days_with_split_flags(lines_df), SERIES_DAY)
    )
    return salted_df.join(salted_flags_df, join_keys).select(
        *df.columns, F.explode(split_names).alias(SPLIT)
    )


def relabel_split_lines(lines_df: DataFrame) -> DataFrame:
    """Relabel the lines of manually created split files by date, and flag data leakage.

    A date with both ``in_train`` and ``in_test`` is used for both training and evaluation. Cutoffs
    are computed on distinct days. A day may be heavily skewed, so lines are salted by ``file_id``
    and ``line_no``, and its label is replicated only for the salts in use.
    """
    split_label = split_by_cutoffs(
        F.col(DATE),
        last_date_where(F.col("in_train")),
        last_date_where(F.col("in_val")),
    )
    salt = F.pmod(F.hash("file_id", "line_no"), F.lit(NUM_LINE_SALTS))
    salted_df = lines_df.filter(F.col("file_role").isin(*SPLITS)).withColumn(
        "salt", salt
    )
    daily_df = _days_with_split_flags(
        salted_df, F.collect_set("salt").alias("salts")
    ).withColumn(SPLIT, split_label)
    exploded_salts = F.explode("salts").alias("salt")
    labels_df = daily_df.select(
        *SERIES_DAY, exploded_salts, SPLIT, "in_train", "in_test"
    )
    return salted_df.join(labels_df, [*SERIES_DAY, "salt"]).drop("salt")


def split_spans(daily_df: DataFrame) -> DataFrame:
    """Return the row count, first date and last date per series and split."""
    return daily_df.groupBy(SERIES, SPLIT).agg(
        F.count("*").alias("n_rows"),
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
    )


def split_summary(daily_df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Return row, column (date included) and null counts and date range per split and for ``all``."""
    null_count = F.expr(" + ".join(f"int(isnull({name}))" for name in columns))
    summary_df = daily_df.groupingSets([[SERIES, SPLIT], [SERIES]], SERIES, SPLIT).agg(
        F.count("*").alias("n_rows"),
        F.lit(len(columns) + 1).alias("n_columns"),
        F.sum(null_count).alias("null_cells"),
        F.min(DATE).alias("first_date"),
        F.max(DATE).alias("last_date"),
    )
    return summary_df.withColumn(SPLIT, label_or_all(SPLIT))


def split_continuity(
    summary_df: DataFrame,
    part: str = SPLIT,
    whole: str = "all",
    also: Sequence[Column] = (),
) -> DataFrame:
    """Check per series that split row counts sum to the total, and compute the gaps between splits.

    ``summary_df`` has ``n_rows``, ``first_date`` and ``last_date`` per series and ``part``. A
    negative gap is an overlap; metrics that depend on a missing split are null. ``also`` holds
    additional aggregates.
    """

    def get_split_stat(name: str, column: str) -> Column:
        return F.max(F.when(F.col(part) == name, F.col(column)))

    def compute_gap(earlier: str, later: str) -> Column:
        gap_days = (
            F.datediff(
                get_split_stat(later, "first_date"),
                get_split_stat(earlier, "last_date"),
            )
            - 1
        )
        return gap_days.alias(f"{earlier}_{later}_gap_days")

    total_split_rows = sum_columns(get_split_stat(name, "n_rows") for name in SPLITS)
    return summary_df.groupBy(SERIES).agg(
        *(
            get_split_stat(name, "n_rows").alias(f"{name}_rows")
            for name in (whole, *SPLITS)
        ),
        compute_gap("train", "val"),
        compute_gap("val", "test"),
        (total_split_rows == get_split_stat(whole, "n_rows")).alias("rows_match"),
        *also,
    )


def check_splits(splits_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Run ``split_continuity`` on labelled splits against the full data. Missing counts are 0."""
    continuity_df = split_continuity(
        split_spans(splits_df.unionByName(union_splits({"all": daily_df})))
    )
    count_cols = [f"{name}_rows" for name in ("all", *SPLITS)]
    rows_match = F.col(count_cols[0]) == sum_columns(map(F.col, count_cols[1:]))
    return continuity_df.fillna(0, count_cols).withColumn("rows_match", rows_match)
