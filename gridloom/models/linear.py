"""Grouped least-squares regression from sufficient statistics aggregated in Spark.

A fit needs only the sums of its columns and of their pairwise products. These support map-side
aggregation, so a group may be of any size; each small system is then solved on the executors.
Columns are summed as offsets from a value in their own group, which avoids catastrophic
cancellation and makes a constant column exactly 0.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.operators.partitioning import join_lookup
from gridloom.schema import (
    DATE,
    PREDICTED,
    SERIES,
    TARGET,
    TARGET_DATE,
    require_columns,
)
from gridloom.scratch import materialize
from gridloom.settings import MIN_TRAIN_ROWS

# Relative tolerance below which a variance is treated as floating-point noise.
_ZERO_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LinearModel:
    """Per-key fits. ``coefficients`` has ``n_train``, ``intercept``, ``slopes``, ``train_rmse``."""

    features: Sequence[str]
    coefficients: DataFrame
    keys: Sequence[str] = (SERIES,)

    def formula(self, exclude: Sequence[str] = ()) -> Column:
        """Build the prediction expression for rows with the feature and coefficient columns."""
        terms = (
            f"slopes[{i}] * `{name}`"
            for i, name in enumerate(self.features)
            if name not in exclude
        )
        return F.expr(" + ".join(["intercept", *terms]))

    def predict(
        self, df: DataFrame, output_col: str = PREDICTED, how: str = "inner"
    ) -> DataFrame:
        """Add the prediction. Rows whose key has no fit are dropped unless ``how`` is "left"."""
        require_columns(df, self.features)
        keys = list(self.keys)
        coef_df = self.coefficients.select(*keys, "intercept", "slopes")
        joined_df = (
            df.join(coef_df, keys, how)
            if SERIES in keys
            else join_lookup(df, coef_df, keys, how)
        )
        return joined_df.withColumn(output_col, self.formula()).drop(
            "intercept", "slopes"
        )

    def coefficient_table(self) -> DataFrame:
        """Return the coefficients for reporting, with one ``coef_<feature>`` column per feature."""
        slopes = (f"slopes[{i}] AS coef_{name}" for i, name in enumerate(self.features))
        return self.coefficients.selectExpr(
            *self.keys, "n_train", "intercept", *slopes, "train_rmse"
        )


def solve_moments(sums: np.ndarray, origin: np.ndarray) -> np.ndarray:
    """Return the RMSE, intercept and minimum-norm least-squares slopes for each row of ``sums``.

    A row of ``sums`` is the upper triangle of the Gram matrix of 1, the features and the label,
    the latter two as offsets from the same row of ``origin``.
    """
    size = origin.shape[1] + 1
    gram = np.empty((len(sums), size, size))
    upper = np.triu_indices(size)
    gram[:, upper[0], upper[1]] = gram[:, upper[1], upper[0]] = sums / sums[:, :1]
    mean = gram[:, 1:, :1]
    covariance = gram[:, 1:, 1:] - mean * mean.mT
    cov_xy = covariance[:, :-1, -1:]
    label_variance = covariance[:, -1, -1]

    # Determine rank from the correlation matrix so that it does not depend on feature scale.
    variance = np.diagonal(covariance, axis1=1, axis2=2)[:, :-1, None]
    std = np.sqrt(np.where(variance > 0, variance, 1.0))
    eigvals, eigvecs = np.linalg.eigh(covariance[:, :-1, :-1] / (std * std.mT))
    is_singular = (eigvals <= eigvals[:, -1:] * _ZERO_TOLERANCE)[:, None, :]
    pseudoinverse = (
        eigvecs / np.where(is_singular, np.inf, eigvals[:, None, :]) @ eigvecs.mT
    )
    slopes = pseudoinverse @ (cov_xy / std) / std
    null_space = eigvecs * is_singular / std
    slopes -= null_space @ np.linalg.pinv(null_space) @ slopes

    mse = label_variance - (slopes * cov_xy).sum(axis=(1, 2))
    rmse = np.sqrt(np.where(mse > np.abs(label_variance) * _ZERO_TOLERANCE, mse, 0.0))
    raw_mean = mean[:, :, 0] + origin
    intercept = raw_mean[:, -1] - (slopes[:, :, 0] * raw_mean[:, :-1]).sum(axis=1)
    return np.column_stack([rmse, intercept, slopes[:, :, 0]])


def _solve_batch(sums: pa.Array, origin: pa.Array) -> pa.Array:
    fits = solve_moments(
        *(a.flatten().to_numpy().reshape(len(a), -1) for a in (sums, origin))
    )
    return pa.array(list(fits), pa.list_(pa.float64()))


class _MomentColumns:
    """The sufficient-statistic columns of a fit. Term 0 is the constant 1 and the label is last."""

    def __init__(self, features: Sequence[str], label_col: str):
        self.features = tuple(features)
        self.terms = dict(enumerate([*features, label_col], 1))
        self.pairs = list(combinations_with_replacement([0, *self.terms], 2))
        self.origins = [f"origin_{i}" for i in self.terms]
        self.sums = [f"sum_{i}_{j}" for i, j in self.pairs]

    def of_series(self, df: DataFrame, *extra_keys: str) -> DataFrame:
        """Aggregate sums by series and ``extra_keys``, as offsets from the series' first row."""
        keys = [SERIES, *extra_keys]
        window = (
            f"OVER (PARTITION BY {SERIES} ORDER BY {DATE} ROWS UNBOUNDED PRECEDING)"
        )
        with_origins_df = df.selectExpr(
            "*",
            *(
                f"double(first(`{c}`) {window}) AS origin_{i}"
                for i, c in self.terms.items()
            ),
        )
        offsets = (
            f"`{column}` - origin_{i} AS x{i}" for i, column in self.terms.items()
        )
        return (
            with_origins_df.selectExpr(*keys, *self.origins, "1D AS x0", *offsets)
            .groupBy(*keys)
            .agg(
                *(F.expr(f"max({origin}) AS {origin}") for origin in self.origins),
                *(F.expr(f"sum(x{i} * x{j}) AS sum_{i}_{j}") for i, j in self.pairs),
            )
        )

    def pooled(self, partial_sums_df: DataFrame, key: str) -> DataFrame:
        """Shift the per-series sums to a common origin and aggregate them by ``key``."""
        min_origins = (F.expr(f"min(origin_{i}) AS common_{i}") for i in self.terms)
        common_origins_df = partial_sums_df.groupBy(key).agg(*min_origins)
        shifts = (f"origin_{i} - common_{i} AS d{i}" for i in self.terms)
        shifted = (
            "sum_{i}_{j} + d{i} * sum_0_{j} + d{j} * sum_0_{i} + d{i} * d{j} * sum_0_0"
        )
        return (
            join_lookup(partial_sums_df, common_origins_df, [key], salt_by=[SERIES])
            .selectExpr("*", "0D AS d0", *shifts)
            .groupBy(key)
            .agg(
                *(F.expr(f"max(common_{i}) AS origin_{i}") for i in self.terms),
                *(
                    F.expr(f"sum({shifted.format(i=i, j=j)}) AS sum_{i}_{j}")
                    for i, j in self.pairs
                ),
            )
        )

    def solved(
        self, moments_df: DataFrame, keys: Sequence[str], min_rows: int
    ) -> LinearModel:
        """Solve for the coefficients of each key with at least ``min_rows`` rows."""
        arrays = (
            F.expr(f"array({', '.join(names)})") for names in (self.sums, self.origins)
        )
        coef_df = (
            moments_df.filter(F.col("sum_0_0") >= min_rows)
            .withColumn("fit", F.arrow_udf(_solve_batch, "array<double>")(*arrays))
            .selectExpr(
                *keys,
                "bigint(sum_0_0) AS n_train",
                "fit[1] AS intercept",
                f"slice(fit, 3, {len(self.features)}) AS slopes",
                "fit[0] AS train_rmse",
            )
        )
        return LinearModel(self.features, coef_df, tuple(keys))


def fit_per_series(
    df: DataFrame,
    features: Sequence[str],
    label_col: str = TARGET,
    min_rows: int = MIN_TRAIN_ROWS,
) -> LinearModel:
    """Fit slopes and intercept per series with at least ``min_rows`` rows. Nulls are not allowed."""
    moments = _MomentColumns(features, label_col)
    return moments.solved(moments.of_series(df), [SERIES], min_rows)


def fit_pooled(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    label_col: str = TARGET,
    min_rows: int = MIN_TRAIN_ROWS,
) -> LinearModel:
    """Fit one model per value of ``key``, such as an area, pooling all series that share it."""
    moments = _MomentColumns(features, label_col)
    partial_sums_df = materialize(moments.of_series(df, key))
    return moments.solved(moments.pooled(partial_sums_df, key), [key], min_rows)


def fit_expanding_by_year(
    df: DataFrame,
    features: Sequence[str],
    year_col: str,
    min_rows: int = MIN_TRAIN_ROWS,
) -> LinearModel:
    """Fit one model per series and year, on the rows whose target was known before that year.

    Rows are aggregated once, by target year, and each expanding-window refit uses a running total
    of those sums.
    """
    moments = _MomentColumns(features, TARGET)
    yearly_df = moments.of_series(
        df.withColumn("known_in", F.year(TARGET_DATE)), "known_in"
    )
    window = f"OVER (PARTITION BY {SERIES} ORDER BY known_in)"
    cumulative_df = yearly_df.selectExpr(
        SERIES,
        *moments.origins,
        *(f"sum({name}) {window} AS {name}" for name in moments.sums),
        f"sequence(known_in + 1, lead(known_in) {window}) AS years_in_use",
    )
    refits_df = cumulative_df.withColumn(year_col, F.explode("years_in_use"))
    return moments.solved(refits_df, [SERIES, year_col], min_rows)
