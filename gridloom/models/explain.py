"""Feature importance for fitted models: permutation importance and Shapley values.

Perturbed copies of a series' rows exist only within its task. Each task emits a few partial sums
per feature, which Spark aggregates across all series.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.functions.numeric import percent
from gridloom.models.boosted import BoostedModel, load_forest
from gridloom.models.forest import Forest
from gridloom.models.network import network_output
from gridloom.models.per_series import apply_with_models, to_matrix, get_model_array
from gridloom.models.sequence import SequenceModel, cut_samples
from gridloom.operators.features import MODEL_COLUMNS
from gridloom.schema import SERIES, SERIES_DAY

FEATURE = "feature_name"
RANK = "importance_rank"

_ROWS_PER_PRODUCT = 256


def _deterministic_sum(column: str) -> Column:
    """Sum as decimals, which is order-independent, so near-ties rank the same on every run."""
    return F.sum(F.col(column).cast("decimal(38, 9)")).cast("double")


def _rank_features(df: DataFrame, by: str) -> DataFrame:
    """Rank a table with one row per feature by ``by`` descending, breaking ties by name."""
    sorted_rows = F.sort_array(
        F.collect_list(F.struct((-F.col(by)).alias("order"), *df.columns))
    )
    ranked = df.agg(sorted_rows.alias("rows")).select(F.posexplode("rows"))
    return ranked.select("col.*", (F.col("pos") + 1).alias(RANK)).drop("order")


def _feature_step_functions(
    forest: Forest, x: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(feature index, thresholds, outputs)`` for each feature that the forest splits on.

    ``outputs[n, i]`` is the prediction for row ``i`` when the feature exceeds ``n`` thresholds,
    relative to exceeding none. Crossing a threshold moves a row into or out of the leaves that are
    reachable given its other features, so one matrix product gives its response to every value of
    the feature.
    """
    n_leaves = len(forest.leaf)
    # With 1-based node indices, a node's ancestors are the binary prefixes of its index.
    ancestors = (
        np.arange(n_leaves, 2 * n_leaves) >> np.arange(n_leaves.bit_length())[:, None]
    )
    feature, threshold, node_to_split = forest.distinct_splits()
    path_splits = node_to_split[ancestors[1:] - 1].reshape(len(ancestors) - 1, -1)
    is_right = (ancestors[:-1] % 2 == 1).repeat(forest.leaf.shape[1], axis=1)
    exceeds = x.T.take(feature, axis=0) > threshold[:, None]
    branch_masks = np.vstack([~exceeds, exceeds, np.ones(len(x), bool)])
    for feature_idx in np.unique(feature).tolist():
        uses_feature = feature == feature_idx
        leaves = np.flatnonzero(uses_feature[path_splits].any(axis=0))
        path = path_splits[:, leaves]
        goes_right = is_right[:, leaves]
        on_feature = uses_feature[path]
        rank = uses_feature.cumsum()[path]
        other_branches = np.where(on_feature, -1, path + goes_right * len(feature))
        bins = np.arange(uses_feature.sum() + 1)[:, None]
        start_bin = np.where(on_feature & goes_right, rank, 0).max(axis=0)
        end_bin = np.where(on_feature & ~goes_right, rank, len(bins)).min(axis=0)
        deltas = np.diff(
            ((start_bin <= bins) & (bins < end_bin)) * forest.leaf.take(leaves), axis=0
        )
        outputs = np.zeros((len(bins), len(x)))
        for start in range(0, len(x), _ROWS_PER_PRODUCT):
            row_slice = slice(start, start + _ROWS_PER_PRODUCT)
            reachable = branch_masks[:, row_slice][other_branches].all(axis=0)
            outputs[1:, row_slice] = (deltas @ reachable.astype(float)).cumsum(axis=0)
        yield feature_idx, threshold[uses_feature], outputs


def permutation_importance(
    df: DataFrame, model: BoostedModel, label: str, repeats: int = 10, seed: int = 42
) -> DataFrame:
    """Compute the drop in R2 from permuting each feature within each series: mean, stddev and rank.

    R2 is pooled across all series, with each label centered on its own series' mean. The mean and
    stddev are null if the label is constant within every series.
    """
    features = list(model.features)

    def permute_and_score(series: pa.Table, model_row: pa.Table) -> dict:
        forest = load_forest(model_row)
        x = to_matrix(series, features)
        y = series[label].to_numpy()
        rng = np.random.default_rng([seed, series[SERIES][0].as_py() % 2**64])
        residuals = y - forest.predict(x)
        # The first copy is the unpermuted baseline. Features that no tree uses cannot change a
        # prediction, so their added error stays zero.
        copies = np.tile(x.T[:, None], (1, repeats + 1, 1))
        for values in copies:
            values[1:] = rng.permuted(values[1:], axis=1)
        added_error = np.zeros((len(features), repeats))
        for feature_idx, thresholds, response in _feature_step_functions(forest, x):
            n_exceeded = (copies[feature_idx] > thresholds[:, None, None]).sum(axis=0)
            outputs = np.take_along_axis(response, n_exceeded, axis=0)
            deltas = outputs[1:] - outputs[0]
            added_error[feature_idx] = (deltas * (deltas - 2 * residuals)).sum(axis=1)
        return {
            FEATURE: np.repeat(features, repeats),
            "repeat": np.tile(np.arange(repeats), len(features)),
            "added_error": added_error.ravel(),
            "variation": np.full(added_error.size, y.var() * len(y)),
        }

    partial_sums = apply_with_models(
        df.selectExpr(*SERIES_DAY, *features, label),
        model.forests,
        permute_and_score,
        f"{FEATURE} string, repeat bigint, added_error double, variation double",
    )
    all_features = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(features)).alias(FEATURE)
    )
    r2_drops = (
        partial_sums.unionByName(all_features, allowMissingColumns=True)
        .groupBy(FEATURE, "repeat")
        .agg(
            F.try_divide(
                _deterministic_sum("added_error"), _deterministic_sum("variation")
            ).alias("drop")
        )
    )
    importance = r2_drops.groupBy(FEATURE).agg(
        F.avg("drop").alias("importance_mean"),
        F.stddev_pop("drop").alias("importance_std"),
    )
    return _rank_features(importance, "importance_mean")


def top_features(importance: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` features, ordered by rank."""
    return importance.orderBy(RANK).limit(count)


def shapley_values(
    predict: Callable[[np.ndarray], np.ndarray],
    windows: np.ndarray,
    baseline: np.ndarray,
) -> np.ndarray:
    """Compute exact Shapley values with shape ``(n_samples, n_inputs)``.

    Each input's full window is one player, and absent inputs take their baseline values. Six inputs
    give only 64 coalitions, so all are enumerated rather than sampled. A sample's values sum to its
    forecast minus the baseline forecast.
    """
    n_inputs = windows.shape[2]
    values = np.zeros((len(windows), n_inputs))
    for coalition in range(2**n_inputs):
        present = ((coalition >> np.arange(n_inputs)) & 1).astype(bool)
        size = int(present.sum())
        # A coalition's prediction has a positive weight for members and a negative one for the rest.
        weights = [
            (1 if is_member else -1)
            / (n_inputs * math.comb(n_inputs - 1, size - is_member))
            for is_member in present.tolist()
        ]
        values += np.outer(predict(np.where(present, windows, baseline)), weights)
    return values


def sequence_attribution(daily_df: DataFrame, model: SequenceModel) -> DataFrame:
    """Compute each input's mean absolute Shapley value over all test samples, in z-scores and MW.

    The baseline for each series is its mean training window.
    """
    inputs = list(MODEL_COLUMNS)
    horizon = model.horizon

    def explain_series(series: pa.Table, model_row: pa.Table) -> dict | None:
        samples = cut_samples(series, horizon)
        weights = get_model_array(model_row, "weights")
        train, test = (
            samples.windows[samples.splits == name] for name in ("train", "test")
        )
        if not (len(train) and len(test)):
            return None
        values = shapley_values(
            lambda x: network_output(weights, x), test, train.mean(axis=0)
        )
        abs_sums = np.abs(values).sum(axis=0)
        return {
            FEATURE: inputs,
            "n_samples": [len(test)] * len(inputs),
            "z": abs_sums,
            "mw": abs_sums * model_row["peak_demand_std"][0].as_py(),
            "z_of_all_inputs": [abs_sums.sum()] * len(inputs),
        }

    partial_sums = apply_with_models(
        model.standardize(daily_df),
        model.networks,
        explain_series,
        f"{FEATURE} string, n_samples bigint, z double, mw double, z_of_all_inputs double",
    )
    n_samples = F.sum("n_samples")
    means = partial_sums.groupBy(FEATURE).agg(
        n_samples.alias("n_samples"),
        (_deterministic_sum("z") / n_samples).alias("mean_abs_shap"),
        (_deterministic_sum("mw") / n_samples).alias("mean_abs_shap_mw"),
        percent(_deterministic_sum("z"), _deterministic_sum("z_of_all_inputs")).alias(
            "share_pct"
        ),
    )
    return _rank_features(means, "mean_abs_shap")
