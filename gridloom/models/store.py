"""Save fitted models to an output folder and load them in a later run.

A model is one Parquet table with a row per series. Its ordered feature lists are columns of that
table, so all stages and lists are published in a single write and stay consistent. Its origin
metadata records the version of the daily training data, the horizon and the split fractions.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridloom.models.boosted import FOREST_COLUMNS, BoostedModel
from gridloom.models.hybrid import HybridModel
from gridloom.models.linear import LinearModel
from gridloom.models.sequence import NETWORK_COLUMNS, SequenceModel
from gridloom.operators.features import (
    BOOSTED_FEATURES,
    RESIDUAL_FEATURES,
    SEASONAL_FEATURES,
)
from gridloom.schema import SERIES
from gridloom.settings import HORIZON
from gridloom.sources.catalog import BOOSTED_MODEL, HYBRID_MODEL, SEQUENCE_MODEL
from gridloom.sources.outputs import OutputFolder, Table

log = logging.getLogger(__name__)

_LINEAR_COLUMNS = ("n_train", "intercept", "slopes", "train_rmse")


class IncompleteModelError(ValueError):
    """Raised when a saved model is not fully written, is missing data or is inconsistent."""


def _load(
    out: OutputFolder,
    table: Table,
    model_cols: Sequence[str],
    **feature_lists: Sequence[str],
) -> tuple[DataFrame, dict[str, Sequence[str]]]:
    """Return a validated model table and its feature lists, or the given lists if it is empty."""
    if not out.has(table):
        raise IncompleteModelError(f"{out.root} holds no finished {table.name}")
    if not out.is_current(table):
        log.warning(
            "%s in %s was trained on other days or settings", table.name, out.root
        )
    df = out.read(table)
    required = [SERIES, *model_cols, *feature_lists]
    if missing := [name for name in required if name not in df.columns]:
        raise IncompleteModelError(f"{table.name} lacks {', '.join(missing)}")
    not_null_expr = " AND ".join(f"{name} IS NOT NULL" for name in required)
    variants = (
        df.selectExpr(f"{not_null_expr} AS is_whole", *feature_lists).distinct().take(2)
    )
    if len(variants) > 1 or not all(row.is_whole for row in variants):
        raise IncompleteModelError(
            f"{table.name} has series with missing or differing parts"
        )
    return df, (
        {name: tuple(variants[0][name]) for name in feature_lists}
        if variants
        else feature_lists
    )


def save_boosted(out: OutputFolder, model: BoostedModel) -> None:
    """Publish boosted trees with their feature list."""
    df = model.forests.withColumn("tree_features", F.lit(list(model.features)))
    out.publish(BOOSTED_MODEL, df)


def load_boosted(out: OutputFolder) -> BoostedModel:
    """Load the most recently saved boosted model."""
    df, features = _load(
        out, BOOSTED_MODEL, list(FOREST_COLUMNS), tree_features=BOOSTED_FEATURES
    )
    return BoostedModel(features["tree_features"], df.select(SERIES, *FOREST_COLUMNS))


def save_hybrid(out: OutputFolder, model: HybridModel) -> None:
    """Publish both stages and their feature lists as a single table."""
    df = model.trees.forests.join(model.linear.coefficients, SERIES).withColumns(
        {
            "linear_features": F.lit(list(model.linear.features)),
            "tree_features": F.lit(list(model.trees.features)),
        }
    )
    out.publish(HYBRID_MODEL, df)


def load_hybrid(out: OutputFolder) -> HybridModel:
    """Load the most recently saved hybrid model."""
    df, features = _load(
        out,
        HYBRID_MODEL,
        [*_LINEAR_COLUMNS, *FOREST_COLUMNS],
        linear_features=SEASONAL_FEATURES,
        tree_features=RESIDUAL_FEATURES,
    )
    return HybridModel(
        LinearModel(features["linear_features"], df.select(SERIES, *_LINEAR_COLUMNS)),
        BoostedModel(features["tree_features"], df.select(SERIES, *FOREST_COLUMNS)),
    )


def save_sequence(out: OutputFolder, model: SequenceModel) -> None:
    """Publish the networks with their scaling parameters."""
    out.publish(SEQUENCE_MODEL, model.networks)


def load_sequence(out: OutputFolder) -> SequenceModel:
    """Load the most recently saved sequence model, with the horizon it was trained for."""
    networks_df, _ = _load(out, SEQUENCE_MODEL, NETWORK_COLUMNS)
    horizon = out.origin(out.location(SEQUENCE_MODEL)).get("horizon")
    return SequenceModel(networks_df, horizon or HORIZON)
