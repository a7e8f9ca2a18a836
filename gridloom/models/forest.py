"""Gradient-boosted regression trees for one series (Friedman, 2001 and 2002).

MLlib fits one model per call with several Spark jobs per tree, which does not scale to hundreds
of trees for each of many series. Here Spark distributes the series and each is trained in its task.
Trees are complete and stored in level order: node ``i`` has the children ``2i+1`` and ``2i+2``.
"""

import math
from collections.abc import Iterable, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from gridloom.settings import BoostingConfig

_ROWS_PER_CHUNK = 256
_ROWS_PER_SUM = 512
_WORD_BITS = 64
_FLOAT_EPS = np.finfo(float).eps

# Approximate row limit for a batch of series trained together; this takes a few megabytes.
_ROWS_TOGETHER = 40_000


def _leaf_indices(decisions: np.ndarray) -> np.ndarray:
    """Resolve leaf indices bottom-up from a boolean mask of the nodes that branch right."""
    goes_right = decisions.view(np.uint8)
    n_leaves = len(decisions) + 1
    indices = np.arange(n_leaves, dtype=np.min_scalar_type(n_leaves))[:, None, None]
    while (width := len(indices) // 2) > 0:
        left, right = indices[::2], indices[1::2]
        indices = left + goes_right[width - 1 : 2 * width - 1] * (right - left)
    return indices[0]


class Forest(NamedTuple):
    """Trees as (node or leaf, tree) arrays. Rows go right if the feature exceeds the threshold."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def using(self, feature: int) -> "Forest":
        """Return a forest of only the trees that split on ``feature``, with a base of zero."""
        mask = (self.feature == feature).any(axis=0)
        return Forest(
            0.0, self.feature[:, mask], self.threshold[:, mask], self.leaf[:, mask]
        )

    def distinct_splits(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each distinct split's feature and threshold, and each node's split index."""
        thresholds, rank = np.unique(self.threshold, return_inverse=True)
        n_features = int(self.feature.max(initial=0)) + 1
        splits, split_idx = np.unique(
            rank * n_features + self.feature, return_inverse=True
        )
        return splits % n_features, thresholds[splits // n_features], split_idx

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return the prediction for each row. Splits shared by several nodes are evaluated once."""
        (n_leaves, n_trees), output = self.leaf.shape, np.empty(len(x))
        feature, threshold, split_idx = self.distinct_splits()
        leaves = self.leaf.T.ravel()
        leaf_offsets = np.arange(n_trees)[:, None] * n_leaves
        for start in range(0, len(x), _ROWS_PER_CHUNK):
            chunk = slice(start, start + _ROWS_PER_CHUNK)
            exceeds = x[chunk].T.take(feature, axis=0) > threshold[:, None]
            leaf_idx = _leaf_indices(exceeds.take(split_idx, axis=0))
            output[chunk] = leaves.take(leaf_offsets + leaf_idx).sum(axis=0)
        return output + self.base


class ForestStack:
    """Equal-depth forests of several series, stacked to score one row per series at a time.

    The number of a feature's thresholds that a value exceeds determines the branch at every node
    that splits on that feature. These decisions are precomputed as a bitmask for each count, so a
    row needs one lookup per feature.
    """

    def __init__(self, forests: Sequence[Forest], n_features: int):
        n_leaves = len(forests[0].leaf)
        n_trees = max(forest.leaf.shape[1] for forest in forests)

        def pad_and_stack(arrays: Sequence[np.ndarray]) -> np.ndarray:
            """Stack into a (node or leaf, series, tree) array, padding with zero-output trees."""
            stacked = np.zeros((len(arrays[0]), len(arrays), n_trees), arrays[0].dtype)
            for i, array in enumerate(arrays):
                stacked[:, i, : array.shape[1]] = array
            return stacked

        bases, *tree_arrays = zip(*forests, strict=True)
        feature, threshold, leaf = map(pad_and_stack, tree_arrays)
        node, series, tree = np.indices(feature.shape)
        merged = Forest(0.0, series * n_features + feature, threshold, leaf)
        column, threshold, split_idx = merged.distinct_splits()
        order = column.argsort(kind="stable")
        rank = order.argsort() - column[order].searchsorted(column)
        n_columns = len(forests) * n_features
        n_counts = rank.max() + 2
        self._thresholds = np.full((n_counts - 1, n_columns), np.inf)
        self._thresholds[rank, column] = threshold

        self._byte = node[:, 0, 0] // 8
        self._bit = (1 << node % 8).astype(np.uint8)
        bitmasks = np.zeros(
            (n_counts, n_columns, self._byte[-1] + 1, n_trees), np.uint8
        )
        np.add.at(
            bitmasks, (rank[split_idx] + 1, merged.feature, node // 8, tree), self._bit
        )
        self._turns = _cumsum_in_place(bitmasks).reshape(-1, *bitmasks.shape[2:])
        self._base = np.array(bases)
        self._leaf = leaf.transpose(1, 2, 0).ravel()
        self._first_leaf = (series[0] * n_trees + tree[0]) * n_leaves

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return each forest's prediction for the corresponding row of ``x``."""
        lookup_idx = (x.ravel() > self._thresholds).sum(axis=0) * x.size + np.arange(
            x.size
        )
        bitmasks = np.bitwise_or.reduce(
            self._turns.take(lookup_idx.reshape(x.shape).T, axis=0)
        )
        leaf_idx = _leaf_indices(
            bitmasks.swapaxes(0, 1).take(self._byte, axis=0) & self._bit > 0
        )
        return self._base + self._leaf.take(self._first_leaf + leaf_idx).sum(axis=1)


def _cumsum_in_place(histogram: np.ndarray) -> np.ndarray:
    """Compute the cumulative sum over bins in place; for wide bins this outperforms ``cumsum``."""
    for lower, upper in pairwise(histogram):
        upper += lower
    return histogram


def _split_gains(cum_hist: np.ndarray) -> np.ndarray:
    """Return each split's gain, which is proportional to its reduction in squared error.

    ``cum_hist`` is the cumulative histogram of one node's row weights, indexed by bin, feature and
    series. A weight is 1 plus a residual, scaled so that the absolute residuals sum to less than
    0.5. A single sum then encodes both the row count, as the nearest integer, and the residual sum.
    """
    n_left = np.rint(cum_hist)
    total, n_rows = (
        sums[-1, :1].repeat(cum_hist.shape[1], axis=0) for sums in (cum_hist, n_left)
    )
    gain = n_left * (total / np.maximum(n_rows, 1))
    np.square(np.subtract(cum_hist, gain, out=gain), out=gain)
    denominator = np.multiply(n_left, n_rows - n_left, out=n_left)
    gain /= np.maximum(denominator, np.ones_like(total), out=denominator)
    return gain


def _find_best_splits(cum_hist: np.ndarray) -> np.ndarray:
    """Return the flattened (feature, bin) index of the highest-gain split for each series."""
    gain = _split_gains(cum_hist)
    feature = gain.max(axis=0).argmax(axis=0)
    return feature * len(cum_hist) + gain[:, feature, np.arange(len(feature))].argmax(
        axis=0
    )


def _clear_cells(cum_hist: np.ndarray, tolerance: np.ndarray) -> np.ndarray:
    """Return each series' best split, or -1 if rounding error up to ``tolerance`` may change it."""
    gain = _split_gains(cum_hist)
    series = np.arange(cum_hist.shape[2])
    max_gain = gain.max(axis=0)
    feature = max_gain.argmax(axis=0)
    cutoff = np.square(np.maximum(np.sqrt(max_gain[feature, series]) - tolerance, 0))
    is_candidate = gain[:, feature, series] >= cutoff
    n_left = np.rint(cum_hist[:, feature, series])
    first_bin = is_candidate.argmax(axis=0)
    # Empty bins duplicate the preceding split, so they are not ties; use the first bin.
    is_ambiguous = (is_candidate & (n_left != n_left[first_bin, series])).any(axis=0)
    is_ambiguous |= (max_gain >= cutoff).sum(axis=0) > 1
    return np.where(is_ambiguous, -1, feature * len(cum_hist) + first_bin)


class _BoostingState:
    """Training state of one series: its binned rows, fitted trees and current residuals."""

    def __init__(self, x: np.ndarray, y: np.ndarray, settings: BoostingConfig):
        self.settings = settings
        self.random = np.random.default_rng(settings.seed)
        order = self.random.permutation(len(y))
        bins = settings.bins
        self.held_out, self.learning = np.split(order, [int(len(y) * settings.holdout)])
        self.n_sampled = max(1, int(len(self.learning) * settings.subsample))
        quantiles = np.arange(1, bins + 1) / bins
        self.edges = np.quantile(x[self.learning], quantiles, axis=0, method="lower").T
        self.edges[:, -1] = np.inf
        self.bin_of = np.zeros(
            (len(y) + -len(y) % _WORD_BITS, x.shape[1]), np.min_scalar_type(bins)
        )
        self.bin_of[: len(y)].T[:] = [
            e.searchsorted(x[:, f]) for f, e in enumerate(self.edges)
        ]
        # Bitsets of the rows that each candidate split sends right, indexed by word and split.
        exceeds = (
            self.bin_of.T.copy()[:, None]
            > np.arange(bins, dtype=self.bin_of.dtype)[:, None]
        )
        self.goes_right = (
            np.packbits(exceeds).view(np.uint64).reshape(self.edges.size, -1).T.copy()
        )
        self.base = y[self.learning].mean()
        self.residual = y - self.base
        self.splits = []
        self.leaves = []
        self.best_loss = np.inf
        self.n_kept = 0

    def is_growing(self) -> bool:
        """Return True until ``max_trees`` is reached or early stopping triggers."""
        return len(self.leaves) < min(
            self.settings.max_trees, self.n_kept + self.settings.patience
        )

    def draw(self) -> np.ndarray:
        """Sample the training row indices for the next tree, without replacement."""
        return self.random.permutation(self.learning)[: self.n_sampled]

    def add(self, splits: np.ndarray, leaves: np.ndarray) -> None:
        """Record a tree whose predictions have already been subtracted from the residuals."""
        self.splits.append(splits)
        self.leaves.append(leaves)
        if not self.held_out.size:
            self.n_kept = len(self.leaves)
        elif (loss := (error := self.residual[self.held_out]) @ error) < self.best_loss:
            self.best_loss, self.n_kept = loss, len(self.leaves)

    def forest(self) -> Forest:
        """Return the forest truncated at the best iteration."""
        splits, leaves = (
            np.array(a[: self.n_kept]).T for a in (self.splits, self.leaves)
        )
        return Forest(
            self.base, splits // self.settings.bins, self.edges.take(splits), leaves
        )


class _BatchTreeBuilder:
    """Builds the next tree for several series at once, vectorised over their concatenated rows.

    A split is identified by its (feature, bin) index into the flattened bin edges. Sets of rows are
    stored as bitsets, so every series is padded to whole words. Each sum accumulates one series'
    rows in the order in which they were sampled.
    """

    def __init__(self, states: Sequence[_BoostingState], settings: BoostingConfig):
        self.series, self.settings = states, settings
        self.n_words = np.array([len(state.goes_right) for state in states])
        self.n_sampled = np.array([state.n_sampled for state in states])
        self.spans = [
            slice(*bounds) for bounds in pairwise(accumulate(self.n_sampled, initial=0))
        ]
        self.shape = settings.bins, states[0].bin_of.shape[1], len(states)
        sizes = self.n_words * _WORD_BITS
        n_features = self.shape[1]
        starts = sizes.cumsum() - sizes
        self.residual = np.zeros(sizes.sum())
        for state, start in zip(states, starts, strict=True):
            view = self.residual[start : start + len(state.residual)]
            view[:], state.residual = state.residual, view
        self.sample_start = starts.repeat(self.n_sampled)
        self.first_leaf = (np.arange(len(states)) << settings.depth).repeat(sizes)
        self.goes_right = np.concatenate([state.goes_right for state in states])
        self.first_cell = np.arange(len(self.goes_right)) * self.goes_right.shape[1]

        dtype = np.min_scalar_type(math.prod(self.shape))
        hist_idx = np.concatenate(
            [state.bin_of for state in states], dtype=dtype, casting="unsafe"
        )
        hist_idx = (hist_idx * n_features + np.arange(n_features, dtype=dtype)) * len(
            states
        )
        self.places = (
            hist_idx + np.arange(len(states), dtype=dtype).repeat(sizes)[:, None]
        )
        # The rounding error in a sum of n weights is less than n * n / 4 times machine epsilon.
        self.rounding = (
            2 * settings.depth * (self.n_sampled + settings.bins) ** 2 * _FLOAT_EPS
        )

    def _histogram(self, row_idx: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sum the weights of the given rows by bin, feature and series."""
        sums = np.zeros(math.prod(self.shape))
        for start in range(0, len(row_idx), _ROWS_PER_SUM):
            chunk = slice(start, start + _ROWS_PER_SUM)
            hist_idx = self.places.take(row_idx[chunk], axis=0).ravel().astype(np.intp)
            np.add.at(sums, hist_idx, weights[chunk].repeat(self.shape[1]))
        return sums.reshape(self.shape)

    def _grow(
        self, sample: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Grow one tree per series and return each row's leaf index and the splits of each level.

        Uses histogram subtraction (Ke et al., 2017): only the smaller sibling's histogram is built
        directly, and the larger one's is derived from the parent. If rounding error could then
        change the chosen split, that histogram is built directly too.
        """
        depth = self.settings.depth
        series = np.arange(len(self.series))
        splits = []
        dtype = np.min_scalar_type(2**depth)

        def build_histogram(node: np.ndarray) -> np.ndarray:
            idx = np.flatnonzero(
                sample_nodes == node.astype(dtype).repeat(self.n_sampled)
            )
            return self._histogram(sample.take(idx), weights.take(idx))

        def select_splits(
            node: np.ndarray, hist: np.ndarray, is_direct: bool
        ) -> np.ndarray:
            split_idx = (
                _find_best_splits(hist)
                if is_direct
                else _clear_cells(hist, self.rounding)
            )
            if (is_tied := split_idx < 0).any():
                rebuilt = build_histogram(np.where(is_tied, node, 2**depth)).compress(
                    is_tied, axis=2
                )
                split_idx[is_tied] = _find_best_splits(rebuilt.cumsum(axis=0))
            return split_idx

        # One node per series in each entry: (index, row bitset, cumulative histogram, is_direct).
        all_rows = ~np.uint64(0)
        path = np.zeros(len(self.residual), dtype)
        nodes = [
            (
                0 * series,
                all_rows,
                _cumsum_in_place(self._histogram(sample, weights)),
                True,
            )
        ]
        for level in range(depth):
            level_splits = np.empty((len(series), 2**level), np.intp)
            decisions = 0
            parents = []
            for node, rows, hist, is_direct in nodes:
                level_splits[series, node] = split_idx = select_splits(
                    node, hist, is_direct
                )
                right = self.goes_right.take(
                    split_idx.repeat(self.n_words) + self.first_cell
                )
                decisions |= rows & right
                parents.append((node, rows, hist, split_idx, right))
            path = 2 * path + np.unpackbits(decisions.view(np.uint8))
            splits.append(level_splits)
            if level + 1 < depth:
                sample_nodes, nodes = path.take(sample), []
                for node, rows, hist, split_idx, right in parents:
                    feature, split_bin = np.divmod(split_idx, len(hist))
                    right_is_smaller = (
                        2 * hist[split_bin, feature, series] > hist[-1, 0]
                    )
                    mask = rows & np.where(
                        right_is_smaller.repeat(self.n_words), right, ~right
                    )
                    child_hist = _cumsum_in_place(
                        build_histogram(child := 2 * node + right_is_smaller)
                    )
                    hist -= child_hist
                    nodes += [
                        (child, mask, child_hist, True),
                        (child ^ 1, rows ^ mask, hist, False),
                    ]
        return self.first_leaf + path, splits

    def add_trees(self) -> None:
        """Run one boosting iteration, adding a tree to each series."""
        settings = self.settings
        n_series = len(self.series)
        sample = (
            np.concatenate([state.draw() for state in self.series]) + self.sample_start
        )
        residuals = self.residual.take(sample)
        abs_residuals = np.abs(residuals)
        scales = np.array([4 * abs_residuals[span].sum() or 1 for span in self.spans])
        leaf_idx, splits = self._grow(
            sample, 1 + residuals / scales.repeat(self.n_sampled)
        )

        sample_leaf_idx = leaf_idx.take(sample)
        n_leaves = n_series * 2**settings.depth
        sums = np.bincount(sample_leaf_idx, residuals, n_leaves)
        counts = np.bincount(sample_leaf_idx, minlength=n_leaves)
        leaves = settings.learning_rate * sums / np.maximum(counts, 1)
        self.residual -= leaves.take(leaf_idx)
        trees = zip(
            self.series, np.hstack(splits), leaves.reshape(n_series, -1), strict=True
        )
        for state, tree_splits, tree_leaves in trees:
            state.add(tree_splits, tree_leaves)


def fit_forests(
    datasets: Iterable[tuple[np.ndarray, np.ndarray]], settings: BoostingConfig
) -> list[Forest]:
    """Fit a forest to each (features, labels) pair, bit-identical to fitting each separately.

    One series has too few rows to amortise the NumPy call overhead, so series are batched.
    """
    states = [_BoostingState(x, y, settings) for x, y in datasets]
    while active := [state for state in states if state.is_growing()]:
        n_rows = np.cumsum([len(state.residual) for state in active])
        builder = _BatchTreeBuilder(
            active[: n_rows.searchsorted(_ROWS_TOGETHER) + 1], settings
        )
        while all(state.is_growing() for state in builder.series):
            builder.add_trees()
    return [state.forest() for state in states]


def fit_forest(x: np.ndarray, y: np.ndarray, settings: BoostingConfig) -> Forest:
    """Fit boosted trees on quantile-binned features, with early stopping on the holdout rows."""
    return fit_forests([(x, y)], settings)[0]
