"""Regression trees and gradient boosting, trained level-wise from histograms aggregated over all rows in Spark."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    greatest,
    lit,
    struct,
    var_pop,
)

from statloom.features.binning import Binning
from statloom.numerics.arrow import make_batch_udf
from statloom.numerics.blocks import Block, Blocks
from statloom.operators.aggregates import summarize
from statloom.operators.columns import append_struct_fields
from statloom.operators.ordering import running_totals
from statloom.operators.reshape import pivot_longer

# Checkpointing residuals costs more than evaluating a few small trees, so up to this many are applied on the fly.
TREES_PER_UPDATE = 8


def find_best_splits(train: DataFrame, y: str, features: Sequence[str]) -> DataFrame:
    """Return the exact best split per feature as ``(feature, cut, n_left, n_right, mean_left, mean_right, sse)``.

    Aggregates rows by distinct value, then uses cumulative sums to score each midpoint between adjacent values.
    """
    y_mean, total_ss = (
        value or 0.0 for value in train.agg(avg(y), var_pop(y) * count(y)).collect()[0]
    )
    # An integer shift avoids catastrophic cancellation and keeps integer sums exact, which preserves ties.
    shift = float(math.floor(y_mean))
    wide_df = train.select(
        (col(y) - shift).alias("_y"), *(col(name).cast("double") for name in features)
    )
    stats = summarize(
        pivot_longer(wide_df, features, "feature"),
        ["feature", "value"],
        n=count("*"),
        y=F.sum("_y"),
    )
    splits = (
        running_totals(stats, ["n", "y"], ["value"], ["feature"])
        .where("n_through < n_total")
        .selectExpr(
            "feature",
            "value as below",
            "n_through as n_left",
            "n_total - n_through as n_right",
            "y_through / n_left as mean_left",
            "(y_total - y_through) / n_right as mean_right",
            "-double(n_left) * n_right / n_total * pow(mean_left - mean_right, 2) as change",
        )
    )
    split_struct = struct(
        "change", "below", "n_left", "n_right", "mean_left", "mean_right"
    )
    best_splits = summarize(splits, ["feature"], best=F.min(split_struct)).select(
        "feature", "best.*"
    )
    right_values = stats.join(broadcast(best_splits), "feature").where("value > below")
    return summarize(right_values, best_splits.columns, above=F.min("value")).select(
        "feature",
        ((col("below") + col("above")) / 2).alias("cut"),
        "n_left",
        "n_right",
        *((col(name) + shift).alias(name) for name in ("mean_left", "mean_right")),
        greatest(total_ss + col("change"), lit(0.0)).alias("sse"),
    )


@dataclass(frozen=True)
class Tree:
    """A regression tree stored as per-level split features and right-child bin masks, plus leaf values.

    Node i has children 2i and 2i + 1 on the next level. An unsplit node routes all rows to its left child.
    """

    levels: tuple[tuple[np.ndarray, np.ndarray], ...]
    values: np.ndarray

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row."""
        node = np.zeros(len(bins), np.intp)
        rows = np.arange(len(bins))
        for feature, right_mask in self.levels:
            node = 2 * node + right_mask[node, bins[rows, feature[node]]]
        return node


def _predict(trees: Sequence[Tree], bins: np.ndarray) -> np.ndarray:
    return sum((tree.values[tree.leaves(bins)] for tree in trees), np.zeros(len(bins)))


@dataclass(frozen=True)
class TreeModel:
    """An additive tree ensemble over binned features."""

    binning: Binning
    trees: tuple[Tree, ...]

    def transform(self, df: DataFrame) -> DataFrame:
        """Append ``prediction`` and ``leaf``, the row's leaf index in the first tree."""
        trees = self.trees

        def predict_batch(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            bins = x.astype(np.intp)
            return trees[0].leaves(bins), _predict(trees, bins)

        result = make_batch_udf(predict_batch, "leaf int, prediction double")(
            self.binning.bins()
        )
        return append_struct_fields(df, result)

    def rules(self, index: int = 0) -> list[tuple[int, str, float]]:
        """Return ``(leaf, decision rule, value)`` for each leaf of the tree at ``index``."""
        tree, paths = self.trees[index], {0: []}
        for feature, right_mask in tree.levels:
            child_paths = {}
            for node, path in paths.items():
                if not right_mask[node].any():
                    child_paths[2 * node] = path
                    continue
                for is_right in (False, True):
                    condition = self.binning.describe(
                        feature[node], right_mask[node] == is_right
                    )
                    child_paths[2 * node + is_right] = [*path, f"({condition})"]
            paths = child_paths
        return [
            (leaf, " and ".join(path) or "always", float(tree.values[leaf]))
            for leaf, path in paths.items()
        ]

    def error_curves(self, df: DataFrame, y: str, by: str) -> dict[str, np.ndarray]:
        """Compute the MSE after 0, 1, 2, ... trees for each ``by`` group (e.g. train/test split) in one pass."""
        trees = self.trees

        def sum_squared_errors(block: Block) -> tuple[int, np.ndarray]:
            bins = block.x.astype(np.intp)
            residuals = block.y - np.cumsum(
                [np.zeros(len(bins)), *(_predict([tree], bins) for tree in trees)],
                axis=0,
            )
            return len(bins), np.einsum("ij,ij->i", residuals, residuals)

        groups = Blocks(df, x=self.binning.bins(), y=y, group=by).fold_groups(
            sum_squared_errors
        )
        return {name: sse / n for name, (n, sse) in groups.items()}


def fit_tree(
    train: DataFrame,
    y: str,
    numeric: Sequence[str],
    categorical: Sequence[str] = (),
    depth: int = 4,
    bins: int = 128,
) -> TreeModel:
    """Fit one regression tree that predicts leaf means. Missing values go to the child that fits them better."""
    return fit_boosted(
        train, y, numeric, categorical, trees=1, rate=1.0, depth=depth, bins=bins
    )


def fit_boosted(
    train: DataFrame,
    y: str,
    numeric: Sequence[str],
    categorical: Sequence[str] = (),
    trees: int = 50,
    rate: float = 0.1,
    depth: int = 3,
    bins: int = 32,
) -> TreeModel:
    """Fit gradient-boosted trees with learning rate ``rate`` and an initial prediction of 0 (Friedman 2001).

    Residuals stay on the executors. Each tree level takes one pass that returns a histogram per node and
    feature, so the cost is linear in the number of trees.
    """
    binning = Binning.fit(train, numeric, categorical, bins)
    if train.isEmpty():
        return TreeModel(binning, (Tree((), np.full(1, np.nan)),) * trees)
    ensemble: list[Tree] = []
    pending: tuple[Tree, ...] = ()
    with Blocks(train, x=binning.bins(), y=col(y).cast("double")) as residuals:
        for _ in range(trees):
            if len(pending) == TREES_PER_UPDATE:
                residuals.update(partial(_compute_residuals, pending))
                pending = ()
            ensemble.append(_grow_tree(residuals, pending, binning, depth, rate))
            pending += (ensemble[-1],)
    return TreeModel(binning, tuple(ensemble))


def _compute_residuals(trees: Sequence[Tree], block: Block) -> Block:
    return Block(x=block.x, y=block.y - _predict(trees, block.x.astype(np.intp)))


def _build_histograms(
    pending: Sequence[Tree], tree: Tree, width: int, block: Block
) -> np.ndarray:
    """Compute row counts and residual sums per (leaf, feature, bin) for a partially grown tree."""
    bins = block.x.astype(np.intp)
    num_leaves = len(tree.values)
    bucket_ids = tree.leaves(bins) * width + bins.T
    weights = np.ones(len(bins)), _compute_residuals(pending, block).y
    histograms = [
        [np.bincount(ids, values, num_leaves * width) for ids in bucket_ids]
        for values in weights
    ]
    return np.reshape(histograms, (2, len(bucket_ids), num_leaves, width)).transpose(
        0, 2, 1, 3
    )


def _grow_tree(
    residuals: Blocks,
    pending: Sequence[Tree],
    binning: Binning,
    depth: int,
    rate: float,
) -> Tree:
    tree = Tree((), np.zeros(1))
    width = max(binning.sizes)
    for _ in range(depth):
        histograms = residuals.fold(partial(_build_histograms, pending, tree, width))
        splits = [
            _find_node_split(*node_stats, numeric=len(binning.cuts))
            for node_stats in zip(*histograms)
        ]
        feature, right_mask, means = map(np.array, zip(*splits))
        tree = Tree((*tree.levels, (feature, right_mask)), rate * means.ravel())
    return tree


def _find_node_split(
    counts: np.ndarray, sums: np.ndarray, numeric: int
) -> tuple[int, np.ndarray, list[float]]:
    """Return the best split feature, right-child bin mask and child means from a node's histograms.

    Numeric bins keep their order, with the missing-value bin tried at both ends. Categories are sorted by their
    means, since the optimal binary partition is one of the splits of that ordering (Fisher 1958).
    """
    bin_ids = np.arange(counts.shape[1])
    category_orders = np.argsort(
        sums[numeric:] / np.maximum(counts[numeric:], 1), axis=1, kind="stable"
    )
    orders = np.array(
        [*[np.roll(bin_ids, -1)] * numeric, *[bin_ids] * numeric, *category_orders]
    )
    features = np.array([*range(numeric), *range(len(counts))])

    n, total = counts[0].sum(), sums[0].sum()
    n_left = np.cumsum(counts[features[:, None], orders], axis=1)
    sum_left = np.cumsum(sums[features[:, None], orders], axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        mean_left = sum_left / n_left
        mean_right = (total - sum_left) / (n - n_left)
        gains = np.where(
            (n_left > 0) & (n_left < n),
            n_left * (n - n_left) * (mean_left - mean_right) ** 2,
            0.0,
        )
        if not gains.max() > 0:
            return 0, np.zeros(len(bin_ids), bool), [total / n, total / n]
    best, cut = np.unravel_index(gains.argmax(), gains.shape)
    return (
        features[best],
        np.isin(bin_ids, orders[best, cut + 1 :]),
        [mean_left[best, cut], mean_right[best, cut]],
    )
