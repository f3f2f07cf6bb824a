"""Bagged classification trees trained level by level, with one pass computing the class histograms of many trees."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit

from statloom.features.binning import Binning
from statloom.functions.draws import key_hash
from statloom.models.trees import Tree
from statloom.numerics.arrow import make_batch_udf
from statloom.numerics.blocks import Block, Blocks
from statloom.numerics.draws import resample_counts
from statloom.operators.columns import append_struct_fields
from statloom.sources.tables import collect_bounded

# Limit on histogram cells per pass, which determines how many trees are trained in each batch.
COUNTS_PER_PASS = 8_000_000


@dataclass(frozen=True)
class BaggedTrees:
    """Trees whose leaves hold an index into the sorted ``labels``. Resamples are reproducible from the key and seed."""

    binning: Binning
    trees: tuple[Tree, ...]
    labels: tuple[Any, ...]
    label_type: str
    key: str
    seed: int

    def transform(self, df: DataFrame) -> DataFrame:
        """Append the majority-vote ``prediction`` and its ``votes``. Ties go to the smallest label."""
        return self.out_of_bag(df).select(*df.columns, "prediction", "votes")

    def out_of_bag(self, train: DataFrame) -> DataFrame:
        """Like :meth:`transform`, plus ``oob_prediction`` and ``oob_votes`` from the ``n_out`` out-of-bag trees."""
        trees = self.trees
        labels = np.array([*self.labels, None], object)

        def count_votes(x: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, ...]:
            bins = x.astype(np.intp)
            row_indices = np.arange(len(x))
            votes, oob_votes = np.zeros((2, len(x), len(labels)), np.int32)
            for index, tree in enumerate(trees):
                predicted_class = tree.values[tree.leaves(bins)]
                votes[row_indices, predicted_class] += 1
                oob_votes[row_indices, predicted_class] += (
                    resample_counts(keys, index) == 0
                )
            oob_class = np.where(oob_votes.any(axis=1), oob_votes.argmax(axis=1), -1)
            return (
                labels[votes.argmax(axis=1)],
                votes.max(axis=1),
                oob_votes.sum(axis=1),
                labels[oob_class],
                oob_votes.max(axis=1),
            )

        dtype = self.label_type
        vote_udf = make_batch_udf(
            count_votes,
            f"prediction {dtype}, votes int, n_out int, oob_prediction {dtype}, oob_votes int",
        )
        return append_struct_fields(
            train, vote_udf(self.binning.bins(), key_hash(self.seed, self.key))
        )


def bag_trees(
    train: DataFrame,
    label: str,
    features: Sequence[str],
    key: str,
    n_trees: int,
    seed: int,
    depth: int = 6,
    bins: int = 32,
    max_classes: int = 1_000,
) -> BaggedTrees:
    """Fit one tree per bootstrap resample of the labelled rows, splitting on Gini impurity."""
    train, label_type = train.dropna(subset=label), dict(train.dtypes)[label]
    labels = sorted(
        row[0]
        for row in collect_bounded(
            train.select(label).distinct(), max_classes, "classes"
        )
    )
    binning = Binning.fit(train, features, (), bins)
    shape = len(features), max(binning.sizes), len(labels)
    label_index = (
        array_position(lit(labels).cast(f"array<{label_type}>"), col(label)) - 1
    )
    fitted_trees: list[Tree] = []
    with Blocks(
        train, x=binning.bins(), y=label_index, key=key_hash(seed, key)
    ) as blocks:
        trees_per_batch = COUNTS_PER_PASS // max(int(np.prod(shape)) << (depth - 1), 1)
        for tree_ids in batched(
            range(n_trees if labels else 0), max(trees_per_batch, 1)
        ):
            growing = dict.fromkeys(tree_ids, Tree((), np.zeros(1, np.intp)))
            for _ in range(depth):
                counts = blocks.fold(partial(_class_counts, growing, shape))
                growing = {
                    tree_id: _split_leaves(tree, hist)
                    for (tree_id, tree), hist in zip(growing.items(), counts)
                }
            fitted_trees += growing.values()
    return BaggedTrees(
        binning, tuple(fitted_trees), tuple(labels), label_type, key, seed
    )


def _class_counts(
    growing: dict[int, Tree], shape: tuple[int, int, int], block: Block
) -> list[np.ndarray]:
    """Count the rows in each tree's resample by leaf, feature, bin and class."""
    n_features, n_bins, n_classes = shape
    bins = block.x.astype(np.intp)
    cells_per_leaf = n_features * n_bins * n_classes
    cell_offsets = (np.arange(n_features) * n_bins + bins) * n_classes + block.y[
        :, None
    ]
    counts = []
    for tree_id, tree in growing.items():
        cell_indices = (tree.leaves(bins) * cells_per_leaf)[:, None] + cell_offsets
        weights = np.repeat(resample_counts(block.key, tree_id), n_features)
        counts.append(
            np.bincount(
                cell_indices.ravel(), weights, len(tree.values) * cells_per_leaf
            ).reshape(-1, *shape)
        )
    return counts


def _split_leaves(tree: Tree, counts: np.ndarray) -> Tree:
    """Split each leaf to minimise Gini impurity. If no split improves a leaf, all its rows go to the left child."""
    n_nodes, _, n_bins, _ = counts.shape
    left = np.cumsum(counts, axis=2)
    right = left[:, :, -1:] - left
    purity = sum(
        (side * side).sum(axis=3) / np.maximum(side.sum(axis=3), 1)
        for side in (left, right)
    ).reshape(n_nodes, -1)
    no_split = n_bins - 1
    best_split = np.where(
        purity.max(axis=1) > purity[:, no_split] * (1 + 1e-12),
        purity.argmax(axis=1),
        no_split,
    )
    feature, split_bin = np.divmod(best_split, n_bins)
    leaf_classes = np.column_stack(
        [
            side[np.arange(n_nodes), feature, split_bin].argmax(axis=1)
            for side in (left, right)
        ]
    )
    return Tree(
        (*tree.levels, (feature, np.arange(n_bins) > split_bin[:, None])),
        leaf_classes.ravel(),
    )
