"""Binning of numeric and categorical features into integer indices, with support for missing values."""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    expr,
    lit,
    percentile_approx,
    when,
    zeroifnull,
)

from statloom.functions import quoted
from statloom.functions.numeric import finite_or_null
from statloom.operators.ordering import descending, first_k_per_group
from statloom.operators.reshape import pivot_longer


@dataclass(frozen=True)
class Binning:
    """Cut points for numeric features and levels for categorical features. Bin 0 holds missing or unseen values."""

    cuts: dict[str, list[float]]
    levels: dict[str, list[str]]

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        numeric: Sequence[str],
        categorical: Sequence[str],
        n_bins: int,
        max_levels: int = 30_000,
    ) -> Binning:
        """Compute numeric cut points from approximate quantiles and collect the categorical levels.

        Any cardinality is supported: the ``max_levels`` most frequent levels each get a bin, and the rest share bin 0.
        """
        cuts = {}
        levels = {name: [] for name in categorical}
        if numeric:
            probs = lit(np.linspace(0, 1, n_bins + 1)[1:-1])
            cuts_df = train.agg(
                *(
                    percentile_approx(finite_or_null(name).cast("double"), probs)
                    for name in numeric
                )
            )
            cuts = {
                name: sorted(set(values or ()))
                for name, values in zip(numeric, cuts_df.collect()[0])
            }
        if categorical:
            long_df = pivot_longer(
                train.select(*(col(name).cast("string") for name in categorical)),
                categorical,
            )
            counts_df = (
                long_df.dropna()
                .groupBy(*long_df.columns)
                .count()
                .toDF("name", "level", "n")
            )
            ranked_df = first_k_per_group(
                counts_df, max_levels + 1, [descending("n"), "level"], ["name"]
            )
            for name, level, _, rank in sorted(ranked_df.collect()):
                if rank <= max_levels:
                    levels[name].append(level)
                else:
                    warnings.warn(
                        f"{name} has more than {max_levels} levels; the rarest share a bin.",
                        stacklevel=2,
                    )
        return cls(cuts, levels)

    @property
    def sizes(self) -> list[int]:
        """The number of bins per feature."""
        return [len(cuts) + 2 for cuts in self.cuts.values()] + [
            len(levels) + 1 for levels in self.levels.values()
        ]

    def bins(self) -> Column:
        """Return an array column with the bin index of each feature."""

        def build_binary_search_sql(
            name: str, cuts: Sequence[float], first_bin: int
        ) -> str:
            if not cuts:
                return str(first_bin)
            mid = len(cuts) // 2
            left = build_binary_search_sql(name, cuts[:mid], first_bin)
            right = build_binary_search_sql(name, cuts[mid + 1 :], first_bin + mid + 1)
            return f"if({quoted(name)} <= {cuts[mid]!r}d, {left}, {right})"

        numeric_bins = [
            when(finite_or_null(name).isNull(), 0).otherwise(
                expr(build_binary_search_sql(name, c, 1))
            )
            for name, c in self.cuts.items()
        ]
        categorical_bins = [
            zeroifnull(
                array_position(
                    lit(levels).cast("array<string>"), col(name).cast("string")
                )
            )
            for name, levels in self.levels.items()
        ]
        return array(*numeric_bins, *categorical_bins).cast("array<int>")

    def describe(self, feature_index: int, bin_mask: np.ndarray) -> str:
        """Return a human-readable condition for the feature's bins selected by ``bin_mask``."""
        name = [*self.cuts, *self.levels][feature_index]
        bin_mask = bin_mask[: self.sizes[feature_index]]
        known_mask = bin_mask[1:]
        suffix = " or missing" if bin_mask[0] else ""
        if known_mask.all() or not known_mask.any():
            return f"{name} is {'missing' if bin_mask[0] else 'known'}"
        if name in self.levels:
            return f"{name} in {[level for level, selected in zip(self.levels[name], known_mask) if selected]}{suffix}"
        return f"{name} {'<=' if known_mask[0] else '>'} {self.cuts[name][np.diff(known_mask).argmax()]}{suffix}"
