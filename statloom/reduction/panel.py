"""First principal component of an unbalanced panel (e.g. cities by hours), without pivoting or densifying it."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    collect_list,
    lit,
    min_by,
    struct,
)

from statloom.numerics.arrow import make_batch_udf
from statloom.numerics.blocks import Block, Blocks
from statloom.numerics.eigen import leading_eigenpairs
from statloom.operators.aggregates import with_group_aggregates, summarize
from statloom.session import checkpoint
from statloom.sources.tables import collect_bounded, create_literal_table


class PrincipalComponent(NamedTuple):
    """The top eigenvalue of X'X, its unit eigenvector v as ``(entity, loading)``, and Xv as ``(period, score)``."""

    eigenvalue: float | None
    loadings: DataFrame
    scores: DataFrame


def compute_first_component(
    df: DataFrame, period: str, entity: str, value: str, max_dimension: int = 2_000_000
) -> PrincipalComponent:
    """Compute the first principal component of the matrix X with one row per period and one column per entity.

    Columns are mean-centred, with 0 for missing values. Power iteration runs on vectors indexed by the shorter
    dimension, whose size is limited to ``max_dimension``. The longer dimension is unbounded: each of its keys is
    a DataFrame row holding a sparse vector. The sign is chosen so that the smallest entity key has a non-negative
    loading.
    """
    df = checkpoint(df.select(period, entity, value))
    n_entities, n_periods = df.agg(
        *map(approx_count_distinct, (entity, period))
    ).collect()[0]
    short_dim, long_dim = (
        (entity, period) if n_entities <= n_periods else (period, entity)
    )
    keys = sorted(
        row[0]
        for row in collect_bounded(
            df.select(short_dim).distinct(), max_dimension, f"values of {short_dim}"
        )
    )

    def create_lookup(values: np.ndarray, column: str) -> DataFrame:
        schema = f"`{short_dim}` {dict(df.dtypes)[short_dim]}, {column} double"
        return create_literal_table(df.sparkSession, zip(keys, values), schema)

    centred_df = with_group_aggregates(df, [entity], _mean=avg(value)).join(
        create_lookup(np.arange(len(keys) + 0.0), "_index"), short_dim
    )
    sparse_df = checkpoint(
        summarize(
            centred_df,
            [long_dim],
            line=collect_list(struct("_index", col(value) - col("_mean"))),
        )
    )
    eigenvalue, eigenvector = None, np.empty(0)
    if keys:
        with Blocks(sparse_df, line="line") as blocks:
            values, vectors = leading_eigenpairs(
                lambda v: blocks.fold(partial(_gram_product, v)), len(keys), 1
            )
        eigenvalue, eigenvector = max(float(values[0]), 0.0), vectors[:, 0]

    projection = make_batch_udf(
        lambda rows: _sparse_matvec(_to_sparse_entries(rows), eigenvector), "double"
    )("line")
    singular_value = (eigenvalue or 0.0) ** 0.5
    unit_vectors = {
        short_dim: create_lookup(eigenvector, "unit"),
        long_dim: sparse_df.select(
            long_dim, (projection / (singular_value or 1)).alias("unit")
        ),
    }
    first_entity, first_loading = (
        unit_vectors[entity].agg(F.min(entity), min_by("unit", entity)).collect()[0]
    )
    sign_adjusted = col("unit") * (-1 if (first_loading or 0.0) < 0 else 1)
    loading = (
        sign_adjusted
        if singular_value
        else (col(entity) == lit(first_entity)).cast("double")
    )
    scores_df = unit_vectors[period].select(
        period, (sign_adjusted * singular_value).alias("score")
    )
    return PrincipalComponent(
        eigenvalue,
        unit_vectors[entity].select(entity, loading.alias("loading")),
        scores_df,
    )


def _to_sparse_entries(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert sparse rows to coordinate (COO) format: row indices, column indices and values."""
    col_indices, values = np.concatenate(rows).T
    return (
        np.repeat(np.arange(len(rows)), [len(row) for row in rows]),
        col_indices.astype(np.intp),
        values,
    )


def _sparse_matvec(
    entries: tuple[np.ndarray, np.ndarray, np.ndarray], vector: np.ndarray
) -> np.ndarray:
    row_indices, col_indices, values = entries
    return np.bincount(row_indices, values * vector[col_indices])


def _gram_product(vectors: np.ndarray, block: Block) -> np.ndarray:
    row_indices, col_indices, values = entries = _to_sparse_entries(block.line)
    return np.column_stack(
        [
            np.bincount(
                col_indices, values * _sparse_matvec(entries, v)[row_indices], len(v)
            )
            for v in vectors.T
        ]
    )
