"""Exact neighbor joins using Euclidean distance, intended for up to about ten dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sqrt,
    struct,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from statloom.functions import total
from statloom.neighbors.cells import plan_cells
from statloom.neighbors.tree import PointTree
from statloom.numerics.arrow import Features, to_numpy, vector
from statloom.operators.joins import salt_hot_keys
from statloom.operators.ordering import first_k_per_group
from statloom.session import checkpoint

GRID_AXES = 3
PAIRING_ROWS = 5_000


def knn_join(
    queries: DataFrame,
    base: DataFrame,
    key: str,
    features: Features,
    k: int,
    exclude_self: bool = False,
    carry: Sequence[str] = (),
    query_key: str | None = None,
) -> DataFrame:
    """Join each query row to its ``k`` nearest base rows, with no distance limit. Ties go to the smaller key.

    Both inputs need finite features and a unique ``key``; ``query_key`` overrides its name in ``queries``. Adds
    ``neighbor_rank``, ``neighbor``, ``distance`` and ``neighbor_<name>`` for each base column in ``carry``. Among base
    rows with identical coordinates, only the smallest few keys can match, so the rest are pruned before the search.
    """
    query_key = query_key or key
    limit = k + exclude_self
    point = vector(features).cast("array<double>").alias("point")
    query_cols = queries.columns
    carry_cols = [f"neighbor_{name}" for name in carry]
    candidates = base.select(
        col(key).alias("id"),
        point,
        *(col(name).alias(f"neighbor_{name}") for name in carry),
    )
    candidates = checkpoint(
        first_k_per_group(candidates, limit, ["id"], ["point"], "_copy").drop("_copy")
    )
    query_df = queries.select(
        col(query_key).alias("id"), point, struct(*query_cols).alias("query")
    )
    fields = [
        query_df.schema["query"],
        *candidates.select(col("id").alias("neighbor"), *carry_cols).schema,
    ]
    schema = StructType([*fields, StructField("sq_distance", DoubleType())])

    def search_cell(query_rows: pa.Table, base_rows: pa.Table) -> pa.Table:
        base_rows = base_rows.sort_by("id")
        indices = np.empty((0, 0), np.int64)
        sq_dists = np.empty(0)
        if query_rows.num_rows and base_rows.num_rows:
            indices, sq_dists = PointTree(to_numpy(base_rows["point"])).nearest(
                to_numpy(query_rows["point"]), limit
            )
        repeated_queries = query_rows["query"].take(
            np.repeat(np.arange(len(indices)), indices.shape[1])
        )
        neighbors = base_rows.select(["id", *carry_cols]).take(indices.ravel())
        return pa.table(
            [repeated_queries, *neighbors.columns, sq_dists.ravel()], schema.names
        )

    plan = plan_cells(query_df, candidates, k=limit)
    pairs = plan.search(query_df, candidates, search_cell, schema).select(
        "query.*", *schema.names[1:]
    )
    if exclude_self:
        pairs = pairs.where(col(query_key) != col("neighbor"))
    ranked = first_k_per_group(
        pairs, k, ["sq_distance", "neighbor"], [query_key], "neighbor_rank"
    )
    return ranked.select(
        *query_cols,
        "neighbor_rank",
        "neighbor",
        sqrt("sq_distance").alias("distance"),
        *carry_cols,
    )


def radius_join(
    df: DataFrame, key: str, coordinates: Sequence[str], radius: float
) -> DataFrame:
    """Return each unique pair at most ``radius`` apart as ``(<key>_a, <key>_b, distance)``, smaller key first.

    Rows are bucketed into grid cells as wide as the radius, and each cell is joined to itself and half of its
    adjacent cells. Hot cells are salted across tasks. If only neighbor counts or connectivity are needed,
    ``clustering.density`` computes them without materializing pairs.
    """
    cell_size = radius * (1 + 1e-9) or 1.0
    cells = {
        f"_cell_{axis}": floor(col(name) / cell_size)
        for axis, name in enumerate(coordinates[:GRID_AXES])
    }
    origin = (0,) * len(cells)
    shifts = array(
        *(
            lit(list(shift))
            for shift in product((-1, 0, 1), repeat=len(cells))
            if shift >= origin
        )
    )
    grid_df = df.select(
        struct(key, *coordinates).alias("a"),
        *(cell.alias(name) for name, cell in cells.items()),
    )
    shifted_df = grid_df.select(
        "*", posexplode(shifts).alias("_away", "_shift")
    ).select(
        col("a").alias("b"),
        "_away",
        *(
            (col(name) + col("_shift")[axis]).alias(name)
            for axis, name in enumerate(cells)
        ),
    )
    left, right = salt_hot_keys(grid_df, shifted_df, list(cells), "a", PAIRING_ROWS)
    a, b = col("a"), col("b")
    deltas = [a[name].cast("double") - b[name] for name in coordinates]
    sq_distance = total(delta * delta for delta in deltas)
    return (
        left.join(right, [*cells, "shard"])
        .where((sq_distance <= radius**2) & ((col("_away") > 0) | (a[key] < b[key])))
        .select(least(a[key], b[key]), greatest(a[key], b[key]), sqrt(sq_distance))
        .toDF(f"{key}_a", f"{key}_b", "distance")
    )
