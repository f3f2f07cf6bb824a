"""Spatial partitioning that co-locates queries with nearby points in cells with roughly equal row counts."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import StructType

from statloom.functions.draws import uniform
from statloom.neighbors.tree import PointTree, unroll
from statloom.numerics.arrow import to_numpy

CELL_ROWS = 100_000
MIN_CELL_ROWS = 100
QUERIES_PER_TASK = 200_000
SAMPLE_PER_CELL = 512
MAX_SAMPLE_VALUES = 2**23

Route = Callable[[np.ndarray], Iterator[tuple[np.ndarray, np.ndarray]]]
Search = Callable[[pa.Table, pa.Table], pa.Table]


@dataclass(frozen=True)
class CellPlan:
    """Cell assignments for base rows (``homes``) and queries (``visits``), and the shard count per cell."""

    homes: Route
    visits: Route
    shards: np.ndarray

    def search(
        self,
        queries: DataFrame,
        base: DataFrame,
        search_fn: Search,
        schema: StructType | str,
    ) -> DataFrame:
        """Run ``search_fn(queries, base)`` per cell. A radius-based plan is also valid for subsets of its inputs."""
        query_df = _route_to_tasks(
            queries, self.visits, self.shards, to_all_shards=False
        )
        base_df = _route_to_tasks(base, self.homes, self.shards, to_all_shards=True)
        return (
            query_df.groupBy("_task")
            .cogroup(base_df.groupBy("_task"))
            .applyInArrow(search_fn, schema)
        )


def plan_cells(
    queries: DataFrame,
    base: DataFrame,
    radius: float | None = None,
    k: int | None = None,
) -> CellPlan:
    """Plan cells that co-locate each query with all base rows within ``radius``, or its ``k`` nearest neighbors.

    Both inputs need ``id`` and ``point`` columns; ``base`` should be checkpointed and have few duplicates per point.
    Cells come from a k-d tree built on a bounded sample, so they are smaller in dense regions. Each base row is
    assigned to one cell, and each query is replicated to every cell within its search radius. If ``radius`` is not
    given, the distance to the k-th nearest sampled point is used, which is a guaranteed upper bound. Cells with a
    high query load are sharded across multiple tasks.
    """
    count, dim = base.agg(F.count("*"), F.max(F.size("point"))).collect()[0]
    parallelism = base.sparkSession.sparkContext.defaultParallelism
    levels = math.ceil(
        math.log2(max(count / CELL_ROWS, min(parallelism, count / MIN_CELL_ROWS), 1))
    )
    sample = _sample_points(
        base,
        count,
        min(SAMPLE_PER_CELL << levels, count / 4, MAX_SAMPLE_VALUES / (dim or 1)),
    )
    tree = PointTree(sample if len(sample) else np.zeros((1, dim or 1)))
    levels = min(levels, tree.depth)

    def route_base(points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        yield np.arange(len(points)), tree.locate(points, levels)

    def route_queries(points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if radius is None and levels and k <= len(tree.order):
            return tree.regions_near(points, tree.nearest(points, k)[1][:, -1], levels)
        return tree.regions_near(
            points,
            np.full(len(points), math.inf if radius is None else radius**2),
            levels,
        )

    shards = np.ones(2**levels, np.int64)
    if (n_queries := count if queries is base else queries.count()) > QUERIES_PER_TASK:
        probes = _sample_points(
            queries,
            n_queries,
            min(32 * n_queries / QUERIES_PER_TASK, MAX_SAMPLE_VALUES / (dim or 1)),
        )
        load = (
            sum(
                np.bincount(cells, minlength=len(shards))
                for _, cells in route_queries(probes)
            )
            * n_queries
            / len(probes)
        )
        shards += (load // QUERIES_PER_TASK).astype(np.int64)
    return CellPlan(route_base, route_queries, shards)


def _sample_points(df: DataFrame, row_count: int, size: float) -> np.ndarray:
    return to_numpy(
        df.where(uniform(0, "id") < size / max(row_count, 1))
        .select("point")
        .toArrow()["point"]
    )


def _route_to_tasks(
    df: DataFrame, route: Route, shards: np.ndarray, to_all_shards: bool
) -> DataFrame:
    """Replicate each row to one shard or all shards of each of its cells, adding the shard ID as ``_task``."""
    shard_ends = np.cumsum(shards)

    def replicate_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, cells in (
                route(to_numpy(batch["point"])) if batch.num_rows else ()
            ):
                if to_all_shards:
                    pair_indices, task_ids = unroll(
                        shard_ends[cells] - shards[cells], shard_ends[cells]
                    )
                    rows = rows[pair_indices]
                else:
                    task_ids = (
                        shard_ends[cells]
                        - 1
                        - to_numpy(batch["_task"])[rows] % shards[cells]
                    )
                yield batch.take(rows).set_column(
                    batch.num_columns - 1, "_task", pa.array(task_ids)
                )

    salted_df = df.withColumn("_task", xxhash64("id"))
    return salted_df.mapInArrow(replicate_rows, salted_df.schema)
