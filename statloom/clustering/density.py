"""Exact distance-threshold clustering: DBSCAN and single-linkage cuts.

Rows with identical coordinates are deduplicated into one weighted point. Each search cell emits counts or a
spanning forest instead of all neighbor pairs, so dense regions shuffle no more data than sparse ones.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when, zeroifnull

from statloom.neighbors.cells import plan_cells
from statloom.neighbors.graphs import connected_components, merge_labels
from statloom.neighbors.tree import PointTree, unroll
from statloom.numerics.arrow import Features, to_numpy, vector
from statloom.operators.aggregates import with_group_aggregates, summarize
from statloom.operators.ordering import row_number
from statloom.session import checkpoint, release_checkpoints, replace_checkpoint


def dbscan(
    df: DataFrame, key: str, features: Features, radius: float, min_points: int
) -> DataFrame:
    """Run DBSCAN (Ester et al. 1996) and append ``n_close`` (including the row itself), ``role`` and ``cluster``.

    Clusters are numbered from 1 in order of their smallest core key, and noise is cluster 0. A border row
    is assigned the smallest cluster ID among its core neighbors.
    """
    rows, points = _deduplicate_points(df, key, features)
    id_type = dict(df.dtypes)[key]
    cells = plan_cells(points, points, radius)
    counts = cells.search(
        points,
        points,
        lambda a, b: _count_neighbors(a, b, radius),
        f"id {id_type}, n bigint",
    )
    with_counts = points.join(summarize(counts, ["id"], n_close=F.sum("n")), "id")
    points = replace_checkpoint(
        points,
        with_counts.select(
            "id", "point", "n_close", (col("n_close") >= min_points).alias("core")
        ),
    )

    def build_edges(queries: pa.Table, core_points: pa.Table) -> pa.Table:
        is_core = to_numpy(queries["core"])
        core_edges = _build_spanning_forest(
            queries.filter(is_core), core_points, radius
        )
        border_edges = _find_neighbor_pairs(
            queries.filter(~is_core), core_points, radius
        )
        return pa.concat_tables(
            [
                _append_constant_column(core_edges, "core", pa.scalar(True)),
                _append_constant_column(border_edges, "core", pa.scalar(False)),
            ]
        )

    schema = f"src {id_type}, dst {id_type}, core boolean"
    edges = checkpoint(cells.search(points, points.where("core"), build_edges, schema))
    components = connected_components(edges.where("core"))
    border_to_core = edges.where("not core").selectExpr("src as id", "dst as node")
    memberships = components.selectExpr("node as id", "node").union(border_to_core)
    assignments = checkpoint(
        summarize(
            memberships.join(components, "node"), ["id"], component=F.min("component")
        )
    )
    release_checkpoints(edges, components)
    cluster_ids = row_number(
        assignments.where("id = component").select("component"),
        ["component"],
        name="cluster",
    )
    clustered = points.join(assignments.join(cluster_ids, "component"), "id", "left")
    labeled = rows.join(clustered, col("_point") == col("point"))
    role = (
        when(col("core"), "core")
        .when(col("cluster").isNotNull(), "border")
        .otherwise("noise")
    )
    return labeled.select(
        "_row.*", "n_close", role.alias("role"), zeroifnull("cluster").alias("cluster")
    )


def single_linkage_cuts(
    df: DataFrame, key: str, features: Features, heights: Sequence[float]
) -> DataFrame:
    """Return one row per input row and ``height``, with ``cluster`` (its smallest member key) and ``cluster_size``.

    Two rows share a cluster if and only if they are connected by a path with no edge longer than the height.
    """
    rows, points = _deduplicate_points(df, key, features)
    id_type = dict(df.dtypes)[key]

    def build_edges(queries: pa.Table, references: pa.Table) -> pa.Table:
        forests = (
            _append_constant_column(
                _build_spanning_forest(queries, references, h),
                "height",
                pa.scalar(float(h)),
            )
            for h in heights
        )
        return pa.concat_tables(forests)

    cells = plan_cells(points, points, max(heights))
    edges = cells.search(
        points, points, build_edges, f"src {id_type}, dst {id_type}, height double"
    )
    members = connected_components(edges, ["height"]).selectExpr(
        "node as id", "height", "component as cluster"
    )
    with_sizes = with_group_aggregates(
        checkpoint(members.join(points, "id")),
        ["height", "cluster"],
        cluster_size=F.sum("weight"),
    )
    return rows.join(with_sizes, col("_point") == col("point")).select(
        "_row.*", "height", "cluster", "cluster_size"
    )


def _deduplicate_points(
    df: DataFrame, key: str, features: Features
) -> tuple[DataFrame, DataFrame]:
    """Return the input rows as ``(_row, _point)`` and the distinct points as ``(point, id, weight)``."""
    rows = df.select(
        struct("*").alias("_row"),
        vector(features).cast("array<double>").alias("_point"),
    )
    points = summarize(rows, ["_point"], id=F.min(col("_row")[key]), weight=count("*"))
    return rows, checkpoint(points.withColumnRenamed("_point", "point"))


def _append_constant_column(table: pa.Table, name: str, value: pa.Scalar) -> pa.Table:
    return table.append_column(name, pa.repeat(value, table.num_rows))


def _find_neighbor_ranges(
    queries: pa.Table, references: pa.Table, radius: float
) -> tuple[pa.Table, Sequence]:
    """Return the reference points in tree order, and batches of index ranges within ``radius`` of each query."""
    if not (queries.num_rows and references.num_rows):
        return references, ()
    tree = PointTree(to_numpy(references["point"]))
    return references.take(tree.order), tree.ranges_within(
        to_numpy(queries["point"]), radius**2
    )


def _count_neighbors(
    queries: pa.Table, references: pa.Table, radius: float
) -> pa.Table:
    references, batches = _find_neighbor_ranges(queries, references, radius)
    prefix_sums = np.r_[0, np.cumsum(to_numpy(references["weight"]))]
    counts = np.zeros(queries.num_rows, np.int64)
    for rows, starts, stops in batches:
        np.add.at(counts, rows, prefix_sums[stops] - prefix_sums[starts])
    return pa.table({"id": queries["id"], "n": counts})


def _find_neighbor_pairs(
    queries: pa.Table, references: pa.Table, radius: float
) -> pa.Table:
    """Return all (query, reference) pairs within ``radius``. Intended for queries known to have few neighbors."""
    references, batches = _find_neighbor_ranges(queries, references, radius)
    rows, starts, stops = map(np.concatenate, zip(np.empty((3, 0), np.int64), *batches))
    range_idx, reference_idx = unroll(starts, stops)
    return pa.table(
        {
            "src": queries["id"].take(rows[range_idx]),
            "dst": references["id"].take(reference_idx),
        }
    )


def _build_spanning_forest(
    queries: pa.Table, references: pa.Table, radius: float
) -> pa.Table:
    """Return one edge per reference point and per matched query, preserving the neighbor graph's connectivity.

    A query connects all its neighbors: each index range is linked to one anchor, and its consecutive points are linked.
    """
    references, batches = _find_neighbor_ranges(queries, references, radius)
    size = references.num_rows
    labels = np.arange(size)
    anchors = np.full(queries.num_rows, -1)
    for rows, starts, stops in batches:
        anchors[rows] = starts
        open_ranges = np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(stops - 1, minlength=size)
        )
        linked_to_next = np.flatnonzero(open_ranges)
        labels = merge_labels(
            labels,
            np.r_[anchors[rows], linked_to_next],
            np.r_[starts, linked_to_next + 1],
        )
    has_neighbor = anchors >= 0
    sources = pa.chunked_array(
        [
            references["id"].combine_chunks(),
            queries["id"].combine_chunks().filter(has_neighbor),
        ]
    )
    return pa.table(
        {
            "src": sources,
            "dst": references["id"].take(np.r_[labels, labels[anchors[has_neighbor]]]),
        }
    )
