"""Connected components of graphs represented as edge DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    inline,
    sort_array,
    struct,
)

from statloom.functions.draws import key_hash
from statloom.numerics.arrow import factorize_rows
from statloom.operators.aggregates import with_group_aggregates, summarize
from statloom.operators.joins import left_join
from statloom.session import checkpoint, keeps_only_result, replace_checkpoint

EDGES_IN_MEMORY = 1_000_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each ``(src, dst)`` edge in both directions, preserving its other columns."""
    pairs = inline(
        array(
            struct("src", "dst"),
            struct(col("dst").alias("src"), col("src").alias("dst")),
        )
    )
    return edges.select(
        pairs, *(name for name in edges.columns if name not in ("src", "dst"))
    )


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run task-local union-find on the edges ``(a, b)``, labeling each node with the smallest node in its set."""
    while (unmerged := labels[a] != labels[b]).any():
        a, b = labels[a[unmerged]], labels[b[unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


@keeps_only_result
def connected_components(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, node, component, component_size)`` for undirected ``(*by, src, dst)`` edges, one graph per group.

    A component's ID is its smallest node. In each iteration, every task contracts its local components into
    randomly chosen roots, and only edges between roots that share a node are retained. The graph shrinks
    geometrically (Boegeholz et al. 2020), so paths of any length take a logarithmic number of iterations, and the
    edges of a high-degree node never have to be collected in one task. Once fewer than ``EDGES_IN_MEMORY`` edges
    remain, a single task labels their components. Every iteration is checkpointed.
    """
    remaining_edges = edges = checkpoint(edges.select(*by, "src", "dst"))
    steps: list[DataFrame] = []
    while remaining_edges.count() >= EDGES_IN_MEMORY:
        # A retried task may pick different roots, so checkpoint all star edges before the shuffle.
        stars = checkpoint(_contract_edges(edges, by, partial(key_hash, len(steps))))
        steps.append(
            replace_checkpoint(
                stars,
                summarize(stars, [*by, "node"], roots=sort_array(collect_set("root"))),
            )
        )
        shared_nodes = steps[-1].where("size(roots) > 1")
        remaining_edges = shared_nodes.selectExpr(
            *by, "roots[0] as src", "explode(slice(roots, 2, size(roots))) as dst"
        )
        edges = (
            symmetrize_edges(remaining_edges)
            .repartition(*by, "src")
            .distinct()
            .sortWithinPartitions(*by, "src")
        )

    labels = _contract_edges(remaining_edges.repartition(1), by, col)
    if not steps:
        return labels.toDF(*by, "node", "component", "component_size")
    for step in reversed(steps):
        root_labels = labels.selectExpr(*by, "node as root", "root as top")
        joined = left_join(
            step.selectExpr(*by, "node", "roots[0] as root"), root_labels, [*by, "root"]
        )
        labels = joined.selectExpr(*by, "node", "coalesce(top, root) as root")
    result = with_group_aggregates(
        checkpoint(labels),
        [*by, "root"],
        component=F.min("node"),
        component_size=count("*"),
    )
    return result.drop("root")


def _contract_edges(
    edges: DataFrame, by: Sequence[str], rank: Callable[[str], Column]
) -> DataFrame:
    """Contract edges locally, emitting ``(*by, node, root, star_size)`` from each partition containing the node."""
    stars = edges.selectExpr(*by, "src as node", "dst as root", "0L as star_size")
    ranked = edges.select(
        *by,
        "src",
        "dst",
        *(rank(name).alias(f"{name}_rank") for name in ("src", "dst")),
    )
    return ranked.mapInArrow(
        lambda batches: _contract_partition(batches, by), stars.schema.toNullable()
    )


def _contract_partition(
    batches: Iterator[pa.RecordBatch], by: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= EDGES_IN_MEMORY:
            yield _build_star_edges(pa.concat_batches(buffer), by)
            buffer = []
    if sum(map(len, buffer)):
        yield _build_star_edges(pa.concat_batches(buffer), by)


def _build_star_edges(edges: pa.RecordBatch, by: Sequence[str]) -> pa.RecordBatch:
    """Link each node to the lowest-ranked node of its connected component within this batch."""
    column_pairs = [*zip(by, by), ("src", "dst"), ("src_rank", "dst_rank")]
    *columns, ranks = (pa.concat_arrays([edges[a], edges[b]]) for a, b in column_pairs)
    codes, first_indices = factorize_rows(*columns)
    rank_order = pc.sort_indices(ranks.take(first_indices)).to_numpy()
    src, dst = np.split(np.argsort(rank_order)[codes], 2)
    nodes = [column.take(first_indices[rank_order]) for column in columns]
    roots = merge_labels(np.arange(len(first_indices)), src, dst)
    sizes = np.bincount(roots)[roots]
    return pa.record_batch(
        [*nodes, nodes[-1].take(roots), sizes], [*by, "node", "root", "star_size"]
    )
