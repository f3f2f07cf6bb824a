"""Build verified groups of similar items from hash buckets of any size.

Items are arrays of 64-bit hashes. Similar items that share a bucket always end up in the same connected component,
without enumerating all pairs in the bucket:

1. Each item is compared with its pivot, an item in the same bucket with a smaller node id. This links near duplicates
   at linear cost.
2. Buckets that still span several components are resolved exactly. Their items are compared in tiles of bounded size,
   skipping pairs that are already connected and emitting only edges that merge two components.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    least,
    lit,
    octet_length,
    struct,
    when,
)

from statloom.llm.batches import (
    group_by_bin,
    pack_by_group,
    run_start_mask,
    from_binary,
    iter_chunks,
    map_chunks,
    counts_to_offsets,
    mix64,
)
from statloom.llm.sieve import split_by_bloom_filter
from statloom.llm.skew import SaltedGroups
from statloom.neighbors.graphs import connected_components
from statloom.session import (
    checkpoint,
    keeps_only_result,
    get_checkpoint_bytes,
    compute_task_count,
)

# Each side of a tile holds about this many hashes, with every item counted as at least MIN_ITEM_BYTES hashes.
TILE_HASHES = 1 << 17
MIN_ITEM_BYTES = 256
LINKS_PER_BATCH = 50_000
ITEM_BYTES_PER_TASK = 32 << 20
MEMBERS_PER_BIN = 200_000
MEMBER_DTYPE = np.dtype(
    [
        ("bucket", "<i8"),
        ("node", "<i8"),
        ("pivot", "<i8"),
        ("size", "<i4"),
        ("has_company", "?"),
    ]
)


class Similarity(Protocol):
    """A similarity predicate that determines whether two items are linked."""

    def possible(
        self, shared: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Return whether items of these sizes can be linked if they have at most ``shared`` hashes in common."""

    def holds(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Return whether two items are similar enough to be linked."""


@keeps_only_result
def similar_groups(
    nodes: DataFrame, load: Callable[[DataFrame], DataFrame], similarity: Similarity
) -> DataFrame:
    """Return ``(node, component, component_size)`` for the linked nodes. A component's id is its smallest node id.

    ``nodes`` is a checkpointed DataFrame of ``(node, size, buckets)``, with the random 64-bit bucket keys packed as
    bytes. ``load`` takes the nodes that share a bucket and returns their non-empty items as ``(node, item)``, each with
    ``size`` hashes.
    """
    bucket_members = checkpoint(_find_shared_buckets(nodes))
    items = checkpoint(load(bucket_members.select("node").distinct()))
    groups = connected_components(_link_to_pivots(bucket_members, items, similarity))
    comparisons = _plan_remaining_comparisons(bucket_members, groups)
    if not comparisons.count():
        return groups
    known_edges = groups.selectExpr("node as src", "component as dst")
    return connected_components(
        known_edges.union(_link_remaining_candidates(comparisons, items, similarity))
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``(bucket, node, pivot, size)`` for all members of buckets with more than one member.

    Nearly all buckets have one member, so members are shuffled as packed arrays instead of rows. For each bucket, a
    task sends only its smallest member to the bucket's bin and makes it the pivot of the task's other members, which
    can go to any bin. This keeps a hot bucket from overloading a single bin or pivot.
    """
    n_members = nodes.agg(F.sum(octet_length("buckets") / 8)).first()[0] or 1
    n_bins = math.ceil(n_members / MEMBERS_PER_BIN)

    def partition_members(batch: pa.RecordBatch) -> tuple:
        bucket_keys, offsets = from_binary(batch["buckets"], np.int64)
        members = np.zeros(len(bucket_keys), MEMBER_DTYPE)
        members["bucket"] = bucket_keys
        for field, column in (("node", "node"), ("pivot", "node"), ("size", "size")):
            members[field] = np.repeat(batch[column].to_numpy(), np.diff(offsets))
        _choose_pivots(members)
        partition_keys = np.where(
            members["node"] == members["pivot"], bucket_keys, members["node"]
        )
        return pack_by_group(members, mix64(partition_keys.view(np.uint64)) % n_bins)

    def merge_bin(table: pa.Table) -> pa.Table:
        members, _ = from_binary(table["members"], MEMBER_DTYPE)
        is_pivot = members["node"] == members["pivot"]
        _choose_pivots(local_pivots := members.compress(is_pivot))
        shared = np.concatenate(
            [
                local_pivots.compress(local_pivots["has_company"]),
                members.compress(~is_pivot),
            ]
        )
        return pa.table({name: shared[name].copy() for name in MEMBER_DTYPE.names[:4]})

    partitioned = map_chunks(
        nodes.select("node", "size", "buckets"),
        "buckets",
        partition_members,
        "bin long, members binary",
    )
    binned = group_by_bin(partitioned, n_bins, n_members * MEMBER_DTYPE.itemsize)
    return binned.applyInArrow(
        merge_bin, "bucket long, node long, pivot long, size int"
    )


def _choose_pivots(members: np.ndarray) -> None:
    """Flag members that share a bucket and set their pivot to the bucket's smallest node id, in place."""
    order = np.argsort(members["bucket"])
    is_start = run_start_mask(members["bucket"][order])
    is_shared = ~(is_start & np.roll(is_start, -1))
    order = order[is_shared]
    is_start = is_start[is_shared]
    members["has_company"][order] = True
    members["pivot"][order] = np.minimum.reduceat(
        members["node"][order], np.flatnonzero(is_start)
    )[np.cumsum(is_start) - 1]


def _listed(column: pa.Array) -> list:
    """Convert a column without nulls to a list. Going through NumPy avoids creating an Arrow scalar per value."""
    return column.to_numpy(zero_copy_only=False).tolist()


def _link_to_pivots(
    crowded: DataFrame, items: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``(src, dst)`` edges for the node-pivot pairs that are similar."""

    def verify_pairs(batch: pa.RecordBatch) -> list[pa.Array]:
        node_items, pivot_items = (
            [np.frombuffer(x, np.uint64) for x in _listed(batch[name])]
            for name in ("item", "other")
        )
        return (
            batch.select(["node", "pivot"])
            .filter(list(map(similarity.holds, node_items, pivot_items)))
            .columns
        )

    pairs = (
        crowded.where("node != pivot")
        .select("node", "pivot")
        .repartition("node")
        .distinct()
    )
    item_pairs = pairs.join(items, "node").join(items.toDF("pivot", "other"), "pivot")
    n_tasks = compute_task_count(
        items.sparkSession, get_checkpoint_bytes(items) / ITEM_BYTES_PER_TASK
    )
    return map_chunks(
        item_pairs.coalesce(n_tasks), "item", verify_pairs, "src long, dst long"
    )


@keeps_only_result
def _plan_remaining_comparisons(crowded: DataFrame, groups: DataFrame) -> DataFrame:
    """Plan the comparisons still needed after the pivot pass, as similarity joins keyed by ``contest``.

    The largest component in a bucket is the build side (``host``) and the other items are the probe side (``guest``).
    Probe items are compared with each other per bucket, and with the build side per component, so that a very large
    component is shuffled once instead of once per bucket.
    """
    labelled = crowded.drop("pivot").join(groups, "node", "left")
    labelled = checkpoint(
        labelled.withColumn("component", coalesce("component", "node"))
    )
    is_unresolved = (F.min("component") < F.max("component")) & (count("*") > 2)
    # The pivot pass resolves most buckets. Only the rest need the sort that finds the largest component.
    unresolved = (
        labelled.groupBy("bucket")
        .agg(is_unresolved.alias("mixed"))
        .where("mixed")
        .select("bucket")
    )
    buckets = SaltedGroups(
        split_by_bloom_filter(labelled, checkpoint(unresolved), ["bucket"])[0],
        ["bucket"],
        ["node"],
    )
    bucket_stats = buckets.summary(
        host=F.max(struct("component_size", "component"))["component"],
        mixed=is_unresolved,
    )
    assignment_expr = """inline(if(
        component = host,
        array(named_struct('contest', xxhash64('group', host), 'guest', false)),
        array(named_struct('contest', xxhash64('group', host), 'guest', true),
              named_struct('contest', bucket, 'guest', true),
              named_struct('contest', bucket, 'guest', false))))"""
    assigned = buckets.join(bucket_stats.where("mixed")).selectExpr(
        assignment_expr, "node", "component", "size", "bucket"
    )
    return assigned.groupBy("contest", "guest", "node", "component", "size").agg(
        collect_set("bucket").alias("buckets")
    )


def _link_remaining_candidates(
    comparisons: DataFrame, items: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return enough ``(src, dst)`` edges between components to connect all similar probe-build pairs of each join."""
    join_groups = SaltedGroups(comparisons, ["contest"], ["node"])
    weight = greatest("size", lit(MIN_ITEM_BYTES))
    weight = least(weight, lit(TILE_HASHES)) / TILE_HASHES
    grids = join_groups.summary(
        rows=ceil(F.sum(when(col("guest"), weight))),
        columns=ceil(F.sum(when(~col("guest"), weight))),
        mixed=F.min("component") < F.max("component"),
    )
    # Replicate each probe item across one row of its join's tile grid, and each build item across one column.
    tile_expr = """explode(if(
        guest,
        transform(sequence(0, columns - 1), c -> xxhash64(contest, pmod(xxhash64(node), rows), c)),
        transform(sequence(0, rows - 1), r -> xxhash64(contest, r, pmod(xxhash64(node), columns))))) as tile"""
    tiled_nodes = join_groups.join(grids.where("mixed")).selectExpr(
        tile_expr, "guest", "component", "buckets", "node"
    )
    tiled_items = tiled_nodes.join(items, "node").select(
        "tile", "guest", "component", "buckets", "item"
    )

    def link_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(
            zip(*map(_listed, batch.columns)) for batch in iter_chunks(batches, "item")
        )
        edges = chain.from_iterable(
            _link_within_tile(list(tile), similarity)
            for _, tile in groupby(rows, itemgetter(0))
        )
        for edge_batch in batched(edges, LINKS_PER_BATCH):
            yield pa.record_batch(
                [pa.array(endpoints, pa.int64()) for endpoints in zip(*edge_batch)],
                ["src", "dst"],
            )

    return (
        tiled_items.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(link_tiles, "src long, dst long")
    )


def _link_within_tile(
    tile: Sequence[tuple], similarity: Similarity
) -> Iterator[tuple[int, int]]:
    """Yield a spanning forest of the similar probe-build pairs, which has fewer edges than the tile has items."""
    _, is_probe, components, buckets, packed_items = zip(*tile)
    items = [np.frombuffer(item, np.uint64) for item in packed_items]
    is_probe = np.array(is_probe)
    labels = np.array(components)
    for probe, candidates in _find_candidate_matches(items, is_probe, similarity):
        while len(candidates := candidates[labels[candidates] != labels[probe]]):
            candidate = candidates[0]
            candidates = candidates[1:]
            if set(buckets[probe]).intersection(
                buckets[candidate]
            ) and similarity.holds(items[probe], items[candidate]):
                labels[labels == labels[candidate]] = labels[probe]
                yield components[probe], components[candidate]


def _find_candidate_matches(
    items: Sequence[np.ndarray], is_probe: np.ndarray, similarity: Similarity
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe index with the build indices that share enough of its hashes. There are no false negatives."""
    probe_indices = np.flatnonzero(is_probe)
    build_indices = np.flatnonzero(~is_probe)
    if min(len(probe_indices), len(build_indices)) < 2:
        yield from ((probe, build_indices) for probe in probe_indices)
        return
    sizes = np.array([len(items[i]) for i in build_indices])
    starts = counts_to_offsets(sizes)[:-1]
    build_hashes, codes = np.unique(
        np.concatenate([items[i] for i in build_indices]), return_inverse=True
    )
    for probe in probe_indices:
        item = items[probe]
        positions = np.searchsorted(build_hashes, item).clip(max=len(build_hashes) - 1)
        positions = positions[build_hashes[positions] == item]
        if similarity.possible(len(positions), len(item), len(positions)):
            match_mask = np.zeros(len(build_hashes), np.int32)
            match_mask[positions] = 1
            overlap = np.minimum(
                np.add.reduceat(match_mask.take(codes), starts, dtype=np.int32),
                len(positions),
            )
            yield probe, build_indices[
                similarity.possible(overlap.astype(np.int64), len(item), sizes)
            ]
