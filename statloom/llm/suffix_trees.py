"""A generalised suffix tree over words, built as independent subtrees that each fit in a task (Mansour et al. 2011).

The tree is truncated at a given depth, since deeper nodes are not needed to find repeats of that length. Suffixes are
partitioned by variable-length prefixes, each extended until few enough suffixes start with it. Prefixes are assigned to
groups, and a task builds a group's subtrees as a suffix array with a longest common prefix (LCP) array
(Abouelhoda et al. 2004). Edges are labelled with 64-bit hashes of word n-grams.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, struct

from statloom.llm.batches import (
    pack_by_group,
    from_binary,
    iter_doubling_window_hashes,
    map_chunks,
    mix64,
    expand_runs,
    window_hashes,
)
from statloom.llm.skew import SaltedGroups
from statloom.session import checkpoint

# Number of edge labels used to serialise a path from the root to the full depth.
LABELS = 3
LEAF_DTYPE = np.dtype([("path", "<u8", LABELS), ("doc_id", "<i8"), ("start", "<i4")])
REPEAT_SCHEMA = "doc_id long, start int, source_id long, source_start int"
# A prefix is extended if it would fill a quarter of a group, which corresponds to this many sampled suffixes.
SAMPLES_PER_PREFIX = 32
# Maximum number of prefixes to broadcast. Above it, the least frequent prefixes are not extended and their groups grow.
MAX_PREFIXES = 4_000_000


@dataclass(frozen=True)
class Suffixes:
    """Passage suffixes with at least ``depth`` words; ``at`` holds each suffix's start offset in ``words``."""

    depth: int
    words: np.ndarray
    at: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, passages: pa.RecordBatch, depth: int) -> Suffixes:
        """Build suffixes from ``(doc_id, start, words)`` rows, where ``words`` holds 64-bit word hashes."""
        words, offsets = from_binary(passages["words"], np.uint64)
        passage_idx, word_idx = expand_runs(np.maximum(np.diff(offsets) - depth + 1, 0))
        doc_id, start = (
            passages[name].to_numpy()[passage_idx] for name in ("doc_id", "start")
        )
        return cls(
            depth, words, offsets[passage_idx] + word_idx, doc_id, start + word_idx
        )

    def prefixes(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(length, hashes)`` for increasing prefix lengths up to the full depth, with one hash per suffix."""
        return (
            (length, hashes[self.at])
            for length, hashes in iter_doubling_window_hashes(self.words, self.depth)
        )

    def subtrees(self, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's shortest prefix not in the sorted ``frequent`` array, and a mask of those with none."""
        selected = np.zeros(len(self.at), np.uint64)
        is_frequent = np.ones(len(self.at), bool)
        for _, prefixes in self.prefixes():
            selected[is_frequent] = current = prefixes[is_frequent]
            is_frequent[is_frequent] = np.searchsorted(
                frequent, current, "right"
            ) > np.searchsorted(frequent, current)
            if not is_frequent.any():
                break
        return selected, is_frequent

    def leaves(self) -> np.ndarray:
        """Return a ``(path, doc_id, start)`` leaf record per suffix. The last label may overlap the previous one."""
        label_width = math.ceil(self.depth / LABELS)
        leaves = np.empty(len(self.at), LEAF_DTYPE)
        label_starts = np.minimum(
            label_width * np.arange(LABELS), self.depth - label_width
        )
        leaves["path"] = window_hashes(self.words, label_width)[
            self.at[:, None] + label_starts
        ]
        leaves["doc_id"], leaves["start"] = self.doc_id, self.start
        return leaves


def find_frequent_prefixes(
    passages: DataFrame, depth: int, group_size: int
) -> pa.Table:
    """Return ``(prefix, length)`` for prefixes shared by too many suffixes to keep in one group.

    As in range partitioning, counts are estimated from a uniform sample. Sampling affects task sizes but not results.
    """
    max_suffixes = max(group_size // 4, 1)
    stride = max(max_suffixes // SAMPLES_PER_PREFIX, 1)

    def sample_prefixes(batch: pa.RecordBatch) -> tuple:
        suffixes = Suffixes.of(batch, depth)
        position_hashes = mix64(
            mix64(suffixes.doc_id.view(np.uint64)) + suffixes.start.view(np.uint64)
        )
        sample_idx = np.flatnonzero(position_hashes % stride == 0)
        lengths, prefixes = zip(
            *((length, hashes[sample_idx]) for length, hashes in suffixes.prefixes())
        )
        return np.concatenate(prefixes).view(np.int64), np.repeat(
            lengths, len(sample_idx)
        )

    counts = (
        map_chunks(passages, "words", sample_prefixes, "prefix long, length int")
        .groupBy("prefix", "length")
        .count()
    )
    frequent = checkpoint(counts.where(col("count") * stride > max_suffixes))
    if frequent.count() > MAX_PREFIXES:
        frequent = frequent.orderBy(desc("count")).limit(MAX_PREFIXES)
    return frequent.select("prefix", "length").toArrow()


def partition_suffixes(
    passages: DataFrame, depth: int, group_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Partition suffixes by prefix into packed ``(group, leaves)`` rows, with about ``group_size`` suffixes per group.

    Also returns the overflow suffixes, whose full path is too frequent for one group, as ``(node, doc_id, start)``, or
    None if there are none.
    """
    num_suffixes = passages.agg(F.sum("suffixes")).first()[0] or 1
    num_groups = math.ceil(num_suffixes / group_size)
    frequent = find_frequent_prefixes(passages, depth, group_size)
    frequent_bc = passages.sparkSession.sparkContext.broadcast(
        np.sort(frequent["prefix"].to_numpy().view(np.uint64))
    )

    def pack_leaves(batch: pa.RecordBatch) -> tuple:
        suffixes = Suffixes.of(batch, depth)
        prefix, is_overflow = suffixes.subtrees(frequent_bc.value)
        return pack_by_group(
            suffixes.leaves().compress(~is_overflow), prefix[~is_overflow] % num_groups
        )

    def extract_overflow(batch: pa.RecordBatch) -> tuple:
        suffixes = Suffixes.of(batch, depth)
        prefix, is_overflow = suffixes.subtrees(frequent_bc.value)
        return (
            prefix[is_overflow].view(np.int64),
            suffixes.doc_id[is_overflow],
            suffixes.start[is_overflow],
        )

    packed = map_chunks(passages, "words", pack_leaves, "group long, leaves binary")
    if depth not in frequent["length"].to_numpy():
        return packed, None
    return packed, map_chunks(
        passages, "words", extract_overflow, "node long, doc_id long, start int"
    )


def find_repeated_suffixes(
    passages: DataFrame, depth: int, group_size: int
) -> DataFrame:
    """Find suffixes whose first ``depth`` words also occur in a document with a smaller ``doc_id``.

    ``passages`` has columns ``(doc_id, start, suffixes, words)``. Each match's source is the first leaf under the same
    full-depth node. Nodes with too many leaves for one task are handled by a salted aggregation instead.
    """
    packed, overflow = partition_suffixes(passages, depth, group_size)
    repeats = packed.groupBy("group").applyInArrow(_find_group_repeats, REPEAT_SCHEMA)
    if overflow is None:
        return repeats
    by_node = SaltedGroups(overflow, ["node"], ["doc_id", "start"])
    overflow_repeats = by_node.join(
        by_node.summary(first=F.min(struct("doc_id", "start")))
    ).where("doc_id > first.doc_id")
    return repeats.union(overflow_repeats.select("doc_id", "start", "first.*"))


def _find_group_repeats(group: pa.Table) -> pa.Table:
    """Build a group's suffix and LCP arrays and return the leaves whose full path occurs in an earlier document."""
    leaves, _ = from_binary(group["leaves"], LEAF_DTYPE)
    leaves = leaves.take(
        np.lexsort((leaves["start"], leaves["doc_id"], *leaves["path"].T[::-1]))
    )
    path = leaves["path"]
    doc_id = leaves["doc_id"]
    start = leaves["start"]
    lcp = np.r_[0, np.logical_and.accumulate(path[1:] == path[:-1], axis=1).sum(axis=1)]
    first_leaf = np.maximum.accumulate(
        np.where(lcp < LABELS, np.arange(len(leaves)), 0)
    )
    repeats = np.flatnonzero(doc_id > doc_id[first_leaf])
    sources = first_leaf[repeats]
    return pa.table(
        {
            "doc_id": doc_id[repeats],
            "start": start[repeats],
            "source_id": doc_id[sources],
            "source_start": start[sources],
        }
    )
