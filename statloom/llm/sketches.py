"""Split candidate buckets with a bitmap filter (Sandes et al. 2020) before loading their full sequences.

A sketch sets one bit per word bigram. An edit changes at most two bigrams, so if one sketch has more than 2k bits that
another lacks, the sequences are more than k edits apart. This separates dissimilar sequences that share a common
n-gram, with no false negatives. Highly repetitive sequences set too few bits for this test, so each sketch also stores
its maximum multiplicity: an upper bound on the bigrams per bit, which limits the bigrams that shared bits can represent.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from statloom.llm.batches import (
    group_by_bin,
    pack_by_group,
    run_start_mask,
    from_binary,
    map_chunks,
    hash_pairs,
    mix64,
    to_binary,
    expand_runs,
)
from statloom.llm.edit_distance import max_allowed_edits
from statloom.llm.sieve import split_by_bloom_filter
from statloom.neighbors.graphs import merge_labels
from statloom.session import checkpoint, keeps_only_result

SKETCH_BITS = 1024
MEMBERS_PER_BIN = 30_000
# Each member is shuffled with its sketch, so keys are processed in multiple passes to limit disk usage.
MEMBERS_PER_PASS = 1_500_000
MAX_PASSES = 8
# Each bucket is split in a single task. Larger buckets pass through unsplit for distributed pivoting and tiling.
MAX_MEMBERS = 50_000
PAIRS_PER_STEP = 1 << 13
# Members and sketches are shuffled as packed arrays of these dtypes rather than as individual rows.
MEMBER_DTYPE = np.dtype(
    [("key", "<i8"), ("node", "<i8"), ("size", "<i4"), ("segment", "?")]
)
SKETCH_DTYPE = np.dtype([("node", "<i8"), ("sketch", "<u8", SKETCH_BITS // 64 + 1)])


@keeps_only_result
def split_buckets(
    members: DataFrame, sequences: DataFrame, similarity: Fraction
) -> DataFrame:
    """Split buckets by sketch similarity and return ``(node, size, buckets)`` rows with one bucket key each.

    ``members`` is a materialised table of ``(key, node, size, segment)``. Two similar members with the same key stay in
    one bucket if that key is a ``segment`` of the longer one, or of either if their lengths are equal. ``sequences``
    has columns ``(node, hashes)``, with the 32-bit word hashes packed as binary.
    """
    num_members = members.count() or 1
    num_passes = min(math.ceil(num_members / MEMBERS_PER_PASS), MAX_PASSES)
    num_bins = math.ceil(num_members / num_passes / MEMBERS_PER_BIN)

    def pack_by_bin(
        records: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, pa.Array]:
        return pack_by_group(records, mix64(keys.view(np.uint64)) % num_bins)

    def build_sketches(batch: pa.RecordBatch) -> tuple:
        records = np.zeros(len(batch), SKETCH_DTYPE)
        records["node"], records["sketch"] = batch["node"].to_numpy(), sketch(
            *from_binary(batch["hashes"], np.uint32)
        )
        return pack_by_bin(records, records["node"])

    def pack_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = np.zeros(len(batch), MEMBER_DTYPE)
            for name in MEMBER_DTYPE.names:
                records[name] = batch[name].to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                list(pack_by_bin(records, records["node"])), ["bin", "members"]
            )

    def unpack_bin(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return (
            from_binary(table["members"].drop_null(), MEMBER_DTYPE)[0],
            from_binary(table["sketches"].drop_null(), SKETCH_DTYPE)[0],
        )

    def attach_sketches(table: pa.Table) -> pa.Table:
        records, bin_sketches = unpack_bin(table)
        sketch_idx = pc.index_in(
            records["node"].copy(), pa.array(bin_sketches["node"].copy())
        ).to_numpy()
        bin_ids, packed = pack_by_bin(records, records["key"])
        return pa.table(
            {
                "bin": bin_ids,
                "members": packed,
                "sketches": pack_by_bin(bin_sketches.take(sketch_idx), records["key"])[
                    1
                ],
            }
        )

    def split_bin(table: pa.Table) -> pa.Table:
        records, bin_sketches = unpack_bin(table)
        order = np.lexsort([records[name].copy() for name in ("node", "size", "key")])
        key, node, size, segment = (
            records[name].take(order) for name in MEMBER_DTYPE.names
        )
        labels = find_candidate_groups(
            key, size, segment, bin_sketches.take(order)["sketch"], similarity
        )
        candidates = np.flatnonzero(np.bincount(labels)[labels] > 1)
        # Derive the bucket key from the group's first member, so near-duplicates get one bucket across all shared keys.
        buckets = to_binary(
            mix64(node[labels[candidates]].view(np.uint64)),
            np.arange(len(candidates) + 1),
        )
        return pa.table(
            {"node": node[candidates], "size": size[candidates], "buckets": buckets}
        )

    def run_pass(pass_idx: int) -> DataFrame:
        pass_members = splittable.where(
            pmod(xxhash64("key"), lit(num_passes)) == pass_idx
        )
        packed = pass_members.mapInArrow(
            pack_members, "bin long, members binary"
        ).unionByName(sketches, allowMissingColumns=True)
        joined = group_by_bin(packed, num_bins, pass_bytes).applyInArrow(
            attach_sketches, "bin long, members binary, sketches binary"
        )
        return checkpoint(
            group_by_bin(joined, num_bins, pass_bytes).applyInArrow(
                split_bin, "node long, size int, buckets binary"
            )
        )

    hot_keys = checkpoint(
        members.groupBy("key").count().where(col("count") > MAX_MEMBERS).select("key")
    )
    splittable = members.join(hot_keys, "key", "left_anti")
    nodes = checkpoint(members.select("node").distinct())
    pass_bytes = max(num_members / num_passes, nodes.count()) * (
        MEMBER_DTYPE.itemsize + SKETCH_DTYPE.itemsize
    )
    candidate_sequences, _ = split_by_bloom_filter(
        sequences.select("node", "hashes"), nodes, ["node"]
    )
    sketches = checkpoint(
        map_chunks(
            candidate_sequences, "hashes", build_sketches, "bin long, sketches binary"
        )
    )
    unsplit = members.join(hot_keys, "key", "left_semi").selectExpr(
        "node", "size", "unhex(lpad(hex(key), 16, '0'))"
    )
    return (
        reduce(DataFrame.union, map(run_pass, range(num_passes)))
        .distinct()
        .union(unsplit)
    )


def sketch(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one row of 64-bit integers per sequence: its bigram bitmap followed by its maximum multiplicity."""
    num_sequences = len(offsets) - 1
    bitmap_starts = np.repeat(np.arange(num_sequences) * SKETCH_BITS, np.diff(offsets))
    bit_idx = hash_pairs(hashes[:-1], hashes[1:]) // ((1 << 32) // SKETCH_BITS)
    bits = np.zeros(num_sequences * SKETCH_BITS, bool)
    positions = (bitmap_starts[1:] + bit_idx)[bitmap_starts[1:] == bitmap_starts[:-1]]
    bits[positions] = True
    bitmaps = (
        np.packbits(bits).view(np.uint64).reshape(num_sequences, SKETCH_BITS // 64)
    )
    num_bigrams = (np.diff(offsets) - 1).clip(0)
    # Exact counts only help when many bigrams map to the same bits. Otherwise the total bigram count is a sufficient bound.
    is_repetitive = (
        3 * np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64) < 2 * num_bigrams
    )
    positions, counts = np.unique(
        positions[np.repeat(is_repetitive, num_bigrams)], return_counts=True
    )
    max_multiplicity = np.where(is_repetitive, 0, num_bigrams)
    np.maximum.at(max_multiplicity, positions // SKETCH_BITS, counts)
    return np.c_[bitmaps, max_multiplicity.astype(np.uint64)]


def find_candidate_groups(
    keys: np.ndarray,
    sizes: np.ndarray,
    segment: np.ndarray,
    sketches: np.ndarray,
    similarity: Fraction,
) -> np.ndarray:
    """Label each member with the first index in its connected component of candidate pairs.

    Members must be sorted by key and size.
    """
    max_edits = max_allowed_edits(sizes, similarity)
    sort_key = np.cumsum(run_start_mask(keys)) << 32 | sizes
    low = np.searchsorted(sort_key, sort_key - max_edits)
    high = np.searchsorted(sort_key, sort_key, "right")
    sketches, max_multiplicity = sketches[:, :-1].copy(), sketches[:, -1].astype(
        np.int64
    )
    min_overlap = sizes - 1 - 2 * max_edits
    bit_counts = np.bitwise_count(sketches).sum(axis=1, dtype=np.int16)
    labels = np.arange(len(keys))
    pending = np.flatnonzero(segment & (high - low > 1))
    while len(pending):
        pair_counts = (high - low)[pending]
        batch_size = np.searchsorted(np.cumsum(pair_counts), PAIRS_PER_STEP) + 1
        pending_idx, offset = expand_runs(pair_counts[:batch_size])
        longer = pending[pending_idx]
        pending = pending[batch_size:]
        shorter = low[longer] + offset
        is_unmerged = labels[longer] != labels[shorter]
        longer = longer[is_unmerged]
        shorter = shorter[is_unmerged]
        shared_bits = np.bitwise_count(
            sketches.take(longer, 0) & sketches.take(shorter, 0)
        ).sum(axis=1, dtype=np.int16)
        is_candidate = (
            np.maximum(bit_counts[longer], bit_counts[shorter]) - shared_bits
            <= 2 * max_edits[longer]
        )
        is_candidate &= (
            shared_bits
            * np.minimum(max_multiplicity[longer], max_multiplicity[shorter])
            >= min_overlap[longer]
        )
        if is_candidate.any():
            labels = merge_labels(labels, longer[is_candidate], shorter[is_candidate])
            run_ids = np.cumsum(run_start_mask(labels))
            pending = pending[run_ids[low[pending]] != run_ids[high[pending] - 1]]
    return labels
