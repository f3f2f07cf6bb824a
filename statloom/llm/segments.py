"""Generate candidate buckets for an edit-similarity join using partition-based filtering (Li et al. 2011).

A sequence that allows k edits is split into k + 1 segments. At least one segment is unedited, so any similar sequence
of equal or shorter length contains it as a run (a word n-gram) at about the same position. This also yields many
false positives, which are then pruned using sketches of the full sequences.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or

from statloom.llm.batches import (
    group_by_bin,
    pack_by_group,
    run_start_mask,
    find_frequent_values,
    from_binary,
    map_chunks,
    hash_pairs,
    prefilter_keys,
    run_sums,
    mix64,
    to_binary,
)
from statloom.llm.edit_distance import max_allowed_edits
from statloom.llm.sketches import split_buckets
from statloom.session import checkpoint, keeps_only_result

RUNS_PER_BIN = 200_000
# Most words start a run. Each pass shuffles only a subset of the keys to limit disk usage.
RUNS_PER_PASS = 8_000_000
MAX_PASSES = 2
# Hot-key threshold. A key with more runs per batch, or more segments overall, skips pairwise checks and keeps all runs.
CROWD = 64
RUN_DTYPE = np.dtype(
    [
        ("key", "<u8"),
        ("node", "<i8"),
        ("size", "<i4"),
        ("place", "<i4"),
        ("segment", "?"),
        ("crowded", "?"),
    ]
)
# 64-bit shuffle encoding for nearly all runs. The bin id holds the rest of the key, and nodes are offsets from a base.
# Hash collisions add few candidates, since a bin has far fewer runs than its 16 million possible keys.
COMPACT_FIELD_BITS = {"node": 15, "size": 12, "place": 12, "segment": 1, "key": 24}
KEY_MASK = (1 << COMPACT_FIELD_BITS["key"]) - 1
# A batch that spans several files gets one base node id per file, up to this limit.
MAX_BASES = 8


@keeps_only_result
def segment_buckets(sequences: DataFrame, similarity: Fraction) -> DataFrame:
    """Return ``(node, size, buckets)`` rows with one key each, such that every similar pair of sequences shares a key.

    ``sequences`` has ``(node, size, hashes)``, with a 32-bit hash per word stored as bytes, and is read several times.
    Node ids only need to be unique, but shuffle size drops by more than half if co-located rows have nearby ids.
    """
    total_words = sequences.agg(F.sum("size")).first()[0] or 1
    n_passes = min(math.ceil(total_words / RUNS_PER_PASS), MAX_PASSES)
    n_bins = math.ceil(total_words / n_passes / RUNS_PER_BIN)

    def partition_runs(pass_idx: int, batch: pa.RecordBatch) -> tuple:
        packed_chunks = []
        for chunk in _split_on_node_gaps(batch):
            runs = _build_candidate_runs(
                chunk["node"].to_numpy(),
                *from_binary(chunk["hashes"], np.uint32),
                similarity,
                pass_idx,
                n_passes,
            )
            packed_chunks.append(
                _pack_runs(runs, range(pass_idx * n_bins, (pass_idx + 1) * n_bins))
            )
        *metadata, payloads = zip(*packed_chunks)
        return *map(np.concatenate, metadata), pa.concat_arrays(payloads)

    def match_bin(bin_table: pa.Table) -> pa.Table:
        runs = _match_runs(_unpack_runs(bin_table), similarity)
        fields = {name: runs[name].copy() for name in ("node", "size", "segment")}
        return pa.table({"key": _compute_bucket_ids(runs).view(np.int64)} | fields)

    def execute_pass(pass_idx: int) -> DataFrame:
        packed_runs = map_chunks(
            sequences,
            "hashes",
            partial(partition_runs, pass_idx),
            "bin long, brief boolean, base long, runs binary",
        )
        binned = group_by_bin(packed_runs, n_bins, 8 * total_words / n_passes)
        return checkpoint(
            binned.applyInArrow(
                match_bin, "key long, node long, size int, segment boolean"
            )
        )

    matched = reduce(DataFrame.union, map(execute_pass, range(n_passes))).repartition(
        "node"
    )
    members = matched.groupBy("key", "node", "size").agg(
        bool_or("segment").alias("segment")
    )
    return split_buckets(checkpoint(members), sequences, similarity)


def _split_on_node_gaps(batch: pa.RecordBatch) -> list[pa.RecordBatch]:
    """Split a batch at node id gaps too large for the compact encoding, unless that would exceed ``MAX_BASES``."""
    gaps = (
        np.flatnonzero(
            np.abs(np.diff(batch["node"].to_numpy())) >> COMPACT_FIELD_BITS["node"]
        )
        + 1
    )
    return (
        [batch[start:end] for start, end in pairwise([0, *gaps, len(batch)])]
        if len(gaps) < MAX_BASES
        else [batch]
    )


def _build_candidate_runs(
    nodes: np.ndarray,
    hashes: np.ndarray,
    offsets: np.ndarray,
    similarity: Fraction,
    pass_idx: int,
    n_passes: int,
) -> np.ndarray:
    """Build one pass's runs that are segments of their own sequence or may match a segment of a similar, longer one."""
    sizes = np.diff(offsets)
    max_lengths = sizes * similarity.denominator // similarity.numerator
    lengths = np.arange(max_lengths.max(initial=0) + 1)
    max_edits = max_allowed_edits(lengths, similarity)
    widths = np.where(max_edits > 0, lengths // (max_edits + 1), 0)
    candidates = [np.zeros(0, RUN_DTYPE)]
    sequences = to_binary(hashes, offsets)
    for width in np.unique(widths[widths > 0]).tolist():
        prefix_counts = np.cumsum(widths == width)
        needs_width = (prefix_counts[max_lengths] > prefix_counts[sizes - 1]) & (
            sizes >= width
        )
        words, starts = from_binary(sequences.filter(needs_width), np.uint32)
        word_counts = sizes[needs_width]
        # An unedited segment is followed by one segment per later edit, so it starts no nearer the end than the last.
        min_suffix_lengths = np.where(
            widths == width, lengths - max_edits * width, len(lengths)
        )
        min_suffix_lengths = np.minimum.accumulate(min_suffix_lengths[::-1])[::-1]
        run_starts = _select_starts_for_pass(
            words,
            _valid_start_mask(starts, min_suffix_lengths[word_counts], width),
            width,
            pass_idx,
            n_passes,
        )
        run_counts = np.diff(np.searchsorted(run_starts, starts))
        templates = np.zeros(len(word_counts), RUN_DTYPE)
        templates["node"], templates["size"] = nodes[needs_width], word_counts
        position = (run_starts - np.repeat(starts[:-1], run_counts)).astype(np.int32)
        runs = np.repeat(templates, run_counts)
        runs["key"], runs["place"] = _hash_runs(words, run_starts, width), position
        last_segment_start = np.where(
            widths[word_counts] == width, max_edits[word_counts] * width, -1
        ).astype(np.int32)
        runs["segment"] = (position // width * width == position) & (
            position <= np.repeat(last_segment_start, run_counts)
        )
        candidates.append(runs)
    return _concat_runs(candidates)


def _concat_runs(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([runs.view(np.uint8) for runs in arrays]).view(RUN_DTYPE)


def _valid_start_mask(
    offsets: np.ndarray, min_suffix_lengths: np.ndarray, width: int
) -> np.ndarray:
    """Flag the words where an unedited segment can start, with at least ``min_suffix_lengths`` words remaining."""
    sizes = np.diff(offsets)
    n_starts = (sizes - min_suffix_lengths + 1).clip(0)
    is_valid = np.repeat(
        np.tile([True, False], len(sizes)), np.c_[n_starts, sizes - n_starts].ravel()
    )
    # The first segment cannot shift, and the second shifts by at most one word.
    is_valid[offsets[:-1, None] + np.arange(1, width - 1)] = False
    return is_valid


def _select_starts_for_pass(
    words: np.ndarray, is_valid: np.ndarray, width: int, pass_idx: int, n_passes: int
) -> np.ndarray:
    """Select one pass's run starts by hashing each run's first and last word, so a pass computes only its own keys."""
    hashes = hash_pairs(words, np.roll(words, 1 - width))
    return np.flatnonzero(
        is_valid
        & (hashes >= (pass_idx << 32) // n_passes)
        & (hashes <= ((pass_idx + 1) << 32) // n_passes - 1)
    )


def _hash_runs(words: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of the ``width`` words starting at each index in ``at``."""
    keys = np.full(len(at), width << 32, np.uint64)
    for step in range(width):
        keys ^= words[step:].take(at)
        keys *= 0x9E3779B97F4A7C15
    return keys ^ keys >> 32


def _assign_partition_keys(runs: np.ndarray) -> np.ndarray:
    """Return each run's partition key, flagging hot-key runs as ``crowded`` in place.

    A hot key's runs are partitioned by node, except for one that signals to the key's own bin that it is hot.
    """
    partition_keys = runs["key"].copy()
    low_bits = partition_keys.view(np.int64) & 0xFFFF
    candidates = np.flatnonzero((np.bincount(low_bits) > CROWD).take(low_bits))
    hot_idx = candidates[
        np.isin(
            partition_keys[candidates],
            find_frequent_values(partition_keys[candidates], CROWD),
        )
    ]
    runs["crowded"][hot_idx] = True
    rerouted_idx = np.delete(
        hot_idx, np.unique(partition_keys[hot_idx], return_index=True)[1]
    )
    partition_keys[rerouted_idx] = runs["node"][rerouted_idx].view(np.uint64)
    return partition_keys


def _pack_runs(runs: np.ndarray, bins: range) -> tuple:
    """Serialize runs by bin into ``(bin, brief, base, runs)`` columns. Each key's upper 32 bits become its bin id."""
    keys = runs["key"].copy()
    target_bins = ((keys >> 32) * len(bins) >> 32) + bins.start
    runs["key"] = keys = target_bins << 32 | keys & KEY_MASK
    partition_keys = _assign_partition_keys(runs)
    rerouted_idx = np.flatnonzero(partition_keys != keys)
    target_bins[rerouted_idx] = (
        mix64(partition_keys[rerouted_idx]) % len(bins) + bins.start
    )

    nodes = runs["node"].copy()
    base = nodes.min() if len(runs) else 0
    compact = (nodes - base).view(np.uint64)
    needs_full = (
        runs["crowded"]
        | (compact >= 1 << COMPACT_FIELD_BITS["node"])
        | (runs["size"] >= 1 << COMPACT_FIELD_BITS["size"])
    )
    for name, bits in list(COMPACT_FIELD_BITS.items())[1:]:
        compact <<= bits
        compact |= keys & KEY_MASK if name == "key" else runs[name].astype(np.uint64)
    bin_ids, payloads = zip(
        (
            pack_by_group(
                compact.compress(~needs_full), target_bins.compress(~needs_full)
            )
            if needs_full.any()
            else pack_by_group(compact, target_bins)
        ),
        pack_by_group(runs.compress(needs_full), target_bins[needs_full]),
    )
    is_compact = np.repeat([True, False], list(map(len, bin_ids)))
    return (
        np.concatenate(bin_ids),
        is_compact,
        np.full(len(is_compact), base),
        pa.concat_arrays(payloads),
    )


def _unpack_runs(bin_table: pa.Table) -> np.ndarray:
    """Deserialize one bin from :func:`_pack_runs`, dropping most compact runs whose key is unique or has no segment."""
    compact_rows = bin_table.filter(bin_table["brief"])
    compact, offsets = from_binary(compact_rows["runs"], np.uint64)
    full_runs, _ = from_binary(
        bin_table["runs"].filter(~bin_table["brief"].to_numpy()), RUN_DTYPE
    )
    keys = compact.astype(np.uint32) & KEY_MASK
    full_run_keys = full_runs["key"].astype(np.uint32)
    indices = prefilter_keys(
        keys, np.r_[keys.compress(compact & (KEY_MASK + 1) > 0), full_run_keys]
    )
    indices = indices[
        prefilter_keys(
            keys[indices], find_frequent_values(np.r_[keys[indices], full_run_keys], 1)
        )
    ]
    compact = compact.take(indices)
    run_counts = np.diff(np.searchsorted(indices, offsets))
    runs = np.zeros(len(indices), RUN_DTYPE)
    for name, bits in reversed(COMPACT_FIELD_BITS.items()):
        runs[name] = compact & (1 << bits) - 1
        compact >>= bits
    runs["key"] += bin_table["bin"][0].as_py() << 32
    runs["node"] += np.repeat(compact_rows["base"].to_numpy(), run_counts)
    return _concat_runs([runs, full_runs])


def _match_runs(runs: np.ndarray, similarity: Fraction) -> np.ndarray:
    """Return the runs that may align two similar sequences, deduplicated by key and node with segments preferred."""
    order = np.argsort(runs["key"])
    is_group_start = run_start_mask(runs["key"][order])
    runs = runs.take(
        order[~(is_group_start & np.roll(is_group_start, -1)) | runs["crowded"][order]]
    )
    group_ids = np.cumsum(run_start_mask(runs["key"])) - 1
    segments = np.flatnonzero(runs["segment"])
    segment_counts = np.bincount(group_ids[segments], minlength=len(runs))
    first_segment = (np.cumsum(segment_counts) - segment_counts)[group_ids]
    n_segments = segment_counts[group_ids]
    keep_mask = (n_segments > CROWD) | np.isin(group_ids, group_ids[runs["crowded"]])

    node, size, position = (
        runs[field].astype(np.int64) for field in ("node", "size", "place")
    )
    max_edits = max_allowed_edits(size, similarity)
    segments_before = position // (size // (max_edits + 1)).clip(1)
    segments_after = max_edits - segments_before
    probe_idx = np.flatnonzero(~keep_mask)
    for i in range(n_segments[probe_idx].max(initial=0)):
        probe_idx = probe_idx[n_segments[probe_idx] > i]
        segment_idx = segments[first_segment[probe_idx] + i]
        size_diff = size[segment_idx] - size[probe_idx]
        shift = position[segment_idx] - position[probe_idx]
        # Some unedited segment has no more edits than segments on either side of it, and each side needs at least
        # as many edits as its length difference.
        is_match = (np.abs(shift) <= segments_before[segment_idx]) & (
            np.abs(size_diff - shift) <= segments_after[segment_idx]
        )
        is_match &= (size_diff >= 0) & (node[segment_idx] != node[probe_idx])
        keep_mask[probe_idx[is_match]] = keep_mask[segment_idx[is_match]] = True

    runs = runs.compress(keep_mask)
    runs = runs.take(np.lexsort((~runs["segment"], runs["node"], runs["key"])))
    return runs.compress(run_start_mask(runs["key"]) | run_start_mask(runs["node"]))


def _compute_bucket_ids(runs: np.ndarray) -> np.ndarray:
    """Compute each matched run's bucket id by hashing its key's node set, so keys shared by near-duplicates merge.

    A hot key also has nodes in other bins, so its bucket id is a hash of the key itself.
    """
    offsets = np.r_[np.flatnonzero(run_start_mask(runs["key"])), len(runs)]
    node_set_hashes = run_sums(
        mix64(runs["node"].view(np.uint64) + 0x9E3779B97F4A7C15), offsets
    )
    bucket_ids = np.where(
        run_sums(runs["crowded"], offsets) > 0,
        mix64(runs["key"][offsets[:-1]]),
        node_set_hashes,
    )
    return np.repeat(bucket_ids, np.diff(offsets))
