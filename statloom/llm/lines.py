"""Remove exact and near-duplicate lines, verifying matches by edit distance.

SimHash (Charikar 2002) puts close duplicates in high-precision buckets, where one comparison per line links them. It
misses many pairs near the threshold, so lines are also bucketed by segment, which has no false negatives.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    first,
    inline,
    monotonically_increasing_id,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    when,
)

from statloom.llm.batches import (
    SMALL_BATCH_CONFIG,
    FlatWords,
    DictionaryEncodedWords,
    distinct_pairs,
    freeze_imports,
    from_binary,
    map_chunks,
    counts_to_offsets,
    run_sums,
    mix64,
    to_binary,
    expand_runs,
)
from statloom.llm.corpus import (
    WHITESPACE_CHARS,
    packed,
    index_range,
    select_texts,
    deduplicate_by_doc_id,
)
from statloom.llm.edit_distance import EditSimilarity
from statloom.llm.linking import similar_groups
from statloom.llm.segments import segment_buckets
from statloom.llm.sieve import bloom_filter_join, split_by_bloom_filter
from statloom.session import (
    checkpoint,
    coalesce_small_splits,
    keeps_only_result,
    random_keys,
    release_checkpoints,
    with_settings,
)

# The hyperplanes are sparse (Li et al. 2006): each block samples about this many of a line's words, and at most half.
MIN_VOTING_WORDS = 8
# A block is informative if its sampled words total this many bytes, or half of the line's bytes. Other blocks would
# match on stop words such as "the" and "of".
MIN_INFORMATIVE_BYTES = 20
# Runs of up to MAX_SHORT_RUN_LENGTH votes use 4-bit counters. The mask selects the lowest bit of each counter.
MAX_SHORT_RUN_LENGTH = 15
NIBBLE_LOW_BIT_MASK = 0x1111111111111111
LINE_KEY = ("doc_id", "line")
ASCII_LOWER = bytes(range(256)).lower()
ASCII_SYMBOLS = bytes(
    code
    for code in range(128)
    if not chr(code).isalnum() and chr(code) not in string.whitespace
)


def extract_normalized_words(lines: pa.Array) -> DictionaryEncodedWords:
    """Split lines into lowercase words, keeping only letters, marks and digits. Lines must not contain ``\\n``."""

    def apply_where(
        mask: pa.Array, texts: pa.Array, transform: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        return pc.replace_with_mask(texts, mask, transform(texts.filter(mask)))

    def strip_symbols(texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts)
        words = pc.ascii_trim(word_lists.flatten(), string.punctuation)
        non_alnum = pc.invert(pc.utf8_is_alnum(words))
        words = apply_where(
            non_alnum,
            words,
            lambda subset: pc.replace_substring_regex(subset, r"[^\pL\pM\pN]", ""),
        )
        return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, words), " ")

    def normalize_non_ascii(texts: pa.Array) -> pa.Array:
        texts = pc.utf8_lower(texts)
        return apply_where(
            pc.match_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]"),
            texts,
            strip_symbols,
        )

    lines = apply_where(
        pc.invert(pc.string_is_ascii(lines)),
        lines.cast(pa.string()),
        normalize_non_ascii,
    )
    terminated = pc.binary_join_element_wise(lines, "", "\n")
    return FlatWords.of_lines(
        from_binary(terminated, np.uint8)[0]
        .tobytes()
        .translate(ASCII_LOWER, ASCII_SYMBOLS)
    )


def simhash(
    words: DictionaryEncodedWords, vocab_hashes: np.ndarray, blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's fingerprint as ``blocks`` 64-bit blocks, and a mask of the informative blocks.

    Each bit is a majority vote over distinct words, whose hashes come from ``vocab_hashes``. Fingerprints with a
    Hamming distance below the number of blocks match on at least one whole block. Many other pairs do too, because a
    changed word only affects the blocks that sample it. Blocks can therefore be wide enough to avoid collisions between
    unrelated lines at any corpus size.
    """
    n_lines = len(words.counts)
    # Each word gets a 32-bit key whose lowest six bits hold its length.
    lengths = np.minimum(pc.binary_length(words.vocabulary).to_numpy(), 63).astype(
        np.uint32
    )
    line_ids, word_keys = distinct_pairs(
        words.owners, (vocab_hashes.astype(np.uint32) << 6 | lengths).take(words.codes)
    )
    word_keys = word_keys.astype(np.uint32)
    offsets = np.searchsorted(line_ids, np.arange(n_lines + 1))
    min_bytes = (run_sums(word_keys & 63, offsets) / 2).clip(1, MIN_INFORMATIVE_BYTES)
    sample_thresholds = (MIN_VOTING_WORDS << 32) // np.maximum(
        np.diff(offsets), 2 * MIN_VOTING_WORDS
    )
    sample_thresholds = np.repeat(sample_thresholds.astype(np.uint32), np.diff(offsets))
    # A word's sampling values are evenly spaced, so a changed word never affects more than its share of the blocks.
    sample_values = word_keys * 0x9E3779B1
    stride = (word_keys >> 6 | 1) << 32 - (blocks - 1).bit_length()

    fingerprints = np.zeros((n_lines, blocks), np.uint64)
    is_informative = np.zeros((n_lines, blocks), bool)
    for block, seed in enumerate(mix64(np.arange(1, blocks + 1, dtype=np.uint64))):
        sample_values += stride
        sampled = np.flatnonzero(sample_values < sample_thresholds)
        sampled_keys = word_keys.take(sampled).astype(np.uint64)
        bounds = np.searchsorted(sampled, offsets)
        fingerprints[:, block] = _bitwise_majority(
            mix64(sampled_keys + seed), bounds[:-1]
        )
        is_informative[:, block] = run_sums(sampled_keys & 63, bounds) >= min_bytes
    return fingerprints, is_informative


def _bitwise_majority(votes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each run of 64-bit votes. Short runs count 16 bit positions at once."""
    bounds = np.append(starts, len(votes))
    run_lengths = np.diff(bounds)
    bias = (7 - run_lengths // 2).astype(np.uint64) * NIBBLE_LOW_BIT_MASK
    result = np.zeros(len(starts), np.uint64)
    for bit in range(4):
        bit_counts = run_sums(votes >> bit & NIBBLE_LOW_BIT_MASK, bounds)
        result |= ((bit_counts + bias) >> 3 & NIBBLE_LOW_BIT_MASK) << bit
    if len(long_runs := np.flatnonzero(run_lengths > MAX_SHORT_RUN_LENGTH)):
        positions = np.arange(run_lengths.max())
        sizes = run_lengths[long_runs, None]
        padded = votes.take(starts[long_runs, None] + positions, mode="clip") * (
            positions < sizes
        )
        bit_counts = (
            np.unpackbits(padded.view(np.uint8))
            .reshape(len(long_runs), -1, 64)
            .sum(axis=1, dtype=np.int32)
        )
        result[long_runs] = np.packbits(2 * bit_counts > sizes).view(np.uint64)
    return result


def dedup_lines(docs: DataFrame, similarity: float = 0.8, blocks: int = 8) -> DataFrame:
    """Deduplicate lines across all documents and return ``(doc_id, n_lines, n_removed, removed_lines, text)``.

    Lines are split on ``\\n``, numbered from 0 and compared by their words, ignoring case and punctuation. Two lines
    are linked if they are equal after normalization or their word edit similarity is at least ``similarity``. Only the
    first line of each connected component is kept, by id and line number, even within one document. The number of
    SimHash ``blocks`` affects performance only, not the result.

    Lines without a letter or digit are always kept. Null text stays null and, like empty text, has no lines. Null and
    duplicate ids are handled as in :func:`deduplicate_by_doc_id`, other columns are ignored, and empty input produces
    an empty result.
    """
    return _rewrite_documents(docs.select("doc_id", "text"), similarity, blocks).drop(
        "row"
    )


def drop_repeated_lines(
    docs: DataFrame, similarity: float = 0.8, blocks: int = 8
) -> DataFrame:
    """Deduplicate lines as in :func:`dedup_lines`, keeping all columns. Documents that become blank are dropped."""
    remaining = _rewrite_documents(docs, similarity, blocks).where(
        (col("n_removed") == 0) | col("text").rlike(f"[^{WHITESPACE_CHARS}]")
    )
    return remaining.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _rewrite_documents(docs: DataFrame, similarity: float, blocks: int) -> DataFrame:
    if not 0 < similarity <= 1 or blocks < 1:
        raise ValueError(
            "The similarity must lie between 0 and 1, and a fingerprint needs a block."
        )
    docs = deduplicate_by_doc_id(docs)
    with random_keys(docs.sparkSession), with_settings(
        docs.sparkSession, SMALL_BATCH_CONFIG
    ):
        duplicates = _find_repeated_lines(
            select_texts(docs), Fraction(similarity).limit_denominator(10_000), blocks
        )
    text = col("row.text")
    removed = coalesce("removed_lines", array().cast("array<int>"))

    def build_result(lines: Column) -> Column:
        remaining_lines = F.transform(
            array_except(index_range(size(lines)), removed), lambda i: lines[i]
        )
        return struct(
            when(text != "", size(lines)).otherwise(0).cast("long").alias("n_lines"),
            size(removed).cast("long").alias("n_removed"),
            removed.alias("removed_lines"),
            when(size(removed) > 0, array_join(remaining_lines, "\n"))
            .otherwise(text)
            .alias("text"),
        )

    # A generator is evaluated once, whereas a filter on a plain projection would recompute the text.
    result = inline(F.transform(array(split(text, "\n")), build_result))
    return bloom_filter_join(
        packed(docs).drop("text"), duplicates, ["doc_id"], "left"
    ).select("doc_id", result, "row")


@keeps_only_result
def _find_repeated_lines(
    docs: DataFrame, similarity: Fraction, blocks: int
) -> DataFrame:
    """Return ``(doc_id, removed_lines)`` for documents with at least one line to remove."""

    def fingerprint_lines(batch: pa.RecordBatch) -> tuple:
        lines = pc.split_pattern(batch["text"], "\n")
        doc_idx, line_idx = expand_runs(lines.value_lengths().to_numpy())
        words = extract_normalized_words(lines.flatten())
        vocab_hashes = words.vocabulary_hashes()
        nonempty = np.flatnonzero(words.counts)
        sizes = words.counts[nonempty]
        word_hashes = vocab_hashes.take(words.codes)
        starts = words.offsets[nonempty]
        positional_hashes = mix64(
            word_hashes
            + (np.arange(len(word_hashes)) - np.repeat(starts, sizes)).view(np.uint64)
        )
        digests = np.add.reduceat(positional_hashes, starts)
        fingerprints, is_informative = (
            values[nonempty] for values in simhash(words, vocab_hashes, blocks)
        )
        # If adding a single word already drops a line below the threshold, it can only match exact duplicates.
        is_informative[
            sizes * similarity.denominator < (sizes + 1) * similarity.numerator
        ] = False
        buckets = to_binary(
            fingerprints[is_informative], counts_to_offsets(is_informative.sum(axis=1))
        )
        hashes = to_binary(word_hashes.astype(np.uint32), counts_to_offsets(sizes))
        freeze_imports()
        return (
            batch["doc_id"].take(doc_idx[nonempty]),
            line_idx[nonempty],
            digests.view(np.int64),
            sizes,
            buckets,
            hashes,
        )

    def hash_words(batch: pa.RecordBatch) -> tuple:
        words = extract_normalized_words(batch["text"])
        return batch["node"], to_binary(words.hashes(), words.offsets)

    def add_line_keys(nodes: DataFrame) -> DataFrame:
        """Join each node to the ``doc_id`` and ``line`` of its first occurrence, and checkpoint the result."""
        return checkpoint(
            bloom_filter_join(
                coalesce_small_splits(line_nodes).select("node", *LINE_KEY),
                nodes,
                ["node"],
            )
        )

    def load_items(nodes: DataFrame) -> DataFrame:
        line_keys = add_line_keys(checkpoint(nodes))
        candidate_docs, _ = split_by_bloom_filter(docs, line_keys, ["doc_id"])
        lines = candidate_docs.select(
            "doc_id", posexplode_outer(split("text", "\n")).alias("line", "text")
        )
        candidate_lines = bloom_filter_join(
            lines, line_keys, ["doc_id", "line"]
        ).select("node", "text")
        return map_chunks(candidate_lines, "text", hash_words, "node long, item binary")

    schema = (
        "doc_id long, line int, digest long, size int, buckets binary, hashes binary"
    )
    # Identify lines by sequential ids, which take a quarter of the shuffle space of their digests.
    line_hashes = map_chunks(docs, "text", fingerprint_lines, schema, weight=4)
    fingerprinted = checkpoint(
        line_hashes.withColumn("node", monotonically_increasing_id())
    )
    singletons, first_occurrences, exact_counts = _resolve_exact_duplicates(
        coalesce_small_splits(fingerprinted)
    )
    distinct_lines = singletons.unionByName(
        coalesce_small_splits(first_occurrences, alone=False)
    )
    segments = segment_buckets(
        distinct_lines.select("node", "size", "hashes"), similarity
    )
    line_nodes = checkpoint(distinct_lines.drop("hashes"))
    # The word hashes are as large as the corpus, so release them to free space for the comparisons.
    release_checkpoints(fingerprinted, first_occurrences)
    buckets = (
        coalesce_small_splits(line_nodes)
        .select(*segments.columns)
        .union(coalesce_small_splits(segments, alone=False))
    )
    linked = add_line_keys(
        similar_groups(buckets, load_items, EditSimilarity(similarity))
    )
    representatives = (
        linked.groupBy("component")
        .agg(F.min(struct(*LINE_KEY)).alias("first"))
        .select("first.*")
    )

    duplicate_counts = exact_counts.union(
        _count_duplicate_memberships(linked, representatives)
    ).repartition("doc_id")
    removed = (
        duplicate_counts.groupBy(*LINE_KEY)
        .agg(F.sum("losses").alias("losses"))
        .where("losses > 0")
    )
    return removed.groupBy("doc_id").agg(
        sort_array(collect_list("line")).alias("removed_lines")
    )


def _resolve_exact_duplicates(
    fingerprinted: DataFrame,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Deduplicate lines by digest.

    Return the lines that occur once, the checkpointed first occurrences of all other lines, and the
    :func:`_count_duplicate_memberships` rows for those other lines.
    """
    duplicate_digests = (
        fingerprinted.groupBy("digest").count().where("count > 1").select("digest")
    )
    candidates, singletons = split_by_bloom_filter(
        fingerprinted, checkpoint(duplicate_digests), ["digest"]
    )
    aggs = {name: first(name).alias(name) for name in ("size", "buckets", "hashes")}
    first_occurrences = candidates.groupBy("digest").agg(
        F.min(struct(*LINE_KEY)).alias("first"), *aggs.values()
    )
    first_occurrences = checkpoint(
        first_occurrences.select(
            "first.*", *aggs, (-1 - monotonically_increasing_id()).alias("node")
        )
    )
    return (
        singletons.drop("digest"),
        first_occurrences,
        checkpoint(_count_duplicate_memberships(candidates, first_occurrences)),
    )


def _count_duplicate_memberships(
    members: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Return ``(doc_id, line, losses)`` rows that sum, per line, to the number of groups in which it is not first.

    Unlike joining members to their group's first line, this needs no skew handling for very large groups.
    """
    return members.selectExpr(*LINE_KEY, "1 as losses").union(
        first_occurrences.selectExpr(*LINE_KEY, "-1 as losses")
    )
