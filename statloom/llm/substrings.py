"""Exact substring deduplication across documents, using prefix-partitioned suffix trees."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    row_number,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from statloom.llm.batches import (
    DictionaryEncodedWords,
    run_start_mask,
    map_chunks,
    counts_to_offsets,
    to_binary,
    expand_runs,
    window_hashes,
)
from statloom.llm.corpus import (
    merge_spans,
    select_texts,
    deduplicate_by_doc_id,
    remove_word_spans,
    words,
)
from statloom.llm.sieve import bloom_filter_join
from statloom.llm.skew import SaltedGroups
from statloom.llm.suffix_trees import find_repeated_suffixes
from statloom.session import checkpoint, keeps_only_result, release_checkpoints


def find_maximal_repeats(
    docs: DataFrame, min_words: int = 50, group_size: int = 200_000
) -> DataFrame:
    """Find passages that also occur in a document with a smaller id.

    Returns ``(doc_id, start, length, source_id, source_start)``. Words are compared without normalisation and offsets
    are zero-based. A passage has at least ``min_words`` words and extends as long as its sliding windows of that length
    first occur at consecutive positions in the same source. Passages with different sources may overlap. Repeats within
    a single document are ignored. ``group_size`` is the number of suffixes a task holds in memory at once and does not
    affect the result.

    Null and short texts have no repeats. Null and duplicate ids are handled as in :func:`deduplicate_by_doc_id`, other
    columns are ignored, and empty input gives an empty result.
    """
    return _find_repeats(
        select_texts(deduplicate_by_doc_id(docs)), min_words, group_size
    )


def dedup_substrings(
    docs: DataFrame, min_words: int = 50, group_size: int = 200_000
) -> DataFrame:
    """Remove the passages found by :func:`find_maximal_repeats` from each document.

    Returns ``(doc_id, n_words, n_removed, text)`` for every document. Repeats are detected in the original input, not
    in the text left after removal. Remaining words keep their spacing, and null text becomes an empty string.
    """
    docs = select_texts(deduplicate_by_doc_id(docs))
    duplicate_spans = checkpoint(
        merge_spans(_find_repeats(docs, min_words, group_size))
    )
    return bloom_filter_join(docs, duplicate_spans, ["doc_id"], "left").select(
        "doc_id",
        size(words(col("text"))).cast("long").alias("n_words"),
        zeroifnull("n_covered").alias("n_removed"),
        remove_word_spans(col("text"), col("spans")).alias("text"),
    )


@keeps_only_result
def _find_repeats(docs: DataFrame, width: int, group_size: int) -> DataFrame:
    """Find cross-document repeats of at least ``width`` words.

    Exact duplicate documents and unique passages are excluded from the suffix trees, which keeps the trees small
    without affecting the result.
    """
    if width < 1 or group_size < 1:
        raise ValueError("A repeat needs a word, and a group a suffix.")
    schema = "doc_id long, n_words int, digest binary, anchors array<struct<anchor: long, first: int, last: int>>"
    fingerprints = checkpoint(
        map_chunks(
            docs, "text", lambda batch: _compute_anchors(batch, width), schema
        ).where("size(anchors) > 0")
    )
    by_digest = SaltedGroups(fingerprints, ["digest"], ["doc_id"])
    originals = checkpoint(
        by_digest.summary(source_id=F.min("doc_id"), runs=F.first("anchors"))
    )
    duplicates = by_digest.join(originals).where("doc_id > source_id")
    doc_repeats = checkpoint(
        duplicates.selectExpr(
            "doc_id",
            "0 as start",
            "n_words as length",
            "source_id",
            "0 as source_start",
        )
    )

    by_anchor = SaltedGroups(
        originals.selectExpr("source_id as doc_id", "inline(runs)"),
        ["anchor"],
        ["doc_id"],
    )
    shared_anchors = by_anchor.join(
        by_anchor.summary(shared=F.min("doc_id") < F.max("doc_id")).where("shared")
    )
    runs = checkpoint(
        shared_anchors.groupBy("doc_id").agg(
            sort_array(collect_list(struct("first", "last"))).alias("runs")
        )
    )
    release_checkpoints(fingerprints, originals)
    schema = "doc_id long, start int, suffixes int, words binary"
    candidates = bloom_filter_join(docs, runs, ["doc_id"])
    passages = checkpoint(
        map_chunks(
            candidates, "text", lambda batch: _extract_passages(batch, width), schema
        )
    )

    alignment_cols = ("doc_id", "source_id", "shift")
    aligned = find_repeated_suffixes(passages, width, group_size).withColumn(
        "shift", expr("source_start - start")
    )
    # Gaps and islands: start minus row number is constant within a run of consecutive starts.
    run_id = col("start") - row_number().over(
        Window.partitionBy(*alignment_cols).orderBy("start")
    )
    by_run = aligned.withColumn("run", run_id).groupBy(*alignment_cols, "run")
    passage_repeats = by_run.agg(
        F.min("start").alias("start"),
        (count("*") + width - 1).cast("int").alias("length"),
    )
    return doc_repeats.union(
        passage_repeats.selectExpr(
            "doc_id", "start", "length", "source_id", "start + shift"
        )
    )


def _compute_anchors(batch: pa.RecordBatch, width: int) -> tuple:
    """Compute each document's digest and its runs of consecutive windows with the same anchor.

    A window's anchor is the minimum hash of its shorter n-grams (winnowing, Schleimer et al. 2003). Identical windows
    have the same anchor, so a window whose anchor appears in no other document cannot be a repeat.
    """
    doc_words = DictionaryEncodedWords.of(batch["text"])
    hashes = doc_words.hashes()
    span = max(2 * width // 5, 1)
    min_hashes = window_hashes(hashes, span)
    num_ngrams = 1
    while step := min(num_ngrams, width - span):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step
        num_ngrams = num_ngrams + step

    doc_idx, start = expand_runs(np.maximum(doc_words.counts - width + 1, 0))
    anchor = min_hashes[doc_words.offsets[doc_idx] + start].view(np.int64)
    is_run_start = run_start_mask(anchor) | (start == 0)
    first = np.flatnonzero(is_run_start)
    last = np.flatnonzero(np.roll(is_run_start, -1))
    runs = pa.StructArray.from_arrays(
        [anchor[first], start[first], start[last]], ["anchor", "first", "last"]
    )
    runs_per_doc = pa.ListArray.from_arrays(
        counts_to_offsets(np.bincount(doc_idx[first], minlength=len(batch))), runs
    )
    digests = [
        xxhash.xxh3_128_digest(hashes[begin:end])
        for begin, end in pairwise(doc_words.offsets)
    ]
    return batch["doc_id"], doc_words.counts, digests, runs_per_doc


def _extract_passages(batch: pa.RecordBatch, width: int) -> tuple:
    """Extract the word hashes covered by each document's sorted window ``runs``, merging adjacent runs."""
    doc_words = DictionaryEncodedWords.of(batch["text"])
    doc_idx, _ = expand_runs(batch["runs"].value_lengths().to_numpy())
    first, last = (field.to_numpy() for field in batch["runs"].flatten().flatten())
    is_passage_start = run_start_mask(doc_idx) | (first != np.roll(last, 1) + 1)
    doc_idx = doc_idx[is_passage_start]
    first = first[is_passage_start]
    last = last[np.roll(is_passage_start, -1)]
    passage_idx, word_idx = expand_runs(lengths := last - first + width)
    hashes = doc_words.hashes()[
        (doc_words.offsets[doc_idx] + first)[passage_idx] + word_idx
    ]
    return (
        batch["doc_id"].take(doc_idx),
        first,
        last - first + 1,
        to_binary(hashes, counts_to_offsets(lengths)),
    )
