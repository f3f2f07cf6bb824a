"""Detect benchmark contamination in training documents with a broadcast n-gram join, using native Spark operations."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    col,
    collect_set,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    to_json,
    transform,
    when,
    xxhash64,
)

from statloom.llm.corpus import (
    ascii_lower,
    merge_spans,
    packed,
    index_range,
    select_texts,
    deduplicate_by_doc_id,
    remove_word_spans,
    words,
)
from statloom.llm.sieve import bloom_filter_join
from statloom.session import checkpoint, keeps_only_result

# Every non-alphanumeric ASCII character separates words. Applied after lowercasing A-Z.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
BROADCAST_BYTES = 64 << 20
NGRAM_OVERHEAD_BYTES = 80


def extract_normalized_words(text: Column) -> Column:
    """Tokenize and normalize text so that matching ignores ASCII case, whitespace and punctuation."""
    return words(ascii_lower(text), SEPARATORS)


def build_benchmark_ngrams(benchmark: DataFrame, n: int) -> DataFrame:
    """Return the distinct n-grams as ``(key, size, gram, item_ids)``. An item under ``n`` words is a single n-gram."""
    items = benchmark.select(
        "item_id", extract_normalized_words(col("text")).alias("words")
    ).where("size(words) > 0")
    starts = index_range(greatest(size("words") - (n - 1), lit(1)))
    windows = items.select("*", explode(starts).alias("start")).select(
        "item_id", F.slice("words", col("start") + 1, n).alias("words")
    )
    ngrams = windows.groupBy("words").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return ngrams.select(
        xxhash64(_word_hashes()).alias("key"),
        size("words").alias("size"),
        array_join("words", " ").alias("gram"),
        "item_ids",
    )


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, n: int = 13, max_share: float = 0.05
) -> DataFrame:
    """Report each document's n-gram overlap with a ``benchmark`` of ``(item_id, text)``.

    Returns ``(doc_id, n_words, n_hit, item_ids, spans, contaminated)``. A word matches if it is part of an occurrence
    of ``n`` consecutive words from an item, or of an entire shorter item. ``spans`` holds the positions of matched
    words, and a document is contaminated if they make up at least ``max_share`` of its words.
    N-grams are joined by hash and each match is verified against the words. Texts are not shuffled: the n-grams are
    broadcast, and are sharded if their estimated size exceeds ``BROADCAST_BYTES``, with one corpus scan per shard.

    Null and blank texts have no words, in both documents and items. Duplicate items count once, and an item with a
    null id still matches but is omitted from ``item_ids``. Null and duplicate document ids are handled as in
    :func:`deduplicate_by_doc_id`. Extra columns are ignored. An empty benchmark matches nothing, and an empty corpus
    returns no rows.
    """
    return _build_contamination_report(
        deduplicate_by_doc_id(docs), benchmark, n, max_share
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, n: int = 13, max_share: float = 0.05
) -> DataFrame:
    """Drop the documents flagged by :func:`detect_contamination` and return the rest unchanged."""
    docs = deduplicate_by_doc_id(docs)
    contaminated_ids = checkpoint(
        _build_contamination_report(docs, benchmark, n, max_share)
        .where("contaminated")
        .select("doc_id")
    )
    return bloom_filter_join(
        packed(docs), contaminated_ids, ["doc_id"], "left_anti"
    ).select("row.*")


def remove_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, n: int = 13
) -> DataFrame:
    """Return all documents, with the words matched by :func:`detect_contamination` removed from their texts."""
    docs = deduplicate_by_doc_id(docs)
    matched_spans = checkpoint(
        _build_contamination_report(docs, benchmark, n, 0.0)
        .where("contaminated")
        .select("doc_id", "spans")
    )
    cleaned = col("row").withField(
        "text", remove_word_spans(col("text"), col("spans"), SEPARATORS)
    )
    return (
        bloom_filter_join(packed(docs), matched_spans, ["doc_id"], "left")
        .select(cleaned.alias("row"))
        .select("row.*")
    )


def _word_hashes() -> Column:
    return transform("words", lambda word: xxhash64(word))


@keeps_only_result
def _build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, n: int, max_share: float
) -> DataFrame:
    if n < 1:
        raise ValueError("A window needs at least one word.")
    ngrams = checkpoint(build_benchmark_ngrams(benchmark, n))
    row_bytes = (
        octet_length("gram") + octet_length(to_json("item_ids")) + 8 * size("item_ids")
    )
    total_bytes, ngram_sizes = ngrams.agg(
        F.sum(row_bytes + NGRAM_OVERHEAD_BYTES), collect_set("size")
    ).first()
    num_shards = math.ceil((total_bytes or 1) / BROADCAST_BYTES)
    shards = (
        ngrams.where(pmod("key", lit(num_shards)) == shard_id)
        for shard_id in range(num_shards)
    )
    matches = reduce(
        DataFrame.union,
        [
            checkpoint(
                _find_ngram_matches(
                    select_texts(docs), shard, sorted(ngram_sizes) or [n]
                )
            )
            for shard in shards
        ],
    )

    item_ids = sort_array(array_distinct(flatten(collect_set("item_ids"))))
    merged = merge_spans(
        matches,
        F.max("n_words").cast("long").alias("n_words"),
        item_ids.alias("item_ids"),
    )
    n_hit = col("n_covered")
    threshold = Fraction(max_share).limit_denominator(10_000)
    is_contaminated = (n_hit > 0) & (
        n_hit * threshold.denominator >= col("n_words") * threshold.numerator
    )
    return merged.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        "item_ids",
        "spans",
        is_contaminated.alias("contaminated"),
    )


def _find_ngram_matches(
    docs: DataFrame, ngrams: DataFrame, ngram_sizes: Sequence[int]
) -> DataFrame:
    """Return ``(doc_id, n_words, start, length, item_ids)`` per match, plus null-length rows to keep every document."""
    # Generator output is evaluated only once, so explode lets the windows below share each array without copying it.
    tokenized = docs.select(
        "doc_id", explode(array(extract_normalized_words(col("text")))).alias("words")
    )
    hashed = tokenized.select(
        "*",
        size("words").alias("n_words"),
        explode(array(_word_hashes())).alias("hashes"),
    )
    starts = hashed.withColumn(
        "start", explode(index_range(greatest("n_words", lit(1))))
    )
    windows = starts.withColumn("width", explode(lit(list(ngram_sizes))))

    def slice_window(column: str) -> Column:
        return F.slice(column, col("start") + 1, col("width"))

    joined = windows.join(
        broadcast(ngrams), xxhash64(slice_window("hashes")) == col("key"), "left"
    )
    candidates = joined.where("key is not null or start = 0")
    is_exact_match = array_join(slice_window("words"), " ") == col("gram")
    return candidates.select(
        "doc_id",
        "n_words",
        "start",
        when(is_exact_match, col("size")).alias("length"),
        when(is_exact_match, col("item_ids")).alias("item_ids"),
    )
