"""Shared helpers for corpus operators: document id deduplication, word tokenization and span removal."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    translate,
    when,
)

from statloom.llm.sieve import split_by_bloom_filter
from statloom.operators.ordering import ascending, first_k_per_group
from statloom.session import checkpoint

# Word separators, as the body of a regex character class: space, tab, and ASCII line and page breaks.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def packed(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, text, row)``, nesting all columns in ``row`` to avoid collisions with operator columns."""
    return docs.select(col("doc_id").cast("long"), "text", struct("*").alias("row"))


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, for operators whose results refer to documents by id.

    Rows with a null id are dropped. Among rows with the same id, the one whose text sorts first is kept.
    All ids are shuffled, but texts are shuffled only if :func:`split_by_bloom_filter` flags a possible duplicate id.
    """
    valid_docs = docs.where(col("doc_id").isNotNull())
    duplicate_ids = (
        valid_docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    if not duplicate_ids.count():
        return valid_docs
    candidates, unique_docs = split_by_bloom_filter(
        packed(valid_docs), checkpoint(duplicate_ids), ["doc_id"]
    )
    deduplicated = first_k_per_group(
        candidates, 1, ["text", ascending(to_json("row"))], ["doc_id"]
    )
    return unique_docs.select("row.*").union(deduplicated.select("row.*"))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings."""
    return docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def join_on_doc_id(
    docs: DataFrame, annotations_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to a narrow table that grows with the corpus, using a shuffle hash join to avoid sorting texts."""
    return docs.join(annotations_df.hint("shuffle_hash"), "doc_id", how)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark would otherwise recompute it per element in a lambda."""
    return transform(array(value), body)[0]


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def words(text: Column, separators: str = WHITESPACE_CHARS) -> Column:
    """Split text on the separator characters into an array of non-empty words."""
    return regexp_extract_all(text, lit(f"[^{separators}]+"), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z. Pure ASCII text uses Spark's much faster ``lower``."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def merge_spans(spans: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge each document's ``(doc_id, start, length)`` spans into ``(doc_id, spans, n_covered, *aggregates)``.

    The output spans are disjoint ``(start, end)`` pairs. A row with a null length covers nothing.
    """
    end = col("start") + col("length")
    preceding = (
        Window.partitionBy("doc_id")
        .orderBy("start", "length")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    clipped = spans.withColumns(
        {"end": end, "fresh": greatest("start", F.max(end).over(preceding))}
    )
    adds_words = col("fresh") < col("end")
    return clipped.groupBy("doc_id").agg(
        sort_array(
            collect_list(when(adds_words, struct(col("fresh").alias("start"), "end")))
        ).alias("spans"),
        F.sum(when(adds_words, col("end") - col("fresh")).otherwise(0)).alias(
            "n_covered"
        ),
        *aggregates,
    )


def remove_word_spans(
    text: Column, spans: Column, separators: str = WHITESPACE_CHARS
) -> Column:
    """Remove the words in the disjoint spans and their trailing separators, leaving all other text unchanged."""

    def join_remaining(tokens: Column) -> Column:
        covered = flatten(
            transform(spans, lambda span: sequence(span["start"], span["end"] - 1))
        )
        return array_join(
            transform(
                array_except(index_range(size(tokens)), covered), lambda i: tokens[i]
            ),
            "",
        )

    leading_separators = regexp_extract(text, f"^[{separators}]*", 0)
    tokens = regexp_extract_all(text, lit(f"[^{separators}]+[{separators}]*"), 0)
    return when(
        size(spans) > 0, concat(leading_separators, let(tokens, join_remaining))
    ).otherwise(text)
