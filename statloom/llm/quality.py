"""Compute text quality metrics and a bitmask of failed rules using native Spark expressions.

Metrics are computed once. A separate, versioned policy decides which failures reject a document, so policies can be
changed, compared or ablated using only the stored metrics table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from statloom.functions import total
from statloom.llm.corpus import WHITESPACE_CHARS, let, packed, index_range, words

REPEAT_WINDOW = 8
SYMBOL_PATTERN = "[#*$%&|<>]"
# Common English insults. Other languages and domains need their own list.
INSULTS = (
    "asshole",
    "bastard",
    "clown",
    "cretin",
    "disgusting",
    "dumbass",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "trash",
    "worthless",
)


@dataclass(frozen=True)
class QualityRule:
    """A SQL predicate on the metrics that is true for failing documents. Bits are never reused for other rules."""

    bit: int
    name: str
    fails: str


RULES = (
    QualityRule(0, "too_short", "n_words < 20"),
    QualityRule(1, "repeated_phrases", "100 * n_repeat_words > 30 * n_words"),
    QualityRule(2, "symbols", "100 * n_symbols > 10 * n_words"),
    QualityRule(3, "repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    QualityRule(
        4, "word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"
    ),
    QualityRule(5, "shouting", "100 * n_capitals > 50 * n_letters"),
    QualityRule(6, "few_letters", "100 * n_letters < 50 * word_chars"),
    QualityRule(7, "insults", "n_insults >= 2 and 1000 * n_insults >= 2 * n_words"),
)


@dataclass(frozen=True)
class QualityPolicy:
    """The rules a document must pass. Never change a published version; add a new one instead."""

    version: str
    rules: tuple[QualityRule, ...]

    @property
    def mask(self) -> int:
        """The bitmask of the policy's rules."""
        return sum(1 << rule.bit for rule in self.rules)

    def accepts(self) -> Column:
        """Return a predicate that is true for metrics rows that pass this policy."""
        return col("failed_bits").bitwiseAND(self.mask) == 0


BASE_POLICY = QualityPolicy("v1", RULES[:2])
FORM_POLICY = QualityPolicy("v2", RULES[:7])
CURRENT_POLICY = QualityPolicy("v3", RULES[:8])
POLICIES = (BASE_POLICY, FORM_POLICY, CURRENT_POLICY)


def compute_quality_metrics(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    insults: Sequence[str] = INSULTS,
) -> DataFrame:
    """Return ``doc_id``, metrics over the full text, and ``failed_bits``, a bitmask of the rules that failed.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_letters``, ``n_capitals``, ``n_insults``,
    ``n_lines`` (non-blank lines), ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words`` (words in
    a repeated 8-gram). No shuffle is needed, and a text of n words takes O(n log n) time.

    Rows are evaluated independently, so null ids and duplicate rows are preserved. Null text is treated as empty,
    with all metrics zero. Other columns are ignored, and empty input produces an empty result.
    """
    return _evaluate_rules(docs, rules, insults).drop("row")


def apply_policy(
    metrics: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the ``policy`` version and a boolean ``kept`` column to a metrics table."""
    return metrics.withColumns(
        {"policy": lit(policy.version), "kept": policy.accepts()}
    )


def drop_rejected(
    docs: DataFrame,
    policy: QualityPolicy = CURRENT_POLICY,
    insults: Sequence[str] = INSULTS,
) -> DataFrame:
    """Return the rows that pass the policy, with all their columns. Null and empty texts count as too short."""
    return (
        _evaluate_rules(docs, policy.rules, insults)
        .where(policy.accepts())
        .select("row.*")
    )


def compute_rule_ablations(
    metrics: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """Return each rule's impact within each policy: ``(policy, rule, n_kept, n_failed, n_rescued, words_rescued)``.

    ``n_rescued`` counts documents rejected by this rule alone. The metrics are first aggregated by bitmask, so the
    remaining work is bitwise arithmetic on a few rows. Empty input produces no rows.
    """
    bitmask_counts = metrics.groupBy("failed_bits").agg(
        count("*").alias("n"), F.sum("n_words").alias("n_words")
    )
    ablations = [
        struct(
            lit(policy.version).alias("policy"),
            lit(rule.name).alias("rule"),
            lit(policy.mask).cast("long").alias("mask"),
            lit(1 << rule.bit).cast("long").alias("bit"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    return (
        bitmask_counts.select("*", inline(array(*ablations)))
        .groupBy("policy", "rule")
        .agg(
            expr("sum(if(failed_bits & mask = 0, n, 0)) as n_kept"),
            expr("sum(if(failed_bits & bit = bit, n, 0)) as n_failed"),
            expr("sum(if(failed_bits & mask = bit, n, 0)) as n_rescued"),
            expr("sum(if(failed_bits & mask = bit, n_words, 0)) as words_rescued"),
        )
    )


def _evaluate_rules(
    docs: DataFrame, rules: Sequence[QualityRule], insults: Sequence[str]
) -> DataFrame:
    if len({rule.bit for rule in rules} & set(range(63))) < len(rules):
        raise ValueError("Every rule needs a bit of its own, from 0 to 62.")
    text = coalesce("text", lit(""))
    # Spark evaluates a generator once, no matter how many rules and filters reference its output.
    metrics = inline(
        transform(
            array(words(text)),
            lambda tokens: _compute_text_metrics(text, tokens, insults),
        )
    )
    failed_bits = total(
        when(expr(rule.fails), 1 << rule.bit).otherwise(0).cast("long")
        for rule in rules
    )
    return (
        packed(docs)
        .select("doc_id", metrics, "row")
        .withColumn("failed_bits", failed_bits.cast("long"))
    )


def _compute_text_metrics(
    text: Column, tokens: Column, insults: Sequence[str]
) -> Column:
    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(text, f"[^{char_class}]+", ""))

    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    matched_insults = F.filter(
        tokens, lambda word: lower(btrim(word, lit("!\"'(),.:;?"))).isin(*insults)
    )
    metrics = {
        "n_words": size(tokens),
        "word_chars": length(array_join(tokens, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_letters": count_chars(r"\p{L}\p{M}"),
        "n_capitals": count_chars(r"\p{Lu}"),
        "n_insults": size(matched_insults),
        "n_lines": size(lines),
        "n_dup_lines": let(
            lines, lambda non_blank: size(non_blank) - size(array_distinct(non_blank))
        ),
        "n_repeat_words": _count_repeated_words(tokens),
    }
    return struct(*(value.cast("long").alias(name) for name, value in metrics.items()))


def _count_repeated_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams. A hash pre-check avoids the sort for most texts."""
    starts = index_range(size(tokens) - (REPEAT_WINDOW - 1))

    def get_ngram(start: Column) -> list[Column]:
        # Inside a lambda, ``slice`` would copy the whole array each time.
        return [tokens[start + step] for step in range(REPEAT_WINDOW)]

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def has_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                get(sorted_ngrams, i - 1)["words"], get(sorted_ngrams, i + 1)["words"]
            )

        return sort_array(F.filter(sorted_ngrams, has_duplicate)["start"])

    def count_covered_words(offsets: Column) -> Column:
        increments = transform(
            offsets,
            lambda start, i: least(get(offsets, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    exact_count = let(
        let(sort_array(transform(starts, build_ngram_struct)), find_repeated_starts),
        count_covered_words,
    )
    return when(
        size(array_distinct(hashes)) <= size(tokens) - REPEAT_WINDOW, exact_count
    ).otherwise(0)
