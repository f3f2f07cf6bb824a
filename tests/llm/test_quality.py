import random
import re
from collections import Counter

import pytest

from statloom.llm import quality
from tests.llm.support import make_documents, random_text, split_words, without_python
from tests.support import assert_same_rows, table

# One synthetic failing text per rule, in bit order. The insults are test data and do not target anyone.
LOW_QUALITY_TEXTS = [
    random_text(1, 19),
    f"{random_text(2, 30)} {random_text(2, 30)}",
    random_text(3, 40).replace(" ", "# "),
    random_text(4, 200) + "\nmenu" * 6,
    " ".join(word * 4 for word in random_text(5, 30).split()),
    random_text(6, 30).upper(),
    " ".join(str(number) for number in range(1000, 1030)),
    f"{random_text(7, 40)} you stupid Idiot!",
]


def measured(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choices(
                ["a ", "b ", "𝄞\n", "<\u00a0>"], [9, 5, 1, 1], k=rng.randrange(150)
            )
        )
        for _ in range(80)
    ]
    texts += [
        None,
        "",
        " \v\f\r\n",
        "x\n \n \nx\nx \nx\r",
        "a " * 8,
        "a " * 9,
        f"{random_text(1, 100_000)} {random_text(1, 500)}",
    ]
    docs = make_documents(spark, texts)
    with without_python(spark):
        metrics_df = quality.compute_quality_metrics(docs)
        result = metrics_df.select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ).collect()
    assert_same_rows(
        map(tuple, result),
        [(row.doc_id, *measured(row.text)) for row in docs.collect()],
    )


def test_each_rule_sets_its_own_bit_and_policies_differ(spark):
    docs = table(
        spark,
        "doc_id long, text string",
        *enumerate([*LOW_QUALITY_TEXTS, random_text(9, 20)]),
    )
    metrics_df = quality.compute_quality_metrics(docs)
    assert [row.failed_bits for row in metrics_df.collect()] == [
        *(1 << rule.bit for rule in quality.RULES),
        0,
    ]
    for policy, first_accepted_id in zip(quality.POLICIES, (2, 7, 8)):
        assert [
            row.kept for row in quality.apply_policy(metrics_df, policy).collect()
        ] == [i >= first_accepted_id for i in range(9)]


def test_drop_rejected_preserves_schema_and_computes_metrics_once_without_shuffle(
    spark,
):
    docs = make_documents(spark, [None, *LOW_QUALITY_TEXTS, random_text(9, 20)])
    accepted_df = quality.drop_rejected(docs)
    assert accepted_df.dtypes == docs.dtypes and [
        row.doc_id for row in accepted_df.collect()
    ] == [9]
    plan = accepted_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("xxhash64") == 1


def test_rule_ablations_match_leave_one_out_policies(spark):
    rng = random.Random(0)
    rows = [
        (sum((rng.random() < 0.2) << bit for bit in range(8)), rng.randrange(99))
        for _ in range(400)
    ]
    expected = []
    for policy in quality.POLICIES:
        baseline = [n for bits, n in rows if not bits & policy.mask]
        for rule in policy.rules:
            other_bits = [other.bit for other in policy.rules if other != rule]
            ablated = [
                n for bits, n in rows if not any(bits >> bit & 1 for bit in other_bits)
            ]
            n_failed = sum(bits >> rule.bit & 1 for bits, _ in rows)
            expected.append(
                (
                    policy.version,
                    rule.name,
                    len(baseline),
                    n_failed,
                    len(ablated) - len(baseline),
                    sum(ablated) - sum(baseline),
                )
            )
    assert_same_rows(
        quality.compute_rule_ablations(
            table(spark, "failed_bits long, n_words long", *rows)
        ),
        expected,
    )


def test_handles_empty_table_and_rejects_duplicate_rule_bits(spark):
    docs = make_documents(spark, [])
    assert (
        quality.compute_rule_ablations(quality.compute_quality_metrics(docs)).collect()
        == []
    )
    with pytest.raises(ValueError, match="bit of its own"):
        quality.compute_quality_metrics(
            docs, [*quality.RULES, quality.QualityRule(0, "again", "true")]
        )
