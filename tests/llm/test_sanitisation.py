"""Tests for PII sanitisation. All names, addresses and numbers are synthetic."""

import math
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statloom.llm import sanitisation
from statloom.llm.identifiers import find_identifiers
from statloom.llm.sanitisation import PrivacyPolicy, find_disclosure_risks, sanitise
from statloom.session import checkpoint
from tests.llm.support import collect_by_id, make_documents, random_words, random_text


def extract_digits(text):
    return [int(c) for c in text if c in "0123456789"]


def passes_luhn(digits):
    return (
        sum(digits[-1::-2]) + sum(2 * n - 9 * (n > 4) for n in digits[-2::-2])
    ) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 16 <= len(extract_digits(text)) <= 19
        and passes_luhn(extract_digits(text)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}
FRAGMENTS = [
    *"a_@.-+ ()0𝄞٣",
    "b.c",
    "x@y.z",
    "1.2",
    ".255",
    ".256",
    "007",
    "4111 1111",
    "1111-1111",
    "+1 555",
    "0100",
]


@settings(max_examples=1000, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([*FRAGMENTS, "4111111111111111"]), max_size=25).map(
        "".join
    )
)
def test_linear_time_patterns_match_reference_patterns(text):
    assert list(find_identifiers(text)) == [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_long_inputs_do_not_cause_excessive_backtracking():
    start_time = time.process_time()
    assert not find_identifiers(
        f"{'a' * 300_000} @ .1 {'7' * 300_000} +1{' ' * 300_000}x {'9' * 9000}.1.1.1"
    )
    assert time.process_time() - start_time < 5


def test_disclosure_risks_match_brute_force(spark):
    rows = [random_words(seed, 8, vocabulary=150) for seed in range(300)]
    for i in range(0, 300, 3):
        rows[i] += [f"hint{i % 7}", f"person{i % 7}@example.com"]
    expected = {}
    for entity in {row[-1] for row in rows if "@" in row[-1]}:
        entity_rows = [row for row in rows if entity in row]
        for term in {word for row in entity_rows for word in row[-5:-1]}:
            cooccurrences = sum(term in row for row in entity_rows)
            prior = len(entity_rows) / len(rows)
            pmi = math.log(
                (cooccurrences + prior) / (sum(term in row for row in rows) + 1) / prior
            )
            if (
                cooccurrences >= 2
                and (disclosure := pmi / math.log(len(rows) / len(entity_rows))) >= 0.35
            ):
                expected[f"email:{entity}", term] = disclosure
    policy = PrivacyPolicy(max_disclosure=0.35, min_support=2, context_words=4)
    risks = find_disclosure_risks(
        make_documents(spark, [" ".join(row) for row in rows]), policy
    ).collect()
    assert len(expected) > 14 and {
        (entity, term): disclosure for entity, term, disclosure in risks
    } == pytest.approx(expected)


def test_generalises_or_redacts_risky_terms_and_preserves_clean_texts(spark):
    pii_texts = [
        f"note{i} 𝄞 the (Quillon) of Smallville, born 1987, q@example.com"
        for i in range(3)
    ]
    clean_texts = [
        f"the 𝄞 of town born {1980 + i % 7} {random_text(i, 5)}" for i in range(100)
    ]
    duplicates = ["the singular ask +1 (555) 010-0199.1.2.3 or 10.0.0.256"] * 5
    edge_cases = [
        None,
        "",
        f"{random_text(1, 100_000)} 4111 1111 1111 1111",
        "Ada Nobody wrote",
    ]
    texts = [*pii_texts, *duplicates, *edge_cases, *clean_texts]
    policy = PrivacyPolicy(taxonomy={"smallville": "town"}, names=["ada nobody"])
    result = collect_by_id(sanitise(make_documents(spark, texts), policy))

    expected = ["[redacted] 𝄞 the ([redacted]) of [town], born [198x], [email]"] * 3
    expected += ["the [redacted] [redacted] [phone] [redacted] [redacted]"] * 5
    clean_vocab = set(" ".join(clean_texts).split())
    redacted_long_text = " ".join(
        word if word in clean_vocab else "[redacted]"
        for word in random_words(1, 100_000)
    )
    expected += [
        "",
        "",
        f"{redacted_long_text} [card]",
        "[name] [redacted]",
        *clean_texts,
    ]
    assert {i: row["text"] for i, row in result.items()} == dict(enumerate(expected))
    masked = [
        (span["kind"], texts[0][span["start"] : span["end"]])
        for span in result[0]["spans"]
    ]
    terms = [("term", term) for term in ("note0", "Quillon", "Smallville", "1987")]
    assert masked == [("email", "q@example.com"), *terms]
    assert [span["kind"] for span in result[3]["spans"]] == [
        "ip",
        "phone",
        *["term"] * 4,
    ]


def test_rare_entities_are_protected_regardless_of_term_distance(spark):
    filler = "and so on " * 10
    texts = [
        "Quillon seldom a@example.com",
        f"Vantrix {filler}b@example.com",
        "b@example.com Vantrix",
    ]
    clean_texts = ["seldom", "so seldom", *[filler] * 400]
    result = collect_by_id(sanitise(make_documents(spark, texts + clean_texts)))
    # Without smoothing, "seldom" would also be redacted due to its single co-occurrence with an email address.
    expected = [
        "[redacted] seldom [email]",
        f"[redacted] {filler}[email]",
        "[email] [redacted]",
        *clean_texts,
    ]
    assert [result[i]["text"] for i in sorted(result)] == expected


def test_handles_entity_present_in_every_document_and_empty_table(spark):
    sanitised_df = sanitise(
        make_documents(spark, [f"{i} write to a@example.com" for i in range(4)])
    )
    assert sorted(row.text for row in sanitised_df.collect()) == [
        f"{i} write to [email]" for i in range(4)
    ]
    assert sanitise(make_documents(spark, [])).collect() == []


def test_risks_are_checkpointed_before_joining_to_documents(spark, monkeypatch):
    checkpoints = []

    def checkpoint_spy(df):
        result = checkpoint(df)
        if "term" in df.columns:
            checkpoints.append((df.columns, {row.term for row in result.collect()}))
        return result

    monkeypatch.setattr(sanitisation, "checkpoint", checkpoint_spy)
    result = collect_by_id(
        sanitise(
            make_documents(spark, ["ask Quorvath a@example.org", *["ask around"] * 99])
        )
    )
    assert result[0]["text"] == "ask [redacted] [email]"
    assert checkpoints == [
        (["entity", "term", "_salts"], {"quorvath", "a@example.org"})
    ]
