import re

import pytest
from pyspark.sql.functions import lit, transform

from statloom.llm import decontamination
from tests.llm.support import (
    collect_by_id,
    add_conflicting_columns,
    make_documents,
    random_text,
    without_python,
)
from tests.support import table

BENCHMARK_ITEMS = [
    (2, random_text(1, 40)),
    (10, random_text(1, 15)),
    (10, random_text(1, 15)),
    (3, "Who's É_2?"),
    (4, None),
    (5, "?!"),
    (None, "orphan"),
]
TEXTS = [
    f"{random_text(2, 30)} {random_text(1, 40).upper().replace(' ', ', ')} {random_text(3, 5)}",
    random_text(1, 12),
    f"{random_text(4, 247)} {random_text(1, 13)}",
    f"{random_text(4, 248)} {random_text(1, 13)}",
    "(WHO s É 2) and who-s é 2",
    "orphan orphan",
    None,
    "",
    f"{random_text(5, 100_000)} {random_text(1, 20)}",
]


def normal(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def expected_report(text):
    words = normal(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        ngram_size = min(len(item := normal(item)), 13)
        ngrams = {
            tuple(item[i : i + ngram_size]) for i in range(len(item) - ngram_size + 1)
        } - {()}
        for start in (
            i for i in range(len(words)) if tuple(words[i : i + ngram_size]) in ngrams
        ):
            hit_positions.update(range(start, start + ngram_size))
            item_ids.add(item_id)
    return (
        len(words),
        hit_positions,
        sorted(item_ids - {None}),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.fixture
def benchmark(spark):
    return add_conflicting_columns(
        table(spark, "item_id long, text string", *BENCHMARK_ITEMS)
    )


@pytest.mark.parametrize("broadcast_bytes", [decontamination.BROADCAST_BYTES, 2000])
def test_report_matches_brute_force_regardless_of_shard_count(
    spark, benchmark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    with without_python(spark):
        result = collect_by_id(
            decontamination.detect_contamination(
                make_documents(spark, TEXTS), benchmark
            )
        )
    assert len(result) == len(TEXTS)
    for doc_id, row in result.items():
        hit_positions = {
            i for span in row["spans"] for i in range(span["start"], span["end"])
        }
        assert (
            row["n_words"],
            hit_positions,
            row["item_ids"],
            row["contaminated"],
        ) == expected_report(TEXTS[doc_id])
        assert row["n_hit"] == len(hit_positions)


def test_hash_collisions_do_not_cause_false_positives(spark, benchmark, monkeypatch):
    monkeypatch.setattr(
        decontamination, "_word_hashes", lambda: transform("words", lambda word: lit(0))
    )
    result = collect_by_id(
        decontamination.detect_contamination(
            make_documents(spark, TEXTS[:5]), benchmark
        )
    )
    assert [result[i]["n_hit"] for i in range(5)] == [40, 0, 13, 13, 4]


def test_removes_only_contaminated_documents_or_spans(spark, benchmark):
    docs_df = make_documents(spark, TEXTS)
    filtered_df = decontamination.drop_contaminated(docs_df, benchmark)
    spans_removed_df = decontamination.remove_benchmark_spans(docs_df, benchmark)
    assert filtered_df.dtypes == spans_removed_df.dtypes == docs_df.dtypes
    assert {i: row["text"] for i, row in collect_by_id(filtered_df).items()} == {
        i: TEXTS[i] for i in (1, 3, 6, 7, 8)
    }
    texts = {i: row["text"] for i, row in collect_by_id(spans_removed_df).items()}
    assert [texts[i] for i in (0, 1, 4, 5, 6)] == [
        f"{random_text(2, 30)} {random_text(3, 5)}",
        TEXTS[1],
        "(and who-s é 2",
        "",
        None,
    ]


def test_empty_tables(spark, benchmark):
    assert (
        decontamination.detect_contamination(
            make_documents(spark, []), benchmark
        ).collect()
        == []
    )
    report_df = decontamination.detect_contamination(
        make_documents(spark, TEXTS[:2]), benchmark.limit(0)
    )
    assert [(row.n_hit, row.contaminated) for row in report_df.collect()] == [
        (0, False)
    ] * 2
