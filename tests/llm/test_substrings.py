import random

import numpy as np
import pytest

from statloom.llm.substrings import dedup_substrings, find_maximal_repeats
from statloom.llm.suffix_trees import (
    LEAF_DTYPE,
    find_frequent_prefixes,
    partition_suffixes,
)
from tests.llm.support import (
    collect_by_id,
    make_documents,
    random_words,
    random_text,
    split_words,
)
from tests.support import table


def expected_deduplicated_words(texts, width):
    first_seen = {}
    for doc_id, words in enumerate(map(split_words, texts)):
        starts = [
            i
            for i in range(len(words) - width + 1)
            if first_seen.setdefault(tuple(words[i : i + width]), doc_id) < doc_id
        ]
        duplicate_positions = {
            i for start in starts for i in range(start, start + width)
        }
        yield [word for i, word in enumerate(words) if i not in duplicate_positions]


def make_overlapping_texts():
    rng = random.Random(0)
    pool = random_words(1, 1500)
    starts_by_doc = [[rng.randrange(1400) for _ in range(3)] for _ in range(40)]
    texts = [
        "\n".join(
            " ".join(pool[start : start + rng.randint(45, 90)]) for start in starts
        )
        for starts in starts_by_doc
    ]
    texts += [
        f"{random_text(seed, 9)} {random_text(2, 60)} {random_text(-seed - 500, 9)}"
        for seed in range(100, 250)
    ]
    texts += (
        [random_text(3, 50)] * 3
        + [random_text(4, 49)] * 2
        + [random_text(3, 50).upper(), "spam " * 700, "spam\t" * 51]
    )
    return [
        *texts,
        None,
        "",
        " ",
        random_text(5, 40_000),
        f" lead {random_text(5, 30_000)} tail",
    ]


def make_two_letter_texts():
    rng = random.Random(1)
    return [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(50)]


@pytest.mark.parametrize(
    ("texts", "width", "group_size"),
    [(make_overlapping_texts(), 50, 400), (make_two_letter_texts(), 11, 10_000)],
)
def test_dedup_substrings_matches_brute_force(spark, texts, width, group_size):
    result = collect_by_id(
        dedup_substrings(make_documents(spark, texts), width, group_size)
    )
    assert len(result) == len(texts) and any(
        0 < row["n_removed"] < row["n_words"] for row in result.values()
    )
    for doc_id, expected_words in enumerate(expected_deduplicated_words(texts, width)):
        row, n_words = result[doc_id], len(split_words(texts[doc_id]))
        assert (row["n_words"], row["n_removed"], split_words(row["text"])) == (
            n_words,
            n_words - len(expected_words),
            expected_words,
        )
        assert row["n_removed"] or row["text"] == (texts[doc_id] or "")


def test_repeats_are_maximal_and_include_source_position(spark):
    passage = random_text(1, 130)
    texts = [
        f"{random_text(2, 7)} {passage} {random_text(3, 60)}",
        f"{random_text(4, 20)} {passage} {random_text(5, 3)}",
    ]
    repeats_df = find_maximal_repeats(
        make_documents(spark, [*texts, texts[0], f"{random_text(6, 70)} " * 2])
    )
    assert sorted(map(tuple, repeats_df.collect())) == [
        (1, 20, 130, 0, 7),
        (2, 0, 197, 0, 0),
    ]


def test_prefixes_are_extended_to_bound_group_size(spark):
    words = np.random.default_rng(0).integers(1, 2**63, (300, 60)).astype(np.uint64)
    words[:, ::3] = 7
    words[:100] = words[0]
    rows = [(i, 0, 53, row.tobytes()) for i, row in enumerate(words)]
    passages_df = table(
        spark, "doc_id long, start int, suffixes int, words binary", *rows
    )
    assert set(find_frequent_prefixes(passages_df, 8, 200)["length"].to_pylist()) == {
        1,
        2,
        4,
        8,
    }
    partitioned_df, skewed_df = partition_suffixes(passages_df, 8, 200)
    sizes = (
        partitioned_df.selectExpr(
            "group", f"length(leaves) div {LEAF_DTYPE.itemsize} as n"
        )
        .groupBy("group")
        .sum("n")
        .collect()
    )
    assert (
        max(n for _, n in sizes) < 300
        and sum(n for _, n in sizes) == 200 * 53
        and skewed_df.count() == 100 * 53
    )


def test_empty_table(spark):
    assert dedup_substrings(make_documents(spark, [])).collect() == []
