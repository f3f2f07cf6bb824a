from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from statloom.llm import linking
from statloom.llm.minhash import (
    CirculantMinHash,
    Jaccard,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.support import (
    collect_by_id,
    make_documents,
    replace_random_words,
    random_words,
    random_text,
    connected_components,
    split_words,
)
from tests.support import table


def shingles(text, width):
    words = split_words((text or "").encode().lower().decode())
    return (
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        if words
        else set()
    )


def is_near_duplicate(a, b):
    return bool(a) and 100 * len(a & b) >= 80 * len(a | b)


def test_signature_uses_circular_shifts_of_one_permutation():
    minhash = CirculantMinHash(bands=4, rows=3, slots=64)
    initial_perm, circulant_perm = (values.tolist() for values in minhash.permutations)
    assert (
        sorted(initial_perm) == sorted(circulant_perm) == list(range(64))
        and initial_perm != circulant_perm
    )
    members = [3, 17, 40, 63]
    expected = [
        min(circulant_perm[(initial_perm[m] - shift) % 64] for m in members)
        for shift in range(12, 0, -1)
    ]
    assert minhash.signature(np.array(members, np.uint64)).tolist() == expected


def test_signatures_estimate_jaccard_and_pairs_at_the_threshold_share_a_band():
    minhash = CirculantMinHash.for_threshold(0.8, 1e-6)
    unions = np.random.default_rng(0).integers(0, 2**63, (2000, 50)).astype(np.uint64)
    a, b = (
        np.array([minhash.signature(row) for row in sets])
        for sets in (unions[:, :45], unions[:, 5:])
    )
    shared_bands = minhash.buckets(a) == minhash.buckets(b)
    assert (a == b).mean() == pytest.approx(0.8, abs=0.005)
    assert (
        shared_bands.mean() == pytest.approx(0.8**6, abs=0.01)
        and shared_bands.any(axis=1).all()
    )


def test_near_duplicate_groups_match_brute_force(spark):
    chain_words = random_words(1, 400)
    template = random_words(2, 100)
    long_doc = random_words(3, 60_000)
    texts = [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        replace_random_words(template, seed, 1 + seed % 9) for seed in range(150)
    ] + [" ".join(template)] * 60
    texts += [
        " ".join(long_doc),
        replace_random_words(long_doc, 0, 900),
        random_text(4, 50),
    ]
    texts += [None, None, "", " \t\n", "One", "oNE\n", "É", "é", "a\u00a0b", "a b"]
    texts += ["p q r s t", "p q r s t u", "p q r"]
    sets = [shingles(text, 2) for text in texts]
    ids = range(len(texts))
    expected = connected_components(
        ids,
        [
            (i, j)
            for i, j in combinations(ids, 2)
            if is_near_duplicate(sets[i], sets[j])
        ],
    )
    assert collect_by_id(
        find_near_duplicates(make_documents(spark, texts), shingle_words=2)
    ) == {
        i: {
            "doc_id": i,
            "n_shingles": len(sets[i]),
            "component_id": expected[i],
            "kept": expected[i] == i,
        }
        for i in ids
    }


def test_skewed_bucket_preserves_edges_across_tiles(
    spark, monkeypatch, many_partitions
):
    monkeypatch.setattr(linking, "TILE_HASHES", 8 * linking.MIN_ITEM_BYTES)
    starts = [5000, *np.random.default_rng(0).permutation(400)[:120].tolist()]
    sets = [set(range(start, start + 40)) for start in starts]
    buckets = [np.array([7, 8] if start < 12 else [7]).tobytes() for start in starts]
    nodes_df = table(
        spark,
        "node long, size int, buckets binary",
        *((i, 40, keys) for i, keys in enumerate(buckets)),
    )
    items = [
        (i, np.array(sorted(members), np.uint64).tobytes())
        for i, members in enumerate(sets)
    ]
    items_df = table(spark, "node long, item binary", *items)
    result = collect_by_id(
        linking.similar_groups(
            nodes_df, lambda requested_nodes: items_df, Jaccard(Fraction(4, 5))
        ),
        "node",
    )
    ids = range(len(sets))
    expected = connected_components(
        ids,
        [
            (i, j)
            for i, j in combinations(ids, 2)
            if is_near_duplicate(sets[i], sets[j])
        ],
    )
    assert 10 < len(set(expected.values())) < 60
    assert {i: result[i]["component"] if i in result else i for i in ids} == expected


def test_drop_near_duplicates_keeps_first_per_group_and_preserves_schema(spark):
    base = random_words(1, 200)
    docs = make_documents(
        spark,
        [
            " ".join(base),
            replace_random_words(base, 1, 2),
            replace_random_words(base, 2, 30),
            None,
            None,
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes and sorted(collect_by_id(deduped_df)) == [
        0,
        2,
        3,
        4,
    ]


def test_empty_table(spark):
    assert find_near_duplicates(make_documents(spark, [])).collect() == []
