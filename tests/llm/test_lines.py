import json
import random
import re
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statloom.llm import batches, edit_distance, lines, segments, sketches
from statloom.llm.batches import from_binary, counts_to_offsets, to_binary
from statloom.session import checkpoint, with_settings
from statloom.sources import files
from tests.llm.support import (
    collect_by_id,
    make_documents,
    replace_random_words,
    random_words,
    logged_events,
    random_text,
    sum_shuffle_write_bytes,
    connected_components,
    split_words,
)
from tests.support import table


def levenshtein(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


def normalise_line(line):
    return tuple(
        filter(None, (re.sub(r"[\W_]", "", word.lower()) for word in split_words(line)))
    )


def get_informative_simhash_blocks(texts):
    words = lines.extract_normalized_words(pa.array(texts))
    return [
        set(row[mask])
        for row, mask in zip(*lines.simhash(words, words.vocabulary_hashes(), 8))
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(*[st.lists(st.integers(0, 3), max_size=40)] * 2, st.integers(1, 6))
def test_banded_edit_distance_matches_reference_levenshtein(a, b, band):
    distance = levenshtein(a, b)
    a = np.array(a)
    b = np.array(b)
    with patch.object(edit_distance, "FIRST_BAND", band):
        assert edit_distance.is_within_edit_distance(
            a, b, distance
        ) and not edit_distance.is_within_edit_distance(a, b, distance - 1)


def test_bitwise_majority_matches_brute_force():
    votes = np.random.default_rng(0).integers(0, 2**64, 40, np.uint64)
    starts = np.array([0, 1, 3, 10, 18])
    expected = [
        sum(
            (2 * sum(vote >> bit & 1 for vote in run.tolist()) > len(run)) << bit
            for bit in range(64)
        )
        for run in np.split(votes, starts[1:])
    ]
    assert lines._bitwise_majority(votes, starts).tolist() == expected


def test_only_similar_lines_share_simhash_blocks():
    for length, edits, min_recall in [
        (10, 1, 0.65),
        (20, 1, 0.97),
        (40, 1, 0.99),
        (100, 5, 0.97),
        (100, 10, 0.75),
    ]:
        originals = [random_words(seed, length) for seed in range(500)]
        a = get_informative_simhash_blocks([" ".join(words) for words in originals])
        b = get_informative_simhash_blocks(
            [
                replace_random_words(words, seed, edits)
                for seed, words in enumerate(originals)
            ]
        )
        assert np.mean([bool(x & y) for x, y in zip(a, b)]) >= min_recall
        assert len(set().union(*a)) == sum(map(len, a))


def test_dedup_lines_matches_brute_force(spark):
    notice = random_words(1, 30)
    template = random_words(2, 20)
    texts = [
        f"{random_text(10 + i, 15)}\n{replace_random_words(notice, i, i % 3)}\n\n{replace_random_words(template, i, 1 + i % 6)}"
        for i in range(60)
    ]
    texts += [
        None,
        "",
        "\n\n",
        "---\n---",
        "Home\nHOME!\nhome page\r",
        "Éa, b\néa b",
        " ".join(reversed(notice)),
    ]
    words_by_position = {
        (i, n): normalise_line(line)
        for i, text in enumerate(texts)
        for n, line in enumerate((text or "").split("\n"))
    }
    variants = sorted(set(words_by_position.values()) - {()})
    candidates = list(combinations(variants, 2))
    edges = [
        (a, b) for a, b in candidates if 5 * levenshtein(a, b) <= max(len(a), len(b))
    ]
    assert 100 < len(edges) < len(candidates)
    components = connected_components(variants, edges)
    first_seen = {}
    duplicates = {
        pos
        for pos, words in words_by_position.items()
        if words and first_seen.setdefault(components[words], pos) != pos
    }

    result = collect_by_id(lines.dedup_lines(make_documents(spark, texts)))
    assert len(result) == len(texts)
    for i, text in enumerate(texts):
        doc_lines = text.split("\n") if text else []
        removed = [n for n in range(len(doc_lines)) if (i, n) in duplicates]
        expected_text = text and "\n".join(
            line for n, line in enumerate(doc_lines) if n not in removed
        )
        assert tuple(result[i].values()) == (
            i,
            len(doc_lines),
            len(removed),
            removed,
            expected_text,
        )


def apply_random_edits(words, rng, edits):
    """Return a copy of `words` with `edits` random insertions, deletions or substitutions."""
    words = list(words)
    for _ in range(edits):
        pos, (n_deleted, n_inserted) = rng.randrange(len(words) + 1), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        words[pos : pos + n_deleted] = [rng.randrange(50)] * n_inserted
    return words or [0]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(),
    st.integers(1, 32),
    st.integers(3, 10),
    st.sampled_from([2, 50]),
    st.sampled_from([2, 64]),
)
def test_all_similar_sequences_share_a_segment(
    seed, size, tenths, vocab_size, hot_key_threshold
):
    rng = random.Random(seed)
    similarity = Fraction(tenths, 10)
    original = rng.choices(range(vocab_size), k=size)
    items = list(
        {tuple(apply_random_edits(original, rng, edits)) for edits in range(8)}
    )
    hashes = np.concatenate(items).astype(np.uint32)
    offsets = counts_to_offsets(list(map(len, items)))
    with patch.object(segments, "CROWD", hot_key_threshold):
        runs = segments._build_candidate_runs(
            np.arange(len(items)), hashes, offsets, similarity, 0, 1
        )
        bins = (
            np.concatenate(
                [
                    segments._assign_partition_keys(part)
                    for part in np.array_split(runs, 2)
                ]
            )
            % 3
        )
        matched = np.concatenate(
            [
                segments._match_runs(runs[bins == bin_id], similarity)
                for bin_id in range(3)
            ]
        )
    for (i, a), (j, b) in combinations(enumerate(items), 2):
        if levenshtein(a, b) <= (1 - similarity) * max(len(a), len(b)):
            assert set(matched["key"][matched["node"] == i]) & set(
                matched["key"][matched["node"] == j]
            )


def test_deduplicates_pairs_at_similarity_threshold_but_not_below(spark, monkeypatch):
    monkeypatch.setattr(segments, "RUNS_PER_PASS", 20_000)
    similar, dissimilar = [], []
    for size in range(5, 101):
        a, b, c = (random_words(f"{name} {size}", size) for name in "abc")
        similar.append(f"{' '.join(a)}\n{replace_random_words(a, size, size // 5)}")
        similar.append(
            f"{' '.join(word for i, word in enumerate(b) if (size - i) % 5)}\n{' '.join(b)}"
        )
        dissimilar.append(
            f"{' '.join(c)}\n{replace_random_words(c, size, size // 5 + 1)}"
        )
    result = collect_by_id(
        lines.dedup_lines(make_documents(spark, similar + dissimilar))
    )
    assert [result[i]["removed_lines"] for i in sorted(result)] == [[1]] * len(
        similar
    ) + [[]] * len(dissimilar)


def test_drop_repeated_lines_preserves_schema_and_handles_long_lines(spark):
    long_line = random_words(1, 100_000)
    docs = make_documents(
        spark,
        [
            " ".join(long_line),
            replace_random_words(long_line, 1, 300),
            f"own line\n{' '.join(long_line)}",
            None,
            "",
        ],
    )
    deduped_df = lines.drop_repeated_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert {i: row["text"] for i, row in collect_by_id(deduped_df).items()} == {
        0: " ".join(long_line),
        2: "own line",
        3: None,
        4: "",
    }


def test_handles_empty_table_and_lines_without_words(spark):
    assert lines.dedup_lines(make_documents(spark, [])).collect() == []
    assert get_informative_simhash_blocks(["", "--"]) == [set(), set()]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(),
    st.integers(1, 40),
    st.integers(3, 10),
    st.sampled_from([2, 50]),
    st.sampled_from([1, 1000]),
)
def test_sketches_keep_similar_sequences_in_same_group(
    seed, size, tenths, vocab_size, pairs_per_step
):
    rng = random.Random(seed)
    similarity = Fraction(tenths, 10)
    original = rng.choices(range(vocab_size), k=size)
    items = sorted(
        {tuple(apply_random_edits(original, rng, edits)) for edits in range(10)},
        key=len,
    )
    sizes = np.array(list(map(len, items)))
    all_true = np.ones(len(items), bool)
    item_sketches = sketches.sketch(
        np.concatenate(items).astype(np.uint32), counts_to_offsets(sizes)
    )
    with patch.object(sketches, "PAIRS_PER_STEP", pairs_per_step):
        labels = sketches.find_candidate_groups(
            all_true, sizes, all_true, item_sketches, similarity
        )
    for (i, a), (j, b) in combinations(enumerate(items), 2):
        if levenshtein(a, b) <= (1 - similarity) * max(len(a), len(b)):
            assert labels[i] == labels[j]


@pytest.mark.parametrize(
    ("max_members", "candidates"), [(1_000, {0, 200}), (10, set(range(201)))]
)
def test_common_prefix_yields_candidates_only_in_oversized_buckets(
    spark, monkeypatch, max_members, candidates
):
    monkeypatch.setattr(sketches, "MAX_MEMBERS", max_members)
    items = np.random.default_rng(0).integers(0, 2**32, (201, 20), np.uint32)
    items[:, :4] = items[0, :4]
    items[200] = items[0]
    items[200, 5::4] += 1
    df = table(
        spark,
        "node long, size int, hashes binary",
        *((i, 20, row.tobytes()) for i, row in enumerate(items)),
    )
    result = segments.segment_buckets(checkpoint(df), Fraction(4, 5)).collect()
    assert {row.node for row in result} == candidates
    assert len({bytes(row.buckets) for row in result}) == 1


def test_word_hash_checkpoints_are_deleted_before_line_comparison(spark, monkeypatch):
    checkpoint_files = []
    remaining_files = []
    original_similar_groups = lines.similar_groups

    def checkpoint_spy(df):
        result = checkpoint(df)
        checkpoint_files.extend(result.inputFiles() if "hashes" in df.columns else ())
        return result

    def similar_groups_spy(*args):
        remaining_files.append(
            [path for path in checkpoint_files if files.exists(spark, path)]
        )
        return original_similar_groups(*args)

    monkeypatch.setattr(lines, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(lines, "similar_groups", similar_groups_spy)
    assert collect_by_id(
        lines.dedup_lines(make_documents(spark, [random_text(1, 20)] * 2))
    )[1]["removed_lines"] == [0]
    assert checkpoint_files and remaining_files == [[]]


def test_multi_pass_bucket_splitting_preserves_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(sketches, "MEMBERS_PER_PASS", 70)
    monkeypatch.setattr(sketches, "MEMBERS_PER_BIN", 20)
    items = (
        np.random.default_rng(0)
        .integers(0, 2**32, (100, 20), np.uint32)
        .repeat(2, axis=0)
    )
    items[1::2, 5::4] += 1
    df = table(
        spark,
        "node long, size int, hashes binary",
        *((i, 20, row.tobytes()) for i, row in enumerate(items)),
    )
    buckets = {}
    for row in segments.segment_buckets(checkpoint(df), Fraction(4, 5)).collect():
        buckets.setdefault(bytes(row.buckets), []).append(row.node)
    assert sorted(map(sorted, buckets.values())) == [
        [i, i + 1] for i in range(0, 200, 2)
    ]


def test_shuffle_bytes_per_word_are_bounded(spark):
    items = np.random.default_rng(0).integers(0, 2**32, (2_000, 100), np.uint32)
    df = table(
        spark,
        "node long, size int, hashes binary",
        *((i, 100, row.tobytes()) for i, row in enumerate(items)),
    )
    df = checkpoint(df)
    with logged_events(spark) as events:
        assert segments.segment_buckets(df, Fraction(4, 5)).collect() == []
    assert 0 < sum_shuffle_write_bytes(events) < 12 * items.size


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.integers(),
    st.integers(1, 32),
    st.integers(3, 10),
    st.sampled_from([1, 30_000, 2**60]),
    st.integers(1, 9),
)
def test_packing_preserves_pairs_with_sparse_node_ids_or_hot_keys(
    seed, size, tenths, stride, hot_key_threshold
):
    rng = random.Random(seed)
    similarity = Fraction(tenths, 10)
    original = rng.choices(range(50), k=size)
    items = list(
        {tuple(apply_random_edits(original, rng, edits)) for edits in range(8)}
    )
    nodes = (np.arange(len(items)) - 4) * stride
    keys_by_node = {}
    for pass_index in range(2):
        packed = []
        for part in filter(len, np.array_split(np.arange(len(items)), 2)):
            hashes = np.concatenate([items[i] for i in part]).astype(np.uint32)
            runs = segments._build_candidate_runs(
                nodes[part],
                hashes,
                counts_to_offsets([len(items[i]) for i in part]),
                similarity,
                pass_index,
                2,
            )
            with patch.object(segments, "CROWD", hot_key_threshold):
                columns = segments._pack_runs(
                    runs, range(3 * pass_index, 3 * pass_index + 3)
                )
            packed.append(pa.table(list(columns), ["bin", "brief", "base", "runs"]))
        packed = pa.concat_tables(packed)
        for bin_id in set(packed["bin"].to_pylist()):
            for run in segments._match_runs(
                segments._unpack_runs(
                    packed.filter(packed["bin"].to_numpy() == bin_id)
                ),
                similarity,
            ):
                keys_by_node.setdefault(run["node"], set()).add(run["key"])
    for (i, a), (j, b) in combinations(zip(nodes, items), 2):
        if levenshtein(a, b) <= (1 - similarity) * max(len(a), len(b)):
            assert keys_by_node[i] & keys_by_node[j]


def test_skips_banded_distance_for_sparse_edits_and_dissimilar_sequences():
    words = np.arange(100)
    replaced = np.where(words % 10, words, -1)
    shifted = np.insert(np.delete(words, [3, 40]), 90, -1)
    with patch.object(edit_distance, "_banded_distance", side_effect=AssertionError):
        assert edit_distance.is_within_edit_distance(
            words, replaced, 10
        ) and edit_distance.is_within_edit_distance(words, shifted, 3)
        assert not edit_distance.is_within_edit_distance(words, words + 50, 20)


def test_from_binary_reads_sliced_and_chunked_arrays():
    column = to_binary(np.arange(6, dtype=np.uint32), np.array([0, 1, 1, 4, 6]))
    for encoded, values, offsets in [
        (column[1:3], [1, 2, 3], [0, 0, 3]),
        (column[1:2], [], [0, 0]),
        (pa.chunked_array([column[3:], column[:1]]), [4, 5, 0], [0, 2, 3]),
        (pa.chunked_array([], pa.binary()), [], [0]),
    ]:
        assert [decoded.tolist() for decoded in from_binary(encoded, np.uint32)] == [
            values,
            offsets,
        ]


def test_word_normalisation_and_hashing_are_vectorised():
    texts = [
        "“Don’t” STOP,\tÉa…b\r",
        "",
        "— -- \x00",
        "dont s\x1ftop  éa\u00a0b",
        "\u1c8a! e\u0301",
    ]
    with patch.object(batches.xxhash, "xxh3_64_intdigest", side_effect=AssertionError):
        words = lines.extract_normalized_words(pa.array(["left out", *texts])[1:])
        hashes = words.hashes().tolist()
    assert words.vocabulary.take(words.codes).to_pylist() == [
        "dont",
        "stop",
        "éab",
    ] * 2 + ["\u1c8a", "e\u0301"]
    assert words.counts.tolist() == [3, 0, 0, 3, 2]
    assert hashes[:3] == hashes[3:6] and len(set(hashes)) == 5


def test_word_hash_depends_on_every_byte_but_not_on_adjacent_words():
    words = [
        "a" * prefix_len + "b" + "a" * suffix_len
        for prefix_len in range(20)
        for suffix_len in range(20)
    ]
    words += ["a" * size for size in range(40)]
    hashes = batches.hash_strings(pa.array(words)).tolist()
    assert len(set(hashes)) == len(words)
    assert batches.hash_strings(pa.array(words[::-1])).tolist() == hashes[::-1]


def test_pack_runs_uses_eight_bytes_per_run():
    hashes = np.random.default_rng(0).integers(0, 2**32, 1_000, np.uint32)
    runs = segments._build_candidate_runs(
        np.arange(10), hashes, np.arange(11) * 100, Fraction(4, 5), 0, 1
    )
    assert (
        sum(map(len, segments._pack_runs(runs, range(3))[-1].to_pylist()))
        == 8 * len(runs)
        > 0
    )


def test_near_duplicates_sharing_many_segments_are_sketched_once(spark):
    words = np.random.default_rng(0).integers(0, 2**32, 5_000, np.uint32)
    items = [words[:100], words[1:100], words[200:4_300], words[210:4_300]]
    df = table(
        spark,
        "node long, size int, hashes binary",
        *((i, len(x), x.tobytes()) for i, x in enumerate(items)),
    )
    with patch.object(segments, "split_buckets", lambda members, *_: members):
        members = sorted(
            segments.segment_buckets(checkpoint(df), Fraction(4, 5))
            .select("node", "key")
            .collect()
        )
    assert [row.node for row in members] == [0, 1, 2, 3]
    assert members[0].key == members[1].key != members[2].key == members[3].key


def test_sketches_separate_sequences_with_different_repeated_words():
    words = np.random.default_rng(0).integers(0, 2**32, 15, np.uint32)
    items = [words[:8].repeat(100), words[7:].repeat(100), words[:8].repeat(110)]
    sizes = np.array(list(map(len, items)))
    all_true = np.ones(3, bool)
    item_sketches = sketches.sketch(np.concatenate(items), counts_to_offsets(sizes))
    assert sketches.find_candidate_groups(
        all_true, sizes, all_true, item_sketches, Fraction(4, 5)
    ).tolist() == [0, 1, 0]


@pytest.mark.parametrize("tenths", [3, 5, 7, 8, 9])
def test_candidate_runs_cover_all_feasible_segment_positions(tenths):
    for size in range(1, 60):
        words = np.arange(size, dtype=np.uint32)
        expected_keys = set()
        for longer_size in range(size, size * 10 // tenths + 1):
            edits = longer_size * (10 - tenths) // 10
            width = longer_size // (edits + 1)
            for segment_index in range(edits + 1 if edits else 0):
                shifts = [
                    shift
                    for shift in range(-segment_index, segment_index + 1)
                    if abs(longer_size - size - shift) <= edits - segment_index
                ]
                expected_keys.update(
                    segments._hash_runs(
                        words, segment_index * width - np.array(shifts, int), width
                    )
                )
        runs = segments._build_candidate_runs(
            np.arange(1), words, np.array([0, size]), Fraction(tenths, 10), 0, 1
        )
        assert expected_keys <= set(runs["key"])


def test_candidate_runs_skip_infeasible_segment_positions():
    runs = segments._build_candidate_runs(
        np.arange(1),
        np.arange(100, dtype=np.uint32),
        np.array([0, 100]),
        Fraction(4, 5),
        0,
        1,
    )
    assert runs["place"].tolist() == [0, *range(3, 81)]


def test_bitwise_majority_handles_empty_long_and_constant_runs():
    runs = [
        np.random.default_rng(size).integers(0, 2**64, size, np.uint64)
        for size in (15, 0, 16, 300, 1)
    ]
    runs += [np.full(size, 2**64 - 2, np.uint64) for size in (14, 15, 16, 17)]
    expected = [
        sum(
            (2 * sum(vote >> bit & 1 for vote in run.tolist()) > len(run)) << bit
            for bit in range(64)
        )
        for run in runs
    ]
    assert (
        lines._bitwise_majority(
            np.concatenate(runs), counts_to_offsets(list(map(len, runs)))[:-1]
        ).tolist()
        == expected
    )


def test_shuffle_bytes_are_bounded_when_one_task_reads_multiple_files(spark):
    items = np.random.default_rng(0).integers(0, 2**32, (2_000, 100), np.uint32)
    rows = ((i // 500 << 33 | i, 100, row.tobytes()) for i, row in enumerate(items))
    rows = checkpoint(
        table(spark, "node long, size int, hashes binary", *rows).coalesce(1)
    )
    with logged_events(spark) as events:
        assert segments.segment_buckets(rows, Fraction(4, 5)).collect() == []
    assert 0 < sum_shuffle_write_bytes(events) < 7 * items.size


def test_small_bins_share_tasks(spark, monkeypatch):
    monkeypatch.setattr(segments, "RUNS_PER_BIN", 10)
    cores = spark.sparkContext.defaultParallelism
    items = np.random.default_rng(0).integers(0, 2**32, (20 * cores, 20), np.uint32)
    df = table(
        spark,
        "node long, size int, hashes binary",
        *((i, 20, row.tobytes()) for i, row in enumerate(items)),
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(4 * cores),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    monkeypatch.setattr(segments, "split_buckets", lambda members, *_: members)
    with with_settings(spark, shuffle_conf), logged_events(spark) as events:
        segments.segment_buckets(checkpoint(df), Fraction(4, 5))
    stages = [
        json.loads(line)
        for line in events
        if b"StageCompleted" in line and b"FlatMapGroupsInArrow" in line
    ]
    assert [stage["Stage Info"]["Number of Tasks"] for stage in stages] == [cores]


def test_dedup_lines_keeps_first_occurrence_regardless_of_row_order(spark):
    words = random_words(1, 20)
    line = " ".join(words)
    near_dup = replace_random_words(words, 1, 2)
    texts = {
        9: f"{line}\n{line}",
        7: near_dup,
        5: line,
        2: f"own line\n{near_dup}\n{line}\n{near_dup}",
    }
    result = collect_by_id(
        lines.dedup_lines(table(spark, "doc_id long, text string", *texts.items()))
    )
    assert {i: row["removed_lines"] for i, row in result.items()} == {
        9: [0, 1],
        7: [0],
        5: [0],
        2: [2, 3],
    }
