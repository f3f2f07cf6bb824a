import shutil
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from statloom.llm import tokens
from statloom.llm.packing import (
    UNIT,
    RoundRobinSchedule,
    assemble_sequences,
    pack_documents,
)
from statloom.llm.token_files import read_tokens, write_tokens
from tests.llm.support import (
    collect_by_id,
    make_documents,
    random_text,
    get_tokenizer_path,
)

EDGE_CASE_TEXTS = [
    "It's 12 o'clock.",
    None,
    "",
    " \n",
    "ΟΔΟΣ e\u0301 \u0301x 𝄞\u00a0\x00",
    "a<|endoftext|>b",
    "x" * 5000,
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def memo(request):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(request.param))
    assert (
        tokens.encodes_word_by_word(tokenizer)
        == tokens.supports_word_normalization(tokenizer)
        == ("word" in request.param)
    )
    return tokenizer, tokens.CachingTokenizer(tokenizer, np.dtype("<u2"))


def encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(ids):
    return np.frombuffer(ids, "<u4").tolist()


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.text(
            st.one_of(
                st.sampled_from(" \t\n\v\f\r\x1c\x85'sS.,1aÉß\u0301"),
                st.characters(codec="utf-8"),
            )
        )
    )
)
def test_caching_tokenizer_matches_base_tokenizer(memo, texts):
    tokenizer, caching_tokenizer = memo
    ids, offsets = caching_tokenizer.encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == [
        encode_text(tokenizer, text) for text in texts
    ]


def test_encodes_new_words_when_cache_is_full(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 3000)
    caching_tokenizer = tokens.CachingTokenizer(tokenizer, np.dtype("<u4"))
    for text in (random_text(seed % 3, 100) for seed in range(6)):
        assert caching_tokenizer.encode(pa.array([text]))[0].tolist() == encode_text(
            tokenizer, text
        )


def sequential_round_robin(totals, quanta):
    sent = [0] * len(totals)
    deficits = [0] * len(totals)
    while sent != totals:
        for queue, quantum in enumerate(quanta):
            deficits[queue] += quantum
            while deficits[queue] >= UNIT and sent[queue] < totals[queue]:
                yield queue, sent[queue]
                deficits[queue] -= UNIT
                sent[queue] += 1


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 300), min_size=2, max_size=6),
    st.sampled_from([[], [0.03], [0.9]]),
    st.integers(1, 64),
)
def test_closed_form_schedule_matches_sequential_round_robin(totals, shares, window):
    schedule = RoundRobinSchedule.for_shares(np.array(totals), shares, window)
    runs = np.array(
        [
            (q, start, min(start + 37, n))
            for q, n in enumerate(totals)
            for start in range(0, n, 37)
        ]
    )
    segments = zip(*schedule.turns(*runs.T))
    scheduled = [
        (pos + i, (runs[run, 0], token + i))
        for run, token, length, pos in segments
        for i in range(length)
    ]
    assert sorted(scheduled) == list(
        enumerate(sequential_round_robin(totals, schedule.quanta.tolist()))
    )


def validate_and_count_mixtures(pieces, texts, tokenizer, window):
    """Assert that pieces exactly cover the documents and sequences; return each sequence's token counts by source."""
    ids_by_doc, mixtures, position = {}, {}, 0
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        assert piece["start"] == len(ids_by_doc.setdefault(piece["doc_id"], []))
        ids_by_doc[piece["doc_id"]] += unpack_token_ids(piece["ids"])
    assert ids_by_doc == {
        i: [*encode_text(tokenizer, text), 1] for i, text in enumerate(texts)
    }
    for piece in sorted(
        pieces, key=lambda piece: (piece["sequence_id"], piece["offset"])
    ):
        assert (piece["sequence_id"], piece["offset"]) == divmod(position, window)
        assert 0 < piece["length"] == len(piece["ids"]) // 4 <= window - piece["offset"]
        assert piece["doc_tokens"] == len(ids_by_doc[piece["doc_id"]])
        mixtures.setdefault(piece["sequence_id"], Counter())[piece["source"]] += piece[
            "length"
        ]
        position += piece["length"]
    return list(mixtures.values())


def test_sequences_match_corpus_mixture_across_partitions(
    spark, tokenizer, many_partitions
):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 30_000),
        *(random_text(seed, 3 * seed) for seed in range(120)),
    ]
    sources = [["web", "web", "books", "code", None][i % 5] for i in range(len(texts))]
    packed = pack_documents(
        make_documents(spark, texts, sources),
        tokens.Encoder(spark, 1, get_tokenizer_path()),
        window=256,
    )
    pieces = packed.toArrow().to_pylist()
    mixtures = validate_and_count_mixtures(pieces, texts, tokenizer, 256)
    corpus = sum(mixtures, Counter())
    assert all(
        abs(m[source] - 256 * n / corpus.total()) < 3
        for m in mixtures[:-1]
        for source, n in corpus.items()
    )

    sequences = (
        assemble_sequences(packed, 256, pad_id=9).orderBy("sequence_id").collect()
    )
    stream = [
        i
        for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"]))
        for i in unpack_token_ids(p["ids"])
    ]
    assert [i for row in sequences for i in unpack_token_ids(row.ids)] == stream + [
        9
    ] * (-len(stream) % 256)


def test_explicit_share_holds_until_source_is_exhausted_with_shared_queue(
    spark, tokenizer
):
    texts = [random_text(seed, 100) for seed in range(60)]
    sources = ["rare" if i % 6 == 0 else f"site {i}" for i in range(60)]
    encoder = tokens.Encoder(spark, 1, get_tokenizer_path())
    pieces = pack_documents(
        make_documents(spark, texts, sources), encoder, 128, {"rare": 0.5}, max_queues=3
    )
    rare_counts = [
        mixture["rare"]
        for mixture in validate_and_count_mixtures(
            pieces.toArrow().to_pylist(), texts, tokenizer, 128
        )
    ]
    active_counts = np.trim_zeros(rare_counts, "b")
    assert len(active_counts) < len(rare_counts) / 2 and all(
        abs(count - 64) <= 2 for count in active_counts[:-1]
    )
    with pytest.raises(ValueError, match="leave room"):
        RoundRobinSchedule.for_shares(np.array([5, 5]), [1.0], 128)


def test_assigns_queues_by_token_count_and_keeps_other_sources_proportional(
    spark, tokenizer, many_partitions
):
    texts = [*(random_text(seed, 10) for seed in range(120)), random_text(0, 1_200)]
    sources = [*(f"site {i // 40}" for i in range(120)), "book"]
    encoder = tokens.Encoder(spark, 1, get_tokenizer_path())
    pieces = (
        pack_documents(
            make_documents(spark, texts, sources), encoder, 256, max_queues=1
        )
        .toArrow()
        .to_pylist()
    )
    mixtures = validate_and_count_mixtures(pieces, texts, tokenizer, 256)
    corpus = sum(mixtures, Counter())
    assert all(
        abs(m["book"] - 256 * corpus["book"] / corpus.total()) < 3
        for m in mixtures[:-1]
    )
    max_length = max(
        piece["doc_tokens"] for piece in pieces if piece["source"] != "book"
    )
    for counts in accumulate(mixtures):
        assert all(
            abs(counts[source] - counts.total() * n / corpus.total()) <= max_length
            for source, n in corpus.items()
        )


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(0, 50_000),
        *(
            f"{random_text(seed % 20, 30)} {random_text(seed, 3)}"
            for seed in range(600)
        ),
    ]
    token_dir = tmp_path_factory.mktemp("stored") / "token files"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_tokens(
        make_documents(spark, texts),
        str(token_dir),
        tokens.Encoder(spark, 2, get_tokenizer_path()),
        300,
        8000,
    )
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    return texts, token_dir


def test_token_files_round_trip_in_order_and_ignore_orphaned_shard(
    spark, tokenizer, stored
):
    texts, token_dir = stored
    # Simulate a partial shard left by a task whose executor was lost.
    (token_dir / "shards" / "00000000-lost.bin").write_bytes(b"half a shard")
    expected = [[*encode_text(tokenizer, text), 2] for text in texts]
    starts = accumulate(map(len, expected), initial=0)
    actual = {
        i: (r["start"], r["n_tokens"], unpack_token_ids(r["ids"]))
        for i, r in collect_by_id(read_tokens(spark, str(token_dir))).items()
    }
    assert actual == {
        i: (start, len(ids), ids)
        for i, (ids, start) in enumerate(zip(expected, starts))
    }
    index = (
        spark.read.parquet(str(token_dir / "index"))
        .orderBy("shard", "byte_offset")
        .collect()
    )
    assert [row.doc_id for row in index] == list(range(len(texts))) and len(
        {row.shard for row in index}
    ) > 1
    filtered_df = read_tokens(spark, str(token_dir), "doc_id in (9, 11)")
    assert {
        i: unpack_token_ids(row["ids"]) for i, row in collect_by_id(filtered_df).items()
    } == {9: expected[9], 11: expected[11]}


def test_dictionary_improves_compression_of_short_documents(spark, tokenizer, stored):
    texts, token_dir = stored
    baseline_bytes = sum(
        len(zstandard.compress(np.array(encode_text(tokenizer, text), "<u2").tobytes()))
        for text in texts[8:]
    )
    assert (
        spark.read.parquet(str(token_dir / "index"))
        .where("doc_id >= 8")
        .groupBy()
        .sum("n_bytes")
        .first()[0]
        < baseline_bytes / 2
    )


def test_read_tokens_rejects_corrupt_files(spark, stored, tmp_path):
    token_dir = shutil.copytree(
        stored[1], tmp_path / "copy", ignore=shutil.ignore_patterns("*.crc")
    )
    # Simulate corruption by overwriting the last two bytes of a shard.
    shard = max((token_dir / "shards").iterdir())
    shard.write_bytes(shard.read_bytes()[:-2] + b"??")
    with pytest.raises(Exception, match="checksum"):
        read_tokens(spark, str(token_dir)).collect()
    (token_dir / "dictionary.zstd").write_bytes(b"another one")
    with pytest.raises(ValueError, match="dictionary"):
        read_tokens(spark, str(token_dir))


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_input_and_null_text(spark, tmp_path, texts):
    docs = make_documents(spark, texts)
    encoder = tokens.Encoder(spark, 70_000, get_tokenizer_path())
    write_tokens(docs, str(tmp_path), encoder)
    for result in (read_tokens(spark, str(tmp_path)), pack_documents(docs, encoder)):
        assert [unpack_token_ids(row.ids) for row in result.collect()] == [
            [70_000]
        ] * len(texts)
    with pytest.raises(FileExistsError):
        write_tokens(docs, str(tmp_path), encoder)
