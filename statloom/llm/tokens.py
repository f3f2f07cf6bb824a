"""Encode documents with a pretrained tokenizer and assign global token offsets across the sorted corpus."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, spark_partition_id
from tokenizers import Tokenizer

from statloom.llm.batches import DictionaryEncodedWords, iter_chunks
from statloom.sources.tables import create_literal_table

DEFAULT_TOKENIZER = "word_bpe_49k.json"
MEMO_BYTES = 48 << 20
TEXTS_PER_CALL = 2_000
# A plain word is Latin letters with an optional trailing full stop or comma. The samples probe tokenizer behaviour.
PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"
PLAIN_SAMPLES = (
    "The",
    "tokenisers,",
    "NAÏVE.",
    "Straße,",
    "éte.",
    "s",
    "xqzjv",
    "camelCase",
    "I.",
)
OTHER_SAMPLES = (
    "It's",
    "12",
    "3",
    "(naïve)",
    "...",
    "!",
    "ΟΔΟΣ",
    "\u0301x",
    "中文",
    "a",
)


class Encoder:
    """Document encoder that loads a ``tokenizers`` file on the driver and broadcasts it to the executors.

    ``end_id`` is the end-of-document token id. If no file is given, the default tokenizer is loaded from the folder
    set in the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(
        self, spark: SparkSession, end_id: int, tokenizer_file: str | None = None
    ):
        if not tokenizer_file and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "Name a tokenizer file, or set TOKENIZER_DIR to the folder that holds the default one."
            )
        tokenizer = Tokenizer.from_file(
            tokenizer_file
            or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.end_id = end_id
        self.dtype = np.dtype(
            "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )
        self._shared = spark.sparkContext.broadcast({"definition": tokenizer.to_str()})

    @property
    def definition(self) -> str:
        """The tokenizer as JSON."""
        return self._shared.value["definition"]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the untruncated token ids, with ``end_id`` appended to each text, and the texts' start offsets."""
        # Workers reuse their copy of a broadcast value, so a word cache stored in it persists across tasks.
        worker_state = self._shared.value
        if "memo" not in worker_state:
            worker_state["memo"] = CachingTokenizer(
                Tokenizer.from_str(self.definition), self.dtype
            )
        ids, offsets = worker_state["memo"].encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )

    def encode_slice(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Encode a partition in chunks, yielding ``(rows, ids, offsets)`` for each chunk.

        In ``rows``, ``text`` is replaced by ``n_tokens`` and ``start``, the row's token offset within the partition.
        """
        base_offset = 0
        for chunk in iter_chunks(batches, "text"):
            ids, offsets = self.encode(chunk["text"])
            rows = chunk.drop_columns("text").append_column(
                "n_tokens", pa.array(np.diff(offsets))
            )
            yield rows.append_column(
                "start", pa.array(base_offset + offsets[:-1])
            ), ids, offsets
            base_offset += len(ids)


class CachingTokenizer:
    """Tokenizer wrapper that caches token ids per word when the tokenizer treats whitespace only as a separator.

    If the tokenizer also lowercases and splits off punctuation, "Word," and "word" share a cache entry, and plain
    lowercase words go directly to its model. The cache stops growing at ``MEMO_BYTES``, enough for all common words.
    """

    def __init__(self, tokenizer: Tokenizer, dtype: np.dtype):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer, self._dtype = tokenizer, dtype
        self._by_word = encodes_word_by_word(tokenizer)
        self._by_stem = self._by_word and supports_word_normalization(tokenizer)
        self._words = pa.array([], pa.string())
        self._ids = self._ask(self._words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the texts' start offsets."""
        if not self._by_word:
            ids = self._ask(texts)
        else:
            words = DictionaryEncodedWords.of(texts)
            pieces = DictionaryEncodedWords.of(
                _normalize_plain_words(words.vocabulary)
                if self._by_stem
                else words.vocabulary
            )
            ids = _concat_word_ids(
                _concat_word_ids(self._recall(pieces.vocabulary), pieces), words
            )
        return ids.values.to_numpy(), ids.offsets.to_numpy()

    def _recall(self, vocabulary: pa.Array) -> pa.ListArray:
        matches = pc.index_in(self._words, vocabulary)
        cache_idx = np.full(len(vocabulary), -1)
        cache_idx[matches.drop_null().to_numpy()] = np.flatnonzero(matches.is_valid())
        misses = np.flatnonzero(cache_idx < 0)
        uncached = vocabulary.take(misses)
        fast_path = (
            pc.ascii_is_alpha(uncached).to_numpy(zero_copy_only=False) & self._by_stem
        )
        misses = np.r_[misses[fast_path], misses[~fast_path]]
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        ids = pa.concat_arrays(
            [
                self._ids,
                self._ask_model(uncached.filter(fast_path)),
                self._ask(uncached.filter(~fast_path)),
            ]
        )
        if self._words.nbytes + ids.nbytes < MEMO_BYTES:
            self._words, self._ids = (
                pa.concat_arrays([self._words, vocabulary.take(misses)]),
                ids,
            )
        return ids.take(cache_idx)

    def _ask(self, texts: pa.Array) -> pa.ListArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        batches = (
            texts[start : start + TEXTS_PER_CALL].to_pylist()
            for start in range(0, len(texts), TEXTS_PER_CALL)
        )
        return self._listed(
            encoding.ids for batch in batches for encoding in encode(batch)
        )

    def _ask_model(self, words: pa.Array) -> pa.ListArray:
        tokenize = self._tokenizer.model.tokenize
        return self._listed(
            [token.id for token in tokenize(word)]
            for word in words.to_numpy(zero_copy_only=False)
        )

    def _listed(self, id_lists: Iterable[list[int]]) -> pa.ListArray:
        ids, offsets = [], [0]
        for id_list in id_lists:
            ids += id_list
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, np.array(ids, self._dtype))


def _normalize_plain_words(words: pa.Array) -> pa.Array:
    """Lowercase A-Z and insert a space before trailing punctuation in plain words; leave other words unchanged."""
    normalized = pc.replace_substring(
        pc.replace_substring(pc.ascii_lower(words), ".", " ."), ",", " ,"
    )
    return pc.if_else(
        pc.match_substring_regex(words, PLAIN_WORD_PATTERN), normalized, words
    )


def _concat_word_ids(ids: pa.ListArray, words: DictionaryEncodedWords) -> pa.ListArray:
    """Concatenate the token ids of each text's words, given the ``ids`` of each vocabulary entry."""
    ids_per_word = ids.take(words.codes)
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(words.offsets), ids_per_word.values
    )


def supports_word_normalization(tokenizer: Tokenizer) -> bool:
    """Check that :func:`_normalize_plain_words` preserves token ids and lowercase ASCII reaches the model unchanged."""
    if any(
        re.fullmatch(r"[\w.,]+", token.content)
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return False
    raw_ids, normalized_ids = (
        [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        for texts in (
            PLAIN_SAMPLES,
            _normalize_plain_words(pa.array(PLAIN_SAMPLES)).to_pylist(),
        )
    )
    expected = [
        (word.lower(), ids)
        for word, ids in zip(PLAIN_SAMPLES, raw_ids)
        if word.isalpha()
    ]
    return raw_ids == normalized_ids and all(
        [token.id for token in tokenizer.model.tokenize(word)] == ids
        for word, ids in expected
    )


def encodes_word_by_word(tokenizer: Tokenizer) -> bool:
    """Check that the tokenizer splits on whitespace and discards it, so words can be encoded independently."""
    separators = (*" \t\n\v\f\r", "\n\n")
    probe = "".join(
        f"{a}{separator}{b} "
        for a in OTHER_SAMPLES
        for b in OTHER_SAMPLES
        for separator in separators
    )
    if tokenizer.pre_tokenizer is None:
        return False
    pieces = [
        probe[start:end]
        for _, (start, end) in tokenizer.pre_tokenizer.pre_tokenize_str(probe)
    ]
    pieces += [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    if any(character.isspace() for piece in pieces for character in piece):
        return False
    ids = {
        word: tokenizer.encode(word, add_special_tokens=False).ids
        for word in OTHER_SAMPLES
    }
    return tokenizer.encode(probe, add_special_tokens=False).ids == [
        i for word in probe.split() for i in ids[word]
    ]


def range_partition(docs: DataFrame, *order: str) -> DataFrame:
    """Range-partition and sort rows by the unique sort key ``order``, adding the partition id as ``slice``."""
    return (
        docs.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("slice", spark_partition_id())
    )


def with_global_offsets(encoded: DataFrame) -> DataFrame:
    """Convert ``start`` in a materialised table from an offset within its ``slice`` to a global token offset.

    There is only one token total per partition, so the prefix sums are computed on the driver and broadcast.
    """
    totals = dict(sorted(encoded.groupBy("slice").agg(F.sum("n_tokens")).collect()))
    base_offsets = create_literal_table(
        encoded.sparkSession,
        zip(totals, accumulate(totals.values(), initial=0)),
        "slice int, base long",
    )
    return (
        encoded.join(broadcast(base_offsets), "slice")
        .withColumn("start", expr("base + start"))
        .drop("slice", "base")
    )
