"""Find near-duplicate documents using circulant MinHash (Li and Li 2022), banding and exact Jaccard verification."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, when

from statloom.llm.batches import (
    DictionaryEncodedWords,
    distinct,
    map_chunks,
    mix64,
    window_hashes,
)
from statloom.llm.corpus import packed, select_texts, deduplicate_by_doc_id
from statloom.llm.linking import similar_groups
from statloom.llm.sieve import bloom_filter_join
from statloom.llm.skew import SaltedGroups
from statloom.session import checkpoint, keeps_only_result

SHINGLES_PER_BATCH = 256


@dataclass(frozen=True)
class CirculantMinHash:
    """Compute MinHash signatures of ``bands * rows`` coordinates from only two permutations of ``slots`` positions.

    The initial permutation randomizes the positions of a set's members. Coordinate k is their minimum under the second
    permutation, circularly shifted by k. All coordinates of a member thus form one contiguous slice of a lookup table.
    """

    bands: int
    rows: int
    seed: int = 0
    slots: int = 1 << 20

    @classmethod
    def for_threshold(
        cls, threshold: float, miss_rate: float, rows: int = 6, seed: int = 0
    ) -> CirculantMinHash:
        """Create an instance with enough bands for a false negative rate of at most ``miss_rate`` at the threshold."""
        bands = (
            math.ceil(math.log(miss_rate) / math.log1p(-(threshold**rows)))
            if threshold < 1
            else 1
        )
        return cls(bands, rows, seed)

    @cached_property
    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        """The initial and circulant permutations. Each task derives them from the seed."""
        keys = mix64(
            np.arange(2 * self.slots, dtype=np.uint64)
            + 2 * self.slots * (self.seed + 1)
        )
        initial, circulant = np.argsort(keys.reshape(2, -1)).astype(np.uint32)
        return initial, circulant

    @cached_property
    def _shifts(self) -> np.ndarray:
        circulant = self.permutations[1]
        length = self.bands * self.rows
        return sliding_window_view(np.r_[circulant[-length:], circulant], length)

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Return the MinHash signature of a set of hashes, ordered from the largest shift down to a shift of one."""
        positions = self.permutations[0][hashes % self.slots]
        minima = np.full(self.bands * self.rows, self.slots, np.uint32)
        for start in range(0, len(positions), SHINGLES_PER_BATCH):
            np.minimum(
                minima,
                self._shifts[positions[start : start + SHINGLES_PER_BATCH]].min(axis=0),
                out=minima,
            )
        return minima

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return an LSH bucket key for each band of each signature."""
        keys = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for coordinates in signatures.reshape(-1, self.bands, self.rows).transpose(
            2, 0, 1
        ):
            keys = mix64(keys + coordinates)
        return keys.view(np.int64)


@dataclass(frozen=True)
class Jaccard:
    """A predicate that links sorted sets whose Jaccard similarity is at least ``threshold``, using exact arithmetic."""

    threshold: Fraction

    def possible(
        self, shared: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Return whether an intersection of size ``shared`` would meet the threshold."""
        return (
            shared * self.threshold.denominator
            >= (size + other_size - shared) * self.threshold.numerator
        )

    def holds(self, a: np.ndarray, b: np.ndarray) -> bool:
        """Return whether the Jaccard similarity of two sets meets the threshold."""
        return self.possible(
            len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b)
        )


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes, after ASCII lowercasing."""
    words = DictionaryEncodedWords.of(pc.ascii_lower(texts))
    hashes = words.hashes()
    shingles = window_hashes(hashes, width)
    return [
        (
            distinct(shingles[start : end - width + 1])
            if end - start >= width
            else window_hashes(hashes[start:end], max(end - start, 1))
        )
        for start, end in pairwise(words.offsets.tolist())
    ]


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate documents and return ``(doc_id, n_shingles, component_id, kept)``.

    Documents are linked if the Jaccard similarity of their full shingle sets is at least ``threshold``, and each
    component is identified by its smallest document id. Every link is verified, and a pair exactly at the threshold is
    missed with probability ``miss_rate``. Documents with identical sets are merged before the search, and buckets of
    any size are fully resolved.

    Text with fewer than ``shingle_words`` words has one shingle. Null or blank text has none and is never linked. Null
    and duplicate ids are handled as in :func:`deduplicate_by_doc_id`, other columns are ignored, and empty input
    produces an empty result.
    """
    return _find_duplicate_components(
        deduplicate_by_doc_id(docs), shingle_words, threshold, miss_rate, seed
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
    seed: int = 0,
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` marks as kept, one per group, with all their columns."""
    docs = deduplicate_by_doc_id(docs)
    duplicate_ids = (
        _find_duplicate_components(docs, shingle_words, threshold, miss_rate, seed)
        .where("not kept")
        .select("doc_id")
    )
    return bloom_filter_join(
        packed(docs), duplicate_ids, ["doc_id"], "left_anti"
    ).select("row.*")


@keeps_only_result
def _find_duplicate_components(
    docs: DataFrame, width: int, threshold: float, miss_rate: float, seed: int
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError(
            "Shingles need a word, and the threshold and the miss rate must lie between 0 and 1."
        )
    minhash = CirculantMinHash.for_threshold(threshold, miss_rate, seed=seed)

    def fingerprint_docs(batch: pa.RecordBatch) -> tuple:
        sets = build_shingle_sets(batch["text"], width)
        buckets = minhash.buckets(
            np.array([minhash.signature(shingles) for shingles in sets])
        )
        return (
            batch["doc_id"],
            list(map(len, sets)),
            list(map(xxhash.xxh3_128_digest, sets)),
            list(map(bytes, buckets)),
        )

    def serialize_shingle_sets(batch: pa.RecordBatch) -> tuple:
        return batch["doc_id"], [
            shingles.tobytes() for shingles in build_shingle_sets(batch["text"], width)
        ]

    def load_items(nodes: DataFrame) -> DataFrame:
        candidate_docs = bloom_filter_join(
            select_texts(docs), checkpoint(nodes.toDF("doc_id")), ["doc_id"]
        )
        return map_chunks(
            candidate_docs, "text", serialize_shingle_sets, "node long, item binary"
        )

    schema = "doc_id long, n_shingles long, digest binary, buckets binary"
    fingerprinted = checkpoint(
        map_chunks(select_texts(docs), "text", fingerprint_docs, schema)
    )
    digest_groups = SaltedGroups(fingerprinted, ["digest"], ["doc_id"])
    unique_sets = checkpoint(
        digest_groups.summary(
            node=F.min("doc_id"), size=first("n_shingles"), buckets=first("buckets")
        )
    )
    groups = similar_groups(
        unique_sets.where("size > 0"),
        load_items,
        Jaccard(Fraction(threshold).limit_denominator(10_000)),
    )

    component = when(col("n_shingles") > 0, coalesce("component", "node")).otherwise(
        col("doc_id")
    )
    return digest_groups.join(unique_sets.join(groups, "node", "left")).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == col("doc_id")).alias("kept"),
    )
