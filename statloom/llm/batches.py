"""Task-level text utilities: size-bounded Arrow chunks, words encoded as NumPy arrays, and n-gram hashing."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from statloom.session import compute_task_count

CHUNK_BYTES = 4 << 20
# Cap batches at the chunk size so that each task avoids allocating and clearing much larger buffers.
SMALL_BATCH_CONFIG = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(CHUNK_BYTES),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}
BINNED_BYTES_PER_TASK = 64 << 20


def split_batch(batch: pa.RecordBatch, sizes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Split a batch into non-empty slices whose total size exceeds ``CHUNK_BYTES`` by at most one row."""
    chunk_starts = np.flatnonzero(
        run_start_mask((np.cumsum(sizes) - sizes) // CHUNK_BYTES)
    )
    return (
        batch.slice(start, end - start)
        for start, end in pairwise([*chunk_starts, len(batch)])
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, weight: int = 1
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of rows, limited by the byte size of ``column``, to bound a task's memory usage."""
    for batch in batches:
        yield from split_batch(
            batch,
            pc.binary_length(batch[column]).fill_null(0).to_numpy() * np.int64(weight),
        )


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def map_chunks(
    df: DataFrame,
    column: str,
    function: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    weight: int = 1,
) -> DataFrame:
    """Apply a function that maps each chunk of rows to the columns of ``schema``.

    Row sizes are multiplied by ``weight``. Increase it if the function's arrays would not fit in the CPU cache.
    """
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(function(chunk)), schema=output_schema)
            for chunk in iter_chunks(batches, column, weight)
        )

    return df.mapInArrow(process_batches, schema)


def freeze_imports() -> None:
    """Freeze loaded libraries once per worker so that the full garbage collection after each task skips them."""
    if not gc.get_freeze_count():
        gc.freeze()


def group_by_bin(
    packed_df: DataFrame, num_bins: int, total_bytes: float
) -> GroupedData:
    """Group packed rows by ``bin``. Bins share tasks based on ``total_bytes``, as Python tasks are costly to start."""
    num_tasks = compute_task_count(
        packed_df.sparkSession, total_bytes / BINNED_BYTES_PER_TASK
    )
    return packed_df.repartition(min(num_bins, num_tasks), "bin").groupBy("bin")


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers, a plain sort is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values.compress(run_start_mask(sorted_values))


def prefilter_keys(keys: np.ndarray, target_keys: np.ndarray) -> np.ndarray:
    """Return the indices of uniform unsigned keys whose low bits match a target key. May include false positives."""
    bitmap = np.zeros(1 << min(len(target_keys).bit_length() + 6, 22), bool)
    bitmap[target_keys & (len(bitmap) - 1)] = True
    return np.flatnonzero(bitmap.take((keys & (len(bitmap) - 1)).astype(np.intp)))


def find_frequent_values(values: np.ndarray, threshold: int) -> np.ndarray:
    """Return the values that occur more than ``threshold`` times. The result may contain duplicates."""
    sorted_values = np.sort(values)
    return sorted_values[threshold:][
        sorted_values[threshold:] == sorted_values[:-threshold]
    ]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.r_[0, np.cumsum(counts, dtype=np.int64)]


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(counts)), counts)
    return run_ids, np.arange(len(run_ids)) - counts_to_offsets(counts)[run_ids]


def run_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum unsigned values between consecutive offsets, modulo 2 ** 64. Faster than ``reduceat`` on short runs."""
    prefix_sums = np.empty(len(values) + 1, np.uint64)
    prefix_sums[0] = 0
    values.cumsum(out=prefix_sums[1:])
    prefix_sums = prefix_sums.take(offsets)
    return prefix_sums[1:] - prefix_sums[:-1]


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize the values between consecutive offsets as the elements of an Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize a binary column into ``(values, offsets)``. The inverse of :func:`to_binary`."""
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(
        memoryview(data or b"").toreadonly()[offsets[0] : offsets[-1]], dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack_by_group(
    values: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct group ids and each group's values packed as bytes, the cheapest format to shuffle."""
    group_ids = group_ids.astype(np.min_scalar_type(group_ids.max(initial=0)))
    order = np.argsort(group_ids, kind="stable")
    starts = np.flatnonzero(run_start_mask(group_ids.take(order)))
    return group_ids[order[starts]].astype(np.int64), to_binary(
        values.take(order), np.r_[starts, len(order)]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a pseudorandom permutation of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Cheaply combine ordered pairs of 32-bit hashes. The high bits of the result are well mixed."""
    mixed = first * 0x9E3779B1
    mixed ^= second
    mixed *= 0x85EBCA6B
    return mixed


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, vectorized over 8-byte blocks to avoid a Python call per string."""
    data, offsets = from_binary(strings, np.uint8)
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.r_[data, np.zeros(8, np.uint8)], strides=1
    )
    shifts = np.arange(64, -1, -8).astype(np.uint64)

    def read_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return uint64_view[positions] << shifts.take(remaining_bytes, mode="clip")

    lengths = np.diff(offsets)
    sums = read_blocks(offsets[:-1], lengths) + lengths.view(np.uint64)
    long_rows = np.flatnonzero(lengths > 8)
    tail_block_counts = (lengths[long_rows] - 1) // 8
    rows, block_indices = expand_runs(tail_block_counts)
    rows = long_rows[rows]
    starts = 8 * (block_indices + 1)
    tail_hashes = mix64(
        mix64(read_blocks(offsets[rows] + starts, lengths[rows] - starts))
        + starts.view(np.uint64)
    )
    sums[long_rows] += run_sums(tail_hashes, counts_to_offsets(tail_block_counts))
    return mix64(sums)


def iter_doubling_window_hashes(
    hashes: np.ndarray, width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(length, hashes)`` for the sliding windows of each length 1, 2, 4, ... and finally ``width``."""
    length = 1
    yield length, hashes
    while length < width:
        step = min(length, width - length)
        length, hashes = length + step, mix64(hashes[:-step] + length) + hashes[step:]
        yield length, hashes


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash of each full sliding window of ``width`` entries."""
    return next(
        result
        for length, result in iter_doubling_window_hashes(hashes, width)
        if length == width
    )


@dataclass(frozen=True)
class DictionaryEncodedWords:
    """Tokenized texts, where the words of text i are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.

    Expensive Python operations run once per vocabulary entry rather than once per word.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> DictionaryEncodedWords:
        """Tokenize texts on ASCII whitespace. Texts must not be null."""
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_lists.offsets.to_numpy(),
        )._without_empty()

    def respelled(
        self, normalize: Callable[[pa.Array], pa.Array]
    ) -> DictionaryEncodedWords:
        """Normalize the vocabulary, merging entries that become equal and dropping words that become empty."""
        encoded = normalize(self.vocabulary).dictionary_encode()
        return DictionaryEncodedWords(
            encoded.dictionary, encoded.indices.to_numpy()[self.codes], self.offsets
        )._without_empty()

    def _without_empty(self) -> DictionaryEncodedWords:
        empty_indices = np.flatnonzero(self.codes == self.vocabulary.index("").as_py())
        return DictionaryEncodedWords(
            self.vocabulary,
            np.delete(self.codes, empty_indices),
            self.offsets - np.searchsorted(empty_indices, self.offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry."""
        entries = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.vocabulary_hashes()[self.codes]


class FlatWords(DictionaryEncodedWords):
    """Words with one vocabulary entry per occurrence. Skipping deduplication is faster when only hashes are needed."""

    @classmethod
    def of_lines(cls, text: bytes) -> FlatWords:
        """Tokenize ``\\n``-terminated lines on spaces and control characters (bytes up to 0x20)."""
        data = np.frombuffer(text, np.uint8)
        separator_indices = np.flatnonzero(data <= ord(" "))
        offsets = np.r_[0, separator_indices - np.arange(len(separator_indices))]
        line_ends = offsets[1:].compress(data.take(separator_indices) == ord("\n"))
        offsets = offsets.compress(run_start_mask(offsets))
        words = to_binary(
            np.frombuffer(text.translate(None, bytes(range(ord(" ") + 1))), np.uint8),
            offsets,
        )
        return cls(
            words.view(pa.string()),
            np.arange(len(words)),
            np.r_[0, np.searchsorted(offsets, line_ends)],
        )

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry."""
        return hash_strings(self.vocabulary)


def distinct_pairs(
    text_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct (text index, word code) pairs as two arrays."""
    pairs = distinct(text_indices << 32 | codes)
    return pairs >> 32, pairs & 0xFFFFFFFF
