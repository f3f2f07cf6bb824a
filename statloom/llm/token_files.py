"""Binary storage for token ids with random access to individual documents.

Single documents are too short to compress well, so they all share one Zstandard dictionary. The folder layout is:

``dictionary.zstd``
    The dictionary, trained on the serialised token ids of a sample of documents.
``shards/*.bin``
    The dictionary's SHA-256, followed by one checksummed frame per document, in ascending ``doc_id`` order.
``index/``
    Parquet rows ``(doc_id, start, n_tokens, shard, byte_offset, n_bytes)``; ``start`` is the global token offset.
``manifest.json``
    The token dtype, the end-of-document token id, and the dictionary and tokenizer hashes. It is written last.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from itertools import chain, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from statloom.functions.draws import key_hash
from statloom.llm.batches import (
    arrow_schema,
    run_start_mask,
    split_batch,
    map_chunks,
    counts_to_offsets,
    to_binary,
)
from statloom.llm.corpus import select_texts, deduplicate_by_doc_id
from statloom.llm.tokens import Encoder, range_partition, with_global_offsets
from statloom.session import checkpoint, scratch_scope
from statloom.sources import files

INDEX_SCHEMA = "doc_id long, start long, n_tokens long, shard string, byte_offset long, n_bytes long"
TOKENS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
# Longer documents compress well on their own and are excluded from the dictionary training sample to bound its size.
MAX_SAMPLE_BYTES = 8 << 10


def train_dictionary(
    docs: DataFrame, encoder: Encoder, sample_documents: int, dictionary_bytes: int
) -> bytes:
    """Train a Zstandard dictionary on the short documents in a random sample of size ``sample_documents``.

    Returns empty bytes if there is too little training data.
    """
    id_hash = key_hash(0, "doc_id")
    max_hash = (
        docs.select(id_hash.alias("draw"))
        .orderBy("draw")
        .limit(sample_documents)
        .agg(F.max("draw"))
        .first()[0]
    )
    sample = docs.where(
        (id_hash <= max_hash) & (octet_length("text") <= MAX_SAMPLE_BYTES)
    ).repartition(1)

    def encode_batch(batch: pa.RecordBatch) -> tuple:
        return batch["doc_id"], to_binary(*encoder.encode(batch["text"]))

    encoded = (
        map_chunks(sample, "text", encode_batch, "doc_id long, ids binary")
        .toArrow()
        .sort_by("doc_id")["ids"]
    )
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, encoded.to_pylist(), k=256, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


@scratch_scope()
def write_tokens(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    sample_documents: int = 2_000,
    dictionary_bytes: int = 64 << 10,
    level: int = 3,
) -> None:
    """Encode documents without truncation and write them to a new ``folder`` accessible to both Spark and PyArrow.

    Each task streams its ``doc_id`` range into a shard named uniquely for the task attempt. Only committed attempts
    are indexed, so a lost executor leaves at worst an orphaned file.

    Null text is treated as empty and encodes to just the end-of-document token. Null and duplicate ids are handled as
    in :func:`deduplicate_by_doc_id`, other columns are ignored, and empty input produces a folder with no shards.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, folder)
    if files.list_dir(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    docs = select_texts(deduplicate_by_doc_id(docs))
    dictionary = train_dictionary(docs, encoder, sample_documents, dictionary_bytes)
    files.write_bytes(spark, f"{folder}/dictionary.zstd", dictionary)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = encoder.encode_slice(batches)
        if (first_chunk := next(chunks, None)) is None:
            return
        shard_name = f"{first_chunk[0]['slice'][0].as_py():08}-{uuid.uuid4().hex}.bin"
        compressor = zstandard.ZstdCompressor(
            level,
            _load_dictionary(dictionary),
            write_checksum=True,
            write_dict_id=False,
        )
        fs, path = _resolve_filesystem(f"{folder}/shards")
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{shard_name}") as shard:
            shard.write(hashlib.sha256(dictionary).digest())
            for rows, ids, offsets in chain([first_chunk], chunks):
                frames = [
                    compressor.compress(ids[start:end].tobytes())
                    for start, end in pairwise(offsets)
                ]
                sizes = np.array([len(frame) for frame in frames])
                locations = {
                    "shard": [shard_name] * len(rows),
                    "byte_offset": shard.tell() + counts_to_offsets(sizes)[:-1],
                }
                shard.write(b"".join(frames))
                yield pa.record_batch(
                    dict(zip(rows.schema.names, rows.columns))
                    | locations
                    | {"n_bytes": sizes}
                )

    schema = "doc_id long, slice int, n_tokens long, start long, shard string, byte_offset long, n_bytes long"
    index_entries = checkpoint(
        range_partition(docs, "doc_id").mapInArrow(write_shard, schema)
    )
    with_global_offsets(index_entries).select(
        *arrow_schema(INDEX_SCHEMA).names
    ).write.parquet(f"{folder}/index")
    manifest = {
        "dtype": encoder.dtype.str,
        "end_id": encoder.end_id,
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "tokenizer_sha256": hashlib.sha256(encoder.definition.encode()).hexdigest(),
    }
    files.write_json(spark, f"{folder}/manifest.json", manifest)


def read_tokens(
    spark: SparkSession, folder: str, where: Column | str = "true"
) -> DataFrame:
    """Read token files as ``(doc_id, start, n_tokens, ids)``, with ``ids`` as little-endian unsigned 32-bit integers.

    ``where`` is a predicate on the index, such as ``"doc_id = 7"``; only frames for matching rows are fetched.
    Raises an error if a frame is corrupt, or if the dictionary or a shard comes from a different run.
    """
    folder = files.qualify_path(spark, folder)
    manifest = files.read_json(spark, f"{folder}/manifest.json")
    dictionary = files.read_bytes(spark, f"{folder}/dictionary.zstd")
    digest = hashlib.sha256(dictionary).digest()
    if digest.hex() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"The dictionary in {folder} is not the one that its documents were compressed with."
        )
    output_schema = arrow_schema(TOKENS_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(_load_dictionary(dictionary))
        fs, path = _resolve_filesystem(f"{folder}/shards")
        for batch in batches:
            for entries in split_batch(batch, 4 * batch["n_tokens"].to_numpy()):
                frames = _read_frames(fs, path, entries, digest)
                token_arrays = [
                    np.frombuffer(decompressor.decompress(frame), manifest["dtype"])
                    for frame in frames
                ]
                sizes = np.array([len(ids) for ids in token_arrays])
                ids = to_binary(
                    np.concatenate(token_arrays).astype("<u4"), counts_to_offsets(sizes)
                )
                yield pa.record_batch(
                    [entries["doc_id"], entries["start"], sizes, ids],
                    schema=output_schema,
                )

    return (
        spark.read.schema(INDEX_SCHEMA)
        .parquet(f"{folder}/index")
        .where(where)
        .mapInArrow(read_partition, TOKENS_SCHEMA)
    )


def _read_frames(
    fs: FileSystem, path: str, entries: pa.RecordBatch, digest: bytes
) -> Iterator[bytes]:
    """Yield the compressed frame for each index entry, coalescing contiguous frames into a single read."""
    shard_names = entries["shard"].to_numpy(zero_copy_only=False)
    offsets = entries["byte_offset"].to_numpy()
    sizes = entries["n_bytes"].to_numpy()
    is_range_start = run_start_mask(shard_names) | (
        offsets != np.roll(offsets + sizes, 1)
    )
    for start, end in pairwise([*np.flatnonzero(is_range_start), len(entries)]):
        bounds = counts_to_offsets(sizes[start:end])
        with fs.open_input_file(f"{path}/{shard_names[start]}") as shard:
            if shard.read(len(digest)) != digest:
                raise ValueError(
                    f"The shard {shard_names[start]} was compressed with another dictionary."
                )
            content = shard.read_at(bounds[-1], offsets[start])
        yield from (content[low:high] for low, high in pairwise(bounds))


def _load_dictionary(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if dictionary else None


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Convert a qualified Hadoop path to a PyArrow filesystem and path; the two differ in S3 schemes and escaping."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))
