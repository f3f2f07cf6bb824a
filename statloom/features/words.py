"""Per-document word counts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from statloom.functions import quoted
from statloom.functions.text import words
from statloom.numerics.arrow import split_into_blocks
from statloom.operators.joins import semi_join


def word_counts(
    documents: DataFrame, key: str, text: str, vocabulary: DataFrame | None = None
) -> DataFrame:
    """Count words per document as ``(key, word, n)``, optionally restricted to the ``word`` column of ``vocabulary``.

    Each document is a single row, so words are counted within each partition; ``groupBy`` would shuffle the corpus.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, word_lists in (
            block for batch in batches for block in split_into_blocks(batch.columns)
        ):
            tokens = pa.table(
                {
                    key: keys.take(pc.list_parent_indices(word_lists)),
                    "word": word_lists.flatten(),
                }
            )
            block_counts = tokens.group_by([key, "word"], use_threads=False).aggregate(
                [([], "count_all")]
            )
            yield from block_counts.rename_columns([key, "word", "n"]).to_batches()

    schema = f"{quoted(key)} {dict(documents.dtypes)[key]}, word string, n bigint"
    counts = documents.select(key, words(text)).mapInArrow(count_words, schema)
    return counts if vocabulary is None else semi_join(counts, vocabulary, ["word"])


def frequent_words(counts: DataFrame, min_documents: int) -> DataFrame:
    """Return document frequencies as ``(word, count)`` for words in at least ``min_documents`` documents."""
    return counts.groupBy("word").count().where(col("count") >= min_documents)
