"""Extract the main text of web pages, using a decision tree to separate article blocks from boilerplate."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from statloom.llm.batches import map_chunks, counts_to_offsets, expand_runs
from statloom.llm.html_blocks import (
    FEATURES,
    Block,
    compute_block_features,
    extract_text_blocks,
)
from statloom.llm.html_labels import iter_labelled_rows
from statloom.models.trees import Tree, fit_tree
from statloom.sources.tables import create_literal_table

FEATURE_SCHEMA = ", ".join(f"{name} double" for name in FEATURES)


@dataclass(frozen=True)
class BlockClassifier:
    """A decision tree in which each leaf stores the fraction of its training blocks labelled as main text."""

    cuts: tuple[list[float], ...]
    tree: Tree

    def is_main(self, features: np.ndarray) -> np.ndarray:
        """Predict whether each feature row is a main-text block."""
        bins = [
            1 + np.searchsorted(bin_edges, values)
            for bin_edges, values in zip(self.cuts, features.T)
        ]
        return self.tree.values[self.tree.leaves(np.column_stack(bins))] >= 0.5


def fit_block_classifier(labelled_blocks: DataFrame, depth: int = 5) -> BlockClassifier:
    """Train on :func:`extract_page_blocks` rows with a boolean ``is_main`` label. Rows with nulls are dropped."""
    training_df = labelled_blocks.select(
        *FEATURES, col("is_main").cast("double")
    ).dropna()
    if training_df.isEmpty():
        raise ValueError("There are no labelled blocks to learn from.")
    model = fit_tree(training_df, "is_main", FEATURES, depth=depth, bins=32)
    return BlockClassifier(
        tuple(model.binning.cuts[name] for name in FEATURES), model.trees[0]
    )


def load_default_labels(spark: SparkSession) -> DataFrame:
    """Load the small labelled dataset bundled with the library."""
    return create_literal_table(
        spark, iter_labelled_rows(), f"{FEATURE_SCHEMA}, is_main boolean"
    ).coalesce(1)


def extract_page_blocks(pages: DataFrame) -> DataFrame:
    """Return ``(page_id, position, text, *FEATURES)`` for every block. Label these to train a custom classifier."""

    def flatten_blocks(chunk: pa.RecordBatch) -> tuple:
        blocks, features, counts = _parse_pages(chunk)
        page_indices, positions = expand_runs(counts)
        return (
            chunk["page_id"].take(page_indices),
            positions,
            [block.text for page in blocks for block in page],
            *features.T,
        )

    return map_chunks(
        _cast_page_columns(pages),
        "html",
        flatten_blocks,
        f"page_id long, position int, text string, {FEATURE_SCHEMA}",
    )


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier | None = None
) -> DataFrame:
    """Extract ``(page_id, url, text, n_blocks, n_kept)`` from ``(page_id, url, html)`` rows, without a shuffle.

    ``text`` contains all main-text blocks of the page, in order and separated by a blank line. Malformed HTML is parsed
    on a best-effort basis. Rows are processed independently, so null ids, null URLs and duplicate rows are preserved.
    A page that is null, empty or has no main text produces an empty string. Extra columns are ignored, and empty input
    returns no rows.
    """
    classifier = classifier or fit_block_classifier(
        load_default_labels(pages.sparkSession)
    )

    def extract(chunk: pa.RecordBatch) -> tuple:
        blocks, features, counts = _parse_pages(chunk)
        predictions = np.split(
            classifier.is_main(features), counts_to_offsets(counts)[1:-1]
        )
        main_texts = [
            [block.text for block in compress(*page)]
            for page in zip(blocks, predictions)
        ]
        return (
            chunk["page_id"],
            chunk["url"],
            list(map("\n\n".join, main_texts)),
            counts,
            list(map(len, main_texts)),
        )

    return map_chunks(
        _cast_page_columns(pages),
        "html",
        extract,
        "page_id long, url string, text string, n_blocks long, n_kept long",
    )


def _cast_page_columns(pages: DataFrame) -> DataFrame:
    return pages.selectExpr(
        "bigint(page_id) as page_id", "string(url) as url", "ifnull(html, '') as html"
    )


def _parse_pages(
    chunk: pa.RecordBatch,
) -> tuple[list[list[Block]], np.ndarray, np.ndarray]:
    """Return the blocks of each page, the feature matrix for all blocks, and the block count of each page."""
    blocks = [extract_text_blocks(html) for html in chunk["html"].to_pylist()]
    return (
        blocks,
        np.vstack([compute_block_features(page) for page in blocks]),
        np.array([len(page) for page in blocks]),
    )
