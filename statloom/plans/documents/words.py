"""Bag-of-words features and a naive Bayes toxicity classifier built on them."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from statloom.features.words import frequent_words, word_counts
from statloom.models.bayes import fit_multinomial_classifier
from statloom.operators.joins import skewed_lookup_join
from statloom.session import checkpoint
from statloom.sources.tables import read_table, ensure_parallelism


def _materialize_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint the word counts, which are used twice; storing them is much cheaper than tokenizing again."""
    return checkpoint(
        word_counts(
            ensure_parallelism(
                read_table(spark, data_dir, "documents").select("doc_id", "text")
            ),
            "doc_id",
            "text",
        )
    )


def bag_of_words(
    spark: SparkSession, data_dir: str, min_documents: int = 5
) -> DataFrame:
    """Return per-document counts of the words that appear in at least ``min_documents`` documents."""
    counts = _materialize_word_counts(spark, data_dir)
    vocabulary = checkpoint(frequent_words(counts, min_documents))
    return skewed_lookup_join(counts, vocabulary, "word", "count").select(
        *counts.columns
    )


def word_count_bayes(
    spark: SparkSession,
    data_dir: str,
    false_positive_cost: float = 10,
    false_negative_cost: float = 2,
) -> DataFrame:
    """Flag toxic documents with multinomial naive Bayes, using the threshold that minimizes expected cost."""
    documents = read_table(spark, data_dir, "documents").select("doc_id")
    counts = _materialize_word_counts(spark, data_dir)
    train_labels = read_table(spark, data_dir, "labels").join(
        documents, "doc_id", "left_semi"
    )
    model = fit_multinomial_classifier(
        counts, train_labels, "doc_id", "toxic", labels=(0, 1)
    )
    scored = model.score(documents, counts, "doc_id")
    log_odds = col("log_scores")[1] - col("log_scores")[0]
    is_flagged = log_odds > math.log(false_positive_cost / false_negative_cost)
    return scored.select(
        "doc_id", "n_words", log_odds.alias("log_odds"), is_flagged.alias("flagged")
    )
