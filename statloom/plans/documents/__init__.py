"""Bag-of-words jobs on text documents."""

from statloom.plans.documents.words import bag_of_words, word_count_bayes

__all__ = [
    "bag_of_words",
    "word_count_bayes",
]
