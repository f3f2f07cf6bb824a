"""Preparation of text corpora for language-model training: cleaning, deduplication, formatting and packing.

Documents are rows with an integer ``doc_id`` and a ``text``. The rest of the library does not depend on this package.
"""
