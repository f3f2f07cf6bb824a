"""Supervised models. Fitting returns a small immutable model whose ``transform`` appends a ``prediction`` column."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame


class Predictor(Protocol):
    """Any fitted model, from this library or from MLlib."""

    def transform(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with a ``prediction`` column appended."""
