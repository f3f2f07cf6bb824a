"""Shared model utilities: distributed aggregation into model-sized statistics, and linear algebra on the results."""
