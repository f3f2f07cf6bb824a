"""Table operators: plain functions that transform DataFrames.

They cover cases where analysts expect different semantics from Spark's defaults (null-safe join keys, preserving
ties, distinguishing absent cells from nulls) or where a naive plan would send an entire group to a single task.
"""
