"""Prebuilt jobs, grouped by domain.

A job is a function that takes a SparkSession and an input directory and returns a DataFrame. Jobs that also
write files accept ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each domain's
``sql`` module contains the DuckDB reference queries that the tests compare job results against.
"""

from __future__ import annotations

import logging
from typing import Any

from pyspark.sql import SparkSession

from statloom.session import new_run_dir
from statloom.sources.stages import publish_json

log = logging.getLogger(__name__)

DEFAULT_SEED = 42


def report_findings(
    spark: SparkSession, output_dir: str | None, name: str, findings: Any
) -> None:
    """Log a job's diagnostics and write them to ``<name>.json`` in its output directory."""
    path = f"{output_dir or new_run_dir(spark, name)}/{name}.json"
    publish_json(spark, path, findings)
    log.info("%s (saved as %s): %s", name, path, findings)
