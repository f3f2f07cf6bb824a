"""Materialized stages and published outputs that let an interrupted job resume."""

from __future__ import annotations

import hashlib
import json
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from statloom.functions import quoted
from statloom.sources import files

log = logging.getLogger(__name__)

MANIFEST = "_stage.json"


def fingerprint(settings: Mapping[str, Any]) -> str:
    """Hash the settings to distinguish run configurations without storing secrets such as a salt."""
    return hashlib.sha256(json.dumps(settings, sort_keys=True).encode()).hexdigest()


def publish(
    spark: SparkSession, path: str, write: Callable[[str], None], resume: bool = False
) -> bool:
    """Call ``write`` on a hidden staging path, then rename it to ``path`` so readers never see partial output.

    If the output already exists, skip the write when ``resume`` is set and raise ``FileExistsError`` otherwise.
    Return whether anything was written.
    """
    path = path.rstrip("/")
    if files.exists(spark, path):
        if not resume:
            raise FileExistsError(f"{path} already exists.")
        log.info("Keeping the finished output %s", path)
        return False
    parent, separator, name = path.rpartition("/")
    staging_path = f"{parent}{separator}_draft-{uuid.uuid4().hex}"
    write(staging_path)
    files.rename(spark, staging_path, path)
    return True


def publish_json(
    spark: SparkSession, path: str, value: Any, resume: bool = False
) -> None:
    """Publish a small value, such as a model or a report, as a JSON file."""
    publish(
        spark,
        path,
        lambda staging_path: files.write_json(spark, staging_path, value),
        resume,
    )


def claim_output_dir(
    spark: SparkSession, output_dir: str, settings: Mapping[str, Any]
) -> None:
    """Record or verify a directory's settings fingerprint, so reruns cannot mix outputs from different settings."""
    path = f"{output_dir}/_settings.json"
    publish_json(spark, path, fingerprint(settings), resume=True)
    if files.read_json(spark, path) != fingerprint(settings):
        raise ValueError(
            f"{output_dir} holds the outputs of a run with other settings; choose another folder."
        )


def materialize(
    spark: SparkSession,
    path: str,
    build: Callable[[], DataFrame],
    settings: Mapping[str, Any] | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Load the stage saved under ``path`` with these settings, building and saving it first if needed.

    Each attempt uses its own directory and writes its manifest last, as a commit marker. Interrupted attempts have
    no manifest and are skipped, so a partially written stage is never read and no cleanup is required.
    """
    prefix = f"attempt-{fingerprint(settings or {})[:16]}-"
    attempts = (
        f"{path}/{name}"
        for name in files.list_dir(spark, path)
        if name.startswith(prefix)
    )
    stage_dir = next(
        (
            attempt
            for attempt in attempts
            if files.exists(spark, f"{attempt}/{MANIFEST}")
        ),
        None,
    )
    if stage_dir:
        log.info("Reusing the saved stage %s", stage_dir)
        schema = StructType.fromJson(files.read_json(spark, f"{stage_dir}/{MANIFEST}"))
    else:
        stage_dir = f"{path}/{prefix}{uuid.uuid4().hex}"
        df = build()
        df.write.partitionBy(*partition_by).parquet(stage_dir)
        schema = df.schema
        publish_json(spark, f"{stage_dir}/{MANIFEST}", schema.jsonValue())
    return (
        spark.read.schema(schema).parquet(stage_dir).select(*map(quoted, schema.names))
    )
