"""Spark session configuration and the shared directory for checkpoints and default job outputs."""

from __future__ import annotations

import functools
import math
import os
import tempfile
import threading
import uuid
import warnings
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from statloom.sources import files

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state grows without bound when there is no watermark, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording a Python call site for every column makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Over TCP, every Python task waits about 40 ms for an ACK, a third of the runtime of a small pass. Unix domain
# sockets are enabled only in local mode, since cluster temp paths often exceed the socket path length limit.
LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower()
}

# Shuffle files are no longer needed once a table is written. By default, Spark keeps them until the application's
# next full garbage collection.
SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Target rows per task in a large aggregation, and the size of a narrow row in a compressed shuffle.
ROWS_PER_TASK = 500_000
SHUFFLED_ROW_BYTES = 16
# Splits up to this multiple of the per-task target are not worth a shuffle to rebalance.
WORK_UNITS_PER_SPLIT = 3
# Target bytes per task when scanning an uncompressed checkpoint.
SCANNED_BYTES_PER_TASK = 128 << 20


class _OpenScopes(threading.local):
    """Thread-local stack of each open scope's checkpoints. Pickles as empty, so they are never sent to executors."""

    def __init__(self):
        self.stack: list[list[DataFrame]] = []

    def __reduce__(self) -> tuple:
        return type(self), ()


_scopes = _OpenScopes()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; the library also works with any other session."""
    builder = SparkSession.builder.appName("statloom").config(map=RECOMMENDED_SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if master.startswith("local") else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def random_keys(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune the session for tables of hash keys.

    Hashes rarely repeat, so Parquet dictionary encoding, compression and the two-level aggregation map are disabled.
    Their order is meaningless, so a shuffled hash join replaces a sort-merge join when every partition on one side
    fits the advisory size. Small checkpoint files are packed into shared tasks, and small row groups keep splits even.
    """
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    settings = {
        "parquet.enable.dictionary": "false",
        "parquet.block.size": str(8 << 20),
        "spark.sql.parquet.compression.codec": "uncompressed",
        "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
        "spark.sql.files.openCostInBytes": "1m",
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": advisory_size,
    }
    with with_settings(spark, settings):
        yield


@contextmanager
def bounded_tasks(*scans: DataFrame) -> Iterator[None]:
    """Temporarily size tasks by the row counts of ``scans`` rather than their size in bytes.

    A megabyte of Parquet can hold several hundred thousand narrow rows, and an aggregation with nearly as many groups
    keeps them all in memory. Unlike a repartition, smaller splits preserve map-side aggregation of hot keys. A split
    cannot be smaller than a row group. Has no effect if every input has fewer than ``ROWS_PER_TASK`` rows per core.
    """
    spark = scans[0].sparkSession
    task_counts = [df.count() // ROWS_PER_TASK + 1 for df in scans]
    settings = {
        "spark.sql.files.minPartitionNum": str(max(task_counts)),
        "spark.sql.files.openCostInBytes": str(ROWS_PER_TASK),
        "spark.sql.shuffle.partitions": str(
            max(sum(task_counts), int(spark.conf.get("spark.sql.shuffle.partitions")))
        ),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(
            ROWS_PER_TASK * SHUFFLED_ROW_BYTES
        ),
    }
    with with_settings(
        spark,
        settings if max(task_counts) > spark.sparkContext.defaultParallelism else {},
    ):
        yield


def rebalance_oversized_splits(df: DataFrame) -> DataFrame:
    """Rebalance a scan if a large row group leaves a split with too many rows. Use within :func:`bounded_tasks`.

    Rebalancing by column values buffers no rows in memory, whereas a round-robin repartition sorts each split first.
    Rebalancing also splits partitions that are skewed by duplicates of a single row.
    """
    max_partition_rows = (
        df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0] or 0
    )
    return (
        df.hint("rebalance", *df.columns)
        if max_partition_rows > WORK_UNITS_PER_SPLIT * ROWS_PER_TASK
        else df
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The full address of the folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    is_local = sc.master.startswith("local")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local:
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="statloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    checkpoint_dir = files.qualify_path(spark, checkpoint_dir)
    if checkpoint_dir.startswith("file:") and not is_local:
        warnings.warn(
            f"{checkpoint_dir} is on a machine's own file system; it must be a mount that all executors share."
        )
    return checkpoint_dir


def new_run_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory, for a job with no explicit output directory."""
    return f"{get_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the checkpoint directory so that it survives executor loss.

    Unlike ``DataFrame.checkpoint``, Parquet is compact, supports column pruning, and gives the planner accurate size
    statistics for broadcast decisions. The checkpoint is deleted by :func:`release_checkpoints`, when the enclosing
    :func:`scratch_scope` exits, or otherwise when the application ends.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "scratch")
    with with_settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path)
    files.delete_on_exit(spark, path)
    checkpointed_df = spark.read.schema(df.schema).parquet(path)
    vars(checkpointed_df)["_scratch_path"] = path
    return _register_in_scope(checkpointed_df)


def compute_task_count(spark: SparkSession, shares: float) -> int:
    """Return the task count for ``shares`` work units, rounded up to a positive multiple of the core count."""
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * max(math.ceil(shares / n_cores), 1)


def get_checkpoint_bytes(df: DataFrame) -> int:
    """Return the on-disk size in bytes of a DataFrame created by :func:`checkpoint`."""
    return files.size(df.sparkSession, vars(df)["_scratch_path"])


def coalesce_small_splits(df: DataFrame, alone: bool = True) -> DataFrame:
    """Coalesce a DataFrame created by :func:`checkpoint`, since task startup outweighs read time for small splits.

    Set ``alone`` when it is read on its own, rather than in a union with a larger table, to keep all cores busy.
    """
    work_units = get_checkpoint_bytes(df) // SCANNED_BYTES_PER_TASK + 1
    return df.coalesce(
        compute_task_count(df.sparkSession, work_units) if alone else work_units
    )


def _register_in_scope(df: DataFrame) -> DataFrame:
    if _scopes.stack:
        _scopes.stack[-1].append(df)
    return df


def release_checkpoints(*tables: DataFrame) -> None:
    """Delete checkpoints that will not be read again. DataFrames not created by :func:`checkpoint` are ignored."""
    for df in tables:
        if path := vars(df).pop("_scratch_path", None):
            files.delete_scratch_dir(df.sparkSession, path)


def replace_checkpoint(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Checkpoint the next state of a loop and release the checkpoint it was computed from."""
    checkpointed_df = checkpoint(new_df)
    release_checkpoints(old_df)
    return checkpointed_df


@contextmanager
def scratch_scope() -> Iterator[list[DataFrame]]:
    """Release all checkpoints created in this context on exit, even if an exception is raised."""
    _scopes.stack.append([])
    try:
        yield _scopes.stack[-1]
    finally:
        release_checkpoints(*_scopes.stack.pop())


def keeps_only_result[**P](build: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to checkpoint its result and release its intermediate checkpoints."""

    @functools.wraps(build)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        with scratch_scope() as checkpoints:
            result_df = build(*args, **kwargs)
            result_df = result_df if result_df in checkpoints else checkpoint(result_df)
            checkpoints.remove(result_df)
        return _register_in_scope(result_df)

    return wrapper
