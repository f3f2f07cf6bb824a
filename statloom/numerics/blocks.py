"""Distributed aggregation over a DataFrame's numeric columns.

In each pass, tasks process their rows as NumPy blocks and the partial aggregates are merged. Only these aggregates,
whose size depends on the model rather than the data, leave the executors; rows are not shuffled.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from types import SimpleNamespace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, spark_partition_id

from statloom.numerics.arrow import (
    Features,
    split_into_blocks,
    narrowest,
    to_numpy,
    vector,
)
from statloom.session import checkpoint, release_checkpoints

Block = SimpleNamespace
Merge = Callable[[Any, Any], Any]

FAN_IN = 32
MIN_BYTES_PER_TASK = 1 << 20
BYTES_PER_TASK = 64 << 20
MAX_GROUPS = 10_000


def add(a: Any, b: Any) -> Any:
    """Add two partial aggregates, recursing element-wise into tuples and lists."""
    return (
        [add(x, y) for x, y in zip(a, b, strict=True)]
        if isinstance(a, tuple | list)
        else a + b
    )


def elementwise_merge(merge: Merge) -> Merge:
    """Return a function that applies ``merge`` element-wise to two lists of partial aggregates."""
    return lambda a, b: [merge(x, y) for x, y in zip(a, b, strict=True)]


def take(block: Block, rows: np.ndarray) -> Block:
    """Select rows from a block by index or boolean mask."""
    return Block(**{name: values[rows] for name, values in vars(block).items()})


class Blocks:
    """Named DataFrame fields exposed as NumPy blocks for distributed aggregation.

    Tasks receive a scalar column as a vector, and an array column or list of columns as a matrix. When used as a
    context manager, blocks are serialized and cached so that later passes skip the scan and row conversion. If an
    executor is lost, Spark recomputes its cached blocks from lineage. Small inputs that would leave most cores
    idle are repartitioned to increase parallelism.
    """

    def __init__(self, df: DataFrame, **fields: Features | None):
        self._rows = df.select(
            *(
                vector(spec).alias(name)
                for name, spec in fields.items()
                if spec is not None
            )
        )
        self._source = self._rows
        self._decode = _batches_to_blocks
        self._tasks = None

    def __enter__(self) -> Blocks:
        parallelism = self._rows.sparkSession.sparkContext.defaultParallelism
        self._caches = [
            self._rows.mapInArrow(_serialize_batches, "packed binary").persist()
        ]
        sizes = self._caches[0].select(
            length("packed").alias("bytes"), spark_partition_id().alias("task")
        )
        total_bytes, num_tasks = (
            value or 0
            for value in sizes.agg(F.sum("bytes"), F.max("task") + 1).collect()[0]
        )
        target_partitions = min(parallelism, total_bytes // MIN_BYTES_PER_TASK)
        if (
            target_partitions >= 2 * num_tasks
            and 0 < total_bytes <= num_tasks * BYTES_PER_TASK
        ):
            # Recomputation could change block boundaries, so checkpoint before repartitioning.
            self._caches.append(
                checkpoint(self._caches[0]).repartition(target_partitions).persist()
            )
        self._source = self._caches[-1].coalesce(
            max(parallelism, total_bytes // BYTES_PER_TASK)
        )
        self._decode, self._tasks = _deserialize_blocks, None
        return self

    def __exit__(self, *error: object) -> None:
        self._drop_caches()
        self._source, self._decode, self._tasks = self._rows, _batches_to_blocks, None

    def _drop_caches(self) -> None:
        for cache in reversed(self._caches):
            release_checkpoints(cache.unpersist())

    def update(self, transform: Callable[[Block], Block]) -> None:
        """Transform every block and checkpoint, so executor loss never reruns an update. Only valid inside ``with``."""

        def transform_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _serialize_block(transform(block))
                for block in _deserialize_blocks(batches)
            )

        updated_df = checkpoint(
            self._source.mapInArrow(transform_partition, "packed binary")
        )
        self._drop_caches()
        self._caches, self._source, self._tasks = (
            [updated_df.persist()],
            updated_df,
            None,
        )

    def fold(self, aggregate: Callable[[Block], Any], merge: Merge = add) -> Any:
        """Aggregate each block and merge the results in one pass. Return None for empty input.

        Partial aggregates must consist of plain values and arrays. With many partitions, they are merged on the
        executors using ``treeAggregate``.
        """
        decode = self._decode

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            results = map(aggregate, decode(batches))
            if (first := next(results, None)) is not None:
                yield _pickle_to_batch(reduce(merge, results, first))

        partials_df = self._source.mapInArrow(aggregate_partition, "packed binary")
        num_tasks = self._tasks = self._tasks or partials_df.rdd.getNumPartitions()
        if num_tasks <= FAN_IN:
            partials = [
                pickle.loads(payload.as_buffer())
                for payload in partials_df.toArrow()["packed"]
            ]
            return reduce(merge, partials) if partials else None

        def merge_optional(a: Any, b: Any) -> Any:
            return a if b is None else b if a is None else merge(a, b)

        rdd = partials_df.rdd.map(lambda row: pickle.loads(row.packed))
        return rdd.treeAggregate(
            None,
            merge_optional,
            merge_optional,
            depth=math.ceil(math.log(num_tasks, FAN_IN)),
        )

    def fold_groups(
        self,
        aggregate: Callable[[Block], Any],
        merge: Merge = add,
        max_groups: int = MAX_GROUPS,
    ) -> dict[Any, Any]:
        """Aggregate by the non-null ``group`` field (e.g. a class label) in one pass, with results sorted by key.

        All results are collected to the driver, so more than ``max_groups`` groups is an error.
        """

        def check_group_limit(groups: dict) -> dict:
            if len(groups) > max_groups:
                raise ValueError(
                    f"There are more than {max_groups} groups, too many to hold in a model."
                )
            return groups

        def aggregate_groups(block: Block) -> dict:
            keys, codes = np.unique(block.group, return_inverse=True)
            row_indices = np.split(
                np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes))[:-1]
            )
            groups = check_group_limit(dict(zip(keys.tolist(), row_indices)))
            return {key: aggregate(take(block, rows)) for key, rows in groups.items()}

        def merge_groups(a: dict, b: dict) -> dict:
            return check_group_limit(
                a
                | {
                    key: merge(a[key], value) if key in a else value
                    for key, value in b.items()
                }
            )

        return dict(sorted((self.fold(aggregate_groups, merge_groups) or {}).items()))


def _pickle_to_batch(value: Any) -> pa.RecordBatch:
    return pa.record_batch({"packed": [pickle.dumps(value, pickle.HIGHEST_PROTOCOL)]})


def _batches_to_blocks(
    batches: Iterable[pa.RecordBatch], dtype: type | None = np.float64
) -> Iterator[Block]:
    for batch in batches:
        for chunk in split_into_blocks(batch.columns):
            yield Block(
                **{
                    name: to_numpy(column, dtype)
                    for name, column in zip(batch.schema.names, chunk)
                }
            )


def _serialize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return map(_serialize_block, _batches_to_blocks(batches, dtype=None))


def _serialize_block(block: Block) -> pa.RecordBatch:
    return _pickle_to_batch(
        {name: narrowest(x) if x.ndim == 2 else x for name, x in vars(block).items()}
    )


def _deserialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for payload in batch["packed"]:
            fields = pickle.loads(payload.as_buffer())
            yield Block(
                **{
                    name: np.asarray(x, np.float64) if x.ndim == 2 else x
                    for name, x in fields.items()
                }
            )
