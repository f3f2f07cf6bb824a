"""A keyed Parquet table that supports micro-batch upserts."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from statloom.sources import files
from statloom.sources.stages import publish
from statloom.sources.tables import create_literal_table


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that keeps the maximum row per key, comparing non-key columns in schema order.

    An upsert writes only its own batch, so its cost is independent of table size, and rows are deduplicated on read.
    Every ``snapshot_every`` batches the table is compacted into a full snapshot, and readers start from there.
    Keeping the maximum row makes upserts order-independent and idempotent under batch replay.
    Parts written by this instance are deleted two snapshots later, giving active readers one interval to finish.
    """

    spark: SparkSession
    path: str
    schema: str
    key: tuple[str, ...]
    snapshot_every: int = 50
    _written: list[str] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the table."""
        df = batch_df.select(*StructType.fromDDL(self.schema).names)
        part_type = "changes"
        if batch_id and batch_id % self.snapshot_every == 0:
            df = df.union(self._stored())
            part_type = "snapshot"
        path = f"{self.path}/{batch_id:012d}-{part_type}"
        if publish(self.spark, path, self._winners(df).write.parquet, resume=True):
            self._written.append(path)
            self._retire()
        else:
            # Force evaluation even on replay: a stateful stream commits its state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()

    def _retire(self) -> None:
        snapshots = [path for path in self._written if path.endswith("snapshot")]
        while len(snapshots) > 1 and self._written[0] < snapshots[-2]:
            files.delete_scratch_dir(self.spark, self._written.pop(0))

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._winners(self._stored())

    def _stored(self) -> DataFrame:
        parts = [
            name for name in files.list_dir(self.spark, self.path) if name[0].isdigit()
        ]
        latest_snapshot = max(
            (name for name in parts if name.endswith("snapshot")), default=""
        )
        paths = [f"{self.path}/{name}" for name in parts if name >= latest_snapshot]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_literal_table(self.spark, [], self.schema)
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        value_struct = struct(*(name for name in df.columns if name not in self.key))
        return (
            df.groupBy(*self.key)
            .agg(F.max(value_struct).alias("_winner"))
            .select(*self.key, "_winner.*")
        )
