"""Read delimited files from zip archives and union per-period tables."""

from __future__ import annotations

import csv
import zipfile
from collections.abc import Iterator, Mapping, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.csv as arrow_csv
import pyarrow.fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructField, StructType

from statloom.operators.sets import bind_rows
from statloom.sources import files
from statloom.sources.delimited import apply_schema, normalize_column_names

PARSE_BYTES = 8 << 20


def read_zipped(
    spark: SparkSession,
    pattern: str,
    member: str,
    schema: str,
    sep: str = "\t",
    aliases: Mapping[str, str] | None = None,
    where: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read one delimited member, with a header, from every zip archive under a path or glob.

    One task per archive streams only that member from storage, so memory use is independent of archive size.
    Headers are matched per archive, after normalizing names and applying ``aliases`` (old name to new). Spark cannot
    push predicates down into the tasks, so ``where`` supplies string equality filters to apply while reading.
    """
    target_schema = StructType.fromDDL(schema)
    matched_paths = files.glob_paths(spark, pattern)
    archives = (
        sorted(spark.read.format("binaryFile").load(matched_paths).inputFiles())
        if matched_paths
        else []
    )
    if not archives:
        raise FileNotFoundError(f"No archive matches {pattern}.")
    names = target_schema.names
    broadcast_archives = spark.sparkContext.broadcast(archives)

    def read_partition(
        index_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for index in (
            index
            for index_batch in index_batches
            for index in index_batch["id"].to_pylist()
        ):
            for batch in _read_member_batches(
                broadcast_archives.value[index],
                member,
                sep,
                [*names, *(where or {})],
                aliases or {},
            ):
                for name, value in (where or {}).items():
                    batch = batch.filter(pc.equal(batch[name], value))
                yield batch.select(names)

    index_df = spark.range(len(archives), numPartitions=len(archives))
    return apply_schema(
        index_df.mapInArrow(
            read_partition, StructType([StructField(n, StringType()) for n in names])
        ),
        target_schema,
    )


def _read_member_batches(
    uri: str,
    member: str,
    sep: str,
    required_columns: Sequence[str],
    aliases: Mapping[str, str],
) -> Iterator[pa.RecordBatch]:
    fs, path = arrow_fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    with fs.open_input_file(path) as input_file, zipfile.ZipFile(input_file) as archive:
        if member not in archive.namelist():
            raise ValueError(f"The archive {uri} has no member {member}.")
        with archive.open(member) as stream:
            header = next(
                csv.reader([stream.readline().decode("utf-8-sig")], delimiter=sep), []
            )
            names = [aliases.get(name, name) for name in normalize_column_names(header)]
            if missing_columns := [
                name for name in required_columns if name not in names
            ]:
                raise ValueError(
                    f"The member {member} of {uri} lacks the needed columns {missing_columns}."
                )
            if stream.peek(1):
                string_types = dict.fromkeys(required_columns, pa.string())
                yield from arrow_csv.open_csv(
                    stream,
                    arrow_csv.ReadOptions(
                        column_names=names, block_size=PARSE_BYTES, use_threads=False
                    ),
                    arrow_csv.ParseOptions(delimiter=sep, newlines_in_values=True),
                    arrow_csv.ConvertOptions(
                        column_types=string_types, include_columns=list(string_types)
                    ),
                )


def union_periods(
    tables: Mapping[Any, DataFrame],
    period_column: str,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Union per-period tables, reconciling column name drift and tagging each row with its period."""
    period_dfs = []
    for period, df in tables.items():
        names = [
            (aliases or {}).get(name, name)
            for name in normalize_column_names(df.columns)
        ]
        period_dfs.append(df.toDF(*names).withColumn(period_column, lit(period)))
    return bind_rows(*period_dfs)
