"""Batched column conversion between Spark, Arrow and NumPy."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from statloom.functions import ColumnOrName, as_column

# Model input: a list of numeric columns, or a single column of arrays or packed vectors.
Features = ColumnOrName | Sequence[ColumnOrName]

BLOCK_BYTES = 2 << 20


def vector(features: Features) -> Column:
    """Assemble a list of columns into an array of doubles, or return a single column unchanged."""
    if isinstance(features, str | Column):
        return as_column(features)
    return array(*features).cast("array<double>")


def packed(features: Features) -> Column:
    """Serialize each vector to bytes using the narrowest lossless dtype, to minimize shuffle and storage size."""

    def pack_rows(matrix: np.ndarray) -> list[bytes]:
        downcast = narrowest(matrix + 0.0)
        rows = downcast if downcast.dtype == np.uint8 else map(narrowest, downcast)
        return [row.dtype.char.encode() + row.tobytes() for row in rows]

    return make_batch_udf(pack_rows, "binary")(features)


def to_numpy(
    column: pa.Array | pa.ChunkedArray, dtype: type | None = np.float64
) -> np.ndarray:
    """Convert a column of arrays or packed vectors to a ``dtype`` matrix, and any other column to a 1-D array.

    Arrays of structs may vary in length and are returned as an object array of matrices, with one column per field.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_binary(column.type):
        return np.array(
            [
                np.frombuffer(row, chr(row[0]), offset=1)
                for row in column.to_numpy(False)
            ],
            dtype,
        )
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    if pa.types.is_struct(column.type.value_type):
        entries = np.column_stack(
            [field.to_numpy() for field in column.flatten().flatten()]
        )
        return np.fromiter(
            np.split(entries, np.cumsum(column.value_lengths().to_numpy()))[:-1], object
        )
    values = column.flatten()
    lengths = pc.min_max(column.value_lengths()).as_py()
    if column.null_count or values.null_count or lengths["min"] != lengths["max"]:
        raise ValueError(
            "Feature vectors must have equal lengths and no nulls; filter or fill the rows first."
        )
    return np.asarray(values.to_numpy(), dtype).reshape(
        len(column), lengths["max"] or 0
    )


def to_arrow(
    values: np.ndarray | Sequence[np.ndarray], arrow_type: pa.DataType
) -> pa.Array:
    """Convert NumPy values to Arrow (the inverse of :func:`to_numpy`). For structs, pass one array per field."""
    if pa.types.is_struct(arrow_type):
        fields = [
            to_arrow(value, field.type)
            for value, field in zip(values, arrow_type, strict=True)
        ]
        return pa.StructArray.from_arrays(fields, fields=list(arrow_type))
    if pa.types.is_list(arrow_type):
        offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
        flattened = values.reshape(len(values) * values.shape[1], *values.shape[2:])
        return pa.ListArray.from_arrays(
            offsets, to_arrow(flattened, arrow_type.value_type), arrow_type
        )
    return pa.array(values, arrow_type, from_pandas=True)


def narrowest(matrix: np.ndarray) -> np.ndarray:
    """Downcast the matrix to uint8 or float32 when lossless, to reduce cache and shuffle size."""
    with np.errstate(invalid="ignore", over="ignore"):
        for dtype in (np.uint8, np.float32):
            if np.array_equal(downcast := matrix.astype(dtype), matrix):
                return downcast
    return matrix


def factorize_rows(*columns: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode distinct rows as zero-based codes. Return each row's code and the first row index for each code."""
    codes = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        encoded = column.dictionary_encode("encode")
        codes = codes * len(encoded.dictionary) + encoded.indices.to_numpy()
        _, first_indices, codes = np.unique(
            codes, return_index=True, return_inverse=True
        )
    return codes, first_indices


def split_into_blocks(columns: Sequence[pa.Array]) -> Iterator[list[pa.Array]]:
    """Split a batch of wide rows into non-empty blocks to limit the size of temporary NumPy arrays."""
    num_rows = len(columns[0])
    total_bytes = sum(column.nbytes for column in columns)
    block_rows = max(num_rows * BLOCK_BYTES // max(total_bytes, 1), 1)
    return (
        [column.slice(start, block_rows) for column in columns]
        for start in range(0, num_rows, block_rows)
    )


def make_batch_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a vectorized NumPy function as an Arrow UDF, for computations too wide for Spark SQL expressions."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        results = [
            to_arrow(func(*map(to_numpy, chunk)), arrow_type)
            for chunk in split_into_blocks(columns)
        ]
        return pa.concat_arrays(results) if results else pa.array([], arrow_type)

    udf = arrow_udf(apply_to_batch, spark_type)
    return lambda *inputs: udf(*map(vector, inputs))
