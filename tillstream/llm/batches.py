"""Helpers for running NumPy and Arrow code on DataFrame batches."""

import uuid
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import StructType

from tillstream.operators.projection import with_column_once
from tillstream.session import expose_package_to_workers

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 * 2**20


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on Python workers and limit the Arrow batch size.

    Processing a batch takes about 30x its size in memory. A user-configured size is preserved.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
    spark.sparkContext.environment.setdefault("TOKENIZERS_PARALLELISM", "false")
    expose_package_to_workers(spark)


def annotate(
    df: DataFrame, batch_fn: Callable[..., Sequence], schema: str, *inputs: Column | str
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_fn`` to Arrow arrays of ``inputs``.

    Overwrites columns of the same name. Requires no shuffle and sends only ``inputs`` to Python.
    """
    prepare_workers(df.sparkSession)
    result_type = StructType.fromDDL(schema)
    field_names = result_type.names

    @arrow_udf(result_type)
    def apply_batch(*columns: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(batch_fn(*columns), field_names)

    temp_col = f"result_{uuid.uuid4().hex}"
    fields = {name: col(temp_col)[name] for name in field_names}
    return (
        with_column_once(df, temp_col, apply_batch(*inputs))
        .withColumns(fields)
        .drop(temp_col)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of n contiguous segments to n + 1 offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each of the contiguous segments covering ``values``. Empty segments sum to 0."""
    non_empty = offsets[:-1] < offsets[1:]
    sums = np.zeros(
        len(non_empty), np.float64 if values.dtype.kind == "f" else np.int64
    )
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a list array's flattened values and offsets. Null lists are treated as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return a zero-copy binary view of ``values`` with one element per segment."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(
    strings: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat ``dtype`` view of a string or binary array, and the offsets into that view."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    values = np.frombuffer((data_buffer or b"")[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize
