"""Utilities for processing Arrow batches in Python workers."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from holdfast.shipping import ship_library

Batches = Iterator[pa.RecordBatch]

MEGABYTE = 1 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 * MEGABYTE


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the Python workers, and limit the Arrow batch size unless it is already configured.

    Each batch is copied several times off-heap during transfer to Python. The batch size does not affect results.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Prepare the workers and apply `func` with `mapInArrow`. `func` must yield batches matching `schema`."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, from_arrow_schema(schema))


def split_batches_by_bytes(batches: Batches, column: str, max_bytes: int) -> Batches:
    """Split batches so each holds at most `max_bytes` of `column`. An oversized row gets its own batch."""
    for batch in batches:
        for start, length in slice_ranges(batch[column], max_bytes):
            yield batch.slice(start, length)


def slice_ranges(values: pa.Array, max_bytes: int) -> Iterator[tuple[int, int]]:
    """Yield `(start, length)` for consecutive slices of at most `max_bytes`. An oversized value gets its own slice."""
    offsets = sizes_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield start, end - start
        start = end


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def rows_of(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Iterate over the rows of a batch as tuples of Python values."""
    return zip(*(column.to_pylist() for column in batch.columns), strict=True)


def rows_to_batch(rows: Iterable[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    """Convert Python rows to an Arrow record batch with the given schema."""
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(columns, schema)],
        schema=schema,
    )


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified path to a PyArrow file system and the path within it, for use in tasks."""
    return fs.FileSystem.from_uri(quote(path, safe=":/@"))
