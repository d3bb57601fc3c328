"""Utilities for processing Arrow record batches within a Spark task."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of exactly `batch_size` rows, regardless of the session's batch size. The last may be smaller."""
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else []), batch]
        )
        while buffer.num_rows >= batch_size:
            yield from buffer[:batch_size].combine_chunks().to_batches()
            buffer = buffer[batch_size:]
    if buffer:
        yield from buffer.combine_chunks().to_batches()


def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize and compress each batch into a single row whose binary `batch` column is opaque to Spark."""
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
            stream.write_batch(batch)
        yield pa.record_batch([[sink.getvalue().to_pybytes()]], ["batch"])


def unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize the output of `packed` into the original record batches."""
    for batch in batches:
        for payload in batch["batch"]:
            yield from pa.ipc.open_stream(
                payload.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
            )


def as_matrix(list_array: pa.Array) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a 2D NumPy array with one row per list."""
    values = list_array.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(list_array), len(values) // len(list_array))
