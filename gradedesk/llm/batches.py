"""Helpers for processing text in Python as size-limited Arrow batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES = 4 * 1024**2


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `mapInArrow` with batches limited to about 4 MiB, or to one row if that is larger.

    A task's intermediate arrays are many times larger than its batch. Spark only reads the limit at
    execution time, so the config remains set on the session.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", _BATCH_BYTES)
    return df.mapInArrow(func, schema)


def id_and_bytes() -> list[Column]:
    """Return `doc_id` as a long and `text` as UTF-8 bytes, replacing null text with empty bytes."""
    return [
        col("doc_id").cast("long"),
        coalesce(col("text").cast("binary"), lit(b"")).alias("text"),
    ]


def to_list(values: pa.Array) -> list:
    """Convert an Arrow string or binary array to a list, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and the n + 1 offsets that delimit them."""
    _validity, offsets_buffer, data = (
        values := values.cast(pa.large_binary())
    ).buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying the bytes. This is the inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
