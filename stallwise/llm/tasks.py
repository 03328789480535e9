"""Helpers for running Python code in Spark tasks on size-bounded Arrow batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20

Model = TypeVar("Model")
Values = TypeVar("Values", pa.Array, pa.RecordBatch)


class _PickleByValue:
    """Unpickles as the wrapped value, even where the value's class cannot be imported."""

    def __init__(self, value):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker loads it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def slices(values: Values) -> Iterator[Values]:
    """Split a batch into consecutive slices of at most SLICE_BYTES (or a single row) to bound memory use."""
    if len(values) > 1 and values.nbytes > SLICE_BYTES:
        yield from slices(values.slice(0, len(values) // 2))
        yield from slices(values.slice(len(values) // 2))
    elif len(values):
        yield values
        pa.default_memory_pool().release_unused()


def make_batch_udf(
    function: Callable[[pa.Array], pa.Array], result_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies `function` to one slice of a batch at a time."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, slices(batch))

    return F.arrow_udf(apply_to_slices, result_type)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's contiguous bytes, and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def concat_byte_buffers(
    chunks: Iterable[pa.Array], boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Like `to_byte_buffer` on the concatenated chunks, but return offsets only for the indices in `boundaries`."""
    buffer = bytearray()
    offsets = np.zeros(len(boundaries), np.int64)
    for chunk in chunks:
        content, chunk_offsets = to_byte_buffer(chunk)
        buffer += content.data
        offsets += chunk_offsets[boundaries.clip(0, len(chunk))]
        boundaries = boundaries - len(chunk)
    return np.frombuffer(buffer, np.uint8), offsets


def from_byte_buffer(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array, inverting `to_byte_buffer`. Offsets are measured in elements of `content`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * content.itemsize),
        pa.py_buffer(content),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
