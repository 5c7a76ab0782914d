"""Helpers for vectorized NumPy processing of UTF-8 text batches with bounded memory."""

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import ColumnOrName
from tillhouse.llm.columns import text_or_empty

BATCH_BYTES = 6 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def text_bytes(text: ColumnOrName = "text") -> Column:
    """Cast text to binary for transfer to Python workers, treating null as empty.

    Spark's default Arrow batch size suits short rows, so this also sets it to ``BATCH_BYTES`` if the session hasn't.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))
    return text_or_empty(text).cast("binary")


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: ColumnOrName = "text"
) -> Column:
    """Apply ``func`` as an Arrow UDF. It receives arrays of whole texts as bytes and returns one value per text."""
    return apply_binary_udf(func, return_type, text_bytes(text))


def apply_binary_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, values: ColumnOrName
) -> Column:
    """Apply ``func`` as an Arrow UDF to a binary column, which must not contain nulls."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in iter_chunks(texts)])

    # Mark as nondeterministic so Catalyst doesn't inline the UDF into a downstream filter and evaluate it twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()(values)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object using cloudpickle, so its class need not be importable on executors."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def iter_chunks(texts: pa.Array, chunk_bytes: int = BATCH_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices, each exceeding ``chunk_bytes`` by at most one text."""
    texts = texts.cast(pa.large_binary())
    start_offsets = flatten_bytes(texts)[1][:-1]
    for start, end in pairwise(
        [0, *np.flatnonzero(np.diff(start_offsets // chunk_bytes)) + 1, len(texts)]
    ):
        yield texts[start:end]


def flatten_bytes(texts: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy flat array of all bytes, and the offsets that delimit the texts in it."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap ``values`` as a zero-copy Arrow binary array, split at the given element offsets."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions
