"""Helpers for converting text and ragged arrays between Spark, Arrow and NumPy in size-bounded batches."""

import pickle
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct

# Small enough for the arrays derived from a slice to fit in the CPU cache.
SLICE_BYTES = 1 << 19


class _PickleByValue:
    """Unpickles as the wrapped value, with its class definitions. A plain broadcast pickles classes by reference."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def shared(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size so each Python worker receives it once."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, keeping its name and replacing nulls with "" and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)


def long_id(name: str) -> Column:
    """Cast an integer ID column to bigint, keeping its name."""
    return col(name).cast("bigint").alias(name)


def row_struct(df: DataFrame) -> Column:
    """Pack all columns into a struct so they pass through an operator regardless of their names."""
    return struct(*(col(f"`{name.replace('`', '``')}`") for name in df.columns))


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a string or binary array, and the value offsets into that view."""
    large_binary = texts.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def ragged_to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each segment of a ragged array as raw bytes in an Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Encode each matrix row as raw bytes in an Arrow binary array."""
    return ragged_to_binary(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def binary_to_matrix(rows: pa.Array, dtype: type) -> np.ndarray:
    """Decode the output of `matrix_to_binary` into a matrix. Requires at least one row."""
    return utf8_buffers(rows)[0].view(dtype).reshape(len(rows), -1)


def chunk_bounds(offsets: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield (start, end) segment ranges of at most `limit` elements. An oversized segment gets its own chunk."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1,
        )
        yield start, end
        start = end


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds at most `limit` bytes of `column`. An oversized row gets its own batch."""
    for batch in batches:
        for start, end in chunk_bounds(utf8_buffers(batch[column])[1], limit):
            yield batch.slice(start, end - start)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by a numeric key so that no group spans batches. Groups must be of bounded size."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield exactly one batch per key. Input requirements are the same as for `align_batches_to_groups`."""
    for batch in align_batches_to_groups(batches, key):
        _, starts, sizes = np.unique(
            batch[key].to_numpy(), return_index=True, return_counts=True
        )
        yield from map(batch.slice, starts, sizes)
