"""Conversions between Arrow columns and ragged NumPy arrays (flat values plus offsets)."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary column, treating nulls as empty."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a list column, treating nulls as empty."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return lists.flatten().to_numpy(), lengths_to_offsets(lengths.to_numpy())


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each segment of `values`."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [
        None,
        byte_offsets,
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment of `values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def hash_columns(columns: Sequence[np.ndarray], num_rows: int) -> np.ndarray:
    """Compute a 64-bit hash per row of unsigned integer columns. Column order affects the hash."""
    hashes = np.ones(num_rows, np.uint64)
    for column in columns:
        hashes += column
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)
    return hashes


def hash_windows(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash of every sliding window of `window_size` values."""
    num_windows = max(len(values) - window_size + 1, 0)
    return hash_columns(
        [values[shift : shift + num_windows] for shift in range(window_size)],
        num_windows,
    )
