"""Convert ragged data between Arrow batches and NumPy without creating a Python object per value."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from terracut.functions.runs import run_offsets

# Bytes of text a task processes at a time. NumPy's temporary arrays are about 20 times larger.
SLICE_BYTES = 2 * 1024 * 1024


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = run_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def distinct_per_run(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's sorted distinct values, their counts and the new run lengths. Sorts each run in place."""
    offsets = run_offsets(lengths)
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = run_start_mask(values)
    is_first[offsets[:-1][lengths > 0]] = True
    indices = np.flatnonzero(is_first)
    return (
        values[indices],
        np.diff(indices, append=len(values)),
        np.diff(np.searchsorted(indices, offsets)),
    )


def get_bytes_and_offsets(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary column. Nulls are treated as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def encode_binary_column(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Encode each run of rows in ``values`` as one binary value, which Spark transfers much faster than an array."""
    values = np.ascontiguousarray(values)
    offsets = run_offsets(lengths) * values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.reshape(-1))]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def decode_binary_column(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column produced by ``encode_binary_column`` into its values and run lengths."""
    data, offsets = get_bytes_and_offsets(column)
    return data.view(dtype), np.diff(offsets) // np.dtype(dtype).itemsize


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` in ``column``. Values are never split."""
    for batch in batches:
        _, offsets = get_bytes_and_offsets(batch[column])
        slice_starts = np.flatnonzero(run_start_mask(offsets[:-1] // target_bytes))
        for start, end in pairwise([*slice_starts.tolist(), len(batch)]):
            yield batch.slice(start, end - start)
