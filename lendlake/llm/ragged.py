"""Utilities for ragged arrays, stored as a flat NumPy array plus the size of each list."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(sizes)), sizes)


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for each start and size."""
    list_offsets = offsets(sizes)
    return np.repeat(starts - list_offsets[:-1], sizes) + np.arange(list_offsets[-1])


def changes(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def to_lists(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list sizes."""
    return pa.ListArray.from_arrays(pa.array(offsets(sizes), pa.int32()), values)


def to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def pack(values: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Pack each list's raw bytes into one row of a binary column, which Spark treats as opaque."""
    byte_offsets = pa.array(offsets(sizes) * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def unpack(column: pa.Array, dtype: type = np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into values and list sizes; nulls become empty lists."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(column) + 1, column.offset * 8
    )
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, np.diff(byte_offsets) // values.itemsize


def unpack_matrix(column: pa.Array, dtype: type) -> np.ndarray:
    """Unpack a non-empty binary column of equal-length lists into a matrix, one row per list."""
    return unpack(column, dtype)[0].reshape(len(column), -1)
