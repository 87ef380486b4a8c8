"""NumPy helpers for ragged arrays, stored as a flat array of values and an array of row offsets (``bounds``)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def bounds_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each row of integers or booleans. Empty rows sum to zero."""
    sums = np.zeros(
        len(bounds) - 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    is_nonempty = bounds[1:] > bounds[:-1]
    sums[is_nonempty] = np.add.reduceat(
        values[: bounds[-1]], bounds[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first index and wherever any key differs from its previous value."""
    starts = np.ones(len(keys[0]), bool)
    starts[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return starts


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs in which all keys are constant."""
    return np.append(np.flatnonzero(run_starts(*keys)), len(keys[0]))


def batch_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows. Each batch's total size, excluding its last row, is below ``target_size``."""
    for start, stop in pairwise(
        run_bounds(sizes_to_bounds(sizes)[:-1] // target_size).tolist()
    ):
        yield slice(start, stop)


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def list_parts(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of numeric lists. Null lists are treated as empty and null values are dropped."""
    values = lists.flatten()
    bounds = sizes_to_bounds(lists.value_lengths().fill_null(0).to_numpy())
    if values.null_count:
        bounds = sizes_to_bounds(values.is_valid().to_numpy(zero_copy_only=False))[
            bounds
        ]
    return values.drop_null().to_numpy(), bounds


def binary_array(
    data: np.ndarray, bounds: np.ndarray, data_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Wrap rows of bytes in an Arrow binary or string array without copying the data."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(bounds) - 1, buffers)


def binary_parts(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow binary or string array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Pack each matrix row into one binary value."""
    row_bytes = matrix.shape[1] * matrix.itemsize
    return binary_array(
        np.ascontiguousarray(matrix).ravel().view(np.uint8),
        row_bytes * np.arange(len(matrix) + 1),
    )


def binary_to_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    """Unpack a non-empty binary array into a matrix with one row per value."""
    return binary_parts(values)[0].view(dtype).reshape(len(values), -1)
