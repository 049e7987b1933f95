"""NumPy helpers for ragged arrays: texts or lists stored as one flat array plus group offsets (``bounds``)."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 mixer, so that each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def generate_seeds(count: int) -> np.ndarray:
    """Return deterministic pseudo-random odd integers, identical in every task."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64) * GOLDEN) | np.uint64(1)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def group_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the group index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` over all groups."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def count_per_group(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each group."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column differs from the previous row, starting with 0."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def distinct_per_group(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's distinct values in ascending order, along with the updated bounds."""
    values = values.copy()
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    run_starts = find_run_starts(values, group_indices(bounds))
    return values[run_starts], np.searchsorted(run_starts, bounds)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the bounds of each text. ``texts`` must not contain nulls."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def unflatten_bytes(
    data: np.ndarray, bounds: np.ndarray, dtype: pa.DataType = pa.string()
) -> pa.Array:
    """Split ``data`` at ``bounds`` into an Arrow array without copying it. Inverse of ``flatten_bytes``."""
    return pa.Array.from_buffers(
        dtype,
        len(bounds) - 1,
        [None, pa.py_buffer(bounds.astype("i4")), pa.py_buffer(data)],
    )


def take_bytes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.BinaryArray:
    """Copy slices of ``data`` into a binary array. The slices may overlap."""
    buffer = data.tobytes()
    spans = np.column_stack([starts, starts + sizes]).tolist()
    return pa.array([buffer[start:end] for start, end in spans], pa.binary())


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each offset as a little-endian integer, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )
