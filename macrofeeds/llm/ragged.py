"""Ragged arrays in flat storage, where segment i is `values[bounds[i] : bounds[i + 1]]`."""

from itertools import pairwise

import numpy as np
import pyarrow as pa


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive segments to their bounds (offsets)."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment."""
    return np.diff(sizes_to_bounds(values)[bounds])


def segment_counts(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the true flags in each segment."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


def sort_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a copy of the values with each segment sorted in ascending order."""
    values = values.copy()
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()
    return values


def find_run_starts(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the indices where a segment begins or the value changes."""
    is_start = np.ones(len(values) + 1, bool)
    is_start[1:-1] = values[1:] != values[:-1]
    is_start[bounds] = True
    return np.flatnonzero(is_start[:-1])


def distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment, returning the new values and bounds."""
    sorted_values = sort_segments(values, bounds)
    run_starts = find_run_starts(sorted_values, bounds)
    return sorted_values[run_starts], np.searchsorted(run_starts, bounds)


def to_arrow(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Convert the segments to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Return an Arrow binary array containing the raw bytes of each segment."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
