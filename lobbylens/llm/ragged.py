"""Helpers for flat ragged arrays, where sequence i is ``values[bounds[i]:bounds[i + 1]]``."""

import numpy as np
import pyarrow as pa


def bounds_of(sizes: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of consecutive sequences with the given sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sequence_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def positions_in_sequence(bounds: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its sequence."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)``."""
    bounds = bounds_of(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def window_starts(bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indexes of each sequence's sliding windows, and the bounds grouping them."""
    counts = np.maximum(np.diff(bounds) - width + 1, 0)
    return concat_ranges(bounds[:-1], counts), bounds_of(counts)


def sequence_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence, or 0 for an empty one."""
    totals = np.zeros(len(bounds) - 1, values.dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    totals[non_empty] = np.add.reduceat(values, bounds[non_empty])
    return totals


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def as_lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Convert to an Arrow list array. uint64 is viewed as int64, as Spark has no unsigned types."""
    signed = values.view(np.int64) if values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(signed))
