"""Numerical kernels that run in Python workers on bounded groups of data prepared by Spark."""

import sys
from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle these functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WEEK_CELLS = 7 * 24

_ROWS_PER_BATCH = 256


def find_segment_starts(
    values: Sequence[int], min_length: int, min_gain: int
) -> list[int]:
    """Return the start index of each segment found by binary segmentation.

    A split must reduce the sum of squared deviations by more than ``min_gain``. Gains are compared
    as exact fractions, so ties always resolve to the earliest split.
    """
    prefix_sums = [0, *accumulate(int(value) for value in values)]
    starts, stack = [], [(0, len(values))]
    while stack:
        start, end = stack.pop()
        length = end - start
        total = prefix_sums[end] - prefix_sums[start]
        best_split = None
        best_numerator = min_gain
        best_denominator = 1
        for left_length in range(min_length, length - min_length + 1):
            numerator = (
                length * (prefix_sums[start + left_length] - prefix_sums[start])
                - left_length * total
            ) ** 2
            denominator = length * left_length * (length - left_length)
            if numerator * best_denominator > best_numerator * denominator:
                best_split = start + left_length
                best_numerator = numerator
                best_denominator = denominator
        if best_split is None:
            starts.append(start)
        else:
            stack += [(best_split, end), (start, best_split)]
    return starts


def dense_profiles(profiles: pd.DataFrame) -> np.ndarray:
    """Convert sparse ``cells`` and ``peaks`` arrays to one dense hour-of-week vector per row."""
    vectors = np.zeros((len(profiles), WEEK_CELLS))
    row_indices = np.repeat(np.arange(len(profiles)), profiles["cells"].map(len))
    cells, peaks = (np.concatenate(list(profiles[name])) for name in ("cells", "peaks"))
    vectors[row_indices, cells] = peaks
    return vectors


def unit_profiles(profiles: pd.DataFrame) -> np.ndarray:
    """Return the vectors from :func:`dense_profiles`, L2-normalized."""
    vectors = dense_profiles(profiles)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def top_cosine_matches(
    queries: np.ndarray, candidates: np.ndarray, count: int, decimals: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find up to ``count`` most similar ``candidates`` for each unit vector in ``queries``.

    Cosine similarities must be positive and are compared to ``decimals`` places, with ties broken
    by the lower index. Returns query indices, candidate indices and similarities.
    """
    matches = []
    for offset in range(0, len(queries), _ROWS_PER_BATCH):
        cosines = queries[offset : offset + _ROWS_PER_BATCH] @ candidates.T
        scores = np.where(cosines > 0, np.floor(cosines * 10**decimals + 0.5), -1)
        rows = np.arange(len(scores))
        for _ in range(count):
            best = scores.argmax(axis=1)
            valid = scores[rows, best] >= 0
            matches.append(
                (offset + rows[valid], best[valid], cosines[rows, best][valid])
            )
            scores[rows, best] = -1
    return tuple(np.concatenate(chunks) for chunks in zip(*matches))
