"""Plan sequence packing as a cutting stock problem, using only the histogram of item lengths.

A *pattern* is a sorted tuple of lengths that fit in one sequence. The configuration linear program
(LP) minimizes the number of patterns needed to cover all items, allowing fractional counts. Its
size depends on the sequence capacity, not on the corpus size.
"""

import math
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

Pattern = tuple[int, ...]

_TOLERANCE = 1e-9
_CAPACITIES_PER_BATCH = 128
_INITIAL_PRICE_BIAS = 1.02
_ROUND_UP_THRESHOLDS = (0, 0.25, 0.5, 1)


def best_pattern(prices: np.ndarray) -> Pattern:
    """Return the highest-priced pattern, where ``prices[n]`` is the price of length n.

    Solves the unbounded knapsack problem with the recurrence ``best[c] = max(best[j] + best[c - j])``.
    Every pattern splits into two parts, each a single item or at most two thirds of the capacity,
    so all capacities up to 1.5 times those already solved can be computed in one batch.
    """
    prices = prices.astype(np.float32)
    best = np.maximum.accumulate(prices)
    best_single_length = np.maximum.accumulate(
        np.where(prices == best, np.arange(len(prices)), 0)
    )
    split, start = np.zeros(len(prices), int), 2
    while start < len(prices):
        end = min(len(prices), start * 3 // 2, start + _CAPACITIES_PER_BATCH)
        half = (end - 1) // 2
        totals = (
            sliding_window_view(best[start - half : end], half + 1)
            + best[half::-1].copy()
        )
        choices = totals.argmax(axis=1)
        best[start:end] = totals[np.arange(len(totals)), choices]
        split[start:end] = half - choices
        start = end

    lengths, capacities = [], [len(prices) - 1]
    while capacities:
        capacity = capacities.pop()
        if best[capacity] > 0 and split[capacity]:
            capacities += [split[capacity], capacity - split[capacity]]
        elif best[capacity] > 0:
            lengths.append(int(best_single_length[capacity]))
    return tuple(sorted(lengths))


def fractional_cover(
    demand: np.ndarray, step_budget: int, rate: float = 0.02
) -> dict[Pattern, float]:
    """Approximately solve the configuration LP with the multiplicative weights method.

    Each price starts at roughly the item length, biased towards long items so that those left at
    the end are short and easy to pack. Each step adds enough copies of the best pattern to cover
    one increment of some length's demand, then multiplies the price of each length in the pattern
    by ``exp(-rate)`` per increment covered. This prioritizes the least-covered lengths. Total
    demand is split into about ``step_budget`` increments, which bounds the number of steps.
    """
    increment = demand / max(1, step_budget // max(1, np.count_nonzero(demand)))
    remaining = demand.astype(float)
    prices = np.arange(len(demand)) ** _INITIAL_PRICE_BIAS * (remaining > 0)
    cover = Counter()
    while prices.any():
        pattern = best_pattern(prices / prices.max())
        lengths, counts = np.unique(pattern, return_counts=True)
        copies = (np.minimum(remaining[lengths], increment[lengths]) / counts).min()
        cover[pattern] += copies
        remaining[lengths] -= copies * counts
        prices[lengths] *= np.exp(-rate * copies * counts / increment[lengths])
        prices[remaining <= _TOLERANCE * demand] = 0
    return cover


def _best_fit_decreasing(demand: np.ndarray) -> Counter[Pattern]:
    """Pack each item, longest first, into the fullest sequence that can hold it."""
    capacity = len(demand) - 1
    sequences = []
    free_slots = []
    for length in np.repeat(np.arange(len(demand)), demand)[::-1].tolist():
        slot_index = bisect_left(free_slots, (length, 0))
        if slot_index == len(free_slots):
            free_slots.append((capacity, len(sequences)))
            sequences.append([])
        free_space, sequence_index = free_slots.pop(slot_index)
        sequences[sequence_index].append(length)
        insort(free_slots, (free_space - length, sequence_index))
    return Counter(tuple(sorted(lengths)) for lengths in sequences)


def _round_cover(
    cover: dict[Pattern, float], demand: np.ndarray, threshold: float
) -> Counter[Pattern]:
    """Round a cover to an integer plan; fractional parts of at least ``threshold`` may round up."""
    remaining, plan = demand.copy(), Counter()
    floored = [
        (pattern, math.floor(copies))
        for pattern, copies in cover.items()
        if copies >= 1
    ]
    ranked = sorted(cover, key=lambda pattern: -(cover[pattern] % 1))
    round_ups = [(pattern, 1) for pattern in ranked if cover[pattern] % 1 >= threshold]
    for pattern, target_copies in floored + round_ups:
        lengths, counts = np.unique(pattern, return_counts=True)
        copies = min(target_copies, int((remaining[lengths] // counts).min()))
        plan[pattern] += copies
        remaining[lengths] -= copies * counts
    return plan + _best_fit_decreasing(remaining)


def plan_sequences(demand: np.ndarray, step_budget: int = 4096) -> Counter[Pattern]:
    """Return pattern counts that pack exactly ``demand[n]`` items of each length n.

    The capacity is ``len(demand) - 1``. The fractional cover is rounded down, then rounded up where
    enough items remain, largest fractional part first. The few leftover items are packed with
    best-fit decreasing. Rounding up too aggressively can consume the short items that would have
    filled their gaps, so several thresholds are tried and the plan with the fewest sequences is
    returned.
    """
    cover = fractional_cover(demand, step_budget)
    return min(
        (_round_cover(cover, demand, threshold) for threshold in _ROUND_UP_THRESHOLDS),
        key=Counter.total,
    )
