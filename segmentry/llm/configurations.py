"""Bin packing on a histogram of lengths, using the configuration linear program (LP).

A configuration is a multiset of lengths that fits in one sequence. The LP chooses how many
times to use each configuration so that all items are covered by the fewest sequences (Gilmore
and Gomory, 1961). Its size depends only on the capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

Configuration = tuple[int, ...]

# Total decrease in a length's log price by the time all its items are covered.
LEARNING_RATE = 0.05
# Prices are initialised to length raised to this power. Long items are priced slightly above
# their size because they are harder to place.
OPENING_POWER = 1.2
# Damping factor for the price update between passes.
PASS_RATE = 0.5
MAX_PASSES = 8
TOLERANCE = 0.0005

_BLOCK_SIZE = 32


def plan_sequences(histogram: np.ndarray) -> Counter[Configuration]:
    """Return the number of sequences per configuration, covering the histogram exactly.

    ``histogram[n]`` is the number of items of length ``n``, up to the capacity.
    """
    return round_solution(solve_relaxation(histogram), histogram)


def solve_relaxation(histogram: np.ndarray) -> Counter[Configuration]:
    """Approximate the LP relaxation using multiplicative weights on per-length prices.

    At the optimum, every configuration in use has the same total price, so each pass is followed
    by scaling up the prices of lengths that ended up in cheap configurations. Stops early once the
    solution is within ``TOLERANCE``, plus one sequence, of the lower bound from the token count.
    """
    relative_lengths = np.arange(len(histogram)) / (len(histogram) - 1)
    target_sequences = histogram @ relative_lengths * (1 + TOLERANCE) + 1
    prices = relative_lengths**OPENING_POWER * (histogram > 0)
    solutions = []
    for _ in range(MAX_PASSES):
        solutions.append(_run_covering_pass(histogram, prices.copy()))
        if solutions[-1].total() <= target_sequences:
            break
        factors = np.zeros(len(histogram))
        for configuration, count in solutions[-1].items():
            lengths = list(configuration)
            np.add.at(
                factors, lengths, count / histogram[lengths] / prices[lengths].sum()
            )
        prices *= factors**PASS_RATE
    return min(solutions, key=Counter.total)


def _run_covering_pass(
    histogram: np.ndarray, prices: np.ndarray
) -> Counter[Configuration]:
    """Run one pass of the sequential covering algorithm (Young, FOCS 2001).

    Each step uses the highest-priced configuration until one of its lengths is fully covered,
    then decays the prices of its lengths. Fully covered lengths are dropped, so there is at
    most one step per length.
    """
    uncovered = histogram.astype(float)
    solution: Counter[Configuration] = Counter()
    while prices.any():
        configuration = solve_knapsack(prices)
        lengths, copies = np.unique(configuration, return_counts=True)
        step_limits = uncovered[lengths] / copies
        step = step_limits.min()
        solution[configuration] += step
        uncovered[lengths] -= step * copies
        prices[lengths] *= np.exp(-LEARNING_RATE * step * copies / histogram[lengths])
        prices[lengths[step_limits <= step + 1e-9]] = 0
    return solution


def solve_knapsack(prices: np.ndarray) -> Configuration:
    """Solve the unbounded knapsack problem in which length ``n`` has value ``prices[n]``."""
    capacity = len(prices) - 1
    # best[c] is the maximum value for capacity c. The -inf padding covers negative capacities.
    padded = np.concatenate(
        [np.full(capacity + _BLOCK_SIZE, -np.inf), np.zeros(capacity + 1)]
    )
    best = padded[capacity + _BLOCK_SIZE :]
    for length in np.flatnonzero(prices[:_BLOCK_SIZE]):
        size, value = length, prices[length]
        while size <= capacity:
            np.maximum(best[size:], best[:-size] + value, out=best[size:])
            size, value = 2 * size, 2 * value
    # Longer items only depend on entries before the current block, so it can be updated at once.
    for start in range(_BLOCK_SIZE, capacity + 1, _BLOCK_SIZE):
        end = min(start + _BLOCK_SIZE, capacity + 1)
        offset = capacity + _BLOCK_SIZE + start - (end - 1)
        windows = sliding_window_view(padded, end - _BLOCK_SIZE)[
            offset : offset + end - start
        ]
        best_with_item = (windows + prices[_BLOCK_SIZE:end][::-1].copy()).max(axis=1)
        np.maximum(best[start:end], best_with_item, out=best[start:end])

    lengths, remaining = [], capacity
    values = np.where(prices > 0, prices, -np.inf)
    while best[remaining] > 0:
        lengths.append(int(np.argmax(values[: remaining + 1] + best[remaining::-1])))
        remaining -= lengths[-1]
    return tuple(sorted(lengths, reverse=True))


def round_solution(
    solution: Counter[Configuration], histogram: np.ndarray
) -> Counter[Configuration]:
    """Round each count down, then up where enough items remain, and pack the rest by best fit."""
    remaining = histogram.astype(np.int64)
    plan: Counter[Configuration] = Counter()

    def add_to_plan(configuration: Configuration, count: int) -> None:
        lengths, copies = np.unique(configuration, return_counts=True)
        count = min(count, int((remaining[lengths] // copies).min()))
        remaining[lengths] -= count * copies
        plan[configuration] += count

    for configuration, count in solution.items():
        add_to_plan(configuration, int(count + 1e-9))
    for configuration in sorted(solution, key=lambda c: plan[c] - solution[c]):
        add_to_plan(configuration, 1)
    return pack_best_fit(+plan, remaining)


def pack_best_fit(
    plan: Counter[Configuration], histogram: np.ndarray
) -> Counter[Configuration]:
    """Return ``plan`` extended with the items in ``histogram``, using best-fit decreasing."""
    capacity = len(histogram) - 1
    bins = sorted(
        (capacity - sum(lengths), lengths, count) for lengths, count in plan.items()
    )
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            best_index = bisect_left(bins, (length,))
            fits = best_index < len(bins)
            free_space, lengths, count = (
                bins.pop(best_index) if fits else (capacity, (), remaining)
            )
            per_bin = min(free_space // length, remaining)
            num_filled = min(count, remaining // per_bin)
            insort(
                bins,
                (
                    free_space - per_bin * length,
                    lengths + (length,) * per_bin,
                    num_filled,
                ),
            )
            if fits and num_filled < count:
                insort(bins, (free_space, lengths, count - num_filled))
            remaining -= num_filled * per_bin
    result: Counter[Configuration] = Counter()
    for _, lengths, count in bins:
        result[tuple(sorted(lengths, reverse=True))] += count
    return result
