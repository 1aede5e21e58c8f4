"""Bin packing from a length histogram using the configuration linear program (Gilmore and Gomory, 1961).

A configuration is a multiset of lengths that fits in one bin. The LP chooses a bin count per configuration to cover the
histogram with the fewest bins. Its size depends only on the capacity, not on the number of items.
"""

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np

# The contents of one bin as (length, count) pairs.
Configuration = tuple[tuple[int, int], ...]

# Exponential decay rate: covering all demand for a length would divide its weight by exp(_LEARNING_RATE).
_LEARNING_RATE = 0.5
# Maximum fraction of a length's demand covered per step. Bounds the step count by a multiple of the capacity.
_STEP = 0.25
# A configuration is eligible while its price is within this relative tolerance of the best.
_TOLERANCE = 0.03
# Rounding down further leaves more short items available to fill the last bins.
_ROUNDING_FRACTIONS = (1.0, 0.9, 0.7, 0.5)


def plan_bins(demand: np.ndarray) -> Counter[Configuration]:
    """Return bin counts per configuration that pack exactly ``demand[length]`` items of each length.

    The bin capacity is ``len(demand) - 1``.
    """
    solution = solve_fractional(demand)
    return min(
        (
            round_solution(solution, demand, fraction)
            for fraction in _ROUNDING_FRACTIONS
        ),
        key=Counter.total,
    )


def price_configurations(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the unbounded knapsack problem for every size up to ``capacity``.

    Returns the best total price for each size and the index of one length in that solution, or -1 if nothing fits.
    ``lengths`` must be sorted in ascending order.
    """
    best_values = np.zeros(capacity + 1)
    choices = np.full(capacity + 1, -1)
    for size, n_feasible in enumerate(
        lengths.searchsorted(np.arange(capacity + 1), "right").tolist()
    ):
        if n_feasible:
            totals = best_values.take(size - lengths[:n_feasible]) + prices[:n_feasible]
            choices[size] = best_idx = totals.argmax()
            best_values[size] = totals[best_idx]
    return best_values, choices


def solve_fractional(demand: np.ndarray) -> dict[Configuration, float]:
    """Return fractional bin counts per configuration that cover ``demand``. The capacity is ``len(demand) - 1``.

    Uses multiplicative weights (Garg and Könemann, 1998). Each length's price starts at the length itself and decays
    exponentially with the fraction of its demand covered, so lengths that are hard to place become relatively
    expensive. Each iteration finds the best configuration containing each length. Those still within tolerance of the
    best value when processed are added to the solution, in steps small enough to limit price changes.
    """
    capacity = len(demand) - 1
    remaining = demand.astype(float).tolist()
    solution = defaultdict(float)
    required = list(remaining)
    prices = [float(length if count else 0) for length, count in enumerate(remaining)]
    while any(prices):
        lengths = np.flatnonzero(prices)
        active_prices = np.array(prices)[lengths]
        best_values, choices = price_configurations(lengths, active_prices, capacity)
        values = active_prices + best_values[capacity - lengths]
        next_length = np.where(choices < 0, 0, lengths[choices]).tolist()
        threshold = (1 - _TOLERANCE) * values.max()
        for first_length in lengths[values >= threshold][::-1].tolist():
            items = [first_length]
            free_space = capacity - first_length
            while next_length[free_space]:
                items.append(next_length[free_space])
                free_space -= next_length[free_space]
            if sum(map(prices.__getitem__, items)) < threshold or not all(
                map(prices.__getitem__, items)
            ):
                continue
            configuration = _to_configuration(Counter(items))
            n_bins = min(
                min(remaining[length], max(1, _STEP * required[length])) / n_items
                for length, n_items in configuration
            )
            solution[configuration] += n_bins
            for length, n_items in configuration:
                remaining[length] -= n_bins * n_items
                unmet_ratio = remaining[length] / required[length]
                prices[length] = (
                    length * math.exp(_LEARNING_RATE * (unmet_ratio - 1))
                    if unmet_ratio > 1e-9
                    else 0.0
                )
    return solution


def round_solution(
    solution: dict[Configuration, float], demand: np.ndarray, fraction: float
) -> Counter[Configuration]:
    """Scale each bin count by ``fraction``, round down, and pack the remaining items using best fit."""
    capacity = len(demand) - 1
    remaining = demand.tolist()
    plan = Counter()
    for configuration, n_bins in solution.items():
        if rounded_bins := min(
            int(fraction * n_bins + 1e-6),
            *(remaining[length] // n_items for length, n_items in configuration),
        ):
            plan[configuration] = rounded_bins
            for length, n_items in configuration:
                remaining[length] -= rounded_bins * n_items
    return _add_by_best_fit(plan, remaining, capacity)


def _add_by_best_fit(
    plan: Counter[Configuration], remaining: list[int], capacity: int
) -> Counter[Configuration]:
    """Pack the remaining items using best-fit decreasing, updating identical bins in bulk."""
    bins = sorted(
        (capacity - sum(length * n_items for length, n_items in contents), contents, n)
        for contents, n in plan.items()
    )
    bins.append((capacity, (), sum(remaining)))
    for length in range(capacity, 0, -1):
        while remaining[length]:
            free_space, contents, n_bins = bins.pop(bisect_left(bins, (length,)))
            n_items = min(free_space // length, remaining[length])
            n_filled = min(n_bins, remaining[length] // n_items)
            remaining[length] -= n_filled * n_items
            new_contents = _to_configuration(
                Counter(dict(contents)) + Counter({length: n_items})
            )
            insort(bins, (free_space - length * n_items, new_contents, n_filled))
            if n_filled < n_bins:
                insort(bins, (free_space, contents, n_bins - n_filled))
    final_plan = Counter()
    for _, contents, n_bins in bins:
        final_plan[contents] += n_bins
    del final_plan[()]
    return final_plan


def _to_configuration(length_counts: Counter[int]) -> Configuration:
    return tuple(sorted(length_counts.items(), reverse=True))
