"""Executor-side algorithms that each process one row of bounded-size arrays."""

import itertools
import math
import sys
from bisect import bisect_right
from collections import Counter, defaultdict, deque
from collections.abc import Callable, Sequence
from operator import indexOf, itemgetter

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Serialize this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A subset's sum and size are packed into one integer: sum * _SIZES + size.
_SIZES = 64
# Enumerating one sum costs as much as setting this many bits in a bitset.
_BITS_PER_SUM = 512
# With more items than this, nearly every target sum has many solutions.
_PLENTY = 40
# Number of an order's entries included in the initial subset search.
_NEARBY = 512
# Maximum number of sums to enumerate, and maximum size of the dynamic programming table.
_LISTED_SUMS, _TABLED_SUMS = 1 << 22, 1 << 25


def apply_kernel(kernel: Callable, result_type: str, *columns: Column | str) -> Column:
    """Apply a kernel to every row, in Arrow batches. For a struct type, the kernel returns a tuple."""
    container = pd.DataFrame if result_type.startswith("struct") else pd.Series

    def apply(*batch: pd.Series) -> pd.Series:
        return container([kernel(*row) for row in zip(*batch)])

    return F.pandas_udf(apply, result_type)(*columns)


def count_subsets(
    prices: np.ndarray, amounts: np.ndarray
) -> tuple[list[int], list[int]]:
    """Return, per amount, the number of non-empty subsets of ``prices`` summing to it and their minimum size (0 if none).

    Uses meet-in-the-middle (Horowitz and Sahni, 1974): 30 prices need two lists of 2^15 sums, reused for all amounts.
    """
    # Prune prices that overshoot the amounts by more than all prices of the opposite sign can offset.
    inflow = prices[prices > 0].sum()
    outflow = prices[prices < 0].sum()
    prices = prices[
        (prices + inflow >= amounts.min()) & (prices + outflow <= amounts.max())
    ]
    left = np.sort(_subset_sums(prices[::2]))
    right = np.sort(_subset_sums(prices[1::2]))
    counts, min_sizes = [], []
    for target in (amounts * _SIZES).tolist():
        # A matching right half exceeds the left half's complement by the size of the combined subset.
        complements = (
            target
            - left[
                slice(
                    *left.searchsorted([target - right[-1], target - right[0] + _SIZES])
                )
            ][::-1]
        )
        start = right.searchsorted(complements + 1)
        stop = right.searchsorted(complements + _SIZES)
        has_match = stop > start
        counts.append(int((stop - start).sum()))
        min_sizes.append(
            int((right[start[has_match]] - complements[has_match]).min())
            if counts[-1]
            else 0
        )
    return counts, min_sizes


def min_subset_sizes(prices: list[int], amounts: np.ndarray) -> np.ndarray:
    """Return the minimum number of ``prices`` that sum to each amount, or ``len(prices) + 1`` if it is unreachable.

    If the search space is too large, return 0 for every amount, which is still a valid lower bound.
    """
    unit = math.gcd(*prices) or 1
    unreachable = len(prices) + 1
    max_sum = sum(price for price in prices if price > 0)
    table_size = (
        max_sum - max(sum(prices) - max_sum, int(amounts.min(initial=0)))
    ) // unit + 1
    if 1 << len(prices) <= min(table_size // 8 + 1, _LISTED_SUMS):
        sums = np.sort(_subset_sums(np.array(prices, np.int64)))
        sizes = (
            sums.take(sums.searchsorted(amounts * _SIZES), mode="clip")
            - amounts * _SIZES
        )
        return np.where((sizes >= 0) & (sizes < unreachable), sizes, unreachable)
    if table_size > _TABLED_SUMS:
        return np.zeros(len(amounts), np.int64)
    # Sums are indexed downward from max_sum. Apply inflows first so that an out-of-range sum cannot come back in range.
    min_sizes = np.full(table_size, unreachable, np.min_scalar_type(unreachable + 1))
    min_sizes[max_sum // unit] = 0
    for offset in sorted(-price // unit for price in prices if price):
        src, dst = (
            (min_sizes[:-offset], min_sizes[offset:])
            if offset > 0
            else (min_sizes[-offset:], min_sizes[:offset])
        )
        np.minimum(dst, src + 1, out=dst)
    indices, remainders = np.divmod(max_sum - amounts, unit)
    return np.where(
        (indices >= 0) & (indices < table_size) & (remainders == 0),
        min_sizes.take(indices, mode="clip").astype(np.int64),
        unreachable,
    )


def _subset_sums(prices: np.ndarray) -> np.ndarray:
    sums = np.zeros(1 << len(prices), dtype=np.int64)
    for index, price in enumerate(prices.tolist()):
        num_sums = 1 << index
        np.add(sums[:num_sums], price * _SIZES + 1, out=sums[num_sums : 2 * num_sums])
    return sums


def pair_closest_first(
    charge_days: np.ndarray, order_days: np.ndarray, band_days: int
) -> tuple[list[int], list[int]]:
    """Return each charge's assigned shipment index (-1 if none) and the number of shipments in its date band.

    Pairs are matched greedily by date distance; ties are broken by the lower index in either array.
    """
    days = charge_days.tolist()
    available_by_day: dict[int, deque[int]] = defaultdict(deque)
    for shipment, day in enumerate(order_days.tolist()):
        available_by_day[day].append(shipment)
    candidate_counts: Counter[int] = Counter()
    for day, shipments in available_by_day.items():
        for band_day in range(day - band_days, day + band_days + 1):
            candidate_counts[band_day] += len(shipments)

    assignments = [-1] * len(days)
    unmatched = [charge for charge, day in enumerate(days) if candidate_counts[day]]
    for distance in range(band_days + 1):
        for charge in unmatched:
            queues = [
                queue
                for offset in (-distance, distance)
                if (queue := available_by_day.get(days[charge] + offset))
            ]
            if queues:
                assignments[charge] = min(queues, key=itemgetter(0)).popleft()
        unmatched = [charge for charge in unmatched if assignments[charge] < 0]
    return assignments, [candidate_counts[day] for day in days]


def share_stock(
    needs: Sequence, wanted: np.ndarray, shelves: Sequence, stock: np.ndarray
) -> list[int]:
    """Compute a maximum flow from buckets (``shelves``) to demand nodes (``needs``) and return the flow per edge.

    The arrays describe edges in priority order, which are first filled greedily. Unmet demand is then satisfied along
    shortest augmenting paths, which move existing allocations to other buckets.
    """
    unmet = dict(zip(needs, wanted.tolist()))
    supply = dict(zip(shelves, stock.tolist()))
    edges_by_demand = defaultdict(list)
    edges_by_bucket = defaultdict(list)
    flow = []
    for edge, (demand, bucket) in enumerate(zip(needs, shelves)):
        edges_by_demand[demand].append(edge)
        edges_by_bucket[bucket].append(edge)
        flow.append(min(unmet[demand], supply[bucket]))
        unmet[demand], supply[bucket] = (
            unmet[demand] - flow[-1],
            supply[bucket] - flow[-1],
        )

    def find_augmenting_path(demand: object) -> list[int]:
        """Return a path of alternating forward and reverse edges that ends at a bucket with remaining supply."""
        paths = deque([edge] for edge in edges_by_demand[demand])
        visited = {demand}
        while paths and not supply[shelves[paths[0][-1]]]:
            path = paths.popleft()
            for reverse_edge in edges_by_bucket[shelves[path[-1]]]:
                if flow[reverse_edge] and needs[reverse_edge] not in visited:
                    visited.add(needs[reverse_edge])
                    paths += (
                        [*path, reverse_edge, edge]
                        for edge in edges_by_demand[needs[reverse_edge]]
                    )
        return paths[0] if paths else []

    for demand in unmet:
        while unmet[demand] and (path := find_augmenting_path(demand)):
            bottleneck = min(
                unmet[demand],
                supply[shelves[path[-1]]],
                *(flow[edge] for edge in path[1::2]),
            )
            unmet[demand], supply[shelves[path[-1]]] = (
                unmet[demand] - bottleneck,
                supply[shelves[path[-1]]] - bottleneck,
            )
            for step, edge in enumerate(path):
                flow[edge] += -bottleneck if step % 2 else bottleneck
    return flow


def first_come(claims: Sequence[Sequence[str]]) -> list[bool]:
    """Return whether each list of claims is accepted, rejecting any that overlaps an earlier accepted list."""
    claimed, accepted = set(), []
    for requested in claims:
        accepted.append(claimed.isdisjoint(requested))
        if accepted[-1]:
            claimed.update(requested)
    return accepted


def deal_parts(
    prices: np.ndarray,
    line_count: int,
    places: np.ndarray,
    amounts: np.ndarray,
    wanted: np.ndarray,
) -> tuple[list[int], list[list[int]]]:
    """Allocate to each amount, in order, up to ``wanted`` subsets of the positions ``places`` whose prices sum to it.

    Returns each subset's amount index and positions, at least one of which is below ``line_count``. Subsets are
    disjoint, except that an amount with no match in the remaining entries falls back to an overlapping subset, if any.
    """
    price_by_pos = dict(zip(places.tolist(), prices[places].tolist()))
    remaining = dict(price_by_pos)
    amount_indices = []
    parts = []
    for index, amount in enumerate(amounts.tolist()):
        matches = []
        while len(matches) < wanted[index] and (
            part := find_part(remaining, line_count, amount)
        ):
            matches.append(part)
            for pos in part:
                del remaining[pos]
        if (
            not matches
            and len(remaining) < len(price_by_pos)
            and (part := find_part(price_by_pos, line_count, amount))
        ):
            matches.append(part)
        amount_indices += [index] * len(matches)
        parts += matches
    return amount_indices, parts


def find_part(stock: dict[int, int], line_count: int, amount: int) -> list[int]:
    """Find positions whose prices sum to ``amount``, trying one line, growing prefixes of paid lines, then all entries.

    The search starts with all inflows included, so removing an inflow and adding an outflow both decrease the sum.
    """
    if (
        amount in stock.values()
        and (pos := list(stock)[indexOf(stock.values(), amount)]) < line_count
    ):
        return [pos]
    sizes = (
        _NEARBY << shift for shift in range((len(stock) // _NEARBY).bit_length() + 1)
    )
    prefixes = (itertools.islice(stock.items(), size) for size in sizes)
    paid_prefixes = (
        {pos: price for pos, price in prefix if pos < line_count and price < 0}
        for prefix in prefixes
    )
    for candidates in itertools.chain(paid_prefixes, [stock]):
        inflows = {pos for pos, price in candidates.items() if price > 0}
        items = sorted((abs(price), pos) for pos, price in candidates.items() if price)
        solution = _solve_subset_sum(items, sum(map(candidates.get, inflows)) - amount)
        if (
            solution is not None
            and min(part := inflows ^ {pos for _, pos in solution}, default=line_count)
            < line_count
        ):
            return sorted(part)
    return []


def _solve_subset_sum(
    items: list[tuple[int, int]], target: int
) -> list[tuple[int, int]] | None:
    """Return a subset of the ascending items with total weight ``target``, or None. Favours few or nearly all items."""
    items = items[: bisect_right(items, target, key=itemgetter(0))]
    weights = [weight for weight, _ in items]
    mid = len(items) // 2
    if not 0 < target <= sum(weights) or target % math.gcd(*weights):
        return None if target else []
    if target == weights[-1]:
        return items[-1:]
    last_by_weight = dict(zip(weights, items))
    if pair_item := next(
        (item for item in items if last_by_weight.get(target - item[0], item) != item),
        None,
    ):
        return [pair_item, last_by_weight[target - pair_item[0]]]
    if 2 * target > sum(weights):
        complement = _solve_subset_sum(items, sum(weights) - target)
        return None if complement is None else list(set(items) - set(complement))
    if len(items) > _PLENTY and (solution := _solve_subset_sum(items[::2], target)):
        return solution
    partial_sum = _max_feasible_partial_sum(weights[mid:], weights[:mid], target)
    return (
        None
        if partial_sum < 0
        else _solve_subset_sum(items[mid:], partial_sum)
        + _solve_subset_sum(items[:mid], target - partial_sum)
    )


def _max_feasible_partial_sum(
    weights: list[int], other_weights: list[int], target: int
) -> int:
    """Return the largest subset sum of ``weights`` that ``other_weights`` can complete to ``target`` (negative if none)."""
    unit = math.gcd(*weights, *other_weights)
    if _BITS_PER_SUM << len(weights) < target // unit:
        sums, residuals = {0}, {target}
        for weight, other_weight in itertools.zip_longest(
            weights, other_weights, fillvalue=0
        ):
            sums, residuals = sums | {x + weight for x in sums}, residuals | {
                x - other_weight for x in residuals
            }
        return max(sums & residuals, default=-1)
    sums, residuals, range_mask = 1, 1 << target // unit, (2 << target // unit) - 1
    for weight, other_weight in itertools.zip_longest(
        weights, other_weights, fillvalue=0
    ):
        sums, residuals = (
            sums | sums << weight // unit
        ) & range_mask, residuals | residuals >> other_weight // unit
    return unit * ((sums & residuals).bit_length() - 1)
