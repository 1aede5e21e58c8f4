"""Match parts (entry subsets) of large orders to needs (charges grouped by amount and day) without enumerating all pairs.

A large order has a part for nearly any amount, but its lines can cover only a few charges. Parts are therefore computed
only up to a penalty threshold, and only while the need is open and the entries are unassigned. They equal those that
``kernels.deal_parts`` returns for the order's full queue; the others could not have been selected and are only counted.
"""

import math
import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargetrace.keys import CHARGE_DAY_KEY, ORDER_KEY, OWNER_KEY
from chargetrace.operators.kernels import min_subset_sizes, find_part
from chargetrace.operators.skew import repartition_for_compute

# Serialize this module with the tasks, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DAYS_PER_WEEK = 7
_WEEK_KEYS = [*OWNER_KEY, "week"]
_DEMAND_COLUMNS = [*CHARGE_DAY_KEY, "wanted"]
_PART_SCHEMA = pa.schema(
    dict(
        order_id="string",
        size="int32",
        delay="double",
        at="int32",
        places=pa.list_(pa.int32()),
    )
)
_RESULT_SCHEMA = """owner_id bigint, amount bigint, txn_date date, wanted bigint,
    order_id string, size int, delay double, at int, places array<int>, offered bigint"""


def find_parts_below_cost(
    needs: DataFrame,
    orders: DataFrame,
    selected: DataFrame,
    early_days: int,
    delays: np.ndarray,
    bar: float,
) -> DataFrame:
    """Find parts still available after the ``selected`` options, including all with a delay and size cost below ``bar``.

    ``delays`` holds the penalty for each lag in the date window, earliest first. Each row has a need, an order and its
    ``size``, the part's entry indices (``places``) and its position among the order's parts (``at``). If ``bar`` is
    infinite, extra rows with null ``places`` give each need's total number of candidate parts (``offered``). Orders are
    cogrouped by week, so they share one copy of the needs in their window.
    """
    assigned_counts = selected.groupBy(*CHARGE_DAY_KEY).agg(
        F.count("*").alias("served")
    )
    lags = (len(delays) - 1 - early_days, -early_days)
    weeks = F.sequence(
        *(F.floor((F.unix_date("txn_date") - lag) / _DAYS_PER_WEEK) for lag in lags)
    )
    weekly_needs = needs.join(assigned_counts, CHARGE_DAY_KEY, "left")
    weekly_needs = weekly_needs.select(
        *_DEMAND_COLUMNS,
        F.expr("wanted > zeroifnull(served) AS open"),
        F.explode(weeks).alias("week"),
    )

    selections = selected.select(*OWNER_KEY, F.inline("picks"))
    assigned_entries = selections.groupBy(*ORDER_KEY).agg(
        F.flatten(F.collect_list("places")).alias("gone")
    )
    inventory_columns = [
        "line_count",
        "free",
        "gone",
        "entries.price AS prices",
        "baskets.price AS whole",
    ]
    weekly_orders = orders.join(assigned_entries, ORDER_KEY, "left").selectExpr(
        *ORDER_KEY, *inventory_columns, "unix_date(order_date) AS day"
    )
    weekly_orders = weekly_orders.withColumn(
        "week", F.floor(F.col("day") / _DAYS_PER_WEEK)
    )
    cogrouped = (
        repartition_for_compute(weekly_needs, *_WEEK_KEYS)
        .groupBy(*_WEEK_KEYS)
        .cogroup(
            repartition_for_compute(weekly_orders, *_WEEK_KEYS).groupBy(*_WEEK_KEYS)
        )
    )
    allocate = partial(
        _allocate_weekly_parts, early_days=early_days, delays=delays, bar=bar
    )
    return cogrouped.applyInArrow(
        lambda needs, orders: allocate(needs, orders), _RESULT_SCHEMA
    )


def _allocate_weekly_parts(
    needs: pa.Table, orders: pa.Table, early_days: int, delays: np.ndarray, bar: float
) -> pa.Table:
    needs = needs.sort_by([("amount", "ascending"), ("txn_date", "ascending")])
    amounts, required_counts, is_open = (
        needs[name].to_numpy() for name in ("amount", "wanted", "open")
    )
    days = needs["txn_date"].cast(pa.int32()).to_numpy()
    candidate_counts = np.zeros(len(needs), np.int64)
    need_indices = []
    parts = []
    for order in (
        order for batch in orders.to_batches(64) for order in batch.to_pylist()
    ):
        inventory = {index: order["prices"][index] for index in order["free"]}
        lags = days - order["day"] + early_days
        queue = (
            (lags >= 0) & (lags < len(delays)) & ~np.isin(amounts, order["whole"])
        ).nonzero()[0]
        queue = queue[
            _has_matching_part(inventory, order["line_count"], amounts[queue])
        ]
        queue = queue[np.lexsort((np.abs(amounts[queue]), delays[lags[queue]]))]
        allocations = dict(
            _iter_disjoint_parts(
                inventory, order["line_count"], amounts[queue], required_counts[queue]
            )
        )
        counts = np.ones(len(queue), np.int64)
        counts[list(allocations)] = [len(matches) for matches in allocations.values()]
        candidate_counts[queue] += counts

        assigned = set(order["gone"] or ())
        delay_costs = delays[lags[queue]]
        offsets = counts.cumsum() - counts
        open_positions = is_open[queue].nonzero()[0]
        for pos in open_positions[
            _may_have_part(
                inventory,
                assigned,
                amounts[queue[open_positions]],
                bar - delay_costs[open_positions],
            )
        ].tolist():
            matches = allocations.get(pos) or [
                find_part(inventory, order["line_count"], int(amounts[queue[pos]]))
            ]
            for part_index, part in enumerate(matches, offsets[pos]):
                if assigned.isdisjoint(part):
                    need_indices.append(queue[pos])
                    parts.append(
                        dict(
                            zip(
                                _PART_SCHEMA.names,
                                (
                                    order["order_id"],
                                    len(inventory),
                                    delay_costs[pos],
                                    part_index,
                                    part,
                                ),
                            )
                        )
                    )

    tables = needs.select(_DEMAND_COLUMNS).take(
        np.array(need_indices, np.int64)
    ), pa.Table.from_pylist(parts, _PART_SCHEMA)
    part_rows = pa.table(
        tables[0].columns + tables[1].columns, _DEMAND_COLUMNS + _PART_SCHEMA.names
    )
    count_rows = (
        needs.select(_DEMAND_COLUMNS)
        .append_column("offered", pa.array(candidate_counts))
        .filter((candidate_counts > 0) & math.isinf(bar))
    )
    return pa.concat_tables([part_rows, count_rows], promote_options="default")


def _has_matching_part(
    inventory: dict[int, int], line_count: int, amounts: np.ndarray
) -> np.ndarray:
    """Return whether ``find_part`` succeeds for each amount, calling it only if the subset-sum check is inconclusive."""
    min_sizes = min_subset_sizes(list(inventory.values()), amounts)
    has_match = min_sizes <= len(inventory)
    fees = [price for index, price in inventory.items() if index >= line_count]
    reachable = has_match.nonzero()[0]
    for i in reachable[
        (min_sizes[reachable] == 0)
        | (min_subset_sizes(fees, amounts[reachable]) <= len(fees))
    ]:
        has_match[i] = bool(find_part(inventory, line_count, int(amounts[i])))
    return has_match


def _iter_disjoint_parts(
    inventory: dict[int, int],
    line_count: int,
    amounts: np.ndarray,
    required_counts: np.ndarray,
) -> Iterator[tuple[int, list[list[int]]]]:
    """Greedily yield ``(amount index, parts)`` from the unused entries. After a miss, filter the next amounts in a batch."""
    remaining = dict(inventory)
    pending = np.arange(len(amounts))
    while len(pending):
        pos = int(pending[0])
        pending = pending[1:]
        matches = []
        while len(matches) < required_counts[pos] and (
            part := find_part(remaining, line_count, int(amounts[pos]))
        ):
            matches.append(part)
            for index in part:
                del remaining[index]
        if matches:
            yield pos, matches
        else:
            batch, deferred = np.split(pending, [pending.searchsorted(4 * pos + 64)])
            pending = np.concatenate(
                [
                    batch[_has_matching_part(remaining, line_count, amounts[batch])],
                    deferred,
                ]
            )


def _may_have_part(
    inventory: dict[int, int],
    assigned: set[int],
    amounts: np.ndarray,
    cost_budgets: np.ndarray,
) -> np.ndarray:
    """Return whether each amount may have a part with no ``assigned`` entries and a size cost below its budget."""
    available_prices = [
        price for index, price in inventory.items() if index not in assigned
    ]
    max_sizes = (
        cost_budgets / math.log(len(inventory)) + 1e-9
        if len(inventory) > 1
        else np.ones(len(cost_budgets))
    )
    min_sizes = min_subset_sizes(available_prices, amounts)
    is_feasible = min_sizes <= np.minimum(max_sizes, len(available_prices))
    complement_sums = sum(inventory.values()) - amounts
    # A part containing nearly all entries has the same low cost as its small complement.
    max_abs_price = max(1, *map(abs, inventory.values()))
    recheck_indices = (
        (min_sizes <= len(available_prices))
        & ~is_feasible
        & (max_sizes >= len(assigned))
        & (np.abs(complement_sums) <= max_sizes * max_abs_price)
    ).nonzero()[0]
    is_feasible[recheck_indices] = (
        min_subset_sizes(list(inventory.values()), complement_sums[recheck_indices])
        <= max_sizes[recheck_indices]
    )
    return is_feasible
