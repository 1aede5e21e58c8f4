"""Two-sum search for pairs of prices near a charge's date that add up to its amount.

Targets (owner, amount and date) and prices are partitioned into *cells*. Each cell is searched within one task, which
emits only matches. Most owners fit in one cell. A large owner gets one cell per week of targets, with the prices in that
week's date band, so the band alone determines how often a price is replicated. A week too large for one task is split by
price modulo a divisor: each pair of residues defines a cell and determines the residue of the amounts it can match.
"""

import sys
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from chargetrace.keys import CHARGE_DAY_KEY, OWNER_KEY
from chargetrace.operators.skew import (
    get_group_limit,
    skew_join,
    repartition_for_compute,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An owner with at most this many targets and prices uses a single cell. This saves work and does not affect results.
FEW_ROWS = 2048
# Number of price lookups per batch.
LOOKUPS = 1 << 16
# Initial number of lowest-penalty prices to search for the top pairs.
FIRST_PRICES = 1024

_DAYS_PER_WEEK = 7
_CELL_KEYS = [*OWNER_KEY, "week", "low", "high"]


class TopPairsSpec(NamedTuple):
    """Limits the search to each target's ``count`` lowest-penalty pairs that do not share a ``sole_order``.

    A pair's penalty is the sum of ``base``, the ``delays`` for both lags (indexed from the earliest lag) and each price's
    own ``penalty``. Ties are broken by the first column of the prices. The limit applies per target and cell.
    """

    count: int
    base: float
    delays: np.ndarray


def complementary_prices(
    targets: DataFrame,
    daily_prices: DataFrame,
    early_days: int,
    late_days: int,
    closest: TopPairsSpec | None = None,
) -> DataFrame:
    """For each owner, amount and ``txn_date``, find pairs of distinct ``daily_prices`` in its band that sum to the amount.

    The band allows ``txn_date`` to fall from ``early_days`` before to ``late_days`` after each of the two order dates.
    The cheaper price keeps its column names, such as ``price`` and ``order_date``. The other's are prefixed ``other_``.
    """
    price_schema = daily_prices.drop(*OWNER_KEY).schema
    prefixed_schemas = [
        ("", targets.schema),
        ("", price_schema),
        ("other_", price_schema),
    ]
    output_schema = StructType(
        [
            StructField(prefix + field.name, field.dataType)
            for prefix, schema in prefixed_schemas
            for field in schema
        ]
    )
    search = partial(
        _search_cells,
        names=output_schema.names,
        band=(early_days, late_days),
        closest=closest,
    )
    return _build_search_cells(targets, daily_prices, early_days, late_days).mapInArrow(
        search, output_schema
    )


def _build_search_cells(
    targets: DataFrame, prices: DataFrame, early_days: int, late_days: int
) -> DataFrame:
    """Collect targets and prices into arrays per cell. A target and a matching in-band pair share exactly one cell."""
    target_struct = F.struct(*targets.columns).alias("need")
    price_struct = F.struct(*prices.drop(*OWNER_KEY).columns).alias("priced")
    targets = targets.dropna(subset=CHARGE_DAY_KEY)
    prices = prices.dropna(subset=[*OWNER_KEY, "price", "order_date"])
    combined = targets.select(
        *OWNER_KEY, F.unix_date("txn_date").alias("day"), target_struct
    ).unionByName(
        prices.select(*OWNER_KEY, F.unix_date("order_date").alias("day"), price_struct),
        allowMissingColumns=True,
    )
    max_rows_expr = (
        f"least(sum(count), max(count) * {early_days + late_days + _DAYS_PER_WEEK})"
    )
    num_buckets = F.expr(
        f"ceil({max_rows_expr} / {get_group_limit(combined.sparkSession)}) | 1 AS shares"
    )
    owner_sizes = (
        combined.groupBy(*OWNER_KEY, "day")
        .count()
        .groupBy(*OWNER_KEY)
        .agg(F.sum("count").alias("size"), num_buckets)
    )
    # Round prices cover all residues only if the divisor is coprime with 10.
    large_owners = owner_sizes.where(F.col("size") > FEW_ROWS).selectExpr(
        *OWNER_KEY, "shares + IF(shares % 5 = 0, 2, 0) AS divisor"
    )

    first_week, last_week = (
        f"floor((day + IF(need IS NULL, {days}, 0)) / {_DAYS_PER_WEEK})"
        for days in (-early_days, late_days)
    )
    cell_rows = (
        skew_join(combined, large_owners, OWNER_KEY, "left")
        .withColumn(
            "week",
            F.expr(
                f"explode(IF(divisor IS NULL, array(0L), sequence({first_week}, {last_week})))"
            ),
        )
        .fillna(1, ["divisor"])
        .withColumn("one", F.expr("explode(sequence(0, divisor - 1))"))
        .withColumn(
            "other", F.expr("pmod(coalesce(priced.price, need.amount - one), divisor)")
        )
        .where("need IS NULL OR one <= other")
        .selectExpr(
            *OWNER_KEY,
            "week",
            "least(one, other) AS low",
            "greatest(one, other) AS high",
            "need",
            "priced",
        )
    )
    aggs = [
        F.collect_list("need").alias("needs"),
        F.sort_array(F.collect_list("priced")).alias("prices"),
    ]
    cells = (
        repartition_for_compute(cell_rows, *_CELL_KEYS).groupBy(*_CELL_KEYS).agg(*aggs)
    )
    return cells.where("size(needs) > 0 AND size(prices) > 0").select("needs", "prices")


def _search_cells(
    batches: Iterator[pa.RecordBatch],
    names: list[str],
    band: tuple[int, int],
    closest: TopPairsSpec | None,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        targets, prices = (list_array.flatten() for list_array in batch.columns)
        target_columns = [
            targets.field("amount"),
            targets.field("txn_date").cast(pa.int32()),
        ]
        price_columns = [
            prices.field("price"),
            prices.field("order_date").cast(pa.int32()),
        ]
        if closest:
            price_columns += [
                prices.field("penalty"),
                prices.field("sole_order").dictionary_encode().indices.fill_null(-1),
            ]
        target_columns, price_columns = (
            [column.to_numpy() for column in side]
            for side in (target_columns, price_columns)
        )
        search = (
            partial(_find_top_pairs, closest=closest) if closest else _find_all_pairs
        )

        def to_record_batch(buffer: list[np.ndarray]) -> pa.RecordBatch:
            sides = (
                side.take(indices)
                for side, indices in zip((targets, prices, prices), np.hstack(buffer))
            )
            return pa.record_batch(
                [column for side in sides for column in side.flatten()], names
            )

        buffer, num_buffered, target_start, price_start = [], 0, 0, 0
        for target_end, price_end in zip(
            *(
                list_array.value_lengths().to_numpy().cumsum()
                for list_array in batch.columns
            )
        ):
            cell = [column[target_start:target_end] for column in target_columns] + [
                column[price_start:price_end] for column in price_columns
            ]
            for matches in search(*cell, band):
                buffer.append(matches + [[target_start], [price_start], [price_start]])
                if (num_buffered := num_buffered + matches.shape[1]) > LOOKUPS:
                    yield to_record_batch(buffer)
                    buffer, num_buffered = [], 0
            target_start, price_start = target_end, price_end
        if num_buffered:
            yield to_record_batch(buffer)


def _find_all_pairs(
    amounts: np.ndarray,
    days: np.ndarray,
    prices: np.ndarray,
    order_days: np.ndarray,
    band: tuple[int, int],
) -> Iterator[np.ndarray]:
    """Yield matches as three rows of indices: amount, cheaper price, other price. An amount's matches share one batch."""
    sort_indices = prices.argsort()
    prices = prices[sort_indices]
    starts = prices.searchsorted(np.maximum(-(-amounts // 2), amounts - prices[-1]))
    sizes = np.maximum(prices.searchsorted(amounts - prices[0], "right") - starts, 0)
    feasible_targets = sizes.nonzero()[0]
    batch_size = max(LOOKUPS // sizes.max(initial=1), 1)
    for batch in (
        feasible_targets[offset : offset + batch_size]
        for offset in range(0, len(feasible_targets), batch_size)
    ):
        target_idx = batch.repeat(sizes[batch])
        price_idx = _concat_ranges(starts[batch], sizes[batch])
        complements = amounts[target_idx] - prices[price_idx]
        other_idx = prices.searchsorted(complements)
        if (is_match := prices[other_idx] == complements).any():
            match_counts = (
                prices.searchsorted(complements[is_match], "right")
                - other_idx[is_match]
            )
            pairs = (
                sort_indices[price_idx[is_match].repeat(match_counts)],
                sort_indices[_concat_ranges(other_idx[is_match], match_counts)],
            )
            matches = np.array([target_idx[is_match].repeat(match_counts), *pairs])
            yield matches[
                :,
                _in_band(days[matches[0]] - order_days[matches[1:]], band).all(axis=0),
            ]


def _find_top_pairs(
    amounts: np.ndarray,
    days: np.ndarray,
    prices: np.ndarray,
    order_days: np.ndarray,
    penalties: np.ndarray,
    orders: np.ndarray,
    band: tuple[int, int],
    closest: TopPairsSpec,
) -> Iterator[np.ndarray]:
    """Yield the top matches of ``_find_all_pairs``, widening each day's candidates until no better pair is possible."""

    def find_top_k(
        target_indices: np.ndarray, price_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for matches in _find_all_pairs(
            amounts[target_indices],
            days[target_indices],
            prices[price_indices],
            order_days[price_indices],
            band,
        ):
            target_idx, price_idx, other_idx = matches = np.vstack(
                [target_indices[matches[0]], price_indices[matches[1:]]]
            )
            delays = closest.delays[
                days[target_idx] - order_days[matches[1:]] + band[0]
            ]
            penalty = (
                closest.base
                + (delays[0] + delays[1])
                + penalties[price_idx]
                + penalties[other_idx]
            )
            is_cross_order = (orders[price_idx] != orders[other_idx]) | (
                orders[price_idx] < 0
            )
            ranked = np.lexsort((other_idx, price_idx, penalty, target_idx))
            ranked = ranked[
                (
                    is_cross_order
                    & (
                        (prices[price_idx] != prices[other_idx])
                        | (price_idx <= other_idx)
                    )
                )[ranked]
            ]
            top_k = ranked[
                np.arange(len(ranked))
                - target_idx[ranked].searchsorted(target_idx[ranked])
                < closest.count
            ]
            yield matches[:, top_k], penalty[top_k]

    if len(prices) <= FIRST_PRICES:
        yield from (
            matches
            for matches, _ in find_top_k(
                np.arange(len(amounts)), np.arange(len(prices))
            )
        )
        return
    for day in np.unique(days):
        candidates = _in_band(day - order_days, band).nonzero()[0]
        costs = (
            closest.delays[day - order_days[candidates] + band[0]]
            + penalties[candidates]
        )
        candidates, costs = candidates[costs.argsort()], np.sort(costs)
        is_pending, limit = days == day, FIRST_PRICES
        while (
            is_pending.any()
            and limit < len(candidates)
            and (limit := costs.searchsorted(costs[limit - 1], "right"))
            < len(candidates)
        ):
            # Lower bound on the penalty of any pair with a price beyond the limit, allowing for floating-point error.
            lower_bound = closest.base + costs[0] + costs[limit] - 1e-9
            for matches, penalty in find_top_k(
                is_pending.nonzero()[0], candidates[:limit]
            ):
                target_indices, counts = np.unique(
                    matches[0, penalty < lower_bound], return_counts=True
                )
                is_pending[target_indices[counts == closest.count]] = False
                yield matches[:, ~is_pending[matches[0]]]
            limit *= 3
        if len(candidates):
            yield from (
                matches
                for matches, _ in find_top_k(is_pending.nonzero()[0], candidates)
            )


def _in_band(lags: np.ndarray, band: tuple[int, int]) -> np.ndarray:
    return (lags >= -band[0]) & (lags <= band[1])


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for each start and size."""
    ends = sizes.cumsum()
    return np.arange(ends[-1]) + (starts - ends + sizes).repeat(sizes)
