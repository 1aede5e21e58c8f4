"""Match all of an owner's charges jointly, so that no line, shipment or gift payment is assigned twice.

A charge can match a whole ``order`` or one ``shipment``, within a tax rounding tolerance; ``two_orders``, or a shipment
from each; or any other subset (``part``) of an order. All option types are ranked by a single penalty that reflects the
delay and the likelihood of a coincidental match. The penalty only ranks options and never excludes them.

Finding the optimal assignment is NP-hard, so options are selected greedily. The result is independent of partitioning.
"""

import math
from functools import reduce
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargetrace.functions.dates import lag_days
from chargetrace.functions.money import total
from chargetrace.functions.slots import RangeBins
from chargetrace.functions.text import format_id_list
from chargetrace.keys import (
    AMOUNT_KEY,
    CHARGE_KEY,
    CHARGE_DAY_KEY,
    DATED_CHARGE_KEY,
    DATED_ORDER_KEY,
    ORDER_KEY,
    OWNER_KEY,
)
from chargetrace.operators import baskets, crowds
from chargetrace.operators.matching import band_join
from chargetrace.operators.packing import (
    OFFER_COLUMNS,
    OPTION_COLUMNS,
    BUCKET_KEYS,
    expand_offers_to_options,
    allocate_buckets,
    select_options_greedily,
)
from chargetrace.operators.price_pairs import TopPairsSpec, complementary_prices
from chargetrace.operators.skew import (
    OrderedGroups,
    has_hot_key,
    skew_join,
    split_hot_groups,
    repartition_for_compute,
    top_per_group,
)
from chargetrace.rules import Rules
from chargetrace.session import adaptive_broadcasts_only, materialize_as_parquet

GRACE_PERIOD_DAYS = 3
DAY_LATE_PENALTY = 0.15
DAY_EARLY_PENALTY = 0.5
ROUNDING_PENALTY = 4.5
SECOND_ORDER_PENALTY = 5.0
# Base penalty for a partial-order match. The log of the number of subsets of the same size is added to it.
PART_PENALTY = 3.0
# Orders with at most this many unassigned entries are joined to charges on all subset sums. Affects performance only.
LISTED_ENTRIES = 8
# Owners with more open demand rows are hot keys, whose demand is not queued per large order. Affects performance only.
QUEUED_NEEDS = 1000

# Options of hot owners are resolved in stages, up to each of these penalty thresholds.
_COST_THRESHOLDS = (0.0, 12.0, 20.0, math.inf)
_PAIRS_PER_PASS = 8
_CHOICE_KEYS = [*CHARGE_DAY_KEY, "choice_no"]


def best_joint_explanation(
    outflows: DataFrame,
    lines: DataFrame,
    shipments: DataFrame,
    gift_payments: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Return one row per unapproved charge and assigned line, or one row of nulls if nothing unassigned matches.

    A charge's amount is the sum of its lines, the ``fees`` of its ``shipment_ids``, the ``gift_card`` credit of its
    ``payment_ids`` and ``rounding``. Its ``score`` decreases from 1 as the penalty grows. Approved charges are included
    in the assignment so that their entries are not reused. Transfers appear in the output but are never matched.
    """
    charges = outflows.select(
        *DATED_CHARGE_KEY,
        "approved",
        F.col("transfer_transaction_id").isNull().alias("purchase"),
    )
    orders = materialize_as_parquet(
        baskets.build_order_inventory(lines, shipments, gift_payments)
    )
    demand = (
        charges.where("purchase")
        .groupBy(*CHARGE_DAY_KEY)
        .agg(F.count("*").alias("wanted"))
    )
    is_skewed = has_hot_key(
        charges.select(*OWNER_KEY).union(orders.select(*OWNER_KEY)), OWNER_KEY
    )

    def with_choice_number(df: DataFrame, *order_by: str) -> DataFrame:
        return (
            OrderedGroups.of(df, CHARGE_DAY_KEY, order_by, is_skewed)
            .number("choice_no")
            .rows
        )

    # Among charges with the same amount and date, approved ones get the lowest-penalty matches.
    ranked_charges = with_choice_number(
        charges.selectExpr("*", "struct(NOT purchase, NOT approved) AS turn"),
        "turn",
        "txn_id",
    )
    with adaptive_broadcasts_only(outflows.sparkSession):
        selected = _select_options(demand, orders, rules, is_skewed)
    breakdown = _build_amount_breakdown(
        with_choice_number(selected, "penalty", "picks"), orders
    )
    explained = ranked_charges.where("NOT approved").join(
        breakdown, _CHOICE_KEYS, "left"
    )
    return explained.select(
        *CHARGE_KEY,
        F.inline_outer("lines"),
        *breakdown.drop(*_CHOICE_KEYS, "lines").columns,
    )


def _select_options(
    demand: DataFrame, orders: DataFrame, rules: Rules, hot: bool
) -> DataFrame:
    """Run the assignment passes and return the selected options.

    Most charges match a basket with a lower penalty than any other option type can have. These are assigned first, so
    the expensive searches run only on the remainder. Later passes retry amounts that lost an option to a conflict.
    """
    is_dominant = F.col("penalty") < min(
        ROUNDING_PENALTY, SECOND_ORDER_PENALTY, PART_PENALTY
    )
    bucketed = _with_bucket_key(orders)
    options = expand_offers_to_options(
        _build_single_basket_options(
            demand, _aggregate_buckets(bucketed), rules, 0
        ).where(is_dominant),
        bucketed,
        hot,
    )
    pass_results = [
        materialize_as_parquet(
            select_options_greedily(
                materialize_as_parquet(options) if hot else options, hot
            )
        )
    ]
    # All unmet demand moves on to the other option types, so it does not matter which options were lost here.
    demand = _get_unmet_demand(
        demand, _to_offer_counts(pass_results[0]), taken=pass_results[0]
    )
    lags = demand.sparkSession.range(
        -rules.early_days, rules.late_days + 1, numPartitions=1
    )
    delays = np.array(
        [delay for (delay,) in lags.select(_delay_penalty(F.col("id"))).collect()]
    )
    while not (demand := materialize_as_parquet(demand.drop("lost"))).isEmpty():
        orders = skew_join(
            orders, demand.select(*OWNER_KEY).distinct(), OWNER_KEY, "left_semi"
        )
        orders = materialize_as_parquet(
            baskets.remove_assigned_entries(orders, pass_results[-1])
        )
        offer_counts, selected = _run_assignment_pass(
            demand, orders, rules, delays, hot
        )
        pass_results.append(selected)
        demand = _get_unmet_demand(demand, offer_counts, selected).where("lost > 0")
    return reduce(DataFrame.union, pass_results)


def _run_assignment_pass(
    demand: DataFrame, orders: DataFrame, rules: Rules, delays: np.ndarray, hot: bool
) -> tuple[DataFrame, DataFrame]:
    """Run one pass over all option types and return the ``offered`` counts and the selected options."""
    hot_owners = (
        demand.groupBy(*OWNER_KEY)
        .count()
        .where(F.col("count") > QUEUED_NEEDS)
        .select(*OWNER_KEY)
    )
    hot_large_orders, _ = split_hot_groups(
        orders.where(F.size("free") > LISTED_ENTRIES), hot_owners
    )
    options = _build_basket_options(demand, orders, rules, delays, hot)
    if hot_large_orders.isEmpty():
        options = materialize_as_parquet(
            options.union(_parts(demand, demand, orders, rules))
        )
        return _to_offer_counts(options), materialize_as_parquet(
            select_options_greedily(options, hot=True)
        )

    hot_demand, queued_demand = split_hot_groups(demand, hot_owners)
    options = materialize_as_parquet(
        options.union(_parts(demand, queued_demand, orders, rules))
    )
    hot_options, regular_options = split_hot_groups(options, hot_owners)
    hot_large_orders = materialize_as_parquet(hot_large_orders)
    selected = hot_options.limit(0)
    for low, high in pairwise(_COST_THRESHOLDS):
        cost_limit = high - PART_PENALTY
        parts = materialize_as_parquet(
            crowds.find_parts_below_cost(
                hot_demand,
                hot_large_orders,
                selected,
                rules.early_days,
                delays,
                cost_limit,
            )
        )
        eligible = hot_options.union(
            _build_part_options(parts.where("places IS NOT NULL"))
        )
        eligible = eligible.where((F.col("penalty") >= low) & (F.col("penalty") < high))
        # Previously selected options have lower penalties, so they are reselected and keep their slots and entries.
        selected = materialize_as_parquet(
            select_options_greedily(selected.union(eligible), hot=True)
        )
    offer_counts = _to_offer_counts(options).union(
        parts.where("places IS NULL").select(*CHARGE_DAY_KEY, "offered")
    )
    return offer_counts, selected.union(
        materialize_as_parquet(select_options_greedily(regular_options, hot=True))
    )


def _build_basket_options(
    demand: DataFrame, orders: DataFrame, rules: Rules, delays: np.ndarray, hot: bool
) -> DataFrame:
    buckets = _aggregate_buckets(bucketed := _with_bucket_key(orders))
    single_offers = _build_single_basket_options(
        demand, buckets, rules, rules.near_miss_milliunits
    )
    return expand_offers_to_options(
        single_offers.union(_build_basket_pair_options(demand, buckets, rules, delays)),
        bucketed,
        hot,
    )


def _to_offer_counts(options: DataFrame) -> DataFrame:
    return options.selectExpr(*CHARGE_DAY_KEY, "1L AS offered")


def _get_unmet_demand(
    demand: DataFrame, offer_counts: DataFrame, taken: DataFrame
) -> DataFrame:
    """Return unmet demand with its remaining ``wanted`` count and the number of options ``lost`` for its amount."""
    deltas = demand.selectExpr(*CHARGE_DAY_KEY, "wanted", "0 AS lost")
    deltas = deltas.union(offer_counts.selectExpr(*CHARGE_DAY_KEY, "0", "offered"))
    deltas = deltas.union(taken.selectExpr(*CHARGE_DAY_KEY, "-1", "-1"))
    remaining = deltas.groupBy(*CHARGE_DAY_KEY).agg(
        F.sum("wanted").alias("wanted"), F.sum("lost").alias("lost")
    )
    return remaining.withColumn(
        "lost", F.sum("lost").over(Window.partitionBy(*AMOUNT_KEY))
    ).where("wanted > 0")


def _with_bucket_key(orders: DataFrame) -> DataFrame:
    payable_baskets = orders.select(*DATED_ORDER_KEY, F.inline("baskets")).where(
        "price < 0"
    )
    return payable_baskets.withColumn(
        "shelf", F.concat_ws(" ", "price", "order_date", "penalty")
    )


def _aggregate_buckets(bucketed: DataFrame) -> DataFrame:
    sole_order = F.when(
        F.min("order_id") == F.max("order_id"), F.min("order_id")
    ).alias("sole_order")
    buckets = bucketed.groupBy(*BUCKET_KEYS, "price", "order_date", "penalty")
    return buckets.agg(F.count("*").alias("stock"), sole_order)


def _build_single_basket_options(
    demand: DataFrame, shelves: DataFrame, rules: Rules, tolerance: int
) -> DataFrame:
    bins = RangeBins(tolerance, tolerance)
    amount = F.col("amount")
    price = F.col("price")
    binned_demand = demand.withColumn("price_slot", bins.reached_by(amount))
    shelves = shelves.withColumn("price_slot", bins.of(price))
    joined = band_join(
        binned_demand,
        shelves,
        rules.early_days,
        rules.late_days,
        keys=[*OWNER_KEY, "price_slot"],
    )
    penalty = (
        F.col("penalty")
        + _delay_penalty(lag_days())
        + F.when(amount != price, ROUNDING_PENALTY).otherwise(0.0)
    )
    within_tolerance = joined.where(F.abs(amount - price) <= tolerance)
    return allocate_buckets(
        within_tolerance.withColumns({"penalty": penalty, "rounding": amount - price})
    )


def _build_basket_pair_options(
    demand: DataFrame, shelves: DataFrame, rules: Rules, delays: np.ndarray
) -> DataFrame:
    """Return the closest bucket pairs per demand row. If all are assigned elsewhere, the next pass finds others."""
    top_pairs_spec = TopPairsSpec(_PAIRS_PER_PASS, SECOND_ORDER_PENALTY, delays)
    pairs = complementary_prices(
        demand, shelves, rules.early_days, rules.late_days, top_pairs_spec
    )
    delay_penalty = _delay_penalty(lag_days()) + _delay_penalty(
        F.datediff("txn_date", "other_order_date")
    )
    offer_exprs = {
        "penalty": SECOND_ORDER_PENALTY
        + delay_penalty
        + F.col("penalty")
        + F.col("other_penalty"),
        "rounding": F.lit(0),
        "shelves": F.expr(
            "array(struct(shelf, stock), struct(other_shelf AS shelf, other_stock AS stock))"
        ),
        "units": F.expr(
            "least(wanted, IF(shelf = other_shelf, stock DIV 2, least(stock, other_stock)))"
        ),
    }
    deduplicated_pairs = pairs.where("price != other_price OR shelf <= other_shelf")
    offers = deduplicated_pairs.where(
        "(sole_order = other_sole_order) IS NOT TRUE"
    ).withColumns(offer_exprs)
    return top_per_group(
        offers, CHARGE_DAY_KEY, ["penalty", "shelves"], _PAIRS_PER_PASS, "pair_no"
    ).select(*OFFER_COLUMNS)


def _parts(
    demand: DataFrame, queued_demand: DataFrame, orders: DataFrame, rules: Rules
) -> DataFrame:
    """Find a subset summing to each demand amount in every order in its date band that has no basket of that amount.

    Large orders are searched only for ``queued_demand``; ``crowds`` searches them for the remaining demand.
    """
    is_small = F.size("free") <= LISTED_ENTRIES
    date_band = (rules.early_days, rules.late_days)
    subset_sums_sql = "aggregate(free, array(0L), (sums, at) -> array_union(sums, transform(sums, x -> x + entries[at].price)))"
    small_order_sums = (
        orders.where(is_small)
        .selectExpr(*DATED_ORDER_KEY, f"explode({subset_sums_sql}) AS amount")
        .where("amount < 0")
    )
    total_outflow_sql = baskets.entry_sum_sql(
        "filter(free, at -> entries[at].price < 0)"
    )
    large_order_pairs = band_join(
        queued_demand,
        orders.where(~is_small).selectExpr(
            *DATED_ORDER_KEY, f"{total_outflow_sql} AS dearest"
        ),
        *date_band,
        keys=OWNER_KEY,
    )
    candidates = band_join(demand, small_order_sums, *date_band).unionByName(
        large_order_pairs.where("amount >= dearest").drop("dearest")
    )

    demand_struct = F.struct(
        _delay_penalty(lag_days()).alias("delay"),
        F.abs("amount"),
        "amount",
        "txn_date",
        "wanted",
    )
    queues = candidates.groupBy(*ORDER_KEY).agg(
        F.sort_array(F.collect_list(demand_struct)).alias("queue")
    )
    allocation = baskets.allocate_parts("free", "queue.amount", "queue.wanted")
    demand_without_basket = F.expr(
        "filter(queue, need -> NOT array_contains(baskets.price, need.amount))"
    )
    allocated = (
        repartition_for_compute(queues.join(orders, ORDER_KEY), *ORDER_KEY)
        .withColumn("queue", demand_without_basket)
        .withColumn("dealt", allocation)
    )
    parts = allocated.selectExpr(
        *ORDER_KEY,
        "size(free) AS size",
        "inline(transform(dealt.parts, (part, at) -> struct(queue[dealt.served[at]] AS need, part AS places, at)))",
    )
    return _build_part_options(parts.select("*", "need.*"))


def _build_part_options(parts: DataFrame) -> DataFrame:
    options = parts.selectExpr(
        "*",
        "pmod(hash(order_id) + BIGINT(at), wanted) AS slot",
        f"delay + {PART_PENALTY}D + least(size(places), size - size(places)) * ln(size) AS penalty",
        "0L AS rounding",
        "'part' AS method",
        "array(struct(order_id, places)) AS picks",
    )
    return options.select(*OPTION_COLUMNS)


def _build_amount_breakdown(selected: DataFrame, orders: DataFrame) -> DataFrame:
    """Break down each selected option's amount into ``lines``, fees, gift card credit and rounding."""

    def collect_ids(kind: int) -> Column:
        ids = F.sort_array(F.collect_list(F.when(F.col("kind") == kind, F.col("id"))))
        return F.nullif(format_id_list(ids), F.lit(""))

    option_cols = [*_CHOICE_KEYS, "rounding", "penalty", "method"]
    selected_positions = selected.select(*option_cols, F.inline("picks")).select(
        *option_cols, "order_id", F.explode("places").alias("place")
    )
    entries = orders.select(
        *ORDER_KEY, F.posexplode("entries").alias("place", "entry")
    ).select(*ORDER_KEY, "place", "entry.*")
    line_struct = F.expr(
        f"IF(kind = {baskets.LINE}, struct(id AS line_id, order_id, price AS item_total), NULL)"
    )
    selected_entries = selected_positions.join(
        entries.hint("merge"), [*ORDER_KEY, "place"]
    )
    return selected_entries.groupBy(*_CHOICE_KEYS).agg(
        F.collect_list(line_struct).alias("lines"),
        collect_ids(baskets.SHIPMENT).alias("shipment_ids"),
        total("price", F.col("kind") == baskets.SHIPMENT).alias("fees"),
        collect_ids(baskets.PAYMENT).alias("payment_ids"),
        total("price", F.col("kind") == baskets.PAYMENT).alias("gift_card"),
        F.first("rounding").alias("rounding"),
        (1 / (1 + F.first("penalty"))).alias("score"),
        F.first("method").alias("method"),
    )


def _delay_penalty(lag: Column) -> Column:
    return F.greatest(
        DAY_LATE_PENALTY * (lag - GRACE_PERIOD_DAYS),
        DAY_EARLY_PENALTY * -lag,
        F.lit(0.0),
    )
