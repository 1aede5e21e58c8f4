"""Sums of up to three lines, or of two shipments, in groups of any size.

No pool limits these searches, so they never pair up rows. Rows collapse to distinct prices with a count, and sets are
counted by binomial coefficients. Prices are packed into tiles of a fixed width, which are dealt out over the cluster
and opened inside a task. The work therefore grows with the range of prices, not with the number of rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargetrace.functions.evaluation import evaluate_once
from chargetrace.functions.money import total
from chargetrace.functions.text import format_id_list
from chargetrace.keys import (
    CHARGE_KEY,
    CHARGE_DAY_KEY,
    DATED_CHARGE_KEY,
    ORDER_KEY,
    OWNER_KEY,
    SHIPMENT_KEY,
)
from chargetrace.operators import filters
from chargetrace.operators.matching import (
    find_unmatched_in_band,
    filter_by_charge_band,
    shipment_candidates,
)
from chargetrace.operators.price_pairs import complementary_prices
from chargetrace.operators.skew import skew_join, repartition_for_compute
from chargetrace.operators.sum_joins import sum_join
from chargetrace.rules import Rules
from chargetrace.session import materialize

# Price range of one tile in milliunits, which also caps the number of distinct prices per tile.
TILE_WIDTH = 4096
# Owners with at most this many distinct prices get a single tile.
MAX_UNTILED_PRICES = 200
# Orders with at most this many distinct prices are searched in one array. This saves joins without affecting results.
LISTED_PRICES = 256


def count_sets_for_target(lines: DataFrame, target: int) -> DataFrame:
    """Count each owner's combinations of one, two and three lines that sum to ``target``.

    A combination's *prefix* excludes its highest-priced line, whose price is then determined by the target. A prefix
    row holds the number of ``ways`` to choose it, that last ``price``, and its own line count at that price (``taken``).
    """
    prices = materialize(
        lines.groupBy(*OWNER_KEY, F.col("item_total").alias("price")).agg(
            F.count("*").alias("n")
        )
    )
    price = F.col("price")
    n = F.col("n")
    size = F.col("size")
    owner_counts = prices.groupBy(*OWNER_KEY).agg(
        total(n, price.isNotNull()).alias("line_count"),
        total(n, price == target).alias("singles"),
    )
    pair_prefixes = prices.where(2 * price <= target).select(
        *OWNER_KEY,
        (target - price).alias("price"),
        (2 * price == target).cast("int").alias("taken"),
        n.alias("ways"),
        F.lit(2).alias("size"),
    )
    prefixes = pair_prefixes.unionByName(
        _build_triple_prefixes(prices, target).withColumn("size", F.lit(3))
    )
    set_count = F.expr("CAST(ways AS DECIMAL(19)) * (n - taken) DIV (taken + 1)")
    by_owner = skew_join(prefixes, prices, [*OWNER_KEY, "price"]).groupBy(*OWNER_KEY)
    multi_line_counts = by_owner.agg(
        total(set_count, size == 2).alias("pairs"),
        total(set_count, size == 3).alias("triples"),
    )
    return owner_counts.join(multi_line_counts, OWNER_KEY, "left").fillna(
        0, ["pairs", "triples"]
    )


def infer_shipment_contents(lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """For each shipment of a multi-shipment order, count the sets of up to three lines that sum to its goods total."""
    split_shipments = materialize(get_split_shipments(shipments).drop("amount", "fees"))
    return with_contents(split_shipments, lines).withColumn(
        "line_ids", format_id_list(F.col("line_ids"))
    )


def get_split_shipments(shipments: DataFrame) -> DataFrame:
    """Return shipments of multi-shipment orders with the charged ``amount``, included ``fees`` and ``goods_total``."""
    split_orders = (
        shipments.groupBy(*ORDER_KEY)
        .count()
        .where(F.col("count") > 1)
        .select(*ORDER_KEY)
    )
    amount_exprs = [
        "total_charged AS amount",
        "shipping_charge - total_promotions AS fees",
    ]
    split_shipments = skew_join(
        shipments, split_orders, ORDER_KEY, "left_semi"
    ).selectExpr(*SHIPMENT_KEY, "order_id", *amount_exprs)
    return split_shipments.withColumn("goods_total", F.col("amount") - F.col("fees"))


def with_contents(split_shipments: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``combination_count`` and, if it is 1, ``line_ids`` to the output of ``get_split_shipments``.

    ``split_shipments`` is read several times.
    """
    counts = _count_sets_per_total(
        lines, split_shipments.select(*ORDER_KEY, "goods_total").distinct()
    )
    return skew_join(
        split_shipments, counts, [*ORDER_KEY, "goods_total"], "left"
    ).fillna(0, ["combination_count"])


def combined_charges(
    shipments: DataFrame, ledger: DataFrame, rules: Rules
) -> DataFrame:
    """Find pairs of uncharged shipments from different orders that sum to an unmatched charge within the date band."""
    band = (rules.band_days, rules.band_days)
    candidates = shipment_candidates(shipments)
    pending = filters.pending_charges(ledger, rules.account_pattern).where(
        F.col("amount") < 0
    )
    charges = materialize(
        find_unmatched_in_band(pending.select(*DATED_CHARGE_KEY), candidates, *band)
    )
    payable = candidates.where(F.col("order_id").isNotNull() & (F.col("amount") < 0))
    uncharged = filter_by_charge_band(
        payable,
        filters.shop_transactions(ledger, rules.account_pattern),
        *band,
        "left_anti",
    )
    shipment_prices = materialize(
        uncharged.select(
            *ORDER_KEY, "order_date", F.col("amount").alias("price"), "shipment_id"
        )
    )

    pairs = materialize(
        _find_shipment_pairs(
            charges.select(*CHARGE_DAY_KEY).distinct(), shipment_prices, rules.band_days
        )
    )
    with_counts = skew_join(
        charges,
        pairs.groupBy(*CHARGE_DAY_KEY).agg(F.count("*").alias("pair_count")),
        CHARGE_DAY_KEY,
    )
    return skew_join(with_counts, pairs, CHARGE_DAY_KEY).select(
        *CHARGE_KEY,
        F.col("first.shipment_id").alias("first_shipment_id"),
        F.col("second.shipment_id").alias("second_shipment_id"),
        F.col("first.price").alias("first_total"),
        F.col("second.price").alias("second_total"),
        "pair_count",
    )


def _build_tiles(
    prices: DataFrame,
    keys: Sequence[str],
    *fields: str,
    undivided: Column | None = None,
) -> DataFrame:
    """Bucket each group's distinct prices into arrays, with the ``low`` and ``high`` price of each."""
    tile_no = F.floor(F.col("price") / TILE_WIDTH)
    tile = F.collect_list(F.struct("price", *fields)).alias("tile")
    return (
        prices.where(F.col("price").isNotNull())
        .groupBy(
            *keys,
            (
                tile_no
                if undivided is None
                else F.when(undivided, 0).otherwise(tile_no)
            ).alias("tile_no"),
        )
        .agg(F.min("price").alias("low"), F.max("price").alias("high"), tile)
    )


def _build_price_pairs(
    tiles: DataFrame, keys: Sequence[str], tile_filter: Column | bool = True
) -> DataFrame:
    """Return prices ``a`` <= ``b`` from tile pairs passing ``tile_filter``, with the ``ways`` to choose such lines."""
    other_tiles = tiles.select(
        *keys,
        *(
            F.col(name).alias(f"other_{name}")
            for name in ("tile_no", "low", "high", "tile")
        ),
    )
    tile_pairs = skew_join(
        tiles,
        other_tiles,
        keys,
        where=(F.col("low") <= F.col("other_low")) & tile_filter,
    )
    # Co-locate tile pairs with the same sums, so that aggregating by sum shuffles little data.
    return (
        repartition_for_compute(
            tile_pairs, *keys, F.col("tile_no") + F.col("other_tile_no")
        )
        .withColumn("a", F.explode("tile"))
        .withColumn("b", F.explode("other_tile"))
        .where("a.price <= b.price")
        .withColumn(
            "ways", F.expr("IF(a.price = b.price, a.n * (a.n - 1) DIV 2, a.n * b.n)")
        )
    )


def _build_triple_prefixes(prices: DataFrame, target: int) -> DataFrame:
    """Build two-line prefixes, pruning most of those whose required third price does not exist for the owner."""
    is_single_tile = F.col("few")
    max_price = F.col("highest")
    owner_stats = prices.groupBy(*OWNER_KEY).agg(
        (F.count("*") <= MAX_UNTILED_PRICES).alias("few"),
        F.max("price").alias("highest"),
    )
    tiles = materialize(
        _build_tiles(
            skew_join(prices, owner_stats, OWNER_KEY),
            owner_stats.columns,
            "n",
            undivided=is_single_tile,
        )
    )
    tile_filter = (F.expr("low + 2 * other_low") <= target) & (
        F.expr("high + other_high") + max_price >= target
    )
    a, b = F.col("a.price"), F.col("b.price")
    last_price = target - a - b
    return (
        _build_price_pairs(
            tiles.withColumn("all_prices", F.when(is_single_tile, F.col("tile.price"))),
            OWNER_KEY,
            tile_filter,
        )
        .where(
            last_price.between(b, max_price)
            & (~is_single_tile | F.array_contains("all_prices", last_price))
        )
        .groupBy(
            *OWNER_KEY,
            last_price.alias("price"),
            ((a == last_price).cast("int") + (b == last_price).cast("int")).alias(
                "taken"
            ),
        )
        .agg(F.sum("ways").alias("ways"))
    )


def _count_sets_per_total(lines: DataFrame, targets: DataFrame) -> DataFrame:
    """Count combinations of up to three lines per order and ``goods_total``, with the line ids if there is only one.

    A unique combination includes every line at each of its prices, so the prices are enough to identify its lines.
    """
    # Such a price has at most three lines: the min id, the max id, and a third recovered from the XOR of all ids.
    middle_id = (
        "IF(count(*) = 3, bit_xor(line_id) ^ min(line_id) ^ max(line_id), min(line_id))"
    )
    aggregates = [
        F.count("*").alias("n"),
        F.expr(f"array(min(line_id), max(line_id), {middle_id}) AS ids"),
    ]
    order_lines = skew_join(
        lines, targets.select(*ORDER_KEY).distinct(), ORDER_KEY, "left_semi"
    )
    priced_lines = order_lines.withColumn("price", evaluate_once("item_total")).where(
        "price IS NOT NULL"
    )
    prices = materialize(priced_lines.groupBy(*ORDER_KEY, "price").agg(*aggregates))

    large_orders = (
        prices.groupBy(*ORDER_KEY)
        .count()
        .where(F.col("count") > LISTED_PRICES)
        .select(*ORDER_KEY)
    )
    if large_orders.isEmpty():
        return _count_in_lists(prices, targets)
    tiled_counts = _count_in_tiles(
        *(
            skew_join(df, large_orders, ORDER_KEY, "left_semi")
            for df in (prices, targets)
        )
    )
    return _count_in_lists(
        skew_join(prices, large_orders, ORDER_KEY, "left_anti"), targets
    ).unionByName(tiled_counts)


def _count_in_lists(prices: DataFrame, targets: DataFrame) -> DataFrame:
    """Count combinations per total by enumerating indices ``a`` <= ``b`` of the sorted prices and looking up ``c``.

    Index -1 means no line, so the same search also finds combinations of one and two lines.
    """
    price_arrays = prices.groupBy(*ORDER_KEY).agg(
        F.sort_array(F.collect_list(F.struct("price", "n", "ids"))).alias("listed")
    )
    targets_with_prices = skew_join(
        targets.where("goods_total IS NOT NULL"), price_arrays, ORDER_KEY
    )
    combinations = (
        repartition_for_compute(targets_with_prices, *ORDER_KEY, "goods_total")
        .withColumn("prices", evaluate_once("listed.price"))
        .withColumn("a", F.expr("explode(sequence(-1, size(prices) - 1))"))
        .withColumn("b", F.expr("explode(sequence(a, size(prices) - 1))"))
        .withColumn(
            "last",
            F.expr(
                "goods_total - zeroifnull(get(prices, a)) - zeroifnull(get(prices, b))"
            ),
        )
        .where(
            "last BETWEEN prices[greatest(b, 0)] AND element_at(prices, -1) AND array_contains(prices, last)"
        )
        .withColumn("c", F.expr("INT(array_position(prices, last)) - 1"))
    )
    prefix_count = "CASE WHEN b < 0 THEN 1 WHEN a < 0 THEN listed[b].n WHEN a < b THEN listed[a].n * listed[b].n"
    prefix_count += " ELSE listed[a].n * (listed[a].n - 1) DIV 2 END"
    used_count = "(INT(a = c) + INT(b = c))"
    set_count = F.expr(
        f"sum(CAST({prefix_count} AS DECIMAL(19)) * (listed[c].n - {used_count}) DIV ({used_count} + 1))"
    )
    line_ids = F.expr(
        "flatten(array_compact(array(get(listed, a).ids, get(listed, b).ids, listed[c].ids)))"
    )
    valid_by_total = combinations.where(
        f"{prefix_count} > 0 AND listed[c].n > {used_count}"
    ).groupBy(*ORDER_KEY, "goods_total")
    ids_if_unique = F.when(
        set_count == 1, F.sort_array(F.array_distinct(F.first(line_ids)))
    )
    return valid_by_total.agg(
        set_count.alias("combination_count"), ids_if_unique.alias("line_ids")
    )


def _count_in_tiles(prices: DataFrame, targets: DataFrame) -> DataFrame:
    """Count combinations by joining each line on its remainder of the total and pre-aggregating matches in each task.

    The same aggregation records the prices of one combination, taken from the lowest price that is in any of them.
    """
    ids_by_price = prices.drop("n")
    prices = materialize(_filter_feasible_prices(prices.drop("ids"), targets))
    multiplicity = F.explode(F.lit([1, 2, 3]))
    totals = targets.withColumnRenamed("goods_total", "total").withColumn(
        "times", multiplicity
    )
    addends = (
        prices.select(*ORDER_KEY, "price", "n")
        .withColumn("times", multiplicity)
        .withColumn("part", F.expr("times * price"))
    )
    matches = sum_join(
        totals, addends, _build_weighted_remainders(prices), [*ORDER_KEY, "times"]
    )

    # Size of the matched combination, provided there are enough lines at this price to form it.
    set_size = F.expr(
        """CASE WHEN times > 1 THEN NULL WHEN rest = 0 THEN 1 WHEN is_price AND n > INT(rest = price) THEN 2
        WHEN n > INT(lower_price = price) + INT(rest - lower_price = price) THEN 3 END"""
    )
    second_price = "CASE size WHEN 2 THEN rest WHEN 3 THEN lower_price END"
    third_price = "IF(size = 3, rest - lower_price, NULL)"
    example_prices = [
        F.expr(f"min_by({price}, IF(size IS NULL, NULL, price))")
        for price in ("price", second_price, third_price)
    ]
    set_count = F.expr("sum(CAST(n AS DECIMAL(17)) * weight) DIV 6").alias(
        "combination_count"
    )
    counts = (
        matches.withColumn("size", set_size)
        .groupBy(*ORDER_KEY, "total")
        .agg(set_count, F.array(*example_prices).alias("noted"))
    )
    set_prices = counts.withColumn(
        "price",
        F.expr("explode_outer(IF(combination_count = 1, array_compact(noted), NULL))"),
    )
    line_ids = F.sort_array(F.array_distinct(F.flatten(F.collect_list("ids"))))
    by_total = skew_join(
        set_prices, ids_by_price, [*ORDER_KEY, "price"], "left"
    ).groupBy(*ORDER_KEY, "total", "combination_count")
    ids_if_unique = F.when(F.col("combination_count") == 1, line_ids).alias("line_ids")
    return by_total.agg(ids_if_unique).withColumnRenamed("total", "goods_total")


def _filter_feasible_prices(prices: DataFrame, targets: DataFrame) -> DataFrame:
    """Keep prices that can reach a total with two more lines, and add the ``lowest`` and ``highest`` remainder bounds."""
    price_bounds = [F.min("price").alias("low"), F.max("price").alias("high")]
    target_bounds = targets.groupBy(*ORDER_KEY).agg(
        F.min("goods_total").alias("least"), F.max("goods_total").alias("most")
    )
    bounds = (
        prices.groupBy(*ORDER_KEY).agg(*price_bounds).join(target_bounds, ORDER_KEY)
    )
    is_feasible = F.expr(
        "price + 2 * greatest(high, 0) >= least AND price + 2 * least(low, 0) <= most"
    )
    feasible_prices = skew_join(prices, bounds, ORDER_KEY, where=is_feasible)
    return feasible_prices.selectExpr(
        *prices.columns, "least - high AS lowest", "most - low AS highest"
    )


def _build_weighted_remainders(prices: DataFrame) -> DataFrame:
    """Build a lookup of weights, in sixths of a combination, by remainder (``rest``) and line multiplicity (``times``).

    A combination is counted once per line, so the weight is 6 for a line alone, 3 with another line and 2 with a pair.
    Those lines and pairs may include the line itself, which the weights for multiplicities two and three correct by
    inclusion-exclusion. ``is_price`` is true if a single line equals the remainder, and ``lower_price`` is the lower
    price of the closest pair that sums to it.
    """
    tile_filter = F.expr("low + other_low <= highest AND high + other_high >= lowest")
    pairs = _build_price_pairs(
        _build_tiles(prices, [*ORDER_KEY, "lowest", "highest"], "n"),
        ORDER_KEY,
        tile_filter,
    )
    pairs = pairs.where("ways > 0 AND a.price + b.price BETWEEN lowest AND highest")
    two_lines = pairs.selectExpr(
        *ORDER_KEY, "1", "a.price + b.price", "2 * ways", "false", "a.price"
    )
    one_line = prices.selectExpr(
        *ORDER_KEY, "stack(2, 1, price, 3 * n, 2, price, -2 * n)", "true", "NULL"
    )
    no_line = (
        prices.select(*ORDER_KEY)
        .distinct()
        .selectExpr("*", "stack(3, 1, 0, 6, 2, 0, -3, 3, 0, 2)", "false", "NULL")
    )
    remainders = (
        two_lines.union(one_line)
        .union(no_line)
        .toDF(*ORDER_KEY, "times", "rest", "weight", "is_price", "lower_price")
    )
    max_aggregates = [F.max(name).alias(name) for name in ("is_price", "lower_price")]
    return remainders.groupBy(*ORDER_KEY, "times", "rest").agg(
        F.sum("weight").alias("weight"), *max_aggregates
    )


def _find_shipment_pairs(
    targets: DataFrame, shipment_prices: DataFrame, band_days: int
) -> DataFrame:
    """For each owner, day and amount, find the ``first`` and ``second`` shipments in the date band that sum to it."""
    join_keys = [*OWNER_KEY, "price", "order_date"]
    other_join_keys = [*OWNER_KEY, "other_price", "other_order_date"]
    other_shipments = shipment_prices.withColumnsRenamed(
        {
            name: f"other_{name}"
            for name in shipment_prices.columns
            if name not in OWNER_KEY
        }
    )
    # Join prices first, then orders, then shipments, so equal-priced shipments of the same order are never paired.
    prices = complementary_prices(
        targets, shipment_prices.select(*join_keys).distinct(), band_days, band_days
    )
    with_order = skew_join(
        prices, shipment_prices.select(*join_keys, "order_id").distinct(), join_keys
    )
    with_other = skew_join(
        with_order,
        other_shipments,
        other_join_keys,
        where=F.col("order_id") != F.col("other_order_id"),
    )
    dedup_condition = F.expr("price != other_price OR shipment_id < other_shipment_id")
    shipment = F.struct("shipment_id", "price")
    other_shipment = F.struct(
        F.col("other_shipment_id").alias("shipment_id"),
        F.col("other_price").alias("price"),
    )
    return skew_join(
        with_other, shipment_prices, [*join_keys, "order_id"], where=dedup_condition
    ).select(
        *targets.columns,
        F.least(shipment, other_shipment).alias("first"),
        F.greatest(shipment, other_shipment).alias("second"),
    )
