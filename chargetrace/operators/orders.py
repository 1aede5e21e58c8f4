"""Order-level totals, fee allocation, and conversion of order lines to ledger splits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargetrace.functions.evaluation import evaluate_once
from chargetrace.functions.money import total
from chargetrace.functions.text import null_to_empty
from chargetrace.keys import ORDER_KEY
from chargetrace.operators.memos import with_count_memo
from chargetrace.operators.skew import OrderedGroups, get_group_limit, skew_join
from chargetrace.session import materialize

# Title of the split that holds an order's shipping charge minus its promotions.
ADJUSTMENT_TITLE = "Fees Promotions Coupons"
# Sort order of an order's entries: its lines in report order, then the adjustment.
ENTRY_ORDER = ("is_adjustment", "line_id")

_SHIPMENT_MONEY_COLUMNS = ("total_charged", "total_promotions", "shipping_charge")


def order_totals(shipments: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum each order's shipments and derive its ``adjustment``, which is null if fees and promotions net to zero."""
    sums = [total(name).alias(name) for name in _SHIPMENT_MONEY_COLUMNS]
    totals = (
        _drop_null_order_ids(shipments)
        .groupBy(*ORDER_KEY)
        .agg(F.count("*").alias("shipment_count"), *sums, *extra_aggs)
    )
    shipping = F.col("shipping_charge")
    promotions = F.col("total_promotions")
    has_adjustment = ((shipping < 0) | (promotions < 0)) & (shipping != promotions)
    return totals.withColumn(
        "adjustment", F.when(has_adjustment, shipping - promotions)
    )


def compute_line_totals(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count and sum each order's lines."""
    aggs = [F.count("*").alias("line_count"), total("item_total").alias("item_total")]
    return _drop_null_order_ids(lines).groupBy(*ORDER_KEY).agg(*aggs, *extra_aggs)


def build_adjustment_lines(orders: DataFrame) -> DataFrame:
    """Convert rows with a non-null ``adjustment`` to order lines by adding ``title`` and ``item_total``."""
    line_columns = {"title": F.lit(ADJUSTMENT_TITLE), "item_total": F.col("adjustment")}
    return orders.where(F.col("adjustment").isNotNull()).withColumns(line_columns)


def join_order_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner join ``orders`` to their lines on the order key, dropping the lines of other orders."""
    return skew_join(
        orders,
        lines.select(*ORDER_KEY, "line_id", "category", "title", "item_total"),
        ORDER_KEY,
    )


def append_adjustments(lines: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Union lines and adjustments into one DataFrame of entries that can be sorted by ``ENTRY_ORDER``."""
    return lines.withColumn("is_adjustment", F.lit(False)).unionByName(
        adjustments.withColumn("is_adjustment", F.lit(True)), allowMissingColumns=True
    )


def expand_order_entries(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Expand rows with an order key and ``adjustment`` to one row per entry: each line, plus the adjustment if any."""
    entries = append_adjustments(
        join_order_lines(lines, orders), build_adjustment_lines(orders)
    )
    return entries.withColumn("title", null_to_empty("title"))


def summarize_split_orders(lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return ``adjustment``, ``entry_count`` and the recomputed ``order_total`` for each shipped order with entries."""
    orders = order_totals(shipments).join(compute_line_totals(lines), ORDER_KEY, "left")
    return orders.select(
        *ORDER_KEY,
        (F.zeroifnull("item_total") + F.zeroifnull("adjustment")).alias("order_total"),
        "adjustment",
        (
            F.zeroifnull("line_count") + F.col("adjustment").isNotNull().cast("int")
        ).alias("entry_count"),
    ).where(F.col("entry_count") > 0)


def expand_to_splits(
    orders: DataFrame, lines: DataFrame, keys: Sequence[str] = ORDER_KEY
) -> DataFrame:
    """Expand rows with the ``summarize_split_orders`` columns, unique on ``keys``, to one row per split.

    An order with a single entry needs no splits: it yields one row with ``split_no`` 0 and the entry's title as memo.
    """
    has_large_order = not orders.where(
        F.col("entry_count") > get_group_limit(orders.sparkSession)
    ).isEmpty()
    entries = (
        OrderedGroups.of(
            expand_order_entries(orders, lines), keys, ENTRY_ORDER, has_large_order
        )
        .number("entry_no")
        .rows
    )
    is_split = F.col("entry_count") > 1
    return with_count_memo(entries).select(
        *orders.drop("adjustment", "entry_count").columns,
        "memo",
        F.when(is_split, F.col("entry_no")).otherwise(0).cast("int").alias("split_no"),
        F.when(is_split, F.col("item_total")).alias("split_amount"),
        F.when(is_split, F.col("title")).alias("split_memo"),
    )


def build_splits(lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return one row per ledger split of each order: its lines in file order, then its adjustment."""
    return expand_to_splits(
        materialize(summarize_split_orders(lines, shipments)), lines
    )


def nest_entries(entries: DataFrame, *keys: str) -> DataFrame:
    """Aggregate entries by ``keys`` into ``order_total`` and the ledger's ``memo`` and ``subtransactions`` fields."""
    split = F.struct(F.col("item_total").alias("amount"), F.col("title").alias("memo"))
    nested = entries.groupBy(*keys).agg(
        total("item_total").alias("order_total"),
        F.count("*").alias("entry_count"),
        F.sort_array(F.collect_list(F.struct(*ENTRY_ORDER, split.alias("split"))))[
            "split"
        ].alias("splits"),
    )
    with_memo = with_count_memo(nested.withColumn("title", F.get("splits", 0)["memo"]))
    subtransactions = F.when(F.col("entry_count") > 1, F.col("splits")).otherwise(
        F.array()
    )
    return with_memo.select(
        *keys, "order_total", "memo", subtransactions.alias("subtransactions")
    )


def build_nested_splits(lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """Like ``build_splits``, but return one row per order with its splits in an array."""
    return nest_entries(
        expand_order_entries(
            materialize(order_totals(shipments).select(*ORDER_KEY, "adjustment")), lines
        ),
        *ORDER_KEY,
    )


def check_order_balances(lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """Check whether items plus fees equal the total charged for each order in either report."""
    line_totals = compute_line_totals(
        lines, F.bool_or(F.col("item_total").isNull()).alias("faulty_line")
    )
    has_null_amount = F.expr(
        " OR ".join(f"{name} IS NULL" for name in _SHIPMENT_MONEY_COLUMNS)
    )
    shipment_totals = order_totals(
        shipments, F.bool_or(has_null_amount).alias("faulty_shipment")
    )
    verdict = (
        F.when(F.col("shipment_count") == 0, "no_shipments")
        .when(F.col("line_count") == 0, "no_lines")
        .when(F.col("faulty_line") | F.col("faulty_shipment"), "unreadable")
        .when(F.col("difference") != 0, "unbalanced")
        .otherwise("balanced")
    )
    metric_columns = [
        "line_count",
        "shipment_count",
        "item_total",
        "fees",
        "total_charged",
    ]
    return (
        line_totals.join(
            shipment_totals.withColumn(
                "fees", F.col("shipping_charge") - F.col("total_promotions")
            ),
            ORDER_KEY,
            "full",
        )
        .fillna(0, metric_columns)
        .withColumn(
            "difference", F.col("total_charged") - F.col("item_total") - F.col("fees")
        )
        .select(*ORDER_KEY, *metric_columns, "difference", verdict.alias("verdict"))
    )


def allocate_fees(lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """Prorate each order's adjustment across its paid lines by price, using the largest-remainder method."""
    paid_lines = (
        _drop_null_order_ids(lines)
        .select(*ORDER_KEY, "line_id", evaluate_once("item_total").alias("item_total"))
        .where("item_total < 0")
    )
    adjustments = (
        order_totals(shipments)
        .where(F.col("adjustment").isNotNull())
        .select(*ORDER_KEY, "adjustment")
    )
    orders = adjustments.join(
        paid_lines.groupBy(*ORDER_KEY).agg((-F.sum("item_total")).alias("paid")),
        ORDER_KEY,
    )
    # The product of two amounts can overflow 64 bits.
    product_expr = (
        "CAST(abs(adjustment) AS DECIMAL(19)) * CAST(-item_total AS DECIMAL(18))"
    )
    allocations = skew_join(paid_lines, orders, ORDER_KEY).selectExpr(
        *ORDER_KEY,
        "line_id",
        "item_total",
        "adjustment",
        f"{product_expr} DIV paid AS whole",
        f"CAST(paid - {product_expr} % paid AS BIGINT) AS short_of_next",
    )
    allocations = materialize(allocations)
    unallocated = allocations.groupBy(*ORDER_KEY).agg(
        (F.abs(F.max("adjustment")) - F.sum("whole")).alias("leftover")
    )
    ranked = (
        OrderedGroups.of(allocations, ORDER_KEY, ["short_of_next", "line_id"])
        .number("place")
        .rows
    )
    units = F.col("whole") + (F.col("place") <= F.col("leftover")).cast("int")
    fee_share = F.when(F.col("adjustment") < 0, -units).otherwise(units)
    return skew_join(ranked, unallocated, ORDER_KEY).select(
        *ORDER_KEY,
        "line_id",
        "item_total",
        fee_share.alias("fee_share"),
        (F.col("item_total") + fee_share).alias("full_cost"),
    )


def _drop_null_order_ids(df: DataFrame) -> DataFrame:
    return df.where(F.col("order_id").isNotNull())
