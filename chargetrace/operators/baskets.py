"""Model each order as an inventory of entries that can be allocated to charges.

An order's ``entries`` array holds its ``line_count`` priced lines, then its shipments (valued at their fees), then its
gift payments. As in the memo, they form one list and are identified by index. ``free`` holds the unassigned indices.
``baskets`` holds the sets of unassigned entries that a merchant bills together: the whole order or a single shipment.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargetrace.keys import DATED_ORDER_KEY, ORDER_KEY, OWNER_KEY
from chargetrace.operators import kernels

LINE, SHIPMENT, PAYMENT = range(3)
# Applied to a basket that excludes the gift payments recorded for its order.
UNUSED_GIFT_PENALTY = 2.0

_ENTRY_INDICES_EXPR = "transform(entries, (entry, place) -> place)"
_FEES_EXPR = "zeroifnull(shipping_charge) - zeroifnull(total_promotions)"


def build_order_inventory(
    lines: DataFrame, shipments: DataFrame, gift_payments: DataFrame
) -> DataFrame:
    """Return every order that has a date and a priced line, with all of its entries unassigned."""
    orders = _build_entry_lists(lines, shipments, gift_payments).withColumn(
        "free", F.expr(_ENTRY_INDICES_EXPR)
    )
    # Allocate lines to the cheapest shipment first, since it is the least likely to match by chance.
    shipments_sql = "filter(transform(entries, (entry, place) -> struct(entry.goods, place)), it -> it.goods IS NOT NULL)"
    orders = orders.selectExpr(
        "*",
        f"sort_array({shipments_sql}, false) AS parcels",
        "slice(free, 1, line_count) AS lines",
    )
    is_unsplit = F.expr(f"parcels.goods = array({entry_sum_sql('lines')})") | (
        F.size("parcels") == 0
    )
    allocation = allocate_parts(
        "lines", "parcels.goods", F.array_repeat(F.lit(1), F.size("parcels"))
    )
    shipped_sql = "zip_with(dealt.served, dealt.parts, (at, part) -> array_append(part, parcels[at].place))"
    split_orders = (
        orders.where(~is_unsplit)
        .withColumn("dealt", allocation)
        .withColumn("shipped", F.expr(shipped_sql))
    )
    orders = (
        orders.where(is_unsplit)
        .withColumn("shipped", F.array())
        .union(split_orders.drop("dealt"))
    )

    def basket_sql(method: str, indices: str, penalty: float = 0.0) -> str:
        return f"struct('{method}' AS method, {penalty}D AS penalty, {indices} AS places, {entry_sum_sql(indices)} AS price)"

    without_gifts_sql = basket_sql(
        "order",
        f"filter(free, at -> entries[at].kind != {PAYMENT})",
        UNUSED_GIFT_PENALTY,
    )
    whole_order_sql = f"array({basket_sql('order', 'free')}, IF(array_max(entries.kind) = {PAYMENT}, {without_gifts_sql}, NULL))"
    all_baskets_sql = f"concat(array_compact({whole_order_sql}), transform(shipped, part -> {basket_sql('shipment', 'part')})) AS baskets"
    return orders.selectExpr(
        *DATED_ORDER_KEY, "line_count", "entries", "free", all_baskets_sql
    )


def remove_assigned_entries(orders: DataFrame, options: DataFrame) -> DataFrame:
    """Remove the entries used by ``options``, the baskets containing them, and orders left with no unassigned line."""
    selections = options.select(*OWNER_KEY, F.inline("picks"))
    joined = orders.join(
        selections.groupBy(*ORDER_KEY).agg(
            F.flatten(F.collect_list("places")).alias("gone")
        ),
        ORDER_KEY,
        "left",
    )
    assigned_indices = F.coalesce("gone", F.array())
    intact_baskets = F.filter(
        "baskets", lambda basket: ~F.arrays_overlap(basket["places"], assigned_indices)
    )
    remaining = joined.withColumns(
        {"free": F.array_except("free", assigned_indices), "baskets": intact_baskets}
    )
    return remaining.where("array_min(free) < line_count").drop("gone")


def allocate_parts(indices: str, amounts: str, required_counts: Column | str) -> Column:
    """Apply ``kernels.deal_parts`` to the entries at ``indices``, returning the ``served`` amounts and their ``parts``."""
    return_type = "struct<served: array<int>, parts: array<array<int>>>"
    return kernels.apply_kernel(
        kernels.deal_parts,
        return_type,
        "entries.price",
        "line_count",
        indices,
        amounts,
        required_counts,
    )


def entry_sum_sql(indices: str) -> str:
    """Return a SQL expression that sums the prices of the entries at ``indices``."""
    return f"aggregate({indices}, 0L, (so_far, place) -> so_far + entries[place].price)"


def _build_entry_lists(
    lines: DataFrame, shipments: DataFrame, gift_payments: DataFrame
) -> DataFrame:
    """Collect each order's entries. Null fees and gift amounts count as zero; ``goods`` is a shipment's total minus fees."""
    entries = (
        lines.selectExpr(*DATED_ORDER_KEY, f"{LINE}", "line_id", "item_total", "NULL")
        .union(
            shipments.selectExpr(
                *DATED_ORDER_KEY,
                f"{SHIPMENT}",
                "shipment_id",
                _FEES_EXPR,
                f"total_charged - ({_FEES_EXPR})",
            )
        )
        .union(
            gift_payments.selectExpr(
                *ORDER_KEY,
                "NULL",
                f"{PAYMENT}",
                "payment_id",
                "-zeroifnull(gift_amount)",
                "NULL",
            )
        )
        .toDF(*DATED_ORDER_KEY, "kind", "id", "price", "goods")
        .where("order_id IS NOT NULL")
    )
    has_price = F.col("price").isNotNull()
    orders = entries.groupBy(*ORDER_KEY).agg(
        F.max("order_date").alias("order_date"),
        F.count_if(has_price & (F.col("kind") == LINE)).cast("int").alias("line_count"),
        F.sort_array(
            F.collect_list(F.when(has_price, F.struct("kind", "id", "price", "goods")))
        ).alias("entries"),
    )
    return orders.where("order_date IS NOT NULL AND line_count > 0")
