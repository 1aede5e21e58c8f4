"""Spending aggregations by owner, month and category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargetrace.functions.dates import month_start
from chargetrace.functions.evaluation import evaluate_once
from chargetrace.functions.money import total
from chargetrace.functions.transactions import is_pending, is_transfer
from chargetrace.keys import ORDER_KEY, OWNER_KEY
from chargetrace.operators.orders import expand_order_entries
from chargetrace.operators.skew import skew_join

NO_CATEGORY = "(none)"
_MONTH_KEYS = [*OWNER_KEY, "month_start"]


def monthly_reconciliation(shipments: DataFrame, activity: DataFrame) -> DataFrame:
    """Reconcile reported shipment totals with card activity per owner and month, including a running difference."""
    reported = shipments.select(
        *OWNER_KEY,
        evaluate_once(month_start("order_date")).alias("month_start"),
        "total_charged"
    )
    ledger_amounts = activity.select(*OWNER_KEY, month_start("txn_date"), "amount")
    monthly_totals = (
        reported.where(F.col("month_start").isNotNull())
        .unionByName(ledger_amounts, allowMissingColumns=True)
        .groupBy(*_MONTH_KEYS)
        .agg(
            F.count_if(F.col("amount").isNull()).alias("shipment_count"),
            F.count("amount").alias("txn_count"),
            total("total_charged").alias("reported_total"),
            total("amount").alias("ledger_total"),
        )
        .withColumn("difference", F.col("ledger_total") - F.col("reported_total"))
    )
    running_window = Window.partitionBy(*OWNER_KEY).orderBy("month_start")
    return monthly_totals.withColumn(
        "running_difference", F.sum("difference").over(running_window)
    )


def category_spend(
    ledger: DataFrame, categories: DataFrame, account_pattern: str
) -> DataFrame:
    """Roll up each owner's monthly spend by category, group and month, with the amount pending on the shop card."""
    category_totals = (
        ledger.where(~is_transfer())
        .groupBy(*OWNER_KEY, month_start("txn_date"), "category_id")
        .agg(
            F.count("*").alias("txn_count"),
            F.sum("amount").alias("amount"),
            total("amount", is_pending(account_pattern)).alias("pending_amount"),
        )
    )
    name_cols = ["group_name", "category_name"]
    metric_cols = ["txn_count", "amount", "pending_amount"]
    grain = F.when(F.grouping("group_name") == 1, "month").when(
        F.grouping("category_name") == 1, "group"
    )
    return (
        skew_join(category_totals, categories, ["category_id"], "left")
        .fillna(NO_CATEGORY, name_cols)
        .groupingSets(
            [[*_MONTH_KEYS, *name_cols], [*_MONTH_KEYS, "group_name"], _MONTH_KEYS],
            *_MONTH_KEYS,
            *name_cols
        )
        .agg(
            grain.otherwise("category").alias("grain"),
            *(F.sum(name).alias(name) for name in metric_cols)
        )
        .select(*_MONTH_KEYS, "grain", *name_cols, *metric_cols)
    )


def itemised_spend(outcomes: DataFrame, lines: DataFrame) -> DataFrame:
    """Break down the charges from ``build_split_outcomes`` by their orders' product groups, per owner and month."""
    charges = outcomes.withColumn("month_start", month_start("txn_date"))
    paid_orders = charges.groupBy(*ORDER_KEY, "month_start", "adjustment").agg(
        F.count("*").alias("charge_count")
    )
    product_group = F.when(F.col("is_adjustment"), "(fees)").otherwise(
        F.coalesce("category", F.lit("(unknown)"))
    )
    itemised = (
        expand_order_entries(paid_orders, lines)
        .groupBy(
            *ORDER_KEY,
            "month_start",
            product_group.alias("product_group"),
            "charge_count"
        )
        .agg((F.sum("item_total") * F.col("charge_count")).alias("amount"))
        .where(F.col("amount").isNotNull())
        .drop("order_id")
    )
    reason = F.when(F.col("match_count") == 0, "(unmatched)").otherwise("(ambiguous)")
    unresolved = charges.where(F.col("match_count") != 1).withColumns(
        {"product_group": reason, "charge_count": F.lit(1)}
    )
    return (
        itemised.unionByName(unresolved.select(*itemised.columns))
        .groupBy(*_MONTH_KEYS, "product_group")
        .agg(
            F.sum("amount").alias("amount"), F.sum("charge_count").alias("charge_count")
        )
    )
