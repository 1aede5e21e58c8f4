"""Itemise charges for orders that were partially paid by gift card.

Reports omit gift card payments, so the charge is less than the order total and the split job flags it. This module adds
each order's gift payments as a single credit line, then reruns the split job's steps on those orders.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargetrace.keys import AMOUNT_KEY, CHARGE_KEY, ORDER_KEY
from chargetrace.operators import matching, orders, reconcile
from chargetrace.operators.skew import skew_join
from chargetrace.rules import Rules
from chargetrace.session import materialize

# Title of the split for an order's gift payments. It sorts after the item lines and before the fees.
GIFT_TITLE = "Gift Card"
_LAST_LINE_ID = 2**63 - 1
_ORDER_FIELDS = ("order_id", "adjustment", "entry_count")


class GiftChargeResult(NamedTuple):
    """Per-charge ``outcomes`` and the ``lines`` of orders with gift payments, including their credit lines."""

    outcomes: DataFrame
    lines: DataFrame

    def split_rows(self) -> DataFrame:
        """Return one row per split for itemised charges, and one row with ``split_no`` 0 for each remaining charge."""
        outcomes = self.outcomes.drop("match_count")
        unitemised = outcomes.where("outcome != 'itemised'").selectExpr(
            *CHARGE_KEY, "outcome", "0 AS split_no"
        )
        itemised = orders.expand_to_splits(
            outcomes.where("outcome = 'itemised'"), self.lines
        )
        return itemised.unionByName(unitemised, allowMissingColumns=True)

    def split_patches(self) -> DataFrame:
        """Return a patch for each itemised charge. The patch also clears the flag set by the split job."""
        return reconcile.split_patches(
            self.outcomes.where("outcome = 'itemised'"), self.lines
        )


def itemise_gift_charges(
    lines: DataFrame,
    shipments: DataFrame,
    ledger: DataFrame,
    gift_payments: DataFrame,
    rules: Rules,
) -> GiftChargeResult:
    """Match charges left unmatched by the split job against order totals net of gift payments.

    The ``outcome`` is ``no_order``, ``ambiguous`` if multiple such orders or charges share the amount, or ``itemised``.
    """
    unmatched = (
        reconcile.build_split_outcomes(lines, shipments, ledger, rules)
        .where("match_count = 0")
        .select(*CHARGE_KEY)
    )
    credited_lines = materialize(with_gift_lines(lines, gift_payments))
    gift_shipments = skew_join(
        shipments, credited_lines.select(*ORDER_KEY).distinct(), ORDER_KEY, "left_semi"
    )
    order_counts = matching.count_by_amount(
        matching.order_candidates(credited_lines, gift_shipments), *_ORDER_FIELDS
    )
    matches = (
        unmatched.groupBy(*AMOUNT_KEY)
        .agg(F.count("*").alias("charge_count"))
        .join(order_counts, AMOUNT_KEY)
    )

    is_unique_match = F.expr("charge_count = 1 AND match_count = 1")
    outcome = F.when(is_unique_match, "itemised").otherwise("ambiguous")
    order_columns = [
        F.when(is_unique_match, F.col(name)).alias(name) for name in _ORDER_FIELDS
    ]
    outcomes = matching.join_match_counts(
        unmatched, matches.withColumn("outcome", outcome)
    ).fillna({"outcome": "no_order"})
    return GiftChargeResult(
        materialize(
            outcomes.select(*CHARGE_KEY, "outcome", "match_count", *order_columns)
        ),
        credited_lines,
    )


def with_gift_lines(lines: DataFrame, gift_payments: DataFrame) -> DataFrame:
    """Return the lines of orders whose parseable gift payments have a nonzero total, plus one credit line per order."""
    gift_credits = (
        gift_payments.groupBy(*ORDER_KEY)
        .agg((-F.sum("gift_amount")).alias("credit"))
        .where("credit != 0")
    )
    item_lines = orders.join_order_lines(lines, gift_credits)
    credit_columns = {
        "line_id": F.lit(_LAST_LINE_ID),
        "title": F.lit(GIFT_TITLE),
        "item_total": F.col("credit"),
    }
    credit_lines = (
        item_lines.select(*gift_credits.columns).distinct().withColumns(credit_columns)
    )
    return item_lines.unionByName(credit_lines, allowMissingColumns=True).drop("credit")
