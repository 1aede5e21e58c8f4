"""Try every matching method on each pending charge, strictest first."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargetrace.functions.evaluation import evaluate_once
from chargetrace.functions.transactions import is_card_purchase
from chargetrace.keys import (
    AMOUNT_KEY,
    CHARGE_KEY,
    DATED_CHARGE_KEY,
    OWNER_KEY,
    TRANSACTION_KEY,
)
from chargetrace.operators import filters, matching
from chargetrace.operators.combinations import explain_from_lookback
from chargetrace.rules import Rules
from chargetrace.session import materialize


def reconcile_cascade(
    lines: DataFrame, shipments: DataFrame, ledger: DataFrame, rules: Rules
) -> DataFrame:
    """Return each pending charge with the first ``match_method`` that finds candidates, and the match's ids if unique."""
    order_matches = _match_orders(
        lines, shipments, filters.pending_charges(ledger, rules.account_pattern), rules
    )

    # The subset-sum search is expensive, so run it only on charges that the other methods left unmatched.
    unmatched = order_matches.where(F.col("on_card") & F.col("found").isNull())
    subsets = explain_from_lookback(
        unmatched,
        _filter_lines_in_lookback(lines, unmatched, rules.lookback_days),
        rules,
    )
    subset_matches = subsets.groupBy(*TRANSACTION_KEY).agg(
        F.count("*").alias("set_count"),
        F.when(F.count("*") == 1, F.first("line_ids")).alias("line_ids"),
    )
    method = F.coalesce(
        "found.method", F.when(F.col("set_count") > 0, "combination"), F.lit("none")
    )
    return order_matches.join(subset_matches, TRANSACTION_KEY, "left").select(
        *CHARGE_KEY,
        method.alias("match_method"),
        F.coalesce("found.match_count", "set_count", F.lit(0)).alias("candidate_count"),
        "found.order_id",
        "line_ids",
    )


def _match_orders(
    lines: DataFrame, shipments: DataFrame, pending: DataFrame, rules: Rules
) -> DataFrame:
    """Match charges by date band, then by amount, then by whole order, storing the first result in ``found``.

    Only shipments and orders with a charged amount are counted, and charges matched by date band skip the later methods.
    """
    charges = materialize(
        pending.select(
            *DATED_CHARGE_KEY, is_card_purchase(rules.card_account).alias("on_card")
        )
    )
    candidates = matching.shipment_candidates(shipments).drop("shipment_id")
    candidates = materialize(matching.filter_by_charge_amounts(candidates, charges))
    band_days = rules.band_days
    band_results = _with_method_result(
        matching.count_band_matches(
            charges, candidates, band_days, band_days, "order_id"
        ),
        "date_band",
    )
    band_results = materialize(
        band_results.select(*charges.columns, F.col("by_date_band").alias("found"))
    )

    remaining = band_results.where(F.col("found").isNull()).drop("found")
    orders = matching.order_candidates(lines, shipments).select(*AMOUNT_KEY, "order_id")
    orders = materialize(matching.filter_by_charge_amounts(orders, remaining))
    remaining = _with_method_result(
        matching.count_matches(remaining, candidates, "order_id"), "amount"
    )
    remaining = _with_method_result(
        matching.count_matches(remaining, orders, "order_id"), "whole_order"
    )
    remaining = materialize(
        remaining.select(
            *charges.columns, F.coalesce("by_amount", "by_whole_order").alias("found")
        )
    )
    return band_results.where(F.col("found").isNotNull()).unionByName(remaining)


def _filter_lines_in_lookback(
    lines: DataFrame, charges: DataFrame, lookback_days: int
) -> DataFrame:
    """Keep lines ordered within any charge's lookback window. ``order_id`` is nulled, as subsets are listed by line."""
    dated_lines = lines.select(
        *OWNER_KEY,
        "line_id",
        "item_total",
        evaluate_once("order_date").alias("order_date"),
    )
    charge_dates = charges.select(*OWNER_KEY, "txn_date").distinct()
    lookback_lines = matching.band_join(
        dated_lines,
        charge_dates,
        lookback_days - 1,
        0,
        "left_semi",
        OWNER_KEY,
        ("order_date", "txn_date"),
    )
    return lookback_lines.withColumn("order_id", F.lit(None).cast("string"))


def _with_method_result(match_counts: DataFrame, method: str) -> DataFrame:
    """Move a method's result into a ``by_<method>`` struct, which is null if there are no matches."""
    result = F.when(
        F.col("match_count") > 0,
        F.struct(F.lit(method).alias("method"), "match_count", "order_id"),
    )
    return match_counts.withColumn(f"by_{method}", result).drop(
        "match_count", "order_id"
    )
