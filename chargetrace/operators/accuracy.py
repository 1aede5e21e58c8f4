"""Evaluate the matching methods against owner-confirmed matches."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargetrace.keys import DATED_CHARGE_KEY, ORDER_KEY, TRANSACTION_KEY
from chargetrace.operators import matching
from chargetrace.operators.nearest import match_nearest_by_date
from chargetrace.operators.skew import latest_per_group, skew_join
from chargetrace.session import materialize


def get_confirmed_orders(confirmations: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return owner-confirmed transactions, each with the ``order_id`` from its latest confirmation."""
    latest = latest_per_group(
        confirmations, TRANSACTION_KEY, "confirmed_at", "order_id"
    )
    return ledger.select(*DATED_CHARGE_KEY).join(
        latest.select(*TRANSACTION_KEY, "order_id"), TRANSACTION_KEY
    )


def compute_explanation_agreement(
    explanations: DataFrame, confirmed: DataFrame, balances: DataFrame
) -> DataFrame:
    """Count explained charges and those assigned a line of their confirmed order, by that order's balance ``verdict``."""
    assigned = (
        explanations.select(*TRANSACTION_KEY, F.col("order_id").alias("given"))
        .distinct()
        .join(confirmed, TRANSACTION_KEY)
    )
    charges = assigned.groupBy(*ORDER_KEY, "txn_id").agg(
        F.bool_or(F.col("given") == F.col("order_id")).alias("agrees")
    )
    with_verdict = skew_join(
        charges, balances.select(*ORDER_KEY, "verdict"), ORDER_KEY, "left"
    ).fillna({"verdict": "unreported"})
    return with_verdict.groupBy("verdict").agg(
        F.count("*").alias("confirmed"), F.count_if("agrees").alias("agreeing")
    )


def compute_method_accuracy(
    confirmed: DataFrame, lines: DataFrame, shipments: DataFrame, band_days: int
) -> DataFrame:
    """For each method, count the ``confirmed`` charges it matches to a single order and how many matches are correct."""
    charges = materialize(confirmed.withColumnRenamed("order_id", "confirmed_order"))
    candidates = materialize(
        matching.filter_by_charge_amounts(
            matching.shipment_candidates(shipments), charges
        )
    )
    nearest_matches = match_nearest_by_date(charges, candidates).select(
        *TRANSACTION_KEY, "order_id"
    )
    matches_by_method = {
        "amount": matching.count_matches(charges, candidates, "order_id"),
        "date_band": matching.count_band_matches(
            charges, candidates, band_days, band_days, "order_id"
        ),
        "nearest_date": charges.join(nearest_matches, TRANSACTION_KEY),
        "whole_order": matching.count_matches(
            charges, matching.order_candidates(lines, shipments), "order_id"
        ),
    }
    is_correct = (F.col("order_id") == F.col("confirmed_order")).alias("is_right")
    results = [
        df.select(F.lit(method).alias("match_method"), is_correct)
        for method, df in matches_by_method.items()
    ]
    return (
        reduce(DataFrame.unionByName, results)
        .groupBy("match_method")
        .agg(
            F.count("*").alias("confirmed_count"),
            F.count("is_right").alias("answered_count"),
            F.count_if("is_right").alias("right_count"),
        )
    )
