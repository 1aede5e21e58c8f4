"""Matching strategies and diagnostics for charges that cannot be resolved by amount alone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargetrace.functions.dates import lag_days
from chargetrace.keys import CHARGE_KEY
from chargetrace.operators import (
    accuracy,
    assignment,
    diagnostics,
    filters,
    memos,
    nearest,
)
from chargetrace.operators.matching import shipment_candidates
from chargetrace.plans.sides import load_pending_charges_and_shipments
from chargetrace.rules import DEFAULT_RULES, Rules
from chargetrace.session import materialize
from chargetrace.sources.tables import Source, Tables


def match_nearest_date(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Match each pending charge to the same-amount shipment with the nearest order date, and add the order's memo."""
    tables = Tables(spark, source)
    matches = materialize(
        nearest.match_nearest_by_date(
            *load_pending_charges_and_shipments(tables, rules)
        )
    )
    annotated = memos.with_order_memos(matches, tables.lines).withColumnRenamed(
        "order_memo", "memo"
    )
    return annotated.select(
        *CHARGE_KEY,
        "candidate_count",
        "shipment_id",
        "order_id",
        lag_days().alias("lag_days"),
        "memo"
    )


def near_miss_matches(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Match pending charges to shipments in the date band that differ by a few cents, e.g. due to tax rounding."""
    charges, candidates = load_pending_charges_and_shipments(
        Tables(spark, source), rules
    )
    return nearest.find_near_misses(
        charges, candidates, rules.band_days, rules.near_miss_milliunits
    )


def refund_matches(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Match each card refund to the most recently purchased item with the same price."""
    tables = Tables(spark, source)
    refunds = filters.shop_activity(tables.ledger, rules.account_pattern).where(
        F.col("amount") > 0
    )
    return nearest.refund_matches(refunds, tables.lines, rules.refund_days)


def assign_one_to_one(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Match pending charges to shipments one-to-one, closest dates first, so that no shipment is assigned twice."""
    return assignment.assign_one_to_one(
        *load_pending_charges_and_shipments(Tables(spark, source), rules),
        rules.band_days
    )


def maximum_matching(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the size of the maximum charge-to-shipment matching within the date band, per owner and amount."""
    return assignment.maximum_matching(
        *load_pending_charges_and_shipments(Tables(spark, source), rules),
        rules.band_days
    )


def maximum_pairs(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the pairs in a maximum bipartite matching of pending charges to shipments within the date band."""
    return assignment.find_max_matching_pairs(
        *load_pending_charges_and_shipments(Tables(spark, source), rules),
        rules.band_days
    )


def match_components(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Group competing charges and shipments into connected components that can be reviewed independently."""
    return assignment.match_components(
        *load_pending_charges_and_shipments(Tables(spark, source), rules),
        rules.band_days
    )


def ambiguous_amounts(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the amounts for which matching by amount alone is ambiguous, and measure the join fan-out."""
    return diagnostics.ambiguous_amounts(
        *load_pending_charges_and_shipments(Tables(spark, source), rules)
    )


def date_band_sweep(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Measure the trade-off between unmatched and ambiguous charges across date band widths."""
    return diagnostics.sweep_band_widths(
        *load_pending_charges_and_shipments(Tables(spark, source), rules)
    )


def match_accuracy(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Evaluate each matching method's coverage and precision against owner-confirmed matches."""
    tables = Tables(spark, source)
    charges = filters.shop_transactions(tables.ledger, rules.account_pattern)
    confirmed = accuracy.get_confirmed_orders(tables.read("confirmed_matches"), charges)
    return accuracy.compute_method_accuracy(
        confirmed, tables.lines, tables.shipments, rules.band_days
    )


def pending_aging(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build an aging report of each owner's pending charges, showing how much date-band matching would resolve."""
    charges, candidates = load_pending_charges_and_shipments(
        Tables(spark, source), rules
    )
    return diagnostics.pending_aging(charges, candidates, rules.as_of, rules.band_days)


def uncharged_shipments(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List shipments that have no matching card charge, with the likely cause."""
    tables = Tables(spark, source)
    return diagnostics.uncharged_shipments(
        tables.shipments, tables.ledger, rules.account_pattern, rules.band_days
    )


def duplicate_charges(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find bursts of same-amount card charges and check whether they outnumber the matching shipments."""
    tables = Tables(spark, source)
    outflows = filters.shop_outflows(tables.ledger, rules.account_pattern)
    return diagnostics.find_charge_bursts(
        outflows, shipment_candidates(tables.shipments), rules.band_days
    )


def recurring_charges(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Detect monthly subscriptions on the card, which have no order and should be excluded rather than flagged."""
    tables = Tables(spark, source)
    return diagnostics.recurring_charges(
        filters.shop_outflows(tables.ledger, rules.account_pattern), tables.shipments
    )
