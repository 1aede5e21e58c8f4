"""Itemise charges that paid for a single shipment of an order, which order-level matching can only flag.

A charge is itemised only if the match is unambiguous: exactly one charge and one shipment have that amount, exactly one
subset of lines sums to the shipment's item total, and no other shipment claims any of those lines. Charges and shipments
are counted per amount rather than joined pairwise, so the cost of a frequent amount is linear in its row count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargetrace.functions.text import null_to_empty
from chargetrace.keys import (
    AMOUNT_KEY,
    CHARGE_KEY,
    LINE_KEY,
    ORDER_KEY,
    OWNER_KEY,
    SHIPMENT_KEY,
)
from chargetrace.operators import matching, orders, price_sums
from chargetrace.operators.reconcile import build_split_outcomes
from chargetrace.operators.skew import skew_join
from chargetrace.operators.updates import UPDATE_SHAPES
from chargetrace.rules import Rules
from chargetrace.session import materialize

ITEMISED = "itemised"


def itemise_partial_charges(
    lines: DataFrame, shipments: DataFrame, ledger: DataFrame, rules: Rules
) -> DataFrame:
    """Return each charge that the split job could not match to an order, with its ``outcome``.

    The outcome is ``no_shipment``, ``ambiguous``, ``contents_unknown`` or ``itemised``. An itemised charge has its
    shipment's ids, a ``memo`` and ``subtransactions`` that sum to it: the lines in file order, then the shipment's fees.
    """
    unmatched_charges = (
        build_split_outcomes(lines, shipments, ledger, rules)
        .where("match_count = 0")
        .select(*CHARGE_KEY)
    )
    split_shipments = price_sums.get_split_shipments(shipments)
    charge_counts = unmatched_charges.groupBy(*AMOUNT_KEY).agg(
        F.count("*").alias("charge_count")
    )
    matches = materialize(
        charge_counts.join(
            matching.count_by_amount(
                split_shipments, "shipment_id", "order_id", "fees"
            ),
            AMOUNT_KEY,
        )
    )
    is_one_to_one = F.expr("charge_count = 1 AND match_count = 1")
    itemised = _with_splits(matches.where(is_one_to_one), split_shipments, lines)

    outcome = (
        F.when(~is_one_to_one, "ambiguous")
        .when(F.col("memo").isNull(), "contents_unknown")
        .otherwise(ITEMISED)
    )
    outcomes = matches.select(*AMOUNT_KEY, "charge_count", "match_count").join(
        itemised, AMOUNT_KEY, "left"
    )
    outcomes = outcomes.select(
        *AMOUNT_KEY,
        outcome.alias("outcome"),
        "shipment_id",
        "order_id",
        "memo",
        "subtransactions"
    )
    return skew_join(unmatched_charges, outcomes, AMOUNT_KEY, "left").fillna(
        {"outcome": "no_shipment"}
    )


def split_rows(outcomes: DataFrame) -> DataFrame:
    """Explode to one row per split, numbered from 1. A charge without splits gets one row with ``split_no`` 0."""
    splits = outcomes.select(
        "*", F.posexplode_outer("subtransactions").alias("place", "split")
    )
    split_exprs = [
        "zeroifnull(place + 1) AS split_no",
        "split.amount AS split_amount",
        "split.memo AS split_memo",
    ]
    return splits.selectExpr(*outcomes.drop("subtransactions").columns, *split_exprs)


def split_patches(outcomes: DataFrame) -> DataFrame:
    """Build a patch for each itemised charge. The patch also clears the flag set by the split job."""
    itemised = outcomes.where(F.col("outcome") == ITEMISED).withColumn(
        "flag_color", F.lit(None).cast("string")
    )
    return itemised.select(*OWNER_KEY, *UPDATE_SHAPES["patch"])


def _with_splits(
    matches: DataFrame, split_shipments: DataFrame, lines: DataFrame
) -> DataFrame:
    """Build splits for ``matches`` with unambiguous lines. Searches only the matched orders, but all their shipments."""
    candidate_shipments = materialize(
        skew_join(
            split_shipments,
            matches.select(*ORDER_KEY).distinct(),
            ORDER_KEY,
            "left_semi",
        )
    )
    contents = price_sums.with_contents(candidate_shipments, lines)
    claims = contents.select(
        *SHIPMENT_KEY,
        F.size("line_ids").alias("size"),
        F.explode("line_ids").alias("line_id")
    )
    shipment_aggs = [F.first(name).alias(name) for name in ("shipment_id", "size")]
    exclusive_lines = (
        claims.groupBy(*LINE_KEY)
        .agg(F.count("*").alias("claims"), *shipment_aggs)
        .where("claims = 1")
    )
    lines_by_shipment = exclusive_lines.groupBy(*SHIPMENT_KEY, "size").agg(
        F.collect_list("line_id").alias("line_ids")
    )
    resolved = materialize(
        matches.join(lines_by_shipment.where("size = size(line_ids)"), SHIPMENT_KEY)
    )

    exploded = resolved.withColumn("line_id", F.explode("line_ids"))
    item_lines = exploded.join(
        lines.select(*LINE_KEY, null_to_empty("title").alias("title"), "item_total"),
        LINE_KEY,
    )
    fee_lines = orders.build_adjustment_lines(
        resolved.withColumn("adjustment", F.nullifzero("fees"))
    )
    return orders.nest_entries(
        orders.append_adjustments(item_lines, fee_lines),
        *AMOUNT_KEY,
        "shipment_id",
        "order_id"
    )
