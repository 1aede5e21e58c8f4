"""Subset-sum queries that find combinations of items or shipments matching an amount."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargetrace.keys import CHARGE_KEY
from chargetrace.operators import combinations, filters, joint, pools, price_sums
from chargetrace.plans.sides import load_recent_charges_and_items
from chargetrace.rules import DEFAULT_RULES, Rules
from chargetrace.sources.tables import Source, Tables


def recent_items(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List each owner's latest line items (the combination search pool), flagging those in the lookback window."""
    in_lookback = (
        F.col("order_date") > rules.as_of - timedelta(days=rules.fresh_days)
    ).eqNullSafe(True)
    return pools.recent_items(Tables(spark, source).lines, rules.pool_size).select(
        "owner_id",
        "pool_no",
        "line_id",
        "order_id",
        "order_date",
        "title",
        "item_total",
        in_lookback.alias("in_lookback"),
    )


def guess_charge_items(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find all small combinations of recently purchased items that sum to each recent card charge.

    Returns one row per charge, combination and item, plus one with ``line_count`` 0 for each unmatched charge.
    """
    charges, items = load_recent_charges_and_items(Tables(spark, source), rules)
    members = combinations.with_members(
        combinations.suggest_sets(charges, items, rules.max_set_size), items
    )
    return members.select(
        *CHARGE_KEY, "line_ids", "line_count", *combinations.MEMBER_FIELDS
    )


def guess_from_newest_report(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run the combination search on each owner's latest date-named report file and latest successful ledger response."""
    tables = Tables(spark, source)
    charges, items = combinations.load_search_inputs(
        tables.files, tables.responses, rules
    )
    item_sets = combinations.suggest_sets(charges, items, rules.max_set_size)
    return item_sets.select(
        *CHARGE_KEY, "file_id", F.col("line_ids").alias("record_nos"), "line_count"
    )


def find_combinations(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List each owner's combinations of up to five recent items that sum to the target amount, one row per item."""
    items = pools.recent_items(Tables(spark, source).lines, rules.pool_size)
    return combinations.find_combinations(
        items, rules.target_amount, rules.deep_set_size
    )


def count_combinations(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the combinations of up to three items in each owner's full history that sum to the target amount."""
    return price_sums.count_sets_for_target(
        Tables(spark, source).lines, rules.target_amount
    )


def explain_charges_five(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each recent charge's combinations of up to five recent items by size, and return the first of each size."""
    return combinations.count_by_size(
        *load_recent_charges_and_items(Tables(spark, source), rules),
        rules.deep_set_size
    )


def explain_charges_lookback(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Match every charge in the card's backlog against the items purchased in that charge's lookback window."""
    tables = Tables(spark, source)
    backlog = filters.non_transfer_charges(tables.ledger, rules.card_account)
    return combinations.explain_from_lookback(backlog, tables.lines, rules)


def unexplained_charges(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List recent charges that match no combination of recent items, each with the nearest achievable sum."""
    return combinations.find_nearest_sums(
        *load_recent_charges_and_items(Tables(spark, source), rules), rules.max_set_size
    )


def combination_line_support(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank each recent charge's candidate items by how many combinations contain them, and count competing charges."""
    charges, items = load_recent_charges_and_items(Tables(spark, source), rules)
    return combinations.rank_lines_by_support(
        combinations.explain_charges(charges, items, rules.max_set_size)
    )


def disjoint_combinations(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Assign one item combination to each recent charge, oldest charge first, using each item at most once."""
    return combinations.assign_disjoint(
        *load_recent_charges_and_items(Tables(spark, source), rules), rules
    )


def fewest_items_for_charge(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the combinations of recent items, of any size, that sum to each recent charge, and find the minimum size."""
    return combinations.count_all_sizes(
        *load_recent_charges_and_items(Tables(spark, source), rules), rules.pool_size
    )


def best_joint_explanation(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the most plausible joint assignment of disjoint item sets to all of an owner's open charges.

    Returns one row per charge and item. Fees, gift payments and tax rounding may account for a difference in amount.
    """
    tables = Tables(spark, source)
    outflows = filters.shop_transactions(tables.ledger, rules.account_pattern).where(
        "amount < 0"
    )
    return joint.best_joint_explanation(
        outflows, tables.lines, tables.shipments, tables.gift_payments, rules
    )


def shipment_contents(spark: SparkSession, source: Source) -> DataFrame:
    """Infer which of an order's items belong to each of its separately charged shipments."""
    tables = Tables(spark, source)
    return price_sums.infer_shipment_contents(tables.lines, tables.shipments)


def combined_charges(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find single card charges that paid for two shipments of different orders together."""
    tables = Tables(spark, source)
    return price_sums.combined_charges(tables.shipments, tables.ledger, rules)
