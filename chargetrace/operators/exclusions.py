"""Infer which payees on the shop's accounts never have orders, so that no manual exclusion list is needed.

Subscriptions are charged to the same card as shop orders under varying payee names, but can be detected because their
amounts are missing from the order report. Each owner's history counts as one vote on a payee. New subscribers thus
benefit from other owners' data, and faulty reports do not cause the shop itself to be excluded for an owner.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargetrace.functions.text import normalize_name
from chargetrace.keys import CHARGE_DAY_KEY, OWNER_KEY
from chargetrace.operators.matching import band_join, count_payable_by_day
from chargetrace.operators.skew import skew_join
from chargetrace.rules import Rules
from chargetrace.session import materialize

# Minimum number of a payee's charges that an owner's reports must cover for the owner to vote.
MIN_CHARGES = 3
# Minimum number of other owners that must vote for their votes to count.
MIN_VOTERS = 3
# Amounts can match by chance, so a payee has orders only if at least one in this many covered charges matches.
RATIO_DENOMINATOR = 4

PAYEE_KEYS = [*OWNER_KEY, "payee_key"]
_COUNT_COLUMNS = ["charges", "approved", "covered", "matched"]


def compute_payee_exclusions(
    outflows: DataFrame, shipments: DataFrame, rules: Rules
) -> DataFrame:
    """Compute match statistics, a ``verdict`` and an ``excluded`` flag for each owner and ``payee_key``.

    A charge is ``covered`` if the owner has any priced order in its date window, and ``matched`` if a shipment or order
    total there equals its amount. ``voters`` and ``orderless_voters`` count other owners. Verdicts, in priority order:

    - ``has_orders``: enough of the owner's own charges match.
    - ``orderless_elsewhere`` (excluded) or ``orders_elsewhere``: other owners' majority vote. A tie keeps the payee.
    - ``orderless`` (excluded): the owner's own vote. Requires an approved charge, so that an unrecognized payee is not
      excluded just because it charges repeatedly.
    - ``unknown``: insufficient data.

    Payees whose name is null or contains no letters produce no row, so they are never excluded.
    """
    payee_stats = materialize(_evidence(outflows, shipments, rules))
    has_orders = (F.col("matched") > 0) & (
        RATIO_DENOMINATOR * F.col("matched") >= F.col("covered")
    )
    is_voter = F.col("covered") >= MIN_CHARGES
    vote_conditions = {"voters": is_voter, "orderless_voters": is_voter & ~has_orders}
    vote_counts = payee_stats.groupBy("payee_key").agg(
        *(F.count_if(vote).alias(name) for name, vote in vote_conditions.items())
    )
    other_owner_votes = {
        name: F.col(name) - vote.cast("int") for name, vote in vote_conditions.items()
    }

    has_quorum = F.col("voters") >= MIN_VOTERS
    verdict = (
        F.when(has_orders, "has_orders")
        .when(
            has_quorum & (2 * F.col("orderless_voters") > F.col("voters")),
            "orderless_elsewhere",
        )
        .when(has_quorum, "orders_elsewhere")
        .when(is_voter & (F.col("approved") > 0), "orderless")
        .otherwise("unknown")
    )
    classified = (
        skew_join(payee_stats, vote_counts, ["payee_key"])
        .withColumns(other_owner_votes)
        .withColumn("verdict", verdict)
    )
    return classified.withColumn(
        "excluded", F.col("verdict").isin("orderless", "orderless_elsewhere")
    )


def drop_excluded_payees(charges: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop charges whose normalized payee name is excluded for their owner."""
    keyed_charges = charges.withColumn("payee_key", payee_key())
    return skew_join(
        keyed_charges,
        exclusions.where("excluded").select(*PAYEE_KEYS),
        PAYEE_KEYS,
        "left_anti",
    ).drop("payee_key")


def payee_key() -> Column:
    """Return the normalized payee name, used as a join key across spelling variants."""
    return normalize_name("payee_name").alias("payee_key")


def _evidence(outflows: DataFrame, shipments: DataFrame, rules: Rules) -> DataFrame:
    """Compute charge counts per owner and payee, pre-aggregating charges and orders by amount and day before joining."""
    daily_charges = outflows.groupBy(*CHARGE_DAY_KEY, payee_key()).agg(
        F.count("*").alias("n"), F.count_if("approved").alias("yes")
    )
    daily_charges = materialize(daily_charges.where("payee_key != ''"))
    payable = materialize(count_payable_by_day(shipments))
    band_bounds = (rules.early_days, rules.late_days)
    covered = band_join(
        daily_charges,
        payable.select(*OWNER_KEY, "order_date").distinct(),
        *band_bounds,
        "left_semi",
        keys=OWNER_KEY
    )
    matched = band_join(daily_charges, payable, *band_bounds, "left_semi")
    counts = daily_charges.selectExpr(*PAYEE_KEYS, "n", "yes", "0", "0").toDF(
        *PAYEE_KEYS, *_COUNT_COLUMNS
    )
    counts = counts.union(covered.selectExpr(*PAYEE_KEYS, "0", "0", "n", "0"))
    counts = counts.union(matched.selectExpr(*PAYEE_KEYS, "0", "0", "0", "n"))
    return counts.groupBy(*PAYEE_KEYS).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
