"""Match charges to candidates (shipments or whole orders) with the same owner and amount.

Counts are always computed from pre-aggregated candidates. Only the ``match_*`` functions, which return the matched
pairs, join charges to individual candidates, and they generate only the pairs they return.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargetrace.functions.evaluation import evaluate_once
from chargetrace.functions.money import total
from chargetrace.functions.slots import RangeBins
from chargetrace.keys import (
    AMOUNT_KEY,
    CHARGE_DAY_KEY,
    DATED_CHARGE_KEY,
    DATED_ORDER_KEY,
    ORDER_DAY_KEY,
)
from chargetrace.operators.orders import summarize_split_orders
from chargetrace.operators.skew import skew_join
from chargetrace.session import materialize


def shipment_candidates(shipments: DataFrame, *fields: str) -> DataFrame:
    """Select each shipment's ids, order date, ``total_charged`` as ``amount``, and any additional ``fields``."""
    return (
        shipments.withColumn("order_date", evaluate_once("order_date"))
        .withColumn("amount", evaluate_once("total_charged"))
        .select("owner_id", "amount", "shipment_id", "order_id", "order_date", *fields)
    )


def order_candidates(lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return whole orders with the total of their items and fees as ``amount``."""
    return summarize_split_orders(lines, shipments).withColumnRenamed(
        "order_total", "amount"
    )


def count_matches(charges: DataFrame, candidates: DataFrame, *fields: str) -> DataFrame:
    """Return one row per charge with its ``match_count`` and, for a unique match, the candidate's ``fields``."""
    return join_match_counts(charges, count_by_amount(candidates, *fields))


def count_by_amount(candidates: DataFrame, *fields: str) -> DataFrame:
    """Count candidates per owner and amount as ``match_count``, populating ``fields`` when there is exactly one."""
    unique_match_cols = [
        F.when(F.count("*") == 1, F.first(name)).alias(name) for name in fields
    ]
    return candidates.groupBy(*AMOUNT_KEY).agg(
        F.count("*").alias("match_count"), *unique_match_cols
    )


def join_match_counts(charges: DataFrame, match_counts: DataFrame) -> DataFrame:
    """Left join charges to the output of ``count_by_amount``, defaulting ``match_count`` to 0."""
    return skew_join(charges, match_counts, AMOUNT_KEY, "left").withColumn(
        "match_count", F.zeroifnull("match_count")
    )


def filter_by_charge_amounts(candidates: DataFrame, charges: DataFrame) -> DataFrame:
    """Keep candidates whose owner and amount match at least one charge."""
    return skew_join(
        candidates, charges.select(*AMOUNT_KEY).distinct(), AMOUNT_KEY, "left_semi"
    )


def match_amount_inner(
    charges: DataFrame, candidates: DataFrame, details: DataFrame | None = None
) -> DataFrame:
    """Return one row per charge and candidate of equal amount, with the charge's ``match_count``.

    If given, ``details`` replaces the candidates in the output, e.g. candidates with memos or with one row per split.
    """
    charges_with_counts = skew_join(charges, count_by_amount(candidates), AMOUNT_KEY)
    return skew_join(
        charges_with_counts, candidates if details is None else details, AMOUNT_KEY
    )


def match_amount_left(
    charges: DataFrame, candidates: DataFrame, details: DataFrame | None = None
) -> DataFrame:
    """Return the rows of ``match_amount_inner`` plus one row with null candidate columns per unmatched charge."""
    unmatched = count_matches(charges, candidates).where(F.col("match_count") == 0)
    return _union_unmatched(match_amount_inner(charges, candidates, details), unmatched)


def match_split_orders(
    charges: DataFrame, lines: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Run ``match_amount_left`` against whole orders, using their item and fee total instead of the charged amount."""
    return match_amount_left(charges, materialize(order_candidates(lines, shipments)))


def count_by_day(candidates: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count candidates per owner, amount and ``order_date`` as ``day_count``, along with any ``extra_aggs``."""
    return candidates.groupBy(*ORDER_DAY_KEY).agg(
        F.count("*").alias("day_count"), *extra_aggs
    )


def count_payable_by_day(shipments: DataFrame) -> DataFrame:
    """Run ``count_by_day`` on everything one charge can pay for: single shipments and multi-shipment order totals."""
    valid_shipments = shipment_candidates(shipments).where(
        "amount IS NOT NULL AND order_date IS NOT NULL"
    )
    by_order = valid_shipments.where("order_id IS NOT NULL").groupBy(*DATED_ORDER_KEY)
    split_orders = by_order.agg(
        F.sum("amount").alias("amount"), F.count("*").alias("parcels")
    ).where("parcels > 1")
    return count_by_day(
        valid_shipments.select(*ORDER_DAY_KEY).union(
            split_orders.select(*ORDER_DAY_KEY)
        )
    )


def band_join(
    left: DataFrame,
    right: DataFrame,
    days_before: int,
    days_after: int,
    how: str = "inner",
    keys: Sequence[str] = AMOUNT_KEY,
    days: tuple[str, str] = ("txn_date", "order_date"),
) -> DataFrame:
    """Join on ``keys`` where the left date minus the right date is in ``[-days_before, days_after]``.

    Dates are binned and the bin is added to the join key, so a left row is compared only with right rows within a few
    band widths. If ``right`` has one row per key and day, the fan-out is a small constant regardless of key skew.
    """
    left_day, right_day = (F.unix_date(name) for name in days)
    bins = RangeBins(days_before, days_after)
    left = left.withColumn("_slot", bins.of(left_day))
    right = right.withColumn("_slot", bins.reached_by(right_day))
    return skew_join(
        left,
        right,
        [*keys, "_slot"],
        how,
        (left_day - right_day).between(-days_before, days_after),
    ).drop("_slot")


def count_band_matches(
    charges: DataFrame,
    candidates: DataFrame,
    days_before: int,
    days_after: int,
    *fields: str
) -> DataFrame:
    """Count matches like ``count_matches``, but within a date band. ``order_dates`` lists the matching dates."""
    daily_counts = count_by_day(
        candidates, *(F.first(name).alias(name) for name in fields)
    )
    passthrough_cols = [
        F.first(name).alias(name)
        for name in charges.columns
        if name not in DATED_CHARGE_KEY
    ]
    unique_match_cols = [
        F.when(F.sum("day_count") == 1, F.first(name)).alias(name) for name in fields
    ]
    match_aggs = [
        total("day_count").alias("match_count"),
        F.collect_list("order_date").alias("order_dates"),
    ]
    return (
        band_join(charges, daily_counts, days_before, days_after, "left")
        .groupBy(*DATED_CHARGE_KEY)
        .agg(*passthrough_cols, *match_aggs, *unique_match_cols)
    )


def find_unmatched_in_band(
    charges: DataFrame, candidates: DataFrame, days_before: int, days_after: int
) -> DataFrame:
    """Return charges with no candidate of equal amount in the date band."""
    return band_join(
        charges, count_by_day(candidates), days_before, days_after, "left_anti"
    )


def filter_by_charge_band(
    candidates: DataFrame,
    charges: DataFrame,
    days_before: int,
    days_after: int,
    how: str = "left_semi",
) -> DataFrame:
    """Keep candidates with a charge of equal amount in the date band. Pass ``left_anti`` to keep those without one."""
    charge_days = charges.select(*CHARGE_DAY_KEY).distinct()
    return band_join(
        candidates,
        charge_days,
        days_after,
        days_before,
        how,
        days=("order_date", "txn_date"),
    )


def match_amount_date_band(
    charges: DataFrame,
    candidates: DataFrame,
    days_before: int = 5,
    days_after: int = 5,
    details: DataFrame | None = None,
) -> DataFrame:
    """Match like ``match_amount_left``, requiring a charge date within ``[-days_before, days_after]`` of the order."""
    by_day = count_band_matches(
        charges, candidates, days_before, days_after
    ).withColumn("order_date", F.explode("order_dates"))
    matches = skew_join(
        by_day.drop("order_dates"),
        candidates if details is None else details,
        ORDER_DAY_KEY,
    )
    unmatched = find_unmatched_in_band(
        charges, candidates, days_before, days_after
    ).withColumn("match_count", F.lit(0))
    return _union_unmatched(matches, unmatched)


def _union_unmatched(matches: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Emulate an outer join with a union, since in an outer join Spark could split hot keys only on the charge side."""
    return matches.unionByName(unmatched, allowMissingColumns=True)
