"""Select the best candidate per charge. Candidates are reduced to the best one per amount and day before any join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargetrace.functions.dates import lag_days
from chargetrace.functions.evaluation import evaluate_once
from chargetrace.functions.money import total
from chargetrace.functions.slots import RangeBins
from chargetrace.keys import (
    AMOUNT_KEY,
    CHARGE_KEY,
    DATED_CHARGE_KEY,
    LINE_KEY,
    OWNER_KEY,
)
from chargetrace.operators.calendars import (
    build_amount_calendar,
    day_window,
    join_calendar,
)
from chargetrace.operators.matching import band_join, count_by_day
from chargetrace.operators.skew import skew_join


def match_nearest_by_date(charges: DataFrame, candidates: DataFrame) -> DataFrame:
    """Match each charge to the equal-amount shipment nearest by order date. Break ties by earlier date, then lower id."""
    shipment = F.struct("shipment_id", "order_id", F.col("day").alias("order_date"))
    first_shipment = F.min(F.when(F.col("shipment_id").isNotNull(), shipment)).alias(
        "first"
    )
    descending_window = Window.partitionBy(*AMOUNT_KEY).orderBy(F.desc("day"))
    calendar = build_amount_calendar(charges, candidates, first_shipment).withColumns(
        {
            "earlier": F.last("first", ignorenulls=True).over(day_window()),
            "later": F.last("first", ignorenulls=True).over(descending_window),
            "candidate_count": F.sum("shipments").over(Window.partitionBy(*AMOUNT_KEY)),
        }
    )
    later_is_nearer = F.datediff("later.order_date", "day") < F.datediff(
        "day", "earlier.order_date"
    )
    nearest = F.when(
        F.col("earlier").isNull() | later_is_nearer, F.col("later")
    ).otherwise(F.col("earlier"))
    daily_matches = calendar.where(F.col("charges") > 0).select(
        *AMOUNT_KEY, "day", "candidate_count", nearest.alias("chosen")
    )
    return join_calendar(charges.select(*DATED_CHARGE_KEY), daily_matches).select(
        *DATED_CHARGE_KEY, "candidate_count", "chosen.*"
    )


def find_near_misses(
    charges: DataFrame, candidates: DataFrame, band_days: int, tolerance: int
) -> DataFrame:
    """Find the closest shipment within ``tolerance`` milliunits for charges with no exact match in the date band."""
    bins = RangeBins(tolerance, tolerance)
    price = F.col("price")
    daily_candidates = count_by_day(
        candidates, F.min(F.struct("shipment_id", "order_id")).alias("first")
    )
    daily_candidates = daily_candidates.withColumnRenamed("amount", "price").withColumn(
        "price_slot", bins.reached_by(price)
    )
    binned_charges = charges.select(
        *DATED_CHARGE_KEY, bins.of(F.col("amount")).alias("price_slot")
    )
    pairs = band_join(
        binned_charges,
        daily_candidates,
        band_days,
        band_days,
        keys=[*OWNER_KEY, "price_slot"],
    )
    pairs = pairs.withColumns(
        {"difference": F.col("amount") - price, "lag_days": lag_days()}
    )
    closest = F.min(
        F.struct(
            F.abs("difference"), F.abs("lag_days"), "first", "difference", "lag_days"
        )
    )
    return (
        pairs.where(F.abs("difference") <= tolerance)
        .groupBy(*CHARGE_KEY)
        .agg(closest.alias("best"), F.sum("day_count").alias("candidate_count"))
        .where(F.col("best.difference") != 0)
        .select(
            *CHARGE_KEY,
            "best.first.*",
            "best.difference",
            "best.lag_days",
            "candidate_count"
        )
    )


def refund_matches(refunds: DataFrame, lines: DataFrame, refund_days: int) -> DataFrame:
    """Match each refund to the latest line of the same price ordered up to ``refund_days`` before it."""
    refundable_lines = lines.withColumn(
        "order_date", evaluate_once("order_date")
    ).withColumn("amount", evaluate_once(-F.col("item_total")))
    daily_candidates = count_by_day(refundable_lines, F.min("line_id").alias("line_id"))
    matches = (
        band_join(
            refunds.select(*DATED_CHARGE_KEY), daily_candidates, 0, refund_days, "left"
        )
        .groupBy(*CHARGE_KEY)
        .agg(
            total("day_count").alias("candidate_count"),
            F.max_by("line_id", "order_date").alias("line_id"),
            F.min(lag_days()).alias("days_since_order"),
        )
    )
    enriched = skew_join(
        matches, lines.select(*LINE_KEY, "order_id", "title"), LINE_KEY, "left"
    )
    return enriched.select(
        *CHARGE_KEY,
        "candidate_count",
        "line_id",
        "order_id",
        "title",
        "days_since_order"
    )
