"""Learn charge timing from owner-confirmed matches.

The merchant charges at shipment, and each owner's bank adds its own delay. Both models therefore learn the gap from
shipment to charge, globally and per owner.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargetrace.functions.dates import lag_days
from chargetrace.functions.money import total
from chargetrace.keys import (
    AMOUNT_KEY,
    CHARGE_DAY_KEY,
    DATED_ORDER_KEY,
    ORDER_KEY,
    OWNER_KEY,
    TRANSACTION_KEY,
)
from chargetrace.learning.table_model import TableModel
from chargetrace.operators.matching import band_join, shipment_candidates
from chargetrace.operators.skew import skew_join
from chargetrace.session import materialize

# Maximum number of days between an order and its charge.
MAX_LAG_DAYS = 30
# Pseudo-count of the global prior. An owner's own gaps outweigh it beyond this many confirmations.
PRIOR_WEIGHT = 3.0
# Weight of the fixed prior that favours short gaps over long ones.
_FLOOR_WEIGHT = 0.01


def shipping_days() -> Column:
    """Return the days from order to shipment, or null if either date is invalid or the result is out of range."""
    days = F.datediff("shipment_date", "order_date")
    return F.when(days.between(0, MAX_LAG_DAYS), days)


def compute_order_lags(shipments: DataFrame, confirmed: DataFrame) -> DataFrame:
    """Return ``shipping_days`` and, if known, the ``lag`` to the first charge for dated single-shipment orders."""
    orders = shipments.where(F.col("order_id").isNotNull()).groupBy(*ORDER_KEY)
    orders = orders.agg(
        F.count("*").alias("n"),
        *(F.max(name).alias(name) for name in ("order_date", "shipment_date")),
    )
    first_charges = confirmed.groupBy(*ORDER_KEY).agg(
        F.min("txn_date").alias("txn_date")
    )
    lag = F.when(F.abs(lag_days()) <= MAX_LAG_DAYS, lag_days())
    single_shipment_orders = orders.where("n = 1 AND order_date IS NOT NULL").join(
        first_charges, ORDER_KEY, "left"
    )
    return single_shipment_orders.select(
        *DATED_ORDER_KEY, shipping_days().alias("shipping_days"), lag.alias("lag")
    )


@dataclass(frozen=True)
class LagModel(TableModel):
    """Predicts an order's lag as its shipping days plus a median gap, which minimises the absolute error."""

    overall: DataFrame
    owners: DataFrame

    @classmethod
    def fit(cls, lags: DataFrame) -> Self:
        """Fit on ``compute_order_lags`` output. Medians use little memory, as values are whole days in a small range."""
        labelled = materialize(
            lags.where(F.col("lag").isNotNull()).withColumn(
                "gap", F.expr("lag - shipping_days")
            )
        )
        overall = labelled.agg(
            *(
                F.coalesce(F.median(name), F.lit(0.0)).alias(f"usual_{name}")
                for name in ("lag", "gap")
            )
        )
        # A charge that precedes its shipment says nothing about the owner's bank delay.
        owners = (
            labelled.where(F.col("gap") >= 0)
            .groupBy(*OWNER_KEY)
            .agg(F.median("gap").alias("owner_gap"))
        )
        return cls(overall, owners)

    def predict(self, lags: DataFrame) -> DataFrame:
        """Add ``predicted_lag`` to the output of ``compute_order_lags``."""
        medians = self.overall.first()
        gap = F.coalesce("owner_gap", F.lit(medians.usual_gap))
        shipping = F.coalesce(
            "shipping_days", F.lit(medians.usual_lag - medians.usual_gap)
        )
        predictions = skew_join(lags, self.owners, OWNER_KEY, "left").withColumn(
            "predicted_lag", shipping + gap
        )
        return predictions.drop("owner_gap")

    def errors(self, predictions: DataFrame) -> DataFrame:
        """Return one row with the mean absolute error on known lags, for the model and a global-median baseline."""
        return predictions.agg(
            F.count("lag").alias("known"),
            F.avg(F.abs(F.col("lag") - F.col("predicted_lag"))).alias("error"),
            F.avg(F.abs(F.col("lag") - self.overall.first().usual_lag)).alias(
                "median_error"
            ),
        )


@dataclass(frozen=True)
class MatchRanker(TableModel):
    """Ranks candidate orders with the same amount by the likelihood of their shipment-to-charge gap."""

    overall: DataFrame
    owners: DataFrame

    @classmethod
    def fit(cls, confirmed: DataFrame, shipments: DataFrame) -> Self:
        """Count the gaps in ``get_confirmed_orders`` output, using each order's closest shipment of that amount."""
        candidates = skew_join(
            confirmed, _shipping_days_by_order(shipments), [*AMOUNT_KEY, "order_id"]
        )
        gap = lag_days() - F.col("shipping_days")
        gaps = candidates.where(F.abs(lag_days()) <= MAX_LAG_DAYS).groupBy(
            *TRANSACTION_KEY
        )
        gaps = gaps.agg(
            F.min_by(gap, 2 * F.abs(gap) + (gap < 0).cast("int")).alias("gap")
        )
        counts = materialize(gaps.groupBy(*OWNER_KEY, "gap").count())
        owners = counts.groupBy(*OWNER_KEY).agg(
            F.map_from_entries(F.collect_list(F.struct("gap", "count"))).alias(
                "gap_counts"
            ),
            F.sum("count").alias("confirmed"),
        )
        return cls(counts.groupBy("gap").agg(F.sum("count").alias("count")), owners)

    def choose(self, charges: DataFrame, shipments: DataFrame) -> DataFrame:
        """Return the most likely ``order_id`` and its normalised likelihood for each charge with multiple candidates."""
        candidates = band_join(
            charges.select(*CHARGE_DAY_KEY).distinct(),
            _aggregate_equivalent_orders(shipments),
            MAX_LAG_DAYS,
            MAX_LAG_DAYS,
        )
        scored = skew_join(candidates, self.owners, OWNER_KEY, "left").withColumn(
            "likelihood", self._likelihood()
        )
        # Count an order with multiple shipments in the band only once, at the first of them.
        is_first_in_band = F.col("prior_date").isNull() | (
            F.datediff("txn_date", "prior_date") > MAX_LAG_DAYS
        )
        best_matches = scored.groupBy(*CHARGE_DAY_KEY).agg(
            total("orders", is_first_in_band).alias("candidate_count"),
            F.min(F.struct(-F.col("likelihood"), "order_id"))["order_id"].alias(
                "order_id"
            ),
            (F.max("likelihood") / F.sum(F.col("likelihood") * F.col("orders"))).alias(
                "confidence"
            ),
        )
        ambiguous_charges = skew_join(
            charges, best_matches.where(F.col("candidate_count") > 1), CHARGE_DAY_KEY
        )
        return ambiguous_charges.select(
            *TRANSACTION_KEY, "candidate_count", "order_id", "confidence"
        )

    def _likelihood(self) -> Column:
        """Return the gap's relative frequency for the owner, smoothed towards the global distribution."""
        gaps = range(-2 * MAX_LAG_DAYS, MAX_LAG_DAYS + 1)
        counts = dict(
            self.overall.collect()
        )  # Safe to collect: at most one row per gap.
        priors = [
            counts.get(gap, 0) / (sum(counts.values()) + 1)
            + _FLOOR_WEIGHT / (1 + abs(gap))
            for gap in gaps
        ]
        gap = lag_days() - F.col("shipping_days")
        owner_count = F.zeroifnull(F.try_element_at("gap_counts", gap))
        prior = F.get(F.lit(priors), gap - gaps.start)
        return (owner_count + PRIOR_WEIGHT * prior) / (
            F.zeroifnull("confirmed") + PRIOR_WEIGHT
        )


def evaluate_match_accuracy(matches: DataFrame, confirmed: DataFrame) -> DataFrame:
    """Return one row with the number of matches that have a confirmed order and the fraction that agree with it."""
    joined = matches.join(
        confirmed.select(*TRANSACTION_KEY, F.col("order_id").alias("confirmed")),
        TRANSACTION_KEY,
    )
    is_correct = (F.col("order_id") == F.col("confirmed")).cast("double")
    return joined.agg(
        F.count("*").alias("confirmed"), F.avg(is_correct).alias("agreement")
    )


def _shipping_days_by_order(shipments: DataFrame) -> DataFrame:
    """Return distinct shipping days per order and amount. An unknown shipment date defaults to the order date."""
    candidates = shipment_candidates(shipments, "shipment_date").dropna(
        subset=["amount", "order_id", "order_date"]
    )
    days = F.zeroifnull(shipping_days()).alias("shipping_days")
    return candidates.select(*AMOUNT_KEY, "order_id", "order_date", days).distinct()


def _aggregate_equivalent_orders(shipments: DataFrame) -> DataFrame:
    """Aggregate orders with the same amount and dates, so join fan-out grows with dates rather than orders."""
    order_window = Window.partitionBy(*AMOUNT_KEY, "order_id").orderBy(
        "order_date", "shipping_days"
    )
    return (
        _shipping_days_by_order(shipments)
        .withColumn("prior_date", F.lag("order_date").over(order_window))
        .groupBy(*AMOUNT_KEY, "order_date", "shipping_days", "prior_date")
        .agg(F.count("*").alias("orders"), F.min("order_id").alias("order_id"))
    )
