"""Model each owner's purchase patterns and score charges for anomalies.

A charge's ``suspicion`` is the sum of four anomaly scores, each a negative log-likelihood ratio in nats: a large
amount, an unseen amount, a payee that the owner rarely approves, and a weekday on which the owner is rarely charged.
"""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargetrace.functions.dates import month_start
from chargetrace.functions.evaluation import evaluate_once
from chargetrace.functions.money import total
from chargetrace.functions.text import normalize_name, null_to_empty
from chargetrace.keys import AMOUNT_KEY, DATED_CHARGE_KEY, OWNER_KEY, TRANSACTION_KEY
from chargetrace.learning.table_model import TableModel
from chargetrace.operators.matching import order_candidates
from chargetrace.operators.skew import OrderedGroups, skew_join
from chargetrace.session import materialize

# Number of shipments above which an owner's own statistics outweigh the global prior.
PRIOR_WEIGHT = 5.0
# An amount approved in at least this many months is treated as a recurring charge, such as a subscription.
MIN_RECURRING_MONTHS = 3
# Anomaly score for an amount that is not recurring and matches no order or shipment.
NEW_AMOUNT_ANOMALY_SCORE = 2.0

_DAYS_PER_WEEK = 7
_MIN_VARIANCE = 0.01


@dataclass(frozen=True)
class BuyingHabits(TableModel):
    """Per-owner purchase profile: amount and weekday distributions, approved payees and known amounts."""

    overall: DataFrame
    owners: DataFrame
    payees: DataFrame
    amounts: DataFrame

    @classmethod
    def fit(cls, lines: DataFrame, shipments: DataFrame, outflows: DataFrame) -> Self:
        """Fit amounts on shop reports and the rest on approved charges, so suspect charges cannot bias the baseline."""
        shipped = shipments.select(
            *OWNER_KEY, evaluate_once("total_charged").alias("amount")
        ).where(F.col("amount") < 0)
        amount_stats = shipped.groupBy(*OWNER_KEY).agg(
            F.count("*").alias("shipments"),
            F.sum(_size()).alias("size"),
            F.sum(_size() ** 2).alias("squared_size"),
        )
        approved = outflows.where("approved")
        weekday_counts = F.array(
            *(F.count_if(F.weekday("txn_date") == day) for day in range(_DAYS_PER_WEEK))
        )
        approvals = approved.groupBy(*OWNER_KEY).agg(
            F.count("*").alias("approvals"), weekday_counts.alias("weekdays")
        )
        owners = materialize(amount_stats.join(approvals, OWNER_KEY, "full"))
        means = [
            F.zeroifnull(F.sum(name) / F.sum("shipments")).alias(name)
            for name in ("size", "squared_size")
        ]
        payees = approved.groupBy(*OWNER_KEY, _payee_key()).agg(
            F.count("*").alias("payee_approvals")
        )

        month_counts = (
            approved.select(*AMOUNT_KEY, month_start("txn_date"))
            .distinct()
            .groupBy(*AMOUNT_KEY)
            .count()
        )
        recurring = month_counts.where(F.col("count") >= MIN_RECURRING_MONTHS).select(
            *AMOUNT_KEY
        )
        amounts = (
            shipped.union(order_candidates(lines, shipments).select(*AMOUNT_KEY))
            .union(recurring)
            .distinct()
        )
        return cls(owners.agg(*means), owners, payees, amounts)

    def rank(self, charges: DataFrame) -> DataFrame:
        """Return each outflow's ``suspicion`` score, its ``main_reason`` and a per-owner ``review_rank``."""
        df = skew_join(
            charges.select(*DATED_CHARGE_KEY, "payee_name", _payee_key()),
            self.owners,
            OWNER_KEY,
            "left",
        )
        df = skew_join(df, self.payees, [*OWNER_KEY, "payee_key"], "left")
        df = skew_join(
            df, self.amounts.withColumn("known_amount", F.lit(True)), AMOUNT_KEY, "left"
        )

        overall = self.overall.first()
        mean = _smoothed_mean("size", overall["size"])
        variance = F.greatest(
            _smoothed_mean("squared_size", overall["squared_size"]) - mean**2,
            F.lit(_MIN_VARIANCE),
        )
        scores = _anomaly_scores(mean, variance)
        score_structs = [
            F.struct(F.col(reason).alias("nats"), F.lit(reason).alias("reason"))
            for reason in scores
        ]
        scored = df.withColumns(scores).select(
            *DATED_CHARGE_KEY,
            "payee_name",
            (-F.rint(F.exp(mean))).cast("bigint").alias("usual_amount"),
            F.round(sum(map(F.col, scores)), 6).alias("suspicion"),
            F.greatest(*score_structs)["reason"].alias("main_reason"),
        )
        scored = materialize(scored.withColumn("calm", -F.col("suspicion")))
        return (
            OrderedGroups.of(scored, OWNER_KEY, ["calm", "txn_id"])
            .number("review_rank")
            .rows.drop("calm")
        )


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the ``disputed`` flag from each transaction's latest review. Ties resolve to disputed."""
    return reviews.groupBy(*TRANSACTION_KEY).agg(
        F.max(F.struct("reviewed_at", "disputed"))["disputed"].alias("disputed")
    )


def evaluate_dispute_ranking(ranked: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one row with the ``disputed`` and ``accepted`` counts of ranked charges, by latest review, and ``auc``.

    AUC is the probability that a disputed charge scores higher than an accepted one, after rounding to two decimals.
    """
    verdicts = get_latest_verdicts(reviews).withColumnRenamed("disputed", "bad")
    buckets = ranked.join(verdicts, TRANSACTION_KEY).groupBy(
        F.round("suspicion", 2).alias("level")
    )
    buckets = buckets.agg(
        F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")
    )
    accepted_below = F.sum("good").over(Window.orderBy("level")) - F.col("good") / 2
    auc = F.try_divide(
        F.sum(F.col("bad") * F.col("beaten")),
        F.sum("bad").cast("double") * F.sum("good"),
    )
    metrics = [
        total("bad").alias("disputed"),
        total("good").alias("accepted"),
        auc.alias("auc"),
    ]
    return buckets.withColumn("beaten", accepted_below).agg(*metrics)


def _anomaly_scores(
    log_amount_mean: Column, log_amount_variance: Column
) -> dict[str, Column]:
    approvals = F.zeroifnull("approvals")
    weekday_count = F.zeroifnull(F.get("weekdays", F.weekday("txn_date")))
    weekday_share = (weekday_count + PRIOR_WEIGHT) / (
        approvals + _DAYS_PER_WEEK * PRIOR_WEIGHT
    )
    return {
        "large_amount": F.greatest(_size() - log_amount_mean, F.lit(0.0)) ** 2
        / (2 * log_amount_variance),
        "new_amount": F.when(F.col("known_amount"), 0.0).otherwise(
            NEW_AMOUNT_ANOMALY_SCORE
        ),
        "rare_payee": F.log((approvals + 1) / (F.zeroifnull("payee_approvals") + 1)),
        "rare_weekday": F.greatest(
            -F.log(weekday_share) - math.log(_DAYS_PER_WEEK), F.lit(0.0)
        ),
    }


def _smoothed_mean(sum_column: str, global_mean: float) -> Column:
    return (F.zeroifnull(sum_column) + PRIOR_WEIGHT * global_mean) / (
        F.zeroifnull("shipments") + PRIOR_WEIGHT
    )


def _size() -> Column:
    """Return the log of the outflow amount, since purchase amounts vary multiplicatively."""
    return F.log(-F.col("amount"))


def _payee_key() -> Column:
    return normalize_name(null_to_empty("payee_name")).alias("payee_key")
