"""Predict from past reviews which card charges owners will dispute, and rank those first for review.

The model is a logistic regression on a few signals, with global weights and a per-owner offset for each weight. The
signals have low cardinality, so all reviews aggregate to a table of bounded size, from which the global weights are
fitted exactly. The offsets take one aggregation per owner. No sampling is used.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargetrace.keys import (
    AMOUNT_KEY,
    CHARGE_DAY_KEY,
    DATED_CHARGE_KEY,
    OWNER_KEY,
    TRANSACTION_KEY,
)
from chargetrace.learning.table_model import TableModel
from chargetrace.operators.exclusions import (
    PAYEE_KEYS,
    compute_payee_exclusions,
    payee_key,
)
from chargetrace.operators.matching import band_join, count_payable_by_day
from chargetrace.operators.skew import OrderedGroups, skew_join
from chargetrace.rules import Rules
from chargetrace.session import materialize

SIGNALS = ["no_order", "charged_twice", "subscription", "strange_payee", "large_amount"]
# Prior variances of the global weights and the per-owner offsets, in squared log-odds.
WEIGHT_VARIANCE = 10.0
OWNER_OFFSET_VARIANCE = 0.5

_TERMS = ["base", *SIGNALS]
# Amounts are bucketed in log2 steps of 0.5 above the owner's typical amount, capped at 16 times that amount.
_SIZE_STEPS = 8
_CONVERGENCE_TOLERANCE = 1e-10


def compute_charge_signals(
    outflows: DataFrame, shipments: DataFrame, rules: Rules
) -> DataFrame:
    """Compute the signals for every outflow, each in the range [0, 1]. The signals do not depend on reviews.

    - ``no_order``: no shipment or order in the date window matches the amount, and it is not a subscription.
    - ``charged_twice``: the date band contains multiple charges of this amount, and they outnumber the matching orders.
    - ``subscription``, ``strange_payee``: ``compute_payee_exclusions`` marks the payee as excluded, or as unknown.
    - ``large_amount``: how far the amount exceeds the geometric mean of the owner's outflows.
    """
    charges = materialize(outflows.select(*DATED_CHARGE_KEY, "payee_name", "approved"))
    log_amount = F.log2(-F.col("amount"))
    # Decimal sums are order-independent, so a charge's bucket does not depend on partitioning.
    owner_means = charges.groupBy(*OWNER_KEY).agg(
        F.avg(log_amount.cast("decimal(12,9)")).alias("usual_size")
    )
    payees = compute_payee_exclusions(charges, shipments, rules).select(
        *PAYEE_KEYS, "verdict", "excluded"
    )
    df = skew_join(
        charges.withColumn("payee_key", payee_key()), payees, PAYEE_KEYS, "left"
    )
    df = skew_join(
        skew_join(
            df, _count_nearby_amount_matches(charges, shipments, rules), CHARGE_DAY_KEY
        ),
        owner_means,
        OWNER_KEY,
    )

    is_subscription = F.col("excluded").eqNullSafe(True)
    signals = [
        (F.col("orders") == 0) & ~is_subscription,
        F.col("charges") > F.greatest("orders", F.lit(1)),
        is_subscription,
        F.col("verdict").eqNullSafe("unknown"),
        F.least(
            F.greatest(F.round(2 * (log_amount - F.col("usual_size"))), F.lit(0))
            / _SIZE_STEPS,
            F.lit(1),
        ),
    ]
    return df.select(
        *DATED_CHARGE_KEY,
        *(value.cast("double").alias(name) for name, value in zip(SIGNALS, signals)),
    )


@dataclass(frozen=True)
class DisputeModel(TableModel):
    """Logistic regression with one row of global ``weights``, and offsets (``shifts``) for each owner with reviews."""

    weights: DataFrame
    shifts: DataFrame

    @classmethod
    def fit(cls, examples: DataFrame) -> Self:
        """Train on ``compute_charge_signals`` rows with a boolean ``disputed``. With no examples, it predicts 0.5."""
        counts = examples.withColumn("base", F.lit(1.0)).groupBy(*OWNER_KEY, *_TERMS)
        counts = materialize(
            counts.agg(
                F.count("*").alias("reviews"), F.count_if("disputed").alias("disputes")
            )
        )
        pooled = (
            counts.groupBy(*_TERMS).agg(F.sum("reviews"), F.sum("disputes")).collect()
        )
        matrix = np.array(sorted(pooled), float).reshape(-1, len(_TERMS) + 2)
        weights = dict(
            zip(
                _TERMS,
                fit_logistic_regression(
                    matrix[:, :-2], matrix[:, -2], matrix[:, -1]
                ).tolist(),
            )
        )

        # Each offset is one Newton step from the global weight. The prior shrinks it for owners with few reviews.
        prob = _sigmoid(sum(F.col(name) * weight for name, weight in weights.items()))
        residual = F.col("disputes") - F.col("reviews") * prob
        variance = F.col("reviews") * prob * (1 - prob)

        def compute_offset(name: str) -> Column:
            step = F.sum(F.col(name) * residual) / (
                F.sum(F.col(name) ** 2 * variance) + 1 / OWNER_OFFSET_VARIANCE
            )
            return F.round(step, 6).alias(f"{name}_shift")

        weights_df = examples.sparkSession.range(1).select(
            *(F.lit(value).alias(name) for name, value in weights.items())
        )
        return cls(
            weights_df, counts.groupBy(*OWNER_KEY).agg(*map(compute_offset, _TERMS))
        )

    def predict(self, signals: DataFrame) -> DataFrame:
        """Predict each charge's ``dispute_chance``. ``main_reason`` is the signal that increases it most, if any."""
        weights = self.weights.first()
        df = skew_join(
            signals.withColumn("base", F.lit(1.0)), self.shifts, OWNER_KEY, "left"
        )
        contributions = {
            name: F.col(name) * (weights[name] + F.zeroifnull(f"{name}_shift"))
            for name in _TERMS
        }
        top_signal = F.greatest(
            *(
                F.struct(F.col(name).alias("raises"), F.lit(name).alias("reason"))
                for name in SIGNALS
            )
        )
        return df.withColumns(contributions).select(
            *DATED_CHARGE_KEY,
            F.round(_sigmoid(sum(map(F.col, _TERMS))), 6).alias("dispute_chance"),
            F.when(top_signal["raises"] > 0, top_signal["reason"]).alias("main_reason"),
        )


def rank_for_review(review_queue: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join predictions to a ``review_view`` and add a per-owner ``review_rank`` by dispute probability, then spend.

    Transactions without a prediction, such as those from other accounts, are ranked last.
    """
    df = review_queue.join(
        predictions.select(*TRANSACTION_KEY, "dispute_chance", "main_reason"),
        TRANSACTION_KEY,
        "left",
    )
    df = df.withColumn(
        "turn",
        F.struct(F.coalesce(-F.col("dispute_chance"), F.lit(1.0)), -F.col("spent")),
    )
    return (
        OrderedGroups.of(materialize(df), OWNER_KEY, ["turn", "txn_id"])
        .number("review_rank")
        .rows.drop("turn")
    )


def fit_logistic_regression(
    features: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray:
    """Return the MAP weights of a binomial logistic regression with a Gaussian prior, using damped Newton steps."""
    precision = np.eye(features.shape[1]) / WEIGHT_VARIANCE

    def loss(weights: np.ndarray) -> float:
        return (
            trials @ np.logaddexp(0, features @ weights)
            - successes @ features @ weights
            + weights @ precision @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        prob = np.exp(-np.logaddexp(0, -features @ weights))
        hessian = features.T * (trials * prob * (1 - prob)) @ features + precision
        step = np.linalg.solve(
            hessian, (successes - trials * prob) @ features - precision @ weights
        )
        while loss(weights + step) >= loss(weights):
            step /= 2
            if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
                return weights
        weights += step


def _count_nearby_amount_matches(
    charges: DataFrame, shipments: DataFrame, rules: Rules
) -> DataFrame:
    """Per amount and day, count the ``charges`` in the date band (own day included) and ``orders`` in the window."""
    daily_counts = materialize(
        charges.groupBy(*CHARGE_DAY_KEY).agg(F.count("*").alias("n"))
    )
    other_days = daily_counts.select(
        *AMOUNT_KEY,
        F.col("txn_date").alias("other_date"),
        F.col("n").alias("day_count"),
    )
    charge_matches = band_join(
        daily_counts,
        other_days,
        rules.band_days,
        rules.band_days,
        days=("txn_date", "other_date"),
    )
    order_matches = band_join(
        daily_counts, count_payable_by_day(shipments), rules.early_days, rules.late_days
    )
    counts = charge_matches.selectExpr(
        *CHARGE_DAY_KEY, "day_count AS charges", "0 AS orders"
    )
    counts = counts.union(order_matches.selectExpr(*CHARGE_DAY_KEY, "0", "day_count"))
    return counts.groupBy(*CHARGE_DAY_KEY).agg(
        F.sum("charges").alias("charges"), F.sum("orders").alias("orders")
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
