"""Training, prediction and evaluation tasks for each model.

Each task fits a new model unless it is given one saved by an earlier run.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargetrace.keys import DATED_ORDER_KEY, TRANSACTION_KEY
from chargetrace.learning import categories, timing
from chargetrace.learning.categories import TokenClassifier
from chargetrace.learning.disputes import (
    DisputeModel,
    compute_charge_signals,
    rank_for_review,
)
from chargetrace.learning.habits import (
    BuyingHabits,
    evaluate_dispute_ranking,
    get_latest_verdicts,
)
from chargetrace.learning.table_model import TableModel
from chargetrace.learning.timing import LagModel, MatchRanker
from chargetrace.operators import filters
from chargetrace.operators.accuracy import get_confirmed_orders
from chargetrace.operators.matching import find_unmatched_in_band, shipment_candidates
from chargetrace.rules import Rules
from chargetrace.session import materialize
from chargetrace.sources.tables import Tables


@dataclass(frozen=True)
class LearningResult:
    """A model, its predictions, and one row of evaluation metrics on held-out data."""

    model: TokenClassifier | TableModel
    predictions: DataFrame
    quality: DataFrame | None = None


def item_categories(
    tables: Tables, rules: Rules, model: TokenClassifier | None = None
) -> LearningResult:
    """Predict the product group of every line that is unlabelled or dated after the training period."""
    return _classify(
        categories.build_item_examples(tables.lines, rules.learn_before), model, rules
    )


def charge_categories(
    tables: Tables, rules: Rules, model: TokenClassifier | None = None
) -> LearningResult:
    """Predict budget categories for card charges after the training period, using owners' earlier categories."""
    activity = filters.shop_activity(tables.ledger, rules.account_pattern)
    examples = categories.build_charge_examples(
        activity, tables.lines, tables.shipments, rules.learn_before
    )
    return _classify(materialize(examples), model, rules)


def charge_lags(
    tables: Tables, rules: Rules, model: LagModel | None = None
) -> LearningResult:
    """Predict the order-to-charge lag in days for each single-shipment order after the training period."""
    lags = timing.compute_order_lags(tables.shipments, _load_confirmed_orders(tables))
    is_training = F.col("order_date") < rules.learn_before
    model = model or LagModel.fit(lags.where(is_training))
    predictions = model.predict(lags.where(~is_training))
    return LearningResult(
        model,
        predictions.select(*DATED_ORDER_KEY, "predicted_lag"),
        model.errors(predictions),
    )


def match_choices(
    tables: Tables, rules: Rules, model: MatchRanker | None = None
) -> LearningResult:
    """Choose an order for each shop transaction after the training period whose amount matches multiple orders."""
    confirmed = _load_confirmed_orders(tables)
    is_training = F.col("txn_date") < rules.learn_before
    model = model or MatchRanker.fit(confirmed.where(is_training), tables.shipments)
    charges = filters.shop_transactions(tables.ledger, rules.account_pattern).where(
        ~is_training
    )
    predictions = model.choose(charges, tables.shipments)
    return LearningResult(
        model, predictions, timing.evaluate_match_accuracy(predictions, confirmed)
    )


def suspicious_charges(
    tables: Tables, rules: Rules, model: BuyingHabits | None = None
) -> LearningResult:
    """Rank pending purchases with no matching shipment in the date band. Reviews are used only for evaluation."""
    outflows = filters.shop_outflows(tables.ledger, rules.account_pattern)
    model = model or BuyingHabits.fit(tables.lines, tables.shipments, outflows)
    pending = filters.pending_charges(outflows, rules.account_pattern)
    unmatched = find_unmatched_in_band(
        pending, shipment_candidates(tables.shipments), rules.band_days, rules.band_days
    )
    ranked = model.rank(unmatched)
    return LearningResult(
        model,
        ranked,
        evaluate_dispute_ranking(ranked, tables.optional("charge_reviews")),
    )


def dispute_chances(
    tables: Tables, rules: Rules, model: DisputeModel | None = None
) -> LearningResult:
    """Predict dispute probabilities for purchases after the training period, using reviews of earlier purchases."""
    signals = _build_dispute_signals(tables, rules)
    reviews = tables.optional("charge_reviews")
    is_training = F.col("txn_date") < rules.learn_before
    model = model or DisputeModel.fit(
        signals.where(is_training).join(get_latest_verdicts(reviews), TRANSACTION_KEY)
    )
    predictions = model.predict(signals.where(~is_training))
    percent_scores = predictions.withColumn("suspicion", 100 * F.col("dispute_chance"))
    return LearningResult(
        model, predictions, evaluate_dispute_ranking(percent_scores, reviews)
    )


def review_order(
    tables: Tables, rules: Rules, model: DisputeModel | None = None
) -> LearningResult:
    """Rank recent unapproved, unreviewed transactions using a dispute model trained on all reviews to date."""
    signals = _build_dispute_signals(tables, rules)
    verdicts = get_latest_verdicts(tables.optional("charge_reviews"))
    model = model or DisputeModel.fit(signals.join(verdicts, TRANSACTION_KEY))
    review_queue = filters.awaiting_review(
        tables.ledger, rules.as_of, rules.recent_days
    )
    recent = filters.filter_trailing_days(
        signals, "txn_date", rules.as_of, rules.recent_days
    )
    return LearningResult(
        model,
        rank_for_review(
            review_queue.join(verdicts, TRANSACTION_KEY, "left_anti"),
            model.predict(recent),
        ),
    )


def _build_dispute_signals(tables: Tables, rules: Rules) -> DataFrame:
    outflows = filters.shop_outflows(tables.ledger, rules.account_pattern)
    return materialize(compute_charge_signals(outflows, tables.shipments, rules))


def _classify(
    examples: DataFrame, model: TokenClassifier | None, rules: Rules
) -> LearningResult:
    model = model or TokenClassifier.fit(
        examples.where("for_learning"), rules.max_categories
    )
    predictions = model.predict(examples.where("NOT for_learning").drop("for_learning"))
    return LearningResult(
        model, predictions.drop("label"), categories.evaluate_accuracy(predictions)
    )


def _load_confirmed_orders(tables: Tables) -> DataFrame:
    return get_confirmed_orders(tables.read("confirmed_matches"), tables.ledger)
