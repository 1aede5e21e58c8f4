"""Jobs that train and save a model, or load a saved one, then write and evaluate its ``predictions``."""

import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from chargetrace.jobs.run import Run
from chargetrace.learning import tasks
from chargetrace.learning.categories import TokenClassifier
from chargetrace.learning.disputes import DisputeModel
from chargetrace.learning.habits import BuyingHabits
from chargetrace.learning.timing import LagModel, MatchRanker


def predict_item_category(run: Run) -> DataFrame:
    """Predict each line item's product category from its title."""
    return _run_learning_task(run, tasks.item_categories, TokenClassifier)


def predict_charge_category(run: Run) -> DataFrame:
    """Predict the budget categories of later card charges."""
    return _run_learning_task(run, tasks.charge_categories, TokenClassifier)


def predict_charge_lag(run: Run) -> DataFrame:
    """Predict the order-to-charge lag in days for later orders."""
    return _run_learning_task(run, tasks.charge_lags, LagModel)


def rank_match_candidates(run: Run) -> DataFrame:
    """Rank candidate orders with the same amount to select a match for later charges."""
    return _run_learning_task(run, tasks.match_choices, MatchRanker)


def unusual_charges(run: Run) -> DataFrame:
    """Rank unmatched card charges by their deviation from the owner's spending patterns."""
    return _run_learning_task(run, tasks.suspicious_charges, BuyingHabits)


def predict_disputes(run: Run) -> DataFrame:
    """Predict which later card charges their owners will dispute."""
    return _run_learning_task(run, tasks.dispute_chances, DisputeModel)


def build_review_worklist(run: Run) -> DataFrame:
    """Rank each owner's unreviewed charges by dispute probability."""
    return _run_learning_task(run, tasks.review_order, DisputeModel)


def _run_learning_task(
    run: Run, task: Callable[..., tasks.LearningResult], model_class: type
) -> DataFrame:
    loaded_model = (
        model_class.load(run.tables.spark, run.saved_model) if run.saved_model else None
    )
    result = task(run.tables, run.rules, loaded_model)
    run.report["model"] = run.saved_model
    if loaded_model is None and not run.dry_run:
        run.report["model"] = (
            f"{run.output}/models/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        result.model.save(run.report["model"])
    if result.quality is not None:
        run.report["quality"] = result.quality.first().asDict()
    return run.publish("predictions", result.predictions)
