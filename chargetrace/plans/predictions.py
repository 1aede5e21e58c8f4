"""Predictions from newly trained models. ``chargetrace.jobs.models`` also saves, reuses and evaluates the models."""

from pyspark.sql import DataFrame, SparkSession

from chargetrace.learning import tasks
from chargetrace.rules import DEFAULT_RULES, Rules
from chargetrace.sources.tables import Source, Tables


def predict_item_category(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict product groups from item titles, so that splits can be categorised when the report has no group."""
    return tasks.item_categories(Tables(spark, source), rules).predictions


def predict_charge_category(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict budget categories for later card charges, training on categorised charges and their purchased items."""
    return tasks.charge_categories(Tables(spark, source), rules).predictions


def predict_charge_lag(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict the lag in days between an order and its charge, to replace the fixed date band with an expected date."""
    return tasks.charge_lags(Tables(spark, source), rules).predictions


def rank_match_candidates(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank each charge's same-amount candidate orders using a model trained on owner-confirmed matches."""
    return tasks.match_choices(Tables(spark, source), rules).predictions


def unusual_charges(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rank unmatched card charges by deviation from the owner's usual spending, to prioritise review."""
    return tasks.suspicious_charges(Tables(spark, source), rules).predictions


def predict_disputes(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Predict the dispute probability of later card charges from each owner's past reviews."""
    return tasks.dispute_chances(Tables(spark, source), rules).predictions


def review_worklist(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """List each owner's unreviewed charges by descending dispute probability, with the reasons for the ranking."""
    return tasks.review_order(Tables(spark, source), rules).predictions
