"""Predict product groups for order lines and budget categories for charges."""

from dataclasses import dataclass
from datetime import date
from typing import Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargetrace.errors import InputError
from chargetrace.functions.money import total
from chargetrace.functions.text import null_to_empty
from chargetrace.functions.transactions import SPLIT, UNCATEGORIZED
from chargetrace.keys import ORDER_KEY, TRANSACTION_KEY
from chargetrace.operators.matching import shipment_candidates
from chargetrace.operators.nearest import match_nearest_by_date
from chargetrace.operators.orders import order_totals
from chargetrace.operators.skew import skew_join

# The model stores one parameter per label and feature, and is sent to every task. Hashing tokens to a fixed number of
# features and capping the label count bounds its size regardless of the training set size.
NUM_FEATURES = 2**15
# Most features are never observed, so stronger smoothing would overwhelm the counts of rare labels.
SMOOTHING = 0.01

_EXAMPLE_COLUMNS = ["tokens", "label", "for_learning"]


@dataclass(frozen=True)
class TokenClassifier:
    """Naive Bayes classifier from a ``tokens`` array to a string ``label``. Predicts null without training data."""

    stages: PipelineModel

    @classmethod
    def fit(cls, examples: DataFrame, max_categories: int) -> Self:
        """Train on rows with ``tokens`` and a non-null ``label``. Fails before fitting if there are too many labels."""
        label_count = examples.select("label").distinct().count()
        if label_count > max_categories:
            raise InputError(
                f"There are {label_count} categories to learn; raise max_categories from {max_categories}"
            )
        if label_count == 0:
            return cls(PipelineModel([]))
        stages = [
            StringIndexer(
                inputCol="label", outputCol="label_no", stringOrderType="alphabetAsc"
            ),
            HashingTF(
                inputCol="tokens",
                outputCol="features",
                numFeatures=NUM_FEATURES,
                binary=True,
            ),
            NaiveBayes(labelCol="label_no", smoothing=SMOOTHING),
        ]
        return cls(Pipeline(stages=stages).fit(examples.select("tokens", "label")))

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``tokens`` with ``predicted_category`` and its ``confidence``."""
        passthrough_columns = [name for name in df.columns if name != "tokens"]
        category = F.lit(None).cast("string")
        confidence = F.lit(None).cast("double")
        if self.stages.stages:
            indexer, hasher, classifier = self.stages.stages
            df = classifier.transform(hasher.transform(df))
            category = F.get(F.lit(indexer.labels), F.col("prediction").cast("int"))
            confidence = F.array_max(vector_to_array(F.col("probability")))
        return df.select(
            *passthrough_columns,
            category.alias("predicted_category"),
            confidence.alias("confidence"),
        )

    def save(self, path: str) -> None:
        """Write the model to a new folder."""
        self.stages.save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        return cls(PipelineModel.read().session(spark).load(path))


def build_item_examples(lines: DataFrame, train_cutoff: date) -> DataFrame:
    """Tokenize each line's title and use its product group as ``label``. ``for_learning`` marks the training rows."""
    is_training = F.col("category").isNotNull() & (
        F.col("order_date") < train_cutoff
    ).eqNullSafe(True)
    tokens = F.regexp_extract_all(
        F.lower(null_to_empty("title")), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    examples = lines.withColumns(
        {"tokens": tokens, "label": F.col("category"), "for_learning": is_training}
    )
    return examples.select("line_id", "owner_id", *_EXAMPLE_COLUMNS)


def build_charge_examples(
    activity: DataFrame, lines: DataFrame, shipments: DataFrame, train_cutoff: date
) -> DataFrame:
    """Encode each charge's payee, log amount and product group as ``tokens``, and any budget category as ``label``.

    Each charge is matched to the order with the same amount and the nearest date, and takes the product group with
    the highest spend in that order.
    """
    grouped = lines.where(F.col("category").isNotNull()).groupBy(*ORDER_KEY, "category")
    top_category = F.min(F.struct("outflow", "category"))["category"].alias("bought")
    top_categories = (
        grouped.agg(total("item_total").alias("outflow"))
        .groupBy(*ORDER_KEY)
        .agg(top_category)
    )
    matches = match_nearest_by_date(
        activity, _build_match_candidates(shipments)
    ).select(*TRANSACTION_KEY, "order_id")
    charges = skew_join(
        activity.join(matches, TRANSACTION_KEY), top_categories, ORDER_KEY, "left"
    )

    payee_tokens = F.regexp_extract_all(
        F.lower(null_to_empty("payee_name")), F.lit("[a-z]+"), 0
    )
    amount_bucket = F.signum("amount") * F.floor(F.log1p(F.abs("amount")))
    tokens = F.array(
        _feature_token("bought", F.col("bought")),
        _feature_token("payee", F.array_join(payee_tokens, "")),
        _feature_token("trade", F.try_element_at(payee_tokens, F.lit(-1))),
        _feature_token("size", amount_bucket),
    )
    label = F.when(
        ~F.col("category_name").isin(UNCATEGORIZED, SPLIT), F.col("category_name")
    )
    examples = charges.withColumns(
        {
            "tokens": tokens,
            "label": label,
            "for_learning": F.col("txn_date") < train_cutoff,
        }
    )
    return examples.select(*TRANSACTION_KEY, *_EXAMPLE_COLUMNS).where(
        F.col("label").isNotNull() | ~F.col("for_learning")
    )


def evaluate_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled predictions and their accuracy."""
    correct = (F.col("predicted_category") == F.col("label")).cast("double")
    return predictions.agg(
        F.count("label").alias("labelled"), F.avg(correct).alias("accuracy")
    )


def _build_match_candidates(shipments: DataFrame) -> DataFrame:
    """Return one candidate per shipment, plus one for the total of each multi-shipment order."""
    per_shipment = shipment_candidates(shipments)
    per_order = order_totals(
        shipments, *(F.min(name).alias(name) for name in ("shipment_id", "order_date"))
    )
    per_order = per_order.where(F.col("shipment_count") > 1).withColumnRenamed(
        "total_charged", "amount"
    )
    return per_shipment.unionByName(per_order.select(*per_shipment.columns))


def _feature_token(name: str, value: Column) -> Column:
    return F.concat_ws("=", F.lit(name), value.cast("string"))
