"""Cluster spelling variants of payee names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chargetrace.functions.text import normalize_name
from chargetrace.functions.transactions import is_transfer
from chargetrace.operators.components import label_components
from chargetrace.operators.skew import skew_join
from chargetrace.session import materialize


def group_payee_aliases(ledger: DataFrame) -> DataFrame:
    """Group payee names across owners into connected components, linking normalized names at edit distance 1."""
    names = (
        ledger.where(~is_transfer())
        .groupBy("payee_name")
        .agg(F.count("*").alias("txn_count"))
    )
    names = names.withColumn("name_key", normalize_name("payee_name"))
    names = materialize(names).where(F.col("name_key") != "")
    labelled = materialize(
        label_components(
            names, "name_key", build_one_edit_edges(names.select("name_key").distinct())
        )
    )
    most_frequent_name = F.min(F.struct(-F.col("txn_count"), "payee_name"))[
        "payee_name"
    ]
    groups = labelled.groupBy("component").agg(
        F.min("name_key").alias("group_key"), most_frequent_name.alias("canonical_name")
    )
    return skew_join(labelled, groups, ["component"]).select(
        "payee_name", "name_key", "txn_count", "group_key", "canonical_name"
    )


def build_one_edit_edges(name_keys: DataFrame) -> DataFrame:
    """Build edges (a, b) that connect distinct ``name_key`` values at edit distance 1, without pairwise comparison.

    Two keys are one edit apart if and only if substituting or inserting a wildcard in each yields the same pattern.
    At most 27 keys share a pattern, and each is linked only to the smallest of them.
    """
    positions = name_keys.withColumn(
        "place", F.explode(F.sequence(F.lit(1), F.length("name_key") + 1))
    )
    patterns = F.array(
        *(
            F.overlay("name_key", F.lit("?"), "place", replace_len)
            for replace_len in (0, 1)
        )
    )
    key_patterns = positions.select(
        F.col("name_key").alias("a"), F.explode(patterns).alias("pattern")
    )
    return key_patterns.select(
        "a", F.min("a").over(Window.partitionBy("pattern")).alias("b")
    )
