"""Metrics and audit samples for job inputs and outcomes."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargetrace.functions import transactions
from chargetrace.functions.dates import month_start
from chargetrace.functions.evaluation import evaluate_once
from chargetrace.functions.money import total
from chargetrace.keys import CHARGE_KEY, DATED_ORDER_KEY, OWNER_KEY
from chargetrace.operators.skew import top_per_group
from chargetrace.operators.updates import classify_match_outcome
from chargetrace.rules import Rules
from chargetrace.session import materialize


def run_counts(outcomes: DataFrame, **input_tables: DataFrame) -> DataFrame:
    """Count, per owner, the rows in each input table and the charges from ``memo_outcomes`` by outcome."""
    tagged = [
        table.select(*OWNER_KEY, F.lit(name).alias("tag"))
        for name, table in input_tables.items()
    ]
    combined = reduce(
        DataFrame.unionByName,
        tagged,
        outcomes.select(*OWNER_KEY, classify_match_outcome().alias("tag")),
    )
    tag = F.col("tag")
    outcome_names = ("memoed", "flagged", "held")
    return combined.groupBy(*OWNER_KEY).agg(
        *(F.count_if(tag == name).alias(name) for name in input_tables),
        F.count_if(tag.isin(*outcome_names)).alias("charge_count"),
        *(
            F.count_if(tag == outcome).alias(f"{outcome}_count")
            for outcome in outcome_names
        ),
    )


def compute_fetch_windows(
    lines: DataFrame, shipments: DataFrame, ledger: DataFrame, rules: Rules
) -> DataFrame:
    """Compute each matching job's fetch start date and the transaction count since that date, per owner."""
    reports = [
        report.select(
            "owner_id",
            "order_id",
            evaluate_once("order_date").alias("order_date"),
            F.lit(is_shipment).alias("shipped"),
        )
        for report, is_shipment in ((lines, False), (shipments, True))
    ]
    orders = reduce(DataFrame.unionByName, reports).groupBy(*DATED_ORDER_KEY)
    orders = orders.agg(
        F.bool_or(~F.col("shipped")).alias("has_lines"),
        F.bool_or("shipped").alias("has_shipments"),
    )
    jobs = {
        "memos": (
            "has_lines AND has_shipments AND order_id IS NOT NULL",
            rules.margin_days,
        ),
        "splits": ("has_lines", rules.margin_days),
        "band": ("has_shipments", rules.band_margin_days),
    }
    start_dates = orders.groupBy(*OWNER_KEY).agg(
        *(
            F.date_sub(
                F.min(F.when(F.expr(predicate), F.col("order_date"))), margin_days
            ).alias(f"since_{job}")
            for job, (predicate, margin_days) in jobs.items()
        )
    )
    txn_counts = [
        total("count", F.col("txn_date") >= F.col(f"since_{job}")).alias(f"txns_{job}")
        for job in jobs
    ]
    return (
        start_dates.join(
            ledger.groupBy(*OWNER_KEY, "txn_date").count(), OWNER_KEY, "left"
        )
        .groupBy(*start_dates.columns)
        .agg(*txn_counts)
    )


def charge_queues(ledger: DataFrame, rules: Rules) -> DataFrame:
    """Aggregate each owner's transactions by eligibility for the memo, split and combination jobs."""
    return ledger.groupBy(
        *OWNER_KEY,
        transactions.is_pending(rules.account_pattern).alias("for_memos"),
        transactions.is_uncategorized(rules.account_pattern).alias("for_splits"),
        transactions.is_card_purchase(rules.card_account).alias("for_combinations"),
    ).agg(
        F.count("*").alias("txn_count"),
        F.sum("amount").alias("amount"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
    )


def audit_sample(outcomes: DataFrame, sample_size: int = 50) -> DataFrame:
    """Sample up to ``sample_size`` charges per month and outcome, ordered by ID hash so that reruns are deterministic."""
    stratum_keys = ["month_start", "outcome"]
    charges = materialize(
        outcomes.select(*CHARGE_KEY, month_start("txn_date"), classify_match_outcome())
    )
    sampled = top_per_group(
        charges.withColumn("lot", F.sha2("txn_id", 256)),
        stratum_keys,
        ["lot", *OWNER_KEY],
        sample_size,
        "sample_no",
    )
    stratum_sizes = charges.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_size")
    )
    return sampled.join(stratum_sizes, stratum_keys).select(
        *stratum_keys, "sample_no", *CHARGE_KEY, "stratum_size"
    )
