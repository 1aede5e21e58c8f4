"""Streaming aggregations over ledger transactions and ledger service responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargetrace.functions.money import total
from chargetrace.keys import TRANSACTION_KEY
from chargetrace.operators.filters import shop_activity
from chargetrace.rules import Rules
from chargetrace.sources import responses
from chargetrace.sources.store import BatchTable
from chargetrace.streaming.feeds import Feeds, build_changelog_writer

# A transaction is late if it is loaded more than this many days after its transaction date.
LATE_AFTER_DAYS = 7


def track_daily_totals(feeds: Feeds, folder: str, rules: Rules) -> None:
    """Maintain ``daily_totals`` of card activity across owners. Late rows update the totals for their transaction date."""
    amount = F.col("amount")
    is_late = F.datediff(F.col("loaded_at").cast("date"), "txn_date") > LATE_AFTER_DAYS
    totals = (
        shop_activity(feeds.read("ledger_txns"), rules.account_pattern)
        .groupBy("txn_date")
        .agg(
            F.count("*").alias("txn_count"),
            F.count_if(~F.col("approved")).alias("pending_count"),
            total(amount, amount < 0).alias("outflow"),
            total(amount, amount > 0).alias("inflow"),
            F.count_if(is_late).alias("late_count"),
        )
    )
    feeds.drain(
        folder,
        daily_totals=build_changelog_writer(
            totals, BatchTable(feeds.spark, f"{folder}/daily_totals")
        ),
    )


def read_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current totals for each day."""
    return BatchTable(spark, f"{folder}/daily_totals").newest(["txn_date"])


def track_ledger_state(feeds: Feeds, folder: str) -> None:
    """Maintain each transaction's latest fetched values in ``ledger_state`` and write failed responses to ``quarantine``."""
    unique_responses = feeds.read("ledger_responses").dropDuplicates(["response_id"])
    latest_values = F.max_by(
        F.struct("txn_date", "amount", "approved", "memo"),
        F.struct(*responses.RESPONSE_RECENCY_COLUMNS),
    )
    fetch_metrics = {
        "response_count": F.count("*"),
        "first_seen_at": F.min("fetched_at"),
        "last_seen_at": F.max("fetched_at"),
        "first_approved_at": F.min(F.when(F.col("approved"), F.col("fetched_at"))),
    }
    state = (
        responses.flatten_transactions(
            responses.get_successful_responses(unique_responses)
        )
        .groupBy(*TRANSACTION_KEY)
        .agg(
            latest_values.alias("newest"),
            *(metric.alias(name) for name, metric in fetch_metrics.items()),
        )
        .select(*TRANSACTION_KEY, "newest.*", *fetch_metrics)
    )
    failures = responses.failed_responses(feeds.read("ledger_responses"))
    state_table = BatchTable(feeds.spark, f"{folder}/ledger_state")
    quarantine = BatchTable(feeds.spark, f"{folder}/quarantine")
    feeds.drain(
        folder,
        ledger_state=build_changelog_writer(state, state_table),
        quarantine=build_changelog_writer(failures, quarantine),
    )


def read_ledger_state(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current state of each transaction."""
    return BatchTable(spark, f"{folder}/ledger_state").newest(TRANSACTION_KEY)
