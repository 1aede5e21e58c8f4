"""Query plans that run streaming jobs on historical data by replaying stored tables as micro-batches and reading the output.

``chargetrace.jobs.streams`` runs the same streams on live landing directories.
"""

from pyspark.sql import DataFrame, SparkSession

from chargetrace.keys import ORDER_KEY
from chargetrace.rules import DEFAULT_RULES, Rules
from chargetrace.session import new_work_dir
from chargetrace.sources.tables import Source, Tables
from chargetrace.streaming import alerts, ledger, matching, reports, sessions
from chargetrace.streaming.feeds import replay_as_feeds


def stream_report_ingest(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest order reports as they land and maintain one current row per order."""
    work_dir = new_work_dir(spark, "stream")
    reports.ingest_order_reports(
        replay_as_feeds(Tables(spark, source), "report_files"), work_dir
    )
    return reports.read_current_orders(spark, work_dir).select(
        *ORDER_KEY,
        "file_id",
        "modified_at",
        "order_date",
        "shipment_count",
        "total_charged",
        "first_seen_at"
    )


def stream_order_memos(spark: SparkSession, source: Source) -> DataFrame:
    """Update each order's memo as its line items arrive, possibly days apart and out of order."""
    work_dir = new_work_dir(spark, "stream")
    reports.track_order_memos(
        replay_as_feeds(Tables(spark, source), "item_report"), work_dir
    )
    return reports.read_order_memos(spark, work_dir)


def stream_ledger_state(spark: SparkSession, source: Source) -> DataFrame:
    """Track each transaction's state, and when it was first seen approved, across overlapping ledger fetches."""
    work_dir = new_work_dir(spark, "stream")
    ledger.track_ledger_state(
        replay_as_feeds(Tables(spark, source), "ledger_responses"), work_dir
    )
    return ledger.read_ledger_state(spark, work_dir)


def stream_daily_card_totals(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Maintain daily totals of card activity, updating earlier days for late-arriving transactions."""
    work_dir = new_work_dir(spark, "stream")
    ledger.track_daily_totals(
        replay_as_feeds(Tables(spark, source), "ledger_txns"), work_dir, rules
    )
    return ledger.read_daily_totals(spark, work_dir)


def stream_review_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Sessionise the stream of ledger edits to measure owners' remaining manual review effort."""
    work_dir = new_work_dir(spark, "stream")
    sessions.track_review_sessions(
        replay_as_feeds(Tables(spark, source), "ledger_edits"), work_dir
    )
    return sessions.read_review_sessions(spark, work_dir)


def stream_memo_updates(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Match incoming card charges against the loaded reports and emit each memo or flag update exactly once."""
    tables = Tables(spark, source)
    work_dir = new_work_dir(spark, "stream")
    matching.emit_memo_updates(
        replay_as_feeds(tables, "ledger_txns"),
        work_dir,
        tables.lines,
        tables.shipments,
        rules,
    )
    return matching.read_memo_updates(spark, work_dir)


def stream_band_matches(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Join the charge and shipment streams on amount and date band, regardless of which side arrives first."""
    work_dir = new_work_dir(spark, "stream")
    matching.emit_band_matches(
        replay_as_feeds(Tables(spark, source), "order_report", "ledger_txns"),
        work_dir,
        rules,
    )
    return matching.read_band_matches(spark, work_dir)


def stream_unmatched_alerts(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Raise an alert when a charge remains unmatched for a week, and resolve it if the order arrives later."""
    work_dir = new_work_dir(spark, "stream")
    alerts.raise_unmatched_alerts(
        replay_as_feeds(Tables(spark, source), "order_report", "ledger_txns"),
        work_dir,
        rules,
    )
    return alerts.read_current_alerts(spark, work_dir)
