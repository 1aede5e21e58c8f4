"""Streaming jobs that incrementally ingest the Parquet files added to their input folders since the last run."""

from chargetrace.jobs.run import Run
from chargetrace.streaming import alerts, ledger, matching, reports, sessions
from chargetrace.streaming.feeds import ARRIVAL_ORDER, Feeds


def stream_report_ingest(run: Run) -> None:
    """Update ``orders`` as order reports arrive."""
    reports.ingest_order_reports(_build_feeds(run), run.state_folder())


def stream_order_memos(run: Run) -> None:
    """Update ``order_memos`` as order lines arrive."""
    reports.track_order_memos(_build_feeds(run), run.state_folder())


def stream_ledger_state(run: Run) -> None:
    """Update ``ledger_state`` as ledger responses arrive."""
    ledger.track_ledger_state(_build_feeds(run), run.state_folder())


def stream_daily_card_totals(run: Run) -> None:
    """Aggregate card activity into ``daily_totals`` as transactions arrive."""
    ledger.track_daily_totals(_build_feeds(run), run.state_folder(), run.rules)


def stream_review_sessions(run: Run) -> None:
    """Group each owner's incoming edits into ``sessions``."""
    sessions.track_review_sessions(_build_feeds(run), run.state_folder())


def stream_memo_updates(run: Run) -> None:
    """Append a memo or flag to ``updates`` for each incoming charge."""
    matching.emit_memo_updates(
        _build_feeds(run),
        run.state_folder(),
        run.tables.lines,
        run.tables.shipments,
        run.rules,
    )


def stream_band_matches(run: Run) -> None:
    """Append to ``matches`` as charges and shipments arrive."""
    matching.emit_band_matches(_build_feeds(run), run.state_folder(), run.rules)


def stream_unmatched_alerts(run: Run) -> None:
    """Maintain ``alerts`` for charges that have no matching order after the timeout."""
    alerts.raise_unmatched_alerts(_build_feeds(run), run.state_folder(), run.rules)


def _build_feeds(run: Run) -> Feeds:
    return Feeds(
        run.tables.spark,
        run.tables.inputs,
        dict.fromkeys(ARRIVAL_ORDER, run.files_per_batch),
    )
