"""Incremental jobs that merge into tables in the output folder. Rerun them on the same folder as new data arrives."""

from pyspark.sql import DataFrame

from chargetrace.incremental import history, ledger, reconciliation, summaries
from chargetrace.jobs.run import Run
from chargetrace.operators.sketches import distinct_estimates


def write_back_memos(run: Run) -> DataFrame:
    """Merge the memo job's memos and flags into the stored ``ledger``."""
    return ledger.write_back_memos(run.state_folder(), *run.tables.books, run.rules)


def upsert_ledger(run: Run) -> DataFrame:
    """Upsert transactions from landed responses into the stored ``ledger``."""
    return ledger.upsert_responses(
        run.state_folder(), run.tables.ledger, run.tables.responses
    )


def apply_ledger_edits(run: Run) -> DataFrame:
    """Merge field-level edits into the stored ``ledger``."""
    return ledger.apply_edits(
        run.state_folder(), run.tables.ledger, run.tables.read("ledger_edits")
    )


def merge_report_history(run: Run) -> DataFrame:
    """Merge newly downloaded item reports into the stored ``history``."""
    return history.merge_report_history(run.state_folder(), run.tables.files)


def reconcile_incremental(run: Run) -> DataFrame:
    """Refresh the memo job's stored ``result`` where rows or rules have changed, and log the ``changes``."""
    return reconciliation.refresh_reconciliation(
        run.state_folder(), *run.tables.books, run.rules
    )


def approx_distinct_orders(run: Run) -> DataFrame:
    """Update the stored ``monthly_sketches`` with newly loaded lines, and write distinct-count ``estimates``."""
    sketches = summaries.refresh_monthly_sketches(run.state_folder(), run.tables.lines)
    return run.publish("estimates", distinct_estimates(sketches))
