"""Queries that run a table merge from scratch in the shared work directory and read back the result.

``chargetrace.jobs.merges`` runs the same merges against a directory that persists across runs.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chargetrace.incremental import history, ledger
from chargetrace.incremental.reconciliation import refresh_reconciliation
from chargetrace.keys import CHARGE_KEY, DATED_CHARGE_KEY, TRANSACTION_KEY
from chargetrace.operators.edits import EDITABLE_FIELDS
from chargetrace.rules import DEFAULT_RULES, Rules
from chargetrace.session import new_work_dir
from chargetrace.sources.tables import Source, Tables


def write_back_memos(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Merge the memo job's memos and flags into a stored ledger, and return the outcome for every transaction."""
    merged = ledger.write_back_memos(
        new_work_dir(spark, "write-back"), *Tables(spark, source).books, rules
    )
    return merged.select(
        *DATED_CHARGE_KEY, "approved", "category_name", "memo", "flag_color", "outcome"
    )


def upsert_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Upsert transactions from landed responses into a stored ledger."""
    tables = Tables(spark, source)
    merged = ledger.upsert_responses(
        new_work_dir(spark, "upsert"), tables.ledger, tables.responses
    )
    return merged.select(
        *TRANSACTION_KEY, *ledger.COMPARED_FIELDS, "response_id", "merge_action"
    )


def apply_ledger_edits(spark: SparkSession, source: Source) -> DataFrame:
    """Apply the latest edit per field to a stored ledger. A null clears the field; unedited fields are unchanged."""
    tables = Tables(spark, source)
    merged = ledger.apply_edits(
        new_work_dir(spark, "edits"), tables.ledger, tables.read("ledger_edits")
    )
    return merged.select(*CHARGE_KEY, *EDITABLE_FIELDS, "edit_count", "last_edited_at")


def merge_report_history(spark: SparkSession, source: Source) -> DataFrame:
    """Merge overlapping item reports into one stored purchase history, taking each order from its latest file."""
    return history.merge_report_history(
        new_work_dir(spark, "history"), Tables(spark, source).files
    )


def reconcile_incremental(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Snapshot the memo job's result at the start of the as-of month, refresh it, and return only the changes."""
    work_dir = new_work_dir(spark, "reconciliation")
    input_tables = Tables(spark, source).books
    refresh_reconciliation(
        work_dir,
        *input_tables,
        rules,
        cutoff=datetime(rules.as_of.year, rules.as_of.month, 1)
    )
    return refresh_reconciliation(work_dir, *input_tables, rules)
