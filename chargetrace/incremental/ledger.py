"""Merge memos, fetched transactions and field-level edits into a stored copy of the ledger.

Each merge maintains a ``ledger`` table in its own directory, with all ledger fields plus its own metadata columns, and
returns the updated table. A merge runs as a single plan, so an interruption leaves either the old table or the new one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargetrace.keys import TRANSACTION_KEY
from chargetrace.operators import edits as ledger_edits
from chargetrace.operators.reconcile import memo_outcomes
from chargetrace.operators.updates import classify_match_outcome
from chargetrace.rules import Rules
from chargetrace.sources.responses import (
    RESPONSE_RECENCY_COLUMNS,
    get_latest_transactions,
    failed_responses,
)
from chargetrace.sources.store import Snapshot

# A fetched transaction counts as updated if it differs from the loaded one in any of these fields.
COMPARED_FIELDS = (
    "txn_date",
    "amount",
    "payee_name",
    "account_name",
    "category_name",
    "memo",
    "approved",
    "flag_color",
)


def write_back_memos(
    state_dir: str,
    lines: DataFrame,
    shipments: DataFrame,
    ledger: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Merge the memo job's memos and flags, and record each transaction's ``outcome``.

    The ``own`` column preserves the owner's original memo and flag, which are restored if a later run finds the match
    ambiguous.
    """
    fields = ("memo", "flag_color")
    table = Snapshot(ledger.sparkSession, f"{state_dir}/ledger")
    stored = _overlay_loaded_transactions(
        table, ledger.withColumn("own", F.struct(*fields))
    )
    update = F.when(F.col("match_count") <= 1, F.struct(*fields)).alias("update")
    outcomes = memo_outcomes(lines, shipments, stored, rules).select(
        *TRANSACTION_KEY, update, classify_match_outcome().alias("decision")
    )
    values = {name: F.coalesce("update", "own")[name] for name in fields}
    merged = stored.join(outcomes, TRANSACTION_KEY, "left").withColumns(values)
    return table.replace(
        merged.select(
            *stored.columns, F.coalesce("decision", F.lit("untouched")).alias("outcome")
        )
    )


def upsert_responses(
    state_dir: str, ledger: DataFrame, responses: DataFrame
) -> DataFrame:
    """Upsert fetched transactions, keeping the latest version of each. Failed responses go to ``quarantine``."""
    spark = ledger.sparkSession
    values = F.struct(*COMPARED_FIELDS)
    Snapshot(spark, f"{state_dir}/quarantine").upsert(
        failed_responses(responses), ["response_id"]
    )
    action = (
        F.when(F.col("loaded").isNull(), "inserted")
        .when(values != F.col("loaded"), "updated")
        .otherwise("kept")
    )
    fetched = (
        get_latest_transactions(responses)
        .join(
            ledger.select(*TRANSACTION_KEY, "loaded_at", values.alias("loaded")),
            TRANSACTION_KEY,
            "left",
        )
        .withColumn("merge_action", action)
        .drop("loaded")
    )
    # Loaded transactions have null response columns, so they rank as older than any fetched version.
    versions = ledger.withColumn("merge_action", F.lit("kept")).unionByName(
        fetched, allowMissingColumns=True
    )
    return Snapshot(spark, f"{state_dir}/ledger").upsert(
        versions, TRANSACTION_KEY, *RESPONSE_RECENCY_COLUMNS
    )


def apply_edits(state_dir: str, ledger: DataFrame, edits: DataFrame) -> DataFrame:
    """Merge field-level edits. Rejected edits go to ``quarantine``.

    Valid edits are first upserted into ``edit_log``. Transactions are patched from that log, so late or duplicate edits
    give the same result as edits delivered once and in order.
    """
    spark = ledger.sparkSession
    table = Snapshot(spark, f"{state_dir}/ledger")
    stored = _overlay_loaded_transactions(table, ledger)
    Snapshot(spark, f"{state_dir}/quarantine").upsert(
        ledger_edits.get_rejected_edits(edits, stored), ["edit_id"]
    )
    edit_log = Snapshot(spark, f"{state_dir}/edit_log").upsert(
        ledger_edits.get_valid_edits(edits), ["edit_id"]
    )
    return table.replace(
        ledger_edits.patch_transactions(stored, edit_log, "left").fillna(
            0, ["edit_count"]
        )
    )


def _overlay_loaded_transactions(table: Snapshot, ledger: DataFrame) -> DataFrame:
    """Return the currently loaded transactions plus any stored ones that are missing from ``ledger``."""
    if not table.exists():
        return ledger
    return ledger.unionByName(
        table.read().select(*ledger.columns).join(ledger, TRANSACTION_KEY, "left_anti")
    )
