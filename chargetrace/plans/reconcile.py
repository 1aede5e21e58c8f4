"""Query plans that reconcile card charges with orders. ``chargetrace.jobs.reconcile`` writes the resulting updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargetrace.keys import CHARGE_KEY, DATED_CHARGE_KEY, OWNER_KEY
from chargetrace.operators import (
    cascade,
    catch_up,
    filters,
    gift_cards,
    partial_charges,
    reconcile,
    replay,
    updates,
    workload,
)
from chargetrace.operators.downloads import get_latest_ledger, get_latest_report_rows
from chargetrace.operators.matching import count_matches
from chargetrace.operators.normalize import parse_dates
from chargetrace.operators.skew import has_hot_key
from chargetrace.rules import DEFAULT_RULES, Rules
from chargetrace.session import materialize
from chargetrace.sources import payloads
from chargetrace.sources.reports import ITEMS, ORDERS
from chargetrace.sources.tables import Source, Tables

_MATCH_COLUMNS = [*DATED_CHARGE_KEY, "shipment_id", "order_id", "memo", "flag_color"]
_MILLIUNIT_MEMO_RULES = Rules(memo_units="milliunits")


def reconcile_memos(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Annotate each pending card charge with a memo of the purchased items, or flag it red if unmatched.

    Returns one row per charge-shipment pair with equal amounts, plus one row per unmatched charge.
    """
    return reconcile.reconcile_memos(*Tables(spark, source).books, rules).select(
        *_MATCH_COLUMNS, "match_count"
    )


def reconcile_matched_only(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Set memos on pending charges that match a shipment, leaving flags and unmatched charges unchanged."""
    matches = reconcile.reconcile_matched_only(*Tables(spark, source).books, rules)
    return matches.select(*_MATCH_COLUMNS, "category_name", "match_count")


def reconcile_date_band(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Match pending charges on amount within a date band, flag those without a memo and clear their categories."""
    tables = Tables(spark, source)
    items = parse_dates(tables.read("item_report"))
    matches = reconcile.reconcile_date_band(
        items, tables.shipments, tables.ledger, rules
    )
    return matches.select(
        *_MATCH_COLUMNS, "category_id", "category_name", "match_count"
    )


def reconcile_splits(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Itemise uncategorised card charges, with one row per split of each order whose items and fees sum to the charge."""
    return reconcile.reconcile_splits(*Tables(spark, source).books, rules).select(
        *CHARGE_KEY,
        "order_id",
        "memo",
        "flag_color",
        "match_count",
        "split_no",
        "split_amount",
        "split_memo"
    )


def itemise_partial_charges(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Itemise charges that cover a single shipment of an order. The split job can only flag these."""
    return partial_charges.split_rows(
        partial_charges.itemise_partial_charges(*Tables(spark, source).books, rules)
    )


def itemise_gift_charges(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Itemise charges for orders paid partly by gift card. The split job can only flag these."""
    tables = Tables(spark, source)
    return gift_cards.itemise_gift_charges(
        *tables.books, tables.gift_payments, rules
    ).split_rows()


def reconcile_landed_files(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run the memo reconciliation on each owner's latest downloads and latest valid ledger response."""
    tables = Tables(spark, source)
    lines = materialize(get_latest_report_rows(tables.files, ITEMS))
    shipments = get_latest_report_rows(tables.files, ORDERS)
    pending = filters.pending_charges(
        get_latest_ledger(tables.responses), rules.account_pattern
    )
    matches = reconcile.reconcile_memos(lines, shipments, materialize(pending), rules)
    record_no = F.col("shipment_id").cast("int").alias("record_no")
    return matches.select(
        *DATED_CHARGE_KEY, record_no, "order_id", "memo", "flag_color", "match_count"
    )


def backfill_ledger_updates(
    spark: SparkSession, source: Source, rules: Rules = _MILLIUNIT_MEMO_RULES
) -> DataFrame:
    """Backfill updates from all landed downloads in one run, returning each charge with all of its fetched fields."""
    tables = Tables(spark, source)
    return catch_up.backfill_outcomes(tables.files, tables.responses, rules)


def memo_runs(spark: SparkSession, source: Source) -> DataFrame:
    """List the item and order reports available to the memo job at each valid ledger fetch, showing any that were missing."""
    tables = Tables(spark, source)
    return replay.build_memo_runs(tables.files, tables.responses)


def replay_memo_runs(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Replay the memo job at every ledger fetch and identify the memos that later runs overwrite."""
    tables = Tables(spark, source)
    runs = materialize(replay.build_memo_runs(tables.files, tables.responses))
    return replay.replay_runs(runs, tables.files, tables.responses, rules).select(
        *replay.LOG_COLUMNS
    )


def rebase_memo_updates(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Merge the memo job's updates with owners' subsequent edits, field by field, to preserve manual changes."""
    tables = Tables(spark, source)
    return catch_up.rebase_on_edits(*tables.books, tables.read("ledger_edits"), rules)


def reconcile_cascade(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the strictest method that matches each pending charge: date band, amount, order or item set."""
    return cascade.reconcile_cascade(*Tables(spark, source).books, rules)


def build_payloads(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Serialise the split job's updates as JSON payloads for the ledger service, batched per owner."""
    tables = Tables(spark, source)
    outcomes = reconcile.build_split_outcomes(*tables.books, rules)
    patches = reconcile.split_patches(outcomes, tables.lines)
    return payloads.build_payloads(
        patches, rules.payload_size, has_hot_key(outcomes, OWNER_KEY)
    )


def dry_run_diff(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Preview the values the split job would overwrite, especially manual memos and splits, without applying updates."""
    tables = Tables(spark, source)
    patches = reconcile.split_patches(
        reconcile.build_split_outcomes(*tables.books, rules), tables.lines
    )
    return updates.find_overwritten_values(
        patches, filters.uncategorized_charges(tables.ledger, rules.account_pattern)
    )


def run_counts(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the rows that a memo job run loads, annotates, flags and withholds for each owner."""
    lines, shipments, ledger = Tables(spark, source).books
    outcomes = count_matches(
        *reconcile.build_memo_join_inputs(lines, shipments, ledger, rules)
    )
    return workload.run_counts(
        outcomes, item_rows=lines, order_rows=shipments, ledger_rows=ledger
    )


def audit_sample(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return a deterministic sample of the memo job's charges for manual review, stratified by month and outcome."""
    return workload.audit_sample(
        count_matches(
            *reconcile.build_memo_join_inputs(*Tables(spark, source).books, rules)
        )
    )


def since_dates(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the start date and coverage of the ledger fetch window for each owner and job."""
    return workload.compute_fetch_windows(*Tables(spark, source).books, rules)
