"""Incrementally refresh the memo job's stored result when input rows or rules change."""

from datetime import datetime
from itertools import count, takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargetrace.incremental.intake import (
    find_changed_partitions,
    compute_partition_digests,
    loaded_before,
    build_bloom_filter,
    moment,
    apply_bloom_filter,
)
from chargetrace.keys import OWNER_KEY, TRANSACTION_KEY
from chargetrace.operators.filters import pending_charges
from chargetrace.operators.reconcile import reconcile_memos
from chargetrace.rules import Rules
from chargetrace.session import materialize
from chargetrace.sources.store import BatchTable, Snapshot

_MATCH_KEY = [*TRANSACTION_KEY, "shipment_id"]
_VALUE_COLUMNS = ["txn_date", "amount", "order_id", "memo", "flag_color", "match_count"]
# Columns that the memo job reads from lines, shipments and transactions, respectively.
_INPUT_COLUMNS = (
    ["line_id", "order_id", "order_date", "title", "item_total"],
    ["shipment_id", "order_id", "order_date", "total_charged"],
    ["txn_id", "txn_date", "amount", "account_name", "approved"],
)


def refresh_reconciliation(
    state_dir: str,
    lines: DataFrame,
    shipments: DataFrame,
    ledger: DataFrame,
    rules: Rules,
    cutoff: datetime | None = None,
) -> DataFrame:
    """Refresh ``result`` from rows loaded before ``cutoff`` (default: all) and return the latest refresh's changes.

    ``intake`` stores a digest of each owner's rows and the rules, and only owners whose digest changed are reprocessed.
    The diff is logged to ``changes`` and then merged. ``intake`` is written last as a checkpoint, with the cutoff and
    the change batch IDs. A restart first replays an interrupted run's logged changes, so none are lost or duplicated.
    """
    spark = ledger.sparkSession
    inputs = [
        table.select(*OWNER_KEY, "loaded_at", *columns)
        for table, columns in zip((lines, shipments, ledger), _INPUT_COLUMNS)
    ]
    checkpoint = Snapshot(spark, f"{state_dir}/intake")
    result = Snapshot(spark, f"{state_dir}/result")
    change_log = BatchTable(spark, f"{state_dir}/changes")
    if cutoff:
        inputs = [table.where(loaded_before(cutoff)) for table in inputs]
    is_first_run = not checkpoint.exists()
    if is_first_run:
        # Every owner will be processed, so materialize the inputs to share one scan between hashing and matching.
        inputs = [materialize(table) for table in inputs]
    current_digests = _compute_owner_digests(inputs, rules)
    stored_digests = current_digests.limit(0)
    committed_ids = range(0)
    if not is_first_run:
        stored_digests = checkpoint.read()
        committed_ids = range(
            *stored_digests.selectExpr(
                "zeroifnull(max(first_batch))", "zeroifnull(max(last_batch) + 1)"
            ).first()
        )

    uncommitted_ids = list(takewhile(change_log.has, count(committed_ids.stop)))
    if uncommitted_ids:
        _merge_changes(result, change_log.read(uncommitted_ids[-1]))
        # Invalidate the digests of owners in uncommitted batches, as their results no longer correspond to them.
        invalidated = change_log.read(*uncommitted_ids).selectExpr(
            *OWNER_KEY, "0L AS digest"
        )
        stored_digests = (
            stored_digests.join(invalidated, OWNER_KEY, "left_anti")
            .select(invalidated.columns)
            .union(invalidated)
        )
    changed_owners = materialize(
        find_changed_partitions(current_digests, stored_digests, OWNER_KEY)
    )
    if committed_ids and not uncommitted_ids and changed_owners.isEmpty():
        return _listed(change_log.read(*committed_ids))

    batch_ids = range(committed_ids.stop, committed_ids.stop + len(uncommitted_ids) + 1)
    # False positives are harmless: the owner passes the filter in every table, so rematching produces no diff.
    bloom_filter = materialize(build_bloom_filter(changed_owners, OWNER_KEY))
    lines, shipments, ledger = (
        apply_bloom_filter(table, bloom_filter, OWNER_KEY).drop("loaded_at")
        for table in inputs
    )
    # The memo job scans lines and charges several times, so materialize the changed owners' rows.
    pending = materialize(pending_charges(ledger, rules.account_pattern))
    new_matches = reconcile_memos(
        lines if is_first_run else materialize(lines), shipments, pending, rules
    )
    old_matches = (
        apply_bloom_filter(result.read(), bloom_filter, OWNER_KEY)
        if result.exists()
        else new_matches.limit(0)
    )
    change_log.add(_diff_matches(old_matches, new_matches), batch_ids[-1])
    _merge_changes(result, change_log.read(batch_ids[-1]))
    high_watermark = (
        moment(cutoff) if cutoff else F.expr("last_loaded_at + INTERVAL 1 MICROSECOND")
    )
    metadata = {
        "cutoff": high_watermark,
        "first_batch": F.lit(batch_ids[0]),
        "last_batch": F.lit(batch_ids[-1]),
    }
    checkpoint.upsert(changed_owners.withColumns(metadata), OWNER_KEY)
    return _listed(change_log.read(*batch_ids))


def _compute_owner_digests(inputs: list[DataFrame], rules: Rules) -> DataFrame:
    rules_col = F.lit(
        repr((rules.account_pattern, rules.margin_days, rules.memo_units))
    ).alias("rules")
    return compute_partition_digests(
        OWNER_KEY, *(table.select("*", rules_col) for table in inputs)
    )


def _merge_changes(result: Snapshot, changes: DataFrame) -> None:
    """Apply logged inserts, updates and deletes to ``result`` idempotently."""
    merged = changes.where("new IS NOT NULL").select(*_MATCH_KEY, "new.*")
    if result.exists():
        join_key = F.struct(*_MATCH_KEY).alias("match")
        unchanged = (
            result.read()
            .select("*", join_key)
            .join(changes.select(join_key), "match", "left_anti")
        )
        merged = merged.unionByName(unchanged.drop("match"))
    result.replace(merged)


def _diff_matches(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ``old`` and ``new`` values of each added, removed or changed match."""
    join_key = F.struct(*_MATCH_KEY).alias("match")
    values = F.struct(*_VALUE_COLUMNS)
    joined = old.select(join_key, values.alias("old")).join(
        new.select(join_key, values.alias("new")), "match", "full"
    )
    return joined.where("old IS DISTINCT FROM new").select("match.*", "old", "new")


def _listed(changes: DataFrame) -> DataFrame:
    """Collapse consecutive change batches into the net change per match."""
    aggregations = [
        F.min_by("old", "batch_id").alias("old"),
        F.max_by("new", "batch_id").alias("new"),
    ]
    net_changes = (
        changes.groupBy(*_MATCH_KEY)
        .agg(*aggregations)
        .where("old IS DISTINCT FROM new")
    )
    kind = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .otherwise("changed")
    )
    output_fields = [
        (side, name) for name in ("memo", "match_count") for side in ("old", "new")
    ]
    values = [F.col(side)[name].alias(f"{side}_{name}") for side, name in output_fields]
    return net_changes.select(*_MATCH_KEY, kind.alias("change_kind"), *values)
