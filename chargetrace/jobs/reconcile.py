"""Jobs that produce ledger updates.

They write ``updates`` (JSON documents for the ledger service, one per line), ``batches`` (the same documents as a
table, with their owner) and ``held`` (charges with multiple matches, held for manual review).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargetrace.jobs.run import Run
from chargetrace.keys import CHARGE_KEY, OWNER_KEY
from chargetrace.operators import (
    catch_up,
    downloads,
    filters,
    gift_cards,
    partial_charges,
    reconcile,
    replay,
    updates,
)
from chargetrace.operators.normalize import parse_dates
from chargetrace.operators.skew import has_hot_key
from chargetrace.session import materialize
from chargetrace.sources import payloads, reports
from chargetrace.sources.reports import ITEMS, ORDERS
from chargetrace.sources.responses import failed_responses
from chargetrace.sources.store import write_once


def reconcile_memos(run: Run) -> DataFrame:
    """Add a memo or flag to every pending card charge, and write a preview of the updates."""
    books = run.tables.books
    run.report["loaded"] = {
        name: df.count()
        for name, df in zip(("lines", "shipments", "transactions"), books)
    }
    return _publish_memos(run, reconcile.memo_outcomes(*books, run.rules))


def reconcile_matched_only(run: Run) -> DataFrame:
    """Add memos to pending charges that match an order, leaving flags and unmatched charges unchanged."""
    match_summary = reconcile.summarize_memo_matches(*run.tables.books, run.rules)
    return _publish_memos(
        run, updates.annotate_matches(match_summary.where(F.col("match_count") > 0))
    )


def reconcile_date_band(run: Run) -> DataFrame:
    """Match pending charges on amount and date, and write all result rows to ``matches`` as JSON."""
    items = parse_dates(run.tables.read("item_report"))
    matches = reconcile.reconcile_date_band(
        items, run.tables.shipments, run.tables.ledger, run.rules
    )
    matches = materialize(matches.drop("order_memo", "loaded_at"))
    run.publish("matches", matches, "json")
    _publish_updates(run, updates.project_updates(matches), matches)
    return matches


def reconcile_splits(run: Run) -> DataFrame:
    """Convert uncategorised card charges into itemised splits, and flag those without a matching order.

    Returns the written documents or, in a dry run, one row per split.
    """
    documents = build_payloads(run)
    return run.query("reconcile_splits") if run.dry_run else documents


def build_payloads(run: Run) -> DataFrame:
    """Write the split job's updates as documents with id, memo, flag and nested splits, batched by owner."""
    outcomes = reconcile.build_split_outcomes(*run.tables.books, run.rules)
    return _publish_updates(
        run, reconcile.split_patches(outcomes, run.tables.lines), outcomes
    )


def itemise_partial_charges(run: Run) -> DataFrame:
    """Itemise charges that cover one shipment of an order, and write the rest to ``review`` with a reason.

    Returns one row per split.
    """
    outcomes = materialize(
        partial_charges.itemise_partial_charges(*run.tables.books, run.rules)
    )
    _publish_itemised(run, partial_charges.split_patches(outcomes), outcomes)
    return partial_charges.split_rows(outcomes)


def itemise_gift_charges(run: Run) -> DataFrame:
    """Itemise charges for orders partly paid by gift card, and write the rest to ``review`` with a reason.

    Returns one row per split.
    """
    result = gift_cards.itemise_gift_charges(
        *run.tables.books, run.tables.gift_payments, run.rules
    )
    _publish_itemised(run, result.split_patches(), result.outcomes)
    return result.split_rows()


def reconcile_landed_files(run: Run) -> DataFrame:
    """Run the memo job on each owner's latest downloads and ledger response, resuming if interrupted.

    Each input is parsed once and cached in ``loaded``, keyed by a fingerprint of the landed data. A restart reuses the
    cache unless data has been added or corrected since.
    """
    files = run.tables.files
    responses = run.tables.responses
    files_fingerprint = _compute_fingerprint(files)
    responses_fingerprint = _compute_fingerprint(responses)
    lines = _load_once(
        run, "lines", files_fingerprint, downloads.get_latest_report_rows(files, ITEMS)
    )
    shipments = _load_once(
        run,
        "shipments",
        files_fingerprint,
        downloads.get_latest_report_rows(files, ORDERS),
    )
    ledger = _load_once(
        run,
        "transactions",
        responses_fingerprint,
        downloads.get_latest_ledger(responses),
    )

    latest_reports = reports.get_latest_reports(files, ITEMS).unionByName(
        reports.get_latest_reports(files, ORDERS)
    )
    run.publish("quarantine", reports.get_malformed_records(latest_reports))
    run.publish("skipped_owners", downloads.find_owners_missing_input(files, responses))
    return _publish_memos(
        run, reconcile.memo_outcomes(lines, shipments, ledger, run.rules)
    )


def backfill_ledger_updates(run: Run) -> DataFrame:
    """Run the memo job over all downloads and responses in one batch, and send updates with all fetched fields.

    Unusable inputs are written to ``skipped_files``, ``quarantine`` and ``failed_responses``.
    """
    files = run.tables.files
    responses = run.tables.responses
    run.publish("skipped_files", reports.filter_non_report_files(files))
    run.publish(
        "quarantine",
        reports.get_malformed_records(reports.filter_reports(files, ITEMS, ORDERS)),
    )
    run.publish("failed_responses", failed_responses(responses))
    outcomes = materialize(catch_up.backfill_outcomes(files, responses, run.rules))
    run.send(
        payloads.build_documents(
            outcomes.where("update_json IS NOT NULL"), run.rules.payload_size
        )
    )
    run.publish("held", updates.get_ambiguous_charges(outcomes), skip_empty=True)
    return outcomes


def replay_memo_runs(run: Run) -> DataFrame:
    """Replay the memo job for every ledger fetch, write the ``run_log``, and send each charge's latest update.

    Fetches made before both of the owner's reports were available are written to ``skipped_runs``. No state is kept
    between replays, so rule changes and late or corrected inputs always take effect.
    """
    files = run.tables.files
    responses = run.tables.responses
    runs = materialize(replay.build_memo_runs(files, responses))
    run_log = materialize(replay.replay_runs(runs, files, responses, run.rules))
    run.publish("skipped_runs", replay.get_skipped_runs(runs))
    latest_updates = updates.project_updates(replay.get_last_sent_updates(run_log))
    run.send(
        payloads.build_payloads(
            latest_updates, run.rules.payload_size, has_hot_key(run_log, OWNER_KEY)
        )
    )
    return run.publish("run_log", run_log.select(*replay.LOG_COLUMNS))


def rebase_memo_updates(run: Run) -> DataFrame:
    """Send the memo job's changes that do not overwrite an owner's edit, and write the rest to ``conflicts``."""
    fields = materialize(run.query("rebase_memo_updates"))
    run.send(
        payloads.build_documents(
            catch_up.build_field_patches(fields), run.rules.payload_size
        )
    )
    run.publish("conflicts", fields.where(F.col("resolution") == "conflict"))
    return fields


def reconcile_cascade(run: Run) -> DataFrame:
    """Try all matching methods on each pending charge, and write those without exactly one candidate to ``review``."""
    methods = run.publish("methods", run.query("reconcile_cascade"))
    run.publish("review", methods.where(F.col("candidate_count") != 1))
    return methods


def _publish_memos(run: Run, outcomes: DataFrame) -> DataFrame:
    outcomes = materialize(outcomes)
    patches = updates.project_updates(outcomes)
    _publish_updates(run, patches, outcomes)
    run.publish("preview", filters.review_view(patches), skip_empty=True)
    return patches


def _publish_updates(run: Run, patches: DataFrame, outcomes: DataFrame) -> DataFrame:
    documents = run.send(
        payloads.build_payloads(
            patches, run.rules.payload_size, has_hot_key(outcomes, OWNER_KEY)
        )
    )
    run.publish("held", updates.get_ambiguous_charges(outcomes), skip_empty=True)
    return documents


def _publish_itemised(run: Run, patches: DataFrame, outcomes: DataFrame) -> None:
    run.send(
        payloads.build_payloads(
            patches, run.rules.payload_size, has_hot_key(outcomes, OWNER_KEY)
        )
    )
    run.publish(
        "review", outcomes.where("outcome != 'itemised'").select(*CHARGE_KEY, "outcome")
    )


def _compute_fingerprint(df: DataFrame) -> str:
    hashes = df.select(F.xxhash64(*df.columns).alias("hash")).distinct()
    count, digest = hashes.agg(F.count("*"), F.hex(F.bit_xor("hash"))).first()
    return f"{count}x{digest or 0}"


def _load_once(run: Run, name: str, fingerprint: str, rows: DataFrame) -> DataFrame:
    if run.dry_run:
        return rows
    path = f"{run.output}/loaded/{name}/{fingerprint}"
    run.report.setdefault("reused", {})[name] = not write_once(rows, path)
    return run.tables.spark.read.schema(rows.schema).parquet(path)
