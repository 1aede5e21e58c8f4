"""Reconciliation pipelines that turn typed lines, shipments and transactions into annotated charges.

Each pipeline first uses a narrow projection to find the candidates that match a charge. Memos or splits are built only
for those, and the fan-out join runs last, so its result is never shuffled.

The ``reconcile_*`` functions return every match. When only the outcome per charge is needed, ``memo_outcomes``
and ``build_split_outcomes`` compute it without generating the pairs.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargetrace.keys import AMOUNT_KEY, DATED_CHARGE_KEY, TRANSACTION_KEY
from chargetrace.operators import filters, matching, memos, orders, updates
from chargetrace.operators.skew import skew_join
from chargetrace.rules import Rules
from chargetrace.session import materialize


def get_memo_candidates(lines: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return the shipments of dated orders that have lines."""
    return memos.attach_summaries(
        matching.shipment_candidates(shipments), memos.get_dated_orders(lines)
    )


def get_pending_in_order_period(
    ledger: DataFrame, order_rows: DataFrame, margin_days: int, account_pattern: str
) -> DataFrame:
    """Return the pending charges from the period covered by ``order_date`` in ``order_rows``."""
    since_dates = filters.since_dates(order_rows, margin_days)
    return filters.filter_ledger_since(
        filters.pending_charges(ledger, account_pattern), since_dates
    )


def build_memo_join_inputs(
    lines: DataFrame, shipments: DataFrame, ledger: DataFrame, rules: Rules
) -> tuple[DataFrame, DataFrame]:
    """Return the memo job's charges and the candidates whose amount matches a pending charge."""
    pending = filters.pending_charges(ledger, rules.account_pattern)
    amounts = pending.select(*AMOUNT_KEY, F.lit(True).alias("sought")).distinct()
    candidates = materialize(
        skew_join(get_memo_candidates(lines, shipments), amounts, AMOUNT_KEY, "left")
    )
    charges = get_pending_in_order_period(
        ledger, candidates, rules.margin_days, rules.account_pattern
    )
    return charges, candidates.where("sought").drop("sought")


def apply_memo_or_flag(matches: DataFrame) -> DataFrame:
    """Set the order memo on matched rows, and a no-match memo and red flag on unmatched rows."""
    return updates.flag_unmatched(
        updates.annotate_matches(matches, updates.NO_MATCH_MEMO)
    )


def build_memo_matches(
    lines: DataFrame, shipments: DataFrame, ledger: DataFrame, rules: Rules
) -> DataFrame:
    """Return every match for each charge with its ``order_memo``, keeping unmatched charges."""
    charges, candidates = build_memo_join_inputs(lines, shipments, ledger, rules)
    return matching.match_amount_left(
        charges, candidates, _with_list_memos(candidates, lines, rules)
    )


def reconcile_memos(
    lines: DataFrame, shipments: DataFrame, ledger: DataFrame, rules: Rules
) -> DataFrame:
    """Annotate every pending charge with the memo of each shipment of equal amount, or a red flag if unmatched."""
    return apply_memo_or_flag(build_memo_matches(lines, shipments, ledger, rules))


def summarize_memo_matches(
    lines: DataFrame, shipments: DataFrame, ledger: DataFrame, rules: Rules
) -> DataFrame:
    """Return one unmodified row per ``reconcile_memos`` charge, with its ``match_count`` and a unique match's memo."""
    charges, candidates = build_memo_join_inputs(lines, shipments, ledger, rules)
    match_counts = matching.count_by_amount(candidates, "order_id", "order_date")
    return matching.join_match_counts(
        charges, _with_list_memos(match_counts, lines, rules)
    )


def memo_outcomes(
    lines: DataFrame, shipments: DataFrame, ledger: DataFrame, rules: Rules
) -> DataFrame:
    """Like ``reconcile_memos``, but return one row per charge. Ignore the memo and flag if ``match_count`` exceeds 1."""
    return apply_memo_or_flag(summarize_memo_matches(lines, shipments, ledger, rules))


def reconcile_matched_only(
    lines: DataFrame, shipments: DataFrame, ledger: DataFrame, rules: Rules
) -> DataFrame:
    """Add memos to pending charges that have a shipment of equal amount, leaving flags unchanged."""
    charges, candidates = build_memo_join_inputs(lines, shipments, ledger, rules)
    matches = matching.match_amount_inner(
        charges, candidates, _with_list_memos(candidates, lines, rules)
    )
    return updates.annotate_matches(matches)


def reconcile_date_band(
    dated_items: DataFrame, shipments: DataFrame, ledger: DataFrame, rules: Rules
) -> DataFrame:
    """Match pending charges on amount and date, flag those that get no memo, and clear every category.

    This memo format uses the raw price strings, so ``dated_items`` is the item report with only its dates parsed.
    """
    band = rules.band_days, rules.band_days
    pending = filters.pending_charges(ledger, rules.account_pattern)
    candidates = materialize(
        matching.filter_by_charge_band(
            matching.shipment_candidates(shipments), pending, *band
        )
    )
    charges = get_pending_in_order_period(
        ledger, shipments, rules.band_margin_days, rules.account_pattern
    )
    candidates_with_memos = memos.with_order_memos(
        candidates, dated_items, memos.bracketed_memos
    )
    matches = matching.match_amount_date_band(
        charges, candidates, *band, candidates_with_memos
    )
    return updates.reset_categories(
        updates.flag_unmatched(updates.annotate_matches(matches))
    )


def get_charges_to_split(
    ledger: DataFrame, lines: DataFrame, rules: Rules
) -> DataFrame:
    """Return the uncategorized charges from the period covered by the item report."""
    uncategorized = filters.uncategorized_charges(ledger, rules.account_pattern).select(
        *DATED_CHARGE_KEY
    )
    return filters.filter_ledger_since(
        uncategorized, filters.since_dates(lines, rules.margin_days)
    )


def reconcile_splits(
    lines: DataFrame, shipments: DataFrame, ledger: DataFrame, rules: Rules
) -> DataFrame:
    """Annotate every uncategorized charge with the splits of each order of equal total, or a red flag if unmatched."""
    uncategorized = filters.uncategorized_charges(ledger, rules.account_pattern)
    candidates = materialize(
        matching.filter_by_charge_amounts(
            matching.order_candidates(lines, shipments), uncategorized
        )
    )
    splits = orders.expand_to_splits(candidates, lines).withColumnRenamed(
        "memo", "order_memo"
    )
    matches = matching.match_amount_left(
        get_charges_to_split(ledger, lines, rules), candidates, splits
    )
    return updates.flag_unmatched(updates.annotate_matches(matches)).fillna(
        0, ["split_no"]
    )


def build_split_outcomes(
    lines: DataFrame, shipments: DataFrame, ledger: DataFrame, rules: Rules
) -> DataFrame:
    """Return one row per ``reconcile_splits`` charge, with ``match_count`` and a unique match's order and adjustment."""
    charges = get_charges_to_split(ledger, lines, rules)
    candidates = matching.order_candidates(lines, shipments)
    return materialize(
        matching.count_matches(charges, candidates, "order_id", "adjustment")
    )


def split_patches(outcomes: DataFrame, lines: DataFrame) -> DataFrame:
    """Build a patch (memo, nested splits and flag) for each unambiguous row of ``build_split_outcomes``."""
    charge_columns = [*TRANSACTION_KEY, "match_count"]
    itemized = orders.nest_entries(
        orders.expand_order_entries(outcomes, lines), *charge_columns
    )
    unmatched = outcomes.where(F.col("match_count") == 0).select(*charge_columns)
    charges_to_patch = itemized.withColumnRenamed("memo", "order_memo").unionByName(
        unmatched, allowMissingColumns=True
    )
    return updates.project_updates(
        updates.flag_unmatched(updates.annotate_matches(charges_to_patch)), "patch"
    )


def _with_list_memos(df: DataFrame, lines: DataFrame, rules: Rules) -> DataFrame:
    return memos.with_order_memos(
        df, lines, partial(memos.list_memos, units=rules.memo_units)
    )
