"""Query plans that expose intermediate reconciliation results, for debugging the outcome of a charge."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargetrace.keys import (
    CHARGE_KEY,
    DATED_CHARGE_KEY,
    DATED_ORDER_KEY,
    LINE_KEY,
    ORDER_KEY,
    SHIPMENT_KEY,
    TRANSACTION_KEY,
)
from chargetrace.operators import (
    combinations,
    filters,
    matching,
    memos,
    normalize,
    orders,
    reconcile,
    updates,
)
from chargetrace.plans.sides import (
    load_recent_charges_and_items,
    load_pending_charges_and_shipments,
)
from chargetrace.rules import DEFAULT_RULES, Rules
from chargetrace.session import new_work_dir
from chargetrace.sources import payloads, reports
from chargetrace.sources.tables import Source, Tables

_LISTING_COLUMNS = [*DATED_CHARGE_KEY, "account_name", "payee_name"]
_PAIR_COLUMNS = [*CHARGE_KEY, "shipment_id", "order_id", "match_count"]
_MATCH_COLUMNS = [*TRANSACTION_KEY, "shipment_id"]


def read_report(spark: SparkSession, source: Source) -> DataFrame:
    """Merge all item downloads into one raw, untyped report, taking each order from its latest file."""
    item_files = reports.filter_reports(Tables(spark, source).files, reports.ITEMS)
    return reports.merge_report_rows(item_files, reports.ITEMS, reports.ITEMS.cells)


def money_to_milliunits(spark: SparkSession, source: Source) -> DataFrame:
    """Convert the item report's amounts to ledger milliunits."""
    lines = normalize.money_to_milliunits(Tables(spark, source).read("item_report"))
    return lines.select(*LINE_KEY, "item_subtotal", "item_subtotal_tax", "item_total")


def money_to_decimal(spark: SparkSession, source: Source) -> DataFrame:
    """Convert the order report's totals to decimal currency amounts."""
    shipments = normalize.money_to_decimal(Tables(spark, source).read("order_report"))
    return shipments.select(
        *SHIPMENT_KEY, "subtotal", "total_promotions", "total_charged"
    )


def parse_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct order date string in the item report with its parsed date and line count."""
    raw_date_counts = (
        Tables(spark, source)
        .read("item_report")
        .groupBy("order_date")
        .agg(F.count("*").alias("line_count"))
    )
    return normalize.parse_dates(
        raw_date_counts.select(
            F.col("order_date").alias("spelling"), "order_date", "line_count"
        )
    )


def convert_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Convert each transaction amount to spend in currency units."""
    return normalize.convert_amounts(Tables(spark, source).ledger, "currency").select(
        *DATED_CHARGE_KEY
    )


def ledger_since(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each owner's transactions since the start of their item report, less the configured margin."""
    tables = Tables(spark, source)
    return filters.filter_ledger_since(
        tables.ledger, filters.since_dates(tables.lines, rules.margin_days)
    ).select(*_LISTING_COLUMNS)


def trailing_days(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return line items ordered within the lookback window before the as-of date."""
    lines = Tables(spark, source).lines
    recent_lines = filters.filter_trailing_days(
        lines, "order_date", rules.as_of, rules.lookback_days, inclusive=False
    )
    return recent_lines.select(*LINE_KEY, "order_id", "order_date", "item_total")


def pending_charges(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the memo job's input: unapproved transactions on shop accounts."""
    return filters.pending_charges(
        Tables(spark, source).ledger, rules.account_pattern
    ).select(*_LISTING_COLUMNS)


def uncategorized_charges(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the split job's input: uncategorised transactions on shop accounts, excluding transfers."""
    return filters.uncategorized_charges(
        Tables(spark, source).ledger, rules.account_pattern
    ).select(*_LISTING_COLUMNS)


def non_transfer_charges(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the combination search's input: unapproved card transactions, excluding those with a transfer payee."""
    return filters.non_transfer_charges(
        Tables(spark, source).ledger, rules.card_account
    ).select(*_LISTING_COLUMNS)


def shorten_titles(spark: SparkSession, source: Source) -> DataFrame:
    """Return each line item's full title and the truncated title used in memos."""
    return memos.shorten_titles(Tables(spark, source).lines).select(
        *LINE_KEY, "title", "short_title"
    )


def summarize_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return the item lists used to build each order's memo, with one row per list position."""
    return memos.number_items(Tables(spark, source).lines).select(
        *DATED_ORDER_KEY,
        "item_count",
        "item_total",
        F.col("item_no").cast("int"),
        "short_title",
        "amount"
    )


def concat_items(spark: SparkSession, source: Source) -> DataFrame:
    """Concatenate each order's raw prices and truncated titles into delimited strings."""
    return memos.concat_items(
        normalize.parse_dates(Tables(spark, source).read("item_report"))
    )


def memo_flat(spark: SparkSession, source: Source) -> DataFrame:
    """Build each order's flat memo, with titles truncated to the same length as in other ledger memos."""
    summaries = memos.summarize_items(Tables(spark, source).lines)
    return memos.with_flat_memo(summaries).select(
        *DATED_ORDER_KEY, "item_count", "memo"
    )


def memo_count(spark: SparkSession, source: Source) -> DataFrame:
    """Return the parent transaction memo that the split job would write for each order."""
    tables = Tables(spark, source)
    first_splits = orders.build_splits(tables.lines, tables.shipments).where(
        F.col("split_no") <= 1
    )
    return first_splits.select(*ORDER_KEY, "order_total", "memo")


def attach_summaries(spark: SparkSession, source: Source) -> DataFrame:
    """Return the memo job's candidates: shipments whose order has line items, joined to the order memo."""
    tables = Tables(spark, source)
    summaries = memos.list_memos(tables.lines).select(
        *DATED_ORDER_KEY, F.col("memo").alias("order_memo")
    )
    return memos.attach_summaries(
        matching.shipment_candidates(tables.shipments), summaries
    )


def attach_summaries_left(spark: SparkSession, source: Source) -> DataFrame:
    """Return the date-band job's candidates: all shipments, left-joined to the memos of orders with line items."""
    tables = Tables(spark, source)
    summaries = memos.with_bracketed_memo(concat_items(spark, source))
    candidates = memos.attach_summaries_left(
        matching.shipment_candidates(tables.shipments), summaries
    )
    return candidates.select(*SHIPMENT_KEY, "order_id", "order_date", "amount", "memo")


def adjustment_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Build the order adjustment lines, calculated as shipping minus promotions."""
    adjustments = orders.build_adjustment_lines(
        orders.order_totals(Tables(spark, source).shipments)
    )
    return adjustments.select(*ORDER_KEY, "title", "item_total")


def items_with_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return line items eligible to become splits: those whose order exists in the order report."""
    tables = Tables(spark, source)
    lines = orders.join_order_lines(tables.lines, orders.order_totals(tables.shipments))
    return lines.select(*ORDER_KEY, "line_id", "title", "item_total")


def append_adjustments(spark: SparkSession, source: Source) -> DataFrame:
    """Union the line items and adjustment lines of all orders in the order report."""
    return orders.append_adjustments(
        items_with_orders(spark, source), adjustment_lines(spark, source)
    )


def match_amount_inner(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Inner-join pending charges to shipments on amount, before any date or line item filters."""
    return matching.match_amount_inner(
        *load_pending_charges_and_shipments(Tables(spark, source), rules)
    ).select(*_PAIR_COLUMNS)


def match_amount_left(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Left-join pending charges to shipments on amount, keeping unmatched charges."""
    return matching.match_amount_left(
        *load_pending_charges_and_shipments(Tables(spark, source), rules)
    ).select(*_PAIR_COLUMNS)


def match_amount_date_band(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Left-join pending charges to shipments on amount within the date band, keeping unmatched charges."""
    charges, candidates = load_pending_charges_and_shipments(
        Tables(spark, source), rules
    )
    return matching.match_amount_date_band(
        charges, candidates, rules.band_days, rules.band_days
    ).select(*_PAIR_COLUMNS)


def match_split_orders(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Match uncategorised charges to orders whose items and fees sum to the charge amount, keeping unmatched charges."""
    lines, shipments, ledger = Tables(spark, source).books
    charges = filters.uncategorized_charges(ledger, rules.account_pattern)
    return matching.match_split_orders(charges, lines, shipments).select(
        *CHARGE_KEY, "order_id", "match_count"
    )


def explain_charges(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find the combinations of recent items that sum to each recent charge, with one row per combination."""
    charges, recent_items = load_recent_charges_and_items(Tables(spark, source), rules)
    return combinations.explain_charges(
        charges, recent_items, rules.max_set_size
    ).select(*CHARGE_KEY, "line_ids", "line_count")


def annotate_matches(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the current and proposed memo for each of the memo job's match results."""
    matches = _memo_matches(Tables(spark, source), rules).withColumn(
        "old_memo", F.col("memo")
    )
    return updates.annotate_matches(matches, updates.NO_MATCH_MEMO).select(
        *_MATCH_COLUMNS, "old_memo", "memo"
    )


def flag_unmatched(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the current and proposed flag for each of the memo job's match results."""
    matches = _memo_matches(Tables(spark, source), rules).withColumn(
        "old_flag", F.col("flag_color")
    )
    return updates.flag_unmatched(matches).select(
        *_MATCH_COLUMNS, "old_flag", "flag_color"
    )


def reset_categories(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each charge's category before and after the date-band job clears it."""
    tables = Tables(spark, source)
    charges = reconcile.get_pending_in_order_period(
        tables.ledger, tables.shipments, rules.band_margin_days, rules.account_pattern
    )
    cleared = updates.reset_categories(
        charges.withColumn("old_category", F.col("category_name"))
    )
    return cleared.select(
        *TRANSACTION_KEY, "old_category", "category_id", "category_name"
    )


def project_updates(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the memo job's transaction updates, omitting the unchanged ``subtransactions`` column."""
    outcomes = reconcile.memo_outcomes(*Tables(spark, source).books, rules)
    return updates.project_updates(outcomes).drop("subtransactions")


def write_updates(
    spark: SparkSession, source: Source, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Write the memo job's updates to a shared working directory as JSON Lines and read them back."""
    return payloads.write_updates(
        project_updates(spark, source, rules), new_work_dir(spark, "updates")
    )


def _memo_matches(tables: Tables, rules: Rules) -> DataFrame:
    return reconcile.build_memo_matches(*tables.books, rules)
