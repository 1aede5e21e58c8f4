"""Summarise an order's lines as memo text.

A memo lists every line of its order, so it is built from one collected array per order. Only each line's truncated
title and amount are shuffled, which keeps the array about as small as the memo itself.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargetrace.functions.evaluation import evaluate_once
from chargetrace.functions.money import currency_text, milliunit_text, total
from chargetrace.functions.text import is_blank, quoted, truncate_title
from chargetrace.keys import DATED_ORDER_KEY, ORDER_KEY
from chargetrace.operators.normalize import convert_amounts
from chargetrace.operators.skew import OrderedGroups, has_hot_key, skew_join

# Number of title characters shown in memos and digests.
MEMO_TITLE_WIDTH = 35
DIGEST_TITLE_WIDTH = 50

# Memo templates, formatted with the line count, amounts and titles.
LIST_MEMO = "(%d): [%s] -- [%s]"
BRACKETED_MEMO = "(%d): [%s]; [%s]"
FLAT_MEMO = "(%d) %s; %s"
COUNT_MEMO = "(%d items)"

_AMOUNT_FORMATTERS = {"currency": currency_text, "milliunits": milliunit_text}


def shorten_titles(lines: DataFrame, width: int = MEMO_TITLE_WIDTH) -> DataFrame:
    """Add ``short_title``, the truncated title used in memos."""
    return lines.withColumn("short_title", truncate_title("title", width))


def summarize_items(
    lines: DataFrame, *extra_aggs: Column, width: int = MEMO_TITLE_WIDTH
) -> DataFrame:
    """Aggregate ``item_count``, ``item_total``, ``amounts`` and ``titles`` arrays and ``extra_aggs`` per dated order."""
    return _collect_order_lines(
        lines,
        width,
        F.col("item_total"),
        total("item_total").alias("item_total"),
        *extra_aggs
    )


def number_items(lines: DataFrame) -> DataFrame:
    """Like ``summarize_items``, but keep one row per line, numbered by ``item_no``, so no order must fit in one task."""
    dated_lines = shorten_titles(_filter_dated_lines(lines)).withColumnRenamed(
        "item_total", "amount"
    )
    totals = dated_lines.groupBy(*DATED_ORDER_KEY).agg(
        F.count("*").alias("item_count"), total("amount").alias("item_total")
    )
    line_details = dated_lines.select(
        *DATED_ORDER_KEY, "line_id", "short_title", "amount"
    )
    numbered = (
        OrderedGroups.of(
            line_details, DATED_ORDER_KEY, ["line_id"], has_hot_key(lines, ORDER_KEY)
        )
        .number("item_no")
        .rows
    )
    return skew_join(numbered, totals, DATED_ORDER_KEY)


def concat_items(lines: DataFrame, separator: str = "; ") -> DataFrame:
    """Return ``item_count`` per dated order, with ``amounts`` and ``titles`` as delimited strings.

    ``item_total`` must still be the report's raw string, which is shown without reformatting.
    """
    raw_amount = F.when(is_blank("item_total"), "NA").otherwise(F.trim("item_total"))
    summaries = _collect_order_lines(lines, MEMO_TITLE_WIDTH, raw_amount)
    return summaries.withColumns(
        {name: F.array_join(name, separator) for name in ("amounts", "titles")}
    )


def memo_list(summaries: DataFrame, units: str = "currency") -> DataFrame:
    """Add a memo like ``(2): [12.5, 3.0] -- ['Pan...', 'Lid...']``; single-line orders use only the short title.

    With ``units="milliunits"`` the amounts are formatted as ``[-12500, -3000]``.
    """
    amounts = F.array_join(F.transform("amounts", _AMOUNT_FORMATTERS[units]), ", ")
    titles = F.array_join(F.transform("titles", quoted), ", ")
    multi_item_memo = F.format_string(LIST_MEMO, "item_count", amounts, titles)
    return summaries.withColumn(
        "memo",
        F.when(F.col("item_count") > 1, multi_item_memo).otherwise(F.get("titles", 0)),
    )


def with_bracketed_memo(concatenated: DataFrame) -> DataFrame:
    """Add a memo like ``(2): [$12.50; $3.00]; [Pan...; Lid...]``; single-line orders use only the short title."""
    multi_item_memo = F.format_string(BRACKETED_MEMO, "item_count", "amounts", "titles")
    return concatenated.withColumn(
        "memo",
        F.when(F.col("item_count") > 1, multi_item_memo).otherwise(F.col("titles")),
    )


def with_flat_memo(summaries: DataFrame) -> DataFrame:
    """Add a memo like ``(2) 12.5; 3.0; Pan...; Lid...``."""
    amounts = F.array_join(F.transform("amounts", currency_text), "; ")
    return summaries.withColumn(
        "memo",
        F.format_string(FLAT_MEMO, "item_count", amounts, F.array_join("titles", "; ")),
    )


def with_count_memo(entries: DataFrame) -> DataFrame:
    """Add a memo like ``(2 items)`` from ``entry_count``; a single entry uses its full ``title``."""
    count_memo = F.format_string(COUNT_MEMO, "entry_count")
    return entries.withColumn(
        "memo", F.when(F.col("entry_count") > 1, count_memo).otherwise(F.col("title"))
    )


def list_memos(lines: DataFrame, units: str = "currency") -> DataFrame:
    """Build the summary and list memo for each dated order."""
    return memo_list(summarize_items(lines), units)


def bracketed_memos(dated_items: DataFrame) -> DataFrame:
    """Build the summary and bracketed memo for each dated order, from an item report with only its dates parsed."""
    return with_bracketed_memo(concat_items(dated_items))


def order_digest(lines: DataFrame) -> DataFrame:
    """Return each dated order's total in currency units and its flat memo."""
    digests = with_flat_memo(summarize_items(lines, width=DIGEST_TITLE_WIDTH))
    digests = digests.select(
        *DATED_ORDER_KEY, F.col("item_total").alias("order_total"), "memo"
    )
    return convert_amounts(digests, "currency", "order_total")


def attach_summaries(shipments: DataFrame, summaries: DataFrame) -> DataFrame:
    """Inner join shipments to their order summaries, dropping shipments whose order has no lines."""
    return skew_join(shipments, summaries, DATED_ORDER_KEY)


def attach_summaries_left(shipments: DataFrame, summaries: DataFrame) -> DataFrame:
    """Left join shipments to their order summaries, leaving nulls if the order has no lines."""
    return skew_join(shipments, summaries, DATED_ORDER_KEY, "left")


def with_order_memos(
    df: DataFrame,
    lines: DataFrame,
    build_memos: Callable[[DataFrame], DataFrame] = list_memos,
) -> DataFrame:
    """Add ``order_memo``, building memos only for the dated orders referenced in ``df``. ``df`` is read twice."""
    referenced_lines = _filter_dated_lines(lines).join(
        df.select(*DATED_ORDER_KEY).distinct(), DATED_ORDER_KEY, "left_semi"
    )
    return attach_summaries_left(
        df,
        build_memos(referenced_lines).select(
            *DATED_ORDER_KEY, F.col("memo").alias("order_memo")
        ),
    )


def get_dated_orders(lines: DataFrame) -> DataFrame:
    """Return the distinct keys of dated orders that have lines, and therefore a memo."""
    return _filter_dated_lines(lines).select(*DATED_ORDER_KEY).distinct()


def _filter_dated_lines(lines: DataFrame) -> DataFrame:
    return lines.withColumn("order_date", evaluate_once("order_date")).where(
        "order_id IS NOT NULL AND order_date IS NOT NULL"
    )


def _collect_order_lines(
    lines: DataFrame, width: int, amount: Column, *extra_aggs: Column
) -> DataFrame:
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("line_id", amount.alias("amount"), "short_title"))
    )
    return (
        shorten_titles(_filter_dated_lines(lines), width)
        .groupBy(*DATED_ORDER_KEY)
        .agg(
            F.count("*").alias("item_count"), *extra_aggs, sorted_lines.alias("listed")
        )
        .withColumns(
            {"amounts": F.col("listed.amount"), "titles": F.col("listed.short_title")}
        )
        .drop("listed")
    )
