"""Order-level queries over the item and shipment reports."""

from pyspark.sql import DataFrame, SparkSession

from chargetrace.keys import DATED_ORDER_KEY
from chargetrace.operators import memos, orders
from chargetrace.operators.normalize import parse_dates
from chargetrace.sources.tables import Source, Tables


def memo_list(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise each order in the memo job's format: item count, amounts and short titles in file order."""
    return memos.list_memos(Tables(spark, source).lines).select(
        *DATED_ORDER_KEY, "item_count", "item_total", "memo"
    )


def memo_bracketed(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise each order in the date-band job's format: raw prices and short titles, in brackets."""
    return memos.bracketed_memos(parse_dates(Tables(spark, source).read("item_report")))


def order_digest(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise each order in one human-readable row: date, total in currency units and a flat memo."""
    return memos.order_digest(Tables(spark, source).lines)


def order_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Sum each order's shipments and derive a single adjustment for fees, promotions and coupons."""
    return orders.order_totals(Tables(spark, source).shipments)


def build_splits(spark: SparkSession, source: Source) -> DataFrame:
    """Itemise each order as ledger splits: its line items in file order, followed by its adjustment."""
    tables = Tables(spark, source)
    return orders.build_splits(tables.lines, tables.shipments)


def order_balance_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check that each order's items and fees sum to the amount charged, and find orders present in only one report."""
    tables = Tables(spark, source)
    return orders.check_order_balances(tables.lines, tables.shipments)


def allocate_fees(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each order's fees and promotions to its items pro rata by price, preserving the exact milliunit total."""
    tables = Tables(spark, source)
    return orders.allocate_fees(tables.lines, tables.shipments)
