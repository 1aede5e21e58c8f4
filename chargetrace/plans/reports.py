"""Query plans that load and validate shop reports. ``chargetrace.jobs.ingest`` writes the output and quarantine tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargetrace.operators import downloads, quality, readiness
from chargetrace.operators.normalize import money_to_decimal, parse_dates
from chargetrace.sources.reports import ITEMS, ORDERS
from chargetrace.sources.tables import Source, Tables

_RECORD_COLUMNS = ["file_id", "record_no", "owner_id"]
_SHIPMENT_COLUMNS = [
    "order_id",
    "order_date",
    "shipment_date",
    "subtotal",
    "shipping_charge",
    "total_promotions",
    "tax_charged",
    "total_charged",
]


def read_item_reports(spark: SparkSession, source: Source) -> DataFrame:
    """Load all downloaded item reports into one typed table of line items, retaining each record's position in its file."""
    records = downloads.parse_typed_records(Tables(spark, source).files, ITEMS)
    return records.select(
        *_RECORD_COLUMNS, "order_date", "order_id", "title", "item_total"
    )


def read_order_reports(spark: SparkSession, source: Source) -> DataFrame:
    """Load all downloaded order reports into one typed table of shipments."""
    return downloads.parse_typed_records(
        Tables(spark, source).files, ORDERS, all_cells=True
    ).select(*_RECORD_COLUMNS, *_SHIPMENT_COLUMNS)


def load_all_report_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Load every cell of every downloaded report, normalising headers and parsing amounts and dates."""
    return downloads.parse_typed_cells(Tables(spark, source).files, "snake")


def type_item_report(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the item report for display, converting amounts to decimals and date strings to dates."""
    return parse_dates(
        money_to_decimal(Tables(spark, source).read("item_report"))
    ).select(
        "line_id",
        "owner_id",
        "order_id",
        "order_date",
        "title",
        "item_subtotal",
        "item_subtotal_tax",
        "item_total",
    )


def type_order_report(spark: SparkSession, source: Source) -> DataFrame:
    """Parse the order report for matching, converting amounts to ledger milliunits and date strings to dates."""
    return Tables(spark, source).shipments.select(
        "shipment_id", "owner_id", *_SHIPMENT_COLUMNS
    )


def latest_snapshot(spark: SparkSession, source: Source) -> DataFrame:
    """Select each owner's latest download under three file name rules: any CSV, period prefix and exact name format."""
    return downloads.latest_snapshot(Tables(spark, source).files)


def snapshot_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether each owner's latest reports are usable, stale, truncated or selected by a tie-break."""
    return readiness.audit_snapshots(Tables(spark, source).files)


def normalize_columns(spark: SparkSession, source: Source) -> DataFrame:
    """List each report column in four naming styles with its type, to detect schema drift across downloads."""
    return downloads.extract_header_names(Tables(spark, source).files)


def report_file_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Validate each download: classify it, count malformed or unparseable records and detect duplicate files."""
    return downloads.audit_files(Tables(spark, source).files)


def report_row_rejects(spark: SparkSession, source: Source) -> DataFrame:
    """List missing or unparseable values in the loaded reports that would silently break matching."""
    tables = Tables(spark, source)
    item_rejects, order_rejects = (
        quality.find_invalid_cells(tables.read(table), kind).select(
            F.lit(table).alias("source_table"), "*"
        )
        for table, kind in (("item_report", ITEMS), ("order_report", ORDERS))
    )
    return item_rejects.unionByName(order_rejects)


def report_coverage_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Find the runs of days that an owner's downloads do and do not cover, so that gaps can be fetched again."""
    return downloads.compute_coverage_intervals(Tables(spark, source).files)


def report_revisions(spark: SparkSession, source: Source) -> DataFrame:
    """Find orders whose line items changed between downloads, making their existing memos stale."""
    return downloads.find_order_revisions(Tables(spark, source).files)
