"""Streaming ingestion of the shop's order and item reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargetrace.functions.money import total
from chargetrace.incremental.history import get_latest_versions
from chargetrace.keys import DATED_ORDER_KEY
from chargetrace.operators.downloads import get_order_versions, parse_typed_records
from chargetrace.operators.memos import MEMO_TITLE_WIDTH, memo_list, summarize_items
from chargetrace.operators.normalize import type_report
from chargetrace.operators.skew import skew_join
from chargetrace.sources.reports import ORDERS, get_malformed_records, filter_reports
from chargetrace.sources.store import BatchTable
from chargetrace.streaming.feeds import Feeds
from chargetrace.streaming.logs import DayLog, collect_nearby_days

_LINE_LOG_SCHEMA = (
    "owner_id long, order_id string, order_date date, line_id long, title string, item_total long,"
    " loaded_at timestamp_ntz"
)


def ingest_order_reports(feeds: Feeds, folder: str) -> None:
    """Append each report's order versions to ``orders``, routing malformed records to ``quarantine``."""
    orders_table = BatchTable(feeds.spark, f"{folder}/orders")
    quarantine_table = BatchTable(feeds.spark, f"{folder}/quarantine")

    def process_batch(files: DataFrame, batch_id: int) -> None:
        quarantine_table.add(
            get_malformed_records(filter_reports(files, ORDERS)), batch_id
        )
        versions = get_order_versions(
            parse_typed_records(files, ORDERS),
            F.min("order_date").alias("order_date"),
            F.count("*").alias("shipment_count"),
            total("total_charged").alias("total_charged"),
        )
        orders_table.add(versions, batch_id)

    feeds.drain(
        folder,
        orders=feeds.read("report_files").writeStream.foreachBatch(process_batch),
    )


def read_current_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per order, taken from its latest report."""
    return get_latest_versions(BatchTable(spark, f"{folder}/orders"))


def track_order_memos(feeds: Feeds, folder: str) -> None:
    """Append each batch to the ``lines`` log and recompute ``order_memos`` for the affected orders only."""
    line_log = DayLog(feeds.spark, f"{folder}/lines", "order_date", _LINE_LOG_SCHEMA)
    memos_table = BatchTable(feeds.spark, f"{folder}/order_memos")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        affected_orders = (
            line_log.add(batch, batch_id).select(*DATED_ORDER_KEY).distinct()
        )
        lines = skew_join(
            line_log.on_days(collect_nearby_days(affected_orders, "order_date")),
            affected_orders,
            DATED_ORDER_KEY,
            "left_semi",
        )
        load_count = (
            F.size(F.collect_set("loaded_at")).cast("bigint").alias("load_count")
        )
        memos = memo_list(
            summarize_items(
                lines, load_count, F.max("loaded_at").alias("last_loaded_at")
            )
        )
        memos = memos.select(
            *DATED_ORDER_KEY,
            "item_count",
            "item_total",
            "memo",
            "load_count",
            "last_loaded_at",
        )
        memos_table.add(memos, batch_id)

    line_stream = type_report(feeds.read("item_report")).withColumn(
        "title", F.substring("title", 1, MEMO_TITLE_WIDTH)
    )
    line_stream = line_stream.select(
        *DATED_ORDER_KEY, "line_id", "title", "item_total", "loaded_at"
    )
    feeds.drain(folder, order_memos=line_stream.writeStream.foreachBatch(process_batch))


def read_order_memos(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest memo for each order."""
    return BatchTable(spark, f"{folder}/order_memos").newest(DATED_ORDER_KEY)
