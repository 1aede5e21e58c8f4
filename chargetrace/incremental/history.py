"""Maintain the latest version of each order from overlapping, out-of-order downloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargetrace.keys import FILE_KEY, ORDER_KEY
from chargetrace.operators.downloads import get_order_versions, parse_typed_records
from chargetrace.sources.reports import FILE_RECENCY_COLUMNS, ITEMS
from chargetrace.sources.store import BatchTable, Snapshot


def get_latest_versions(table: BatchTable) -> DataFrame:
    """Return each order's version from its latest file, with ``file_count`` and ``first_seen_at``.

    ``table`` holds the output of ``get_order_versions``. Load order and duplicate loads do not affect the result.
    """
    versions = table.read().drop("batch_id")
    merged = versions.groupBy(*ORDER_KEY).agg(
        F.max_by(
            F.struct(*versions.drop(*ORDER_KEY).columns),
            F.struct(*FILE_RECENCY_COLUMNS),
        ).alias("newest"),
        F.count_distinct("file_id").alias("file_count"),
        F.min("modified_at").alias("first_seen_at"),
    )
    return merged.select(*ORDER_KEY, "newest.*", "file_count", "first_seen_at")


def merge_report_history(
    state_dir: str, files: DataFrame, num_batches: int = 2
) -> DataFrame:
    """Merge item reports into the ``history`` table and return it. A newer file replaces all lines of an order.

    New files are parsed in ``num_batches`` batches. Each batch writes its orders to ``versions`` and then records its
    files in ``loaded_files``, so a restart reprocesses at most one batch.
    """
    spark = files.sparkSession
    versions = BatchTable(spark, f"{state_dir}/versions")
    loaded = BatchTable(spark, f"{state_dir}/loaded_files")
    new_files = (
        files.join(loaded.read(), FILE_KEY, "left_anti") if loaded.next_id() else files
    )
    first_id = versions.next_id()
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("record_no", "order_date", "title", "item_total"))
    ).alias("lines")
    for batch_index in range(num_batches):
        batch = new_files.where(
            F.pmod(F.hash("file_id"), F.lit(num_batches)) == batch_index
        )
        versions.add(
            get_order_versions(parse_typed_records(batch, ITEMS), sorted_lines),
            first_id + batch_index,
        )
        loaded.add(batch.select(*FILE_KEY), first_id + batch_index)

    lines = get_latest_versions(versions).select(
        "*", F.posexplode("lines").alias("place", "line")
    )
    lines = lines.select(
        *ORDER_KEY,
        (F.col("place") + 1).alias("line_no"),
        "file_id",
        "line.*",
        "file_count",
    )
    return Snapshot(spark, f"{state_dir}/history").replace(lines)
