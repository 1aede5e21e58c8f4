"""Read inputs as streams and replay stored tables as streaming sources."""

import time
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from chargetrace.operators.skew import get_parallelism
from chargetrace.session import settings, new_work_dir
from chargetrace.sources.folders import Folder
from chargetrace.sources.schemas import TABLE_SCHEMAS, to_ddl
from chargetrace.sources.store import BatchTable
from chargetrace.sources.tables import Inputs, Tables

# Each table's arrival timestamp column and the ID column used as a tiebreaker.
ARRIVAL_ORDER = {
    "item_report": ("loaded_at", "line_id"),
    "order_report": ("loaded_at", "shipment_id"),
    "ledger_txns": ("loaded_at", "txn_id"),
    "report_files": ("modified_at", "file_id"),
    "ledger_responses": ("fetched_at", "response_id"),
    "ledger_edits": ("received_at", "edit_id"),
}
DEFAULT_FILES_PER_BATCH = 1000
# Minimum input size per task when replaying a stored table.
_MIN_TASK_BYTES = 1024**2
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class Feeds:
    """Streaming sources: each table's landing folder and micro-batch file limit, plus the number of state partitions."""

    spark: SparkSession
    inputs: Inputs
    files_per_batch: Mapping[str, int] = field(default_factory=dict)
    partitions: int | None = None

    def read(self, table: str) -> DataFrame:
        """Read an input table as a stream with its declared schema."""
        max_files = self.files_per_batch.get(table, DEFAULT_FILES_PER_BATCH)
        reader = self.spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table])).option(
            "maxFilesPerTrigger", max_files
        )
        path = self.inputs.path(table)
        # The file source requires a folder or a glob, so pass a single file as a glob that matches only that file.
        return reader.parquet(
            f"{path[:-1]}[{path[-1]}]" if Folder(self.spark, path).is_file() else path
        )

    def drain(self, folder: str, **writers: DataStreamWriter) -> None:
        """Run the named queries concurrently until all available files are processed, checkpointing under ``folder``."""
        queries = []
        try:
            # A query copies the session config when it starts, so the override is only needed during startup.
            with settings(
                self.spark,
                {_SHUFFLE_PARTITIONS: str(self.partitions)} if self.partitions else {},
            ):
                for name, writer in writers.items():
                    writer = writer.option(
                        "checkpointLocation", f"{folder}/progress/{name}"
                    )
                    queries.append(writer.trigger(availableNow=True).start())
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()


def replay_as_feeds(tables: Tables, *names: str, batches: int = 3) -> Feeds:
    """Copy stored tables to landing folders in arrival order, so a streaming job can replay historical data."""
    spark = tables.spark
    landing_dir = new_work_dir(spark, "replay")
    files_per_batch = {}
    for name in names:
        stored_bytes = Folder(spark, tables.inputs.path(name)).size()
        files_per_batch[name] = min(
            get_parallelism(spark), 1 + stored_bytes // _MIN_TASK_BYTES
        )
        folder = Folder(spark, Inputs(landing_dir).path(name))
        range_partitioned = tables.read(name).repartitionByRange(
            batches * files_per_batch[name], *ARRIVAL_ORDER[name]
        )
        range_partitioned.write.parquet(folder.path)
        # The file source orders files by modification time. Set it explicitly, since write tasks finish in any order.
        part_files = folder.glob("part-*")
        first_mtime_seconds = int(time.time()) - len(part_files)
        for mtime_seconds, part_file in enumerate(part_files, first_mtime_seconds):
            folder.set_modified(part_file, 1000 * mtime_seconds)
    return Feeds(
        spark,
        Inputs(landing_dir),
        files_per_batch,
        partitions=max(files_per_batch.values()),
    )


def build_changelog_writer(stream_df: DataFrame, table: BatchTable) -> DataStreamWriter:
    """Build a stream writer that appends each micro-batch's changed rows to ``table``."""

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.add(batch_df, batch_id):
            # The state store only advances if the batch is computed, so force evaluation when a retry skips the write.
            batch_df.write.format("noop").mode("append").save()

    return stream_df.writeStream.outputMode("update").foreachBatch(write_batch)
